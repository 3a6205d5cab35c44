"""Queries that run each operator on a full corpus table, given a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.sql import strings
from kerbline.llm import (
    bpe,
    embedding_dedup,
    near_dedup,
    quality,
    repeats,
    sharding,
    top_k,
    url_filter,
    warc,
)
from kerbline.llm.recipe import (
    IS_HELD_OUT,
    MIN_QUALITY_SCORE,
    URL_RULES,
    train_quality_model,
    plan_source_mix,
    load_vocabulary,
)
from kerbline.llm.tables import read_corpus
from kerbline.llm.texts import TEXT_BYTES
from kerbline.sources.scratch import new_scratch_path
from kerbline.sources.tables import repartition_small_input


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and verdict (allow by default)."""
    rules = spark.sql(
        f"VALUES {', '.join(map(strings, URL_RULES))} AS rules(host, path, verdict)"
    )
    return url_filter.apply_url_rules(read_corpus(spark, data_dir, "pages"), rules)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the top 5 others by inner product, quantizing to 1/256."""
    vectors = read_corpus(spark, data_dir, "embeddings").withColumn(
        "vector", top_k.quantize("embedding", 256)
    )
    return top_k.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.98, its component and its keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.98
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to monolithic WARC archives, normalise the archives and read the pages back.

    Archives are written to `target`, which defaults to a new directory in the cluster's shared scratch space.
    """
    target = target or new_scratch_path(spark)
    monolithic_archives = warc.write_archives(
        read_corpus(spark, data_dir, "pages"), f"{target}/monolithic"
    )
    indexed_dir = f"{target}/indexed"
    warc.normalise_archives(monolithic_archives, indexed_dir)
    return warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal byte size.

    `grown_shard` is null because adding a shard would shift the medians, so assignments are not stable.
    """
    return sharding.plan_shards(
        read_corpus(spark, data_dir, "documents"), shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    encoded = bpe.with_tokens(
        _read_documents(spark, data_dir),
        load_vocabulary(tokenizer_dir),
        forms=["packed", "decoded"],
    )
    return encoded.selectExpr(
        "doc_id",
        "length(tokens.packed) DIV 4 AS n_tokens",
        "sha2(tokens.packed, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the rest."""
    documents = _read_documents(spark, data_dir)
    return repeats.with_repeats_removed(
        documents, repeats.find_repeated_spans(documents, length=200)
    ).selectExpr(
        "doc_id",
        f"bigint(length({TEXT_BYTES})) AS n_bytes",
        "n_bytes - length(cut.kept) AS n_removed",
        "bigint(size(cut.spans)) AS n_spans",
        "sha2(cut.kept, 256) AS kept_sha256",
    )


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words `plan_source_mix` samples."""
    mix_plan = plan_source_mix(_read_documents(spark, data_dir))
    sampled_words = mix_plan.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return mix_plan.sizes.join(sampled_words, "row", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0L) AS taken",
        "source",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by its minimum id, and its keep flag."""
    return near_dedup.near_duplicates(_read_documents(spark, data_dir)).drop("digest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    model = train_quality_model(read_corpus(spark, data_dir, "documents"), data_dir)
    return quality.with_quality_score(
        _read_documents(spark, data_dir), model
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_corpus(spark, data_dir, "documents"))
