"""Training data pipeline: quality filtering, document and substring deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except
the last return the `documents` schema. This module is part of `kerbline.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import bpe, mixing, near_dedup, quality, recipe, repeats
from kerbline.llm.tables import CORPUS_TABLES, read_corpus
from kerbline.llm.texts import TEXT_BYTES
from kerbline.operators.columns import conform_to_schema
from kerbline.sources.files import Folder
from kerbline.sources.scratch import new_scratch_path
from kerbline.sources.tables import repartition_small_input


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and filter out low-scoring documents.

    Null text is scored as an empty string, and duplicate rows get the same score. If there are no labels,
    all documents are kept.
    """
    docs = _conform_documents(docs)
    scored_df = quality.with_quality_score(
        repartition_small_input(docs), recipe.train_quality_model(docs, sf_dir)
    )
    return scored_df.filter(F.col("score") >= recipe.MIN_QUALITY_SCORE).drop("score")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one document with the lowest id (nulls last) per cluster.

    Identical rows count as duplicates. Null, empty and blank texts are all duplicates of each other.
    """
    return near_dedup.remove_near_duplicates(_conform_documents(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicated 200-byte substrings and recompute `n_chars` for affected rows.

    Documents left with only whitespace are dropped, including duplicate rows of at least that length.
    Documents without duplicated spans are unchanged, including those with null or empty text.
    """
    docs = _conform_documents(docs)
    deduped_df = repeats.with_repeats_removed(docs, repeats.find_repeated_spans(docs))
    is_unchanged = F.size("cut.spans") == 0
    return (
        deduped_df.filter(is_unchanged | F.col("cut.text").rlike(r"\S"))
        .withColumn("text", F.col("cut.text"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop("cut")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights and return them in training order.

    Each document appears zero, one or two times. A null source is treated as its own source, duplicate
    rows count as separate documents, and documents with no words are dropped.
    """
    docs = _conform_documents(docs)
    return mixing.apply_mix(docs, recipe.plan_source_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `source`, `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if the ids decode to the original text. Null or empty text produces no tokens.
    """
    return bpe.with_tokens(
        _conform_documents(docs), recipe.load_vocabulary(), forms=["ids", "decoded"]
    ).selectExpr(
        "doc_id",
        "source",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        f"tokens.decoded = {TEXT_BYTES} AS round_trips",
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_to_weights),
    ("tokens", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir` and return the tokenized result.

    Each stage writes Parquet to `<output_dir>/<stage name>`, which the next stage reads. `output_dir` must
    be empty and defaults to a new directory in the shared scratch space.
    """
    output_dir = output_dir or new_scratch_path(spark)
    if Folder(spark, output_dir).children():
        raise FileExistsError(f"{output_dir} is not empty")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _conform_documents(docs: DataFrame) -> DataFrame:
    """Conform to the `documents` schema, dropping all extra columns and filling missing ones with null."""
    return conform_to_schema(docs, CORPUS_TABLES["documents"])
