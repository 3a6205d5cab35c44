"""Write pages to WARC archives, make archives splittable, and read their records.

An archive compressed as a single gzip stream can only be read sequentially by one task. `normalise_archives`
decompresses it once, rewrites each record as a separate gzip member and stores the member offsets in a sidecar
index. This allows random access to any record and lets many tasks read one archive in parallel.

Executors read and write the files directly, so all folders must be on storage shared by the cluster.
"""

import itertools
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbline.llm.texts import BATCH_BYTES, limit_arrow_batch_bytes
from kerbline.llm.warc_files import (
    INDEX_SUFFIX,
    resolve_file_system,
    normalise_archive,
    build_page_record,
    read_members,
    write_gzip_stream,
)
from kerbline.operators.joins import join_exceptions
from kerbline.operators.materialize import materialize
from kerbline.sources.files import Folder

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_SPAN_BYTES = BATCH_BYTES // 4


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    fetched_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per row of pages (page_id, url, html) to a new folder and return each archive's `path`.

    Each task writes one archive as a single gzip stream. The payload is the UTF-8 html, or empty if it is null.
    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest id becomes the
    response record and the rest become revisit records. Null ids sort lowest, and rows tied for the largest id
    are all responses. A null or empty URL becomes `about:blank`; spaces and control characters are percent-encoded.
    Other columns are ignored, and empty input produces no archives. `fetched_at` sets the date and defaults to now.
    """
    _create_folder(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = limit_arrow_batch_bytes(pages).selectExpr(
        "bigint(page_id)", "url", "binary(coalesce(html, '')) AS payload"
    )
    payloads = payloads.withColumn("digest", F.expr("unhex(sha2(payload, 256))"))
    duplicate_digests = (
        payloads.where(F.length("payload") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    records_df = join_exceptions(
        payloads, materialize(duplicate_digests.drop("pages")), ["digest"]
    ).selectExpr(
        "page_id",
        "make_valid_utf8(url) AS url",
        "payload",
        "nullif(response, page_id) AS refers_to",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            build_page_record(**page, date=date)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first_record := next(records, None):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
            write_gzip_stream(path, itertools.chain([first_record], records), level)
            yield pa.record_batch({"path": [path]})

    return materialize(records_df.mapInArrow(write_partition, "path string")).rows


def normalise_archives(archives: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite and index the gzipped archive at each `path` into a new folder; return `path` and `records` (a count).

    Records of any type are preserved byte for byte, whether the source has one gzip member or many. Null and
    duplicate paths are ignored. A truncated or non-WARC archive fails the job with its path in the error.
    """
    _create_folder(archives.sparkSession, folder)
    sources = materialize(archives.select("path").dropna().distinct())

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                path, record_count = normalise_archive(source, folder, level)
            except Exception as error:
                error.add_note(f"while normalising {source}")
                raise
            yield pa.record_batch({"path": [path], "records": [record_count]})

    partitioned_paths = sources.rows.repartitionByRange(max(sources.count, 1), "path")
    return materialize(
        partitioned_paths.mapInArrow(normalise_partition, "path string, records bigint")
    ).rows


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index of a normalised folder: `archive`, `offset`, `length`, `record_id` and `url`."""
    reader = spark.read.schema(
        "archive string, offset bigint, length bigint, record_id string, url string"
    )
    return reader.json(folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by a folder's index as `RECORD_SCHEMA` rows; filter the index to read a subset.

    The payload is the content after the HTTP header, and its size and digest are computed on read. A revisit
    record has no payload and instead reports the size and digest of the record that it `refers_to`.
    """
    spans = index.withColumn("span", F.expr(f"offset DIV {_SPAN_BYTES}"))
    # The index is much smaller than the data it references, so Spark must not coalesce these partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = spans.repartition(num_partitions, "archive", "span").groupBy(
        "archive", "span"
    )
    requests = grouped.agg(
        F.expr("sort_array(collect_list(struct(offset, length))) AS members")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (row for batch in batches for row in batch.to_struct_array()):
            archive, offsets, lengths = request.as_py().values()
            yield pa.RecordBatch.from_pylist(
                list(read_members(f"{folder}/{archive}", offsets, lengths)),
                RECORD_SCHEMA,
            )

    return requests.select("archive", "members.offset", "members.length").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by `write_archives`; ids from other writers yield null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def _create_folder(spark: SparkSession, folder: str) -> None:
    if Folder(spark, folder).children():
        raise FileExistsError(f"{folder} is not empty")
    file_system, fs_path = resolve_file_system(folder)
    file_system.create_dir(fs_path)
