"""Streaming sources that read Parquet files from a landing folder."""

import math

from pyspark.sql import DataFrame, SparkSession

from kerbline.schemas import TABLES, ddl
from kerbline.sources.store import Target
from kerbline.sources.tables import file_count, read_table


def read_landing(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream an input table from a landing folder and its subfolders, using the declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return (
        spark.readStream.schema(ddl(TABLES[name]))
        .options(**options)
        .parquet(landing_dir)
    )


def replay(data_dir: str, name: str, target: Target, batches: int) -> DataFrame:
    """Replay a stored input table in roughly `batches` micro-batches, to backfill a streaming job.

    The landing files are written once per target, so a restarted job sees the same files.
    """
    landing_table = target.table(f"landed_{name}")
    if landing_table.current() is None:
        df = read_table(target.spark, data_dir, name)
        landing_table.publish(
            landing_table.draft(df, rows_per_file=math.ceil(df.count() / batches))
        )
    files_per_batch = max(1, round(file_count(landing_table.read()) / batches))
    return read_landing(target.spark, landing_table.folders()[0], name, files_per_batch)
