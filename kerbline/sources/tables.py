"""Readers for the input tables, each a Parquet file or folder named `<name>.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.schemas import TABLES, ddl
from kerbline.sources.store import Target

# The typical size of a Parquet row group, and of a Spark input split for large files.
SPLIT_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema; columns missing from the files are null.

    If an ingest job has published a table with that name in the folder, it is read instead.
    """
    ingested_table = Target(spark, data_dir).table(name)
    if version := ingested_table.current():
        return ingested_table.read(version)
    return spark.read.schema(ddl(TABLES[name])).parquet(table_path(data_dir, name))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive parsing.

    A Parquet row group is read by a single task, so a small input would be parsed on one core. Input
    with at least one file or full-size split per core is returned unchanged, without a shuffle.
    """
    if (
        file_count(df) >= get_parallelism(df)
        or _source_bytes(df) >= get_parallelism(df) * SPLIT_BYTES
    ):
        return df
    return df.repartition(get_parallelism(df))


def get_parallelism(df: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return df.sparkSession.sparkContext.defaultParallelism


def file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without copying their names out of the JVM."""
    return len(df._jdf.inputFiles())


def _source_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
