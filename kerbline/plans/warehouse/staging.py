"""Staging models that deduplicate and cast raw counts and roads.

Unusable rows are filtered out before deduplication, so a broken reload falls back to an older row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions import sphere, wkt
from kerbline.functions.numbers import round_to_bigint
from kerbline.operators.latest import LatestRecordsFn, latest_rows
from kerbline.operators.shapes import with_wgs84_parts
from kerbline.sources.tables import read_table

COUNT_KEY = ("count_point_id", "year")
ROAD_KEY = ("road_id",)

_GEOG = "IF(parts IS NULL, NULL, geometry) AS geog"


def located_counts(raw: DataFrame) -> DataFrame:
    """Filter raw counts to rows with both coordinates, and rename `local_authority_name` to `borough`."""
    with_coordinates = raw.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    return with_coordinates.withColumnRenamed("local_authority_name", "borough")


def _cast_count_columns(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "count_point_id": F.col("count_point_id").cast("string"),
            "easting": round_to_bigint("easting"),
            "northing": round_to_bigint("northing"),
        }
    )


def stage_counts(raw: DataFrame, latest: LatestRecordsFn = latest_rows) -> DataFrame:
    """Return the latest row with coordinates per count point and year; `geog` is null unless a valid point."""
    counts = _cast_count_columns(latest(located_counts(raw), COUNT_KEY))
    columns = (_GEOG if name == "geometry" else name for name in counts.columns)
    return with_wgs84_parts(counts, [wkt.POINT]).selectExpr(*columns)


def stage_count_attributes(raw: DataFrame) -> DataFrame:
    """Return the rows of `stage_counts` without `geog`, to avoid reading or shuffling the geometry text."""
    return _cast_count_columns(
        latest_rows(located_counts(raw).drop("geometry"), COUNT_KEY)
    )


def roads_with_geometry(raw: DataFrame) -> DataFrame:
    """Filter raw roads to rows with non-null geometry, whether or not it parses."""
    return raw.filter("geometry IS NOT NULL")


def select_road_attributes(raw: DataFrame) -> DataFrame:
    """Return the rows of `roads_with_geometry` without the geometry, which accounts for most of their size."""
    return roads_with_geometry(raw).drop("geometry", "crs_source")


def stage_roads(raw: DataFrame, latest: LatestRecordsFn = latest_rows) -> DataFrame:
    """Return the latest row with geometry per road, with validated geometry, centroid and quality flags."""
    roads = with_wgs84_parts(
        latest(roads_with_geometry(raw), ROAD_KEY), [*wkt.LINE_KINDS, wkt.POINT]
    )
    return roads.selectExpr("*", f"{sphere.centroid('parts')} AS centroid").selectExpr(
        "road_id",
        "road_name",
        "road_type",
        "borough",
        "length_m",
        "crs_source",
        _GEOG,
        "centroid.y AS latitude",
        "centroid.x AS longitude",
        "geometry IS NULL AS is_null_geom",
        "coalesce(length_m, 0D) = 0D AS is_zero_length",
        "loaded_at",
    )


def stage_road_attributes(raw: DataFrame) -> DataFrame:
    """Return the ID, name, type, borough, length and load time for the rows of `stage_roads`."""
    return latest_rows(select_road_attributes(raw), ROAD_KEY)


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the counts in a data directory, without geometry."""
    return stage_count_attributes(read_table(spark, data_dir, "traffic_counts_clean"))


def read_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage the roads in a data directory, without geometry."""
    return stage_road_attributes(read_table(spark, data_dir, "roads_clean"))
