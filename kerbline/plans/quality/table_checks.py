"""Data quality checks for the raw and staged warehouse tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.projection import wgs84_to_grid
from kerbline.functions.sql import Sql, struct
from kerbline.operators.columns import union_all, with_computed
from kerbline.operators.joins import join_ignoring_case
from kerbline.operators.polygon_joins import with_covering_polygons
from kerbline.plans.ingest.boundaries import BOROUGH_LABELS
from kerbline.plans.warehouse.staging import COUNT_KEY, ROAD_KEY
from kerbline.schemas import HGV_AXLE_COLUMNS

# Maps each total column to the component columns that should sum to it.
TOTAL_COMPONENTS = {
    "all_hgvs": HGV_AXLE_COLUMNS,
    "all_motor_vehicles": (
        "two_wheeled_motor_vehicles",
        "cars_and_taxis",
        "buses_and_coaches",
        "lgvs",
        "all_hgvs",
    ),
}
# Maximum difference between a total and the sum of its independently rounded components.
ROUNDING_TOLERANCE = 3

IN_GRID_BOUNDS = "latitude BETWEEN 49 AND 61 AND longitude BETWEEN -9 AND 2"
POSITION_TOLERANCE_M = 10


def find_duplicate_keys(raw_counts: DataFrame, raw_roads: DataFrame) -> DataFrame:
    """Find duplicate keys in both raw tables and flag those with conflicting rows in their latest load."""
    metrics = ("row_count", "distinct_rows", "loads", "latest_conflict")
    roads = _duplicate_key_stats(raw_roads, ROAD_KEY).selectExpr(
        "'roads_clean' AS relation",
        "road_id AS record_id",
        "bigint(NULL) AS year",
        *metrics,
    )
    counts = _duplicate_key_stats(raw_counts, COUNT_KEY).selectExpr(
        "'traffic_counts_clean' AS relation",
        "string(count_point_id) AS record_id",
        "year",
        *metrics,
    )
    return roads.unionByName(counts)


def _duplicate_key_stats(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    variants = (
        raw.dropna(subset=keys).groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    )
    loads = variants.groupBy(*keys, "loaded_at").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("variants")
    )
    per_key = loads.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"),
        F.sum("variants").alias("distinct_rows"),
        F.count("*").alias("loads"),
        (F.max_by("variants", "loaded_at") > 1).alias("latest_conflict"),
    )
    return per_key.filter("row_count > 1")


def borough_spellings(
    relations: Mapping[str, DataFrame], areas: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return the row count, number of case variants and lookup coverage per relation and borough spelling."""
    spellings = union_all(
        df.filter("borough IS NOT NULL")
        .groupBy(F.lit(name).alias("relation"), "borough")
        .agg(F.count("*").alias("row_count"))
        for name, df in relations.items()
    ).withColumn(
        "spellings",
        F.count("*").over(Window.partitionBy("relation", F.lower("borough"))),
    )
    for flag, lookup in (("has_area", areas), ("has_centroid", centroids)):
        spellings = join_ignoring_case(
            spellings, lookup.selectExpr("borough", f"true AS {flag}"), "borough"
        )
    return spellings.fillna(False)


def find_inconsistent_total_keys(raw_counts: DataFrame) -> DataFrame:
    """Return the keys of raw counts with inconsistent totals, a safe prefilter for `find_inconsistent_totals`."""
    predicate = " OR ".join(
        _is_total_inconsistent(total, components)
        for total, components in TOTAL_COMPONENTS.items()
    )
    return raw_counts.filter(predicate).select(*COUNT_KEY).distinct()


def _is_total_inconsistent(total: str, components: Sequence[str]) -> Sql:
    """Build a predicate that is true when `total` differs from the sum of `components` beyond the tolerance.

    An overflow fails the check instead of raising an error, since a later load may replace the row.
    """
    sum_expr = reduce("try_add({}, {})".format, components)
    all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in (total, *components))
    within_tolerance = f"try_subtract({total}, {sum_expr}) BETWEEN {-ROUNDING_TOLERANCE} AND {ROUNDING_TOLERANCE}"
    return f"({all_non_null} AND ({within_tolerance}) IS NOT TRUE)"


def find_inconsistent_totals(counts: DataFrame) -> DataFrame:
    """Find stated totals that differ from the sum of their components by more than the rounding tolerance."""
    checks = (
        struct(total_column=f"'{total}'", stated=total, summed=" + ".join(components))
        for total, components in TOTAL_COMPONENTS.items()
    )
    return (
        counts.selectExpr(*COUNT_KEY, f"inline(array({', '.join(checks)}))")
        .selectExpr("*", "stated - summed AS difference")
        .filter(F.abs("difference") > ROUNDING_TOLERANCE)
    )


def find_position_mismatches(counts: DataFrame) -> DataFrame:
    """Find counts whose WGS84 and grid coordinates cannot be compared or differ by more than the tolerance."""
    wgs84_parts = F.expr(
        f"IF({IN_GRID_BOUNDS}, array(array({struct(x='longitude', y='latitude')})), NULL)"
    )
    projected = counts.withColumn("projected", wgs84_to_grid(wgs84_parts)[0][0])
    with_offset = with_computed(
        projected, offset_m="hypot(projected.x - easting, projected.y - northing)"
    )
    problem_expr = f"""CASE
        WHEN NOT ({IN_GRID_BOUNDS}) THEN 'off_grid'
        WHEN offset_m IS NULL THEN 'no_grid_position'
        WHEN offset_m > {POSITION_TOLERANCE_M} THEN 'apart'
    END"""
    return with_offset.selectExpr(
        *COUNT_KEY, f"{problem_expr} AS problem", "offset_m"
    ).filter("problem IS NOT NULL")


def find_borough_mismatches(counts: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Return counts whose grid coordinates are outside their stated borough, along with the actual borough."""
    with_coords = counts.dropna(subset=["easting", "northing"])
    with_boroughs = with_covering_polygons(
        with_coords, "easting", "northing", boroughs, BOROUGH_LABELS
    )
    borough_matches = (
        "exists(holders, holder -> lower(holder.borough) = lower(borough))"
    )
    return with_boroughs.filter(f"{borough_matches} IS NOT TRUE").selectExpr(
        *COUNT_KEY,
        "borough AS stated_borough",
        "get(holders, 0).borough AS located_borough",
    )
