"""Change history derived from repeated loads of the raw tables.

Rows are first deduplicated by key and load, so window partition size is bounded by the number of loads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.dates import utc_date
from kerbline.functions.numbers import growth_percent
from kerbline.operators.joins import join_ignoring_case
from kerbline.operators.latest import latest_rows
from kerbline.plans.warehouse.marts import DENSITY_FILTER, DENSITY_GROUP
from kerbline.plans.warehouse.staging import (
    COUNT_KEY,
    ROAD_KEY,
    located_counts,
    roads_with_geometry,
    select_road_attributes,
)

VERSIONED_COLUMNS = ("road_name", "road_type", "borough", "length_m", "geometry")


def road_versions(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 road history, collapsing consecutive unchanged loads into one row with a validity period."""
    valid_roads = (
        roads_with_geometry(raw)
        .dropna(subset=ROAD_KEY)
        .select(*ROAD_KEY, *VERSIONED_COLUMNS, "loaded_at")
    )
    load_window = Window.partitionBy(*ROAD_KEY).orderBy("loaded_at")
    tracked_values = F.struct(*VERSIONED_COLUMNS)
    return (
        latest_rows(valid_roads, [*ROAD_KEY, "loaded_at"])
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(load_window)),
        )
        .filter("NOT unchanged")
        .select(
            *ROAD_KEY,
            F.row_number().over(load_window).alias("version"),
            *VERSIONED_COLUMNS,
            F.col("loaded_at").alias("valid_from"),
            F.lead("loaded_at").over(load_window).alias("valid_to"),
        )
    )


def flow_revisions(raw: DataFrame) -> DataFrame:
    """Return a row for each change in a count's motor vehicle flow between consecutive loads."""
    valid_counts = located_counts(raw).dropna(subset=COUNT_KEY).drop("geometry")
    load_window = Window.partitionBy(*COUNT_KEY).orderBy("loaded_at")
    return (
        latest_rows(valid_counts, [*COUNT_KEY, "loaded_at"])
        .select(
            *COUNT_KEY,
            "loaded_at",
            F.lag("loaded_at").over(load_window).alias("previous_loaded_at"),
            F.lag("all_motor_vehicles").over(load_window).alias("old_flow"),
            F.col("all_motor_vehicles").alias("new_flow"),
        )
        .filter("previous_loaded_at IS NOT NULL AND new_flow IS DISTINCT FROM old_flow")
        .withColumn("change_pct", growth_percent(F.col("new_flow"), F.col("old_flow")))
    )


def density_snapshots(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute road count, length and density per borough and road type as of the end of each load date.

    To avoid restaging roads for every date, each road version emits a positive delta on its start date and
    a negative delta on its end date. Snapshots are running totals of those deltas per group. Lengths
    are summed as decimals so that the deltas cancel without floating-point error.
    """
    dated_roads = raw.withColumn("day", utc_date("loaded_at"))
    road_window = Window.partitionBy(*ROAD_KEY).orderBy("day")
    deltas = (
        latest_rows(select_road_attributes(dated_roads), [*ROAD_KEY, "day"])
        .withColumn("ended", F.lead("day").over(road_window))
        .filter(DENSITY_FILTER)
        .selectExpr(
            *DENSITY_GROUP,
            "stack(2, day, 1L, length_m, ended, -1L, -length_m) AS (day, roads, metres)",
        )
        .filter("day IS NOT NULL")
        .groupBy(*DENSITY_GROUP, "day")
        .agg(
            F.sum("roads").alias("roads"),
            F.sum(F.col("metres").cast("decimal(38, 15)")).alias("metres"),
        )
    )
    group_window = Window.partitionBy(*DENSITY_GROUP).orderBy("day")
    running_totals = deltas.select(
        *DENSITY_GROUP,
        "day",
        F.lead("day").over(group_window).alias("next_change"),
        F.sum("roads").over(group_window).alias("road_count"),
        (F.sum("metres").over(group_window).cast("double") / 1000).alias("length_km"),
    )
    snapshot_dates = (
        "filter(load_days, d -> d >= day AND (next_change IS NULL OR d < next_change))"
    )
    snapshots = (
        running_totals.filter("road_count > 0")
        .withColumn("load_days", dated_roads.agg(F.collect_set("day")).scalar())
        .selectExpr(
            f"explode({snapshot_dates}) AS snapshot_date",
            *DENSITY_GROUP,
            "road_count",
            "length_km",
        )
    )
    with_area = join_ignoring_case(snapshots, areas, "borough")
    return with_area.withColumn("density", F.try_divide("length_km", "area_km2")).drop(
        "area_km2"
    )
