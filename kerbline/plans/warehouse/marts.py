"""The three borough marts.

Grouping by borough is case-sensitive, so case variants produce separate rows, but lookup joins ignore case.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.dates import utc_date
from kerbline.functions.numbers import cycle_share, round_measure
from kerbline.operators.joins import join_ignoring_case
from kerbline.plans.warehouse.staging import read_counts

TRAFFIC_GROUP = ("borough", "year")
DENSITY_GROUP = ("borough", "road_type")

# Maps each total in the traffic mart to the source column it sums.
TOTALS = {
    "total_motor_vehicles": "all_motor_vehicles",
    "total_cars_and_taxis": "cars_and_taxis",
    "total_pedal_cycles": "pedal_cycles",
    "total_buses_and_coaches": "buses_and_coaches",
    "total_lgvs": "lgvs",
    "total_hgvs": "all_hgvs",
    "total_two_wheeled_motor_vehicles": "two_wheeled_motor_vehicles",
}

# These comparisons also filter out null boroughs and lengths.
DENSITY_FILTER = "borough != 'Unknown' AND length_m != 0"


def traffic_totals(counts: DataFrame) -> DataFrame:
    """Aggregate counts into total and average daily flows and cycle share per borough and year."""
    return (
        counts.filter("borough IS NOT NULL")
        .groupBy(*TRAFFIC_GROUP)
        .agg(
            F.expr("count(*) AS count_points"),
            *(F.expr(f"sum({column}) AS {total}") for total, column in TOTALS.items()),
            F.expr("round(avg(all_motor_vehicles), 1) AS avg_motor_vehicles_per_point"),
            F.expr("round(avg(pedal_cycles), 1) AS avg_pedal_cycles_per_point"),
        )
        .withColumn(
            "cycle_share_pct",
            F.round(cycle_share("total_pedal_cycles", "total_motor_vehicles"), 2),
        )
    )


def traffic_summary(counts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return `traffic_totals` joined to the borough centroids."""
    return join_ignoring_case(traffic_totals(counts), centroids, "borough")


def _total_km() -> Column:
    return round_measure(F.sum("length_m") / 1000, 3)


def density_totals(roads: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum road length per borough and road type, and derive density per square kilometre from the rounded sum."""
    lengths = (
        roads.filter(DENSITY_FILTER)
        .groupBy(*DENSITY_GROUP)
        .agg(
            F.count("*").alias("road_count"),
            _total_km().alias("total_length_km"),
            utc_date(F.max("loaded_at")).alias("loaded_date"),
        )
    )
    density = round_measure(F.try_divide("total_length_km", "area_km2"), 4).alias(
        "road_density_km_per_km2"
    )
    return join_ignoring_case(lengths, areas, "borough").select(
        *DENSITY_GROUP,
        "road_count",
        "total_length_km",
        "area_km2",
        density,
        "loaded_date",
    )


def road_density(roads: DataFrame, areas: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return `density_totals` joined to the borough centroids."""
    return join_ignoring_case(density_totals(roads, areas), centroids, "borough")


def network_summary(roads: DataFrame) -> DataFrame:
    """Summarise road count, types, length and mean position per borough. Unlike density, keeps 'Unknown'."""
    return (
        roads.filter("borough IS NOT NULL AND NOT is_zero_length")
        .groupBy("borough")
        .agg(
            F.count("*").alias("road_count"),
            F.count_distinct("road_type").alias("road_type_count"),
            _total_km().alias("total_road_length_km"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
        )
    )


def read_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic mart on demand from a data directory, without borough centroids."""
    return traffic_totals(read_counts(spark, data_dir))
