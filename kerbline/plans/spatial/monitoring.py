"""Match count points to road links and measure monitoring coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import lines
from kerbline.functions.numbers import percent
from kerbline.operators.latest import latest_rows
from kerbline.operators.materialize import materialize
from kerbline.operators.proximity import (
    POSITION_COLUMNS,
    lines_near_points,
    with_nearest_line,
)
from kerbline.plans.warehouse.staging import COUNT_KEY, located_counts

# Treat links that meet at a junction as equidistant despite floating-point error.
TIE_TOLERANCE_M = 0.001


def latest_candidate_keys(raw: DataFrame) -> DataFrame:
    """Return the keys of raw counts that could be their count point's latest record with coordinates.

    If every row in a year has coordinates, earlier years can be pruned regardless of which row is staged.
    """
    has_position = " AND ".join(
        f"try_cast({axis} AS BIGINT) IS NOT NULL" for axis in POSITION_COLUMNS
    )
    point_years = (
        located_counts(raw)
        .groupBy(*COUNT_KEY)
        .agg(F.expr(f"bool_and({has_position}) AS placed"))
    )
    cutoff_year = F.max(F.expr("IF(placed, year, NULL)")).over(
        Window.partitionBy("count_point_id")
    )
    with_cutoff = point_years.withColumn("last_placed", cutoff_year)
    return with_cutoff.filter("last_placed IS NULL OR year >= last_placed").select(
        *COUNT_KEY
    )


def nearest_links(counts: DataFrame, links: DataFrame, radius_m: float) -> DataFrame:
    """Return each point's latest count with coordinates, joined to the nearest link within `radius_m`, if any."""
    with_coords = counts.select(
        *COUNT_KEY, "all_motor_vehicles", *POSITION_COLUMNS
    ).dropna(subset=[*COUNT_KEY, *POSITION_COLUMNS])
    points = latest_rows(with_coords, ["count_point_id"], newest_by="year")
    return with_nearest_line(
        points, links, ["road_id", "road_name", "road_type"], radius_m, TIE_TOLERANCE_M
    )


def coverage(counts: DataFrame, links: DataFrame, radius_m: float) -> DataFrame:
    """Aggregate total and covered link counts and kilometres per road class.

    A link is covered if there is a count point within `radius_m`.
    """
    link_key = ("road_id", "road_type")
    with_length = materialize(
        links.selectExpr(
            *link_key, f"{lines.total_length('parts')} / 1000 AS km", "parts"
        )
    ).rows
    all_links = with_length.selectExpr(*link_key, "km", "false AS covered")
    covered_links = lines_near_points(with_length, counts, radius_m).selectExpr(
        *link_key, "km", "true AS covered"
    )
    return (
        all_links.unionByName(covered_links)
        .groupBy(*link_key)
        .agg(F.max("km").alias("km"), F.bool_or("covered").alias("covered"))
        .groupBy(F.col("road_type").alias("road_classification"))
        .agg(
            F.expr("count(*) AS links"),
            F.expr("count_if(covered) AS covered_links"),
            F.expr("sum(km) AS total_km"),
            F.expr("sum(IF(covered, km, 0D)) AS covered_km"),
        )
        .withColumn("covered_pct", percent(F.col("covered_km"), F.col("total_km")))
    )
