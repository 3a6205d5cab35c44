"""Allocate traffic counts and road lengths to wards and boroughs using spatial joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions import lines, wkt
from kerbline.functions.numbers import cycle_share
from kerbline.operators.materialize import materialize
from kerbline.operators.polygon_joins import (
    overlay_lengths,
    with_containing_polygons,
    with_covering_polygons,
)
from kerbline.plans.ingest.boundaries import BOROUGH_LABELS, WARD_LABELS

# Shorter overlaps are ignored because the link only touches or barely crosses the borough boundary.
MIN_OVERLAP_M = 1


def ward_traffic(counts: DataFrame, wards: DataFrame) -> DataFrame:
    """Aggregate traffic per ward and year.

    Counts on a shared boundary are assigned to the lowest ward ID. Unmatched counts get a null ward.
    """
    return (
        with_covering_polygons(counts, "easting", "northing", wards, WARD_LABELS)
        .groupBy(
            *(F.expr(f"get(holders, 0).{label} AS {label}") for label in WARD_LABELS),
            "year",
        )
        .agg(
            F.count("*").alias("count_points"),
            F.sum("all_motor_vehicles").alias("motor_vehicles"),
            F.sum("pedal_cycles").alias("pedal_cycles"),
        )
        .withColumn("cycle_share_pct", cycle_share("pedal_cycles", "motor_vehicles"))
    )


def ward_density(links: DataFrame, wards: DataFrame) -> DataFrame:
    """Compute each ward's area, clipped road length and road density from geometry."""
    area_expr = (
        f"{lines.area('parts', wkt.outer_ring_flags('geometry'))} / 1e6 AS area_km2"
    )
    wards = materialize(wards.selectExpr(*WARD_LABELS, area_expr, "parts")).rows
    intersections = overlay_lengths(links, wards, ["boundary_id"])
    lengths = intersections.groupBy("boundary_id").agg(
        F.expr("sum(held_m) / 1000 AS road_km")
    )
    ward_stats = (
        wards.drop("parts")
        .join(lengths, "boundary_id", "left")
        .fillna({"road_km": 0.0})
    )
    return ward_stats.withColumn("density", F.try_divide("road_km", "area_km2"))


def border_shares(links: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Compute the overlap length and share per borough for links not fully contained in any one borough."""
    unassigned = with_containing_polygons(links, boroughs, BOROUGH_LABELS).filter(
        "size(containers) = 0"
    )
    with_length = unassigned.selectExpr(
        "road_id", "parts", "envelope", f"{lines.total_length('parts')} AS whole_m"
    )
    return (
        overlay_lengths(with_length, boroughs, BOROUGH_LABELS)
        .groupBy("road_id", *BOROUGH_LABELS)
        .agg(
            F.expr("sum(held_m) AS inside_m"),
            F.expr("sum(held_m) / max(whole_m) AS share"),
        )
        .filter(F.col("inside_m") >= MIN_OVERLAP_M)
    )
