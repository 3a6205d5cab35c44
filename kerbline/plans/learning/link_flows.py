"""Estimate motor traffic flow for every road link.

Each count point's latest flow is scaled to the most recent year using the region's like-for-like growth,
then matched to its nearest link. Two regressions are fitted to those links on a log scale. The first predicts
a baseline per road class. The second predicts a link's residual (`excess`) from neighbouring residuals and
network topology features. Links without parseable geometry fall back to the road class baseline.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions import lines
from kerbline.functions.sql import Sql, strings
from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import Materialized, materialize
from kerbline.operators.proximity import POSITION_COLUMNS
from kerbline.operators.shapes import IS_LINE
from kerbline.plans.learning.fitting import fit_least_squares
from kerbline.plans.network.topology import MAJOR_ROAD_TYPES
from kerbline.plans.spatial.monitoring import nearest_links
from kerbline.plans.warehouse.staging import COUNT_KEY

log = logging.getLogger(__name__)

ROAD_CLASSES = (
    "Motorway",
    "A Road",
    "B Road",
    "Classified Unnumbered",
    "Unclassified",
    "Not Classified",
)
CLASS_FEATURES = tuple(f"road_type <=> '{road_class}'" for road_class in ROAD_CLASSES)

# Grid cell width. A link's neighbourhood is its own cell plus the eight adjacent cells.
CELL_M = 1000

# Smoothing pseudo-count: shrinks sparse neighbourhoods towards zero by adding this many zero-residual links.
PRIOR_LINKS = 2

# One in N monitored links is held out of a validation fit to estimate the error on unmonitored links.
HOLDOUT_MODULUS = 5

SPATIAL_FEATURES = (
    # Exclude a monitored link from its own neighbourhood to prevent target leakage.
    f"(area_excess - coalesce(excess, 0)) / (area_links - int(excess IS NOT NULL) + {PRIOR_LINKS})",
    "log1p(metres)",
    "log1p(adjoining)",
    "adjoining_major > 0",
    "has_loose_end",
)


def estimate_link_flows(
    counts: DataFrame, links: DataFrame, radius_m: float
) -> DataFrame:
    """Return `count_points`, `observed_flow`, `modelled_flow` and `estimated_flow` for each link.

    `links` must contain deduplicated shapes. The estimate is the observed flow (a geometric mean) where
    available, otherwise the modelled flow. All flows are null if no count is near any link. Logs the holdout
    error of both the model and the road class baseline.
    """
    links = materialize(
        links.select("road_id", "road_name", "road_type", "kind", "parts", "envelope")
    ).rows
    flows = counts.select(*COUNT_KEY, *POSITION_COLUMNS, "all_motor_vehicles")
    counts = materialize(flows.filter("all_motor_vehicles > 0")).rows
    points = nearest_links(counts, links.filter(IS_LINE), radius_m).dropna(
        subset="road_id"
    )
    observed = materialize(
        join_lookup(points, _cumulative_log_growth(counts), ["year"])
        .groupBy("road_id")
        .agg(
            F.expr("count(*) AS count_points"),
            F.expr("avg(log(all_motor_vehicles) + growth) AS observed"),
        )
    )
    features = materialize(
        join_lookup(_with_junction_features(links), observed, ["road_id"], "left")
    ).rows
    _log_holdout_error(features)
    return _with_predictions(features, known="observed").selectExpr(
        "road_id",
        "road_type",
        "coalesce(count_points, 0L) AS count_points",
        "exp(observed) AS observed_flow",
        f"IF({observed.count > 0}, exp(modelled), NULL) AS modelled_flow",
        "coalesce(observed_flow, modelled_flow) AS estimated_flow",
    )


def _cumulative_log_growth(counts: DataFrame) -> Materialized:
    """Compute log `growth` from each year to the latest by summing median year-over-year log changes."""
    point_window = Window.partitionBy("count_point_id").orderBy("year")
    log_flow = F.log("all_motor_vehicles")
    change = F.when(
        F.lag("year").over(point_window) == F.col("year") - 1,
        log_flow - F.lag(log_flow).over(point_window),
    )
    changes = counts.dropna(subset=COUNT_KEY).select("year", change.alias("change"))
    yearly = changes.groupBy("year").agg(
        F.percentile_approx("change", 0.5).alias("change")
    )
    later_years = Window.orderBy(F.desc("year")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return materialize(
        yearly.select(
            "year", F.zeroifnull(F.sum("change").over(later_years)).alias("growth")
        )
    )


def _with_predictions(links: DataFrame, known: Sql) -> DataFrame:
    """Add log-flow predictions `by_class` and `modelled`, trained on links whose `known` label is not null."""
    links = links.selectExpr("*", f"{known} AS level")
    baseline = links.withColumn(
        "by_class",
        fit_least_squares(links.dropna(subset="level"), CLASS_FEATURES, "level"),
    )
    features = _with_neighbourhood_features(
        baseline.selectExpr("*", "level - by_class AS excess")
    )
    predicted_residual = fit_least_squares(
        features.dropna(subset="level"), SPATIAL_FEATURES, "excess"
    )
    return features.withColumn(
        "modelled", F.col("by_class") + F.zeroifnull(predicted_residual)
    )


def _log_holdout_error(links: DataFrame) -> None:
    training_label = (
        f"IF(pmod(xxhash64(road_id), {HOLDOUT_MODULUS}) = 0, NULL, observed)"
    )
    held_out = _with_predictions(
        links.dropna(subset="observed"), training_label
    ).filter("level IS NULL")
    errors = (
        f"percentile_approx(abs(exp({column} - observed) - 1), 0.5)"
        for column in ("modelled", "by_class")
    )
    metrics = held_out.selectExpr("count(*)", *errors).first()
    log.info(
        "median relative error on %d held-out links: %s, against %s by class alone",
        *metrics,
    )


def _with_junction_features(links: DataFrame) -> DataFrame:
    """Compute each link's length, grid cell and endpoint connectivity. All are null if geometry is missing."""
    endpoints = links.selectExpr(
        "road_id",
        "road_type",
        f"{lines.total_length('parts')} AS metres",
        *(
            f"floor((envelope.{axis}min + envelope.{axis}max) / 2 / {CELL_M}) AS cell_{axis}"
            for axis in "xy"
        ),
        f"int(coalesce(road_type IN {strings(MAJOR_ROAD_TYPES)}, false)) AS major",
        "inline(array(parts[0][0], element_at(flatten(parts), -1)))",
    )
    junctions = (
        endpoints.dropna(subset="x")
        .groupBy("x", "y")
        .agg(F.count("*").alias("ends"), F.sum("major").alias("majors"))
    )
    return (
        join_lookup(endpoints, materialize(junctions), ["x", "y"], "left")
        .groupBy("road_id", "road_type", "metres", "cell_x", "cell_y")
        .agg(
            F.expr("sum(ends - 1) AS adjoining"),
            F.expr("sum(majors - major) AS adjoining_major"),
            F.expr("min(ends) = 1 AS has_loose_end"),
        )
    )


def _with_neighbourhood_features(links: DataFrame) -> DataFrame:
    """Add the count and summed residuals of monitored links in each link's neighbourhood, including itself."""
    neighbourhoods = (
        links.dropna(subset="level")
        .withColumn("cell_x", F.expr("explode(sequence(cell_x - 1, cell_x + 1))"))
        .withColumn("cell_y", F.expr("explode(sequence(cell_y - 1, cell_y + 1))"))
        .groupBy("cell_x", "cell_y")
        .agg(F.count("*").alias("area_links"), F.sum("excess").alias("area_excess"))
    )
    joined = join_lookup(
        links, materialize(neighbourhoods), ["cell_x", "cell_y"], "left"
    )
    return joined.fillna(0, ["area_links", "area_excess"])
