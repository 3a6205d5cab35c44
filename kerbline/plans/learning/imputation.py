"""Impute missing cycle counts.

A log-scale regression combines the point's median over the surrounding years with its mean over all
other years. For a point with no cycle counts, it falls back to road type and motor traffic.
Features exclude the row's own value to avoid target leakage, so training rows resemble the rows to impute.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.materialize import materialize
from kerbline.plans.learning.fitting import fit_least_squares, array_median
from kerbline.plans.traffic.series import yearly_window, yearly_series

log = logging.getLogger(__name__)

SURROUNDING_YEARS = 3

FEATURES = (
    "coalesce(surrounding, overall, 0)",
    "coalesce(overall, 0)",
    "overall IS NULL",
    "overall IS NULL AND road_type <=> 'Minor'",
    "IF(overall IS NULL, log1p(greatest(flow, 0)), 0)",
)

# Training excludes counts that differ from the surrounding years' median by more than this on the log scale.
# These outliers are nearly all data errors and would bias every estimate.
MAX_PLAUSIBLE_DIFFERENCE = 1.5


def impute_cycles(counts: DataFrame, held_out_year: int) -> DataFrame:
    """Return `estimated_cycles` for null or negative counts, and for all of `held_out_year` to measure the error."""
    is_known = (F.col("pedal_cycles") >= 0) & (F.col("year") != held_out_year)
    series = yearly_series(counts).withColumn(
        "known", F.when(is_known, F.log1p("pedal_cycles"))
    )
    feature_set = materialize(
        _with_imputation_features(series), highest="coalesce(max(known), 0D)"
    )
    training = feature_set.rows.filter(
        f"abs(known - coalesce(surrounding, known)) < {MAX_PLAUSIBLE_DIFFERENCE}"
    )
    log_prediction = fit_least_squares(training, FEATURES, label="known")
    estimate = F.expm1(
        F.greatest(
            F.lit(0.0), F.least(log_prediction, F.lit(feature_set.metrics["highest"]))
        )
    )
    estimates = materialize(
        feature_set.rows.filter("known IS NULL").select(
            "count_point_id", "year", "pedal_cycles", estimate.alias("estimated_cycles")
        ),
        error="percentile_approx(IF(pedal_cycles >= 0, abs(estimated_cycles - pedal_cycles), NULL), 0.5)",
    )
    log.info(
        "median error on %d, which was held out: %s cycles",
        held_out_year,
        estimates.metrics["error"],
    )
    return estimates.rows


def _with_imputation_features(series: DataFrame) -> DataFrame:
    """Build the model features, including the leave-one-out `surrounding` median and `overall` mean."""
    by_point = Window.partitionBy("count_point_id")
    year_window = yearly_window()
    windowed = series.withColumns(
        {
            "around": F.concat(
                F.collect_list("known").over(
                    year_window.rangeBetween(-SURROUNDING_YEARS, -1)
                ),
                F.collect_list("known").over(
                    year_window.rangeBetween(1, SURROUNDING_YEARS)
                ),
            ),
            "total": F.sum("known").over(by_point),
            "years": F.count("known").over(by_point),
        }
    )
    return windowed.selectExpr(
        "count_point_id",
        "year",
        "road_type",
        "flow",
        "pedal_cycles",
        "known",
        f"{array_median('around')} AS surrounding",
        "try_divide(total - coalesce(known, 0), years - int(known IS NOT NULL)) AS overall",
    )
