"""Forecast motor traffic for each count point.

Log flow is modelled as a region-wide year effect plus a per-point level. The forecast takes the median
of the point's recent levels, corrects it with a regression on how the latest level and a longer-term
median differ from it, and adds the latest known year effect. Medians and clipping keep outliers,
such as a value ten times too high, from distorting the forecast.
"""

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.sql import Sql, double
from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import materialize
from kerbline.plans.learning.fitting import fit_least_squares, array_median
from kerbline.plans.traffic.series import yearly_window, yearly_series

log = logging.getLogger(__name__)

RECENT_YEARS, SETTLED_YEARS = 3, 7

# Log changes beyond this threshold are treated as data errors rather than real changes in traffic.
MAX_LOG_CHANGE = double(math.log(2))


def _clip_change(change: Sql) -> Sql:
    return f"greatest(-{MAX_LOG_CHANGE}, least({MAX_LOG_CHANGE}, {change}))"


def forecast_flows(counts: DataFrame, year: int) -> DataFrame:
    """Return `last_flow` and the given year's `actual_flow` and `forecast_flow` for each point with an earlier flow.

    The forecast uses earlier years only, so the logged errors are out-of-sample.
    """
    by_point = Window.partitionBy("count_point_id")
    past_flows = materialize(
        yearly_series(counts)
        .filter("flow > 0")
        .withColumn(
            "actual_flow",
            F.max(F.when(F.col("year") == year, F.col("flow"))).over(by_point),
        )
        .filter(F.col("year") < year)
        .select(
            "count_point_id",
            "year",
            "flow",
            "actual_flow",
            F.median(F.log("flow")).over(by_point).alias("usual"),
        )
    ).rows
    year_effects = materialize(
        past_flows.groupBy("year").agg(
            F.expr(f"avg({_clip_change('ln(flow) - usual')}) AS effect")
        ),
        latest="coalesce(max_by(effect, year), 0D)",
    )
    history = _with_levels(join_lookup(past_flows, year_effects, ["year"]))
    correction = fit_least_squares(
        history.filter(f"abs(next_level - recent) < {MAX_LOG_CHANGE}"),
        features=[_clip_change("level - recent"), _clip_change("settled - recent")],
        label="next_level - recent",
    )
    forecast = F.exp(F.col("recent") + correction + year_effects.metrics["latest"])
    forecasts = materialize(
        history.filter("next_level IS NULL").select(
            "count_point_id",
            F.col("flow").alias("last_flow"),
            "actual_flow",
            forecast.alias("forecast_flow"),
        ),
        of_forecast="percentile_approx(abs(forecast_flow / actual_flow - 1), 0.5)",
        of_last_flow="percentile_approx(abs(last_flow / actual_flow - 1), 0.5)",
    )
    log.info(
        "median relative error on %d, which was held out: %s", year, forecasts.metrics
    )
    return forecasts.rows


def _with_levels(past_flows: DataFrame) -> DataFrame:
    """Add each year's `level`, its short (`recent`) and long (`settled`) rolling medians, and `next_level`."""
    year_window = yearly_window()
    windowed = past_flows.selectExpr("*", "ln(flow) - effect AS level").withColumns(
        {
            "recent": F.collect_list("level").over(
                year_window.rowsBetween(1 - RECENT_YEARS, 0)
            ),
            "settled": F.collect_list("level").over(
                year_window.rowsBetween(1 - SETTLED_YEARS, 0)
            ),
            "next_level": F.lead("level").over(year_window),
        }
    )
    return windowed.withColumns(
        {name: F.expr(array_median(name)) for name in ("recent", "settled")}
    )
