"""Yearly time series for each count point.

Staging deduplicates on count point and year, so each point's window partition has at most one row per year.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbline.plans.warehouse.staging import COUNT_KEY


def yearly_series(counts: DataFrame) -> DataFrame:
    """Drop rows with a null count point or year, and copy `all_motor_vehicles` to `flow`."""
    return counts.dropna(subset=COUNT_KEY).withColumn(
        "flow", F.col("all_motor_vehicles")
    )


def yearly_window(of: str = "count_point_id") -> WindowSpec:
    """Return a window partitioned by the `of` column and ordered by year."""
    return Window.partitionBy(of).orderBy("year")


def previous_year_value(column: str, of: str) -> Column:
    """Return the previous year's value of `column` within each `of` partition, or null if that year is missing."""
    window = yearly_window(of)
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag(column).over(window)
    )


def fill_gaps(counts: DataFrame, max_gap_years: int) -> DataFrame:
    """Return the known flows, with gaps of up to `max_gap_years` filled by linear interpolation."""
    known_flows = (
        yearly_series(counts)
        .filter("flow >= 0")
        .withColumns(
            {
                "span": F.lead("year").over(yearly_window()) - F.col("year"),
                "next_flow": F.lead("flow").over(yearly_window()),
            }
        )
    )
    exploded = known_flows.selectExpr(
        "*",
        f"explode(sequence(0L, IF(span - 1 <= {max_gap_years}, span - 1, 0L))) AS step",
    )
    return exploded.selectExpr(
        "count_point_id",
        "year + step AS year",
        "IF(step = 0, flow, flow + double(next_flow - flow) * step / span) AS flow",
        "step > 0 AS filled",
    )


def estimate_staleness(counts: DataFrame) -> DataFrame:
    """Return each estimated flow with its count point's latest prior actual count and the years elapsed."""
    actual_count = F.when(
        F.col("estimation_method") == "Counted", F.struct("year", "flow")
    )
    return (
        yearly_series(counts)
        .withColumn(
            "counted", F.last(actual_count, ignorenulls=True).over(yearly_window())
        )
        .filter("estimation_method = 'Estimated'")
        .selectExpr(
            *COUNT_KEY,
            "flow AS estimated_flow",
            "counted.year AS counted_year",
            "counted.flow AS counted_flow",
            "year - counted.year AS years_since",
        )
    )


def find_outliers(counts: DataFrame, factor: float, min_years: int = 5) -> DataFrame:
    """Return flows above `median * factor` or below `median / factor` for their count point."""
    point_window = Window.partitionBy("count_point_id")
    flow = F.col("flow")
    median = F.col("median_flow")
    direction = F.when(flow > factor * median, "high").when(
        factor * flow < median, "low"
    )
    return (
        yearly_series(counts)
        .filter("flow IS NOT NULL")
        .withColumns(
            {
                "years": F.count("*").over(point_window),
                "median_flow": F.median(flow).over(point_window),
            }
        )
        .filter((F.col("years") >= min_years) & (median > 0))
        .select(*COUNT_KEY, flow, median, direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )
