"""Ratio and rounding helpers that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE_DIGITS = 6


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if either is null or the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def growth_percent(value: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `value`."""
    return percent(value - previous, previous)


def cycle_share(cycles: str, motor_vehicles: str) -> Column:
    """Return cycles as a percentage of the combined cycle and motor vehicle count."""
    return percent(F.col(cycles), F.col(cycles) + F.col(motor_vehicles))


def round_measure(value: Column, digits: int) -> Column:
    """Round half away from zero, ignoring floating-point noise.

    The low-order bits of a double depend on summation order across tasks, and would otherwise make
    the rounding of ties nondeterministic.
    """
    return F.round(F.round(value, digits + NOISE_DIGITS), digits)


def round_to_bigint(column: str) -> Column:
    """Round a double to a bigint, half away from zero (a plain cast truncates); return null on overflow."""
    return F.round(column).try_cast("bigint")
