"""Safe string-to-number parsing: invalid values become null instead of failing the job.

Spark's built-in cast is too permissive for raw feeds: it accepts 'NaN', 'Infinity' and '12d' as numbers.
"""

from kerbline.functions.sql import Sql, let

# A decimal number with optional sign and exponent. Possessive quantifiers prevent backtracking.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def is_decimal(text: Sql) -> Sql:
    """Check whether the string is a decimal number, allowing surrounding whitespace."""
    return rf"({text} RLIKE r'^\s*+{DECIMAL_PATTERN}\s*+\z')"


def to_double(text: Sql) -> Sql:
    """Parse a string as a double, returning null for invalid or non-finite values."""
    number = f"CAST({text} AS DOUBLE)"
    return (
        f"IF({is_decimal(text)} AND abs({number}) < double('Infinity'), {number}, NULL)"
    )


def to_bigint(text: Sql) -> Sql:
    """Parse a string as a bigint, rounding half away from zero; return null if invalid or out of range.

    Fractional values are cast via decimal to preserve all 19 digits. The magnitude is checked as a double
    first because rescaling a decimal takes time proportional to its exponent.
    """
    rounded = f"""CASE
        WHEN magnitude < 0.25D THEN 0L
        WHEN magnitude < 1e19D THEN try_cast(try_cast({text} AS DECIMAL(20, 0)) AS BIGINT)
    END"""
    return rf"""CASE
        WHEN {text} RLIKE r'^\d{{1,18}}\z' THEN CAST({text} AS BIGINT)
        WHEN {is_decimal(text)} THEN {let("magnitude", f"abs(CAST({text} AS DOUBLE))", rounded)}
    END"""


def to_type(text: Sql, sql_type: str) -> Sql:
    """Parse a string as 'bigint' or 'double', or return it unchanged for 'string'."""
    if sql_type == "string":
        return text
    return {"bigint": to_bigint, "double": to_double}[sql_type](text)
