"""String normalization for names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(column: str) -> Column:
    """Lowercase the text and trim all leading and trailing whitespace, including tabs and newlines."""
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+\z", ""))


def street_key(column: str) -> Column:
    """Lowercase a street name and trim surrounding spaces, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def title_case(column: str) -> Column:
    """Convert text to title case, treating each sequence of letters as a word.

    Unlike `initcap`, apostrophes and hyphens are also word boundaries: "monk's lea" becomes "Monk'S Lea",
    which matches the spelling in the borough lookup tables.
    """
    tokens = F.regexp_extract_all(column, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")
