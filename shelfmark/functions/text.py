"""String helpers with the exact trimming and white-space rules of the catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the catalogue calls "trim".
TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def java_trim(col: Column) -> Column:
    """Remove every character up to U+0020 from both ends."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def is_blank(col: Column) -> Column:
    """True for null, empty or all-white-space strings (no-break spaces are not white space)."""
    return col.isNull() | col.rlike(r"^\p{javaWhitespace}*\z")


def blank_to_null(col: Column) -> Column:
    """Trimmed value, or null when the value is null or blank."""
    return F.when(~is_blank(col), java_trim(col))


def collapse_ws(col: Column) -> Column:
    """Replace each run of ASCII white space by one space."""
    return F.regexp_replace(col, r"\s+", " ")


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing runs of characters other than ASCII letters and digits.

    The regex is quadratic on long inner runs, so callers apply it to cropped text only.
    """
    return F.regexp_replace(col, r"^[\W_]+|[\W_]+\z", "")
