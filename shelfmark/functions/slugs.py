"""URL-safe catalogue keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLUG_MAX = 100
SLUG_KEEP = 93
SLUG_HASH_DIGITS = 6


def slug(value: Column) -> Column:
    """Last path component without its last extension, lower-cased and reduced to ``a-z0-9_-``.

    Empty results become ``item``; slugs over 100 characters are cut to 93, stripped of
    trailing ``-`` and suffixed with ``-`` and six hex digits of the SHA-1 of the uncut slug.
    """
    last = F.substring_index(F.translate(value, "\\", "/"), "/", -1)
    stem = F.regexp_replace(last, r"(?s)^(.+)\.[^.]*\z", "$1")
    s = F.btrim(F.regexp_replace(F.lower(stem), r"[^a-z0-9_-]+", "-"), F.lit("-"))
    s = F.when(s == "", F.lit("item")).otherwise(s)
    cut = F.concat(
        F.rtrim(F.substring(s, 1, SLUG_KEEP), F.lit("-")), F.lit("-"), F.substring(F.sha1(s), 1, SLUG_HASH_DIGITS)
    )
    return F.when(value.isNull(), F.lit(None).cast("string")).when(F.length(s) > SLUG_MAX, cut).otherwise(s)
