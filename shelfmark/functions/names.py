"""Resource names from embedded titles."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.config import TITLE_PREFIXES
from shelfmark.functions.text import collapse_ws, is_blank, java_trim


def resource_name(title: Column, fallback: Column, prefixes: tuple[str, ...] = TITLE_PREFIXES) -> Column:
    """Cleaned title, else the trimmed title, else ``fallback`` (the file name) unchanged."""
    trimmed = java_trim(title)
    pattern = "(?i)^(?:" + "|".join(re.escape(p).replace("\\ ", " ") for p in prefixes) + ")"
    cleaned = java_trim(collapse_ws(F.translate(F.regexp_replace(trimmed, pattern, ""), "_", " ")))
    return F.when(is_blank(title), fallback).when(is_blank(cleaned), trimmed).otherwise(cleaned)
