"""Content type to bare mimetype and short catalogue format code."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.config import FORMAT_CODES
from shelfmark.functions.text import is_blank, java_trim


def _format_map(codes: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(codes.items())])


def bare_mimetype(content_type: Column) -> Column:
    """Text before the first ``;``, trimmed, case kept; null when blank."""
    mt = java_trim(F.substring_index(content_type, ";", 1))
    return F.when(~is_blank(mt), mt)


def is_known_mimetype(mimetype: Column, codes: dict = FORMAT_CODES) -> Column:
    return F.lower(mimetype).isin(*codes.keys())


def format_code(mimetype: Column, codes: dict = FORMAT_CODES) -> Column:
    """Short format: the table entry of the lower-cased mimetype, else a code derived from it."""
    derived = F.when(
        mimetype.contains("/"),
        F.regexp_replace(F.upper(F.substring_index(mimetype, "/", -1)), "[^A-Z0-9]", ""),
    ).otherwise(F.upper(mimetype))
    return F.when(mimetype.isNull(), F.lit("Unknown")).otherwise(
        F.coalesce(F.try_element_at(_format_map(codes), F.lower(mimetype)), derived)
    )
