"""Description validation and the three-tier description rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.config import (
    DEFAULT_RULES, NO_DESCRIPTION_PREFIX, PLACEHOLDER_DESCRIPTIONS, PLACEHOLDER_MARKER, CatalogRules,
)
from shelfmark.functions.text import TRIM_CHARS, collapse_ws, is_blank, java_trim, strip_edges


def description_problem(desc: Column, rules: CatalogRules = DEFAULT_RULES) -> Column:
    """First failed check of an embedded description, or null when it is valid."""
    t = java_trim(desc)
    n = F.char_length(t)
    return (
        F.when(desc.isNull(), F.lit(None).cast("string"))
        .when(is_blank(desc) | (n < rules.description_min), F.lit("too_short"))
        .when(n > rules.description_max, F.lit("too_long"))
        .when(t.contains(PLACEHOLDER_MARKER), F.lit("placeholder_marker"))
        .when(F.lower(t).isin(*PLACEHOLDER_DESCRIPTIONS), F.lit("placeholder_text"))
    )


def _last_space_at_or_before(s: Column, idx: int) -> Column:
    """Zero-based index of the last space at or before ``idx``, or -1."""
    head = F.substring(s, 1, idx + 1)
    k = F.instr(F.reverse(head), " ")
    return F.when(k > 0, F.char_length(head) - k).otherwise(F.lit(-1))


def text_head(text: Column, rules: CatalogRules = DEFAULT_RULES) -> Column:
    """The part of a body text the description rule can see: trimmed, collapsed, one past the limit.

    Keeping only this (and :func:`text_chars`) lets later stages drop the full text.
    """
    size = rules.description_length + 1
    # A collapsed beginning begins the collapsed text, so the rest is only read where white space fills the beginning.
    start = collapse_ws(F.substring(F.ltrim(text, F.lit(TRIM_CHARS)), 1, 4 * size))
    return F.substring(F.when(F.char_length(java_trim(start)) >= size, start).otherwise(collapse_ws(java_trim(text))), 1, size)


def text_chars(text: Column) -> Column:
    """Length of the trimmed body text in code points."""
    return F.char_length(java_trim(text))


def derive_description_from_head(desc: Column, head: Column, chars: Column, fname: Column,
                                 rules: CatalogRules = DEFAULT_RULES) -> Column:
    """Struct ``(description, tier)`` from the embedded description and :func:`text_head`/:func:`text_chars`."""
    limit = rules.description_length
    d = java_trim(collapse_ws(java_trim(desc)))
    cut = F.greatest(_last_space_at_or_before(d, limit - 3), F.lit(limit // 2))
    cropped = F.concat(java_trim(F.substring(d, F.lit(1), cut)), F.lit("..."))
    tier1 = java_trim(strip_edges(F.when(F.char_length(d) > limit, cropped).otherwise(d)))
    tier1 = F.when(description_problem(desc, rules).isNull() & desc.isNotNull(), tier1)

    def shortened(snippet: Column) -> Column:
        dots = (F.char_length(head) > limit) & (F.char_length(snippet) <= limit - 3)
        return F.when(snippet != "", F.concat(snippet, F.when(dots, F.lit("...")).otherwise(F.lit(""))))

    # Stripped once per text: a column named several times in an expression is computed as often.
    snippet = java_trim(strip_edges(F.substring(head, 1, limit)))
    tier2 = F.when(chars > 10, F.transform(F.array(snippet), shortened)[0])
    tier3 = F.concat(F.lit(NO_DESCRIPTION_PREFIX), fname)
    return (
        F.when((tier1.isNotNull()) & (tier1 != ""), F.struct(tier1.alias("description"), F.lit(1).alias("tier")))
        .otherwise(F.transform(F.array(tier2), lambda text: F.struct(
            F.coalesce(text, tier3).alias("description"), F.when(text.isNotNull(), F.lit(2)).otherwise(F.lit(3)).alias("tier")))[0])
    )


def derive_description(desc: Column, text: Column, fname: Column, rules: CatalogRules = DEFAULT_RULES) -> Column:
    """Struct ``(description, tier)``: cropped valid description, text snippet, or fixed sentence."""
    return derive_description_from_head(desc, text_head(text, rules), text_chars(text), fname, rules)
