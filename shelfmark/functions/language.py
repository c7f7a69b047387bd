"""Language labels and the EU language authority URIs."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.config import LANGUAGE_AUTHORITY_CODES, LANGUAGE_AUTHORITY_FALLBACK, LANGUAGE_URI_PREFIX
from shelfmark.functions.text import java_trim


def language_label(lang: Column) -> Column:
    """Normalise a language tag: trimmed, lower case, cut at ``-`` or ``_``; blank gives null."""
    code = F.regexp_extract(F.lower(java_trim(lang)), r"^([^-_]*)", 1)
    return F.when(code != "", code)


def language_uri(lang: Column) -> Column:
    """Authority URI of a language code; null stays null and unknown codes map to UND."""
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(LANGUAGE_AUTHORITY_CODES.items())])
    code = F.lower(F.substring_index(lang, "-", 1))
    return F.when(
        lang.isNotNull(),
        F.concat(F.lit(LANGUAGE_URI_PREFIX), F.coalesce(F.try_element_at(table, code), F.lit(LANGUAGE_AUTHORITY_FALLBACK))),
    )
