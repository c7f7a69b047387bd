"""Path, name and relevance rules for files and archive members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.config import DEFAULT_RULES, CatalogRules
from shelfmark.functions.text import is_blank, java_trim


def file_name(entry_name: Column) -> Column:
    """Trim, turn backslashes into slashes and keep the part after the last slash; null gives ''."""
    norm = F.replace(java_trim(entry_name), F.lit("\\"), F.lit("/"))
    return F.coalesce(F.substring_index(norm, "/", -1), F.lit(""))


def package_id(source_path: Column) -> Column:
    """File name of the source up to its last dot, unless that dot is the first character."""
    name = F.substring_index(source_path, "/", -1)
    return F.when(name.rlike(r"(?s)^.+\.[^.]*\z"), F.regexp_extract(name, r"(?s)^(.+)\.[^.]*\z", 1)).otherwise(name)


def upload_path(locator: Column, marker: str = DEFAULT_RULES.upload_marker) -> Column:
    """Locator made relative to the first occurrence of ``marker`` (case-sensitive), prefixed by ``.\\``."""
    pos = F.instr(locator, marker)
    rest = F.substr(locator, pos + F.lit(len(marker)))
    return F.when(pos > 0, F.concat(F.lit(".\\"), rest)).otherwise(locator)


def is_unsafe_path(entry_name: Column) -> Column:
    """Zip-slip audit: absolute path, drive letter or a ``..`` segment. Blank names are safe."""
    norm = F.replace(java_trim(entry_name), F.lit("\\"), F.lit("/"))
    unsafe = (
        norm.startswith("/")
        | norm.rlike(r"^[A-Za-z]:/")
        | F.array_contains(F.split(norm, "/"), "..")
    )
    return F.when(is_blank(entry_name), F.lit(False)).otherwise(unsafe)


def is_archive_name(name: Column, rules: CatalogRules = DEFAULT_RULES) -> Column:
    """True when the name ends in an archive extension, in any case."""
    low = F.lower(name)
    cond = F.lit(False)
    for ext in rules.archive_extensions:
        cond = cond | low.endswith(ext)
    return F.coalesce(cond, F.lit(False))


def relevance_reason(entry_name: Column, rules: CatalogRules = DEFAULT_RULES) -> Column:
    """First relevance rule an entry name fails, or null when the entry is kept."""
    fname = F.lower(file_name(entry_name))
    raw = F.lower(entry_name)
    prefix = F.lit(False)
    for p in rules.ignored_prefixes:
        prefix = prefix | fname.startswith(p)
    ext = F.regexp_extract(fname, r"(?s)^.+(\.[^.]+)\z", 1)
    return (
        F.when(entry_name.isNull() | (entry_name == "") | (fname == ""), F.lit("blank_name"))
        .when(raw.contains(".gdb/") | raw.endswith(".gdb"), F.lit("geodatabase"))
        .when(prefix, F.lit("prefix"))
        .when(fname.isin(*rules.ignored_names), F.lit("filename"))
        .when((ext != "") & ext.isin(*rules.ignored_extensions), F.lit("extension"))
    )
