"""Catalogue records, per-package grouping and per-source summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.config import DEFAULT_RULES, CatalogRules
from shelfmark.functions.descriptions import derive_description_from_head
from shelfmark.functions.formats import bare_mimetype, format_code
from shelfmark.functions.language import language_uri
from shelfmark.functions.names import resource_name
from shelfmark.functions.paths import file_name, package_id, upload_path
from shelfmark.functions.text import blank_to_null
from shelfmark.functions.timestamps import iso_instant_string, parse_iso_instant
from shelfmark.session import materialize

EXTRAS_KEYS = ("source_identifier", "original_entry_name", "original_filename", "creator", "language_uri")


def build_extras(locator, entry_name, fname, creator, lang_uri):
    """Provenance map; each value trimmed, null or blank values leave their key out."""
    pairs = []
    for key, value in zip(EXTRAS_KEYS, (locator, entry_name, fname, creator, lang_uri)):
        pairs += [F.lit(key), blank_to_null(value)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def build_resources(parsed: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Assemble the catalogue record of each parsed resource entry.

    ``parsed`` carries entry keys, ``content_type``, ``text_head``, ``text_chars``, ``title``,
    ``description_raw``, ``creator_raw``, ``created_raw``, ``modified_raw`` and, when
    detected, ``language``.
    """
    fname = file_name(F.col("entry_name"))
    mimetype = bare_mimetype(F.col("content_type"))
    lang = F.col("language") if "language" in parsed.columns else F.lit(None).cast("string")
    desc = derive_description_from_head(F.col("description_raw"), F.col("text_head"), F.col("text_chars"), fname,
                                        rules)
    return parsed.select(
        package_id(F.col("source_path")).alias("package_id"),
        upload_path(F.col("locator"), rules.upload_marker).alias("upload"),
        resource_name(F.col("title"), fname, rules.title_prefixes).alias("name"),
        desc["description"].alias("description"),
        desc["tier"].alias("tier"),
        format_code(mimetype, rules.format_codes).alias("format"),
        mimetype.alias("mimetype"),
        parse_iso_instant(F.col("created_raw"), rules.zone).alias("created"),
        parse_iso_instant(F.col("modified_raw"), rules.zone).alias("last_modified"),
        build_extras(F.col("locator"), F.col("entry_name"), fname, F.col("creator_raw"), language_uri(lang))
        .alias("extras"),
        "source_path", "entry_order", "locator",
        lang.alias("language"),
        language_uri(lang).alias("language_uri"),
    )


def package_winners(sources: DataFrame) -> DataFrame:
    """Per package id, the source that wins it: the greatest ``source_path``."""
    return sources.select("source_path", package_id(F.col("source_path")).alias("package_id")).groupBy(
        "package_id").agg(F.max("source_path").alias("source_path"))


def group_packages(sources: DataFrame, resources: DataFrame) -> DataFrame:
    """One row per package: winning source, record count, locators in entry order, sorted formats."""
    winners = package_winners(sources)
    recs = resources.select("source_path", "entry_order", "locator", "format")
    per_source = recs.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("resource_count"),
        F.array_sort(F.collect_list(F.struct("entry_order", "locator"))).alias("_ordered"),
        F.array_sort(F.collect_set("format")).alias("formats"),
    )
    return winners.join(per_source, "source_path", "left").select(
        "package_id", "source_path",
        F.coalesce(F.col("resource_count"), F.lit(0)).cast("long").alias("resource_count"),
        F.coalesce(F.transform("_ordered", lambda s: s["locator"]), F.array().cast("array<string>")).alias("locators"),
        F.coalesce(F.col("formats"), F.array().cast("array<string>")).alias("formats"),
    )


def winning_records(sources: DataFrame, resources: DataFrame) -> DataFrame:
    """Records of the winning source of each package (the others are dropped)."""
    winners = package_winners(sources).select("source_path")
    return resources.join(winners, "source_path", "left_semi")


def summarize_sources(sources: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per intake file: results, errors and ignored entries over all nesting levels, zeros included."""
    counts = outcomes.groupBy("source_path").agg(
        F.count_if(F.col("outcome") == "result").alias("resources"),
        F.count_if(F.col("outcome") == "error").alias("errors"),
        F.count_if(F.col("outcome") == "ignored").alias("ignored"),
    )
    zero = F.lit(0).cast("long")
    return sources.select("source_path").join(counts, "source_path", "left").select(
        "source_path",
        package_id(F.col("source_path")).alias("package_id"),
        F.coalesce("resources", zero).alias("resources"),
        F.coalesce("errors", zero).alias("errors"),
        F.coalesce("ignored", zero).alias("ignored"),
        (F.coalesce("errors", zero) > 0).alias("has_errors"),
    )


def record_struct() -> "F.Column":
    """The manifest record of a resource row: dates as ISO instants, ``extras`` as a map."""
    return F.struct(
        "package_id", "upload", "name", "description", "format", "mimetype",
        iso_instant_string(F.col("created")).alias("created"),
        iso_instant_string(F.col("last_modified")).alias("last_modified"),
        "extras",
    )


def manifest_records(sources: DataFrame, resources: DataFrame) -> DataFrame:
    """One row per manifest record of each package's winning source, in no particular order.

    ``resources`` are records of ``sources`` and of no others.  Columns ``package_id``,
    ``entry_order`` and ``record``; a package without records gives one row with null
    ``entry_order`` and ``record``.  Records are never collected per package, so a package of
    any size spreads over many tasks.
    """
    winners = package_winners(sources)
    # Sources that lose their package are few. Staged, they have a known size, so Spark leaves the records where they lie.
    lost = materialize(sources.select("source_path").join(winners, "source_path", "left_anti"), "replaced-sources")
    found = resources.join(lost, "source_path", "left_anti").select(
        package_id(F.col("source_path")).alias("package_id"), "entry_order", record_struct().alias("record"))
    empty = winners.join(resources.select("source_path").distinct(), "source_path", "left_anti")
    kinds = {f.name: f.dataType for f in found.schema}
    return found.unionByName(empty.select("package_id", *[F.lit(None).cast(kinds[c]).alias(c) for c in ("entry_order", "record")]))
