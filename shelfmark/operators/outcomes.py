"""Safety audit, relevance filter, outcome classification and the run report split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.config import DEFAULT_RULES, CatalogRules
from shelfmark.functions.paths import file_name, is_archive_name, is_unsafe_path, relevance_reason



def _member():
    """True for archive members (entries below the top level)."""
    return F.size("entry_order") > 0


def flag_unsafe_paths(entries: DataFrame) -> DataFrame:
    """``is_unsafe`` for every archive member name (loose files and archives are not judged)."""
    return entries.where(_member() & F.col("entry_name").isNotNull()).select(
        "source_path", "entry_order", "entry_name", is_unsafe_path(F.col("entry_name")).alias("is_unsafe")
    )


def filter_relevant(entries: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Relevance verdict of every entry except top-level archives; ``reason`` null means kept."""
    top_archive = ~_member() & is_archive_name(F.col("source_path"), rules)
    return entries.where(~top_archive).select(
        "source_path", "entry_order",
        file_name(F.col("entry_name")).alias("file_name"),
        relevance_reason(F.col("entry_name"), rules).alias("reason"),
    )


def with_outcome(entries: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Add ``status`` and ``reason`` by the fixed precedence of safety, directory, relevance and archive checks."""
    name = F.col("entry_name")
    err = F.col("error_code")
    reason = relevance_reason(name, rules)
    top_archive = is_archive_name(F.col("source_path"), rules)
    status_reason = (
        F.when(~_member() & top_archive,
               F.when(err.isNotNull(), F.struct(F.lit("error").alias("s"), err.alias("r")))
               .otherwise(F.struct(F.lit("archive").alias("s"), F.lit(None).cast("string").alias("r"))))
        .when(~_member(),
              F.when(reason.isNotNull(), F.struct(F.lit("ignored").alias("s"), reason.alias("r")))
              .otherwise(F.struct(F.lit("resource").alias("s"), F.lit(None).cast("string").alias("r"))))
        .when(is_unsafe_path(name), F.struct(F.lit("error").alias("s"), F.lit("unsafe_path").alias("r")))
        .when(F.col("is_directory"), F.struct(F.lit("directory").alias("s"), F.lit(None).cast("string").alias("r")))
        .when(reason.isNotNull(), F.struct(F.lit("ignored").alias("s"), reason.alias("r")))
        .when(is_archive_name(name, rules),
              F.when(err.isNotNull(), F.struct(F.lit("error").alias("s"), F.lit("corrupt_archive").alias("r")))
              .otherwise(F.struct(F.lit("archive").alias("s"), F.lit(None).cast("string").alias("r"))))
        .when(err == "unreadable_member", F.struct(F.lit("error").alias("s"), F.lit("io_error").alias("r")))
        .when(err.isNotNull(), F.struct(F.lit("error").alias("s"), err.alias("r")))
        .otherwise(F.struct(F.lit("resource").alias("s"), F.lit(None).cast("string").alias("r")))
    )
    return entries.withColumn("_o", status_reason).withColumn("status", F.col("_o.s")).withColumn(
        "reason", F.col("_o.r")).drop("_o")


def classify_entries(entries: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """One outcome per entry: ``(source_path, entry_order, locator, status, reason)``."""
    return with_outcome(entries, rules).select("source_path", "entry_order", "locator", "status", "reason")


def final_outcomes(classified: DataFrame, parsed_status: DataFrame | None = None) -> DataFrame:
    """Run report rows: results, errors and ignored entries; directories and archives drop out.

    ``classified`` carries ``status``/``reason``; when it also carries ``text_status`` a
    resource whose text could not be extracted becomes ``error / parse_failed``.
    """
    df = classified
    failed = F.col("text_status") == "parse_failed" if "text_status" in df.columns else F.lit(False)
    outcome = (
        F.when((F.col("status") == "resource") & failed, F.lit("error"))
        .when(F.col("status") == "resource", F.lit("result"))
        .when(F.col("status").isin("error", "ignored"), F.col("status"))
    )
    code = F.when((F.col("status") == "resource") & failed, F.lit("parse_failed")).when(
        F.col("status") != "resource", F.col("reason"))
    return df.select(
        "source_path", "entry_order", outcome.alias("outcome"), F.col("locator").alias("source"), code.alias("code")
    ).where(F.col("outcome").isNotNull())


def inflated_members(entries: DataFrame, ratio: float = 100, min_bytes: int = 1_000_000) -> DataFrame:
    """Readable, non-directory members inflating to at least ``min_bytes`` and ``ratio`` times their
    stored size (a stored size of 0 always qualifies): the signature of decompression bombs."""
    return entries.where(
        _member() & ~F.col("is_directory") & F.col("inflated_bytes").isNotNull()
        & (F.col("inflated_bytes") >= min_bytes)
        & ((F.col("stored_bytes") == 0) | (F.col("inflated_bytes") >= F.col("stored_bytes") * F.lit(ratio)))
    ).select("source_path", "entry_order", "locator", "stored_bytes", "inflated_bytes")
