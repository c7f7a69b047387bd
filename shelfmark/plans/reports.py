"""Run reports and catalogue analytics over the extraction job's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.formats import bare_mimetype, format_code, is_known_mimetype
from shelfmark.functions.paths import package_id
from shelfmark.operators import archives, outcomes, records
from shelfmark.plans.extraction import Extraction
from shelfmark.sources import intake
from shelfmark.sources.tables import read_table

# Reference SQL (DuckDB): intake files whose package id is shared, and the winner.
PACKAGE_ID_COLLISIONS_SQL = """
WITH ids AS (
  SELECT source_path,
         CASE WHEN regexp_matches(regexp_extract(source_path, '[^/]*$'), '^.+[.][^.]*$')
              THEN regexp_extract(regexp_extract(source_path, '[^/]*$'), '^(.+)[.][^.]*$', 1)
              ELSE regexp_extract(source_path, '[^/]*$') END AS package_id
  FROM source_files),
counted AS (
  SELECT source_path, package_id, count(*) OVER (PARTITION BY package_id) AS sharing,
         source_path = max(source_path) OVER (PARTITION BY package_id) AS winner
  FROM ids)
SELECT source_path, package_id, sharing, winner FROM counted WHERE sharing > 1
"""

# Reference SQL: per requested path, how often and when it was asked for, and its routing.
SCAN_REQUEST_AUDIT_SQL = """
WITH files AS (SELECT DISTINCT source_path FROM source_files),
req AS (
  SELECT request_id, path, requested_at, requested_by,
         CASE WHEN suffix(path, '/') THEN left(path, length(path) - 1) ELSE path END AS folder
  FROM scan_requests),
kinds AS (
  SELECT path, requested_at, requested_by,
         CASE WHEN EXISTS (SELECT 1 FROM files f WHERE f.source_path = req.path)
                   AND suffix(lower(path), '.zip') THEN 'archive'
              WHEN EXISTS (SELECT 1 FROM files f WHERE f.source_path = req.path) THEN 'file'
              WHEN EXISTS (SELECT 1 FROM files f WHERE starts_with(f.source_path, req.folder || '/')) THEN 'directory'
              ELSE 'missing' END AS kind
  FROM req)
SELECT path, count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(DISTINCT requested_by) AS requesters, any_value(kind) AS kind,
       any_value(CASE kind WHEN 'missing' THEN 'not_found' WHEN 'directory' THEN 'source_is_directory' END) AS reason
FROM kinds GROUP BY path
"""



def _winning_records(ex: Extraction) -> DataFrame:
    return records.winning_records(ex.sources, ex.resources)


def resources_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package and format, the number of published records."""
    recs = _winning_records(Extraction(spark, tables_dir))
    return recs.groupBy("package_id", "format").agg(F.count(F.lit(1)).alias("records"))


def top_packages_by_resources(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` packages with the most records (ties by package id)."""
    ex = Extraction(spark, tables_dir)
    pk = records.group_packages(ex.sources, ex.resources).select("package_id", "resource_count")
    top = pk.orderBy(F.desc("resource_count"), F.asc("package_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("resource_count"), F.asc("package_id")))
    return top.select(rank.cast("int").alias("rank"), "package_id", "resource_count")


def date_range_per_package(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package: earliest creation, latest modification and the number of dated records."""
    ex = Extraction(spark, tables_dir)
    winners = records.package_winners(ex.sources)
    agg = ex.resources.groupBy("source_path").agg(
        F.min("created").alias("first_created"), F.max("last_modified").alias("last_modified"),
        F.count("created").alias("dated"))
    return winners.join(agg, "source_path", "left").select(
        "package_id", "first_created", "last_modified", F.coalesce("dated", F.lit(0)).cast("long").alias("dated"))


def creator_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct embedded creators with their record and package counts."""
    recs = _winning_records(Extraction(spark, tables_dir))
    return recs.select("package_id", F.col("extras")["creator"].alias("creator")).where(
        F.col("creator").isNotNull()).groupBy("creator").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("package_id").alias("packages"))


def description_tier_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per format, how many descriptions come from each tier."""
    res = Extraction(spark, tables_dir).resources
    return res.groupBy("format").agg(
        F.count_if(F.col("tier") == 1).alias("tier1"), F.count_if(F.col("tier") == 2).alias("tier2"),
        F.count_if(F.col("tier") == 3).alias("tier3"))


def outcome_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and sources per outcome and reason over the whole intake."""
    rows = Extraction(spark, tables_dir).outcome_rows
    return rows.groupBy("outcome", "code").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("source_path").alias("sources"))


def package_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intake files sharing a package id, with the one that wins it."""
    files = read_table(spark, tables_dir, "source_files", "source_path").select(
        "source_path", package_id(F.col("source_path")).alias("package_id"))
    w = Window.partitionBy("package_id")
    return files.select(
        "source_path", "package_id", F.count(F.lit(1)).over(w).alias("sharing"),
        (F.col("source_path") == F.max("source_path").over(w)).alias("winner"),
    ).where(F.col("sharing") > 1)


def nesting_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level archive: deepest entry, inner archive count and entry count."""
    ex = Extraction(spark, tables_dir)
    from shelfmark.functions.paths import is_archive_name

    cls = ex.classified.where(is_archive_name(F.col("source_path"), ex.rules))
    inner = (F.col("depth") > 0) & ((F.col("status") == "archive") | (F.col("reason") == "corrupt_archive"))
    return cls.groupBy("source_path").agg(
        F.max("depth").cast("int").alias("max_depth"),
        F.count_if(inner).alias("inner_archives"),
        F.count(F.lit(1)).alias("entries"))


def nested_archive_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per nesting level: entries, archives expanded and archives that could not be read."""
    cls = Extraction(spark, tables_dir).classified
    return cls.groupBy(F.col("depth").alias("level")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("status") == "archive").alias("opened"),
        F.count_if(F.col("reason") == "corrupt_archive").alias("corrupt"))


def expansion_ratio_audit(spark: SparkSession, tables_dir: str, ratio: float = 100, min_bytes: int = 1_000_000
                          ) -> DataFrame:
    """Members whose inflated size is far beyond their stored size."""
    return outcomes.inflated_members(Extraction(spark, tables_dir).entries, ratio, min_bytes)


def duplicate_member_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names stored more than once in one archive, with whether their bytes agree."""
    ex = Extraction(spark, tables_dir)
    e = archives.expand_entries(ex.sources, ex.rules, nested=True, keep_archive_bytes=True).where(
        F.col("depth") > 0)
    container = F.regexp_replace(F.col("locator"), r"(?s)!/(?:(?!!/).)*\z", "")
    digest = F.sha1(F.col("content"))
    grouped = e.select(container.alias("container"), F.translate("entry_name", "\\", "/").alias("entry_name"),
                       "entry_order", digest.alias("_d")).groupBy("container", "entry_name").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list("entry_order")).alias("orders"),
        F.count_distinct("_d").alias("_n"),
        F.count_if(F.col("_d").isNull()).alias("_nulls"))
    same = ((F.col("_n") == 1) & (F.col("_nulls") == 0)) | (F.col("_nulls") == F.col("copies"))
    return grouped.where(F.col("copies") > 1).select("container", "entry_name", "copies", "orders",
                                                     same.alias("same_bytes"))


def duplicate_content_locators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource entries with byte-identical content (grouped by SHA-1 and length)."""
    cls = Extraction(spark, tables_dir).classified
    res = cls.where((F.col("status") == "resource") & (F.length("content") > 0)).select(
        F.sha1("content").alias("content_sha1"), F.length("content").cast("long").alias("bytes"), "locator")
    return res.groupBy("content_sha1", "bytes").agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("locator")).alias("locators")).where(
        F.col("copies") > 1).select("content_sha1", "bytes", "copies", "locators")


def unknown_mimetypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mimetypes outside the format table, with their derived code and counts."""
    p = Extraction(spark, tables_dir).parsed
    mt = p.select("source_path", bare_mimetype(F.col("content_type")).alias("mimetype"))
    return mt.where(~F.coalesce(is_known_mimetype(F.col("mimetype")), F.lit(False))).groupBy("mimetype").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("source_path").alias("sources")).select(
        "mimetype", format_code(F.col("mimetype")).alias("format"), "entries", "sources")


def scan_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested path: request count, first and last request, requesters and routing."""
    req = read_table(spark, tables_dir, "scan_requests")
    routed = intake.route_sources(req, read_table(spark, tables_dir, "source_files", "source_path"))
    joined = routed.join(req.select("request_id", "requested_at", "requested_by"), "request_id")
    return joined.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"), F.count_distinct("requested_by").alias("requesters"),
        F.first("kind").alias("kind"), F.first("reason").alias("reason"))


def approx_distinct_contents(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per package: resource entries and an estimate of their distinct contents (HyperLogLog++)."""
    cls = Extraction(spark, tables_dir).classified
    res = cls.where(F.col("status") == "resource").select(
        package_id(F.col("source_path")).alias("package_id"), F.xxhash64("content").alias("_h"))
    agg = res.groupBy("package_id").agg(F.count(F.lit(1)).alias("entries"),
                                        F.approx_count_distinct("_h", rsd).alias("_d"))
    return agg.select("package_id", "entries", F.least("_d", "entries").cast("long").alias("distinct_contents"))


def approx_member_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per format: entries and approximate 50th, 90th and 99th size percentiles (sizes that occur)."""
    parsed = Extraction(spark, tables_dir).parsed
    fmt = format_code(bare_mimetype(F.col("content_type")))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    agg = parsed.groupBy(fmt.alias("format")).agg(F.count(F.lit(1)).alias("entries"), q.alias("_q"))
    return agg.select("format", "entries", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def language_mix_per_package(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package and language URI, the number of records."""
    recs = _winning_records(Extraction(spark, tables_dir))
    return recs.groupBy("package_id", "language_uri").agg(F.count(F.lit(1)).alias("records"))
