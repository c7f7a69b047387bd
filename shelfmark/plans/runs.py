"""Whole extraction runs: from an intake table or from scan requests, and resuming a stopped run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.config import DEFAULT_RULES, CatalogRules
from shelfmark.operators import records
from shelfmark.plans.extraction import Extraction, write_outcome_tables
from shelfmark.session import materialize, work_dir
from shelfmark.sources import folders, intake, manifests
from shelfmark.sources.tables import is_folder, read_table

# Reference SQL (DuckDB): intake files the newest logged run has not finished.
UNFINISHED_SOURCES_SQL = """
WITH run AS (SELECT max(run_id) AS run_id FROM run_events),
ev AS (
  SELECT DISTINCT e.source_path, lower(trim(e.event)) AS event, e.logged_at, e.detail
  FROM run_events e, run
  WHERE e.run_id = run.run_id AND e.source_path IN (SELECT source_path FROM source_files)),
ranked AS (
  SELECT source_path, event,
         row_number() OVER (PARTITION BY source_path ORDER BY logged_at DESC,
           CASE event WHEN 'finished' THEN 3 WHEN 'failed' THEN 2 ELSE 1 END DESC) AS rn
  FROM ev),
per AS (
  SELECT source_path, bool_or(event = 'finished') AS done,
         count(DISTINCT CASE WHEN event = 'started' THEN logged_at END) AS attempts
  FROM ev GROUP BY source_path)
SELECT s.source_path, r.event AS last_event, coalesce(p.attempts, 0) AS attempts
FROM source_files s
LEFT JOIN per p ON p.source_path = s.source_path
LEFT JOIN ranked r ON r.source_path = s.source_path AND r.rn = 1
WHERE NOT coalesce(p.done, false)
"""



@dataclass
class CatalogRun:
    """Outputs of one extraction run."""

    packages: DataFrame
    resources: DataFrame
    outcomes: DataFrame
    summary: DataFrame


def run_extraction(spark: SparkSession, sources: DataFrame, samples: DataFrame | None, out_dir: str | None = None,
                   rules: CatalogRules = DEFAULT_RULES, mode: str = "overwrite",
                   profiles: DataFrame | None = None) -> CatalogRun:
    """Catalogue ``sources``: entries are computed once, then every output is derived.

    With ``out_dir`` the run writes ``results``, ``errors``, ``ignored``, ``summary``,
    ``resources`` and the manifest as JSON Lines (``manifest``, one record per line;
    ``packages`` holds the same rows: package id, entry order and record, with one empty row
    per package without records).
    """
    ex = Extraction(spark, rules=rules, sources=sources, samples=samples, profiles=profiles).materialize()
    if out_dir is not None and mode == "overwrite":
        # The output table doubles as the stage the later outputs read.
        ex.resources.write.mode(mode).parquet(f"{out_dir}/resources")
        resources = spark.read.parquet(f"{out_dir}/resources")
    else:
        resources = materialize(ex.resources, "resources")
        if out_dir is not None:
            resources.write.mode(mode).parquet(f"{out_dir}/resources")
    outcome_rows = materialize(ex.outcome_rows, "outcomes")
    # Summary and packages need no more of the sources; staged, the intake isn't read again for each of them.
    paths = materialize(ex.sources.select("source_path"), "source-paths")
    summary = records.summarize_sources(paths, outcome_rows)
    packages = records.manifest_records(paths, resources)
    if out_dir is not None:
        write_outcome_tables(outcome_rows, out_dir, mode)
        summary.write.mode(mode).parquet(f"{out_dir}/summary")
        manifests.write_manifest_lines(packages, f"{out_dir}/manifest", mode)
    return CatalogRun(packages, resources, outcome_rows, summary)


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfmark.plans.language_jobs import fitted_profiles

    return fitted_profiles(spark, tables_dir)


def catalog_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole extraction job over ``source_files``; returns the manifest records of every package.

    Results, errors, ignored entries, the per-source summary, the records and the manifest
    (JSON Lines) are written under ``out_dir`` (default: a new folder under the session's
    checkpoint folder).
    """
    run = run_extraction(
        spark, read_table(spark, tables_dir, "source_files", "source_path", "length", "content"),
        None, out_dir or work_dir(spark, "catalog"), profiles=_profiles(spark, tables_dir))
    return run.packages


def catalog_folders(spark: SparkSession, paths: list[str], out_dir: str | None = None,
                    profiles: DataFrame | None = None, samples: DataFrame | None = None) -> DataFrame:
    """Catalogue the stored files that ``paths`` name: files, or folders with the files directly in them.

    Writes what :func:`catalog_sources` writes and returns the per-source summary with each file's ``length``.
    Archives are opened where they lie and can be of any size.
    """
    files = materialize(folders.read_files(spark, paths, in_place=DEFAULT_RULES.archive_extensions), "intake")
    run = run_extraction(spark, files.select("source_path", "length", "content", "stored"), samples, out_dir or work_dir(spark, "catalog"), profiles=profiles)
    return files.select("source_path", "length").join(run.summary, "source_path")


def catalog_scan_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalogue exactly the requested paths; missing paths and folders become report rows.

    Returns the run report: routing rows of missing paths (error / not_found) and folders
    (ignored / source_is_directory), then the extraction's own outcome rows.
    """
    out_dir = out_dir or work_dir(spark, "scan-requests")
    req = read_table(spark, tables_dir, "scan_requests")
    files = read_table(spark, tables_dir, "source_files", "source_path", "length", "content")
    routed = intake.route_sources(req, files.select("source_path"))
    wanted = routed.where(F.col("kind").isin("archive", "file")).select(F.col("path").alias("source_path"))
    sources = files.join(wanted.distinct(), "source_path", "left_semi")
    run = run_extraction(spark, sources, None, out_dir, profiles=_profiles(spark, tables_dir))
    routing = routed.where(F.col("status") != "source").select(
        F.col("path").alias("source_path"), F.array().cast("array<int>").alias("entry_order"),
        F.col("status").alias("outcome"), F.col("path").alias("source"), F.col("reason").alias("code")).distinct()
    write_outcome_tables(routing, out_dir, mode="append")
    return routing.unionByName(run.outcomes)


def _normalized_events(events: DataFrame) -> DataFrame:
    return events.select("run_id", "source_path", F.lower(F.trim("event")).alias("event"), "logged_at", "detail")


def _events(spark: SparkSession, tables_dir: str, out_dir: str | None) -> DataFrame:
    """The event log, with what earlier resumptions logged in ``out_dir``."""
    events = read_table(spark, tables_dir, "run_events")
    if out_dir and is_folder(spark, f"{out_dir}/run_events"):
        events = events.unionByName(spark.read.parquet(f"{out_dir}/run_events"))
    return events


def unfinished_sources(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Intake files the run has not finished: last logged event and number of start attempts."""
    events = _events(spark, tables_dir, out_dir)
    files = read_table(spark, tables_dir, "source_files", "source_path")
    if run_id is None:
        run_id = events.select(F.max("run_id")).first()[0]
    # Repeated log rows change none of the figures below, and those of unknown files find no partner in the join.
    ev = _normalized_events(events.where(F.col("run_id") == run_id))
    # On equal times a failure counts as later than a start.
    prio = F.when(F.col("event") == "finished", 3).when(F.col("event") == "failed", 2).otherwise(1)
    per = ev.groupBy("source_path").agg(
        F.max(F.col("event") == "finished").alias("_done"),
        F.max_by("event", F.struct("logged_at", prio)).alias("last_event"),
        F.count_distinct(F.when(F.col("event") == "started", F.col("logged_at"))).alias("attempts"),
    )
    return files.join(per, "source_path", "left").where(~F.coalesce("_done", F.lit(False))).select(
        "source_path", "last_event", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))


def resume_run(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int | None = None,
               rules: CatalogRules = DEFAULT_RULES, pending: DataFrame | None = None) -> DataFrame:
    """Process only the unfinished sources of a run, append their outputs and log their events.

    Finished sources are never reprocessed, so their rows are not duplicated.  Returns the
    logged events (``started`` and ``finished`` per resumed source).
    """
    events = read_table(spark, tables_dir, "run_events")
    if run_id is None:
        run_id = events.select(F.max("run_id")).first()[0]
    if pending is None:
        pending = materialize(unfinished_sources(spark, tables_dir, run_id, out_dir), "pending")
    files = read_table(spark, tables_dir, "source_files", "source_path", "length", "content")
    sources = files.join(pending.select("source_path"), "source_path", "left_semi")
    started = sources.select(F.lit(run_id).cast("long").alias("run_id"), "source_path",
                             F.lit("started").alias("event"), F.current_timestamp().alias("logged_at"),
                             F.lit("retry").alias("detail"))
    started.write.mode("append").parquet(f"{out_dir}/run_events")
    run = run_extraction(spark, sources, None, out_dir, rules, mode="append", profiles=_profiles(spark, tables_dir))
    finished = run.summary.select(F.lit(run_id).cast("long").alias("run_id"), "source_path",
                                  F.lit("finished").alias("event"), F.current_timestamp().alias("logged_at"),
                                  F.lit(None).cast("string").alias("detail"))
    finished.write.mode("append").parquet(f"{out_dir}/run_events")
    return spark.read.parquet(f"{out_dir}/run_events")


def resume_extraction_run(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Restart a stopped run: list its unfinished intake files and process only those.

    The listing is returned; the resumed sources' outputs are appended under ``out_dir``
    (the stopped run's output folder; default a new folder under the checkpoint folder)
    together with their ``started`` and ``finished`` events.
    """
    out_dir = out_dir or work_dir(spark, "resume")
    listing = materialize(unfinished_sources(spark, tables_dir, run_id, out_dir), "pending")
    resume_run(spark, tables_dir, out_dir, run_id, pending=listing)
    return listing
