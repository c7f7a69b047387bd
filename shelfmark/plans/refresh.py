"""Keeping a catalogue up to date: only new, changed and removed intake files cause work.

A catalogue folder holds one subfolder per run in each of its tables: the packages the run touched
(with the source that now wins them, or null when none is left), their records, the outcomes and
counts of the files it opened, and its events.  Nothing is rewritten; :func:`read_catalog` reduces
the runs to the last state of every package and file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.paths import package_id
from shelfmark.plans.runs import run_extraction
from shelfmark.session import materialize, work_dir
from shelfmark.sources.tables import is_folder, read_table


@dataclass
class Catalog:
    """The present state of a catalogue folder."""

    packages: DataFrame  # package_id, source_path
    records: DataFrame
    outcomes: DataFrame
    summary: DataFrame


def source_changes(files: DataFrame, events: DataFrame) -> DataFrame:
    """Every intake file known now or finished before: ``source_path``, ``cause``, ``last_finished``.

    ``cause`` is ``new`` (never finished), ``changed`` (modified after it was last finished),
    ``removed`` (finished once, gone now) or null for a file that is up to date.
    """
    done = events.where(F.lower(F.trim("event")) == "finished").groupBy("source_path").agg(
        F.max("logged_at").alias("last_finished"))
    both = files.select("source_path", "modified", F.lit(True).alias("_here")).join(done, "source_path", "full_outer")
    cause = (
        F.when(F.col("_here").isNull(), F.lit("removed")).when(F.col("last_finished").isNull(), F.lit("new"))
        .when(F.col("modified") > F.col("last_finished"), F.lit("changed"))
    )
    return both.select("source_path", cause.alias("cause"), "last_finished")


def touched_packages(changes: DataFrame) -> DataFrame:
    """Packages whose records must be written anew: ``package_id`` and the ``source_path`` that wins now.

    The greatest path wins a package.  It is touched when that file is new or changed, or when the
    file that won it before is gone; ``source_path`` is null when no file is left.
    """
    here = ~F.col("cause").eqNullSafe("removed")
    last = changes.groupBy(package_id(F.col("source_path")).alias("package_id")).agg(
        F.max(F.when(here, F.struct("source_path", F.coalesce("cause", F.lit("")).alias("cause")))).alias("now"),
        F.max(F.when(F.col("last_finished").isNotNull(), F.col("source_path"))).alias("before"))
    touched = F.col("now").isNull() | (F.col("now.cause") != "") | (F.col("now.source_path") != F.col("before"))
    return last.where(touched).select("package_id", F.col("now.source_path").alias("source_path"))


def read_catalog(spark: SparkSession, catalog_dir: str) -> Catalog:
    """The catalogue that the runs in ``catalog_dir`` add up to."""
    table = {name: spark.read.parquet(f"{catalog_dir}/{name}") for name in ("packages", "records", "outcomes", "summary")}

    def latest(name: str, key: str) -> DataFrame:
        return table[name].groupBy(key).agg(F.max("run").alias("run"))

    packages = table["packages"].join(latest("packages", "package_id"), ["package_id", "run"], "left_semi").where("source_path IS NOT NULL")
    sources = table["summary"].join(latest("summary", "source_path"), ["source_path", "run"], "left_semi").where("resources IS NOT NULL")
    return Catalog(packages.drop("run"), table["records"].join(packages, ["package_id", "run"], "left_semi").drop("run"),
                   table["outcomes"].join(sources, ["source_path", "run"], "left_semi").drop("run"), sources.drop("run"))


def refresh(spark: SparkSession, files: DataFrame, events: DataFrame, catalog_dir: str, profiles: DataFrame | None = None,
            samples: DataFrame | None = None) -> DataFrame:
    """Bring the catalogue in ``catalog_dir`` up to date with ``files``; one row per file that caused work.

    ``events`` is the log of the runs that the catalogue comes from; what earlier refreshes logged in
    the folder counts too.  A file that is up to date is opened only if it takes over a package.
    """
    if is_folder(spark, f"{catalog_dir}/events"):
        events = events.unionByName(spark.read.parquet(f"{catalog_dir}/events").drop("run"))
    start = events.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("run"), F.current_timestamp().alias("now")).first()
    run = start["run"] + 1

    def write(name: str, table: DataFrame) -> None:
        table.write.mode("overwrite").parquet(f"{catalog_dir}/{name}/run={run}")

    changes = materialize(source_changes(files, events), "changes")
    touched = materialize(touched_packages(changes), "touched")
    work = changes.where(F.col("cause").isin("new", "changed"))
    opened = files.join(work.select("source_path").union(touched.select("source_path")).distinct(), "source_path", "left_semi")

    def log(event: str) -> DataFrame:
        # The time is that of the listing: a file modified while the run reads it is changed for the next one.
        return work.select(F.lit(run).cast("long").alias("run_id"), "source_path", F.lit(event).alias("event"),
                           F.lit(start["now"]).alias("logged_at"), F.lit(None).cast("string").alias("detail"))

    write("events", log("started"))
    done = run_extraction(spark, opened.select("source_path", "length", "content"), samples, profiles=profiles)
    write("records", done.resources.join(touched, ["package_id", "source_path"], "left_semi"))
    write("outcomes", done.outcomes)
    gone = changes.where("cause = 'removed'").select("source_path")
    write("summary", done.summary.unionByName(gone, allowMissingColumns=True))
    write("packages", touched)
    write("events", log("started").unionByName(log("finished")))
    counts = done.summary.select("source_path", "resources", "errors", "ignored")
    return changes.where("cause IS NOT NULL").join(counts, "source_path", "left").select(
        "source_path", "cause", "last_finished", "resources", "errors", "ignored")


def refresh_changed_sources(spark: SparkSession, tables_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Nightly refresh of the catalogue in ``catalog_dir`` (default: a new folder, which gets the changes alone)."""
    from shelfmark.plans.language_jobs import fitted_profiles

    files = read_table(spark, tables_dir, "source_files")
    return refresh(spark, files, read_table(spark, tables_dir, "run_events"), catalog_dir or work_dir(spark, "refresh"),
                   fitted_profiles(spark, tables_dir))
