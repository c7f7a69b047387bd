"""Streaming extraction: files arriving in the intake are catalogued batch by batch.

Each micro-batch runs the extraction job on its new files and appends their
records and report rows.  A second stream keeps each package's winning source as
state and publishes its records, withdrawing those of a source that lost the package,
which gives the same final catalogue as one batch run for any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.runs import run_extraction
from shelfmark.session import work_dir
from shelfmark.streaming.package_owners import publish_owners, published_records
from shelfmark.streaming.sources import stream_table


def intake_stream(sources: DataFrame, profiles: DataFrame, out_dir: str):
    """Start the stream over intake rows ``(source_path, length, content)``; returns the query.

    Each micro-batch writes its outputs to its own folder, overwriting it, so a batch that
    is replayed after a restart replaces its earlier partial output instead of adding to it.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        run_extraction(batch.sparkSession, batch, None, f"{out_dir}/batches/batch={batch_id}", profiles=profiles)

    return (sources.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def catalog_stream_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Manifest records of every package after the stream has catalogued every intake file.

    A micro-batch takes ``files_per_batch`` files of the table where that is given, else files up to a size.
    """
    out_dir = out_dir or work_dir(spark, "intake-stream")
    from shelfmark.plans.language_jobs import fitted_profiles

    profiles = fitted_profiles(spark, tables_dir)
    sources = stream_table(spark, tables_dir, "source_files", max_files=files_per_batch).select(
        "source_path", "length", "content")
    intake_stream(sources, profiles, out_dir).awaitTermination()
    publish_owners(spark, out_dir)
    return published_records(spark, out_dir)
