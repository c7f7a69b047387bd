"""Continuous dataset upserts as manifests arrive.

The stream keeps, per package id, the package entry of the latest manifest (the same
replacement rule as the batch job) as a Structured Streaming aggregation whose state
Spark keeps under the query checkpoint.  In update mode each micro-batch emits only the
packages it changed, stored by batch.  Malformed manifests go to a quarantine
table through a second query with a file sink and do not stop the stream.  The merged
datasets are the batch merge of the snapshot with the latest package entries, so the
result equals one batch merge over all well-formed manifests, and a manifest that arrives
twice changes nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import catalog
from shelfmark.session import work_dir
from shelfmark.sources import manifests
from shelfmark.sources.tables import read_table
from shelfmark.streaming.sources import stream_table
from shelfmark.streaming.state import latest_rows, write_changes


def manifest_upsert_stream(docs: DataFrame, state_dir: str):
    """Start the upsert stream over manifest rows; returns the query."""
    latest = catalog.latest_packages(catalog.package_rows(manifests.parse_bodies(docs)))
    return (latest.writeStream.outputMode("update").foreachBatch(partial(write_changes, state_dir=state_dir))
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).start())


def quarantine_stream(docs: DataFrame, state_dir: str):
    """Start the stream that stores malformed manifests; returns the query."""
    bad = manifests.parse_bodies(docs).where(F.col("malformed")).select("manifest_id", "body")
    return (bad.writeStream.format("parquet").option("path", f"{state_dir}/quarantine")
            .option("checkpointLocation", f"{state_dir}/quarantine-checkpoint")
            .trigger(availableNow=True).start())


def stream_manifest_upserts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merged datasets after the stream has consumed every stored manifest."""
    state_dir = state_dir or work_dir(spark, "manifest-upserts")
    docs = stream_table(spark, tables_dir, "manifest_docs").select("manifest_id", "body")
    for query in (manifest_upsert_stream(docs, state_dir), quarantine_stream(docs, state_dir)):
        query.awaitTermination()
    latest = latest_rows(spark, state_dir, ["package_id"])
    if latest is None:
        empty = read_table(spark, tables_dir, "manifest_docs", "manifest_id", "body").where(F.lit(False))
        latest = catalog.latest_packages(catalog.package_rows(manifests.parse_bodies(empty)))
    return catalog.merge_datasets(read_table(spark, tables_dir, "portal_datasets"),
                                  catalog.datasets_of_packages(latest))
