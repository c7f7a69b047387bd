"""Which source each package's records come from, as keyed state of a stream.

The greatest path wins a package.  The state holds the winning path of every package; a row leaves
the stream only when that changes, so a later source that takes a package over withdraws the records
of the earlier one, and packages that no new file touches cause no work.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from shelfmark.operators import records
from shelfmark.session import ship_package
from shelfmark.streaming.state import write_changes

_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGE = "package_id string, source_path string, replaces string, run int"


class PackageOwner(StatefulProcessor):
    """Keeps a package's greatest source path; yields the package when a greater one arrives."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._owner = handle.getValueState("owner", "source_path string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self._owner.get()[0] if self._owner.exists() else None
        # Python compares strings by code point, as Spark does.
        path, run = max((r["source_path"], r["run"]) for r in rows)
        if before is None or path > before:
            self._owner.update((path,))
            yield Row(package_id=key[0], source_path=path, replaces=before, run=run)

    def close(self) -> None:
        pass


def publish_owners(spark: SparkSession, out_dir: str) -> None:
    """Follow the extraction batches in ``out_dir``; publish the records of every package that changes hands.

    Each micro-batch writes ``owners/changes`` (the package, its new source, the one it replaces) and
    ``owners/records`` with the new source's records, which it reads from the batch that opened it.
    """
    ship_package(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # many small stores
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    run = F.regexp_extract("_metadata.file_path", "/batch=([0-9]+)/", 1).cast("int")
    opened = session.readStream.schema("source_path string, package_id string").parquet(f"{out_dir}/batches/*/summary")
    changed = opened.select("source_path", "package_id", run.alias("run")).groupBy("package_id").transformWithState(
        PackageOwner(), CHANGE, "Update", "None")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, f"{out_dir}/owners")
        owners = spark.read.schema(CHANGE).parquet(f"{out_dir}/owners/changes/batch={batch_id}")
        runs = [r["run"] for r in owners.select("run").distinct().collect()]  # a number per extraction batch
        if runs:
            found = spark.read.parquet(*[f"{out_dir}/batches/batch={n}/resources" for n in runs])
            found = found.join(owners.select("source_path"), "source_path", "left_semi")
            records.manifest_records(owners, found).write.mode("overwrite").parquet(f"{out_dir}/owners/records/batch={batch_id}")

    (changed.writeStream.outputMode("update").foreachBatch(publish)
     .option("checkpointLocation", f"{out_dir}/owners/checkpoint").trigger(availableNow=True).start().awaitTermination())


def published_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Manifest records of every package's present source; those it replaced are left out."""
    changes = spark.read.parquet(f"{out_dir}/owners/changes")
    last = changes.groupBy("package_id").agg(F.max("batch").alias("batch"))
    found = spark.read.parquet(f"{out_dir}/owners/records")
    return found.join(last, ["package_id", "batch"], "left_semi").select("package_id", "entry_order", "record")
