"""Exact deduplication with keyed streaming state on disk.

Documents arrive as a stream of (digest, document id, locator of the content).  A keyed state
that never expires holds, per digest, how often the text came and which document stays; it lives
in RocksDB on the executors' disks and is checkpointed to shared storage, so a restarted or later
run goes on where the last one ended.  A hit on the digest is only a candidate: the full texts
are compared, and texts that merely share a digest are grouped by their bytes instead.  The text of
a document from an earlier run is read from the file that its locator names; should its digest clash
with another text, the run fails, since the state holds one group for both.

Defined results: null counts as the empty text; of equal texts the largest ``doc_id`` stays;
rows that repeat a document id and text count each and stay or go together; a null id stays only
if no row of its text has one.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfmark.session import materialize, work_dir
from shelfmark.sources.tables import is_folder

_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def remember(spark: SparkSession, arrivals: str, schema: StructType, state_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """Run the files of ``arrivals`` that are new through the state; return all it now holds.

    Rows: ``digest``, ``keep_id``, ``locator`` (of the document that stays) and ``group_size``.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # many small stores
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    stream = session.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(arrivals)
    held = stream.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("kept"), F.count("*").alias("group_size"))

    def log(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_dir}/changes/batch={batch}")

    query = held.writeStream.outputMode("update").foreachBatch(log).option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    changes = StructType().add("digest", "string").add("kept", StructType().add("doc_id", schema["doc_id"].dataType).add("locator", "string")).add("group_size", "long")
    last = spark.read.schema(changes).parquet(f"{state_dir}/changes").groupBy("digest").agg(F.max(F.struct("group_size", "kept")).alias("last"))
    return last.select("digest", F.col("last.kept.doc_id").alias("keep_id"), F.col("last.kept.locator").alias("locator"), F.col("last.group_size").alias("group_size"))


@contextmanager
def _bloom_filters(spark: SparkSession, keys: int) -> Iterator[None]:
    """Let Spark drop rows without a partner before a join shuffles them, by a Bloom filter for so many keys.

    Spark bounds the filter (8 MB unless set otherwise); with too many keys for that it lets more rows through.
    """
    wanted = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": str(2**62),
              "expectedNumItems": str(max(keys, 1)), "numBits": str(16 * max(keys, 1))}
    wanted = {f"spark.sql.optimizer.runtime.bloomFilter.{name}": value for name, value in wanted.items()}
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _earlier_texts(spark: SparkSession, kept: DataFrame) -> DataFrame | None:
    """Texts of documents that earlier runs kept, from the files that hold them."""
    files = [r["locator"] for r in kept.where("locator != ''").select("locator").distinct().collect()]  # a name per file
    if not files:
        return None
    texts = spark.read.parquet(*map(unquote, files)).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(kept.select(F.col("keep_id").alias("doc_id")).distinct(), "doc_id", "left_semi")


def duplicate_groups(docs: DataFrame, state_dir: str | None = None, digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    With the ``state_dir`` of earlier runs, groups go on where those ended: their documents count in
    ``group_size`` and can be the one that stays.
    """
    spark = docs.sparkSession
    again = state_dir is not None and is_folder(spark, f"{state_dir}/arrivals")
    state_dir = state_dir or work_dir(spark, "dedup-state")
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    seen = materialize(whole.select("doc_id", digest(F.col("text")).alias("digest"), F.input_file_name().alias("locator")), "arrivals")
    seen.write.mode("append").parquet(f"{state_dir}/arrivals")  # the stream takes what is new there
    held = materialize(remember(spark, f"{state_dir}/arrivals", seen.schema, state_dir, files_per_batch), "dedup-groups")
    found = materialize(seen.select("doc_id", "digest").join(held.drop("locator"), "digest"), "dedup-rows")

    # Full bytes of every hit against those of the document that stays.
    hits = materialize(found.where("group_size > 1").withColumnRenamed("doc_id", "id").distinct(), "dedup-hits")
    with _bloom_filters(spark, hits.count()):
        # The hash is a key that is never null, and Spark only filters by tables under a condition, so it stands here again.
        same_id = (F.xxhash64("doc_id") == F.xxhash64("id")) & F.col("doc_id").eqNullSafe(F.col("id"))
        texts = whole.join(hits.where("group_size > 1"), same_id).select("id", "digest", "keep_id", "text")
        texts = materialize(texts.where(digest(F.col("text")) == F.col("digest")), "dedup-texts")
    stay = materialize(texts.where(F.col("id").eqNullSafe(F.col("keep_id"))).select("digest", F.col("text").alias("kept_text")).dropDuplicates(["digest"]), "dedup-kept")
    if again:
        away = held.join(hits.select("digest").distinct(), "digest", "left_semi").join(stay, "digest", "left_anti")
        old = _earlier_texts(spark, away)
        if old is not None:
            old = old.select(digest(F.col("text")).alias("digest"), F.col("text").alias("old_text"))
            if not texts.join(old, "digest").where("text != old_text").isEmpty():
                raise ValueError("a digest of an earlier run clashes with another text")
    clash = materialize(texts.join(stay, "digest").where("text != kept_text").select("digest"), "dedup-clashes").distinct()
    if clash.isEmpty():
        groups = found
    else:
        odd = whole.withColumn("digest", digest(F.col("text"))).join(clash, "digest", "left_semi")
        by_bytes = odd.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        odd = odd.join(by_bytes, ["digest", "text"]).select("digest", "doc_id", "keep_id", "group_size")
        groups = found.join(clash, "digest", "left_anti").unionByName(odd)
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
