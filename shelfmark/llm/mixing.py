"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: target words over the source's
words.  The expected copies are summed up along the source, a random offset is added, and the
document is emitted once for every whole number that its stretch of the sum crosses.  Documents
are lined up by size, so the words taken stay within about one document of the target.

Defined results: null text has size 0; a null source is a source of its own, last in order; a
source without words has target 0; repeated rows are sampled one by one; an empty table gives an
empty result.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import materialize

#: No source is repeated more often than this.
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = MOST_COPIES) -> DataFrame:
    """Target words per source from (source, source_size): a share of all words by weight.

    Weights go to the sources in order of their names, repeating.  A target stops at ``most``
    times its source's words and the rest is shared again by weight.  The level at which all
    words are shared is the largest that any set of stopped sources leaves to the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).cast("double").alias("cap"))
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before("cap")) / (F.sum("weight").over(everything) - before("weight"))
    levels = ranked.withColumn("level", level)
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", F.greatest(target, F.lit(0.0)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 11, whole: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    With ``whole``, the column ``document`` holds the document's row, so no id has to lead back to it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    document = [F.struct(*docs.columns).alias("document")] if whole else []
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *document)
    # Rows sorted over all partitions; a row's number there tells its partition and its place in it.
    lined = sized.repartitionByRange(parts, "source", "size", "doc_id").sortWithinPartitions("source", "size", "doc_id")
    lined = materialize(lined.withColumn("row", F.monotonically_increasing_id()), "mix-order")
    part = F.shiftright("row", 33)
    stretch = lined.groupBy("source", part.alias("part")).agg(F.count("*").alias("n"), F.min("row").alias("first"), F.sum("size").alias("words"))
    stretch = materialize(stretch, "mix-stretches")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = stretch.select("source", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    targets = source_targets(stretch.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    plan = start.join(targets, start["source"].eqNullSafe(targets["source"])).select(
        start["source"].alias("_source"), F.col("part").alias("_part"), "first", "before", "source_size", "target")
    rows = lined.join(plan, lined["source"].eqNullSafe(plan["_source"]) & (part == plan["_part"]))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    place = F.col("row") - F.col("first") + F.col("before")
    crossed = F.floor((place + 1) * expected + offset) - F.floor(place * expected + offset)
    return rows.select("doc_id", "source", "size", "source_size", "target", crossed.cast("long").alias("copies"), *(["document"] if whole else []))
