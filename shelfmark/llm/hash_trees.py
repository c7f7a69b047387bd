"""A manifest of a dataset as hash trees, with a witness for every row.

Rows are the leaves of one tree per group, in order; the groups' roots are the leaves of a last tree,
whose root stands for the whole dataset.  ``FANOUT`` consecutive nodes become one parent, a last run
of fewer too.

Trees grow by appends.  A row gets a partial witness when it is appended; each time the run that its
subtree stands in is complete, the witness is extended by the digests beside it.  Aligned blocks of
``FANOUT ** LEVELS`` rows grow on their own, all over the cluster, and their roots are further appends
to the tree above, whose witnesses extend those below.  So no task holds more than a block, whatever
the size of a group.

A witness lists, from the leaf to the root, what is hashed before and after the row's own digest, so
``fold`` gives the root back if and only if leaf and witness are as they were.

Defined results: null is a group of its own and comes first; rows with equal keys are ordered by
their digest; repeated rows are leaves each; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import materialize, ship_package

#: Nodes under a parent, and levels that one task grows.
FANOUT, LEVELS = 8, 4
WITNESS = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each led by its length, so that no two rows read alike."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def fold(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


class OpenTree:
    """A tree that grows by appends and keeps the witness of every leaf."""

    def __init__(self) -> None:
        #: Per level, the nodes of the run that is still open: digest and witnesses of the leaves below.
        self.runs: list[list[tuple[str, list[list]]]] = []
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, [self.witnesses[-1]])

    def _add(self, level: int, digest: str, below: list[list]) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((digest, below))
        if len(self.runs[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1 :]))
            for witness in below:
                witness.append(step)
        self._add(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(), [w for _, below in run for w in below])

    def close(self, levels: int | None = None) -> str:
        """Complete the last runs up to a level, or until a single node is left, and return its digest."""
        level = 0
        while level != levels and (levels is not None or len(self.runs[level]) != 1 or any(self.runs[level + 1 :])):
            if self.runs[level]:
                self._complete(level)
            level += 1
        return self.runs[level][0][0]


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their tree (from 0) and its ``leaves``; no tree is gathered anywhere."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = materialize(ordered.withColumn("line", F.monotonically_increasing_id()), "leaves")
    ordered = ordered.withColumn("part", F.shiftright("line", 33))
    # One row per tree and partition says how many of the tree's leaves come before.
    tree = Window.partitionBy("tree")
    runs = ordered.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n")).select(
        F.col("tree").alias("of"), F.col("part").alias("in"), F.sum("n").over(tree).alias("leaves"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    placed = ordered.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return placed.withColumn("place", F.col("line") + F.col("shift")).drop("of", "in", "shift", "part", "line")


def _grown(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, leaves, digest and others) with the ``root`` of their tree and their ``witness``."""
    size = FANOUT**LEVELS

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = OpenTree()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        root = tree.close(None if block["leaves"][0].as_py() <= size else LEVELS)
        steps = [[{"before": b, "after": a} for b, a in w] for w in tree.witnesses]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return block.append_column("root", pa.array([root] * len(block))).append_column("witness", pa.array(steps, kind))

    blocks = nodes.withColumn("block", F.expr(f"place DIV {size}"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema.fields)
    grown = materialize(blocks.groupBy("tree", "block").applyInArrow(grow, f"{schema}, root string, witness {WITNESS}"), "subtrees")
    tops = grown.where((F.col("place") % size == 0) & (F.col("leaves") > size)).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / size).alias("leaves"), F.col("root").alias("digest"))
    if tops.isEmpty():
        return grown.drop("block")
    above = _grown(tops).select(F.col("tree").alias("of"), F.col("place").alias("at"), F.col("root").alias("top"), F.col("witness").alias("rest"))
    joined = grown.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left")
    rest = F.coalesce("rest", F.array().cast(WITNESS))
    return joined.withColumn("root", F.coalesce("top", "root")).withColumn("witness", F.concat("witness", rest)).drop("block", "of", "at", "top", "rest")


def dataset_manifest(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the dataset's ``root`` and their ``witness``.

    ``leaf`` names the column with the rows' digests (see ``leaf_digest``).
    """
    ship_package(rows.sparkSession)
    packed = rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("row"))
    leaves = _grown(_numbered(packed, ["key", "digest"])).select("tree", "row", F.col("root").alias("subroot"), "witness")
    groups = leaves.groupBy("tree").agg(F.first("subroot").alias("digest")).select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest")
    tops = _grown(_numbered(groups, ["key"])).select(F.col("key").alias("of"), "root", F.col("witness").alias("rest"))
    return leaves.join(tops, F.col("tree").eqNullSafe(F.col("of"))).select("row.*", "subroot", "root", F.concat("witness", "rest").alias("witness"))
