"""Resolving manifest locators (``archive!/member!/...``) back to bytes.

Requests are grouped per intake file and split into buckets of bounded size, so
each archive is opened once per bucket by one task and no group grows with the
number of records that point into a hot archive.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.operators.archives import BATCH_BYTES, member_name, open_archive
from shelfmark.session import ship_package

CHAINS_PER_BUCKET = 10_000

RESOLVED_SCHEMA = T.StructType([
    T.StructField("source_path", T.StringType()),
    T.StructField("chain", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("reason", T.StringType()),
    T.StructField("depth", T.IntegerType()),
])


def locator_parts(upload):
    """Struct of the first part (the intake file) and the normalised whole chain."""
    norm = F.translate(upload, "\\", "/")
    return F.struct(F.split(norm, "!/")[0].alias("source_path"), norm.alias("chain"))


class ArchiveResolver:
    """Resolves member chains inside one intake file.

    Only the archives on the way to the last chain stay open, so chains that come in the order of
    their parts open each archive once, and memory holds one path of archives.
    """

    def __init__(self, data: bytes | None):
        self.data = data
        self._containers: dict[tuple, object] = {}

    def _container(self, key: tuple, data: bytes | None):
        if key not in self._containers:
            opened = open_archive(data)
            if opened is None:
                damaged = data is not None and data.startswith(b"PK")
                self._containers[key] = "unreadable_archive" if damaged else "not_archive"
            else:
                zf, members = opened
                index = {}
                for info in members:
                    index[member_name(info).replace("\\", "/")] = info
                self._containers[key] = (zf, index)
        return self._containers[key]

    def resolve(self, chain: str) -> tuple[bytes | None, str | None, int]:
        """Follow ``chain`` (already ``\\`` to ``/``): ``(bytes, reason, steps completed)``."""
        parts = chain.split("!/")[1:]
        self._containers = {key: box for key, box in self._containers.items() if key == tuple(parts[:len(key)])}
        current = self.data
        for depth, part in enumerate(parts):
            box = self._container(tuple(parts[:depth]), current)
            if isinstance(box, str):
                return None, box, depth
            zf, index = box
            info = index.get(part)
            if info is None:
                return None, "missing_member", depth
            if depth + 1 < len(parts) and tuple(parts[:depth + 1]) in self._containers:
                continue  # this inner archive is open already
            try:
                current = zf.read(info)
            except Exception:
                return None, "unreadable_archive", depth
        return current, None, len(parts)


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out_schema = pa.schema([("source_path", pa.string()), ("chain", pa.string()), ("content", pa.binary()),
                            ("reason", pa.string()), ("depth", pa.int32())])
    for batch in batches:
        paths = batch.column("source_path").to_pylist()
        chains = batch.column("chains").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            data = contents[i].as_py()
            rows, size = [], 0
            resolver = ArchiveResolver(data)
            for chain in sorted(chains[i] or [], key=lambda c: c.split("!/")):
                if data is None:
                    rows.append((path, chain, None, "missing_source", 0))
                    continue
                res = resolver.resolve(chain)
                rows.append((path, chain, res[0], res[1], res[2]))
                size += len(res[0] or b"")
                if size >= BATCH_BYTES:
                    yield _to_batch(rows, out_schema)
                    rows, size = [], 0
            if rows:
                yield _to_batch(rows, out_schema)


def resolve_locators(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """``(source_path, chain, content, reason, depth)`` for each distinct requested chain.

    ``requests`` holds ``source_path`` and ``chain``; ``sources`` holds ``source_path``
    and ``content``.  A chain whose first part is no intake file gets ``missing_source``.  If
    ``sources`` is a table of :func:`store_by_path`, the requests travel to its buckets and the
    archives stay where they are.
    """
    ship_package(sources.sparkSession)
    pairs = requests.select("source_path", "chain").distinct()
    sizes = pairs.groupBy("source_path").agg(F.count(F.lit(1)).alias("_n"))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(CHAINS_PER_BUCKET)))
    grouped = (
        pairs.join(sizes, "source_path")
        .withColumn("_b", F.pmod(F.xxhash64("chain"), buckets))
        .groupBy("source_path", "_b").agg(F.collect_list("chain").alias("chains"))
    )
    # The hash table holds the requests, so the archives' bytes are neither sorted nor held.
    with_bytes = grouped.hint("shuffle_hash").join(sources.select("source_path", "content"), "source_path", "left")
    return with_bytes.select("source_path", "chains", "content").mapInArrow(_resolve_batches, RESOLVED_SCHEMA)


def store_by_path(sources: DataFrame, table: str, buckets: int, folder: str | None = None) -> DataFrame:
    """Store intake files as a table bucketed by ``source_path``: one shuffle now, none in later fetches.

    Choose ``buckets`` so that one holds no more bytes than a task should read.  A table of that name
    must not exist yet.  Its files go to ``folder``, else to the warehouse.
    """
    spark = sources.sparkSession
    place = {"path": folder} if folder else {}
    sources.repartition(buckets, "source_path").write.format("parquet").bucketBy(buckets, "source_path").options(**place).saveAsTable(table)
    return spark.table(table)


def fetch_records(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Records with ``upload`` plus ``content``, ``reason`` and ``depth`` of their resolution."""
    keyed = records.withColumn("_loc", locator_parts(F.col("upload"))).withColumn(
        "source_path", F.col("_loc.source_path")).withColumn("chain", F.col("_loc.chain")).drop("_loc")
    resolved = resolve_locators(keyed, sources)
    return keyed.join(resolved, ["source_path", "chain"], "left")
