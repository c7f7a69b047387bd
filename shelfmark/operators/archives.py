"""Expansion of intake files and (nested) ZIP archives into entries.

One Python generator per partition walks each archive depth first and yields
Arrow batches bounded by bytes, so an archive of any member count streams
through the task.  Inner archives beyond a per-task byte budget are left to the
next level, which spreads them over all tasks.  Everything after expansion is a
built-in Spark plan.
"""

from __future__ import annotations

import io
import zipfile
from functools import partial
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.config import DEFAULT_RULES, CatalogRules
from shelfmark.functions import pyrules
from shelfmark.functions.paths import is_archive_name
from shelfmark.schemas import ENTRY_SCHEMA
from shelfmark.session import materialize, ship_package, spread
from shelfmark.sources.folders import StoredFile

BATCH_BYTES = 32 * 1024 * 1024
BATCH_ROWS = 2048
#: Read at once from an archive that is opened where it lies.
READ_AHEAD = 1024 * 1024
#: A cell holds less than this; a longer member can't become a row with bytes.
CELL_BYTES = 2**31 - 1024

_ARROW_SCHEMA = pa.schema([
    ("source_path", pa.string()),
    ("entry_order", pa.list_(pa.int32())),
    ("depth", pa.int32()),
    ("entry_name", pa.string()),
    ("locator", pa.string()),
    ("is_directory", pa.bool_()),
    ("content", pa.binary()),
    ("error_code", pa.string()),
    ("stored_bytes", pa.int64()),
    ("inflated_bytes", pa.int64()),
])


def member_name(info: zipfile.ZipInfo) -> str:
    """Stored name: UTF-8 when flagged or valid, else CP437."""
    name = info.orig_filename
    if info.flag_bits & 0x800:
        return name
    try:
        raw = name.encode("cp437")
    except UnicodeEncodeError:
        return name
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return name


def _check_storage(file) -> None:
    """Raise what kept a stored archive from being read, so that Spark tries the task again."""
    failure = getattr(getattr(file, "raw", None), "failure", None)
    if failure is not None:
        raise failure


def open_archive(data: bytes | io.BufferedReader | None):
    """Return ``(ZipFile, members)`` or ``None`` when the member list cannot be read."""
    if data is None:
        return None
    file = io.BytesIO(data) if isinstance(data, bytes) else data
    try:
        zf = zipfile.ZipFile(file)
        return zf, zf.infolist()
    except Exception:
        _check_storage(file)
        return None


def read_member(zf: zipfile.ZipFile, info: zipfile.ZipInfo, rules: CatalogRules):
    """``(bytes, error_code)`` of one member; errors never escape."""
    if info.file_size > CELL_BYTES:
        return None, "unreadable_member"
    try:
        return zf.read(info), None
    except Exception:
        _check_storage(zf.fp)
        return None, "unreadable_member"


_LEVEL_SCHEMA = pa.schema(list(_ARROW_SCHEMA) + [
    ("opened", pa.bool_()), ("deferred", pa.bool_()),
    ("range_start", pa.int32()), ("range_stop", pa.int32()), ("continuation", pa.bool_()), ("stored", pa.string())])
LEVEL_SCHEMA = T.StructType(ENTRY_SCHEMA.fields + [
    T.StructField("opened", T.BooleanType()), T.StructField("deferred", T.BooleanType()),
    T.StructField("range_start", T.IntegerType()), T.StructField("range_stop", T.IntegerType()),
    T.StructField("continuation", T.BooleanType()), T.StructField("stored", T.StringType())])


def plan_pieces(sizes: list[int], rules: CatalogRules) -> list[tuple[int, int]]:
    """Split a container's members (by their declared sizes) into consecutive ranges.

    Each range holds about ``level_budget_bytes`` of inflated bytes, or a larger share when
    that would give more than about ``max_container_pieces`` ranges; every member belongs to
    exactly one range.
    """
    total = sum(sizes)
    target = max(rules.level_budget_bytes, -(-total // max(rules.max_container_pieces, 1)))
    pieces, start, acc = [], 0, 0
    for i, size in enumerate(sizes):
        if i > start and acc + size > target:
            pieces.append((start, i))
            start, acc = i, 0
        acc += size
    pieces.append((start, len(sizes)))
    return pieces


def walk_container(source_path: str, order: list[int], locator: str, data: bytes | io.BufferedReader | None, is_top: bool,
                   rules: CatalogRules, nested: bool, keep_archive_bytes: bool = True,
                   start: int | None = None, stop: int | None = None, names_only: bool = False) -> Iterator[tuple]:
    """Entry rows of one container in depth-first stored order.

    A top-level container also yields its own row (depth 0): a loose file, an archive, or a
    ``corrupt_archive`` archive.  A container seen for the first time is split by
    :func:`plan_pieces`: this task walks the first range and yields a ``continuation`` row
    (with the container's bytes) for each other range, which the next level walks elsewhere;
    ``start``/``stop`` name the range of such a continuation.  With ``nested``, a member that
    is a safe, relevant archive is opened (``opened``): inline while the inflated bytes walked
    so far stay within ``rules.level_budget_bytes``, otherwise it is ``deferred`` with its
    bytes to the next level.  An inner archive that cannot be read gets ``corrupt_archive``.
    With ``names_only`` nothing but those inner archives is inflated, and no other row has bytes.
    ``data`` may be the open file of a stored archive (never of a loose file): then only its members'
    bytes are read, and its own rows have none.
    """
    file = None if data is None or isinstance(data, bytes) else data
    whole = data if file is None else None

    def opens(name: str) -> bool:
        return (nested and pyrules.is_archive_name(name, rules) and not pyrules.is_unsafe_path(name)
                and pyrules.relevance_reason(name, rules) is None)

    if is_top:
        name = source_path.rsplit("/", 1)[-1]
        size = file.seek(0, io.SEEK_END) if file else len(data) if data is not None else None
        if not pyrules.is_archive_name(source_path, rules):
            yield (source_path, [], 0, name, source_path, False, None if names_only else data, None, size, size, False, False,
                   None, None, False)
            return
        opened = open_archive(data)
        if opened is None:
            yield (source_path, [], 0, name, source_path, False, None, "corrupt_archive", size, size, False, False,
                   None, None, False)
            return
        yield (source_path, [], 0, name, source_path, False, whole if keep_archive_bytes else None, None, size, size,
               False, False, None, None, False)
    else:
        opened = open_archive(data)
        if opened is None:
            return
    members = opened[1]
    if start is None:
        sizes = [info.file_size if not names_only or opens(member_name(info)) else 0 for info in members]
        pieces = plan_pieces(sizes, rules)
        for a, b in pieces[1:]:
            yield (source_path, order, len(order), None, locator, False, whole, None, None, None, False, True,
                   a, b, True)
        start, stop = pieces[0]
    spent = 0
    stack = [(opened[0], iter(list(enumerate(members))[start:stop]), order, locator)]
    while stack:
        zf, walk, prefix_order, prefix = stack[-1]
        step = next(walk, None)
        if step is None:
            stack.pop()
            continue
        pos, info = step
        ename = member_name(info)
        eorder = prefix_order + [pos]
        mlocator = f"{prefix}!/{ename}"
        if ename.endswith("/"):
            yield (source_path, eorder, len(eorder), ename, mlocator, True, None, None, info.compress_size, None,
                   False, False, None, None, False)
            continue
        inner = opens(ename)
        content, error = read_member(zf, info, rules) if inner or not names_only else (None, None)
        inflated = len(content) if content is not None else None
        spent += inflated or 0
        child, deferred = None, False
        if inner:
            child = open_archive(content)
            if child is None:
                error = "corrupt_archive"
            elif spent + sum(m.file_size for m in child[1]) > rules.level_budget_bytes:
                deferred, child = True, None
        is_open = child is not None or deferred
        keep = content if deferred or not names_only and (not is_open or keep_archive_bytes) else None
        yield (source_path, eorder, len(eorder), ename, mlocator, False, keep, error, info.compress_size, inflated,
               is_open, deferred, None, None, False)
        if child is not None:
            stack.append((child[0], iter(enumerate(child[1])), eorder, mlocator))


def _to_batch(rows: list[tuple]) -> pa.RecordBatch:
    cols = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), type=f.type) for c, f in zip(cols, _LEVEL_SCHEMA)], schema=_LEVEL_SCHEMA
    )


def _expand_batches(batches: Iterator[pa.RecordBatch], rules: CatalogRules, nested: bool,
                    keep_archive_bytes: bool, names_only: bool) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        paths = batch.column("source_path").to_pylist()
        orders = batch.column("entry_order").to_pylist()
        locators = batch.column("locator").to_pylist()
        tops = batch.column("is_top").to_pylist()
        starts = batch.column("range_start").to_pylist()
        stops = batch.column("range_stop").to_pylist()
        contents = batch.column("content")
        places = batch.column("stored").to_pylist()
        for i, path in enumerate(paths):
            data = contents[i].as_py() if places[i] is None else io.BufferedReader(StoredFile(places[i]), READ_AHEAD)
            for row in walk_container(path, orders[i], locators[i], data, tops[i], rules, nested,
                                      keep_archive_bytes, starts[i], stops[i], names_only):
                # The other ranges of an archive opened in place are read from there too.
                rows.append((*row, places[i] if row[-1] else None))
                size += len(row[6]) if row[6] is not None else 0
                if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield _to_batch(rows)
                    rows, size = [], 0
    if rows:
        yield _to_batch(rows)


def _expand_level(containers: DataFrame, rules: CatalogRules, nested: bool, keep_archive_bytes: bool,
                  names_only: bool) -> DataFrame:
    fn = partial(_expand_batches, rules=rules, nested=nested, keep_archive_bytes=keep_archive_bytes, names_only=names_only)
    return containers.select("source_path", "entry_order", "locator", "content", "is_top", "range_start",
                             "range_stop", "stored").mapInArrow(fn, LEVEL_SCHEMA)


def expand_entries(sources: DataFrame, rules: CatalogRules = DEFAULT_RULES, nested: bool = True,
                   keep_archive_bytes: bool = True, names_only: bool = False) -> DataFrame:
    """Every entry of every intake file: the file itself (depth 0) and archive members below it.

    A file whose name ends in an archive extension is opened whatever its name; one that
    cannot be read keeps its depth-0 row with ``error_code = corrupt_archive``.  With
    ``nested``, members of safe, relevant inner archives follow.  The members of a large
    container are split into ranges from its central directory (no inflating needed); one
    task walks the first range and the others go, with the container's bytes, to the next
    level.  A task expands inner archives depth first within a byte budget; beyond it, inner
    archives are staged and spread over all tasks by locator, and the next level opens them.
    The loop ends when a level defers nothing, so neither a large archive nor one full of
    inner archives is expanded by one task alone.  Without ``keep_archive_bytes`` the bytes
    of archives that were opened are dropped from the result.  ``names_only`` is for jobs that need
    neither bytes nor errors of members: only inner archives are inflated, and no content is staged.

    A source with a location in a column ``stored`` is an archive to open there: every task seeks to
    the members of its range, so an archive of any size is expanded without being loaded whole.
    """
    spark = sources.sparkSession
    ship_package(spark)
    if "stored" in sources.columns:
        # Locations are tiny rows for much work, so they are dealt out by the bytes behind them.
        away = F.col("stored").isNotNull()
        weight = sources.where(away).agg(F.sum("length")).first()[0] or 0
        tasks = max(spark.sparkContext.defaultParallelism, -(-weight // rules.level_budget_bytes))
        found = spread(sources.where(~away).select("source_path", "content", "stored"), "source_path").unionByName(
            sources.where(away).select("source_path", "content", "stored").repartition(tasks, "source_path"))
    else:
        found = spread(sources.select("source_path", "content"), "source_path").withColumn("stored", F.lit(None).cast("string"))
    frontier = found.select(
        "source_path", F.array().cast("array<int>").alias("entry_order"), F.col("source_path").alias("locator"),
        "content", F.lit(True).alias("is_top"), F.lit(None).cast("int").alias("range_start"),
        F.lit(None).cast("int").alias("range_stop"), "stored")
    levels = []
    while True:
        level = materialize(_expand_level(frontier, rules, nested, keep_archive_bytes, names_only), "level")
        levels.append(level)
        deferred = level.where(F.col("deferred"))
        if deferred.limit(1).count() == 0:
            break
        # A deferred inner archive starts from its first member; a continuation walks its range.
        frontier = deferred.select("source_path", "entry_order", "locator", "content", F.lit(False).alias("is_top"),
                                   "range_start", "range_stop", "stored").repartition("locator", "range_start")
    entries = levels[0]
    for level in levels[1:]:
        entries = entries.unionByName(level)
    entries = entries.where(~F.col("continuation"))
    content = F.col("content")
    if names_only or not keep_archive_bytes:
        content = F.when(~F.col("deferred"), content)
    return entries.select(*[content.alias("content") if f.name == "content" else F.col(f.name)
                            for f in ENTRY_SCHEMA.fields])


def expand_archives(sources: DataFrame, rules: CatalogRules = DEFAULT_RULES) -> DataFrame:
    """Members of every top-level archive, one level deep, in stored order.

    An archive whose member list cannot be read gives one row with null position and name,
    its path as locator and ``corrupt_archive``; empty archives give no rows.
    """
    archives = sources.where(is_archive_name(F.col("source_path"), rules))
    entries = expand_entries(archives, rules, nested=False, keep_archive_bytes=False)
    return entries.where(
        (F.col("depth") == 1) | ((F.col("depth") == 0) & (F.col("error_code") == "corrupt_archive"))
    ).select(
        "source_path",
        F.when(F.col("depth") == 1, F.col("entry_order")[0]).alias("entry_order"),
        F.when(F.col("depth") == 1, F.col("entry_name")).alias("entry_name"),
        "locator",
        F.when(F.col("depth") == 1, F.col("is_directory")).otherwise(F.lit(False)).alias("is_directory"),
        "content",
        F.when(F.col("error_code") == "corrupt_archive", F.col("error_code"))
        .when(F.col("error_code").isNotNull(), F.lit("unreadable_member")).alias("error_code"),
    )
