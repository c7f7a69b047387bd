"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is a weighted set of word shingles.  Darts are thrown by hashing: each element owns
a region of its weight by rank, darts fall into it at random places that depend on the element
alone, and every dart has one of ``SIGNATURE`` coordinates.  A coordinate keeps its earliest
dart, so two sets agree in a coordinate with the probability of their weighted Jaccard
similarity.  Only the lowest ranks are thrown, about ``k ln k + 2k`` darts whatever a text's
length; sets with an empty coordinate throw on.

Signatures are joined band by band.  Within a bucket, the most central document (by the sizes of
the buckets it lies in) is compared with the others, by exact similarity of their shingles.  That
settles groups of copies, whatever their size.  Buckets whose members still belong to different
classes are compared in blocks of bounded size, which give back only the links that join classes.

Defined results: texts are equal to themselves whatever their length; texts without words form
a class only with identical texts; null counts as empty; repeated rows share a class.  Texts are
told apart by their digest, so null ids and ids that stand on several texts are classed like any
other; a class without any id has a null ``class_id``.  Other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.components import components
from shelfmark.llm.words import mix, shingle_hashes
from shelfmark.session import materialize, ship_package

#: Words per shingle and the least similarity of near duplicates.
SHINGLE, SIMILAR = 5, 0.8
#: Coordinates of a signature, in BANDS bands: a pair of similarity 0.8 is missed once in 40,000.
SIGNATURE, BANDS = 80, 20
#: Members of an unsettled bucket that are compared in one task with as many others.
BLOCK = 500
#: Texts of at most so many characters together are worked on at a time.
CHUNK = 1 << 20


def signatures(elements: np.ndarray, weights: np.ndarray | None, owner: np.ndarray, owners: int, size: int = SIGNATURE) -> np.ndarray:
    """DartMinHash signatures (owners x size, unsigned 64-bit); all 0 for owners without elements.

    ``elements`` are hashes, ``weights`` their weights (of the order of 1; None: all 1) and
    ``owner`` the set that each belongs to.  Repeated elements of weight 1 count once.
    """
    if weights is not None:
        strips = np.ceil(weights).astype(np.int64)
        strip = np.arange(strips.sum()) - np.repeat(np.cumsum(strips) - strips, strips)
        left = np.repeat(weights, strips) - strip
        elements, owner = mix(np.repeat(elements, strips) + strip.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)), np.repeat(owner, strips)
    total = np.bincount(owner, weights=None if weights is None else np.minimum(left, 1), minlength=owners)
    out = np.zeros((owners, size), np.uint64)
    limit = (size * math.log(size) + 2 * size) / np.maximum(total, 1e-9)
    open_ = total > 0
    while open_.any():
        at = np.flatnonzero(open_[owner])
        seed, of, rank = elements[at], owner[at], np.zeros(at.size)
        room = None if weights is None else left[at]
        darts = []
        while seed.size:
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            draw = ((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
            stay = draw > np.exp(rank - limit[of])  # the next rank is still under the limit
            seed, of, draw = seed[stay], of[stay], draw[stay]
            rank = rank[stay] - np.log(draw)
            inside = slice(None)
            if room is not None:
                room = room[stay]
                inside = (mix(seed ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(11)).astype(np.float64) * 2.0**-53 < room
            darts.append((of[inside], mix(seed)[inside], rank[inside]))
        of, dart, rank = (np.concatenate(x) for x in zip(*darts, strict=True))
        late_first = np.argsort(-rank, kind="stable")
        of, dart = of[late_first], dart[late_first]
        out[of, (dart % np.uint64(size)).astype(np.int64)] = dart | np.uint64(1)  # the earliest dart is written last
        open_ &= (out == 0).any(axis=1)
        out[open_] = 0
        limit = limit * 2
    return out


def _chunks(sizes: list[int]) -> Iterator[slice]:
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > CHUNK:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield slice(start, len(sizes))


def band_hashes(texts: list[str]) -> list[list[int]]:
    """One bucket per band for every text; none for texts without words."""
    out: list[list[int]] = []
    for part in _chunks([len(t) for t in texts]):
        hashes, counts = shingle_hashes(texts[part], SHINGLE)
        marks = signatures(hashes, None, np.repeat(np.arange(counts.size), counts), counts.size)
        bands = np.zeros((counts.size, BANDS), np.uint64)
        for i in range(SIGNATURE // BANDS):
            bands = mix(bands + marks[:, i * BANDS : (i + 1) * BANDS] + np.arange(BANDS, dtype=np.uint64))
        out += [b if n else [] for b, n in zip(bands.view(np.int64).tolist(), counts, strict=True)]
    return out


def similarity(a: list[str], b: list[str]) -> np.ndarray:
    """Jaccard similarity of the shingles of each pair of texts; 0 where both have none."""
    out = np.zeros(len(a))
    for part in _chunks([len(x) + len(y) for x, y in zip(a, b, strict=True)]):
        pairs = len(a[part])
        hashes, counts = shingle_hashes([*a[part], *b[part]], SHINGLE)
        pair = np.repeat(np.arange(counts.size) % pairs, counts)
        side = np.repeat(np.arange(counts.size) >= pairs, counts)
        order = np.lexsort((side, hashes, pair))
        hashes, pair, side = hashes[order], pair[order], side[order]
        fresh = np.ones(hashes.size, bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (pair[1:] != pair[:-1])
        shared = np.zeros(hashes.size, bool)
        shared[1:] = ~fresh[1:] & (side[1:] != side[:-1])
        either = np.bincount(pair[fresh], minlength=pairs)
        out[part] = np.bincount(pair[shared], minlength=pairs) / np.maximum(either, 1)
    return out


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b) of ``pairs`` whose texts are near duplicates, by exact similarity."""
    score = F.pandas_udf(lambda a, b: pd.Series(similarity(a.tolist(), b.tolist())), "double")
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").where(score("text_a", "text_b") >= SIMILAR).select("a", "b")


def linked(texts: list[str]) -> list[tuple[int, int]]:
    """Links that join all near duplicates among ``texts`` (positions): each with the first of its class."""
    hashes, counts = shingle_hashes(texts, SHINGLE)
    seen = np.unique(np.stack([hashes, np.repeat(np.arange(counts.size), counts).astype(np.uint64)], axis=1), axis=0)
    of = seen[:, 1].astype(np.int64)
    sizes = np.bincount(of, minlength=len(texts)).astype(np.float32)
    _, column, often = np.unique(seen[:, 0], return_inverse=True, return_counts=True)
    common = np.flatnonzero(often > 1)
    place = np.full(often.size, -1)
    place[common] = np.arange(common.size)
    column = place[column]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for first in range(0, common.size, 1024):
        part = (column >= first) & (column < first + 1024)
        has = np.zeros((len(texts), 1024), np.float32)
        has[of[part], column[part] - first] = 1
        shared += has @ has.T
    near = shared >= SIMILAR * (sizes[:, None] + sizes - shared)
    near &= shared > 0
    links, free = [], np.ones(len(texts), bool)
    for start in range(len(texts)):
        edge = np.array([start]) if free[start] else np.zeros(0, np.int64)
        free[start] = False
        while edge.size:
            edge = np.flatnonzero(near[edge].any(axis=0) & free)
            free[edge] = False
            links += [(start, int(i)) for i in edge]
    return links


def _links_within(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b) that join the near duplicates in every bucket of ``members`` (bucket, id, members)."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    met = members.select("bucket", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with"))
    met = met.select("id", "bucket", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high")).join(texts, "id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in linked(group["text"].tolist())], columns=["a", "b"])

    kind = texts.schema["id"].dataType.simpleString()
    return met.groupBy("bucket", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}").distinct()


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its class), ``class_size``, ``digest`` and ``kept``.

    ``kept`` marks the document that stands for its class: exactly one text of each class has it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = F.pandas_udf(lambda texts: pd.Series(band_hashes(texts.tolist())), "array<long>")
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = materialize(whole.select("doc_id", F.sha2("text", 256).alias("digest"), buckets("text").alias("bands")), "signatures")
    same = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    same = materialize(same.withColumn("id", F.monotonically_increasing_id()), "texts")

    spots = same.select("id", F.explode("bands").alias("bucket"))
    shared = spots.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    open_ = materialize(spots.join(shared, "bucket"), "buckets")
    central = open_.groupBy("id").agg(F.sum("members").alias("weight"))
    # Of each text only the row with the smallest id is read, so large groups of copies stay where they are.
    row = F.xxhash64("doc_id", "digest").alias("row")
    wanted = same.join(central, "id", "left_semi").select("id", "digest", row)
    texts = whole.withColumn("digest", F.sha2("text", 256)).select("text", "digest", row).join(wanted, ["row", "digest"])
    texts = materialize(texts.dropDuplicates(["row", "digest"]).select("id", "text"), "candidates")

    chosen = open_.join(central, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("top"))
    led = open_.join(chosen.select("bucket", F.col("top.id").alias("lead")), "bucket").where("id != lead")
    links = materialize(_similar_pairs(led.select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct(), texts), "similar")
    classes = components(links)
    of = open_.join(classes.withColumnRenamed("node", "id"), "id", "left").select("bucket", F.coalesce("class", "id").alias("class"))
    unsettled = of.groupBy("bucket").agg(F.min("class").alias("one"), F.max("class").alias("other")).where("one != other").select("bucket")
    more = materialize(_links_within(open_.join(unsettled, "bucket"), texts), "more-similar")
    if not more.isEmpty():
        classes = components(links.unionByName(more))
    same = same.join(classes, same["id"] == classes["node"], "left").select("digest", "doc_id", F.coalesce("class", "id").alias("class"))
    first = same.groupBy("class").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first"))
    same = same.join(first, "class").select("digest", "class", F.col("first.doc_id").alias("class_id"), (F.col("digest") == F.col("first.digest")).alias("stands"))
    out = rows.select("doc_id", "digest").join(same, "digest")
    sizes = out.groupBy("class").agg(F.count("*").alias("class_size"))
    kept = F.col("stands") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    return out.join(sizes, "class").select("doc_id", "class_id", "class_size", "digest", kept.alias("kept"))
