"""Text fingerprints, centroid clustering and hash trees against plain Python (texts are made up for the tests)."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import centroids, hash_trees, text_fingerprints
from shelfmark.session import ship_package

WORDS = "harbour copper lantern willow gravel saddle thimble orchard kettle beacon marble ribbon anchor meadow".split()


def prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(f"{w}{k}" for w, k in zip(draw.choice(WORDS, n), draw.integers(0, 40, n), strict=True))


# -- fingerprints ---------------------------------------------------------------------------

@pytest.mark.parametrize("words", [3, 12, 80, 900, 40_000])
def test_edited_text_stays_near_and_other_text_does_not(words):
    text, other = prose(1, words), prose(2, words)
    cut = len(text) * 3 // 4
    mark = text_fingerprints.fingerprint(text)
    assert text_fingerprints.likeness(mark, text_fingerprints.fingerprint(text[:cut] + other[: len(text) - cut])) > 0.55
    assert text_fingerprints.likeness(mark, text_fingerprints.fingerprint(other)) < 0.25
    # A passage put in front moves everything, and still most chunks are found again.
    assert text_fingerprints.likeness(mark, text_fingerprints.fingerprint(other[: len(text) // 8] + text)) > 0.6


@pytest.mark.parametrize("text", ["", "a", "ab", "é\U0001f600", " " * 100_000, "ha " * 50_000, "ab" * 9])
def test_odd_texts_have_bounded_fingerprints(text):
    mark = text_fingerprints.fingerprint(text)
    assert len(mark) < 2 * 4 * text_fingerprints.CHUNKS * text_fingerprints.SYMBOL + 20
    assert text_fingerprints.likeness(mark, text_fingerprints.fingerprint(text)) == 1
    if text:
        assert text_fingerprints.likeness(mark, text_fingerprints.fingerprint("")) == 0
    if len(text) > 1000:
        assert text_fingerprints.likeness(mark, text_fingerprints.fingerprint(text[: len(text) * 3 // 4] + prose(3, 5_000)[: len(text) // 4])) > 0.3


def test_edit_distance_is_that_of_the_plain_table():
    draw = np.random.default_rng(4)
    for _ in range(200):
        a, b = (draw.choice(list("abcd"), draw.integers(0, 12)).tolist() for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
            row = new
        assert text_fingerprints._common(a, b) == row[-1]


def test_fingerprint_columns(spark):
    ship_package(spark)
    rows = [(1, prose(1, 50), prose(1, 50)), (None, None, "b"), (1, "", None)]
    marks = spark.createDataFrame(rows, "doc_id long, text string, copy string").select(
        "doc_id", *[text_fingerprints.fingerprints(F.col(c)).alias(c) for c in ("text", "copy")])
    got = marks.withColumn("near", text_fingerprints.likenesses(F.col("text"), F.col("copy")))
    assert [(r["doc_id"], r["near"]) for r in got.collect()] == [(1, 1.0), (None, 0.0), (1, 1.0)]
    assert got.limit(0).count() == 0


# -- centroids ------------------------------------------------------------------------------

def plain_clusters(vectors: dict, clusters: int, rounds: int) -> dict:
    """Lloyd's rounds in whole numbers, every vector against every centroid."""
    middle = [v for _, v in sorted(vectors.items())[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(middle))
    for _ in range(rounds):
        held: dict[int, list] = {}
        for v in vectors.values():
            held.setdefault(nearest(v)[1], []).append(v)
        for i, members in held.items():
            middle[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {k: nearest(v)[::-1] + (hashlib.sha256(",".join(map(str, middle[nearest(v)[1]])).encode()).hexdigest(),) for k, v in vectors.items()}


@pytest.mark.parametrize("spread", [2, 40])
def test_clusters_match_plain_rounds(spark, spread):
    draw = np.random.default_rng(spread)
    # Few distinct values give many ties.
    rows = {i: [float(x) / 4 for x in draw.integers(-spread, spread, 6)] for i in range(400)}
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    got = centroids.cluster(table, 6, 12, 4, lambda vec_id: vec_id, scale=4).collect()
    want = plain_clusters({i: [int(np.floor(x * 4)) for x in v] for i, v in rows.items()}, 12, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in got} == want
    assert {r["inertia"] for r in got} == {sum(d for _, d, _ in want.values())}
    for r in got:
        assert r["cluster_inertia"] == sum(d for c, d, _ in want.values() if c == r["cluster"])


def test_fewer_vectors_than_clusters(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    got = centroids.cluster(table, 2, 5, 2, lambda vec_id: vec_id).collect()
    assert len(got) == 3 and {r["distance"] for r in got} == {0}
    assert centroids.cluster(table.limit(0), 2, 5, 2, lambda vec_id: vec_id).count() == 0


# -- hash trees -----------------------------------------------------------------------------

def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root, and for every leaf the digests beside it from the leaf up."""
    beside: list[list[str]] = [[] for _ in leaves]
    below, nodes = [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for s in runs:
            for j in range(s, min(s + fanout, len(nodes))):
                for leaf in below[j]:
                    beside[leaf] += nodes[s:j] + nodes[j + 1 : s + fanout]
        below = [sum(below[s : s + fanout], []) for s in runs]
        nodes = [sha("".join(nodes[s : s + fanout])) for s in runs]
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 4])
def test_witnesses_match_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(hash_trees, "LEVELS", levels)  # with one level, trees of over 8 rows span several blocks
    sizes = {None: 65, "": 1, "de": 9, "en": 600, "fr": 8, "zé": 64, "\U0001f600": 2}
    rows = [(i, group, f"text {i}") for group, n in sizes.items() for i in range(n)]
    rows = [rows[i] for i in np.random.default_rng(3).permutation(len(rows))]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("tree", F.lit("x")).withColumn("place", F.lit(1))
    leaves = table.withColumn("leaf", hash_trees.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    got = hash_trees.dataset_manifest(leaves, "lang", "doc_id", "leaf").withColumn("folded", hash_trees.fold(F.col("leaf"), F.col("witness"))).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {g: plain_tree([sha("".join(map(field, (i, g, f"text {i}")))) for i in range(n)], 8) for g, n in sizes.items()}
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    root, above = plain_tree([trees[g][0] for g in order], 8)
    assert len(got) == len(rows)
    for r in got:
        assert (r["subroot"], r["root"], r["folded"]) == (trees[r["lang"]][0], root, root)
        assert "".join(s["before"] + s["after"] for s in r["witness"]) == "".join(trees[r["lang"]][1][r["doc_id"]] + above[order.index(r["lang"])])


def test_changed_rows_do_not_fold_to_the_root(spark):
    table = spark.createDataFrame([(1, "A"), (2, "b"), (2, "b"), (None, None)], "doc_id long, text string").withColumn("lang", F.lit("en"))
    leaves = table.withColumn("leaf", hash_trees.leaf_digest(F.col("doc_id"), F.col("text")))
    sealed = hash_trees.dataset_manifest(leaves, "lang", "doc_id", "leaf")
    found = sealed.withColumn("now", hash_trees.leaf_digest(F.col("doc_id"), F.lower("text")))
    same = found.select("text", (hash_trees.fold(F.col("now"), F.col("witness")) == F.col("root")).alias("same")).collect()
    assert sorted((r["text"] or "", r["same"]) for r in same) == [("", True), ("A", False), ("b", True), ("b", True)]
    assert hash_trees.dataset_manifest(leaves.limit(0), "lang", "doc_id", "leaf").count() == 0
