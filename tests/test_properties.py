"""Properties: the two forms of the name rules agree, and results do not depend on partitioning."""

from __future__ import annotations

import math
import re
from collections import Counter

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from shelfmark.functions import paths, pyrules, slugs
from shelfmark.operators import language

NAME_PARTS = st.sampled_from(["a", "B", "..", ".", "~", "._", "gdb", ".gdb", ".shp", ".SHP", "x.db", "C:", "c:",
                              "/", "\\", " ", "\t", "é", "~$", "Thumbs.db", ".DS_Store", "d", ".zip", "\n"])
NAMES = st.lists(st.lists(NAME_PARTS, min_size=0, max_size=6).map("".join), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=NAMES)
def test_python_rules_agree_with_column_rules(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = df.orderBy("i").select(
        paths.is_unsafe_path(F.col("n")), paths.relevance_reason(F.col("n")), paths.file_name(F.col("n")),
        paths.is_archive_name(F.col("n"))).collect()
    for name, row in zip(names, got):
        assert row[0] == pyrules.is_unsafe_path(name), name
        assert row[1] == pyrules.relevance_reason(name), name
        assert row[2] == pyrules.file_name(name), name
        assert row[3] == pyrules.is_archive_name(name), name


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.text(min_size=0, max_size=130), min_size=1, max_size=30))
def test_slugs_are_url_safe_and_bounded(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    for (slug,) in df.orderBy("i").select(slugs.slug(F.col("v"))).collect():
        assert 0 < len(slug) <= 100
        assert all(c in "abcdefghijklmnopqrstuvwxyz0123456789_-" for c in slug)
        assert not slug.startswith("-") and not slug.endswith("-")


def test_language_detection_ignores_partitioning(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/language_samples.parquet")
    profiles = language.fit_language_profiles(samples)
    profiles_again = language.fit_language_profiles(samples.repartition(7).orderBy(F.rand(3)))
    assert sorted(profiles.collect()) == sorted(profiles_again.collect())
    texts = samples.select("sample_id", "text")
    one = language.detect_languages(texts.coalesce(1), ["sample_id"], F.col("text"), profiles)
    many = language.detect_languages(texts.repartition(5, "text"), ["sample_id"], F.col("text"), profiles)
    key = lambda df: sorted((r["sample_id"], r["language"]) for r in df.collect())
    assert key(one) == key(many)


def test_each_text_is_scored_where_it_lies(spark):
    profiles = spark.createDataFrame([("a", "abc", 5), ("b", "abc", 2), ("b", "bcd", 4), ("b", "é😀x", 1)], "language string, ngram string, weight long")
    texts = spark.createDataFrame([(1, "ABC \n abcd"), (2, "é😀x"), (3, "ab"), (4, " "), (5, None), (6, "zzzz")], "k int, text string")
    scores = language.score_languages(texts, ["k"], F.col("text"), profiles)
    assert sorted(tuple(r) for r in scores.collect()) == [(1, "a", 10, 8, 6), (2, "b", 1, 0, 1)]
    assert "Generate" not in scores._jdf.queryExecution().optimizedPlan().toString()  # no row per trigram


def test_profiles_hold_every_trigram_counted_where_it_lies(spark, monkeypatch):
    monkeypatch.setattr(language, "COUNTED_AT_ONCE", 20)  # several counts per task
    texts = [("nl", "De  kat\n en de KAT"), ("NL-be", "de kat 😀é de"), ("fr", "le chat et le chat"), ("fr", "le"), ("it", "no"), (None, "de kat")]
    samples = spark.createDataFrame(texts, "lang string, text string")
    profiles = language.fit_language_profiles(samples, min_count=1)
    expected = set()
    for label in ("nl", "fr"):
        plain = [" ".join(text.lower().split()) for lang, text in texts if (lang or "").lower().startswith(label)]
        counts = Counter(text[i:i + 3] for text in plain for i in range(len(text) - 2))
        expected |= {(label, gram, round((math.log(n / counts.total()) - math.log(1e-6)) * 100)) for gram, n in counts.items()}
    assert sorted(tuple(r) for r in profiles.collect()) == sorted(expected)
    assert "Generate" not in profiles._jdf.queryExecution().optimizedPlan().toString()  # no row per trigram


def test_repeated_texts_get_the_same_language(spark, sf001):
    samples = spark.read.parquet(f"{sf001}/language_samples.parquet")
    profiles = language.fit_language_profiles(samples)
    doubled = samples.select("sample_id", "text").unionByName(
        samples.select((F.col("sample_id") + 1_000_000).alias("sample_id"), "text"))
    got = language.detect_languages(doubled, ["sample_id"], F.col("text"), profiles)
    per_text = got.groupBy("text").agg(F.count_distinct(F.coalesce("language", F.lit("-"))).alias("n"))
    assert per_text.where(F.col("n") > 1).count() == 0


def test_confusion_rows_add_up_to_the_evaluation(spark, sf01):
    samples = spark.read.parquet(f"{sf01}/language_samples.parquet")
    confusion = language.language_confusion(samples).collect()
    evaluation = {r["language"]: r for r in language.evaluate_language_detection(samples).collect()}
    for label, row in evaluation.items():
        mine = [r for r in confusion if r["label"] == label]
        assert sum(r["samples"] for r in mine) == row["samples"]
        assert sum(r["samples"] for r in mine if r["detected"] == label) == row["correct"]


def test_trigrams_read_white_space_as_single_spaces():
    for text in ("", " ", "a", " a  b\r\n\x0b\x0c\tc ", "|a|  |", "é   😀 x", "\n\nab"):
        tidy = re.sub(r"[ \t\n\x0b\f\r]+", " ", text)
        assert language._trigrams(language._trigram_codes(text)) == [tidy[i:i + 3] for i in range(len(tidy) - 2)]
