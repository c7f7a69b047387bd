"""Character n-gram language profiles and detection, as Spark aggregations.

Profiles are fitted with one aggregation over labelled samples (a naive Bayes
model over character trigrams, Dunning 1994).  Detection looks the trigrams of a
bounded text sample up in the profile (a broadcast whose size is bounded by
``top_k`` rows per language) and sums integer weights per language.  It is a column
expression over the text, so nothing is shuffled and a plan that never reads the
language never computes it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import pyrules
from shelfmark.functions.language import language_label
from shelfmark.functions.text import is_blank
from shelfmark.session import materialize, ship_package

WEIGHT_SCALE = 100
FLOOR_LOG_PROB = math.log(1e-6)
#: Trigrams that a task holds before it counts them (8 bytes each).
COUNTED_AT_ONCE = 4_000_000
#: Trigrams that are looked up together: enough to hide the cost of a call, few enough for the processor's cache.
SCORED_AT_ONCE = 50_000


def training_rows(samples: DataFrame) -> DataFrame:
    """Labelled samples usable for fitting: any label and non-blank text."""
    return samples.select(language_label(F.col("lang")).alias("language"), "text", *[
        c for c in samples.columns if c not in ("lang", "text")]).where(
        F.col("language").isNotNull() & ~is_blank(F.col("text")))


def _trigram_codes(text: str) -> np.ndarray:
    """Every trigram of ``text`` as one number: three code points of 21 bits.

    Each run of ASCII white space counts as one space.
    """
    # Bytes split at ASCII white space; the bars keep a space at either end.
    tidy = b" ".join((b"|%b|" % text.encode("utf-8", "surrogatepass")).split())[1:-1].decode("utf-8", "surrogatepass")
    points = np.frombuffer(tidy.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    return (points[:-2] << 42) | (points[1:-1] << 21) | points[2:]


def _trigrams(codes: np.ndarray) -> list[str]:
    """The trigrams that :func:`_trigram_codes` numbered."""
    points = np.stack([codes >> 42, codes >> 21 & 0x1FFFFF, codes & 0x1FFFFF], axis=1).astype("<u4")
    text = points.tobytes().decode("utf-32-le", "surrogatepass")
    return [text[i:i + 3] for i in range(0, len(text), 3)]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts ``(language, ngram, n)`` of batches of ``(language, text)``; a trigram can come several times."""
    def counted(language: str, parts: list[np.ndarray]) -> pa.RecordBatch:
        codes, n = np.unique(np.concatenate(parts), return_counts=True)
        columns = [pa.array([language] * len(codes), pa.string()), pa.array(_trigrams(codes), pa.string()), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["language", "ngram", "n"])

    waiting: dict[str, list[np.ndarray]] = {}
    held = 0
    for batch in batches:
        for language, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            codes = _trigram_codes(text)
            waiting.setdefault(language, []).append(codes)
            held += len(codes)
            if held >= COUNTED_AT_ONCE:
                yield from (counted(*item) for item in waiting.items())
                waiting, held = {}, 0
    yield from (counted(*item) for item in waiting.items())


def fit_language_profiles(samples: DataFrame, top_k: int = 4000, min_count: int = 2) -> DataFrame:
    """``(language, ngram, weight)``: positive integer log-probability weights above a fixed floor.

    ``samples`` needs ``lang`` and ``text``.  For each language the ``top_k`` most frequent
    trigrams seen at least ``min_count`` times are kept; ties are broken by the trigram
    itself, so the profile does not depend on partitioning.  Trigrams are counted in the tasks
    that hold the samples, so what is shuffled grows with the distinct ones, not with the text.
    """
    ship_package(samples.sparkSession)
    # Samples in fewer splits than there are cores are a few MB each, quicker counted than dealt out again.
    texts = training_rows(samples).select("language", F.lower("text").alias("text"))
    counts = texts.mapInArrow(_count_trigrams, "language string, ngram string, n long").groupBy(
        "language", "ngram").agg(F.sum("n").alias("n"))
    totals = Window.partitionBy("language")
    rank = Window.partitionBy("language").orderBy(F.desc("n"), F.asc("ngram"))
    scored = (
        counts.withColumn("total", F.sum("n").over(totals))
        .withColumn("rk", F.row_number().over(rank))
        .where((F.col("n") >= min_count) & (F.col("rk") <= top_k))
        .withColumn("w", F.round((F.log(F.col("n") / F.col("total")) - F.lit(FLOOR_LOG_PROB)) * WEIGHT_SCALE)
                    .cast("long"))
    )
    return scored.where(F.col("w") > 0).select("language", "ngram", F.col("w").alias("weight"))


def profile_languages(profiles: DataFrame) -> list[str]:
    """The languages that ``profiles`` tell apart (as many as the samples have labels)."""
    return [r["language"] for r in profiles.select("language").distinct().orderBy("language").collect()]


def profile_table(profiles: DataFrame, languages: list[str]) -> DataFrame:
    """One row per n-gram with one weight column per language (0 where a profile lacks it).

    Its size is bounded by the number of languages times ``top_k``, whatever the data size.
    """
    wide = profiles.groupBy("ngram").pivot("language", languages).agg(F.first("weight"))
    return wide.select("ngram", *[F.coalesce(F.col(lang), F.lit(0)).cast("long").alias(f"w_{lang}")
                                  for lang in languages])


def _best_languages(texts: Iterator[str], languages: list[str], grams: pd.Index, weights: np.ndarray) -> pd.DataFrame:
    """Per lower-case text, trimmed here: ``(best, score, runner_up, grams)``; ``best`` is null where no trigram is known.

    ``weights`` has a column of ones, a column per language and a row per trigram in ``grams``, then a row
    of zeros for all others.
    """
    counts, sums = [], [np.empty((0, len(languages) + 1), np.int64)]
    waiting: list[np.ndarray] = []

    def look_up() -> None:
        starts = np.cumsum([0, *map(len, waiting[:-1])])
        at = grams.get_indexer(np.concatenate(waiting))
        sums.append(np.add.reduceat(weights.take(at, axis=0), starts, axis=0))
        waiting.clear()

    held = 0
    for text in texts:
        codes = _trigram_codes("" if pyrules.is_blank(text) else pyrules.java_trim(text))
        counts.append(len(codes))
        waiting.append(codes if len(codes) else np.array([-1]))  # no trigram has this number
        held += len(waiting[-1])
        if held >= SCORED_AT_ONCE:
            look_up()
            held = 0
    if waiting:
        look_up()
    known, scores = np.split(np.concatenate(sums), [1], axis=1)
    best = scores.shape[1] - 1 - scores[:, ::-1].argmax(axis=1)  # the later name wins a tie
    ranked = np.sort(np.pad(scores, ((0, 0), (1, 0))), axis=1)
    names = np.array(languages, object)[best]
    names[known[:, 0] == 0] = None
    return pd.DataFrame({"best": names, "score": ranked[:, -1], "runner_up": ranked[:, -2], "grams": np.array(counts, np.int64)})


def language_scores(text: Column, profiles: DataFrame, sample_chars: int = 10_000) -> Column:
    """Struct ``(best, score, runner_up, grams)`` of a text's first characters; ``best`` is null without known trigrams."""
    ship_package(profiles.sparkSession)
    languages = profile_languages(profiles)
    rows = [(int(_trigram_codes(r[0])[0]), 1, *r[1:]) for r in profile_table(profiles, languages).collect()]
    table = np.array([*rows, (-1, 0) + (0,) * len(languages)], np.int64)
    shared = profiles.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("best string, score long, runner_up long, grams long")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grams, weights = pd.Index(shared.value[:-1, 0]), np.ascontiguousarray(shared.value[:, 1:])
        for texts in batches:
            yield _best_languages(texts, languages, grams, weights)

    # Spark may copy a deterministic function into the filters below it, and would then score each text twice.
    return score.asNondeterministic()(F.lower(F.substring(text, 1, sample_chars)))


def score_languages(df: DataFrame, key: list[str], text: Column, profiles: DataFrame,
                    sample_chars: int = 10_000) -> DataFrame:
    """Per row with a known trigram in its sample: ``key`` and the fields of :func:`language_scores`."""
    scored = df.select(*key, language_scores(text, profiles, sample_chars).alias("_s"))
    return scored.where(F.col("_s.best").isNotNull()).select(*key, "_s.*")


def detect_languages(df: DataFrame, key: list[str], text: Column, profiles: DataFrame,
                     sample_chars: int = 10_000, min_margin: float = 0.5, min_grams: int = 10) -> DataFrame:
    """``df``, the columns of ``key`` first, with ``language`` and ``is_certain`` added to every row.

    A language is certain when it leads the runner-up by at least ``min_margin`` weight units per
    n-gram and the sample has ``min_grams`` n-grams; otherwise it is null.
    """
    s = F.col("_s")
    margin = (s["score"] - s["runner_up"]) / F.greatest(s["grams"], F.lit(1))
    certain = (s["grams"] >= min_grams) & (margin >= min_margin * WEIGHT_SCALE / 100)
    return df.withColumn("_s", language_scores(text, profiles, sample_chars)).select(
        *key, *[c for c in df.columns if c not in key], F.when(certain, s["best"]).alias("language")
    ).withColumn("is_certain", F.col("language").isNotNull())


def held_out_split(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (even hash of ``sample_id``) and evaluation rows (odd hash, reviewed, 100+ chars)."""
    even = F.pmod(F.hash(F.col("sample_id")), F.lit(2)) == 0
    train = samples.where(even)
    test = (
        training_rows(samples.where(~even & (F.col("label_source") == "reviewed")))
        .where(F.char_length("text") >= 100)
    )
    return train, test


def evaluate_language_detection(samples: DataFrame, **detect_args) -> DataFrame:
    """Per label of the held-out rows: samples, detected, correct, precision and coverage."""
    train, test = held_out_split(samples)
    profiles = materialize(fit_language_profiles(train), "held-out-profiles")
    labelled = test.select("sample_id", F.col("language").alias("label"), "text")
    joined = detect_languages(labelled, ["sample_id"], F.col("text"), profiles, **detect_args)
    agg = joined.groupBy(F.col("label").alias("language")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("language").alias("detected"),
        F.count_if(F.col("language") == F.col("label")).alias("correct"),
    )
    return agg.select(
        "language", "samples", "detected", "correct",
        F.when(F.col("detected") > 0, F.col("correct") / F.col("detected")).alias("precision"),
        F.when(F.col("samples") > 0, F.col("detected") / F.col("samples")).alias("coverage"),
    )


def language_confusion(samples: DataFrame, **detect_args) -> DataFrame:
    """Per (label, detected language) pair of the held-out rows: how many samples got it.

    ``detected`` is null for samples left uncertain; the rows of one label sum to its
    ``samples`` in :func:`evaluate_language_detection`.
    """
    train, test = held_out_split(samples)
    profiles = materialize(fit_language_profiles(train), "held-out-profiles")
    labelled = test.select("sample_id", F.col("language").alias("label"), "text")
    joined = detect_languages(labelled, ["sample_id"], F.col("text"), profiles, **detect_args)
    return joined.groupBy("label", F.col("language").alias("detected")).agg(F.count(F.lit(1)).alias("samples"))
