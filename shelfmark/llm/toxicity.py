"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Every word enters the network as the sum of learned vectors for the whole word (word input)
and for its first and last characters (character inputs), so unseen inflections of a known
word still score.  A text is cut into overlapping windows of words, every window is scored,
and the text's score is that of its worst window.

The network is trained in numpy on the driver from a bounded sample of labelled texts
(``SAMPLE_PER_CLASS``); scoring runs on all rows inside Arrow-batched tasks.

Defined results: a null or empty text, or one without letters and digits, scores 0.0.  Texts
of any length are scored whole.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.session import ship_package

#: At most this many labelled texts of each class are used to fit the network.
SAMPLE_PER_CLASS = 1500
#: Bytes of text to learn from per label.
SAMPLE_BYTES = 32 * 1024 * 1024
#: Words per window, and words from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Rows per input kind in the table of vectors, length of a vector, size of a direction's state.
BUCKETS, WIDTH, STATE = 1 << 16, 8, 8
#: Character inputs: the first so many characters, and the last so many.
BEGINNINGS, ENDING = (4, 5, 6), 3
KINDS = 2 + len(BEGINNINGS)
#: Windows per training step, and the share of inputs hidden in training, so that no single one is relied on.
BATCH, DROPPED = 128, 0.5
#: Inputs in fewer labelled texts than this stay neutral: the network would learn those texts by heart.
SEEN = 5
#: Place of each kind's evidence from repeated inputs, behind the KINDS places of single ones.
REPEATED = (0, *[1] * len(BEGINNINGS), 2)
#: A text learns from evidence of the other folds only, as for texts never seen.
FOLDS = 5
#: Characters turned into word inputs at a time.
CHUNK = 1 << 20

_letters: list[np.ndarray] = []


def _mix(value: np.ndarray) -> np.ndarray:
    value = value ^ (value >> np.uint32(15))
    value = value * np.uint32(2246822519)
    return value ^ (value >> np.uint32(13))


def word_inputs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the vector table for every word of ``texts`` (words x kinds), and words per text."""
    if not _letters:
        _letters.append(np.array([chr(c).isalnum() for c in range(1 << 16)]))
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    inside = _letters[0][np.minimum(codes, 0xFFFF)] if codes.size else np.zeros(0, bool)
    edges = np.diff(np.concatenate(([0], inside.astype(np.int8), [0])))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_ends = np.cumsum([len(t) + 1 for t in lowered])
    counts = np.bincount(np.searchsorted(text_ends, start, side="right"), minlength=len(texts))
    if not start.size:
        return np.zeros((0, KINDS), np.int32), counts
    chars, length = codes[inside], (end - start).astype(np.int32)
    first = np.concatenate(([0], np.cumsum(length[:-1])))
    place = np.arange(chars.size, dtype=np.uint32) - np.repeat(first, length).astype(np.uint32)
    mixed = _mix(chars * np.uint32(2654435761) + place * np.uint32(40503))
    hashes = [np.add.reduceat(mixed, first, dtype=np.uint32)]
    hashes += [np.add.reduceat(np.where(place < k, mixed, np.uint32(0)), first, dtype=np.uint32) for k in BEGINNINGS]
    back = np.repeat(length, length).astype(np.uint32) - place
    tail = _mix(chars * np.uint32(2654435761) + back * np.uint32(97531))
    hashes.append(np.add.reduceat(np.where(back <= ENDING, tail, np.uint32(0)), first, dtype=np.uint32))
    rows = np.stack([_mix(h) % np.uint32(BUCKETS) for h in hashes], axis=1).astype(np.int32)
    return rows + np.arange(KINDS, dtype=np.int32) * BUCKETS, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(1) / (np.float32(1) + np.exp(-x))


def window_places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the words of every window (windows x WINDOW), which of them exist, and each window's text."""
    per_text = np.where(counts > 0, np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1), 0)
    text = np.repeat(np.arange(counts.size), per_text)
    ends = np.cumsum(counts)
    number = np.arange(text.size) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    places = ((ends - counts)[text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    exist = places < ends[text][:, None]
    return np.where(exist, places, 0), exist, text


@dataclass
class Network:
    """Weights of the network; ``vectors`` is the table that word inputs point into."""

    vectors: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def new(evidence: np.ndarray, seed: int = 7) -> Network:
        """Random weights; vectors start as the evidence for the label (one number an input, or WIDTH), or as 0 where that is unknown (nan)."""
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        vectors = np.nan_to_num(np.broadcast_to(evidence.T, (WIDTH, KINDS * BUCKETS)).T)
        weights = {"attend": draw(2 * STATE, STATE), "query": draw(STATE), "out": draw(2 * STATE), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            weights |= {f"{way}_in": draw(WIDTH, 3 * STATE), f"{way}_state": draw(STATE, 3 * STATE), f"{way}_bias": np.zeros(3 * STATE, np.float32)}
        return Network(vectors, weights)

    def words(self, rows: np.ndarray) -> np.ndarray:
        """One vector per word: the sum over its inputs."""
        total = self.vectors[rows[:, 0]]
        for kind in range(1, KINDS):
            total += self.vectors[rows[:, kind]]
        return total

    def forward(self, words: np.ndarray, places: np.ndarray, exist: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Logit of every window; ``words`` holds one vector per word.  ``trace`` keeps what training needs."""
        w, n = self.weights, STATE
        states = np.empty((WINDOW, len(places), 2 * n), np.float32)
        for way, steps, half in (("ahead", range(WINDOW), slice(0, n)), ("back", range(WINDOW - 1, -1, -1), slice(n, 2 * n))):
            given = words @ w[f"{way}_in"] + w[f"{way}_bias"]
            h = np.zeros((len(places), n), np.float32)
            for t in steps:
                x, s = given[places[:, t]], h @ w[f"{way}_state"]
                gates = _sigmoid(x[:, : 2 * n] + s[:, : 2 * n])
                update, reset = gates[:, :n], gates[:, n:]
                new = np.tanh(x[:, 2 * n :] + reset * s[:, 2 * n :])
                if trace is not None:
                    trace[way, t] = (h, update, reset, new, s[:, 2 * n :])
                h = h + (exist[:, t, None] * (np.float32(1) - update)) * (new - h)
                states[t, :, half] = h
        looked = np.tanh(states @ w["attend"])
        heed = np.where(exist.T, looked @ w["query"], np.float32(-1e9))
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", heed, states)
        if trace is not None:
            trace["pool"] = (states, looked, heed, pooled)
        return pooled @ w["out"] + w["bias"][0]

    def backward(self, words: np.ndarray, places: np.ndarray, exist: np.ndarray, trace: dict, slope: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weights, and of the word vectors per window place; ``slope`` is the loss's by logit."""
        w, n = self.weights, STATE
        states, looked, heed, pooled = trace["pool"]
        grads = {"out": pooled.T @ slope, "bias": np.array([slope.sum()], np.float32)}
        d_pooled = slope[:, None] * w["out"]
        d_heed = np.einsum("bs,tbs->tb", d_pooled, states)
        d_logit = heed * (d_heed - (heed * d_heed).sum(axis=0))
        d_looked = d_logit[:, :, None] * w["query"] * (1 - looked**2)
        grads["query"] = np.einsum("tb,tbk->k", d_logit, looked)
        grads["attend"] = np.einsum("tbs,tbk->sk", states, d_looked)
        d_states = heed[:, :, None] * d_pooled + d_looked @ w["attend"].T
        d_words = np.zeros((len(places), WINDOW, WIDTH), np.float32)
        for way, steps, half in (("ahead", range(WINDOW - 1, -1, -1), slice(0, n)), ("back", range(WINDOW), slice(n, 2 * n))):
            g_in, g_state, g_bias = (np.zeros_like(w[f"{way}_{k}"]) for k in ("in", "state", "bias"))
            d_h = np.zeros((len(places), n), np.float32)
            for t in steps:
                h, update, reset, new, s_new = trace[way, t]
                d_h = d_h + d_states[t, :, half]
                real = exist[:, t, None]
                d_new = d_h * real * (1 - update) * (1 - new**2)
                d_update = d_h * real * (h - new) * update * (1 - update)
                d_reset = d_new * s_new * reset * (1 - reset)
                d_x = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_s = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                x = words[places[:, t]]
                g_in += x.T @ d_x
                g_bias += d_x.sum(axis=0)
                g_state += h.T @ d_s
                d_words[:, t] += d_x @ w[f"{way}_in"].T
                d_h = d_h * (1 - real * (1 - update)) + d_s @ w[f"{way}_state"].T
            grads |= {f"{way}_in": g_in, f"{way}_state": g_state, f"{way}_bias": g_bias}
        return grads, d_words

    def logits(self, words: np.ndarray, places: np.ndarray, exist: np.ndarray, at_once: int = 4096) -> np.ndarray:
        """Logit of every window of texts, some windows at a time, each time with only their words."""
        out = [np.zeros(0, np.float32)]
        for i in range(0, len(places), at_once):
            part, real = places[i : i + at_once], exist[i : i + at_once]
            near, far = part[0, 0], part.max() + 1
            out.append(self.forward(words[near:far], np.where(real, part - near, 0), real))
        return np.concatenate(out)

    def score_texts(self, texts: list[str]) -> np.ndarray:
        """Score of each text: its worst window's, 0.0 without words.  Long texts go through in chunks."""
        scores = np.zeros(len(texts))
        for some in _chunks(texts):
            vectors, counts = [], []
            for piece in _pieces(texts[some[0]]) if len(some) == 1 else [[texts[i] for i in some]]:
                rows, n = word_inputs(piece)
                vectors.append(self.words(rows))
                counts.append(n)
            words = np.concatenate(vectors)
            places, exist, text = window_places(np.sum(counts, axis=0))
            np.maximum.at(scores, np.array(some)[text], _sigmoid(self.logits(words, places, exist).astype(np.float64)))
        return scores


def _chunks(texts: list[str]) -> Iterator[list[int]]:
    """Positions of texts that together have at most CHUNK characters, a longer text alone."""
    some, size = [], 0
    for i, text in enumerate(texts):
        if some and size + len(text) > CHUNK:
            yield some
            some, size = [], 0
        some.append(i)
        size += len(text)
    if some:
        yield some


def _pieces(text: str) -> Iterator[list[str]]:
    """A text in pieces of about CHUNK characters, cut at spaces where it has any."""
    at = 0
    while len(text) - at > CHUNK:
        cut = text.rfind(" ", at, at + CHUNK)
        cut = cut if cut > at else at + CHUNK
        yield [text[at:cut]]
        at = cut
    yield [text[at:]]


def _evidence(rows: np.ndarray, counts: np.ndarray, label: np.ndarray, fold: np.ndarray) -> Iterator[np.ndarray]:
    """Starting vectors from all texts, then for every fold from the texts outside it.

    They hold the log odds of the label for texts with an input, one place per kind, and for texts
    with it twice within a window: a word family can be usual once and telling only when it is
    repeated.  Inputs in fewer than SEEN texts are nan.
    """
    size, text = KINDS * BUCKETS, np.repeat(np.arange(counts.size), counts)
    holders = []
    for kind in range(KINDS):
        held = text * size + rows[:, kind]
        order = np.argsort(held, kind="stable")
        held = held[order]
        near = (held[1:] == held[:-1]) & (np.diff(order) < WINDOW)
        holders.append((kind, np.unique(held), np.unique(held[1:][near])))
    for left_out in (-1, *range(FOLDS)):
        used = fold != left_out
        n_hit, n_miss = max(1, label[used].sum()), max(1, (1 - label)[used].sum())
        vectors = np.zeros((size, WIDTH), np.float32)
        for kind, once, twice in holders:
            mine = slice(kind * BUCKETS, (kind + 1) * BUCKETS)
            for place, held in ((kind, once), (KINDS + REPEATED[kind], twice)):
                of, at = held // size, held % size - kind * BUCKETS
                hit = np.bincount(at, weights=label[of] * used[of], minlength=BUCKETS)
                miss = np.bincount(at, weights=(1 - label[of]) * used[of], minlength=BUCKETS)
                if held is once:
                    rare = hit + miss < SEEN
                vectors[mine, place] = np.log((hit / n_hit + 1 / n_hit) / (miss / n_miss + 1 / n_hit))
            vectors[mine][rare] = np.nan
        yield vectors


def _word_vectors(tables: np.ndarray, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """One vector per word, the sum over its inputs in the word's own of several tables; some words at a time."""
    total, flat = np.empty((len(rows), WIDTH), np.float32), tables.reshape(-1, WIDTH)
    for i in range(0, len(rows), 1 << 16):
        part = rows[i : i + (1 << 16)] + table[i : i + (1 << 16), None] * tables.shape[1]
        total[i : i + (1 << 16)] = Network(flat, {}).words(part)
    return total


def fit(texts: list[str], labels: Iterable[int], rounds: int = 4, steps: int = 200, seed: int = 7) -> Network:
    """Train on labelled texts.

    Labels belong to whole texts, so each round picks the windows to learn from: of a text with
    label 1 its most suspect window, of the others their most suspect one and two at random.
    The first round suspects by the evidence of single words, later ones by the network itself.
    The evidence that a text meets in training comes from other texts, so the network learns how
    far evidence holds for texts it has never seen.  Last, the bias is moved so that 0.5 parts the
    training texts best.
    """
    random, label = np.random.default_rng(seed), np.array(list(labels), np.float64)
    parts = [word_inputs([t]) for t in texts]
    rows = np.concatenate([r for r, _ in parts]) if parts else np.zeros((0, KINDS), np.int32)
    counts = np.array([n[0] for _, n in parts], np.int64)
    del parts
    if not rows.size or label.min() == label.max():
        net = Network.new(np.zeros(KINDS * BUCKETS, np.float32), seed)
        net.weights["out"][:] = 0
        net.weights["bias"][:] = 4 if label.size and label.min() == 1 else -4
        return net
    places, exist, text = window_places(counts)
    fold = random.permutation(label.size) % FOLDS
    starts = _evidence(rows, counts, label, fold)
    evidence = next(starts)
    known = ~np.isnan(evidence[:, 0])
    net = Network.new(evidence, seed)
    learned = np.zeros_like(net.vectors)
    others = np.empty((FOLDS, *learned.shape), np.float32)
    for part, vectors in enumerate(starts):
        others[part] = np.nan_to_num(vectors, copy=False)
    of = np.repeat(fold, counts)
    start = _word_vectors(others, rows, of)
    worth = start.sum(axis=1)
    suspect = np.where(exist, worth[places], -9).max(axis=1)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.weights.items()}
    speed = np.full(len(net.vectors), 1e-3, np.float32)
    step = 0
    for _ in range(rounds):
        order = np.lexsort((-suspect, text))
        worst = order[np.concatenate(([True], text[order][1:] != text[order][:-1]))]
        clean = np.flatnonzero(label[text] == 0)
        chosen = np.concatenate([worst, random.choice(clean, min(clean.size, 2 * worst.size), replace=False)])
        balance = (label[text[chosen]] == 0).sum() / max(1, (label[text[chosen]] == 1).sum())
        for batch in range(steps):
            i = batch * BATCH % chosen.size
            if i < BATCH:
                random.shuffle(chosen)
            part = chosen[i : i + BATCH]
            used = rows[places[part]]
            keep = (random.random(used.shape) >= DROPPED).astype(np.float32) / np.float32(1 - DROPPED)
            vectors = others[fold[text[part]][:, None, None], used] + learned[used]
            words = np.einsum("blkd,blk->bld", vectors, keep).reshape(-1, WIDTH)
            own = np.arange(words.shape[0]).reshape(part.size, WINDOW)
            trace: dict = {}
            logit = net.forward(words, own, exist[part], trace)
            y = label[text[part]].astype(np.float32)
            slope = (_sigmoid(logit) - y) * np.where(y == 1, np.float32(balance), np.float32(1)) / part.size
            grads, d_words = net.backward(words, own, exist[part], trace, slope.astype(np.float32))
            step += 1
            rate = 0.012 * (1 - step / (rounds * steps + 1))
            for k, g in grads.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                net.weights[k] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
            at, back = np.unique(used[exist[part]], return_inverse=True)
            g = np.zeros((at.size, WIDTH), np.float32)
            np.add.at(g, back.reshape(-1, KINDS), d_words[exist[part]][:, None, :] * keep[exist[part]][:, :, None])
            speed[at] += (g * g).mean(axis=1)
            learned[at] -= 2 * rate * g / np.sqrt(speed[at])[:, None] * known[at, None]
        words = _word_vectors(learned[None], rows, np.zeros_like(of))
        words += start
        suspect = net.logits(words, places, exist)
    net.vectors += learned
    most = np.full(label.size, -20.0)
    np.maximum.at(most, text, suspect)
    order = np.argsort(most)
    wrong = np.concatenate(([(1 - label).sum()], (1 - label).sum() + np.cumsum(2 * label[order] - 1)))
    best = np.flatnonzero(wrong == wrong.min())
    middle = best[best.size // 2]
    bounds = np.concatenate(([most[order[0]] - 1], most[order], [most[order[-1]] + 1]))
    net.weights["bias"] -= np.float32((bounds[middle] + bounds[middle + 1]) / 2)
    return net


def fit_labelled(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, class_bytes: int = SAMPLE_BYTES) -> Network:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, label) marks 0 or 1.

    At most ``per_class`` documents of each label are used, chosen by a hash of their ids; if their
    texts have more than ``class_bytes`` together, the longest are left out.  So what reaches the
    driver is bounded.  Rows with another or no label are ignored.
    """
    at = F.xxhash64("doc_id")
    some = [labels.where(F.col("label") == y).select("doc_id", "label").distinct().orderBy(at, "doc_id").limit(per_class) for y in (0, 1)]
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(some[0].unionByName(some[1])), "doc_id")
    shortest = Window.partitionBy("label").orderBy(F.octet_length("text"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    kept = found.withColumn("bytes", F.sum(F.octet_length("text")).over(shortest)).where(F.col("bytes") <= class_bytes)
    rows = kept.select("doc_id", "text", "label").orderBy("doc_id").collect()
    return fit([r["text"] for r in rows], [r["label"] for r in rows])


def toxicity(docs: DataFrame, network: Network, text: str = "text") -> Column:
    """Column with the toxicity score (0 to 1) of ``docs``' text column."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((network.vectors, network.weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = Network(*shared.value)
        for batch in batches:
            yield pd.Series(net.score_texts([t or "" for t in batch]))

    return score(F.col(text))
