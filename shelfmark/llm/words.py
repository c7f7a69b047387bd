"""Hashes of the words of many texts at once, for tasks that compare texts."""

from __future__ import annotations

import numpy as np


def mix(value: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word (lower-cased, parted by white space), in order, and the words per text."""
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(raw), np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    start, end = edges[::2], edges[1::2]
    text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), start, side="right")
    counts = np.bincount(text, minlength=len(texts))
    if not start.size:
        return np.zeros(0, np.uint64), counts
    place = np.arange(data.size, dtype=np.uint64)
    place[start[0] :] -= np.repeat(start.astype(np.uint64), np.diff(np.append(start, data.size)))
    value = (place * np.uint64(257) + data) * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    value[~inside] = 0
    return mix(np.add.reduceat(value, start)), counts


def shingle_hashes(texts: list[str], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``words`` words, and the runs per text.

    A text with fewer words has one run of all its words; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    runs = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(counts.size), runs)
    ends = np.cumsum(counts)
    at = (ends - counts)[text] + np.arange(text.size) - np.repeat(np.cumsum(runs) - runs, runs)
    value, hashes = np.zeros(text.size, np.uint64), np.append(hashes, np.zeros(words, np.uint64))
    for i in range(words):
        value = value * np.uint64(0x100000001B3) + np.where(at + i < ends[text], hashes[at + i], np.uint64(0))
    return mix(value), runs
