"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last ``WINDOW`` characters decides where a text is cut: wherever its low
bits are zero, a chunk ends.  Equal passages are therefore cut alike, wherever they stand.  Every
chunk leaves a signature of ``SYMBOL`` letters, and a fingerprint holds the signatures at two block
sizes, one twice the other, so that texts of somewhat different lengths still have a size in common.
There the signatures are compared by edit distance (insertions and deletions).

A chunk is at least a quarter of the block size and at most four times as long: monotonous text,
which has a cut everywhere or nowhere, gets neither a boundless fingerprint nor an empty one.

Defined results: null counts as the empty text; equal texts have equal fingerprints and likeness 1;
an empty text has likeness 0 to any other; texts whose block sizes differ by more than a factor of
two have likeness 0.  Texts are read whole at any length.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that the rolling hash sees, chunks a text has at most at its block size, letters of a chunk's signature.
WINDOW, CHUNKS, SYMBOL = 7, 64, 3
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "S1")
#: Odd multipliers of the rolling hash and of its mixing.
_ROLL, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _rolling(text: str) -> np.ndarray:
    """The mixed hash of the ``WINDOW`` characters that end at each position."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    value = codes.copy()
    for back in range(1, min(WINDOW, len(codes))):
        value[back:] += codes[:-back] * _ROLL ** np.uint64(back)
    value *= _MIX
    value ^= value >> np.uint64(32)
    value *= _MIX
    return value ^ (value >> np.uint64(29))


def _signature(hashes: np.ndarray, block: int) -> str:
    """Signatures of the chunks that ``hashes`` are cut into at a block size."""
    length = len(hashes)
    cuts = (np.flatnonzero((hashes & np.uint64(block - 1)) == 0) + 1).tolist()
    least, most, starts, start = max(1, block // 4), 4 * block, [], 0
    while start < length:
        starts.append(start)
        at = bisect_left(cuts, start + least)
        start = min(cuts[at] if at < len(cuts) else length, start + most)
    if not starts:
        return ""
    sums = np.add.reduceat(hashes, starts) * _MIX
    digits = np.stack([(sums >> np.uint64(58 - 6 * i)) & np.uint64(63) for i in range(SYMBOL)], axis=1)
    return _LETTERS[digits.astype(np.intp)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block size:signatures:signatures at twice the size`` of a text."""
    hashes = _rolling(text or "") if text else np.empty(0, np.uint64)
    block = 1
    while len(hashes) > block * CHUNKS:
        block *= 2
    return f"{block}:{_signature(hashes, block)}:{_signature(hashes, 2 * block)}"


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one row of the edit table per machine operation."""
    places: dict[str, int] = {}
    for i, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for symbol in b:
        hit = row & places.get(symbol, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def likeness(a: str, b: str) -> float:
    """Share of two fingerprints that stays when one is edited into the other, from 0 to 1."""
    if a == b:
        return 1.0
    signatures = []
    for mark in (a, b):
        block, fine, coarse = mark.split(":")
        signatures.append({int(block): fine, 2 * int(block): coarse})
    shared = signatures[0].keys() & signatures[1].keys()
    if not shared:
        return 0.0
    one, other = ([s[i : i + SYMBOL] for i in range(0, len(s), SYMBOL)] for s in (found[min(shared)] for found in signatures))
    edits = len(one) + len(other) - 2 * _common(one, other)
    return 1 - edits / max(1, len(one) + len(other))


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text."""
    return F.pandas_udf(lambda texts: pd.Series([fingerprint(t) for t in texts], dtype=object), "string")(text)


def likenesses(one: Column, other: Column) -> Column:
    """The likeness of each pair of fingerprints."""
    return F.pandas_udf(lambda a, b: pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float), "double")(one, other)
