"""Packing documents into training sequences: best fit, then local search by exchanges.

Documents are tokenized on the executors and only longer ones than a sequence are cut.  Pieces
are dealt into blocks by a hash and every block is packed on its own, so the work spreads over
the cluster; a block holds about ``BLOCK`` pieces and costs at most about one sequence.  Within
a block, pieces go longest first to the fullest sequence with room.  Then the search tries to
empty the least filled sequence: a document moves, or is exchanged for one or any two shorter
ones, whenever the fuller sequence gains, until nothing more can be emptied.

Defined results: null text is an empty document, which still has its end mark; repeated rows are
packed each; texts of any length are packed whole; other columns play no part.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import materialize, ship_package

#: Tokens in a sequence, the id that ends a document, pieces packed together.
SEQUENCE, END, BLOCK = 2048, 0, 20_000
#: Tokens that a task holds before it hands their pieces on.
HELD = 500_000
#: White space too long for the fast encoder, whose pattern looks ahead from every place in it.
LONG_SPACE = re.compile(r"\s{10000}")
#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_tokenizer(vocabulary: dict[str, int], marks: dict[str, int]):
    """A fast encoder for a byte-level vocabulary whose ids follow the order of its merges, and ``marks`` with ids of their own."""
    import tiktoken

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=marks)


def token_pieces(docs: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece of every document.

    A document's first piece takes what full pieces leave over.  ``tokenizer_file`` is read on
    the driver and its vocabulary (of fixed size) is sent to the tasks.  A text that holds one of
    the vocabulary's added tokens, such as an end mark, gets that token's single id there.
    ``with_ids`` adds the pieces' token ids.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = file.read()
    model = json.loads(source)
    marks = {t["content"]: t["id"] for t in model["added_tokens"]}
    shared = docs.sparkSession.sparkContext.broadcast(({t: i for t, i in model["model"]["vocab"].items() if t not in marks}, marks, source))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        vocabulary, marks, source = shared.value
        encoding, patient = byte_tokenizer(vocabulary, marks), None
        names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                if LONG_SPACE.search(text):
                    patient = patient or Tokenizer.from_str(source)
                    ids = patient.encode(text, add_special_tokens=False).ids
                else:
                    ids = encoding.encode(text, allowed_special="all")
                ids = np.array([*ids, END], "<u4")
                start, end, piece = 0, len(ids) % SEQUENCE or SEQUENCE, 0
                while start < len(ids):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), *[ids[start:end].astype(np.int32)] * with_ids))
                    start, end, piece = end, end + SEQUENCE, piece + 1
                held += len(ids)
                if held >= HELD:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, 
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def pack(lengths: np.ndarray, room: int = SEQUENCE) -> np.ndarray:
    """The bin of every piece, numbered from 0 without gaps."""
    bins = np.empty(len(lengths), np.int64)
    free: list[int] = []
    by_free: dict[int, list[int]] = {}
    levels: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        at = bisect_left(levels, size)
        if at < len(levels):
            level = levels[at]
            bin_ = by_free[level].pop()
            if not by_free[level]:
                del by_free[level], levels[at]
        else:
            bin_, level = len(free), room
            free.append(room)
        bins[i], free[bin_] = bin_, level - size
        if free[bin_]:
            if free[bin_] not in by_free:
                by_free[free[bin_]] = []
                insort(levels, free[bin_])
            by_free[free[bin_]].append(bin_)
    return np.unique(_search(lengths, bins, np.array(free, np.int64), room), return_inverse=True)[1] if len(lengths) else bins


def _search(lengths: np.ndarray, bins: np.ndarray, free: np.ndarray, room: int) -> np.ndarray:
    """Empty the least filled bins by moves and exchanges that always add to the squared fill.

    Passes over the bins repeat until one empties nothing more.
    """
    fewest, left = -(-int(lengths.sum()) // room), len(free)
    if left <= fewest:
        return bins
    loose = np.flatnonzero(free[bins] > 0)
    size, of = lengths[loose], bins[loose].copy()
    members: dict[int, list[int]] = {}
    for j, b in enumerate(of.tolist()):
        members.setdefault(b, []).append(j)
    # Every two pieces of one bin; pairs that a move parts stay listed and no longer count.
    pairs = [np.array(list(combinations(m, 2)), np.int64).reshape(-1, 2) for m in members.values()]
    one, other = np.concatenate(pairs).T if pairs else np.empty((2, 0), np.int64)
    emptied = True
    while emptied and left > fewest:
        emptied = False
        for victim in sorted((b for b in members if members[b]), key=lambda b: -free[b]):
            if left <= fewest:
                break
            while members[victim]:
                best, gain = None, 0
                fuller = (of != victim) & (free[of] <= free[victim])
                together = np.flatnonzero((of[one] == of[other]) & fuller[one])
                both, spare = size[one[together]] + size[other[together]], free[of[one[together]]]
                for j in sorted(members[victim], key=lambda j: -size[j]):
                    a = int(size[j])
                    fits = np.flatnonzero(fuller & (free[of] >= a))
                    if fits.size:
                        best = (j, int(of[fits[np.argmin(free[of[fits]])]]), ())
                        break
                    gained = np.where(fuller & (size < a) & (a - size <= free[of]), a - size, 0)
                    k = int(np.argmax(gained))
                    if gained[k] > gain:
                        best, gain = (j, int(of[k]), (k,)), int(gained[k])
                    gained = np.where((both < a) & (a - both <= spare), a - both, 0)
                    k = int(np.argmax(gained)) if gained.size else 0
                    if gained.size and gained[k] > gain:
                        pair = int(one[together[k]]), int(other[together[k]])
                        best, gain = (j, int(of[pair[0]]), pair), int(gained[k])
                if best is None:
                    break
                j, target, back = best
                for k, source, to in [*((k, target, victim) for k in back), (j, victim, target)]:
                    members[source].remove(k)
                    one, other = np.append(one, members[to]).astype(np.int64), np.append(other, [k] * len(members[to])).astype(np.int64)
                    members[to].append(k)
                    free[source] += size[k]
                    free[to] -= size[k]
                    of[k] = to
            if not members[victim]:
                left, emptied = left - 1, True
    bins[loose] = of
    return bins


def pack_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """One row per piece: those of ``token_pieces`` with ``sequence_id`` and the ``offset`` there."""
    ship_package(docs.sparkSession)
    pieces = materialize(token_pieces(docs, tokenizer_file, with_ids).withColumn("line", F.monotonically_increasing_id()), "pieces")
    slim = pieces.drop("ids")
    full = slim.where(F.col("length") == SEQUENCE)
    rest = slim.where(F.col("length") < SEQUENCE)
    blocks = max(1, round(rest.count() / BLOCK))
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def place(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "doc_id", "piece"], ascending=False, kind="stable", ignore_index=True)
        block["sequence_id"] = (key[0] << 32) + pack(block["length"].to_numpy())
        block["offset"] = block.groupby("sequence_id")["length"].cumsum() - block["length"]
        return block.drop(columns="block")

    packed = rest.withColumn("block", F.pmod(F.xxhash64("line"), F.lit(blocks))).groupBy("block").applyInPandas(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, line long, sequence_id long, offset long")
    alone = full.withColumn("sequence_id", -1 - F.col("line")).withColumn("offset", F.lit(0).cast("long"))
    placed = packed.unionByName(alone)
    return (placed.join(pieces.select("line", "ids"), "line") if with_ids else placed).drop("line")
