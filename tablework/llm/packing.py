"""Pack tokenised documents into as few fixed-size sequences as possible.

Documents become token pieces of 1 to ``capacity`` tokens. How pieces of each length combine is decided on
the histogram of lengths, which has at most ``capacity`` rows however large the corpus is:

1. Linear grouping: large pieces (above a given share of the capacity) are ordered by length and cut into groups of equal
   cardinality; every piece counts as long as the longest of its group.
2. With those few sizes, the fractional bin-packing programme over configurations (multisets of sizes that fit
   one sequence) is solved by column generation, and each configuration is used a whole number of times.
3. The real pieces take their group's places, which frees the room lost by rounding.
4. All remaining pieces go, longest first, into the fullest sequences that still hold them.

The plan is made for several groupings, and the one with the fewest sequences is kept.

The result is a list of placements over ranges of "the n-th piece of length l", so every piece finds its
sequence and offset by one lookup, with no task holding more than its own rows.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.common import text_rows, written

#: length, first, count, sequence, per_sequence, offset (see ``plan``)
Placement = tuple[int, int, int, int, int, int]
#: Distinct words whose ids one Python worker remembers.
CACHED_WORDS = 400_000
_GAPS = re.compile(r"\s\s")


#: How the vocabulary's byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _WordIds(dict):
    """The ids of a word with the space before it, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ids = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> bytes:
        ids = self.ids(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def document(self, text: str) -> bytes:
        """Ids of a whole text. The tokenizer never joins across a single space between two other
        characters that are not white space, so words are encoded once each; other texts go in whole."""
        if _GAPS.search(text):
            return self.encode(text)
        first, *words = text.split(" ")
        if len(self) > CACHED_WORDS:
            self.clear()
        return self.encode(first) + b"".join([self[w] for w in words])

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(" " + word)
        return ids


@lru_cache(maxsize=1)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, numbered within its task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = _word_ids(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        end = struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = words.document(text) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]),
                                 part, seen[length]))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")


def _best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes within ``capacity`` that is worth most."""
    best = np.zeros(capacity + 1)
    picks = []
    for _ in range(capacity // int(sizes.min())):
        options = np.full((len(sizes), capacity + 1), -1.0)
        for i, s in enumerate(sizes):
            options[i, s:] = best[:capacity + 1 - s] + worth[i]
        pick = options.argmax(0)
        value = options.max(0)
        pick[value <= best + 1e-12] = -1
        picks.append(pick)
        best = np.maximum(best, value)
    config, room = np.zeros(len(sizes), int), capacity
    for pick in reversed(picks):
        if pick[room] >= 0:
            config[pick[room]] += 1
            room -= sizes[pick[room]]
    return float(config @ worth), config


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 400) -> list[tuple[int, np.ndarray]]:
    """How often to use which configuration: the fractional optimum, rounded down."""
    basis = np.diag(capacity // sizes).astype(float)
    use = counts / np.diag(basis)
    for _ in range(rounds):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, config = _best_configuration(sizes, worth, capacity)
        if value <= 1 + 1e-9:
            break
        change = np.linalg.solve(basis, config.astype(float))
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        use = np.maximum(use - step * change, 0)
        use[leaves] = step
        basis[:, leaves] = config
    return [(int(n + 1e-6), basis[:, j].round().astype(int)) for j, n in enumerate(use) if int(n + 1e-6)]


#: Groupings that are tried: number of groups, and the share of a sequence above which a piece counts as large.
GROUPINGS = ((96, 6), (96, 3), (48, 2))


def best_plan(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """The plan with the fewest sequences over all ``GROUPINGS``."""
    return min((plan(histogram, capacity, *grouping) for grouping in GROUPINGS),
               key=lambda placed: max((start - (-n // per) for _, _, n, start, per, _ in placed), default=0))


def plan(histogram: dict[int, int], capacity: int, groups: int, share: int) -> list[Placement]:
    """Placements (length, first, count, sequence, per_sequence, offset).

    Pieces ``first`` to ``first + count - 1`` of that length go, ``per_sequence`` at a time, into the sequences
    from ``sequence`` on, the first of each at ``offset``.
    """
    placed, used, opened = [], defaultdict(int), 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: ranges (sequence, count)
    large = sorted((length for length in histogram if capacity / share < length < capacity), reverse=True)
    total = sum(histogram[length] for length in large)
    members: list[list[list[int]]] = []  # of each group: [length, count] from the longest on
    each, filled = max(1, -(-total // groups)), 0
    for length in large:
        left = histogram[length]
        while left:
            if filled % each == 0:
                members.append([])
            n = min(left, each - filled % each)
            members[-1].append([length, n])
            left, filled = left - n, filled + n
    if members:
        merged: dict[int, list[list[int]]] = {}
        for runs in members:  # groups that round to the same size are one size
            merged.setdefault(runs[0][0], []).extend(runs)
        sizes = np.array(list(merged))
        counts = np.array([sum(n for _, n in runs) for runs in merged.values()], float)
        for times, config in configurations(sizes, counts, capacity):
            slots = [merged[int(sizes[g])] for g in np.flatnonzero(config) for _ in range(config[g])]
            while times and slots:
                slots = [s for s in slots if s]
                runs = defaultdict(int)
                for s in slots:
                    runs[id(s)] += 1
                n = min([times, *(s[0][1] // runs[id(s)] for s in slots)])
                if n == 0:  # a run shorter than the places it would fill: one sequence, piece by piece
                    n = 1
                offset = 0
                for s in slots:
                    if not s:
                        continue
                    length = s[0][0]
                    placed.append((length, used[length], n, opened, 1, offset))
                    used[length] += n
                    offset += length
                    s[0][1] -= n
                    if s[0][1] == 0:
                        s.pop(0)
                if offset:
                    room[capacity - offset].append((opened, n))
                    opened += n
                times -= n
    for length in sorted(histogram, reverse=True):
        left = histogram[length] - used[length]
        while left:
            free = min((f for f, ranges in room.items() if f >= length and ranges), default=None)
            if free is None:
                free, fits = capacity, capacity // length
                start, n = opened, -(-left // fits)
                opened += n
            else:
                start, n = room[free].pop()
            fits = free // length
            full = min(n, left // fits)
            if full:
                placed.append((length, used[length], full * fits, start, fits, capacity - free))
                used[length], left = used[length] + full * fits, left - full * fits
                room[free - fits * length].append((start, full))
            if full < n and 0 < left < fits:
                placed.append((length, used[length], left, start + full, left, capacity - free))
                room[free - left * length].append((start + full, 1))
                used[length], left, full = used[length] + left, 0, full + 1
            if full < n:
                room[free].append((start + full, n - full))
    return placed


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE rank file (token in base64, rank) that every executor can read,
    by default ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``. ``end_id`` ends each document.
    Only documents longer than a sequence are cut; their first piece takes the odd rest. A null text counts as
    empty and still gives one piece, its end token. Repeated rows and null ids are packed like any other row.

    Returns one row per piece: doc_id, piece, start (tokens of the document before it), length, ids_crc32,
    sequence_id, offset (place in the sequence). An empty table gives an empty result.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = written(token_pieces(text_rows(docs), tokenizer, capacity, end_id), "packing")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placements = np.array(sorted(best_plan(histogram, capacity)), dtype=np.int64).reshape(-1, 6)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (placements[:, 0] << 48) | placements[:, 1]
        for batch in batches:
            length, nth = batch.column("length").to_numpy(), batch.column("nth").to_numpy()
            _, first, _, sequence, per, offset = placements[np.searchsorted(keys, (length << 48) | nth, "right") - 1].T
            beyond = nth - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + beyond // per), pa.array(offset + beyond % per * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
