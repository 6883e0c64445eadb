"""Find benchmark passages in documents, also where some of their words were replaced.

Both sides are hashed under fixed masks that look at some positions of a token window and ignore the others, so a
replaced word spoils only the windows that look at it. Documents test their windows against a fixed-size filter of
the benchmark's hashes and send on only hits, with the tokens around them. Hits join the benchmark's windows by hash;
each alignment found is then compared token by token.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import text_rows, word_hashes, written

#: Window positions that each mask looks at. However a fifth of the words is replaced, one of the ``LONG`` masks finds
#: every stretch of 12 words or more, and one of the ``SHORT`` masks every stretch of 5 words or more.
LONG = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))
SHORT = ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4))
_PUNCTUATION = string.punctuation.encode()
#: One odd number per window position.
_FACTORS = np.random.default_rng(1).integers(1 << 62, size=6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = 1 << 25


def tokens(text: str) -> np.ndarray:
    """A 64-bit hash for every word; case and ASCII punctuation don't matter."""
    return word_hashes(text.lower().encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION))


def masks_for(size: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find every stretch of ``size`` words or more."""
    return LONG if size >= 12 else SHORT


def windows(words: np.ndarray, masks: Iterable[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every window under every mask."""
    hashes, starts = [], []
    for mask in masks:
        n = len(words) - mask[-1]
        if n > 0:
            mixed = np.full(n, sum(1 << at for at in mask), np.uint64)
            for at in mask:
                mixed += words[at:at + n] * _FACTORS[at]
            hashes.append(mixed ^ (mixed >> np.uint64(31)))
            starts.append(np.arange(n))
    return (np.concatenate(hashes), np.concatenate(starts)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, int))


def _bits(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(shift)) % np.uint64(_FILTER_BITS)).astype(np.int64) for shift in (0, 18, 36)]


def _longest_stretch(equal: np.ndarray, share: float) -> tuple[int, int]:
    """Start and end of the longest stretch in which at least ``share`` of the tokens are equal."""
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1 - share, -share))])
    # a stretch holds the share if the total is no lower at its end; the highest total still to come never rises
    to_come = np.maximum.accumulate(total[::-1])[::-1]
    ends = np.searchsorted(-to_come, -total, "right") - 1
    start = int((ends - np.arange(len(total))).argmax())
    return start, int(ends[start])


def find_passages(docs: DataFrame, benchmark: DataFrame, least: int = 12, share: float = 0.8) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    A passage counts if at least ``least`` consecutive words of an item (or the whole item, if shorter but of at
    least 5 words) stand in the document with at least ``share`` of them equal. For shares from 0.8 on, every
    such passage is found. Returns doc_id, item_id, first_word, n_words (where in the document) and matched (share of
    equal words), the longest place per document and item. Null texts and null ids take no part; repeated ids give one
    row per item. Without a passage the result is empty.
    """
    def item_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text in zip(batch["doc_id"], batch["text"]):
                words = tokens(text)
                if len(words) >= 5:
                    hashes, starts = windows(words, masks_for(min(least, len(words))))
                    yield pd.DataFrame({"item_id": item_id, "hash": hashes.view(np.int64), "at": starts, "size": len(words)})

    def item_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"item_id": batch["doc_id"], "item": [tokens(t).tobytes() for t in batch["text"]]})

    items = text_rows(benchmark, "item_id").where("doc_id IS NOT NULL")
    known = written(items.mapInPandas(item_windows, "item_id long, hash long, at long, size long"), "benchmark")
    shortest, longest = (n or 0 for n in known.agg(F.min("size"), F.max("size")).first())
    masks = {*masks_for(min(least, shortest)), *masks_for(min(least, longest))}

    # the filter: one bit per place, 64 places a row, so it has at most _FILTER_BITS / 64 rows however long the benchmark
    def words_of_filter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.unique(np.concatenate(_bits(batch["hash"].to_numpy().view(np.uint64))))
            yield pd.DataFrame({"word": bits >> 6, "bits": (np.uint64(1) << (bits & 63).astype(np.uint64)).view(np.int64)})

    rows = (known.select("hash").mapInPandas(words_of_filter, "word long, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas())
    packed = np.zeros(_FILTER_BITS // 64, np.uint64)
    packed[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(packed)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = tokens(text)
                hashes, starts = windows(words, masks)
                for shift in (0, 18, 36):
                    bits = ((hashes >> np.uint64(shift)) % np.uint64(_FILTER_BITS)).astype(np.int64)
                    hit = (marks[bits >> 6] >> (bits & 63).astype(np.uint64)) & np.uint64(1) == 1
                    hashes, starts = hashes[hit], starts[hit]
                if not len(hashes):
                    continue
                order = np.argsort(starts, kind="stable")
                hashes, starts = hashes[order], starts[order]
                for group in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts) > 2 * longest) + 1):
                    begin = max(0, int(starts[group[0]]) - longest)
                    found.append((doc_id, begin, words[begin:int(starts[group[-1]]) + longest].tobytes(),
                                  hashes[group].view(np.int64).tolist(), starts[group].tolist()))
            columns = list(zip(*found)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "begin", "words", "hashes", "starts"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    places = written(text_rows(docs).where("doc_id IS NOT NULL").mapInArrow(
        hits, "doc_id long, begin long, words binary, hashes array<long>, starts array<long>"), "decontamination")
    aligned = (places.select("doc_id", "begin", F.explode(F.arrays_zip("hashes", "starts")).alias("hit"))
               .select("doc_id", "begin", F.col("hit.hashes").alias("hash"), F.col("hit.starts").alias("start"))
               .join(known.select("hash", "item_id", "at"), "hash")
               .select("doc_id", "begin", "item_id", (F.col("start") - F.col("at")).alias("shift")).distinct())

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for r in batch.itertuples():
                item, words = np.frombuffer(r.item, np.uint64), np.frombuffer(r.words, np.uint64)
                skip = max(0, r.begin - r.shift)
                at = r.shift + skip - r.begin
                n = min(len(item) - skip, len(words) - at)
                if n <= 0:
                    continue
                equal = item[skip:skip + n] == words[at:at + n]
                start, end = _longest_stretch(equal, share - 1e-9)
                if end - start >= max(5, min(least, len(item))):
                    found.append((r.doc_id, r.item_id, r.shift + skip + start, end - start, float(equal[start:end].mean())))
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "first_word", "n_words", "matched"])

    checked = (aligned.join(places.select("doc_id", "begin", "words"), ["doc_id", "begin"])
               .join(items.mapInPandas(item_tokens, "item_id long, item binary"), "item_id")
               .mapInPandas(verify, "doc_id long, item_id long, first_word long, n_words long, matched double"))
    best = F.max(F.struct("n_words", "matched", (-F.col("first_word")).alias("minus"))).alias("best")
    return checked.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.minus")).alias("first_word"), F.col("best.n_words").alias("n_words"),
        F.col("best.matched").alias("matched"))
