"""Remove lines that repeat across documents, keeping each in the first document that holds it.

The hashes of all distinct lines are cut into shards. Each shard builds a minimal perfect hash over its hashes,
which gives every one its own slot in three compact arrays: a fingerprint, the number of documents (up to 2, which
is all that counts) and the first document. Documents do not send their lines anywhere: chunks of documents ask
about the distinct hashes they hold, each once, are answered from the arrays, and then filter their own text.
A line that stands in a third of all documents is therefore asked about once per chunk, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = b" \t\n\x0b\x0c\r"
#: Characters of text in a chunk of documents, and line hashes in a shard, on average.
CHUNK, SHARD = 8_000_000, 200_000
#: Documents of a chunk that are taken apart at once.
SLICE = 256


class PerfectHash:
    """A minimal perfect hash: maps n known, distinct 64-bit numbers to 0 .. n - 1.

    Level by level, each number asks for one of twice as many places as numbers are left; those that are alone in
    their place keep it, the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, first = [], 0
        while len(keys):
            size = 2 * len(keys) + 1
            places = self._places(keys, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            self.levels.append((size, alone, first + np.cumsum(alone) - 1))
            keys, first = keys[~alone[places]], first + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.view(np.uint64) ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found = np.zeros(len(keys), np.int64)
        left = np.arange(len(keys))
        for level, (size, alone, ranks) in enumerate(self.levels):
            places = self._places(keys[left], level, size)
            here = alone[places]
            found[left[here]] = ranks[places[here]]
            left = left[~here]
        return found


def _line_keys(text: str, least: int) -> tuple[list[bytes], list[int | None]]:
    """The lines of a text and the hash of each line's key; None for keys below ``least`` characters."""
    import xxhash

    lines = text.encode("utf-8", "surrogatepass").split(b"\n")
    keys = [line.strip(BLANK).lower() for line in lines]
    return lines, [xxhash.xxh3_64_intdigest(k) if len(k) >= least and (len(k) >= 4 * least or len(k.decode("utf-8", "replace")) >= least)
                   else None for k in keys]


def _signed(hashes) -> np.ndarray:
    return np.array(hashes, dtype=np.uint64).view(np.int64)


def dedup_lines(docs: DataFrame, least: int = 10, carry: Sequence[str] = ()) -> DataFrame:
    """Drop every line whose key stands in another document with a smaller ``doc_id``.

    A line's key is the line without white space at its ends and with A-Z lower-cased; keys below ``least``
    characters never count. Lines end at \\n. Returns per row of ``docs``: doc_id, n_lines, n_dropped, text (the
    lines that stay), row (the values of the columns named in ``carry``, as a struct). A null text counts as one empty
    line. Rows with a null id keep all their lines and claim none; repeated ids are one document.
    """
    row = F.struct(*([docs[c] for c in carry] or [F.lit(True)])).alias("row")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), row)
    size = docs.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0
    chunks = size // CHUNK + 1
    docs = docs.withColumn("chunk", F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")),
                                           F.lit(chunks)).cast("int"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], list[int]] = {}
            for doc_id, text, chunk in zip(*(c.to_pylist() for c in batch.columns)):
                for h in set(_line_keys(text, least)[1]) - {None} if doc_id is not None else ():
                    seen = found.setdefault((h, chunk), [doc_id, doc_id])
                    seen[0], seen[1] = min(seen[0], doc_id), max(seen[1], doc_id)
            hashed, chunk = zip(*found) if found else ((), ())
            first, last = zip(*found.values()) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(_signed(hashed)), pa.array(chunk, pa.int32()),
                                              pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                                             ["hash", "chunk", "first", "last"])

    asked = (docs.select("doc_id", "text", "chunk").mapInArrow(hashes, "hash long, chunk int, first long, last long")
             .groupBy("hash", "chunk").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    shards = size // (100 * SHARD) + 1

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        hashed = rows["hash"].to_numpy()
        distinct = np.unique(hashed)
        index = PerfectHash(distinct)
        prints = np.zeros(len(distinct), np.uint32)
        prints[index.slots(distinct)] = distinct.view(np.uint64).astype(np.uint32)
        slots = index.slots(hashed)
        first, last = np.full(len(distinct), np.iinfo(np.int64).max), np.full(len(distinct), np.iinfo(np.int64).min)
        np.minimum.at(first, slots, rows["first"].to_numpy())
        np.maximum.at(last, slots, rows["last"].to_numpy())
        count = np.where(first < last, 2, 1).astype(np.uint8)
        repeated = (count[slots] > 1) & (prints[slots] == hashed.view(np.uint64).astype(np.uint32))
        return pd.DataFrame({"chunk": rows["chunk"][repeated], "hash": hashed[repeated], "owner": first[slots[repeated]]})

    shared = (asked.withColumn("shard", F.pmod("hash", F.lit(shards))).groupBy("shard")
              .applyInPandas(answer, "chunk int, hash long, owner long"))

    def keep(texts: pa.Table, repeated: pa.Table) -> pa.Table:
        owner = dict(zip(repeated["hash"].to_numpy().view(np.uint64).tolist(), repeated["owner"].to_pylist()))
        done = [pa.table([pa.array([], t) for t in types], names)]
        # slice by slice, so that only few texts are held as Python objects
        for part in texts.select(["doc_id", "text"]).to_batches(max_chunksize=SLICE):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                lines, keys = _line_keys(text, least)
                kept = lines if doc_id is None else [line for line, h in zip(lines, keys) if owner.get(h, doc_id) == doc_id]
                rows.append((doc_id, len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8", "surrogatepass")))
            done.append(pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names))
        return pa.concat_tables(done).append_column("row", texts["row"])

    names, types = ["doc_id", "n_lines", "n_dropped", "text"], [*[pa.int64()] * 3, pa.string()]
    schema = T.StructType([*(T.StructField(n, T.LongType()) for n in names[:3]), T.StructField("text", T.StringType()),
                           docs.schema["row"]])
    return docs.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(keep, schema)
