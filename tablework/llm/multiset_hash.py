"""Fingerprints of documents that follow from their paragraphs in any order, and that can be changed paragraph by paragraph.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors, each
component modulo a power of two. Adding a paragraph adds its vector, deleting one subtracts it, and two documents with
the same paragraphs have the same sum whatever their order.

The vector has two parts. The first is spread evenly over all its values and tells whether two documents are equal. The
second counts the paragraph's short stretches of text in few places, with a sign for each; its difference between two
documents is small when they share most of their text, which gives their likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.llm.common import mix

#: Components of the first part (modulo 2 ** 16) and of the second (modulo 2 ** 32).
EXACT, LIKE = 1024, 512
#: Bytes in a stretch of text that is counted; paragraphs hashed at once; bytes of text counted at once.
STRETCH, PARAGRAPHS, SLICE = 16, 512, 1 << 20
#: Rows held as Python texts at once.
ROWS = 64


def _stretches(paragraphs: bytes) -> np.ndarray:
    """Signed counts of the stretches of text that start inside the paragraphs; none crosses into the next paragraph."""
    padded = paragraphs.replace(b"\n", b"\n" * STRETCH) + b"\n" * (2 * STRETCH)
    total = np.zeros(LIKE, np.int64)
    for start in range(0, len(padded) - 2 * STRETCH, SLICE):
        n = min(SLICE, len(padded) - 2 * STRETCH - start)
        first, second = (np.ndarray(n, "<u8", padded, start + at, (1,)) for at in (0, 8))
        inside = np.frombuffer(padded, np.uint8, n, start) != 10
        mixed = mix(first[inside] * np.uint64(0x9E3779B97F4A7C15) + mix(second[inside]))
        places = (mixed & np.uint64(2 * LIKE - 1)).astype(np.int64)
        counts = np.bincount(places, minlength=2 * LIKE)
        total += counts[::2] - counts[1::2]
    return total


def paragraph_sum(paragraphs: Iterable[bytes]) -> bytes:
    """The sum of the paragraphs' vectors: ``EXACT`` 16-bit and then ``LIKE`` 32-bit little-endian numbers."""
    paragraphs = list(paragraphs)
    exact = np.zeros(EXACT, np.uint16)
    for start in range(0, len(paragraphs), PARAGRAPHS):
        hashed = b"".join(hashlib.shake_128(p).digest(2 * EXACT) for p in paragraphs[start:start + PARAGRAPHS])
        exact += np.frombuffer(hashed, "<u2").reshape(-1, EXACT).sum(0, dtype=np.uint16)
    return exact.tobytes() + _stretches(b"\n".join(paragraphs)).astype(np.uint32).tobytes()


def text_sum(text: str | None) -> bytes:
    """The fingerprint of a text, whose lines are its paragraphs. A null text counts as empty, which is one empty line."""
    return paragraph_sum((text or "").encode("utf-8", "surrogatepass").split(b"\n"))


def combined(one: bytes, other: bytes, sign: int = 1) -> bytes:
    """The fingerprint with the other's paragraphs added, or taken out with ``sign`` -1."""
    cut = 2 * EXACT
    return b"".join((np.frombuffer(one[part], kind) + np.frombuffer(other[part], kind) * kind(sign % 2 ** (8 * kind().nbytes))).tobytes()
                    for part, kind in ((slice(cut), np.uint16), (slice(cut, None), np.uint32)))


def likeness_of(one: bytes, other: bytes) -> float:
    """From 0 for texts without common stretches to 1 for equal ones: twice what both share over what both hold."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(x, np.int32, LIKE, 2 * EXACT).astype(np.float64) for x in (one, other))
    held = a @ a + b @ b
    return float(np.clip(2 * (a @ b) / held, 0, 1)) if held else 1.0


@F.pandas_udf(T.BinaryType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of each text."""
    return text.map(text_sum)


@F.pandas_udf(T.BinaryType())
def changed(held: pd.Series, added: pd.Series, deleted: pd.Series) -> pd.Series:
    """Each fingerprint after paragraphs were added and deleted, both given as texts; null stands for none."""
    for texts, sign in ((added, 1), (deleted, -1)):
        held = pd.Series([h if t is None else combined(h, text_sum(t), sign) for h, t in zip(held, texts)], held.index)
    return held


@F.pandas_udf(T.DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """The likeness of two fingerprints."""
    return pd.Series([likeness_of(a, b) for a, b in zip(one, other)], one.index, dtype=float)


def compare_texts(rows: DataFrame, text: str, others: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Fingerprint the texts of several columns and compare the first with each of the others, row by row.

    Returns the columns named in ``carry``, then for ``text`` and each of ``others`` its fingerprint's SHA-256 in hex
    (``<name>_fingerprint``), and for each of ``others`` its likeness to ``text`` (``<name>_likeness``). Only these short
    columns leave the task, not the vectors. Null texts count as empty; repeated rows are returned as often as they stand.
    """
    texts = [text, *others]
    fields = [rows.schema[c] for c in carry]
    fields += [T.StructField(f"{c}_fingerprint", T.StringType()) for c in texts]
    fields += [T.StructField(f"{c}_likeness", T.DoubleType()) for c in others]
    names = [f.name for f in fields]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                sums = [[text_sum(t.as_py()) for t in batch.column(len(carry) + i)] for i in range(len(texts))]
                columns = [pa.array([hashlib.sha256(s).hexdigest() for s in own], pa.string()) for own in sums]
                columns += [pa.array(map(likeness_of, sums[0], own), pa.float64()) for own in sums[1:]]
                yield pa.RecordBatch.from_arrays(batch.columns[:len(carry)] + columns, names)

    return rows.select(*carry, *texts).mapInArrow(compare, T.StructType(fields))
