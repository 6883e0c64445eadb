"""Helpers shared by the corpus jobs."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import new_run_dir


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a null text becomes the empty text.

    Every job starts from these two columns, so extra columns of any name never clash with its own.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder under the checkpoint folder and read back: computed once, safe if executors go."""
    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column | str, folds: int) -> Column:
    """crc32 of the key written as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary") if isinstance(key, str) else key.cast("string").cast("binary")) % folds


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


_RANDOM = np.random.default_rng(1)
_BYTES = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_SLICE = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15
_AFTER_BLANK = re.compile(rb"[ \t-\r]")


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** ``bits`` powers of the factor modulo 2 ** 64, and of its inverse."""
    return tuple(np.multiply.accumulate(np.array([1] + [f] * ((1 << bits) - 1), dtype=np.uint64))
                 for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """The 64-bit hashes of a text's words, which ASCII white space separates.

    All words are hashed at once: running sums of byte values times powers of a factor give each word's polynomial.
    Long texts go in slices that end at white space.
    """
    found, start = [], 0
    while start < len(text):
        cut = _AFTER_BLANK.search(text, start + _SLICE) if len(text) - start > _SLICE else None
        end = cut.end() if cut else len(text)
        part = np.frombuffer(text, np.uint8, end - start, start)
        powers, inverse = _powers(max(18, len(part).bit_length()))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * powers[:len(part)], out=total[1:])
        blank = np.ones(len(part) + 2, bool)
        blank[1:-1] = _BLANK[part]
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        first, after = edges[::2], edges[1::2]
        found.append(mix((total[after] - total[first]) * inverse[first]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)
