"""Language identification by compression.

For each language a zstandard dictionary of raw sample text is made. A text belongs to the language whose
dictionary lets it compress smallest. Case carries no language, so all text is lower-cased. Long texts are compressed in pieces, so that the dictionary and not the
text itself stays the reference; all pieces count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters compressed at once, and the compression level.
PIECE, LEVEL = 2000, 5


def language_samples(docs: DataFrame, per_language: int = 50, window: int = 600) -> dict[str, bytes]:
    """Raw dictionary text per value of ``lang``: one window of ``window`` characters from about
    ``per_language`` documents, documents and windows chosen by a hash of the id.

    Rows with a null language or text are left out. The result is bounded by languages, documents and window.
    """
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    counts = known.groupBy("lang").count()
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - window, F.lit(0)) + 1)
    chosen = (known.join(F.broadcast(counts), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(per_language << 30) / F.col("count"))
              .select("lang", "doc_id", F.substr("text", (place + 1).cast("int"), F.lit(window)).alias("text")))
    rows = chosen.toPandas().sort_values(["lang", "doc_id", "text"])
    return {lang: "\n".join(texts).lower().encode("utf-8", "replace") for lang, texts in rows.groupby("lang")["text"]}


def identifier(samples: dict[str, bytes], min_margin: float = 0.02) -> Callable[[Column], Column]:
    """A column function: ``lang``, ``score`` and ``accepted`` of a text.

    ``lang`` has the smallest compressed size (ties: the first in alphabetical order), or is ``und`` where the
    text is null or has no letter or no language is known. ``score`` is 0 to 1: each byte that a language saves
    over another halves the other's weight. ``accepted`` is false where the best language saves less than
    ``min_margin`` of the second's size: such texts are too short or too mixed to tell.
    """
    names = sorted(samples)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import zstandard

        packers = []
        for name in names:
            words = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False).compress)

        def decide(text: str | None) -> tuple[str, float, bool]:
            if not names or not text or not any(map(str.isalpha, text)):
                return "und", 0.0, False
            text = text.lower()
            pieces = [text[i:i + PIECE].encode("utf-8", "replace") for i in range(0, len(text), PIECE)]
            sizes = np.array([sum(len(pack(p)) for p in pieces) for pack in packers], dtype=float)
            best = int(sizes.argmin())
            second = np.delete(sizes, best).min(initial=np.inf)
            score = 1 / np.exp2(np.maximum(sizes[best] - sizes, -60)).sum()
            return names[best], float(score), bool(second - sizes[best] >= min_margin * sizes[best])

        for batch in batches:
            yield pd.DataFrame([decide(t) for t in batch], columns=["lang", "score", "accepted"])

    return identify
