"""Supervised text quality: averaged word and character n-gram vectors under a softmax.

A document's features are its words, its word pairs, and its character pairs and triples, all hashed to ``BUCKETS``
rows of one learned table. The average of those rows goes through a linear layer and a softmax.
Training is plain stochastic gradient descent in numpy on a bounded sample of labelled documents. Because
everything after the average is linear, a trained model folds into one number per bucket, which scoring adds up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import word_hashes

BUCKETS, DIMENSIONS = 1 << 17, 12
#: Characters whose features are held at once.
SLICE = 1 << 20
#: The bucket of every pair of equal words: running repetition means the same whatever the word.
_TWICE = 1


def _bucket(*parts: np.ndarray) -> np.ndarray:
    """One bucket for each position, hashed from the numbers that stand there in all ``parts``."""
    mixed = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(BUCKETS)).astype(np.int64)


def features(text: str) -> np.ndarray:
    """The buckets of a text's words, neighbouring words, and 2 and 3 neighbouring characters, repeats included."""
    words = word_hashes(text.encode("utf-8", "surrogatepass"))
    if not len(words):
        return np.zeros(0, np.int64)
    marks = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pairs = np.where(words[:-1] == words[1:], _TWICE, _bucket(words[:-1], words[1:]))
    return np.concatenate([_bucket(words), pairs, _bucket(marks[:-1], marks[1:]), _bucket(marks[:-2], marks[1:-1], marks[2:])])


def train(texts: list[str], labels: list[int], least_steps: int = 12_000, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Fit the model and return its folded form: one number per bucket, then the bias.

    Every text is seen three times, and more often if that is fewer than ``least_steps`` steps.

    The average of a document's numbers plus the bias is its log odds of label 1.
    """
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    rows = [np.unique(features(t), return_counts=True) for t in texts]
    epochs = max(3, -(-least_steps // len(rows)))
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            ids, counts = rows[i]
            step = rate * (1 - done / steps)
            done += 1
            share = counts / max(counts.sum(), 1)
            average = share @ table[ids]
            logits = average @ layer + bias
            odds = np.exp(logits - logits.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(average, error)
            bias -= step * error * 0.1
            # plain descent on an average moves each row by its share only; scaled up, rare rows learn in time
            table[ids] -= step * np.minimum(share * len(ids), 4)[:, None] * back
    return np.append(table @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def scorer(model: np.ndarray) -> Callable[[Column], Column]:
    """A column function: the probability that a text has label 1. Null and empty texts get the model's bias."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def log_odds(text: str | None) -> float:
            total, n = 0.0, 0
            for start in range(0, len(text or ""), SLICE):
                found = features(text[start:start + SLICE])
                total, n = total + model[found].sum(), n + len(found)
            return total / max(n, 1) + model[-1]

        for batch in batches:
            yield pd.Series(1 / (1 + np.exp(-np.array([log_odds(t) for t in batch], dtype=float))))

    return score


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = 4000) -> np.ndarray:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label_col`` (0 or 1; other values and nulls are left out). The sample is
    bounded, so it is broadcast to find its texts and trained on the driver. Without labelled documents the
    model gives 0.5; with one label only, it learns that label.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "text"]))
    if rows.empty:
        return np.zeros(BUCKETS + 1)
    return train(rows["text"].tolist(), rows["label"].tolist())
