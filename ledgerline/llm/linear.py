"""Logistic regression over hashed word n-grams, fitted by
follow-the-regularised-leader (FTRL-Proximal) updates.

A text's features are the distinct hashes of its n-grams; each has the value
1 / sqrt(number of features), so long and short texts weigh alike. The L1
term keeps the weights of uninformative features at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text import slices, windows, word_hashes


@dataclass(frozen=True)
class Features:
    """How texts become feature columns: n-gram sizes, table size as a power
    of two, whether case matters and whether symbols count as words."""

    sizes: tuple[int, ...] = (1, 2)
    bits: int = 18
    lower: bool = True
    symbols: bool = False

    def of(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct feature columns of each text, and each text's offsets."""
        words, offsets = word_hashes(texts, lower=self.lower, symbols=self.symbols)
        keys = []
        for size in self.sizes:
            found, starts = (words, offsets) if size == 1 else windows(words, offsets, size)
            owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(starts))
            keys.append((owner << self.bits) | (found >> np.uint64(64 - self.bits)).astype(np.int64))
        keys = np.sort(np.concatenate(keys))
        keys = keys[np.diff(keys, prepend=-1) != 0]
        return keys & ((1 << self.bits) - 1), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.int64) << self.bits)


@dataclass(frozen=True)
class Model:
    features: Features
    weights: np.ndarray  # one per column, then the intercept

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of label 1 for each text, as a sparse dot product."""
        out = []
        for a, b in slices(texts):
            cols, offsets = self.features.of(texts[a:b])
            sums = np.concatenate([[0.0], np.cumsum(self.weights[cols], dtype=np.float64)])
            dots = (sums[offsets[1:]] - sums[offsets[:-1]]) / np.sqrt(np.maximum(np.diff(offsets), 1))
            out.append(1 / (1 + np.exp(-np.clip(dots + self.weights[-1], -35, 35))))
        return np.concatenate(out) if out else np.zeros(0)


def fit(
    texts: Sequence[str | None],
    labels: Sequence[int],
    features: Features,
    twins: Sequence[str | None] | None = None,
    twin_penalty: float = 0.0,
    epochs: int = 6,
    alpha: float = 10.0,
    beta: float = 1.0,
    l1: float = 0.5,
    l2: float = 0.01,
    min_texts: int = 3,
) -> Model:
    """Fit on ``texts`` in a fixed shuffled order. ``twins`` holds an altered
    form of each text (or null); half of ``twin_penalty`` times the squared
    difference of the two scores before the logistic function joins the loss.
    Features in fewer than ``min_texts`` texts keep the weight zero."""
    size = (1 << features.bits) + 1
    z, n, weights = np.zeros(size), np.zeros(size), np.zeros(size)

    def step(cols: np.ndarray, gradient: np.ndarray) -> None:
        before = n[cols]
        after = before + gradient * gradient
        sums = z[cols] + gradient - (np.sqrt(after) - np.sqrt(before)) / alpha * weights[cols]
        z[cols], n[cols] = sums, after
        shrunk = np.where(cols == size - 1, sums, np.sign(sums) * np.maximum(np.abs(sums) - l1, 0))
        weights[cols] = -shrunk / ((beta + np.sqrt(after)) / alpha + l2)

    cols, offsets = features.of(texts)
    common = np.bincount(cols, minlength=size) >= min_texts

    def vector(cols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = cols[common[cols]]
        return np.append(kept, size - 1), np.append(np.full(len(kept), 1 / np.sqrt(max(len(cols), 1))), 1.0)

    rows = [vector(cols[offsets[i] : offsets[i + 1]]) for i in range(len(texts))]
    changed: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    if twins is not None and (at := [i for i, t in enumerate(twins) if t is not None]):
        cols, offsets = features.of([twins[i] for i in at])
        for k, i in enumerate(at):
            other = vector(cols[offsets[k] : offsets[k + 1]])
            both = np.union1d(rows[i][0], other[0])
            difference = np.zeros(len(both))
            difference[np.searchsorted(both, rows[i][0])] += rows[i][1]
            difference[np.searchsorted(both, other[0])] -= other[1]
            changed[i] = both[difference != 0], difference[difference != 0]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            p = 1 / (1 + np.exp(-np.clip(weights[at] @ x, -35, 35)))
            step(at, (p - labels[i]) * x)
            if i in changed and len(changed[i][0]):
                at, d = changed[i]
                step(at, twin_penalty * (weights[at] @ d) * d)
    return Model(features, weights.astype(np.float32))


def held_out(id_col: str) -> F.Column:
    """Whether a row is kept for evaluation: its id's CRC-32 leaves 1 when
    divided by 3. A null id is never held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, target: str, most: int) -> DataFrame:
    """(doc_id, text, label) of up to ``most`` labelled ids, the first in hash
    order, without held-out ones. Only the chosen ids are sent to the scan of
    texts. An id that repeats gives one row, with its smallest label and text."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out("doc_id"))
    chosen = usable.groupBy("doc_id").agg(F.min(F.col(target).cast("int")).alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def fit_in_task(sample: DataFrame, features: Features, train) -> Model:
    """Fit in one executor task on a sample of bounded size; only the table of
    weights comes back. ``train`` takes the texts and labels in id order. An
    empty sample gives a model that scores every text 0.5."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        if rows and len(rows := pd.concat(rows)):
            rows = rows.sort_values("doc_id")
            yield pd.DataFrame({"weights": [train(list(rows["text"]), list(rows["label"])).weights.tobytes()]})

    found = sample.repartition(1).mapInPandas(run, "weights binary").collect()
    weights = np.frombuffer(found[0][0], np.float32) if found else np.zeros((1 << features.bits) + 1, np.float32)
    return Model(features, weights)


def score_column(spark, model: Model, text: F.Column) -> F.Column:
    """The model's score of a text column. The broadcast table has a fixed size."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(list(texts)))

    return F.pandas_udf(score, "double")(text)
