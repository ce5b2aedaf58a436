"""Text quality scores from a generalised additive model with pairwise interactions.

Each text has a few numeric features, each cut into bins at quantiles. The model is one
lookup table per feature and one per chosen pair of features; a text's score is the
logistic function of the sum of its bins' values. Tables are learned by cyclic boosting:
in turn, each feature gets a shallow tree over its bins, fitted to what the sum so far
gets wrong, and the tree's leaves are added to its table. Pairs follow in the same way,
those with the strongest remaining signal first.

The model is fitted on the driver from a bounded sample of labelled rows
(``SAMPLE_ROWS``); features and scores cover every whole text on Spark.

Defined cases: null and empty texts have zeros as features and get a score; rows without a
label are scored but not learned from; with no or one-sided labels the score is constant.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relkit.llm.textwords import BYTES, NON_SPACE, slices, split_words
from relkit.sources.snapshots import SnapshotStore

#: Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
FEATURES = [
    "log_words", "word_length", "upper", "digits", "marks", "bars", "lines", "stops",
    "distinct_words", "repeated_next", "long_words",
]
DIGIT = (BYTES >= 0x30) & (BYTES <= 0x39)
UPPER = (BYTES >= 0x41) & (BYTES <= 0x5A)
MARK = NON_SPACE & (BYTES > 0x20) & (BYTES < 0x7F) & ~DIGIT & ~UPPER & ~((BYTES >= 0x61) & (BYTES <= 0x7A))


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    words = split_words(texts, NON_SPACE, lower=False)
    data, offsets, n = words.data, words.offsets, words.counts

    def share(mask):
        total = np.concatenate([[0], np.cumsum(mask[data], dtype=np.int64)])
        return np.diff(total[offsets]) / np.maximum(np.diff(offsets), 1)

    def per_word(flags):
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[words.first]) / np.maximum(n, 1)

    length = words.ends - words.starts
    again = np.zeros(len(length), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)], np.int64)
    return np.stack([
        np.log1p(n), per_word(length), share(UPPER), share(DIGIT), share(MARK), share(BYTES == ord("|")),
        share(BYTES == ord("\n")), share(BYTES == ord(".")), distinct / np.maximum(n, 1), per_word(again), per_word(length > 20),
    ], axis=1)


def features(docs: DataFrame, row: str | None = None) -> DataFrame:
    """``doc_id``, the column ``row`` if named, and the text's features, for every row of ``docs``."""
    keys = ["doc_id", *([row] if row else [])]

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                values = text_features(part["text"])
                yield pa.RecordBatch.from_arrays([*(part[k] for k in keys), *map(pa.array, values.T)], names=[*keys, *FEATURES])

    docs = docs.select(*(F.col(k).cast("long").alias(k) for k in keys), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, ", ".join([f"{k} long" for k in keys] + [f"{f} double" for f in FEATURES]))


class AdditiveModel:
    """Lookup tables over binned features, and over pairs of them."""

    def __init__(self, bins: int = 32, coarse: int = 8, rounds: int = 150, rate: float = 0.1, pairs: int = 5):
        self.bins, self.coarse, self.rounds, self.rate, self.n_pairs = bins, coarse, rounds, rate, pairs

    def cut(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    @staticmethod
    def best_split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
        """Where to split bins in two so that the gradient sums explain most; gain and first right bin."""
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left_g**2 / (left_h + 1) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + 1) - g.sum() ** 2 / (h.sum() + 1)
        return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)

    def tree(self, g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
        """Leaf values of a shallow tree over one feature's bins."""
        gain, at = self.best_split(g, h) if depth else (0.0, 0)
        if gain <= 1e-9:
            return np.full(len(g), g.sum() / (h.sum() + 1))
        return np.concatenate([self.tree(g[:at], h[:at], depth - 1), self.tree(g[at:], h[at:], depth - 1)])

    def pair_tree(self, g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
        """A split of the rows, then one of the columns on each side; leaf values and gain."""
        _, at = self.best_split(g.sum(axis=1), h.sum(axis=1))
        out, gain = np.zeros_like(g), 0.0
        for side in (slice(0, at), slice(at, None)):
            more, cut = self.best_split(g[side].sum(axis=0), h[side].sum(axis=0))
            gain += more
            for part in (slice(0, cut), slice(cut, None)):
                out[side, part] = g[side, part].sum() / (h[side, part].sum() + 1)
        return out, gain

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        quantiles = np.arange(1, self.bins) / self.bins
        self.edges = [np.unique(np.quantile(c, quantiles)) if len(c) else np.empty(0) for c in x.T]
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        rate = (y.sum() + 1) / (len(y) + 2)
        self.base = float(np.log(rate / (1 - rate)))
        if not len(y) or y.min() == y.max():
            return self
        at = self.cut(x)
        total = np.full(len(y), self.base)

        def sums(where, size):
            p = 1 / (1 + np.exp(-total))
            return np.bincount(where, y - p, size), np.bincount(where, p * (1 - p), size)

        for _ in range(self.rounds):
            for i, table in enumerate(self.tables):
                step = self.rate * self.tree(*sums(at[:, i], len(table)))
                table += step
                total += step[at[:, i]]

        size = self.coarse
        rough = self.rough(at)
        cell = {(i, j): rough[:, i] * size + rough[:, j] for i, j in combinations(range(x.shape[1]), 2)}
        fitted = lambda pair: self.pair_tree(*(s.reshape(size, size) for s in sums(cell[pair], size * size)))
        strongest = sorted(cell, key=lambda pair: -fitted(pair)[1])[: self.n_pairs]
        self.pairs = {pair: np.zeros((size, size)) for pair in strongest}
        for _ in range(self.rounds // 3):
            for pair, table in self.pairs.items():
                step = self.rate * fitted(pair)[0]
                table += step
                total += step.ravel()[cell[pair]]
        return self

    def rough(self, at: np.ndarray) -> np.ndarray:
        """Bins joined to ``coarse`` ones, for pairs."""
        return at * self.coarse // np.array([len(t) for t in self.tables])

    def score(self, x: np.ndarray) -> np.ndarray:
        at = self.cut(x)
        total = np.full(len(x), self.base)
        for i, table in enumerate(self.tables):
            total += table[at[:, i]]
        rough = self.rough(at)
        for (i, j), table in self.pairs.items():
            total += table[rough[:, i], rough[:, j]]
        return 1 / (1 + np.exp(-total))


def is_held_out(doc_id: Column) -> Column:
    """One id in five, by CRC-32 of its decimal form, is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, out_dir: str | None = None, row: str | None = None
) -> DataFrame:
    """Learn ``labels(doc_id, quality)`` and score every row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``held_out`` (never learned from), ``score`` (0 to 1) and ``predicted``,
    and the column of row numbers that ``row`` names, if any.
    """
    store = SnapshotStore(docs.sparkSession, "quality", out_dir)
    table = store.write(features(docs, row), "features")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("double").alias("quality")).dropna().distinct()
    known = store.write(known.where(~is_held_out(F.col("doc_id"))), "labels")
    # the smallest hashes make the sample; a bound on them leaves few more rows than it takes for the sort
    bound = -(2**63) + int(min(1, 1.2 * SAMPLE_ROWS / max(1, known.count())) * (2**64 - 1))
    learned = table.join(known.where(F.xxhash64("doc_id") <= bound), "doc_id")
    sample = learned.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).toPandas()
    model = AdditiveModel().fit(sample[FEATURES].to_numpy(float), sample["quality"].to_numpy(float))

    rows = [row] if row else []

    def run(batches):
        for batch in batches:
            x = np.stack([batch[f].to_numpy(zero_copy_only=False) for f in FEATURES], axis=1)
            score = model.score(x)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(score), pa.array((score >= threshold).astype(np.int32)), *(batch[k] for k in rows)],
                names=["doc_id", "held_out", "score", "predicted", *rows],
            )

    return table.withColumn("held_out", is_held_out(F.col("doc_id"))).mapInArrow(
        run, ", ".join(["doc_id long, held_out boolean, score double, predicted int", *(f"{k} long" for k in rows)])
    )
