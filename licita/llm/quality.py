"""Quality classifier: a generalised additive model with pairwise interactions.

A text becomes some twenty numbers (lengths, shares of character classes,
repetition). Each number falls into a bin, and the model is one lookup table for
each number plus a few tables for pairs of numbers. The tables are learned by
cyclic boosting: round after round, a tree of at most four leaves per number
takes up a little of the remaining error. A score is the sum of the looked-up
values, so a batch of texts is scored by adding columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from licita.llm.hashing import word_hashes
from licita.llm.tables import read

# Labelled rows to learn from, at most: the driver holds their features, a few MB.
SAMPLE = 20_000
BINS, COARSE, PAIRS = 48, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 120, 40, 0.15
LEAST_ROWS = 20
# Texts that score lower are rejected.
THRESHOLD = 0.3

# Character classes, each a set of bytes.
CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "line": b"\n",
    "stop": b".,;:?",
    "mark": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+-/<=>@\\^_~",
    "bracket": b"()[]{}\"'`",
    "other": bytes(range(128, 256)),
}
_CLASS = np.zeros((256, len(CLASSES)))
for _i, _members in enumerate(CLASSES.values()):
    _CLASS[list(_members), _i] = 1
FEATURES = [*CLASSES, "bytes", "words", "word_length", "distinct", "repeated", "commonest"]


def features(text: str | None) -> np.ndarray:
    """The numbers that describe a text; all 0 for a null or empty one."""
    data = (text or "").encode()
    if not data:
        return np.zeros(len(FEATURES))
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS / len(data)
    words = word_hashes(data)
    n = len(words)
    if not n:
        return np.array([*shares, np.log(len(data)), 0, 0, 0, 0, 0])
    counts = np.unique(words, return_counts=True)[1]
    # Long texts repeat words anyway, so distinct and all words are compared by their logarithms.
    return np.array([
        *shares, np.log(len(data)), np.log(n), len(data) / n, np.log(len(counts)) / max(np.log(n), 1),
        float((words[1:] == words[:-1]).mean()) if n > 1 else 0.0, counts.max() / n,
    ])


def _split(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[float, int]:
    """The best cut of a row of bins: gain and place, or no gain."""
    g, h, n = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1], np.cumsum(rows)[:-1]
    allowed = (n >= LEAST_ROWS) & (rows.sum() - n >= LEAST_ROWS)
    if not allowed.any():
        return 0.0, 0
    total, whole = gradient.sum(), weight.sum()
    gain = np.where(allowed, g**2 / (h + 1) + (total - g) ** 2 / (whole - h + 1) - total**2 / (whole + 1), 0)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over the bins of one feature, as one value for each bin."""
    gain, cut = _split(gradient, weight, rows) if depth else (0.0, 0)
    if gain <= 0:
        return np.full(len(rows), gradient.sum() / (weight.sum() + 1))
    parts = (slice(None, cut), slice(cut, None))
    return np.concatenate([_tree(gradient[p], weight[p], rows[p], depth - 1) for p in parts])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over two features: one cut across the first or second, then one along the other on each side."""
    best = (0.0, 0, 0)
    for axis in (0, 1):
        gain, cut = _split(gradient.sum(1 - axis), weight.sum(1 - axis), rows.sum(1 - axis))
        best = max(best, (gain, axis, cut))
    gain, axis, cut = best
    g, h, n = (x if axis == 0 else x.T for x in (gradient, weight, rows))
    out = np.zeros(g.shape)
    for part in (slice(None, cut), slice(cut, None)):
        if n[part].size:
            out[part] = _tree(g[part].sum(0), h[part].sum(0), n[part].sum(0), 1)
    change = float((gradient * (out if axis == 0 else out.T)).sum())
    return (out if axis == 0 else out.T), change


@dataclass
class AdditiveModel:
    """Lookup tables: `base`, one table for each feature, and tables for pairs of coarser bins."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        out = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (i, j), table in self.pairs.items():
            out += table[bins[:, i] * COARSE // BINS, bins[:, j] * COARSE // BINS]
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        return 1 / (1 + np.exp(-np.clip(self.margin(self.bins(x)), -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Learn the tables from features and 0/1 labels. Without rows, every score is one half."""
    model = AdditiveModel(edges=[np.zeros(0)] * len(FEATURES))
    if not len(y):
        return model
    share = np.clip(y.mean(), 0.001, 0.999)
    model.base = float(np.log(share / (1 - share)))
    model.edges = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, BINS)[1:])) for i in range(x.shape[1])]
    bins, margin = model.bins(x), np.full(len(y), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return y - p, p * (1 - p)

    rows = [np.bincount(bins[:, i], minlength=BINS) for i in range(bins.shape[1])]
    for _ in range(ROUNDS):
        for i in range(bins.shape[1]):
            g, h = errors()
            step = RATE * _tree(np.bincount(bins[:, i], g, BINS), np.bincount(bins[:, i], h, BINS), rows[i])
            model.tables[i] += step
            margin += step[bins[:, i]]

    coarse = bins * COARSE // BINS
    cells = {(i, j): coarse[:, i] * COARSE + coarse[:, j] for i, j in combinations(range(bins.shape[1]), 2)}

    def grids(cell: np.ndarray) -> list[np.ndarray]:
        g, h = errors()
        return [np.bincount(cell, w, COARSE**2).reshape(COARSE, COARSE) for w in (g, h, np.ones(len(y)))]

    gains = {pair: _pair_tree(*grids(cell))[1] for pair, cell in cells.items()}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((COARSE, COARSE))
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            step = RATE * _pair_tree(*grids(cells[pair]))[0]
            table += step
            margin += step.ravel()[cells[pair]]
    return model


def _describe(texts: pa.Array) -> pa.Array:
    return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Learn from the texts of at most `sample` labelled documents, chosen by a hash of their doc_id.

    `labels` has `doc_id` and `quality`; null labels and labels without a
    document teach nothing, and a document with several labels counts as good if one says so.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    describe = F.arrow_udf(_describe, "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", describe("text").alias("x"), "quality")
    table = rows.toArrow().sort_by("doc_id")
    x = np.array(table["x"].to_pylist()).reshape(-1, len(FEATURES))
    return fit(x, np.asarray(table["quality"]).astype(float))


def quality_of(model: AdditiveModel):
    """A column function: text to score. Null and empty texts are scored as texts without words."""

    def score(texts: pa.Array) -> pa.Array:
        x = np.array([features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(model.score(x), pa.float64())

    return F.arrow_udf(score, "double")


def _learns(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without the rows that score below `threshold`; all columns stay."""
    score = quality_of(learn_quality(docs, labels))
    return docs.where(score(F.col("text")) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score and verdict. A fifth of the labels is held out from learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(_learns(F.col("doc_id")))
    score = quality_of(learn_quality(docs, labels))
    scored = docs.select("doc_id", (~_learns(F.col("doc_id"))).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
