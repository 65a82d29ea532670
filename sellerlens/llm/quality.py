"""Text quality: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and stored as flat arrays, so
that one numpy step moves all documents of a batch down one level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerlens.llm.common import documents, held_out, thinned

BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "newline": b"\n",
    "stop": b".",
    "comma": b",",
    "shout": b"!?",
    "symbol": b"#$%&*+/<=>@\\^_`{|}~",
    "bracket": b"()[]",
    "beyond_ascii": bytes(range(128, 256)),
}
CLASS_OF_BYTE = np.array([[b in members for members in BYTE_CLASSES.values()] for b in range(256)], float)


def statistics(text: str | None) -> np.ndarray:
    """Statistics of one whole text (null counts as empty): shares of byte classes, lengths and repetition."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n_bytes, n_words = max(len(data), 1), max(len(words), 1)
    distinct = set(words)
    return np.concatenate((
        counts @ CLASS_OF_BYTE / n_bytes,
        [
            np.log1p(len(data)),
            np.log1p(len(words)),
            len(data) / n_words,
            len(distinct) / n_words,
            len(distinct) / np.sqrt(n_words),
            len(set(lines)) / len(lines),
            n_words / len(lines),
        ],
    ))


@dataclass
class BoostedTrees:
    """Complete binary trees as arrays: node k has the children 2k+1 and 2k+2."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    value: np.ndarray  # trees x leaves
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), int)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
         ridge: float = 3.0) -> BoostedTrees:
    """Boost ``trees`` trees on log loss; splits are searched on histograms of ``bins`` quantile bins."""
    n_features, inner = x.shape[1], 2**depth - 1
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(n_features)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    feature, threshold = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    value, score = np.zeros((trees, inner + 1)), np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), int)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            cell = (((node - first)[:, None] * n_features + np.arange(n_features)) * bins + binned).ravel()
            shape = (width, n_features, bins)
            sums = [
                np.bincount(cell, np.repeat(w, n_features), width * n_features * bins).reshape(shape).cumsum(axis=2)
                for w in (slope, curve)
            ]
            (g, h), (g_all, h_all) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
            split_feature, split_bin = best // (bins - 1), best % (bins - 1)
            feature[t, first : first + width] = split_feature
            threshold[t, first : first + width] = edges[split_bin, split_feature]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        score += value[t, leaf]
    return BoostedTrees(feature, threshold, value, start)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    return texts.map(statistics)


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> BoostedTrees:
    """Fit the trees to (doc_id, text) and (doc_id, quality 0 or 1).

    At most about ``sample_rows`` labels are used, spread evenly over all, so the
    sample is small enough to broadcast and its statistics fit on the driver.
    Null ids and labels are left out. Without any label every score is 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sample = thinned(known, sample_rows, F.col("doc_id"))
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("x"))
        .toPandas()
    )
    if rows.empty:
        return BoostedTrees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    rows["x"] = rows["x"].map(tuple)
    rows = rows.sort_values(["doc_id", "quality", "x"])
    return grow(np.array(rows["x"].tolist()), rows["quality"].to_numpy(float))


def with_quality(docs: DataFrame, model: BoostedTrees, column: str = "score") -> DataFrame:
    """Add the score of every whole text, from 0 to 1; null and empty texts get one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array([statistics(text) for text in texts]).reshape(len(texts), -1)))

    return docs.withColumn(column, score("text"))


def learn_from_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> BoostedTrees:
    """The model of the corpus in ``data_dir``; documents that are held out teach it nothing."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return learn_quality(docs.where(~held_out(F.col("doc_id"))), labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality score of every document and whether it reaches ``threshold``."""
    docs = documents(spark, data_dir)
    scored = with_quality(docs.select("doc_id", "text"), learn_from_corpus(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
