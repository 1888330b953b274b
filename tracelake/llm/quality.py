"""A quality classifier on document statistics.

A handful of statistics of each text (symbols, capitals, repeated words and
lines, ...) are mapped by random Fourier features, whose inner products
approximate a Gaussian kernel.  A ridge regression on them is fitted through
its normal equations, which every task sums over its own rows.  Isotonic
regression then turns the raw scores into probabilities; it is fitted on
leave-one-out scores, so no labelled row vouches for itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.linear import invert_positive, times
from tracelake.llm.tables import id_fold, read_corpus

FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1.0
SEED = 17
ACCEPT_SCORE = 0.3
N_STATISTICS = 10

LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_statistics(text: str | None) -> list[float]:
    """Ten numbers that describe a text's form; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * N_STATISTICS
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    total, letters = chars.sum(), max(1, chars[LETTERS].sum())
    white = chars[[9, 10, 11, 12, 13, 32]].sum()
    counts = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return [
        float(np.log1p(len(words))),
        (total - white) / len(words),
        len(counts) / len(words),
        max(counts.values()) / len(words),
        chars[65:91].sum() / letters,
        chars[48:58].sum() / total,
        (total - white - chars[LETTERS].sum() - chars[48:58].sum()) / total,
        sum(n for word, n in counts.items() if len(word) == 1 and not LETTERS[word[0]]) / len(words),
        len(set(lines)) / len(lines),
        float(np.log1p(len(words) / len(lines))),
    ]


def statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def describe(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return describe(text)


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random features, ridge weights and calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    probabilities: np.ndarray

    def features(self, stats: pd.Series) -> np.ndarray:
        x = (np.stack(stats.to_numpy()) - self.mean) / self.spread
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(x), 1))])

    def score(self, stats: Column) -> Column:
        """Probability between 0 and 1 that a text with these statistics is good."""

        @F.pandas_udf("double")
        def apply(values: pd.Series) -> pd.Series:
            return pd.Series(np.interp(self.features(values) @ self.weights, self.steps, self.probabilities))

        return apply(stats)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows of (stats, label), label 0 or 1; others are ignored.

    Without any labelled row every text scores 0.5.
    """
    labelled = labelled.where("label IN (0, 1) AND stats IS NOT NULL").select("stats", F.col("label").cast("double"))
    moments = labelled.agg(
        *[f(F.col("stats")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]
    ).first()
    random = np.random.default_rng(SEED)
    frequencies = random.normal(size=(N_STATISTICS, FOURIER_FEATURES)) / KERNEL_WIDTH
    phases = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    size = FOURIER_FEATURES + 1
    if moments[0] is None:
        half = np.array([0.5, 0.5])
        zeros = np.zeros(N_STATISTICS)
        return QualityModel(zeros, zeros + 1, frequencies, phases, np.zeros(size), np.array([0.0, 1.0]), half)
    mean = np.array(moments[:N_STATISTICS])
    spread = np.maximum(np.array(moments[N_STATISTICS:]), 1e-6)
    raw = QualityModel(mean, spread, frequencies, phases, np.zeros(size), np.zeros(1), np.zeros(1))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for rows in batches:
            z = raw.features(rows["stats"])
            total += z.T @ np.column_stack([z, rows["label"]])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = labelled.mapInPandas(sums, "sums binary").rdd.map(lambda row: np.frombuffer(row[0]))
    equations = parts.treeReduce(np.add).reshape(size, size + 1)
    inverse = invert_positive(equations[:, :-1] + RIDGE * np.eye(size))
    weights = times(inverse, equations[:, -1])

    @F.pandas_udf("double")
    def left_out_score(stats: pd.Series, label: pd.Series) -> pd.Series:
        z = raw.features(stats)
        leverage = np.minimum(np.einsum("ij,jk,ik->i", z, inverse, z, optimize=True), 0.999)
        return pd.Series((z @ weights - leverage * label) / (1 - leverage))

    # At most a few thousand distinct rounded scores, whatever the number of labels.
    scored = labelled.select(
        F.round(F.least(F.greatest(left_out_score("stats", "label"), F.lit(-1.0)), F.lit(2.0)), 3).alias("score"), "label"
    )
    binned = scored.groupBy("score").agg(F.avg("label").alias("label"), F.count("label").cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight").fit(binned.coalesce(1))
    return QualityModel(
        mean, spread, frequencies, phases, weights, curve.boundaries.toArray(), curve.predictions.toArray()
    )


def learn_from_labels(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on four fifths of the labelled documents, chosen by id.

    ``described`` has (doc_id, stats), ``labels`` has (doc_id, quality).
    """
    taught = labels.where(id_fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(described.join(taught, "doc_id").select("stats", "label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score and the verdict ``predicted``."""
    documents = read_corpus(spark, tables_dir, "documents")
    described = documents.select("doc_id", statistics(F.col("text")).alias("stats")).checkpoint()
    model = learn_from_labels(described, read_corpus(spark, tables_dir, "labels"))
    scored = described.select("doc_id", model.score(F.col("stats")).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(id_fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )
