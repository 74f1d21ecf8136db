"""Quality scores of documents, learned from labels.

Statistics of a text are mapped to random Fourier features, whose products
approximate a Gaussian kernel. Ridge regression on them has normal equations
that are sums over rows, so partitions add up their own. Isotonic regression on
rows that the ridge didn't see turns its outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.statistics import MEASURES, find, text_measures
from stayflow.llm.text import text_chunks
from stayflow.sources.storage import materialise

#: Random features, width of the kernel, and weight of the ridge penalty.
FEATURES, WIDTH, RIDGE = 256, 0.7, 1e-3
#: Labelled rows that a model learns from at most, chosen by hash.
LABELLED_ROWS = 100_000
#: Tasks that add up the normal equations.
PARTS = 8

_numbers = np.random.default_rng(2007)
_FREQUENCIES = _numbers.normal(size=(len(MEASURES), FEATURES)) / WIDTH
_PHASES = _numbers.uniform(0, 2 * np.pi, FEATURES)


def kernel_features(statistics: np.ndarray) -> np.ndarray:
    """Random Fourier features, and a constant."""
    waves = np.sqrt(2 / FEATURES) * np.cos(statistics @ _FREQUENCIES + _PHASES)
    return np.concatenate([waves, np.ones((len(waves), 1))], axis=1)


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of every whole text; null texts are empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_chunks(batches):
            values = text_measures(texts, find(texts)).astype(np.float32)
            yield pa.record_batch([texts.rows.column(0), pa.ListArray.from_arrays(
                pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(MEASURES)), pa.array(values.ravel()))],
                ["doc_id", "statistics"])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias(
        "text")).mapInArrow(run, "doc_id long, statistics array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(MEASURES)).astype(float)


@dataclass
class QualityModel:
    """Ridge weights, and the steps of the calibration."""

    weights: np.ndarray
    outputs: np.ndarray
    chances: np.ndarray

    def ridge(self, statistics: DataFrame) -> DataFrame:
        """Adds the uncalibrated ``output``."""
        weights, names = self.weights, [c for c in statistics.columns if c != "statistics"]

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                output = kernel_features(_matrix(batch.column("statistics"))) @ weights
                yield pa.record_batch([*(batch.column(c) for c in names), pa.array(output)], [*names, "output"])
        schema = ", ".join(f"{c} {statistics.schema[c].dataType.simpleString()}" for c in names)
        return statistics.mapInArrow(run, f"{schema}, output double")

    def score(self, statistics: DataFrame) -> DataFrame:
        """``doc_id, score``: the chance that the label is 1."""
        outputs, chances = self.outputs, self.chances

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch([batch.column("doc_id"), pa.array(
                    np.interp(batch.column("output").to_numpy(), outputs, chances))], ["doc_id", "score"])
        return self.ridge(statistics).mapInArrow(run, "doc_id long, score double")


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's part of the normal equations."""
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    for batch in batches:
        x = kernel_features(_matrix(batch.column("statistics")))
        x = np.concatenate([x, batch.column("label").to_numpy().astype(float)[:, None]], axis=1)
        total += x.T @ x
    yield pa.record_batch([pa.array([total.tobytes()])], ["sums"])


def train(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``labels`` (``doc_id, label`` 0 or 1), a fifth of it held back for
    the calibration. Of more than LABELLED_ROWS labels, a share of about that
    many is used. Null labels are left out. Without labels every score is 0.5.
    """
    n = labels.count()
    million = F.lit(1_000_000)
    known = labels.where(F.col("label").isNotNull() & (
        F.pmod(F.xxhash64("doc_id"), million) < min(1.0, LABELLED_ROWS / max(n, 1)) * 1_000_000))
    rows = materialise(statistics.join(known.select("doc_id", "label"), "doc_id").withColumn(
        "held", F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) == 0))
    total = np.zeros((FEATURES + 2, FEATURES + 2))
    # at most PARTS small matrices come back
    sums = rows.where("not held").select("statistics", "label").repartition(PARTS).mapInArrow(_sums, "sums binary")
    for (part,) in sums.collect():
        total += np.frombuffer(part).reshape(total.shape)
    gram, target = total[:-1, :-1], total[:-1, -1]
    weights = np.linalg.solve(gram + (RIDGE * max(gram[-1, -1], 1)) * np.eye(len(gram)) / FEATURES, target)
    model = QualityModel(weights, np.zeros(1), np.full(1, 0.5))
    held = model.ridge(rows.where("held").select("label", "statistics"))
    if held.isEmpty():
        return model
    steps = IsotonicRegression(featuresCol="output", labelCol="label").fit(
        held.select("output", F.col("label").cast("double")))
    return QualityModel(weights, steps.boundaries.toArray(), np.clip(steps.predictions.toArray(), 0, 1))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality: ``doc_id, score`` from 0 to 1, the
    chance that its label is 1.

    ``labels`` has ``doc_id`` and ``label``; only the whole texts are inputs of a
    score. Null and empty texts are scored like others. Other columns of
    ``documents`` are ignored. Statistics are gathered once and stored, as they
    serve both training and scoring.
    """
    statistics = materialise(text_statistics(documents))
    return train(statistics, labels).score(statistics)
