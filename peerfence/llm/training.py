"""Shared classifier training utilities: bounded stratified sampling and logistic calibration."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerfence.operators.joins import union_all
from peerfence.staging import stage, stage_measured, staging_scope

_RANDOM_RANGE = 2**62


@dataclass(frozen=True)
class Sample:
    """Sampled values in seeded random order, with labels and inverse sampling rate weights."""

    values: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def _consistent_labels(docs: DataFrame, labels: DataFrame, seed: int) -> DataFrame:
    return (
        labels.select("doc_id", F.col("label").try_cast("double"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            F.expr("int(min(label)) AS label"),
            F.expr("min(label) = max(label) AS agreed"),
        )
        .filter("agreed")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .selectExpr(
            "doc_id",
            "label",
            f"pmod(xxhash64({seed}, doc_id), {_RANDOM_RANGE}) AS draw",
        )
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    value: Column,
    max_rows: int,
    max_bytes: int,
    seed: int = 0,
) -> Sample:
    """Sample `value` from up to `max_rows` labelled documents, totalling up to `max_bytes` as text.

    Each class gets half of both limits, so that the minority class is well represented. `labels`
    has `(doc_id, label)`. Labels other than 0 and 1, null ids, ids with conflicting labels and
    values larger than 5% of `max_bytes` are dropped. Duplicate ids keep their minimum value. The
    sample is deterministic for a given `seed`, regardless of row order or partitioning.
    """
    class_limit = max_rows // 2
    with staging_scope(docs.sparkSession):
        valid_labels, totals = stage_measured(
            _consistent_labels(docs, labels, seed),
            "array(count_if(label = 0), count_if(label = 1))",
        )
        # Downsample first so that each task does not send a full top-N to the global limit.
        fractions = F.array(
            *(F.lit((2 * class_limit + 100) / max(total, 1)) for total in totals)
        )
        candidates = valid_labels.filter(
            F.col("draw") / _RANDOM_RANGE < fractions[F.col("label")]
        )
        strata = (
            candidates.filter(f"label = {k}").orderBy("draw").limit(class_limit)
            for k in (0, 1)
        )
        sampled_labels = F.broadcast(union_all(strata))
        sampled_df = stage(
            docs.select("doc_id", value.alias("value"))
            .join(sampled_labels, "doc_id")
            .groupBy("label", "draw")
            .agg(F.min("value").alias("value"))
            .withColumn("size", F.octet_length(F.col("value").cast("string")))
            .filter(F.col("size") <= max_bytes // 20)
        )
        sizes = sampled_df.select("label", "draw", "size").toArrow().sort_by("draw")
        label, draw, size = (column.to_numpy() for column in sizes.columns)
        in_budget = (
            draw[label == k][size[label == k].cumsum() <= max_bytes // 2]
            for k in (0, 1)
        )
        cutoffs = F.array(*(F.lit(int(draws.max(initial=-1))) for draws in in_budget))
        sample = (
            sampled_df.filter(F.col("draw") <= cutoffs[F.col("label")])
            .toArrow()
            .sort_by("draw")
        )
    label = sample["label"].to_numpy()
    weights = np.array(totals)[label] / np.bincount(label, minlength=2)[label]
    return Sample(sample["value"].combine_chunks(), label, weights)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model that maps raw scores to a probability (Platt, 1999)."""

    slopes: np.ndarray
    intercept: float

    @staticmethod
    def fit(
        scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit the calibration with Newton's method.

        Label smoothing and a small ridge penalty keep the coefficients finite on separable data.
        """
        inputs = np.column_stack([scores, np.ones(len(labels))])
        weights = weights * len(weights) / max(weights.sum(), 1e-12)
        smoothing = 1 / (np.bincount(labels, minlength=2) + 2)
        targets = np.where(labels == 1, 1 - smoothing[1], smoothing[0])
        ridge, theta = 1e-3, np.zeros(inputs.shape[1])

        def loss(coef: np.ndarray) -> float:
            logits = inputs @ coef
            return (
                weights @ (np.logaddexp(0, logits) - targets * logits)
                + ridge * coef @ coef / 2
            )

        while True:
            probs = sigmoid(inputs @ theta)
            gradient = inputs.T @ (weights * (probs - targets)) + ridge * theta
            hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs
            step = np.linalg.solve(hessian + ridge * np.eye(len(theta)), gradient)
            while loss(theta - step) > loss(theta):
                step /= 2
            if not loss(theta) - loss(theta - step) > 1e-9:
                return Calibration(theta[:-1], theta[-1])
            theta = theta - step

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(scores @ self.slopes + self.intercept)
