"""Logistic regression across all users' days, trained to convergence.

The features are collinear, differ in scale by four orders of magnitude, and some labels are rare,
so MLlib's L-BFGS needs hundreds of passes over the data. Instead, each task aggregates the loss,
gradient and Hessian of its partition, and Newton's method converges in about a dozen passes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.columns import FEATURES
from daybook.functions.sql import exprs
from daybook.models.labels import (
    build_label_index,
    describe_classes,
    with_label_codes,
    with_predicted_labels,
)
from daybook.models.numerics import log_softmax, require_finite
from daybook.runtime import cached
from daybook.sources.tables import create_local_df, write_table

# Capped because the model stores coefficients per class and its label codes are broadcast.
MAX_CLASSES = 10_000

# Cross-class Hessian blocks are computed only for this many of the most frequent classes. The rest are
# small; omitting them bounds the task result size and may add passes, but does not change the optimum.
_COUPLED_CLASSES = 32

# Training stops when the next step's expected decrease is below this fraction of the loss.
_TOLERANCE = 1e-12
_DAMPING = 1e-13

_MODEL_DDL = "features array<string>, weights array<array<double>>"


@dataclass(frozen=True)
class LogisticModel:
    """Fitted model with one ``weights`` row per label code: the intercept, then unscaled feature coefficients."""

    features: tuple[str, ...]
    weights: np.ndarray
    codes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        """Read ``model`` and ``label_codes`` from a folder."""
        row = spark.read.schema(_MODEL_DDL).parquet(f"{folder}/model").first()
        return cls(
            tuple(row.features),
            np.array(row.weights),
            spark.read.parquet(f"{folder}/label_codes"),
        )

    def save(self, folder: str) -> None:
        """Write ``model`` and ``label_codes`` into a folder."""
        row = (self.features, self.weights.tolist())
        write_table(
            create_local_df(self.codes.sparkSession, [row], _MODEL_DDL), folder, "model"
        )
        write_table(self.codes, folder, "label_codes")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable ``predicted_label`` and its ``probability``."""
        weights = self.weights

        @F.arrow_udf("label_code int, probability double")
        def predict_batch(points: pa.Array) -> pa.Array:
            log_probs = log_softmax(
                points.flatten().to_numpy().reshape(-1, weights.shape[1]) @ weights.T
            )
            predictions = [
                log_probs.argmax(axis=1).astype(np.int32),
                np.exp(log_probs.max(axis=1)),
            ]
            return pa.StructArray.from_arrays(
                predictions, ["label_code", "probability"]
            )

        scored_df = df.withColumn(
            "best", predict_batch(_feature_array_with_intercept(self.features))
        ).selectExpr("* EXCEPT (best)", "best.*")
        return with_predicted_labels(scored_df, self.codes).select(
            *df.columns, "predicted_label", "probability"
        )

    def terms(self) -> DataFrame:
        """Return the intercept and feature coefficients per label. Binary models report only the second label."""
        rows = [
            (code, term, weight)
            for code in range(len(self.weights) == 2, len(self.weights))
            for term, weight in zip(
                ("intercept", *self.features), self.weights[code].tolist(), strict=True
            )
        ]
        terms_df = create_local_df(
            self.codes.sparkSession,
            rows,
            "label_code int, term string, coefficient double",
        )
        return terms_df.join(self.codes, "label_code").select(
            "label", "term", "coefficient"
        )


def fit(
    train_df: DataFrame, target: str, features: Sequence[str] = FEATURES
) -> LogisticModel | None:
    """Fit an L2-regularised logistic regression, or return None if there are fewer than two classes.

    Minimises the total log loss plus half the sum of squared unscaled coefficients. Every row with a
    non-null target is used, however large its feature values. A non-finite value raises an error.
    """
    train_df = train_df.filter(f"{target} IS NOT NULL")
    class_stats = describe_classes(
        train_df,
        target,
        MAX_CLASSES,
        *(f"max(abs(double({name})))" for name in features),
    )
    if len(class_stats) < 2:
        return None
    labels, counts, *magnitudes = zip(*class_stats, strict=True)
    label_index_df = build_label_index(train_df, target, labels)
    # Scale the features so that products cannot overflow. The penalty still applies to the unscaled coefficients.
    # A binary model has one coefficient vector, equivalent to a two-class softmax with twice the penalty.
    scale = np.r_[1.0, require_finite(np.array(magnitudes)).max(axis=1, initial=1.0)]
    penalty = np.r_[0.0, (2.0 if len(labels) == 2 else 1.0) / scale[1:] / scale[1:]]
    weights = np.zeros((len(labels), len(scale)))
    weights[:, 0] = np.log(counts) - np.log(counts).mean()
    *coupled, majority_class = np.argsort(counts, kind="stable")[
        -_COUPLED_CLASSES:
    ].tolist()

    with cached(
        with_label_codes(train_df, target, label_index_df).select(
            "label_code", _feature_array_with_intercept(features).alias("point")
        )
    ) as points_df:
        objective = _Objective(
            points_df,
            points_df.rdd.getNumPartitions(),
            scale,
            penalty,
            coupled,
            majority_class,
        )
        loss, step, expected_decrease = objective.at(weights)
        while expected_decrease > _TOLERANCE * (1 + loss):
            trial = objective.at(weights + step)
            if trial[0] <= loss - 0.1 * expected_decrease:
                weights, (loss, step, expected_decrease) = weights + step, trial
            else:
                step, expected_decrease = step / 2, expected_decrease / 2
    return LogisticModel(
        tuple(features),
        (weights - (weights[0] if len(labels) == 2 else 0)) / scale,
        label_index_df,
    )


@dataclass(frozen=True)
class _Objective:
    """Regularised loss over ``points`` as a function of the scaled-feature weights."""

    points: DataFrame
    n_tasks: int
    scale: np.ndarray
    penalty: np.ndarray
    coupled: list[int]
    commonest: int

    def at(self, weights: np.ndarray) -> tuple[float, np.ndarray, float]:
        """Compute the loss, the Newton step and its first-order expected loss decrease in a single pass."""
        loss, gradient, class_hessians, coupled_hessian = self._sums(weights)
        gradient += self.penalty * weights
        # Shifting all classes' weights equally leaves the probabilities unchanged. Solve for the step
        # relative to the majority class, then centre it to minimise the penalty.
        step = -_solve_damped(class_hessians + np.diag(self.penalty), gradient)
        penalty_hessian = np.kron(
            np.eye(len(self.coupled)) - 1 / len(weights), np.diag(self.penalty)
        )
        step[self.coupled] = -_solve_damped(
            coupled_hessian + penalty_hessian, gradient[self.coupled].ravel()
        ).reshape(len(self.coupled), -1)
        step[self.commonest] = 0
        step -= step.mean(axis=0)
        return (
            loss + 0.5 * np.sum(self.penalty * weights**2),
            step,
            -np.sum(gradient * step),
        )

    def _sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Sum the loss, gradient, per-class Hessians and coupled-class Hessian over all points."""
        (n_classes, n_terms), scale, coupled = weights.shape, self.scale, self.coupled
        shapes = [
            (),
            weights.shape,
            (n_classes, n_terms, n_terms),
            (len(coupled) * n_terms,) * 2,
        ]
        chunk_size = max(2**22 // (n_classes + len(coupled) * n_terms), 1)

        def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
            design = batch["point"].flatten().to_numpy().reshape(-1, n_terms) / scale
            log_probs = log_softmax(design @ weights.T)
            one_hot = batch["label_code"].to_numpy()[:, None] == range(n_classes)
            probs = np.exp(log_probs)
            class_hessians = np.stack(
                [
                    (design.T * variance) @ design
                    for variance in (-probs * np.expm1(log_probs)).T
                ]
            )
            weighted = (probs[:, coupled, None] * design[:, None, :]).reshape(
                len(design), -1
            )
            coupled_hessian = -(weighted.T @ weighted).reshape(
                len(coupled), n_terms, len(coupled), n_terms
            )
            coupled_hessian[range(len(coupled)), :, range(len(coupled))] = (
                class_hessians[coupled]
            )
            gradient = np.where(one_hot, np.expm1(log_probs), probs).T @ design
            return np.concatenate(
                [-log_probs[one_hot].sum(), gradient, class_hessians, coupled_hessian],
                axis=None,
            )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(offset, chunk_size)
                for batch in batches
                for offset in range(0, len(batch), chunk_size)
            )
            yield pa.record_batch(
                {
                    "sums": [
                        sum(map(compute_partial_sums, chunks), np.zeros(1)).tobytes()
                    ]
                }
            )

        def merge_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = (
                np.frombuffer(buffer)
                for batch in batches
                for buffer in batch["sums"].to_pylist()
            )
            yield pa.record_batch({"sums": [sum(partial_sums, np.zeros(1)).tobytes()]})

        sums_df = self.points.mapInArrow(aggregate_partition, "sums binary")
        if (n_reducers := min(math.isqrt(self.n_tasks), 32)) > 4:
            sums_df = sums_df.repartition(n_reducers).mapInArrow(
                merge_partial_sums, "sums binary"
            )
        total = sum(np.frombuffer(row.sums) for row in sums_df.collect())
        parts = np.split(total, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


def _feature_array_with_intercept(features: Sequence[str]) -> Column:
    return F.array(*exprs("1D", *(f"double({name})" for name in features)))


def _solve_damped(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve the system after scaling it to a unit diagonal, with minimal damping to handle a singular Hessian."""
    scale = np.sqrt(np.maximum(np.diagonal(hessian, axis1=-2, axis2=-1), 1e-300))
    scaled_hessian = hessian / scale[..., None] / scale[
        ..., None, :
    ] + _DAMPING * np.eye(scale.shape[-1])
    return (
        np.linalg.solve(scaled_hessian, (gradient / scale)[..., None])[..., 0] / scale
    )
