"""Distributed, single-pass least squares regression.

The features are collinear by construction, so many coefficient vectors fit equally well. MLlib
returns an arbitrary one, which would make feature rankings meaningless. Here each task reduces
its rows to a small QR summary, and the merged summary gives the minimum-norm solution.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.columns import FEATURES, METRICS, USER_KEYS
from daybook.functions.splits import assign_fold
from daybook.functions.sql import UNBOUNDED_FRAME, exprs, over
from daybook.models.dataset import SCORE
from daybook.models.numerics import Summary, largest_coefficients
from daybook.sources.tables import create_local_df, write_table

TOP_FEATURES = 10
TOP_FEATURES_DDL = "feature string, feature_rank int, coefficient double"

_MODEL_DDL = "features array<string>, intercept double, coefficients array<double>"
_SUMMARY_DDL = "part int, triangle binary"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per named feature."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    @classmethod
    def solve(cls, summary: Summary, features: Sequence[str]) -> "LinearModel":
        """Compute the minimum-norm least squares fit from a QR summary."""
        intercept, coefficients = summary.least_squares()
        return cls(tuple(features), intercept, tuple(coefficients.tolist()))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Read the ``model`` table from a folder."""
        row = spark.read.schema(_MODEL_DDL).parquet(f"{folder}/model").first()
        return cls(tuple(row.features), row.intercept, tuple(row.coefficients))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model and its feature list to the ``model`` table in a folder."""
        row = (self.features, self.intercept, self.coefficients)
        write_table(create_local_df(spark, [row], _MODEL_DDL), folder, "model")

    def prediction(self) -> str:
        """Return SQL for the model's prediction, without rounding or clipping."""
        terms = (
            f"{weight!r}D * double({name})"
            for name, weight in zip(self.features, self.coefficients, strict=True)
        )
        return f"({self.intercept!r}D + {' + '.join(terms)})"

    def top_features(self, count: int = TOP_FEATURES) -> list[tuple[str, int, float]]:
        """Return the name, rank and signed coefficient of the features with the largest coefficients."""
        return largest_coefficients(self.features, self.coefficients, count)


def summarize(
    rows: DataFrame, features: Sequence[str], target: str, part: str = "0"
) -> dict[int, Summary]:
    """Compute a QR summary for each value of ``part``, a low-cardinality integer SQL expression such as a fold.

    Per-task summaries are merged in a second stage on the executors, so the driver collects at
    most a few dozen R factors per group, regardless of the number of tasks.
    """
    n_cols = len(features) + 2

    def serialize(summaries: dict[int, Summary]) -> pa.RecordBatch:
        r_factors = [summary.triangle.tobytes() for summary in summaries.values()]
        return pa.record_batch(
            {
                "part": pa.array(summaries, pa.int32()),
                "triangle": pa.array(r_factors, pa.binary()),
            }
        )

    def accumulate(
        summaries: dict[int, Summary], key: int, r_factor: np.ndarray
    ) -> None:
        summaries[key] = (
            Summary.merge([r_factor, summaries[key].triangle])
            if key in summaries
            else Summary(r_factor)
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            group_keys, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            matrix = np.column_stack(columns)
            for key in np.unique(group_keys).tolist():
                accumulate(
                    summaries, key, Summary.of(matrix[group_keys == key]).triangle
                )
        yield serialize(summaries)

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> dict[int, Summary]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for row in batch.to_pylist():
                accumulate(
                    summaries,
                    row["part"],
                    np.frombuffer(row["triangle"]).reshape(n_cols, n_cols),
                )
        return summaries

    n_merge_partitions = math.isqrt(rows.sparkSession.sparkContext.defaultParallelism)
    merged_df = (
        rows.filter(f"{target} IS NOT NULL")
        .selectExpr(
            f"int({part}) AS part",
            *(f"double({name}) AS {name}" for name in (*features, target)),
        )
        .mapInArrow(summarize_partition, _SUMMARY_DDL)
        .repartition(n_merge_partitions)
        .mapInArrow(
            lambda batches: iter([serialize(merge_batches(batches))]), _SUMMARY_DDL
        )
    )
    return {
        key: summary
        for key, summary in merge_batches(merged_df.toArrow().to_batches()).items()
        if summary.n_rows
    }


def fit(
    rows: DataFrame, features: Sequence[str] = FEATURES, target: str = SCORE
) -> LinearModel | None:
    """Fit a model on the rows with a non-null target. Return None if there are none."""
    summary = summarize(rows, features, target).get(0)
    return summary and LinearModel.solve(summary, features)


def predict(model: LinearModel | None, rows: DataFrame) -> DataFrame:
    """Add a ``predicted`` column. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return rows.selectExpr("*", "double(NULL) AS predicted").filter("false")
    return rows.selectExpr("*", f"{model.prediction()} AS predicted")


def grouped_cross_validation(training_df: DataFrame) -> DataFrame:
    """Cross-validate on held-out users, reusing one summary per fold for all fitting and evaluation.

    ``training_df`` is read twice, so it should be materialized.
    """
    folds_df = training_df.selectExpr(
        "user_id", f"{assign_fold('user_id')} AS fold", *FEATURES, SCORE
    )
    labeled_df = folds_df.filter(f"{SCORE} IS NOT NULL")
    summaries = summarize(labeled_df, FEATURES, SCORE, part="fold")
    fold_sizes = (
        labeled_df.groupBy("fold")
        .agg(*exprs("count(DISTINCT user_id) AS n_users", "count(*) AS n_days"))
        .collect()
    )
    results = []
    for fold, n_users, n_days in sorted(fold_sizes):
        holdout = summaries.get(fold)
        train_r_factors = [
            summary.triangle
            for other_fold, summary in summaries.items()
            if other_fold != fold
        ]
        r2 = rmse = None
        if holdout and train_r_factors:
            model = Summary.merge(train_r_factors).least_squares()
            r2 = holdout.r_squared(*model)
            rmse = math.sqrt(holdout.squared_error(*model) / holdout.n_rows)
        results.append(
            (
                fold,
                n_users,
                sum(size.n_days for size in fold_sizes) - n_days,
                n_days,
                r2,
                rmse,
            )
        )
    ddl = "fold int, n_users bigint, n_train bigint, n_test bigint, r2 double, rmse double"
    return create_local_df(training_df.sparkSession, results, ddl)


def within_user_regression(labeled_df: DataFrame) -> DataFrame:
    """Fit a fixed-effects regression with one shared slope per metric and one intercept per user.

    Demeaning within each user gives the same slopes as adding one indicator column per user.
    ``labeled_df`` is read twice, so it should be materialized.
    """
    demean_exprs = (
        f"{name} - avg({name}) {over(USER_KEYS, UNBOUNDED_FRAME)} AS {name}"
        for name in (*METRICS, SCORE)
    )
    demeaned_df = labeled_df.filter(f"{SCORE} IS NOT NULL").selectExpr(
        "user_id", *demean_exprs
    )
    model = fit(demeaned_df, METRICS)
    counts = demeaned_df.agg(*exprs("count(*)", "count(DISTINCT user_id)")).first()
    slopes = zip(METRICS, model.coefficients, strict=True) if model else ()
    ddl = "metric string, coefficient double, n_days bigint, n_users bigint"
    return create_local_df(
        labeled_df.sparkSession, [(*slope, *counts) for slope in slopes], ddl
    )
