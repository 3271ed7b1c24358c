"""Train one wellbeing model per diary, in parallel across the cluster.

A group has at most one row per calendar day, so even the most active account fits easily in a task's memory.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.columns import FEATURES
from daybook.models.dataset import (
    CLASSIFICATION,
    IN_TEST,
    LABEL,
    MAX_NUMERIC_CLASSES,
    REGRESSION,
    SCORE,
    first_non_finite_sql,
    round_measures,
    training_set,
)
from daybook.models.linear import TOP_FEATURES, TOP_FEATURES_DDL
from daybook.models.numerics import Summary, largest_coefficients, fit_predict_logistic
from daybook.runtime import get_parallelism

_RESULT_DDL = (
    "target string, task string, n_train bigint, n_test bigint, r2 double, accuracy double, "
    f"top_features array<struct<{TOP_FEATURES_DDL}>>, unusable_days array<struct<date date, non_finite string>>"
)


def fit_per_diary(rated_df: DataFrame, key: str = "user_id") -> DataFrame:
    """Select, train and evaluate a model on each diary's own days, preferring scores to labels as the target.

    A diary that cannot be trained or evaluated still gets a row, with null metrics. Days with a
    non-finite feature are listed in ``unusable_days`` and excluded from training, evaluation and counts.
    """
    schema = StructType([rated_df.schema[key], *StructType.fromDDL(_RESULT_DDL)])
    arrow_schema = to_arrow_schema(schema)

    def fit_regressor(
        features: np.ndarray,
        scores: np.ndarray,
        train_mask: np.ndarray,
        test_mask: np.ndarray,
    ) -> dict:
        rows = np.column_stack([features, scores])
        intercept, coefficients = Summary.of(rows[train_mask]).least_squares()
        return {
            "r2": Summary.of(rows[test_mask]).r_squared(intercept, coefficients),
            "top_features": largest_coefficients(FEATURES, coefficients, TOP_FEATURES),
        }

    def fit_classifier(
        features: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
        test_mask: np.ndarray,
    ) -> dict:
        classes, label_codes = np.unique(labels[train_mask], return_inverse=True)
        if len(classes) < 2 or not test_mask.any():
            return {}
        predicted = classes[
            fit_predict_logistic(features[train_mask], label_codes, features[test_mask])
        ]
        return {"accuracy": float(np.mean(predicted == labels[test_mask]))}

    def fit_diary(days: pa.Table) -> pa.Table:
        target = SCORE if days[SCORE].null_count < len(days) else LABEL
        rated_days = days.filter(days[target].is_valid()).sort_by("date")
        valid_days = rated_days.filter(rated_days["non_finite"].is_null())
        features = np.column_stack([valid_days[name].to_numpy() for name in FEATURES])
        ratings = valid_days[target].to_numpy()
        test_mask = valid_days["in_test"].to_numpy()
        train_mask = ~test_mask
        is_regression = (
            target == SCORE and len(np.unique(ratings)) > MAX_NUMERIC_CLASSES
        )
        result = {
            key: days[key][0].as_py(),
            "target": target,
            "task": REGRESSION if is_regression else CLASSIFICATION,
            "n_train": int(np.sum(train_mask)),
            "n_test": int(np.sum(test_mask)),
            "unusable_days": rated_days.select(["date", "non_finite"])
            .drop_null()
            .to_pylist(),
        }
        if train_mask.any():
            result |= (fit_regressor if is_regression else fit_classifier)(
                features, ratings, train_mask, test_mask
            )
        return pa.Table.from_pylist([result], arrow_schema)

    training_df = training_set(
        rated_df.repartition(get_parallelism(rated_df.sparkSession), key), [key]
    )
    input_df = training_df.selectExpr(
        "* EXCEPT (split_name)",
        f"{IN_TEST} AS in_test",
        f"{first_non_finite_sql()} AS non_finite",
    )
    return round_measures(input_df.groupBy(key).applyInArrow(fit_diary, schema))
