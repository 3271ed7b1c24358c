"""Build datasets for the wellbeing models and choose between regression and classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.columns import FEATURES, USER_KEYS, Keys
from daybook.functions.splits import assign_split
from daybook.functions.sql import exprs, is_finite, quote
from daybook.operators import daily, uploads
from daybook.operators.ranking import with_cumulative_counts

SCORE, LABEL = "wellbeing", "wellbeing_label"
REGRESSION = "regression"
CLASSIFICATION = "classification"
IN_TRAINING = "split_name = 'train'"
IN_TEST = "split_name = 'test'"

# Numeric targets with at most this many distinct values are treated as categorical.
MAX_NUMERIC_CLASSES = 3


def build_model_dataset(labeled_df: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Return every logged day with its 24 features as unscaled doubles, its targets and its train/test split."""
    return daily.add_features(labeled_df, keys).selectExpr(
        *keys,
        "date",
        *(f"double({name}) AS {name}" for name in FEATURES),
        SCORE,
        LABEL,
        split_name(keys),
    )


def split_name(keys: Keys = USER_KEYS) -> str:
    """Return SQL for the column that assigns each day to the train or test split."""
    return f"{assign_split(*keys, 'date')} AS split_name"


def training_set(labeled_df: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Return the rows of ``build_model_dataset`` that have a score or label.

    Unlabeled days are filtered out last, so they still count toward window features and streaks.
    """
    return build_model_dataset(labeled_df, keys).filter(
        f"{SCORE} IS NOT NULL OR {LABEL} IS NOT NULL"
    )


def first_non_finite_sql(features: Sequence[str] = FEATURES) -> str:
    """Return SQL for the name of the first non-finite feature, or null if there is none.

    A single extreme value can overflow the rolling window features of seven days.
    """
    branches = (
        f"WHEN NOT {is_finite(f'double({name})')} THEN {quote(name)}"
        for name in features
    )
    return f"CASE {' '.join(branches)} END"


def task_type_sql(is_numeric: str, n_distinct: str) -> str:
    """Return SQL for a target's task type: regression or classification."""
    return f"if({is_numeric} AND {n_distinct} > {MAX_NUMERIC_CLASSES}, '{REGRESSION}', '{CLASSIFICATION}')"


def describe_targets(
    training_df: DataFrame, targets: Sequence[str] = (SCORE, LABEL)
) -> DataFrame:
    """Return the distinct count, task type and train/test row counts for each target."""
    target_structs = ", ".join(
        f"""struct({quote(target)} AS target,
                   count(DISTINCT {target}) AS n_distinct,
                   {task_type_sql(str(target == SCORE), f"count(DISTINCT {target})")} AS task,
                   count_if({target} IS NOT NULL AND {IN_TRAINING}) AS n_train,
                   count_if({target} IS NOT NULL AND {IN_TEST}) AS n_test)"""
        for target in targets
    )
    return training_df.agg(*exprs(f"array({target_structs}) AS targets")).selectExpr(
        "inline(targets)"
    )


def choose_task(training_df: DataFrame, target: str) -> str:
    """Return the task type for a target, counting only as many distinct values as needed."""
    min_distinct = MAX_NUMERIC_CLASSES + 1
    is_continuous = (
        target == SCORE
        and training_df.select(target).dropna().distinct().limit(min_distinct).count()
        == min_distinct
    )
    return REGRESSION if is_continuous else CLASSIFICATION


def round_measures(results_df: DataFrame) -> DataFrame:
    """Round ``r2`` and ``accuracy`` for reporting: three decimals, half to even."""
    return results_df.withColumns(
        {name: F.bround(name, 3) for name in ("r2", "accuracy")}
    )


def encode_labels(training_df: DataFrame, target: str = LABEL) -> DataFrame:
    """Assign class codes in ascending label order and count each label's train and test rows.

    Labels are free text and may have high cardinality, so they are indexed without a global sort.
    """
    label_counts_df = (
        training_df.filter(f"{target} IS NOT NULL")
        .groupBy(target)
        .agg(
            *exprs(
                f"count_if({IN_TRAINING}) AS n_train", f"count_if({IN_TEST}) AS n_test"
            )
        )
        .selectExpr("*", f"{quote(target)} AS target", "1L AS n_equal")
    )
    return with_cumulative_counts(label_counts_df, "target", target).selectExpr(
        target, "int(n_below) AS label_code", "n_train", "n_test"
    )


def select_file_tasks(validated_df: DataFrame) -> DataFrame:
    """Infer each usable file's task type from its wellbeing column: regression, classification or none."""
    file_stats_df = (
        uploads.extract_rated_records(validated_df)
        .groupBy("file_id", "date")
        .agg(
            *exprs(
                *(
                    f"if(date IS NULL, NULL, {daily.daily_rating_sql(name)}) AS {name}"
                    for name in (SCORE, LABEL)
                )
            )
        )
        .groupBy("file_id")
        .agg(
            *exprs(
                f"count({SCORE}) + count({LABEL}) AS n_rated_days",
                f"count(DISTINCT {SCORE}) + count(DISTINCT {LABEL}) AS n_distinct",
                f"CASE WHEN count({SCORE}) > 0 THEN true WHEN count({LABEL}) > 0 THEN false END AS is_numeric",
            )
        )
    )
    return file_stats_df.selectExpr(
        "*",
        f"if(n_rated_days = 0, 'none', {task_type_sql('is_numeric', 'n_distinct')}) AS task",
    )
