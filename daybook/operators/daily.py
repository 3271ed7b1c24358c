"""Aggregate parsed notes into daily rollups and compute their features.

Notes are grouped by diary and day, with map-side aggregation, before anything is partitioned
by diary. However many notes an account has, its window partition has at most one row per calendar day.
Window frames and streaks count logged days; calendar gaps are ignored.
"""

from pyspark.sql import DataFrame

from daybook.columns import (
    FEATURES,
    ROLLING_WINDOW_DAYS,
    METRICS,
    ROLLING_METRICS,
    SUMMED_IN_DAY,
    USER_KEYS,
    Keys,
)
from daybook.functions.dates import is_weekend
from daybook.functions.sql import (
    CUMULATIVE_FRAME,
    exprs,
    is_finite,
    over,
    trailing_frame,
)
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators.extractors import STRICT, Extractor

PREVIEW_DAYS = 3

# SQL predicates that test whether each optional self-rating is present.
RATING_PRESENT_SQL = {
    "wellbeing": is_finite("wellbeing"),
    "wellbeing_label": "wellbeing_label <> ''",
}


def daily_metric_sql(metric: str, source_column: str | None = None) -> str:
    """Build the SQL aggregate for a metric over a day's notes; it yields null if no note has a value."""
    return f"{'sum' if metric in SUMMED_IN_DAY else 'max'}({source_column or metric})"


def daily_rating_sql(rating: str, order_by: str = "note_id") -> str:
    """Build the SQL aggregate for a day's last value of a rating; it yields null if no note has one."""
    return f"max_by({rating}, {order_by}) FILTER (WHERE {RATING_PRESENT_SQL[rating]})"


def aggregate_by_day(df: DataFrame, keys: Keys, *aggregates: str) -> DataFrame:
    """Aggregate notes per diary and day, dropping those without a valid date."""
    return df.filter("date IS NOT NULL").groupBy(*keys, "date").agg(*exprs(*aggregates))


def rollup(parsed_notes: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Return one row per logged day with ``n_notes`` and the metrics. Notes are not deduplicated."""
    return aggregate_by_day(
        parsed_notes, keys, "count(*) AS n_notes", *_metrics_or_zero()
    )


def merge_rollups(rollups: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Merge partial rollups into one row per diary and day."""
    return aggregate_by_day(
        rollups, keys, "sum(n_notes) AS n_notes", *_metrics_or_zero()
    )


def rollup_with_ratings(parsed_notes: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Compute daily metrics and ratings in a single aggregation to avoid a join.

    Each rating comes from the day's highest ``note_id`` that has one, or is the daily maximum if notes
    have no id. A rating column missing from the input is filled with nulls.
    """
    rating_exprs = []
    for rating, data_type in (("wellbeing", "double"), ("wellbeing_label", "string")):
        order_by = "note_id" if "note_id" in parsed_notes.columns else rating
        rating_sql = (
            daily_rating_sql(rating, order_by)
            if rating in parsed_notes.columns
            else "NULL"
        )
        rating_exprs.append(f"cast({rating_sql} AS {data_type}) AS {rating}")
    return aggregate_by_day(parsed_notes, keys, *_metrics_or_zero(), *rating_exprs)


def add_features(
    days: DataFrame, keys: Keys = USER_KEYS, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Add rolling means and deltas, the exercise streak, the sleep deficit, the weekend flag and ``day_index``.

    All windows share one sort. The streak is the distance to the last day without exercise, which
    avoids a second sort by run. The deficit uses a full week's target even when the frame is incomplete.
    """
    rolling_window = over(keys, trailing_frame(ROLLING_WINDOW_DAYS))
    rolling_stats = days.selectExpr(
        "*",
        *(
            f"avg({metric}) {rolling_window} AS {metric}_roll7_mean"
            for metric in ROLLING_METRICS
        ),
        f"{ROLLING_WINDOW_DAYS} * {limits.sql('sleep_hours')} - sum(sleep_hours) {rolling_window} AS sleep_deficit_7d",
        f"row_number() {over(keys)} - 1L AS day_index",
        f"int(exercise_min >= {limits.sql('exercise_min')}) AS exercise_flag",
    )
    return rolling_stats.selectExpr(
        "*",
        *(
            f"{metric} - {metric}_roll7_mean AS {metric}_roll7_delta"
            for metric in ROLLING_METRICS
        ),
        f"day_index - max(if(exercise_flag = 0, day_index, -1)) {over(keys, CUMULATIVE_FRAME)} AS streak_exercise",
        f"{is_weekend('date')} AS is_weekend",
    )


def continue_streak(features: DataFrame, prior_streak_sql: str) -> DataFrame:
    """Extend the initial streak of a diary segment by the preceding streak, given as a SQL expression."""
    extended_streak_sql = (
        f"streak_exercise + if(streak_exercise > day_index, {prior_streak_sql}, 0)"
    )
    return features.withColumn("streak_exercise", *exprs(extended_streak_sql))


def select_feature_columns(features: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Select the published columns of the daily feature table, in order."""
    return features.select(*keys, "date", *FEATURES)


def last_n_days(days: DataFrame, n_days: int, keys: Keys = USER_KEYS) -> DataFrame:
    """Return each diary's latest ``n_days`` logged days. Using ``lead`` reuses the features' ascending sort."""
    validate_window(n_days)
    flagged = days.selectExpr(
        "*", f"lead(date, {n_days:d}) {over(keys)} IS NULL AS is_recent"
    )
    return flagged.filter("is_recent").drop("is_recent")


def validate_window(n_days: int) -> None:
    """Raise ``ValueError`` if the window is shorter than one day."""
    if n_days < 1:
        raise ValueError(f"the window length must be at least 1 day, got {n_days}")


def logged_days(
    notes: DataFrame, keys: Keys = USER_KEYS, extractor: Extractor = STRICT
) -> DataFrame:
    """Parse a raw note log and return its daily rollup."""
    return rollup(extractor.parse(notes), keys)


def rated_days(
    notes: DataFrame, keys: Keys = USER_KEYS, extractor: Extractor = STRICT
) -> DataFrame:
    """Parse a raw note log and return all logged days, with ratings where present."""
    return rollup_with_ratings(extractor.parse(notes), keys)


def daily_features(
    notes: DataFrame,
    keys: Keys = USER_KEYS,
    limits: Limits = DEFAULT_LIMITS,
    extractor: Extractor = STRICT,
) -> DataFrame:
    """Compute all features for each logged day in a raw note log."""
    return add_features(logged_days(notes, keys, extractor), keys, limits)


def _metrics_or_zero() -> list[str]:
    return [
        f"coalesce({daily_metric_sql(metric)}, 0) AS {metric}" for metric in METRICS
    ]
