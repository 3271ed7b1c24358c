"""Per-diary time series operators: streaks, gaps, smoothing and outliers."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from daybook.columns import (
    EVERYDAY_METRICS,
    ROLLING_WINDOW_DAYS,
    METRICS,
    ROLLING_METRICS,
    USER_KEYS,
    Keys,
)
from daybook.functions.dates import is_weekend
from daybook.functions.sql import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    exprs,
    explode_records,
    over,
    quote,
    trailing_frame,
)
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators.daily import (
    RATING_PRESENT_SQL,
    daily_metric_sql,
    aggregate_by_day,
)
from daybook.operators.insights import REPORT_DAYS

SMOOTHED_METRICS = ("sleep_hours", "steps", "water_ml")
OUTLIER_METRICS = (
    "sleep_hours",
    "steps",
    "exercise_min",
    "water_ml",
    "screen_time_min",
)


def streak_runs(features_df: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Return one row per exercise streak, flagging the current streak and the longest (earliest on ties)."""
    streaks_df = (
        features_df.selectExpr("*", f"lead(date) {over(keys)} IS NULL AS is_newest")
        .where("exercise_flag = 1")
        .groupBy(*keys, *exprs("day_index - streak_exercise AS last_rest_day"))
        .agg(
            *exprs(
                "min(date) AS start_date",
                "max(date) AS end_date",
                "count(*) AS n_days",
                "sum(exercise_min) AS total_minutes",
                "bool_or(is_newest) AS is_current",
            )
        )
        .drop("last_rest_day")
    )
    return streaks_df.selectExpr(
        "*",
        f"row_number() {over(keys, order='n_days DESC, start_date')} = 1 AS is_best",
    )


def calendar_features(
    daily_df: DataFrame, keys: Keys = USER_KEYS, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per calendar day in each diary's date range, with gap-aware rolling means and streaks.

    Each logged day is exploded to fill the gap after it, which avoids joining a calendar table.
    """
    calendar_df = (
        daily_df.selectExpr(
            "*", f"coalesce(datediff(lead(date) {over(keys)}, date), 1) AS days_to_next"
        )
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS days_after")
        .select(
            *keys,
            *exprs(
                "date_add(date, days_after) AS date",
                "days_after = 0 AS logged",
                *(
                    f"if(days_after = 0, {metric}, NULL) AS {metric}"
                    for metric in ROLLING_METRICS
                ),
            ),
        )
    )
    rolling_window = over(keys, trailing_frame(ROLLING_WINDOW_DAYS))
    cumulative_window = over(keys, CUMULATIVE_FRAME)
    last_rest_day = f"max(if(exercise_min >= {limits.sql('exercise_min')}, NULL, date)) {cumulative_window}"
    return calendar_df.select(
        *keys,
        "date",
        "logged",
        *exprs(
            f"count_if(logged) {rolling_window} AS n_logged_7d",
            *(
                f"avg({metric}) {rolling_window} AS {metric}_mean_7d"
                for metric in ROLLING_METRICS
            ),
            f"bigint(datediff(date, coalesce({last_rest_day}, date_sub(min(date) {cumulative_window}, 1)))) AS calendar_streak",
        ),
    )


def forward_fill_metrics(
    parsed_df: DataFrame, keys: Keys = USER_KEYS, max_age_days: int = 7
) -> DataFrame:
    """Aggregate by logged day and forward-fill missing metrics from values at most ``max_age_days`` old."""
    daily_df = aggregate_by_day(
        parsed_df,
        keys,
        *(
            f"{daily_metric_sql(metric)} AS stated_{metric}"
            for metric in EVERYDAY_METRICS
        ),
    )
    lookback_window = over(keys, f"RANGE {max_age_days:d} PRECEDING")
    filled_df = daily_df.selectExpr(
        "*",
        *(
            f"last(stated_{name}, true) {lookback_window} AS {name}"
            for name in EVERYDAY_METRICS
        ),
    )
    fill_count_sql = " + ".join(
        f"int(stated_{metric} IS NULL AND {metric} IS NOT NULL)"
        for metric in EVERYDAY_METRICS
    )
    return filled_df.select(
        *keys, "date", *EVERYDAY_METRICS, *exprs(f"{fill_count_sql} AS n_carried")
    )


def detect_outlier_days(
    daily_df: DataFrame,
    keys: Keys = USER_KEYS,
    min_values: int = 14,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return values more than ``iqr_multiplier`` IQRs outside a diary's quartiles. Zeros are treated as missing."""
    diary_window = over(keys, UNBOUNDED_FRAME)
    quartiles_df = daily_df.selectExpr(
        "*",
        *(f"""if(count_if({metric} > 0) {diary_window} >= {min_values:d},
                   percentile(if({metric} > 0, {metric}, NULL), array(0.25D, 0.75D)) {diary_window},
                   NULL) AS {metric}_quartiles""" for metric in OUTLIER_METRICS),
    )
    unpivot_sql = explode_records(
        {
            "metric": quote(metric),
            "amount": metric,
            "q1": f"{metric}_quartiles[0]",
            "q3": f"{metric}_quartiles[1]",
        }
        for metric in OUTLIER_METRICS
    )
    margin_sql = f"{float(iqr_multiplier)!r}D * (q3 - q1)"
    return (
        quartiles_df.select(*keys, "date", *exprs(unpivot_sql))
        .where(
            f"amount > 0 AND (amount < q1 - {margin_sql} OR amount > q3 + {margin_sql})"
        )
        .selectExpr("*", "if(amount < q1, 'low', 'high') AS direction")
    )


def smoothed_levels(daily_df: DataFrame, alpha: float = 0.25) -> DataFrame:
    """Compute exponentially weighted moving averages over each user's history. A zero repeats the previous level.

    The recurrence cannot be expressed as a window aggregate, so pandas evaluates it over sorted Arrow
    batches of many users. Each batch's last row is prepended to the next to carry over that user's state.
    """
    level_cols = [f"{metric}_level" for metric in SMOOTHED_METRICS]

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover: list[pd.DataFrame] = []
        for batch in batches:
            pdf = pd.concat([*carryover, batch], ignore_index=True)
            ewm = pdf.groupby("user_id", sort=False)[level_cols].ewm(
                alpha=alpha, adjust=False, ignore_na=True
            )
            # pandas skips values that overflowed to infinity, but the recurrence must stay infinite from then on.
            overflow_mask = (
                pdf[level_cols]
                .eq(math.inf)
                .groupby(pdf["user_id"], sort=False)
                .cummax()
            )
            pdf[level_cols] = (
                ewm.mean().droplevel("user_id").mask(overflow_mask, math.inf)
            )
            yield pdf.iloc[len(carryover) :]
            carryover = [pdf.iloc[-1:]]

    observed_df = daily_df.selectExpr(
        "user_id",
        "date",
        *(
            f"if({metric} > 0, {metric}, NULL) AS {metric}_level"
            for metric in SMOOTHED_METRICS
        ),
    )
    return (
        observed_df.repartition("user_id")
        .sortWithinPartitions("user_id", "date")
        .mapInPandas(smooth_batches, observed_df.schema)
    )


def logging_adherence(dated_notes_df: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Compute logging and rating adherence for each diary without reading the note text."""
    daily_df = aggregate_by_day(
        dated_notes_df,
        keys,
        f"bool_or({' OR '.join(RATING_PRESENT_SQL.values())}) AS rated",
        "date(min(received_at)) > date AS backfilled",
    )
    gaps_df = daily_df.selectExpr(
        "*",
        f"coalesce(datediff(date, lag(date) {over(keys)}) - 1, 0) AS gap",
        f"lead(date, {REPORT_DAYS}) {over(keys)} IS NULL AS in_report",
    )
    return gaps_df.groupBy(*keys).agg(
        *exprs(
            "min(date) AS first_date",
            "max(date) AS last_date",
            "count(*) AS n_days",
            "count(*) / (datediff(max(date), min(date)) + 1) AS logged_share",
            "bigint(max(gap)) AS longest_gap",
            "datediff(max(date), min(if(in_report, date, NULL))) + 1L AS report_span",
            "count_if(rated) AS n_rated",
            "count_if(backfilled) AS n_backfilled",
        )
    )


def dashboard_cards(features_df: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Return one card per diary and metric: latest value, current and previous weekly means, and all-time high."""
    comparison_df = features_df.selectExpr(
        "*",
        *(
            f"lag({metric}_roll7_mean, {ROLLING_WINDOW_DAYS}) {over(keys)} AS {metric}_before"
            for metric in ROLLING_METRICS
        ),
        *(
            f"max({metric}) {over(keys, UNBOUNDED_FRAME)} AS {metric}_record"
            for metric in ROLLING_METRICS
        ),
    )
    cards_sql = ", ".join(
        f"""struct({quote(metric)} AS metric,
                   max(date) AS last_date,
                   max_by({metric}, date) AS latest,
                   max_by({metric}_roll7_mean, date) AS week_mean,
                   max_by({metric}_before, date) AS previous_mean,
                   max({metric}) AS highest,
                   min(if({metric} = {metric}_record, date, NULL)) AS highest_date)"""
        for metric in ROLLING_METRICS
    )
    return (
        comparison_df.groupBy(*keys)
        .agg(*exprs(f"array({cards_sql}) AS cards"))
        .select(*keys, *exprs("inline(cards)"))
    )


def weekend_effect(daily_df: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Compute the weekday and weekend means and their ratio for each diary and metric."""
    weekend_sql = is_weekend("date")
    effects_sql = ", ".join(
        f"""struct({quote(metric)} AS metric,
                   count_if(NOT {weekend_sql}) AS n_weekdays,
                   count_if({weekend_sql}) AS n_weekend_days,
                   avg(if({weekend_sql}, NULL, {metric})) AS weekday_mean,
                   avg(if({weekend_sql}, {metric}, NULL)) AS weekend_mean)"""
        for metric in METRICS
    )
    return (
        daily_df.groupBy(*keys)
        .agg(*exprs(f"array({effects_sql}) AS effects"))
        .select(*keys, *exprs("inline(effects)"))
        .selectExpr("*", "try_divide(weekend_mean, weekday_mean) AS weekend_ratio")
    )
