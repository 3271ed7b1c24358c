"""Forecast a user's next-day wellbeing score from their diary history."""

import datetime as dt

from pyspark.sql import DataFrame

from daybook.columns import (
    ROLLING_WINDOW_DAYS,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    METRICS,
    PLAUSIBLE_MAXIMUM,
    USER_KEYS,
)
from daybook.functions.dates import is_weekend
from daybook.functions.sql import CUMULATIVE_FRAME, exprs, over, trailing_frame

TEST_FRACTION = 0.25

# The number of scores at which a user's mean score gets a shrinkage weight of 0.5.
_SHRINKAGE_PRIOR_COUNT = 2

TARGET = "next_score"
PREDICTORS = (
    "today_score",
    "recent_level",
    "trust",
    "trusted_level",
    "weekend_ahead",
    *(f"{metric}_today" for metric in METRICS),
    *(f"{metric}_recent" for metric in METRICS),
)


def clamp_score_sql(score: str) -> str:
    """Return SQL that clamps a score to the rating scale."""
    return f"if({score} IS NULL, NULL, least(greatest({score}, {LOWEST_SCORE}), {HIGHEST_SCORE}))"


def build_day_pairs(labeled_df: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive scored calendar days, keyed by the second date.

    The predictors use only data up to and including the first day: the user's mean score, their
    recent scores, and how their recent habits deviate from their running means. Predictors and
    ``TARGET`` are clamped to plausible ranges so that a single typo cannot skew the fit.
    """
    cumulative = over(USER_KEYS, CUMULATIVE_FRAME)
    rolling = over(USER_KEYS, trailing_frame(ROLLING_WINDOW_DAYS))
    clamped_df = labeled_df.selectExpr(
        "user_id",
        "date",
        "wellbeing",
        f"{clamp_score_sql('wellbeing')} AS score",
        *(
            f"double(least({metric}, {PLAUSIBLE_MAXIMUM[metric]})) AS {metric}"
            for metric in METRICS
        ),
    )
    shrinkage_weight = f"count(score) {cumulative} / (count(score) {cumulative} + {_SHRINKAGE_PRIOR_COUNT})"
    features_df = clamped_df.selectExpr(
        "user_id",
        "date AS eve",
        f"lead(date) {over(USER_KEYS)} AS next_date",
        "wellbeing AS previous_wellbeing",
        f"lead(wellbeing) {over(USER_KEYS)} AS next_wellbeing",
        f"lead(score) {over(USER_KEYS)} AS {TARGET}",
        "score AS today_score",
        f"avg(score) {rolling} AS recent_level",
        f"{shrinkage_weight} AS trust",
        f"{shrinkage_weight} * avg(score) {cumulative} AS trusted_level",
        *(
            f"{metric} - avg({metric}) {cumulative} AS {metric}_today"
            for metric in METRICS
        ),
        *(
            f"avg({metric}) {rolling} - avg({metric}) {cumulative} AS {metric}_recent"
            for metric in METRICS
        ),
    )
    return (
        features_df.filter(
            "next_date = date_add(eve, 1) AND previous_wellbeing IS NOT NULL AND next_wellbeing IS NOT NULL"
        )
        .withColumnsRenamed({"next_date": "date", "next_wellbeing": "wellbeing"})
        .selectExpr("* EXCEPT (eve)", f"double({is_weekend('date')}) AS weekend_ahead")
    )


def first_test_date(pairs_df: DataFrame) -> dt.date:
    """Return the start of the test period, which covers the latest 25% of distinct dates, rounded up.

    Collecting the dates into one array is safe because their count is bounded by the calendar.
    """
    dates_df = pairs_df.agg(
        *exprs("sort_array(collect_set(date), false) AS newest_first")
    )
    cutoff_date = dates_df.selectExpr(
        f"get(newest_first, int(ceil(size(newest_first) * {TEST_FRACTION})) - 1)"
    ).first()[0]
    return cutoff_date or dt.date.max
