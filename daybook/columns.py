"""Metric and feature column names shared across tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Key columns that identify a diary. Operators default to one diary per user.
Keys = Sequence[str]
USER_KEYS = ("user_id",)
USER_DAY_KEYS = ("user_id", "date")

METRICS = (
    "sleep_hours",
    "steps",
    "exercise_min",
    "coffee_cups",
    "water_ml",
    "screen_time_min",
    "alcohol_units",
    "junk_food",
)
AMOUNT_METRICS = tuple(metric for metric in METRICS if metric != "junk_food")
ROLLING_METRICS = tuple(
    metric for metric in AMOUNT_METRICS if metric != "alcohol_units"
)

# All other metrics use the last mention within a note and the maximum within a day.
SUMMED_IN_NOTE = ("coffee_cups", "alcohol_units")
SUMMED_IN_DAY = ("exercise_min", "coffee_cups", "alcohol_units")

# These are never really zero for a whole day, so 0 means the value was not logged.
EVERYDAY_METRICS = ("sleep_hours", "steps", "water_ml", "screen_time_min")

# Upper bounds on plausible daily values. Tables keep outliers; forecasts and advice clamp them.
PLAUSIBLE_MAXIMUM = {
    "sleep_hours": 16,
    "steps": 60_000,
    "exercise_min": 360,
    "coffee_cups": 15,
    "water_ml": 8000,
    "screen_time_min": 1200,
    "alcohol_units": 20,
    "junk_food": 1,
}

LOWEST_SCORE, HIGHEST_SCORE = 0, 100

ROLLING_WINDOW_DAYS = 7
ROLLING_FEATURES = tuple(
    f"{metric}_roll7_{stat}" for metric in ROLLING_METRICS for stat in ("mean", "delta")
)
FEATURES = (
    *METRICS,
    *ROLLING_FEATURES,
    "exercise_flag",
    "streak_exercise",
    "sleep_deficit_7d",
    "is_weekend",
)

METRICS_DDL = ", ".join(
    [*(f"{metric} double" for metric in AMOUNT_METRICS), "junk_food int"]
)
DAYS_DDL = f"user_id bigint, date date, n_notes bigint, {METRICS_DDL}"
FEATURES_DDL = ", ".join(
    [
        METRICS_DDL,
        *(f"{feature} double" for feature in ROLLING_FEATURES),
        "exercise_flag int, streak_exercise bigint, sleep_deficit_7d double, is_weekend boolean",
    ]
)


def require_columns(df: DataFrame, *names: str) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}; found {df.columns}")
