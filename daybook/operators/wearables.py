"""Aggregate wearable readings and join them with diary data."""

from pyspark.sql import DataFrame

from daybook.functions.sql import exprs, is_finite
from daybook.limits import DEFAULT_LIMITS, Limits

WORKOUT_LOOKBACK_HOURS = 6


def aggregate_daily_readings(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per user and measurement date, ignoring invalid sensor values.

    Daily steps are the maximum per-device total, because summing across devices would double-count them.
    """
    cleaned = readings.selectExpr(
        "reading_id",
        "user_id",
        "device_id",
        "date(measured_at) AS date",
        "if(steps >= 0, steps, NULL) AS steps",
        "if(heart_rate > 0, heart_rate, NULL) AS heart_rate",
        f"if(hrv_ms > 0 AND {is_finite('hrv_ms')}, hrv_ms, NULL) AS hrv_ms",
    ).distinct()
    per_device = cleaned.groupBy("user_id", "date", "device_id").agg(
        *exprs(
            "sum(steps) AS steps",
            "sum(heart_rate) AS heart_rate_total",
            "count(heart_rate) AS n_heart_rates",
            "sum(hrv_ms) AS hrv_total",
            "count(hrv_ms) AS n_hrvs",
        )
    )
    return per_device.groupBy("user_id", "date").agg(
        *exprs(
            "max(steps) AS device_steps",
            "try_divide(sum(heart_rate_total), sum(n_heart_rates)) AS mean_heart_rate",
            "try_divide(sum(hrv_total), sum(n_hrvs)) AS mean_hrv_ms",
        )
    )


def merge_with_diary(days: DataFrame, readings: DataFrame) -> DataFrame:
    """Full outer join logged days with daily readings, preferring device steps over diary steps."""
    diary_steps = days.selectExpr("user_id", "date", "steps AS diary_steps")
    return diary_steps.join(
        aggregate_daily_readings(readings), ["user_id", "date"], "full"
    ).selectExpr(
        "user_id",
        "date",
        "diary_steps",
        "device_steps",
        "coalesce(double(device_steps), diary_steps, 0D) AS steps",
        "mean_heart_rate",
        "mean_hrv_ms",
    )


def compute_step_agreement(merged: DataFrame) -> DataFrame:
    """Compare diary and device steps per user, returning mean differences and the number of days within 10%."""
    return (
        merged.filter("diary_steps > 0 AND device_steps > 0")
        .selectExpr("*", "diary_steps - device_steps AS difference")
        .groupBy("user_id")
        .agg(
            *exprs(
                "count(*) AS n_days",
                "avg(difference) AS mean_difference",
                "avg(abs(difference)) AS mean_abs_difference",
                f"count_if({steps_within_tolerance_sql('diary_steps')}) AS n_close",
            )
        )
    )


def steps_within_tolerance_sql(diary_steps: str) -> str:
    """Build a SQL predicate that checks whether diary steps are within 10% of ``device_steps``."""
    return f"(10 * abs({diary_steps} - device_steps) <= device_steps)"


def filter_workout_notes(
    parsed_notes: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the notes that report a workout on the day they were received."""
    same_day_notes = parsed_notes.filter("date = date(received_at)")
    return same_day_notes.filter(f"exercise_min >= {limits.sql('exercise_min')}")


def join_pre_workout_readings(workouts: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each workout to the same user's readings in the lookback window before its ``received_at``.

    The range join uses time buckets as wide as the lookback, so each workout matches only two buckets.
    This also reduces skew by spreading a high-volume user over one join key per bucket.
    """

    def time_bucket_sql(timestamp_col: str) -> str:
        return f"timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', {timestamp_col}) div {WORKOUT_LOOKBACK_HOURS}"

    bucketed_workouts = workouts.selectExpr(
        "*",
        f"explode(array({time_bucket_sql('received_at')} - 1, {time_bucket_sql('received_at')})) AS slot",
    )
    return (
        bucketed_workouts.join(
            readings.selectExpr("*", f"{time_bucket_sql('measured_at')} AS slot"),
            ["user_id", "slot"],
        )
        .filter(
            f"measured_at BETWEEN received_at - INTERVAL {WORKOUT_LOOKBACK_HOURS} HOURS AND received_at"
        )
        .select(
            "note_id",
            "reading_id",
            "user_id",
            "exercise_min",
            "measured_at",
            "heart_rate",
        )
    )
