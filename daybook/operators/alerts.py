"""Alerts that depend on the arrival order of notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.columns import ROLLING_WINDOW_DAYS, METRICS, USER_KEYS, USER_DAY_KEYS
from daybook.functions.sql import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    exprs,
    explode_records,
    over,
    quote,
)
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators import daily, insights
from daybook.rules import WARNING_NAMES
from daybook.runtime import checkpoint, get_parallelism

# Metrics used by the warning rules.
WARNING_METRICS = ("sleep_hours", "steps", "coffee_cups", "water_ml")

# The oldest day in the report window needs its own full rolling window.
LOOKBACK_DAYS = insights.REPORT_DAYS + ROLLING_WINDOW_DAYS - 1

# Arrival-order buckets, from coarse to fine: by minute, then by block of note IDs within a timestamp.
_ARRIVAL_BUCKET_EXPRS = (
    "timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', received_at)",
    "struct(received_at, shiftright(note_id, 12) AS id_block)",
)


def first_over_limit(coffee_notes_df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Return the first note per user and day at which the running coffee total exceeds the daily limit.

    ``days_df`` provides each day's ``coffee_limit`` and ``cups_before``, the total before these notes.
    Totals per arrival bucket narrow down where the limit is crossed, and only the notes in the final
    bucket are sorted, so no task has to sort all the notes of a skewed user-day key.
    """
    for bucket_sql in _ARRIVAL_BUCKET_EXPRS:
        coffee_notes_df = coffee_notes_df.withColumn("stretch", F.expr(bucket_sql))
        prior_total_sql = f"cups_before + coalesce(sum(cups) {over(USER_DAY_KEYS, PRECEDING_FRAME, 'stretch')}, 0)"
        crossings_df = checkpoint(
            coffee_notes_df.groupBy(*USER_DAY_KEYS, "stretch")
            .agg(*exprs("sum(coffee_cups) AS cups"))
            .join(days_df, list(USER_DAY_KEYS))
            .withColumn("cups_before", F.expr(prior_total_sql))
            .filter("cups_before <= coffee_limit AND cups_before + cups > coffee_limit")
            .drop("cups")
        )
        candidates_df = coffee_notes_df.join(crossings_df, [*USER_DAY_KEYS, "stretch"])
        coffee_notes_df = candidates_df.select(*coffee_notes_df.columns)
        days_df = crossings_df.drop("stretch")
    cumulative_window = over(USER_DAY_KEYS, CUMULATIVE_FRAME, "note_id")
    return (
        candidates_df.selectExpr(
            "*", f"cups_before + sum(coffee_cups) {cumulative_window} AS cups_so_far"
        )
        .filter("cups_so_far > coffee_limit")
        .groupBy(*USER_DAY_KEYS, "received_at", "coffee_limit")
        .agg(*exprs("min(note_id) AS note_id", "min(cups_so_far) AS cups_so_far"))
    )


def build_nightly_snapshots(arrivals_df: DataFrame) -> DataFrame:
    """Build a snapshot of the latest logged ``days`` as of ``checked_on`` for each user and arrival date.

    ``arrivals_df`` holds the increments to each logged day by arrival date (``received_on``), in one or
    more rows. A single fold over each user's nights keeps only ``LOOKBACK_DAYS`` days per snapshot, which
    avoids joining each night to its full history. Array sizes are bounded by the number of calendar days.
    """
    cumulative_window = over(USER_DAY_KEYS, CUMULATIVE_FRAME, "received_on")
    running_totals_sql = ", ".join(
        f"{daily.daily_metric_sql(metric)} {cumulative_window} AS {metric}"
        for metric in WARNING_METRICS
    )
    nightly_updates_df = (
        arrivals_df.groupBy(*USER_DAY_KEYS, "received_on")
        .agg(
            *exprs(
                *(
                    f"{daily.daily_metric_sql(metric)} AS {metric}"
                    for metric in WARNING_METRICS
                )
            )
        )
        .repartition("user_id")
        .selectExpr(
            "user_id",
            "received_on AS checked_on",
            f"struct(date, {running_totals_sql}) AS day",
        )
        .groupBy("user_id", "checked_on")
        .agg(*exprs(f"{_latest_days_sql('collect_list(day)')} AS days"))
        .groupBy("user_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(checked_on, days))) AS nights",
                "max(checked_on) AS last_night",
            )
        )
    )
    unchanged_days_sql = "filter(element_at(checks, -1).days, day -> NOT array_contains(night.days.date, day.date))"
    snapshot_sql = f"struct(night.checked_on AS checked_on, {_latest_days_sql(f'concat(night.days, {unchanged_days_sql})')} AS days)"
    all_snapshots_sql = f"""aggregate(slice(nights, 2, size(nights)), slice(nights, 1, 1),
                           (checks, night) -> array_append(checks, {snapshot_sql}))"""
    return nightly_updates_df.selectExpr(
        "user_id", "last_night", f"inline({all_snapshots_sql})"
    )


def detect_new_warnings(
    snapshots_df: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return warnings active in a ``build_nightly_snapshots`` snapshot but not in the user's previous one."""
    keys = ("user_id", "checked_on")
    placeholder_exprs = (
        f"0D AS {metric}" for metric in METRICS if metric not in WARNING_METRICS
    )
    days_df = snapshots_df.repartition(
        get_parallelism(snapshots_df.sparkSession), "user_id"
    ).selectExpr(*keys, "inline(days)", *placeholder_exprs)
    flags_df = insights.add_flags(
        insights.week_stats(
            daily.add_features(days_df, keys, limits), keys, limits=limits
        ),
        limits,
    )
    changes_df = flags_df.selectExpr(
        "user_id",
        "checked_on AS notified_on",
        "last_date",
        *(
            f"{name} AND NOT lag({name}, 1, false) {over(USER_KEYS, order='checked_on')} AS {name}"
            for name in WARNING_NAMES
        ),
    )
    unpivot_sql = explode_records(
        {"rule_name": quote(name), "is_new": name} for name in WARNING_NAMES
    )
    return (
        changes_df.selectExpr("user_id", "notified_on", unpivot_sql, "last_date")
        .filter("is_new")
        .drop("is_new")
    )


def _latest_days_sql(days_sql: str) -> str:
    return f"slice(sort_array({days_sql}, false), 1, {LOOKBACK_DAYS})"
