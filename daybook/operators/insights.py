"""Weekly reports: statistics over a window of logged days, rule evaluation and report text.

These operators reuse the partitioning by diary from the feature computation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from daybook.columns import METRICS, USER_KEYS, Keys
from daybook.functions.sql import (
    UNBOUNDED_FRAME,
    exprs,
    explode_records,
    over,
    quote,
    trailing_frame,
)
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators import daily
from daybook.operators.notes import compare_markless
from daybook.rules import RULES, report_text_sql

REPORT_DAYS = 7


def week_stats(
    features: DataFrame,
    keys: Keys = USER_KEYS,
    n_days: int = REPORT_DAYS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute statistics over each diary's latest ``n_days`` logged days.

    Features still reflect the days before the window, but both nights of a short-sleep pair must fall
    inside it. Limits are not rescaled with ``n_days``.
    """
    return _window_stats(daily.last_n_days(features, n_days, keys), keys, limits)


def stats_by_window_length(
    features: DataFrame,
    lengths: Sequence[int],
    keys: Keys = USER_KEYS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute ``week_stats`` for several values of ``window_days`` in one pass."""
    daily.validate_window(min(lengths, default=0))
    lengths_sql = ", ".join(f"{length:d}" for length in sorted(set(lengths)))
    window_rows = (
        features.selectExpr(
            "*",
            f"max(day_index) {over(keys, UNBOUNDED_FRAME)} - day_index AS days_back",
        )
        .filter(f"days_back < {max(lengths):d}")
        .selectExpr("*", f"explode(array({lengths_sql})) AS window_days")
        .filter("days_back < window_days")
    )
    return _window_stats(window_rows, (*keys, "window_days"), limits)


def running_stats(
    features: DataFrame,
    keys: Keys = USER_KEYS,
    n_days: int = REPORT_DAYS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add the diary's ``week_stats`` as of each logged day."""
    daily.validate_window(n_days)
    window = over(keys, trailing_frame(n_days))
    pair_count_sql = (
        f"count_if(short_sleep_pair) {window} - int(first(short_sleep_pair) {window})"
    )
    return mark_short_sleep_pairs(features, keys, limits).selectExpr(
        "*",
        f"count(*) {window} AS n_days",
        *(
            f"{aggregate} {window} AS {name}"
            for name, aggregate in {
                **_METRIC_AGGREGATES,
                **_day_count_exprs(limits),
            }.items()
        ),
        f"{pair_count_sql} AS short_sleep_pairs",
        "sleep_deficit_7d AS latest_deficit",
    )


def mark_short_sleep_pairs(
    days: DataFrame, keys: Keys = USER_KEYS, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``short_sleep_pair``, true when both the current and previous rows are below the short-sleep limit."""
    is_short = f"(sleep_hours < {limits.sql('short_sleep_hours')})"
    return days.selectExpr(
        "*",
        f"{is_short} AND lag({is_short}, 1, false) {over(keys)} AS short_sleep_pair",
    )


def add_flags(stats: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add one boolean column per rule."""
    return stats.selectExpr(
        "*", *(f"{rule.holds(limits)} AS {rule.name}" for rule in RULES)
    )


def add_report(stats: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add the human-readable ``report`` column."""
    return stats.selectExpr("*", f"{report_text_sql(limits)} AS report")


def triggered_rule_messages(
    stats: DataFrame, keys: Keys = USER_KEYS, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per diary and triggered rule, with its message."""
    per_rule = explode_records(
        {
            "rule_no": str(rule_no),
            "rule_name": quote(rule.name),
            "section": quote(rule.section),
            "message": f"if({rule.holds(limits)}, {rule.message(limits)}, NULL)",
        }
        for rule_no, rule in enumerate(RULES, start=1)
    )
    return stats.select(*keys, *exprs(per_rule)).filter("message IS NOT NULL")


def weekly_reports(
    features: DataFrame,
    keys: Keys = USER_KEYS,
    n_days: int = REPORT_DAYS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one report per diary, with the first and last dates it covers."""
    stats = week_stats(features, keys, n_days, limits)
    return add_report(stats, limits).select(*keys, "first_date", "last_date", "report")


def diary_summaries(
    features: DataFrame,
    keys: Keys = USER_KEYS,
    n_days: int = REPORT_DAYS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return one report per diary, with its total logged days and its latest streak and sleep deficit."""
    extra_aggregates = {
        "diary_days": "max(day_index) + 1L",
        "streak_exercise": "max_by(streak_exercise, date)",
    }
    stats = _window_stats(
        daily.last_n_days(features, n_days, keys), keys, limits, **extra_aggregates
    )
    return add_report(stats, limits).selectExpr(
        *keys,
        "diary_days AS n_days",
        "last_date",
        "streak_exercise",
        "latest_deficit AS sleep_deficit_7d",
        "report",
    )


def markless_reports(notes: DataFrame) -> DataFrame:
    """Build each user's report from notes stripped of Thai marks, and flag whether it differs from the standard one.

    Both extraction results for a note are kept in one row, so the log is scanned and shuffled once.
    """
    combined_rollup = daily.aggregate_by_day(
        compare_markless(notes),
        USER_KEYS,
        *(
            f"coalesce({daily.daily_metric_sql(metric)}, 0) AS markless_{metric}"
            for metric in METRICS
        ),
        *(
            f"coalesce({daily.daily_metric_sql(metric, f'standard_{metric}')}, 0) AS standard_{metric}"
            for metric in METRICS
        ),
    )
    per_variant = explode_records(
        {
            "reading": quote(variant),
            **{metric: f"{variant}_{metric}" for metric in METRICS},
        }
        for variant in ("markless", "standard")
    )
    keys = ("user_id", "reading")
    days = combined_rollup.repartition("user_id").selectExpr(
        "user_id", "date", per_variant
    )
    return (
        weekly_reports(daily.add_features(days, keys), keys)
        .groupBy("user_id")
        .agg(
            *exprs(
                "max(if(reading = 'markless', report, NULL)) AS report",
                "min(report) <> max(report) AS differs",
            )
        )
    )


def threshold_sweep(
    stats: DataFrame,
    thresholds: Mapping[str, Sequence[float]],
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count the diaries that would trigger each rule at each candidate threshold, and how many change outcome."""
    rules = {rule.name: rule for rule in RULES}
    candidates = [
        (rules[name], f"{float(value)!r}D")
        for name, values in thresholds.items()
        for value in values
    ]
    counts = stats.agg(
        *exprs(
            "count(*) AS n_users",
            *(
                f"count_if({rule.holds_at(value)}) AS fired_{index}"
                for index, (rule, value) in enumerate(candidates)
            ),
            *(
                f"count_if({rules[name].holds(limits)}) AS {name}"
                for name in thresholds
            ),
        )
    )
    # Rules are monotonic in their threshold, so the number of changed diaries is the difference in counts.
    return counts.selectExpr(
        explode_records(
            {
                "rule_name": quote(rule.name),
                "threshold": value,
                "n_users": "n_users",
                "n_fired": f"fired_{index}",
                "n_changed": f"abs(fired_{index} - {rule.name})",
            }
            for index, (rule, value) in enumerate(candidates)
        )
    )


_METRIC_AGGREGATES = {
    "max_streak": "max(streak_exercise)",
    "mean_sleep": "avg(sleep_hours)",
    "mean_coffee": "avg(coffee_cups)",
    "mean_steps": "avg(steps)",
    "mean_water": "avg(water_ml)",
    "total_exercise": "sum(exercise_min)",
}


def _day_count_exprs(limits: Limits) -> dict[str, str]:
    return {
        "low_step_days": f"count_if(steps < steps_roll7_mean * {limits.sql('low_step_ratio')})",
        "coffee_spike_days": f"count_if(coffee_cups > coffee_cups_roll7_mean + {limits.sql('coffee_spike_cups')})",
        "low_water_days": f"count_if(water_ml < {limits.sql('low_water_ml')})",
    }


def _window_stats(
    window_rows: DataFrame, keys: Keys, limits: Limits, **extra_aggregates: str
) -> DataFrame:
    aggregates = {
        "n_days": "count(*)",
        "first_date": "min(date)",
        "last_date": "max(date)",
        **_METRIC_AGGREGATES,
        "short_sleep_pairs": "count_if(short_sleep_pair)",
        **_day_count_exprs(limits),
        "latest_deficit": "max_by(sleep_deficit_7d, date)",
        **extra_aggregates,
    }
    flagged = mark_short_sleep_pairs(window_rows, keys, limits)
    return flagged.groupBy(*keys).agg(
        *exprs(*(f"{aggregate} AS {name}" for name, aggregate in aggregates.items()))
    )
