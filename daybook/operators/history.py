"""Rule history: results as of each logged day, and the analyses derived from them."""

from pyspark.sql import DataFrame

from daybook.columns import ROLLING_WINDOW_DAYS, USER_KEYS, Keys
from daybook.functions.sql import CUMULATIVE_FRAME, exprs, explode_records, over, quote
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators.insights import add_flags, running_stats
from daybook.rules import RULE_NAMES, WARNING_NAMES

TIP_METRICS = {
    "tip_sleep": "sleep_hours",
    "tip_steps": "steps",
    "tip_exercise": "exercise_min",
    "tip_water": "water_ml",
}


def insight_history(
    features: DataFrame, keys: Keys = USER_KEYS, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Add point-in-time rule flags to each logged day, matching a report run on that day."""
    return add_flags(running_stats(features, keys, limits=limits), limits)


def warning_episodes(history: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Return one row per run of consecutive logged days with an active warning, and the date it cleared."""
    with_start_flags = history.selectExpr(
        "*",
        f"lead(date) {over(keys)} AS next_date",
        *(
            f"{name} AND NOT lag({name}, 1, false) {over(keys)} AS {name}_starts"
            for name in WARNING_NAMES
        ),
    )
    with_episode_numbers = with_start_flags.selectExpr(
        "*",
        *(
            f"int(count_if({name}_starts) {over(keys, CUMULATIVE_FRAME)}) AS {name}_no"
            for name in WARNING_NAMES
        ),
    )
    per_warning = explode_records(
        {"rule_name": quote(name), "fired": name, "episode_no": f"{name}_no"}
        for name in WARNING_NAMES
    )
    return (
        with_episode_numbers.select(*keys, "date", "next_date", *exprs(per_warning))
        .filter("fired")
        .groupBy(*keys, "rule_name", "episode_no")
        .agg(
            *exprs(
                "min(date) AS start_date",
                "max(date) AS end_date",
                "count(*) AS n_days",
                "max_by(next_date, date) AS cleared_on",
            )
        )
    )


def insight_prevalence(history: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Return the share of active diaries triggering each rule on their last logged day of each calendar week."""
    last_days = history.selectExpr(
        "*",
        "date_sub(date, weekday(date)) AS week_start",
        f"lead(date) {over(keys)} AS next_date",
    ).filter("next_date IS NULL OR next_date >= date_add(week_start, 7)")
    return (
        last_days.groupBy("week_start")
        .agg(
            *exprs(
                "count(*) AS n_users",
                *(f"count_if({name}) AS {name}" for name in RULE_NAMES),
            )
        )
        .unpivot(["week_start", "n_users"], list(RULE_NAMES), "rule_name", "n_fired")
        .selectExpr(
            "week_start",
            "rule_name",
            "n_users",
            "n_fired",
            "n_fired / n_users AS fired_share",
        )
    )


def tip_follow_through(history: DataFrame, keys: Keys = USER_KEYS) -> DataFrame:
    """Compare metric means across consecutive blocks of seven logged days, by whether the metric's tip fired.

    A full block's mean equals the rolling mean on its last day, so that row represents the block.
    """
    columns = [
        *TIP_METRICS,
        *(f"{metric}_roll7_mean" for metric in TIP_METRICS.values()),
    ]
    blocks = (
        history.groupBy(
            *keys, *exprs(f"day_index div {ROLLING_WINDOW_DAYS} AS block_no")
        )
        .agg(
            *exprs(
                "count(*) AS block_days",
                *(f"max_by({name}, date) AS {name}" for name in columns),
            )
        )
        .filter(f"block_days = {ROLLING_WINDOW_DAYS}")
    )
    pairs = blocks.selectExpr(
        "*",
        *(
            f"lead({name}) {over(keys, order='block_no')} AS next_{name}"
            for name in columns
        ),
    )
    per_tip = explode_records(
        {
            "rule_name": quote(tip),
            "fired": tip,
            "fired_next": f"next_{tip}",
            "first_mean": f"{metric}_roll7_mean",
            "second_mean": f"next_{metric}_roll7_mean",
        }
        for tip, metric in TIP_METRICS.items()
    )
    return (
        pairs.selectExpr(per_tip)
        .filter("fired_next IS NOT NULL")
        .groupBy("rule_name", "fired")
        .agg(
            *exprs(
                "count(*) AS n_pairs",
                "avg(first_mean) AS mean_before",
                "avg(second_mean) AS mean_after",
                "count_if(fired_next) AS n_fired_next",
            )
        )
    )
