"""Personal goals, which override the default limits from their effective date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.columns import USER_KEYS
from daybook.functions.sql import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    exprs,
    is_finite,
    explode_records,
    over,
    quote,
)
from daybook.limits import DAILY_GOAL_NAMES, DEFAULT_LIMITS, GOAL_NAMES, Limits
from daybook.operators.daily import add_features
from daybook.operators.insights import add_flags, week_stats
from daybook.rules import RULE_NAMES

# Daily goals that are met at or below the target. All others are met at or above it.
UPPER_BOUND_GOALS = ("coffee_cups",)


def with_goals(
    days: DataFrame, goals: DataFrame, names: Sequence[str] = GOAL_NAMES
) -> DataFrame:
    """Add ``goal_<name>`` with the goal in effect, or null. Input rows must be unique per user and date.

    This is an as-of join without fan-out. Goal changes are aggregated to one row per user and day,
    unioned with the daily rows and forward-filled. Invalid goal values are ignored.
    """
    latest = (
        f"max_by(goal_value, goal_id) FILTER (WHERE goal_name = {quote(name)}) AS goal_{name}"
        for name in names
    )
    goal_changes = (
        goals.filter(
            f"goal_name IN ({', '.join(map(quote, names))}) AND goal_value >= 0 AND {is_finite('goal_value')}"
        )
        .groupBy("user_id", *exprs("valid_from AS date"))
        .agg(*exprs(*latest, "false AS is_day"))
    )
    timeline = days.selectExpr("*", "true AS is_day").unionByName(
        goal_changes, allowMissingColumns=True
    )
    cumulative_window = over(USER_KEYS, CUMULATIVE_FRAME, order="date, is_day")
    forward_filled = {
        f"goal_{name}": F.expr(f"last(goal_{name}, true) {cumulative_window}")
        for name in names
    }
    return timeline.withColumns(forward_filled).filter("is_day").drop("is_day")


def goal_attainment(
    days: DataFrame, goals: DataFrame, defaults: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count, per user, month and daily goal, the days that met the goal in effect on that day."""
    limits = defaults.personal()
    is_met = {
        name: f"{name} {'<=' if name in UPPER_BOUND_GOALS else '>='} {limits.sql(name)}"
        for name in DAILY_GOAL_NAMES
    }
    monthly_counts = (
        with_goals(days, goals, DAILY_GOAL_NAMES)
        .groupBy("user_id", *exprs("trunc(date, 'month') AS month_start"))
        .agg(
            *exprs(
                "count(*) AS month_days",
                *(
                    f"count_if({condition}) AS met_{name}"
                    for name, condition in is_met.items()
                ),
                *(f"count(goal_{name}) AS personal_{name}" for name in is_met),
            )
        )
    )
    per_goal = explode_records(
        {
            "goal_name": quote(name),
            "n_days": "month_days",
            "n_met": f"met_{name}",
            "n_personal": f"personal_{name}",
        }
        for name in is_met
    )
    return monthly_counts.selectExpr("user_id", "month_start", per_goal)


def personal_flags(
    days: DataFrame, goals: DataFrame, defaults: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Evaluate the rules for the latest week, applying the latest logged day's goals to the whole diary."""
    limits = defaults.personal()
    goal_columns = [f"goal_{name}" for name in GOAL_NAMES]
    latest_goals = {
        column: F.expr(f"last({column}) {over(USER_KEYS, UNBOUNDED_FRAME)}")
        for column in goal_columns
    }
    features = add_features(
        with_goals(days, goals).withColumns(latest_goals), limits=limits
    )
    stats = week_stats(features, (*USER_KEYS, *goal_columns), limits=limits)
    n_goals = " + ".join(f"bigint({column} IS NOT NULL)" for column in goal_columns)
    return add_flags(stats, limits).selectExpr(
        "user_id", f"{n_goals} AS n_goals", *RULE_NAMES
    )
