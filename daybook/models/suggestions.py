"""Suggest attainable goals associated with higher wellbeing for each user.

A goal is attainable if the user met it on at least a quarter of their recent days. Its expected
gain is the user's regression slope of wellbeing on the habit, multiplied by their mean recent
shortfall. Each user's slope is shrunk towards the pooled slope of all users, with less shrinkage
as their scored days accumulate.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.columns import (
    EVERYDAY_METRICS,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    METRICS,
    PLAUSIBLE_MAXIMUM,
    USER_KEYS,
)
from daybook.functions.sql import UNBOUNDED_FRAME, exprs, explode_records, over, quote
from daybook.limits import DAILY_GOAL_NAMES, PersonalLimits
from daybook.models.dataset import SCORE
from daybook.models.linear import LinearModel, summarize
from daybook.operators.daily import last_n_days
from daybook.operators.goals import UPPER_BOUND_GOALS, with_goals
from daybook.runtime import checkpoint

RECENT_DAYS = 28
MIN_RECENT_VALUES = 5
MIN_ATTAINMENT_RATE = 0.25

# A user's own data and the pooled slope have equal weight after about this many scored days.
PRIOR_DAYS = 60


@dataclass(frozen=True)
class GoalScale:
    """Suggested goals are integer multiples of ``step`` and never more ambitious than ``furthest``."""

    step: float
    furthest: float


GOAL_SCALES = {
    "sleep_hours": GoalScale(0.25, 9),
    "steps": GoalScale(500, 15_000),
    "water_ml": GoalScale(100, 3000),
    "exercise_min": GoalScale(5, 90),
    "coffee_cups": GoalScale(1, 1),
}


def suggest_goals(rated_df: DataFrame, goals_df: DataFrame) -> DataFrame:
    """Return each user's attainable goals with a positive expected gain, ranked by descending gain.

    ``advice`` compares a suggestion with the current goal: ``stretch`` is more ambitious, ``keep``
    is the same, and ``ease`` is an intermediate target for a goal that is not yet attainable.
    """
    days_df = checkpoint(
        with_goals(nullify_implausible_values(rated_df), goals_df, DAILY_GOAL_NAMES)
    )
    candidates_df = _reachable_goals(days_df).join(
        estimate_user_slopes(days_df), ["user_id", "goal_name"]
    )
    return (
        candidates_df.selectExpr("*", "slope * direction * shortfall AS expected_gain")
        .filter("expected_gain > 0")
        .selectExpr(
            "user_id",
            f"row_number() {over(USER_KEYS, order='expected_gain DESC, goal_name')} AS goal_rank",
            "goal_name",
            "current_goal",
            "suggested_goal",
            """CASE sign(direction * (suggested_goal - current_goal))
                   WHEN 1 THEN 'stretch' WHEN 0 THEN 'keep' ELSE 'ease' END AS advice""",
            "recent_mean",
            "reach_share",
            "expected_gain",
            "n_scored_days",
        )
    )


def nullify_implausible_values(rated_df: DataFrame) -> DataFrame:
    """Replace out-of-range metrics and scores, and zeros that mean not reported, with null."""
    metric_exprs = []
    for metric in METRICS:
        lower_bound_sql = (
            f"{metric} > 0" if metric in EVERYDAY_METRICS else f"{metric} >= 0"
        )
        metric_exprs.append(
            f"if({lower_bound_sql} AND {metric} <= {PLAUSIBLE_MAXIMUM[metric]}, double({metric}), NULL) AS {metric}"
        )
    score_sql = f"if({SCORE} BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}, {SCORE}, NULL) AS {SCORE}"
    return rated_df.selectExpr("user_id", "date", *metric_exprs, score_sql)


def estimate_user_slopes(
    days_df: DataFrame, prior_days: float = PRIOR_DAYS
) -> DataFrame:
    """Estimate the wellbeing change per unit of a habit for each user and goal, controlling for other habits."""
    user_window = over(USER_KEYS, UNBOUNDED_FRAME)
    scored_exprs = {
        metric: f"if({SCORE} IS NULL, NULL, {metric})" for metric in METRICS
    }
    centred_df = days_df.selectExpr(
        "user_id",
        f"{SCORE} - avg({SCORE}) {user_window} AS {SCORE}",
        *(
            f"coalesce({value} - avg({value}) {user_window}, 0) AS {metric}"
            for metric, value in scored_exprs.items()
        ),
    )
    summary = summarize(centred_df, METRICS, SCORE).get(0)
    pooled_model = (
        LinearModel.solve(summary, METRICS)
        if summary
        else LinearModel(METRICS, 0.0, (0.0,) * len(METRICS))
    )
    variances = (
        summary.feature_variances().tolist() if summary else [0.0] * len(METRICS)
    )
    slopes_sql = ", ".join(
        f"""struct({quote(name)} AS goal_name,
                   {slope!r}D + coalesce(try_divide(sum({name} * unexplained),
                                                    sum({name} * {name}) + {prior_days * variance!r}D), 0) AS slope)"""
        for name, slope, variance in zip(
            METRICS, pooled_model.coefficients, variances, strict=True
        )
        if name in GOAL_SCALES
    )
    return (
        centred_df.selectExpr(
            "*", f"{SCORE} - {pooled_model.prediction()} AS unexplained"
        )
        .groupBy("user_id")
        .agg(
            *exprs(f"count({SCORE}) AS n_scored_days", f"array({slopes_sql}) AS slopes")
        )
        .selectExpr("user_id", "n_scored_days", "inline(slopes)")
    )


def _reachable_goals(days_df: DataFrame) -> DataFrame:
    """Find the most ambitious target per user and goal met on at least ``MIN_ATTAINMENT_RATE`` of recent days.

    Values are multiplied by ``direction`` for comparison, so that higher is always better.
    """
    records = []
    for name, scale in GOAL_SCALES.items():
        direction = -1 if name in UPPER_BOUND_GOALS else 1
        records.append(
            {
                "goal_name": quote(name),
                "direction": str(direction),
                "effort": f"{direction} * {name}",
                "step": f"{scale.step}D",
                "furthest": f"{direction * scale.furthest}D",
                "current_goal": f"current_{name}",
            }
        )
    user_window = over(USER_KEYS, UNBOUNDED_FRAME)
    goal_window = over(("user_id", "goal_name"), UNBOUNDED_FRAME)
    quantile_sql = f"element_at(sort_array(collect_list(effort) {goal_window}, false), int(ceil({MIN_ATTAINMENT_RATE} * count(*) {goal_window})))"
    return (
        last_n_days(days_df, RECENT_DAYS)
        .selectExpr(
            "*",
            *(
                f"last({PersonalLimits().sql(name)}) {user_window} AS current_{name}"
                for name in GOAL_SCALES
            ),
        )
        .selectExpr("user_id", "date", explode_records(records))
        .filter("effort IS NOT NULL")
        .selectExpr(
            "*", f"least(floor({quantile_sql} / step) * step, furthest) AS target"
        )
        .groupBy("user_id", "goal_name", "direction", "current_goal")
        .agg(
            *exprs(
                "count(*) AS n_values",
                "abs(max(target)) AS suggested_goal",
                "abs(avg(effort)) AS recent_mean",
                "count_if(effort >= target) / count(*) AS reach_share",
                "avg(greatest(target - effort, 0)) AS shortfall",
            )
        )
        .filter(f"n_values >= {MIN_RECENT_VALUES}")
    )
