"""Per-habit contributions to the weekly wellbeing score that the linear model predicts for each user."""

from pyspark.sql import DataFrame

from daybook.columns import FEATURES, METRICS
from daybook.functions.sql import exprs, explode_records, quote
from daybook.models import dataset, linear
from daybook.models.dataset import IN_TRAINING, SCORE
from daybook.models.linear import LinearModel
from daybook.operators import daily
from daybook.operators.insights import REPORT_DAYS
from daybook.runtime import checkpoint
from daybook.sources.tables import create_local_df

_DERIVED_FEATURES = {
    "sleep_hours": ("sleep_deficit_7d",),
    "exercise_min": ("exercise_flag", "streak_exercise"),
}
# A habit's features are collinear, so only the sum of their contributions is interpretable.
HABIT_FEATURES = {
    habit: (
        *(name for name in FEATURES if name.startswith(habit)),
        *_DERIVED_FEATURES.get(habit, ()),
    )
    for habit in (*METRICS, "is_weekend")
}

_DDL = "user_id bigint, habit string, n_days bigint, contribution double, baseline double, predicted double"


def weekly_contributions(labeled_df: DataFrame, n_days: int = REPORT_DAYS) -> DataFrame:
    """Return one row per user and habit for the user's latest ``n_days`` logged days, labeled or not.

    ``contribution`` is the part of the prediction due to the habit's features on those days, relative to the
    training mean. A user's contributions therefore sum to their ``predicted`` score minus ``baseline``, the mean
    training score. Days with non-finite features are excluded. The result is empty if there is no training data.
    """
    days_df = checkpoint(
        dataset.build_model_dataset(labeled_df).filter(
            f"{dataset.first_non_finite_sql()} IS NULL"
        )
    )
    summary = linear.summarize(days_df.filter(IN_TRAINING), FEATURES, SCORE).get(0)
    if summary is None:
        return create_local_df(labeled_df.sparkSession, [], _DDL)
    model, (*means, baseline) = (
        LinearModel.solve(summary, FEATURES),
        summary.means.tolist(),
    )
    terms = {
        name: f"({weight!r}D * {name} - {weight * mean!r}D)"
        for name, weight, mean in zip(FEATURES, model.coefficients, means, strict=True)
    }
    contributions_sql = explode_records(
        {
            "habit": quote(habit),
            "n_days": "n_days",
            "contribution": " + ".join(map(terms.get, feature_names)),
        }
        for habit, feature_names in HABIT_FEATURES.items()
    )
    recent_by_user = daily.last_n_days(days_df, n_days).groupBy("user_id")
    return recent_by_user.agg(
        *exprs("count(*) AS n_days", *(f"avg({name}) AS {name}" for name in FEATURES))
    ).selectExpr(
        "user_id",
        contributions_sql,
        f"{baseline!r}D AS baseline",
        f"{model.prediction()} AS predicted",
    )
