"""Queries that expose each intermediate step of the main jobs, for debugging incorrect results.

They select from the same operators as the jobs, and Catalyst prunes the unused steps.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.columns import FEATURES, METRICS, ROLLING_METRICS, USER_KEYS, USER_DAY_KEYS
from daybook.functions import matching, text
from daybook.functions.vocabulary import DEFAULT_VOCABULARY
from daybook.jobs import training
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.models import dataset, linear, logistic
from daybook.models.dataset import LABEL, SCORE
from daybook.operators import daily, insights, notes
from daybook.plans.days import attach_wellbeing, daily_rollup
from daybook.plans.insights import week_stats
from daybook.plans.models import training_set
from daybook.rules import RULES
from daybook.runtime import new_work_path
from daybook.sources.tables import read_notes, read_table, create_local_df

AMBITIOUS_LIMITS = Limits(
    exercise_min=30, streak_days=5, sleep_hours=8, steps=10_000, water_ml=2000
)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each note's date, dropping notes without a valid one."""
    notes_df = notes.with_date(read_table(spark, data_dir, "diary_notes"))
    return notes_df.filter("date IS NOT NULL").select("note_id", *USER_DAY_KEYS)


def text_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each note."""
    return _transform_note_text(
        spark, data_dir, lambda note: text.lower_case(text.strip_white_space(note))
    )


def thai_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Thai digits in each note to ASCII digits."""
    return _transform_note_text(spark, data_dir, text.ascii_digits)


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace emoji and punctuation in each note with spaces."""
    return _transform_note_text(spark, data_dir, text.strip_symbols)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in each note to a single space."""
    return _transform_note_text(spark, data_dir, text.collapse_white_space)


def extract_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last sleep duration in each note, in hours."""
    return _extract_last_mention(spark, data_dir, "sleep")


def extract_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last step count in each note."""
    return _extract_last_mention(spark, data_dir, "steps")


def extract_exercise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the last exercise duration in each note, in minutes."""
    return _extract_last_mention(spark, data_dir, "exercise")


def extract_water_ml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's last water amount given in millilitres."""
    return _extract_last_mention(spark, data_dir, "water_ml")


def extract_water_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's last water amount given in litres, converted to millilitres."""
    return _extract_last_mention(spark, data_dir, "water_l")


def extract_screen_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's last screen time given in minutes."""
    return _extract_last_mention(spark, data_dir, "screen_min")


def extract_screen_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's last screen time given in hours, converted to minutes."""
    return _extract_last_mention(spark, data_dir, "screen_hr")


def extract_coffee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cups of coffee mentioned in each note."""
    return _extract_metric(spark, data_dir, "coffee_cups")


def extract_alcohol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the alcoholic drinks mentioned in each note."""
    return _extract_metric(spark, data_dir, "alcohol_units")


def extract_junk_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag notes that contain a junk food keyword."""
    return _extract_metric(spark, data_dir, "junk_food")


def note_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup's input: the metrics of every note with a valid date."""
    return (
        notes.parse_notes(read_notes(spark, data_dir))
        .filter("date IS NOT NULL")
        .select(*USER_DAY_KEYS, *METRICS)
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null daily metrics with 0 and count the filled values in each row."""
    agg_exprs = (f"{daily.daily_metric_sql(metric)} AS {metric}" for metric in METRICS)
    daily_df = daily.aggregate_by_day(
        notes.parse_notes(read_notes(spark, data_dir)), USER_KEYS, *agg_exprs
    )
    return daily_df.selectExpr(
        "*", " + ".join(f"int({metric} IS NULL)" for metric in METRICS) + " AS n_filled"
    ).fillna(0)


def exercise_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged days that meet the exercise threshold for a streak."""
    return _select_features(spark, data_dir, "exercise_min", "exercise_flag")


def weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged days that fall on a Saturday or Sunday."""
    return _select_features(spark, data_dir, "is_weekend")


def order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-based index of each logged day within its diary."""
    return _select_features(spark, data_dir, "day_index")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means over each logged day and up to six preceding logged days."""
    return _select_features(
        spark, data_dir, *(f"{metric}_roll7_mean" for metric in ROLLING_METRICS)
    )


def rolling_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each logged day's metrics and their rolling means."""
    return _select_features(
        spark, data_dir, *(f"{metric}_roll7_delta" for metric in ROLLING_METRICS)
    )


def exercise_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exercise streak length as of each logged day."""
    return _select_features(spark, data_dir, "streak_exercise")


def sleep_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7-day sleep deficit in hours as of each logged day."""
    return _select_features(spark, data_dir, "sleep_deficit_7d")


def last_n_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged days in each user's report window."""
    return daily.last_n_days(daily_rollup(spark, data_dir), insights.REPORT_DAYS)


def short_sleep_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the second of any two consecutive logged days with short sleep in the report window."""
    flagged_df = insights.mark_short_sleep_pairs(last_n_days(spark, data_dir))
    return flagged_df.select(*USER_DAY_KEYS, "sleep_hours", "short_sleep_pair")


def week_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the low-step, coffee-spike and low-water days in each user's report window."""
    return week_stats(spark, data_dir).select(
        "user_id", "low_step_days", "coffee_spike_days", "low_water_days"
    )


def latest_sleep_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sleep deficit as of their latest logged day."""
    return week_stats(spark, data_dir).select("user_id", "last_date", "latest_deficit")


def highlight_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with an exercise streak of at least three days."""
    return _evaluate_rule(spark, data_dir, "highlight_streak")


def highlight_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who average at least seven hours of sleep."""
    return _evaluate_rule(spark, data_dir, "highlight_sleep")


def highlight_low_caffeine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who average at most one cup of coffee per day."""
    return _evaluate_rule(spark, data_dir, "highlight_low_caffeine")


def warn_short_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who slept under six hours on two consecutive logged days."""
    return _evaluate_rule(spark, data_dir, "warn_short_sleep")


def warn_low_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with at least two days well below their baseline step count."""
    return _evaluate_rule(spark, data_dir, "warn_low_activity")


def warn_caffeine_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who exceeded their baseline coffee intake by more than one cup on any day."""
    return _evaluate_rule(spark, data_dir, "warn_caffeine_spike")


def warn_low_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with water intake under 1500 ml on at least three days."""
    return _evaluate_rule(spark, data_dir, "warn_low_water")


def tip_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with a sleep deficit."""
    return _evaluate_rule(spark, data_dir, "tip_sleep")


def tip_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who average under 7000 steps per day."""
    return _evaluate_rule(spark, data_dir, "tip_steps")


def tip_exercise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with under 150 total minutes of exercise in the report window."""
    return _evaluate_rule(spark, data_dir, "tip_exercise")


def tip_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users who average under 1800 ml of water per day."""
    return _evaluate_rule(spark, data_dir, "tip_water")


def insight_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each user's report text without persisting it."""
    return insights.add_report(week_stats(spark, data_dir)).select("user_id", "report")


def custom_thresholds(
    spark: SparkSession, data_dir: str, limits: Limits = AMBITIOUS_LIMITS
) -> DataFrame:
    """Build reports with custom thresholds, which apply to features, rules and report text."""
    return insights.weekly_reports(
        daily.daily_features(read_notes(spark, data_dir), limits=limits), limits=limits
    )


def labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged days that have a wellbeing score or label."""
    return training_set(spark, data_dir).select(*USER_DAY_KEYS, SCORE, LABEL)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 unscaled features for each labelled day."""
    return training_set(spark, data_dir).select(*USER_DAY_KEYS, *FEATURES)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test split assignment for each labelled day."""
    return training_set(spark, data_dir).select(*USER_DAY_KEYS, "split_name")


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's exact distinct count and the task type inferred from it."""
    return dataset.describe_targets(training_set(spark, data_dir))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled linear model and return its intercept and all coefficients."""
    model = linear.fit(_load_training_days(spark, data_dir))
    terms = (
        [
            ("intercept", model.intercept),
            *zip(model.features, model.coefficients, strict=True),
        ]
        if model
        else []
    )
    return create_local_df(spark, terms, "term string, coefficient double")


def regression_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the pooled wellbeing score model and evaluate it on the test set."""
    return training.train_baseline(
        attach_wellbeing(spark, data_dir), new_work_path(spark, "score-model"), [SCORE]
    )


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled logistic model and return its intercept and all coefficients per label."""
    model = logistic.fit(_load_training_days(spark, data_dir), LABEL)
    return (
        model.terms()
        if model
        else create_local_df(spark, [], "label string, term string, coefficient double")
    )


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the pooled wellbeing label model and evaluate it on the test set."""
    return training.train_baseline(
        attach_wellbeing(spark, data_dir), new_work_path(spark, "label-model"), [LABEL]
    )


def _load_training_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.prepare_training_days(
        training_set(spark, data_dir).filter(dataset.IN_TRAINING),
        new_work_path(spark, "fit"),
    )


def _transform_note_text(
    spark: SparkSession, data_dir: str, step: Callable[[Column], Column]
) -> DataFrame:
    return read_notes(spark, data_dir).select(
        "note_id", step(F.col("note")).alias("text")
    )


def _extract_last_mention(
    spark: SparkSession, data_dir: str, pattern_name: str
) -> DataFrame:
    pattern = DEFAULT_VOCABULARY.pattern(pattern_name)
    normalized_df = notes.with_text(read_notes(spark, data_dir))
    return normalized_df.selectExpr(
        "note_id",
        f"{matching.extract_last_amount('text', pattern)} AS {pattern.metric}",
    )


def _extract_metric(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return notes.with_metrics(read_notes(spark, data_dir)).select("note_id", metric)


def _select_features(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return daily.daily_features(read_notes(spark, data_dir)).select(
        *USER_DAY_KEYS, *columns
    )


def _evaluate_rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rule = next(rule for rule in RULES if rule.name == name)
    return week_stats(spark, data_dir).selectExpr(
        "user_id", rule.figure, f"{rule.holds(DEFAULT_LIMITS)} AS {name}"
    )
