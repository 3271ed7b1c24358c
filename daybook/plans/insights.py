"""Queries on the weekly report and its rules."""

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import note_log
from daybook.operators import daily, goals, history, insights
from daybook.plans.notes import slang_tolerant_extraction
from daybook.rules import RULE_NAMES
from daybook.runtime import new_work_path
from daybook.sources.tables import read_notes, read_table

WINDOW_LENGTHS = (3, 14, 30)

SWEPT_THRESHOLDS = {
    "highlight_streak": (2, 3, 5, 7),
    "highlight_sleep": (6, 6.5, 7, 7.5, 8),
    "highlight_low_caffeine": (0, 1, 2, 3),
    "tip_steps": (5000, 6000, 7000, 8000, 10000),
    "tip_exercise": (75, 150, 225, 300),
    "tip_water": (1500, 1800, 2000, 2200),
}


def weekly_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each user's report of highlights, warnings and tips."""
    return note_log.build_reports(
        read_notes(spark, data_dir), new_work_path(spark, "reports")
    )


def week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistics used in each user's weekly report."""
    return insights.week_stats(_load_daily_features(spark, data_dir)).drop("first_date")


def insight_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the eleven rules for each user's latest week."""
    return insights.add_flags(week_stats(spark, data_dir)).select(
        "user_id", *RULE_NAMES
    )


def insight_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and triggered rule, with the rule's Thai message."""
    return insights.triggered_rule_messages(week_stats(spark, data_dir))


def insights_by_window_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports over the last 3, 14 and 30 logged days."""
    stats = insights.stats_by_window_length(
        _load_daily_features(spark, data_dir), WINDOW_LENGTHS
    )
    return insights.add_report(stats).select(
        "user_id", "window_days", "n_days", "report"
    )


def weekly_insights_markless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports from notes stripped of Thai combining marks, flagging those that differ from the standard report."""
    return insights.markless_reports(read_notes(spark, data_dir))


def weekly_insights_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports using tolerant extraction, which recognizes slang and ignores plans, negations and repeats."""
    return insights.weekly_reports(
        daily.add_features(daily.rollup(slang_tolerant_extraction(spark, data_dir)))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who would trigger each of six rules at alternative thresholds."""
    return insights.threshold_sweep(week_stats(spark, data_dir), SWEPT_THRESHOLDS)


def personal_goal_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the eleven rules using each user's goals as thresholds."""
    days = daily.logged_days(read_notes(spark, data_dir))
    return goals.personal_flags(days, read_table(spark, data_dir, "user_goals"))


def goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days per user and month that met the daily goal in effect on that date."""
    days = daily.logged_days(read_notes(spark, data_dir))
    return goals.goal_attainment(days, read_table(spark, data_dir, "user_goals"))


def insight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the eleven rule flags for every logged day."""
    return note_log.build_history(
        read_notes(spark, data_dir), new_work_path(spark, "history")
    )


def warning_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's warning episodes with their start date, duration and cleared date."""
    return history.warning_episodes(
        history.insight_history(_load_daily_features(spark, data_dir))
    )


def insight_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly share of active users who trigger each rule."""
    return history.insight_prevalence(
        history.insight_history(_load_daily_features(spark, data_dir))
    )


def tip_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare week-over-week habit changes following weeks with and without each tip."""
    return history.tip_follow_through(
        history.insight_history(_load_daily_features(spark, data_dir))
    )


def _load_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_features(read_notes(spark, data_dir))
