"""Queries on each user's daily metrics."""

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import FEATURES, USER_DAY_KEYS
from daybook.jobs import note_log
from daybook.jobs.corrections import DateRecoveryStore, FeatureStore, NoteStore
from daybook.operators import daily, series, wearables
from daybook.operators.notes import parse_notes, with_date
from daybook.runtime import new_work_path
from daybook.sources.deliveries import split_by_arrival_time
from daybook.sources.tables import read_notes, read_table, repartition_small_scan


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate notes into one row of metrics per user and day."""
    return daily.logged_days(read_notes(spark, data_dir))


def attach_wellbeing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged day with its wellbeing score and label, if present."""
    return daily.rated_days(read_notes(spark, data_dir))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the daily feature table."""
    return note_log.build_features(
        read_notes(spark, data_dir), new_work_path(spark, "features")
    )


def daily_features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily feature table as CSV and read it back."""
    return note_log.export_features(
        read_notes(spark, data_dir), new_work_path(spark, "export")
    )


def recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each user's latest three logged days, with their day index."""
    features = daily.daily_features(read_notes(spark, data_dir))
    return daily.last_n_days(features, daily.PREVIEW_DAYS).select(
        *USER_DAY_KEYS, "day_index", *FEATURES
    )


def exercise_streak_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exercise streaks, flagging each user's current and longest streak."""
    return series.streak_runs(daily.daily_features(read_notes(spark, data_dir)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and streaks over calendar days, including unlogged days, for charts."""
    return series.calendar_features(daily_rollup(spark, data_dir))


def carried_forward_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing metrics on logged days from the past week instead of defaulting to zero."""
    return series.forward_fill_metrics(parse_notes(read_notes(spark, data_dir)))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers, such as typos, in each user's daily metrics."""
    return series.detect_outlier_days(daily_rollup(spark, data_dir))


def logging_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each user's logging and rating frequency, and the calendar span of their weekly report."""
    return series.logging_adherence(
        with_date(read_table(spark, data_dir, "diary_notes"))
    )


def smoothed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages of sleep, steps and water."""
    return series.smoothed_levels(daily_rollup(spark, data_dir))


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each user's metric cards."""
    return note_log.build_cards(
        read_notes(spark, data_dir), new_work_path(spark, "cards")
    )


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's weekday and weekend metrics."""
    return series.weekend_effect(daily_rollup(spark, data_dir))


def wearable_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the daily table with device steps, heart rate and heart rate variability."""
    readings = read_table(spark, data_dir, "wearable_readings")
    return note_log.merge_wearables(
        read_notes(spark, data_dir), readings, new_work_path(spark, "wearables")
    )


def wearable_step_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the agreement between each user's diary and device step counts."""
    readings = read_table(spark, data_dir, "wearable_readings")
    return wearables.compute_step_agreement(
        wearables.merge_with_diary(daily_rollup(spark, data_dir), readings)
    )


def note_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the note log, merge the edits into it batch by batch, and return the non-deleted notes."""
    store = NoteStore(spark, new_work_path(spark, "notes"))
    store.load(read_notes(spark, data_dir))
    for edits in split_by_arrival_time(spark, data_dir, "note_edits"):
        store.apply(edits)
    return store.read()


def daily_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table, refresh it with the note edits, and return it."""
    store = FeatureStore(spark, new_work_path(spark, "refresh"))
    store.load(read_notes(spark, data_dir))
    store.apply(repartition_small_scan(read_table(spark, data_dir, "note_edits")))
    return store.read()


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table, reprocess quarantined notes with their repaired dates, and return the updated table."""
    store = DateRecoveryStore(spark, new_work_path(spark, "recovery"))
    store.load(read_notes(spark, data_dir))
    store.release()
    return store.read()
