"""Streaming jobs, each backfilled from the stored tables in arrival order.

Results do not depend on the number of input batches (``n_deliveries``).
Jobs that write several tables per batch use fewer batches.
"""

from pyspark.sql import DataFrame, SparkSession

from daybook.runtime import new_work_path
from daybook.sources.tables import read_table
from daybook.streaming.diaries import (
    DailyRollupStream,
    LatestFeatureStream,
    WeeklyReportStream,
)
from daybook.streaming.intake import (
    ArrivalMonitor,
    CsvInbox,
    ParsedNoteStream,
    WorkoutHeartRates,
)
from daybook.streaming.notifications import CoffeeAlerts, WarningNotificationStream


def stream_parse_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each note with a valid date and its metrics exactly once, even if redelivered."""
    return ParsedNoteStream(spark, new_work_path(spark, "parsed-notes")).backfill(
        data_dir, n_deliveries=2
    )


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily metrics as notes arrive, including arbitrarily late data."""
    return DailyRollupStream(spark, new_work_path(spark, "rollup")).backfill(data_dir)


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's current streak, sleep deficit and rolling means."""
    return LatestFeatureStream(spark, new_work_path(spark, "latest-features")).backfill(
        data_dir, n_deliveries=2
    )


def stream_weekly_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's report as notes and corrections arrive."""
    return WeeklyReportStream(spark, new_work_path(spark, "live-reports")).backfill(
        data_dir, n_deliveries=2
    )


def stream_warning_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit newly triggered warnings, evaluated nightly on the data received up to that point."""
    return WarningNotificationStream(spark, new_work_path(spark, "warnings")).backfill(
        data_dir, n_deliveries=2
    )


def stream_goal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for the first note that puts a user's daily coffee total over their limit."""
    goals_df = read_table(spark, data_dir, "user_goals")
    return CoffeeAlerts(
        spark, new_work_path(spark, "coffee-alerts"), goals_df
    ).backfill(data_dir, n_deliveries=2)


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of incoming notes with invalid dates, late arrival or no extracted metrics."""
    return ArrivalMonitor(spark, new_work_path(spark, "arrivals")).backfill(data_dir)


def stream_workout_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join workout notes to the user's heart rate readings from the preceding six hours."""
    return WorkoutHeartRates(spark, new_work_path(spark, "heart-rates")).backfill(
        data_dir, n_deliveries=2
    )


def stream_csv_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a report from each user's latest valid CSV upload."""
    return CsvInbox(spark, new_work_path(spark, "csv-inbox")).backfill(
        data_dir, n_deliveries=2
    )
