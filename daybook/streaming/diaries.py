"""Streaming jobs that incrementally update each user's daily rollups, features and report."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import DAYS_DDL, METRICS, ROLLING_METRICS, USER_KEYS, USER_DAY_KEYS
from daybook.jobs.corrections import ParsedNoteStore
from daybook.jobs.outlines import DiarySummaryStore
from daybook.operators import daily, insights
from daybook.operators.edits import edits_to_versions, notes_to_versions
from daybook.runtime import checkpoint
from daybook.sources.stored import UpsertTable
from daybook.streaming.job import StreamJob


class DailyRollupStream(StreamJob):
    """Maintains the daily rollup in ``days``.

    Each batch's sums and maxima are merged into the stored rows for the affected days, so the stream
    itself is stateless and accepts arbitrarily late notes.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings) -> None:
        super().__init__(spark, folder, **settings)
        self.days = UpsertTable(
            spark, f"{folder}/days", DAYS_DDL, USER_DAY_KEYS, time="date"
        )

    def prepare(self, notes: DataFrame) -> DataFrame:
        return self.extractor.parse(notes).select(*USER_DAY_KEYS, *METRICS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = checkpoint(daily.rollup(batch_df))
        self.days.write(
            daily.merge_rollups(
                updates.unionByName(self.days.lookup(updates, batch_id))
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.days.read()


class LatestFeatureStream(DailyRollupStream):
    """Upserts the current streak, sleep deficit and rolling means into ``latest`` for each user in a batch.

    A late note can merge or split any past streak. The per-user summary resolves this without reading older days.
    """

    def __init__(self, spark: SparkSession, folder: str, **settings) -> None:
        super().__init__(spark, folder, **settings)
        means_ddl = ", ".join(
            f"{metric}_roll7_mean double" for metric in ROLLING_METRICS
        )
        streaks_ddl = "streak_exercise bigint, best_streak bigint"
        ddl = f"user_id bigint, n_days bigint, last_date date, {streaks_ddl}, sleep_deficit_7d double, {means_ddl}"
        self.outlines = DiarySummaryStore(self.days, f"{folder}/outlines", self.limits)
        self.latest = UpsertTable(spark, f"{folder}/latest", ddl, USER_KEYS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        latest_features = daily.last_n_days(
            self.outlines.newest_features(self.outlines.update(batch_id)), 1
        )
        self.latest.write(
            latest_features.selectExpr(
                "*", "day_index + 1 AS n_days", "date AS last_date"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.latest.read()


class WeeklyReportStream(StreamJob):
    """Maintains each user's weekly report in ``reports``. Notes and edits may arrive out of order."""

    inputs = ("diary_notes", "note_edits")

    def __init__(self, spark: SparkSession, folder: str, **settings) -> None:
        super().__init__(spark, folder, **settings)
        ddl = "user_id bigint, first_date date, last_date date, report string"
        self.notes = ParsedNoteStore(spark, f"{folder}/parsed_notes", self.extractor)
        self.days = UpsertTable(
            spark, f"{folder}/days", DAYS_DDL, USER_DAY_KEYS, time="date"
        )
        self.outlines = DiarySummaryStore(self.days, f"{folder}/outlines", self.limits)
        self.reports = UpsertTable(spark, f"{folder}/reports", ddl, USER_KEYS)

    def prepare(self, notes: DataFrame, edits: DataFrame) -> DataFrame:
        return notes_to_versions(notes).unionByName(edits_to_versions(edits))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            merged = self.notes.merge(batch_df, batch_id, stack)
            self.days.write(self.notes.changed_days(batch_id, merged), batch_id)
        updated_summaries = self.outlines.update(batch_id)
        reports = insights.weekly_reports(
            self.outlines.newest_features(updated_summaries), limits=self.limits
        )
        self.reports.replace(updated_summaries.select("user_id"), reports, batch_id)
        self.notes.compact_if_due()

    def result(self) -> DataFrame:
        return self.reports.read()
