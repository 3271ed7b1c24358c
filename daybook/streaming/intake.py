"""Streaming ingestion of diary notes, wearable readings and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.columns import METRICS, METRICS_DDL, USER_KEYS
from daybook.functions.sql import exprs
from daybook.jobs.csv_diaries import REJECTED_DDL
from daybook.operators import daily, insights, uploads, wearables
from daybook.runtime import cached
from daybook.sources.stored import AppendTable, UpsertTable
from daybook.sources.tables import SCHEMAS
from daybook.streaming.batches import Period, append_new_rows, store_updates
from daybook.streaming.job import StreamJob


class ParsedNoteStream(StreamJob):
    """Deduplicates notes, appending dated ones to ``parsed_notes`` and undated ones to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, **settings) -> None:
        super().__init__(spark, folder, **settings)
        notes_ddl = f"note_id bigint, user_id bigint, date date, received_at timestamp_ntz, {METRICS_DDL}"
        self.notes = AppendTable(
            spark, f"{folder}/parsed_notes", notes_ddl, "received_at"
        )
        quarantine_ddl = f"{SCHEMAS['diary_notes']}, date_status string"
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", quarantine_ddl, "received_at"
        )

    def prepare(self, notes: DataFrame) -> DataFrame:
        return self.extractor.with_date(notes)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        period = Period.of(batch_df, "received_at")
        append_new_rows(
            self.quarantine,
            batch_df.filter("date IS NULL"),
            batch_id,
            "note_id",
            period,
        )
        parsed = self.extractor.with_metrics(batch_df.filter("date IS NOT NULL"))
        projected = parsed.select("note_id", "user_id", "date", "received_at", *METRICS)
        append_new_rows(self.notes, projected, batch_id, "note_id", period)

    def result(self) -> DataFrame:
        return self.notes.read()


class ArrivalMonitor(StreamJob):
    """Maintains hourly counts of total, undated, late, future-dated and unparsed rows in ``hours``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, **settings) -> None:
        super().__init__(spark, folder, **settings)
        counts_ddl = "n_rows bigint, n_undated bigint, n_late bigint, n_ahead bigint, n_unparsed bigint"
        self.hours = UpsertTable(
            spark,
            f"{folder}/hours",
            f"hour_start timestamp_ntz, {counts_ddl}",
            ["hour_start"],
        )

    def prepare(self, notes: DataFrame) -> DataFrame:
        outcomes = self.extractor.with_outcome(self.extractor.with_date(notes))
        counts = outcomes.groupBy(F.window("received_at", "1 hour")).agg(
            *exprs(
                "count(*) AS n_rows",
                "count_if(date IS NULL) AS n_undated",
                "count_if(date < date(received_at)) AS n_late",
                "count_if(date > date(received_at)) AS n_ahead",
                "count_if(NOT parsed) AS n_unparsed",
            )
        )
        return counts.selectExpr("window.start AS hour_start", "* EXCEPT (window)")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        store_updates(self.hours, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class WorkoutHeartRates(StreamJob):
    """Joins each workout note to the user's heart rates from the preceding hours and appends them to ``pairs``.

    A stream-stream join would need unbounded state, because a late note could match any reading.
    Both sides are stored as tables instead, and each batch reads only its own time range plus
    the lookback margin.
    """

    inputs = ("diary_notes", "wearable_readings")

    def __init__(self, spark: SparkSession, folder: str, **settings) -> None:
        super().__init__(spark, folder, **settings)
        workout_ddl = "note_id bigint, user_id bigint, received_at timestamp_ntz, exercise_min double"
        heart_rate_ddl = "measured_at timestamp_ntz, heart_rate int"
        pair_ddl = f"note_id bigint, reading_id bigint, user_id bigint, exercise_min double, {heart_rate_ddl}"
        self.workouts = AppendTable(
            spark, f"{folder}/workouts", workout_ddl, "received_at"
        )
        reading_ddl = f"reading_id bigint, user_id bigint, {heart_rate_ddl}"
        self.readings = AppendTable(
            spark, f"{folder}/readings", reading_ddl, "measured_at"
        )
        self.pairs = AppendTable(spark, f"{folder}/pairs", pair_ddl)

    def prepare(self, notes: DataFrame, readings: DataFrame) -> DataFrame:
        workouts = wearables.filter_workout_notes(
            self.extractor.parse(notes), self.limits
        )
        valid_readings = readings.filter("heart_rate > 0")
        return workouts.selectExpr(
            "struct(note_id, user_id, received_at, exercise_min) AS workout"
        ).unionByName(
            valid_readings.selectExpr(
                "struct(reading_id, user_id, measured_at, heart_rate) AS reading"
            ),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lookback_hours = wearables.WORKOUT_LOOKBACK_HOURS
        with cached(batch_df):
            workouts = batch_df.filter("workout IS NOT NULL").select("workout.*")
            readings = batch_df.filter("reading IS NOT NULL").select("reading.*")
            workout_period = Period.of(workouts, "received_at")
            reading_period = Period.of(readings, "measured_at")
            new_workouts = append_new_rows(
                self.workouts, workouts, batch_id, "note_id", workout_period
            )
            new_readings = append_new_rows(
                self.readings, readings, batch_id, "reading_id", reading_period
            )
        all_readings = workout_period.rows_of(
            self.readings, batch_id + 1, lookback_hours
        )
        existing_workouts = reading_period.rows_of(
            self.workouts, batch_id, lookback_hours
        )
        pairs = wearables.join_pre_workout_readings(
            new_workouts, all_readings
        ).unionByName(
            wearables.join_pre_workout_readings(existing_workouts, new_readings)
        )
        self.pairs.write(pairs, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


class CsvInbox(StreamJob):
    """Maintains the report for each user's latest valid file in ``reports``. Invalid files go to ``rejected``."""

    inputs = ("diary_files",)

    def __init__(self, spark: SparkSession, folder: str, **settings) -> None:
        super().__init__(spark, folder, **settings)
        report_type = "struct<uploaded_at timestamp_ntz, file_id bigint, last_date date, report string>"
        ddl = f"user_id bigint, n_files bigint, n_rejected bigint, newest {report_type}"
        self.reports = UpsertTable(spark, f"{folder}/reports", ddl, USER_KEYS)
        self.rejected = AppendTable(spark, f"{folder}/rejected", REJECTED_DDL)

    def prepare(self, files: DataFrame) -> DataFrame:
        return uploads.check_files(files, self.extractor.date_layout)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as files:
            self.rejected.write(uploads.get_rejected_files(files), batch_id)
            days = daily.rollup(
                self.extractor.with_metrics(uploads.extract_records(files)),
                uploads.FILE_METADATA_COLUMNS,
            )
            features = daily.add_features(
                days, uploads.FILE_METADATA_COLUMNS, self.limits
            )
            reports = insights.weekly_reports(
                features, uploads.FILE_METADATA_COLUMNS, limits=self.limits
            )
            candidates = reports.selectExpr(
                "user_id", "struct(uploaded_at, file_id, last_date, report) AS newest"
            )
            file_counts = files.selectExpr(
                "user_id", "1L AS n_files", "bigint(status <> 'ok') AS n_rejected"
            )
            updated = (
                self.reports.lookup(files.select("user_id").distinct(), before=batch_id)
                .unionByName(file_counts, allowMissingColumns=True)
                .unionByName(candidates, allowMissingColumns=True)
                .groupBy("user_id")
                .agg(
                    *exprs(
                        "sum(n_files) AS n_files",
                        "sum(n_rejected) AS n_rejected",
                        "max(newest) AS newest",
                    )
                )
            )
            self.reports.write(updated, batch_id)

    def result(self) -> DataFrame:
        return (
            self.reports.read()
            .select("user_id", "n_files", "n_rejected", "newest.*")
            .drop("uploaded_at")
        )
