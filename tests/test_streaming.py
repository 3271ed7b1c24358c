"""Tests for streaming jobs under varying micro-batch boundaries, redelivery and mid-batch failures."""

import random
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from daybook.functions.vocabulary import DEFAULT_VOCABULARY, Term
from daybook.limits import Limits
from daybook.operators.extractors import Extractor
from daybook.plans import days_sql, streams_sql
from daybook.sources import stored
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
from daybook.streaming.job import read_table_stream
from daybook.streaming.notifications import CoffeeAlerts, WarningNotificationStream
from tests.support import (
    assert_matches_sql,
    connect,
    make_date,
    make_edit,
    make_goal,
    make_timestamp,
    note,
    fail_before_commit,
    table,
    make_upload,
)

N_BATCHES = 4


def ingest_batch(job, *rows_per_input):
    """Append rows to each of the job's input directories and process all available data."""
    streams = []
    for name, rows in zip(job.inputs, rows_per_input, strict=True):
        input_dir = f"{job.folder}-inbox/{name}"
        table(job.spark, name, rows).coalesce(1).write.mode("append").parquet(input_dir)
        streams.append(read_table_stream(job.spark, input_dir, name))
    job.catch_up(*streams)


def ingest_with_restart(job, connection, failing_table, in_order):
    """Ingest full tables in even batches that split up days and duplicates, failing once in the second batch."""
    batches_per_input = []
    for name in job.inputs:
        rows = connection.sql(f"FROM {name}").to_arrow_table().to_pylist()
        random.Random(2).shuffle(rows)
        if in_order:
            rows.sort(key=lambda row: row["received_at"])
        batches_per_input.append(batched(rows, len(rows) // N_BATCHES + 1))
    for batch_id, rows_per_input in enumerate(zip(*batches_per_input, strict=True)):
        if batch_id == 1:
            with fail_before_commit(failing_table), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                ingest_batch(job, *rows_per_input)
        else:
            ingest_batch(job, *rows_per_input)


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(stored, "COMPACT_AFTER_BATCHES", 2)


@pytest.mark.parametrize(
    ("job_type", "last_table", "statement"),
    [
        pytest.param(
            ParsedNoteStream,
            "parsed_notes",
            streams_sql.DISTINCT_PARSED_NOTES,
            id="parsed_notes",
        ),
        pytest.param(
            ArrivalMonitor, "hours", streams_sql.HOURLY_ARRIVALS, id="arrivals"
        ),
        pytest.param(DailyRollupStream, "days", days_sql.DAILY_ROLLUP, id="rollup"),
        pytest.param(
            LatestFeatureStream, "latest", streams_sql.LATEST_FEATURES, id="features"
        ),
        pytest.param(
            WeeklyReportStream,
            "reports",
            streams_sql.EDITED_WEEKLY_REPORTS,
            id="reports",
        ),
        pytest.param(
            WorkoutHeartRates,
            "pairs",
            streams_sql.WORKOUT_HEART_RATES,
            id="heart_rates",
        ),
        pytest.param(
            CsvInbox, "reports", streams_sql.NEWEST_FILE_REPORTS, id="csv_inbox"
        ),
    ],
)
def test_matches_sql_after_out_of_order_input_and_restart(
    spark, folder, awkward_dir, job_type, last_table, statement
):
    job = job_type(spark, folder)
    connection = connect(awkward_dir)
    ingest_with_restart(job, connection, last_table, in_order=False)
    assert_matches_sql(job_type(spark, folder).result(), connection, statement)


def test_coffee_alerts_match_sql_after_restart(spark, folder, awkward_dir):
    job = CoffeeAlerts(spark, folder, read_table(spark, awkward_dir, "user_goals"))
    connection = connect(awkward_dir)
    ingest_with_restart(job, connection, "alerts", in_order=True)
    assert_matches_sql(job.result(), connection, streams_sql.COFFEE_ALERTS)


def test_notifications_match_sql_after_restart(spark, folder, awkward_dir):
    job = WarningNotificationStream(spark, folder)
    connection = connect(awkward_dir)
    ingest_with_restart(job, connection, "known", in_order=True)
    job.check_through(make_date(400))
    assert_matches_sql(job.result(), connection, streams_sql.WARNING_NOTIFICATIONS)


def test_failure_after_write_does_not_double_count_notes(spark, folder, monkeypatch):
    job = DailyRollupStream(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(job.days, "compact_if_due", lambda: 1 / 0)
        ingest_batch(job, [note(1, 0, "coffee 1 cup")])
    ingest_batch(job, [note(2, 0, "coffee 2 cups")])
    assert job.result().select("n_notes", "coffee_cups").collect() == [(2, 3)]


def test_failure_after_write_preserves_hourly_counts(spark, folder, monkeypatch):
    job = ArrivalMonitor(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(job.hours, "compact_if_due", lambda: 1 / 0)
        ingest_batch(job, [note(1, 0, "a")])
    ingest_batch(job, [note(2, 0, "b")])
    assert job.result().first().n_rows == 2


def test_undated_notes_are_quarantined_once(spark, folder):
    job = ParsedNoteStream(spark, folder)
    undated_notes = [note(1, 0, "a", note_date=None), note(2, 0, "b", note_date="soon")]
    ingest_batch(job, undated_notes + undated_notes)
    ingest_batch(job, [note(3, 300, "c"), *undated_notes])
    quarantined_df = job.quarantine.read().select("note", "date_status")
    assert sorted(quarantined_df.collect()) == [("a", "missing"), ("b", "malformed")]


def test_report_is_removed_when_all_user_notes_are_deleted(spark, folder):
    job = WeeklyReportStream(spark, folder)
    ingest_batch(
        job,
        [note(1, 0, "a"), note(2, 0, "b", user_id=2)],
        [make_edit(1, 3, 5, user_id=3)],
    )
    ingest_batch(
        job, [note(3, 0, "deleted before it arrived", user_id=3)], [make_edit(2, 1, 5)]
    )
    assert [row.user_id for row in job.result().collect()] == [2]


def test_redelivered_note_does_not_trigger_coffee_alert(spark, folder):
    job = CoffeeAlerts(
        spark, folder, table(spark, "user_goals", [make_goal(1, "coffee_cups", 2.0, 0)])
    )
    first_note = note(1, 0, "coffee 2 cups")
    ingest_batch(job, [first_note])
    ingest_batch(
        job,
        [
            first_note,
            *(
                note(note_id, 0, "coffee 1 cup", received_at=make_timestamp(9))
                for note_id in (3, 2)
            ),
        ],
    )
    assert job.result().collect() == [(1, make_date(0), 2, make_timestamp(9), 3, 2)]


@pytest.mark.parametrize(
    "batches", [[[1, 2, 3]], [[3], [2], [1]], [[2], [1, 3]]], ids=str
)
def test_alert_for_tied_timestamps_is_independent_of_batch_boundaries(
    spark, folder, batches
):
    job = CoffeeAlerts(
        spark, folder, table(spark, "user_goals", [make_goal(1, "coffee_cups", 2.0, 0)])
    )
    earlier_note = note(9, 0, "coffee 1 cup", received_at=make_timestamp(0, 8))
    cups = {1: 2, 2: 1, 3: 4}
    for note_ids in batches:
        ingest_batch(
            job,
            [
                earlier_note,
                *(
                    note(note_id, 0, f"coffee {cups[note_id]} cups")
                    for note_id in note_ids
                ),
            ],
        )
    assert job.result().collect() == [(1, make_date(0), 1, make_timestamp(0), 3, 2)]


def test_rollup_backfill_streams_source_files_directly_without_state_store(
    spark, folder, awkward_dir
):
    read_table(spark, awkward_dir, "diary_notes").repartition(6).write.parquet(
        f"{folder}-tables/diary_notes.parquet"
    )
    job = DailyRollupStream(spark, folder)
    assert_matches_sql(
        job.backfill(f"{folder}-tables"), connect(awkward_dir), days_sql.DAILY_ROLLUP
    )
    assert job.days.batches() == [0, 1, 2]
    assert not any(Path(folder, name).exists() for name in ("inbox", "progress/state"))


def test_alert_identifies_first_note_over_threshold_in_high_volume_minute(
    spark, folder
):
    job = CoffeeAlerts(
        spark,
        folder,
        table(spark, "user_goals", [make_goal(1, "coffee_cups", 14_000.5, 0)]),
    )
    timestamps = (make_timestamp(0), make_timestamp(0).replace(second=30))
    ingest_batch(
        job,
        [
            note(i, 0, "coffee 1 cup", received_at=timestamps[i % 2])
            for i in range(20_000)
        ],
    )
    assert job.result().collect() == [
        (1, make_date(0), 8001, timestamps[1], 14_001, 14_000.5)
    ]


def test_warnings_are_evaluated_only_for_completed_days(spark, folder):
    job = WarningNotificationStream(spark, folder)
    ingest_batch(job, [note(1, 0, "sleep 5 h"), note(2, 1, "nothing on sleep yet")])
    ingest_batch(
        job,
        [
            note(3, 1, "sleep 8 h", received_at=make_timestamp(1, 23)),
            note(4, 2, "sleep 5 h"),
            note(5, 3, "sleep 5 h"),
        ],
    )
    low_water_warning = (1, make_date(2), "warn_low_water", make_date(2))
    assert job.result().collect() == [low_water_warning]
    job.check_through(make_date(3))
    assert sorted(job.result().collect()) == [
        low_water_warning,
        (1, make_date(3), "warn_short_sleep", make_date(3)),
    ]


def test_running_stream_applies_custom_limits_and_vocabulary(spark, folder):
    extractor = Extractor(
        vocabulary=DEFAULT_VOCABULARY.extended([Term("exercise", "rowing")])
    )
    job = LatestFeatureStream(
        spark, folder, limits=Limits(exercise_min=10), extractor=extractor
    )
    input_dir = Path(f"{folder}-inbox")
    input_dir.mkdir()
    query = job.start(
        read_table_stream(spark, str(input_dir), "diary_notes", max_files=1),
        every="100 milliseconds",
    )
    try:
        for offset in range(2):
            table(
                spark, "diary_notes", [note(offset, offset, "rowing 10 min")]
            ).write.parquet(str(input_dir), "append")
            query.processAllAvailable()
            assert job.result().first().streak_exercise == offset + 1
    finally:
        query.stop()


def test_starting_stream_preserves_session_config(spark, folder):
    original_conf = spark.conf.getAll
    ingest_batch(ArrivalMonitor(spark, folder), [note(1, 0, "a")])
    assert spark.conf.getAll == original_conf


TOLERANT_DAY_FIRST_EXTRACTOR = Extractor("tolerant", date_layout="day_first")


def make_day_first_note(note_id, offset, text):
    return note(note_id, offset, text, note_date=f"{make_date(offset):%d/%m/%Y}")


@pytest.mark.parametrize(
    ("job_type", "expected"),
    [
        (ParsedNoteStream, {"date": make_date(1), "steps": 8000}),
        (DailyRollupStream, {"date": make_date(1), "steps": 8000}),
        (LatestFeatureStream, {"last_date": make_date(1), "steps_roll7_mean": 8000}),
        (WeeklyReportStream, {"last_date": make_date(1)}),
    ],
)
def test_streams_use_configured_extractor(spark, folder, job_type, expected):
    job = job_type(spark, folder, extractor=TOLERANT_DAY_FIRST_EXTRACTOR)
    ingest_batch(
        job, [make_day_first_note(1, 1, "8000 steps")], *([] for _ in job.inputs[1:])
    )
    assert [row.asDict() for row in job.result().select(*expected).collect()] == [
        expected
    ]


@pytest.mark.parametrize(
    ("kind", "n_unparsed"), [("tolerant", 1), ("strict", 2), ("markless", 3)]
)
def test_arrival_metrics_count_unparsed_notes_with_configured_extractor(
    spark, folder, kind, n_unparsed
):
    job = ArrivalMonitor(
        spark, folder, extractor=Extractor(kind, date_layout="day_first")
    )
    texts = ["sleep 7 h", "น้ำ 900 ml", "8000 steps", "a quiet day"]
    ingest_batch(
        job,
        [make_day_first_note(note_id, 1, text) for note_id, text in enumerate(texts)],
    )
    assert job.result().select("n_rows", "n_undated", "n_unparsed").collect() == [
        (4, 0, n_unparsed)
    ]


def test_alerts_and_notifications_use_configured_extractor(spark, folder):
    notes = [
        make_day_first_note(offset, offset, "five hours of sleep, nine cups of coffee")
        for offset in range(2)
    ]
    coffee_job = CoffeeAlerts(
        spark,
        f"{folder}/coffee",
        table(spark, "user_goals", []),
        extractor=TOLERANT_DAY_FIRST_EXTRACTOR,
    )
    warning_job = WarningNotificationStream(
        spark, f"{folder}/warnings", extractor=TOLERANT_DAY_FIRST_EXTRACTOR
    )
    for job in (coffee_job, warning_job):
        ingest_batch(job, notes)
    warning_job.check_through(make_date(1))
    assert sorted(coffee_job.result().select("date", "cups_so_far").collect()) == [
        (make_date(0), 9),
        (make_date(1), 9),
    ]
    assert warning_job.result().collect() == [
        (1, make_date(1), "warn_short_sleep", make_date(1))
    ]


def test_csv_upload_stream_infers_date_format_per_file(spark, folder):
    job = CsvInbox(spark, folder, extractor=Extractor(date_layout="guess"))
    unambiguous_date = make_date(0).replace(day=28)
    texts = [
        f"date,note\n{unambiguous_date:{date_format}},sleep 7 h\n"
        for date_format in ("%d/%m/%Y", "%m/%d/%Y")
    ]
    ingest_batch(job, [make_upload(i, text, user_id=i) for i, text in enumerate(texts)])
    assert (
        job.result().select("n_rejected", "last_date").collect()
        == [(0, unambiguous_date)] * 2
    )
