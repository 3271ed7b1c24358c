"""Tests that incremental jobs limit how much history they scan without changing their results."""

import random
import re
from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from daybook.columns import DAYS_DDL, USER_DAY_KEYS
from daybook.jobs.corrections import FeatureStore, NoteStore, ParsedNoteStore
from daybook.operators import daily, insights
from daybook.operators.edits import edits_to_versions, notes_to_versions
from daybook.sources import stored
from daybook.sources.stored import UpsertTable
from daybook.sources.tables import write_table
from daybook.streaming.diaries import (
    DailyRollupStream,
    LatestFeatureStream,
    WeeklyReportStream,
)
from daybook.streaming.notifications import CoffeeAlerts
from tests.support import (
    assert_same_rows,
    make_date,
    make_edit,
    note,
    make_notes_df,
    setting,
    count_shuffled_rows,
    table,
)

N_PEOPLE, N_DAYS = 30, 400


def make_daily_notes(spark, first_day, n_days, every=1):
    """Generate one note per day for each user whose ID is divisible by ``every``."""
    date_expr = f"date_add(DATE '2024-01-01', int(id div {N_PEOPLE}))"
    return spark.range(
        first_day * N_PEOPLE, (first_day + n_days) * N_PEOPLE, every
    ).selectExpr(
        "id AS note_id",
        f"id % {N_PEOPLE} AS user_id",
        f"string({date_expr}) AS note_date",
        "'workout 30 min coffee 1 cup' AS note",
        "double(NULL) AS wellbeing",
        "string(NULL) AS wellbeing_label",
        f"cast({date_expr} AS timestamp_ntz) AS received_at",
    )


def measure_scan_fraction(stored_table, monkeypatch, run_batch):
    """Run a batch and return the fraction of the table's rows in the files scanned by its lookups."""
    scanned_files = set()
    original_lookup = stored_table.lookup

    def lookup_spy(*args, **kwargs):
        matched_df = original_lookup(*args, **kwargs)
        scanned_files.update(
            file for file in matched_df.inputFiles() if f"{stored_table.path}/" in file
        )
        return matched_df

    monkeypatch.setattr(stored_table, "lookup", lookup_spy)
    run_batch()
    return len(scanned_files) and stored_table.spark.read.parquet(
        *scanned_files
    ).count() / (N_PEOPLE * N_DAYS)


@pytest.mark.parametrize(
    "job_type",
    [DailyRollupStream, LatestFeatureStream, WeeklyReportStream, CoffeeAlerts],
)
def test_small_batch_scans_under_ten_percent_of_history(
    spark, folder, monkeypatch, job_type
):
    job = job_type(
        spark, folder, *[table(spark, "user_goals", [])] * (job_type is CoffeeAlerts)
    )

    def run_batch(notes_df, batch_id):
        job.process(
            job.prepare(notes_df, *(table(spark, name, []) for name in job.inputs[1:])),
            batch_id,
        )

    run_batch(make_daily_notes(spark, 0, N_DAYS), 0)
    daily_table = job.totals if job_type is CoffeeAlerts else job.days
    assert (
        measure_scan_fraction(
            daily_table,
            monkeypatch,
            lambda: run_batch(make_daily_notes(spark, N_DAYS, 1, every=3), 1),
        )
        < 0.1
    )
    if job_type is LatestFeatureStream:
        streaks_df = (
            job.result()
            .filter("user_id < 2")
            .select("user_id", "n_days", "streak_exercise", "best_streak")
        )
        assert sorted(streaks_df.collect()) == [
            (0, *[N_DAYS + 1] * 3),
            (1, *[N_DAYS] * 3),
        ]


def test_new_day_updates_features_without_scanning_feature_table(
    spark, folder, monkeypatch
):
    store = FeatureStore(spark, folder)
    store.load(make_daily_notes(spark, 0, N_DAYS))
    assert (
        measure_scan_fraction(
            store.features,
            monkeypatch,
            lambda: store.load(make_daily_notes(spark, N_DAYS, 1, every=3)),
        )
        == 0
    )
    written_df = store.features.read_batch(1).select(
        "streak_exercise", "exercise_min_roll7_mean"
    )
    assert written_df.collect() == [(N_DAYS + 1, 30)] * (N_PEOPLE // 3)


def test_large_table_lookup_prunes_user_buckets_within_time_partition(spark, folder):
    with setting(spark, stored.BUCKETS_CONF_KEY, "52"):
        daily_table = UpsertTable(spark, folder, DAYS_DDL, USER_DAY_KEYS, time="date")
        written_df = daily_table.write(
            daily.logged_days(make_daily_notes(spark, 0, 50)), 0
        )
    matched_df = daily_table.lookup(
        daily.logged_days(make_daily_notes(spark, 3, 1, every=N_PEOPLE))
    )
    assert (
        matched_df.count() == len(matched_df.inputFiles()) == 1
        and len(written_df.inputFiles()) == 3 * 4
    )


def test_lookup_handles_boundary_dates(spark, folder):
    daily_table = UpsertTable(spark, folder, DAYS_DDL, USER_DAY_KEYS, time="date")
    boundary_dates = ("1678-01-01", "1969-12-31", "1970-01-01", "2261-12-31")
    written_df = daily_table.write(
        daily.logged_days(
            make_notes_df(
                spark,
                *(note(1, 0, "a", note_date=raw_date) for raw_date in boundary_dates),
            )
        ),
        0,
    )
    assert [
        daily_table.lookup(written_df.filter(f"year(date) >= {year}")).count()
        for year in (1678, 1969, 2262)
    ] == [4, 3, 0]


def test_merge_and_write_share_one_shuffle(spark, folder, monkeypatch, capsys):
    writer_cls = type(spark.range(1).write)
    monkeypatch.setattr(writer_cls, "parquet", lambda self, _: self._df.explain())
    monkeypatch.setattr(UpsertTable, "read_batch", lambda *_: None)
    with setting(spark, stored.BUCKETS_CONF_KEY, "8"):
        NoteStore(spark, folder).load(
            make_notes_df(spark, note(1, 0, "a"), note(2, 0, "b"))
        )
    assert capsys.readouterr().out.count("Exchange") == 1


def test_edits_and_deletes_across_history_match_full_rebuild(spark, folder):
    rng = random.Random(12)

    def make_random_text():
        return f"sleep {rng.randint(4, 9)} h workout {rng.choice([10, 30, 30, 30, 30, 30])} min"

    notes_by_id = {
        note_id: note(note_id, 3 * (note_id % 40), make_random_text(), note_id // 40)
        for note_id in range(8 * 40)
    }
    store = FeatureStore(spark, f"{folder}/store")
    stream = WeeklyReportStream(spark, f"{folder}/stream")
    store.load(make_notes_df(spark, *notes_by_id.values()))
    stream.process(
        stream.prepare(
            make_notes_df(spark, *notes_by_id.values()), table(spark, "note_edits", [])
        ),
        0,
    )
    for batch_id in (1, 2):
        edits = []
        # Delete the first user's latest 20 days in batch 1 and their remaining days in batch 2.
        for note_id in {
            *range(40 - 20 * batch_id, 60 - 20 * batch_id),
            *rng.sample(range(40, 320), 25),
        }:
            content = (
                ()
                if note_id < 40 or rng.random() < 0.4
                else (rng.randrange(125), make_random_text())
            )
            edits.append(
                make_edit(
                    1000 * batch_id + note_id,
                    note_id,
                    batch_id,
                    *content,
                    user_id=note_id // 40,
                )
            )
            notes_by_id[note_id] = content and note(note_id, *content, note_id // 40)
        store.apply(table(spark, "note_edits", edits))
        stream.process(
            stream.prepare(make_notes_df(spark), table(spark, "note_edits", edits)),
            batch_id,
        )
        rebuilt_df = daily.daily_features(
            make_notes_df(spark, *filter(None, notes_by_id.values()))
        )
        assert_same_rows(
            store.read().collect(), daily.select_feature_columns(rebuilt_df).collect()
        )
        assert_same_rows(
            stream.result().collect(), insights.weekly_reports(rebuilt_df).collect()
        )


def test_large_batch_shuffle_volume_is_bounded(spark, folder, monkeypatch):
    monkeypatch.setattr(stored, "_MOST_BROADCAST_KEYS", 100)
    store, n_days = ParsedNoteStore(spark, folder), 50
    store.merge(notes_to_versions(make_daily_notes(spark, 0, n_days)), 0)
    store.changed_days(0)
    second_batch_df = make_daily_notes(spark, n_days - 1, n_days).withColumn(
        "note_id", F.expr("note_id + 10000")
    )
    store.merge(notes_to_versions(second_batch_df), 1)
    changed_rows = []
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        n_shuffled = count_shuffled_rows(
            spark, lambda: changed_rows.extend(store.changed_days(1).collect())
        )
    assert Counter(row.coffee_cups for row in changed_rows) == {
        2: N_PEOPLE,
        1: N_PEOPLE * (n_days - 1),
    }
    assert n_shuffled < 8 * N_PEOPLE * n_days


def test_persisted_batch_is_not_reshuffled_by_id(spark, folder, monkeypatch):
    monkeypatch.setattr(stored, "_MOST_BROADCAST_KEYS", 100)
    store = ParsedNoteStore(spark, folder)
    n_days = 50
    changed_dfs = []
    store.merge(notes_to_versions(make_daily_notes(spark, 0, 1)), 0)
    store.changed_days(0)
    incoming_df = write_table(make_daily_notes(spark, 0, n_days), folder, "inbox")
    with ExitStack() as stack:
        merged_df = store.merge(notes_to_versions(incoming_df), 1, stack)
        n_shuffled = count_shuffled_rows(
            spark, lambda: changed_dfs.append(store.changed_days(1, merged_df))
        )
        assert merged_df.storageLevel.useDisk and not merged_df.storageLevel.useMemory
    assert not merged_df.storageLevel.useDisk
    assert Counter(row.coffee_cups for row in changed_dfs[0].collect()) == {
        1: N_PEOPLE * n_days
    }
    # Partitioning the notes by day requires one shuffle.
    assert n_shuffled < 1.5 * N_PEOPLE * n_days


def test_large_lookup_salts_skewed_join_key(spark, folder, monkeypatch):
    monkeypatch.setattr(stored, "_MOST_BROADCAST_KEYS", 100)
    notes_table = UpsertTable(
        spark, folder, "day bigint, id bigint", ["day", "id"], found_by=["day"]
    )
    notes_table.write(
        spark.range(3000).selectExpr("if(id < 1000, 0, id) AS day", "id"), 0
    )
    matched_df = notes_table.lookup(spark.range(1500).selectExpr("id AS day"))
    assert sorted(row.id for row in matched_df.collect()) == list(range(1500))
    assert re.search(
        r"SortMergeJoin \[day#\d+L, salt#",
        matched_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("is_kept", [False, True])
def test_stale_duplicate_and_incomplete_versions_change_only_affected_days(
    spark, folder, is_kept
):
    store = ParsedNoteStore(spark, folder)

    def merge_and_collect_changes(batch_id, notes, edits):
        versions_df = notes_to_versions(make_notes_df(spark, *notes)).union(
            edits_to_versions(table(spark, "note_edits", edits))
        )
        with ExitStack() as stack:
            merged_df = store.merge(versions_df, batch_id, stack if is_kept else None)
            changed_df = store.changed_days(batch_id, merged_df if is_kept else None)
            return Counter(
                map(
                    tuple,
                    changed_df.select(
                        *USER_DAY_KEYS, "coffee_cups", "removed"
                    ).collect(),
                )
            )

    initial_notes = [note(i, i, "coffee 1 cup") for i in range(6)] + [
        note(6, 0, "coffee 2 cups")
    ]
    merge_and_collect_changes(
        0, initial_notes, [make_edit(1, 7, 9, 7, "coffee 4 cups"), make_edit(2, 8, 9)]
    )
    notes = [
        initial_notes[0],
        initial_notes[0],
        note(7, 17, "beaten by its edit"),
        note(8, 18, "deleted before it arrived"),
    ]
    notes += [note(9, 9, None), note(10, 10, "coffee 1 cup", user_id=None)]
    edits = [
        make_edit(3, 1, 9, 1, "coffee 5 cups", user_id=2),
        make_edit(4, 2, 9, 2, "coffee 5 cups") | {"note_date": "soon"},
        make_edit(5, 3, 9, 3, "coffee 5 cups") | {"is_deleted": None},
        make_edit(6, 4, 9, 4, "coffee 5 cups") | {"edited_at": None},
        make_edit(7, None, 9, 5, "coffee 5 cups"),
    ]
    upserted_days = [
        (1, make_date(0), 3),
        (2, make_date(1), 5),
        (1, make_date(4), 5),
        (1, make_date(7), 4),
        (1, make_date(9), 0),
    ]
    removed_days = [
        (1, make_date(1)),
        (1, make_date(2)),
        (1, make_date(3)),
        (None, make_date(10)),
    ]
    expected = [(*row, False) for row in upserted_days] + [
        (*row, None, True) for row in removed_days
    ]
    assert merge_and_collect_changes(1, notes, edits) == Counter(expected)
    assert merge_and_collect_changes(2, [], []) == {}
