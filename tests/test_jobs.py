"""Tests for batch job output, reruns and failure recovery. All notes and files are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from daybook.columns import FEATURES
from daybook.jobs import csv_diaries, note_log
from daybook.jobs.corrections import DateRecoveryStore, FeatureStore, NoteStore
from daybook.operators import daily, uploads
from daybook.operators.extractors import Extractor
from daybook.plans.days import quarantine_recovery
from daybook.plans.notes import date_repairs
from daybook.plans.uploads import diary_csv_to_report, spreadsheet_diary_run
from daybook.sources import csv_files, stored
from daybook.sources.tables import read_notes
from tests import support
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_column,
    make_date,
    make_diary_df,
    make_edit,
    note,
    fail_before_commit,
    table,
    make_upload,
)


def files(spark, *rows):
    return table(spark, "diary_files", rows)


def edits(spark, *rows):
    return table(spark, "note_edits", rows)


def test_malformed_dates_are_quarantined_unmodified_and_fail_in_strict_mode(
    spark, folder
):
    notes_df = support.make_notes_df(
        spark,
        note(1, 0, "a"),
        note(2, 0, "B!", note_date="soon"),
        note(3, 0, "c", note_date=None),
    )
    assert note_log.build_reports(notes_df, folder).count() == 1
    quarantined_df = spark.read.parquet(f"{folder}/quarantine")
    assert quarantined_df.select("note_id", "note_date", "note").collect() == [
        (2, "soon", "B!")
    ]
    with pytest.raises(note_log.MalformedDateError, match="soon"):
        note_log.validate(notes_df, folder, strict=True)
    assert (
        note_log.validate(notes_df.filter("note_id <> 2"), folder, strict=True).count()
        == 2
    )


@pytest.mark.parametrize(
    "job", [note_log.build_features, note_log.export_features, note_log.build_history]
)
def test_rerun_overwrites_only_output_table(spark, folder, job):
    job(make_diary_df(spark, "a", "b", "c"), folder)
    unrelated_file = Path(folder, "keep.txt")
    unrelated_file.write_text("not the job's")
    assert collect_column(job(make_diary_df(spark, "a"), folder), "date") == [
        make_date(0)
    ]
    assert unrelated_file.exists()


def test_does_not_overwrite_directory_not_created_by_a_job(spark, folder):
    unrelated_file = Path(folder, "reports", "annual.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not the job's")
    with pytest.raises(FileExistsError, match="reports"):
        note_log.build_reports(make_diary_df(spark, "a"), folder)
    assert unrelated_file.exists()


def test_csv_export_preserves_numeric_precision(spark, folder):
    notes_df = make_diary_df(
        spark,
        "sleep 7.1 h water 1.1 l",
        "sleep 0.000001 h water 123456789012 ml",
        "sleep 6.2 h",
    )
    exported_df = note_log.export_features(notes_df, folder)
    assert sorted(exported_df.collect()) == sorted(
        daily.select_feature_columns(daily.daily_features(notes_df)).collect()
    )
    headers = {
        file.read_text().splitlines()[0]
        for file in Path(folder, "daily_features_csv").glob("*.csv")
    }
    assert headers == {",".join(["user_id", "date", *FEATURES])}


def test_csv_round_trip_preserves_notes(spark, folder):
    texts = [
        "นอน 7 ชม., ดี 😴",
        'said "hi"',
        "two\nlines",
        "two\r\nlines",
        " padded ",
        "back\\slash\\",
    ]
    path = csv_files.write_csv(
        make_diary_df(spark, *texts).selectExpr("note", "note_date AS date"),
        folder,
        "notes",
    )
    assert (
        collect_column(csv_files.read_note_csv(spark, path), "note", "note_date")
        == texts
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_reader_allows_missing_fields_and_rejects_extra_fields(
    spark, tmp_path, multi_line
):
    base_csv = 'date,note,wellbeing\r\n2024-01-01,"a, b, c, d"\r\n\r\n2024-01-02\r\n'
    (tmp_path / "short.csv").write_text(base_csv)
    (tmp_path / "long.csv").write_text(
        f"{base_csv}2024-01-03,{'sleep 7 h ' * 500},, coffee 2 cups"
    )
    missing_fields_df, extra_fields_df = (
        csv_files.read_note_csv(spark, f"{tmp_path}/{name}.csv", multi_line)
        for name in ("short", "long")
    )
    assert collect_column(missing_fields_df, "note", "note_date") == [
        "a, b, c, d",
        None,
    ]
    with pytest.raises(PySparkException, match="more fields than the header"):
        extra_fields_df.select("note_date").collect()


def test_date_layout_is_inferred_per_spreadsheet_unless_specified(spark, folder):
    dates_per_file = (
        ["1/2/2024", "1/13/2024"],
        [
            "1/2/2024",
            "13.01.2567 evening",
            "๒๐๒๔-๐๑-๐๕",
            "20240106",
            "2024-01-07",
            "2024/1/8",
            "2024/1/8",
        ],
        ["1/2/2024"],
        ["13/1/2024", "1/13/2024"],
        ["2024-01-01", "yesterday"],
        [""],
    )
    csv_texts = (
        "\n".join(["date,note", *(f"{raw_date},เดิน 9000" for raw_date in raw_dates)])
        for raw_dates in dates_per_file
    )
    files_df = files(
        spark,
        *(make_upload(file_id, csv_text) for file_id, csv_text in enumerate(csv_texts)),
    )
    reports = (
        csv_diaries.report_spreadsheets(files_df, folder).orderBy("file_id").collect()
    )
    assert [row[2:7] for row in reports] == [
        ("ok", 2, 2, make_date(1), make_date(12)),
        ("ok", 6, 6, make_date(4), make_date(31)),
        ("ok", 1, 1, make_date(1), make_date(1)),
        *[("bad_date", None, None, None, None)] * 2,
        ("ok", 0, 0, None, None),
    ]
    assert (
        "7,000" in reports[0].markless_report
        and "7,000" not in reports[0].report
        and reports[5].report is None
    )
    assert spark.read.parquet(f"{folder}/rejected").count() == 2
    day_first_df = csv_diaries.report_spreadsheets(
        files_df, folder, extractor=Extractor(date_layout="day_first")
    )
    assert collect_column(day_first_df, "last_date", "file_id")[:3] == [
        None,
        make_date(31),
        make_date(31),
    ]


def test_spreadsheet_run_preserves_reports_for_files_with_standard_dates(
    spark, data_dir
):
    result_dfs = (
        query(spark, data_dir) for query in (diary_csv_to_report, spreadsheet_diary_run)
    )
    standard_rows, lenient_rows = (
        set(df.select("file_id", "n_days", "last_date", "report").collect())
        for df in result_dfs
    )
    assert standard_rows < lenient_rows


def test_quarantine_recovery_matches_full_rebuild_with_repaired_dates(
    spark, large_data_dir
):
    repaired_df = (
        date_repairs(spark, large_data_dir)
        .filter("status = 'repaired'")
        .select("note_id", "repaired_date")
    )
    notes_df = (
        read_notes(spark, large_data_dir)
        .distinct()
        .join(repaired_df, "note_id", "left")
    )
    corrected_notes_df = notes_df.selectExpr(
        "user_id", "note", "coalesce(string(repaired_date), note_date) AS note_date"
    )
    actual_rows = quarantine_recovery(spark, large_data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in actual_rows],
        daily.select_feature_columns(
            daily.daily_features(corrected_notes_df)
        ).collect(),
    )
    assert sum(row.n_recovered for row in actual_rows) == repaired_df.count() > 0


@pytest.mark.parametrize("unfinished", ["daily_features", "quarantine"])
def test_quarantine_release_is_idempotent_after_failure(spark, folder, unfinished):
    raw_dates = {
        1: str(make_date(0)),
        2: "yesterday",
        3: "02/01/2567",
        4: "soon",
        5: "01/01/1999",
        6: None,
    }
    notes_df = support.make_notes_df(
        spark,
        *(
            note(note_id, 1, "coffee 1 cup", note_date=raw_date)
            for note_id, raw_date in raw_dates.items()
        ),
    )
    store = DateRecoveryStore(spark, folder)
    store.load(notes_df.union(notes_df))
    with fail_before_commit(unfinished), pytest.raises(Stopped):
        store.release()
    store.load(notes_df)
    store.release()
    actual_df = (
        store.read()
        .orderBy("date")
        .select("date", "coffee_cups", "coffee_cups_roll7_mean", "n_recovered")
    )
    assert actual_df.collect() == [(make_date(0), 2, 2, 1), (make_date(1), 1, 1.5, 1)]
    assert collect_column(store.quarantine.read(), "reason", "note_id") == [
        "unreadable",
        "too_far",
    ]
    assert collect_column(store.corrections.read(), "typed_date", "note_id") == [
        "yesterday",
        "02/01/2567",
    ]


def test_file_status_reports_first_failed_check(spark):
    expected_statuses = {
        None: "empty",
        "\ufeff\n\r\n": "empty",
        "date, note\n": "missing_column",
        'day,note\n"open': "missing_column",
        'date,note\nbad,a,b\n2024-01-01,"open': "unclosed_quote",
        "date,note\nbad,a,b": "extra_fields",
        "date,note\nbad,a": "bad_date",
        "date,note": "ok",
        '\n\nnote,date,place\n5" nail\n\n,,\n': "ok",
    }
    checked_df = uploads.check_files(
        files(
            spark,
            *(
                make_upload(file_id, csv_text)
                for file_id, csv_text in enumerate(expected_statuses)
            ),
        )
    )
    assert collect_column(checked_df, "status", "file_id") == list(
        expected_statuses.values()
    )


def test_fields_are_resolved_by_header_name_and_values_are_preserved(spark):
    long_note = 'a ""quoted"" line,\r\n' * 20_000
    csv_text = f'\ufeffwellbeing,note,date,note\r\n ok ,"{long_note}",2024-01-01 08:00,x\r\n\r\n"",นอน\r\n'
    records_df = uploads.extract_records(
        uploads.check_files(files(spark, make_upload(1, csv_text)))
    )
    assert records_df.select("record_no", "date", "note", "wellbeing").collect() == [
        (1, make_date(0), long_note.replace('""', '"'), " ok "),
        (2, None, "นอน", None),
    ]


def test_file_import_is_idempotent_after_failure(spark, folder):
    first_upload = make_upload(1, "date,note\n2024-01-01,a")
    invalid_upload = make_upload(2, "oops")
    second_upload = make_upload(3, "date,note\n,b")
    store = csv_diaries.ImportedNoteStore(spark, folder)
    with fail_before_commit("notes"), pytest.raises(Stopped):
        store.add(files(spark, first_upload, invalid_upload))
    store.add(files(spark, first_upload, invalid_upload))
    store.add(files(spark, first_upload, invalid_upload, second_upload))
    assert collect_column(store.read(), "note", "file_id") == ["a", "b"]
    assert store.rejected.read().select("csv_text", "reason").collect() == [
        ("oops", "missing_column")
    ]


def test_keeps_latest_upload_per_day_regardless_of_arrival_order(spark, folder):
    old_upload = make_upload(
        9, "date,note\n2024-01-01,coffee 1 cup\n2024-01-02,coffee 2 cups", uploaded_on=0
    )
    new_upload, tied_upload = (
        make_upload(
            file_id, f"date,note\n2024-01-02,coffee {file_id} cups", uploaded_on=1
        )
        for file_id in (5, 4)
    )
    store = csv_diaries.UploadedDayStore(spark, folder)
    store.add(files(spark, new_upload))
    with fail_before_commit("days"), pytest.raises(Stopped):
        store.add(files(spark, old_upload, tied_upload))
    for _ in range(2):
        store.add(files(spark, old_upload, tied_upload))
    assert store.read().orderBy("date").select(
        "file_id", "n_notes", "coffee_cups"
    ).collect() == [(9, 1, 1), (5, 1, 5)]


def test_stale_edit_does_not_restore_deleted_note(spark, folder):
    store = NoteStore(spark, folder)
    store.load(make_diary_df(spark, "kept", "deleted", "corrected"))
    newer_edits_df = edits(
        spark,
        make_edit(1, 1, 9),
        make_edit(3, 2, 5, 0, "right"),
        make_edit(4, 7, 1, 0, "added"),
        make_edit(5, 8, 1),
    )
    for batch_df in (
        newer_edits_df,
        edits(spark, make_edit(6, 1, 8, 0, "stale"), make_edit(2, 2, 5, 0, "wrong")),
        newer_edits_df,
    ):
        store.apply(batch_df)
    actual_rows = (
        store.read().orderBy("note_id").select("note_id", "note", "edited").collect()
    )
    assert actual_rows == [(0, "kept", False), (2, "right", True), (7, "added", True)]


def test_incremental_refresh_writes_only_changed_rows_and_matches_full_rebuild(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(stored, "COMPACT_AFTER_BATCHES", 1)
    notes_by_id = {i: note(i, i, "sleep 8 h workout 30 min") for i in range(20)}
    notes_by_id[50] = note(50, 0, "sleep 5 h", user_id=2)
    store = FeatureStore(spark, folder)
    store.load(support.make_notes_df(spark, *notes_by_id.values(), notes_by_id[3]))

    store.apply(edits(spark, make_edit(1, 5, 1, 5, "sleep 4 h workout 30 min")))
    assert collect_column(store.features.read_batch(1), "date") == [
        make_date(offset) for offset in range(5, 12)
    ]

    with fail_before_commit("daily_features"), pytest.raises(Stopped):
        store.apply(
            edits(
                spark,
                make_edit(2, 0, 1),
                make_edit(3, 9, 1, 30, "sleep 9 h", user_id=3),
            )
        )
    FeatureStore(spark, folder).apply(
        edits(spark, make_edit(4, 0, 0, 0, "older than its deletion"))
    )

    del notes_by_id[0]
    notes_by_id |= {
        5: note(5, 5, "sleep 4 h workout 30 min"),
        9: note(9, 30, "sleep 9 h", user_id=3),
    }
    rebuilt_df = daily.select_feature_columns(
        daily.daily_features(support.make_notes_df(spark, *notes_by_id.values()))
    )
    assert_same_rows(store.read().collect(), rebuilt_df.collect())
