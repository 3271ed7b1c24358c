"""End-to-end CLI tests, from input files to output tables. All diaries are synthetic."""

from pathlib import Path

import pytest

from daybook.cli import COMMANDS, main
from daybook.jobs.csv_diaries import ImportedNoteStore
from daybook.sources import storage
from daybook.streaming.intake import CsvInbox

RECORDS = [f'2024-05-0{day},"นอน 8 ชม., workout 30 min",7{day}' for day in range(1, 8)]
WEEK_CSV = "\r\n".join(["date,note,wellbeing", *RECORDS])

TABLE_OPTIONS = {
    "--readings": "wearable_readings",
    "--reviews": "intent_reviews",
    "--edits": "note_edits",
    "--uploads": "diary_files",
    "--goals": "user_goals",
}


@pytest.fixture
def inbox(tmp_path):
    user_dir = tmp_path / "in box" / "user_id=12"
    user_dir.mkdir(parents=True)
    (user_dir / "บันทึก.CSV").write_bytes(WEEK_CSV.encode("utf-8-sig"))
    (user_dir / "old encoding.csv").write_bytes(WEEK_CSV.encode("tis-620"))
    (user_dir.parent / "semicolons.csv").write_text("date;note\n")
    (user_dir.parent / "readme.txt").write_text("not a diary")
    return str(user_dir.parent)


def test_csv_report(spark, inbox, folder):
    main(
        [
            "csv-report",
            "--input",
            inbox,
            "--output",
            folder,
            "--window-days",
            "3",
            "--limit",
            "steps=9000",
        ]
    )
    (report,) = spark.read.parquet(f"{folder}/reports").collect()
    assert (
        report.user_id,
        report.n_days,
        report.streak_exercise,
        report.sleep_deficit_7d,
    ) == (12, 7, 7, -7)
    assert "9,000" in report.report and "≥ 150" in report.report
    reasons = spark.read.parquet(f"{folder}/rejected").select("reason").collect()
    assert {row.reason for row in reasons} == {"bad_encoding", "missing_column"}
    assert [
        spark.read.csv(f"{folder}/{name}", header=True).count()
        for name in ("daily_features", "preview")
    ] == [7, 3]


def test_validates_empty_and_hidden_files(spark, tmp_path, folder, monkeypatch):
    inbox = tmp_path / "inbox"
    (inbox / "_old").mkdir(parents=True)
    file_contents = {
        "a.csv": WEEK_CSV,
        "empty.csv": "",
        "_my [1].csv": WEEK_CSV,
        "_old/b.csv": "oops",
        "_note.txt": "",
    }
    for name, text in file_contents.items():
        (inbox / name).write_text(text)
    main(["csv-validate", "--input", str(inbox), "--output", folder])
    verdicts = {
        Path(row.file_name).name: row.status
        for row in spark.read.parquet(f"{folder}/verdicts").collect()
    }
    assert verdicts == {
        "a.csv": "ok",
        "empty.csv": "empty",
        "_my [1].csv": "ok",
        "b.csv": "missing_column",
    }
    assert {
        row.reason for row in spark.read.parquet(f"{folder}/rejected").collect()
    } == {"empty", "missing_column"}
    for _ in range(2):
        main(["watch-csv", "--input", str(inbox), "--output", f"{folder}-live"])
        monkeypatch.setattr(
            storage, "copy", lambda *_: pytest.fail("a relayed file was copied again")
        )
    assert CsvInbox(spark, f"{folder}-live").result().groupBy().sum(
        "n_files", "n_rejected"
    ).first() == (4, 2)


@pytest.mark.parametrize(
    ("options", "steps"),
    [
        ([], 9000),
        (["--extraction", "markless"], 0),
        (["--extraction", "tolerant"], 12_000),
    ],
    ids=["strict", "markless", "tolerant"],
)
def test_day_first_dates_in_each_extraction_mode(
    spark, tmp_path, folder, options, steps
):
    diary_path = tmp_path / "diary.csv"
    diary_path.write_text("date,note\n02/05/2024,เดิน 9000; 12k steps")
    options = ["--input", str(diary_path), *options]
    main(["csv-report", "--output", folder, "--dates", "day_first", *options])
    main(
        [
            "report",
            "--format",
            "csv",
            "--output",
            f"{folder}-log",
            "--dates",
            "d/M/y",
            *options,
        ]
    )
    (features,) = spark.read.csv(f"{folder}/daily_features", header=True).collect()
    assert (features.date, float(features.steps)) == ("2024-05-02", steps)
    csv_report, log_report = (
        spark.read.parquet(f"{output}/reports").first().report
        for output in (folder, f"{folder}-log")
    )
    assert csv_report == log_report and ("7,000" in csv_report) == (steps < 7000)


def test_csv_import_is_idempotent(spark, inbox, folder):
    for _ in range(2):
        main(["csv-import", "--input", inbox, "--output", folder])
    store = ImportedNoteStore(spark, folder)
    assert (store.read().count(), store.rejected.read().count()) == (7, 2)


def test_watch_csv_processes_only_new_files(spark, inbox, folder):
    main(["watch-csv", "--input", inbox, "--output", folder])
    Path(inbox, "user_id=12", "june.csv").write_text("date,note\n2024-06-01,sleep 5 h")
    main(["watch-csv", "--input", inbox, "--output", folder])
    row = CsvInbox(spark, folder).result().filter("user_id = 12").first()
    assert (row.n_files, row.n_rejected, str(row.last_date)) == (3, 1, "2024-06-01")


def test_train_on_single_csv_diary(spark, inbox, folder):
    main(
        [
            "train",
            "--format",
            "csv",
            "--input",
            f"{inbox}/user_id=12/บันทึก.CSV",
            "--output",
            folder,
        ]
    )
    row = spark.read.parquet(f"{folder}/scores").filter("target = 'wellbeing'").first()
    assert row.task == "regression" and row.n_train + row.n_test == 7


def test_rejects_unknown_limit(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--input", "in", "--output", "out", "--limit", "naps=2"])
    assert "unknown limit 'naps'" in capsys.readouterr().err


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_writes_rows(
    spark, small_data_dir, inbox, tmp_path, folder, capsys, command
):
    def copy_table_to_dir(name):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.parquet").write_bytes(
            Path(small_data_dir, f"{name}.parquet").read_bytes()
        )
        return str(tmp_path / name)

    if command == "query":
        args = ["week_stats", "--input", small_data_dir]
    elif "csv" in command:
        args = ["--input", inbox]
    elif command in ("edit-notes", "refresh-features"):
        args = ["--input", copy_table_to_dir("note_edits")]
    else:
        args = ["--input", copy_table_to_dir("diary_notes")]
    for option in TABLE_OPTIONS.keys() & set(COMMANDS[command].options):
        args += [option, copy_table_to_dir(TABLE_OPTIONS[option])]
    main([command, *args, "--output", folder, "--show", "1"])
    assert "RECORD 0" in capsys.readouterr().out
    assert any(Path(folder).rglob("part-*"))
