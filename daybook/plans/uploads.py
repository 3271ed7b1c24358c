"""Queries on diaries that were uploaded as CSV files."""

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import consolidation, csv_diaries, training
from daybook.models.dataset import select_file_tasks
from daybook.operators.uploads import check_files
from daybook.runtime import new_work_path
from daybook.sources.deliveries import split_by_arrival_time
from daybook.sources.tables import read_notes, read_table, read_uploads


def diary_csv_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the daily features of every uploaded diary and report on its latest week."""
    return csv_diaries.report_files(
        read_uploads(spark, data_dir), new_work_path(spark, "file-reports")
    )


def spreadsheet_diary_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's date format and build its report with and without Thai diacritics."""
    return csv_diaries.report_spreadsheets(
        read_uploads(spark, data_dir), new_work_path(spark, "spreadsheets")
    )


def diary_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every upload and quarantine the invalid ones."""
    validation_df = csv_diaries.validate_files(
        read_uploads(spark, data_dir), new_work_path(spark, "file-verdicts")
    )
    return validation_df.drop("file_name")


def diary_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid uploads into one typed note table."""
    note_store = csv_diaries.ImportedNoteStore(spark, new_work_path(spark, "import"))
    note_store.add(read_uploads(spark, data_dir))
    return note_store.read()


def diary_reupload_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into a daily table in batches, keeping the latest file's row per user and date."""
    day_store = csv_diaries.UploadedDayStore(
        spark, new_work_path(spark, "uploaded-days")
    )
    for batch_df in split_by_arrival_time(spark, data_dir, "diary_files"):
        day_store.add(batch_df)
    return day_store.read()


def consolidated_diary_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each user's corrected notes, uploads and device steps into one feature table and one report."""
    notes = read_notes(spark, data_dir)
    edits = read_table(spark, data_dir, "note_edits")
    files = read_uploads(spark, data_dir)
    readings = read_table(spark, data_dir, "wearable_readings")
    return consolidation.consolidate(
        notes, edits, files, readings, new_work_path(spark, "consolidated")
    )


def select_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select regression, classification or no model for each uploaded diary based on its ratings."""
    return select_file_tasks(check_files(read_uploads(spark, data_dir)))


def diary_csv_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a wellbeing model for every uploaded diary that has ratings."""
    return training.train_per_file(
        read_uploads(spark, data_dir), new_work_path(spark, "file-models")
    )
