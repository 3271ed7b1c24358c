"""Jobs for uploaded CSV diaries. Invalid files are rejected without blocking the others."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import METRICS_DDL, USER_DAY_KEYS
from daybook.functions.dates import ISO
from daybook.functions.sql import exprs
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators import daily, insights, uploads
from daybook.operators.extractors import STRICT, Extractor
from daybook.runtime import cached, checkpoint
from daybook.sources.csv_files import write_csv
from daybook.sources.stored import AppendTable, UpsertTable
from daybook.sources.tables import SCHEMAS, write_table

REJECTED_DDL = f"{SCHEMAS['diary_files']}, reason string"

_DIARY_KEYS = ["file_id", "user_id"]


def validate_files(files: DataFrame, output: str, date_layout: str = ISO) -> DataFrame:
    """Validate files, writing invalid ones to ``rejected`` and one result per file to ``verdicts``."""
    with cached(uploads.check_files(files, date_layout)) as checked_files:
        return _write_verdicts(checked_files, output)


def report_files(
    files: DataFrame,
    output: str,
    window_days: int = insights.REPORT_DAYS,
    limits: Limits = DEFAULT_LIMITS,
    extractor: Extractor = STRICT,
) -> DataFrame:
    """Treat each valid file as a separate diary and write one row for it to ``reports``.

    Also writes ``verdicts`` and ``rejected``, plus CSV exports of all ``daily_features`` and a
    ``preview`` of each diary's most recent days.
    """
    daily.validate_window(window_days)
    with cached(uploads.check_files(files, extractor.date_layout)) as checked_files:
        _write_verdicts(checked_files, output)
        features = checkpoint(_build_features(checked_files, limits, extractor))
    write_csv(
        daily.select_feature_columns(features, _DIARY_KEYS), output, "daily_features"
    )
    write_csv(
        daily.select_feature_columns(
            daily.last_n_days(features, daily.PREVIEW_DAYS, _DIARY_KEYS), _DIARY_KEYS
        ),
        output,
        "preview",
    )
    return write_table(
        insights.diary_summaries(features, _DIARY_KEYS, window_days, limits),
        output,
        "reports",
    )


def report_spreadsheets(
    files: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    extractor: Extractor = Extractor(date_layout=uploads.INFER_DATE_LAYOUT),
) -> DataFrame:
    """Report on diaries whose dates were reformatted by a spreadsheet, writing one row per file to ``reports``.

    The date layout is inferred per file unless the extractor specifies one. Each row has a ``report``
    and a ``markless_report``, which is computed with Thai marks stripped. Also writes ``rejected``
    and a CSV export of all ``daily_features``.
    """
    with cached(uploads.check_files(files, extractor.date_layout)) as checked_files:
        write_table(uploads.get_rejected_files(checked_files), output, "rejected")
        features = checkpoint(_build_features(checked_files, limits, extractor))
        write_csv(
            daily.select_feature_columns(features, _DIARY_KEYS),
            output,
            "daily_features",
        )
        date_aggs = exprs(
            "count(*) AS n_days", "min(date) AS first_date", "max(date) AS last_date"
        )
        summary = uploads.count_converted_dates(checked_files).join(
            features.groupBy(*_DIARY_KEYS).agg(*date_aggs), _DIARY_KEYS, "left"
        )
        markless_features = _build_features(
            checked_files, limits, replace(extractor, kind="markless")
        )
        for name, days in (
            ("report", features),
            ("markless_report", markless_features),
        ):
            reports = insights.weekly_reports(
                days, _DIARY_KEYS, limits=limits
            ).selectExpr(*_DIARY_KEYS, f"report AS {name}")
            summary = summary.join(reports, _DIARY_KEYS, "left")
        (n_days,) = exprs("if(status = 'ok', coalesce(n_days, 0), NULL)")
        return write_table(summary.withColumn("n_days", n_days), output, "reports")


class ImportedNoteStore:
    """Append-only store of imported records, in ``notes``, and invalid files, in ``rejected``."""

    def __init__(
        self, spark: SparkSession, folder: str, date_layout: str = ISO
    ) -> None:
        ddl = "file_id bigint, record_no bigint, user_id bigint, date date, note string, wellbeing string"
        self.notes = AppendTable(spark, f"{folder}/notes", ddl)
        self.rejected = AppendTable(spark, f"{folder}/rejected", REJECTED_DDL)
        self._date_layout = date_layout

    def add(self, files: DataFrame) -> None:
        """Import only files that are not already stored, so reruns are idempotent."""
        with cached(
            uploads.check_files(_filter_new_files(self.notes, files), self._date_layout)
        ) as checked_files:
            _store_rejected_files(checked_files, self.rejected)
            self.notes.write(
                uploads.extract_records(checked_files), self.notes.next_batch()
            )
        self.notes.compact_if_due()

    def read(self) -> DataFrame:
        """Return the imported records."""
        return self.notes.read()


class UploadedDayStore:
    """Daily metrics per user, stored in ``days``. A re-uploaded diary overwrites the days it contains."""

    def __init__(
        self, spark: SparkSession, folder: str, extractor: Extractor = STRICT
    ) -> None:
        ddl = f"user_id bigint, date date, file_id bigint, n_notes bigint, {METRICS_DDL}, uploaded_at timestamp_ntz"
        self.days = UpsertTable(
            spark,
            f"{folder}/days",
            ddl,
            USER_DAY_KEYS,
            precedence=("uploaded_at", "file_id"),
        )
        self.rejected = AppendTable(spark, f"{folder}/rejected", REJECTED_DDL)
        self._extractor = extractor

    def add(self, files: DataFrame) -> None:
        """Upsert daily metrics from files, keeping each day's latest upload regardless of run order or reruns."""
        with cached(
            uploads.check_files(files, self._extractor.date_layout)
        ) as checked_files:
            _store_rejected_files(checked_files, self.rejected)
            days = daily.rollup(
                self._extractor.with_metrics(uploads.extract_records(checked_files)),
                uploads.FILE_METADATA_COLUMNS,
            )
            self.days.merge(days, self.days.next_batch())
        self.days.compact_if_due()

    def read(self) -> DataFrame:
        """Return the current daily metrics, each row with its source file id."""
        return self.days.read().drop("uploaded_at")


def _build_features(
    checked_files: DataFrame, limits: Limits, extractor: Extractor
) -> DataFrame:
    days = daily.rollup(
        extractor.with_metrics(uploads.extract_records(checked_files)), _DIARY_KEYS
    )
    return daily.add_features(days, _DIARY_KEYS, limits)


def _write_verdicts(checked_files: DataFrame, output: str) -> DataFrame:
    write_table(uploads.get_rejected_files(checked_files), output, "rejected")
    return write_table(uploads.summarize_validation(checked_files), output, "verdicts")


def _filter_new_files(table: AppendTable, files: DataFrame) -> DataFrame:
    return files.join(table.read().select("file_id").distinct(), "file_id", "left_anti")


def _store_rejected_files(checked_files: DataFrame, rejected: AppendTable) -> None:
    rejected.write(
        _filter_new_files(rejected, uploads.get_rejected_files(checked_files)),
        rejected.next_batch(),
    )
    rejected.compact_if_due()
