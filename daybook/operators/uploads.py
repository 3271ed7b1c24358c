"""Validate and parse diaries uploaded as CSV files. Each file is processed within a single row, without a shuffle."""

from pyspark.sql import DataFrame

from daybook.columns import require_columns
from daybook.functions import csv_text, dates
from daybook.functions.sql import let, quote

UPLOAD_COLUMNS = ("file_id", "user_id", "file_name", "csv_text", "uploaded_at")

# Each file is a separate diary. user_id and uploaded_at are determined by file_id and are passed through.
FILE_METADATA_COLUMNS = ("file_id", "user_id", "uploaded_at")

# Sentinel value: infer the date layout separately for each file.
INFER_DATE_LAYOUT = "guess"

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def check_files(files: DataFrame, date_layout: str = dates.ISO) -> DataFrame:
    """Validate each file and add its ``status``, ``header`` and ``entries`` (date, note and wellbeing text).

    The status is ``ok`` or the first failed check: ``bad_encoding``, ``empty``, ``missing_column``,
    ``unclosed_quote``, ``extra_fields`` or ``bad_date``. Missing trailing fields and missing dates are allowed.
    With the ``guess`` layout, a file is parsed month-first if that makes all its dates valid, otherwise day-first.
    """
    require_columns(files, *UPLOAD_COLUMNS)
    tokenized = files.selectExpr(
        *UPLOAD_COLUMNS, f"{csv_text.records('csv_text')} AS records"
    ).selectExpr(
        *UPLOAD_COLUMNS,
        f"transform({csv_text.fields('get(records, 0)')}, name -> {csv_text.unquote('name')}) AS header",
        f"transform(slice(records, 2, size(records)), record -> {csv_text.fields('record')}) AS body",
        f"{csv_text.has_unclosed_quote('try_element_at(records, -1)')} AS is_cut_off",
    )
    entry_sql = f"struct({_field_value_sql('date')} AS note_date, {_field_value_sql('note')} AS note, {_field_value_sql('wellbeing')} AS wellbeing)"
    parsed = tokenized.selectExpr(
        "* EXCEPT (body)",
        "exists(body, fields -> size(fields) > size(header)) AS has_extra_fields",
        f"transform(body, fields -> {entry_sql}) AS typed_entries",
    ).selectExpr(
        "*", f"{_parse_entry_dates_sql('typed_entries', date_layout)} AS parsed_entries"
    )
    status_sql = f"""CASE WHEN NOT is_valid_utf8(csv_text) THEN 'bad_encoding'
                      WHEN header IS NULL THEN 'empty'
                      WHEN NOT (array_contains(header, 'date') AND array_contains(header, 'note')) THEN 'missing_column'
                      WHEN is_cut_off THEN 'unclosed_quote'
                      WHEN has_extra_fields THEN 'extra_fields'
                      WHEN {_has_malformed_date_sql("parsed_entries")} THEN 'bad_date'
                      ELSE 'ok' END"""
    # The inline() generator blocks predicate pushdown on status, which would parse each file again.
    result_sql = (
        f"inline(array(struct({status_sql} AS status, parsed_entries AS entries)))"
    )
    return parsed.selectExpr(*UPLOAD_COLUMNS, "header", result_sql)


def summarize_validation(checked_files: DataFrame) -> DataFrame:
    """Return each file's status and, if it is valid, its record count and whether it has a wellbeing column."""
    return checked_files.selectExpr(
        "file_id",
        "user_id",
        "file_name",
        "status",
        "if(status = 'ok', bigint(size(entries)), NULL) AS n_records",
        "if(status = 'ok', array_contains(header, 'wellbeing'), NULL) AS has_wellbeing",
    )


def count_converted_dates(checked_files: DataFrame) -> DataFrame:
    """Return each file's status and, if it is valid, the number of dates that were not in ``YYYY-MM-DD`` format."""
    converted_sql = f"filter(entries, entry -> entry.date IS NOT NULL AND {dates.parse_date('entry.note_date')} IS NULL)"
    n_converted_sql = (
        f"if(status = 'ok', bigint(size({converted_sql})), NULL) AS n_converted"
    )
    return checked_files.selectExpr("file_id", "user_id", "status", n_converted_sql)


def get_rejected_files(checked_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their full content and the rejection ``reason``."""
    return checked_files.filter("status <> 'ok'").selectExpr(
        *UPLOAD_COLUMNS, "status AS reason"
    )


def extract_records(checked_files: DataFrame) -> DataFrame:
    """Explode valid files into one typed row per record. Empty fields are null."""
    entries = checked_files.filter("status = 'ok'").selectExpr(
        *FILE_METADATA_COLUMNS, "posexplode(entries) AS (place, entry)"
    )
    return entries.selectExpr(
        *FILE_METADATA_COLUMNS,
        "place + 1L AS record_no",
        "entry.date",
        "entry.note",
        "entry.wellbeing",
    )


def extract_rated_records(checked_files: DataFrame) -> DataFrame:
    """Explode valid files into notes with a score or label. A file with no records yields one row with a null date.

    If any wellbeing value in a file is non-numeric, even in an undated record, all its values are treated as labels.
    """
    all_numeric_sql = f"forall(entries, entry -> entry.wellbeing IS NULL OR entry.wellbeing RLIKE {quote(_NUMBER_PATTERN)})"
    return (
        checked_files.filter("status = 'ok'")
        .selectExpr(
            *FILE_METADATA_COLUMNS, "entries", f"{all_numeric_sql} AS is_numeric"
        )
        .selectExpr(
            *FILE_METADATA_COLUMNS,
            "is_numeric",
            "posexplode_outer(entries) AS (note_id, entry)",
        )
        .selectExpr(
            *FILE_METADATA_COLUMNS,
            "note_id",
            "entry.date",
            "entry.note",
            "if(is_numeric, double(entry.wellbeing), NULL) AS wellbeing",
            "if(is_numeric, NULL, entry.wellbeing) AS wellbeing_label",
        )
    )


def _parse_entry_dates_sql(entries: str, layout: str) -> str:
    """Build SQL that adds a parsed ``date`` field to each entry."""
    if layout == INFER_DATE_LAYOUT:
        inferred_sql = f"if({_has_malformed_date_sql('month_first')}, {_parse_entry_dates_sql(entries, dates.DAY_FIRST)}, month_first)"
        return let(
            inferred_sql, month_first=_parse_entry_dates_sql(entries, dates.MONTH_FIRST)
        )
    fields_sql = ", ".join(
        f"entry.{name} AS {name}" for name in ("note_date", "note", "wellbeing")
    )
    return f"transform({entries}, entry -> struct({fields_sql}, {dates.parse_date('entry.note_date', layout)} AS date))"


def _has_malformed_date_sql(entries: str) -> str:
    return f"exists({entries}, entry -> {dates.date_status('entry.note_date', 'entry.date')} = 'malformed')"


def _field_value_sql(column_name: str) -> str:
    """Build SQL for a record's value in the first column with the given name, or null if it is empty or missing."""
    value_sql = csv_text.unquote(
        f"get(fields, int(array_position(header, '{column_name}')) - 1)"
    )
    return f"if({value_sql} = '', NULL, {value_sql})"
