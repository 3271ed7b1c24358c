"""Repairs the dates of notes that were quarantined for a malformed date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.dates import NUMERIC_DATE_FORMATS, parse_numeric_date
from daybook.functions.sql import quote
from daybook.functions.text import normalize
from daybook.operators.notes import malformed_notes

RELATIVE_DAY_OFFSETS = {
    "today": 0,
    "วันนี้": 0,
    "yesterday": 1,
    "เมื่อวาน": 1,
    "เมื่อวานนี้": 1,
    "เมื่อวานซืน": 2,
}

# A candidate date is accepted only within these bounds of the date the note was received.
MOST_DAYS_LATE, MOST_DAYS_AHEAD = 366, 7


def with_repaired_dates(notes_df: DataFrame) -> DataFrame:
    """Add ``repaired_date``, the matched date format as ``layout``, and a repair ``status``.

    Handles Thai digits, Buddhist-era years, trailing words and relative dates such as ``yesterday``. The status
    is ``repaired``, ``too_far`` if no candidate is near ``received_at``, or ``unreadable`` if parsing fails.
    """
    offsets_sql = ", ".join(
        f"{quote(word)}, {days}" for word, days in RELATIVE_DAY_OFFSETS.items()
    )
    parse_exprs = {
        name: parse_numeric_date("typed", name) for name in NUMERIC_DATE_FORMATS
    }
    parse_exprs["relative"] = f"date_sub(date(received_at), map({offsets_sql})[typed])"
    candidates_sql = ", ".join(
        f"struct({expr} AS repaired_date, {quote(name)} AS layout)"
        for name, expr in parse_exprs.items()
    )
    is_in_range = f"datediff(date(received_at), reading.repaired_date) BETWEEN -{MOST_DAYS_AHEAD} AND {MOST_DAYS_LATE}"
    status_sql = "CASE WHEN best IS NOT NULL THEN 'repaired' WHEN size(readings) > 0 THEN 'too_far' ELSE 'unreadable' END"
    return (
        notes_df.withColumn("typed", F.trim(normalize(F.col("note_date"))))
        .selectExpr(
            "*",
            f"filter(array({candidates_sql}), reading -> reading.repaired_date IS NOT NULL) AS readings",
        )
        .selectExpr("*", f"get(filter(readings, reading -> {is_in_range}), 0) AS best")
        .selectExpr(
            "* EXCEPT (typed, readings, best)", f"{status_sql} AS status", "best.*"
        )
    )


def repair_dates(notes_df: DataFrame) -> DataFrame:
    """Return one row per note with a malformed date, with the result of ``with_repaired_dates``."""
    malformed_df = (
        malformed_notes(notes_df)
        .select("note_id", "user_id", "note_date", "received_at")
        .distinct()
    )
    return with_repaired_dates(malformed_df).drop("received_at")


def repairs_to_edits(repairs_df: DataFrame) -> DataFrame:
    """Convert repaired notes to edit log rows, keeping the raw date string in ``typed_date``.

    A repair uses ``received_at`` as its timestamp and the lowest edit id, so any user edit takes precedence.
    """
    return repairs_df.filter("status = 'repaired'").selectExpr(
        f"{-(2**63)}L AS edit_id",
        "note_id",
        "user_id",
        "false AS is_deleted",
        "string(repaired_date) AS note_date",
        "note",
        "wellbeing",
        "wellbeing_label",
        "received_at AS edited_at",
        "note_date AS typed_date",
    )
