"""Model notes and their edits as versioned records.

A note's current version is the one with the greatest ``PRECEDENCE``. Original notes have nulls in those
columns, so any edit supersedes them. Deletions are tombstone versions, so an older edit cannot restore a note.
"""

from pyspark.sql import DataFrame

from daybook.functions.sql import over

PRECEDENCE = ("edited_at", "edit_id")
PRECEDENCE_DDL = "edited_at timestamp_ntz, edit_id bigint"

_CONTENT = (
    "note_id",
    "user_id",
    "note_date",
    "note",
    "nanvl(wellbeing, NULL) AS wellbeing",
    "wellbeing_label",
)


def notes_to_versions(notes: DataFrame) -> DataFrame:
    """Convert note log rows to version records."""
    return notes.selectExpr(
        *_CONTENT,
        "cast(NULL AS timestamp_ntz) AS edited_at",
        "bigint(NULL) AS edit_id",
        "false AS removed",
    )


def edits_to_versions(edits: DataFrame) -> DataFrame:
    """Convert edit log rows to version records."""
    return edits.selectExpr(*_CONTENT, *PRECEDENCE, "is_deleted AS removed")


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each note, excluding deleted notes."""
    rank_sql = f"row_number() {over(['note_id'], order=', '.join(f'{name} DESC' for name in PRECEDENCE))} AS recency"
    return (
        versions.selectExpr("*", rank_sql)
        .filter("recency = 1 AND NOT removed")
        .drop("recency", "removed")
    )
