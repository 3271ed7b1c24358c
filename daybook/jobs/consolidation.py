"""Consolidate notes, uploads and device readings into one feature table and one report per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.columns import FEATURES, METRICS, USER_DAY_KEYS
from daybook.functions.sql import exprs, explode_records, quote
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators import daily, insights, uploads, wearables
from daybook.operators.edits import (
    PRECEDENCE,
    get_current_versions,
    edits_to_versions,
    notes_to_versions,
)
from daybook.operators.extractors import STRICT, Extractor
from daybook.runtime import cached, checkpoint
from daybook.sources.tables import write_table

# Two sources conflict if both report a positive value for a metric and differ by more than this.
TOLERANCE = 1e-6

_DAY_COUNTS = {
    "n_note_days": "from_notes",
    "n_upload_days": "from_upload",
    "n_device_days": "from_device",
    "n_conflict_days": "has_conflict",
}


def consolidate(
    notes: DataFrame,
    edits: DataFrame,
    files: DataFrame,
    readings: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    extractor: Extractor = STRICT,
) -> DataFrame:
    """Combine corrected notes, uploaded diaries and device steps, and write one row per user to ``reports``.

    Also writes ``daily_features`` with each day's sources, ``conflicts`` with both values, the ``rejected``
    files, and a ``quarantine`` of notes whose date is still malformed after edits. A rerun overwrites all tables.
    """
    sources = _build_note_days(notes, edits, output, extractor), _build_upload_days(
        files, output, extractor
    )
    days = checkpoint(
        combine_days(*sources, wearables.aggregate_daily_readings(readings))
    )
    write_table(find_conflicts(days), output, "conflicts")
    features = daily.add_features(days, limits=limits).select(
        *USER_DAY_KEYS, *FEATURES, *_DAY_COUNTS.values(), "file_id"
    )
    stored_features = write_table(features, output, "daily_features")
    counts = stored_features.groupBy("user_id").agg(
        *(F.count_if(flag).alias(name) for name, flag in _DAY_COUNTS.items())
    )
    summaries = insights.diary_summaries(
        daily.add_features(days, limits=limits), limits=limits
    )
    reports = summaries.join(counts, "user_id").select(
        *summaries.columns[:2], *_DAY_COUNTS, *summaries.columns[2:]
    )
    return write_table(reports, output, "reports")


def combine_days(
    note_days: DataFrame, upload_days: DataFrame, device_days: DataFrame
) -> DataFrame:
    """Full outer join note and upload days, keeping each source's metrics as ``noted`` and ``uploaded``.

    Both sources describe the same day, so each metric takes their maximum rather than their sum. Device steps
    override self-reported steps, even when 0, but days with only device readings are excluded.
    """
    metrics_struct = f"struct({', '.join(METRICS)})"
    metrics = {
        metric: f"greatest(noted.{metric}, uploaded.{metric})" for metric in METRICS
    }
    metrics["steps"] = f"coalesce(double(device_steps), {metrics['steps']})"
    has_conflict = " OR ".join(
        _values_conflict(f"noted.{metric}", f"uploaded.{metric}") for metric in METRICS
    )
    return (
        note_days.selectExpr(*USER_DAY_KEYS, f"{metrics_struct} AS noted")
        .join(
            upload_days.selectExpr(
                *USER_DAY_KEYS, "file_id", f"{metrics_struct} AS uploaded"
            ),
            list(USER_DAY_KEYS),
            "full",
        )
        .join(
            device_days.select(*USER_DAY_KEYS, "device_steps"),
            list(USER_DAY_KEYS),
            "left",
        )
        .selectExpr(
            "*",
            *(f"{value} AS {metric}" for metric, value in metrics.items()),
            "noted IS NOT NULL AS from_notes",
            "uploaded IS NOT NULL AS from_upload",
            "device_steps IS NOT NULL AS from_device",
            f"({has_conflict}) IS TRUE AS has_conflict",
        )
    )


def find_conflicts(days: DataFrame) -> DataFrame:
    """Return one row per user, day and metric where the note and upload values conflict."""
    unpivot_expr = explode_records(
        {
            "metric": quote(name),
            "note_value": f"double(noted.{name})",
            "upload_value": f"double(uploaded.{name})",
        }
        for name in METRICS
    )
    by_metric = days.filter("has_conflict").selectExpr(
        *USER_DAY_KEYS, "file_id", unpivot_expr
    )
    return by_metric.filter(_values_conflict("note_value", "upload_value"))


def _values_conflict(left: str, right: str) -> str:
    return f"(least({left}, {right}) > 0 AND {left} <> {right} AND abs({left} - {right}) > {TOLERANCE}D)"


def _build_note_days(
    notes: DataFrame, edits: DataFrame, output: str, extractor: Extractor
) -> DataFrame:
    """Apply edits, quarantine notes with malformed dates and aggregate by day.

    All versions are parsed first, so only the text of notes with malformed dates is shuffled.
    """
    versions = extractor.parse(
        notes_to_versions(notes).unionByName(edits_to_versions(edits))
    )
    malformed_expr = "if(date_status = 'malformed', struct(note_date, note, wellbeing, wellbeing_label), NULL) AS malformed"
    projected = versions.selectExpr(
        "note_id", *USER_DAY_KEYS, *METRICS, malformed_expr, *PRECEDENCE, "removed"
    )
    current = checkpoint(get_current_versions(projected))
    quarantined = current.filter("malformed IS NOT NULL").select(
        "note_id", "user_id", "malformed.*"
    )
    write_table(quarantined, output, "quarantine")
    return daily.rollup(current)


def _build_upload_days(
    files: DataFrame, output: str, extractor: Extractor
) -> DataFrame:
    """Write the rejected files and return the metrics from the latest upload for each user and day."""
    with cached(uploads.check_files(files, extractor.date_layout)) as checked_files:
        write_table(uploads.get_rejected_files(checked_files), output, "rejected")
        by_file = checkpoint(
            daily.rollup(
                extractor.with_metrics(uploads.extract_records(checked_files)),
                uploads.FILE_METADATA_COLUMNS,
            )
        )
    latest = exprs(f"max(struct(uploaded_at, file_id, {', '.join(METRICS)})) AS latest")
    return (
        by_file.groupBy(*USER_DAY_KEYS).agg(*latest).select(*USER_DAY_KEYS, "latest.*")
    )
