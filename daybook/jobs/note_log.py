"""Batch jobs over the full note log. Each run overwrites its output tables."""

from pyspark.sql import DataFrame

from daybook.functions.dates import ISO
from daybook.limits import DEFAULT_LIMITS, Limits
from daybook.operators import daily, history, insights, series, wearables
from daybook.operators.extractors import STRICT, Extractor
from daybook.operators.notes import malformed_notes, validate_notes
from daybook.rules import RULE_NAMES
from daybook.sources.csv_files import read_csv, write_csv
from daybook.sources.tables import write_table


class MalformedDateError(ValueError):
    """Raised in strict mode when a note's date cannot be parsed."""


def quarantine(
    notes: DataFrame, output: str, strict: bool = False, date_layout: str = ISO
) -> None:
    """Write the notes with malformed dates to ``quarantine``; in strict mode, fail if there are any."""
    quarantined = write_table(malformed_notes(notes, date_layout), output, "quarantine")
    example = quarantined.select("note_date").first() if strict else None
    if example:
        raise MalformedDateError(
            f"malformed dates such as {example.note_date!r}; see {output}/quarantine"
        )


def validate(
    notes: DataFrame, output: str, strict: bool = False, date_layout: str = ISO
) -> DataFrame:
    """Write ``quarantine`` and ``validation``, which has one validation result per note."""
    quarantine(notes, output, strict, date_layout)
    return write_table(validate_notes(notes, date_layout), output, "validation")


def build_features(
    notes: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    extractor: Extractor = STRICT,
    strict: bool = False,
) -> DataFrame:
    """Write ``quarantine`` and ``daily_features``."""
    quarantine(notes, output, strict, extractor.date_layout)
    features = daily.daily_features(notes, limits=limits, extractor=extractor)
    return write_table(daily.select_feature_columns(features), output, "daily_features")


def export_features(
    notes: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    extractor: Extractor = STRICT,
) -> DataFrame:
    """Write ``daily_features_csv`` and read it back as a DataFrame."""
    features = daily.select_feature_columns(
        daily.daily_features(notes, limits=limits, extractor=extractor)
    )
    return read_csv(
        notes.sparkSession,
        write_csv(features, output, "daily_features_csv"),
        features.schema,
    )


def build_reports(
    notes: DataFrame,
    output: str,
    window_days: int = insights.REPORT_DAYS,
    limits: Limits = DEFAULT_LIMITS,
    extractor: Extractor = STRICT,
    strict: bool = False,
) -> DataFrame:
    """Write ``quarantine`` and ``reports``, which has one report per user."""
    daily.validate_window(window_days)
    quarantine(notes, output, strict, extractor.date_layout)
    features = daily.daily_features(notes, limits=limits, extractor=extractor)
    return write_table(
        insights.weekly_reports(features, n_days=window_days, limits=limits),
        output,
        "reports",
    )


def build_history(
    notes: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    extractor: Extractor = STRICT,
) -> DataFrame:
    """Evaluate the insight rules for every logged day and write the flags to ``insight_history``."""
    flags = history.insight_history(
        daily.daily_features(notes, limits=limits, extractor=extractor), limits=limits
    )
    return write_table(
        flags.select("user_id", "date", "n_days", *RULE_NAMES),
        output,
        "insight_history",
    )


def build_cards(
    notes: DataFrame, output: str, extractor: Extractor = STRICT
) -> DataFrame:
    """Write ``dashboard_cards``."""
    cards = series.dashboard_cards(daily.daily_features(notes, extractor=extractor))
    return write_table(cards, output, "dashboard_cards")


def merge_wearables(
    notes: DataFrame, readings: DataFrame, output: str, extractor: Extractor = STRICT
) -> DataFrame:
    """Write ``merged_days``: logged days joined with device readings."""
    merged = wearables.merge_with_diary(
        daily.logged_days(notes, extractor=extractor), readings
    )
    return write_table(merged, output, "merged_days")
