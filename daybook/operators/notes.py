"""Note-level transformations: date parsing, validation and metric extraction. Only validation shuffles."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daybook.columns import HIGHEST_SCORE, LOWEST_SCORE, METRICS, require_columns
from daybook.functions import dates, matching
from daybook.functions.sql import explode_records, quote
from daybook.functions.text import drop_thai_marks, normalize_text
from daybook.functions.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def with_date(notes: DataFrame, date_layout: str = dates.ISO) -> DataFrame:
    """Add ``date`` and ``date_status`` from ``note_date``, which may be a string, date or timestamp."""
    require_columns(notes, "note_date", "note")
    is_string = isinstance(notes.schema["note_date"].dataType, StringType)
    date_sql = (
        dates.parse_date("note_date", date_layout) if is_string else "date(note_date)"
    )
    dated_notes = notes.withColumn("date", F.expr(date_sql))
    return dated_notes.withColumn(
        "date_status", F.expr(dates.date_status("string(note_date)", "date"))
    )


def with_text(notes: DataFrame, keep_thai_marks: bool = True) -> DataFrame:
    """Set ``text`` to the normalised form of ``note``.

    The text is wrapped in a generator because Catalyst cannot push a filter through one. With a
    plain projection, a filter on a metric would inline the normalisation once per keyword.
    """
    return notes.withColumn(
        "text", F.explode(F.array(normalize_text(F.col("note"), keep_thai_marks)))
    )


def with_metrics(
    notes: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    keep_thai_marks: bool = True,
) -> DataFrame:
    """Add the metrics extracted from each ``note``. Also supports streaming DataFrames."""
    metric_exprs = (
        f"{matching.extract_metric('text', metric, vocabulary)} AS {metric}"
        for metric in METRICS
    )
    return with_text(notes, keep_thai_marks).selectExpr(
        "* EXCEPT (text)", *metric_exprs
    )


def parse_notes(
    notes: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    keep_thai_marks: bool = True,
) -> DataFrame:
    """Add the date and the eight metrics to every row of a note log."""
    return with_metrics(with_date(notes), vocabulary, keep_thai_marks)


def compare_markless(notes: DataFrame) -> DataFrame:
    """Parse with Thai marks stripped. ``standard_<metric>`` holds the baseline and ``differs`` flags mismatches."""
    texts = with_text(with_date(notes)).withColumn(
        "markless", F.explode(F.array(drop_thai_marks(F.col("text"))))
    )
    vocabulary = DEFAULT_VOCABULARY.without_marked_keywords()
    return _compare_with_standard(
        texts,
        {
            metric: f"if(markless = text, standard_{metric}, {matching.extract_metric('markless', metric, vocabulary)})"
            for metric in METRICS
        },
    )


def compare_vocabulary(notes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Parse with a custom vocabulary and compare against the built-in one, as ``compare_markless`` does."""
    metric_exprs = {
        metric: matching.extract_metric("text", metric, vocabulary)
        for metric in METRICS
    }
    return _compare_with_standard(with_text(with_date(notes)), metric_exprs)


def metric_mentions(
    notes: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return one row per match, numbered within its note and pattern, so values can be traced to their source."""
    per_pattern = explode_records(
        {
            "pattern_name": quote(pattern.name),
            "amounts": matching.extract_amounts("text", pattern),
        }
        for pattern in vocabulary.patterns
    )
    return (
        with_text(notes)
        .selectExpr("note_id", per_pattern)
        .selectExpr("note_id", "pattern_name", "posexplode(amounts) AS (place, amount)")
        .selectExpr("note_id", "pattern_name", "place + 1 AS match_no", "amount")
    )


def validate_notes(notes: DataFrame, date_layout: str = dates.ISO) -> DataFrame:
    """Return one row per note with its copy count and the validation status of its date, text and score."""
    score = "nanvl(wellbeing, NULL)" if "wellbeing" in notes.columns else "double(NULL)"
    statuses = with_date(notes, date_layout).selectExpr(
        "note_id",
        "user_id",
        "date",
        "date_status",
        "coalesce(note, '') = '' AS empty_note",
        f"""CASE WHEN {score} IS NULL THEN 'missing'
                 WHEN {score} BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE} THEN 'valid'
                 ELSE 'out_of_range' END AS score_status""",
    )
    copy_counts = statuses.groupBy(*statuses.columns).agg(
        F.expr("count(*) AS n_copies")
    )
    return copy_counts.select(
        "note_id",
        "user_id",
        "n_copies",
        "date",
        "date_status",
        "empty_note",
        "score_status",
    )


def malformed_notes(notes: DataFrame, date_layout: str = dates.ISO) -> DataFrame:
    """Return the rows whose date is present but cannot be parsed, with their raw values."""
    return (
        with_date(notes, date_layout).filter("date_status = 'malformed'").drop("date")
    )


def _compare_with_standard(
    texts: DataFrame, metric_exprs: Mapping[str, str]
) -> DataFrame:
    standard_exprs = (
        f"{matching.extract_metric('text', metric, DEFAULT_VOCABULARY)} AS standard_{metric}"
        for metric in METRICS
    )
    all_equal = " AND ".join(f"{metric} <=> standard_{metric}" for metric in METRICS)
    return (
        texts.selectExpr("*", *standard_exprs)
        .selectExpr(
            "*", *(f"{expr} AS {metric}" for metric, expr in metric_exprs.items())
        )
        .selectExpr("*", f"NOT ({all_equal}) AS differs")
    )
