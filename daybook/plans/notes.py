"""Note-level queries: validation, metric extraction and extraction quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.columns import METRICS
from daybook.functions.text import normalize
from daybook.jobs import note_log
from daybook.operators import audit, notes, repair, tolerant
from daybook.operators.terms import load_vocabulary
from daybook.runtime import new_work_path
from daybook.sources.tables import read_notes, read_table

_PARSED_COLUMNS = ("note_id", "user_id", "date", *METRICS)


def validate_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each note's date, text and score, and quarantine notes with malformed dates."""
    return note_log.validate(
        read_table(spark, data_dir, "diary_notes"), new_work_path(spark, "validation")
    )


def date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each malformed date so that quarantined notes can be recovered."""
    return repair.repair_dates(read_table(spark, data_dir, "diary_notes"))


def normalize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize note text for pattern matching, with and without Thai combining marks."""
    return read_notes(spark, data_dir).select(
        "note_id",
        normalize(F.col("note")).alias("norm_text"),
        normalize(F.col("note"), keep_thai_marks=False).alias("markless_text"),
    )


def metric_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every amount matched by a pattern, for tracing a value back to its source."""
    return notes.metric_mentions(read_notes(spark, data_dir))


def parse_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and eight metrics from each row of the note log."""
    return notes.parse_notes(read_notes(spark, data_dir)).select(*_PARSED_COLUMNS)


def parse_notes_markless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metrics without Thai combining marks and flag notes whose results differ."""
    return notes.compare_markless(read_notes(spark, data_dir)).select(
        *_PARSED_COLUMNS, "differs"
    )


def custom_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metrics with the extra synonyms and units in ``vocabulary_terms`` and flag changed results."""
    vocabulary = load_vocabulary(read_table(spark, data_dir, "vocabulary_terms"))
    return notes.compare_vocabulary(read_notes(spark, data_dir), vocabulary).select(
        *_PARSED_COLUMNS, "differs"
    )


def slang_tolerant_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metrics from each note, handling slang, typos, negation and free word order."""
    vocabulary = load_vocabulary(read_table(spark, data_dir, "vocabulary_terms"))
    return tolerant.extract_tolerant_metrics(read_notes(spark, data_dir), vocabulary)


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often notes contain a habit keyword but yield no value, by script and metric."""
    return audit.extraction_coverage(read_notes(spark, data_dir))


def vocabulary_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words adjacent to unmatched numbers as candidates for new synonyms and units."""
    return audit.vocabulary_candidates(read_notes(spark, data_dir))


def cross_topic_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts likely attributed to the wrong metric, such as a water amount parsed as exercise."""
    return audit.cross_topic_numbers(read_notes(spark, data_dir))


def misspelled_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of the English keywords, which extraction silently misses."""
    return audit.misspelled_keywords(read_notes(spark, data_dir))


def approx_unparsed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in notes with no extracted metrics."""
    return audit.frequent_unparsed_words(read_notes(spark, data_dir))


def extraction_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to 50 notes per script and parse outcome for manual review."""
    return audit.sample_for_review(read_notes(spark, data_dir))


def repeated_note_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose totals are inflated by duplicate notes, whether redelivered or saved again."""
    return audit.duplicate_note_inflation(
        notes.parse_notes(read_notes(spark, data_dir))
    )
