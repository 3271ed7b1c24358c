"""Parquet tables with declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.columns import require_columns
from daybook.sources import storage

NOTE_CONTENT_DDL = (
    "note_date string, note string, wellbeing double, wellbeing_label string"
)

SCHEMAS = {
    "diary_notes": f"note_id bigint, user_id bigint, {NOTE_CONTENT_DDL}, received_at timestamp_ntz",
    "diary_files": "file_id bigint, user_id bigint, file_name string, csv_text string, uploaded_at timestamp_ntz",
    "note_edits": (
        "edit_id bigint, note_id bigint, user_id bigint, is_deleted boolean, "
        f"{NOTE_CONTENT_DDL}, edited_at timestamp_ntz"
    ),
    "user_goals": "goal_id bigint, user_id bigint, goal_name string, goal_value double, valid_from date",
    "wearable_readings": (
        "reading_id bigint, user_id bigint, device_id bigint, measured_at timestamp_ntz, "
        "steps int, heart_rate int, hrv_ms double, received_at timestamp_ntz"
    ),
    "intent_reviews": "review_id bigint, note_id bigint, intent string",
    "vocabulary_terms": "term_id bigint, pattern_name string, term_kind string, term string, factor double",
}
_OPTIONAL_COLUMNS = ("wellbeing", "wellbeing_label", "file_name")

# By default, Spark's scan splits are at least _MIN_SPLIT_BYTES, and pattern matching that much text takes
# seconds. _MIN_BYTES_PER_TASK is roughly the smallest input that justifies the overhead of a task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table stored at ``<data_dir>/<name>.parquet``."""
    return read_parquet_with_schema(spark, f"{data_dir}/{name}.parquet", name)


def read_parquet_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with an input table's schema. Only the rating and file name columns are optional."""
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    require_columns(
        spark.read.parquet(path),
        *(column for column in df.columns if column not in _OPTIONAL_COLUMNS),
    )
    return df


def read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the note log, repartitioned for text processing if needed."""
    return repartition_small_scan(read_table(spark, data_dir, "diary_notes"))


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV diaries, repartitioned for text processing if needed."""
    return repartition_small_scan(read_table(spark, data_dir, "diary_files"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a text scan that is too small to use the available cores. Large scans are returned unchanged."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= n_cores:
        return df
    total_bytes = sum(storage.get_file_size(spark, file) for file in files)
    n_partitions = min(n_cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > max(len(files), total_bytes // _MIN_SPLIT_BYTES)
        else df
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the table ``<folder>/<name>``, overwriting any previous run's output, and return its stored rows."""
    path = storage.reserve_output_path(df.sparkSession, folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients. Uses Arrow to avoid a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
