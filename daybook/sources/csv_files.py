"""Readers and writers for folders of UTF-8 CSV files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.columns import require_columns
from daybook.functions import csv_text
from daybook.runtime import new_work_path
from daybook.sources import storage
from daybook.sources.tables import SCHEMAS, create_local_df

# Follow RFC 4180. By default, Spark escapes with a backslash and trims fields on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BINARY_FILE_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UPLOADED_AT = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)(?:\.|_[^=/]*(?:/|$))")


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each CSV file under a folder as one row with the ``diary_files`` schema.

    ``file_id`` is a hash of the path and the content, so it is stable between runs and changes
    when a file is corrected. A file under a folder named ``user_id=<n>`` belongs to that user.
    Any other file gets a synthetic ``user_id`` hashed from its path.
    """
    files = spark.read.format("binaryFile").options(**_BINARY_FILE_OPTIONS).load(folder)
    return _to_upload_schema(files).unionByName(
        _read_skipped_files(_list_skipped_files(spark, folder))
    )


def read_upload_stream(spark: SparkSession, folder: str, staging_dir: str) -> DataFrame:
    """Stream the rows of ``read_upload_folder``. Spark reads each path once, so corrected files need a new name.

    Files that Spark skips are ingested through ``staging_dir``; see ``stage_skipped_uploads``.
    """
    stage_skipped_uploads(spark, folder, staging_dir)
    files = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_DDL)
        .options(**_BINARY_FILE_OPTIONS)
        .load(folder)
    )
    return _to_upload_schema(files).unionByName(
        spark.readStream.schema(SCHEMAS["diary_files"]).parquet(staging_dir)
    )


def stage_skipped_uploads(spark: SparkSession, folder: str, staging_dir: str) -> None:
    """Append skipped files to ``staging_dir`` unless already staged. Call periodically while the stream runs."""
    skipped = _list_skipped_files(spark, folder)
    if not storage.list_names(spark, staging_dir):
        _read_skipped_files(skipped).write.mode("append").parquet(staging_dir)
        return
    staged = spark.read.schema(SCHEMAS["diary_files"]).parquet(staging_dir)
    changed = skipped.join(
        staged,
        F.expr(f"path = file_name AND {_UPLOADED_AT} = uploaded_at"),
        "left_anti",
    )
    if not changed.isEmpty():
        _read_skipped_files(changed).join(staged, "file_id", "left_anti").write.mode(
            "append"
        ).parquet(staging_dir)


def read_note_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a note log from trusted CSV files that share a header with ``date`` and ``note``.

    Without a ``user_id`` column, all notes are assigned to user 0. In the optional ``wellbeing``
    column, numeric values are scores and other values are labels. Unlike ``read_upload_folder``, this
    reads record by record, so files may be of any size. If no note has a line break, disable
    ``multi_line`` so Spark can split large files. Short records are padded with nulls. A record with
    extra fields fails the job, since part of its note would be lost.
    """
    options = _CSV_OPTIONS | {
        "multiLine": multi_line,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": "_misfit",
    }
    header_df = spark.read.options(**options).csv(path)
    require_columns(header_df, "date", "note")
    has_no_extra_fields = f"_misfit IS NULL OR size({csv_text.fields('_misfit')}) <= {len(header_df.columns)}"
    # Reference every column to prevent column pruning, which would bypass Spark's field count check.
    error_message = (
        "concat('a record has more fields than the header: ', to_json(struct(*)))"
    )
    raw = spark.read.options(**options).csv(
        path, f"{header_df.schema.toDDL()}, _misfit string"
    )
    raw = raw.selectExpr(
        "*", f"if({has_no_extra_fields}, true, raise_error({error_message})) AS _fits"
    ).filter("_fits")
    rating = "wellbeing" if "wellbeing" in raw.columns else "string(NULL)"
    return raw.selectExpr(
        *(["bigint(note_id) AS note_id"] if "note_id" in raw.columns else []),
        "bigint(user_id) AS user_id" if "user_id" in raw.columns else "0L AS user_id",
        "date AS note_date",
        "note",
        f"nanvl(try_cast({rating} AS double), NULL) AS wellbeing",
        f"if(try_cast({rating} AS double) IS NULL, {rating}, NULL) AS wellbeing_label",
    )


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write CSV files with headers to ``<folder>/<name>``, overwriting any previous export, and return the path."""
    path = storage.reserve_output_path(df.sparkSession, folder, name)
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with no multiline fields, failing if a header or value does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, enforceSchema=False, mode="FAILFAST")
    )


def _list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the empty and hidden CSV files, which Spark's readers skip."""
    root = storage.qualify_path(spark, folder)
    skipped = [
        (path, size, modified)
        for path, size, modified in storage.list_files(spark, folder)
        if path.lower().endswith(".csv")
        and (size == 0 or _HIDDEN_PATH_PATTERN.search(path.removeprefix(f"{root}/")))
    ]
    skipped_df = create_local_df(
        spark, skipped, "path string, length bigint, modified bigint"
    )
    return skipped_df.selectExpr(
        "path", "length", "timestamp_millis(modified) AS modificationTime"
    )


def _read_skipped_files(skipped: DataFrame) -> DataFrame:
    """Read skipped files as uploads. Spark ignores names starting with ``.`` or ``_``, so those are copied first."""
    spark = skipped.sparkSession
    with_copy_id = skipped.withColumn("copy", F.xxhash64("path"))
    copy_dir = new_work_path(spark, "hidden-uploads")
    hidden_files = with_copy_id.filter("length > 0").select("path", "copy").collect()
    if not hidden_files:
        return _to_upload_schema(
            skipped.withColumn("content", F.lit(None).cast("binary"))
        )
    for path, copy_id in hidden_files:
        storage.copy(spark, path, f"{copy_dir}/copy={copy_id}/diary.csv")
    contents = spark.read.format("binaryFile").load(copy_dir).select("copy", "content")
    return _to_upload_schema(with_copy_id.join(contents, "copy", "left"))


def _to_upload_schema(files: DataFrame) -> DataFrame:
    path_user_id = "try_cast(nullif(regexp_extract(path, '/user_id=(-?[0-9]+)/', 1), '') AS bigint)"
    return files.selectExpr(
        "xxhash64(path, content) AS file_id",
        f"coalesce({path_user_id}, xxhash64(path)) AS user_id",
        "path AS file_name",
        "string(content) AS csv_text",
        f"{_UPLOADED_AT} AS uploaded_at",
    )
