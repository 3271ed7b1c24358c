"""Test helpers for building small synthetic diaries and comparing results."""

import datetime as dt
import math
import uuid
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from daybook.columns import DAYS_DDL, METRICS
from daybook.sources import storage
from daybook.sources.tables import SCHEMAS, create_local_df

MONDAY = dt.date(2024, 1, 1)


def make_date(offset):
    return MONDAY + dt.timedelta(days=offset)


def make_timestamp(offset, hour=12, minute=0):
    return dt.datetime.combine(make_date(offset), dt.time(hour, minute))


def table(spark, name, rows):
    """Build a DataFrame for the named input table from dicts. Missing columns are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_df(
        spark, [[row.get(column) for column in columns] for row in rows], SCHEMAS[name]
    )


def write_tables(data_dir, rows_by_table):
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, ddl in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
        )
        pq.write_table(arrow_table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def note(note_id, offset, text, user_id=1, **overrides):
    """Build a note log row. ``received_at`` falls on the note's date unless overridden."""
    row = {
        "note_id": note_id,
        "user_id": user_id,
        "note_date": str(make_date(offset)),
        "note": text,
    }
    return row | {"received_at": make_timestamp(offset)} | overrides


def make_edit(edit_id, note_id, edited_on, offset=None, text=None, user_id=1):
    """Build an edit row that updates a note's date and text, or deletes the note if ``offset`` is None."""
    content = (
        {} if offset is None else {"note_date": str(make_date(offset)), "note": text}
    )
    row = {
        "edit_id": edit_id,
        "note_id": note_id,
        "user_id": user_id,
        "is_deleted": offset is None,
    }
    return row | {"edited_at": make_timestamp(edited_on)} | content


def make_upload(file_id, csv_text, user_id=1, uploaded_on=0):
    row = {
        "file_id": file_id,
        "user_id": user_id,
        "file_name": "diary.csv",
        "csv_text": csv_text,
    }
    return row | {"uploaded_at": make_timestamp(uploaded_on)}


def make_goal(goal_id, name, value, offset, user_id=1):
    return {
        "goal_id": goal_id,
        "user_id": user_id,
        "goal_name": name,
        "goal_value": value,
        "valid_from": make_date(offset),
    }


def make_notes_df(spark, *rows):
    return table(spark, "diary_notes", rows)


def make_diary_df(spark, *texts):
    """Build a notes DataFrame for one user, with one note per day starting on a Monday."""
    return make_notes_df(
        spark, *(note(offset, offset, text) for offset, text in enumerate(texts))
    )


def make_daily_df(spark, offsets=None, user_id=1, **series):
    """Build one user's daily metrics DataFrame from a list of values per metric. Omitted metrics are 0."""
    offsets = offsets or range(len(next(iter(series.values()))))
    rows = [
        (
            user_id,
            make_date(offset),
            1,
            *(series[metric][i] if metric in series else 0 for metric in METRICS),
        )
        for i, offset in enumerate(offsets)
    ]
    return create_local_df(spark, rows, DAYS_DDL)


def collect_column(df, column, order_by="date"):
    return [row[column] for row in df.orderBy(order_by).collect()]


@contextmanager
def setting(spark, key, value):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def count_shuffled_rows(spark, action):
    """Call ``action`` and return the number of shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        jvm_sc.clearJobGroup()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


class Stopped(Exception):
    """Raised to simulate an application crash in the middle of a job."""


def fail_before_commit(table_name):
    """A block in which a batch of the named table is written but never marked as finished."""
    original_touch = storage.touch

    def touch_or_fail(spark, path):
        if f"/{table_name}/_finished/" in path:
            raise Stopped(path)
        original_touch(spark, path)

    return mock.patch.object(storage, "touch", touch_or_fail)


def connect(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df, connection, sql):
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_same_rows(
        *(
            [row.values() for row in arrow_table.to_pylist()]
            for arrow_table in (actual_df.toArrow(), expected)
        )
    )
    return len(expected)


def _sort_key(row):
    non_numeric = [repr(value) for value in row if not isinstance(value, float | int)]
    numeric = [value for value in row if isinstance(value, float | int)]
    return non_numeric, [
        f"{value + 0.0:.7e}" if abs(value) % 1 else repr(int(value))
        for value in numeric
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
