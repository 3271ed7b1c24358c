"""Split a stored table into batches by arrival time to backfill an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.sql import exprs, quote
from daybook.sources.tables import read_table, repartition_small_scan

DEFAULT_NUM_BATCHES = 3

ARRIVAL_TIME_COLUMNS = {
    "diary_notes": "received_at",
    "diary_files": "uploaded_at",
    "note_edits": "edited_at",
    "wearable_readings": "received_at",
}
_TEXT_TABLES = ("diary_notes", "diary_files", "note_edits")


def split_by_arrival_time(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split an input table into up to ``n_batches`` consecutive arrival time ranges with similar row counts.

    Rows with the same arrival time stay in one batch. The range filters are pushed down to the Parquet scan.
    """
    df, arrival_column = read_table(spark, data_dir, name), ARRIVAL_TIME_COLUMNS[name]
    fractions = ", ".join(f"{i / n_batches}D" for i in range(1, n_batches + 1))
    quantiles = df.agg(
        *exprs(
            f"cast(percentile_approx({arrival_column}, array({fractions}), 100) AS array<string>)"
        )
    ).first()[0]
    boundaries = [
        f"TIMESTAMP_NTZ {quote(quantile)}"
        for quantile in dict.fromkeys(quantiles or [])
    ][:-1]
    predicates = (
        " AND ".join(
            [
                f"{arrival_column} > {start}" if start else "true",
                f"{arrival_column} <= {end}" if end else "true",
            ]
        )
        for start, end in pairwise([None, *boundaries, None])
    )
    if name in _TEXT_TABLES:
        df = repartition_small_scan(df)
    return [df.filter(predicate) for predicate in predicates]
