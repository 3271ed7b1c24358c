"""Changepoint detection for level shifts in a user's sleep, steps, water intake or screen time."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.columns import EVERYDAY_METRICS, USER_KEYS, Keys
from daybook.functions.sql import exprs, explode_records, quote
from daybook.models.numerics import find_optimal_changepoints

MIN_PHASE_DAYS = 7


def detect_habit_phases(
    days_df: DataFrame, keys: Keys = USER_KEYS, min_phase_days: int = MIN_PHASE_DAYS
) -> DataFrame:
    """Return one row per diary, everyday metric and phase, with its date range, ``n_days`` and mean ``level``.

    A series is a metric's finite positive values in date order; zeros mean not reported, and gaps are ignored.
    It is split into phases of at least ``min_phase_days`` values, minimising the squared deviations from each
    phase's mean plus a penalty per changepoint of twice the series' variance times the log of its length.
    A constant or short series has one phase, and an empty one has none. Each task processes one series at a
    time, whose size is bounded by the number of calendar days.
    """
    if min_phase_days < 1:
        raise ValueError("a phase must have at least 1 value")

    def find_phase_bounds(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_optimal_changepoints(series.values.to_numpy(), min_phase_days)
                for series in batch
            ],
            pa.list_(pa.int32()),
        )

    is_valid_template = "{0} > 0 AND {0} < double('inf')"
    series_template = f"sort_array(collect_list(struct(date, {{0}} AS value)) FILTER (WHERE {is_valid_template})) AS {{0}}"
    series_df = (
        days_df.groupBy(*keys)
        .agg(*exprs(*map(series_template.format, EVERYDAY_METRICS)))
        .selectExpr(
            *keys,
            explode_records(
                {"metric": quote(name), "series": name} for name in EVERYDAY_METRICS
            ),
        )
        .filter("size(series) > 0")
        .withColumn(
            "bounds", F.arrow_udf(find_phase_bounds, "array<int>")("series.value")
        )
    )
    phases_sql = "transform(slice(bounds, 2, size(bounds)), (stop, n) -> slice(series, bounds[n] + 1, stop - bounds[n]))"
    return series_df.selectExpr(
        *keys, "metric", f"posexplode({phases_sql}) AS (place, phase)"
    ).selectExpr(
        *keys,
        "metric",
        "place + 1 AS phase_no",
        "array_min(phase.date) AS start_date",
        "array_max(phase.date) AS end_date",
        "bigint(size(phase)) AS n_days",
        "aggregate(phase.value, 0D, (total, value) -> total + value) / size(phase) AS level",
    )
