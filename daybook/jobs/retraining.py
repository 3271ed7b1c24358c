"""Retrain the linear wellbeing model monthly on point-in-time data and store every model version."""

import datetime as dt
import math
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from daybook.columns import FEATURES, METRICS, USER_KEYS, USER_DAY_KEYS
from daybook.functions.sql import exprs, over
from daybook.models import dataset, linear
from daybook.models.dataset import SCORE
from daybook.models.linear import LinearModel
from daybook.operators import daily
from daybook.operators.extractors import STRICT, Extractor
from daybook.runtime import checkpoint, get_parallelism
from daybook.sources.stored import UpsertTable
from daybook.sources.tables import create_local_df, write_table

MIN_TRAINING_DAYS = 100

_VERSION_DDL = "month_start date, n_train bigint, is_final boolean, intercept double, coefficients array<double>"
# Daily rows are replicated once per month, so a long backfill is split into several passes.
_MONTHS_IN_A_PASS = 24
# Rows are replicated after the shuffle, so adaptive query execution cannot size the tasks that sort them.
_COPIES_PER_TASK = 500_000
_EPOCH = dt.date(1970, 1, 1)


class MonthlyModelStore:
    """Stores one model per calendar month in ``versions``, which keeps the table small enough to collect.

    Each model is trained on notes both dated and received before its month. Once a later note has arrived, the
    version is final and reruns never refit or rewrite it. Only scored days with finite features are used.
    """

    def __init__(
        self, spark: SparkSession, folder: str, extractor: Extractor = STRICT
    ) -> None:
        self.versions = UpsertTable(
            spark, f"{folder}/versions", _VERSION_DDL, ["month_start"]
        )
        self._spark = spark
        self._folder = folder
        self._extractor = extractor

    def retrain(self, notes: DataFrame) -> DataFrame:
        """Fit the months that have scored days and no final version; write ``predictions`` and monthly ``scores``.

        Each model is evaluated on its own month's days, computed from the full log. ``previous_rmse`` is the
        previous version's error on those days. A month with too few training days has no model and a null RMSE.
        """
        arrivals = checkpoint(self._arrivals(notes))
        versions_by_month = {
            row.month_start: row for row in self.versions.read().collect()
        }
        final_months = {
            month for month, row in versions_by_month.items() if row.is_final
        }
        scored_months_sql = (
            f"collect_set(trunc(date, 'month')) FILTER (WHERE {SCORE} IS NOT NULL)"
        )
        last_received, n_arrivals, scored_months = arrivals.agg(
            *exprs("max(last_received)", "count(*)", scored_months_sql)
        ).first()
        n_replicated_rows = n_arrivals * min(
            len(set(scored_months) - final_months), _MONTHS_IN_A_PASS
        )
        n_partitions = max(
            get_parallelism(self._spark),
            math.ceil(n_replicated_rows / _COPIES_PER_TASK),
        )

        # Unlike a checkpoint, persist() preserves partitioning, so the training and test sets share one shuffle.
        day_versions = _build_day_versions(
            arrivals.repartition(n_partitions, *USER_KEYS)
        ).persist(StorageLevel.DISK_ONLY)
        try:
            days = _build_scored_days(day_versions.filter("until IS NULL"))
            test_days = checkpoint(
                days.withColumn("month_start", F.trunc("date", "month"))
            )
            months = sorted(
                row.month_start
                for row in test_days.select("month_start").distinct().collect()
            )
            if pending_months := [
                month for month in months if month not in final_months
            ]:
                new_versions = create_local_df(
                    self._spark,
                    _fit_monthly_models(day_versions, pending_months, last_received),
                    _VERSION_DDL,
                )
                upserted = self.versions.write(new_versions, self.versions.next_batch())
                versions_by_month |= {
                    row.month_start: row for row in upserted.collect()
                }
        finally:
            day_versions.unpersist()

        predicted = self._predictions(
            test_days.coalesce(get_parallelism(self._spark)),
            [versions_by_month[month] for month in months],
        )
        predictions = write_table(predicted, self._folder, "predictions")
        scores = predictions.groupBy("month_start", "n_train").agg(
            *exprs(
                "count(*) AS n_test",
                f"avg({SCORE}) AS mean_wellbeing",
                "avg(predicted) AS mean_predicted",
                f"sqrt(avg(pow({SCORE} - predicted, 2))) AS rmse",
                f"sqrt(avg(pow({SCORE} - previously_predicted, 2))) AS previous_rmse",
            )
        )
        return write_table(scores, self._folder, "scores")

    def model_of(self, month_start: dt.date) -> LinearModel | None:
        """Return the stored model for a month, or None if there is none."""
        row = (
            self.versions.read()
            .filter(F.col("month_start") == month_start)
            .dropna()
            .first()
        )
        return row and LinearModel(FEATURES, row.intercept, tuple(row.coefficients))

    def _arrivals(self, notes: DataFrame) -> DataFrame:
        """Merge each day's notes into one per availability month (``became_known``), keeping the latest score."""
        parsed = self._extractor.parse(notes)
        return daily.aggregate_by_day(
            parsed.selectExpr(
                "*",
                "unix_date(trunc(greatest(date, date(received_at)), 'month')) AS became_known",
            ),
            (*USER_KEYS, "became_known"),
            *(f"{daily.daily_metric_sql(metric)} AS {metric}" for metric in METRICS),
            f"{daily.daily_rating_sql(SCORE)} AS {SCORE}",
            f"max(note_id) FILTER (WHERE {daily.RATING_PRESENT_SQL[SCORE]}) AS note_id",
            "max(date(received_at)) AS last_received",
        )

    def _predictions(self, test_days: DataFrame, versions: Sequence[Row]) -> DataFrame:
        weights = [
            None,
            *(
                row.coefficients and [row.intercept, *row.coefficients]
                for row in versions
            ),
        ]
        model_rows = [
            (row.month_start, row.n_train, *pair)
            for row, pair in zip(versions, pairwise(weights), strict=True)
        ]
        ddl = (
            "month_start date, n_train bigint, earlier array<double>, own array<double>"
        )
        models = create_local_df(self._spark, model_rows, ddl)
        prediction_template = " + ".join(
            f"{{0}}[{index}] * {name}" for index, name in enumerate(("1", *FEATURES))
        )
        return test_days.join(F.broadcast(models), "month_start").selectExpr(
            *USER_DAY_KEYS,
            "month_start",
            "n_train",
            SCORE,
            f"{prediction_template.format('own')} AS predicted",
            f"{prediction_template.format('earlier')} AS previously_predicted",
        )


def _build_scored_days(
    rated_days: DataFrame, keys: Sequence[str] = USER_KEYS
) -> DataFrame:
    days = dataset.build_model_dataset(rated_days, keys)
    return days.filter(
        f"{SCORE} IS NOT NULL AND {dataset.first_non_finite_sql()} IS NULL"
    ).select(*keys, "date", *FEATURES, SCORE)


def _build_day_versions(arrivals: DataFrame) -> DataFrame:
    """Return a version of each day per month that updated it, valid from ``since`` to ``until`` (null if current)."""
    forward_window = over(
        USER_DAY_KEYS,
        "ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING",
        order="became_known",
    )
    versioned_arrivals = (
        arrivals.selectExpr(
            "*", f"collect_list(became_known) {forward_window} AS additions"
        )
        .selectExpr("*", "posexplode(additions) AS (place, since)")
        .selectExpr("*", "get(additions, place + 1) AS until")
    )
    return daily.rollup_with_ratings(versioned_arrivals, (*USER_KEYS, "since", "until"))


def _get_days_as_of(day_versions: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Return a snapshot of the logged days as known before each cutoff, with the cutoff in ``month_no``."""
    is_visible = "start > since AND (until IS NULL OR start <= until)"
    matching_cutoffs_sql = (
        f"filter(array({', '.join(map(str, cutoffs))}), start -> {is_visible})"
    )
    return day_versions.selectExpr("*", f"explode({matching_cutoffs_sql}) AS month_no")


def _fit_monthly_models(
    day_versions: DataFrame, months: Sequence[dt.date], last_received: dt.date
) -> Iterator[tuple]:
    """Fit each month and yield its ``_VERSION_DDL`` row. ``last_received`` is the latest note's arrival date."""
    for month_batch in batched(months, _MONTHS_IN_A_PASS):
        cutoffs = [(month - _EPOCH).days for month in month_batch]
        training_days = _build_scored_days(
            _get_days_as_of(day_versions, cutoffs), (*USER_KEYS, "month_no")
        )
        summaries = linear.summarize(training_days, FEATURES, SCORE, part="month_no")
        for month, cutoff in zip(month_batch, cutoffs, strict=True):
            n_train = summaries[cutoff].n_rows if cutoff in summaries else 0
            model = (
                LinearModel.solve(summaries[cutoff], FEATURES)
                if n_train >= MIN_TRAINING_DAYS
                else None
            )
            yield month, n_train, last_received >= month, model and model.intercept, model and model.coefficients
