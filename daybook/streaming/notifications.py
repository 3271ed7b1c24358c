"""Streaming jobs that emit deduplicated user alerts and notifications.

Batches must arrive in ``received_at`` order. Rows within a batch or with equal timestamps may be in any order.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.columns import USER_KEYS, USER_DAY_KEYS
from daybook.functions.sql import exprs
from daybook.operators import alerts, daily
from daybook.operators.goals import with_goals
from daybook.runtime import cached, checkpoint
from daybook.sources.deliveries import DEFAULT_NUM_BATCHES
from daybook.sources.stored import AppendTable, UpsertTable
from daybook.streaming.batches import Period, append_new_rows
from daybook.streaming.job import StreamJob

_ONE_DAY = dt.timedelta(days=1)
_EPOCH = dt.date(1970, 1, 1)


class CoffeeAlerts(StreamJob):
    """Records in ``alerts`` the first note at which a user's daily coffee total exceeds their limit.

    Each user-day has at most one alert, which is replaced only by a note with the same timestamp and a smaller ID.
    ``totals`` holds each day's cup count before its last batch, before that batch's ``newest`` timestamp, and now.
    """

    needs_arrival_order = True

    def __init__(
        self, spark: SparkSession, folder: str, goals: DataFrame, **settings
    ) -> None:
        super().__init__(spark, folder, **settings)
        note_ddl = (
            "user_id bigint, date date, note_id bigint, received_at timestamp_ntz"
        )
        self.coffees = AppendTable(
            spark, f"{folder}/coffees", f"{note_ddl}, coffee_cups double", "received_at"
        )
        total_ddl = "user_id bigint, date date, cups_before double, cups_earlier double, cups double, newest timestamp_ntz"
        self.totals = UpsertTable(
            spark, f"{folder}/totals", total_ddl, USER_DAY_KEYS, time="date"
        )
        alert_ddl = f"{note_ddl}, cups_so_far double, coffee_limit double"
        self.alerts = UpsertTable(spark, f"{folder}/alerts", alert_ddl, USER_DAY_KEYS)
        self._goals = goals

    def prepare(self, notes: DataFrame) -> DataFrame:
        return self.extractor.parse(notes).select(
            *USER_DAY_KEYS, "note_id", "received_at", "coffee_cups"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.filter("date IS NOT NULL AND coffee_cups > 0")) as coffees:
            new_notes = append_new_rows(
                self.coffees,
                coffees,
                batch_id,
                "note_id",
                Period.of(coffees, "received_at"),
            )
        period = Period.of(new_notes, "received_at")
        start, end = period.ends
        previous_totals = self.totals.lookup(
            new_notes.select(*USER_DAY_KEYS).distinct(), before=batch_id
        )
        # Notes with equal timestamps can span a batch boundary, so reprocess the stored ones with the new ones.
        boundary_totals = previous_totals.filter(f"newest = {start}")
        tied_notes = period.rows_of(self.coffees, before=batch_id).filter(
            f"received_at = {start}"
        )
        notes = checkpoint(
            new_notes.unionByName(
                tied_notes.join(boundary_totals, list(USER_DAY_KEYS), "left_semi")
            )
        )
        agg_exprs = (
            "sum(coffee_cups) AS added",
            f"sum(if(received_at < {end}, coffee_cups, 0)) AS added_earlier",
        )
        totals = (
            daily.aggregate_by_day(notes, USER_KEYS, *agg_exprs)
            .join(previous_totals, list(USER_DAY_KEYS), "left")
            .withColumn(
                "cups_before",
                F.expr(f"coalesce(if(newest = {start}, cups_earlier, cups), 0)"),
            )
            .withColumns(
                {
                    "cups": F.expr("cups_before + added"),
                    "cups_earlier": F.expr("cups_before + added_earlier"),
                }
            )
            .withColumn("newest", F.expr(end))
        )
        days = with_goals(
            self.totals.write(totals, batch_id), self._goals, ["coffee_cups"]
        ).selectExpr(
            *USER_DAY_KEYS,
            "cups_before",
            f"{self.limits.personal().sql('coffee_cups')} AS coffee_limit",
        )
        self.alerts.write(alerts.first_over_limit(notes, days), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class WarningNotificationStream(StreamJob):
    """Appends newly triggered warnings from each user's nightly check to ``notifications``.

    A day is checked once a note arrives on a later day, or when ``check_through`` is called.
    Until then its notes are buffered in ``arrivals``. Per-user state is limited to the latest
    13 days, stored in ``known``. Both ``known`` and ``notifications`` use the ordinal of the
    last date covered as the batch ID.
    """

    needs_arrival_order = True

    def __init__(self, spark: SparkSession, folder: str, **settings) -> None:
        super().__init__(spark, folder, **settings)
        day_ddl = "date date, " + ", ".join(
            f"{metric} double" for metric in alerts.WARNING_METRICS
        )
        notification_ddl = (
            "user_id bigint, notified_on date, rule_name string, last_date date"
        )
        arrival_ddl = f"user_id bigint, received_on date, {day_ddl}"
        self.arrivals = AppendTable(
            spark, f"{folder}/arrivals", arrival_ddl, "received_on"
        )
        self.known = UpsertTable(
            spark,
            f"{folder}/known",
            f"user_id bigint, days array<struct<{day_ddl}>>",
            USER_KEYS,
        )
        self.notifications = AppendTable(
            spark, f"{folder}/notifications", notification_ddl
        )

    def prepare(self, notes: DataFrame) -> DataFrame:
        return notes.select("user_id", "note_date", "note", "received_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Assign late records from an already checked day to the first unprocessed day.
        received_on = f"greatest(date(received_at), DATE '{_first_unprocessed_date(self.known)}') AS received_on"
        rollup = daily.rollup(
            self.extractor.parse(batch_df.selectExpr("*", received_on)),
            (*USER_KEYS, "received_on"),
        )
        latest_date = _latest_arrival_date(self.arrivals.write(rollup, batch_id))
        if latest_date and latest_date > dt.date.min:
            self.check_through(latest_date - _ONE_DAY)

    def check_through(self, end_date: dt.date) -> None:
        """Run pending nightly checks up to and including ``end_date``. Call this between runs of the stream."""
        start_date = _first_unprocessed_date(self.known)
        if end_date < start_date:
            return
        arrivals = self.arrivals.read(
            days=range((start_date - _EPOCH).days, (end_date - _EPOCH).days + 1)
        )
        pending = arrivals.filter(
            f"received_on >= DATE '{start_date}' AND received_on <= DATE '{end_date}'"
        )
        history = self.known.lookup(pending.select("user_id").distinct()).selectExpr(
            "user_id",
            f"date_sub(DATE '{start_date}', 1) AS received_on",
            "inline(days)",
        )
        snapshots = checkpoint(
            alerts.build_nightly_snapshots(pending.unionByName(history))
        )
        unsent = f"notified_on >= DATE '{_first_unprocessed_date(self.notifications)}'"
        self.notifications.write(
            alerts.detect_new_warnings(snapshots, self.limits).filter(unsent),
            end_date.toordinal(),
        )
        self.known.write(
            snapshots.filter("checked_on = last_night"), end_date.toordinal()
        )

    def backfill(
        self, data_dir: str, n_deliveries: int = DEFAULT_NUM_BATCHES
    ) -> DataFrame:
        """Run the backfill, then check the final day too, since the input is bounded."""
        super().backfill(data_dir, n_deliveries)
        if latest_date := _latest_arrival_date(self.arrivals.read()):
            self.check_through(latest_date)
        return self.result()

    def result(self) -> DataFrame:
        return self.notifications.read()


def _first_unprocessed_date(table: AppendTable) -> dt.date:
    return dt.date.fromordinal(max(table.next_batch(), 1))


def _latest_arrival_date(arrivals: DataFrame) -> dt.date | None:
    return arrivals.agg(*exprs("max(received_on)")).first()[0]
