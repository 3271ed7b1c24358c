"""Per-user summary rows that let incremental jobs avoid scanning each user's full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.columns import ROLLING_WINDOW_DAYS, USER_KEYS
from daybook.functions.sql import exprs
from daybook.limits import Limits
from daybook.operators import daily
from daybook.operators.insights import REPORT_DAYS
from daybook.runtime import checkpoint
from daybook.sources.stored import UpsertTable

# The report window, plus the rolling-window lookback for its first day.
RECENT_DAYS = REPORT_DAYS + ROLLING_WINDOW_DAYS - 1

# A large batch rewrites much of the table, so compact often to keep old row versions from accumulating.
_COMPACT_AFTER_BATCHES = 4
_CALENDAR_DATES_SQL = "transform(calendar, code -> date_from_unix_date(code >> 1))"


class DiarySummaryStore:
    """Per-user summary of the ``days`` table: the latest rows (``newest``) and all logged dates (``calendar``).

    ``calendar`` encodes each logged day as an integer: twice its days since the Unix epoch, plus 1 if it counts
    toward a streak. This is enough to compute diary lengths and streaks however late a note arrives, and to
    identify the few older rows a job may still need. Call ``update`` for every batch of ``days``, in order.
    """

    def __init__(self, days: UpsertTable, path: str, limits: Limits) -> None:
        self._days, self._limits = days, limits
        self._row = days.schema[
            days.schema.names.index("date") : days.schema.names.index("removed")
        ]
        ddl = f"user_id bigint, calendar array<int>, newest array<{self._row.simpleString()}>"
        self.table = UpsertTable(days.spark, path, ddl, USER_KEYS)

    def update(self, batch_id: int) -> DataFrame:
        """Merge a batch of changed days and return the updated summaries of the affected users."""
        changed_days = self._days.read_batch(batch_id)
        row_sql = f"struct({', '.join(self._row.names)})"
        day_code_sql = f"2 * unix_date(date) + int(exercise_min >= {self._limits.sql('exercise_min')})"
        changes_by_user = changed_days.groupBy("user_id").agg(
            *exprs(
                "collect_list(date) AS touched",
                f"collect_list({day_code_sql}) FILTER (WHERE NOT removed) AS new_codes",
                f"collect_list({row_sql}) FILTER (WHERE NOT removed) AS new_rows",
            )
        )
        stale_codes_sql = "flatten(transform(touched, day -> array(2 * unix_date(day), 2 * unix_date(day) + 1)))"
        merged_rows_sql = "filter(coalesce(newest, array()), day -> NOT array_contains(touched, day.date)) || new_rows"
        merged = changes_by_user.join(
            self.table.lookup(changed_days, before=batch_id), "user_id", "left"
        ).selectExpr(
            "user_id",
            f"sort_array(array_except(coalesce(calendar, array()), {stale_codes_sql}) || new_codes) AS calendar",
            f"{_newest(merged_rows_sql)} AS newest",
        )
        if not changed_days.filter("removed").isEmpty():
            missing_dates_sql = f"array_except({_array_tail(_CALENDAR_DATES_SQL, RECENT_DAYS)}, newest.date) AS missing"
            merged = checkpoint(merged.selectExpr("*", missing_dates_sql))
            incomplete = merged.filter("size(missing) > 0")
            backfill_rows = self._stored_rows(incomplete, "missing", batch_id + 1)
            backfill_by_user = backfill_rows.groupBy("user_id").agg(
                F.expr(f"collect_list({row_sql}) AS older")
            )
            backfilled = incomplete.join(
                backfill_by_user, "user_id", "left"
            ).withColumn("newest", F.expr(_newest("nvl(older, array()) || newest")))
            merged = merged.filter("size(missing) = 0").unionByName(
                backfilled.drop("older")
            )
        summaries = self.table.write(
            merged.selectExpr("*", "size(calendar) = 0 AS removed"), batch_id
        )
        self.table.compact(_COMPACT_AFTER_BATCHES)
        return summaries

    def newest_features(self, summaries: DataFrame) -> DataFrame:
        """Return daily features for each user's report window, with their all-time ``best_streak``."""
        flags_sql = (
            "array_join(transform(calendar, code -> string(code & 1)), '') AS flags"
        )
        with_streaks = summaries.selectExpr("*", flags_sql).selectExpr(
            "user_id",
            "newest",
            "size(calendar) - size(newest) AS n_before",
            "length(substring_index(left(flags, size(calendar) - size(newest)), '0', -1)) AS streak_before",
            "bigint(array_max(transform(split(flags, '0'), run -> length(run)))) AS best_streak",
        )
        features = daily.add_features(
            with_streaks.selectExpr("* EXCEPT (newest)", "inline(newest)"),
            limits=self._limits,
        )
        streak_adjusted = daily.continue_streak(features, "streak_before")
        reindexed = streak_adjusted.withColumn(
            "day_index", F.expr("day_index + n_before")
        )
        return daily.last_n_days(reindexed, REPORT_DAYS)

    def reached_by(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return each user's pre-batch rows from their earliest date in ``changes`` on, plus the rolling lookback.

        The ``days`` table is read only for changes before a user's latest week, and only for the required periods.
        """
        earliest_changes = changes.groupBy("user_id").agg(
            F.min("date").alias("earliest")
        )
        n_affected_sql = f"size(filter({_CALENDAR_DATES_SQL}, day -> day >= earliest))"
        summaries = self.table.lookup(changes, before=batch_id).join(
            earliest_changes, "user_id"
        )
        dates_sql = _array_tail(
            _CALENDAR_DATES_SQL, f"{n_affected_sql} + {ROLLING_WINDOW_DAYS - 1}"
        )
        required_dates = checkpoint(
            summaries.selectExpr("user_id", "newest", f"{dates_sql} AS dates")
        )
        recent_rows = required_dates.selectExpr(
            "user_id", "inline(filter(newest, day -> day.date >= dates[0]))"
        )
        return recent_rows.unionByName(
            self._stored_rows(
                required_dates, "array_except(dates, newest.date)", batch_id
            )
        )

    def _stored_rows(
        self, summaries: DataFrame, dates_sql: str, before: int
    ) -> DataFrame:
        return self._days.lookup(
            summaries.selectExpr("user_id", f"explode({dates_sql}) AS date"), before
        )


def _newest(rows_sql: str) -> str:
    """Return SQL for the latest ``RECENT_DAYS`` rows of an array, sorted by date."""
    return _array_tail(f"sort_array({rows_sql})", RECENT_DAYS)


def _array_tail(array_sql: str, count: int | str) -> str:
    """Return SQL for the last ``count`` elements of an array, or the whole array if it is shorter."""
    return f"reverse(slice(reverse({array_sql}), 1, {count}))"
