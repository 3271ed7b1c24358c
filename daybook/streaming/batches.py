"""Exactly-once writes of micro-batches to stored tables."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.functions.sql import exprs, quote
from daybook.sources.stored import AppendTable, UpsertTable


@dataclass(frozen=True)
class Period:
    """The span of a timestamp column in some rows. Without rows its ends are null."""

    column: str
    first: str | None
    last: str | None
    first_day: int | None
    last_day: int | None

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "Period":
        """Measure the span."""
        ends = (f"min({column})", f"max({column})")
        measures = [
            *(f"string({end})" for end in ends),
            *(f"unix_date(date({end}))" for end in ends),
        ]
        return cls(column, *rows.agg(*exprs(*measures)).first())

    @property
    def ends(self) -> list[str]:
        """SQL for the first and the last moment."""
        return [
            f"cast({quote(end) if end else 'NULL'} AS timestamp_ntz)"
            for end in (self.first, self.last)
        ]

    def rows_of(
        self, table: AppendTable, before: int, margin_hours: int = 0
    ) -> DataFrame:
        """The rows whose time lies within the span, widened by a margin. Other days' folders are not opened."""
        if self.first is None:
            return table.read(before, days=range(0))
        (first, last), margin, reach = (
            self.ends,
            f"INTERVAL {margin_hours:d} HOURS",
            math.ceil(margin_hours / 24),
        )
        rows = table.read(
            before, days=range(self.first_day - reach, self.last_day + reach + 1)
        )
        return rows.filter(
            f"{table.time} >= {first} - {margin} AND {table.time} <= {last} + {margin}"
        )


def store_updates(table: UpsertTable, updates: DataFrame, batch: int) -> DataFrame:
    """Write the output of a streaming aggregation, and return the stored rows.

    A replayed batch is still read to its end, because only that commits the aggregation's state.
    """
    if batch in table.batches():
        updates.write.format("noop").mode("overwrite").save()
    return table.write(updates, batch)


def append_new_rows(
    table: AppendTable, rows: DataFrame, batch: int, key: str, period: Period
) -> DataFrame:
    """Append the rows whose ``key`` the table lacks, each once, and return them.

    Copies of a row are equal in every column, so only stored rows from the batch's own ``period``
    can repeat it, however long ago the first copy came.
    """
    seen = period.rows_of(table, before=batch).select(key)
    return table.write(rows.distinct().join(seen, key, "left_anti"), batch)
