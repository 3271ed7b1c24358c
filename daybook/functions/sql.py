"""Helpers for building Spark SQL expression strings.

Most tables here are wide, and every ``Column`` operator costs several JVM calls, so long
expression lists are built as strings and passed to Spark with one call per column.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.columns import Keys

CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def quote(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping it to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def trailing_frame(n_rows: int) -> str:
    """Return a window frame of ``n_rows`` rows ending at the current row."""
    return f"ROWS {n_rows - 1} PRECEDING"


def over(keys: Keys, frame: str = "", order: str = "date") -> str:
    """Build an OVER clause partitioned by ``keys`` and ordered by date by default."""
    partition = f"PARTITION BY {', '.join(f'`{key}`' for key in keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {order} {frame})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that emits one row per record. Each record maps column names to expressions."""
    structs = (
        ", ".join(f"{quote(name)}, {value}" for name, value in record.items())
        for record in records
    )
    return (
        f"inline(array({', '.join(f'named_struct({struct})' for struct in structs)}))"
    )


def let(body: str, **bindings: str) -> str:
    """Bind named expressions in ``body``, evaluating each once. The optimiser would inline aliases into lambdas."""
    for name, value in reversed(bindings.items()):
        # Indexing with [0] instead would make Spark recompute the nested expression's data type for every row.
        body = f"element_at(transform(array({value}), {name} -> {body}), 1)"
    return body


def is_finite(value: str) -> str:
    """Return SQL that tests for a finite number. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs({value}) < double('inf'))"
