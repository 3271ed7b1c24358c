"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybook.sources.tables import create_local_df

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 ...",
    "  Leading and trailing  \n",
    "no\xa0break em\x85next\x1cfile\x00nul",
    "It's <|endoftext|> I'LL  we've\n\n\nΟΔΟΣ İstanbul J̌ é. ǅ 👩‍👩‍👧 ภาษาไทย 中文。",
    "a" * 5000,
    "long text, " * 30_000,
)


def make_documents(spark, texts, ids=None):
    """Create a documents DataFrame. IDs default to 0, 1, ..."""
    return create_local_df(
        spark,
        zip(ids or range(len(texts)), texts, strict=True),
        "doc_id bigint, text string",
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    seed, n_words, syllables=("ta", "ko", "mi", "ren", "sol", "u", "bra", "ne")
):
    """Generate text from random pseudo-words with few repeats."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def collect_by_id(df, column, key="doc_id"):
    return [row[column] for row in df.orderBy(key).collect()]


def write_corpus(folder, **tables):
    """Write each named table's row tuples to Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def connect(data_dir):
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_column_operator_contract(spark, operator, output_cols):
    """Assert that null IDs, duplicates and extra columns are kept, outputs are overwritten, and empty input works."""
    docs = make_documents(
        spark, ["the same words", "the same words", None], [1, 1, None]
    )
    extra_cols = [
        "'mine' AS spare_0",
        "'mine' AS words",
        "'mine' AS content",
        "'mine' AS `odd.name`",
    ]
    result = operator(
        docs.selectExpr(
            "*", *extra_cols, *(f"'stale' AS {name}" for name in output_cols)
        )
    )
    actual, expected = (
        sorted(df.select("doc_id", *output_cols).collect(), key=repr)
        for df in (result, operator(docs))
    )
    assert actual == expected
    assert (
        result.select("spare_0", "words", "content", "`odd.name`").collect()
        == [("mine",) * 4] * 3
    )
    assert operator(make_documents(spark, [])).collect() == []
