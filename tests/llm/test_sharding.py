"""Tests for k-d tree sharding against a recursive reference implementation."""

import math
import random
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.sharding import assign_shards, write_shards
from daybook.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, make_documents


def reference_shards(points, n_shards, all_points, first_shard=0):
    """Map each point's ID to its shard, given ``(id, weight, x, y)`` tuples."""
    if n_shards == 1:
        return {point[0]: first_shard for point in points}

    def get_extent(subset, axis):
        return max(point[axis] for point in subset) - min(
            point[axis] for point in subset
        )

    axis = max(
        (2, 3), key=lambda axis: get_extent(points, axis) / get_extent(all_points, axis)
    )
    sorted_points = sorted(points, key=lambda point: point[axis])
    n_left = n_shards // 2
    cum_weights = list(accumulate(point[1] for point in sorted_points))
    split_index = (
        min(
            range(len(cum_weights)),
            key=lambda i: abs(cum_weights[i] - cum_weights[-1] * n_left / n_shards),
        )
        + 1
    )
    left = reference_shards(
        sorted_points[:split_index], n_left, all_points, first_shard
    )
    return left | reference_shards(
        sorted_points[split_index:], n_shards - n_left, all_points, first_shard + n_left
    )


def assert_contiguous_slots(sharded_pdf):
    for _, shard in sharded_pdf.sort_values("slot").groupby("shard"):
        assert (
            list(shard.slot) == list(range(len(shard)))
            and shard.doc_id.dropna().is_monotonic_increasing
        )


def test_shards_match_recursive_reference(spark):
    rng = random.Random(11)
    points = [
        (n, rng.randint(1, 1000), rng.random(), 1000 * rng.random() ** 3)
        for n in range(600)
    ]
    df = create_local_df(
        spark, points, "doc_id bigint, bytes bigint, x double, y double"
    )
    target_bytes = sum(point[1] for point in points) // 5 + 1
    sharded_pdf = assign_shards(
        df, ["x", "y"], target_bytes=target_bytes, size=F.col("bytes"), group="doc_id"
    ).toPandas()
    assert dict(
        zip(sharded_pdf.doc_id, sharded_pdf.shard, strict=True)
    ) == reference_shards(points, 5, points)
    assert_contiguous_slots(sharded_pdf)


@pytest.mark.parametrize("tables", ["small_data_dir", "large_data_dir"])
def test_sample_shards_are_balanced_and_colocate_duplicate_texts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    docs_pdf = queries.read_documents(spark, data_dir).toPandas()
    sharded_pdf = (
        queries.document_shards(spark, data_dir)
        .toPandas()
        .merge(docs_pdf, validate="one_to_one")
    )
    assert (
        len(sharded_pdf) == len(docs_pdf)
        and set(sharded_pdf.law) == {"bytes"}
        and sharded_pdf.grown_shard.isna().all()
    )
    assert list(sharded_pdf["size"]) == [
        len(text.encode()) + 1 for text in sharded_pdf.text
    ]
    assert list(sharded_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in sharded_pdf.text
    ]
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.05 * sizes.min()
    assert sharded_pdf.groupby("text").shard.nunique().max() == 1
    assert_contiguous_slots(sharded_pdf)


def test_balances_shards_without_splitting_adjacent_groups_up_to_shard_size(spark):
    group_sizes = [100, 90, 60, 60, 60, 30, 20, 11, 5]
    groups = [
        group
        for group, n in enumerate(group_sizes + [1] * (800 - sum(group_sizes)))
        for _ in range(n)
    ]
    df = create_local_df(spark, enumerate(groups), "doc_id bigint, kind bigint")
    sharded_pdf = assign_shards(
        df, ["kind"], n_shards=8, size=F.lit(1), group="kind"
    ).toPandas()
    assert (
        sharded_pdf.groupby("kind").shard.nunique().max() == 1
        and list(sharded_pdf.groupby("shard").size()) == [100] * 8
    )


def test_skewed_group_is_split_identically_regardless_of_partitioning(spark):
    text_expr = "if(id % 3 = 0, 'copy', string(id + 1000)) AS text"
    docs = spark.range(3000).selectExpr("id AS doc_id", text_expr, "'a' AS source")
    first_pdf, second_pdf = (
        assign_shards(docs.repartition(n), ["source"], n_shards=4)
        .orderBy("doc_id")
        .toPandas()
        for n in (2, 7)
    )
    assert (
        first_pdf.equals(second_pdf)
        and list(first_pdf.groupby("shard").size()) == [750] * 4
    )


def test_writes_edge_case_rows_and_handles_column_name_collisions(spark, folder):
    numbers = [None, math.nan, math.inf, -1e308, 1e308]
    rows = [
        (n % 8 or None, text, numbers[n % 5], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, `a.b` double, day date"
    )
    input_df = docs.selectExpr(
        "*", "'mine' AS row", "'mine' AS point", "'stale' AS shard"
    )
    write_shards(assign_shards(input_df, ["a.b", "day", "point"], n_shards=4), folder)
    sharded_pdf = spark.read.parquet(folder).toPandas()
    assert sorted(sharded_pdf["size"]) == sorted(
        len((row[1] or "").encode()) + 1 for row in rows
    )
    assert set(sharded_pdf.row) == set(sharded_pdf.point) == {"mine"} and set(
        sharded_pdf.shard
    ) <= set(range(4))
    assert (
        len(list(Path(folder).glob("shard=*/*.parquet"))) == sharded_pdf.shard.nunique()
    )
    assert_contiguous_slots(sharded_pdf)


def test_large_shard_is_written_as_multiple_files_in_slot_order(spark, folder):
    df = spark.range(3000).selectExpr(
        "int(id % 3) AS shard", "id div 3 AS slot", "10L AS size", "'mine' AS n_rows"
    )
    write_shards(df.repartition(5), folder, file_bytes=900)
    for shard in range(3):
        files = [
            pq.ParquetFile(path).read()
            for path in sorted(Path(folder).glob(f"shard={shard}/*.parquet"))
        ]
        assert len(files) == 12 and max(map(len, files)) * 10 <= 900
        assert [slot for file in files for slot in file["slot"].to_pylist()] == list(
            range(1000)
        )
        assert {value for file in files for value in file["n_rows"].to_pylist()} == {
            "mine"
        }


def test_empty_input_writes_no_files(spark, folder):
    write_shards(
        assign_shards(make_documents(spark, []), ["doc_id"], n_shards=2), folder
    )
    assert not list(Path(folder).rglob("*.parquet"))


def test_only_last_tree_level_remains_staged(spark, staged_labels):
    docs = make_documents(spark, [f"text {n}" for n in range(40)])
    assert assign_shards(docs, ["doc_id"], n_shards=4).count() == 40
    assert [label for label in staged_labels() if not label.startswith("shard-")] == [
        "tree-level"
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 9}]
)
def test_requires_exactly_one_positive_sizing_option(spark, sizes):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents(spark, ["a"]), ["doc_id"], **sizes)
