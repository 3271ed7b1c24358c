"""Tests for skew-aware joins and staging table cleanup."""

from pyspark.sql import functions as F

from daybook.llm import frames
from daybook.llm.components import connected_components
from daybook.llm.near_duplicates import near_duplicate_groups
from tests.llm.support import (
    collect_by_id,
    make_documents,
    get_executed_plan,
    random_text,
)
from tests.support import setting


def test_hot_key_is_spread_across_partitions_without_aqe(spark):
    skewed_df = spark.range(20_000).selectExpr("id", "if(id < 15000, -1, id) AS key")
    lookup_df = spark.range(-1, 17_000).selectExpr("id AS key", "2 * id AS value")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        enriched_df = frames.look_up(skewed_df, lookup_df, "key", "id", "left")
        with_counts_df = frames.with_group_aggregates(
            skewed_df, "key", "id", F.count("*").alias("value")
        )
        for joined_df, expected_expr in (
            (enriched_df, "if(key < 17000, 2 * key, NULL)"),
            (with_counts_df, "if(key < 0, 15000, 1)"),
        ):
            checked_df = joined_df.selectExpr(
                "spark_partition_id() AS task", f"value <=> {expected_expr} AS is_right"
            )
            partition_counts = [
                row[1]
                for row in checked_df.groupBy("task")
                .agg(F.count_if("is_right"))
                .collect()
            ]
            assert sum(partition_counts) == 20_000 and max(partition_counts) < 5000


def test_broadcasts_only_small_tables(spark):
    ids_df = spark.range(10)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plans = [
            get_executed_plan(
                spark.range(99).join(frames.broadcast_if_small(ids_df, n_rows), "id")
            )
            for n_rows in (10, 10**9)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_connected_components_of_long_chain_leaves_one_staging_table(
    spark, staged_labels
):
    edges_df = spark.range(40).selectExpr("id", "id + 1").repartition(8)
    components_df = connected_components(edges_df)
    assert (
        staged_labels() == ["edges"]
        and collect_by_id(components_df, "root", "node") == [0] * 40
    )


def test_near_duplicate_search_cleans_up_staged_texts(spark, staged_labels):
    docs = make_documents(
        spark, [random_text(1, 200), random_text(1, 201), random_text(2, 200)]
    )
    groups_df = near_duplicate_groups(docs)
    assert "sketches" in staged_labels() and "candidate-texts" not in staged_labels()
    assert collect_by_id(groups_df, "component_id") == [0, 0, 2]
