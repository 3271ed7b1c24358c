"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from daybook import runtime
from daybook.columns import METRICS
from daybook.jobs import evaluation
from daybook.jobs.corrections import ParsedNoteStore
from daybook.models import intent
from daybook.operators import daily, insights, uploads
from daybook.operators.edits import edits_to_versions, notes_to_versions
from daybook.plans import days, notes, population, steps
from daybook.plans import insights as insight_queries
from daybook.sources.tables import read_notes, read_table, read_uploads, write_table
from tests.support import make_edit, note, setting, table, write_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def get_shuffle_keys(plan):
    """Return the partitioning keys of each shuffle, ordered from the scan upwards."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in reversed(re.findall(r"- Exchange (.*)", plan))
    ]


@pytest.mark.parametrize(
    "query",
    [
        days.recent_days,
        days.exercise_streak_runs,
        days.calendar_features,
        days.unusual_days,
        insight_queries.insight_messages,
        insight_queries.insights_by_window_length,
        insight_queries.weekly_insights_markless,
        insight_queries.warning_episodes,
        steps.insight_report,
    ],
    ids=lambda query: query.__name__,
)
def test_notes_are_scanned_once_and_aggregated_by_day_before_user_shuffle(
    spark, small_data_dir, plan_of, query
):
    plan = plan_of(query(spark, small_data_dir))
    assert get_shuffle_keys(plan) == [["user_id", "date"], ["user_id"]]
    assert plan.count("FileScan") == 1 and "Python" not in plan


def test_diary_summaries_use_one_scan_and_no_join(spark, small_data_dir, plan_of):
    plan = plan_of(
        insights.diary_summaries(
            daily.daily_features(read_notes(spark, small_data_dir))
        )
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_insight_report_sorts_once(spark, small_data_dir, plan_of):
    assert plan_of(steps.insight_report(spark, small_data_dir)).count("- Sort ") == 1


@pytest.mark.parametrize(
    "query",
    [
        notes.parse_notes,
        notes.cross_topic_numbers,
        notes.approx_unparsed_words,
        notes.vocabulary_candidates,
    ],
    ids=lambda query: query.__name__,
)
def test_text_is_normalized_once_even_with_filters(
    spark, small_data_dir, plan_of, query
):
    assert plan_of(query(spark, small_data_dir)).count("translate(") == 1


def test_unparsed_number_search_rewrites_only_notes_with_overlapping_words(
    spark, small_data_dir, plan_of
):
    plan = plan_of(notes.vocabulary_candidates(spark, small_data_dir))
    rewrites = [line for line in plan.splitlines() if "regexp_replace(text#" in line]
    assert rewrites and all(re.search(r"if \(+needs_scan#", line) for line in rewrites)
    assert plan.count("regexp_extract_all(") == plan.count("split(") == 1


def test_user_filter_is_pushed_down_to_scan(spark, small_data_dir, plan_of):
    reports_df = insights.weekly_reports(
        daily.daily_features(read_notes(spark, small_data_dir))
    )
    assert "EqualTo(user_id,7)" in plan_of(reports_df.filter("user_id = 7"))


@pytest.mark.parametrize(
    "query",
    [days.logging_adherence, population.approx_active_diarists],
    ids=lambda query: query.__name__,
)
def test_date_queries_prune_note_column(spark, small_data_dir, plan_of, query):
    assert "note#" not in plan_of(query(spark, small_data_dir))


def test_unused_metrics_are_not_extracted(spark, small_data_dir, plan_of):
    assert "coffee" not in plan_of(steps.sleep_deficit(spark, small_data_dir))


def test_uploads_are_split_into_records_once_without_shuffle(
    spark, small_data_dir, plan_of
):
    plan = plan_of(
        uploads.extract_records(
            uploads.check_files(read_uploads(spark, small_data_dir))
        )
    )
    assert get_shuffle_keys(plan) == [] and plan.count("StartsWith(csv_text") == 1


def test_scan_is_repartitioned_only_with_fewer_partitions_than_cores(
    spark, large_data_dir, folder, plan_of
):
    cores = spark.sparkContext.defaultParallelism
    assert ("RoundRobin" in plan_of(read_notes(spark, large_data_dir))) == (cores > 1)
    read_table(spark, large_data_dir, "diary_notes").repartition(cores).write.parquet(
        f"{folder}/diary_notes.parquet"
    )
    assert "RoundRobin" not in plan_of(read_notes(spark, folder))


def test_skewed_day_is_salted_when_applying_an_edit(spark, folder, plan_of):
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id AS note_id",
        "if(id < 40000, 1, id) AS user_id",
        "'2024-01-01' AS note_date",
        "'coffee 1 cup' AS note",
        "double(NULL) AS wellbeing",
        "string(NULL) AS wellbeing_label",
    )
    store = ParsedNoteStore(spark, folder)
    deletion_df = table(spark, "note_edits", [make_edit(1, 5, 1)])
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        for batch_id, versions_df in enumerate(
            (notes_to_versions(skewed_df), edits_to_versions(deletion_df))
        ):
            store.merge(versions_df, batch_id)
            changed_days_df = store.changed_days(batch_id)
        assert [row.coffee_cups for row in changed_days_df.collect()] == [39_999]
        day_notes_df = store.by_day.lookup(store.by_day.read_batch(1))
        join_shuffle_keys, final_shuffle_keys = get_shuffle_keys(plan_of(day_notes_df))[
            -2:
        ]
        partition_counts = (
            day_notes_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert join_shuffle_keys == ["user_id", "date", "salt"] and final_shuffle_keys == [
        "user_id",
        "date",
        "note_id",
    ]
    assert max(row["count"] for row in partition_counts) < 8000


def test_tolerant_extraction_shuffles_only_keys_and_metrics(
    spark, small_data_dir, plan_of
):
    plan = plan_of(notes.slang_tolerant_extraction(spark, small_data_dir))
    assert list(map(set, get_shuffle_keys(plan))) == [
        {"note_id", "user_id", "date", *METRICS}
    ]
    assert not any(node in plan for node in ("- Sort ", "- Window ", "Python"))


def test_compare_extractors_scans_notes_once(
    spark, tmp_path, folder, plan_of, monkeypatch
):
    # Synthetic notes: Thai with combining marks, Thai without them, slang, and null. Each is delivered twice.
    texts = ("วิ่ง 30 นาที, coffee 2 cups", "นอน 7 h", "3 lattes", None)
    data_dir = write_tables(
        tmp_path,
        {"diary_notes": [note(n, n, text) for n, text in enumerate(texts)] * 2},
    )
    plans = {}

    def explain_and_write(df, output, name):
        plans[name] = plan_of(df)
        return write_table(df, output, name)

    monkeypatch.setattr(evaluation, "write_table", explain_and_write)
    evaluation.compare_extractors(
        read_notes(spark, data_dir), table(spark, "wearable_readings", []), folder
    )
    assert plans["daily_features"].count("FileScan") == 1
    metrics_by_extractor = {"strict": [], "markless": [], "tolerant": []}
    for row in spark.read.parquet(f"{folder}/daily_features").orderBy("date").collect():
        metrics_by_extractor[row.extractor].append(
            (row.exercise_min, row.coffee_cups, row.sleep_hours)
        )
    assert metrics_by_extractor == {
        "strict": [(30, 2, 0), (0, 0, 7), (0, 0, 0), (0, 0, 0)],
        "markless": [(0, 2, 0), (0, 0, 7), (0, 0, 0), (0, 0, 0)],
        "tolerant": [(30, 2, 0), (0, 0, 7), (0, 3, 0), (0, 0, 0)],
    }


def test_training_notes_are_deduplicated_after_joining_reviews(
    spark, small_data_dir, plan_of
):
    labels_df = runtime.checkpoint(
        intent.get_latest_intent_labels(
            read_table(spark, small_data_dir, "intent_reviews")
        )
    )
    plan = plan_of(
        intent.get_training_notes(read_notes(spark, small_data_dir), labels_df)
    )
    assert plan.rindex("Aggregate") < plan.index("Join")
