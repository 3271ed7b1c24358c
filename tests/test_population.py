"""Test exact ranking and compare approximate aggregates with exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from daybook.operators import population as statistics
from daybook.operators.ranking import with_rank_counts
from daybook.plans import notes, notes_sql, population, population_sql
from daybook.sources.tables import create_local_df
from tests.support import assert_same_rows, connect, make_daily_df, setting


def test_rank_counts_are_exact_across_range_partitions_with_skew(spark):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice("ab"), rng.choice((0.0, rng.randrange(-200, 200) / 4)))
        for row_id in range(2000)
    ]
    expected = []
    for row_id, group, value in rows:
        group_values = [other for _, other_group, other in rows if other_group == group]
        expected.append(
            (
                row_id,
                sum(other < value for other in group_values),
                group_values.count(value),
                len(group_values),
            )
        )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        ranked = with_rank_counts(
            create_local_df(spark, rows, "id int, kind string, value double"),
            "kind",
            "value",
        )
        assert_same_rows(
            ranked.select("id", "n_below", "n_equal", "n_total").collect(), expected
        )


def test_correlation_is_null_for_constant_metric(spark):
    days = make_daily_df(spark, steps=[1, 2, 3, 100], sleep_hours=[7.1] * 4)
    actual = statistics.wellbeing_correlations(
        days.selectExpr("*", "double(day(date)) AS wellbeing")
    )
    by_metric = {row.metric: (row.pearson, row.spearman) for row in actual.collect()}
    assert by_metric["sleep_hours"] == (None, None)
    assert by_metric["steps"][0] < 0.8 and abs(by_metric["steps"][1] - 1) < 1e-12


def test_approx_quantile_rank_error_is_within_one_percent(spark, large_data_dir):
    groups = (
        connect(large_data_dir).sql(population_sql.MONTHLY_METRIC_VALUES).fetchall()
    )
    exact = {(month, metric): values for month, metric, values in groups}
    rows = population.approx_metric_quantiles(spark, large_data_dir).collect()
    assert {(row.month_start, row.metric): row.n_days for row in rows} == {
        key: len(exact[key]) for key in exact
    }
    for row in rows:
        values = exact[row.month_start, row.metric]
        for name, quantile in statistics.QUANTILES.items():
            n_below = bisect_left(values, row[name])
            n_at_or_below = bisect_right(values, row[name])
            assert n_below < n_at_or_below
            assert (
                n_below / row.n_days <= quantile + 0.01
                and n_at_or_below / row.n_days >= quantile - 0.01
            )


def test_approx_active_user_counts_are_within_five_percent(spark, large_data_dir):
    exact = sorted(
        connect(large_data_dir).sql(population_sql.EXACT_ACTIVE_DIARISTS).fetchall()
    )
    estimates = sorted(
        population.approx_active_diarists(spark, large_data_dir).collect()
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimates, exact, strict=True):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_unparsed_words_include_all_frequent_words(spark, large_data_dir):
    exact = dict(connect(large_data_dir).sql(notes_sql.UNPARSED_WORD_COUNTS).fetchall())
    total = sum(exact.values())
    rows = notes.approx_unparsed_words(spark, large_data_dir).collect()
    assert (
        {row.word for row in rows}
        >= {word for word, count in exact.items() if count >= 0.005 * total}
        != set()
    )
    for word, estimate, total_words in rows:
        assert (
            total_words == total
            and exact[word] >= 0.004 * total
            and abs(estimate - exact[word]) <= 0.001 * total
        )
