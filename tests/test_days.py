"""Tests for daily aggregates, features and time series, using hand-calculated expected values."""

import math

import pytest

from daybook.limits import Limits
from daybook.operators import daily, series
from daybook.operators.notes import parse_notes, with_date
from tests.support import (
    assert_same_rows,
    collect_column,
    make_date,
    make_diary_df,
    make_daily_df,
    make_timestamp,
    note,
    make_notes_df,
    setting,
)


def test_daily_aggregation_uses_max_and_sum_and_includes_duplicates(spark):
    duplicate_note = note(2, 0, "water 700 ml workout 5 min coffee 1 cup")
    notes_df = make_notes_df(
        spark,
        note(1, 0, "water 500 ml workout 10 min soda"),
        duplicate_note,
        duplicate_note,
        note(3, 1, None),
        note(4, 0, "sleep 9 h", note_date=None),
        note(5, 0, "sleep 9 h", note_date="nope"),
    )
    expected = [
        (1, make_date(0), 3, 0, 0, 20, 2, 700, 0, 0, 1),
        (1, make_date(1), 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(daily.logged_days(notes_df).collect(), expected)


def test_daily_ratings_use_latest_valid_value_per_column(spark):
    notes_df = make_notes_df(
        spark,
        note(1, 0, "", wellbeing=150.0, wellbeing_label="ok "),
        note(2, 0, "", wellbeing=140.0, wellbeing_label=""),
        note(3, 0, "", wellbeing=float("nan")),
        note(4, 1, "", wellbeing=float("-inf")),
    )
    rating_columns = ("wellbeing", "wellbeing_label")
    assert daily.rated_days(notes_df).orderBy("date").select(
        *rating_columns
    ).collect() == [(140, "ok "), (None, None)]
    fallback_df = daily.rated_days(notes_df.drop("note_id", "wellbeing_label"))
    assert fallback_df.orderBy("date").select(*rating_columns).collect() == [
        (150, None),
        (None, None),
    ]


def test_streak_resets_below_threshold_but_not_on_date_gaps(spark):
    daily_df = make_daily_df(
        spark, offsets=[0, 1, 2, 3, 13, 23], exercise_min=[20, 25, 19, 30, 30, 30]
    )
    assert collect_column(daily.add_features(daily_df), "streak_exercise") == [
        1,
        2,
        0,
        1,
        2,
        3,
    ]
    assert collect_column(
        daily.add_features(daily_df, limits=Limits(exercise_min=25)), "streak_exercise"
    ) == [0, 1, 0, 1, 2, 3]


def test_rolling_window_spans_seven_rows(spark):
    features_df = daily.add_features(
        make_daily_df(spark, sleep_hours=[1, 2, 3, 4, 5, 6, 7, 8])
    )
    assert collect_column(features_df, "sleep_hours_roll7_mean") == [
        1,
        1.5,
        2,
        2.5,
        3,
        3.5,
        4,
        5,
    ]
    assert collect_column(features_df, "sleep_hours_roll7_delta") == [
        0,
        0.5,
        1,
        1.5,
        2,
        2.5,
        3,
        3,
    ]
    assert collect_column(features_df, "sleep_deficit_7d") == [
        48,
        46,
        43,
        39,
        34,
        28,
        21,
        14,
    ]
    assert collect_column(features_df, "is_weekend") == [False] * 5 + [
        True,
        True,
        False,
    ]


def test_single_user_features_need_no_partition_keys(spark):
    notes_df = make_diary_df(spark, "sleep 6 h", "sleep 8 h").select(
        "note_date", "note"
    )
    assert collect_column(
        daily.daily_features(notes_df, keys=()), "sleep_hours_roll7_mean"
    ) == [6, 7]


def test_features_are_independent_of_row_order_partitioning_and_other_users(spark):
    user_notes = [
        note(i, i // 2, f"sleep {i % 9} h workout {i % 17} min") for i in range(60)
    ]
    other_user_notes = [
        note(100 + i, i, "workout 90 min", user_id=2) for i in range(40)
    ]
    actual_df = daily.daily_features(
        make_notes_df(spark, *other_user_notes, *reversed(user_notes)).repartition(5)
    ).filter("user_id = 1")
    assert_same_rows(
        actual_df.collect(),
        daily.daily_features(make_notes_df(spark, *user_notes)).collect(),
    )


def test_streak_runs(spark):
    runs_df = series.streak_runs(
        daily.add_features(
            make_daily_df(spark, exercise_min=[20, 30, 0, 40, 40, 5, 25])
        )
    )
    expected = [
        (1, make_date(0), make_date(1), 2, 50, False, True),
        (1, make_date(3), make_date(4), 2, 80, False, False),
        (1, make_date(6), make_date(6), 1, 25, True, False),
    ]
    assert_same_rows(runs_df.collect(), expected)


def test_calendar_features_account_for_date_gaps(spark):
    calendar_df = series.calendar_features(
        make_daily_df(spark, offsets=[0, 1, 9], exercise_min=[20, 40, 60])
    )
    assert collect_column(calendar_df, "calendar_streak") == [
        1,
        2,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert collect_column(calendar_df, "exercise_min_mean_7d") == [
        20,
        30,
        30,
        30,
        30,
        30,
        30,
        40,
        None,
        60,
    ]


def test_forward_fill_is_limited_to_seven_days(spark):
    notes_df = make_notes_df(
        spark, note(1, 0, "sleep 0 h"), note(2, 7, "steps 500"), note(3, 8, None)
    )
    filled_df = (
        series.forward_fill_metrics(parse_notes(notes_df))
        .orderBy("date")
        .select("sleep_hours", "steps", "n_carried")
    )
    assert filled_df.collect() == [(0, None, 0), (0, 500, 1), (None, 500, 1)]


def test_outlier_detection_requires_fourteen_nonzero_values(spark):
    daily_df = make_daily_df(
        spark, sleep_hours=[7] * 13 + [70, 0], steps=[5000] * 12 + [100, 0, 0]
    )
    assert series.detect_outlier_days(daily_df).collect() == [
        (1, make_date(13), "sleep_hours", 70, 7, 7, "high")
    ]


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_smoothed_levels_match_ewma_on_long_series(spark, batch_rows):
    values = [0] * 10 + [i * 37 % 11 for i in range(3000)]
    expected, level = [], None
    for value in values:
        if value:
            level = value if level is None else 0.25 * value + 0.75 * level
        expected.append(level)
    daily_df = make_daily_df(spark, user_id=0, steps=[9] * 7).union(
        make_daily_df(spark, steps=values)
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        assert collect_column(
            series.smoothed_levels(daily_df).filter("user_id = 1"), "steps_level"
        ) == pytest.approx(expected)


def test_smoothed_level_stays_infinite_after_overflow(spark):
    daily_df = make_daily_df(spark, water_ml=[4, math.inf, 0, 4, 4]).union(
        make_daily_df(spark, user_id=2, water_ml=[4])
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        levels = series.smoothed_levels(daily_df).orderBy("user_id", "date").collect()
    assert [row.water_ml_level for row in levels] == [4, *[math.inf] * 4, 4]


def test_logging_adherence(spark):
    notes_df = make_notes_df(
        spark,
        note(1, 0, "", received_at=make_timestamp(3)),
        note(2, 4, "", received_at=make_timestamp(5), wellbeing_label="ok"),
        note(3, 4, "", received_at=make_timestamp(4, 23, 59)),
    )
    assert series.logging_adherence(with_date(notes_df)).collect() == [
        (1, make_date(0), make_date(4), 2, 0.4, 3, 5, 1, 1)
    ]
