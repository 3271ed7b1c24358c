"""Tests for insight rule boundary conditions and report text."""

import pytest

from daybook.limits import Limits
from daybook.operators import daily, goals, history, insights
from daybook.rules import EMPTY_REPORT_MESSAGE, RULE_NAMES
from tests.support import collect_column, make_date, make_goal, make_daily_df, table


def get_triggered_rules(daily_df, n_days=7):
    flags = insights.add_flags(
        insights.week_stats(daily.add_features(daily_df), n_days=n_days)
    ).first()
    return {name for name in RULE_NAMES if flags[name]}


def report(daily_df, n_days=7, **limit_overrides):
    limits = Limits(**limit_overrides)
    features_df = daily.add_features(daily_df, limits=limits)
    return (
        insights.weekly_reports(features_df, n_days=n_days, limits=limits)
        .first()
        .report
    )


def make_week_at_thresholds(spark, user_id=1):
    constant_metrics = {
        "sleep_hours": [7] * 7,
        "steps": [7000] * 7,
        "coffee_cups": [1] * 7,
        "water_ml": [1800] * 7,
    }
    return make_daily_df(
        spark,
        user_id=user_id,
        exercise_min=[0, 0, 0, 0, 50, 50, 50],
        **constant_metrics
    )


def test_week_at_thresholds_triggers_only_highlights(spark):
    assert get_triggered_rules(make_week_at_thresholds(spark)) == {
        "highlight_streak",
        "highlight_sleep",
        "highlight_low_caffeine",
    }


def test_partial_week_triggers_both_sleep_highlight_and_deficit_tip(spark):
    assert {"highlight_sleep", "tip_sleep"} <= get_triggered_rules(
        make_daily_df(spark, sleep_hours=[8])
    )


def test_missing_sleep_counts_as_short_sleep(spark):
    assert "warn_short_sleep" in get_triggered_rules(
        make_daily_df(spark, coffee_cups=[1, 1])
    )
    assert "warn_short_sleep" not in get_triggered_rules(
        make_daily_df(spark, coffee_cups=[1])
    )


def test_short_sleep_warning_requires_both_nights_in_window(spark):
    daily_df = make_daily_df(spark, sleep_hours=[5, 5, 8, 8, 8, 8, 8, 8])
    assert "warn_short_sleep" not in get_triggered_rules(daily_df)
    assert "warn_short_sleep" in get_triggered_rules(daily_df, n_days=8)
    history_df = history.insight_history(daily.add_features(daily_df))
    assert collect_column(history_df, "warn_short_sleep") == [False] + [True] * 6 + [
        False
    ]
    episodes_df = history.warning_episodes(history_df).filter(
        "rule_name = 'warn_short_sleep'"
    )
    assert episodes_df.collect() == [
        (1, "warn_short_sleep", 1, make_date(1), make_date(6), 6, make_date(7))
    ]


def test_caffeine_spike_requires_more_than_one_cup_above_mean(spark):
    assert "warn_caffeine_spike" not in get_triggered_rules(
        make_daily_df(spark, coffee_cups=[0, 2])
    )
    assert "warn_caffeine_spike" in get_triggered_rules(
        make_daily_df(spark, coffee_cups=[0, 3])
    )


def test_report_has_one_line_per_section_and_full_streak_length(spark):
    daily_df = make_daily_df(
        spark,
        exercise_min=[30] * 10,
        sleep_hours=[8] * 10,
        steps=[9000] * 10,
        coffee_cups=[2] * 10,
    )
    assert report(daily_df).split("\n") == [
        "✅ จุดเด่น: ออกกำลังกายสตรีค 10 วัน 🎉 · ค่าเฉลี่ยการนอน ≥ 7 ชม. ดีต่อการฟื้นตัว",
        "⚠️ ควรระวัง: ดื่มน้ำน้อย (<1500 ml) หลายวัน",
        "🎯 แนะนำถัดไป: ดื่มน้ำให้ถึง ~1.8–2.2 ลิตร/วัน",
    ]


def test_report_uses_fallback_message_when_no_rules_trigger(spark):
    constant_metrics = {
        "coffee_cups": [2] * 7,
        "steps": [8000] * 7,
        "water_ml": [2000] * 7,
    }
    daily_df = make_daily_df(
        spark,
        sleep_hours=[8, 8, 8, 8, 6, 6, 6],
        exercise_min=[0, 0, 0, 0, 75, 0, 75],
        **constant_metrics
    )
    assert report(daily_df, n_days=3) == EMPTY_REPORT_MESSAGE


def test_messages_include_overridden_limits(spark):
    assert report(make_week_at_thresholds(spark), steps=12500).endswith(
        "≥ 12,500 ก้าว/วัน"
    )


@pytest.mark.parametrize("n_days", [0, -3])
def test_non_positive_window_length_is_rejected(spark, n_days):
    features_df = daily.add_features(make_daily_df(spark, steps=[1]))
    with pytest.raises(ValueError, match="at least 1"):
        insights.week_stats(features_df, n_days=n_days)
    with pytest.raises(ValueError, match="at least 1"):
        insights.stats_by_window_length(features_df, [7, n_days])


@pytest.mark.parametrize("value", [-1, float("nan"), float("inf")])
def test_invalid_limits_are_rejected(value):
    with pytest.raises(ValueError, match="steps"):
        Limits(steps=value)


def test_uses_latest_valid_goal_as_of_each_date(spark):
    goal_rows = [
        make_goal(1, "steps", 1000.0, 1),
        make_goal(3, "steps", 3000.0, 2),
        make_goal(2, "steps", 2000.0, 2),
        make_goal(4, "steps", -1.0, 3),
        make_goal(5, "steps", float("nan"), 3),
        make_goal(6, "Steps", 6000.0, 3),
        make_goal(7, "steps", 7000.0, 0, user_id=2),
    ]
    daily_df = goals.with_goals(
        make_daily_df(spark, steps=[0, 0, 0, 0]), table(spark, "user_goals", goal_rows)
    )
    assert collect_column(daily_df, "goal_steps") == [None, 1000, 3000, 3000]


def test_latest_goals_apply_to_full_history(spark):
    goal_rows = [
        make_goal(1, "exercise_min", 60.0, 6),
        make_goal(2, "sleep_hours", 7.5, -9),
        make_goal(3, "steps", 9000.0, 7),
    ]
    daily_df = make_week_at_thresholds(spark).union(
        make_week_at_thresholds(spark, user_id=2)
    )
    rows = (
        goals.personal_flags(daily_df, table(spark, "user_goals", goal_rows))
        .orderBy("user_id")
        .collect()
    )
    assert [
        (row.n_goals, {name for name in RULE_NAMES if row[name]}) for row in rows
    ] == [
        (2, {"highlight_low_caffeine", "tip_sleep"}),
        (0, {"highlight_streak", "highlight_sleep", "highlight_low_caffeine"}),
    ]
