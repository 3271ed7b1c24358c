"""Boundary-value tests for queries, using small synthetic inputs and hand-calculated expected results."""

import datetime as dt
import hashlib
import math

import pytest

from daybook.models.segments import HABIT_SHARE_COLUMNS
from daybook.plans import (
    days,
    insights,
    models,
    notes,
    population,
    steps,
    streams,
    uploads,
)
from tests.support import (
    assert_same_rows,
    make_date,
    make_goal,
    make_timestamp,
    note,
    make_upload,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, diary_notes=(), **tables):
        return query(
            spark, write_tables(tmp_path, {"diary_notes": list(diary_notes), **tables})
        )

    return run_query


def make_diaries(*user_texts):
    """Build notes for users 1, 2, ..., each from a {day offset: text} dict or daily texts starting on a Monday."""
    entries_by_user = (
        texts.items() if isinstance(texts, dict) else enumerate(texts)
        for texts in user_texts
    )
    return [
        note(1000 * user_id + offset, offset, text, user_id)
        for user_id, entries in enumerate(entries_by_user, start=1)
        for offset, text in entries
    ]


def make_reading(reading_id, measured_at, user_id=1, device_id=1, **measurements):
    row = {
        "reading_id": reading_id,
        "user_id": user_id,
        "device_id": device_id,
        "measured_at": measured_at,
    }
    return row | {"received_at": make_timestamp(20)} | measurements


def is_test_day(user_id, offset):
    return hashlib.md5(f"42|{user_id}|{make_date(offset)}".encode()).hexdigest() < "4"


def test_extraction_coverage(run):
    rows = make_diaries(
        [
            "sleep 0 h",
            "asleep by ten",
            "sleepless",
            "no habit",
            "นอนดึก",
            "นอน 7 h",
            None,
            "123",
        ]
    )
    actual = (
        run(notes.extraction_coverage, rows + rows)
        .filter("metric = 'sleep_hours'")
        .drop("metric")
        .collect()
    )
    expected = [
        ("latin", 4, 3, 1, 2 / 3),
        ("thai", 1, 1, 0, 1.0),
        ("mixed", 1, 1, 1, 0.0),
        ("none", 2, 0, 0, None),
    ]
    assert_same_rows(actual, expected)


def test_extraction_review_sample(run):
    rows = make_diaries(["Soda!"] * 60 + [None, "", "นอน"])
    sampled_ids = sorted(
        range(1000, 1060),
        key=lambda note_id: hashlib.md5(f"review|{note_id}".encode()).hexdigest(),
    )[:50]
    expected = [(note_id, "latin", True, "Soda!", 60) for note_id in sampled_ids]
    expected += [(1061, "none", False, "", 1), (1062, "thai", False, "นอน", 1)]
    assert_same_rows(
        run(notes.extraction_review_sample, rows + rows).collect(), expected
    )


def test_repeated_note_inflation(run):
    texts = {
        0: ["workout 10 min beer 2 drinks"] * 2,
        1: ["workout 20 min coffee 1 cup"] * 3,
        2: ["workout 9 min"] * 2,
        3: ["coffee 1 cup", "Coffee 1 cup", None, None],
    }
    rows = [
        note(10 * offset + n, offset, text)
        for offset in texts
        for n, text in enumerate(texts[offset])
    ]
    expected = [
        (1, make_date(0), 1, 10, 0, 2, True),
        (1, make_date(1), 2, 40, 2, 0, False),
        (1, make_date(2), 1, 9, 0, 0, False),
    ]
    assert_same_rows(run(notes.repeated_note_inflation, rows).collect(), expected)


def test_dashboard_cards(run):
    texts_by_day = {
        2 * n: f"sleep {hours} h" for n, hours in enumerate([4, 9, 5, 9, 6, 6, 6, 8])
    }
    result_df = run(
        days.dashboard_cards, make_diaries(texts_by_day, ["nothing"] * 7)
    ).filter("metric = 'sleep_hours'")
    expected = [
        (1, make_date(14), 8, 7, 4, 9, make_date(2)),
        (2, make_date(6), 0, 0, None, 0, make_date(0)),
    ]
    assert sorted(result_df.drop("metric").collect()) == expected


def test_weekend_effect(run):
    rows = make_diaries(
        {4: "sleep 6 h", 5: "sleep 8 h", 6: "sleep 10 h", 7: "-"},
        {0: "-", 5: "sleep 8 h"},
        ["sleep 7 h"],
    )
    result_df = (
        run(days.weekend_effect, rows).filter("metric = 'sleep_hours'").drop("metric")
    )
    assert sorted(result_df.collect()) == [
        (1, 2, 2, 3, 9, 3),
        (2, 1, 1, 0, 8, None),
        (3, 1, 0, 7, None, None),
    ]


def test_wearable_daily_merge(run):
    readings = [
        *[make_reading(1, make_timestamp(0, 0), steps=300, heart_rate=60, hrv_ms=40.0)]
        * 2,
        make_reading(
            2, make_timestamp(0, 23, 59), steps=400, heart_rate=0, hrv_ms=math.nan
        ),
        make_reading(3, make_timestamp(0), steps=-1, hrv_ms=0.0),
        make_reading(
            4, make_timestamp(0), device_id=2, steps=650, heart_rate=90, hrv_ms=math.inf
        ),
        make_reading(5, make_timestamp(1), steps=0),
        make_reading(6, make_timestamp(2), steps=-1),
        make_reading(7, make_timestamp(3)),
    ]
    result_df = run(
        days.wearable_daily_merge,
        make_diaries(["steps 5000"] * 3),
        wearable_readings=readings,
    ).drop("user_id")
    assert sorted(result_df.collect()) == [
        (make_date(0), 5000, 700, 700, 75, 40),
        (make_date(1), 5000, 0, 0, None, None),
        (make_date(2), 5000, None, 5000, None, None),
        (make_date(3), None, None, 0, None, None),
    ]


def test_wearable_step_agreement(run):
    rows = make_diaries(
        ["steps 1100", "steps 900", "steps 1101", "steps 699", "no count", "steps 500"]
    )
    readings = [
        make_reading(n, make_timestamp(n), steps=1000 if n < 5 else 0) for n in range(6)
    ]
    assert run(
        days.wearable_step_agreement, rows, wearable_readings=readings
    ).collect() == [(1, 4, -50, 150.5, 2)]


def test_threshold_sweep(run):
    boundary_texts = [
        "sleep 7 h steps 7000 coffee 1 cup water 1800 ml workout 50 min"
    ] * 3
    actual = (
        run(insights.threshold_sweep, make_diaries(boundary_texts))
        .orderBy("threshold")
        .collect()
    )
    expected = {
        "highlight_streak": ([1, 1, 0, 0], [0, 0, 1, 1]),
        "highlight_sleep": ([1, 1, 1, 0, 0], [0, 0, 0, 1, 1]),
        "highlight_low_caffeine": ([0, 1, 1, 1], [1, 0, 0, 0]),
        "tip_steps": ([0, 0, 0, 1, 1], [0, 0, 0, 1, 1]),
        "tip_exercise": ([0, 0, 1, 1], [0, 0, 1, 1]),
        "tip_water": ([0, 0, 1, 1], [0, 0, 1, 1]),
    }
    for name, (fired, changed) in expected.items():
        rule_rows = [row for row in actual if row.rule_name == name]
        assert (
            [row.n_fired for row in rule_rows],
            [row.n_changed for row in rule_rows],
        ) == (fired, changed)


def test_goal_attainment(run):
    rows = make_diaries(
        {offset: "sleep 7 h coffee 1 cup" for offset in (28, 29, 30, 31)}
    )
    goals = [
        make_goal(1, "sleep_hours", 5.0, 30),
        make_goal(2, "sleep_hours", 7.5, 30),
        make_goal(3, "sleep_hours", math.nan, 31),
        make_goal(4, "Coffee_Cups", 0.0, 0),
        make_goal(5, "coffee_cups", -1.0, 0),
        make_goal(6, "coffee_cups", 0.0, 31),
    ]
    result_df = run(insights.goal_attainment, rows, user_goals=goals).filter(
        "goal_name RLIKE 'sleep|coffee'"
    )
    assert sorted(result_df.drop("user_id").collect()) == [
        (make_date(0), "coffee_cups", 3, 3, 0),
        (make_date(0), "sleep_hours", 3, 2, 1),
        (make_date(31), "coffee_cups", 1, 0, 1),
        (make_date(31), "sleep_hours", 1, 0, 1),
    ]


def test_insight_prevalence(run):
    rows = make_diaries(
        {0: "sleep 9 h", 6: "sleep 4 h", 7: "sleep 8 h"},
        {-1: "sleep 5 h", 3: "sleep 9 h"},
    )
    result_df = (
        run(insights.insight_prevalence, rows)
        .filter("rule_name = 'highlight_sleep'")
        .drop("rule_name")
    )
    assert sorted(result_df.collect()) == [
        (make_date(-7), 1, 0, 0),
        (make_date(0), 2, 1, 0.5),
        (make_date(7), 1, 1, 1),
    ]


def test_tip_follow_through(run):
    user1_texts = (
        ["steps 6999"] * 7
        + ["steps 7000"] * 7
        + ["steps 1000"] * 7
        + ["steps 9000"] * 6
    )
    user2_texts = {3 * n: "steps 1001" if n < 7 else "nothing" for n in range(14)}
    result_df = (
        run(insights.tip_follow_through, make_diaries(user1_texts, user2_texts))
        .filter("rule_name = 'tip_steps'")
        .drop("rule_name")
    )
    assert sorted(result_df.collect()) == [
        (False, 1, 7000, 1000, 1),
        (True, 2, 4000, 3500, 1),
    ]


def test_population_summary(run):
    rows = make_diaries(
        {4: "sleep 6 h", 5: "sleep 9 h", 31: "nothing"}, {30: "sleep 3 h"}
    )
    actual = run(population.population_summary, rows).collect()
    assert sorted(row[:5] for row in actual) == [
        ("2024-01", "all", 2, 3, 6),
        ("2024-01", "weekday", 2, 2, 4.5),
        ("2024-01", "weekend", 1, 1, 9),
        ("2024-02", "all", 1, 1, 0),
        ("2024-02", "weekday", 1, 1, 0),
        ("all", "all", 2, 4, 4.5),
        ("all", "weekday", 2, 3, 3),
        ("all", "weekend", 1, 1, 9),
    ]


def test_next_day_sleep_effects(run):
    user1_texts = {
        0: "coffee 2 cups workout 20 m",
        1: "sleep 5 h coffee 1 cup soda",
        2: "sleep 6 h",
        3: "",
        5: "sleep 1 h",
    }
    user2_texts = ["beer 1 drink workout 19 min", "sleep 8 h"]
    assert sorted(
        run(
            population.next_day_sleep_effects, make_diaries(user1_texts, user2_texts)
        ).collect()
    ) == [
        ("alcohol", False, 2, 1, 5.5, 0.5),
        ("alcohol", True, 1, 1, 8, 0),
        ("coffee", False, 2, 2, 7, 0),
        ("coffee", True, 1, 1, 5, 1),
        ("exercise", False, 2, 2, 7, 0),
        ("exercise", True, 1, 1, 5, 1),
        ("junk_food", False, 2, 2, 6.5, 0.5),
        ("junk_food", True, 1, 1, 6, 0),
    ]


def test_frequent_habit_sets(run):
    baseline_text = "sleep 6 h steps 7000 water 1500 ml coffee 1 cup"
    extras = {
        0: (" workout 20 min soda", 80.0),
        1: (" workout 20 min soda", None),
        2: (" soda beer 1 drink", 50.0),
    }
    rows = [
        note(n, 0, baseline_text + extra, user_id=n, wellbeing=score)
        for n in range(200)
        for extra, score in [extras.get(n, ("", None))]
    ]
    assert sorted(run(population.frequent_habit_sets, rows).collect()) == [
        ("exercised", 1, 2, 0.01, 80),
        ("exercised,junk_food", 2, 2, 0.01, 80),
        ("junk_food", 1, 3, 0.015, 65),
    ]


def test_select_task(run):
    def make_csv(ratings):
        return "\n".join(
            [
                "date,note,wellbeing",
                *(
                    f"{make_date(min(n, 3))},a,{rating}"
                    for n, rating in enumerate(ratings)
                ),
            ]
        )

    ratings_by_file = [
        (1, " +2 ", -3, 4.5),
        (1, 2, 70, "70.0"),
        (1, 2, 3, "1e3"),
        (1, 2, 3, 4, 1, ""),
        ("",),
    ]
    files = [
        make_upload(n, text)
        for n, text in enumerate([*map(make_csv, ratings_by_file), "not a diary"])
    ]
    assert sorted(run(uploads.select_task, diary_files=files).collect()) == [
        (0, 4, 4, True, "regression"),
        (1, 4, 3, True, "classification"),
        (2, 4, 4, False, "classification"),
        (3, 4, 3, True, "classification"),
        (4, 0, 0, None, "none"),
    ]


def test_stream_arrival_monitor(run):
    rows = [
        *[note(1, 0, "sleep 0 h", received_at=make_timestamp(1, 0))] * 2,
        note(2, 1, "soda", received_at=make_timestamp(1, 0, 59)),
        note(3, 2, None, received_at=make_timestamp(1, 1)),
        note(4, 1, "hello", received_at=make_timestamp(1, 1), note_date="soon"),
    ]
    expected = [
        (make_timestamp(1, 0), 3, 0, 2, 0, 0),
        (make_timestamp(1, 1), 2, 1, 0, 1, 2),
    ]
    assert sorted(run(streams.stream_arrival_monitor, rows).collect()) == expected


def test_stream_workout_heart_rate(run):
    workouts = [*[note(1, 0, "workout 20 min")] * 2, note(2, 0, "workout 19 min")]
    late_note = note(3, -1, "workout 60 min", received_at=make_timestamp(0))
    epsilon = dt.timedelta(microseconds=1)
    timestamps = (
        make_timestamp(0, 6) - epsilon,
        make_timestamp(0, 6),
        make_timestamp(0),
        make_timestamp(0) + epsilon,
    )
    readings = [
        make_reading(n, timestamp, heart_rate=100 + n)
        for n, timestamp in enumerate(timestamps)
    ] * 2
    readings += [
        make_reading(8, make_timestamp(0, 9), heart_rate=0),
        make_reading(9, make_timestamp(0, 9), user_id=2, heart_rate=70),
    ]
    result_df = run(
        streams.stream_workout_heart_rate,
        [*workouts, late_note],
        wearable_readings=readings,
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 20, make_timestamp(0, 6), 101),
        (1, 2, 1, 20, make_timestamp(0), 102),
    ]


def test_segment_shares(run):
    at_threshold = [
        "sleep 7 h",
        "steps 7000",
        "workout 20 min",
        "coffee 2 cups",
        "water 1800 ml",
        "beer 1 drink",
        "soda",
    ]
    below_threshold = [
        "sleep 6.9 h",
        "steps 6999",
        "workout 19 min",
        "coffee 1 cup",
        "water 1799 ml",
        "beer 0 drinks",
        "",
    ]
    texts = [" ".join(below_threshold[:n] + at_threshold[n:]) for n in range(8)]
    result_df = run(models.lifestyle_segments, make_diaries(texts))
    assert result_df.select(*HABIT_SHARE_COLUMNS).collect() == [
        tuple(n / 8 for n in range(1, 8))
    ]


def test_regression_r2_uses_test_set_mean(run):
    test_ids = [user_id for user_id in range(60) if is_test_day(user_id, 0)][:3]
    train_ids = [user_id for user_id in range(60) if not is_test_day(user_id, 0)][:4]
    # The fit is score = 10 * hours. Absolute errors on 40, 60 and 80 are 10, 0 and 10, so R2 = 1 - 200 / 800.
    cases = zip(
        train_ids + test_ids,
        (4, 5, 6, 7, 5, 6, 7),
        (40.0, 50.0, 60.0, 70.0, 40.0, 60.0, 80.0),
        strict=True,
    )
    rows = [
        note(user_id, 0, f"sleep {hours} h", user_id, wellbeing=score)
        for user_id, hours, score in cases
    ]
    assert run(steps.regression_r2, rows).collect() == [
        ("wellbeing", "regression", 4, 3, 0.75, None)
    ]


def test_classification_accuracy_counts_unseen_labels_as_errors(run):
    test_ids = [user_id for user_id in range(60) if is_test_day(user_id, 0)][:3]
    train_ids = [user_id for user_id in range(60) if not is_test_day(user_id, 0)][:4]
    cases = zip(
        train_ids + test_ids,
        (4, 4, 8, 8, 4, 8, 8),
        "bad bad good good bad good Good".split(),
        strict=True,
    )
    rows = [
        note(user_id, 0, f"sleep {hours} h", user_id, wellbeing_label=label)
        for user_id, hours, label in cases
    ]
    result_df = run(steps.classification_accuracy, rows)
    assert result_df.collect() == [
        ("wellbeing_label", "classification", 4, 3, None, 0.667)
    ]


def test_intercept_equals_label_log_odds_for_constant_features(run):
    train_ids = [user_id for user_id in range(60) if not is_test_day(user_id, 0)][:4]
    rows = [
        note(user_id, 0, "", user_id, wellbeing_label="ok" if n else "bad")
        for n, user_id in enumerate(train_ids)
    ]
    coefficients = dict(
        run(steps.logistic_regression, rows)
        .filter("label = 'ok'")
        .drop("label")
        .collect()
    )
    assert coefficients.pop("intercept") == pytest.approx(math.log(3)) and list(
        coefficients.values()
    ) == pytest.approx([0] * 24)
