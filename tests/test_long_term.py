"""Test phases, monthly models, weekly contributions and consolidation against references, using synthetic notes."""

import datetime as dt
import math
from itertools import groupby, pairwise

import numpy as np
import pytest

from daybook.columns import EVERYDAY_METRICS, FEATURES, USER_DAY_KEYS
from daybook.jobs import retraining
from daybook.jobs.consolidation import consolidate
from daybook.jobs.retraining import MonthlyModelStore
from daybook.models import dataset, linear
from daybook.models.numerics import find_optimal_changepoints
from daybook.models.phases import detect_habit_phases
from daybook.operators import daily
from daybook.plans import days_sql, models, models_sql
from daybook.sources.tables import read_notes, create_local_df
from tests.support import (
    assert_same_rows,
    connect,
    make_date,
    make_edit,
    make_daily_df,
    make_timestamp,
    note,
    make_notes_df,
    count_shuffled_rows,
    table,
    make_upload,
)
from tests.test_models import FEATURE_COLUMNS, pseudo_inverse_fit


def compute_segmentation_cost(values, bounds):
    squared_error = sum(
        values[start:end].var() * (end - start) for start, end in pairwise(bounds)
    )
    return squared_error + (len(bounds) - 2) * 2 * values.var() * math.log(len(values))


def enumerate_segmentations(start, end):
    yield [start, end]
    for changepoint in range(start + 7, end - 6):
        yield from (
            [start, *rest] for rest in enumerate_segmentations(changepoint, end)
        )


def filter_finite_days(days):
    days = days.astype(dict.fromkeys(FEATURE_COLUMNS, float))
    return days[np.isfinite(days[FEATURE_COLUMNS]).all(axis=1)]


def compute_scored_days(data_dir, cutoff_date="9999-12-31"):
    """Return scored days with finite features before the cutoff date, using only notes received before it."""
    connection = connect(data_dir)
    notes_query = f"FROM '{data_dir}/diary_notes.parquet' WHERE received_at < DATE '{cutoff_date}'"
    connection.execute(f"CREATE OR REPLACE VIEW diary_notes AS {notes_query}")
    scored_query = f"FROM ({models_sql.TRAINING_SET}) WHERE wellbeing IS NOT NULL AND date < DATE '{cutoff_date}'"
    return filter_finite_days(connection.sql(scored_query).df())


def test_changepoints_match_brute_force_optimum():
    rng = np.random.default_rng(3)
    for n_values in range(1, 36):
        values = (
            50
            + rng.normal(size=n_values)
            + np.repeat(4 * rng.normal(size=7), rng.integers(5, 12))[:n_values]
        )
        assert find_optimal_changepoints(values, 7) == min(
            enumerate_segmentations(0, n_values),
            key=lambda bounds: compute_segmentation_cost(values, bounds),
        )


def test_phases_skip_gaps_zeros_and_overflows(spark):
    sleep = [6.0] * 7 + [0.0, math.inf] + [8.0] * 8
    steps = [1e300] * 10 + [1.0] * 7
    days = make_daily_df(
        spark, range(0, 51, 3), sleep_hours=sleep, steps=steps, water_ml=[0.5] * 17
    )
    assert [
        row[1:]
        for row in detect_habit_phases(days).orderBy("metric", "phase_no").collect()
    ] == [
        ("sleep_hours", 1, make_date(0), make_date(18), 7, 6),
        ("sleep_hours", 2, make_date(27), make_date(48), 8, 8),
        ("steps", 1, make_date(0), make_date(27), 10, pytest.approx(1e300)),
        ("steps", 2, make_date(30), make_date(48), 7, 1),
        ("water_ml", 1, make_date(0), make_date(48), 17, 0.5),
    ]


def test_phases_cover_every_sample_series(spark, data_dir, duck):
    days = duck.sql(f"{days_sql.DAILY_ROLLUP} ORDER BY date").df()
    actual = {}
    for key, phases in groupby(
        sorted(models.habit_change_points(spark, data_dir).collect()),
        key=lambda row: row[:2],
    ):
        actual[key] = [(phase.n_days, pytest.approx(phase.level)) for phase in phases]
    expected = {}
    for metric in EVERYDAY_METRICS:
        for user_id, series in days[
            days[metric].between(0, math.inf, "neither")
        ].groupby("user_id")[metric]:
            segments = np.split(
                series.to_numpy(), find_optimal_changepoints(series.to_numpy(), 7)[1:-1]
            )
            expected[user_id, metric] = [
                (len(segment), segment.mean()) for segment in segments
            ]
    assert actual == expected and max(map(len, actual.values())) > 1


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_contributions_match_reference_fit_and_are_additive(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = compute_scored_days(data_dir).query("split_name == 'train'")
    days = filter_finite_days(
        connect(data_dir).sql(f"{days_sql.DAILY_FEATURES} ORDER BY date").df()
    )
    weeks = days.groupby("user_id").tail(7).groupby("user_id")
    contributions = (
        weeks[FEATURE_COLUMNS].mean() - train[FEATURE_COLUMNS].mean()
    ) * pseudo_inverse_fit(train)[0]
    actual = models.weekly_wellbeing_drivers(spark, data_dir).collect()
    assert len(actual) == 9 * len(contributions)
    for row in actual:
        user_contributions = contributions.loc[row.user_id]
        keyword = (
            "weekend" if row.habit == "is_weekend" else row.habit.partition("_")[0]
        )
        assert row.contribution == pytest.approx(
            user_contributions[[name for name in FEATURES if keyword in name]].sum(),
            abs=1e-5,
        )
        assert (row.baseline, row.predicted) == pytest.approx(
            train.wellbeing.mean() + np.array([0, user_contributions.sum()])
        )
        assert row.n_days == weeks.size()[row.user_id]


def test_monthly_models_are_trained_once_on_point_in_time_data(spark, data_dir, folder):
    notes = read_notes(spark, data_dir)
    store = MonthlyModelStore(spark, folder)
    june = dt.date(2024, 6, 1)
    store.retrain(notes.filter("received_at < TIMESTAMP_NTZ '2024-06-15'"))
    scores = sorted(store.retrain(notes).collect())
    assert store.versions.read_batch(1).agg({"month_start": "min"}).first()[
        0
    ] == dt.date(2024, 7, 1)
    assert (
        store.versions.read().count() == len(scores)
        and scores[0][1::3] == (0, None)
        and not store.model_of(make_date(0))
    )

    days = compute_scored_days(data_dir)
    assert [row.n_test for row in scores] == list(
        days.groupby(days.date.dt.to_period("M")).size()
    )
    test = days[days.date.dt.to_period("M") == "2024-06"]
    train_sets = [
        compute_scored_days(data_dir, cutoff_date)
        for cutoff_date in ("2024-06-01", "2024-05-01")
    ]
    (coefficients, predict_june), (_, predict_may) = map(pseudo_inverse_fit, train_sets)
    rmses = [
        math.sqrt(np.mean((test.wellbeing - predict(test)) ** 2))
        for predict in (predict_june, predict_may)
    ]
    (row,) = (row for row in scores if row.month_start == june)
    assert row[1:] == pytest.approx(
        (
            len(train_sets[0]),
            len(test),
            test.wellbeing.mean(),
            predict_june(test).mean(),
            *rmses,
        )
    )
    assert store.model_of(june).coefficients == pytest.approx(coefficients, abs=1e-6)


def test_retraining_does_not_reshuffle_history_for_each_month(spark, folder):
    rows = [
        note(400 * user + n, n, "sleep 7 h", user, wellbeing=float(n % 9))
        for user in range(5)
        for n in range(366)
    ]
    store = MonthlyModelStore(spark, folder)
    scores = []
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: scores.extend(store.retrain(make_notes_df(spark, *rows)).collect()),
    )
    assert len(scores) == 12 and max(row.n_train for row in scores) == 5 * 335
    assert n_shuffled < 4 * len(rows)


def test_shuffle_by_user_is_reused_for_test_set_and_all_training_passes(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(retraining, "_MONTHS_IN_A_PASS", 2)
    rows = [
        note(400 * user + n, n, "sleep 7 h", user, wellbeing=float(n % 9))
        for user in range(9)
        for n in range(120)
    ]
    store = MonthlyModelStore(spark, folder)
    scores = []
    n_persisted_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: scores.extend(store.retrain(make_notes_df(spark, *rows)).collect()),
    )
    assert sorted(row.n_train for row in scores) == [0, 9 * 31, 9 * 60, 9 * 91]
    assert n_shuffled < 2.5 * len(rows)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_persisted_before


def test_each_day_is_evaluated_once_using_all_its_notes(spark, folder):
    rows = [note(1, 0, "sleep 7 h", wellbeing=10.0)] * 2 + [
        note(2, 0, None, wellbeing=20.0, received_at=make_timestamp(40)),
        note(3, 0, "", received_at=make_timestamp(900)),
        note(4, 1, "steps 4000", user_id=None, wellbeing=30.0),
        note(5, 35, "steps 5000", wellbeing=40.0, received_at=None),
        note(6, 36, "steps 6000", wellbeing=50.0, note_date=None),
    ]
    store = MonthlyModelStore(spark, folder)
    assert store.retrain(make_notes_df(spark)).collect() == []
    store.retrain(make_notes_df(spark, *rows))
    evaluated_days = spark.read.parquet(f"{folder}/predictions").select(
        *USER_DAY_KEYS, "wellbeing"
    )
    assert_same_rows(
        evaluated_days.collect(),
        [(1, make_date(0), 20.0), (None, make_date(1), 30.0), (1, make_date(35), 40.0)],
    )


def test_training_rows_match_full_rebuild_with_late_duplicate_and_incomplete_notes(
    spark, folder, monkeypatch
):
    rows = [
        note(n, 9 * n, f"workout 15 min sleep {n % 9} h", wellbeing=float(n))
        for n in range(20)
    ]
    rows += [
        rows[2],
        note(30, 9, "workout 10 min", wellbeing=70.0, received_at=make_timestamp(40)),
        note(31, 9, "sleep 12 h", received_at=make_timestamp(100)),
        note(-1, 9, "coffee 2 cups", wellbeing=5.0, received_at=make_timestamp(130)),
        note(32, 10, None, wellbeing=60.0, received_at=make_timestamp(70)),
        note(33, 95, "written ahead", wellbeing=50.0, received_at=make_timestamp(0)),
        note(34, 11, "never on time", wellbeing=40.0, received_at=make_timestamp(900)),
        note(35, 12, "steps 4000", user_id=None, wellbeing=30.0),
        note(36, 13, "steps 5000", wellbeing=20.0, received_at=None),
        note(37, 14, "steps 6000", wellbeing=10.0, note_date=None),
    ]
    notes = make_notes_df(spark, *rows)
    training_rows = []
    original_summarize = linear.summarize

    def summarize_spy(training, *args, **kwargs):
        training_rows.extend(
            training.select(
                "month_no", *USER_DAY_KEYS, *FEATURE_COLUMNS, "wellbeing"
            ).collect()
        )
        return original_summarize(training, *args, **kwargs)

    monkeypatch.setattr(linear, "summarize", summarize_spy)
    monkeypatch.setattr(retraining, "_MONTHS_IN_A_PASS", 4)
    months = [
        (row.month_start,)
        for row in MonthlyModelStore(spark, folder).retrain(notes).collect()
    ]
    snapshots = notes.crossJoin(
        create_local_df(spark, months, "start date")
    ).selectExpr("*", "unix_date(start) AS month_no")
    snapshots = snapshots.filter(
        "note_date < string(start) AND (received_at < start) IS NOT FALSE"
    )
    keys = ("month_no", "user_id")
    rebuilt = dataset.build_model_dataset(
        daily.rated_days(snapshots, keys), keys
    ).filter("wellbeing IS NOT NULL")
    assert len(months) == 6
    assert_same_rows(
        training_rows,
        rebuilt.select(
            "month_no", *USER_DAY_KEYS, *FEATURE_COLUMNS, "wellbeing"
        ).collect(),
    )


def test_consolidation_writes_sources_conflicts_and_quarantined_records(spark, folder):
    notes = make_notes_df(
        spark,
        note(1, 0, "sleep 5 h coffee 2 cups steps 9000"),
        note(2, 1, "sleep 6 h", note_date="soon"),
        note(3, 1, "unread", note_date="later"),
    )
    edits = table(spark, "note_edits", [make_edit(1, 2, 3, 1, "sleep 6 h")])
    diary_csv = (
        "date,note\n2024-01-01,sleep 7 h coffee 2 cups water 1 l\n2024-01-03,steps 4000"
    )
    files = table(
        spark, "diary_files", [make_upload(1, diary_csv), make_upload(2, "oops")]
    )
    base_reading = {
        "user_id": 1,
        "device_id": 1,
        "steps": 0,
        "received_at": make_timestamp(9),
    }
    readings = table(
        spark,
        "wearable_readings",
        [
            base_reading | {"reading_id": n, "measured_at": make_timestamp(n)}
            for n in (0, 9)
        ],
    )
    assert consolidate(notes, edits, files, readings, folder).first()[:9] == (
        1,
        3,
        2,
        2,
        1,
        1,
        make_date(2),
        0,
        36,
    )

    def read_output(name, *columns):
        return sorted(spark.read.parquet(f"{folder}/{name}").select(*columns).collect())

    sources = read_output(
        "daily_features",
        "date",
        "coffee_cups",
        "steps",
        "from_notes",
        "from_upload",
        "from_device",
    )
    assert sources == [
        (make_date(0), 2, 0, 1, 1, 1),
        (make_date(1), 0, 0, 1, 0, 0),
        (make_date(2), 0, 4000, 0, 1, 0),
    ]
    assert read_output("conflicts", "date", "metric", "note_value", "upload_value") == [
        (make_date(0), "sleep_hours", 5, 7)
    ]
    assert read_output("quarantine", "note_date") == [("later",)] and read_output(
        "rejected", "file_id"
    ) == [(2,)]
