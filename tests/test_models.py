"""Test the models against reference solutions, synthetic data with known relationships and held-out days."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook import runtime
from daybook.columns import FEATURES, METRICS
from daybook.jobs import evaluation, training
from daybook.models import (
    dataset,
    intent,
    linear,
    logistic,
    numerics,
    segments,
    suggestions,
)
from daybook.models.linear import LinearModel
from daybook.operators import wearables
from daybook.operators.daily import add_features, logged_days, rated_days
from daybook.operators.extractors import EXTRACTOR_KINDS, Extractor
from daybook.operators.insights import weekly_reports
from daybook.plans import models, models_sql, steps
from daybook.plans.days import attach_wellbeing
from daybook.sources.tables import read_notes, read_table, create_local_df
from tests.support import (
    assert_same_rows,
    collect_column,
    connect,
    make_date,
    make_goal,
    make_daily_df,
    note,
    make_notes_df,
    setting,
    table,
    make_upload,
)

FEATURE_COLUMNS = list(FEATURES)
DAY = ["user_id", "date"]


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def load_labeled_days(data_dir, target):
    return (
        connect(data_dir)
        .sql(
            f"FROM ({models_sql.TRAINING_SET}) WHERE {target} IS NOT NULL ORDER BY ALL"
        )
        .df()
    )


def split_train_test(days):
    return days[days.split_name == "train"], days[days.split_name == "test"]


def to_sorted_pandas(df):
    return df.orderBy(*DAY).toPandas()


def pseudo_inverse_fit(train):
    """Return the minimum-norm least-squares coefficients and a prediction function."""
    feature_means = train[FEATURE_COLUMNS].mean()
    target_mean = train.wellbeing.mean()
    coefficients = np.linalg.pinv(
        train[FEATURE_COLUMNS] - feature_means, rtol=1e-12
    ) @ (train.wellbeing - target_mean)
    return (
        coefficients,
        lambda days: (
            (days[FEATURE_COLUMNS] - feature_means) @ coefficients + target_mean
        ).to_numpy(),
    )


def r_squared(actual, predicted):
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def predict_reference_logistic(train, test, target):
    """Return the reference logistic model's predicted label and its probability for each test day."""
    classes, _, probabilities = fit_reference_logistic(train, test, target)
    return classes[probabilities.argmax(axis=1)], probabilities.max(axis=1)


def fit_reference_logistic(train, test, target):
    """Fit with damped Newton steps; return classes, unscaled intercepts and coefficients, and test probabilities."""
    classes, codes = np.unique(train[target], return_inverse=True)
    feature_means = train[FEATURE_COLUMNS].mean()
    scale = train[FEATURE_COLUMNS].std() + 1
    x, x_test = (
        np.c_[np.ones(len(days)), (days[FEATURE_COLUMNS] - feature_means) / scale]
        for days in (train, test)
    )
    penalty = np.tile(np.r_[0, 1 / scale**2], len(classes))
    damped_penalty = np.where(penalty, penalty, 1e-9)
    trainable = slice(x.shape[1] if len(classes) == 2 else 0, None)
    weights = np.zeros(len(penalty))

    def predict_proba(features):
        logits = features @ weights.reshape(len(classes), -1).T
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))

    for _ in range(500):
        p = predict_proba(x)
        gradient = ((p - np.eye(len(classes))[codes]).T @ x).ravel() + penalty * weights
        class_indices = range(len(classes))
        hessian_blocks = [
            [(x.T * p[:, a] * ((a == b) - p[:, b])) @ x for b in class_indices]
            for a in class_indices
        ]
        step = np.linalg.solve(
            (np.block(hessian_blocks) + np.diag(damped_penalty))[trainable, trainable],
            gradient[trainable],
        )
        newton_decrement = math.sqrt(abs(step @ gradient[trainable]))
        weights[trainable] -= step / (1 + newton_decrement)
        if newton_decrement < 1e-6:
            weights_by_class = weights.reshape(len(classes), -1)
            coefficients = weights_by_class[:, 1:] / scale.to_numpy()
            return (
                classes,
                np.c_[
                    weights_by_class[:, 0] - coefficients @ feature_means.to_numpy(),
                    coefficients,
                ],
                predict_proba(x_test),
            )
    raise AssertionError("the direct solution did not converge")


def make_rated_diary(spark, ratings, rating_column="wellbeing"):
    """Build a synthetic diary where sleep increases linearly with the index of the day's rating in `ratings`."""
    rating_indices = [n % len(ratings) for n in range(120)]
    rows = [
        note(n, n, f"sleep {3 + 2 * i} h") | {rating_column: ratings[i]}
        for n, i in enumerate(rating_indices)
    ]
    return rated_days(make_notes_df(spark, *rows))


def test_regression_matches_pseudo_inverse_solution(spark, tables):
    train, test = split_train_test(load_labeled_days(tables, "wellbeing"))
    coefficients, predict = pseudo_inverse_fit(train)
    assert to_sorted_pandas(
        models.wellbeing_regression(spark, tables)
    ).predicted.to_numpy() == pytest.approx(predict(test))
    by_magnitude = sorted(
        zip(FEATURES, coefficients, strict=True), key=lambda pair: -abs(pair[1])
    )
    expected = [
        (name, rank, pytest.approx(value))
        for rank, (name, value) in enumerate(by_magnitude[:10], start=1)
    ]
    assert [
        tuple(row) for row in models.top_features(spark, tables).collect()
    ] == expected
    terms = dict(steps.linear_regression(spark, tables).collect())
    assert [terms[name] for name in FEATURES] == pytest.approx(coefficients, abs=1e-8)


def test_collinear_features_share_known_coefficient_with_many_partitions(
    spark, small_data_dir
):
    days = dataset.build_model_dataset(
        attach_wellbeing(spark, small_data_dir)
    ).repartition(13)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"):
        model = linear.fit(
            days.withColumn("wellbeing", F.expr("10 + 5 * sleep_hours + 0.002 * steps"))
        )
    assert model.intercept == pytest.approx(10)
    assert model.top_features(3) == [
        ("sleep_hours", 1, pytest.approx(10 / 3)),
        ("sleep_hours_roll7_delta", 2, pytest.approx(5 / 3)),
        ("sleep_hours_roll7_mean", 3, pytest.approx(5 / 3)),
    ]


@pytest.mark.parametrize("n_digits", [12, 30, 200, 400])
def test_pooled_model_is_robust_to_extreme_outlier(spark, folder, n_digits):
    outlier = note(
        0,
        0,
        f"sleep 3 h water {'9' * n_digits} ml",
        user_id=2,
        wellbeing=1.0,
        wellbeing_label="bad",
    )
    label_expr = F.expr("if(wellbeing > 2, 'good', 'bad')")
    normal_days = make_rated_diary(spark, [1.0, 2.0, 3.0, 4.0]).withColumn(
        "wellbeing_label", label_expr
    )
    days = normal_days.unionByName(rated_days(make_notes_df(spark, outlier)))
    scores = (
        training.train_baseline(days, folder)
        .orderBy("target")
        .select("r2", "accuracy")
        .collect()
    )
    assert (
        spark.read.parquet(f"{folder}/training_set")
        .where("user_id = 2")
        .first()
        .split_name
        == "train"
    )
    assert scores == [(1, None), (None, 1)]


def test_classifier_keeps_class_seen_only_on_outlier_day(spark):
    outlier_day = rated_days(
        make_notes_df(
            spark, note(0, 0, f"water {'9' * 200} ml", user_id=2, wellbeing_label="odd")
        )
    )
    days = dataset.training_set(
        make_rated_diary(spark, ["bad", "good"], "wellbeing_label").unionByName(
            outlier_day
        )
    )
    predictions = logistic.fit(days, "wellbeing_label").predict(days).collect()
    assert len(predictions) == 121 and all(
        row.predicted_label == row.wellbeing_label for row in predictions
    )


def test_training_jobs_report_and_exclude_non_finite_days(spark, folder):
    def make_rated_notes(user_id, first_text):
        texts = [f"sleep {n % 5} h {'' if n else first_text}" for n in range(40)]
        return [
            note(100 * user_id + n, n, text, user_id, wellbeing=n % 5.0)
            for n, text in enumerate(texts)
        ]

    days = rated_days(
        make_notes_df(
            spark,
            *make_rated_notes(1, f"water {'9' * 400} ml"),
            *make_rated_notes(2, ""),
        )
    )
    pooled = training.train_baseline(days, f"{folder}/pooled", ["wellbeing"])
    per_diary = training.train_per_diary(days, f"{folder}/each").orderBy("user_id")
    for name, result, expected in (
        ("pooled", pooled, [(73, 1)]),
        ("each", per_diary, [(33, 1), (40, 1)]),
    ):
        assert result.selectExpr("n_train + n_test", "r2").collect() == expected
        unusable_days = sorted(
            spark.read.parquet(f"{folder}/{name}/unusable_days").collect()
        )
        assert unusable_days == [
            (1, make_date(n), "water_ml_roll7_mean" if n else "water_ml")
            for n in range(7)
        ]
    with pytest.raises(ValueError, match="not finite"):
        logistic.fit(dataset.training_set(days), "wellbeing")


def test_degenerate_summaries():
    constant = numerics.Summary.of(np.array([[7.1, 1e-15, 70.0], [7.1, -1e-15, 70.0]]))
    with pytest.raises(ValueError, match="not finite"):
        numerics.Summary.of(np.array([[np.inf, 0, 1]]))
    intercept, coefficients = constant.least_squares()
    assert (
        constant.n_rows == 2
        and intercept == pytest.approx(70)
        and list(coefficients) == [0, 0]
    )
    assert (constant.r_squared(70, [0, 0]), constant.r_squared(71, [0, 0])) == (1, 0)
    assert numerics.Summary.of(np.array([[1.0, 2.0]])).r_squared(2, [0]) is None


def test_saved_model_scores_unrated_days(spark, data_dir, folder):
    days = attach_wellbeing(spark, data_dir)
    training.train_regression(days, folder)
    assert LinearModel.load(spark, folder).features == FEATURES
    _, predict = pseudo_inverse_fit(
        split_train_test(load_labeled_days(data_dir, "wellbeing"))[0]
    )
    expected = predict(
        to_sorted_pandas(dataset.build_model_dataset(days).where("wellbeing IS NULL"))
    )
    saved_model_predictions = training.score_unrated_days(
        days, f"{folder}-later", model_folder=folder
    )
    for predictions in (
        saved_model_predictions,
        models.score_unrated_days(spark, data_dir),
    ):
        assert to_sorted_pandas(predictions).predicted.to_numpy() == pytest.approx(
            expected
        )


def test_cross_validation_folds_are_grouped_by_user(spark, tables):
    days = load_labeled_days(tables, "wellbeing")
    folds = days.user_id.map(
        lambda user: int(hashlib.md5(f"42|{user}".encode()).hexdigest()[0], 16) // 4
    )
    actual = sorted(models.grouped_cross_validation(spark, tables).collect())
    for row, (fold, test) in zip(actual, days.groupby(folds), strict=True):
        predicted = pseudo_inverse_fit(days[folds != fold])[1](test)
        scores = (
            r_squared(test.wellbeing, predicted),
            math.sqrt(np.mean((test.wellbeing - predicted) ** 2)),
        )
        assert tuple(row) == pytest.approx(
            (fold, test.user_id.nunique(), len(days) - len(test), len(test), *scores)
        )


def test_within_user_slopes_match_fixed_effects_fit(spark, tables):
    days = load_labeled_days(tables, "wellbeing")
    indicators = days.user_id.to_numpy()[:, None] == days.user_id.unique()
    slopes = np.linalg.lstsq(np.c_[days[list(METRICS)], indicators], days.wellbeing)[0]
    counts = (len(days), days.user_id.nunique())
    expected = [
        (metric, pytest.approx(slope), *counts)
        for metric, slope in zip(METRICS, slopes, strict=False)
    ]
    assert [
        tuple(row) for row in models.within_user_regression(spark, tables).collect()
    ] == expected


@pytest.mark.parametrize(
    "labels", [None, ("good", "ok")], ids=["multinomial", "binary"]
)
def test_classifier_matches_reference_and_can_be_reloaded(
    spark, tables, folder, labels
):
    notes = read_notes(spark, tables)
    if labels:
        notes = notes.withColumn(
            "wellbeing_label",
            F.expr(f"if(wellbeing_label IN {labels}, wellbeing_label, NULL)"),
        )
    actual = to_sorted_pandas(training.train_classifier(rated_days(notes), folder))
    days = spark.read.parquet(f"{folder}/training_set").where(
        "wellbeing_label IS NOT NULL"
    )
    predicted, probability = predict_reference_logistic(
        *split_train_test(to_sorted_pandas(days)), "wellbeing_label"
    )
    assert list(actual.predicted_label) == list(predicted)
    assert actual.probability.to_numpy() == pytest.approx(probability, abs=1e-3)
    reported_accuracy = spark.read.parquet(f"{folder}/accuracy").first().accuracy
    assert reported_accuracy == pytest.approx(
        np.mean(actual.predicted_label == actual.wellbeing_label)
    )
    reloaded_predictions = logistic.LogisticModel.load(spark, folder).predict(
        days.where(dataset.IN_TEST)
    )
    assert list(to_sorted_pandas(reloaded_predictions).predicted_label) == list(
        actual.predicted_label
    )


@pytest.mark.parametrize(
    "n_coupled", [32, 4], ids=["full curvature", "rare classes uncoupled"]
)
def test_logistic_coefficients_match_reference(spark, data_dir, monkeypatch, n_coupled):
    monkeypatch.setattr(logistic, "_COUPLED_CLASSES", n_coupled)
    classes, expected, _ = fit_reference_logistic(
        *split_train_test(load_labeled_days(data_dir, "wellbeing_label")),
        "wellbeing_label",
    )
    terms = {
        row[:2]: row.coefficient
        for row in steps.logistic_regression(spark, data_dir).collect()
    }
    actual = np.array(
        [[terms[label, term] for term in ("intercept", *FEATURES)] for label in classes]
    )
    assert np.linalg.norm((actual - expected)[:, 1:]) < 1e-3 * np.linalg.norm(
        expected[:, 1:]
    )
    assert actual[:, 0] == pytest.approx(
        expected[:, 0] - expected[:, 0].mean(), abs=1e-2
    )


def test_baseline_reports_both_targets(spark, data_dir, folder):
    regression, classification = (
        training.train_baseline(attach_wellbeing(spark, data_dir), folder)
        .orderBy("target")
        .collect()
    )
    train, test = split_train_test(load_labeled_days(data_dir, "wellbeing"))
    r2 = round(r_squared(test.wellbeing, pseudo_inverse_fit(train)[1](test)), 3)
    assert regression == ("wellbeing", "regression", len(train), len(test), r2, None)
    train, test = split_train_test(load_labeled_days(data_dir, "wellbeing_label"))
    accuracy = np.mean(
        predict_reference_logistic(train, test, "wellbeing_label")[0]
        == test.wellbeing_label
    )
    assert classification[:5] == (
        "wellbeing_label",
        "classification",
        len(train),
        len(test),
        None,
    )
    assert classification.accuracy == pytest.approx(accuracy, abs=0.01)
    assert spark.read.parquet(f"{folder}/wellbeing/top_features").count() == 10
    codes = spark.read.parquet(f"{folder}/wellbeing_label/label_codes")
    assert collect_column(codes, "label", "label_code") == sorted(
        set(train.wellbeing_label)
    )


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([5.0], ("classification", None, None)),
        ([5.0, 10.0, 100.0], ("classification", None, 1.0)),
        ([1.0, 2.0, 3.0, 4.0], ("regression", 1.0, None)),
    ],
)
def test_uses_classification_for_up_to_three_distinct_scores(
    spark, folder, scores, expected
):
    days = make_rated_diary(spark, scores)
    pooled = training.train_baseline(days, folder, ["wellbeing"])
    for result in (pooled, training.train_per_diary(days, f"{folder}-own")):
        assert result.select("task", "r2", "accuracy").collect() == [expected]


def test_numeric_labels_are_encoded_in_numeric_order(spark):
    days = dataset.training_set(make_rated_diary(spark, [100.0, 5.0, 10.0]))
    assert collect_column(
        dataset.encode_labels(days, "wellbeing"), "wellbeing", "label_code"
    ) == [5, 10, 100]


def test_logistic_coefficients_use_original_feature_space(spark):
    days = dataset.training_set(
        make_rated_diary(spark, ["bad", "good"], "wellbeing_label")
    )
    model = logistic.fit(days, "wellbeing_label")
    rows = model.terms().collect()
    weights = {row.term: row.coefficient for row in rows if row.label == "good"}
    assert len(rows) == len(weights) == len(FEATURES) + 1
    assert logistic.fit(
        days.repartition(30), "wellbeing_label"
    ).weights == pytest.approx(model.weights, abs=1e-6)
    assert weights["sleep_hours"] > 1 and weights["steps"] == pytest.approx(0, abs=1e-9)


def test_per_diary_models_match_independent_fits(spark, tables, folder):
    actual = {
        row.user_id: row
        for row in training.train_per_diary(
            attach_wellbeing(spark, tables), folder
        ).collect()
    }
    days = load_labeled_days(tables, "user_id")
    assert set(actual) == set(days.user_id)
    for user_id, diary in days.groupby("user_id"):
        row, target = actual[user_id], (
            "wellbeing" if diary.wellbeing.count() else "wellbeing_label"
        )
        train, test = split_train_test(diary.dropna(subset=target))
        task = "regression" if diary.wellbeing.nunique() > 3 else "classification"
        assert row[1:5] == (target, task, len(train), len(test))
        if task == "regression" and len(train) and test.wellbeing.nunique() > 1:
            r2 = r_squared(test.wellbeing, pseudo_inverse_fit(train)[1](test))
            assert row.r2 == pytest.approx(r2, rel=1e-4, abs=6e-4)
        elif task == "classification" and train[target].nunique() > 1 and len(test):
            predicted, _ = predict_reference_logistic(train, test, target)
            assert row.accuracy == pytest.approx(
                np.mean(predicted == test[target]), abs=6e-4
            )
        else:
            assert row.accuracy is None and row.r2 in (None, 0, 1)
    n_regressions = sum(
        row.task == "regression" and row.n_train > 0 for row in actual.values()
    )
    assert spark.read.parquet(f"{folder}/top_features").count() == 10 * n_regressions


def test_task_type_is_inferred_per_file(spark, folder):
    def make_csv(ratings):
        records = (
            f"{make_date(n)},sleep {3 + 2 * (n % len(ratings))} h,{ratings[n % len(ratings)]}"
            for n in range(120)
        )
        return "\n".join(["date,note,wellbeing", *records])

    texts = [
        make_csv([10, 20, 30, 40]),
        make_csv([10, 20, 30, "fine"]),
        make_csv([""]),
        "not a diary",
    ]
    files = table(
        spark,
        "diary_files",
        [make_upload(file_id, text) for file_id, text in enumerate(texts)],
    )
    actual = (
        training.train_per_file(files, folder)
        .orderBy("file_id")
        .drop("n_train", "n_test")
        .collect()
    )
    reference_days = dataset.training_set(
        make_rated_diary(spark, ["10", "20", "30", "fine"], "wellbeing_label")
    )
    train, test = split_train_test(to_sorted_pandas(reference_days))
    accuracy = round(
        np.mean(
            predict_reference_logistic(train, test, "wellbeing_label")[0]
            == test.wellbeing_label
        ),
        3,
    )
    assert actual == [
        (0, "wellbeing", "regression", 1, None),
        (1, "wellbeing_label", "classification", None, accuracy),
    ]


def test_predicts_majority_class_for_identical_features(spark, folder):
    rows = [
        note(n, 0, None, user_id=n, wellbeing_label="ok" if n % 3 else "bad")
        for n in range(60)
    ]
    predictions = training.train_classifier(
        rated_days(make_notes_df(spark, *rows)), folder
    )
    assert {row.predicted_label for row in predictions.collect()} == {"ok"}


def test_logistic_fit_handles_unique_label_per_row():
    features = np.random.default_rng(0).normal(
        size=(300, len(FEATURES))
    ) * np.geomspace(1, 3000, len(FEATURES))
    assert list(
        numerics.fit_predict_logistic(features, np.arange(300), features)
    ) == list(range(300))


def test_forecast_beats_naive_baselines_on_latest_dates(spark, large_data_dir):
    scores = load_labeled_days(large_data_dir, "wellbeing")[[*DAY, "wellbeing"]]
    pairs = scores.merge(
        scores.assign(date=scores.date + np.timedelta64(1, "D")),
        on=DAY,
        suffixes=("", "_before"),
    )
    dates = sorted(set(pairs.date))
    is_test = pairs.date >= dates[-math.ceil(len(dates) / 4)]
    actual = to_sorted_pandas(models.wellbeing_forecast(spark, large_data_dir))
    assert list(actual.wellbeing) == list(pairs.wellbeing[is_test])
    assert list(actual.previous_wellbeing) == list(pairs.wellbeing_before[is_test])
    forecast_mse, *baseline_mses = (
        np.mean((actual.wellbeing - prediction) ** 2)
        for prediction in (
            actual.predicted,
            actual.previous_wellbeing,
            pairs.wellbeing[~is_test].mean(),
        )
    )
    assert forecast_mse < 0.9 * min(baseline_mses)


def test_forecast_has_no_same_day_or_future_leakage(spark, data_dir, folder):
    notes = read_notes(spark, data_dir)
    before = training.train_forecast(rated_days(notes), folder)
    first_date = before.agg(F.min("date")).first()[0]
    in_test_period = f"trim(note_date) >= '{first_date}'"
    changes = {
        "wellbeing": f"if({in_test_period}, wellbeing / 2, wellbeing)",
        "note": f"if({in_test_period}, 'sleep 1 h', note)",
    }
    modified_notes = notes.withColumns(
        {name: F.expr(expression) for name, expression in changes.items()}
    )
    after = training.train_forecast(rated_days(modified_notes), f"{folder}-changed")
    first_day_forecasts = (
        df.where(F.col("date") == first_date).select("user_id", "predicted")
        for df in (after, before)
    )
    assert_same_rows(*(df.collect() for df in first_day_forecasts))


def test_clustering_converges_and_is_deterministic(spark, data_dir, folder):
    notes = read_notes(spark, data_dir)
    users = (
        training.segment_people(logged_days(notes), folder)
        .orderBy("user_id")
        .toPandas()
    )
    share_columns = list(segments.HABIT_SHARE_COLUMNS)
    centroids = (
        spark.read.parquet(f"{folder}/centres")
        .orderBy("segment")
        .toPandas()[share_columns]
        .to_numpy()
    )
    assert len(centroids) == 4 and centroids == pytest.approx(
        users.groupby("segment")[share_columns].mean().to_numpy()
    )
    nearest_centroid = np.linalg.norm(
        users[share_columns].to_numpy()[:, None] - centroids, axis=2
    ).argmin(axis=1)
    assert np.mean(nearest_centroid == users.segment) >= 0.98
    for n_partitions in (4, 12):
        with setting(spark, "spark.sql.shuffle.partitions", n_partitions):
            rerun = training.segment_people(
                logged_days(notes.repartition(3)), f"{folder}-{n_partitions}"
            )
        assert collect_column(rerun, "segment", "user_id") == list(users.segment)


@pytest.mark.parametrize("n_profiles", [1, 3, 4, 5])
def test_no_empty_segments_with_few_distinct_profiles(spark, n_profiles):
    rows = [
        (user_id, min(user_id, n_profiles - 1) / 10, *[0.0] * 6)
        for user_id in range(200)
    ]
    ddl = "user_id bigint, " + ", ".join(
        f"{name} double" for name in segments.HABIT_SHARE_COLUMNS
    )
    users = segments.assign_segments(create_local_df(spark, rows, ddl))
    assignments = users.select("sleep_share", "segment").distinct().collect()
    assert len(assignments) == n_profiles and {
        row.segment for row in assignments
    } == set(range(min(n_profiles, 4)))


def test_intent_model_is_fitted_on_training_split_only(spark, data_dir, folder):
    notes = read_notes(spark, data_dir)
    reviews = read_table(spark, data_dir, "intent_reviews")
    actual = training.classify_intents(notes, reviews, folder)
    expected_query = """
        SELECT note_id, arg_max(intent, review_id) AS verdict,
               CASE WHEN verdict IS NULL THEN 'unreviewed' WHEN md5('42|' || note_id) < '4' THEN 'test' ELSE 'train' END
        FROM diary_notes LEFT JOIN intent_reviews USING (note_id) GROUP BY note_id"""
    assert_same_rows(
        actual.drop("predicted_intent").collect(),
        connect(data_dir).sql(expected_query).fetchall(),
    )
    assert spark.read.parquet(f"{folder}/accuracy").first().accuracy > 0.88
    predictions = actual.select("note_id", "predicted_intent").collect()
    reloaded_predictions = intent.predict(intent.IntentModel.load(spark, folder), notes)
    assert_same_rows(
        reloaded_predictions.select("note_id", "predicted_intent").distinct().collect(),
        predictions,
    )
    non_test_reviews = reviews.join(actual.where(dataset.IN_TEST), "note_id", "anti")
    retrained_predictions = training.classify_intents(
        notes, non_test_reviews, f"{folder}-blind"
    )
    assert_same_rows(
        retrained_predictions.select("note_id", "predicted_intent").collect(),
        predictions,
    )


def test_noise_notes_are_saved_separately_and_excluded_from_daily_rollup(
    spark, data_dir, folder
):
    notes = read_notes(spark, data_dir)
    reviews = read_table(spark, data_dir, "intent_reviews")
    cleaned = training.remove_noise(notes, reviews, folder)
    noise_notes = spark.read.parquet(f"{folder}/set_aside")
    daily_noise_ids = [row.set_aside_ids for row in cleaned.collect()]
    assert all(ids == sorted(ids) for ids in daily_noise_ids) and sorted(
        sum(daily_noise_ids, [])
    ) == collect_column(noise_notes, "note_id", "note_id")
    assert {row.predicted_intent for row in noise_notes.collect()} == set(
        intent.NOISE_INTENTS
    )
    denoised_days = logged_days(
        notes.distinct().join(noise_notes, "note_id", "anti")
    ).drop("n_notes")
    expected = (
        logged_days(notes.distinct())
        .select(*DAY, "n_notes")
        .join(denoised_days, DAY, "left")
        .fillna(0)
    )
    assert_same_rows(cleaned.drop("set_aside_ids").collect(), expected.collect())
    test_labels = (
        intent.get_latest_intent_labels(reviews)
        .where(dataset.IN_TEST)
        .join(notes, "note_id", "semi")
        .toPandas()
    )
    is_noise = test_labels.intent.isin(intent.NOISE_INTENTS)
    assert (
        test_labels.note_id.isin(sum(daily_noise_ids, [])) != is_noise
    ).sum() < 0.3 * is_noise.sum()


def test_extractor_comparison_matches_standalone_job_metrics(spark, data_dir, folder):
    notes = read_notes(spark, data_dir)
    readings = read_table(spark, data_dir, "wearable_readings")
    actual = evaluation.compare_extractors(notes, readings, folder).collect()
    reports = {}
    for kind in EXTRACTOR_KINDS:
        days = runtime.checkpoint(
            rated_days(notes.distinct(), extractor=Extractor(kind))
        )
        reports[kind] = set(weekly_reports(add_features(days)).collect())
        agreement = wearables.compute_step_agreement(
            wearables.merge_with_diary(days, readings)
        ).toPandas()
        train, test = split_train_test(
            dataset.training_set(days).where("wellbeing IS NOT NULL").toPandas()
        )
        r2 = pytest.approx(
            r_squared(test.wellbeing, pseudo_inverse_fit(train)[1](test))
        )
        n_values = (days.select(*METRICS).toPandas() > 0).to_numpy().sum()
        agreement_and_split_counts = (
            agreement.n_days.sum(),
            agreement.n_close.sum(),
            len(train),
            len(test),
        )
        assert (
            kind,
            days.count(),
            n_values,
            len(reports[kind] - reports["strict"]),
            *agreement_and_split_counts,
            r2,
        ) in actual


def test_overflow_nulls_r2_only_for_extractors_that_parse_the_value(spark, folder):
    texts = [f"water {'9' * 400} ml", *(f"sleep {n % 5} h" for n in range(1, 40))]
    notes = make_notes_df(
        spark, *(note(n, n, text, wellbeing=n % 5.0) for n, text in enumerate(texts))
    )
    actual = evaluation.compare_extractors(
        notes, table(spark, "wearable_readings", []), folder
    )
    expected = [
        ("markless", 40, None),
        ("strict", 40, None),
        ("tolerant", 40, pytest.approx(1)),
    ]
    assert (
        sorted(actual.selectExpr("extractor", "n_train + n_test", "r2").collect())
        == expected
    )


def test_single_known_intent_is_predicted_for_every_note(spark, folder):
    notes = make_notes_df(
        spark,
        *(
            note(note_id, 0, None if note_id % 2 else "sleep 7 h")
            for note_id in range(20)
        ),
    )
    reviews = table(
        spark,
        "intent_reviews",
        [{"review_id": n, "note_id": n, "intent": "log"} for n in range(10)],
    )
    assert (
        collect_column(
            training.classify_intents(notes, reviews, folder),
            "predicted_intent",
            "note_id",
        )
        == ["log"] * 20
    )


def test_goal_suggestions_reflect_per_user_habit_effects(spark):
    rng = np.random.default_rng(4)

    def make_user_days(user_id, score_expr, n_days=300):
        sleep_hours = rng.choice([5.0, 6, 7, 8], n_days)
        step_counts = rng.choice([3000.0, 5000, 7000, 9000], n_days)
        habits = make_daily_df(
            spark, user_id=user_id, sleep_hours=sleep_hours, steps=step_counts
        )
        return habits.selectExpr("*", f"double({score_expr}) AS wellbeing")

    days = (
        make_user_days(1, "20 + 8 * sleep_hours")
        .union(make_user_days(2, "30 + steps / 200"))
        .union(make_user_days(3, "60 + 2 * sleep_hours - steps / 500"))
        .union(make_user_days(4, "NULL"))
        .union(make_user_days(5, "50", n_days=3))
    )
    goals = table(
        spark,
        "user_goals",
        [
            make_goal(1, "sleep_hours", 6.0, 0),
            make_goal(2, "steps", 20000.0, 0, user_id=2),
        ],
    )
    actual = suggestions.suggest_goals(days, goals).collect()
    top_goals = {
        row.user_id: (row.goal_name, row.advice) for row in actual if row.goal_rank == 1
    }
    assert top_goals[1] == ("sleep_hours", "stretch") and top_goals[2] == (
        "steps",
        "ease",
    )
    suggested = {
        user_id: {row.goal_name for row in actual if row.user_id == user_id}
        for user_id in (3, 4, 5)
    }
    assert suggested == {3: {"sleep_hours"}, 4: {"sleep_hours", "steps"}, 5: set()}
    assert all(
        row.reach_share >= 0.25 and row.suggested_goal > row.recent_mean
        for row in actual
    )
