"""Jobs that fit, evaluate and save models. Test rows are never used for fitting.

The wellbeing jobs take ``daily.rated_days``: all logged days, with ratings where available.
A run with too few ratings saves no model and leaves any previously saved model in place. Days with
a non-finite feature are written to ``unusable_days`` and excluded from fitting, evaluation and counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.columns import FEATURES, METRICS, USER_KEYS, USER_DAY_KEYS
from daybook.functions.sql import exprs, quote
from daybook.models import (
    dataset,
    forecast,
    intent,
    labels,
    linear,
    logistic,
    per_diary,
    segments,
)
from daybook.models.dataset import IN_TEST, IN_TRAINING, LABEL, REGRESSION, SCORE
from daybook.models.linear import TOP_FEATURES_DDL, LinearModel
from daybook.operators import daily, uploads
from daybook.operators.extractors import STRICT, Extractor
from daybook.runtime import checkpoint
from daybook.sources.tables import create_local_df, write_table


def prepare_training_days(
    days: DataFrame, output: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Write ``days`` to ``training_set``, record invalid rows and reasons in ``unusable_days``, and return the rest.

    The table is materialized because fitting scans its input several times, and to record each model's input data.
    """
    training_set = write_table(days, output, "training_set")
    reason_sql = dataset.first_non_finite_sql(features)
    write_table(
        training_set.selectExpr(*USER_DAY_KEYS, f"{reason_sql} AS non_finite").dropna(),
        output,
        "unusable_days",
    )
    return training_set.filter(f"{reason_sql} IS NULL")


def train_baseline(
    rated_days: DataFrame, output: str, targets: Sequence[str] = (SCORE, LABEL)
) -> DataFrame:
    """Select, fit and evaluate one pooled model for the score and one for the label; write their ``scores``.

    Each model is saved in a folder named after its target, with ``top_features`` or ``label_codes``.
    """
    training_set = _store_training_set(rated_days, output)
    results = []
    split_counts_template = (
        "array(count({0}) FILTER (WHERE {1}), count({0}) FILTER (WHERE {2}))"
    )
    split_counts = training_set.agg(
        *exprs(
            *(
                split_counts_template.format(target, IN_TRAINING, IN_TEST)
                for target in targets
            )
        )
    ).first()
    for target, (n_train, n_test) in zip(targets, split_counts, strict=True):
        task = dataset.choose_task(training_set, target)
        folder = f"{output}/{target}"
        r2 = _regression_r2(training_set, folder) if task == REGRESSION else None
        accuracy = (
            _classifier_accuracy(training_set, target, folder)
            if task != REGRESSION
            else None
        )
        results.append((target, task, n_train, n_test, r2, accuracy))
    ddl = "target string, task string, n_train bigint, n_test bigint, r2 double, accuracy double"
    return write_table(
        dataset.round_measures(create_local_df(rated_days.sparkSession, results, ddl)),
        output,
        "scores",
    )


def train_regression(rated_days: DataFrame, output: str) -> DataFrame:
    """Fit and save the pooled linear ``model``, and return its predictions for the scored test days."""
    scored_days = _store_training_set(rated_days, output).filter(f"{SCORE} IS NOT NULL")
    model = _fit_and_save(scored_days.filter(IN_TRAINING), output)
    return linear.predict(model, scored_days.filter(IN_TEST)).select(
        *USER_DAY_KEYS, SCORE, "predicted"
    )


def score_unrated_days(
    rated_days: DataFrame, output: str, model_folder: str | None = None
) -> DataFrame:
    """Write ``predictions`` for days without a score, using the linear model saved in ``model_folder``.

    If ``model_folder`` is None, a model is first fitted and saved in ``output``.
    """
    days = dataset.build_model_dataset(rated_days)
    if model_folder is None:
        days = write_table(days, output, "days")
        training_days = prepare_training_days(
            days.filter(f"{SCORE} IS NOT NULL AND {IN_TRAINING}"), output
        )
        model_folder = output if _fit_and_save(training_days, output) else None
    model = (
        LinearModel.load(rated_days.sparkSession, model_folder)
        if model_folder
        else None
    )
    predictions = linear.predict(model, days.filter(f"{SCORE} IS NULL")).select(
        *USER_DAY_KEYS, "predicted"
    )
    return write_table(predictions, output, "predictions")


def train_classifier(rated_days: DataFrame, output: str) -> DataFrame:
    """Fit and save the pooled logistic ``model``; write test ``predictions`` and their ``accuracy``."""
    labelled_days = _store_training_set(rated_days, output).filter(
        f"{LABEL} IS NOT NULL"
    )
    classifier = logistic.fit(labelled_days.filter(IN_TRAINING), LABEL)
    if classifier:
        classifier.save(output)
        test_predictions = classifier.predict(labelled_days.filter(IN_TEST))
    else:
        test_predictions = labelled_days.filter("false").selectExpr(
            "*", f"{LABEL} AS predicted_label", "double(NULL) AS probability"
        )
    predictions = write_table(
        test_predictions.select(
            *USER_DAY_KEYS, LABEL, "predicted_label", "probability"
        ),
        output,
        "predictions",
    )
    write_table(labels.accuracy(predictions, LABEL), output, "accuracy")
    return predictions


def train_per_diary(rated_days: DataFrame, output: str) -> DataFrame:
    """Fit one model per user; write their ``scores`` and the ``top_features`` of each regression."""
    return _store_diary_models(per_diary.fit_per_diary(rated_days), "user_id", output)


def train_per_file(
    files: DataFrame, output: str, extractor: Extractor = STRICT
) -> DataFrame:
    """Like ``train_per_diary``, but treat each valid CSV file with ratings as a separate diary."""
    records = uploads.extract_rated_records(
        uploads.check_files(files, extractor.date_layout)
    )
    rated_days = daily.rollup_with_ratings(extractor.with_metrics(records), ["file_id"])
    return _store_diary_models(
        per_diary.fit_per_diary(rated_days, "file_id"), "file_id", output
    )


def train_forecast(rated_days: DataFrame, output: str) -> DataFrame:
    """Fit and save the next-day ``model`` using a time-based split, and return its forecasts for the test dates."""
    pairs = write_table(forecast.build_day_pairs(rated_days), output, "pairs")
    is_test = f"date >= DATE '{forecast.first_test_date(pairs)}'"
    model = _fit_and_save(
        pairs.filter(f"NOT {is_test}"), output, forecast.PREDICTORS, forecast.TARGET
    )
    clamped_sql = f"{forecast.clamp_score_sql('predicted')} AS predicted"
    return linear.predict(model, pairs.filter(is_test)).selectExpr(
        *USER_DAY_KEYS, "previous_wellbeing", SCORE, clamped_sql
    )


def segment_people(days: DataFrame, output: str) -> DataFrame:
    """Write each user's profile and lifestyle segment to ``segments``, and the segment centroids to ``centres``."""
    assignments = segments.assign_segments(segments.build_habit_profiles(days))
    user_segments = write_table(assignments, output, "segments")
    write_table(segments.segment_centres(user_segments), output, "centres")
    return user_segments


def classify_intents(notes: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Fit and save the intent ``model``; write every note's intent to ``intents``, and the test ``accuracy``."""
    intent_labels = write_table(
        intent.get_latest_intent_labels(reviews), output, "verdicts"
    )
    predictions = intent.predict(
        _fit_intents(notes, intent_labels, output), notes.select("note_id", "note")
    ).drop("note")
    joined = predictions.distinct().join(intent_labels, "note_id", "left")
    intents = write_table(
        joined.selectExpr(
            "note_id",
            "intent",
            "coalesce(split_name, 'unreviewed') AS split_name",
            "predicted_intent",
        ),
        output,
        "intents",
    )
    write_table(
        labels.accuracy(intents.filter(IN_TEST), "intent", "predicted_intent"),
        output,
        "accuracy",
    )
    return intents


def remove_noise(
    notes: DataFrame, reviews: DataFrame, output: str, extractor: Extractor = STRICT
) -> DataFrame:
    """Write ``cleaned_days``, excluding plans, questions and chatter from the habit metrics.

    The intent ``model`` is fitted, saved and reloaded. Notes classified as noise are written to ``set_aside``
    with their text. Notes are deduplicated, and a day keeps its row even if all its notes are noise.
    """
    intent_labels = write_table(
        intent.get_latest_intent_labels(reviews), output, "verdicts"
    )
    model = _fit_intents(notes, intent_labels, output) and intent.IntentModel.load(
        notes.sparkSession, output
    )
    parsed = (
        extractor.parse(notes)
        .filter("date IS NOT NULL")
        .select("note_id", *USER_DAY_KEYS, "note", *METRICS)
    )
    is_noise = (
        f"(predicted_intent IN ({', '.join(map(quote, intent.NOISE_INTENTS))})) IS TRUE"
    )
    # Keep the text only for noise notes to reduce shuffle size.
    classified = intent.predict(model, parsed).selectExpr(
        "* EXCEPT (note)", f"if({is_noise}, note, NULL) AS note"
    )
    classified = checkpoint(classified.distinct())
    write_table(classified.filter(is_noise).drop(*METRICS), output, "set_aside")
    days = daily.aggregate_by_day(
        classified,
        USER_KEYS,
        "count(*) AS n_notes",
        f"sort_array(collect_list(note_id) FILTER (WHERE {is_noise})) AS set_aside_ids",
        *(
            f"coalesce({daily.daily_metric_sql(name, f'if({is_noise}, NULL, {name})')}, 0) AS {name}"
            for name in METRICS
        ),
    )
    return write_table(days, output, "cleaned_days")


def _fit_intents(
    notes: DataFrame, intent_labels: DataFrame, output: str
) -> intent.IntentModel | None:
    model = intent.fit(checkpoint(intent.get_training_notes(notes, intent_labels)))
    if model:
        model.save(output)
    return model


def _store_training_set(rated_days: DataFrame, output: str) -> DataFrame:
    return prepare_training_days(dataset.training_set(rated_days), output)


def _store_diary_models(fit_results: DataFrame, key: str, output: str) -> DataFrame:
    scores = write_table(fit_results, output, "scores")
    write_table(scores.selectExpr(key, "inline(top_features)"), output, "top_features")
    write_table(
        scores.selectExpr(key, "inline(unusable_days)"), output, "unusable_days"
    )
    return scores.drop("top_features", "unusable_days")


def _fit_and_save(
    training_days: DataFrame,
    folder: str,
    features: Sequence[str] = FEATURES,
    target: str = SCORE,
) -> LinearModel | None:
    model = linear.fit(training_days, features, target)
    if model:
        model.save(training_days.sparkSession, folder)
    return model


def _regression_r2(training_set: DataFrame, folder: str) -> float | None:
    summaries = linear.summarize(training_set, FEATURES, SCORE, part=IN_TEST)
    train_summary = summaries.get(0)
    test_summary = summaries.get(1)
    if train_summary is None:
        return None
    spark = training_set.sparkSession
    model = LinearModel.solve(train_summary, FEATURES)
    model.save(spark, folder)
    write_table(
        create_local_df(spark, model.top_features(), TOP_FEATURES_DDL),
        folder,
        "top_features",
    )
    return test_summary and test_summary.r_squared(model.intercept, model.coefficients)


def _classifier_accuracy(
    training_set: DataFrame, target: str, folder: str
) -> float | None:
    labelled_days = training_set.filter(f"{target} IS NOT NULL")
    classifier = logistic.fit(labelled_days.filter(IN_TRAINING), target)
    if classifier is None:
        return None
    classifier.save(folder)
    return (
        labels.accuracy(classifier.predict(labelled_days.filter(IN_TEST)), target)
        .first()
        .accuracy
    )
