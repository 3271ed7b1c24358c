"""Queries that prepare, fit and apply models."""

from pyspark.sql import DataFrame, SparkSession

from daybook.columns import METRICS
from daybook.jobs import evaluation, training
from daybook.jobs.retraining import MonthlyModelStore
from daybook.models import contributions, dataset, linear, phases, suggestions
from daybook.operators.terms import load_vocabulary
from daybook.plans.days import attach_wellbeing, daily_rollup
from daybook.runtime import new_work_path
from daybook.sources.tables import read_notes, read_table, create_local_df


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated days with their 24 features and a deterministic 75/25 train/test split."""
    return dataset.training_set(attach_wellbeing(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wellbeing label's class index and its counts in the train and test splits."""
    return dataset.encode_labels(training_set(spark, data_dir))


def wellbeing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, fit, save and evaluate the pooled models for the wellbeing score and label."""
    return training.train_baseline(
        attach_wellbeing(spark, data_dir), new_work_path(spark, "baseline")
    )


def per_diary_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, fit and evaluate a separate model for each user."""
    return training.train_per_diary(
        attach_wellbeing(spark, data_dir), new_work_path(spark, "diary-models")
    )


def wellbeing_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the linear model, and predict the scores of the held-out days."""
    return training.train_regression(
        attach_wellbeing(spark, data_dir), new_work_path(spark, "regression")
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features with the largest coefficients in the linear model."""
    train = training_set(spark, data_dir).filter(dataset.IN_TRAINING)
    model = linear.fit(
        training.prepare_training_days(train, new_work_path(spark, "top-features"))
    )
    return create_local_df(
        spark, model.top_features() if model else [], linear.TOP_FEATURES_DDL
    )


def wellbeing_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic model, and predict the labels of the held-out days."""
    return training.train_classifier(
        attach_wellbeing(spark, data_dir), new_work_path(spark, "classifier")
    )


def score_unrated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved linear model to every logged day that has no score."""
    return training.score_unrated_days(
        attach_wellbeing(spark, data_dir), new_work_path(spark, "scoring")
    )


def grouped_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the linear model on held-out users, since overlapping windows leak data in a split by day."""
    days = training.prepare_training_days(
        training_set(spark, data_dir), new_work_path(spark, "cross-validation")
    )
    return linear.grouped_cross_validation(days)


def within_user_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each habit's within-user association with wellbeing, controlling for the user's baseline rating."""
    scored_days = attach_wellbeing(spark, data_dir).filter(
        f"{dataset.SCORE} IS NOT NULL"
    )
    return linear.within_user_regression(
        training.prepare_training_days(
            scored_days, new_work_path(spark, "within-person"), METRICS
        )
    )


def wellbeing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day scores for the latest 25% of dates, using a model trained on the earlier dates."""
    return training.train_forecast(
        attach_wellbeing(spark, data_dir), new_work_path(spark, "forecast")
    )


def monthly_model_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear model for each month on data received before it, and evaluate it on that month."""
    return MonthlyModelStore(spark, new_work_path(spark, "monthly-models")).retrain(
        read_notes(spark, data_dir)
    )


def weekly_wellbeing_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each habit's contribution, in points, to the linear model's weekly wellbeing prediction per user."""
    return contributions.weekly_contributions(attach_wellbeing(spark, data_dir))


def habit_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phases between change points in each user's sleep, steps, water or screen time."""
    return phases.detect_habit_phases(daily_rollup(spark, data_dir))


def personal_goal_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest attainable goals for each user, ranked by predicted wellbeing gain."""
    return suggestions.suggest_goals(
        attach_wellbeing(spark, data_dir), read_table(spark, data_dir, "user_goals")
    )


def lifestyle_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four lifestyle segments."""
    return training.segment_people(
        daily_rollup(spark, data_dir), new_work_path(spark, "segments")
    )


def note_intent_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an intent classifier on labelled notes, and classify every note as a log, plan, question or chatter."""
    reviews = read_table(spark, data_dir, "intent_reviews")
    return training.classify_intents(
        read_notes(spark, data_dir), reviews, new_work_path(spark, "intents")
    )


def intent_noise_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics, excluding notes that the intent model classifies as plans, questions or chatter."""
    reviews = read_table(spark, data_dir, "intent_reviews")
    return training.remove_noise(
        read_notes(spark, data_dir), reviews, new_work_path(spark, "noise")
    )


def extractor_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate strict, markless and tolerant extraction on device step agreement and wellbeing prediction."""
    vocabulary = load_vocabulary(read_table(spark, data_dir, "vocabulary_terms"))
    notes = read_notes(spark, data_dir)
    readings = read_table(spark, data_dir, "wearable_readings")
    return evaluation.compare_extractors(
        notes, readings, new_work_path(spark, "extractors"), vocabulary
    )
