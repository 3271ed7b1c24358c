"""Compare every query that can be expressed in SQL against DuckDB."""

import pytest

from daybook.cli import QUERIES
from daybook.plans import (
    days,
    days_sql,
    insights,
    insights_sql,
    models,
    models_sql,
    notes,
    notes_sql,
    population,
    population_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    uploads,
    uploads_sql,
)
from tests.support import assert_matches_sql, connect

SQL_BY_QUERY = {
    notes.validate_notes: notes_sql.VALIDATE_NOTES,
    notes.normalize_notes: notes_sql.NORMALIZE_NOTES,
    notes.metric_mentions: notes_sql.METRIC_MENTIONS,
    notes.parse_notes: notes_sql.PARSE_NOTES,
    notes.parse_notes_markless: notes_sql.PARSE_NOTES_MARKLESS,
    notes.custom_vocabulary: notes_sql.CUSTOM_VOCABULARY,
    notes.extraction_coverage: notes_sql.EXTRACTION_COVERAGE,
    notes.vocabulary_candidates: notes_sql.VOCABULARY_CANDIDATES,
    notes.cross_topic_numbers: notes_sql.CROSS_TOPIC_NUMBERS,
    notes.misspelled_keywords: notes_sql.MISSPELLED_KEYWORDS,
    notes.extraction_review_sample: notes_sql.EXTRACTION_REVIEW_SAMPLE,
    notes.repeated_note_inflation: notes_sql.REPEATED_NOTE_INFLATION,
    days.daily_rollup: days_sql.DAILY_ROLLUP,
    days.attach_wellbeing: days_sql.ATTACH_WELLBEING,
    days.daily_features: days_sql.DAILY_FEATURES,
    days.daily_features_csv_export: days_sql.DAILY_FEATURES,
    days.recent_days: days_sql.RECENT_DAYS,
    days.exercise_streak_runs: days_sql.EXERCISE_STREAK_RUNS,
    days.calendar_features: days_sql.CALENDAR_FEATURES,
    days.carried_forward_days: days_sql.CARRIED_FORWARD_DAYS,
    days.unusual_days: days_sql.UNUSUAL_DAYS,
    days.logging_adherence: days_sql.LOGGING_ADHERENCE,
    days.smoothed_trends: days_sql.SMOOTHED_TRENDS,
    days.dashboard_cards: days_sql.DASHBOARD_CARDS,
    days.weekend_effect: days_sql.WEEKEND_EFFECT,
    days.wearable_daily_merge: days_sql.WEARABLE_DAILY_MERGE,
    days.wearable_step_agreement: days_sql.WEARABLE_STEP_AGREEMENT,
    days.note_edits_merge: days_sql.NOTE_EDITS_MERGE,
    days.daily_features_refresh: days_sql.DAILY_FEATURES_REFRESH,
    insights.weekly_insights: insights_sql.WEEKLY_INSIGHTS,
    insights.week_stats: insights_sql.WEEK_STATS,
    insights.insight_flags: insights_sql.INSIGHT_FLAGS,
    insights.insight_messages: insights_sql.INSIGHT_MESSAGES,
    insights.insights_by_window_length: insights_sql.INSIGHTS_BY_WINDOW_LENGTH,
    insights.weekly_insights_markless: insights_sql.WEEKLY_INSIGHTS_MARKLESS,
    insights.threshold_sweep: insights_sql.THRESHOLD_SWEEP,
    insights.personal_goal_insights: insights_sql.PERSONAL_GOAL_INSIGHTS,
    insights.goal_attainment: insights_sql.GOAL_ATTAINMENT,
    insights.insight_history: insights_sql.INSIGHT_HISTORY,
    insights.warning_episodes: insights_sql.WARNING_EPISODES,
    insights.insight_prevalence: insights_sql.INSIGHT_PREVALENCE,
    insights.tip_follow_through: insights_sql.TIP_FOLLOW_THROUGH,
    population.population_summary: population_sql.POPULATION_SUMMARY,
    population.peer_percentiles: population_sql.PEER_PERCENTILES,
    population.wellbeing_correlations: population_sql.WELLBEING_CORRELATIONS,
    population.next_day_sleep_effects: population_sql.NEXT_DAY_SLEEP_EFFECTS,
    population.frequent_habit_sets: population_sql.FREQUENT_HABIT_SETS,
    uploads.diary_csv_to_report: uploads_sql.DIARY_CSV_TO_REPORT,
    uploads.diary_csv_validation: uploads_sql.DIARY_CSV_VALIDATION,
    uploads.diary_csv_import: uploads_sql.DIARY_CSV_IMPORT,
    uploads.diary_reupload_upsert: uploads_sql.DIARY_REUPLOAD_UPSERT,
    uploads.consolidated_diary_run: uploads_sql.CONSOLIDATED_DIARY_RUN,
    uploads.select_task: uploads_sql.SELECT_TASK,
    models.training_set: models_sql.TRAINING_SET,
    models.encode_labels: models_sql.ENCODE_LABELS,
    streams.stream_parse_notes: streams_sql.DISTINCT_PARSED_NOTES,
    streams.stream_daily_rollup: days_sql.DAILY_ROLLUP,
    streams.stream_latest_features: streams_sql.LATEST_FEATURES,
    streams.stream_weekly_insights: streams_sql.EDITED_WEEKLY_REPORTS,
    streams.stream_warning_notifications: streams_sql.WARNING_NOTIFICATIONS,
    streams.stream_goal_alerts: streams_sql.COFFEE_ALERTS,
    streams.stream_arrival_monitor: streams_sql.HOURLY_ARRIVALS,
    streams.stream_workout_heart_rate: streams_sql.WORKOUT_HEART_RATES,
    streams.stream_csv_inbox: streams_sql.NEWEST_FILE_REPORTS,
}

SQL_BY_STEP = {
    steps.parse_date: steps_sql.PARSE_DATE,
    steps.text_fold: steps_sql.TEXT_FOLD,
    steps.thai_digits: steps_sql.THAI_DIGITS,
    steps.strip_symbols: steps_sql.STRIP_SYMBOLS,
    steps.collapse_whitespace: steps_sql.COLLAPSE_WHITESPACE,
    steps.extract_sleep: steps_sql.EXTRACT_SLEEP,
    steps.extract_steps: steps_sql.EXTRACT_STEPS,
    steps.extract_exercise: steps_sql.EXTRACT_EXERCISE,
    steps.extract_water_ml: steps_sql.EXTRACT_WATER_ML,
    steps.extract_water_litres: steps_sql.EXTRACT_WATER_LITRES,
    steps.extract_screen_minutes: steps_sql.EXTRACT_SCREEN_MINUTES,
    steps.extract_screen_hours: steps_sql.EXTRACT_SCREEN_HOURS,
    steps.extract_coffee: steps_sql.EXTRACT_COFFEE,
    steps.extract_alcohol: steps_sql.EXTRACT_ALCOHOL,
    steps.extract_junk_food: steps_sql.EXTRACT_JUNK_FOOD,
    steps.note_metrics: steps_sql.NOTE_METRICS,
    steps.fill_defaults: steps_sql.FILL_DEFAULTS,
    steps.exercise_flag: steps_sql.EXERCISE_FLAG,
    steps.weekend_flag: steps_sql.WEEKEND_FLAG,
    steps.order_days: steps_sql.ORDER_DAYS,
    steps.rolling_mean: steps_sql.ROLLING_MEAN,
    steps.rolling_delta: steps_sql.ROLLING_DELTA,
    steps.exercise_streak: steps_sql.EXERCISE_STREAK,
    steps.sleep_deficit: steps_sql.SLEEP_DEFICIT,
    steps.last_n_days: steps_sql.LAST_N_DAYS,
    steps.short_sleep_pairs: steps_sql.SHORT_SLEEP_PAIRS,
    steps.week_day_counts: steps_sql.WEEK_DAY_COUNTS,
    steps.latest_sleep_deficit: steps_sql.LATEST_SLEEP_DEFICIT,
    steps.highlight_streak: steps_sql.HIGHLIGHT_STREAK,
    steps.highlight_sleep: steps_sql.HIGHLIGHT_SLEEP,
    steps.highlight_low_caffeine: steps_sql.HIGHLIGHT_LOW_CAFFEINE,
    steps.warn_short_sleep: steps_sql.WARN_SHORT_SLEEP,
    steps.warn_low_activity: steps_sql.WARN_LOW_ACTIVITY,
    steps.warn_caffeine_spike: steps_sql.WARN_CAFFEINE_SPIKE,
    steps.warn_low_water: steps_sql.WARN_LOW_WATER,
    steps.tip_sleep: steps_sql.TIP_SLEEP,
    steps.tip_steps: steps_sql.TIP_STEPS,
    steps.tip_exercise: steps_sql.TIP_EXERCISE,
    steps.tip_water: steps_sql.TIP_WATER,
    steps.insight_report: steps_sql.INSIGHT_REPORT,
    steps.custom_thresholds: steps_sql.CUSTOM_THRESHOLDS,
    steps.labelled_days: steps_sql.LABELLED_DAYS,
    steps.feature_matrix: steps_sql.FEATURE_MATRIX,
    steps.train_test_split: steps_sql.TRAIN_TEST_SPLIT,
    steps.label_cardinality: steps_sql.LABEL_CARDINALITY,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql_on_sample_tables(spark, data_dir, duck, query):
    assert assert_matches_sql(query(spark, data_dir), duck, SQL_BY_QUERY[query]) > 0


@pytest.mark.parametrize("step", SQL_BY_STEP, ids=lambda step: step.__name__)
def test_step_matches_sql_on_sample_tables(spark, data_dir, duck, step):
    assert assert_matches_sql(step(spark, data_dir), duck, SQL_BY_STEP[step]) > 0


@parametrize_queries
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    assert (
        assert_matches_sql(
            query(spark, awkward_dir), connect(awkward_dir), SQL_BY_QUERY[query]
        )
        > 0
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if query not in SQL_BY_STEP]
)
def test_query_handles_empty_tables(spark, empty_dir, name):
    query = QUERIES[name]
    result_df = query(spark, empty_dir)
    if query in SQL_BY_QUERY:
        assert_matches_sql(result_df, connect(empty_dir), SQL_BY_QUERY[query])
    elif "target" in result_df.columns:
        assert all(
            row.n_train == 0 and row.r2 is None and row.accuracy is None
            for row in result_df.collect()
        )
    elif "extractor" in result_df.columns:
        assert [set(row[1:]) for row in result_df.collect()] == [{0, None}] * 3
    else:
        assert result_df.collect() == []
