"""DuckDB SQL for the individual pipeline steps."""

from daybook.plans.days_sql import (
    DAILY_FEATURES,
    DAILY_ROLLUP,
    USER_DATE_WINDOW,
    METRIC_NAMES,
    ROLLING_METRICS,
    features_sql,
)
from daybook.plans.insights_sql import (
    DEFAULT_THRESHOLDS,
    WEEK_STATS,
    WEEKLY_INSIGHTS,
    flags_sql,
    latest_days_sql,
    reports_sql,
)
from daybook.plans.models_sql import TRAINING_SET
from daybook.plans.notes_sql import (
    METRICS,
    PARSE_NOTES,
    THAI_MARKS,
    WHITE_SPACE,
    extract_amounts_sql,
    format_each,
    folded,
    prepare_notes_sql,
)


def _transform_text_sql(text_expr: str) -> str:
    return f"SELECT note_id, {text_expr} AS text FROM diary_notes"


def _last_mention_sql(pattern_name: str, metric: str, scale: int = 1) -> str:
    return f"SELECT note_id, {scale} * {extract_amounts_sql(pattern_name)}[-1] AS {metric} FROM ({prepare_notes_sql()})"


def _select_features_sql(columns: str) -> str:
    return f"SELECT user_id, date, {columns} FROM ({DAILY_FEATURES})"


def _select_week_stats_sql(columns: str) -> str:
    return f"SELECT user_id, {columns} FROM ({flags_sql(WEEK_STATS)})"


PARSE_DATE = (
    f"SELECT note_id, user_id, date FROM ({prepare_notes_sql()}) WHERE date IS NOT NULL"
)
TEXT_FOLD = _transform_text_sql(folded("note"))
THAI_DIGITS = _transform_text_sql("translate(note, '๐๑๒๓๔๕๖๗๘๙', '0123456789')")
STRIP_SYMBOLS = _transform_text_sql(
    rf"regexp_replace(note, '[^\p{{L}}\p{{N}}{THAI_MARKS}{WHITE_SPACE}_.:%/+-]', ' ', 'g')"
)
COLLAPSE_WHITESPACE = _transform_text_sql(
    f"regexp_replace(note, '[{WHITE_SPACE}]+', ' ', 'g')"
)

EXTRACT_SLEEP = _last_mention_sql("sleep", "sleep_hours")
EXTRACT_STEPS = _last_mention_sql("steps", "steps")
EXTRACT_EXERCISE = _last_mention_sql("exercise", "exercise_min")
EXTRACT_WATER_ML = _last_mention_sql("water_ml", "water_ml")
EXTRACT_WATER_LITRES = _last_mention_sql("water_l", "water_ml", 1000)
EXTRACT_SCREEN_MINUTES = _last_mention_sql("screen_min", "screen_time_min")
EXTRACT_SCREEN_HOURS = _last_mention_sql("screen_hr", "screen_time_min", 60)
EXTRACT_COFFEE = f"SELECT note_id, coffee_cups FROM ({PARSE_NOTES})"
EXTRACT_ALCOHOL = f"SELECT note_id, alcohol_units FROM ({PARSE_NOTES})"
EXTRACT_JUNK_FOOD = f"SELECT note_id, junk_food FROM ({PARSE_NOTES})"
NOTE_METRICS = (
    f"SELECT user_id, date, {METRICS} FROM ({PARSE_NOTES}) WHERE date IS NOT NULL"
)

FILL_DEFAULTS = f"""
SELECT * EXCLUDE (n_notes)
FROM ({DAILY_ROLLUP})
JOIN (SELECT user_id, date, {format_each(METRIC_NAMES, "(count({0}) = 0)::INTEGER", " + ")} AS n_filled
      FROM ({NOTE_METRICS}) GROUP BY user_id, date) USING (user_id, date)
"""
EXERCISE_FLAG = _select_features_sql("exercise_min, exercise_flag")
WEEKEND_FLAG = _select_features_sql("is_weekend")
ORDER_DAYS = _select_features_sql(
    f"row_number() OVER ({USER_DATE_WINDOW}) - 1 AS day_index"
)
ROLLING_MEAN = _select_features_sql(format_each(ROLLING_METRICS, "{0}_roll7_mean"))
ROLLING_DELTA = _select_features_sql(format_each(ROLLING_METRICS, "{0}_roll7_delta"))
EXERCISE_STREAK = _select_features_sql("streak_exercise")
SLEEP_DEFICIT = _select_features_sql("sleep_deficit_7d")

LAST_N_DAYS = latest_days_sql(DAILY_ROLLUP)
SHORT_SLEEP_PAIRS = f"""
SELECT user_id, date, sleep_hours, count_if(sleep_hours < 6) OVER ({USER_DATE_WINDOW} ROWS 1 PRECEDING) = 2 AS short_sleep_pair
FROM ({LAST_N_DAYS})
"""
WEEK_DAY_COUNTS = _select_week_stats_sql(
    "low_step_days, coffee_spike_days, low_water_days"
)
LATEST_SLEEP_DEFICIT = _select_week_stats_sql("last_date, latest_deficit")

HIGHLIGHT_STREAK = _select_week_stats_sql("max_streak, highlight_streak")
HIGHLIGHT_SLEEP = _select_week_stats_sql("mean_sleep, highlight_sleep")
HIGHLIGHT_LOW_CAFFEINE = _select_week_stats_sql("mean_coffee, highlight_low_caffeine")
WARN_SHORT_SLEEP = _select_week_stats_sql("short_sleep_pairs, warn_short_sleep")
WARN_LOW_ACTIVITY = _select_week_stats_sql("low_step_days, warn_low_activity")
WARN_CAFFEINE_SPIKE = _select_week_stats_sql("coffee_spike_days, warn_caffeine_spike")
WARN_LOW_WATER = _select_week_stats_sql("low_water_days, warn_low_water")
TIP_SLEEP = _select_week_stats_sql("latest_deficit, tip_sleep")
TIP_STEPS = _select_week_stats_sql("mean_steps, tip_steps")
TIP_EXERCISE = _select_week_stats_sql("total_exercise, tip_exercise")
TIP_WATER = _select_week_stats_sql("mean_water, tip_water")
INSIGHT_REPORT = f"SELECT user_id, report FROM ({WEEKLY_INSIGHTS})"

_AMBITIOUS_LIMITS = DEFAULT_THRESHOLDS | {
    "streak_days": "5",
    "sleep_hours": "8",
    "steps": "10000",
    "water_ml": "2000",
}

CUSTOM_THRESHOLDS = f"""
SELECT user_id, first_date, last_date,
       replace(replace(replace(report, '≥ 7 ', '≥ 8 '), '7,000', '10,000'), '1.8–2.2', '2–2.4') AS report
FROM ({reports_sql(features_sql(DAILY_ROLLUP, streak_minutes="30", sleep_target="8"), limits=_AMBITIOUS_LIMITS)})
"""

LABELLED_DAYS = (
    f"SELECT user_id, date, wellbeing, wellbeing_label FROM ({TRAINING_SET})"
)
FEATURE_MATRIX = (
    f"SELECT * EXCLUDE (wellbeing, wellbeing_label, split_name) FROM ({TRAINING_SET})"
)
TRAIN_TEST_SPLIT = f"SELECT user_id, date, split_name FROM ({TRAINING_SET})"

_TARGET_CARDINALITY_TEMPLATE = """
SELECT '{0}' AS target, count(DISTINCT {0}) AS n_distinct,
       if('{0}' = 'wellbeing' AND n_distinct > 3, 'regression', 'classification') AS task,
       count({0}) FILTER (split_name = 'train') AS n_train, count({0}) FILTER (split_name = 'test') AS n_test
FROM training
"""

LABEL_CARDINALITY = f"WITH training AS ({TRAINING_SET}) {format_each(('wellbeing', 'wellbeing_label'), _TARGET_CARDINALITY_TEMPLATE, 'UNION ALL')}"
