"""DuckDB reference SQL for the daily metric queries."""

from daybook.plans.notes_sql import (
    DISTINCT_NOTES,
    METRICS,
    format_each,
    parse_notes_sql,
)

METRIC_NAMES = METRICS.split(", ")
ROLLING_METRICS = METRIC_NAMES[:6]
USER_DATE_WINDOW = "PARTITION BY user_id ORDER BY date"


def rollup_sql(parsed_notes: str, keys: str = "user_id") -> str:
    """Build SQL that aggregates parsed notes into daily metrics."""
    return f"""
SELECT {keys}, date, count(*) AS n_notes,
       coalesce(max(sleep_hours), 0) AS sleep_hours, coalesce(max(steps), 0) AS steps,
       coalesce(sum(exercise_min), 0) AS exercise_min, sum(coffee_cups) AS coffee_cups,
       coalesce(max(water_ml), 0) AS water_ml, coalesce(max(screen_time_min), 0) AS screen_time_min,
       sum(alcohol_units) AS alcohol_units, max(junk_food) AS junk_food
FROM ({parsed_notes}) WHERE date IS NOT NULL GROUP BY {keys}, date
"""


def features_sql(days: str, streak_minutes: str = "20", sleep_target: str = "7") -> str:
    """Build SQL that derives the feature table from daily metrics."""
    rolling_columns = format_each(
        ROLLING_METRICS,
        "avg({0}) OVER frame AS {0}_roll7_mean, {0} - avg({0}) OVER frame AS {0}_roll7_delta",
    )
    return f"""
SELECT user_id, date, {METRICS}, {rolling_columns}, exercise_flag,
       (sum(exercise_flag) OVER (PARTITION BY user_id, rest_days ORDER BY date))::BIGINT AS streak_exercise,
       7 * {sleep_target} - sum(sleep_hours) OVER frame AS sleep_deficit_7d, isodow(date) >= 6 AS is_weekend
FROM (SELECT *, (exercise_min >= {streak_minutes})::INTEGER AS exercise_flag,
             sum(1 - exercise_flag) OVER ({USER_DATE_WINDOW}) AS rest_days
      FROM ({days}))
WINDOW frame AS ({USER_DATE_WINDOW} ROWS 6 PRECEDING)
"""


DAILY_ROLLUP = rollup_sql(parse_notes_sql())

DAILY_FEATURES = features_sql(DAILY_ROLLUP)

ATTACH_WELLBEING = f"""
SELECT * EXCLUDE (n_notes)
FROM ({DAILY_ROLLUP})
JOIN (SELECT user_id, date, arg_max(wellbeing, note_id) FILTER (isfinite(wellbeing)) AS wellbeing,
             arg_max(wellbeing_label, note_id) FILTER (wellbeing_label <> '') AS wellbeing_label
      FROM ({parse_notes_sql()}) GROUP BY user_id, date) USING (user_id, date)
"""

RECENT_DAYS = f"""
SELECT user_id, date, row_number() OVER ({USER_DATE_WINDOW}) - 1 AS day_index, * EXCLUDE (user_id, date)
FROM ({DAILY_FEATURES})
QUALIFY row_number() OVER ({USER_DATE_WINDOW} DESC) <= 3
"""

EXERCISE_STREAK_RUNS = f"""
WITH days AS (
    SELECT *, sum(1 - exercise_flag) OVER ({USER_DATE_WINDOW}) AS run_no, max(date) OVER (PARTITION BY user_id) AS newest
    FROM ({DAILY_FEATURES})
)
SELECT user_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, sum(exercise_min) AS total_minutes,
       max(date) = max(newest) AS is_current,
       row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(date)) = 1 AS is_best
FROM days WHERE exercise_flag = 1 GROUP BY user_id, run_no
"""

CALENDAR_FEATURES = f"""
WITH days AS ({DAILY_ROLLUP}),
     dates AS (SELECT user_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
               FROM days GROUP BY user_id),
     calendar AS (SELECT *, coalesce(exercise_min >= 20, false)::INTEGER AS active,
                         sum(1 - active) OVER ({USER_DATE_WINDOW}) AS rest_days
                  FROM dates LEFT JOIN days USING (user_id, date))
SELECT user_id, date, n_notes IS NOT NULL AS logged, count(n_notes) OVER week AS n_logged_7d,
       {format_each(ROLLING_METRICS, "avg({0}) OVER week AS {0}_mean_7d")},
       (sum(active) OVER (PARTITION BY user_id, rest_days ORDER BY date))::BIGINT AS calendar_streak
FROM calendar WINDOW week AS ({USER_DATE_WINDOW} ROWS 6 PRECEDING)
"""

_FORWARD_FILL_METRICS = ("sleep_hours", "steps", "water_ml", "screen_time_min")

CARRIED_FORWARD_DAYS = f"""
WITH stated AS (SELECT user_id, date, {format_each(_FORWARD_FILL_METRICS, "max({0}) AS {0}")} FROM ({parse_notes_sql()}) GROUP BY user_id, date)
SELECT today.user_id, today.date, {format_each(_FORWARD_FILL_METRICS, "arg_max(past.{0}, past.date) AS {0}")},
       {format_each(_FORWARD_FILL_METRICS, "(count(today.{0}) = 0 AND count(past.{0}) > 0)::INTEGER", " + ")} AS n_carried
FROM stated AS today
JOIN stated AS past ON past.user_id = today.user_id AND past.date BETWEEN today.date - 7 AND today.date
GROUP BY today.user_id, today.date
"""

UNUSUAL_DAYS = f"""
SELECT user_id, date, metric, amount,
       quantile_cont(amount, 0.25) OVER own AS q1, quantile_cont(amount, 0.75) OVER own AS q3,
       CASE WHEN amount > q3 THEN 'high' ELSE 'low' END AS direction
FROM ({DAILY_ROLLUP}) UNPIVOT (amount FOR metric IN (sleep_hours, steps, exercise_min, water_ml, screen_time_min))
WHERE amount > 0
WINDOW own AS (PARTITION BY user_id, metric)
QUALIFY count(*) OVER own >= 14 AND amount NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""

LOGGING_ADHERENCE = f"""
WITH days AS (
    SELECT user_id, date, bool_and(received_at::DATE > date) AS backfilled,
           count(*) FILTER (isfinite(wellbeing) OR wellbeing_label <> '') > 0 AS rated,
           date - lag(date) OVER ({USER_DATE_WINDOW}) - 1 AS gap, row_number() OVER ({USER_DATE_WINDOW} DESC) AS age
    FROM ({parse_notes_sql()}) WHERE date IS NOT NULL GROUP BY user_id, date
)
SELECT user_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
       n_days / (last_date - first_date + 1) AS logged_share, coalesce(max(gap), 0) AS longest_gap,
       last_date - min(date) FILTER (age <= 7) + 1 AS report_span,
       count(*) FILTER (rated) AS n_rated, count(*) FILTER (backfilled) AS n_backfilled
FROM days GROUP BY user_id
"""

_EWMA_TEMPLATE = "list_reduce(list({0}) FILTER ({0} > 0) OVER diary, lambda level, x: 0.25 * x + 0.75 * level) AS {0}_level"

SMOOTHED_TRENDS = f"""
SELECT user_id, date, {format_each(("sleep_hours", "steps", "water_ml"), _EWMA_TEMPLATE)}
FROM ({DAILY_ROLLUP}) WINDOW diary AS ({USER_DATE_WINDOW})
"""

_CARD_TEMPLATE = """
SELECT user_id, '{0}' AS metric, max(date) AS last_date, arg_max({0}, date) AS latest,
       arg_max({0}_roll7_mean, date) AS week_mean, list({0}_roll7_mean ORDER BY date DESC)[8] AS previous_mean,
       max({0}) AS highest, first(date ORDER BY {0} DESC, date) AS highest_date
FROM features GROUP BY user_id
"""

DASHBOARD_CARDS = f"WITH features AS ({DAILY_FEATURES}) {format_each(ROLLING_METRICS, _CARD_TEMPLATE, 'UNION ALL')}"

WEEKEND_EFFECT = f"""
SELECT user_id, metric, count(*) FILTER (isodow(date) < 6) AS n_weekdays,
       count(*) FILTER (isodow(date) >= 6) AS n_weekend_days,
       avg(amount) FILTER (isodow(date) < 6) AS weekday_mean, avg(amount) FILTER (isodow(date) >= 6) AS weekend_mean,
       weekend_mean / nullif(weekday_mean, 0) AS weekend_ratio
FROM ({DAILY_ROLLUP}) UNPIVOT (amount FOR metric IN ({METRICS}))
GROUP BY user_id, metric
"""

WEARABLE_DAILY_MERGE = f"""
WITH readings AS (
    SELECT *, measured_at::DATE AS date,
           sum(steps) FILTER (steps >= 0) OVER (PARTITION BY user_id, device_id, measured_at::DATE) AS device_total
    FROM (SELECT DISTINCT * FROM wearable_readings)
), measured AS (
    SELECT user_id, date, max(device_total)::BIGINT AS device_steps,
           avg(heart_rate) FILTER (heart_rate > 0) AS mean_heart_rate,
           avg(hrv_ms) FILTER (hrv_ms > 0 AND isfinite(hrv_ms)) AS mean_hrv_ms
    FROM readings GROUP BY user_id, date
)
SELECT user_id, date, days.steps AS diary_steps, device_steps, coalesce(device_steps, days.steps, 0) AS steps,
       mean_heart_rate, mean_hrv_ms
FROM ({DAILY_ROLLUP}) AS days FULL JOIN measured USING (user_id, date)
"""

WEARABLE_STEP_AGREEMENT = f"""
SELECT user_id, count(*) AS n_days, avg(diary_steps - device_steps) AS mean_difference,
       avg(abs(diary_steps - device_steps)) AS mean_abs_difference,
       count(*) FILTER (10 * abs(diary_steps - device_steps) <= device_steps) AS n_close
FROM ({WEARABLE_DAILY_MERGE}) WHERE diary_steps > 0 AND device_steps > 0 GROUP BY user_id
"""

_NOTE_COLUMNS = "note_id, user_id, note_date, note, if(isnan(wellbeing), NULL, wellbeing) AS wellbeing, wellbeing_label"

NOTE_EDITS_MERGE = f"""
SELECT {_NOTE_COLUMNS}, false AS edited FROM {DISTINCT_NOTES} WHERE note_id NOT IN (SELECT note_id FROM note_edits)
UNION ALL
SELECT {_NOTE_COLUMNS}, true FROM note_edits
QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY edited_at DESC, edit_id DESC) = 1 AND NOT is_deleted
"""

DAILY_FEATURES_REFRESH = features_sql(
    rollup_sql(parse_notes_sql(f"({NOTE_EDITS_MERGE})"))
)
