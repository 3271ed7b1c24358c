"""DuckDB SQL for the expected contents of each stream's output table after all input is processed."""

from daybook.plans.days_sql import (
    DAILY_FEATURES,
    DAILY_FEATURES_REFRESH,
    ROLLING_METRICS,
    features_sql,
    rollup_sql,
)
from daybook.plans.insights_sql import (
    WARNINGS,
    flags_sql,
    effective_goal_sql,
    latest_days_sql,
    reports_sql,
    stats_sql,
)
from daybook.plans.notes_sql import (
    DISTINCT_NOTES,
    METRICS,
    format_each,
    parse_notes_sql,
)
from daybook.plans.uploads_sql import DIARY_CSV_TO_REPORT, DIARY_CSV_VALIDATION

DISTINCT_PARSED_NOTES = f"""
SELECT note_id, user_id, date, received_at, {METRICS} FROM ({parse_notes_sql(DISTINCT_NOTES)}) WHERE date IS NOT NULL
"""

LATEST_FEATURES = f"""
SELECT user_id, count(*) OVER own AS n_days, date AS last_date, streak_exercise,
       max(streak_exercise) OVER own AS best_streak, sleep_deficit_7d, {format_each(ROLLING_METRICS, "{0}_roll7_mean")}
FROM ({DAILY_FEATURES}) WINDOW own AS (PARTITION BY user_id) QUALIFY date = max(date) OVER own
"""

EDITED_WEEKLY_REPORTS = (
    f"SELECT * EXCLUDE (n_days) FROM ({reports_sql(DAILY_FEATURES_REFRESH)})"
)

# Treat each nightly check as a separate diary: a point-in-time snapshot of the rows received by then.
_NIGHTLY_DIARY_SNAPSHOTS = f"""
WITH notes AS (SELECT user_id, date, received_at::DATE AS received_on, {METRICS}
               FROM ({parse_notes_sql()}) WHERE date IS NOT NULL)
SELECT {{'person': user_id, 'night': checks.received_on}} AS user_id, date, {METRICS}
FROM (SELECT DISTINCT user_id, received_on FROM notes) AS checks JOIN notes USING (user_id)
WHERE notes.received_on <= checks.received_on
"""

WARNING_NOTIFICATIONS = f"""
WITH checks AS (
    SELECT user_id.person AS person, user_id.night AS notified_on, last_date, {WARNINGS}
    FROM ({flags_sql(stats_sql(latest_days_sql(features_sql(rollup_sql(_NIGHTLY_DIARY_SNAPSHOTS)))))})
)
SELECT person AS user_id, notified_on, rule_name, last_date
FROM checks UNPIVOT (fired FOR rule_name IN ({WARNINGS}))
QUALIFY fired AND NOT lag(fired, 1, false) OVER (PARTITION BY person, rule_name ORDER BY notified_on)
"""

COFFEE_ALERTS = f"""
WITH totals AS (
    SELECT user_id, date, note_id, received_at,
           sum(coffee_cups) OVER (PARTITION BY user_id, date ORDER BY received_at, note_id) AS cups_so_far,
           coalesce({effective_goal_sql("'coffee_cups'", "date")}, 1) AS coffee_limit
    FROM ({DISTINCT_PARSED_NOTES}) AS days
)
SELECT * FROM totals WHERE cups_so_far > coffee_limit
QUALIFY row_number() OVER (PARTITION BY user_id, date ORDER BY received_at, note_id) = 1
"""

HOURLY_ARRIVALS = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows, count(*) - count(date) AS n_undated,
       count(*) FILTER (date < received_at::DATE) AS n_late, count(*) FILTER (date > received_at::DATE) AS n_ahead,
       count(*) FILTER (NOT parsed) AS n_unparsed
FROM ({parse_notes_sql()}) GROUP BY hour_start
"""

WORKOUT_HEART_RATES = f"""
SELECT DISTINCT note_id, reading_id, user_id, exercise_min, measured_at, heart_rate
FROM ({DISTINCT_PARSED_NOTES}) AS notes JOIN wearable_readings USING (user_id)
WHERE exercise_min >= 20 AND date = notes.received_at::DATE AND heart_rate > 0
  AND measured_at BETWEEN notes.received_at - INTERVAL 6 HOUR AND notes.received_at
"""

NEWEST_FILE_REPORTS = f"""
WITH tallies AS (
    SELECT user_id, count(*) AS n_files, count(*) FILTER (status <> 'ok') AS n_rejected
    FROM ({DIARY_CSV_VALIDATION}) GROUP BY user_id
), newest AS (
    SELECT user_id, file_id, last_date, report FROM ({DIARY_CSV_TO_REPORT}) JOIN diary_files USING (file_id, user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at DESC, file_id DESC) = 1
)
SELECT * FROM tallies LEFT JOIN newest USING (user_id)
"""
