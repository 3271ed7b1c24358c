"""DuckDB reference SQL for the weekly report queries."""

from collections.abc import Mapping

from daybook.plans.days_sql import (
    DAILY_FEATURES,
    DAILY_ROLLUP,
    USER_DATE_WINDOW,
    features_sql,
    rollup_sql,
)
from daybook.plans.notes_sql import format_each, parse_notes_sql

WARNINGS = "warn_short_sleep, warn_low_activity, warn_caffeine_spike, warn_low_water"
TIPS = "tip_sleep, tip_steps, tip_exercise, tip_water"
RULES = f"highlight_streak, highlight_sleep, highlight_low_caffeine, {WARNINGS}, {TIPS}"

DEFAULT_THRESHOLDS = {
    "sleep_hours": "7",
    "steps": "7000",
    "water_ml": "1800",
    "exercise_min": "20",
    "coffee_cups": "1",
    "weekly_exercise_min": "150",
    "streak_days": "3",
    "short_sleep_hours": "6",
    "low_water_ml": "1500",
}

# The message of each rule, in rule order.
_MESSAGES = """[
    'ออกกำลังกายสตรีค ' || max_streak || ' วัน 🎉',
    'ค่าเฉลี่ยการนอน ≥ 7 ชม. ดีต่อการฟื้นตัว',
    'คาเฟอีนเฉลี่ยต่ำ (≤1 แก้ว/วัน)',
    'นอนน้อยกว่า 6 ชม. 2 วันติด',
    'กิจกรรมต่ำกว่าค่าเฉลี่ยหลายวัน',
    'คาเฟอีนสูงกว่าปกติบางวัน',
    'ดื่มน้ำน้อย (<1500 ml) หลายวัน',
    'เพิ่มเวลานอนให้เฉลี่ย ≥ 7 ชม./คืน',
    'ตั้งเป้าเดิน ≥ 7,000 ก้าว/วัน',
    'สะสมออกกำลังกาย ≥ 150 นาที/สัปดาห์',
    'ดื่มน้ำให้ถึง ~1.8–2.2 ลิตร/วัน'
]"""


def stats_sql(
    window_rows: str,
    keys: str = "user_id",
    limits: Mapping[str, str] = DEFAULT_THRESHOLDS,
) -> str:
    """Build SQL that computes report statistics for each group of feature rows."""
    short_sleep_hours = limits["short_sleep_hours"]
    return f"""
SELECT {keys}, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date, max(streak_exercise) AS max_streak,
       avg(sleep_hours) AS mean_sleep, avg(coffee_cups) AS mean_coffee, avg(steps) AS mean_steps,
       avg(water_ml) AS mean_water, sum(exercise_min) AS total_exercise,
       count(*) FILTER (sleep_hours < {short_sleep_hours} AND night_before < {short_sleep_hours}) AS short_sleep_pairs,
       count(*) FILTER (steps < 0.8 * steps_roll7_mean) AS low_step_days,
       count(*) FILTER (coffee_cups > coffee_cups_roll7_mean + 1) AS coffee_spike_days,
       count(*) FILTER (water_ml < {limits["low_water_ml"]}) AS low_water_days,
       arg_max(sleep_deficit_7d, date) AS latest_deficit
FROM (SELECT *, lag(sleep_hours) OVER (PARTITION BY {keys} ORDER BY date) AS night_before FROM ({window_rows}))
GROUP BY {keys}
"""


def latest_days_sql(features: str, n_days: int = 7) -> str:
    """Build SQL that selects each user's latest ``n_days`` rows."""
    return f"SELECT * FROM ({features}) QUALIFY row_number() OVER ({USER_DATE_WINDOW} DESC) <= {n_days}"


def flags_sql(stats: str, limits: Mapping[str, str] = DEFAULT_THRESHOLDS) -> str:
    """Build SQL that adds the eleven rule flags to the report statistics."""
    return f"""
SELECT *, max_streak >= {limits["streak_days"]} AS highlight_streak,
       mean_sleep >= {limits["sleep_hours"]} AS highlight_sleep,
       mean_coffee <= {limits["coffee_cups"]} AS highlight_low_caffeine,
       short_sleep_pairs >= 1 AS warn_short_sleep, low_step_days >= 2 AS warn_low_activity,
       coffee_spike_days >= 1 AS warn_caffeine_spike, low_water_days >= 3 AS warn_low_water,
       latest_deficit > 0 AS tip_sleep, mean_steps < {limits["steps"]} AS tip_steps,
       total_exercise < {limits["weekly_exercise_min"]} AS tip_exercise, mean_water < {limits["water_ml"]} AS tip_water
FROM ({stats})
"""


def _messages_sql(stats: str, limits: Mapping[str, str] = DEFAULT_THRESHOLDS) -> str:
    return f"""
SELECT *, ['highlight', 'warning', 'tip'][1 + rule_no // 4] AS section, {_MESSAGES}[rule_no] AS message
FROM (SELECT *, list_position(split('{RULES}', ', '), rule_name) AS rule_no
      FROM ({flags_sql(stats, limits)}) UNPIVOT (fired FOR rule_name IN ({RULES})))
"""


def reports_sql(
    features: str, n_days: int = 7, limits: Mapping[str, str] = DEFAULT_THRESHOLDS
) -> str:
    """Build SQL for each user's report, with the day count and first and last dates of its window."""
    return f"""
SELECT user_id, n_days, first_date, last_date,
       coalesce(string_agg(line, chr(10) ORDER BY place), 'ยังไม่มี insight เด่นชัดในสัปดาห์นี้') AS report
FROM (SELECT user_id, n_days, first_date, last_date, min(rule_no) AS place,
             CASE section WHEN 'highlight' THEN '✅ จุดเด่น: ' WHEN 'warning' THEN '⚠️ ควรระวัง: ' ELSE '🎯 แนะนำถัดไป: ' END
                 || string_agg(message, ' · ' ORDER BY rule_no) FILTER (fired) AS line
      FROM ({_messages_sql(stats_sql(latest_days_sql(features, n_days), limits=limits), limits)})
      GROUP BY user_id, n_days, first_date, last_date, section)
GROUP BY user_id, n_days, first_date, last_date
"""


def effective_goal_sql(goal_name: str, as_of_date: str) -> str:
    """Build a correlated subquery for the goal in effect for ``days.user_id`` on a date, or null if there is none."""
    return f"""(SELECT first(goal_value ORDER BY valid_from DESC, goal_id DESC) FROM user_goals
                WHERE user_goals.user_id = days.user_id AND user_goals.goal_name = {goal_name} AND valid_from <= {as_of_date}
                  AND goal_value >= 0 AND isfinite(goal_value))"""


WEEK_STATS = (
    f"SELECT * EXCLUDE (first_date) FROM ({stats_sql(latest_days_sql(DAILY_FEATURES))})"
)

INSIGHT_FLAGS = f"SELECT user_id, {RULES} FROM ({flags_sql(WEEK_STATS)})"

INSIGHT_MESSAGES = f"SELECT user_id, rule_no, rule_name, section, message FROM ({_messages_sql(WEEK_STATS)}) WHERE fired"

WEEKLY_INSIGHTS = f"SELECT * EXCLUDE (n_days) FROM ({reports_sql(DAILY_FEATURES)})"

INSIGHTS_BY_WINDOW_LENGTH = f"WITH features AS ({DAILY_FEATURES}) " + " UNION ALL ".join(
    f"SELECT user_id, {n_days} AS window_days, n_days, report FROM ({reports_sql('FROM features', n_days)})"
    for n_days in (3, 14, 30)
)

WEEKLY_INSIGHTS_MARKLESS = f"""
SELECT user_id, markless.report, markless.report <> standard.report AS differs
FROM ({reports_sql(features_sql(rollup_sql(parse_notes_sql(marks=""))))}) AS markless
JOIN ({WEEKLY_INSIGHTS}) AS standard USING (user_id)
"""

THRESHOLD_SWEEP = f"""
WITH trials AS (
    SELECT rule_name, unnest(thresholds)::DOUBLE AS threshold
    FROM (VALUES ('highlight_streak', [2, 3, 5, 7]), ('highlight_sleep', [6, 6.5, 7, 7.5, 8]),
                 ('highlight_low_caffeine', [0, 1, 2, 3]), ('tip_steps', [5000, 6000, 7000, 8000, 10000]),
                 ('tip_exercise', [75, 150, 225, 300]),
                 ('tip_water', [1500, 1800, 2000, 2200])) AS t(rule_name, thresholds)
), outcomes AS (
    SELECT rule_name, threshold, usually,
           CASE rule_name WHEN 'highlight_streak' THEN max_streak >= threshold
                          WHEN 'highlight_sleep' THEN mean_sleep >= threshold
                          WHEN 'highlight_low_caffeine' THEN mean_coffee <= threshold
                          WHEN 'tip_steps' THEN mean_steps < threshold
                          WHEN 'tip_exercise' THEN total_exercise < threshold
                          ELSE mean_water < threshold END AS fired
    FROM trials
    LEFT JOIN (FROM ({flags_sql(WEEK_STATS)}) UNPIVOT (usually FOR rule_name IN ({RULES}))) USING (rule_name)
)
SELECT rule_name, threshold, count(fired) AS n_users, count(*) FILTER (fired) AS n_fired,
       count(*) FILTER (fired <> usually) AS n_changed
FROM outcomes GROUP BY rule_name, threshold
"""

_USER_LIMITS = {
    name: f"coalesce(own_{name}, {default})"
    for name, default in DEFAULT_THRESHOLDS.items()
}
_USER_FEATURES = features_sql(
    "FROM logged JOIN own USING (user_id)",
    _USER_LIMITS["exercise_min"],
    _USER_LIMITS["sleep_hours"],
)

PERSONAL_GOAL_INSIGHTS = f"""
WITH logged AS ({DAILY_ROLLUP}),
     own AS (SELECT user_id, {format_each(DEFAULT_THRESHOLDS, effective_goal_sql("'{0}'", "last_day") + " AS own_{0}")}
             FROM (SELECT user_id, max(date) AS last_day FROM logged GROUP BY user_id) AS days),
     features AS ({_USER_FEATURES}),
     stats AS ({stats_sql(latest_days_sql("FROM features JOIN own USING (user_id)"), limits=_USER_LIMITS)})
SELECT user_id, list_count([{format_each(DEFAULT_THRESHOLDS, "own_{0}")}]) AS n_goals, {RULES}
FROM ({flags_sql("FROM stats JOIN own USING (user_id)", _USER_LIMITS)})
"""

GOAL_ATTAINMENT = f"""
WITH days AS (
    FROM ({DAILY_ROLLUP}) UNPIVOT (amount FOR goal_name IN (sleep_hours, steps, water_ml, exercise_min, coffee_cups))
), with_goals AS (
    SELECT *, {effective_goal_sql("days.goal_name", "date")} AS own,
           CASE goal_name {" ".join(f"WHEN '{name}' THEN {value}" for name, value in DEFAULT_THRESHOLDS.items())} END AS shared
    FROM days
)
SELECT user_id, date_trunc('month', date)::DATE AS month_start, goal_name, count(*) AS n_days,
       count(*) FILTER (if(goal_name = 'coffee_cups', amount <= goal, amount >= goal)) AS n_met,
       count(own) AS n_personal
FROM (SELECT *, coalesce(own, shared) AS goal FROM with_goals) GROUP BY ALL
"""

_SLIDING_WINDOWS = f"""
WITH numbered AS (SELECT *, row_number() OVER ({USER_DATE_WINDOW}) AS place FROM ({DAILY_FEATURES}))
SELECT today.date AS as_of, past.*
FROM numbered AS today
JOIN numbered AS past ON past.user_id = today.user_id AND past.place BETWEEN today.place - 6 AND today.place
"""

INSIGHT_HISTORY = f"""
SELECT user_id, as_of AS date, n_days, {RULES} FROM ({flags_sql(stats_sql(_SLIDING_WINDOWS, "user_id, as_of"))})
"""

WARNING_EPISODES = f"""
WITH days AS (
    SELECT user_id, rule_name, date, fired, lead(date) OVER own AS next_date,
           sum((NOT fired)::INTEGER) OVER own AS quiet_days
    FROM ({INSIGHT_HISTORY}) UNPIVOT (fired FOR rule_name IN ({WARNINGS}))
    WINDOW own AS (PARTITION BY user_id, rule_name ORDER BY date)
)
SELECT user_id, rule_name,
       (row_number() OVER (PARTITION BY user_id, rule_name ORDER BY quiet_days))::INTEGER AS episode_no,
       min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, last(next_date ORDER BY date) AS cleared_on
FROM days WHERE fired GROUP BY user_id, rule_name, quiet_days
"""

INSIGHT_PREVALENCE = f"""
WITH last_days AS (
    SELECT *, date_trunc('week', date)::DATE AS week_start FROM ({INSIGHT_HISTORY})
    QUALIFY row_number() OVER (PARTITION BY user_id, week_start ORDER BY date DESC) = 1
)
SELECT week_start, rule_name, count(*) AS n_users, count(*) FILTER (fired) AS n_fired, n_fired / n_users AS fired_share
FROM last_days UNPIVOT (fired FOR rule_name IN ({RULES})) GROUP BY week_start, rule_name
"""

TIP_FOLLOW_THROUGH = f"""
WITH days AS (
    SELECT *, (row_number() OVER ({USER_DATE_WINDOW}) - 1) // 7 AS block_no
    FROM ({DAILY_ROLLUP}) JOIN ({INSIGHT_HISTORY}) USING (user_id, date)
), blocks AS (
    SELECT user_id, block_no, rule_name, arg_max(tip, date) AS tip,
           avg(CASE rule_name WHEN 'tip_sleep' THEN sleep_hours WHEN 'tip_steps' THEN steps
                              WHEN 'tip_exercise' THEN exercise_min ELSE water_ml END) AS level
    FROM days UNPIVOT (tip FOR rule_name IN ({TIPS}))
    GROUP BY user_id, block_no, rule_name HAVING count(*) = 7
)
SELECT earlier.rule_name, earlier.tip AS fired, count(*) AS n_pairs, avg(earlier.level) AS mean_before,
       avg(later.level) AS mean_after, count(*) FILTER (later.tip) AS n_fired_next
FROM blocks AS earlier
JOIN blocks AS later
  ON later.user_id = earlier.user_id AND later.rule_name = earlier.rule_name AND later.block_no = earlier.block_no + 1
GROUP BY ALL
"""
