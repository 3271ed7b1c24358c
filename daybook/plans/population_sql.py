"""DuckDB SQL for the population-level queries, including exact baselines for the approximate ones."""

from daybook.plans.days_sql import ATTACH_WELLBEING, DAILY_ROLLUP, METRIC_NAMES
from daybook.plans.insights_sql import WEEK_STATS
from daybook.plans.notes_sql import METRICS, format_each

POPULATION_SUMMARY = f"""
SELECT coalesce(month, 'all') AS year_month, coalesce(kind, 'all') AS day_type, count(DISTINCT user_id) AS n_users,
       count(*) AS n_days, {format_each(METRIC_NAMES, "avg({0}) AS mean_{0}")}
FROM (SELECT *, strftime(date, '%Y-%m') AS month, if(isodow(date) >= 6, 'weekend', 'weekday') AS kind
      FROM ({DAILY_ROLLUP}))
GROUP BY CUBE (month, kind) HAVING count(*) > 0
"""

PEER_PERCENTILES = f"""
SELECT user_id, measure, round(figure, 6) AS amount,
       rank() OVER (PARTITION BY measure ORDER BY amount DESC) AS peer_rank,
       percent_rank() OVER (PARTITION BY measure ORDER BY amount) AS percentile
FROM ({WEEK_STATS}) UNPIVOT (figure FOR measure IN (max_streak, mean_sleep, mean_steps, total_exercise, mean_water))
"""

WELLBEING_CORRELATIONS = f"""
WITH ranked AS (
    SELECT metric, amount, wellbeing,
           rank() OVER (PARTITION BY metric ORDER BY amount)
               + (count(*) OVER (PARTITION BY metric, amount) - 1) / 2 AS amount_rank,
           rank() OVER (PARTITION BY metric ORDER BY wellbeing)
               + (count(*) OVER (PARTITION BY metric, wellbeing) - 1) / 2 AS score_rank
    FROM ({ATTACH_WELLBEING}) UNPIVOT (amount FOR metric IN ({METRICS})) WHERE wellbeing IS NOT NULL
)
SELECT metric, count(wellbeing) AS n_days, nullif(corr(amount, wellbeing), 'NaN'::DOUBLE) AS pearson,
       nullif(corr(amount_rank, score_rank), 'NaN'::DOUBLE) AS spearman
FROM (SELECT unnest(split('{METRICS}', ', ')) AS metric) LEFT JOIN ranked USING (metric) GROUP BY metric
"""

NEXT_DAY_SLEEP_EFFECTS = f"""
WITH days AS ({DAILY_ROLLUP}),
     pairs AS (SELECT eve.user_id, morning.sleep_hours, eve.alcohol_units > 0 AS alcohol, eve.coffee_cups > 1 AS coffee,
                      eve.exercise_min >= 20 AS exercise, eve.junk_food = 1 AS junk_food
               FROM days AS eve JOIN days AS morning ON morning.user_id = eve.user_id AND morning.date = eve.date + 1
               WHERE morning.sleep_hours > 0)
SELECT factor, present, count(*) AS n_pairs, count(DISTINCT user_id) AS n_users, avg(sleep_hours) AS mean_next_sleep,
       avg((sleep_hours < 6)::INTEGER) AS short_share
FROM pairs UNPIVOT (present FOR factor IN (alcohol, coffee, exercise, junk_food)) GROUP BY factor, present
"""

FREQUENT_HABIT_SETS = f"""
WITH RECURSIVE days AS (
    SELECT user_id, date, wellbeing, alcohol_units > 0 AS alcohol, exercise_min >= 20 AS exercised,
           steps < 7000 AS few_steps, junk_food = 1 AS junk_food, water_ml < 1500 AS low_water,
           coffee_cups > 1 AS much_coffee, sleep_hours < 6 AS short_sleep, isodow(date) >= 6 AS weekend
    FROM ({ATTACH_WELLBEING})
), items AS (
    FROM days
    UNPIVOT (holds FOR item IN (alcohol, exercised, few_steps, junk_food, low_water, much_coffee, short_sleep, weekend))
    WHERE holds
), subsets AS (
    SELECT user_id, date, wellbeing, [item] AS members FROM items
    UNION ALL
    SELECT user_id, date, subsets.wellbeing, list_append(members, item)
    FROM subsets JOIN items USING (user_id, date) WHERE item > members[-1]
)
SELECT array_to_string(members, ',') AS habit_set, len(members)::INTEGER AS n_items, count(*) AS n_days,
       count(*) / (SELECT count(*) FROM days) AS support, avg(wellbeing) AS mean_wellbeing
FROM subsets GROUP BY members HAVING 100 * count(*) >= (SELECT count(*) FROM days)
"""

MONTHLY_METRIC_VALUES = f"""
SELECT date_trunc('month', date)::DATE AS month_start, metric, list(amount ORDER BY amount) AS amounts
FROM ({DAILY_ROLLUP}) UNPIVOT (amount FOR metric IN ({", ".join(METRIC_NAMES[:7])}))
WHERE amount > 0 GROUP BY ALL
"""

EXACT_ACTIVE_DIARISTS = f"""
WITH days AS ({DAILY_ROLLUP})
SELECT dates.date, count(DISTINCT user_id) FILTER (days.date = dates.date) AS users_1d,
       count(DISTINCT user_id) FILTER (days.date > dates.date - 7) AS users_7d, count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT date FROM days) AS dates JOIN days ON days.date BETWEEN dates.date - 29 AND dates.date
GROUP BY dates.date
"""
