"""DuckDB reference SQL for the model inputs. The fitted models are tested against directly computed solutions."""

from daybook.plans.days_sql import ATTACH_WELLBEING, DAILY_FEATURES

TRAINING_SET = f"""
SELECT features.*, wellbeing, wellbeing_label,
       if(md5('42|' || user_id || '|' || date) < '4', 'test', 'train') AS split_name
FROM (SELECT user_id, date, COLUMNS(* EXCLUDE (user_id, date))::DOUBLE FROM ({DAILY_FEATURES})) AS features
JOIN ({ATTACH_WELLBEING}) USING (user_id, date)
WHERE wellbeing IS NOT NULL OR wellbeing_label IS NOT NULL
"""

ENCODE_LABELS = f"""
SELECT wellbeing_label, (row_number() OVER (ORDER BY wellbeing_label) - 1)::INTEGER AS label_code,
       count(*) FILTER (split_name = 'train') AS n_train, count(*) FILTER (split_name = 'test') AS n_test
FROM ({TRAINING_SET}) WHERE wellbeing_label IS NOT NULL GROUP BY wellbeing_label
"""
