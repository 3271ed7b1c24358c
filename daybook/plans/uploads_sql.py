"""DuckDB SQL for the queries on uploaded CSV diaries."""

from daybook.plans.days_sql import (
    METRIC_NAMES,
    NOTE_EDITS_MERGE,
    WEARABLE_DAILY_MERGE,
    features_sql,
    rollup_sql,
)
from daybook.plans.insights_sql import reports_sql
from daybook.plans.notes_sql import (
    METRICS,
    parse_date_sql,
    format_each,
    parse_notes_sql,
)

# One row per field. Record 0 is the header.
_CELLS = r"""
WITH cut AS (
    SELECT file_id, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(13) || chr(10),
                                       '(?:"(?:[^"]|"")*"?)?[^,\n]*[,\n]?') AS tokens
    FROM diary_files
), tokens AS (
    SELECT *, coalesce(suffix(lag(token) OVER (PARTITION BY file_id ORDER BY place), chr(10)), true) AS starts_record
    FROM (SELECT file_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM cut)
), numbered AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
           (sum(starts_record::INTEGER) OVER (PARTITION BY file_id ORDER BY place))::BIGINT - 1 AS record_no
    FROM tokens WHERE token <> '' AND NOT (starts_record AND regexp_full_match(token, '\r?\n'))
)
SELECT file_id, record_no, row_number() OVER (PARTITION BY file_id, record_no ORDER BY place) AS column_no,
       regexp_full_match(token, '"([^"]|"")*') AS is_open,
       if(prefix(written, '"'),
          replace(regexp_extract(written, '^"((?:[^"]|"")*)', 1), '""', '"')
              || regexp_replace(written, '^"([^"]|"")*"?', ''),
          written) AS cell
FROM numbered
"""

_FIELDS = ("date", "note", "wellbeing")

_FILE_CTES = f"""
WITH cells AS ({_CELLS}),
headers AS (
    SELECT file_id, max(column_no) AS width, {format_each(_FIELDS, "min(column_no) FILTER (cell = '{0}') AS {0}_column")}
    FROM cells WHERE record_no = 0 GROUP BY file_id
), records AS (
    SELECT file_id, record_no, bool_or(column_no > width) AS too_wide,
           {format_each(_FIELDS, "nullif(max(cell) FILTER (column_no = {0}_column), '') AS {0}_text")}
    FROM cells JOIN headers USING (file_id) WHERE record_no > 0 GROUP BY file_id, record_no
), files AS (
    SELECT file_id, user_id, wellbeing_column,
           CASE WHEN width IS NULL THEN 'empty'
                WHEN date_column IS NULL OR note_column IS NULL THEN 'missing_column'
                WHEN file_id IN (SELECT file_id FROM cells WHERE is_open) THEN 'unclosed_quote'
                WHEN file_id IN (SELECT file_id FROM records WHERE too_wide) THEN 'extra_fields'
                WHEN file_id IN (SELECT file_id FROM records
                                 WHERE trim(date_text, ' ') <> '' AND {parse_date_sql("date_text")} IS NULL) THEN 'bad_date'
                ELSE 'ok' END AS status
    FROM diary_files LEFT JOIN headers USING (file_id)
)
"""

DIARY_CSV_VALIDATION = f"""{_FILE_CTES}
SELECT file_id, user_id, status, if(status = 'ok', count(record_no), NULL) AS n_records,
       if(status = 'ok', wellbeing_column IS NOT NULL, NULL) AS has_wellbeing
FROM files LEFT JOIN records USING (file_id) GROUP BY file_id, user_id, status, wellbeing_column
"""

DIARY_CSV_IMPORT = f"""{_FILE_CTES}
SELECT file_id, record_no, user_id, {parse_date_sql("date_text")} AS date, note_text AS note, wellbeing_text AS wellbeing
FROM files JOIN records USING (file_id) WHERE status = 'ok'
"""

# Daily rollup per file, using file_id in place of user_id as the grouping key.
_FILE_NOTES = f"(SELECT file_id AS user_id, date::VARCHAR AS note_date, note FROM ({DIARY_CSV_IMPORT}))"
_FILE_DAYS = rollup_sql(parse_notes_sql(_FILE_NOTES))

DIARY_CSV_TO_REPORT = f"""
WITH features AS ({features_sql(_FILE_DAYS)}), reports AS ({reports_sql("FROM features")})
SELECT file_id, diary_files.user_id, count(*) AS n_days, last_date, arg_max(streak_exercise, date) AS streak_exercise,
       arg_max(sleep_deficit_7d, date) AS sleep_deficit_7d, report
FROM diary_files JOIN features ON features.user_id = file_id JOIN reports ON reports.user_id = file_id
GROUP BY ALL
"""

DIARY_REUPLOAD_UPSERT = f"""
SELECT diary_files.user_id, date, file_id, n_notes, {METRICS}
FROM diary_files JOIN ({_FILE_DAYS}) AS days ON days.user_id = file_id
QUALIFY row_number() OVER (PARTITION BY diary_files.user_id, date ORDER BY uploaded_at DESC, file_id DESC) = 1
"""

_CONFLICT_TEMPLATE = (
    "(min({0}) > 0 AND min({0}) < max({0}) AND max({0}) - min({0}) > 0.000001)"
)

CONSOLIDATED_DIARY_RUN = f"""
WITH sources AS (
    SELECT user_id, date, {METRICS}, true AS is_note FROM ({rollup_sql(parse_notes_sql(f"({NOTE_EDITS_MERGE})"))})
    UNION ALL
    SELECT user_id, date, {METRICS}, false FROM ({DIARY_REUPLOAD_UPSERT})
), written AS (
    SELECT user_id, date, {format_each(METRIC_NAMES, "max({0}) AS {0}")}, bool_or(is_note) AS from_notes,
           bool_or(NOT is_note) AS from_upload, {format_each(METRIC_NAMES, _CONFLICT_TEMPLATE, " OR ")} AS has_conflict
    FROM sources GROUP BY user_id, date
), combined AS (
    SELECT written.* REPLACE (coalesce(device_steps, written.steps) AS steps), device_steps
    FROM written LEFT JOIN ({WEARABLE_DAILY_MERGE}) USING (user_id, date)
), features AS ({features_sql("FROM combined")}), reports AS ({reports_sql("FROM features")})
SELECT user_id, count(*) AS n_days, count(*) FILTER (from_notes) AS n_note_days,
       count(*) FILTER (from_upload) AS n_upload_days, count(device_steps) AS n_device_days,
       count(*) FILTER (has_conflict) AS n_conflict_days, last_date, arg_max(streak_exercise, date) AS streak_exercise,
       arg_max(sleep_deficit_7d, date) AS sleep_deficit_7d, report
FROM combined JOIN features USING (user_id, date) JOIN reports USING (user_id)
GROUP BY ALL
"""

SELECT_TASK = rf"""
WITH imported AS ({DIARY_CSV_IMPORT}),
     kinds AS (SELECT file_id, bool_and(regexp_full_match(trim(wellbeing, ' '), '[+-]?\d+(\.\d+)?')) AS is_numeric
               FROM imported GROUP BY file_id),
     ratings AS (SELECT file_id, is_numeric, arg_max(wellbeing, record_no) AS rating
                 FROM imported JOIN kinds USING (file_id)
                 WHERE date IS NOT NULL AND wellbeing IS NOT NULL GROUP BY file_id, is_numeric, date)
SELECT file_id, count(rating) AS n_rated_days,
       if(is_numeric, count(DISTINCT TRY_CAST(rating AS DOUBLE)), count(DISTINCT rating)) AS n_distinct, is_numeric,
       CASE WHEN n_rated_days = 0 THEN 'none' WHEN is_numeric AND n_distinct > 3 THEN 'regression'
            ELSE 'classification' END AS task
FROM ({DIARY_CSV_VALIDATION}) LEFT JOIN ratings USING (file_id) WHERE status = 'ok' GROUP BY file_id, is_numeric
"""
