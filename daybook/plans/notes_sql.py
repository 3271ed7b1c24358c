"""DuckDB SQL for the note-level queries. Shares no code with the Spark implementation."""

from collections.abc import Iterable

METRICS = "sleep_hours, steps, exercise_min, coffee_cups, water_ml, screen_time_min, alcohol_units, junk_food"

THAI_MARKS = r"\x{0E31}\x{0E34}-\x{0E3A}\x{0E47}-\x{0E4E}"
WHITE_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
_WORD_CHAR = rf"[\p{{L}}{THAI_MARKS}]"
_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"

# Pattern name -> (metric, keywords, gap, number, units).
_PATTERNS = {
    "sleep": ("sleep_hours", "นอน|หลับ|sleep", " ?", _DECIMAL, r"ชม\.|ชั่วโมง|h"),
    "steps": ("steps", "เดิน|ก้าว|steps|step", " ?", "[0-9]{3,6}", ""),
    "exercise": (
        "exercise_min",
        "วิ่ง|ออกกำลังกาย|exercise|workout|ปั่น|โยคะ|วิดพื้น",
        "[^0-9]*",
        "[0-9]+",
        "นาที|mins|min|m",
    ),
    "coffee": (
        "coffee_cups",
        "กาแฟ|coffee|เอสเปรสโซ่|ลาเต้",
        "[^0-9]*",
        "[0-9]+",
        "แก้ว|cups|cup",
    ),
    "water_ml": ("water_ml", "น้ำ|water", "[^0-9]*", "[0-9]+", "ml"),
    "water_l": ("water_ml", "น้ำ|water", "[^0-9]*", _DECIMAL, "l"),
    "screen_min": (
        "screen_time_min",
        "จอ|มือถือ|หน้าจอ|screen",
        "[^0-9]*",
        "[0-9]+",
        "นาที|mins|min|m",
    ),
    "screen_hr": (
        "screen_time_min",
        "จอ|มือถือ|หน้าจอ|screen",
        "[^0-9]*",
        _DECIMAL,
        r"ชม\.|ชั่วโมง|h",
    ),
    "alcohol": (
        "alcohol_units",
        "เบียร์|ไวน์|เหล้า|alcohol|beer|wine",
        "[^0-9]*",
        "[0-9]+",
        "แก้ว|ดริ๊งค์|drinks|drink",
    ),
}
_JUNK_FOOD_KEYWORDS = "ฟาสต์ฟู้ด|ของทอด|ของหวาน|ขนม|junk|soda|โซดาหวาน"

_REGEXES = {
    name: f"(?:{keywords})({gap})({number})" + (f" ?({units})" if units else "")
    for name, (_, keywords, gap, number, units) in _PATTERNS.items()
}
_ANY_MATCH = "|".join(_REGEXES.values())
_PATTERN_TABLE = "(VALUES {}) AS patterns(pattern_name, metric, keywords, gap, number, units)".format(
    ", ".join(
        "('" + "', '".join((name, *parts)) + "')" for name, parts in _PATTERNS.items()
    )
)


def format_each(names: Iterable[str], template: str, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def folded(note: str) -> str:
    """Build SQL to trim and lowercase text. Dotted I and final sigma need special handling in DuckDB."""
    stripped = f"regexp_replace(coalesce({note}, ''), '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"
    decomposed = f"replace({stripped}, 'İ', 'I' || chr(775))"
    return rf"lower(regexp_replace({decomposed}, '(\p{{Lu}}|\p{{Ll}})Σ(\PL|$)', '\1ς\2', 'g'))"


def normalize_text_sql(note: str, marks: str = THAI_MARKS) -> str:
    """Build SQL to normalize text for pattern matching."""
    translated = f"translate({folded(note)}, '๐๑๒๓๔๕๖๗๘๙', '0123456789')"
    return (
        rf"regexp_replace({translated}, '[^\p{{L}}\p{{N}}{marks}_.:%/+-]+', ' ', 'g')"
    )


def parse_date_sql(text: str) -> str:
    """Build SQL to parse a date string, yielding null if it is invalid."""
    date_regex = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{date_regex}')
                     AND TRY_CAST(trim({text}, ' ')[1:4] AS INTEGER) BETWEEN 1678 AND 2261
                    THEN TRY_CAST(trim({text}, ' ')[1:10] AS DATE) END"""


def extract_amounts_sql(pattern_name: str) -> str:
    """Build SQL to extract the list of amounts a pattern matches in the ``text`` column."""
    return f"(regexp_extract_all(text, '{_REGEXES[pattern_name]}', 2)::DOUBLE[])"


def prepare_notes_sql(source: str = "diary_notes", marks: str = THAI_MARKS) -> str:
    """Build a query that adds the parsed ``date`` and normalized ``text`` to each note."""
    return f"SELECT *, {parse_date_sql('note_date')} AS date, {normalize_text_sql('note', marks)} AS text FROM {source}"


def parse_notes_sql(source: str = "diary_notes", marks: str = THAI_MARKS) -> str:
    """Build a query that adds each note's date, text, metrics, script and ``parsed`` flag (any match)."""
    return rf"""
SELECT *,
       {extract_amounts_sql("sleep")}[-1] AS sleep_hours,
       {extract_amounts_sql("steps")}[-1] AS steps,
       {extract_amounts_sql("exercise")}[-1] AS exercise_min,
       coalesce(list_sum({extract_amounts_sql("coffee")}), 0) AS coffee_cups,
       coalesce(1000 * {extract_amounts_sql("water_l")}[-1], {extract_amounts_sql("water_ml")}[-1]) AS water_ml,
       coalesce(60 * {extract_amounts_sql("screen_hr")}[-1], {extract_amounts_sql("screen_min")}[-1]) AS screen_time_min,
       coalesce(list_sum({extract_amounts_sql("alcohol")}), 0) AS alcohol_units,
       regexp_matches(text, '{_JUNK_FOOD_KEYWORDS}')::INTEGER AS junk_food,
       regexp_matches(text, '{_ANY_MATCH}|{_JUNK_FOOD_KEYWORDS}') AS parsed,
       ['none', 'latin', 'thai', 'mixed'][
           1 + regexp_matches(text, '[a-z]')::INTEGER + 2 * regexp_matches(text, '[\x{{0E01}}-\x{{0E4E}}]')::INTEGER
       ] AS script
FROM ({prepare_notes_sql(source, marks)})
"""


DISTINCT_NOTES = "(SELECT DISTINCT * FROM diary_notes)"


def _compare_with_standard_sql(variant_sql: str) -> str:
    return f"""
WITH other AS (SELECT note_id, user_id, date, {METRICS}, [{METRICS}] AS found FROM ({variant_sql})),
     standard AS (SELECT note_id, [{METRICS}] AS found FROM ({parse_notes_sql(DISTINCT_NOTES)}))
SELECT other.* EXCLUDE (found), other.found IS DISTINCT FROM standard.found AS differs
FROM other JOIN standard USING (note_id)
"""


VALIDATE_NOTES = f"""
SELECT note_id, user_id, count(*) AS n_copies, date,
       CASE WHEN coalesce(trim(note_date, ' '), '') = '' THEN 'missing'
            WHEN date IS NULL THEN 'malformed' ELSE 'valid' END AS date_status,
       coalesce(length(note), 0) = 0 AS empty_note,
       CASE WHEN wellbeing IS NULL OR isnan(wellbeing) THEN 'missing'
            WHEN wellbeing BETWEEN 0 AND 100 THEN 'valid' ELSE 'out_of_range' END AS score_status
FROM ({prepare_notes_sql()})
GROUP BY ALL
"""

NORMALIZE_NOTES = f"""
SELECT note_id, {normalize_text_sql("note")} AS norm_text, {normalize_text_sql("note", marks="")} AS markless_text FROM diary_notes
"""

_AMOUNTS_BY_PATTERN = " UNION ALL ".join(
    f"SELECT note_id, '{name}' AS pattern_name, {extract_amounts_sql(name)} AS amounts FROM notes"
    for name in _PATTERNS
)

METRIC_MENTIONS = f"""
WITH notes AS ({prepare_notes_sql()}), found AS ({_AMOUNTS_BY_PATTERN})
SELECT note_id, pattern_name, generate_subscripts(amounts, 1)::INTEGER AS match_no, unnest(amounts) AS amount FROM found
"""

PARSE_NOTES = f"SELECT note_id, user_id, date, {METRICS} FROM ({parse_notes_sql()})"

PARSE_NOTES_MARKLESS = _compare_with_standard_sql(parse_notes_sql(marks=""))

CUSTOM_VOCABULARY = _compare_with_standard_sql(rf"""
WITH terms AS (
    SELECT term_id, pattern_name, term_kind, trim({normalize_text_sql("term")}, ' ') AS word, coalesce(factor, 1) AS factor
    FROM vocabulary_terms
    UNION ALL SELECT NULL, pattern_name, 'keyword', unnest(split(keywords, '|')), 1 FROM {_PATTERN_TABLE}
    UNION ALL SELECT NULL, pattern_name, 'unit', unnest(split(replace(units, '\', ''), '|')), 1 FROM {_PATTERN_TABLE}
    UNION ALL SELECT NULL, 'junk', 'keyword', unnest(split('{_JUNK_FOOD_KEYWORDS}', '|')), 1
), words AS (
    SELECT pattern_name, term_kind, word, first(factor ORDER BY term_id DESC NULLS LAST) AS factor
    FROM terms
    WHERE word <> '' AND (term_kind = 'keyword' OR (term_kind = 'unit' AND factor > 0 AND isfinite(factor)))
    GROUP BY ALL
), choices AS (
    SELECT pattern_name, term_kind, string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC) AS choice
    FROM words GROUP BY ALL
), regexes AS (
    SELECT patterns.pattern_name,
           '(?:' || keyword.choice || ')' || gap || '(' || number || ')'
               || CASE WHEN units = '' THEN '()' ELSE ' ?(' || unit.choice || ')' END AS regex
    FROM {_PATTERN_TABLE}
    JOIN choices AS keyword ON keyword.pattern_name = patterns.pattern_name AND keyword.term_kind = 'keyword'
    LEFT JOIN choices AS unit ON unit.pattern_name = patterns.pattern_name AND unit.term_kind = 'unit'
), notes AS ({prepare_notes_sql()}
), named AS (
    SELECT DISTINCT note_id, text, pattern_name FROM notes JOIN words ON term_kind = 'keyword' AND contains(text, word)
), matches AS (
    SELECT note_id, pattern_name, generate_subscripts(numbers, 1) AS match_no,
           unnest(numbers) AS number, unnest(units) AS unit
    FROM (SELECT *, regexp_extract_all(text, regex, 1) AS numbers, regexp_extract_all(text, regex, 2) AS units
          FROM named JOIN regexes USING (pattern_name))
), amounts AS (
    SELECT note_id, matches.pattern_name, match_no, number::DOUBLE * coalesce(factor, 1) AS amount
    FROM matches LEFT JOIN words ON words.pattern_name = matches.pattern_name AND term_kind = 'unit' AND word = unit
), per_note AS (
    SELECT note_id,
           {format_each(_PATTERNS, "arg_max(amount, match_no) FILTER (pattern_name = '{0}') AS last_{0}")},
           sum(amount) FILTER (pattern_name = 'coffee') AS cups,
           sum(amount) FILTER (pattern_name = 'alcohol') AS drinks
    FROM amounts GROUP BY note_id
)
SELECT note_id, user_id, date, last_sleep AS sleep_hours, last_steps AS steps, last_exercise AS exercise_min,
       coalesce(cups, 0) AS coffee_cups, coalesce(1000 * last_water_l, last_water_ml) AS water_ml,
       coalesce(60 * last_screen_hr, last_screen_min) AS screen_time_min, coalesce(drinks, 0) AS alcohol_units,
       (note_id IN (SELECT note_id FROM named WHERE pattern_name = 'junk'))::INTEGER AS junk_food
FROM notes LEFT JOIN per_note USING (note_id)
""")

_PER_NOTE_AND_PATTERN = f"WITH notes AS ({parse_notes_sql(DISTINCT_NOTES)}) " + " UNION ALL ".join(
    f"""SELECT note_id, user_id, script, '{name}' AS pattern_name, '{metric}' AS metric,
               regexp_matches(text, '{keywords}') AS named, {extract_amounts_sql(name)} AS amounts,
               regexp_extract_all(text, '{_REGEXES[name]}', 1) AS gaps
        FROM notes""" for name, (metric, keywords, *_) in _PATTERNS.items()
)

EXTRACTION_COVERAGE = f"""
SELECT script, metric, count(DISTINCT note_id) AS n_notes,
       count(DISTINCT note_id) FILTER (named) AS n_keyword,
       count(DISTINCT note_id) FILTER (len(amounts) > 0) AS n_extracted,
       (n_keyword - n_extracted) / nullif(n_keyword, 0) AS miss_rate
FROM ({_PER_NOTE_AND_PATTERN})
GROUP BY script, metric
"""

CROSS_TOPIC_NUMBERS = f"""
SELECT note_id, pattern_name, match_no, user_id, amount, gap_text
FROM (SELECT *, generate_subscripts(amounts, 1)::INTEGER AS match_no,
             unnest(amounts) AS amount, unnest(gaps) AS gap_text
      FROM ({_PER_NOTE_AND_PATTERN})) AS found
WHERE EXISTS (SELECT 1 FROM (SELECT metric, unnest(split(keywords, '|')) AS keyword FROM {_PATTERN_TABLE}) AS other
              WHERE other.metric <> found.metric AND contains(gap_text, keyword))
"""

# For each pattern, a list with one entry per number in the text: '#' if the pattern matches it, else ''.
_MATCH_MARKERS = [
    rf"regexp_extract_all(regexp_replace(text, '{regex}', ' #\0', 'g'), '(#?)[^#0-9]*{_DECIMAL}', 1)"
    for regex in _REGEXES.values()
]

VOCABULARY_CANDIDATES = f"""
WITH numbers AS (
    SELECT note_id, user_id, unnest(pieces[:-2]) AS lead_in, unnest(pieces[2:]) AS follow_up,
           {" || ".join(f"unnest({markers})" for markers in _MATCH_MARKERS)} AS marks
    FROM (SELECT *, regexp_split_to_array(text, '{_DECIMAL}') AS pieces FROM ({prepare_notes_sql(DISTINCT_NOTES)}))
)
SELECT regexp_extract(lead_in, '({_WORD_CHAR}*) ?$', 1) AS word_before,
       regexp_extract(follow_up, '^ ?({_WORD_CHAR}*)', 1) AS word_after,
       count(*) AS n_numbers, count(DISTINCT user_id) AS n_users, min(note_id) AS example_note_id
FROM numbers
WHERE marks = ''
GROUP BY ALL
"""

MISSPELLED_KEYWORDS = f"""
SELECT keyword, word, count(*) AS n_uses, count(DISTINCT note_id) AS n_notes, count(DISTINCT user_id) AS n_users
FROM (SELECT note_id, user_id, unnest(regexp_extract_all(text, '[a-z]+')) AS word FROM ({prepare_notes_sql(DISTINCT_NOTES)}))
JOIN unnest(split('sleep steps exercise workout coffee water screen alcohol beer wine junk soda', ' ')) AS t(keyword)
  ON length(word) >= 4 AND NOT contains(word, keyword) AND levenshtein(word, keyword) = 1
GROUP BY ALL
"""

EXTRACTION_REVIEW_SAMPLE = f"""
SELECT note_id, script, parsed, note, count(*) OVER (PARTITION BY script, parsed) AS stratum_size
FROM ({parse_notes_sql(DISTINCT_NOTES)})
WHERE note IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY script, parsed ORDER BY md5('review|' || note_id), note_id) <= 50
"""

REPEATED_NOTE_INFLATION = f"""
WITH notes AS (
    SELECT *, note IS NOT NULL AND row_number() OVER (PARTITION BY user_id, date, note) > 1 AS surplus
    FROM ({parse_notes_sql()}) WHERE date IS NOT NULL
)
SELECT user_id, date, count(*) FILTER (surplus) AS n_surplus,
       coalesce(sum(exercise_min) FILTER (surplus), 0) AS extra_exercise_min,
       sum(coffee_cups) FILTER (surplus) AS extra_coffee_cups,
       sum(alcohol_units) FILTER (surplus) AS extra_alcohol_units,
       coalesce(sum(exercise_min) >= 20 AND sum(exercise_min) FILTER (NOT surplus) < 20, false) AS false_exercise_day
FROM notes GROUP BY user_id, date HAVING bool_or(surplus)
"""

UNPARSED_WORD_COUNTS = f"""
SELECT word, count(*) AS n_uses
FROM (SELECT unnest(regexp_extract_all(text, '{_WORD_CHAR}+')) AS word FROM ({parse_notes_sql()}) WHERE NOT parsed)
GROUP BY word
"""
