"""SQL expressions for parsing user-entered dates."""

from daybook.functions.sql import quote
from daybook.functions.text import ASCII_DIGITS, THAI_DIGITS, WHITE_SPACE

ISO = "iso"
DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"

# The range also excludes Buddhist-era years such as 2568, which would parse as far-future dates.
FIRST_YEAR, LAST_YEAR = 1678, 2261
BUDDHIST_ERA_OFFSET = 543

_TIME_OF_DAY = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_ISO_DATE = rf"\A *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:{_TIME_OF_DAY})? *\z"

# Each numeric format's regex and its year, month and day group indices, most likely format first.
_YEAR_LAST = "([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})"
NUMERIC_DATE_FORMATS = {
    "year_first": ("([0-9]{4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,2})", (1, 2, 3)),
    "compact": ("([0-9]{4})([0-9]{2})([0-9]{2})", (1, 2, 3)),
    DAY_FIRST: (_YEAR_LAST, (3, 2, 1)),
    MONTH_FIRST: (_YEAR_LAST, (3, 1, 2)),
}


def parse_date(text: str, date_format: str = ISO) -> str:
    """Return SQL that parses ``text`` as a date, dropping any time of day. Invalid input gives null, never an error.

    With ``iso``, the text must be ``YYYY-MM-DD`` with an optional time. ``day_first`` and ``month_first``
    accept every numeric format, and set the field order for dates that end in the year. Any other
    ``date_format`` is treated as a Spark datetime pattern.
    """
    if date_format == ISO:
        is_iso = f"{text} RLIKE {quote(_ISO_DATE)} AND left(trim({text}), 4) BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
        return f"CASE WHEN {is_iso} THEN try_cast(left(trim({text}), 10) AS date) END"
    if date_format in (DAY_FIRST, MONTH_FIRST):
        fallbacks = (
            parse_numeric_date(text, name)
            for name in ("year_first", "compact", date_format)
        )
        return f"coalesce({parse_date(text)}, {', '.join(fallbacks)})"
    parsed_date = f"try_to_date(trim({text}), {quote(date_format)})"
    return f"CASE WHEN year({parsed_date}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR} THEN {parsed_date} END"


def parse_numeric_date(text: str, date_format: str) -> str:
    """Return SQL that parses ``text`` using one of the ``NUMERIC_DATE_FORMATS``. Invalid input gives null.

    Supports Thai digits and Buddhist-era years, and ignores any text after the date.
    """
    regex, groups = NUMERIC_DATE_FORMATS[date_format]
    normalised_text = f"translate({text}, '{THAI_DIGITS}', '{ASCII_DIGITS}')"
    anchored_regex = rf"\A[{WHITE_SPACE}]*{regex}(?![0-9])"
    year, month, day = (
        f"regexp_extract({normalised_text}, {quote(anchored_regex)}, {group})"
        for group in groups
    )
    year = f"try_cast({year} AS int)"
    in_range = f"{year} BETWEEN {FIRST_YEAR} AND {LAST_YEAR + BUDDHIST_ERA_OFFSET}"
    gregorian_year = (
        f"string({year} - if({year} > {LAST_YEAR}, {BUDDHIST_ERA_OFFSET}, 0))"
    )
    return f"CASE WHEN {in_range} THEN try_cast(concat_ws('-', {gregorian_year}, {month}, {day}) AS date) END"


def date_status(text: str, parsed_date: str) -> str:
    """Return SQL that classifies a date as ``valid``, ``missing`` or ``malformed`` from its raw and parsed values."""
    return f"CASE WHEN {parsed_date} IS NOT NULL THEN 'valid' WHEN trim({text}) <> '' THEN 'malformed' ELSE 'missing' END"


def is_weekend(date: str) -> str:
    """Return SQL that is true on Saturday and Sunday."""
    return f"(weekday({date}) >= 5)"
