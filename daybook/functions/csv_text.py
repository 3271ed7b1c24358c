"""SQL expressions that split the text of a whole CSV file into records and fields.

Spark's CSV reader works on paths and silently repairs malformed input. Uploads arrive as text in a table
and must be validated per file, so they are parsed with RFC 4180 regexes instead. All repetition
is possessive: scans are linear, and long fields cannot overflow the stack.
"""

from daybook.functions.sql import quote

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"

# An opening quote is only recognised at the start of a field. Text after the closing quote is unquoted.
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_PLAIN_TEXT}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def records(text: str) -> str:
    """Return SQL that splits CSV text into an array of records, skipping a leading byte-order mark and empty lines."""
    body = (
        f"if(startswith({text}, {quote(_BYTE_ORDER_MARK)}), substr({text}, 2), {text})"
    )
    return f"regexp_extract_all(coalesce({body}, ''), {quote(_RECORD)}, 0)"


def fields(record: str) -> str:
    """Return SQL that splits a record into an array of raw fields, preserving quotes."""
    return f"regexp_extract_all(concat(',', {record}), {quote(f',({_FIELD})')}, 1)"


def unquote(field: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    quoted_text, trailing_text = (
        f"regexp_extract({field}, {quote(_QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    return f"""if(startswith({field}, '"'), concat(replace({quoted_text}, '""', '"'), {trailing_text}), {field})"""


def has_unclosed_quote(record: str) -> str:
    """Return SQL that is true if the record's last field has an unclosed quote."""
    return f"({record} RLIKE {quote(_UNCLOSED_QUOTE)})"
