"""Parse time-of-day spans in English and Thai: ``23:00-07:00``, ``from 11pm to 7``, ``5 ทุ่มถึงตี 5``."""

from daybook.functions.sql import let, quote

# The replacement that rewrites a span as a single token, and the regex that matches that token.
MARKED_SPAN = "⟦$1→$2⟧"
SPAN_TOKEN = "⟦[^⟧]{1,60}+⟧"

_HOUR = "(?:2[0-4]|[01]?[0-9])"
_MINUTES = "[:.]([0-5][0-9])"
_NUMERIC_TIME = f"{_HOUR}(?:[:.][0-5][0-9])?+"
_TIME_SUFFIX = r" ?(?:[ap]\.m\.?|[ap]m(?![a-z])|o'?clock|น\.|ทุ่ม|โมง(?:เช้า|เย็น)?)"
_FROM = "(?:from|between|ตั้งแต่) ?"
_AT = "(?:at|around|ตอน) ?"
_RANGE_SEPARATOR = " ?(?:[-–~]|to|until|till?|(?:จน)?ถึง) ?"
_WAKE_SEPARATOR = r"[,.]? ?(?:and |then )?(?:(?:woke(?: up)?|got up|up)(?: at| around)?|ตื่น(?:นอน)?(?:ตอน)?) ?"
# Every span contains at least one of these substrings, which connect its start and end times.
SPAN_CUES = ("-", "–", "~", "to", "til", "ถึง", "woke", "up", "ตื่น", "between")
# Markers that disambiguate AM from PM.
_UNAMBIGUOUS_TIME = "[apn]|ตี|บ่าย|ทุ่ม|เช้า|เย็น|เที่ยง|^0|^1[3-9]|^2[0-4]"


def span_regex(units: str) -> str:
    """Build a regex that captures a span's start and end times. A bare hour is a time unless followed by ``units``.

    Two bare hours are treated as a numeric range, unless "from" or a wake-up phrase marks them as times.
    """
    not_amount = f"(?![0-9k]|[.,:][0-9]| ?{units}(?![a-z]))"
    named_time = (
        f"(?:ตี|บ่าย) ?[1-5](?: ?โมง|{not_amount})|midnight|noon|เที่ยงคืน|เที่ยง"
    )
    clock_time = f"(?:{named_time}|{_NUMERIC_TIME}{_TIME_SUFFIX}|{_HOUR}:[0-5][0-9](?![0-9]))(?: ?ครึ่ง)?"
    span_prefix = f"{_FROM}|(?:{_AT})?(?:{clock_time}|{_NUMERIC_TIME}(?:{_RANGE_SEPARATOR}{clock_time}|{_WAKE_SEPARATOR}))"
    time_group = f"({clock_time}|{_NUMERIC_TIME}{not_amount})"
    separator = f"{_RANGE_SEPARATOR}|{_WAKE_SEPARATOR}|(?<=between .{{1,9}}) and "
    left_boundary = "(?=[0-9abfmnตบเ])(?<![a-z0-9])(?<![0-9][.:,/-])"
    return f"{left_boundary}(?={span_prefix})(?:{_FROM}|{_AT})?{time_group}(?:{separator}){time_group}"


def span_duration_hours(token: str) -> str:
    """Return SQL for the duration of a ``SPAN_TOKEN`` in hours.

    A span may cross midnight. If either time is ambiguous, the duration is assumed to be under 12 hours.
    """
    is_unambiguous = f"forall(times, clock -> clock RLIKE {quote(_UNAMBIGUOUS_TIME)})"
    return let(
        f"pmod(get(moments, 1) - moments[0], if({is_unambiguous}, 24, 12))",
        times=f"split(btrim({token}, '⟦⟧'), '→')",
        moments=f"transform(times, clock -> {_hours_since_midnight('clock')})",
    )


def _hours_since_midnight(time: str) -> str:
    hour, minutes = (
        f"try_cast(regexp_extract({time}, '{regex}') AS double)"
        for regex in ("([0-9]+)", _MINUTES)
    )
    return f"""CASE WHEN {time} RLIKE 'midnight|เที่ยงคืน' THEN 0 WHEN {time} RLIKE 'noon|เที่ยง' THEN 12
                    WHEN {time} RLIKE 'ทุ่ม' THEN {hour} + 18 WHEN {time} RLIKE 'p|บ่าย|เย็น' THEN {hour} % 12 + 12
                    WHEN {time} RLIKE 'a' THEN {hour} % 12 ELSE {hour} END
               + coalesce({minutes} / 60, if(contains({time}, 'ครึ่ง'), 0.5D, 0D))"""
