"""SQL expressions that apply a vocabulary to a column of normalised text.

Every pattern scans the whole text independently, left to right, without overlaps or word boundaries.
"""

import re
from collections.abc import Collection, Iterable

from daybook.columns import SUMMED_IN_NOTE
from daybook.functions.sql import let, quote
from daybook.functions.vocabulary import ANY_GAP, Pattern, Vocabulary

# Capture groups of a pattern's regex. The tail is the part of the match after the keyword.
TAIL, NUMBER, UNIT = 1, 2, 3

# Up to this many words, one substring search per word is cheaper than a regex scan.
_WORD_COUNT_THRESHOLD = 16

_LAMBDA_PARAM = "subject"


def any_of(words: Iterable[str]) -> str:
    """Build a regex alternation of the literal words, longest first."""
    return (
        "(?:"
        + "|".join(re.escape(word) for word in sorted(words, key=len, reverse=True))
        + ")"
    )


def contains_any(text: str, words: Collection[str]) -> str:
    """Return SQL that is true if the text contains any of the words as a substring."""
    if len(words) > _WORD_COUNT_THRESHOLD:
        return f"({text} RLIKE {quote(any_of(words))})"
    return (
        "("
        + (" OR ".join(f"contains({text}, {quote(word)})" for word in words) or "false")
        + ")"
    )


def extract_captures(text: str, pattern: Pattern, group: int = NUMBER) -> str:
    """Return SQL that extracts the given capture group from every match into an array.

    Regex scans are the main cost of every job, and their cost grows with the number of keywords.
    A substring prefilter therefore decides whether to scan for all keywords, for the English
    ones only, or not at all.
    """
    english_keywords = [word for word in pattern.keywords if word.isascii()]
    non_english_keywords = [word for word in pattern.keywords if not word.isascii()]
    branches = " ".join(
        f"WHEN {contains_any(text, prefilter_keywords)} "
        f"THEN array_remove(regexp_extract_all({text}, {quote(_build_regex(pattern, scan_keywords))}, {group}), '')"
        for prefilter_keywords, scan_keywords in (
            (non_english_keywords, pattern.keywords),
            (english_keywords, english_keywords),
        )
        if prefilter_keywords
    )
    return f"CASE {branches} ELSE array() END"


def extract_amounts(text: str, pattern: Pattern) -> str:
    """Return SQL for an array of the matched amounts, converted to the pattern's base unit."""
    numbers = f"cast({extract_captures(text, pattern)} AS array<double>)"
    if all(factor == 1 for factor in pattern.units.values()):
        return numbers
    factors = ", ".join(
        f"{quote(unit)}, {float(factor)!r}D" for unit, factor in pattern.units.items()
    )
    return f"zip_with({numbers}, {extract_captures(text, pattern, UNIT)}, (number, unit) -> number * map({factors})[unit])"


def extract_last_amount(text: str, pattern: Pattern) -> str:
    """Return SQL for the last matched amount in the metric's unit, or null if nothing matches."""
    return f"try_element_at({extract_amounts(text, pattern)}, -1) * {float(pattern.scale)!r}D"


def extract_metric(text: str, metric: str, vocabulary: Vocabulary) -> str:
    """Return SQL that extracts a metric from a note. Sums and the junk food flag default to 0, the rest to null."""
    patterns = vocabulary.patterns_of(metric)
    if metric == "junk_food":
        value = f"int({contains_any(_LAMBDA_PARAM, vocabulary.junk_cues)})"
    elif metric in SUMMED_IN_NOTE:
        value = " + ".join(
            [*(_sum_amounts(_LAMBDA_PARAM, pattern) for pattern in patterns), "0D"]
        )
    else:
        amounts_by_precedence = [
            extract_last_amount(_LAMBDA_PARAM, pattern)
            for pattern in reversed(patterns)
        ]
        value = f"coalesce({', '.join([*amounts_by_precedence, 'double(NULL)'])})"
    return _apply_in_lambda(text, value)


def has_match(text: str, patterns: Iterable[Pattern]) -> str:
    """Return SQL that is true if any pattern matches, even with an amount of 0."""
    return _apply_in_lambda(
        text,
        " OR ".join(
            f"size({extract_captures(_LAMBDA_PARAM, pattern)}) > 0"
            for pattern in patterns
        ),
    )


def has_any_metric(text: str, vocabulary: Vocabulary) -> str:
    """Return SQL that is true if the note matches any pattern or contains a junk food keyword."""
    return f"({has_match(text, vocabulary.patterns)} OR {contains_any(text, vocabulary.junk_cues)})"


def _apply_in_lambda(text: str, expression: str) -> str:
    """Wrap ``expression`` in a SQL lambda, binding ``text`` to ``_LAMBDA_PARAM``.

    Spark skips codegen for lambda bodies. The string searches dominate the runtime, and generated
    code for dozens of them is no faster and is too large for the JVM to compile efficiently.
    """
    return let(expression, **{_LAMBDA_PARAM: text})


def _sum_amounts(text: str, pattern: Pattern) -> str:
    return f"aggregate({extract_amounts(text, pattern)}, 0D, (total, amount) -> total + amount) * {float(pattern.scale)!r}D"


def _build_regex(pattern: Pattern, keywords: Collection[str]) -> str:
    """Build the regex for a pattern. It may also match with empty groups, which callers discard.

    If the number after an ``ANY_GAP`` fails to match, it also fails for every other keyword in that gap.
    Consuming the gap keeps the scan linear in long notes that repeat a keyword. This is disabled if a
    keyword contains a digit, since that keyword could start inside the gap and reach a later number.
    """
    unit = f" ?({any_of(pattern.units)})" if pattern.units else ""
    tail = f"({pattern.gap}({pattern.number}){unit})"
    if pattern.gap == ANY_GAP and not re.search("[0-9]", "".join(keywords)):
        tail = f"(?:{tail}|{ANY_GAP})"
    return any_of(keywords) + tail
