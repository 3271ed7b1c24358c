"""Normalisation of Thai and English note text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"

# Regex character class bodies: Thai combining vowels and tone marks, allowed symbols, and whitespace.
THAI_MARKS = r"\u0E31\u0E34-\u0E3A\u0E47-\u0E4E"
ALLOWED_SYMBOLS = r"_.:%/+\-"
WHITE_SPACE = r"\p{Z}\x09-\x0D\x1C-\x1F\x85"
THAI_CHARACTER = r"[\u0E01-\u0E4E]"
WORD_CHARACTER = rf"[\p{{L}}{THAI_MARKS}]"

# The first four Unicode planes contain all letters and numbers.
_CHARACTERS = "".join(map(chr, range(0x40000)))
_ALPHANUMERIC = "".join(
    f"{run[0]}-{run[-1]}" for run in re.findall(r"[^\W_]+", _CHARACTERS)
)

# Lowercasing sigma is context-dependent, and the dotted I lowercases to two characters.
_SIGMA, _DOTTED_I = "Σ", "İ"
_CAPITALS = "".join(
    letter
    for letter in _CHARACTERS
    if letter.lower() != letter and letter not in (_SIGMA, _DOTTED_I)
)


def strip_white_space(note: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes the empty string."""
    return F.regexp_extract(
        F.coalesce(note, F.lit("")), f"(?s)[^{WHITE_SPACE}](?:.*[^{WHITE_SPACE}])?", 0
    )


def lower_case(text: Column) -> Column:
    """Lowercase text using the full, locale-independent Unicode case mapping."""
    return lower_and_translate(text, "", "")


def ascii_digits(text: Column) -> Column:
    """Convert Thai digits to ASCII digits."""
    return F.translate(text, THAI_DIGITS, ASCII_DIGITS)


def strip_symbols(text: Column) -> Column:
    """Replace each character other than a letter, number, Thai mark, allowed symbol or whitespace with a space."""
    return F.regexp_replace(text, _symbol_regex(THAI_MARKS + WHITE_SPACE), " ")


def collapse_white_space(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space."""
    return F.regexp_replace(text, f"[{WHITE_SPACE}]+", " ")


def replace_symbols_with_spaces(text: Column, keep_thai_marks: bool = True) -> Column:
    """Combine ``strip_symbols`` and ``collapse_white_space`` in one pass."""
    marks = THAI_MARKS if keep_thai_marks else ""
    return F.regexp_replace(text, f"{_symbol_regex(marks)}+", " ")


def normalize_text(note: Column, keep_thai_marks: bool = True) -> Column:
    """Normalise a note for pattern matching: lowercase, ASCII digits, only allowed symbols, never null.

    If ``keep_thai_marks`` is false, Thai vowel and tone marks also become spaces, which splits most
    Thai keywords. The option exists to reproduce results that were computed that way.
    """
    lowercased = lower_and_translate(note, THAI_DIGITS, ASCII_DIGITS)
    return F.coalesce(
        replace_symbols_with_spaces(lowercased, keep_thai_marks), F.lit("")
    )


def normalize(note: Column, keep_thai_marks: bool = True) -> Column:
    """Trim the note, then apply ``normalize_text``. Trimming does not affect matches, so matching skips it.

    The result is not trimmed again, so ``Hi!`` becomes ``hi`` with a trailing space.
    """
    return normalize_text(strip_white_space(note), keep_thai_marks)


def drop_thai_marks(text: Column) -> Column:
    """Convert text normalised with Thai marks to its ``keep_thai_marks=False`` equivalent."""
    return F.regexp_replace(text, f"[ {THAI_MARKS}]+", " ")


def script_of(text: Column) -> Column:
    """Classify the script of normalised text as thai, latin, mixed or none."""
    has_thai = text.rlike(THAI_CHARACTER)
    has_latin = text.rlike("[a-z]")
    return (
        F.when(has_thai, F.when(has_latin, "mixed").otherwise("thai"))
        .when(has_latin, "latin")
        .otherwise("none")
    )


def lower_and_translate(text: Column, characters: str, replacements: str) -> Column:
    """Lowercase text and translate ``characters`` to ``replacements`` in one pass.

    Spark's ``lower`` stalls each JVM for many seconds while it loads its case tables, so it is
    only evaluated for text containing either of the two letters that have no one-to-one mapping.
    """
    has_special_casing = text.contains(_SIGMA) | text.contains(_DOTTED_I)
    preprocessed = F.when(has_special_casing, F.lower(text)).otherwise(text)
    return F.translate(
        preprocessed, characters + _CAPITALS, replacements + _CAPITALS.lower()
    )


def _symbol_regex(extra_allowed: str) -> str:
    """Build a character class matching anything except letters, numbers, allowed symbols and ``extra_allowed``.

    The JVM's Unicode tables can be older than Python's, so characters unknown to the JVM fall back to Python's.
    """
    return rf"[\P{{L}}&&[^\p{{N}}{ALLOWED_SYMBOLS}{extra_allowed}]&&[\P{{Cn}}[^{_ALPHANUMERIC}]]]"
