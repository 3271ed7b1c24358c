"""Keywords and units used for metric extraction."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from daybook.functions.text import THAI_MARKS

# Regexes for a pattern's number and for the gap between its keyword and that number.
INTEGER = r"[0-9]+"
DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
STEP_COUNT = r"[0-9]{3,6}"
ANY_GAP = r"[^0-9]*+"
SPACE_GAP = r" ?"

JUNK = "junk"


@dataclass(frozen=True)
class Pattern:
    """An extraction pattern: keyword, gap, number, optional space, unit.

    Keywords and units are literal, normalised text. ``units`` maps each unit to a factor that converts
    it to the pattern's base unit, and ``scale`` converts the base unit to the unit of ``metric``.
    """

    name: str
    metric: str
    keywords: tuple[str, ...]
    units: Mapping[str, float]
    number: str = INTEGER
    gap: str = ANY_GAP
    scale: float = 1.0


@dataclass(frozen=True)
class Term:
    """An extra keyword for a pattern or, when it has a ``factor``, an extra unit."""

    pattern_name: str
    text: str
    factor: float | None = None


@dataclass(frozen=True)
class Vocabulary:
    """Extraction patterns and junk food cues. Later patterns override earlier ones for the same metric."""

    patterns: tuple[Pattern, ...]
    junk_cues: tuple[str, ...]

    def pattern(self, name: str) -> Pattern:
        """Look up a pattern by name."""
        return {pattern.name: pattern for pattern in self.patterns}[name]

    def patterns_of(self, metric: str) -> list[Pattern]:
        """Return the patterns for ``metric`` in ascending order of precedence."""
        return [pattern for pattern in self.patterns if pattern.metric == metric]

    def keywords_of(self, *metrics: str) -> tuple[str, ...]:
        """Return the distinct keywords for the given metrics."""
        return _deduplicate(
            word
            for pattern in self.patterns
            if pattern.metric in metrics
            for word in pattern.keywords
        )

    def extended(self, terms: Iterable[Term]) -> "Vocabulary":
        """Return a copy with ``terms`` added. Later units override earlier ones; unitless patterns ignore units."""
        terms = list(terms)

        def merge_keywords(name: str, existing: tuple[str, ...]) -> tuple[str, ...]:
            added = (
                term.text
                for term in terms
                if term.pattern_name == name and term.factor is None
            )
            return _deduplicate((*existing, *added))

        def merge_units(pattern: Pattern) -> Mapping[str, float]:
            unit_terms = (
                term
                for term in terms
                if term.pattern_name == pattern.name and term.factor is not None
            )
            return (
                {**pattern.units, **{term.text: term.factor for term in unit_terms}}
                if pattern.units
                else {}
            )

        patterns = tuple(
            replace(
                pattern,
                keywords=merge_keywords(pattern.name, pattern.keywords),
                units=merge_units(pattern),
            )
            for pattern in self.patterns
        )
        return Vocabulary(patterns, merge_keywords(JUNK, self.junk_cues))

    def without_marked_keywords(self) -> "Vocabulary":
        """Return a copy without the keywords and cues that cannot match text stripped of Thai marks."""

        def drop_marked_words(words: tuple[str, ...]) -> tuple[str, ...]:
            return tuple(
                word for word in words if not re.search(f"[{THAI_MARKS}]", word)
            )

        patterns = tuple(
            replace(pattern, keywords=drop_marked_words(pattern.keywords))
            for pattern in self.patterns
        )
        return Vocabulary(patterns, drop_marked_words(self.junk_cues))


def _deduplicate(words: Iterable[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(words))


def _base_units(*names: str) -> Mapping[str, float]:
    return dict.fromkeys(names, 1.0)


# The built-in Thai and English keywords, units and junk food cues.
DEFAULT_VOCABULARY = Vocabulary(
    patterns=(
        Pattern(
            name="sleep",
            metric="sleep_hours",
            keywords=("นอน", "หลับ", "sleep"),
            units=_base_units("ชม.", "ชั่วโมง", "h"),
            number=DECIMAL,
            gap=SPACE_GAP,
        ),
        Pattern(
            name="steps",
            metric="steps",
            keywords=("เดิน", "ก้าว", "steps", "step"),
            units=_base_units(),
            number=STEP_COUNT,
            gap=SPACE_GAP,
        ),
        Pattern(
            name="exercise",
            metric="exercise_min",
            keywords=(
                "วิ่ง",
                "ออกกำลังกาย",
                "exercise",
                "workout",
                "ปั่น",
                "โยคะ",
                "วิดพื้น",
            ),
            units=_base_units("นาที", "mins", "min", "m"),
        ),
        Pattern(
            name="coffee",
            metric="coffee_cups",
            keywords=("กาแฟ", "coffee", "เอสเปรสโซ่", "ลาเต้"),
            units=_base_units("แก้ว", "cups", "cup"),
        ),
        Pattern(
            name="water_ml",
            metric="water_ml",
            keywords=("น้ำ", "water"),
            units=_base_units("ml"),
        ),
        Pattern(
            name="water_l",
            metric="water_ml",
            keywords=("น้ำ", "water"),
            units=_base_units("l"),
            number=DECIMAL,
            scale=1000.0,
        ),
        Pattern(
            name="screen_min",
            metric="screen_time_min",
            keywords=("จอ", "มือถือ", "หน้าจอ", "screen"),
            units=_base_units("นาที", "mins", "min", "m"),
        ),
        Pattern(
            name="screen_hr",
            metric="screen_time_min",
            keywords=("จอ", "มือถือ", "หน้าจอ", "screen"),
            units=_base_units("ชม.", "ชั่วโมง", "h"),
            number=DECIMAL,
            scale=60.0,
        ),
        Pattern(
            name="alcohol",
            metric="alcohol_units",
            keywords=("เบียร์", "ไวน์", "เหล้า", "alcohol", "beer", "wine"),
            units=_base_units("แก้ว", "ดริ๊งค์", "drinks", "drink"),
        ),
    ),
    junk_cues=("ฟาสต์ฟู้ด", "ของทอด", "ของหวาน", "ขนม", "junk", "soda", "โซดาหวาน"),
)
