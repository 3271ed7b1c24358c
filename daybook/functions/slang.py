"""The extended, whole-word lexicon used by tolerant extraction."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from daybook.functions.vocabulary import Vocabulary

# Each token kind is a single character, so a note's token sequence can be matched with regexes.
KEYWORD = "K"
UNIT = "u"
HOUR_UNIT = "H"
NAMED_UNIT = "U"
FOREIGN_UNIT = "f"
TYPO = "T"
DIGITS, SPELLED, ARTICLE, HALF, RANGE = "#", "n", "a", "h", "~"
NEGATION = "N"
DEGREE = "d"
ONLY = "o"
WISH = "W"
ACHIEVED = "A"
ASKING = "Q"
QUESTION_END = "?"
AND = "&"
OR = "|"
PAUSE = ","
LINE_BREAK = "/"
BOUNDARY = ";"
FILLER, VERB, OTHER = "_", "v", "w"
TRANSITIVE = "V"
FUTURE = "F"
CONTRAST = "b"
PREPOSITION = "p"
CIRCUMSTANCE = "t"
PLURAL = "z"

# Colloquial keywords for each metric.
_KEYWORDS = {
    "sleep_hours": "sleep, slept, sleeping, nap, napped, snooze, shuteye, zzz, งีบ, นอนไม่หลับ",
    "steps": "steps, walk, walked, walking",
    "exercise_min": (
        "exercise, exercised, workout, worked out, work out, gym, run, ran, running, jog, jogged, jogging, swim, "
        "swam, swimming, yoga, cardio, cycling, biked, hiit, warmup, cooldown, stretching, "
        "ออกกำลัง, ว่ายน้ำ, ฟิตเนส, เวท, จ๊อกกิ้ง, แอโรบิก"
    ),
    "coffee_cups": "coffee, latte, espresso, americano, cappuccino, mocha, อเมริกาโน่, คาปูชิโน่, มอคค่า, โอเลี้ยง",
    "water_ml": "water, h2o, aqua",
    "screen_time_min": "screen, screentime, phone, laptop, tv, telly, gaming, scrolling, ทีวี, โทรศัพท์, เล่นเกม, คอม",
    "alcohol_units": "alcohol, booze, cocktail, whisky, whiskey, vodka, cider, ค็อกเทล, วิสกี้, โซจู",
    "junk_food": (
        "junk food, fast food, fries, crisps, donut, burger, pizza, candy, cola, ชานม, น้ำอัดลม, น้ำหวาน, ไก่ทอด"
    ),
}

# These keywords change meaning when they take an object, e.g. "run a shop", "water a lawn", "phone a friend".
_TRANSITIVE_KEYWORDS = "run, ran, running, work out, worked out, water, screen, phone"

# Units and their conversion factors for each metric they can measure.
_HOUR_UNITS = "h, hr, hour, ชม, ชม., ชั่วโมง"
_UNITS = {
    _HOUR_UNITS: {"sleep_hours": 1, "exercise_min": 60, "screen_time_min": 60},
    "m, min, minute, นาที": {
        "sleep_hours": 1 / 60,
        "exercise_min": 1,
        "screen_time_min": 1,
    },
    "ml, cc, มล, มล., ซีซี": {"water_ml": 1},
    "l, litre, liter, ลิตร": {"water_ml": 1000},
    "cup, glass, แก้ว, ถ้วย": {"coffee_cups": 1, "water_ml": 250, "alcohol_units": 1},
    "bottle, ขวด": {"water_ml": 500, "alcohol_units": 1},
    "drink, pint, can, beer, cocktail, กระป๋อง": {"alcohol_units": 1},
    "mug, coffee, latte, espresso, americano, cappuccino, mocha": {"coffee_cups": 1},
    "shot, ช็อต": {"coffee_cups": 1, "alcohol_units": 1},
    "step, pace, ก้าว": {"steps": 1},
}

_NUMBERS = {
    (ARTICLE, 1.0): "a, an, another",
    (SPELLED, 2.0): "a couple, couple of",
    (HALF, 0.5): "half, half a, half an, a half, and a half, ½, 1/2, ครึ่ง",
}

_WORDS = {
    FILLER: "the, my, any, of, x, for, about, around, total, time, more, daily, over, almost, ประมาณ, เลย, อีก",
    PREPOSITION: "at, by, in, on, with, from, until, till, since, before, after, during, near, along, through, ตอน",
    # Time, manner and quantity modifiers. Like any -ly adverb, these may appear between a keyword and its amount.
    CIRCUMSTANCE: (
        "today, tonight, yesterday, last, this, all, morning, afternoon, evening, night, day, overnight, breakfast, "
        "lunch, dinner, later, again, also, already, so, far, maybe, was, were, intake, count, use, usage, session, "
        "hard, easy, fast, slow, outside, outdoors, indoors, home, treadmill, trail, marathon, intervals, "
        "วันนี้, เมื่อคืน, เช้า, บ่าย, เย็น, รวม, ทั้งหมด, แล้ว"
    ),
    VERB: "have, had, eat, ate, drank, get, got, do, go, touch, ได้, กิน, ดื่ม, แตะ, มี, ไป",
    NEGATION: (
        "no, not, zero, never, neither, without, skip, skipped, avoided, didn't, didnt, don't, dont, haven't, "
        "couldn't, ไม่, งด, อด"
    ),
    DEGREE: "well, much, enough, long, properly, ค่อย, พอ, เยอะ",
    ONLY: "only, just, except, แค่",
    WISH: "goal, target, aim, want, hope, will, should, going to, gonna, need to, อยาก, เป้า, เป้าหมาย, ควร, ทำไม",
    FUTURE: "tomorrow, plan, พรุ่งนี้, ตั้งใจจะ, ว่าจะ",
    ACHIEVED: "hit, reached, met, beat, smashed, achieved, ครบ, ตาม, ทะลุ",
    ASKING: "how, why, what, is, are, am i, do i, did i, can i, was that, was it, does",
    QUESTION_END: "?, from now on, ไหม, มั้ย, หรือเปล่า, ให้ได้",
    FOREIGN_UNIT: (
        "km, mile, miles, kg, kcal, set, sets, reps, laps, am, pm, a.m., p.m., o'clock, baht, %, out of, "
        "กม, กม., กิโล, เมตร, เซ็ต, รอบ, ครั้ง, โมง, ทุ่ม, บาท, คน, คืน, คะแนน"
    ),
    PLURAL: "people, men, women, children",
    RANGE: "-, –, ~, to, ถึง",
    AND: "and, &, และ",
    OR: "or, nor, หรือ",
    PAUSE: ",, then, plus",
    CONTRAST: "but, instead, แต่",
    LINE_BREAK: "\n",
    BOUNDARY: "., ;, !, |, •, /, +",
    # False positives: ordinary words that contain a keyword, cue or number, or are one edit away from a keyword.
    OTHER: (
        "sheep, steep, sweep, sleet, sleek, sleepy, seep, swept, sweeping, stops, stems, stews, waiter, wafer, wager, "
        "late, latter, phony, prone, walker, waking, sneeze, ruining, cinder, tomorrow's, ของพรุ่งนี้, "
        "coffee shop, coffee table, coffee machine, ถึงเป้า, น้ำปลา, น้ำตาล, น้ำหนัก, น้ำมัน, น้ำแข็ง, อาบน้ำ, "
        "ห้องน้ำ, จอด, จอง, เจอ, ขนมปัง, ขนมจีน, เดินทาง, ตื่นเต้น, ตลอด, ทอด, เรียบร้อย"
    ),
}

_MIN_TYPO_WORD_LENGTH = 5


@dataclass
class LexiconEntry:
    """A token's kind, metric, conversion factors and number. A token such as ``steps`` is both keyword and unit."""

    kind: str = OTHER
    metric: str | None = None
    worth: dict[str, float] = field(default_factory=dict)
    number: float | None = None


def build_lexicon(vocabulary: Vocabulary) -> dict[str, LexiconEntry]:
    """Merge the built-in slang with a vocabulary, adding English plurals and transposition typos of keywords."""
    lexicon: dict[str, LexiconEntry] = defaultdict(LexiconEntry)
    for kind, words in _WORDS.items():
        lexicon |= {word: LexiconEntry(kind) for word in words.split(", ")}
    for (kind, number), words in _NUMBERS.items():
        lexicon |= {
            word: LexiconEntry(kind, number=number) for word in words.split(", ")
        }
    for word, metric in _iter_keywords(vocabulary):
        kind = TRANSITIVE if word in _TRANSITIVE_KEYWORDS.split(", ") else KEYWORD
        lexicon |= {form: LexiconEntry(kind, metric) for form in _word_forms(word)}
    for word, factors in _iter_units(vocabulary):
        for entry in (lexicon[form] for form in _word_forms(word)):
            entry.worth |= factors
            is_hour = entry.worth.get("sleep_hours") == 1
            entry.kind, entry.number = (
                NAMED_UNIT if entry.metric else HOUR_UNIT if is_hour else UNIT
            ), None
    for word, metric in get_fuzzy_keywords().items():
        for i in range(1, len(word) - 1):
            lexicon.setdefault(
                word[:i] + word[i + 1] + word[i] + word[i + 2 :],
                LexiconEntry(TYPO, metric),
            )
    return dict(lexicon)


def get_fuzzy_keywords() -> dict[str, str]:
    """Map the keywords eligible for fuzzy matching to their metrics.

    Junk food cues are excluded because they have no accompanying number to confirm a fuzzy match.
    """
    return {
        word: metric
        for metric, words in _KEYWORDS.items()
        for word in words.split(", ")
        if metric != "junk_food"
        and is_plain_word(word)
        and len(word) >= _MIN_TYPO_WORD_LENGTH
    }


def is_plain_word(token: str) -> bool:
    """Return whether a token consists only of lowercase ASCII letters."""
    return re.fullmatch("[a-z]+", token) is not None


def _iter_keywords(vocabulary: Vocabulary) -> Iterator[tuple[str, str]]:
    yield from (
        (word, metric)
        for metric, words in _KEYWORDS.items()
        for word in words.split(", ")
    )
    yield from (
        (word, pattern.metric)
        for pattern in vocabulary.patterns
        for word in pattern.keywords
    )
    yield from ((cue, "junk_food") for cue in vocabulary.junk_cues)


def _iter_units(vocabulary: Vocabulary) -> Iterator[tuple[str, dict[str, float]]]:
    yield from (
        (word, factors)
        for words, factors in _UNITS.items()
        for word in words.split(", ")
    )
    for pattern in vocabulary.patterns:
        yield from (
            (unit, {pattern.metric: factor * pattern.scale})
            for unit, factor in pattern.units.items()
        )


def _word_forms(word: str) -> list[str]:
    if not is_plain_word(word) or len(word) == 1:
        return [word]
    return [word, word + ("es" if word.endswith("s") else "s")]
