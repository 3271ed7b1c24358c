"""Tests for text normalization. The unusual strings are synthetic test data."""

import random
import sys
import unicodedata
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from daybook.functions import text
from tests.support import collect_column, make_diary_df

THAI_MARKS = {
    chr(code) for code in (0x0E31, *range(0x0E34, 0x0E3B), *range(0x0E47, 0x0E4F))
}


def apply_text_step(spark, step, notes):
    return collect_column(
        make_diary_df(spark, *notes).withColumn("result", step(F.col("note"))),
        "result",
        "note_id",
    )


def reference_normalize(note, allowed_marks):
    def is_allowed(char):
        return (
            unicodedata.category(char)[0] in "LN"
            or char in "_.:%/+-"
            or char in allowed_marks
        )

    folded = (
        str(int(char)) if "๐" <= char <= "๙" else char for char in note.strip().lower()
    )
    return "".join(
        "".join(run) if allowed else " " for allowed, run in groupby(folded, is_allowed)
    )


def make_random_notes():
    rng = random.Random(3)
    alphabet = "aZ9 \t\n\x00\x1c\x85 \u200b\u3000,.:%/+-_!กำ้ิ฿๕๏É́İΣσßẞǅⅧ²５KⒶ😴𐐀"
    return ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]


def test_normalize_matches_examples(spark):
    expected = {
        None: "",
        "": "",
        " \t\n": "",
        "Hi!": "hi ",
        "\u3000 Slept  7.5 H, ok\x85": "slept 7.5 h ok",
        "น้ำ ๑๒๐๐ ML 💧💧 done": "น้ำ 1200 ml done",
        "a_b:c%d/e+f-g": "a_b:c%d/e+f-g",
        "５ m²": "５ m²",
        "cafe\u0301 x": "cafe x",
        "ΟΔΟΣ İ": "οδος i ",
    }
    assert apply_text_step(spark, text.normalize, expected) == list(expected.values())


@pytest.mark.parametrize("keep_thai_marks", [True, False])
def test_normalize_matches_reference_implementation(spark, keep_thai_marks):
    notes = make_random_notes()
    expected = [
        reference_normalize(note, THAI_MARKS if keep_thai_marks else ())
        for note in notes
    ]
    assert (
        apply_text_step(
            spark, lambda note: text.normalize(note, keep_thai_marks), notes
        )
        == expected
    )


def test_lower_case_handles_all_cased_characters(spark):
    capitals = " ".join(
        char for char in map(chr, range(sys.maxunicode + 1)) if char.lower() != char
    )
    regular = capitals.replace("Σ", "").replace("İ", "")
    assert apply_text_step(spark, text.lower_case, [capitals, regular]) == [
        capitals.lower(),
        regular.lower(),
    ]


def test_normalize_keeps_all_unicode_letters_and_numbers(spark):
    chars = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    notes = ["".join(chunk) for chunk in batched(chars, 4096)]
    assert apply_text_step(spark, text.normalize, notes) == [
        reference_normalize(note, THAI_MARKS) for note in notes
    ]


def test_chained_steps_match_normalize(spark):
    def apply_steps(note):
        folded = text.ascii_digits(text.lower_case(text.strip_white_space(note)))
        return text.collapse_white_space(text.strip_symbols(folded))

    assert apply_text_step(spark, apply_steps, make_random_notes()) == apply_text_step(
        spark, text.normalize, make_random_notes()
    )


def test_thai_marks_can_be_dropped_after_normalization(spark):
    actual = apply_text_step(
        spark,
        lambda note: text.drop_thai_marks(text.normalize(note)),
        make_random_notes(),
    )
    assert actual == apply_text_step(
        spark,
        lambda note: text.normalize(note, keep_thai_marks=False),
        make_random_notes(),
    )


def test_detects_script(spark):
    assert apply_text_step(
        spark, text.script_of, ["นอน 7", "sleep", "นอน 7 h", "7 é"]
    ) == ["thai", "latin", "mixed", "none"]
