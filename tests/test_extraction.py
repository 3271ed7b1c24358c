"""Tests for date parsing and metric extraction on individual notes. All notes are synthetic."""

import datetime as dt
from collections import Counter

import pytest

from daybook.columns import METRICS
from daybook.functions.vocabulary import DEFAULT_VOCABULARY, Term
from daybook.operators import audit, notes, repair
from daybook.operators.terms import load_vocabulary
from daybook.sources.tables import read_notes
from tests.support import (
    assert_same_rows,
    collect_column,
    make_date,
    make_diary_df,
    note,
    make_notes_df,
    setting,
    table,
)

DEFAULT_METRICS = dict.fromkeys(METRICS) | {
    "coffee_cups": 0,
    "alcohol_units": 0,
    "junk_food": 0,
}


def assert_extracted_metrics(spark, cases, **options):
    rows = notes.parse_notes(make_diary_df(spark, *cases), **options).collect()
    assert {
        row.note: {
            name: row[name] for name in METRICS if row[name] != DEFAULT_METRICS[name]
        }
        for row in rows
    } == cases


def test_extracts_english_and_thai_metrics_with_units(spark):
    cases = {
        None: {},
        "": {},
        "SLEEP   7.5 Hours!": {"sleep_hours": 7.5},
        "หลับ๖.๒๕ชั่วโมง": {"sleep_hours": 6.25},
        "นอน 7 ชม": {},
        "เดิน 4321 ก้าว ปั่นรอบบึง 45 นาที": {"steps": 4321, "exercise_min": 45},
        "ลาเต้เย็น 2 แก้ว ไวน์แดง 1 แก้ว ขนม": {
            "coffee_cups": 2,
            "alcohol_units": 1,
            "junk_food": 1,
        },
        "water 1.25 L, screen 2.5 h": {"water_ml": 1250, "screen_time_min": 150},
    }
    assert_extracted_metrics(spark, cases)


def test_uses_last_match_but_sums_coffee_and_alcohol(spark):
    cases = {
        "sleep 8 h sleep 2 h": {"sleep_hours": 2},
        "workout 30 min workout 10 min": {"exercise_min": 10},
        "workout 30 min workout 3 sets": {"exercise_min": 30},
        "coffee 1 cup coffee 2 cups": {"coffee_cups": 3},
        "beer 2 drinks wine 1 drink": {"alcohol_units": 3},
        "beer and wine 2 drinks": {"alcohol_units": 2},
    }
    assert_extracted_metrics(spark, cases)


def test_litres_and_hours_take_precedence_regardless_of_position(spark):
    cases = {
        "water 1 l water 300 ml": {"water_ml": 1000},
        "screen 2 h screen 15 min": {"screen_time_min": 120},
        "screen 1 h 30 min": {"screen_time_min": 60},
    }
    assert_extracted_metrics(spark, cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_matching_is_literal(spark, ansi):
    cases = {
        "workout then water 500 ml": {"exercise_min": 500, "water_ml": 500},
        "water with 2 lemons": {"water_ml": 2000},
        "8000 steps": {},
        "sleep: 7 h": {},
        "steps 10,000": {},
        "steps 99": {},
        "steps 1234567": {"steps": 123456},
        "steps ５０００": {},
        "coffee 1.5 cups": {},
        "no junk today": {"junk_food": 1},
        "screen 5 minscreen 10 m": {"screen_time_min": 5},
        "water " + "9" * 400 + " ml": {"water_ml": float("inf")},
    }
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert_extracted_metrics(spark, cases)


def test_only_unmarked_words_match_when_thai_marks_are_stripped(spark):
    cases = {
        "เดิน 4200": {},
        "โยคะ 30 นาที": {},
        "โยคะ 30 min": {"exercise_min": 30},
        "หน้าจอ 3 ชม.": {"screen_time_min": 180},
    }
    assert_extracted_metrics(spark, cases, keep_thai_marks=False)
    assert collect_column(
        notes.compare_markless(make_diary_df(spark, *cases)), "differs"
    ) == [True, True, False, False]


def test_large_note_with_repeated_keywords_is_fully_parsed(spark):
    notes_df = make_diary_df(spark, "water workout น้ำ " * 100_000 + "7 x water 250 ml")
    assert notes.parse_notes(notes_df).select("water_ml", "exercise_min").first() == (
        250,
        None,
    )
    assert audit.vocabulary_candidates(notes_df).select(
        "word_before", "word_after"
    ).collect() == [("น้ำ", "x")]


def test_vocabulary_candidates_report_words_around_unmatched_numbers(spark):
    # Synthetic notes, some with spaces between words deliberately omitted.
    cases = {
        "sleep 7.5 h steps 1234.5 water 2 l น้ำ 300ml": [],
        "sleep well 7 h, steps 12": [("well", "h"), ("steps", "")],
        "workout 1.5 min": [("workout", "min")],
        "coffee 1 then 2 cups": [("coffee", "then"), ("then", "cups")],
        "1.2.3 4": [("", ""), ("", ""), ("", "")],
        "อ่าน๒เล่ม": [("อ่าน", "เล่ม")],
        "screen 5 minscreen 10 minscreen 15 m": [("minscreen", "minscreen")],
        "workout 5 minscreen 10 m": [],
        "no number": [],
        "": [],
        None: [],
    }
    for text, expected in cases.items():
        candidates = audit.vocabulary_candidates(
            make_notes_df(spark, note(1, 0, text), note(1, 0, text))
        ).collect()
        assert Counter(
            {(row.word_before, row.word_after): row.n_numbers for row in candidates}
        ) == Counter(expected), text


def test_vocabulary_candidates_count_distinct_notes_and_non_null_users(spark):
    rows = [note(2, 0, "read 3 pages read 4 pages")] * 2 + [
        note(1, 0, "read 5 pages", user_id=None, note_date=None)
    ]
    assert audit.vocabulary_candidates(make_notes_df(spark, *rows)).collect() == [
        ("read", "pages", 3, 1, 1)
    ]


def test_mentions_are_numbered_per_pattern_and_keep_original_units(spark):
    mentions_df = notes.metric_mentions(
        make_diary_df(spark, "water 2 x water 1.5 l water 300 ml water 2 l", None)
    )
    assert_same_rows(
        mentions_df.collect(),
        [(0, "water_l", 1, 1.5), (0, "water_l", 2, 2.0), (0, "water_ml", 1, 300.0)],
    )


def test_extracts_metrics_with_extended_vocabulary(spark):
    vocabulary = DEFAULT_VOCABULARY.extended(
        [
            Term("junk", "fast food"),
            Term("screen_hr", "คอม"),
            Term("screen_min", "tv+games"),
            Term("water_ml", "h2o"),
            Term("water_l", "jug", 1.5),
            Term("exercise", "marathon", 240.0),
            Term("steps", "paces", 2.0),
            Term("coffee", "o'clock ${brew}"),
        ]
    )
    cases = {
        "fast food": {"junk_food": 1},
        "เล่นคอม 2 ชม.": {"screen_time_min": 120},
        "tv+games 30 min": {"screen_time_min": 30},
        "tvvgames 30 min": {},
        "water h2o 400 ml": {"water_ml": 400},
        "water 2 jugs": {"water_ml": 3000},
        "workout 1 marathon": {"exercise_min": 240},
        "steps 4000 paces": {"steps": 4000},
    }
    assert_extracted_metrics(spark, cases, vocabulary=vocabulary)


def test_large_vocabulary_is_fully_loaded_or_rejected(spark):
    words = [
        f"brew{''.join(chr(97 + int(digit)) for digit in str(i))}z" for i in range(5000)
    ]
    base_term = {"pattern_name": "coffee", "term_kind": "keyword"}
    terms_df = table(
        spark,
        "vocabulary_terms",
        [
            base_term | {"term_id": term_id, "term": word}
            for term_id, word in enumerate(words)
        ],
    )
    assert_extracted_metrics(
        spark,
        {f"{words[0]} 1 cup {words[-1]} 2 cups": {"coffee_cups": 3}},
        vocabulary=load_vocabulary(terms_df),
    )
    with pytest.raises(ValueError, match="more than 100"):
        load_vocabulary(terms_df, max_terms=100)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_statuses(spark, ansi):
    dates_by_status = {
        "valid": [
            "2024-02-29",
            " 2024-01-05 ",
            "2024-01-05T23:59:59",
            "2024-01-05 00:00",
            "1678-01-01",
            "2261-12-31",
        ],
        "missing": [None, "", "   "],
        "malformed": [
            *(
                "2023-02-29",
                "2024-13-01",
                "2567-01-05",
                "1677-12-31",
                "2024-1-5",
                "05/01/2024",
                "๒๐๒๔-๐๑-๐๕",
            ),
            *(
                "2024-01-05 24:00",
                "2024-01-05 12:00:60",
                "2024-01-05T",
                "2024-01-05 noon",
                "2024-01-05\n",
                "\t",
            ),
        ],
    }
    expected = {
        raw_date: status
        for status, raw_dates in dates_by_status.items()
        for raw_date in raw_dates
    }
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        rows = notes.with_date(
            make_notes_df(
                spark, *(note(0, 0, "", note_date=raw_date) for raw_date in expected)
            )
        ).collect()
    assert {row.note_date: row.date_status for row in rows} == expected
    assert all((row.date is not None) == (row.date_status == "valid") for row in rows)


def test_parses_custom_date_format_and_timestamp_column(spark):
    day_first_df = make_notes_df(
        spark,
        note(0, 0, "", note_date="05/01/2024"),
        note(1, 0, "", note_date="05/01/2567"),
    )
    assert collect_column(
        notes.with_date(day_first_df, "dd/MM/yyyy"), "date", "note_id"
    ) == [dt.date(2024, 1, 5), None]
    timestamp_df = make_diary_df(spark, "x").selectExpr(
        "received_at AS note_date", "note"
    )
    assert collect_column(notes.with_date(timestamp_df), "date") == [make_date(0)]


@pytest.mark.parametrize("absent", ["note_date", "note"])
def test_missing_required_column_raises(spark, folder, absent):
    incomplete_df = make_diary_df(spark, "x").drop(absent)
    with pytest.raises(ValueError, match="missing required"):
        notes.validate_notes(incomplete_df)
    incomplete_df.write.parquet(f"{folder}/diary_notes.parquet")
    with pytest.raises(ValueError, match="missing required"):
        read_notes(spark, folder)


def test_malformed_dates_are_repaired_relative_to_received_date(spark):
    repairable = {
        "๒๐๒๔-๐๒-๒๙": ("2024-02-29", "year_first"),
        "2567-02-29": ("2024-02-29", "year_first"),
        "2024/3/1 Evening": ("2024-03-01", "year_first"),
        "20240215": ("2024-02-15", "compact"),
        "01/03/2567": ("2024-03-01", "day_first"),
        "02/25/2024": ("2024-02-25", "month_first"),
        "02/12/2024": ("2024-02-12", "month_first"),
        " Yesterday!": ("2024-03-01", "relative"),
        "วันนี้": ("2024-03-02", "relative"),
    }
    unrepairable = dict.fromkeys(
        ("2024-02-30", "2024-02", "01/01/1999", "soon"), (None, None)
    )
    rows = [
        note(0, 61, "", note_date=raw_date)
        for raw_date in (*repairable, *unrepairable, "2024-03-01", None)
    ]
    repairs_df = repair.repair_dates(make_notes_df(spark, *rows, *rows))
    actual_df = repairs_df.selectExpr("note_date", "string(repaired_date)", "layout")
    assert_same_rows(
        actual_df.collect(),
        [
            (raw_date, *expected)
            for raw_date, expected in (repairable | unrepairable).items()
        ],
    )


def test_cross_topic_numbers(spark):
    notes_df = make_diary_df(
        spark, "short workout, water 900 ml", "water, more water 2 l"
    )
    assert audit.cross_topic_numbers(notes_df).collect() == [
        (0, "exercise", 1, 1, 900, " water ")
    ]


def test_misspelled_keywords_count_occurrences_notes_and_users(spark):
    duplicate_note = note(0, 0, "Cofee cofee coffees bee")
    typos_df = audit.misspelled_keywords(
        make_notes_df(
            spark, duplicate_note, duplicate_note, note(1, 0, "cofee", user_id=2)
        )
    )
    assert typos_df.collect() == [("coffee", "cofee", 3, 2, 2)]
