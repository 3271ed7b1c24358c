"""Tests for tolerant metric extraction, using synthetic notes with deliberate misspellings."""

import random

import pytest

from daybook.columns import METRICS
from daybook.functions.vocabulary import DEFAULT_VOCABULARY, Term
from daybook.models.intent import get_latest_intent_labels
from daybook.operators.tolerant import extract_tolerant_metrics
from daybook.plans import insights, notes
from daybook.rules import MESSAGE_SEPARATOR, SECTION_PREFIXES
from daybook.sources.tables import read_table
from tests.support import make_diary_df, note, make_notes_df, write_tables
from tests.test_extraction import DEFAULT_METRICS

# Each entry is (metric, amounts to sample from, {phrase template: unit conversion factor}).
PHRASINGS = (
    (
        "sleep_hours",
        (5, 6.5, 8),
        {"slept {} hrs": 1, "{} hours of sleep": 1, "slep {}h": 1, "นอนไป {} ชม": 1},
    ),
    (
        "steps",
        (3000, 12500),
        {"{:,} steps": 1, "stpes: {}": 1, "เดินได้ {} ก้าว": 1, "walked {}": 1},
    ),
    (
        "exercise_min",
        (1, 2),
        {"gym for {} hours": 60, "{}0 min workout": 10, "ว่ายน้ำ {} ชั่วโมง": 60},
    ),
    (
        "coffee_cups",
        (1, 3),
        {"{} lattes": 1, "cofee x{}": 1, "{} cups of coffee": 1, "กาแฟ {} ถ้วย": 1},
    ),
    (
        "water_ml",
        (1, 2),
        {"{} litres of water": 1000, "watter {} glasses": 250, "น้ํา {} ลิตร": 1000},
    ),
    (
        "screen_time_min",
        (2, 4.5),
        {"phone {} h": 60, "{} hours of tv": 60, "ดูทีวี {} ชม.": 60},
    ),
    (
        "alcohol_units",
        (1, 4),
        {"{} beers": 1, "wine {} glasses": 1, "เบียร์ {} กระป๋อง": 1},
    ),
)


def assert_extracted_metrics(spark, cases, vocabulary=DEFAULT_VOCABULARY):
    rows = (
        extract_tolerant_metrics(make_diary_df(spark, *cases), vocabulary)
        .orderBy("note_id")
        .collect()
    )
    actual = [
        {name: row[name] for name in METRICS if row[name] != DEFAULT_METRICS[name]}
        for row in rows
    ]
    assert dict(zip(cases, actual, strict=True)) == {
        text: pytest.approx(expected) for text, expected in cases.items()
    }


def test_parses_number_formats(spark):
    cases = {
        None: {},
        "steps 8.5k": {"steps": 8500},
        "เดิน ๑๐,๒๐๐ ก้าว 555": {"steps": 10200},
        "sleep ７ h": {"sleep_hours": 7},
        "two coffees": {"coffee_cups": 2},
        "กาแฟสองแก้ว": {"coffee_cups": 2},
        "coffee 1.5 cups": {"coffee_cups": 1.5},
        "screen 1 h 30 min workout 20 min": {"screen_time_min": 90, "exercise_min": 20},
        "sleep 7 h, nap 30 min": {"sleep_hours": 7.5},
        "water\r\n1.2\r\nL": {"water_ml": 1200},
    }
    assert_extracted_metrics(spark, cases)


def test_assigns_numbers_to_habits_with_compatible_units(spark):
    cases = {
        "short workout, water 900 ml": {"water_ml": 900},
        "too much screen\n30 min workout": {"exercise_min": 30},
        "workout 3 sets in 25 min": {"exercise_min": 25},
        "วิ่ง 5 กม. 40 นาที": {"exercise_min": 40},
        "step 7500 coffee 2 cups": {"steps": 7500, "coffee_cups": 2},
        "water with 2 limes": {},
        "sleep at 23:30": {},
        "sunscreen every 2 hours": {},
        "the waiter brought 2 glasses": {},
        "จอดรถ 3 ชั่วโมง": {},
        "sleep 75 h": {},
    }
    assert_extracted_metrics(spark, cases)


def test_negation(spark):
    cases = {
        "no junk today": {},
        "skipped the soda, had fries": {"junk_food": 1},
        "ไม่ได้กินขนมเลย": {},
        "no workout, 20 min late": {"exercise_min": 0},
        "for no reason junk food": {"junk_food": 1},
    }
    assert_extracted_metrics(spark, cases)


def test_ignores_amounts_in_plans_and_questions(spark):
    cases = {
        "slept 6 h, tomorrow I want sleep 8 h": {"sleep_hours": 6},
        "goal: steps 9000\nwater 2 l": {"water_ml": 2000},
        "steps 4000. is coffee 3 cups too much?": {"steps": 4000},
        "อยากลองวิ่ง 30 นาที": {},
        "นอน 6 ชม. พอไหม": {},
    }
    assert_extracted_metrics(spark, cases)


def test_notes_without_habits_yield_no_metrics(spark):
    texts = (
        "dont feel well",
        "crisis at work",
        "crisp morning air",
        "bought a candle and a purge valve, then a pizzazz shirt",
        "he fires 2 people a year",
        "met at a coffee shop at 10:30",
        "took a step back",
        "wait a minute, meeting moved to 2024-05-06",
        "twenty five people came for half an hour",
        "the ward has 7 sheep",
        "ทำงานเรียบร้อย สามารถกลับบ้านห้าโมงครึ่ง",
        "เดินห้างกับเพื่อนสองคน",
    )
    assert_extracted_metrics(spark, dict.fromkeys(texts, {}))


def test_negation_scope_covers_list_items(spark):
    negated_texts = (
        "no soda or fries",
        "no junk food or soda",
        "no pizza, candy, or cola",
        "neither soda nor a burger",
    )
    cases = {
        **dict.fromkeys(
            (
                *negated_texts,
                "avoided fries and candy",
                "ไม่ได้กินขนมหรือน้ำอัดลม",
                "didn’t have a coffee",
            ),
            {},
        ),
        "no coffee, pizza for dinner": {"junk_food": 1},
        "no beer and had fries": {"junk_food": 1},
        "no soda but fries": {"junk_food": 1},
        "no junk and water 2 l": {"water_ml": 2000},
        "no soda sleep 7 h": {"sleep_hours": 7},
    }
    assert_extracted_metrics(spark, cases)


def test_negation_does_not_override_explicit_amount(spark):
    cases = {
        "didn't sleep well, only 5 hours": {"sleep_hours": 5},
        "not much sleep, 4 h": {"sleep_hours": 4},
        "couldn't sleep, just 3 hrs": {"sleep_hours": 3},
        "not enough water, 800 ml": {"water_ml": 800},
        "no coffee except 1 cup": {"coffee_cups": 1},
        "ไม่ค่อยได้นอน แค่ 4 ชม.": {"sleep_hours": 4},
    }
    assert_extracted_metrics(spark, cases)


def test_parses_compound_number_words(spark):
    cases = {
        "workout twenty five min": {"exercise_min": 25},
        "forty-five minutes of yoga": {"exercise_min": 45},
        "eight thousand five hundred steps": {"steps": 8500},
        "walked 12 thousand steps": {"steps": 12_000},
        "a thousand steps": {"steps": 1000},
        "วิ่งสี่สิบห้านาที": {"exercise_min": 45},
        "โยคะยี่สิบเอ็ดนาที": {"exercise_min": 21},
        "เดินแปดพันก้าว": {"steps": 8000},
        "เดินหนึ่งหมื่นสองพันห้าร้อยก้าว": {"steps": 12_500},
        "เดิน 9 พันก้าว": {"steps": 9000},
    }
    assert_extracted_metrics(spark, cases)


def test_range_resolves_to_midpoint(spark):
    sleep_texts = (
        "sleep 6-7 h",
        "slept 6 to 7 hours",
        "6 or 7 hrs of sleep",
        "sleep 6h – 7h",
        "นอน 6 ถึง 7 ชั่วโมง",
    )
    cases = {
        **dict.fromkeys(sleep_texts, {"sleep_hours": 6.5}),
        "2-3 coffees": {"coffee_cups": 2.5},
        "steps 8000 - 2 coffees": {"steps": 8000, "coffee_cups": 2},
    }
    assert_extracted_metrics(spark, cases)


def test_parses_fractions_articles_and_trailing_minutes(spark):
    sleep_texts = (
        "นอน 7 ชั่วโมงครึ่ง",
        "slept 7h30",
        "sleep 7:30 h",
        "slept seven and a half hours",
        "7½ hours of sleep",
    )
    cases = {
        **dict.fromkeys(sleep_texts, {"sleep_hours": 7.5}),
        "water 1,5 l": {"water_ml": 1500},
        "water 0,75 litres": {"water_ml": 750},
        "water 1,500 ml": {"water_ml": 1500},
        "1/2 l of water": {"water_ml": 500},
        "slept 6 hours 45 coffee 2 cups": {"sleep_hours": 6.75, "coffee_cups": 2},
        "sleep 7 h 2 coffees": {"sleep_hours": 7, "coffee_cups": 2},
        "had a coffee": {"coffee_cups": 1},
        "a glass of wine and a beer": {"alcohol_units": 2},
        "a couple of lattes": {"coffee_cups": 2},
        "half an hour workout": {"exercise_min": 30},
        "an hour and a half of tv": {"screen_time_min": 90},
        "วิ่งครึ่งชั่วโมง": {"exercise_min": 30},
        "กาแฟแก้วนึง": {"coffee_cups": 1},
        "กาเเฟ 2 เเก้ว": {"coffee_cups": 2},
    }
    assert_extracted_metrics(spark, cases)


def test_achieved_goals_and_trailing_questions_preserve_amounts(spark):
    cases = {
        "hit my goal 10000 steps": {"steps": 10_000},
        "reached the step goal: 8000 steps": {"steps": 8000},
        "goal met, water 2 l": {"water_ml": 2000},
        "เดินครบเป้า 9000 ก้าว": {"steps": 9000},
        "sleep 7 h coffee 2 cups steps 9000 how am i doing?": {
            "sleep_hours": 7,
            "coffee_cups": 2,
            "steps": 9000,
        },
        "3 beers, why do i do this?": {"alcohol_units": 3},
        "slept 8 h, 4 coffees too many?": {"sleep_hours": 8},
        "is sleep 6 h enough? water 2 l": {"water_ml": 2000},
    }
    assert_extracted_metrics(spark, cases)


def test_ignores_times_of_day_and_unrelated_numbers(spark):
    texts = (
        *(
            "coffee at 7",
            "went to sleep at 10",
            "beer after 9",
            "sleep by 11",
            "sleep 11 o'clock",
        ),
        *("นอนตี 2", "นอนตีสอง"),
        *(
            "coffee with 3 friends",
            "beer with 2 friends",
            "wine for 4 guests",
            "coffee for 6 people",
            "กาแฟ 3 คน",
        ),
        *(
            "sleep score 8",
            "sleep quality 7",
            "sleep 8/10",
            "slept 9 out of 10",
            "walked to room 305",
        ),
        *("ran 2 hours ago", "went to sleep at 10-11", "coffee 9:00-10:00"),
    )
    cases = {
        **dict.fromkeys(texts, {}),
        "coffee at 7, 2 cups": {"coffee_cups": 2},
        "2 beers with 3 friends": {"alcohol_units": 2},
        "sleep last night 7, step count 9000, coffee today 2": {
            "sleep_hours": 7,
            "steps": 9000,
            "coffee_cups": 2,
        },
        "sleep 7 h, meeting 2 hours": {"sleep_hours": 7},
        "นอน 7 ชม. ประชุม 2 ชม.": {"sleep_hours": 7},
        "coffee 1 cup, at work 2 cups": {"coffee_cups": 3},
        "กาแฟ 1 แก้ว ตอนบ่ายอีก 2 แก้ว": {"coffee_cups": 3},
        "coffee 2 cups tea 3 cups": {"coffee_cups": 2},
    }
    assert_extracted_metrics(spark, cases)


def test_ignores_habit_verbs_with_unrelated_objects(spark):
    texts = (
        *(
            "ran errands for 2 hours",
            "ran a meeting for 90 min",
            "running late 20 min",
            "2 hours running errands",
        ),
        *(
            "water the plants 2 l",
            "water my garden with 5 l",
            "worked out the budget for 1 h",
            "phone call 20 min",
        ),
    )
    exercise_texts = (
        "ran slowly for 30 min",
        "ran in the park for 30 min",
        "30 min run felt good",
        "ran this morning 30 min",
    )
    cases = {
        **dict.fromkeys(texts, {}),
        **dict.fromkeys(exercise_texts, {"exercise_min": 30}),
    }
    assert_extracted_metrics(
        spark,
        cases
        | dict.fromkeys(
            ("water so\u3000far 2 l", "water intake 2 l"), {"water_ml": 2000}
        ),
    )


def test_converts_time_ranges_to_durations(spark):
    sleep_texts = (
        *(
            "slept from 11pm to 7am",
            "slept 23:00-07:00",
            "slept from 11 to 7",
            "sleep 10.30 pm until 6:30 a.m.",
        ),
        *(
            "slept midnight to 8",
            "went to sleep at 10, woke up at 6",
            "slept between 1am and 9am",
            "23:00–7:00 sleep",
        ),
        *(
            "นอน 5 ทุ่มถึง 7 โมงเช้า",
            "นอนตี 1 ตื่น 9 โมง",
            "นอน 22.00-06.00 น.",
            "นอนเที่ยงคืนครึ่งถึง 8 โมงครึ่ง",
        ),
        *(
            "slept 23:00-07:00 (8 h)",
            "sleep 8 h, 22:30-07:00",
            "sleep 8 h, meeting 9:00-10:00",
        ),
    )
    cases = {
        **dict.fromkeys(sleep_texts, {"sleep_hours": 8}),
        "sleep 7 h, 18:00-18:45 gym": {"sleep_hours": 7, "exercise_min": 45},
        "tv 8-10pm, nap 13:00-13:30": {"screen_time_min": 120, "sleep_hours": 0.5},
        "no screen 22:00-07:00": {"screen_time_min": 0},
        "slept from 6 to 7 hours": {"sleep_hours": 6.5},
    }
    assert_extracted_metrics(spark, cases)


def test_plan_scope_ends_at_next_statement(spark):
    cases = {
        "sleep 7 h, goal 8 h, steps 9000, water 2 l": {
            "sleep_hours": 7,
            "steps": 9000,
            "water_ml": 2000,
        },
        "sleep 7 h, will see, coffee 2 cups": {"sleep_hours": 7, "coffee_cups": 2},
        "steps 6000, target 10000 steps, 2 beers, want 1 beer, sleep 7 h": {
            "steps": 6000,
            "alcohol_units": 2,
            "sleep_hours": 7,
        },
        "we argued over the plan for tomorrow, water 2 l": {"water_ml": 2000},
        "should sleep more, coffee 4 cups": {"coffee_cups": 4},
        "want to sleep 8 h but slept 6 h": {"sleep_hours": 6},
        "goal sleep 8 h, only slept 6 h": {"sleep_hours": 6},
        "นอน 7 ชม. เป้า 8 ชม. เดิน 9000 ก้าว": {"sleep_hours": 7, "steps": 9000},
        "goal: sleep 8 h, steps 9000, water 2 l": {},
        "tomorrow, sleep 8 h, steps 9000": {},
        "slept 6 h, tomorrow sleep 8 h, steps 9000": {"sleep_hours": 6},
    }
    assert_extracted_metrics(spark, cases)


def test_long_note_is_not_truncated(spark):
    assert_extracted_metrics(
        spark,
        {"no soda, or is it how one walks " * 4000 + ". 2 beers": {"alcohol_units": 2}},
    )


def test_custom_terms_extend_and_override_vocabulary(spark):
    vocabulary = DEFAULT_VOCABULARY.extended(
        [Term("sleep", "in bed"), Term("coffee", "mug", 1.5)]
    )
    assert_extracted_metrics(
        spark,
        {"in bed 7 hrs": {"sleep_hours": 7}, "coffee 2 mugs": {"coffee_cups": 3}},
        vocabulary,
    )


def test_duplicate_row_is_counted_once(spark):
    row = note(1, 0, "2 beers")
    assert [
        result.alcohol_units
        for result in extract_tolerant_metrics(make_notes_df(spark, row, row)).collect()
    ] == [2]


def test_builds_weekly_report_from_tolerant_extraction(spark, tmp_path):
    text = "slept 8 hrs, 9k steps, 40 min jog, 2 litres of water, no coffee. tomorrow: coffee 9 cups"
    data_dir = write_tables(
        tmp_path, {"diary_notes": [note(offset, offset, text) for offset in range(7)]}
    )
    (line,) = (
        insights.weekly_insights_tolerant(spark, data_dir).first().report.split("\n")
    )
    assert (
        line.startswith(SECTION_PREFIXES["highlight"])
        and line.count(MESSAGE_SEPARATOR) == 2
    )


def test_extracts_expected_amounts_from_generated_notes(spark):
    rng = random.Random(5)
    cases = {}
    for _ in range(400):
        phrases, expected = [], {}
        for metric, amounts, templates in rng.sample(PHRASINGS, k=rng.randrange(1, 6)):
            amount = rng.choice(amounts)
            template = rng.choice(list(templates))
            phrases.append(template.format(amount))
            expected[metric] = amount * templates[template]
        cases[rng.choice((", ", "; ", "\n", " and ")).join(phrases)] = expected
    assert_extracted_metrics(spark, cases)


def test_finds_more_in_logs_and_less_in_plans_than_strict_extraction(spark, data_dir):
    labels_df = get_latest_intent_labels(read_table(spark, data_dir, "intent_reviews"))
    n_found_expr = " + ".join(f"int(coalesce({metric}, 0) > 0)" for metric in METRICS)

    def count_metrics_by_intent(parsed_df):
        counts_df = (
            parsed_df.distinct()
            .join(labels_df, "note_id")
            .selectExpr("intent", f"{n_found_expr} AS n_found")
        )
        return dict(counts_df.groupBy("intent").sum("n_found").collect())

    strict_counts = count_metrics_by_intent(notes.parse_notes(spark, data_dir))
    tolerant_counts = count_metrics_by_intent(
        notes.slang_tolerant_extraction(spark, data_dir)
    )
    assert tolerant_counts["log"] > 1.03 * strict_counts["log"]
    assert tolerant_counts["plan"] + tolerant_counts["question"] < 0.3 * (
        strict_counts["plan"] + strict_counts["question"]
    )
