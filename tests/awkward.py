"""Small random input tables with many ties, duplicates, nulls and boundary values.

All notes, files and readings are synthetic test data, and many are intentionally malformed.
"""

import datetime as dt
import random

NAN, INFINITY = float("nan"), float("inf")

# The date range covers a leap day, a month boundary and a DST transition in the test session's time zone.
FIRST_DAY = dt.datetime(2024, 2, 15)
N_DAYS = 45
USERS = (1, 1, 1, 2, 3, 4, -5, 2**40)

PHRASES = (
    "sleep {hours} h",
    "SLEEP{hours}Hours!",
    "นอน {hours} ชม.",
    "หลับ{hours}ชั่วโมง",
    "นอน {hours} ชม",
    "slept {hours} h",
    "sleeep {hours} h",
    "steps {steps}",
    "เดิน {steps} ก้าว",
    "step{steps}.5",
    "{steps} steps",
    "workout {minutes} min",
    "โยคะ {minutes} นาที",
    "short workout,",
    "workout {cups} hour",
    "coffee {cups} cups",
    "กาแฟ {cups} แก้ว",
    "coffee 1.5 cups",
    "cofee {cups} shots",
    "water {ml} ml",
    "น้ำ {litres} L",
    "water h2o {ml} ml",
    "water {cups} glass",
    "later watter",
    "screen {minutes} minscreen {minutes} m",
    "หน้าจอ {hours} ชม.",
    "tv+games {minutes} m",
    "beer {cups} drinks",
    "ไวน์ {cups} แก้ว",
    "no junk",
    "ฟาสต์ฟู้ด",
    "fast food",
    "๗ ๘.๕ 1.2.3 m² ５ İSTANBUL ΟΔΟΣ É é 💪",
)
AMOUNTS = {
    "hours": (0, 5, 5.5, 5.75, 6, 7, 7, 7, 7.25, 8, 75),
    "steps": (99, 4000, 5600, 7000, 7000, 8750, 1234567),
    "minutes": (0, 10, 19, 20, 30, 75),
    "cups": (0, 1, 1, 2, 3),
    "ml": (0, 900, 1500, 1800, 2500),
    "litres": (1, 1.5, 2.25),
}
SEPARATORS = ("", " ", ", ", "\r\n", " ", " | ", "\u200b", "\t", "\x1c")
BAD_DATES = (
    None,
    "",
    "  ",
    "2024-02-30",
    "2567-03-01",
    "2024-3-1",
    "2024-03-01 24:00",
    "2024-03-01\n",
    "yesterday",
)
SCORES = (
    None,
    None,
    None,
    NAN,
    INFINITY,
    -5.0,
    0.0,
    40.0,
    55.5,
    70.0,
    70.0,
    100.0,
    250.0,
)
LABELS = (None, None, None, "", "good", "ok", "bad", "ok ", "OK", "ดี", "ｇ", "😀")
GOALS = {
    "sleep_hours": 7.5,
    "steps": 5600.0,
    "Steps": 1.0,
    "water_ml": 1500.0,
    "exercise_min": 10.0,
    "coffee_cups": 2.5,
    "weekly_exercise_min": 60.0,
    "streak_days": 1.5,
    "short_sleep_hours": 5.5,
    "low_water_ml": 900.0,
}
TERMS = (
    ("sleep", "keyword", " Slept ", None),
    ("sleep", "unit", "ชม", None),
    ("sleep", "unit", "H", 2.0),
    ("steps", "unit", "ก้าว", 2.0),
    ("exercise", "unit", "hour", 60.0),
    ("coffee", "keyword", "cofee", NAN),
    ("coffee", "unit", "shot", 0.5),
    ("coffee", "unit", "shots", 0.25),
    ("coffee", "unit", "shots", INFINITY),
    ("water_ml", "keyword", "H2O", None),
    ("water_ml", "unit", "glass", 200.0),
    ("water_ml", "unit", "Glass", 250.0),
    ("water_ml", "unit", "glass", 0.0),
    ("screen_min", "keyword", "tv+games", None),
    ("junk", "keyword", "fast  food", None),
    ("junk", "unit", "water", None),
    ("junk", "keyword", "!!", None),
    ("junk", None, "sleep", None),
    (None, "keyword", "later", None),
    ("alcohol", "keyword", None, None),
)
EDGE_CASE_FILES = (
    None,
    "",
    "\ufeff\r\n\n",
    "date,note",
    '"date","note",wellbeing\n',
    "Date,note\n2024-03-01,x",
    'date,"note\n2024-03-01,x',
    "date;note\n2024-03-01;x",
    'date,note\n2024-03-01,"cut off',
    'date,note\n2024-03-01,"cut off""',
    'date,note\nnever,x,y\n2024-03-01,"',
    "date,note\n2024-03-01,x,",
    "date,note\n01/03/2024,x",
    'date,note\n2024-03-01,5" nail\n2024-03-02,"a"b"c\n""\n,\n \n2024-03-03,lone\rreturn\r',
    "note,date,note,wellbeing\nsleep 7 h,2024-03-01,sleep 1 h,70\nx,2024-03-02,,70.0\nx,,,fine",
    "date,note,wellbeing\n2024-03-01,,1\n2024-03-02,, +2 \n2024-03-03,,-0\n2024-03-04,,0\n2024-03-05,,3.5\n2024-03-05",
)


def generate_edge_case_tables(seed):
    """Return randomly generated edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    notes = [
        {
            "note_id": note_id,
            "user_id": rng.choice(USERS),
            **_random_note_content(rng, "received_at"),
        }
        for note_id in range(700)
    ]
    notes += [notes[0] | {"note_id": 700, "user_id": 9, "note_date": "1678-01-01"}]
    edits = [
        {
            "edit_id": edit_id,
            "note_id": rng.randrange(620, 720),
            "user_id": rng.choice(USERS),
        }
        | {
            "is_deleted": rng.random() < 0.3,
            **_random_note_content(rng, "edited_at"),
            "edited_at": _random_timestamp(rng, rng.randrange(2)),
        }
        for edit_id in range(200)
    ]
    csv_texts = [*EDGE_CASE_FILES, *(_random_csv_text(rng) for _ in range(30))]
    files = [
        {
            "file_id": file_id,
            "user_id": rng.choice(USERS) if file_id else 9,
            "csv_text": text,
        }
        | {"uploaded_at": FIRST_DAY + dt.timedelta(days=rng.randrange(5))}
        for file_id, text in enumerate(csv_texts)
    ]
    terms = [
        dict(zip(("pattern_name", "term_kind", "term", "factor"), term, strict=True))
        for term in TERMS
    ]
    intents = (None, "log", "log", "plan", "Plan")
    return {
        "diary_notes": _add_duplicates(rng, notes),
        "note_edits": _add_duplicates(rng, edits),
        "diary_files": files,
        "user_goals": [_random_goal(rng, goal_id) for goal_id in range(120)],
        "wearable_readings": _add_duplicates(
            rng, [_random_reading(rng, reading_id) for reading_id in range(900)]
        ),
        "intent_reviews": [
            {
                "review_id": i,
                "note_id": rng.randrange(750),
                "intent": rng.choice(intents),
            }
            for i in range(300)
        ],
        "vocabulary_terms": [
            term | {"term_id": term_id} for term_id, term in enumerate(terms, start=-3)
        ],
    }


def _random_timestamp(rng, day_offset):
    return FIRST_DAY + dt.timedelta(
        days=day_offset, hours=rng.choice((0, 2.5, 6, 8.5, 12, 18, 23.999))
    )


def _random_date_text(rng, day_offset):
    template = rng.choice(("{}", "{}", " {} ", "{} 23:59", "{}T00:00:59"))
    return template.format((FIRST_DAY + dt.timedelta(days=day_offset)).date())


def _text(rng):
    phrases = (
        rng.choice(SEPARATORS)
        + phrase.format(
            **{name: rng.choice(values) for name, values in AMOUNTS.items()}
        )
        for phrase in rng.choices(PHRASES, k=rng.randrange(9))
    )
    return "".join(phrases) + rng.choice(SEPARATORS)


def _random_note_content(rng, time_column):
    day_offset = rng.randrange(N_DAYS)
    return {
        "note_date": (
            _random_date_text(rng, day_offset)
            if rng.random() < 0.92
            else rng.choice(BAD_DATES)
        ),
        "note": _text(rng) if rng.random() < 0.95 else None,
        "wellbeing": rng.choice(SCORES),
        "wellbeing_label": rng.choice(LABELS),
        time_column: _random_timestamp(
            rng, day_offset + rng.choice((0, 0, 0, 0, 1, 9, 30, -2))
        ),
    }


def _random_csv_text(rng):
    header = rng.sample(["date", "note", "wellbeing", "place"], k=4)
    ratings = rng.choice(
        (
            ("", "1", "2", "3"),
            ("", "10", "20.5", "30", "40", "50"),
            ("good", "ok", "70", '""'),
        )
    )
    lines = [",".join(header)]
    for _ in range(rng.randrange(25)):
        quoted = '"' + (_text(rng) + rng.choice(("", '"'))).replace('"', '""') + '"'
        record = {
            "date": _random_date_text(rng, rng.randrange(15)),
            "note": quoted,
            "wellbeing": rng.choice(ratings),
        }
        lines.append(
            ",".join(
                record.get(name, "home")
                for name in header[: rng.choice((4, 4, 4, 3, 0))]
            )
        )
    return (
        rng.choice(("", "\ufeff"))
        + rng.choice(("\n", "\r\n")).join(lines)
        + rng.choice(("", "\n"))
    )


def _random_goal(rng, goal_id):
    name = rng.choice(list(GOALS))
    value = rng.choice(
        (GOALS[name], GOALS[name], 2 * GOALS[name], 0.0, -1.0, NAN, INFINITY, None)
    )
    valid_from = (
        FIRST_DAY + dt.timedelta(days=rng.choice((-100, 10, 10, 30, 44, 100)))
    ).date()
    row = {
        "goal_id": goal_id,
        "user_id": rng.choice((*USERS[:6], 77)),
        "goal_name": name,
    }
    return row | {"goal_value": value, "valid_from": valid_from}


def _random_reading(rng, reading_id):
    day_offset = rng.randrange(N_DAYS + 3)
    return {
        "reading_id": reading_id,
        "user_id": rng.choice((1, 2, 3, 77)),
        "device_id": rng.randrange(2),
        "measured_at": _random_timestamp(rng, day_offset),
        "steps": rng.choice((None, -1, 0, 2000, 3500, 2**31 - 1)),
        "heart_rate": rng.choice((None, 0, 61, 95, 140)),
        "hrv_ms": rng.choice((None, NAN, INFINITY, 0.0, 31.5, 58.0)),
        "received_at": _random_timestamp(rng, day_offset + rng.choice((1, 1, 20))),
    }


def _add_duplicates(rng, rows):
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(with_duplicates)
    return with_duplicates
