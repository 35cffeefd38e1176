"""Note extraction: dates, clock lines, counts, totals and interruption pairs.

All notes here are made up for the tests.
"""

import datetime as dt

import pytest

from nocturne.operators import notes as N
from nocturne.plans import uploads as U
from tests.fixtures import AS_OF, golden_frames, notes_frames


def _stages(spark, texts, corrected=False, as_of=AS_OF):
    up, notes = notes_frames(spark, texts, as_of=as_of)
    rows = U.note_stages(notes, U.runs_with_layout(up, None), corrected).orderBy("note_id").collect()
    return rows


DATE_CASES = [
    ("5/21-5/22/2025", "5/21/2025"),
    ("5/20/25-5/21/25", "5/20/2025"),
    ("5/21", "5/21/2025"),
    ("5/21/25", "5/21/2025"),
    ("03/04 – 03/05/24", "3/4/2024"),
    ("5/21-22", "5/21/2025"),
    ("5/21-5/22", "5/21/2022"),
    ("5/1-5/2", "5/1/2025"),
    ("2/30/25", "2/30/2025"),
    ("5/21/202", "5/21/202"),
    ("2025-05-21", None),
    ("5/21/25 Wed", None),
    ("--", None),
    ("   ", None),
]


def test_note_dates(spark):
    texts = [f"Date: {d}\nStart time: 9:00 PM" for d, _ in DATE_CASES]
    got = [r["date"] for r in _stages(spark, texts)]
    assert got == [e for _, e in DATE_CASES]


def test_note_dates_corrected(spark):
    cases = [
        ("5/21-5/22", "5/21/2025"),
        ("12/31-1/1/2025", "12/31/2024"),
        ("5/21-22", "5/21/2025"),
        ("5/21-5/22/25", "5/21/2025"),
        ("5/21/2024-5/22/2025", "5/21/2024"),
    ]
    got = [r["date"] for r in _stages(spark, [f"Date: {d}" for d, _ in cases], corrected=True)]
    assert got == [e for _, e in cases]


def test_date_label_rules(spark):
    texts = [
        "Updated 6/1/2025\nDate: 5/1/2025",  # 'date' inside 'Updated' wins and reads 'd 6/1/2025'
        "DATE: 5/2/2025",  # no-break space after the label
        "date\n\n5/3/2025",  # separators include newlines
    ]
    assert [r["date"] for r in _stages(spark, texts)] == [None, "5/2/2025", "5/3/2025"]


CLOCK_CASES = [
    ("9:30 ( ) AM [ X ] p.m.", "9:30", "PM", 1290),
    ("AM shift 9:30 PM", "9:30", "PM", 1290),
    ("PM 9:30", "9:30", "PM", 1290),
    ("12:05 AM", "12:05", "AM", 5),
    ("12:05 PM", "12:05", "PM", 725),
    ("9:30 ( ) AM ( ) PM", "9:30", "AM", 570),
    ("9:30 AM (x) PM ( )", "9:30", "PM", 1290),
    ("10:30PM", "10:30", None, None),
    ("9 PM", None, "PM", None),
    ("13:30 PM", "13:30", "PM", 90),
]


def test_clock_lines_and_interruption_minutes(spark):
    texts = []
    for line, _, _, _ in CLOCK_CASES:
        texts.append(
            f"Start time: {line}\nEnd time: 6:00 AM\nINTERRUPTIONS TOTAL #: 1\n"
            f"Start time: {line}\nEnd time: 6:00 AM"
        )
    rows = _stages(spark, texts)
    for r, (line, time_, ampm, minute) in zip(rows, CLOCK_CASES):
        assert (r["start_time"], r["start_ampm"]) == (time_, ampm), line
        expected = None if minute is None else [minute]
        assert r["intr_start_mins_list"] == expected, line


def test_counts_totals_and_pairs(spark):
    texts = [
        "Interruptions: 3",
        "INTERUPTIONS TOTAL # 3",
        "Hours: 7.5",
        "Slept 8 hours 30 minutes",
        "End time: 6:00 AM\nINTERRUPTIONS TOTAL #: 2\nStart time: 1:00 AM\nStart time: 2:00 AM\nEnd time: 1:10 AM",
        "End time: 6:00 AM\nINTERRUPTIONS TOTAL #: 2\nStart time: 1:00 AM\nEnd time: 1:10\n"
        "Start time: 3:00 AM\nEnd time: 3:10 AM",
        "Start time: 9:00 PM\nEnd time: 6:00 AM\nStart time: 1:00 AM\nEnd time: 1:10 AM\nINTERRUPTIONS TOTAL #: 1",
        "INTERUPPTIONS TOTAL # 1\nStart time: 2:00 AM",
    ]
    r = _stages(spark, texts)
    assert r[0]["interruptions"] == 3
    assert r[1]["interruptions"] is None
    assert r[2]["hours"] == 7
    assert (r[3]["hours"], r[3]["minutes"]) == (30, None)
    assert (r[4]["intr_start_mins_list"], r[4]["intr_end_mins_list"]) == ([60], [70])
    assert (r[5]["intr_start_mins_list"], r[5]["intr_end_mins_list"]) == ([180], [190])
    assert r[6]["intr_start_mins_list"] is None
    assert r[7]["interruptions"] == 1


def test_note_circular_means(spark):
    texts = [
        "End time: 6:00 AM\nINTERRUPTIONS TOTAL #: 2\nStart time: 11:00 PM\nEnd time: 11:10 PM\n"
        "Start time: 1:00 AM\nEnd time: 1:10 AM",
        "End time: 6:00 AM\nINTERRUPTIONS TOTAL #: 2\nStart time: 1:00 AM\nEnd time: 1:10 AM\n"
        "Start time: 1:01 AM\nEnd time: 1:11 AM",
        "End time: 6:00 AM\nINTERRUPTIONS TOTAL #: 2\nStart time: 12:00 AM\nEnd time: 1:10 AM\n"
        "Start time: 12:00 PM\nEnd time: 1:11 AM",
    ]
    r = N.with_mean_timestamps(
        U.note_stages(notes_frames(spark, texts)[1], U.runs_with_layout(notes_frames(spark, texts)[0], None))
    ).orderBy("note_id").collect()
    assert r[0]["intr_start_mean_min"] == 0
    assert r[0]["intr_start_mean_ts"] == dt.datetime(2000, 1, 1, 0, 0)
    assert r[1]["intr_start_mean_min"] == 60  # 60.5 rounds half to even
    assert r[2]["intr_start_mean_min"] is None  # opposite times have no mean
    assert r[2]["intr_start_mean_ts"] is None


def test_golden_fields(spark):
    up, notes, _ = golden_frames(spark)
    r = U.note_stages(notes, U.runs_with_layout(up, "raw")).orderBy("note_id").collect()
    assert [x["date"] for x in r] == ["5/20/2025", "5/22/2025", "5/23/2025", "5/24/2025", "12/31/2025", None]
    assert r[0]["intr_start_mins_list"] == [60, 180] and r[0]["intr_end_mins_list"] == [80, 200]
    assert (r[0]["hours"], r[0]["minutes"], r[0]["interruptions"]) == (6, 30, 2)
    assert r[1]["interruptions"] == 1 and r[1]["intr_start_mins_list"] == [120]
    assert r[0]["Name"] == "Ada Lane" and r[4]["Name"] == "Individual"


@pytest.mark.parametrize("text", [None, "", "\r\n\r\n"])
def test_empty_notes(spark, text):
    r = _stages(spark, [text])[0]
    assert r["date"] is None and r["start_dt"] is None and r["intr_start_mins_list"] is None
