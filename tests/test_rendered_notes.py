"""Notes rendered from known values give those values back.

All notes are made up for the tests.
"""

import itertools

from nocturne.plans import uploads as U
from tests.fixtures import AS_OF, notes_frames

CLOCKS = [(21 * 60, "9:00 PM"), (5, "12:05 a.m."), (23 * 60 + 30, "11:30 ( ) AM (x) PM"), (12 * 60, "12:00 [X] PM")]
LABELS = ["INTERRUPTIONS TOTAL #: {}", "Interuptions total #: {}", "INTERUPPTIONS TOTAL #: {}"]


def _fields(spark, texts):
    up, notes = notes_frames(spark, texts, as_of=AS_OF)
    return U.note_stages(notes, U.runs_with_layout(up, None)).orderBy("note_id").collect()


def test_rendered_notes_give_their_values_back(spark):
    cases = list(itertools.product(CLOCKS, CLOCKS, (0, 3), ((6, 45), None)))
    texts = []
    for (_, start), (_, end), count, total in cases:
        lines = ["Date: 5/20/2025", f"Start time: {start}", f"End time: {end}", f"INTERRUPTIONS TOTAL #: {count}"]
        texts.append("\n".join(lines + ([f"Hours: {total[0]}", f"Minutes: {total[1]}"] if total else [])))
    for case, r in zip(cases, _fields(spark, texts), strict=True):
        (start, _), (end, _), count, total = case
        assert r["date"] == "5/20/2025"
        assert r["start_built"].hour * 60 + r["start_built"].minute == start, case
        assert r["end_built"].hour * 60 + r["end_built"].minute == end, case
        assert r["interruptions"] == count
        slept = total[0] + total[1] / 60 if total else (end - start) % 1440 / 60
        assert abs(r["duration_hr"] - slept) < 1e-6, case


def test_ticked_box_ends_with_its_line(spark):
    head = "Date: 5/20/2025\nStart time: 9:00 PM\nEnd time: 6:00 AM\nINTERRUPTIONS TOTAL #: 1\n"
    (r,) = _fields(spark, [head + "Start time: 1:00 AM (x)\nPM rounds done\nEnd time: 1:10 AM"])
    assert list(r["intr_start_mins_list"]) == [60]
    assert list(r["intr_end_mins_list"]) == [70]
