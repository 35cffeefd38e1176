"""Versions over time, regularity, research exports and unread formats. All names and notes are invented."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nocturne.operators.blocks import person_blocks
from nocturne.plans import consolidation as C
from nocturne.plans import regularity as RG
from nocturne.plans import research as RS
from nocturne.plans import residents as RE
from nocturne.plans import unread as UN
from nocturne.plans import uploads as U
from nocturne.session import materialize
from nocturne.sources import tables as T
from tests.fixtures import NOTE_SCHEMA, UPLOAD_SCHEMA, notes_frames

NIGHT = "Date: 5/{}/2025\nStart time: 10:00 PM\nEnd time: 6:00 AM"


def _history(spark, uploads, notes):
    versions = C.parsed_versions(notes, U.runs_with_layout(uploads, "raw"))
    return materialize(spark, C.episode_history(versions), "test-history")


def _assert_reproduces(history, uploads, notes, moments):
    for moment in moments:
        at = F.lit(moment).cast("timestamp_ntz")
        then = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        want = C.consolidated_episodes(uploads.where(F.col("uploaded_at") <= at), notes)
        assert Counter(map(str, then.select(*C.EPISODE_OUT).collect())) == Counter(map(str, want.collect()))


def test_history_follows_every_change_of_a_note(spark):
    day = lambda d: dt.datetime(2025, 6, d)
    uploads = spark.createDataFrame([(i, "n.csv", day(d), ["Name", "Details"]) for i, d in ((1, 1), (2, 2), (3, 3), (4, 4), (5, 4))], UPLOAD_SCHEMA)
    row = lambda note, upload, text, revised=None: (note, upload, "Ada", text, None, None, revised)
    notes = spark.createDataFrame([
        row(1, 1, NIGHT.format(1)), row(1, 1, NIGHT.format(1)),  # the same row twice
        row(1, 2, "no sleep recorded", day(2)),  # takes the night back
        row(1, 3, NIGHT.format(1)),  # an older version that arrives late
        row(1, 4, NIGHT.format(3), day(3)), row(1, 5, NIGHT.format(4), day(4)),  # two at the same moment
        row(2, 1, NIGHT.format(5)), row(2, 3, NIGHT.format(5)),  # exported again unchanged
    ], NOTE_SCHEMA)
    history = _history(spark, uploads, notes)
    got = sorted((r["note_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["start_dt"].day) for r in history.collect())
    assert got == [(1, 1, 2, 1), (1, 4, None, 4), (2, 1, 3, 5), (2, 3, None, 5)]
    _assert_reproduces(history, uploads, notes, [day(d) for d in range(1, 5)])


def test_history_reproduces_past_days(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    uploads, notes = T.uploads(spark, folder), T.note_exports(spark, folder)
    moments = sorted(r[0] for r in uploads.select("uploaded_at").collect())
    history = _history(spark, uploads, notes)
    assert history.where("valid_to is not null").count() > 0
    _assert_reproduces(history, uploads, notes, moments[:: max(1, len(moments) // 3)])


def _regularity(episodes, blocks):
    """Minute by minute."""
    minute = dt.timedelta(minutes=1)
    asleep, awake, recorded = defaultdict(set), defaultdict(set), defaultdict(set)
    night = lambda at: (at - dt.timedelta(hours=12)).date()
    for e in episodes:
        start, end, name = e["start_dt"], e["end_dt"], e["Name"]
        recorded[name].add(night(start))
        length = (end - start) // minute if end and end > start else round(e["duration_hr"] * 60)
        asleep[name] |= {start + i * minute for i in range(min(length, 1440))}
        for s, t in zip(e["intr_start_mins_list"] or [], e["intr_end_mins_list"] or []):
            at = start + (s - start.hour * 60 - start.minute) % 1440 * minute
            woken = {at + i * minute for i in range((t - s) % 1440)}
            awake[name] |= {a for a in woken if not (end and end > start and a >= end)}
    out = defaultdict(list)
    for b in blocks:
        name, one = b["Name"], dt.timedelta(1)
        for d in recorded[name]:
            if d + one in recorded[name] and b["block_start"] <= d and d + one <= b["block_end"]:
                noon = dt.datetime.combine(d, dt.time(12))
                state = lambda at: at in asleep[name] and at not in awake[name]
                same = sum(state(noon + i * minute) == state(noon + one + i * minute) for i in range(1440))
                out[name, b["block_index"]].append(same)
    return {k: (len(v), pytest.approx(200 * sum(v) / 1440 / len(v) - 100)) for k, v in out.items()}


def test_sleep_regularity(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    columns = ["Name", "start_dt", "end_dt", "duration_hr", "intr_start_mins_list", "intr_end_mins_list"]
    episodes = C.consolidated_episodes(T.uploads(spark, folder), T.note_exports(spark, folder)).select(*columns)
    day = lambda d, h, m=0: dt.datetime(2031, 5, d, h, m)
    made_up = [
        ("A", day(1, 22), day(2, 6), 8.0, None, None), ("A", day(2, 23), day(3, 6), 7.0, None, None),
        ("B", day(1, 22), None, 8.5, [120], [180]), ("B", day(1, 23), day(2, 7), 8.0, None, None),  # awake wins across notes
        ("B", day(2, 9), day(2, 15), 6.0, None, None), ("B", day(3, 1), None, -2.0, None, None),  # across noon; no time asleep
        ("C", day(1, 20), None, 30.0, None, None), ("C", day(2, 20), day(3, 5), 9.0, [1190], [1200]),  # a day at most
    ]
    episodes = materialize(spark, episodes.unionByName(spark.createDataFrame(made_up, episodes.schema)), "test-episodes")
    got = {(r["Name"], r["block_index"]): (r["n_pairs"], r["regularity"]) for r in RG.sleep_regularity(episodes).collect()}
    assert got == _regularity(episodes.collect(), person_blocks(episodes, ("Name",)).collect())
    assert got["A", 0] == (1, pytest.approx(91.67, abs=0.01)) and len(got) > 10


def test_research_export_hides_names_and_dates(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = RE.resident_candidates(T.uploads(spark, folder), T.note_exports(spark, folder), T.sleep_rows(spark, folder))
    episodes = materialize(spark, RE.counted_episodes(found), "test-counted")
    key, other = b"made up for this test", b"another made-up test key"
    exported = [materialize(spark, RS.research_export(episodes, k), "test-export").collect() for k in (key, key, other)]
    assert sorted(map(str, exported[0])) == sorted(map(str, exported[1]))
    assert not {r["subject"] for r in exported[0]} & {r["subject"] for r in exported[2]}

    real = defaultdict(list)
    for r in episodes.collect():
        real[r["resident"]].append((r["start_dt"], r["duration_hr"]))
    shown = defaultdict(list)
    for r in exported[0]:
        shown[r["subject"]].append((r["start_dt"], r["duration_hr"]))
    subjects = {r["resident"]: r["subject"] for r in episodes.select("resident", F.lower(F.substring(
        F.hex(RS._keyed_digest(key)("resident")), 1, 64)).alias("subject")).distinct().collect()}
    assert len(set(subjects.values())) == len(subjects) == len(shown)
    moves = set()
    for resident, nights in real.items():
        moved = sorted(shown[subjects[resident]], key=lambda n: n[0])
        steps = {(a[0] - b[0], a[1] == b[1]) for a, b in zip(sorted(nights, key=lambda n: n[0]), moved, strict=True)}
        (step, same_length), = steps
        assert same_length and step % dt.timedelta(7) == dt.timedelta(0) and 1 <= step.days // 7 <= 52
        moves.add(step)
    assert len(moves) > 5
    with pytest.raises(ValueError):
        RS.research_export(episodes, b"short")
    assert "made up" not in RS.research_export(episodes, key)._jdf.queryExecution().toString()


def test_unread_note_formats(spark):
    clocks = "\nStart time: 10:00 PM\nEnd time: 6:00 AM"
    uploads, notes = notes_frames(spark, [
        "Date: 05/21/25 Wed" + clocks, "DATE: 6/1/24   Sunday  night:" + clocks,
        "Date: 2/30/25" + clocks,  # no such day
        "Date: 5/20/25\nStart time: 22:10\nHours: 7",  # the end does not matter
        "Date: 5/20/25\nStart time: 10:00 PM\nEnd time:  ",
        "Date: 5/20/25" + clocks, "walked in the garden", None,
    ])
    got = {tuple(r) for r in UN.unread_note_formats(uploads, notes).collect()}
    assert got == {
        ("date", "9/9/9 a", 2, 1, "05/21/25 Wed"), ("date", "9/9/9", 1, 1, "2/30/25"),
        ("start", "9:9", 1, 1, "22:10"), ("end", "", 1, 1, ""),
    }


def test_every_lost_night_is_explained(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    uploads, notes = T.uploads(spark, folder), T.note_exports(spark, folder)
    raw = C.raw_note_rows(uploads, notes)
    lost = raw.select("note_id").distinct().join(C.consolidated_episodes(uploads, notes), "note_id", "left_anti").count()
    counts = UN.unread_note_formats(uploads, notes).groupBy("field").agg(F.sum("n_notes").alias("n")).collect()
    assert 0 < max(r["n"] for r in counts) <= lost
