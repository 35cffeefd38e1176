"""Histories per resident and nights awake, against plain-Python versions. All names and notes are invented."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from nocturne.plans import residents as RE
from nocturne.plans import uploads as U
from nocturne.session import materialize
from nocturne.sources import tables as T
from tests.fixtures import NOTE_SCHEMA, ROW_SCHEMA, UPLOAD_SCHEMA


def _key(name):
    parts = name.split(",")
    if len(parts) == 2 and parts[0].strip() and parts[1].strip():
        name = f"{parts[1]} {parts[0]}"
    return " ".join(name.split()).casefold()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def candidates(spark, data_dir, request):
    folder = os.path.join(data_dir, request.param)
    found = RE.resident_candidates(T.uploads(spark, folder), T.note_exports(spark, folder), T.sleep_rows(spark, folder))
    return materialize(spark, found, "test-candidates")


def test_each_night_of_a_resident_counts_once(candidates):
    best = {}
    for r in candidates.collect():
        place = (r["uploaded_at"], r["upload_id"], r["row_ref"])
        at = (_key(r["Name"]), r["start_dt"])
        if at not in best or place > best[at][0]:
            best[at] = (place, r["end_dt"], r["duration_hr"], r["interruptions"], r["intr_start_mins_list"])
    got = RE.counted_episodes(candidates).collect()
    assert {(r["resident"], r["start_dt"]): tuple(r[2:6]) for r in got} == {k: v[1:] for k, v in best.items()}
    assert len(got) == len(best) < candidates.count()

    dates = defaultdict(set)
    for resident, start in best:
        dates[resident].add(start.date())
    gaps = defaultdict(list)
    for r in RE.unrecorded_nights(RE.counted_episodes(candidates)).collect():
        gaps[r["resident"]] += [r["gap_start"] + dt.timedelta(d) for d in range(r["n_nights"])]
        assert gaps[r["resident"]][-1] == r["gap_end"]
    for resident, own in dates.items():
        whole = {min(own) + dt.timedelta(d) for d in range((max(own) - min(own)).days + 1)}
        assert sorted(gaps[resident]) == sorted(whole - own)
    assert set(gaps) <= set(dates)


def test_spellings_and_layouts_make_one_history(spark):
    uploads = spark.createDataFrame([
        (1, "a.csv", dt.datetime(2025, 6, 1), ["Name", "Details"]),
        (2, "b.csv", dt.datetime(2025, 6, 2), ["Name", "start_dt", "end_dt", "duration_hr", "interruptions"]),
    ], UPLOAD_SCHEMA)
    note = "Date: 5/{}/2025\nStart time: 10:00 PM\nEnd time: 6:00 AM"
    names = ["Ada Strauß", "STRAUSS,  Ada", "ada  strauss", "Lee, Ann, RN", "Ann Lee,"]
    notes = [(i, 1, n, note.format(10 + i), None, None, None) for i, n in enumerate(names)]
    rows = [(2, 1, "Strauß , Ada", "2025-05-10 22:00", "2025-05-11 03:00", "5", None, None, None, None, None),
            (2, 2, "ADA STRAUSS", "2025-05-20 22:00", "2025-05-21 03:00", "5", None, None, None, None, None)]
    found = RE.resident_candidates(
        uploads, spark.createDataFrame(notes, NOTE_SCHEMA), spark.createDataFrame(rows, ROW_SCHEMA))
    counted = RE.counted_episodes(found)
    # The parsed row of May 10 came later than the note with the same start.
    ada = {r["start_dt"].day: r["duration_hr"] for r in counted.where("resident = 'ada strauss'").collect()}
    assert ada == {10: 5.0, 11: 8.0, 12: 8.0, 20: 5.0}
    report = {r["resident"]: r for r in RE.resident_report(found, counted).collect()}
    assert report["ada strauss"]["names"] == sorted(["Ada Strauß", "STRAUSS,  Ada", "ada  strauss", "Strauß , Ada", "ADA STRAUSS"])
    assert report["ada strauss"]["n_episodes"] == 3 and report["ada strauss"]["avg_hr"] == 7.0
    assert {r["resident"] for r in counted.collect()} == {"ada strauss", "lee, ann, rn", "ann lee,"}


def _peaks(episodes):
    """Every minute of every time awake, one by one."""
    awake = defaultdict(set)
    for e in episodes:
        for s, t in zip(e["intr_start_mins_list"] or [], e["intr_end_mins_list"] or []):
            at = e["start_dt"]
            while at.hour * 60 + at.minute != s:
                at += dt.timedelta(minutes=1)
            for _ in range((t - s) % 1440):
                if not (e["end_dt"] and e["end_dt"] > e["start_dt"] and at >= e["end_dt"]):
                    awake[at].add(e["Name"])
                at += dt.timedelta(minutes=1)
    nights = defaultdict(dict)
    for at, names in awake.items():
        nights[(at - dt.timedelta(hours=12)).date()][at] = len(names)
    return {n: (m := max(c.values()), min(a for a, x in c.items() if x == m), sum(c.values())) for n, c in nights.items()}
