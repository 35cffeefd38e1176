"""Episodes: timestamps, rollover, duration, future-date repair, parsed rows.

All names and values here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from nocturne.functions.columns import parse_timestamp
from nocturne.operators import episodes as E
from nocturne.plans import uploads as U
from tests.fixtures import golden_frames, notes_frames, rows_frames

D = dt.datetime


def test_golden_episodes(spark):
    up, notes, rows = golden_frames(spark)
    eps = U.valid_episodes(up, notes, rows).orderBy("row_ref").collect()
    assert [(e["Name"], e["start_dt"], e["end_dt"], e["duration_hr"], e["interruptions"]) for e in eps] == [
        ("Ada Lane", D(2025, 5, 20, 23), D(2025, 5, 21, 6), 6.5, 2.0),
        ("Ada Lane", D(2025, 5, 22, 1), D(2025, 5, 22, 8), 7.0, 1.0),
        ("Ada Lane", D(2025, 5, 23, 0), None, 9.0, None),
        ("Ada Lane", D(2025, 5, 24, 22), D(2025, 5, 25, 6), 8.0, 0.0),
        ("Individual", D(2024, 12, 31, 21), D(2025, 1, 1, 5), 8.0, None),
    ]
    assert [(e["intr_start_mean_min"], e["intr_end_mean_min"]) for e in eps][:2] == [(120, 140), (120, 140)]


def test_duration_rules(spark):
    texts = [
        "Date: 5/1/2025\nStart time: 10:00 PM\nEnd time: 10:00 PM",
        "Date: 5/1/2025\nStart time: 10:00 PM\nEnd time: 6:00 AM\nMinutes: 45",
        "Date: 5/1/2025\nStart time: 10:00 PM\nEnd time: 6:00 AM",
    ]
    up, notes = notes_frames(spark, texts)
    r = U.note_stages(notes, U.runs_with_layout(up, None)).orderBy("note_id").collect()
    assert (r[0]["duration_hr"], r[0]["end_dt"]) == (0.0, D(2025, 5, 1, 22))
    assert r[1]["duration_hr"] == 0.75
    assert r[2]["duration_hr"] == 8.0


def test_build_timestamp_guards(spark):
    texts = [
        "Date: 2/30/2025\nStart time: 9:00 PM",
        "Date: 5/21/202\nStart time: 9:00 PM",
        "Date: 5/21/2025\nStart time: 13:30 PM",
        "Date: 5/21/2025\nStart time: 9:75 PM",
        "Date: 5/21/2025\nStart time: 12:30 AM",
    ]
    up, notes = notes_frames(spark, texts)
    r = U.note_stages(notes, U.runs_with_layout(up, None)).orderBy("note_id").collect()
    assert [x["start_built"] for x in r] == [None, None, None, None, D(2025, 5, 21, 0, 30)]


def _repair(spark, pairs, as_of, corrected=False):
    df = spark.createDataFrame(pairs, "start_dt timestamp_ntz, end_dt timestamp_ntz")
    from pyspark.sql import functions as F

    out = E.with_future_repair(df.withColumn("as_of", F.lit(as_of)), F.col("as_of"), corrected)
    return [(r["start_dt"], r["end_dt"]) for r in out.collect()]


def test_future_repair(spark):
    as_of = dt.date(2025, 6, 30)
    assert _repair(spark, [(D(2025, 7, 1, 22), None)], as_of) == [(D(2024, 7, 1, 22), None)]
    assert _repair(spark, [(D(2025, 6, 30, 22), D(2025, 7, 1, 6))], as_of) == [
        (D(2025, 6, 30, 22), D(2024, 7, 2, 6))
    ]
    assert _repair(spark, [(D(2028, 2, 29, 22), None)], dt.date(2024, 6, 1)) == [(D(2024, 2, 28, 22), None)]
    assert _repair(spark, [(D(2031, 12, 31, 23), None)], as_of) == [(D(2024, 12, 31, 23), None)]
    assert _repair(spark, [(D(2026, 6, 30, 1), None)], as_of) == [(D(2025, 6, 30, 1), None)]


def test_future_repair_corrected(spark):
    as_of = dt.date(2025, 6, 30)
    assert _repair(spark, [(D(2025, 6, 30, 22), D(2025, 7, 1, 6))], as_of, True) == [
        (D(2025, 6, 30, 22), D(2025, 7, 1, 6))
    ]
    assert _repair(spark, [(D(2026, 12, 31, 22), D(2027, 1, 1, 6))], as_of, True) == [
        (D(2024, 12, 31, 22), D(2025, 1, 1, 6))
    ]
    assert _repair(spark, [(None, D(2027, 1, 1, 6))], as_of, True) == [(None, D(2025, 1, 1, 6))]


def test_future_repair_over_leap_days(spark):
    cases = [
        (D(2025, 2, 28, 12), D(2025, 2, 28, 12)),
        (D(2025, 3, 1, 12), D(2024, 3, 1, 12)),
        (D(2026, 2, 28, 12), D(2025, 2, 28, 12)),
        (D(2028, 2, 29, 12), D(2025, 2, 28, 12)),
        (D(2031, 12, 31, 12), D(2024, 12, 31, 12)),
    ]
    got = _repair(spark, [(s, None) for s, _ in cases], dt.date(2025, 2, 28))
    assert [g[0] for g in got] == [want for _, want in cases]


def test_parsed_coercion(spark):
    rows = [
        (" Ada ", "2025-05-20 23:00:00", "5/21/2025 06:30", "6.5", "2"),
        ("Ada", "soon", "", "abc", "2.000000"),
        ("Ada", "2025-02-30 22:00:00", "2025-05-21T06:00:00", " 6.50", "NaN"),
        (None, "05/20/2025 11:00 PM", "2025-05-21", "1e1", "inf"),
        ("Ada", "2025-05-20 23:00:00.123456", "2025-05-21 06:00", "7d", "-1"),
        ("\t", " 2025-05-20 23:00:00 ", "12/5/2025 7:05 AM", "-0.5", ".5"),
    ]
    up, df = rows_frames(spark, rows)
    got = E.coerce_parsed(df).orderBy("line_no").collect()
    assert [g["Name"] for g in got] == ["Ada", "Ada", "Ada", "Individual", "Ada", ""]
    assert [g["start_dt"] for g in got] == [
        D(2025, 5, 20, 23), None, None, D(2025, 5, 20, 23), D(2025, 5, 20, 23, 0, 0, 123456), D(2025, 5, 20, 23)
    ]
    assert [g["end_dt"] for g in got] == [
        D(2025, 5, 21, 6, 30), None, D(2025, 5, 21, 6), D(2025, 5, 21), D(2025, 5, 21, 6), D(2025, 12, 5, 7, 5)
    ]
    assert [g["duration_hr"] for g in got] == [6.5, None, 6.5, 10.0, None, -0.5]
    assert [g["interruptions"] for g in got] == [2.0, 2.0, None, None, -1.0, 0.5]


def test_parsed_episodes_keep_extras_and_repair(spark):
    rows = [
        ("Ada", "2026-05-20 23:00:00", "2026-05-21 06:00:00", "7", "1", "61.9", "90", "North", "note"),
        ("Ada", "2025-05-20 23:00:00", "", "", "1"),
        ("Ada", "bad", "2025-05-21 06:00:00", "7", "1"),
    ]
    up, df = rows_frames(spark, rows, header=("Name", "start_dt", "end_dt", "duration_hr", "interruptions",
                                               "intr_start_mean_min", "intr_end_mean_min", "Unit", "Details"))
    got = U.parsed_episodes(up, df).collect()
    assert len(got) == 1
    g = got[0]
    assert (g["start_dt"], g["end_dt"], g["duration_hr"]) == (D(2025, 5, 20, 23), D(2025, 5, 21, 6), 7.0)
    assert (g["intr_start_mean_min"], g["unit"], g["details"]) == ("61.9", "North", "note")
    v = U.valid_episodes(up, spark.createDataFrame([], notes_frames(spark, [])[1].schema), df).collect()[0]
    assert (v["intr_start_mean_min"], v["intr_end_mean_min"], v["source"], v["row_ref"]) == (61, 90, "sleep_rows", 1)


def test_values_that_no_episode_holds_are_not_computed(spark):
    uploads, notes, _ = golden_frames(spark)
    plan = U.raw_episodes(uploads, notes)._jdf.queryExecution().optimizedPlan().toString()
    assert "start_time" in plan and "date_second_full_month" not in plan


def test_iso_timestamps_are_cut_up_and_not_searched(spark):
    texts = ["2025-01-02 03:04", " 2025-01-02 03:04:05.1234567", "2025-01-02T03:04:05", "2025-01-02", "2025-02-30", "2025-01-02 03:04:5"]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp(F.col("t")).alias("at"))
    day = D(2025, 1, 2)
    seconds = [(r["at"] - day).total_seconds() if r["at"] else None for r in parsed.collect()]
    assert seconds == [11040, 11045.123456, 11045, 0, None, None]
    # Each of the three layouts is matched once.
    assert parsed._jdf.queryExecution().analyzed().toString().count("^([0-9]{4})-") == 3
