"""Six-month blocks, block statistics, labels and per-person listings.

All names and values here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from nocturne.operators import blocks as B
from nocturne.operators import report as R
from nocturne.plans import uploads as U

D = dt.datetime
EP_SCHEMA = (
    "upload_id long, Name string, start_dt timestamp_ntz, end_dt timestamp_ntz, duration_hr double, "
    "interruptions double, intr_start_mins_list array<int>, intr_end_mins_list array<int>, "
    "intr_start_mean_min int, intr_end_mean_min int"
)


def _eps(spark, rows):
    full = [(1, r[0], r[1], None, r[2], *(list(r[3:]) + [None] * (5 - len(r[3:])))) for r in rows]
    return spark.createDataFrame(full, EP_SCHEMA)


def test_blocks_clamp_and_tile(spark):
    eps = _eps(spark, [("A", D(2024, 6, 1, 22), 7.0), ("A", D(2025, 8, 31, 22), 7.0)])
    blocks = B.person_blocks(eps, ["upload_id", "Name"]).orderBy("block_index").collect()
    assert [(b["block_index"], b["block_start"], b["block_end"]) for b in blocks] == [
        (0, dt.date(2025, 3, 1), dt.date(2025, 8, 31)),
        (1, dt.date(2024, 8, 29), dt.date(2025, 2, 28)),
        (2, dt.date(2024, 6, 1), dt.date(2024, 8, 28)),
    ]


def test_blocks_end_at_midnight_of_last_day(spark):
    eps = _eps(spark, [
        ("A", D(2024, 6, 1, 22), 7.0), ("A", D(2025, 2, 28, 0), 7.0), ("A", D(2025, 2, 28, 22), 7.0),
        ("A", D(2025, 8, 31, 22), 7.0),
    ])
    blocks = B.person_blocks(eps, ["upload_id", "Name"])
    got = B.assign_blocks(eps, blocks, ["upload_id", "Name"]).select("start_dt", "block_index").collect()
    assert sorted((r["start_dt"], r["block_index"]) for r in got) == [
        (D(2024, 6, 1, 22), 2), (D(2025, 2, 28, 0), 1)
    ]
    corrected = B.assign_blocks(eps, blocks, ["upload_id", "Name"], corrected=True).count()
    assert corrected == 4


def test_blocks_tile_without_gaps(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for p in range(30):
        first = D(2015, 1, 1) + dt.timedelta(days=rnd.randrange(0, 2000))
        for _ in range(rnd.randrange(1, 6)):
            rows.append((f"P{p}", first + dt.timedelta(days=rnd.randrange(0, 1500), hours=22), 7.0))
    eps = _eps(spark, rows)
    blocks = B.person_blocks(eps, ["upload_id", "Name"]).collect()
    ext = {r["Name"]: (r["first_date"], r["last_date"]) for r in B.person_extents(eps, ["upload_id", "Name"]).collect()}
    by = {}
    for b in blocks:
        by.setdefault(b["Name"], []).append(b)
    for name, bs in by.items():
        bs.sort(key=lambda b: b["block_index"])
        first, last = ext[name]
        assert bs[0]["block_end"] == last and bs[-1]["block_start"] == first
        for newer, older in zip(bs, bs[1:]):
            assert older["block_end"] + dt.timedelta(days=1) == newer["block_start"]


def _report(spark, rows):
    eps = _eps(spark, rows)
    blocks = B.person_blocks(eps, ["upload_id", "Name"])
    return R.block_report_from_assigned(
        B.assign_blocks(eps, blocks, ["upload_id", "Name"], corrected=True), ["upload_id", "Name"]
    ).collect()


def test_circular_start_and_end(spark):
    r = _report(spark, [("A", D(2025, 5, 1, 23), 7.0), ("A", D(2025, 5, 2, 1), 8.0)])[0]
    assert (r["avg_start_min"], r["avg_end_min"]) == (0, 450)
    r = _report(spark, [("A", D(2025, 5, 1, 0), 7.0), ("A", D(2025, 5, 2, 12), 8.0)])[0]
    assert r["avg_start_min"] is None and r["avg_end_min"] is None


def test_pooled_and_fallback_interruptions(spark):
    r = _report(spark, [
        ("A", D(2025, 5, 1, 23), 7.0, 1.0, [60, 60, 60], [70, 70, 70]),
        ("A", D(2025, 5, 2, 23), 7.0, None, [180], [190]),
    ])[0]
    assert r["avg_intr_start_min"] == 89
    assert r["avg_interruptions"] == 1.0
    r = _report(spark, [
        ("A", D(2025, 5, 1, 23), 7.0, None, None, None, 60, 70),
        ("A", D(2025, 5, 2, 23), 7.0, None, None, None, 180, 190),
    ])[0]
    assert (r["avg_intr_start_min"], r["avg_intr_end_min"]) == (120, 130)
    assert r["avg_interruptions"] is None


def test_trend_and_span(spark):
    r = _report(spark, [("A", D(2025, 5, 20, 23), 7.0)])[0]
    assert r["trend_slope"] is None
    assert (r["obs_start"], r["obs_end"], r["span_days"], r["tick_unit"], r["tick_step"]) == (
        dt.date(2025, 5, 17), dt.date(2025, 5, 23), 6, "day", 1)
    r = _report(spark, [("A", D(2025, 1, 1, 23), 7.0), ("A", D(2025, 3, 2, 23), 7.0)])[0]
    assert r["trend_slope"] is None and (r["span_days"], r["tick_unit"], r["tick_step"]) == (60, "day", 7)
    r = _report(spark, [("A", D(2025, 1, 1, 23), 6.0), ("A", D(2025, 3, 3, 23), 8.0)])[0]
    assert (r["span_days"], r["tick_unit"], r["tick_step"]) == (61, "month", 1)
    assert abs(r["trend_slope"] - 2.0 / 61) < 1e-12
    assert abs(r["trend_first_hr"] - 6.0) < 1e-9 and abs(r["trend_last_hr"] - 8.0) < 1e-9


def test_series_numbering(spark):
    eps = _eps(spark, [("A", D(2025, 5, 2, 22), 8.0), ("A", D(2025, 5, 1, 22), 7.0), ("A", D(2025, 5, 1, 22), 6.0),
                       ("A", D(2025, 5, 9, 22), 6.0)])
    s = R.block_series(U.assigned_episodes(eps)).orderBy("point_no").collect()
    assert [(x["point_no"], x["duration_hr"]) for x in s] == [(1, 6.0), (2, 7.0), (3, 8.0)]


def test_quantiles_are_values(spark):
    rows = [("A", D(2025, 5, 1, 22) + dt.timedelta(days=i), float(i % 7)) for i in range(40)]
    q = R.block_duration_quantiles(U.assigned_episodes(_eps(spark, rows), corrected=True), ["upload_id", "Name"])
    r = q.collect()[0]
    vals = sorted(float(i % 7) for i in range(40))
    assert r["p50_hr"] == vals[19] and r["p90_hr"] == vals[35]


def test_block_to_block_changes(spark):
    rows = [("A", D(2024, 1, 10, 23), 6.0), ("A", D(2024, 1, 11, 23), 6.0),
            ("A", D(2024, 9, 10, 1), 8.0), ("A", D(2024, 9, 11, 1), 8.0), ("A", D(2024, 9, 12, 1), 8.0)]
    eps = _eps(spark, rows)
    rep = R.block_report_from_assigned(
        B.assign_blocks(eps, B.person_blocks(eps, ["upload_id", "Name"]), ["upload_id", "Name"], corrected=True),
        ["upload_id", "Name"],
    )
    ch = {r["block_index"]: r for r in R.block_to_block_changes(rep, ["upload_id", "Name"]).collect()}
    newest, oldest = ch[min(ch)], ch[max(ch)]
    assert oldest["prev_block_index"] is None and oldest["delta_hr"] is None
    assert newest["delta_hr"] == 2.0
    assert newest["delta_start_min"] == 120  # 23:00 to 01:00 is two hours later, not 22 earlier


def test_report_ignores_row_order_and_partitioning(spark):
    import random

    rnd = random.Random(11)
    rows = [(f"P{rnd.randrange(5)}", D(2023, 1, 1, 21) + dt.timedelta(days=rnd.randrange(700), minutes=rnd.randrange(300)),
             rnd.choice([5.5, 6.0, 7.25, 8.0]), rnd.choice([None, 0.0, 1.0, 2.0]),
             rnd.choice([None, [60, 120], [1400]]), rnd.choice([None, [70, 130], [10]])) for _ in range(300)]
    eps = _eps(spark, rows)
    a = U.block_report(eps).collect()
    b = U.block_report(eps.repartition(13).orderBy(F.rand(3))).collect()

    def key(r):
        return tuple(round(v, 9) if isinstance(v, float) else v for v in r)

    assert sorted(map(key, a), key=repr) == sorted(map(key, b), key=repr)
