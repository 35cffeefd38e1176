"""Property checks with generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nocturne.operators import episodes as E

TS = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))
DATES = st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2040, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TS, DATES), min_size=1, max_size=40))
def test_repair_keeps_the_night_and_takes_the_latest_year_that_is_not_future(spark, pairs):
    df = spark.createDataFrame([(t.replace(microsecond=0), d) for t, d in pairs], "start_dt timestamp_ntz, as_of date")
    out = E.with_future_repair(df.withColumn("end_dt", F.lit(None).cast("timestamp_ntz")), F.col("as_of"))
    for (before, _), r in zip(pairs, out.collect(), strict=True):
        after, before = r["start_dt"], before.replace(microsecond=0)
        assert after.date() <= r["as_of"]
        assert (after.month, after.time()) == (before.month, before.time())
        assert after.day == before.day or (before.month, before.day, after.day) == (2, 29, 28)
        if after != before:
            assert dt.date(after.year + 1, after.month, min(after.day, 28) if after.month == 2 else after.day) > r["as_of"]


CELL = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t;x é')), max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(CELL, min_size=3, max_size=3), min_size=1, max_size=6), st.booleans())
def test_csv_round_trip(spark, records, crlf):
    import csv
    import io

    from nocturne.sources import csv_bodies as CB

    # Records made up by the generator; the header is fixed.
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n" if crlf else "\n", quoting=csv.QUOTE_MINIMAL)
    w.writerow(["Name", "Details", "Unit"])
    for r in records:
        w.writerow(r)
    files = spark.createDataFrame([(1, "f.csv", dt.datetime(2025, 1, 1), buf.getvalue())],
                                  "file_id long, file_name string, uploaded_at timestamp_ntz, body string")
    got = {(r["record_no"], r["field"]): r["value"] for r in CB.read_csv_uploads(files).collect()}
    # Three empty cells are written as ",,", a record of missing values.
    for i, r in enumerate(records, start=1):
        for field, value in zip(["Name", "Details", "Unit"], r):
            assert got[(i, field)] == (value if value not in ("",) else None)
