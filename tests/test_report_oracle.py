"""The Spark block report of the sample tables equals a plain-Python report
computed from the same episodes."""

import datetime as dt
import os

import pytest

from nocturne.plans import uploads as U
from nocturne.sources import tables as T
from tests import report_oracle

METRICS = ["block_start", "block_end", "n_episodes", "avg_hr", "avg_interruptions", "avg_start_min", "avg_end_min",
           "avg_intr_start_min", "avg_intr_end_min", "trend_slope", "trend_first_hr", "trend_last_hr",
           "obs_start", "obs_end", "span_days"]


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("corrected", [False, True])
def test_report_matches_plain_python(spark, data_dir, sub, corrected):
    folder = os.path.join(data_dir, sub)
    eps = U.valid_episodes(T.uploads(spark, folder), T.note_exports(spark, folder), T.sleep_rows(spark, folder))
    eps = eps.cache()
    rows = [dict(r.asDict(), run=r["upload_id"]) for r in eps.collect()]
    want = report_oracle.report(rows, corrected)
    got = {(r["upload_id"], r["Name"], r["block_index"]): r for r in U.block_report(eps, corrected=corrected).collect()}
    assert set(got) == set(want)
    bad = [(k, m, got[k][m], want[k][m]) for k in want for m in METRICS if not report_oracle.close(got[k][m], want[k][m])]
    eps.unpersist()
    assert bad[:5] == [] and not bad


def _two(x):
    from decimal import ROUND_HALF_EVEN, Decimal

    return str(Decimal(repr(round(x, 6))).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def _clock(m):
    if m is None:
        return "NA"
    return (dt.datetime(2025, 1, 1) + dt.timedelta(minutes=m)).strftime("%I:%M %p").removeprefix("0")
