"""Compare jobs with plain-SQL references run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from nocturne.plans import jobs
from nocturne.sources.layout import UPLOAD_LAYOUT_SQL


def _duck(folder, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return sorted(tuple(r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_layout_matches_sql(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    got = sorted(tuple(r) for r in jobs.detect_upload_layout(spark, folder).collect())
    assert got == _duck(folder, UPLOAD_LAYOUT_SQL, ["uploads"])


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_names_match_sql(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    got = sorted(tuple(r) for r in jobs.normalize_names(spark, folder).collect())
    assert got == _duck(folder, jobs.NORMALIZED_NAMES_SQL, ["note_exports", "sleep_rows"])
