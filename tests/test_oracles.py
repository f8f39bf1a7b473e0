"""Every job with a brute-force DuckDB statement agrees with it at sf0.01."""

import math
import os

import duckdb
import pytest

from takedown import jobs
from takedown.plans.brute_force_sql import oracle_statements

TABLES = ["match_results", "match_updates", "site_pages", "former_teams", "team_activity", "recency_weights"]
STREAMS = {"stream_coverage_counts", "stream_match_upserts", "stream_match_features"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows, idx):
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t)}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(set(oracle_statements()) - STREAMS))
def test_job_matches_statement(spark, con, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols = df.columns
    got = df.collect()
    res = con.execute(oracle_statements()[name])
    ocols = [d[0] for d in res.description]
    want = res.fetchall()
    assert len(got) == len(want)
    assert _rows(got, cols) == _rows(want, [ocols.index(c) for c in cols])


def test_streamed_coverage_equals_batch(spark, con, sf001):
    df = jobs.stream_coverage_counts(spark, sf001)
    res = con.execute(oracle_statements()["stream_coverage_counts"])
    ocols = [d[0] for d in res.description]
    assert _rows(df.collect(), df.columns) == _rows(res.fetchall(), [ocols.index(c) for c in df.columns])
