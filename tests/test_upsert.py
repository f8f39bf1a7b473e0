"""Merging re-collections: newest wins, reruns change nothing, other rows stay."""

import datetime as dt
import os
import tempfile

from takedown.plans import upsert
from takedown.schema import MATCH_SCHEMA, MATCH_UPDATE_SCHEMA

T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


# Match rows below are made up for the test.
def row(seq, wid, season, score):
    return (seq, season, "11/04", "Open", "174", "W", "DEC", score, "Opp", 5, "School", f"W{wid}", wid, "Team")


def files(path):
    found = (os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet"))
    return {f: os.stat(f).st_mtime_ns for f in found}


def stored(spark, base):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    upsert.store_match_table(spark.createDataFrame(base, MATCH_SCHEMA), path)
    return path


def merge(spark, path, rows):
    upsert.apply_updates(spark, path, spark.createDataFrame(rows, MATCH_UPDATE_SCHEMA))
    return sorted((r["seq"], r["wrestler_id"]) for r in upsert.read_match_table(spark, path).collect())


def test_newest_collection_wins(spark):
    path = stored(spark, [row(1, 1, 2024, "6-1"), row(2, 1, 2024, "7-1"), row(3, 2, 2024, "3-1"), row(4, 1, 2025, "1-0")])
    newer = [row(100, 1, 2024, "9-1") + (T2,)]
    older = [row(90, 1, 2024, "8-1") + (T1,), row(91, 1, 2024, "8-2") + (T1,)]
    for rows in (newer, older, newer):
        assert merge(spark, path, rows) == [(3, 2), (4, 1), (100, 1)]
    # The rest of a collection can arrive later.
    assert merge(spark, path, [row(101, 1, 2024, "2-1") + (T2,)]) == [(3, 2), (4, 1), (100, 1), (101, 1)]


def test_only_recollected_rows_are_written(spark):
    path = stored(spark, [row(i, i % 20, 2024 + i % 2, "6-1") for i in range(200)])
    before = files(path)
    merge(spark, path, [row(500, 3, 2025, "9-1") + (T1,)])
    after = files(path)
    assert before.items() <= after.items()
    added = spark.read.parquet(*(set(after) - set(before))).select("seq").collect()
    assert [r.seq for r in added] == [500]


def test_a_key_used_by_another_wrestler_stays(spark):
    path = stored(spark, [row(1, 1, 2024, "6-1"), row(2, 2, 2024, "3-1")])
    assert merge(spark, path, [row(2, 1, 2024, "9-1") + (T1,), row(7, 3, 2026, "1-1") + (T1,)]) == [(2, 1), (2, 2), (7, 3)]
