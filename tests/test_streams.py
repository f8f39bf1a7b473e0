"""Streams end with the tables that the batch jobs give for the same rows.

All matches are made up for the test.
"""

import datetime as dt

from takedown.operators.prepare import resolve_dates
from takedown.plans.upsert import read_match_table, store_match_table
from takedown.schema import MATCH_SCHEMA, MATCH_UPDATE_SCHEMA
from takedown.streaming.coverage import current_coverage, run_coverage_stream
from takedown.streaming.pages import current_tables, run_page_stream
from takedown.streaming.upserts import run_upsert_stream


def match(seq, wrestler_id, opponent_id, date, result="W", score="6-1"):
    values = dict(seq=seq, season=2024, date_text=date, event="Open", weight_class="174", result=result, result_type="DEC", score=score,
                  opponent=f"W {opponent_id}", opponent_id=opponent_id, opponent_school="South", wrestler=f"W {wrestler_id}",
                  wrestler_id=wrestler_id, wrestler_school="North")
    return tuple(values[name] for name in MATCH_SCHEMA.names)


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_upsert_stream_keeps_the_newest_collection(spark, tmp_path):
    base, table = str(tmp_path), f"{tmp_path}/table"
    store_match_table(spark.createDataFrame([match(1, 1, 2, "11/05"), match(2, 1, 3, "12/10"), match(3, 2, 1, "11/05", "L")], MATCH_SCHEMA), table)
    new, old = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 1)
    parts = [[match(11, 1, 2, "11/05", score="7-1") + (new,)], [match(12, 1, 2, "11/05", score="5-1") + (old,), match(13, 1, 3, "12/10") + (old,)]]
    for part, chunk in enumerate(parts):  # the older collection arrives last
        spark.createDataFrame(chunk, MATCH_UPDATE_SCHEMA).coalesce(1).write.parquet(f"{base}/incoming/chunk-{part}")
        run_upsert_stream(spark, f"{base}/incoming/*", table, base)
    assert sorted((r.seq, r.score) for r in read_match_table(spark, table).collect()) == [(3, "6-1"), (11, "7-1")]
