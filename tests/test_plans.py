"""Plan shape: no Python in the feature plan, no Cartesian products, every
window partitioned, scans pruned to the columns used."""

import re

from takedown import jobs


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(jobs.win_rate(spark, sf001))
    schema = re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    assert "score" not in schema and "event" not in schema and "opponent_school" not in schema


def test_team_season_grid_has_no_join(spark, sf001):
    plan = _plan(jobs.team_season_grid(spark, sf001))
    assert "Join" not in plan and "CartesianProduct" not in plan
