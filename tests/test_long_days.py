"""Form of wrestlers with very long days and careers, against a direct
evaluation.  The bouts are made up for the test."""

import datetime as dt
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from takedown.operators import history
from takedown.plans import reports

SCHEMA = "seq long, wrestler_id long, opponent_id long, season int, match_date date, result string, result_type string"


@pytest.fixture(scope="module")
def bouts():
    """A wrestler with 900 bouts on one day and 40 other days, among others
    whose rows lie between theirs."""
    rng, rows = random.Random(7), []
    for seq in rng.sample(range(100_000), 1500):
        wrestler = 1 if rng.random() < 0.8 else rng.randint(2, 5)
        day = 20 if wrestler == 1 and rng.random() < 0.75 else rng.randint(0, 40)
        result = rng.choice("WWWWWL") if day != 20 else "L" if seq < 3000 else rng.choice(["W"] * 300 + ["L"])
        rows.append((seq, wrestler, rng.randint(1, 9), 2024, dt.date(2024, 1, 1) + dt.timedelta(day), result, rng.choice(["DEC", "FALL", "MD"])))
    return sorted(rows)


def earlier(rows, row):
    return sorted((r for r in rows if r[1] == row[1] and r[4] < row[4]), key=lambda r: (r[4], r[0]))


def streak(wins, kind):
    return next((i for i, w in enumerate(reversed(wins)) if w != kind), len(wins))


def test_long_days_equal_a_direct_evaluation(spark, bouts):
    df = spark.createDataFrame(bouts, SCHEMA)
    tl = history.timeline(df)
    parts = tl.where("wrestler_id = 1").groupBy("day", "part").count()
    assert parts.groupBy("day").count().agg(F.max("count")).first()[0] > 50  # the long day is spread
    found = {r.seq: r for r in history.own_history_features(tl).collect()}
    recent = {r.seq: r for r in history.recent_form(df, 700).collect()}
    for row in bouts:
        past, got = earlier(bouts, row), found[row[0]]
        wins = [r[5] == "W" for r in past]
        assert (got.win_streak, got.loss_streak, got.n_hist) == (streak(wins, True), streak(wins, False), len(wins))
        for n, rate in ((5, got.recent_win_rate_5), (10, got.recent_win_rate_10), (700, recent[row[0]].recent_win_rate)):
            assert rate == pytest.approx(sum(wins[-n:]) / len(wins[-n:]) if wins else 0.5)
        weights = [math.exp(i / (len(wins) - 1)) for i in range(len(wins))] if len(wins) > 1 else [1.0] * len(wins)
        want = sum(w for w, won in zip(weights, wins) if won) / sum(weights) if wins else 0.5
        assert got.weighted_recent_performance == pytest.approx(want, abs=1e-9)


def test_custom_weights_over_long_careers(spark, bouts):
    """Long histories take one row per block of positions; a missing weight
    counts as none."""
    df = spark.createDataFrame(bouts, SCHEMA)
    sizes = {len(earlier(bouts, row)) for row in bouts}
    assert max(sizes) > 3 * history.BLOCK
    weight = lambda n, i: (i * 7 + n) % 11
    weights = spark.createDataFrame([(n, i, float(weight(n, i))) for n in sizes if n % 5 for i in range(n) if i % 13 != 5], "n long, i long, w double")
    found = {r.seq: r.weighted_rate for r in history.weighted_rate_custom(history.timeline(df), weights).collect()}
    assert len(found) == len(bouts)
    for row in bouts:
        past = earlier(bouts, row)
        n, listed = len(past), [i for i in range(len(past)) if i % 13 != 5]
        total = sum(weight(n, i) for i in listed) if n % 5 else 0
        want = 0.5 if n == 0 else sum(weight(n, i) for i in listed if past[i][5] == "W") / total if total else None
        assert found[row[0]] == (want if want is None else pytest.approx(want))


def test_no_window_covers_a_whole_day_of_rows(spark, bouts):
    """Windows over rows are split by parts of a day; those over days or parts
    have one row for each."""
    plan = history.own_history_features(history.timeline(spark.createDataFrame(bouts, SCHEMA)))._jdf.queryExecution().optimizedPlan().toString()
    over_rows = re.findall(r"row_number\(\) windowspecdefinition\((.*?)seq#", plan)
    assert over_rows and all("part#" in keys for keys in over_rows)


@pytest.mark.parametrize("at", [20, 41])  # the long day, and one without bouts
def test_form_as_of_a_day_equals_a_direct_evaluation(spark, bouts, at):
    as_of = dt.date(2024, 1, 1) + dt.timedelta(at)
    found = {r.wrestler_id: r for r in reports.form_as_of(spark.createDataFrame(bouts, SCHEMA), as_of).collect()}
    assert set(found) == {r[1] for r in bouts if r[4] < as_of}
    for wrestler, got in found.items():
        past = earlier(bouts, (None, wrestler, None, None, as_of))
        wins, bonus = [r[5] == "W" for r in past], [r[6] != "DEC" for r in past]
        assert (got.win_streak, got.loss_streak, got.n_history) == (streak(wins, True), streak(wins, False), len(wins))
        assert got.recent_win_rate == pytest.approx(sum(wins[-5:]) / len(wins[-5:]))
        assert got.recent_bonus_rate == pytest.approx(sum(bonus[-5:]) / len(bonus[-5:]))
        weights = [math.exp(i / max(len(wins) - 1, 1)) for i in range(len(wins))]
        assert got.weighted_win_rate == pytest.approx(sum(w for w, won in zip(weights, wins) if won) / sum(weights), abs=1e-9)


def test_form_at_a_cutoff_carries_no_power_sums(spark, bouts):
    """With one cut-off for each wrestler, wins are weighted once; running power
    sums over all days would take most of the time."""
    tl = history.timeline(spark.createDataFrame(bouts, SCHEMA))
    cutoffs = tl.groupBy("wrestler_id").agg(F.max("day").alias("day"))
    form = history.day_features(history.day_summaries(tl, cutoffs)).select("wrestler_id", "day", "weighted_recent_performance")
    plan = form._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"sum\(\w+#\d+L?\) windowspecdefinition", plan)) < history.WEIGHT_SERIES_TERMS
