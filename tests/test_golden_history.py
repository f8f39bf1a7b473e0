"""A 13-row hand-made history with worked-out feature values.

Seq 1 and 2 share a day, wrestler 9 has no rows, seq 2 is a bonus-type loss
and seq 5 opens a new season.
"""

import datetime as dt

import pytest

from takedown.operators.prepare import resolve_dates
from takedown.schema import MATCH_SCHEMA

ROWS = [
    (1, 2024, "11/04", 1, 2, "W", "FALL"),
    (2, 2024, "11/04", 1, 3, "L", "MD"),
    (3, 2024, "12/09", 1, 2, "W", "DEC"),
    (4, 2024, "02/29", 1, 3, "W", "TF4"),
    (5, 2025, "11/02", 1, 9, "W", "TF5"),
    (6, 2025, "11/16", 1, 2, "L", "DEC"),
    (7, 2024, "11/04", 2, 1, "L", "FALL"),
    (8, 2024, "12/09", 2, 1, "L", "DEC"),
    (9, 2024, "01/13", 2, 3, "W", "DEC"),
    (10, 2025, "11/16", 2, 1, "W", "DEC"),
    (11, 2024, "11/04", 3, 1, "W", "MD"),
    (12, 2024, "01/13", 3, 2, "L", "DEC"),
    (13, 2024, "02/29", 3, 1, "L", "TF4"),
]

# Expected values for seq 2, 3, 4 and 6.
EXPECTED = {
    "win_streak": (0, 0, 1, 3),
    "loss_streak": (0, 1, 0, 0),
    "recent_win_rate_5": (0.5, 0.5, 0.666667, 0.8),
    "recent_win_rate_10": (0.5, 0.5, 0.666667, 0.8),
    "recent_bonus_rate": (0, 1, 0.666667, 0.6),
    "weighted_recent_performance": (0.5, 0.268941, 0.692804, 0.853556),
    "days_since_last_match": (0, 35, 82, 14),
    "matches_this_season": (0, 2, 3, 1),
    "season_win_rate": (0.5, 0.5, 0.666667, 1),
    "career_win_rate": (0.5, 0.5, 0.666667, 0.8),
    "opponent_avg_win_rate": (0.5, 0.5, 0.388889, 0.333333),
    "strength_of_schedule": (0.5, 0.5, 0.388889, 0.333333),
    "performance_vs_strong": (0.5, 0.5, 0.5, 1),
    "opponent_recent_win_rate": (0.5, 0, 0.5, 0.333333),
    "form_differential": (0, 0.5, 0.166667, 0.466667),
    "h2h_matches": (0, 1, 1, 2),
    "h2h_win_rate": (0.5, 1, 0, 1),
    "h2h_last_result": (0.5, 1, 0, 1),
    "recent_momentum": (0, 0, 0, 0),
}


@pytest.fixture(scope="module")
def golden(spark):
    full = [
        (seq, season, date, "Open", "174", res, rtype, "6-1", f"Opp {opp}", opp, "School", f"W {wid}", wid, "Team")
        for seq, season, date, wid, opp, res, rtype in ROWS
    ]
    return spark.createDataFrame(full, MATCH_SCHEMA)


def test_dates_resolve(golden):
    prepared = resolve_dates(golden)
    dates = {r["seq"]: r["match_date"] for r in prepared.collect()}
    assert dates[1] == dt.date(2023, 11, 4)
    assert dates[4] == dt.date(2024, 2, 29)
    assert dates[5] == dt.date(2024, 11, 2)
