"""Ratings against a direct solution of their equations; made-up bouts."""

import numpy as np
import pytest

from takedown.operators.ratings import wrestler_ratings

PAIRS = ("season int, wrestler_id_a long, wrestler_id_b long, seq_a long, seq_b long, result_a string, result_b string, agrees boolean")


def solve(bouts):
    """{(season, id): (wins, losses, rating)} from (season, winner, loser)."""
    out = {}
    for season in {s for s, _, _ in bouts}:
        ids = sorted({i for s, *pair in bouts if s == season for i in pair})
        at, left, right = {i: k for k, i in enumerate(ids)}, 2.0 * np.eye(len(ids)), np.ones(len(ids))
        count = np.zeros((len(ids), 2), int)
        for s, winner, loser in bouts:
            if s == season:
                w, l = at[winner], at[loser]
                left[[w, l], [w, l]] += 1
                left[[w, l], [l, w]] -= 1
                right[w] += 0.5
                right[l] -= 0.5
                count[w, 0] += 1
                count[l, 1] += 1
        out |= {(season, i): (*count[at[i]].tolist(), r) for i, r in zip(ids, np.linalg.solve(left, right))}
    return out


def test_ratings_solve_their_equations(spark):
    rng = np.random.default_rng(1)
    rows, bouts = [], []
    for i in range(600):
        season, a, b = 2023 + i % 2, *sorted(rng.choice(40, 2, replace=False).tolist())
        b = 99 if i % 3 == 0 else b  # one opponent stands in for many
        a_won = rng.random() < 0.3 + a / 80
        bouts.append((season, a, b) if a_won else (season, b, a))
        own, other = ("W", "L") if a_won else ("L", "W")
        rows.append([(season, a, b, 1, 2, own, other, True), (season, a, b, 1, None, own, None, None), (season, a, b, None, 2, None, other, None)][i % 3])
    rows += [(2023, 1, 2, 1, 2, "W", "W", False), (2023, 1, 2, 1, 2, "DNS", "DNS", True), (2023, 3, 3, 1, None, "W", None, None),
             (2023, 1, None, 1, None, "W", None, None), (2023, 71, 72, 1, None, None, None, None)]
    got = {(r.season, r.wrestler_id): (r.wins, r.losses, r.rating) for r in wrestler_ratings(spark.createDataFrame(rows, PAIRS)).collect()}
    want = solve(bouts)
    assert got.keys() == want.keys()
    for key, (wins, losses, rating) in want.items():
        assert got[key][:2] == (wins, losses) and got[key][2] == pytest.approx(rating, abs=3e-6)


def test_no_bouts_no_ratings(spark):
    assert wrestler_ratings(spark.createDataFrame([], PAIRS)).count() == 0
