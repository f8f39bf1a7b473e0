"""Round trips and held-out checks for jobs that have no SQL statement."""

import datetime as dt
import html
import math
import re

import pytest
from pyspark.sql import functions as F

from takedown import jobs
from takedown.plans.collection import build_match_table
from takedown.schema import MATCH_COLUMNS, SITE_PAGE_SCHEMA, TEAM_ACTIVITY_SCHEMA, TEAM_SCHEMA
from takedown.sources import csv_io
from takedown.sources.tables import read_matches

# A small made-up league rendered into pages: two teams, three rostered
# wrestlers, one unrostered opponent.
TEAMS = [(11, "river-state"), (12, "hill-tech")]
ROSTER = {
    (11, 2024): [(101, "Ames, Kit", "#4"), (102, "Bell, Rae", "")],
    (12, 2024): [(103, "Cole, Jo", "#1")],
}
BOUTS = [
    # wrestler, opponent, opponent name, school cell, date, event, result, type, score
    (101, 103, "#1 Cole, Jo", "#2 Hill Tech (9-1)", "11/04", "Opener & Co", "W", "DEC", "6-1"),
    (101, 104, "Dunn, Lee", "Free Agents", "12/01", "Winter Open", "L", "FALL", "F 1:00"),
    (102, 103, "Cole, Jo", "Hill Tech", "01/05", "Dual", "W", "MD", "12-2"),
    (103, 101, "#4 Ames, Kit", "River State (3-2)", "11/04", "Opener & Co", "L", "DEC", "1-6"),
    (103, 102, "Bell, Rae", "River  State", "01/05", "Dual", "L", "MD", "2-12"),
]


def render_rankings():
    cells = "".join(f'<tr><td><a href="/team/{tid}/{slug}/profile">{slug}</a></td></tr>' for tid, slug in TEAMS)
    return f"<html><body><table>{cells}</table></body></html>"


def render_roster(entries):
    rows = "<tr><th>Wt</th><th>Name</th></tr>" + "".join(
        f'<tr><td>174</td><td><a href="/wrestler/{wid}/w{wid}/profile">{(rank + " ") if rank else ""}{name}</a></td></tr>'
        for wid, name, rank in entries
    )
    return f'<div id="roster"><table class="table table-sm table-hover table-striped"><tbody>{rows}</tbody></table></div>'


def render_profile(wid):
    rows = "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in [
            "", f'<a href="/wrestler/{opp}/o/profile">{html.escape(oname)}</a>', html.escape(school), date,
            html.escape(event), "174", res, rtype, score]) + "</tr>"
        for w, opp, oname, school, date, event, res, rtype, score in BOUTS if w == wid
    )
    return f'<div class="row mt-1"><h2>2024 Season</h2></div><div class="row"><table class="table">{rows}</table></div>'


def expected_rows():
    names = {wid: (tid, name, rank) for (tid, _), entries in ROSTER.items() for wid, name, rank in entries}
    slugs = dict(TEAMS)
    out = []
    for w, opp, oname, school, date, event, res, rtype, score in BOUTS:
        tid, name, rank = names[w]
        last, first = name.split(", ")
        roster_name = f"{first} {last}" if rank else name
        bare = oname.split(" ", 1)[1] if oname.startswith("#") else oname
        olast, ofirst = [p.strip() for p in bare.split(",", 1)]
        clean_school = re.sub(r"\(.*?\)|#\d+\s*", "", school).strip()
        team_school = " ".join(p.capitalize() for p in slugs[tid].split("-"))
        out.append((2024, date, event, "174", res, rtype, score, f"{ofirst} {olast}", opp, clean_school,
                    roster_name, w, team_school))
    return sorted(out)


def test_rendered_pages_round_trip(spark):
    t = dt.datetime(2026, 1, 1)
    pages = [(1, "https://x.test/d1/rankings/dual", render_rankings(), 200, t)]
    pid = 2
    for (tid, season), entries in ROSTER.items():
        slug = dict(TEAMS)[tid]
        pages.append((pid, f"https://x.test/season/{season}/team/{tid}/{slug}/profile", render_roster(entries), 200, t))
        pid += 1
    for wid in (101, 102, 103):
        pages.append((pid, f"https://x.test/wrestler/{wid}/w{wid}/profile", render_profile(wid), 200, t))
        pid += 1
    result = build_match_table(
        spark.createDataFrame(pages, SITE_PAGE_SCHEMA),
        spark.createDataFrame([], TEAM_SCHEMA),
        spark.createDataFrame([], TEAM_ACTIVITY_SCHEMA),
        2024,
        2024,
    )
    got = sorted(tuple(r[c] for c in MATCH_COLUMNS) for r in result.matches.collect())
    assert got == expected_rows()
    assert result.rejects.count() == 0
    assert result.matches.select("seq").distinct().count() == len(BOUTS)


def test_stream_page_ingest_equals_batch(spark, sf001):
    streamed = jobs.stream_page_ingest(spark, sf001).select(*MATCH_COLUMNS)
    batch = jobs.build_match_table(spark, sf001).select(*MATCH_COLUMNS)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_approx_counts_within_bounds(spark, sf001):
    exact = {(r["level"], r["season"], r["wrestler_school"]): r for r in jobs.coverage_counts(spark, sf001).collect()}
    approx = jobs.approx_coverage_counts(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["level"], r["season"], r["wrestler_school"])]
        assert r["matches"] == e["matches"]
        bound = 2 if e["wrestlers"] <= 100 else 0.05 * e["wrestlers"]
        assert abs(r["wrestlers"] - e["wrestlers"]) <= bound
    m = read_matches(spark, sf001)
    for r in jobs.approx_column_distincts(spark, sf001).collect():
        exact_d = m.select(r["column_name"]).where(F.col(r["column_name"]).isNotNull()).distinct().count()
        assert abs(r["approx_distinct"] - exact_d) <= 0.05 * exact_d
        assert r["non_null"] == m.where(F.col(r["column_name"]).isNotNull()).count()


def test_exports_read_back(spark, sf001, tmp_path):
    m = read_matches(spark, sf001)
    want = m.select(*MATCH_COLUMNS)
    for writer in (csv_io.write_all_csv, csv_io.write_season_csv, csv_io.write_team_season_csv):
        path = str(tmp_path / writer.__name__)
        counts = writer(m, path)
        assert counts.agg(F.sum("rows")).first()[0] == m.count()
        back = csv_io.read_matches_csv(spark, path).select(*MATCH_COLUMNS)
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_outcome_model_beats_base_rate(spark, sf001):
    scored = jobs.match_outcome_model(spark, sf001)
    feats = jobs.match_features(spark, sf001)
    labelled = feats.where(F.col("result").isin("W", "L"))
    base = labelled.where("season <= 2025").agg(F.avg((F.col("result") == "W").cast("double"))).first()[0]
    rows = scored.join(labelled.select("seq", "result"), "seq").collect()
    assert rows and all(0.0 <= r["p_win"] <= 1.0 for r in rows)

    def logloss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -(math.log(p) if y else math.log(1 - p))

    model_loss = sum(logloss(r["p_win"], r["result"] == "W") for r in rows) / len(rows)
    base_loss = sum(logloss(base, r["result"] == "W") for r in rows) / len(rows)
    accuracy = sum((r["p_win"] >= 0.5) == (r["result"] == "W") for r in rows) / len(rows)
    assert model_loss < base_loss
    assert accuracy > 0.55
