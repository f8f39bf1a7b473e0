"""Page extraction over small pages built by the test.

The pages, names and links below are made up for the test; they follow the
page shapes the extraction reads (rankings links in table cells, a roster
table under #roster, season blocks with a match table).
"""

import datetime as dt

import pytest

from takedown.operators import extract
from takedown.plans.collection import build_match_table, records_in_use
from takedown.schema import MATCH_COLUMNS, SITE_PAGE_SCHEMA, TEAM_ACTIVITY_SCHEMA, TEAM_SCHEMA
from takedown.sources.pages import classify_pages

BASE = "https://site.test"

RANKINGS = """<html><body><nav><a href="/team/3/nav/profile">x</a></nav>
<table class="table"><tr><td>1</td><td><a href="/team/7/north-tech/profile">North Tech</a></td></tr>
<tr><td>2</td><td><a href="/team/7/north-tech/profile">North Tech</a></td></tr>
<tr><td><a href="/team/8/about">About</a></td></tr>
<tr><td><a href="/team/x9/bad/profile">Bad</a></td></tr></table></body></html>"""

ROSTER = """<div id="roster"><table class="table table-sm table-hover table-striped"><tbody>
<tr><td>125</td><td><a href="/wrestler/40/first-row/profile">Skipped, First</a></td></tr>
<tr><td>174</td><td><a href="/wrestler/41/doe-sam/profile">#3 Doe, Sam</a></td></tr>
<tr><td>184</td><td>no link</td></tr>
<tr><td>only one cell</td></tr>
<tr><td>197</td><td><a href="/season/2024/wrestler/42/roe-al/profile">Roe, Al</a></td></tr>
<tr><td>285</td><td><a href="/wrestler/zz/bad-id/profile">Bad, Id</a></td></tr>
</tbody></table></div>"""

ROSTER_EMPTY = """<div id="roster"><p>No roster published.</p></div>"""


def match_row(opp_id, name, school, date, result="W", rtype="DEC", score="6-1", cells=9, link=True):
    link_html = f'<a href="/wrestler/{opp_id}/opp/profile">{name}</a>' if link else name
    tds = ["", link_html, school, date, "Lakes &amp; Rivers Open", "174", result, rtype, score]
    tds = (tds + ["extra"])[:cells]
    return "<tr>" + "".join(f"<td>{t}</td>" for t in tds) + "</tr>"


PROFILE = (
    '<div class="row mt-1"><h2>2024 Season</h2></div><div class="row"><table class="table">'
    "<tr><th>h</th></tr>"
    + match_row(52, "#9 Roe, Alex", "#4 South State (12-3)", "11/04")
    + match_row(52, "#9 Roe, Alex", "#4 South State (12-3)", "11/04")
    + match_row(53, "Poe, Bo", "(Unattached)", "12/01")
    + match_row(54, "Zed", "North&nbsp;", "&nbsp;01/05&nbsp;", cells=8)
    + match_row(55, "Nolink", "X", "01/06", link=False)
    + match_row(56, "Ten", "X", "01/07", cells=10)
    + "</table></div>"
    '<div class="row mt-1"><h2>2023 Season</h2></div><div class="row"><table class="table">'
    + match_row(60, "Old, Row", "Past U", "02/02")
    + "</table></div>"
    '<div class="row mt-1"><p>no heading</p></div><div class="row"><table class="table">'
    + match_row(61, "Hidden, Row", "Nowhere", "02/03")
    + "</table></div>"
)

T0 = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, f"{BASE}/d1/rankings/dual", RANKINGS, 200, T0),
        (2, f"{BASE}/season/2024/team/7/north-tech/profile", ROSTER, 200, T0),
        (3, f"{BASE}/season/2023/team/7/north-tech/profile", ROSTER_EMPTY, 200, T0),
        (4, f"{BASE}/wrestler/41/doe-sam/profile", PROFILE, 200, T0),
        (5, f"{BASE}/wrestler/42/roe-al/profile", None, 503, T0),
        (6, f"{BASE}/wrestler/41/doe-sam/profile", "<html>older fetch</html>", 200, T0 - dt.timedelta(days=3)),
        (7, f"{BASE}/about?x=1", "<html></html>", 200, T0),
    ]
    return spark.createDataFrame(rows, SITE_PAGE_SCHEMA)


def test_classify(pages):
    rows = {r["page_id"]: r for r in classify_pages(pages).collect()}
    assert rows[1]["kind"] == "rankings"
    assert (rows[2]["kind"], rows[2]["season"], rows[2]["team_id"], rows[2]["team_slug"]) == ("roster", 2024, 7, "north-tech")
    assert (rows[4]["kind"], rows[4]["wrestler_id"]) == ("profile", 41)
    assert rows[5]["fetched_ok"] is False
    assert rows[7]["kind"] is None


def test_collection_and_rejects(spark, pages):
    former = spark.createDataFrame([(9, "old-team")], TEAM_SCHEMA)
    activity = spark.createDataFrame([("north-tech", 2024, 2026)], TEAM_ACTIVITY_SCHEMA)
    result = build_match_table(pages, former, activity)
    matches = result.matches.collect()
    # Only the 2024 rows of wrestler 41 on the active 2024 roster; the repeat
    # collapses and the unattached row has a blank school.
    assert len(matches) == 1
    m = matches[0]
    assert (m["wrestler"], m["wrestler_school"], m["opponent_id"], m["season"]) == ("Sam Doe", "North Tech", 52, 2024)
    rejects = {(r["page_id"], r["row_pos"]): r["reason"] for r in result.rejects.collect()}
    assert rejects[(5, None)] == "fetch_failed"
    assert rejects[(3, None)] == "no_table"
    assert rejects[(2, 3)] == "one_cell"
    assert rejects[(2, 5)] == "bad_id"
    assert rejects[(4, 5)] == "no_link"
    assert rejects[(4, 3)] == "blank_field"
    assert rejects[(1, 3)] == "bad_id"


def test_page_order_holds_across_teams(spark):
    row = ("02/01", "Open", "174", "W", "DEC", "6-1", "Al Roe", 52, "South", "Sam Doe", 41)
    rows = [(9, 4, 0, 2024, *row, "North"), (2, 4, 1, 2023, *row, "West")]
    cols = ["team_id", "page_id", "row_pos", "season", *[c for c in MATCH_COLUMNS if c != "season"]]
    found = extract.collect_matches(spark.createDataFrame(rows, cols)).orderBy("seq").collect()
    assert [r.row_pos for r in found] == [0, 1]
