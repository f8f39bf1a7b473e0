"""Team catalog and selection jobs on small made-up tables."""

import datetime as dt

from takedown.operators import catalog, extract, prepare


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_catalog(spark):
    teams = spark.createDataFrame([(1, "north"), (2, "west")], "team_id long, team_slug string")
    former = spark.createDataFrame([(2, "west"), (3, "old")], "team_id long, team_slug string")
    every = catalog.add_former_teams(teams, former)
    assert rows(every) == [(1, "north"), (2, "west"), (2, "west"), (3, "old")]
    grid = catalog.team_season_grid(every, 2023, 2025)
    assert rows(grid) == sorted((i, s, y) for i, s in rows(every) for y in (2023, 2024, 2025))
    activity = spark.createDataFrame([("west", 2024, 2024), ("old", 2014, 2023)], "team_slug string, first_season int, last_season int")
    active = catalog.active_team_seasons(grid, activity)
    assert rows(active) == [(1, "north", 2023), (1, "north", 2024), (1, "north", 2025), (2, "west", 2024), (2, "west", 2024), (3, "old", 2023)]
    rosters = spark.createDataFrame([(41, "doe"), (41, "doe")], "wrestler_id long, wrestler_slug string")
    urls = rows(catalog.build_fetch_list(active.where("season = 2024"), rosters, "http://a.test/100%/"))
    assert urls == [("http://a.test/100%/season/2024/team/1/north/profile", "roster"),
                    ("http://a.test/100%/season/2024/team/2/west/profile", "roster"), ("http://a.test/100%/wrestler/41/doe/profile", "profile")]


def test_selections(spark):
    projected = spark.createDataFrame([(1, "2024"), (2, "2023"), (3, None), (4, " 2024")], "row_pos int, season_text string")
    assert [r.row_pos for r in extract.filter_season(projected, 2024).collect()] == [1]
    dates = spark.createDataFrame([(1, 2024, "2/29"), (2, 2023, "2/29"), (3, 2024, None), (4, 2024, "02/16/2024"), (5, 2024, "12/1")],
                                  "seq long, season int, date_text string")
    assert rows(prepare.date_rejects(dates)) == [(2, "bad_date"), (3, "missing_date"), (4, "bad_date")]
    people = spark.createDataFrame([(1, "Sam Doe", 41, dt.date(2024, 1, 1)), (2, "sam doe", 42, None)], "seq long, wrestler string, wrestler_id long, match_date date")
    assert [r.seq for r in prepare.filter_wrestler(people, name="Sam Doe").collect()] == [1]
    assert [r.seq for r in prepare.filter_wrestler(people, wrestler_id=42).collect()] == [2]


def test_pages_to_fetch_again(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    pages = spark.createDataFrame(
        [(1, "good", "x", 200, day(2)), (2, "good", None, 500, day(1)), (3, "failed", "x", 200, day(1)), (4, "failed", None, 500, day(1)),
         (5, "login", "x", 200, day(3)), (6, "unwanted", None, 500, day(1)), (7, "status", "x", 404, day(1))],
        "page_id long, url string, html string, status int, fetched_at timestamp_ntz")
    wanted = spark.createDataFrame([(u, "roster") for u in ("good", "failed", "login", "new", "status")], "url string, kind string")
    content = spark.createDataFrame([(1,), (3,), (7,)], "page_id long")
    assert rows(catalog.refetch_list(wanted, pages, content)) == [
        ("failed", "roster", "fetch_failed", 2, day(1)), ("login", "roster", "no_content", 1, day(3)),
        ("new", "roster", "never_fetched", 0, None), ("status", "roster", "fetch_failed", 1, day(1))]
