"""Cleaning, key parsing and season-date cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from takedown.functions.dates import parse_season_date, resolve_match_date, season_label
from takedown.functions.text import (
    clean_opponent_name,
    clean_roster_name,
    clean_school_name,
    school_from_slug,
    season_text_from_heading,
    team_keys,
    wrestler_link_keys,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "raw, want",
    [("#3 Doe, Sam", "Sam Doe"), ("Doe, Sam", "Doe, Sam"), ("#3 Doe", "#3 Doe"), (" #3 Doe,Sam ", "Sam Doe")],
)
def test_roster_names(spark, raw, want):
    assert one(spark, clean_roster_name, raw) == want


@pytest.mark.parametrize(
    "raw, want",
    [("Doe, Sam", "Sam Doe"), ("#12 Doe, Jr., Sam", "Jr., Sam Doe"), ("#12Doe", "Doe"), ("O'Neil", "O'Neil")],
)
def test_opponent_names(spark, raw, want):
    assert one(spark, clean_opponent_name, raw) == want


@pytest.mark.parametrize(
    "raw, want", [("#12 North (NY) Tech (10-2)", "North  Tech"), ("(Unattached)", ""), ("Élan  State", "Élan  State")]
)
def test_school_names(spark, raw, want):
    assert one(spark, clean_school_name, raw) == want


def test_heading_and_slug(spark):
    assert one(spark, season_text_from_heading, " 2024 Season") == "2024"
    assert one(spark, school_from_slug, "nc-state") == "Nc State"
    assert one(spark, school_from_slug, "a--b") == "A  B"


def test_link_keys(spark):
    df = spark.createDataFrame(
        [("/team/7/north-tech/profile",), ("/wrestler/41/doe-sam/profile",),
         ("/season/2020/wrestler/41/doe-sam/profile",), ("/wrestler/x/doe-sam/profile",)],
        "href string",
    )
    tid, tslug = team_keys(F.col("href"))
    wid, wslug = wrestler_link_keys(F.col("href"))
    rows = df.select(tid.alias("t"), tslug.alias("ts"), wid.alias("w"), wslug.alias("ws")).collect()
    assert (rows[0]["t"], rows[0]["ts"]) == (7, "north-tech")
    assert (rows[1]["w"], rows[1]["ws"]) == (41, "doe-sam")
    assert (rows[2]["w"], rows[2]["ws"]) == (41, "doe-sam")
    assert rows[3]["w"] is None


@pytest.mark.parametrize(
    "season, text, want",
    [
        (2024, "07/31", dt.date(2024, 7, 31)),
        (2024, "08/01", dt.date(2023, 8, 1)),
        (2024, "2/29", dt.date(2024, 2, 29)),
        (2023, "02/29", None),
        (2024, "02/16/2025", None),
        (2024, " 02/16", None),
        (2024, None, None),
    ],
)
def test_season_dates(spark, season, text, want):
    df = spark.createDataFrame([(season, text)], "season int, date_text string")
    got = df.select(resolve_match_date(F.col("season"), F.col("date_text")).alias("d")).first()["d"]
    assert got == want


def test_parse_before_rollover(spark):
    df = spark.createDataFrame([(2024, "08/01")], "season int, date_text string")
    assert df.select(parse_season_date(F.col("season"), F.col("date_text"))).first()[0] == dt.date(2024, 8, 1)
    assert df.select(season_label(F.col("season"))).first()[0] == "2023/2024"
