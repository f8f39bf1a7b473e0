"""CSV layouts read back equal, including awkward text.

The rows are made up for the test and carry commas, quotes, line breaks,
surrounding spaces, Unicode, nulls and empty strings.
"""

import os
import tempfile

from takedown.schema import MATCH_COLUMNS, MATCH_SCHEMA
from takedown.sources import csv_io

ROWS = [
    (1, 2024, "11/04", 'Open, "North"', "174", "W", "DEC", "6-1", "Sam Doe", 5, "North  Tech", "Al Roe", 9, "Nc State"),
    (2, 2024, None, "Line\nbreak", " 184 ", "L", "FALL", "", "Zoë Ölz", 6, None, "Al Roe", 9, "Nc State"),
    (3, 2025, "01/02", "  padded  ", "197", "W", "MD", "9-0", "O'Neil", 7, "Éire", "Bo Poe", 10, "South State"),
]


def _multiset(df):
    return sorted((tuple(r[c] for c in MATCH_COLUMNS) for r in df.collect()), key=repr)


def test_all_csv_round_trip(spark):
    df = spark.createDataFrame(ROWS, MATCH_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "all")
    counts = csv_io.write_all_csv(df, path).collect()
    assert counts[0]["rows"] == 3
    back = csv_io.read_matches_csv(spark, path)
    assert _multiset(back) == _multiset(df)
    assert back.select("seq").distinct().count() == 3
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(
            ["Season", "Date", "Event", "Weight Class", "Result", "Result Type", "Score", "Opponent", "Opponent ID",
             "Opponent School", "Wrestler", "Wrestler ID", "Wrestler School"]
        )


def test_season_csv_replaces_only_written_seasons(spark):
    df = spark.createDataFrame(ROWS, MATCH_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "season")
    got = {r["season"]: r["rows"] for r in csv_io.write_season_csv(df, path).collect()}
    assert got == {2024: 2, 2025: 1}
    csv_io.write_season_csv(df.where("season = 2025"), path)
    assert _multiset(csv_io.read_matches_csv(spark, path)) == _multiset(df)


def test_team_season_csv(spark):
    df = spark.createDataFrame(ROWS, MATCH_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "team")
    got = {(r["wrestler_school"], r["season"]): r["rows"] for r in csv_io.write_team_season_csv(df, path).collect()}
    assert got == {("Nc State", 2024): 2, ("South State", 2025): 1}
    assert _multiset(csv_io.read_matches_csv(spark, path)) == _multiset(df)


def test_empty_input_writes_nothing(spark):
    df = spark.createDataFrame([], MATCH_SCHEMA)
    root = tempfile.mkdtemp(prefix="csv-")
    assert csv_io.write_all_csv(df, os.path.join(root, "all")).count() == 0
    assert csv_io.write_season_csv(df, os.path.join(root, "season")).count() == 0
    assert not os.path.exists(os.path.join(root, "all"))
    season_dir = os.path.join(root, "season")
    assert not os.path.exists(season_dir) or not [f for f in os.listdir(season_dir) if f.startswith("part_season=")]
