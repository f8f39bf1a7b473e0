"""Match tables as headered CSV: whole, per season, or per team-season.

The layout keeps the original 13 column titles, quotes with '"', keeps
leading and trailing spaces, writes nulls as empty fields and empty strings
as '""', so a read with :data:`takedown.schema.CSV_SCHEMA` gives back the
same rows.  Partitioned exports write one folder per unit and replace only
the units written (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown.schema import CSV_HEADERS, CSV_SCHEMA, MATCH_COLUMNS
from takedown.sources.csv_ranges import read_quoted_csv

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# An unquoted empty field is null and a quoted one ("") is the empty string.
# The parser reports an unquoted empty field as ``nullValue``, so reading uses
# a marker no real field holds; with the default '' both would become null.
NULL_MARKER = "\u0000null\u0000"

FIELD_OPTIONS = {
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

# Partition folders use copies of the keys, so the files keep all 13 columns.
PART_SEASON = "part_season"
PART_SCHOOL = "part_school"


def in_unit_order(matches: DataFrame) -> DataFrame:
    """Rows in ranges of season, school and ``seq``: one order that keeps the
    units of both partitioned layouts together.  Small units stay whole in one
    writer task (one file each), while a unit holding a large share of the rows
    is split across several tasks."""
    return matches.repartitionByRange("season", "wrestler_school", "seq")


def _headed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(h) for c, h in zip(MATCH_COLUMNS, CSV_HEADERS)])


def write_all_csv(matches: DataFrame, path: str) -> DataFrame:
    """One headered data set of every row; returns (rows) for one unit.

    An empty input writes nothing (not even a header-only file)."""
    counts = matches.agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0)
    if matches.isEmpty():
        return counts
    matches.select(*MATCH_COLUMNS).transform(_headed).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return counts


def write_season_csv(matches: DataFrame, path: str, ordered: bool = False) -> DataFrame:
    """One folder per season; returns (season, rows) per written season.

    ``ordered`` rows already lie in unit order and are written as they are."""
    out = (
        (matches if ordered else in_unit_order(matches))
        .select(*MATCH_COLUMNS)
        .transform(_headed)
        .withColumn(PART_SEASON, F.col("Season"))
    )
    (
        out
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy(PART_SEASON)
        .csv(path)
    )
    return matches.groupBy("season").agg(F.count(F.lit(1)).alias("rows"))


def write_team_season_csv(matches: DataFrame, path: str, ordered: bool = False) -> DataFrame:
    """One folder per (wrestler_school, season); returns the row counts."""
    out = (
        (matches if ordered else in_unit_order(matches))
        .select(*MATCH_COLUMNS)
        .transform(_headed)
        .withColumn(PART_SCHOOL, F.col("Wrestler School"))
        .withColumn(PART_SEASON, F.col("Season"))
    )
    (
        out
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy(PART_SCHOOL, PART_SEASON)
        .csv(path)
    )
    return matches.groupBy("wrestler_school", "season").agg(F.count(F.lit(1)).alias("rows"))


def read_matches_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered match CSV -> 14-column match table with a unique ``seq``.

    ``seq`` is assigned once and stored below the shared folder with the rows, so
    every later use (including self-joins) sees the same keys.
    """
    rows = read_quoted_csv(spark, path, CSV_SCHEMA, FIELD_OPTIONS)
    return rows.select("seq", *[F.col(f"`{h}`").alias(c) for c, h in zip(MATCH_COLUMNS, CSV_HEADERS)])
