"""Operators over the raw page records of
:func:`takedown.sources.html_extract.extract_page_records`.

Parsing happens once per page; every operator here is a filter, projection
or aggregation of those records with Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takedown.functions.text import (
    clean_opponent_name,
    clean_roster_name,
    clean_school_name,
    school_from_slug,
    season_text_from_heading,
    team_keys,
    to_long_or_null,
    wrestler_link_keys,
)
from takedown.schema import MATCH_COLUMNS

# ---------------------------------------------------------------- rankings


def team_link_keys(records: DataFrame) -> DataFrame:
    """Team profile links on rankings pages with their parsed keys
    (page_id, row_pos, href, team_id, team_slug); team_id is null when not an
    integer."""
    links = records.where(
        (F.col("record") == "team_link") & F.col("href").startswith("/team/") & F.col("href").contains("/profile")
    )
    team_id, team_slug = team_keys(F.col("href"))
    return links.select("page_id", "row_pos", "href", team_id.alias("team_id"), team_slug.alias("team_slug"))


def team_keys_table(records: DataFrame) -> DataFrame:
    """(href, team_id, team_slug) per distinct team profile href."""
    return team_link_keys(records).select("href", "team_id", "team_slug").distinct()


def extract_teams(records: DataFrame) -> DataFrame:
    """(team_id, team_slug): distinct teams linked from rankings pages."""
    return team_link_keys(records).where(F.col("team_id").isNotNull()).select("team_id", "team_slug").distinct()


# ----------------------------------------------------------------- rosters


def roster_links(records: DataFrame) -> DataFrame:
    """Roster rows with a name link (before ID parsing)."""
    return records.where(
        (F.col("record") == "roster_row") & (F.col("n_td") >= 2) & F.col("href").isNotNull()
    )


def roster_keys(records: DataFrame) -> DataFrame:
    """(href, wrestler_id, wrestler_slug) per distinct roster name href."""
    wid, slug = wrestler_link_keys(F.col("href"))
    return roster_links(records).select("href").distinct().select(
        "href", wid.alias("wrestler_id"), slug.alias("wrestler_slug")
    )


def clean_roster_names(records: DataFrame) -> DataFrame:
    """(raw_text, wrestler) per distinct roster link text."""
    return roster_links(records).select(F.col("link_text").alias("raw_text")).distinct().select(
        "raw_text", clean_roster_name(F.col("raw_text")).alias("wrestler")
    )


def extract_rosters(records: DataFrame) -> DataFrame:
    """Roster entries: (page_id, row_pos, season, team_id, team_slug,
    wrestler_id, wrestler, wrestler_slug); rows whose ID does not parse are
    left to :func:`split_rejects`."""
    wid, slug = wrestler_link_keys(F.col("href"))
    return (
        roster_links(records)
        .select(
            "page_id",
            "row_pos",
            "season",
            "team_id",
            "team_slug",
            wid.alias("wrestler_id"),
            clean_roster_name(F.col("link_text")).alias("wrestler"),
            slug.alias("wrestler_slug"),
        )
        .where(F.col("wrestler_id").isNotNull())
    )


def roster_sizes(records: DataFrame) -> DataFrame:
    """(season, team_id, team_slug, wrestlers) per parsed roster page."""
    wid, _ = wrestler_link_keys(F.col("href"))
    entry = (F.col("record") == "roster_row") & (F.col("n_td") >= 2) & F.col("href").isNotNull() & wid.isNotNull()
    return (
        records.where(F.col("kind") == "roster")
        .groupBy("page_id", "season", "team_id", "team_slug")
        .agg(F.count(F.when(entry, F.lit(1))).alias("wrestlers"))
        .select("season", "team_id", "team_slug", "wrestlers")
    )


# ---------------------------------------------------------------- profiles


def extract_match_cells(records: DataFrame) -> DataFrame:
    """Nine-cell match rows: (page_id, row_pos, wrestler_id, heading, href,
    link_text, cells)."""
    return records.where(F.col("record") == "match_row").select(
        "page_id", "row_pos", "wrestler_id", "heading", "href", "link_text", "cells"
    )


def season_from_heading(cells: DataFrame) -> DataFrame:
    """(heading, season_text, season) per distinct heading."""
    text = season_text_from_heading(F.col("heading"))
    return cells.select("heading").distinct().select(
        "heading", text.alias("season_text"), to_long_or_null(text).try_cast("int").alias("season")
    )


def opponent_keys(cells: DataFrame) -> DataFrame:
    """(href, opponent_id) per distinct non-null opponent href."""
    wid, _ = wrestler_link_keys(F.col("href"))
    return cells.where(F.col("href").isNotNull()).select("href").distinct().select("href", wid.alias("opponent_id"))


def clean_opponent_names(cells: DataFrame) -> DataFrame:
    """(raw_text, opponent) per distinct opponent link text."""
    return (
        cells.where(F.col("link_text").isNotNull())
        .select(F.col("link_text").alias("raw_text"))
        .distinct()
        .select("raw_text", clean_opponent_name(F.col("raw_text")).alias("opponent"))
    )


def clean_school_names(cells: DataFrame) -> DataFrame:
    """(raw_text, opponent_school) per distinct school cell."""
    return (
        cells.select(F.get("cells", 2).alias("raw_text"))
        .where(F.col("raw_text").isNotNull())
        .distinct()
        .select("raw_text", clean_school_name(F.col("raw_text")).alias("opponent_school"))
    )


def _opponent_id():
    wid, _ = wrestler_link_keys(F.col("href"))
    return wid


def project_match_record(cells: DataFrame) -> DataFrame:
    """Named match fields from the raw cells, with cleaned opponent name, ID
    and school; rows whose opponent ID does not parse are left out."""
    def c(i):
        return F.get("cells", i)

    return (
        cells.where(F.col("href").isNotNull())
        .select(
            "page_id",
            "row_pos",
            "wrestler_id",
            season_text_from_heading(F.col("heading")).alias("season_text"),
            c(3).alias("date_text"),
            c(4).alias("event"),
            c(5).alias("weight_class"),
            c(6).alias("result"),
            c(7).alias("result_type"),
            c(8).alias("score"),
            clean_opponent_name(F.col("link_text")).alias("opponent"),
            _opponent_id().alias("opponent_id"),
            clean_school_name(c(2)).alias("opponent_school"),
        )
        .where(F.col("opponent_id").isNotNull())
    )


def filter_season(projected: DataFrame, season: int) -> DataFrame:
    """Rows whose heading season text equals the decimal text of ``season``."""
    return projected.where(F.col("season_text") == F.lit(str(int(season))))


# ------------------------------------------------------- roster x profiles


def roster_matches(active: DataFrame, rosters: DataFrame, projected: DataFrame) -> DataFrame:
    """Each active team-season's roster joined to its wrestlers' profile rows
    of that season, tagged with roster name and school.

    Joins are on IDs only: (team_id, season) to the roster, then
    (wrestler_id, season text) to the profile rows.  Names never join.
    """
    listed = active.select("team_id", "season", F.col("team_slug").alias("active_slug")).join(
        rosters.select("team_id", "season", "team_slug", "wrestler_id", "wrestler"), ["team_id", "season"]
    )
    rows = projected.withColumnRenamed("wrestler_id", "pid_wrestler")
    joined = listed.join(
        rows,
        (listed["wrestler_id"] == rows["pid_wrestler"]) & (listed["season"].cast("string") == rows["season_text"]),
    )
    return joined.select(
        "team_id",
        "page_id",
        "row_pos",
        "season",
        "date_text",
        "event",
        "weight_class",
        "result",
        "result_type",
        "score",
        "opponent",
        "opponent_id",
        "opponent_school",
        "wrestler",
        "wrestler_id",
        school_from_slug(F.col("team_slug")).alias("wrestler_school"),
    )


def incomplete(df: DataFrame, columns=MATCH_COLUMNS):
    """True when any of ``columns`` is null or exactly ''."""
    cond = F.lit(False)
    for name in columns:
        col = F.col(name)
        if dict(df.dtypes)[name] == "string":
            cond = cond | col.isNull() | (col == F.lit(""))
        else:
            cond = cond | col.isNull()
    return cond


def collect_matches(per_team: DataFrame) -> DataFrame:
    """Deduplicate roster matches per wrestler, season and team, drop rows
    with a blank field, and key them.

    The kept copy of repeated rows is the one earliest on its page.  ``seq``
    is page_id * 2**24 plus the row's rank on its page by (row, team), so it
    is unique and keeps page order.  Returns the 14-column match table plus
    (page_id, row_pos, dropped) so the rejects can be reported.
    """
    key = ["team_id"] + MATCH_COLUMNS
    first = per_team.groupBy(*key).agg(F.min(F.struct("page_id", "row_pos")).alias("at"))
    first = first.select(*key, "at.page_id", "at.row_pos")
    page_rank = F.row_number().over(Window.partitionBy("page_id").orderBy("row_pos", "team_id")) - 1
    keyed = first.withColumn("seq", (F.col("page_id") * F.lit(1 << 24) + page_rank).cast("bigint"))
    return keyed.withColumn("dropped", incomplete(keyed))


def pages_with_content(records: DataFrame) -> DataFrame:
    """(page_id) of roster pages with a roster table and of profile pages
    with a season block."""
    found = F.col("record").isin("roster_table", "season_blocks") & (F.col("n_td") == 1)
    return records.where(found).select("page_id")


def split_rejects(pages_in_use: DataFrame, records: DataFrame, collected: DataFrame | None = None) -> DataFrame:
    """(page_id, row_pos, reason) for every page or row extraction could not
    use; one row per item with the first matching reason.

    Match rows count only in seasons in which a roster lists the wrestler."""
    failed = pages_in_use.where(~F.col("fetched_ok")).select(
        "page_id", F.lit(None).cast("int").alias("row_pos"), F.lit("fetch_failed").alias("reason"), F.lit(1).alias("rank")
    )
    no_table = records.where((F.col("record") == "roster_table") & (F.col("n_td") == 0)).select(
        "page_id", F.lit(None).cast("int").alias("row_pos"), F.lit("no_table").alias("reason"), F.lit(2).alias("rank")
    )
    one_cell = records.where((F.col("record") == "roster_row") & (F.col("n_td") == 1)).select(
        "page_id", "row_pos", F.lit("one_cell").alias("reason"), F.lit(3).alias("rank")
    )
    roster_wid, _ = wrestler_link_keys(F.col("href"))
    bad_roster = roster_links(records).where(roster_wid.isNull()).select(
        "page_id", "row_pos", F.lit("bad_id").alias("reason"), F.lit(4).alias("rank")
    )
    bad_team = team_link_keys(records).where(F.col("team_id").isNull()).select(
        "page_id", "row_pos", F.lit("bad_id").alias("reason"), F.lit(4).alias("rank")
    )
    listed = extract_rosters(records).select("wrestler_id", F.col("season").cast("string").alias("season_text")).distinct()
    match_rows = records.where(F.col("record") == "match_row").withColumn("season_text", season_text_from_heading(F.col("heading")))
    match_rows = match_rows.join(listed, ["wrestler_id", "season_text"], "left_semi")
    bad_match = match_rows.where(F.col("href").isNotNull() & _opponent_id().isNull()).select(
        "page_id", "row_pos", F.lit("bad_id").alias("reason"), F.lit(4).alias("rank")
    )
    no_link = match_rows.where(F.col("href").isNull()).select(
        "page_id", "row_pos", F.lit("no_link").alias("reason"), F.lit(5).alias("rank")
    )
    parts = [failed, no_table, one_cell, bad_roster, bad_team, bad_match, no_link]
    if collected is not None:
        parts.append(
            collected.where("dropped").select(
                "page_id", "row_pos", F.lit("blank_field").alias("reason"), F.lit(6).alias("rank")
            )
        )
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    return (
        allr.groupBy("page_id", "row_pos")
        .agg(F.min_by("reason", "rank").alias("reason"))
        .select("page_id", "row_pos", "reason")
    )
