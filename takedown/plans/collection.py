"""The collection run over stored pages: pages -> teams -> active seasons
-> rosters -> clean 13-column match table, with a reject table.

Every page is parsed once (Python workers over Arrow); all joins are on
IDs and run as ordinary Spark joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.operators.catalog import active_team_seasons, add_former_teams, team_season_grid
from takedown.operators.extract import (
    collect_matches,
    extract_match_cells,
    extract_rosters,
    extract_teams,
    project_match_record,
    roster_matches,
    split_rejects,
)
from takedown.schema import FIRST_SEASON, LAST_SEASON, MATCH_COLUMNS
from takedown.session import staged
from takedown.sources.html_extract import extract_page_records
from takedown.sources.pages import classify_pages, latest_fetch_ids, superseded_ids


@dataclass
class Collection:
    matches: DataFrame
    rejects: DataFrame
    active: DataFrame
    rosters: DataFrame


def pages_in_use(site_pages: DataFrame) -> DataFrame:
    """Latest fetch per URL, classified (without the page body)."""
    bodyless = site_pages.withColumn("html", F.when(F.col("html").isNotNull(), F.lit("")))
    pages = classify_pages(bodyless)
    return pages.join(latest_fetch_ids(site_pages), "page_id", "left_semi").drop("html")


def records_in_use(site_pages: DataFrame, *kinds: str) -> tuple[DataFrame, DataFrame]:
    """(pages in use, their parsed records), of all kinds of pages unless
    some are named."""
    superseded = staged(superseded_ids(site_pages), "superseded")
    return pages_in_use(site_pages), extract_page_records(classify_pages(site_pages), *([kinds] if kinds else []), superseded=superseded)


def active_from_records(records: DataFrame, former_teams: DataFrame, team_activity: DataFrame,
                        first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON) -> DataFrame:
    teams = add_former_teams(extract_teams(records), former_teams)
    return active_team_seasons(team_season_grid(teams, first_season, last_season), team_activity)


def collect_from_records(pages: DataFrame, records: DataFrame, former_teams: DataFrame, team_activity: DataFrame,
                         first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON) -> Collection:
    """The match and reject tables from parsed records of the pages in use."""
    active = active_from_records(records, former_teams, team_activity, first_season, last_season)
    rosters = extract_rosters(records)
    projected = project_match_record(extract_match_cells(records))
    collected = collect_matches(roster_matches(active, rosters, projected))
    matches = collected.where(~F.col("dropped")).select("seq", *MATCH_COLUMNS)
    rejects = split_rejects(pages, records, collected)
    return Collection(matches, rejects, active, rosters)


def build_match_table(site_pages: DataFrame, former_teams: DataFrame, team_activity: DataFrame,
                      first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON) -> Collection:
    """The full collection run over a table of stored pages.

    Callers that use more than one output should persist ``records``-level
    work by writing the match table first (see :mod:`takedown.jobs`).
    """
    pages, records = records_in_use(site_pages)
    return collect_from_records(pages, records, former_teams, team_activity, first_season, last_season)
