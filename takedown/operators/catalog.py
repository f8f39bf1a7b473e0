"""Team catalog: teams from the rankings, former programmes, the activity
calendar, the team-season work list and the list of pages to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.functions.text import school_from_slug
from takedown.schema import FIRST_SEASON, LAST_SEASON

DEFAULT_BASE_URL = "https://stats.matroom.test"


def add_former_teams(teams: DataFrame, former_teams: DataFrame) -> DataFrame:
    """Bag union of current and former teams; no second deduplication."""
    return teams.select("team_id", "team_slug").unionByName(former_teams.select("team_id", "team_slug"))


def team_season_grid(teams: DataFrame, first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON) -> DataFrame:
    """Every team row paired with every season in [first, last].

    Generated per row with ``explode(sequence(...))``: no join, no shuffle.
    """
    return teams.select(
        "team_id", "team_slug", F.explode(F.sequence(F.lit(first_season), F.lit(last_season))).alias("season")
    )


def active_team_seasons(grid: DataFrame, team_activity: DataFrame) -> DataFrame:
    """Drop team-seasons outside a listed programme's active range.

    Unlisted teams keep every season; repeated grid rows stay repeated.  The
    calendar has one row per listed programme and is joined on its slug;
    Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles otherwise.
    """
    cal = team_activity.select("team_slug", "first_season", "last_season")
    inactive = (F.col("g.team_slug") == F.col("c.team_slug")) & ~F.col("g.season").between(
        F.col("c.first_season"), F.col("c.last_season")
    )
    return grid.alias("g").join(cal.alias("c"), inactive, "left_anti").select("team_id", "team_slug", "season")


def school_names(slugs: DataFrame) -> DataFrame:
    """(team_slug, wrestler_school) for every distinct slug."""
    return slugs.select("team_slug").distinct().select("team_slug", school_from_slug(F.col("team_slug")).alias("wrestler_school"))


def build_fetch_list(active: DataFrame, rosters: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """(url, kind): one roster URL per active team-season and one profile URL
    per rostered wrestler, each URL once."""
    base = base_url.rstrip("/")
    roster_urls = active.select(
        F.concat(F.lit(f"{base}/season/"), "season", F.lit("/team/"), "team_id", F.lit("/"), "team_slug", F.lit("/profile")).alias("url"),
        F.lit("roster").alias("kind"),
    )
    profile_urls = rosters.select(
        F.concat(F.lit(f"{base}/wrestler/"), "wrestler_id", F.lit("/"), "wrestler_slug", F.lit("/profile")).alias("url"),
        F.lit("profile").alias("kind"),
    )
    return roster_urls.unionByName(profile_urls).groupBy("url").agg(F.min("kind").alias("kind"))


def refetch_list(wanted: DataFrame, pages: DataFrame, with_content: DataFrame) -> DataFrame:
    """(url, kind, reason, fetches, last_fetched_at) of the wanted pages that
    still have to be fetched.

    The latest fetch of a URL decides; earlier ones do not help.
    ``with_content`` lists the ``page_id`` of pages that hold what their kind
    should hold, unlike a login page stored in their place.
    """
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    fetched = pages.groupBy("url").agg(
        F.count("*").alias("fetches"), F.max(F.struct("fetched_at", "page_id", F.coalesce(ok, F.lit(False)).alias("ok"))).alias("latest"))
    latest = wanted.join(fetched, "url", "left").withColumn("page_id", F.col("latest.page_id"))
    latest = latest.join(with_content.select("page_id", F.lit(True).alias("filled")).distinct(), "page_id", "left")
    reason = F.when(F.col("latest").isNull(), "never_fetched").when(~F.col("latest.ok"), "fetch_failed").when(
        F.col("filled").isNull(), "no_content")
    return latest.withColumn("reason", reason).where("reason is not null").select(
        "url", "kind", "reason", F.coalesce("fetches", F.lit(0)).alias("fetches"), F.col("latest.fetched_at").alias("last_fetched_at"))
