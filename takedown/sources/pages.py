"""Stored site pages: latest fetch per URL and URL classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANKINGS_PATH = "/d1/rankings/dual"
# /season/{season}/team/{team_id}/{team_slug}/profile
ROSTER_PATH = r"^/season/([0-9]+)/team/([0-9]+)/([^/]+)/profile$"
# /wrestler/{wrestler_id}/{wrestler_slug}/profile
PROFILE_PATH = r"^/wrestler/([0-9]+)/([^/]+)/profile$"


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """(page_id) of the latest fetch of every URL, found from the narrow key
    columns only, so page bodies never cross the network to pick them."""
    keys = pages.select("url", "fetched_at", "page_id")
    return keys.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")).select("page_id")


def superseded_ids(pages: DataFrame) -> DataFrame:
    """(page_id) of all fetches but the latest of every URL."""
    return pages.select("page_id").join(latest_fetch_ids(pages), "page_id", "left_anti")


def url_path(url: Column) -> Column:
    return F.coalesce(F.try_parse_url(url, F.lit("PATH")), F.lit(""))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Tag every page with its kind and the keys its URL carries.

    Only the path counts; IDs and season must be plain digits, otherwise the
    path does not match and ``kind`` is null.  ``fetched_ok`` is true when the
    status is 200 and the body is present.
    """
    path = url_path(F.col("url"))
    is_rankings = path == F.lit(RANKINGS_PATH)
    is_roster = path.rlike(ROSTER_PATH)
    is_profile = path.rlike(PROFILE_PATH)
    kind = (
        F.when(is_rankings, "rankings").when(is_roster, "roster").when(is_profile, "profile")
    )

    def roster_piece(i: int) -> Column:
        return F.when(is_roster, F.regexp_extract(path, ROSTER_PATH, i))

    def profile_piece(i: int) -> Column:
        return F.when(is_profile, F.regexp_extract(path, PROFILE_PATH, i))

    return pages.select(
        "page_id",
        "url",
        kind.alias("kind"),
        roster_piece(1).try_cast("int").alias("season"),
        roster_piece(2).try_cast("bigint").alias("team_id"),
        roster_piece(3).alias("team_slug"),
        profile_piece(1).try_cast("bigint").alias("wrestler_id"),
        profile_piece(2).alias("wrestler_slug"),
        ((F.col("status") == 200) & F.col("html").isNotNull()).alias("fetched_ok"),
        *[c for c in pages.columns if c not in ("page_id", "url")],
    )
