"""Text cleaning and URL key parsing as Spark column expressions.

Every pattern starts with ``(?U)`` so that ``\\s`` and ``\\d`` follow Unicode
rules (no-break spaces are whitespace), and with ``(?d)`` where ``.`` must
stop only at ``\\n``.  ``regexp_extract`` returns '' on no match, so callers
test with ``rlike`` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Remove outer whitespace, including no-break and other Unicode spaces.

    Spark's ``trim`` removes only the ASCII space.
    """
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


# '#<rank> <last part without commas>, <first part>' on a roster.
_RANKED_ROSTER_NAME = r"(?U)^#[0-9]+\s+([^,]+),\s*(.+)"


def clean_roster_name(raw_text: Column) -> Column:
    """'#3 Doe, Sam' -> 'Sam Doe'; unranked or comma-less text stays as is."""
    t = strip(raw_text)
    last = strip(F.regexp_extract(t, _RANKED_ROSTER_NAME, 1))
    first = strip(F.regexp_extract(t, _RANKED_ROSTER_NAME, 2))
    return F.when(t.rlike(_RANKED_ROSTER_NAME), F.concat(first, F.lit(" "), last)).otherwise(t)


def clean_opponent_name(raw_text: Column) -> Column:
    """Drop a leading '#<rank>' and swap around the first comma.

    '#12 Doe, Jr., Sam' -> 'Jr., Sam Doe'; '#12Doe' -> 'Doe'.
    """
    no_rank = F.regexp_replace(strip(raw_text), r"(?U)^#[0-9]+\s*", "")
    parts = F.split(no_rank, ",", 2)
    swapped = F.concat(strip(F.get(parts, 1)), F.lit(" "), strip(F.get(parts, 0)))
    return F.when(no_rank.contains(","), swapped).otherwise(no_rank)


def clean_school_name(raw_text: Column) -> Column:
    """Remove every '(...)' group (shortest, within a line) and every
    '#<rank>' with the whitespace after it, then strip.  Inner double spaces
    stay: '#12 North (NY) Tech (10-2)' -> 'North  Tech'."""
    return strip(F.regexp_replace(strip(raw_text), r"(?U)(?d)\(.*?\)|#[0-9]+\s*", ""))


def season_text_from_heading(heading: Column) -> Column:
    """'2024 Season' -> '2024': the stripped heading up to its first space."""
    return F.substring_index(strip(heading), " ", 1)


def school_from_slug(slug: Column) -> Column:
    """'nc-state' -> 'Nc State': hyphens to spaces, then each word title-cased."""
    return F.initcap(F.replace(slug, F.lit("-"), F.lit(" ")))


def _piece(parts: Column, index: int) -> Column:
    return F.get(parts, index)


def to_long_or_null(text: Column) -> Column:
    """The text as a bigint when it is a plain decimal integer, else null."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def team_keys(href: Column) -> tuple[Column, Column]:
    """'/team/7/north-tech/profile' -> (7, 'north-tech'): pieces 2 and 3 of the
    unstripped href split on '/'."""
    parts = F.split(href, "/")
    return to_long_or_null(_piece(parts, 2)), _piece(parts, 3)


def wrestler_link_keys(href: Column) -> tuple[Column, Column]:
    """Wrestler ID and slug from a wrestler link, in both link forms.

    Outer slashes are stripped before splitting; past-season links
    ('/season/2020/wrestler/41/doe-sam/profile') hold the keys in pieces 3
    and 4, current links ('/wrestler/41/doe-sam/profile') in pieces 1 and 2.
    """
    parts = F.split(F.btrim(href, F.lit("/")), "/")
    past = F.array_contains(parts, "season")
    wid = F.when(past, _piece(parts, 3)).otherwise(_piece(parts, 1))
    slug = F.when(past, _piece(parts, 4)).otherwise(_piece(parts, 2))
    return to_long_or_null(wid), slug
