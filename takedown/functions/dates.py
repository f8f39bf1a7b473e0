"""Season-relative dates.

A match row carries its season as the end year (2024 for 2023/24) and its
date as month/day text.  The date is first read in the season's end year and
then, for autumn and early-winter months, moved to the year before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from takedown.schema import ROLLOVER_MONTH

# month '/' day, one or two ASCII digits each, nothing else.
MONTH_DAY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}$"


def parse_season_date(season: Column, date_text: Column) -> Column:
    """The date with year ``season`` and month/day from ``date_text``.

    Null when the text is not month/day or the day does not exist in that
    year (02/29 outside leap years); never raises under ANSI mode.
    """
    text = F.concat_ws("/", season.cast("string"), date_text)
    return F.when(date_text.rlike(MONTH_DAY_PATTERN), F.try_to_date(text, "yyyy/M/d"))


def roll_season_year(season_date: Column, rollover_month: int = ROLLOVER_MONTH) -> Column:
    """Move months ``rollover_month``..12 to the year before; keep the rest."""
    return F.when(F.month(season_date) >= rollover_month, F.add_months(season_date, -12)).otherwise(season_date)


def resolve_match_date(season: Column, date_text: Column, rollover_month: int = ROLLOVER_MONTH) -> Column:
    return roll_season_year(parse_season_date(season, date_text), rollover_month)


def season_label(season: Column) -> Column:
    """2024 -> '2023/2024'."""
    return F.concat((season - 1).cast("string"), F.lit("/"), season.cast("string"))
