"""Preparation of collected match rows: real dates, season labels and
chronological order, plus the history views the form report is built on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takedown.functions.dates import parse_season_date, resolve_match_date, roll_season_year, season_label
from takedown.schema import PREPARED_COLUMNS, ROLLOVER_MONTH
from takedown.session import staged

CHRONOLOGICAL = ["match_date", "wrestler_id", "seq"]


def season_dates(matches: DataFrame) -> DataFrame:
    """(seq, season_date): the month/day read in the season's end year."""
    return matches.select("seq", parse_season_date(F.col("season"), F.col("date_text")).alias("season_date"))


def rolled_dates(matches: DataFrame, rollover_month: int = ROLLOVER_MONTH) -> DataFrame:
    """(seq, match_date): season dates with autumn months moved a year back."""
    d = parse_season_date(F.col("season"), F.col("date_text"))
    return matches.select("seq", roll_season_year(d, rollover_month).alias("match_date"))


def season_labels(matches: DataFrame) -> DataFrame:
    """(season, season_label) for every distinct season."""
    return matches.select("season").distinct().select("season", season_label(F.col("season")).alias("season_label"))


def resolve_dates(matches: DataFrame, rollover_month: int = ROLLOVER_MONTH) -> DataFrame:
    """Matches whose date resolves, with ``match_date`` and ``season_label``.

    Unordered: downstream windows sort within their own partitions, so the
    global sort of :func:`prepare_matches` is only paid when a caller needs
    ordered output.
    """
    with_date = matches.withColumn(
        "match_date", resolve_match_date(F.col("season"), F.col("date_text"), rollover_month)
    ).withColumn("season_label", season_label(F.col("season")))
    return with_date.where(F.col("match_date").isNotNull()).select(*PREPARED_COLUMNS)


def prepare_matches(matches: DataFrame, rollover_month: int = ROLLOVER_MONTH) -> DataFrame:
    """Resolved matches ordered by match_date, wrestler_id, seq."""
    return sort_chronological(resolve_dates(matches, rollover_month))


def date_rejects(matches: DataFrame, rollover_month: int = ROLLOVER_MONTH) -> DataFrame:
    """(seq, reason) for rows whose date does not resolve."""
    d = resolve_match_date(F.col("season"), F.col("date_text"), rollover_month)
    reason = F.when(F.col("date_text").isNull(), "missing_date").otherwise("bad_date")
    return matches.where(d.isNull()).select("seq", reason.alias("reason"))


def sort_chronological(prepared: DataFrame) -> DataFrame:
    """Range-partitioned global sort by date, wrestler and collection order."""
    return prepared.orderBy(*CHRONOLOGICAL)


def row_index(prepared: DataFrame) -> DataFrame:
    """(seq, row_index): dense 0-based chronological position.

    Rows are dealt to ranges of similar size in chronological order, so a busy
    date spreads over several tasks.  A row's position is its place within
    its range plus the sizes of the ranges before, of which there are as many
    as shuffle partitions.  The ranges are written once, because another run
    could draw them elsewhere.
    """
    ranges = prepared.select(*CHRONOLOGICAL).repartitionByRange(*CHRONOLOGICAL)
    rows = staged(ranges.withColumn("range", F.spark_partition_id()), "row-ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*CHRONOLOGICAL)) - 1
    return rows.withColumn("place", place).join(offsets, "range").select("seq", (F.col("offset") + F.col("place")).alias("row_index"))


def filter_wrestler(prepared: DataFrame, name: str | None = None, wrestler_id: int | None = None) -> DataFrame:
    """Rows of one wrestler by exact name or by ID (exactly one is given)."""
    if (name is None) == (wrestler_id is None):
        raise ValueError("give exactly one of name or wrestler_id")
    cond = F.col("wrestler") == F.lit(name) if name is not None else F.col("wrestler_id") == F.lit(wrestler_id)
    return prepared.where(cond)


def latest_match_anchor(prepared: DataFrame) -> DataFrame:
    """Per wrestler name: the ID on its first chronological row and its last
    match date, the cut-off the form report uses."""
    return prepared.groupBy("wrestler").agg(
        F.min_by("wrestler_id", F.struct("match_date", "wrestler_id", "seq")).alias("wrestler_id"),
        F.max("match_date").alias("cutoff_date"),
    )


def with_cutoff(prepared: DataFrame) -> DataFrame:
    """Adds ``cutoff_date``: the wrestler's latest match date."""
    cutoffs = prepared.groupBy("wrestler_id").agg(F.max("match_date").alias("cutoff_date"))
    return prepared.join(cutoffs, "wrestler_id")


def history_before(prepared: DataFrame) -> DataFrame:
    """Rows dated strictly before the wrestler's latest match day (the
    cut-off comes from an aggregation, so no task holds a whole career)."""
    return (
        with_cutoff(prepared)
        .where(F.col("match_date") < F.col("cutoff_date"))
        .select(*PREPARED_COLUMNS, "cutoff_date")
    )


def last_n_matches(history: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest history rows per wrestler; ``recent_pos`` 1 = latest.

    Rows are counted per (wrestler, day) first; a window over those day
    counts finds the days that can hold one of the last ``n`` rows, and
    only those days' rows are ranked."""
    if n < 1:
        raise ValueError("n must be at least 1")
    per_day = history.groupBy("wrestler_id", "match_date").agg(F.count(F.lit(1)).alias("c"))
    newest_first = Window.partitionBy("wrestler_id").orderBy(F.col("match_date").desc())
    later = F.coalesce(F.sum("c").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = per_day.select("wrestler_id", "match_date", later.alias("later")).where(F.col("later") < n)
    within = Window.partitionBy("wrestler_id", "match_date").orderBy(F.col("seq").desc())
    return (
        history.join(days, ["wrestler_id", "match_date"])
        .withColumn("recent_pos", (F.col("later") + F.row_number().over(within)).cast("int"))
        .where(F.col("recent_pos") <= n)
        .select(*history.columns, "recent_pos")
    )


def result_type_counts(history: DataFrame) -> DataFrame:
    """(wrestler_id, result_type, matches) over non-null result types."""
    return (
        history.where(F.col("result_type").isNotNull())
        .groupBy("wrestler_id", "result_type")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
