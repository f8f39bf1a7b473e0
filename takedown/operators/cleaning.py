"""Cleaning, auditing and coverage operators over match tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.operators.extract import incomplete
from takedown.schema import MATCH_COLUMNS

# Relative standard deviation for the distinct-count sketches: keeps the
# estimates well inside a 5% error (HyperLogLog++ with 2^14 registers).
APPROX_RSD = 0.01


def dedup_matches(matches: DataFrame) -> DataFrame:
    """One row per group of rows equal on all 13 columns (nulls equal), the
    one with the smallest ``seq``.  Combined map-side, so even a huge group
    of copies is reduced before the shuffle."""
    return matches.groupBy(*MATCH_COLUMNS).agg(F.min("seq").alias("seq")).select("seq", *MATCH_COLUMNS)


def drop_incomplete(matches: DataFrame) -> DataFrame:
    """Rows with no null or exactly-empty field among the 13 columns."""
    return matches.where(~incomplete(matches))


def union_matches(*tables: DataFrame) -> DataFrame:
    """Bag union by column name of match tables (extra columns dropped)."""
    cols = ["seq"] + MATCH_COLUMNS
    return reduce(lambda a, b: a.unionByName(b), [t.select(*cols) for t in tables])


def count_duplicates(matches: DataFrame) -> DataFrame:
    """(duplicate_rows, groups): total size and number of groups of two or
    more rows equal on all 13 columns."""
    groups = matches.groupBy(*MATCH_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).cast("bigint").alias("groups"),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """(position, column_name, data_type, non_null, row_count) per column,
    from a single aggregation pass."""
    counts = table.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(table.columns)]
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("row_count"),
        )
        for i, (name, dtype) in enumerate(table.dtypes)
    ]
    return counts.select(F.inline(F.array(*entries)))


def approx_column_distincts(table: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """(position, column_name, non_null, approx_distinct) per column."""
    aggs = []
    for i, c in enumerate(table.columns):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"_ad{i}"))
    counts = table.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col(f"_ad{i}").cast("bigint").alias("approx_distinct"),
        )
        for i, c in enumerate(table.columns)
    ]
    return counts.select(F.inline(F.array(*entries)))


def _level() -> F.Column:
    return F.when(F.grouping_id() == 0, "team_season").when(F.grouping_id() == 1, "season").otherwise("all")


def coverage_counts(matches: DataFrame) -> DataFrame:
    """Matches and distinct wrestlers per team-season, per season and
    overall (``rollup``), repeats counted as rows."""
    return matches.rollup("season", "wrestler_school").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("wrestler_id").alias("wrestlers"),
        _level().alias("level"),
    ).select("level", "season", "wrestler_school", "matches", "wrestlers")


def approx_coverage_counts(matches: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """:func:`coverage_counts` with HyperLogLog++ wrestler estimates: one
    pass, no distinct shuffle, fixed memory per group."""
    return matches.rollup("season", "wrestler_school").agg(
        F.count(F.lit(1)).alias("matches"),
        F.approx_count_distinct("wrestler_id", rsd).cast("bigint").alias("wrestlers"),
        _level().alias("level"),
    ).select("level", "season", "wrestler_school", "matches", "wrestlers")
