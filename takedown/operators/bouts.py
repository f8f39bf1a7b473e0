"""Bouts from collected rows.  A bout between two collected wrestlers is
stored twice, once from each side, and nothing links the two rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takedown.operators.brute_force_sql import PREPARED_MATCHES_SQL

BOUT = ["match_date", "event", "wrestler_id_a", "wrestler_id_b"]


def _both_sides():
    is_a, side = F.col("is_a"), F.col("side")
    return F.max(F.when(is_a, side)).alias("a"), F.max(F.when(~is_a, side)).alias("b")


def _nth_with_nth(sides: DataFrame, *keys: str):
    """Group the nth row of side a with the nth of side b within ``keys``."""
    nth = F.row_number().over(Window.partitionBy(*BOUT, *keys, "is_a").orderBy("side.seq"))
    return sides.withColumn("nth", nth).groupBy(*BOUT, *keys, "nth")


def head_to_head_pairs(prepared: DataFrame) -> DataFrame:
    """One row per bout, with both sides where both were collected.

    Side a is the smaller ID.  Sides share their date, event and pair of IDs;
    several bouts of a pair on one day are matched in ``seq`` order, those
    with agreeing results (W against L, or the same other result) first.
    ``agrees`` is null where one side is missing.  Copies of a row count once.

    All steps after the removal of copies work within one bout's key, so the
    rows are shuffled by it once.
    """
    copied = [c for c in prepared.columns if c not in ("seq", "wrestler", "wrestler_school")]
    rows = prepared.groupBy(*copied).agg(F.min("seq").alias("seq"))
    is_a = F.coalesce(F.col("wrestler_id") <= F.col("opponent_id"), F.col("opponent_id").isNull())
    pairable = F.coalesce(F.col("event").isNotNull() & (F.col("wrestler_id") != F.col("opponent_id")), F.lit(False))
    # The result as side a would have it.
    result_a = F.when(is_a | ~F.col("result").isin("W", "L"), F.col("result")).when(F.col("result") == "W", "L").when(F.col("result") == "L", "W")
    sides = rows.select(
        "match_date", "event",
        F.when(is_a, F.col("wrestler_id")).otherwise(F.col("opponent_id")).alias("wrestler_id_a"),
        F.when(is_a, F.col("opponent_id")).otherwise(F.col("wrestler_id")).alias("wrestler_id_b"),
        is_a.alias("is_a"), result_a.alias("result_a"), "seq", F.struct("seq", "result", "season").alias("side"),
        F.when(~pairable, F.col("seq")).alias("alone"),
    ).repartition(*BOUT)

    # Rows that can have no agreeing partner stay by themselves.
    unmatched = F.coalesce("alone", F.when(F.col("result_a").isNull(), F.col("seq")))
    first = _nth_with_nth(sides.withColumn("unmatched", unmatched), "result_a", "unmatched")
    first = first.agg(*_both_sides(), F.max("alone").alias("alone"))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    # Agreeing pairs pass through the second pairing as side a with b attached.
    left = first.select(
        *BOUT, F.coalesce(F.col("a"), F.col("b")).alias("side"), F.col("a").isNotNull().alias("is_a"),
        F.when(both, F.col("b")).alias("partner"), F.when(both, F.col("a.seq")).otherwise(F.col("alone")).alias("alone"))
    bouts = _nth_with_nth(left, "alone").agg(*_both_sides(), F.max("partner").alias("partner"))
    return bouts.withColumn("b", F.coalesce("partner", "b")).select(
        F.coalesce("a.season", "b.season").alias("season"), *BOUT, F.col("a.seq").alias("seq_a"), F.col("b.seq").alias("seq_b"),
        F.col("a.result").alias("result_a"), F.col("b.result").alias("result_b"),
        F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.col("partner").isNotNull()).alias("agrees"))


HEAD_TO_HEAD_PAIRS_SQL = f"""
WITH s AS (
  SELECT season, match_date, event, result, wrestler_id AS w, opponent_id AS o, min(seq) AS seq FROM ({PREPARED_MATCHES_SQL})
  GROUP BY season, season_label, match_date, event, weight_class, result, result_type, score, opponent, opponent_id,
           opponent_school, wrestler_id),
n AS (SELECT *, row_number() OVER (PARTITION BY match_date, event, w, o, result ORDER BY seq) AS n FROM s),
agreeing AS (
  SELECT a.seq AS seq_a, b.seq AS seq_b FROM n a JOIN n b
    ON a.match_date = b.match_date AND a.event = b.event AND a.w = b.o AND a.o = b.w AND a.w < a.o AND a.n = b.n
   AND b.result = CASE a.result WHEN 'W' THEN 'L' WHEN 'L' THEN 'W' ELSE a.result END),
m AS (
  SELECT *, row_number() OVER (PARTITION BY match_date, event, w, o ORDER BY seq) AS m FROM s
  WHERE seq NOT IN (SELECT seq_a FROM agreeing UNION ALL SELECT seq_b FROM agreeing)),
pairs AS (
  SELECT seq_a, seq_b, true AS agrees FROM agreeing
  UNION ALL
  SELECT a.seq, b.seq, CASE WHEN a.seq IS NOT NULL AND b.seq IS NOT NULL THEN false END
  FROM (FROM m WHERE w <= o) a FULL JOIN (FROM m WHERE w > o) b
    ON a.match_date = b.match_date AND a.event = b.event AND a.w = b.o AND a.o = b.w AND a.m = b.m)
SELECT coalesce(a.season, b.season) AS season, coalesce(a.match_date, b.match_date) AS match_date,
       coalesce(a.event, b.event) AS event, coalesce(a.w, b.o) AS wrestler_id_a, coalesce(a.o, b.w) AS wrestler_id_b,
       seq_a, seq_b, a.result AS result_a, b.result AS result_b, agrees
FROM pairs LEFT JOIN s a ON a.seq = seq_a LEFT JOIN s b ON b.seq = seq_b
"""
