"""Overviews of the match table: schools by season, and all wrestlers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from takedown.functions.text import clean_opponent_name
from takedown.operators.brute_force_sql import DEDUP_MATCHES_SQL
from takedown.schema import BONUS_TYPES


def team_season_trends(matches: DataFrame) -> DataFrame:
    """Record, rank and change since the previous season of every school.

    ``matches`` holds no copies.  Rows are first reduced to one per (school,
    season, wrestler); what follows works on those and on one row per
    (school, season).
    """
    count = lambda condition: F.count(F.when(condition, 1))
    members = matches.groupBy("wrestler_school", "wrestler_id", "season").agg(
        F.count("*").alias("matches"), count(F.col("result") == "W").alias("wins"), count(F.col("result") == "L").alias("losses"),
        count(F.col("result_type").isin(*BONUS_TYPES)).alias("bonus"))
    before = F.lag("season").over(Window.partitionBy("wrestler_school", "wrestler_id").orderBy("season"))
    totals = [F.sum(c).alias(c) for c in ("matches", "wins", "losses", "bonus")]
    # How many wrestlers of a season were last there in which earlier season.
    groups = members.withColumn("before", before).groupBy("wrestler_school", "season", "before").agg(*totals, F.count("wrestler_id").alias("wrestlers"))
    since = F.map_from_entries(F.collect_list(F.when(F.col("before").isNotNull(), F.struct("before", "wrestlers"))))
    seasons = groups.groupBy("wrestler_school", "season").agg(*totals, F.sum("wrestlers").alias("wrestlers"), since.alias("since"))
    seasons = seasons.withColumn("win_rate", F.col("wins") / F.col("matches"))
    in_order = Window.partitionBy("wrestler_school").orderBy("season")
    seasons = seasons.withColumns({
        "returning_wrestlers": F.coalesce(F.try_element_at("since", F.lag("season").over(in_order)), F.lit(0)).cast("bigint"),
        "win_rate_change": F.col("win_rate") - F.lag("win_rate").over(in_order),
        "season_rank": F.rank().over(Window.partitionBy("season").orderBy(F.desc("win_rate"))).cast("bigint")})
    return seasons.select(
        "wrestler_school", "season", "matches", "wrestlers", "returning_wrestlers", "wins", "losses", "win_rate",
        (F.col("bonus") / F.col("matches")).alias("bonus_rate"), "season_rank", "win_rate_change")


TEAM_SEASON_TRENDS_SQL = f"""
WITH d AS ({DEDUP_MATCHES_SQL}),
t AS (SELECT wrestler_school, season, count(*) AS matches, count(DISTINCT wrestler_id) AS wrestlers,
        count(*) FILTER (WHERE result = 'W') AS wins, count(*) FILTER (WHERE result = 'L') AS losses,
        count(*) FILTER (WHERE result = 'W') / count(*) AS win_rate,
        count(*) FILTER (WHERE result_type IN ('FALL', 'TF5', 'MD')) / count(*) AS bonus_rate
      FROM d GROUP BY ALL),
p AS (SELECT t.*, (SELECT max(e.season) FROM t e WHERE e.wrestler_school = t.wrestler_school AND e.season < t.season) AS prev FROM t)
SELECT wrestler_school, season, matches, wrestlers,
       (SELECT count(DISTINCT a.wrestler_id) FROM d a JOIN d b USING (wrestler_school, wrestler_id)
        WHERE a.wrestler_school = p.wrestler_school AND a.season = p.season AND b.season = p.prev) AS returning_wrestlers,
       wins, losses, win_rate, bonus_rate,
       1 + (SELECT count(*) FROM t o WHERE o.season = p.season AND o.win_rate > p.win_rate) AS season_rank,
       win_rate - (SELECT e.win_rate FROM t e WHERE e.wrestler_school = p.wrestler_school AND e.season = p.prev) AS win_rate_change
FROM p
"""


def wrestler_directory(matches: DataFrame) -> DataFrame:
    """One row per wrestler ID on either side of a match: a readable name,
    all spellings, the latest school, the seasons and the number of own rows.

    The name is the most frequent one given by opponents' pages, which write
    'First Last'; without any, the wrestler's own name turned that way.
    Counting by text first keeps an ID that stands in for many people small.
    """
    own = matches.select(
        F.col("wrestler_id").alias("id"), F.lit(True).alias("own"), F.col("wrestler").alias("text"), "season",
        F.struct("season", "seq", "wrestler_school").alias("latest"))
    met = matches.select(
        F.col("opponent_id").alias("id"), F.lit(False).alias("own"), F.col("opponent").alias("text"), "season",
        F.lit(None).cast(own.schema["latest"].dataType).alias("latest"))
    rest = [F.min("first").alias("first"), F.max("last").alias("last"), F.max("latest").alias("latest")]
    texts = own.unionByName(met).where("id is not null").groupBy("id", "own", "text").agg(
        F.count("*").alias("n"), F.min("season").alias("first"), F.max("season").alias("last"), F.max("latest").alias("latest"))
    shown = F.when(F.col("own"), clean_opponent_name(F.col("text"))).otherwise(F.col("text"))
    names = texts.withColumn("name", shown).groupBy("id", "own", "name").agg(F.sum("n").alias("n"), F.collect_set("text").alias("texts"), *rest)
    best = F.min(F.when(F.col("name").isNotNull(), F.struct("own", -F.col("n"), "name")))
    return names.groupBy("id").agg(
        best.alias("best"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("texts")))).alias("names"),
        F.coalesce(F.sum(F.when(F.col("own"), F.col("n"))), F.lit(0)).alias("matches"), *rest,
    ).select(
        F.col("id").alias("wrestler_id"), F.col("best.name").alias("name"), "names", F.col("latest.wrestler_school").alias("school"),
        F.col("first").alias("first_season"), F.col("last").alias("last_season"), "matches")


WRESTLER_DIRECTORY_SQL = r"""
WITH r AS (
  SELECT wrestler_id AS id, true AS own, wrestler AS text, season, seq, wrestler_school AS school FROM match_results
  UNION ALL SELECT opponent_id, false, opponent, season, NULL, NULL FROM match_results),
bare AS (SELECT *, regexp_replace(trim(text), '^#[0-9]+\s*', '') AS t FROM r),
named AS (SELECT *, CASE WHEN own AND contains(t, ',') THEN trim(substr(t, strpos(t, ',') + 1)) || ' ' || trim(substr(t, 1, strpos(t, ',') - 1))
                         WHEN own THEN t ELSE text END AS name FROM bare),
best AS (SELECT id, name FROM named WHERE name IS NOT NULL GROUP BY id, own, name
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY own, count(*) DESC, name) = 1)
SELECT id AS wrestler_id, any_value(best.name) AS name,
       coalesce(list_sort(list(DISTINCT text) FILTER (WHERE text IS NOT NULL)), []) AS names,
       arg_max(school, (season, seq)) FILTER (WHERE own) AS school, min(season) AS first_season, max(season) AS last_season,
       count(*) FILTER (WHERE own) AS matches
FROM named LEFT JOIN best USING (id) WHERE id IS NOT NULL GROUP BY id
"""
