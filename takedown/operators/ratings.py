"""Ratings of all wrestlers of a season that depend on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takedown.session import discard, new_work_path, staged_by

KEY = ["season", "wrestler_id"]


def meetings(pairs: DataFrame) -> DataFrame:
    """(season, wrestler_id, other, wins, losses) from both sides of all bouts
    with a winner.  Sides that contradict each other name none, and a bout
    without two different IDs rates nobody."""
    told = F.when(F.col("seq_a").isNotNull(), F.col("result_a")).otherwise(
        F.when(F.col("result_b") == "W", "L").when(F.col("result_b") == "L", "W"))
    bouts = pairs.where("coalesce(agrees, true) and wrestler_id_a <> wrestler_id_b").withColumn("told", told).where("told in ('W', 'L')")
    won = (F.col("told") == "W").cast("long")
    side = lambda own, other, wins: F.struct(F.col(own).alias("wrestler_id"), F.col(other).alias("other"), wins.alias("wins"), (1 - wins).alias("losses"))
    sides = F.explode(F.array(side("wrestler_id_a", "wrestler_id_b", won), side("wrestler_id_b", "wrestler_id_a", 1 - won)))
    return bouts.select("season", sides.alias("s")).select("season", "s.*").groupBy(*KEY, "other").agg(
        F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))


def wrestler_ratings(pairs: DataFrame, within: float = 2e-6) -> DataFrame:
    """(season, wrestler_id, wins, losses, rating) for everyone in a bout.

    A rating is a win rate that starts with one win and one loss and in which
    every bout counts by its opponent's rating:
    ``(2 + bouts) * rating = 1 + (wins - losses) / 2 + sum of opponents' ratings``.

    The equations of all seasons are solved together by conjugate gradients
    for the distance from 0.5.  A step is one join and one aggregation over
    the pairs of wrestlers who met; its result is written to the shared folder,
    and three sums reach the driver.  Pairs and results are stored in buckets of the
    keys they are joined by, so only the summed ratings of opponents are shuffled.  Opponents' weights in an equation are two
    short of the rating's own, so no rating is further from the solution than
    half the largest remainder, whatever the number of wrestlers.
    """
    spark = pairs.sparkSession
    met = staged_by(meetings(pairs), "meetings", "season", "other")
    people = met.groupBy(*KEY).agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    weight = 2 + F.col("wins") + F.col("losses")
    edges = met.select(*KEY, "other", (F.col("wins") + F.col("losses")).alias("bouts"))

    def advance(rows: DataFrame) -> tuple[DataFrame, str]:
        """Append ``turn``, the equations applied to the scaled remainder."""
        scaled = rows.select("season", F.col("wrestler_id").alias("other"), (F.col("rest") / weight).alias("scaled"))
        pull = edges.join(scaled, ["season", "other"]).groupBy(*KEY).agg(F.sum(F.col("bouts") * F.col("scaled")).alias("pull"))
        path = new_work_path(spark, "ratings")
        turned = rows.join(pull, KEY).withColumn("turn", F.col("rest") - F.col("pull")).drop("pull")
        return staged_by(turned, "step", *KEY, under=path), path

    zero = F.lit(0.0)
    start = people.withColumns({"rating": zero, "rest": (F.col("wins") - F.col("losses")) / 2, "way": zero, "slope": zero})
    rows, path = advance(start)
    before = length = None
    while True:
        sums = rows.agg(
            F.sum(F.col("rest") * F.col("rest") / weight).alias("rest"), F.sum(F.col("turn") * F.col("rest") / weight).alias("turn"),
            F.max(F.abs("rest")).alias("most")).first()
        if not sums.most or sums.most / 2 <= within:
            return rows.select(*KEY, "wins", "losses", (F.col("rating") + 0.5).alias("rating"))
        keep = sums.rest / before if before else 0.0
        length = sums.rest / (sums.turn - (keep * sums.rest / length if length else 0.0))
        before = sums.rest
        moved = rows.withColumns({"way": F.col("rest") / weight + keep * F.col("way"), "slope": F.col("turn") + keep * F.col("slope")})
        moved = moved.withColumns({"rating": F.col("rating") + length * F.col("way"), "rest": F.col("rest") - length * F.col("slope")})
        old = path
        rows, path = advance(moved.drop("turn"))
        discard(spark, old)
