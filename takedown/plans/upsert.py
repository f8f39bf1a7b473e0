"""Merging re-collected wrestler-seasons into a stored match table.

Each (wrestler_id, season, fetched_at) group of updates is the complete new
list of that wrestler-season.  A wrestler-season keeps only the rows of its
newest collection: original rows carry no ``fetched_at`` and lose to any
update, an older re-collection never replaces a newer one, and rows of the
same collection arriving separately are combined.

The stored table is Parquet partitioned by ``season``.  A merge adds the rows of
the updates to it and touches no stored file, so it writes as much as was
collected again, however large the table is.  Reading the table leaves out the
rows that a newer collection replaced.  Rows that are stored already are not
added again, so a repeated or interrupted merge gives the same table.
To drop replaced rows for good, store what :func:`read_match_table` returns in a
new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown.schema import MATCH_COLUMNS, MATCH_UPDATE_SCHEMA

KEY = ["wrestler_id", "season"]
STORED_COLUMNS = ["seq"] + MATCH_COLUMNS + ["fetched_at"]


def newest_collections(rows: DataFrame) -> DataFrame:
    """Per wrestler-season, only the rows of the newest ``fetched_at`` (null
    is older than any time).  Wrestler-seasons without updates stay as they are."""
    newest = rows.where("fetched_at is not null").groupBy(*KEY).agg(F.max("fetched_at").alias("_newest"))
    kept = rows.join(newest, KEY, "left").where(F.col("_newest").isNull() | (F.col("fetched_at") == F.col("_newest")))
    return kept.drop("_newest")


def match_changes(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """What a merge changes: every row content whose number of copies differs,
    with its copies before and after.  Only re-collected wrestler-seasons can
    change, so all others are left out before counting."""
    touched = updates.select(*KEY).distinct()
    before = matches.join(touched, KEY, "left_semi").select(*MATCH_COLUMNS, F.lit(1).alias("b"), F.lit(0).alias("a"))
    newest = updates.groupBy(*KEY).agg(F.max("fetched_at").alias("fetched_at"))
    after = updates.join(newest, [*KEY, "fetched_at"], "left_semi").select(*MATCH_COLUMNS, F.lit(0).alias("b"), F.lit(1).alias("a"))
    counts = before.union(after).groupBy(*MATCH_COLUMNS).agg(F.sum("b").alias("copies_before"), F.sum("a").alias("copies_after"))
    return counts.where("copies_before <> copies_after")


def store_match_table(matches: DataFrame, path: str) -> None:
    """Write a match table in the stored layout (fetched_at null)."""
    stored = matches.select("seq", *MATCH_COLUMNS).withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    stored.repartitionByRange("season", "wrestler_id", "seq").write.mode("overwrite").partitionBy("season").parquet(path)


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MATCH_UPDATE_SCHEMA).parquet(path).select(*STORED_COLUMNS)


def read_match_table(spark: SparkSession, path: str) -> DataFrame:
    return newest_collections(_stored_rows(spark, path)).select("seq", *MATCH_COLUMNS)


def apply_updates(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Merge ``updates`` into the stored table at ``path`` in place, writing
    only rows of re-collected wrestler-seasons."""
    collected = [*KEY, "fetched_at", "seq"]
    stored = _stored_rows(spark, path).where("fetched_at is not null").select(*collected)
    added = updates.select(*STORED_COLUMNS).join(stored, collected, "left_anti")
    added.repartitionByRange("season", "wrestler_id", "seq").write.mode("append").partitionBy("season").parquet(path)
