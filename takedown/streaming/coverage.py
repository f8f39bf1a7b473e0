"""Coverage counts kept current while match rows arrive as a stream.

A streaming aggregation keeps, in Spark's fault-tolerant state store, the
row count of every (season, wrestler_school, wrestler_id).  Each
micro-batch emits the keys it changed with their new totals; ``foreachBatch``
replaces those keys in the stored key table (a new version per batch) and
rewrites the coverage table from it.  Totals, not increments, are applied,
so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown.schema import MATCH_SCHEMA
from takedown.streaming.common import arriving_rows, latest_version, run_until_caught_up, version_dir

KEY = ["season", "wrestler_school", "wrestler_id"]


def coverage_from_keys(keys: DataFrame) -> DataFrame:
    """Coverage rows from (season, wrestler_school, wrestler_id, n) totals."""
    level = F.when(F.grouping_id() == 0, "team_season").when(F.grouping_id() == 1, "season").otherwise("all")
    return keys.rollup("season", "wrestler_school").agg(
        F.sum("n").cast("bigint").alias("matches"),
        F.count_distinct("wrestler_id").alias("wrestlers"),
        level.alias("level"),
    ).select("level", "season", "wrestler_school", "matches", "wrestlers")


def _apply_batch(spark: SparkSession, base: str):
    def apply(changed: DataFrame, batch_id: int) -> None:
        keys_path = f"{base}/keys"
        previous = latest_version(spark, keys_path, before=batch_id)
        changed = changed.select(*KEY, F.col("count").alias("n"))
        if previous:
            kept = spark.read.parquet(previous).join(changed.select(*KEY), KEY, "left_anti")
            keys = kept.unionByName(changed)
        else:
            keys = changed
        target = f"{keys_path}/{version_dir(batch_id)}"
        keys.write.mode("overwrite").parquet(target)
        coverage_from_keys(spark.read.parquet(target)).write.mode("overwrite").parquet(
            f"{base}/coverage/{version_dir(batch_id)}"
        )

    return apply


def run_coverage_stream(spark: SparkSession, source: str, base: str, files_per_batch: int | None = None) -> None:
    """Consume every file now in ``source``; progress is kept below ``base``."""
    rows = arriving_rows(spark, MATCH_SCHEMA, source, files_per_batch)
    counts = rows.groupBy(*KEY).count()
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(_apply_batch(spark, base))
    )
    run_until_caught_up(writer)


def current_coverage(spark: SparkSession, base: str) -> DataFrame:
    latest = latest_version(spark, f"{base}/coverage")
    if latest is None:
        raise RuntimeError("the coverage stream has not completed a batch yet")
    return spark.read.parquet(latest)
