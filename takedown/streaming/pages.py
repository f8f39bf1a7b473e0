"""Match rows extracted from site pages as the pages are stored.

Pages arrive as a stream in fetch order.  Every micro-batch is parsed once;
its page keys and raw records are stored under the batch's ID (overwritten
on replay).  The match and reject tables are then rebuilt from the stored
records of the pages in use - the latest fetch of every URL - so a later
fetch replaces what an earlier one produced, and a roster page that arrives
after its wrestlers' profiles still yields their rows.  Parsing, the costly
step, is done once per page; each rebuild is joins over stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown.plans.collection import collect_from_records
from takedown.schema import SITE_PAGE_SCHEMA
from takedown.sources.html_extract import extract_page_records
from takedown.sources.pages import classify_pages, latest_fetch_ids
from takedown.streaming.common import arriving_rows, latest_version, run_until_caught_up, version_dir

PAGE_KEYS = ["page_id", "url", "kind", "season", "team_id", "team_slug", "wrestler_id", "wrestler_slug",
             "fetched_ok", "status", "fetched_at"]


def _apply_batch(spark: SparkSession, base: str, former_teams: DataFrame, team_activity: DataFrame):
    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = classify_pages(batch)
        classified.select(*PAGE_KEYS).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(f"{base}/pages")
        extract_page_records(classified).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(f"{base}/records")

        stored_pages = spark.read.parquet(f"{base}/pages").drop("batch")
        in_use = latest_fetch_ids(stored_pages)
        pages = stored_pages.join(in_use, "page_id", "left_semi")
        records = spark.read.parquet(f"{base}/records").drop("batch").join(in_use, "page_id", "left_semi")
        result = collect_from_records(pages, records, former_teams, team_activity)
        out = f"{base}/out/{version_dir(batch_id)}"
        result.matches.write.mode("overwrite").parquet(f"{out}/matches")
        result.rejects.write.mode("overwrite").parquet(f"{out}/rejects")

    return apply


def run_page_stream(spark: SparkSession, source: str, base: str, former_teams: DataFrame, team_activity: DataFrame,
                    files_per_batch: int | None = None) -> None:
    pages = arriving_rows(spark, SITE_PAGE_SCHEMA, source, files_per_batch)
    writer = pages.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(
        _apply_batch(spark, base, former_teams, team_activity)
    )
    run_until_caught_up(writer)


def current_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    latest = latest_version(spark, f"{base}/out")
    if latest is None:
        raise RuntimeError("the page stream has not completed a batch yet")
    return spark.read.parquet(f"{latest}/matches"), spark.read.parquet(f"{latest}/rejects")
