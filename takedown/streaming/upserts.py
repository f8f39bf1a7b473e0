"""Re-collected wrestler-seasons applied to the stored match table as they
arrive as a stream.

Each micro-batch is merged with :func:`takedown.plans.upsert.apply_updates`,
which adds its rows to the table.  Readers see only the newest collection of
every wrestler-season, so an older re-collection that arrives late loses, and a
replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from takedown.plans.upsert import apply_updates
from takedown.schema import MATCH_UPDATE_SCHEMA
from takedown.streaming.common import arriving_rows, run_until_caught_up


def run_upsert_stream(spark: SparkSession, source: str, table_path: str, base: str, files_per_batch: int | None = None) -> None:
    updates = arriving_rows(spark, MATCH_UPDATE_SCHEMA, source, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_updates(spark, table_path, batch)

    writer = updates.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(apply)
    run_until_caught_up(writer)
