"""Streaming monitors of landing and crawling, kept exact over restarts.

Both are streaming aggregations without a watermark: no row is ever dropped
for lateness.  Their state holds one row per group (listing type x landing
day, or target x crawl day), which grows by a handful of rows a day.  Each
trigger publishes the complete result table by overwriting it, so a
replayed trigger publishes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake import functions as LF
from listinglake.operators import crawl


def daily_intake(bronze_stream: DataFrame) -> DataFrame:
    """Rows landed per listing type and UTC landing day, and how late they were."""
    landed = LF.utc_date("landed_at")
    rows = bronze_stream.select(
        "listing_type",
        landed.alias("landed_date"),
        F.datediff(landed, F.col("scrape_date")).alias("_lag"),
    )
    late = F.col("_lag") > 0
    return rows.groupBy("listing_type", "landed_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.col("_lag"))), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def crawl_health_state(pages_stream: DataFrame) -> DataFrame:
    """Running page, failure, empty-page and card counts per target and day."""
    return crawl.health_counts(crawl.page_health(pages_stream))


class PublishTable:
    """``foreachBatch`` sink that replaces a table with the batch's rows."""

    def __init__(self, path: str, finish=None):
        self.path = path
        self.finish = finish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = batch if self.finish is None else self.finish(batch)
        out.write.mode("overwrite").parquet(self.path)


def start_complete_stream(aggregated: DataFrame, table_dir: str, checkpoint_dir: str, finish=None, available_now: bool = True):
    """Run an aggregation in complete mode, publishing each result to ``table_dir``."""
    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(PublishTable(table_dir, finish))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
