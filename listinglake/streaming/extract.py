"""Extracting listing cards from result pages as they are stored.

Extraction is a stateless map, so the file sink's own commit log gives
exactly-once output: a restarted query resumes after the last committed
batch and a half-written batch is never visible to readers of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from listinglake.operators import crawl


def start_extract_stream(
    pages_stream: DataFrame,
    targets: DataFrame,
    bronze_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
):
    """Append bronze rows of every good numbered page, by listing type and day."""
    cards = crawl.extract_listings(pages_stream, targets)
    writer = (
        cards.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("listing_type", "scrape_date")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
