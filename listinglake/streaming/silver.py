"""Keeping silver (and the gold market table) current from a bronze stream.

Silver itself is the state.  Every micro-batch is cleaned, then merged into
the silver partitions it touches: the stored rows of those (listing_type,
scrape_date) partitions and the new rows are deduplicated together (smallest
record_id wins) and the partitions are replaced whole.  Hence

* a late row lands in its own scrape_date partition, however late it is;
* a repeat of a row landed days earlier never counts twice;
* replaying a batch after a restart rewrites the same partitions with the
  same rows, so the sink is idempotent and the stream exactly-once;
* the result does not depend on arrival order.

The gold market table is maintained the same way from per-partition partial
sums, so only the touched days are re-aggregated.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake import functions as LF
from listinglake.operators import clean
from listinglake.sources import lake
from listinglake.sources.schemas import SILVER, SILVER_COLUMNS

PARTIALS_DDL = (
    "area string, listing_type string, scrape_date date, rows long, price_sum double, "
    "price_rows long, ratio_sum double, ratio_rows long"
)


def _touched(batch: DataFrame) -> list[tuple]:
    """(listing_type, scrape_date) partitions of a batch: types x days, small."""
    return [tuple(r) for r in batch.select("listing_type", "scrape_date").distinct().collect()]


def _in_partitions(df: DataFrame, parts: list[tuple]) -> DataFrame:
    wanted = df.sparkSession.createDataFrame(parts, "listing_type string, scrape_date date")
    days = sorted({day for _, day in parts if day is not None})
    return df.filter(F.col("scrape_date").isin(days)).join(F.broadcast(wanted), lake.PARTITION_COLUMNS, "left_semi")


def merge_into_silver(batch: DataFrame, batch_id: int, silver_dir: str, staging_dir: str) -> list[tuple]:
    """Merge one micro-batch of bronze rows into silver; return touched partitions."""
    spark = batch.sparkSession
    stage = f"{staging_dir}/batch={batch_id}"
    staged = lake.read_or_none(spark, stage, SILVER)
    if staged is not None:
        # A stage is written whole or not at all.  If this batch has one, the
        # run may have stopped while replacing partitions: publish it again
        # instead of merging with partitions that may be missing.
        lake.write_partitions(staged.select(*SILVER_COLUMNS), silver_dir, "parquet")
        return _touched(staged)
    cleaned = clean.clean_listings(batch)
    parts = _touched(cleaned)
    if not parts:
        return parts
    stored = lake.read_or_none(spark, silver_dir, SILVER)
    rows = cleaned if stored is None else _in_partitions(stored, parts).unionByName(cleaned)
    # Stored rows and a replayed batch can hold the same record_id twice, so
    # the survivor is chosen on whole rows, not by a join on record_id.
    merged = clean.dedup_snapshot(rows.select(*SILVER_COLUMNS), order=[F.col("record_id")])
    # Stage first: the merged rows are read from the partitions being replaced.
    merged.write.mode("overwrite").parquet(stage)
    staged = spark.read.schema(SILVER).parquet(stage).select(*SILVER_COLUMNS)
    lake.write_partitions(staged, silver_dir, "parquet")
    return parts


def market_partials(silver_rows: DataFrame) -> DataFrame:
    """Per (area, listing_type, day): sums and counts behind the market means."""
    sale = silver_rows.filter(F.col("listing_type") == "sale")
    price = LF.cast_price_strict("price")
    size = F.col("size_numeric")
    ratio = F.when(size != 0, F.try_divide(price, size.cast("double")))
    return (
        sale.withColumn("area", LF.fill_area("area"))
        .groupBy("area", "listing_type", "scrape_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(price).alias("price_sum"),
            F.count(price).alias("price_rows"),
            F.sum(ratio).alias("ratio_sum"),
            F.count(ratio).alias("ratio_rows"),
        )
    )


def gold_from_partials(partials: DataFrame) -> DataFrame:
    sums = partials.groupBy("area").agg(
        F.sum("rows").alias("listing_count"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_rows").alias("price_rows"),
        F.sum("ratio_sum").alias("ratio_sum"),
        F.sum("ratio_rows").alias("ratio_rows"),
    )
    return sums.select(
        "area",
        "listing_count",
        F.try_divide("price_sum", F.when(F.col("price_rows") > 0, F.col("price_rows"))).alias("avg_price"),
        F.try_divide("ratio_sum", F.when(F.col("ratio_rows") > 0, F.col("ratio_rows"))).alias(
            "avg_price_per_m2"
        ),
    )


class SilverSink:
    """``foreachBatch`` sink that merges bronze micro-batches into silver.

    With ``partials_dir`` and ``gold_dir`` it also refreshes the market
    partial sums of the touched days and republishes the gold market table.
    """

    def __init__(self, silver_dir: str, staging_dir: str, partials_dir: str | None = None, gold_dir: str | None = None):
        self.silver_dir = silver_dir
        self.staging_dir = staging_dir
        self.partials_dir = partials_dir
        self.gold_dir = gold_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parts = merge_into_silver(batch, batch_id, self.silver_dir, self.staging_dir)
        if not parts or self.partials_dir is None:
            return
        spark = batch.sparkSession
        touched = _in_partitions(spark.read.schema(SILVER).parquet(self.silver_dir), parts)
        lake.write_partitions(market_partials(touched), self.partials_dir, "parquet")
        if self.gold_dir is not None:
            partials = spark.read.schema(PARTIALS_DDL).parquet(self.partials_dir)
            lake.write_gold(gold_from_partials(partials), self.gold_dir)


def start_silver_stream(
    bronze_stream: DataFrame,
    silver_dir: str,
    checkpoint_dir: str,
    staging_dir: str,
    partials_dir: str | None = None,
    gold_dir: str | None = None,
    available_now: bool = True,
):
    """Start the bronze-to-silver stream; progress is kept in ``checkpoint_dir``.

    Batch numbers are those of the checkpoint, so each checkpoint has its own
    stages.
    """
    staging_dir = f"{staging_dir}/{md5(checkpoint_dir.encode()).hexdigest()[:12]}"
    writer = bronze_stream.writeStream.foreachBatch(
        SilverSink(silver_dir, staging_dir, partials_dir, gold_dir)
    ).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

