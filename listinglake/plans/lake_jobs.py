"""Lake maintenance jobs: landing bronze, reading silver ranges, backfills."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.operators import clean
from listinglake.plans import sql_fragments as Q
from listinglake.plans.listings import silver
from listinglake.sources import lake, tables
from listinglake.sources.schemas import BRONZE, SILVER
from listinglake.sources.workspace import new_dir

log = logging.getLogger(__name__)

LAND_BRONZE_SQL = "SELECT * FROM bronze_listings"


def land_bronze(spark: SparkSession, data_dir: str, bronze_dir: str | None = None) -> DataFrame:
    """Land every bronze row as JSON Lines per listing type and day; read back.

    Rewriting a day replaces only that day's files.
    """
    bronze_dir = bronze_dir or new_dir(spark, "bronze")
    lake.write_bronze(tables.bronze_listings(spark, data_dir), bronze_dir)
    return lake.read_bronze(spark, bronze_dir, BRONZE)


READ_SILVER_RANGE_SQL = "WITH " + Q.SILVER_CTE + " SELECT * FROM silver WHERE listing_type = 'sale'"


def read_silver_range(
    spark: SparkSession,
    data_dir: str,
    listing_type: str = "sale",
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    silver_dir: str | None = None,
) -> DataFrame:
    """Store silver, then read one listing type and an inclusive date range.

    Open ends read everything on that side.  Only partitions in range are
    listed and scanned.
    """
    silver_dir = silver_dir or new_dir(spark, "silver")
    lake.write_silver(silver(spark, data_dir), silver_dir)
    return lake.read_silver(spark, silver_dir, listing_type, start_date, end_date)


BACKFILL_COLUMNS = [
    "record_id",
    "listing_type",
    "scrape_date",
    "url",
    "price",
    "size_numeric",
    "bedrooms_numeric",
    "bathrooms_numeric",
    "area",
    "location_detail",
]

BACKFILL_SILVER_SQL = (
    "WITH " + Q.SILVER_CTE + " SELECT " + ", ".join(BACKFILL_COLUMNS) + " FROM silver"
)


def completed_days(spark: SparkSession, progress_dir: str) -> set[dt.date]:
    """Days a backfill has already written as a whole."""
    done = lake.read_or_none(spark, progress_dir, "scrape_date date, rows long")
    if done is None:
        return set()
    return {r["scrape_date"] for r in done.select("scrape_date").distinct().collect()}


def _backfill_day(spark, bronze, day, silver_dir, progress_dir) -> dt.date:
    day_rows = bronze.filter(F.col("scrape_date") == F.lit(day))
    lake.write_silver(clean.clean_listings(day_rows), silver_dir, [day])
    # The marker of a day is written only after its silver partitions are
    # committed, each day in a folder of its own.
    marker = spark.createDataFrame([(0,)], "rows long")
    marker.write.mode("overwrite").parquet(f"{progress_dir}/scrape_date={day.isoformat()}")
    log.info("backfill: wrote %s", day)
    return day


def backfill_silver_days(
    spark: SparkSession,
    bronze: DataFrame,
    days: list[dt.date],
    silver_dir: str,
    progress_dir: str,
    parallel_days: int = 4,
) -> list[dt.date]:
    """Rebuild silver day by day; a run that was stopped goes on where it stood.

    Progress belongs to one run.  Once all its days are written the run is
    closed, and the next one rebuilds every day, late rows included.

    Each day is one write with dynamic partition overwrite, so a day is
    replaced as a whole or not at all; only after that commit is the day
    recorded in the progress table.  Days outside ``days`` are untouched.
    Independent days are submitted as concurrent Spark jobs.  Returns the
    days written by this run.
    """
    from concurrent.futures import ThreadPoolExecutor

    closed = lake.read_or_none(spark, f"{progress_dir}/closed", "run long")
    run = 0 if closed is None else closed.count()
    run_dir = f"{progress_dir}/run={run}"
    done = completed_days(spark, run_dir)
    todo = [d for d in days if d not in done]
    with ThreadPoolExecutor(max_workers=max(1, parallel_days)) as pool:
        futures = [
            pool.submit(_backfill_day, spark, bronze, day, silver_dir, run_dir) for day in todo
        ]
        written = [f.result() for f in futures]
    spark.createDataFrame([(run,)], "run long").write.mode("append").parquet(f"{progress_dir}/closed")
    return written


def backfill_silver(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Rebuild silver for an inclusive range of days (all bronze days if open)."""
    lake_dir = lake_dir or new_dir(spark, "backfill")
    bronze = tables.bronze_listings(spark, data_dir)
    silver_dir, progress_dir = f"{lake_dir}/silver", f"{lake_dir}/_progress"
    landed = lake.in_range(bronze, start_date, end_date).select("scrape_date").distinct().collect()
    # Stored days without bronze rows any more are replaced too: by nothing.
    days = sorted({r["scrape_date"] for r in landed} | set(lake.stored_days(spark, silver_dir, start_date, end_date)))
    if not days:
        return spark.createDataFrame([], SILVER).select(*BACKFILL_COLUMNS)
    backfill_silver_days(spark, bronze, days, silver_dir, progress_dir)
    return lake.read_silver(spark, silver_dir, None, start_date, end_date).select(*BACKFILL_COLUMNS)


def clean_landed_day(
    spark: SparkSession, data_dir: str, run_date: dt.date | str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """The daily clean job: one run date's landed files, sale and rent, into that day of silver.

    Without a date the latest one in bronze is taken, and without a lake
    folder bronze is landed first.  Damaged lines are logged and left out.
    """
    bronze = tables.bronze_listings(spark, data_dir)
    if run_date is None:
        run_date = bronze.agg(F.max("scrape_date")).collect()[0][0]
    if lake_dir is None:
        lake_dir = new_dir(spark, "lake")
        day = bronze.filter(F.col("scrape_date") == F.lit(run_date).cast("date"))
        lake.write_bronze(day, f"{lake_dir}/bronze", [run_date])
    landed, damaged = lake.read_bronze_day(spark, f"{lake_dir}/bronze", run_date)
    for r in damaged.groupBy(*lake.PARTITION_COLUMNS).count().collect():
        log.warning("clean: %d damaged lines in %s, %s", r["count"], r["listing_type"], r["scrape_date"])
    lake.write_silver(clean.clean_listings(landed), f"{lake_dir}/silver", [run_date])
    return lake.read_silver(spark, f"{lake_dir}/silver", None, run_date, run_date)
