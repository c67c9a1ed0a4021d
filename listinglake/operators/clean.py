"""Bronze to silver: parse the scraped strings and drop same-day repeats."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake import functions as LF
from listinglake.functions import language
from listinglake.operators.partitioning import spread_for_cpu_work
from listinglake.operators.ranking import keep_first
from listinglake.sources.schemas import SILVER_COLUMNS

SNAPSHOT_KEY = ["listing_type", "scrape_date", "url", "price"]


def stamp_date(df: DataFrame, run_date: dt.date | str | None) -> DataFrame:
    """Add ``scrape_date`` from an explicit run date when rows lack one."""
    if "scrape_date" in df.columns:
        return df
    if run_date is None:
        raise ValueError("rows have no scrape_date; pass run_date")
    return df.withColumn("scrape_date", F.lit(run_date).cast("date"))


def same_day_duplicates(bronze: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """Groups of rows repeating (listing_type, scrape_date, url, price).

    NULL equals NULL and strings are compared exactly.  Each group reports its
    survivor (smallest ``record_id``) and its number of copies.
    """
    order = order or [F.col("record_id")]
    survivors = keep_first(
        bronze.select(*SNAPSHOT_KEY, "record_id"),
        SNAPSHOT_KEY,
        order,
        extra_aggs=[F.count(F.lit(1)).alias("copies")],
    )
    return survivors.select(
        *SNAPSHOT_KEY, F.col("record_id").alias("kept_record_id"), "copies"
    )


def dedup_snapshot(df: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """One row per (listing_type, scrape_date, url, price), NULL equal to NULL.

    The survivor is the first row by ``order``.  The default, the smallest
    record_id, runs as a hash aggregate of key and id (combined on the map
    side, so a hot group of copies collapses before the shuffle) and a semi
    join back on record_id; it needs record_id to be unique in ``df``, as it
    is in bronze.  Rows that may repeat a record_id (say, stored silver plus
    a replayed batch) need an explicit ``order``, which uses ``keep_first``
    on whole rows.
    """
    if order is not None:
        return keep_first(df, SNAPSHOT_KEY, order)
    survivors = df.groupBy(*SNAPSHOT_KEY).agg(F.min("record_id").alias("record_id"))
    return df.join(survivors.select("record_id"), "record_id", "left_semi")


def parse_fields(df: DataFrame, city: str = "cairo") -> DataFrame:
    """Add the parsed silver columns for the raw bronze strings present."""
    cols = set(df.columns)
    if "size" in cols:
        df = df.withColumn("size_numeric", LF.parse_size("size"))
    for room in ("bedrooms", "bathrooms"):
        if room in cols:
            df = df.withColumn(f"{room}_numeric", LF.parse_rooms(room))
    if "url" in cols:
        slug = LF.location_slug(F.col("url"), city)
        df = (
            df.withColumn("_slug", slug)
            .withColumn("area", LF.area_of("_slug"))
            .withColumn("location_detail", LF.location_detail_of("_slug"))
            .drop("_slug")
        )
    if "title" in cols:
        # The letters are extracted once and reused by both counts.
        letters = language.letters_of("title")
        df = df.withColumn("_letters", letters).withColumn(
            "title_language", language.language_from_letters("_letters")
        ).drop("_letters")
    return df


def clean_listings(
    bronze: DataFrame,
    run_date: dt.date | str | None = None,
    order: Sequence[Column] | None = None,
    city: str = "cairo",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Bronze rows to silver daily snapshots.

    Same-day repeats are removed first (one shuffle, with map-side combining),
    then the surviving rows are parsed with built-in expressions only, so the
    whole job stays in generated code.  ``order`` picks the survivor of a
    repeat group (default: smallest record_id); ``carry`` names extra columns
    it needs.  Only silver's raw columns travel through the shuffle, and a
    caller may pass fewer (say, no titles) to get a narrower silver.
    """
    rows = stamp_date(bronze, run_date)
    keep = set(SILVER_COLUMNS) | set(carry)
    rows = rows.select(*[c for c in rows.columns if c in keep])
    # Decided on the input scan: its partition count is known without a job.
    survivors = spread_for_cpu_work(dedup_snapshot(rows, order), source=bronze)
    parsed = parse_fields(survivors, city)
    return parsed.select(*[c for c in [*SILVER_COLUMNS, *carry] if c in parsed.columns])


def survivors_over_time(landed: DataFrame) -> DataFrame:
    """Silver rows with the landing days they belong to silver on: ``alive_from`` up to before ``alive_until``.

    At any time the row with the smallest record_id landed so far survives
    among same-day repeats.  Repeats are reduced to one per landing day on the
    map side; windows then hold one row per landing day of a repeated row.
    """
    firsts = landed.groupBy(*SNAPSHOT_KEY, "landing_day").agg(F.min("record_id").alias("record_id"))
    same = Window.partitionBy(*SNAPSHOT_KEY).orderBy("landing_day")
    earlier = F.min("record_id").over(same.rowsBetween(Window.unboundedPreceding, -1))
    taking_over = firsts.withColumn("_earlier", earlier).filter(F.col("_earlier").isNull() | (F.col("record_id") < F.col("_earlier")))
    alive = taking_over.select("record_id", F.col("landing_day").alias("alive_from"), F.lead("landing_day").over(same).alias("alive_until"))
    rows = landed.drop("landing_day", "landed_at").join(alive, "record_id")
    return parse_fields(rows).select(*SILVER_COLUMNS, "alive_from", "alive_until")


def location_parts(bronze: DataFrame, city: str = "cairo") -> DataFrame:
    """Slug, three-token area and remaining detail of each URL."""
    return (
        bronze.select("record_id", "url")
        .withColumn("slug", LF.location_slug(F.col("url"), city))
        .withColumn("area", LF.area_of("slug"))
        .withColumn("location_detail", LF.location_detail_of("slug"))
    )
