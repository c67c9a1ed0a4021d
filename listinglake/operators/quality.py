"""Data-quality checks of landed bronze rows.  Nothing is dropped: every row
gets flags, and reports count them per listing type and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake import functions as LF

LISTING_TYPES = ("sale", "rent")
FLAG_COLUMNS = ["bad_type", "no_url", "no_area", "bad_price", "no_size", "bad_rooms", "late"]


def _unparsed(raw: str) -> F.Column:
    return F.col(raw).isNotNull() & LF.parse_rooms(raw).isNull()


def validation_flags(bronze: DataFrame, city: str = "cairo") -> DataFrame:
    """Add the rule flags and ``is_valid`` to every bronze row.

    A row is valid when its type is known, it has a URL with a location
    slug, and its price is a plain number.  Missing sizes, unparsable rooms
    and late landing are reported but do not invalidate a row.
    """
    url = F.col("url")
    size = LF.parse_size("size")
    flagged = (
        bronze.withColumn("bad_type", F.coalesce(~F.col("listing_type").isin(*LISTING_TYPES), F.lit(True)))
        .withColumn("no_url", url.isNull())
        .withColumn("no_area", url.isNotNull() & ~url.rlike(f"{city}-.*/"))
        .withColumn("bad_price", LF.cast_price_strict("price").isNull())
        .withColumn("no_size", size.isNull() | (size == 0))
        .withColumn("bad_rooms", _unparsed("bedrooms") | _unparsed("bathrooms"))
        .withColumn("late", LF.utc_date("landed_at") > F.col("scrape_date"))
    )
    invalid = F.col("bad_type") | F.col("no_url") | F.col("no_area") | F.col("bad_price")
    return flagged.withColumn("is_valid", ~invalid)


def quality_report(bronze: DataFrame) -> DataFrame:
    """Per listing type and day: volume, missing fields, flags, repeats, lateness.

    Repeats are rows beyond the first of each (url, price) pair.  Counts are
    first summed per (type, day, url, price) and then per (type, day), so
    both aggregates combine on the map side.
    """
    flagged = validation_flags(bronze)
    counted = {
        "no_url": F.col("url").isNull(),
        "no_price": F.col("price").isNull(),
        "no_size": F.col("size").isNull(),
        "no_title": F.col("title").isNull(),
        "bad_price": F.col("bad_price"),
        "no_area": F.col("no_area"),
        "bad_rooms": F.col("bad_rooms"),
        "late": F.col("late"),
        "invalid": ~F.col("is_valid"),
    }
    per_pair = flagged.groupBy("listing_type", "scrape_date", "url", "price").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(cond).alias(name) for name, cond in counted.items()],
    )
    return per_pair.groupBy("listing_type", "scrape_date").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeats"),
        *[F.sum(name).alias(name) for name in counted],
    )
