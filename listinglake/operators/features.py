"""Feature rows for the price model.

The order of steps matters and is kept: bin means and compound counts are
taken over priced sale snapshots *before* deduplication, so an advert seen on
many days weighs more in them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake import functions as LF
from listinglake.operators.ranking import keep_first, latest_first, with_position

log = logging.getLogger(__name__)

PRICE_FLOOR = 200_000
MIN_COMPOUND_ROWS = 10
MIN_AREA_ROWS = 10
NO_COMPOUND = "no_compound"
OTHER_COMPOUND = "other_compound"
OTHER_AREA = "other_area"
ROOM_COLUMNS = ("bedrooms", "bathrooms")


def valid_sale_prices(silver: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    """Sale rows whose lenient price is strictly above ``floor``; price is that value.

    All silver columns are kept.
    """
    priced = silver.filter(F.col("listing_type") == "sale").withColumn(
        "price", LF.parse_price_lenient("price")
    )
    return priced.filter(F.col("price") > floor)


def room_means(df: DataFrame) -> DataFrame:
    """Mean parsed bedrooms and bathrooms per size bin (NULLs ignored)."""
    return (
        df.withColumn("size_bin", LF.size_bin("size_numeric"))
        .groupBy("size_bin")
        .agg(
            F.avg("bedrooms_numeric").alias("avg_bedrooms_for_bin"),
            F.avg("bathrooms_numeric").alias("avg_bathrooms_for_bin"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def impute_rooms(df: DataFrame) -> DataFrame:
    """Fill missing room counts with the size bin's mean rounded half up.

    Adds ``size_bin``, ``bedrooms``, ``bathrooms`` (doubles) and the two
    ``*_is_predicted`` flags.  Known values are never changed.  The means
    table has one row per size bin (five at most), so it is broadcast.
    """
    binned = df.withColumn("size_bin", LF.size_bin("size_numeric"))
    means = room_means(df).drop("rows")
    joined = binned.join(F.broadcast(means), "size_bin", "left")
    for room in ROOM_COLUMNS:
        parsed = F.col(f"{room}_numeric")
        joined = joined.withColumn(
            room, F.coalesce(parsed.cast("double"), F.round(F.col(f"avg_{room}_for_bin")))
        ).withColumn(f"{room}_is_predicted", parsed.isNull())
    return joined.drop("avg_bedrooms_for_bin", "avg_bathrooms_for_bin")


def compound_counts(df: DataFrame, min_count: int = MIN_COMPOUND_ROWS) -> DataFrame:
    """Rows per compound name (NULL is a group) and the model category.

    The category is 'no_compound' for NULL, the name if it has at least
    ``min_count`` rows, else 'other_compound'.
    """
    named = df.withColumn("compound_raw", LF.compound_raw("location_detail"))
    counts = named.groupBy("compound_raw").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn(
        "compound_final",
        F.when(F.col("compound_raw").isNull(), NO_COMPOUND)
        .when(F.col("rows") >= min_count, F.col("compound_raw"))
        .otherwise(OTHER_COMPOUND),
    )


def with_learnt_features(silver_rows: DataFrame, means: DataFrame, compounds: DataFrame) -> DataFrame:
    """Feature columns of silver rows, by the room means and compound categories of other rows.

    ``means`` comes from ``room_means``, ``compounds`` from ``compound_counts``, both of the
    rows a model is trained on.  Compounds unknown there are 'other_compound'.
    """
    binned = silver_rows.withColumn("area", LF.fill_area("area")).withColumn("size_bin", LF.size_bin("size_numeric"))
    # At most five size bins.
    rows = binned.join(F.broadcast(means.drop("rows")), "size_bin", "left")
    for room in ROOM_COLUMNS:
        parsed = F.col(f"{room}_numeric")
        rows = rows.withColumn(room, F.coalesce(parsed.cast("double"), F.round(F.col(f"avg_{room}_for_bin"))))
        rows = rows.withColumn(f"{room}_is_predicted", parsed.isNull())
    tagged = rows.withColumn("is_compound", LF.is_compound("location_detail")).withColumn(
        "compound_raw", LF.compound_raw("location_detail")
    )
    # Rare names need no lookup, which keeps the joined table small.
    named = compounds.filter(F.col("compound_raw") == F.col("compound_final")).select("compound_raw", "compound_final")
    category = F.when(F.col("compound_raw").isNull(), NO_COMPOUND).otherwise(F.coalesce("compound_final", F.lit(OTHER_COMPOUND)))
    with_category = tagged.join(named, "compound_raw", "left").withColumn("compound_final", category)
    return with_category.withColumn("listing_id", LF.listing_id("url"))


FEATURE_COLUMNS = [
    "listing_id",
    "price",
    "record_id",
    "scrape_date",
    "url",
    "area",
    "size_numeric",
    "bedrooms",
    "bathrooms",
    "bedrooms_is_predicted",
    "bathrooms_is_predicted",
    "size_bin",
    "is_compound",
    "compound_raw",
    "compound_final",
]


def prepare_features(silver: DataFrame, floor: float = PRICE_FLOOR) -> DataFrame:
    """Model rows: one per (listing_id, price), NULL equal to NULL.

    Room means and compound categories come from every priced snapshot.  The
    latest snapshot (smallest record_id on ties) of each (listing_id, price) is
    kept before it gets its features, so an advert seen on many days is
    prepared once.
    """
    return prepare_priced(valid_sale_prices(silver, floor))


def prepare_priced(priced: DataFrame) -> DataFrame:
    """``prepare_features`` of rows that ``valid_sale_prices`` gave; they are read three times."""
    raw = ["url", "scrape_date", "record_id", "price", "size_numeric", "bedrooms_numeric", "bathrooms_numeric", "area", "location_detail"]
    adverts = priced.select(LF.listing_id("url").alias("listing_id"), *raw)
    latest = keep_first(adverts, ["listing_id", "price"], [latest_first("scrape_date"), F.col("record_id")])
    return with_learnt_features(latest, room_means(priced), compound_counts(priced)).select(*FEATURE_COLUMNS)


def collapse_rare_areas(features: DataFrame, min_count: int = MIN_AREA_ROWS) -> DataFrame:
    """Rows per area and the model category: the area, or 'other_area' if rare."""
    counts = features.groupBy("area").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn(
        "area_final",
        F.when(F.col("rows") >= min_count, F.col("area")).otherwise(OTHER_AREA),
    )


def compound_market(features: DataFrame) -> DataFrame:
    """Price level per compound category and its share of all model rows."""
    size = F.col("size_numeric")
    per_m2 = F.when(size > 0, F.col("price") / size)
    by_category = features.groupBy("compound_final").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("avg_price"),
        F.avg(per_m2).alias("avg_price_per_m2"),
    )
    # The total is a scalar subquery, computed once and inlined as a value.
    total = features.agg(F.count(F.lit(1))).scalar()
    return by_category.select(
        "compound_final",
        "listings",
        "avg_price",
        "avg_price_per_m2",
        (F.col("listings") / total).alias("share"),
    )


CATEGORICAL_COLUMNS = ("area", "compound_final")


def category_index(features: DataFrame, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """Frequency rank of every category value, per categorical column.

    idx counts from 0 by rows descending, ties by value ascending; a value
    unseen at fit time gets the number of distinct values.  Ranks come from a
    range-partitioned sort, not a window over all values of a column.
    """
    counts = None
    for c in columns:
        part = features.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(c).alias("feature"), "value", "rows")
        counts = part if counts is None else counts.unionByName(part)
    order = [F.col("feature"), F.col("rows").desc(), F.col("value").asc_nulls_first()]
    ranked = with_position(counts, order, name="_pos")
    first = ranked.groupBy("feature").agg(F.min("_pos").alias("_first"))
    return ranked.join(F.broadcast(first), "feature").select(
        "feature", "value", "rows", (F.col("_pos") - F.col("_first")).cast("int").alias("idx")
    )


def count_dropped(before: DataFrame, after: DataFrame, what: str) -> int:
    """Count and log rows removed by a filter."""
    dropped = before.count() - after.count()
    log.info("%s: dropped %d rows", what, dropped)
    return dropped
