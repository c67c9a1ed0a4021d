"""Jobs over landed bronze rows and the silver snapshot table.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
source tables, and returns a DataFrame.  Silver is derived from bronze with
``clean_listings``; jobs that must persist silver write it partitioned by
listing type and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake import functions as LF
from listinglake.operators import clean
from listinglake.operators.ranking import keep_first, latest_first
from listinglake.plans import sql_fragments as Q
from listinglake.sources import lake, tables
from listinglake.sources.workspace import new_dir, stored


# Raw bronze columns the market jobs and the model jobs read.
MARKET_RAW = ["price", "size", "url"]
FEATURE_RAW = ["price", "size", "bedrooms", "bathrooms", "url"]
SNAPSHOT_COLUMNS = ["record_id", "listing_type", "scrape_date", "url", "price"]


def silver(
    spark: SparkSession,
    data_dir: str,
    raw: list[str] | None = None,
    store: bool = False,
    table: str = "bronze_listings",
    listing_type: str | None = None,
) -> DataFrame:
    """Silver snapshots computed from the bronze table, or another of its form.

    ``raw`` limits the raw columns carried (the snapshot key and record_id
    always are), so a job that needs no titles never shuffles them.  Rows of
    other types than ``listing_type`` are left out before anything is parsed.  With
    ``store`` the rows are written to the shared folder once, for jobs
    that read silver in several branches; otherwise the plan stays lazy.
    """
    bronze = tables.read_table(spark, data_dir, table)
    if listing_type is not None:
        bronze = bronze.filter(F.col("listing_type") == listing_type)
    if raw is not None:
        bronze = bronze.select(*SNAPSHOT_COLUMNS, *[c for c in raw if c not in SNAPSHOT_COLUMNS])
    rows = clean.clean_listings(bronze)
    return stored(rows) if store else rows


# --- per-row field rules -----------------------------------------------------

PARSE_SIZE_SQL = (
    "SELECT record_id, size, " + Q.fn(Q.SIZE_NUMERIC, "size") + " AS size_numeric "
    "FROM bronze_listings"
)


def parse_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size text of every bronze row as whole square metres."""
    bronze = tables.bronze_listings(spark, data_dir)
    return bronze.select("record_id", "size", LF.parse_size("size").alias("size_numeric"))


PARSE_ROOMS_SQL = (
    "SELECT record_id, " + Q.fn(Q.ROOMS_NUMERIC, "bedrooms") + " AS bedrooms_numeric, "
    + Q.fn(Q.ROOMS_NUMERIC, "bathrooms") + " AS bathrooms_numeric FROM bronze_listings"
)


def parse_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedroom and bathroom counts as integers, NULL when not a number."""
    bronze = tables.bronze_listings(spark, data_dir)
    return bronze.select(
        "record_id",
        LF.parse_rooms("bedrooms").alias("bedrooms_numeric"),
        LF.parse_rooms("bathrooms").alias("bathrooms_numeric"),
    )


PARSE_PRICE_LENIENT_SQL = (
    "SELECT record_id, price, " + Q.fn(Q.PRICE_LENIENT, "price") + " AS price_lenient "
    "FROM bronze_listings"
)


def parse_price_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valuation price rule applied to every bronze price."""
    bronze = tables.bronze_listings(spark, data_dir)
    return bronze.select(
        "record_id", "price", LF.parse_price_lenient("price").alias("price_lenient")
    )


CAST_PRICE_STRICT_SQL = (
    "SELECT record_id, price, " + Q.fn(Q.PRICE_STRICT, "price") + " AS price_strict "
    "FROM bronze_listings"
)


def cast_price_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold price rule applied to every bronze price."""
    bronze = tables.bronze_listings(spark, data_dir)
    return bronze.select(
        "record_id", "price", LF.cast_price_strict("price").alias("price_strict")
    )


LOCATION_PARTS_SQL = (
    "SELECT record_id, url, _slug AS slug, " + Q.fn(Q.AREA, "_slug") + " AS area, "
    + Q.fn(Q.DETAIL, "_slug") + " AS location_detail FROM (SELECT record_id, url, "
    + Q.fn(Q.SLUG, "url") + " AS _slug FROM bronze_listings)"
)


def location_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location slug, three-token area and detail of every URL."""
    return clean.location_parts(tables.bronze_listings(spark, data_dir))


LISTING_IDS_SQL = (
    "SELECT record_id, " + Q.fn(Q.LISTING_ID, "url") + " AS listing_id FROM bronze_listings"
)


def listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advert id in every URL."""
    bronze = tables.bronze_listings(spark, data_dir)
    return bronze.select("record_id", LF.listing_id("url").alias("listing_id"))


TITLE_LANGUAGE_RULE_SQL = (
    "SELECT record_id, " + Q.fn(Q.TITLE_LANGUAGE, "title") + " AS title_language "
    "FROM bronze_listings"
)


def title_language_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script-based language tag of every bronze title."""
    bronze = tables.bronze_listings(spark, data_dir)
    return bronze.select("record_id", LF.title_language_rule("title").alias("title_language"))


# --- silver -------------------------------------------------------------------

CLEAN_LISTINGS_SQL = "WITH " + Q.SILVER_CTE + " SELECT * FROM silver"


def clean_listings(spark: SparkSession, data_dir: str, silver_dir: str | None = None) -> DataFrame:
    """Bronze to silver, written partitioned by listing type and day.

    Bronze is read with its explicit schema.  The write replaces only the
    partitions present, so rerunning a day never appends it twice.  The
    returned rows are read back from the written table.
    """
    silver_dir = silver_dir or new_dir(spark, "silver")
    lake.write_silver(silver(spark, data_dir), silver_dir)
    return lake.read_silver(spark, silver_dir)


SAME_DAY_DUPLICATES_SQL = (
    "SELECT listing_type, scrape_date, url, price, min(record_id) AS kept_record_id, "
    "count(*) AS copies FROM bronze_listings GROUP BY ALL"
)


def same_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat groups of bronze rows with their survivor and copy count."""
    return clean.same_day_duplicates(tables.bronze_listings(spark, data_dir))


SIZE_BINS_SQL = (
    "WITH " + Q.SILVER_CTE + " SELECT record_id, size_numeric, "
    + Q.fn(Q.SIZE_BIN, "size_numeric") + " AS size_bin FROM silver"
)


def size_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size bin of every silver row (NULL size is 'huge')."""
    return silver(spark, data_dir, ["size"]).select(
        "record_id", "size_numeric", LF.size_bin("size_numeric").alias("size_bin")
    )


COMPOUND_TAGS_SQL = (
    "WITH " + Q.SILVER_CTE + " SELECT record_id, location_detail, "
    + Q.fn(Q.IS_COMPOUND, "location_detail") + " AS is_compound, "
    + Q.fn(Q.COMPOUND_RAW, "location_detail") + " AS compound_raw FROM silver"
)


def compound_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound flag and compound name of every silver row."""
    return silver(spark, data_dir, []).select(
        "record_id",
        "location_detail",
        LF.is_compound("location_detail").alias("is_compound"),
        LF.compound_raw("location_detail").alias("compound_raw"),
    )


DEDUP_LISTING_PRICES_SQL = (
    "WITH " + Q.SILVER_CTE + ", s AS (SELECT " + Q.fn(Q.LISTING_ID, "url") + " AS listing_id, "
    + Q.fn(Q.PRICE_LENIENT, "price") + " AS price_lenient, record_id, scrape_date FROM silver "
    "WHERE listing_type = 'sale') "
    "SELECT listing_id, price_lenient, "
    "arg_min(record_id, (-epoch(scrape_date), record_id)) AS kept_record_id, "
    "min(scrape_date) AS first_date, max(scrape_date) AS last_date, count(*) AS observations "
    "FROM s GROUP BY listing_id, price_lenient"
)


def dedup_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (listing_id, lenient price) over all sale snapshots.

    A repriced advert keeps a row per price.  The kept row is the latest
    observation (smallest record_id on ties); copies collapse in the map-side
    aggregate, so a long-lived advert costs no more than its distinct prices.
    """
    sale = silver(spark, data_dir, []).filter(F.col("listing_type") == "sale")
    rows = sale.select(
        LF.listing_id("url").alias("listing_id"),
        LF.parse_price_lenient("price").alias("price_lenient"),
        "record_id",
        "scrape_date",
    )
    kept = keep_first(
        rows,
        ["listing_id", "price_lenient"],
        [latest_first("scrape_date"), F.col("record_id")],
        extra_aggs=[
            F.min("scrape_date").alias("first_date"),
            F.max("scrape_date").alias("last_date"),
            F.count(F.lit(1)).alias("observations"),
        ],
    )
    return kept.select(
        "listing_id",
        "price_lenient",
        F.col("record_id").alias("kept_record_id"),
        "first_date",
        "last_date",
        "observations",
    )


def title_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every bronze title with a tagger learnt from the labelled titles.

    Titles without letters (or NULL) get no tag; otherwise the tag is one of
    the training labels.
    """
    from listinglake.operators import language_model

    model = language_model.fit_tagger(tables.labelled_titles(spark, data_dir))
    bronze = tables.bronze_listings(spark, data_dir).select("record_id", "title")
    return language_model.tag_distinct_titles(model, bronze).select("record_id", "title_language")
