"""Explicit schemas of the lake's tables.

Bronze is read with a fixed schema instead of inference: inference costs a
pass over the data and gives an empty file no columns at all.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BRONZE = _schema(
    ("record_id", LongType()),
    ("listing_type", StringType()),
    ("scrape_date", DateType()),
    ("price", StringType()),
    ("title", StringType()),
    ("size", StringType()),
    ("bedrooms", StringType()),
    ("bathrooms", StringType()),
    ("url", StringType()),
    ("landed_at", TimestampType()),
)

# Bronze rows landed from result pages keep their card position instead of a
# record id.
EXTRACTED_BRONZE = _schema(
    ("page_id", LongType()),
    ("card_pos", IntegerType()),
    ("listing_type", StringType()),
    ("scrape_date", DateType()),
    ("price", StringType()),
    ("title", StringType()),
    ("size", StringType()),
    ("bedrooms", StringType()),
    ("bathrooms", StringType()),
    ("url", StringType()),
)

SILVER = _schema(
    ("record_id", LongType()),
    ("listing_type", StringType()),
    ("scrape_date", DateType()),
    ("price", StringType()),
    ("title", StringType()),
    ("size", StringType()),
    ("bedrooms", StringType()),
    ("bathrooms", StringType()),
    ("url", StringType()),
    ("size_numeric", IntegerType()),
    ("bedrooms_numeric", IntegerType()),
    ("bathrooms_numeric", IntegerType()),
    ("area", StringType()),
    ("location_detail", StringType()),
    ("title_language", StringType()),
)

SILVER_COLUMNS = [f.name for f in SILVER.fields]

GOLD_MARKET = _schema(
    ("area", StringType()),
    ("listing_count", LongType()),
    ("avg_price", DoubleType()),
    ("avg_price_per_m2", DoubleType()),
)

GOLD_YIELD = _schema(
    ("area", StringType()),
    ("listing_count", LongType()),
    ("avg_price", DoubleType()),
    ("avg_price_per_m2", DoubleType()),
    ("rent_listing_count", LongType()),
    ("avg_monthly_rent", DoubleType()),
    ("rental_yield_percent", DoubleType()),
)

RESULT_PAGES = _schema(
    ("page_id", LongType()),
    ("target_id", LongType()),
    ("listing_type", StringType()),
    ("scrape_date", DateType()),
    ("page_num", IntegerType()),
    ("url", StringType()),
    ("status", IntegerType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)

SEARCH_TARGETS = _schema(
    ("target_id", LongType()),
    ("listing_type", StringType()),
    ("property_kind", StringType()),
    ("city", StringType()),
    ("base_url", StringType()),
    ("search_path", StringType()),
    ("listings_per_page", IntegerType()),
    ("max_pages", IntegerType()),
    ("request_delay_seconds", DoubleType()),
)

LABELLED_TITLES = _schema(
    ("title_id", LongType()),
    ("title", StringType()),
    ("lang", StringType()),
)

RELISTING_PAIRS = _schema(
    ("pair_id", LongType()),
    ("listing_id_a", LongType()),
    ("listing_id_b", LongType()),
    ("same_home", BooleanType()),
)

VALIDATION_FLAGS = _schema(
    ("record_id", LongType()),
    ("bad_type", BooleanType()),
    ("no_url", BooleanType()),
    ("no_area", BooleanType()),
    ("bad_price", BooleanType()),
    ("no_size", BooleanType()),
    ("bad_rooms", BooleanType()),
    ("late", BooleanType()),
    ("is_valid", BooleanType()),
)

TABLE_SCHEMAS = {
    "bronze_listings": BRONZE,
    "result_pages": RESULT_PAGES,
    "search_targets": SEARCH_TARGETS,
    "labelled_titles": LABELLED_TITLES,
    "relisting_listings": BRONZE,
    "relisting_pairs": RELISTING_PAIRS,
}
