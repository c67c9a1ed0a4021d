"""Jobs over stored result pages: crawl planning and monitoring, card
extraction and the daily ingest into bronze and silver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.operators import clean, crawl
from listinglake.sources import lake, tables
from listinglake.sources.layouts import LISTING_PAGES, extract_fields
from listinglake.sources.pages import PageLayout
from listinglake.sources.schemas import EXTRACTED_BRONZE
from listinglake.sources.workspace import new_dir


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.result_pages(spark, data_dir)


def _targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.search_targets(spark, data_dir)


# The count paragraph as plain text (no nested tags in it), digits made ASCII.
_COUNT_TEXT = (
    "translate(regexp_extract(html, '<p class=\"results-total\">([^<]*)</p>', 1), "
    "'٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789')"
)
_PAGE_COUNTS_CTE = (
    "pc AS (SELECT p.page_id, p.target_id, p.listing_type, p.scrape_date, p.page_num, "
    "CASE WHEN regexp_replace(" + _COUNT_TEXT + ", '[^0-9]', '', 'g') <> '' THEN TRY_CAST("
    "regexp_replace(" + _COUNT_TEXT + ", '[^0-9]', '', 'g') AS BIGINT) END AS total_results, "
    "t.listings_per_page FROM result_pages p LEFT JOIN search_targets t ON p.target_id = t.target_id "
    "WHERE p.status = 200 AND p.html IS NOT NULL), "
    "counts AS (SELECT *, CAST(ceil(total_results / listings_per_page) AS INTEGER) AS page_count FROM pc)"
)

RESULT_PAGE_COUNT_SQL = (
    "WITH " + _PAGE_COUNTS_CTE + " SELECT page_id, target_id, scrape_date, page_num, total_results, "
    "page_count FROM counts"
)


def result_page_count(spark: SparkSession, data_dir: str, layout: PageLayout = PageLayout()) -> DataFrame:
    """Total result count of every good page and the pages it implies."""
    counts = crawl.page_counts(_pages(spark, data_dir), _targets(spark, data_dir), layout)
    return counts.select("page_id", "target_id", "scrape_date", "page_num", "total_results", "page_count")


_MANIFEST_CTE = (
    _PAGE_COUNTS_CTE + ", manifest AS (SELECT c.page_id AS landing_page_id, c.target_id, "
    "c.listing_type, c.scrape_date, CAST(n.n AS INTEGER) AS page_num, "
    "concat(t.base_url, t.search_path, '?page=', CAST(n.n AS VARCHAR)) AS page_url FROM counts c "
    "JOIN search_targets t ON c.target_id = t.target_id, "
    "LATERAL (SELECT unnest(range(1, least(coalesce(t.max_pages, 30), c.page_count) + 1)) AS n) n "
    "WHERE c.page_num = 0 AND c.page_count >= 1)"
)

CRAWL_MANIFEST_SQL = "WITH " + _MANIFEST_CTE + " SELECT * FROM manifest"


def crawl_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned numbered page URLs of every crawl."""
    return crawl.crawl_manifest(_pages(spark, data_dir), _targets(spark, data_dir))


CRAWL_COVERAGE_SQL = (
    "WITH " + _MANIFEST_CTE + ", last AS (SELECT target_id, scrape_date, page_num, "
    "arg_max(status, (fetched_at, page_id)) AS last_status FROM result_pages GROUP BY ALL) "
    "SELECT m.landing_page_id, m.page_num, m.target_id, m.scrape_date, m.page_url, l.last_status "
    "FROM manifest m LEFT JOIN last l ON l.target_id = m.target_id AND "
    "l.scrape_date = m.scrape_date AND l.page_num = m.page_num WHERE NOT EXISTS (SELECT 1 FROM "
    "result_pages r WHERE r.target_id = m.target_id AND r.scrape_date = m.scrape_date AND "
    "r.page_num = m.page_num AND r.status = 200)"
)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned pages that were never fetched successfully."""
    return crawl.crawl_coverage(_pages(spark, data_dir), _targets(spark, data_dir))


def split_cards(spark: SparkSession, data_dir: str, layout: PageLayout = PageLayout()) -> DataFrame:
    """Listing-card, featured and advert counts of every good page."""
    return crawl.split_cards(_pages(spark, data_dir), layout)


def extract_listings(spark: SparkSession, data_dir: str, layout: PageLayout = PageLayout()) -> DataFrame:
    """Bronze listing rows parsed from every good numbered result page."""
    return crawl.extract_listings(_pages(spark, data_dir), _targets(spark, data_dir), layout)


def card_fields(spark: SparkSession, data_dir: str, layout: PageLayout = PageLayout()) -> DataFrame:
    """Price, title, raw link and resolved URL of every listing card."""
    cards = crawl.extract_cards(_pages(spark, data_dir), _targets(spark, data_dir), layout)
    return cards.select("page_id", "card_pos", "price", "title", "href", "url")


def card_icon_values(spark: SparkSession, data_dir: str, layout: PageLayout = PageLayout()) -> DataFrame:
    """Size, bedroom and bathroom texts next to their icons in every card."""
    cards = crawl.extract_cards(_pages(spark, data_dir), _targets(spark, data_dir), layout)
    return cards.select("page_id", "card_pos", "size", "bedrooms", "bathrooms")


def extract_by_layout(spark: SparkSession, data_dir: str, layouts: Mapping[str, dict] = LISTING_PAGES) -> DataFrame:
    """Fields of every card on good numbered pages, by layouts given as data."""
    pages = _pages(spark, data_dir)
    numbered = pages.filter((F.col("status") == 200) & (F.col("page_num") >= 1))
    return extract_fields(numbered, layouts, ["page_id"], source=pages)


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, failures, empty pages and cards per target and day."""
    return crawl.crawl_health(_pages(spark, data_dir), _targets(spark, data_dir))


# --- daily ingest ---------------------------------------------------------------

INGEST_COLUMNS = [
    "listing_type",
    "scrape_date",
    "url",
    "price",
    "title",
    "size_numeric",
    "bedrooms_numeric",
    "bathrooms_numeric",
    "area",
    "location_detail",
]


def ingest_days(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[dt.date | str] | None,
    lake_dir: str,
) -> DataFrame:
    """Stored pages of the given days (all days if None) into bronze and silver.

    Rerunning a day, or running it after a failed attempt, replaces exactly
    that day in both layers.  Returns the silver rows of those days.
    """
    pages = _pages(spark, data_dir)
    if run_dates is not None:
        pages = pages.filter(F.col("scrape_date").isin([F.lit(d).cast("date") for d in run_dates]))
    bronze_dir, silver_dir = f"{lake_dir}/bronze", f"{lake_dir}/silver"
    extracted = crawl.extract_listings(pages, _targets(spark, data_dir))
    lake.write_bronze(extracted.select(*EXTRACTED_BRONZE.fieldNames()), bronze_dir, run_dates)
    landed = lake.read_bronze(spark, bronze_dir, EXTRACTED_BRONZE)
    if run_dates is not None:
        landed = landed.filter(F.col("scrape_date").isin([F.lit(d).cast("date") for d in run_dates]))
    silver = clean.clean_listings(
        landed, order=[F.col("page_id"), F.col("card_pos")], carry=["page_id", "card_pos"]
    )
    silver = silver.select(*INGEST_COLUMNS, "title_language")
    lake.write_silver(silver, silver_dir, run_dates)
    stored = lake.read_or_none(spark, silver_dir, silver.schema)
    if stored is None:  # no pages so far
        stored = spark.createDataFrame([], silver.schema)
    if run_dates is not None:
        stored = stored.filter(F.col("scrape_date").isin([F.lit(d).cast("date") for d in run_dates]))
    return stored.select(*INGEST_COLUMNS)


def ingest_day(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date | str | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Daily ingest of one day's pages; without a date, every stored day.

    The run date is a parameter, never the clock.
    """
    lake_dir = lake_dir or new_dir(spark, "lake")
    dates = None if run_date is None else [run_date]
    return ingest_days(spark, data_dir, dates, lake_dir)

