"""Crawl planning and monitoring over stored result pages, and the pages to
bronze extraction.

Result pages are joined to their search targets (a configuration table of a
few rows, broadcast after a size check).  HTML is parsed once per page by
``sources.pages``; the rest is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators.joins import join_small
from listinglake.sources import pages as html_pages
from listinglake.sources.pages import PageLayout

DEFAULT_MAX_PAGES = 30
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
EXTENDED_ARABIC_INDIC_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "0123456789"


def ok_pages(pages: DataFrame) -> DataFrame:
    """Successfully fetched pages with a body."""
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def with_targets(pages: DataFrame, targets: DataFrame, columns: list[str]) -> DataFrame:
    return join_small(pages, targets.select("target_id", *columns), "target_id", "left")


def total_results(count_text: F.Column) -> F.Column:
    """All decimal digits of the count text, Arabic-Indic ones as ASCII."""
    ascii_text = F.translate(
        F.translate(count_text, ARABIC_INDIC_DIGITS, ASCII_DIGITS),
        EXTENDED_ARABIC_INDIC_DIGITS,
        ASCII_DIGITS,
    )
    digits = F.regexp_replace(ascii_text, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def page_counts(pages: DataFrame, targets: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Total results and pages to crawl, for every good page."""
    keep = ["page_id", "target_id", "listing_type", "scrape_date", "page_num"]
    facts = html_pages.parse_pages(ok_pages(pages), keep, source=pages, layout=layout)
    rows = with_targets(facts, targets, ["listings_per_page"])
    total = total_results(F.col("count_text"))
    per_page = F.col("listings_per_page").cast("long")
    pages_needed = F.when(per_page > 0, F.ceil(total / per_page).cast("int"))
    return rows.select(
        *keep,
        total.alias("total_results"),
        pages_needed.alias("page_count"),
    )


def crawl_manifest(pages: DataFrame, targets: DataFrame, default_max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Numbered page URLs planned from every good landing page.

    A landing page without a count, with a count of 0 or with a failed fetch
    plans nothing.  The filter comes before ``sequence`` because
    ``sequence(1, 0)`` would count down.
    """
    landing = pages.filter(F.col("page_num") == 0)
    counts = page_counts(landing, targets).filter(F.col("page_count") >= 1)
    planned = with_targets(counts, targets, ["base_url", "search_path", "max_pages"])
    last = F.least(F.coalesce(F.col("max_pages"), F.lit(default_max_pages)), F.col("page_count"))
    exploded = planned.filter(last >= 1).withColumn("n", F.explode(F.sequence(F.lit(1), last)))
    url = F.concat(F.col("base_url"), F.col("search_path"), F.lit("?page="), F.col("n").cast("string"))
    return exploded.select(
        F.col("page_id").alias("landing_page_id"),
        "target_id",
        "listing_type",
        "scrape_date",
        F.col("n").cast("int").alias("page_num"),
        url.alias("page_url"),
    )


def split_cards(pages: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Card, featured-card and advert counts of every good page."""
    keep = ["page_id", "target_id", "scrape_date", "page_num"]
    facts = html_pages.parse_pages(ok_pages(pages), keep, source=pages, layout=layout)
    return facts.select(*keep, "cards", "featured", "adverts")


def extract_cards(pages: DataFrame, targets: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """One row per listing card of good numbered pages, with raw fields.

    Links are resolved against the page's search target's base URL.
    """
    numbered = ok_pages(pages).filter(F.col("page_num") >= 1)
    with_base = with_targets(numbered, targets, ["base_url"])
    keep = ["page_id", "listing_type", "scrape_date", "target_id"]
    return html_pages.card_rows(html_pages.parse_pages(with_base, keep, source=pages, layout=layout), keep)


EXTRACT_COLUMNS = [
    "page_id",
    "card_pos",
    "listing_type",
    "scrape_date",
    "price",
    "title",
    "size",
    "bedrooms",
    "bathrooms",
    "url",
]


def extract_listings(pages: DataFrame, targets: DataFrame, layout: PageLayout = PageLayout()) -> DataFrame:
    """Bronze listing rows parsed from stored result pages."""
    return extract_cards(pages, targets, layout).select(*EXTRACT_COLUMNS)


def page_health(pages: DataFrame) -> DataFrame:
    """Per page: status flags and the cards of good numbered pages.

    Only good numbered pages are parsed; other pages pass through the same
    Python pass with no HTML, so no join back to the page table is needed.
    """
    status = F.col("status")
    counted = (status == 200) & (F.col("page_num") >= 1)
    flagged = pages.select(
        "page_id",
        "target_id",
        "scrape_date",
        "status",
        ((status == 200) & F.col("html").isNull()).alias("empty"),
        F.when(counted, F.col("html")).alias("html"),
    )
    return html_pages.parse_pages(
        flagged, ["page_id", "target_id", "scrape_date", "status", "empty"], source=pages
    )


def health_counts(per_page: DataFrame) -> DataFrame:
    """Sum page health per target and day."""
    status = F.col("status")
    return per_page.groupBy("target_id", "scrape_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(status == 200).alias("ok_pages"),
        F.count_if(status != 200).alias("failed_pages"),
        F.count_if(F.col("empty")).alias("empty_pages"),
        F.coalesce(F.sum("cards"), F.lit(0)).cast("long").alias("cards"),
    )


def health_summary_from_counts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the target's listing type and the failure rate to health counts."""
    health = with_targets(counts, targets, ["listing_type"])
    return health.select(
        "target_id",
        "scrape_date",
        "listing_type",
        "pages",
        "ok_pages",
        "failed_pages",
        "empty_pages",
        "cards",
        (F.col("failed_pages") / F.col("pages")).alias("failure_rate"),
    )


def crawl_health(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target and day: pages, failures, empty pages and cards found."""
    return health_summary_from_counts(health_counts(page_health(pages)), targets)


def crawl_coverage(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Planned pages never fetched successfully, with the last stored status.

    One aggregate over the stored pages gives, per (target, day, page
    number), whether any fetch succeeded and the status of the latest one.
    """
    planned = crawl_manifest(pages, targets)
    key = ["target_id", "scrape_date", "page_num"]
    stored = pages.groupBy(*key).agg(
        F.max((F.col("status") == 200).cast("int")).alias("_ok"),
        F.max(F.struct("fetched_at", "page_id", "status")).alias("_last"),
    )
    joined = planned.join(stored, key, "left").filter(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return joined.select(
        "landing_page_id",
        "page_num",
        "target_id",
        "scrape_date",
        "page_url",
        F.col("_last.status").alias("last_status"),
    )
