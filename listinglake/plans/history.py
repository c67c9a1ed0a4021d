"""Jobs over advert histories, bronze data quality and price distributions."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.operators import history, market, quality, sampling, stats
from listinglake.plans import sql_fragments as Q
from listinglake.plans.listings import FEATURE_RAW, MARKET_RAW, silver
from listinglake.sources import lake, tables
from listinglake.sources.workspace import checkpointed, new_dir


log = logging.getLogger(__name__)


def _observations(
    spark: SparkSession, data_dir: str, raw=FEATURE_RAW, store: bool = False, table: str = "bronze_listings"
) -> DataFrame:
    return history.observations(silver(spark, data_dir, raw, store, table))


PRICE_CHANGES_SQL = (
    "WITH " + Q.DAILY_PRICES_CTE + ", p AS (SELECT listing_type, listing_id, scrape_date, "
    "lag(scrape_date) OVER w AS prev_date, lag(daily_price) OVER w AS old_price, "
    "daily_price AS new_price FROM daily WHERE daily_price IS NOT NULL "
    "WINDOW w AS (PARTITION BY listing_type, listing_id ORDER BY scrape_date)) "
    "SELECT *, (new_price - old_price) / NULLIF(old_price, 0) * 100 AS change_pct FROM p "
    "WHERE prev_date IS NOT NULL AND new_price <> old_price"
)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price cut or rise between consecutive priced days of an advert."""
    return history.price_changes(_observations(spark, data_dir))


LISTING_LIFETIMES_SQL = (
    "WITH " + Q.DAILY_PRICES_CTE + " SELECT listing_type, listing_id, min(scrape_date) AS first_seen, "
    "max(scrape_date) AS last_seen, count(*) AS days_seen, CAST(sum(n) AS BIGINT) AS observations, "
    "arg_min(daily_price, scrape_date) FILTER (WHERE daily_price IS NOT NULL) AS first_price, "
    "arg_max(daily_price, scrape_date) FILTER (WHERE daily_price IS NOT NULL) AS last_price "
    "FROM daily GROUP BY listing_type, listing_id"
)


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day, days seen and first and last price of every advert."""
    return history.listing_lifetimes(_observations(spark, data_dir))


NEW_LISTINGS_PER_DAY_SQL = (
    "WITH " + Q.DAILY_PRICES_CTE + ", f AS (SELECT *, min(scrape_date) OVER ("
    "PARTITION BY listing_type, listing_id) AS first_seen FROM daily) "
    "SELECT listing_type, scrape_date, count(*) AS active, "
    "count(*) FILTER (WHERE scrape_date = first_seen) AS new_listings FROM f GROUP BY ALL"
)


def new_listings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts active and adverts new per listing type and day."""
    return history.new_listings_per_day(_observations(spark, data_dir))


DAILY_PRICE_INDEX_SQL = (
    "WITH " + Q.DAILY_PRICES_CTE + ", pos AS (SELECT * FROM daily WHERE daily_price > 0), "
    "days AS (SELECT listing_type, scrape_date, lag(scrape_date) OVER (PARTITION BY listing_type "
    "ORDER BY scrape_date) AS prev_date FROM (SELECT DISTINCT listing_type, scrape_date FROM pos)), "
    "links AS (SELECT d.listing_type, d.scrape_date, count(*) AS matched, "
    "exp(avg(ln(c.daily_price / p.daily_price))) AS link FROM days d "
    "JOIN pos c ON c.listing_type = d.listing_type AND c.scrape_date = d.scrape_date "
    "JOIN pos p ON p.listing_type = c.listing_type AND p.listing_id = c.listing_id "
    "AND p.scrape_date = d.prev_date GROUP BY ALL) "
    "SELECT d.listing_type, d.scrape_date, CAST(coalesce(l.matched, 0) AS BIGINT) AS matched, "
    "l.link, 100 * product(coalesce(l.link, 1.0)) OVER (PARTITION BY d.listing_type "
    "ORDER BY d.scrape_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_index "
    "FROM days d LEFT JOIN links l ON l.listing_type = d.listing_type "
    "AND l.scrape_date = d.scrape_date"
)


def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-linked daily asking-price index per listing type."""
    return history.daily_price_index(_observations(spark, data_dir))


CURRENT_LISTINGS_SQL = (
    "WITH " + Q.SILVER_CTE + ", o AS (SELECT listing_type, " + Q.fn(Q.LISTING_ID, "url")
    + " AS listing_id, record_id, scrape_date, url, " + Q.fn(Q.PRICE_LENIENT, "price")
    + " AS price_lenient, area, size_numeric FROM silver), k AS (SELECT * FROM o "
    "WHERE listing_id IS NOT NULL AND listing_id <> '') SELECT *, min(scrape_date) OVER ("
    "PARTITION BY listing_type, listing_id) AS first_seen FROM k QUALIFY row_number() OVER ("
    "PARTITION BY listing_type, listing_id ORDER BY scrape_date DESC, record_id) = 1"
)


def _next_version(spark: SparkSession, table_dir: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Write what ``merge`` makes of a stored table's last version (None at first) and return it.

    Each merge writes a version next to the earlier ones, so a failed merge
    leaves the last good version readable.  The merge does not depend on
    order and a replay changes nothing, so late days need no special care.
    """
    stored = lake.read_or_none(spark, f"{table_dir}/_versions", "version long")
    version = 0 if stored is None else stored.count()
    state = spark.read.parquet(f"{table_dir}/version={version - 1:06d}") if version else None
    path = f"{table_dir}/version={version:06d}"
    merge(state).write.mode("overwrite").parquet(path)
    # A version counts once it is complete.
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{table_dir}/_versions")
    return spark.read.parquet(path)


def upsert_current_listings(spark: SparkSession, table_dir: str, incoming: DataFrame) -> DataFrame:
    """Merge observations into the stored current-state table and return it."""
    return _next_version(spark, table_dir, lambda state: history.merge_current(state, history.as_current_rows(incoming)))


LISTING_HISTORY_SQL = (
    "WITH " + Q.SILVER_CTE + ", o AS (SELECT listing_type, " + Q.fn(Q.LISTING_ID, "url") + " AS listing_id, record_id, scrape_date, "
    + Q.fn(Q.PRICE_LENIENT, "price") + " AS price_lenient, size_numeric, bedrooms_numeric, bathrooms_numeric FROM silver), "
    "d AS (SELECT * FROM o WHERE listing_id <> '' QUALIFY row_number() OVER (PARTITION BY listing_type, listing_id, scrape_date "
    "ORDER BY record_id) = 1), "
    "c AS (SELECT *, row_number() OVER w = 1 OR price_lenient IS DISTINCT FROM lag(price_lenient) OVER w "
    "OR size_numeric IS DISTINCT FROM lag(size_numeric) OVER w OR bedrooms_numeric IS DISTINCT FROM lag(bedrooms_numeric) OVER w "
    "OR bathrooms_numeric IS DISTINCT FROM lag(bathrooms_numeric) OVER w AS changed FROM d "
    "WINDOW w AS (PARTITION BY listing_type, listing_id ORDER BY scrape_date)), "
    "n AS (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY listing_type, listing_id ORDER BY scrape_date) AS period FROM c) "
    "SELECT listing_type, listing_id, min(scrape_date) AS valid_from, CAST(lead(min(scrape_date)) OVER (PARTITION BY listing_type, "
    "listing_id ORDER BY period) - 1 AS DATE) AS valid_to, count(*) AS days_seen, min(price_lenient) AS price_lenient, "
    "min(size_numeric) AS size_numeric, min(bedrooms_numeric) AS bedrooms_numeric, min(bathrooms_numeric) AS bathrooms_numeric "
    "FROM n GROUP BY listing_type, listing_id, period"
)


def merge_listing_history(spark: SparkSession, table_dir: str, incoming: DataFrame) -> DataFrame:
    """Merge observations into the stored history table and return it."""
    return _next_version(spark, table_dir, lambda stored: history.merge_history(stored, incoming))


def listing_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each advert's periods without a change, so that its price and details on any past day can be looked up.

    Run again on the same folder, it adds what is new; late days may split periods.
    """
    table_dir = table_dir or new_dir(spark, "listing_history")
    return merge_listing_history(spark, table_dir, _observations(spark, data_dir)).select(*history.PERIOD_COLUMNS)


def current_listings(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Current-state table of adverts, brought up to date in one merge.

    Run again on the same folder, it adds what is new and keeps the rest.
    """
    table_dir = table_dir or new_dir(spark, "current_listings")
    return upsert_current_listings(spark, table_dir, _observations(spark, data_dir))


# --- bronze quality ----------------------------------------------------------

_FLAGS_SQL = (
    "SELECT record_id, COALESCE(listing_type NOT IN ('sale', 'rent'), true) AS bad_type, "
    "url IS NULL AS no_url, url IS NOT NULL AND NOT regexp_matches(url, 'cairo-.*/') AS no_area, "
    + Q.fn(Q.PRICE_STRICT, "price") + " IS NULL AS bad_price, "
    "coalesce(" + Q.fn(Q.SIZE_NUMERIC, "size") + ", 0) = 0 AS no_size, "
    "(bedrooms IS NOT NULL AND " + Q.fn(Q.ROOMS_NUMERIC, "bedrooms") + " IS NULL) OR "
    "(bathrooms IS NOT NULL AND " + Q.fn(Q.ROOMS_NUMERIC, "bathrooms") + " IS NULL) AS bad_rooms, "
    "CAST(timezone('UTC', landed_at) AS DATE) > scrape_date AS late FROM bronze_listings"
)

VALIDATE_BRONZE_SQL = (
    "SELECT *, NOT (bad_type OR no_url OR no_area OR bad_price) AS is_valid FROM (" + _FLAGS_SQL + ")"
)


def validate_bronze(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Rule flags of every bronze row; invalid rows are written to quarantine.

    The quarantine holds the full invalid rows with their flags, partitioned
    by listing type and day like bronze.
    """
    quarantine_dir = quarantine_dir or new_dir(spark, "quarantine")
    # Flags are cheap expressions: the returned rows rescan bronze rather
    # than storing every flagged row a second time.
    flagged = quality.validation_flags(tables.bronze_listings(spark, data_dir))
    lake.replace_days(flagged.filter(~F.col("is_valid")), quarantine_dir, "parquet")
    return flagged.select("record_id", *quality.FLAG_COLUMNS, "is_valid")


BRONZE_QUALITY_REPORT_SQL = (
    "WITH f AS (" + VALIDATE_BRONZE_SQL + ") SELECT b.listing_type, b.scrape_date, count(*) AS rows, "
    "count(*) - count(DISTINCT (b.url, b.price)) AS repeats, "
    "count(*) FILTER (WHERE b.url IS NULL) AS no_url, "
    "count(*) FILTER (WHERE b.price IS NULL) AS no_price, "
    "count(*) FILTER (WHERE b.size IS NULL) AS no_size, "
    "count(*) FILTER (WHERE b.title IS NULL) AS no_title, "
    "count(*) FILTER (WHERE f.bad_price) AS bad_price, count(*) FILTER (WHERE f.no_area) AS no_area, "
    "count(*) FILTER (WHERE f.bad_rooms) AS bad_rooms, count(*) FILTER (WHERE f.late) AS late, "
    "count(*) FILTER (WHERE NOT f.is_valid) AS invalid "
    "FROM bronze_listings b JOIN f ON b.record_id = f.record_id GROUP BY ALL"
)


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data-quality report of landed bronze rows."""
    return quality.quality_report(tables.bronze_listings(spark, data_dir))


# --- price distributions -------------------------------------------------------

_RATIOS_CTE = (
    Q.SILVER_CTE + ", r AS (SELECT record_id, " + Q.fn(Q.FILL_AREA, "area") + " AS area, "
    "CASE WHEN size_numeric > 0 THEN " + Q.fn(Q.PRICE_STRICT, "price")
    + " / size_numeric END AS ratio FROM silver WHERE listing_type = 'sale'), "
    "ratios AS (SELECT *, count(*) OVER (PARTITION BY area) AS n, row_number() OVER ("
    "PARTITION BY area ORDER BY ratio, record_id) AS rk FROM r WHERE ratio IS NOT NULL)"
)

APPROX_AREA_PRICE_QUANTILES_SQL = (
    "WITH " + _RATIOS_CTE + " SELECT area, any_value(n) AS rows, "
    "max(ratio) FILTER (WHERE rk = ceil(0.5 * n)) AS p50, "
    "max(ratio) FILTER (WHERE rk = ceil(0.9 * n)) AS p90 FROM ratios GROUP BY area"
)


def approx_area_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of price per m² per area."""
    return stats.approx_price_quantiles(market.sale_rows(silver(spark, data_dir, MARKET_RAW)))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct adverts per listing type and area."""
    return stats.approx_distinct_listings(silver(spark, data_dir, []))


AREA_PRICE_OUTLIERS_SQL = (
    "WITH " + _RATIOS_CTE + ", med AS (SELECT area, ratio AS area_median FROM ratios "
    "WHERE rk = ceil(n / 2) AND n >= 5) SELECT r.record_id, r.area, r.ratio, m.area_median "
    "FROM ratios r JOIN med m ON r.area = m.area "
    "WHERE r.ratio < m.area_median / 5 OR r.ratio > m.area_median * 5"
)


def area_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale snapshots priced far from their area's median price per m²."""
    return stats.price_outliers(market.sale_rows(silver(spark, data_dir, MARKET_RAW, store=True)))


def stratified_listing_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible review sample of model rows, a fixed fraction per area."""
    from listinglake.plans.model import model_rows

    rows = model_rows(spark, data_dir, store=True)
    sample = sampling.stratified_sample(rows, "area", fraction, seed)
    return sample.select("listing_id", "price", "area", "url")


def relisted_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverts that look like the same home relisted under a new listing id."""
    return history.relisted_adverts(_observations(spark, data_dir, [*FEATURE_RAW, "title"], store=True))


def relisting_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well relisted adverts are linked, against pairs that people reviewed.

    The reviewed adverts go through the same rule as all others.  Returns each
    pair with its label and whether the rule takes it for one home; precision
    and recall are logged.
    """
    obs = _observations(spark, data_dir, [*FEATURE_RAW, "title"], store=True, table="relisting_listings")
    homes = history.relisted_homes(obs.select(*history.ADVERT).distinct(), history.relisted_adverts(obs))
    linked = checkpointed(history.linked_pairs(tables.read_table(spark, data_dir, "relisting_pairs"), homes))
    accuracy = history.link_accuracy(linked).collect()[0]
    log.info("relisting links: precision %s, recall %s", accuracy["precision"], accuracy["recall"])
    return linked


_ADVERT_AREAS_CTE = (
    "obs_all AS (SELECT listing_type, " + Q.fn(Q.LISTING_ID, "url") + " AS listing_id, scrape_date, "
    "record_id, area, " + Q.fn(Q.PRICE_LENIENT, "price") + " AS price_lenient FROM silver), "
    "obs2 AS (SELECT * FROM obs_all WHERE listing_id IS NOT NULL AND listing_id <> ''), "
    "areas AS (SELECT listing_type, listing_id, " + Q.fn(Q.FILL_AREA, "area") + " AS area FROM obs2 "
    "QUALIFY row_number() OVER (PARTITION BY listing_type, listing_id ORDER BY scrape_date DESC, "
    "record_id) = 1)"
)

TIME_ON_MARKET_BY_AREA_SQL = (
    "WITH " + Q.DAILY_PRICES_CTE + ", " + _ADVERT_AREAS_CTE + ", "
    "life AS (SELECT listing_type, listing_id, min(scrape_date) AS first_seen, "
    "max(scrape_date) AS last_seen FROM daily GROUP BY ALL), "
    "last_day AS (SELECT listing_type, max(scrape_date) AS d FROM daily GROUP BY ALL), "
    "j AS (SELECT l.*, a.area, l.last_seen < d.d AS ended, l.last_seen - l.first_seen + 1 AS days "
    "FROM life l JOIN areas a USING (listing_type, listing_id) JOIN last_day d USING (listing_type)) "
    "SELECT listing_type, area, count(*) FILTER (WHERE ended) AS ended_adverts, "
    "count(*) FILTER (WHERE NOT ended) AS active_adverts, "
    "avg(days) FILTER (WHERE ended) AS avg_days_on_market, "
    "CAST(max(days) FILTER (WHERE ended) AS INTEGER) AS max_days_on_market FROM j GROUP BY ALL"
)


def time_on_market_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long adverts stay listed, per listing type and area."""
    return history.time_on_market(_observations(spark, data_dir, store=True))


TIME_ON_MARKET_QUANTILES_SQL = (
    "WITH cur AS (" + CURRENT_LISTINGS_SQL + "), s AS (WITH " + Q.SILVER_CTE + " SELECT listing_type, "
    "max(scrape_date) AS d FROM silver GROUP BY ALL), "
    "a AS (SELECT listing_type, " + Q.fn(Q.FILL_AREA, "area") + " AS area, scrape_date < d AS gone, "
    "scrape_date - first_seen + 1 AS days FROM cur JOIN s USING (listing_type)), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY listing_type, area, gone ORDER BY days) AS rk, "
    "count(*) OVER (PARTITION BY listing_type, area, gone) AS n FROM a) "
    "SELECT listing_type, area, count(*) FILTER (WHERE gone) AS ended, "
    "count(*) FILTER (WHERE NOT gone) AS still_listed, avg(days) FILTER (WHERE gone) AS mean_days, "
    "min(days) FILTER (WHERE gone AND 2 * rk >= n) AS median_days, "
    "min(days) FILTER (WHERE gone AND 10 * rk >= 9 * n) AS p90_days FROM r GROUP BY ALL"
)


def time_on_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile days on market, next to the mean, which a few long-lived adverts distort."""
    rows = silver(spark, data_dir, FEATURE_RAW, store=True)
    current = history.merge_current(None, history.as_current_rows(history.observations(rows)))
    return history.time_on_market_quantiles(current, rows.groupBy("listing_type").agg(F.max("scrape_date").alias("last_day")))


PRICE_CUT_SHARE_SQL = (
    "WITH " + Q.DAILY_PRICES_CTE + ", " + _ADVERT_AREAS_CTE + ", "
    "sale AS (SELECT * FROM daily WHERE listing_type = 'sale'), "
    "p AS (SELECT listing_id, scrape_date, daily_price, lag(daily_price) OVER (PARTITION BY "
    "listing_id ORDER BY scrape_date) AS old FROM sale WHERE daily_price IS NOT NULL), "
    "cuts AS (SELECT DISTINCT listing_id, CAST(date_trunc('week', scrape_date) AS DATE) AS w "
    "FROM p WHERE old IS NOT NULL AND daily_price <> old AND (daily_price - old) / NULLIF(old, 0) < 0), "
    "seen AS (SELECT DISTINCT listing_id, CAST(date_trunc('week', scrape_date) AS DATE) AS w FROM sale) "
    "SELECT a.area, s.w AS week_start, count(*) AS active_adverts, count(c.listing_id) AS cut_adverts, "
    "count(c.listing_id) / count(*) AS cut_share FROM seen s LEFT JOIN cuts c USING (listing_id, w) "
    "JOIN areas a ON a.listing_type = 'sale' AND a.listing_id = s.listing_id GROUP BY a.area, s.w"
)


def price_cut_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of active sale adverts cut each week, per area."""
    return history.price_cut_share(_observations(spark, data_dir, store=True))
