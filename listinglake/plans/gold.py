"""Gold jobs: market overview, rents and rental yield per area, and the
dashboard queries over them.

Given the folder of a finished gold job (``gold_dir``), a dashboard query reads
its stored tables instead of going back to bronze.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake import functions as LF
from listinglake.operators import market, reports
from listinglake.operators.ranking import keep_first, latest_first
from listinglake.plans import sql_fragments as Q
from listinglake.plans.listings import MARKET_RAW, silver
from listinglake.sources import lake, tables
from listinglake.sources.schemas import GOLD_MARKET, GOLD_YIELD
from listinglake.sources.workspace import checkpointed, new_dir


def gold_market(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    """Market overview per area over all sale snapshots (not persisted)."""
    rows = rows if rows is not None else silver(spark, data_dir, MARKET_RAW)
    return market.market_overview(market.sale_rows(rows))


def gold_rent(spark: SparkSession, data_dir: str, rows: DataFrame | None = None) -> DataFrame:
    rows = rows if rows is not None else silver(spark, data_dir, MARKET_RAW)
    return market.rent_overview(market.rent_rows(rows))


def gold_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market and rent sides from one aggregate over silver, a row per type and area."""
    sale, rent = _sides(checkpointed(measures_by_area(silver(spark, data_dir, MARKET_RAW))))
    return market.rental_yield(sale, rent)


def measures_by_area(silver_rows: DataFrame) -> DataFrame:
    """Sale and rent measures per area in one pass over silver."""
    is_sale = F.col("listing_type") == "sale"
    keyed = silver_rows.filter(F.col("listing_type").isin("sale", "rent")).withColumn(
        "area", F.when(is_sale, LF.fill_area("area")).otherwise(F.col("area"))
    )
    return keyed.groupBy("listing_type", "area").agg(*market.market_measures())


def _sides(by_area: DataFrame) -> tuple[DataFrame, DataFrame]:
    sale = by_area.filter(F.col("listing_type") == "sale").select(*GOLD_MARKET.fieldNames())
    rent = by_area.filter(F.col("listing_type") == "rent").select(
        "area",
        F.col("listing_count").alias("rent_listing_count"),
        F.col("avg_price").alias("avg_monthly_rent"),
    )
    return sale, rent


def stored_market(spark: SparkSession, data_dir: str, gold_dir: str | None = None) -> DataFrame:
    """The market table that ``build_gold`` left in ``gold_dir``; without a folder, one made from bronze."""
    if gold_dir is None:
        return gold_market(spark, data_dir)
    return spark.read.schema(GOLD_MARKET).parquet(gold_paths(gold_dir)["market"])


def stored_yield(spark: SparkSession, data_dir: str, gold_dir: str | None = None) -> DataFrame:
    """The yield table that ``build_gold`` left in ``gold_dir``; without a folder, one made from bronze."""
    if gold_dir is None:
        return gold_yield(spark, data_dir)
    return spark.read.schema(GOLD_YIELD).parquet(gold_paths(gold_dir)["rental_yield"])


def gold_paths(out_dir: str) -> dict[str, str]:
    """Where ``build_gold`` puts its tables and exports."""
    return {
        "by_area": f"{out_dir}/gold/by_type_and_area",
        "market": f"{out_dir}/gold/market",
        "rental_yield": f"{out_dir}/gold/rental_yield",
        "market_csv": f"{out_dir}/exports/market_csv",
        "rental_yield_csv": f"{out_dir}/exports/rental_yield_csv",
    }


def build_gold(silver_rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the gold market and yield tables and their one-file CSV exports.

    Sale and rent measures come from one aggregate over silver (one scan),
    which is written first; the market table, the rent side and the yield
    join are then derived from that per-area table, never from silver again.
    """
    spark = silver_rows.sparkSession
    paths = gold_paths(out_dir)
    lake.write_gold(measures_by_area(silver_rows), paths["by_area"])
    sale, rent = _sides(spark.read.parquet(paths["by_area"]))
    lake.write_gold(sale, paths["market"])
    lake.export_csv(spark.read.parquet(paths["market"]), paths["market_csv"])
    yields = market.rental_yield(spark.read.parquet(paths["market"]), rent)
    lake.write_gold(yields.select(*GOLD_YIELD.fieldNames()), paths["rental_yield"])
    lake.export_csv(spark.read.parquet(paths["rental_yield"]), paths["rental_yield_csv"])
    return paths


BUILD_GOLD_MARKET_SQL = "WITH " + Q.GOLD_CTES + " SELECT * FROM gold_market"


def build_gold_market(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold job; returns the market table as written."""
    paths = build_gold(silver(spark, data_dir, MARKET_RAW), out_dir or new_dir(spark, "gold"))
    return spark.read.schema(GOLD_MARKET).parquet(paths["market"])


RENTAL_YIELD_SQL = "WITH " + Q.GOLD_CTES + " SELECT * FROM rental_yield"


def rental_yield(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold job; returns the rental-yield table as written."""
    paths = build_gold(silver(spark, data_dir, MARKET_RAW), out_dir or new_dir(spark, "gold"))
    return spark.read.schema(GOLD_YIELD).parquet(paths["rental_yield"])


EXPORT_GOLD_CSV_SQL = BUILD_GOLD_MARKET_SQL


def export_gold_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the gold market table to one CSV file and read it back."""
    out_dir = out_dir or new_dir(spark, "export")
    path = f"{out_dir}/market_csv"
    lake.export_csv(gold_market(spark, data_dir), path)
    return lake.read_export(spark, path, GOLD_MARKET)


RENT_OVERVIEW_SQL = "WITH " + Q.GOLD_CTES + " SELECT * FROM rent_gold"


def rent_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent count and mean monthly rent per raw area."""
    return gold_rent(spark, data_dir)


DAILY_MARKET_TREND_SQL = (
    "WITH " + Q.SILVER_CTE + " SELECT area, scrape_date, count(*) AS listing_count, "
    "avg(" + Q.fn(Q.PRICE_STRICT, "price") + ") AS avg_price, "
    "avg(CASE WHEN size_numeric <> 0 THEN " + Q.fn(Q.PRICE_STRICT, "price")
    + " / size_numeric END) AS avg_price_per_m2 FROM silver WHERE listing_type = 'sale' "
    "GROUP BY area, scrape_date"
)


def daily_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market measures per raw area and scrape date."""
    return market.daily_market_trend(market.sale_rows(silver(spark, data_dir, MARKET_RAW)))


DAILY_YIELD_TREND_SQL = (
    "WITH " + Q.SILVER_CTE + ", k AS (SELECT *, " + Q.fn(Q.PRICE_STRICT, "price")
    + " AS p FROM silver WHERE area IS NOT NULL AND area <> ''), "
    "s AS (SELECT area, scrape_date, count(*) AS listing_count, avg(p) AS avg_price FROM k "
    "WHERE listing_type = 'sale' GROUP BY ALL), "
    "r AS (SELECT area, scrape_date, count(*) AS rent_listing_count, avg(p) AS avg_monthly_rent "
    "FROM k WHERE listing_type = 'rent' GROUP BY ALL) "
    "SELECT s.area, s.scrape_date, s.listing_count, s.avg_price, r.rent_listing_count, "
    "r.avg_monthly_rent, r.avg_monthly_rent * 12 / NULLIF(s.avg_price, 0) * 100 "
    "AS rental_yield_percent FROM s JOIN r ON s.area = r.area AND s.scrape_date = r.scrape_date"
)


def daily_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental yield per area and day."""
    return market.daily_yield_trend(silver(spark, data_dir, MARKET_RAW, store=True))


MISSING_AREA_COUNT_SQL = (
    "WITH " + Q.SILVER_CTE + " SELECT count(*) FILTER (WHERE area IS NULL OR area = '') "
    "AS missing_area, count(*) AS total FROM silver WHERE listing_type = 'sale'"
)


def missing_area_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale snapshots without a readable area, and all sale snapshots."""
    return market.missing_area_count(market.sale_rows(silver(spark, data_dir, MARKET_RAW)))


MARKET_OVERVIEW_UNIQUE_SQL = (
    "WITH " + Q.SILVER_CTE + ", s AS (SELECT *, " + Q.fn(Q.LISTING_ID, "url") + " AS lid, "
    + Q.fn(Q.PRICE_STRICT, "price") + " AS p FROM silver WHERE listing_type = 'sale'), "
    "kept AS (SELECT * FROM s WHERE lid IS NULL OR lid = '' UNION ALL "
    "SELECT * FROM s WHERE lid <> '' QUALIFY row_number() OVER ("
    "PARTITION BY lid ORDER BY scrape_date DESC, record_id) = 1) "
    "SELECT " + Q.fn(Q.FILL_AREA, "area") + " AS area, count(*) AS listing_count, "
    "avg(p) AS avg_price, avg(CASE WHEN size_numeric <> 0 THEN p / size_numeric END) "
    "AS avg_price_per_m2 FROM kept GROUP BY 1"
)


def market_overview_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market overview counting each advert once, at its latest observation.

    Rows without a listing id cannot be matched across days and are each
    kept.  The survivor per id comes from an aggregate, so a long-lived
    advert's many snapshots collapse on the map side.
    """
    sale = market.sale_rows(silver(spark, data_dir, MARKET_RAW)).withColumn(
        "listing_id", LF.listing_id("url")
    )
    # Rows without an id get a key of their own, so they are all kept; one
    # survivor pass covers both kinds of row.
    no_id = F.col("listing_id").isNull() | (F.col("listing_id") == "")
    key = F.when(no_id, F.concat(F.lit("row:"), F.col("record_id").cast("string"))).otherwise(
        F.concat(F.lit("id:"), F.col("listing_id"))
    )
    latest = keep_first(
        sale.withColumn("_advert", key), ["_advert"], [latest_first("scrape_date"), F.col("record_id")]
    )
    return market.market_overview(latest.drop("_advert"))


def _dashboard_sql(body: str) -> str:
    return "WITH " + Q.GOLD_CTES + ", kept_market AS (SELECT * FROM gold_market WHERE area <> 'unknown' " \
        "AND listing_count >= 5), kept_yield AS (SELECT * FROM rental_yield WHERE area <> 'unknown' " \
        "AND listing_count >= 5) " + body


MARKET_KPIS_SQL = _dashboard_sql(
    "SELECT CAST(coalesce(sum(listing_count), 0) AS BIGINT) AS total_listings, "
    "count(*) AS areas, avg(avg_price) AS mean_avg_price FROM kept_market"
)


def market_kpis(spark: SparkSession, data_dir: str, n: int = 5, gold_dir: str | None = None) -> DataFrame:
    """Headline figures of the market dashboard."""
    return reports.market_kpis(stored_market(spark, data_dir, gold_dir), n)


YIELD_KPIS_SQL = _dashboard_sql(
    "SELECT count(*) AS areas, max(rental_yield_percent) AS best_yield, "
    "avg(rental_yield_percent) AS mean_yield FROM kept_yield"
)


def yield_kpis(spark: SparkSession, data_dir: str, n: int = 5, gold_dir: str | None = None) -> DataFrame:
    """Headline figures of the rental-yield dashboard."""
    return reports.yield_kpis(stored_yield(spark, data_dir, gold_dir), n)


PRICIEST_AREA_SQL = _dashboard_sql(
    "SELECT area, avg_price_per_m2 FROM kept_market "
    "ORDER BY avg_price_per_m2 DESC NULLS LAST, area LIMIT 1"
)


def priciest_area(spark: SparkSession, data_dir: str, n: int = 5, gold_dir: str | None = None) -> DataFrame:
    """The area with the highest mean price per m²."""
    return reports.priciest_area(stored_market(spark, data_dir, gold_dir), n)


TOP_AREAS_BY_PRICE_SQL = _dashboard_sql(
    "SELECT CAST(row_number() OVER (ORDER BY avg_price_per_m2 DESC NULLS LAST, area) AS INTEGER) "
    "AS rank, area, avg_price_per_m2 FROM kept_market "
    "ORDER BY avg_price_per_m2 DESC NULLS LAST, area LIMIT 15"
)


def top_areas_by_price(spark: SparkSession, data_dir: str, k: int = 15, n: int = 5, gold_dir: str | None = None) -> DataFrame:
    """Top areas by mean price per m²."""
    return reports.top_areas_by_price(stored_market(spark, data_dir, gold_dir), k, n)


TOP_AREAS_BY_YIELD_SQL = _dashboard_sql(
    "SELECT CAST(row_number() OVER (ORDER BY rental_yield_percent DESC NULLS LAST, area) "
    "AS INTEGER) AS rank, area, listing_count, rental_yield_percent FROM kept_yield "
    "ORDER BY rental_yield_percent DESC NULLS LAST, area LIMIT 15"
)


def top_areas_by_yield(spark: SparkSession, data_dir: str, k: int = 15, n: int = 5, gold_dir: str | None = None) -> DataFrame:
    """Which areas give the best gross rental yield?"""
    return reports.top_areas_by_yield(stored_yield(spark, data_dir, gold_dir), k, n)


MARKET_TABLE_SQL = _dashboard_sql(
    "SELECT CAST(row_number() OVER (ORDER BY listing_count DESC, area) AS INTEGER) AS position, "
    "area, listing_count, CAST(round_even(avg_price, 0) AS BIGINT) AS avg_price, "
    "CAST(round_even(avg_price_per_m2, 0) AS BIGINT) AS avg_price_per_m2 FROM kept_market"
)


def market_table(spark: SparkSession, data_dir: str, n: int = 5, gold_dir: str | None = None) -> DataFrame:
    """The market dashboard's table, busiest areas first."""
    return reports.market_table(stored_market(spark, data_dir, gold_dir), n)


YIELD_TABLE_SQL = _dashboard_sql(
    "SELECT CAST(row_number() OVER (ORDER BY rental_yield_percent DESC NULLS LAST, area) "
    "AS INTEGER) AS position, area, listing_count, "
    "CAST(round_even(avg_price, 0) AS BIGINT) AS avg_price, "
    "CAST(round_even(avg_monthly_rent, 0) AS BIGINT) AS avg_monthly_rent, "
    "round_even(rental_yield_percent, 2) AS rental_yield_percent FROM kept_yield"
)


def yield_table(spark: SparkSession, data_dir: str, n: int = 5, gold_dir: str | None = None) -> DataFrame:
    """The rental-yield dashboard's table, best yield first."""
    return reports.yield_table(stored_yield(spark, data_dir, gold_dir), n)


HOT_AREA_DAILY_SHARE_SQL = (
    "WITH " + Q.SILVER_CTE + ", c AS (SELECT scrape_date, " + Q.fn(Q.FILL_AREA, "area")
    + " AS area, count(*) AS rows FROM silver WHERE listing_type = 'sale' GROUP BY ALL) "
    "SELECT scrape_date, area, rows, rows / sum(rows) OVER (PARTITION BY scrape_date) AS share, "
    "CAST(row_number() OVER (PARTITION BY scrape_date ORDER BY rows DESC, area) AS INTEGER) "
    "AS rank FROM c"
)


def hot_area_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's share of a day's sale snapshots."""
    return market.hot_area_daily_share(market.sale_rows(silver(spark, data_dir, MARKET_RAW)))


MARKET_BY_SIZE_BIN_SQL = (
    "WITH " + Q.SILVER_CTE + " SELECT " + Q.fn(Q.FILL_AREA, "area") + " AS area, "
    + Q.fn(Q.SIZE_BIN, "size_numeric") + " AS size_bin, count(*) AS listing_count, "
    "avg(" + Q.fn(Q.PRICE_STRICT, "price") + ") AS avg_price, "
    "avg(CASE WHEN size_numeric <> 0 THEN " + Q.fn(Q.PRICE_STRICT, "price")
    + " / size_numeric END) AS avg_price_per_m2 FROM silver WHERE listing_type = 'sale' "
    "GROUP BY 1, 2"
)


def market_by_size_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale market measures per area and size bin."""
    return market.market_by_size_bin(market.sale_rows(silver(spark, data_dir, MARKET_RAW)))


YIELD_BY_SIZE_BIN_SQL = (
    "WITH " + Q.SILVER_CTE + ", sale AS (" + MARKET_BY_SIZE_BIN_SQL + "), rent AS (SELECT area, "
    + Q.fn(Q.SIZE_BIN, "size_numeric") + " AS size_bin, count(*) AS rent_listing_count, "
    "avg(" + Q.fn(Q.PRICE_STRICT, "price") + ") AS avg_monthly_rent FROM silver WHERE listing_type = 'rent' GROUP BY 1, 2) "
    "SELECT area, size_bin, listing_count, avg_price, rent_listing_count, avg_monthly_rent, "
    "avg_monthly_rent * 12 / NULLIF(avg_price, 0) * 100 AS rental_yield_percent FROM sale JOIN rent USING (area, size_bin)"
)


def yield_by_size_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental yield per area and size bin, so that rents are set against homes of similar size."""
    return market.yield_by_size_bin(silver(spark, data_dir, MARKET_RAW, store=True))


MULTI_CITY_GOLD_SQL = (
    "WITH " + Q.SILVER_CTE + ", cities AS (SELECT DISTINCT lower(city) AS city FROM search_targets), "
    "places AS (SELECT record_id, city, strpos(lower(url), city || '-') AS place, "
    "substr(url, strpos(lower(url), city || '-') + length(city) + 1) AS rest FROM silver, cities "
    "WHERE contains(lower(url), city || '-')), "
    "first AS (SELECT record_id, city, regexp_extract(rest, '^(.*)/', 1) AS slug FROM places WHERE contains(rest, '/') "
    "QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY place, length(city) DESC) = 1), "
    "r AS (SELECT listing_type = 'sale' AS sale, coalesce(f.city, 'unknown') AS city, "
    "coalesce(NULLIF(" + Q.fn(Q.AREA, "f.slug") + ", ''), 'unknown') AS area, " + Q.fn(Q.PRICE_STRICT, "price") + " AS p, "
    "NULLIF(size_numeric, 0) AS size FROM silver LEFT JOIN first f USING (record_id) WHERE listing_type IN ('sale', 'rent')), "
    "g AS (SELECT city, area, count(*) FILTER (WHERE sale) AS listing_count, avg(p) FILTER (WHERE sale) AS avg_price, "
    "avg(p / size) FILTER (WHERE sale) AS avg_price_per_m2, count(*) FILTER (WHERE NOT sale) AS rent_listing_count, "
    "avg(p) FILTER (WHERE NOT sale) AS avg_monthly_rent FROM r GROUP BY ALL) "
    "SELECT *, CASE WHEN area <> 'unknown' THEN avg_monthly_rent * 12 / NULLIF(avg_price, 0) * 100 END AS rental_yield_percent FROM g"
)


def multi_city_gold(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold for every city that the crawler searches; returns the table as written.

    City names come from the search targets, a configuration table.
    """
    cities = [r["city"] for r in tables.search_targets(spark, data_dir).select("city").distinct().collect()]
    path = f"{out_dir or new_dir(spark, 'gold')}/gold/market_by_city"
    by_city = market.market_by_city(silver(spark, data_dir, MARKET_RAW), cities)
    lake.write_gold(by_city, path)
    return spark.read.schema(by_city.schema).parquet(path)


DASHBOARD_FROM_GOLD_SQL = _dashboard_sql(
    "SELECT 'market' AS page, 'total_listings' AS figure, NULL AS area, CAST(coalesce(sum(listing_count), 0) AS DOUBLE) AS value FROM kept_market "
    "UNION ALL SELECT 'market', 'areas', NULL, count(*) FROM kept_market "
    "UNION ALL SELECT 'market', 'mean_avg_price', NULL, avg(avg_price) FROM kept_market "
    "UNION ALL SELECT 'market', 'priciest_area', min(area) FILTER (WHERE avg_price_per_m2 = (SELECT max(avg_price_per_m2) FROM kept_market)), "
    "max(avg_price_per_m2) FROM kept_market UNION ALL SELECT 'yield', 'areas', NULL, count(*) FROM kept_yield "
    "UNION ALL SELECT 'yield', 'best_yield', min(area) FILTER (WHERE rental_yield_percent = (SELECT max(rental_yield_percent) FROM kept_yield)), "
    "max(rental_yield_percent) FROM kept_yield UNION ALL SELECT 'yield', 'mean_yield', NULL, avg(rental_yield_percent) FROM kept_yield"
)


def dashboard_from_gold(spark: SparkSession, data_dir: str, gold_dir: str | None = None, n: int = 5) -> DataFrame:
    """All headline figures of the market and rental-yield dashboards, from stored gold alone.

    Gold is built first where ``gold_dir`` has none, or without a folder.
    """
    gold_dir = gold_dir or new_dir(spark, "gold")
    paths = gold_paths(gold_dir)
    stored = [lake.read_or_none(spark, paths[t], schema) for t, schema in (("market", GOLD_MARKET), ("rental_yield", GOLD_YIELD))]
    if any(table is None for table in stored):
        build_gold(silver(spark, data_dir, MARKET_RAW), gold_dir)
        stored = [stored_market(spark, data_dir, gold_dir), stored_yield(spark, data_dir, gold_dir)]
    return reports.dashboard_figures(*stored, n)
