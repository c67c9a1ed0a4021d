"""Gold market measures: prices, rents and yields per area.

All aggregates are plain ``groupBy().agg()`` with partial aggregation, so the
hot area (a large share of all rows) is summed on the map side before the
shuffle.  Joins are between per-area aggregates; their size is measured at
run time by adaptive execution, which broadcasts them when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake import functions as LF


def price_strict() -> Column:
    return LF.cast_price_strict("price")


def market_measures(price: Column | None = None) -> list[Column]:
    """listing_count (all rows), mean price, and mean of price per m²."""
    price = price if price is not None else price_strict()
    size = F.col("size_numeric")
    ratio = F.when(size != 0, F.try_divide(price, size.cast("double")))
    return [
        F.count(F.lit(1)).alias("listing_count"),
        F.avg(price).alias("avg_price"),
        F.avg(ratio).alias("avg_price_per_m2"),
    ]


def sale_rows(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("listing_type") == "sale")


def rent_rows(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("listing_type") == "rent")


def with_filled_area(df: DataFrame) -> DataFrame:
    return df.withColumn("area", LF.fill_area("area"))


def market_overview(sale: DataFrame) -> DataFrame:
    """Per area (NULL and '' filled as 'unknown'): count and mean prices.

    Every snapshot counts, so an advert seen on ten days counts ten times.
    """
    return with_filled_area(sale).groupBy("area").agg(*market_measures())


def rent_overview(rent: DataFrame) -> DataFrame:
    """Per raw area (NULL and '' are groups of their own): count and mean rent."""
    return rent.groupBy("area").agg(
        F.count(F.lit(1)).alias("rent_listing_count"),
        F.avg(price_strict()).alias("avg_monthly_rent"),
    )


def yield_percent(rent: Column, price: Column) -> Column:
    """Gross annual yield: a year of monthly rent over the price, in percent."""
    return F.try_divide(rent * 12, F.when(price != 0, price)) * 100


def rental_yield(market: DataFrame, rent: DataFrame) -> DataFrame:
    """Areas present on both sides (NULL never matches) with their yield."""
    joined = market.join(rent.filter(F.col("area").isNotNull()), "area", "inner")
    return joined.withColumn(
        "rental_yield_percent",
        yield_percent(F.col("avg_monthly_rent"), F.col("avg_price")),
    )


def daily_market_trend(sale: DataFrame) -> DataFrame:
    """Market measures per raw area and scrape date."""
    return sale.groupBy("area", "scrape_date").agg(*market_measures())


def daily_yield_trend(silver: DataFrame) -> DataFrame:
    """Yield per area and day, for areas and days with both sale and rent rows."""
    known = silver.filter(F.col("area").isNotNull() & (F.col("area") != ""))
    sale = daily_market_trend(sale_rows(known)).select(
        "area", "scrape_date", "listing_count", "avg_price"
    )
    rent = rent_rows(known).groupBy("area", "scrape_date").agg(
        F.count(F.lit(1)).alias("rent_listing_count"),
        F.avg(price_strict()).alias("avg_monthly_rent"),
    )
    joined = sale.join(rent, ["area", "scrape_date"], "inner")
    return joined.withColumn(
        "rental_yield_percent",
        yield_percent(F.col("avg_monthly_rent"), F.col("avg_price")),
    )


def missing_area_count(sale: DataFrame) -> DataFrame:
    """Sale snapshots whose area could not be read, and all sale snapshots."""
    area = F.col("area")
    return sale.agg(
        F.count_if(area.isNull() | (area == "")).alias("missing_area"),
        F.count(F.lit(1)).alias("total"),
    )


def market_by_size_bin(sale: DataFrame) -> DataFrame:
    """Market measures per filled area and size bin."""
    return (
        with_filled_area(sale)
        .withColumn("size_bin", LF.size_bin("size_numeric"))
        .groupBy("area", "size_bin")
        .agg(*market_measures())
    )


def hot_area_daily_share(sale: DataFrame) -> DataFrame:
    """Each area's share of a day's sale snapshots and its rank that day.

    The window runs over the per-(day, area) aggregate, whose partitions hold
    one row per area, not over the snapshots.
    """
    from pyspark.sql import Window

    counts = with_filled_area(sale).groupBy("scrape_date", "area").agg(
        F.count(F.lit(1)).alias("rows")
    )
    day = Window.partitionBy("scrape_date")
    ranked = Window.partitionBy("scrape_date").orderBy(F.col("rows").desc(), F.col("area"))
    return counts.select(
        "scrape_date",
        "area",
        "rows",
        (F.col("rows") / F.sum("rows").over(day)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def yield_by_size_bin(silver: DataFrame) -> DataFrame:
    """Rental yield per area and size bin with both sale and rent rows."""
    rent = rent_rows(silver).withColumn("size_bin", LF.size_bin("size_numeric")).groupBy("area", "size_bin").agg(
        F.count(F.lit(1)).alias("rent_listing_count"), F.avg(price_strict()).alias("avg_monthly_rent")
    )
    joined = market_by_size_bin(sale_rows(silver)).drop("avg_price_per_m2").join(rent, ["area", "size_bin"])
    return joined.withColumn("rental_yield_percent", yield_percent(F.col("avg_monthly_rent"), F.col("avg_price")))


def market_by_city(silver: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Sale and rent measures and yield per city and area, from one aggregate over silver.

    City and area are read from the URL (see ``city_and_slug``); 'unknown' stands
    for either where the URL doesn't tell.
    """
    city, slug = LF.city_and_slug("url", cities)
    sale = F.col("listing_type") == "sale"
    rows = silver.filter(F.col("listing_type").isin("sale", "rent")).withColumn("_slug", slug).withColumn("city", LF.fill_area(city))
    rows = rows.withColumn("area", LF.fill_area(LF.area_of("_slug")))
    price, size = price_strict(), F.col("size_numeric")
    per_m2 = F.try_divide(price, F.when(size != 0, size.cast("double")))
    by_area = rows.groupBy("city", "area").agg(
        F.count_if(sale).alias("listing_count"),
        F.avg(F.when(sale, price)).alias("avg_price"),
        F.avg(F.when(sale, per_m2)).alias("avg_price_per_m2"),
        F.count_if(~sale).alias("rent_listing_count"),
        F.avg(F.when(~sale, price)).alias("avg_monthly_rent"),
    )
    known = F.col("area") != LF.UNKNOWN_AREA
    yields = F.when(known, yield_percent(F.col("avg_monthly_rent"), F.col("avg_price")))
    return by_area.withColumn("rental_yield_percent", yields)
