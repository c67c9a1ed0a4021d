"""Dashboard queries over the gold tables and the fair-value scores.

Filters and KPIs are lazy DataFrame operations, so they are pushed into the
plans that produce the gold tables.  Sorted tables get a total order (ties
broken by their key) and NULLs last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.functions.location import UNKNOWN_AREA
from listinglake.operators.ranking import top_k, with_position


def known_area(df: DataFrame) -> DataFrame:
    """Drop the 'unknown' area; NULL areas are kept."""
    return df.filter(~F.col("area").eqNullSafe(UNKNOWN_AREA))


def enough_listings(df: DataFrame, n: int = 5) -> DataFrame:
    """Known areas with at least ``n`` sale snapshots (rent volume not checked)."""
    return known_area(df).filter(F.col("listing_count") >= n)


def market_kpis(market: DataFrame, n: int = 5) -> DataFrame:
    """Total listings, number of areas and unweighted mean of area mean prices."""
    kept = enough_listings(market, n)
    return kept.agg(
        F.coalesce(F.sum("listing_count"), F.lit(0)).cast("long").alias("total_listings"),
        F.count(F.lit(1)).alias("areas"),
        F.avg("avg_price").alias("mean_avg_price"),
    )


def yield_kpis(yields: DataFrame, n: int = 5) -> DataFrame:
    """Number of areas shown, best yield and unweighted mean yield."""
    kept = enough_listings(yields, n)
    return kept.agg(
        F.count(F.lit(1)).alias("areas"),
        F.max("rental_yield_percent").alias("best_yield"),
        F.avg("rental_yield_percent").alias("mean_yield"),
    )


def priciest_area(market: DataFrame, n: int = 5) -> DataFrame:
    """The area with the highest mean price per m² (NULL lowest, ties by area)."""
    kept = enough_listings(market, n)
    return (
        kept.orderBy(F.col("avg_price_per_m2").desc_nulls_last(), F.col("area"))
        .limit(1)
        .select("area", "avg_price_per_m2")
    )


def dashboard_figures(market: DataFrame, yields: DataFrame, n: int = 5) -> DataFrame:
    """The headline figures of the market and rental-yield pages, one row each.

    ``area`` names the area that holds a best value (ties: the smaller name).
    Without any area shown, counts are 0 and other figures NULL.
    """

    def page(kept: DataFrame, page: str, measure: str, best: str, figures: dict[str, Column]) -> DataFrame:
        first = F.min(F.when(F.col(measure).isNotNull(), F.struct((-F.col(measure)).alias("less"), F.col("area").alias("area"))))
        row = kept.agg(first.alias("_best"), *[value.cast("double").alias(name) for name, value in figures.items()])
        no_area = F.lit(None).cast("string")
        listed = [F.struct(F.lit(name).alias("figure"), no_area.alias("area"), F.col(name).alias("value")) for name in figures]
        listed.append(F.struct(F.lit(best).alias("figure"), F.col("_best.area").alias("area"), (-F.col("_best.less")).alias("value")))
        return row.select(F.lit(page).alias("page"), F.inline(F.array(*listed)))

    total = F.coalesce(F.sum("listing_count"), F.lit(0))
    areas = F.count(F.lit(1))
    market_figures = {"total_listings": total, "areas": areas, "mean_avg_price": F.avg("avg_price")}
    yield_figures = {"areas": areas, "mean_yield": F.avg("rental_yield_percent")}
    return page(enough_listings(market, n), "market", "avg_price_per_m2", "priciest_area", market_figures).unionByName(
        page(enough_listings(yields, n), "yield", "rental_yield_percent", "best_yield", yield_figures)
    )


def top_areas_by_price(market: DataFrame, k: int = 15, n: int = 5) -> DataFrame:
    order = [F.col("avg_price_per_m2").desc_nulls_last(), F.col("area").asc()]
    return top_k(enough_listings(market, n), order, k).select(
        "rank", "area", "avg_price_per_m2"
    )


def top_areas_by_yield(yields: DataFrame, k: int = 15, n: int = 5) -> DataFrame:
    order = [F.col("rental_yield_percent").desc_nulls_last(), F.col("area").asc()]
    return top_k(enough_listings(yields, n), order, k).select(
        "rank", "area", "listing_count", "rental_yield_percent"
    )


def _whole(c: str):
    return F.bround(F.col(c), 0).cast("long")


def market_table(market: DataFrame, n: int = 5) -> DataFrame:
    """Areas by listing count, means rounded half to even to whole numbers."""
    kept = enough_listings(market, n)
    order = [F.col("listing_count").desc(), F.col("area").asc()]
    return with_position(kept, order).select(
        F.col("position").cast("int").alias("position"),
        "area",
        "listing_count",
        _whole("avg_price").alias("avg_price"),
        _whole("avg_price_per_m2").alias("avg_price_per_m2"),
    )


def yield_table(yields: DataFrame, n: int = 5) -> DataFrame:
    """Areas by unrounded yield; prices and rents whole, yield to 2 places."""
    kept = enough_listings(yields, n)
    order = [F.col("rental_yield_percent").desc_nulls_last(), F.col("area").asc()]
    return with_position(kept, order).select(
        F.col("position").cast("int").alias("position"),
        "area",
        "listing_count",
        _whole("avg_price").alias("avg_price"),
        _whole("avg_monthly_rent").alias("avg_monthly_rent"),
        F.bround("rental_yield_percent", 2).alias("rental_yield_percent"),
    )


def deals(scored: DataFrame, pct: float = 20) -> DataFrame:
    """Scored listings at least ``pct`` percent below their predicted value."""
    return known_area(scored).filter(F.col("fair_value_score") <= -pct)


def deal_finder(scored: DataFrame, pct: float = 20) -> DataFrame:
    """Deals, best first, with whole-number price and prediction."""
    order = [F.col("fair_value_score").asc(), F.col("listing_id").asc(), F.col("price").asc()]
    return with_position(deals(scored, pct), order).select(
        F.col("position").cast("int").alias("position"),
        "listing_id",
        "area",
        _whole("price").alias("price"),
        _whole("prediction").alias("prediction"),
        "fair_value_score",
        "url",
    )


def deal_kpis(scored: DataFrame, pct: float = 20) -> DataFrame:
    return deals(scored, pct).agg(
        F.count(F.lit(1)).alias("deals"),
        F.min("fair_value_score").alias("best_score"),
    )


def most_undervalued(scored: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` lowest scores, 'unknown' area included, NULL scores last."""
    order = [
        F.col("fair_value_score").asc_nulls_last(),
        F.col("listing_id").asc(),
        F.col("price").asc(),
    ]
    return top_k(scored, order, k, name="position").select(
        "position", "listing_id", "price", "url", "area", "prediction", "fair_value_score"
    )


def area_mispricing(scored: DataFrame, pct: float = 20) -> DataFrame:
    """Per area: scored rows, under- and overpriced counts, mean score."""
    s = F.col("fair_value_score")
    return (
        scored.filter(s.isNotNull())
        .groupBy("area")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.count_if(s <= -pct).alias("under"),
            F.count_if(s >= pct).alias("over"),
            F.avg(s).alias("mean_score"),
        )
        .withColumn("under_share", F.col("under") / F.col("scored"))
    )
