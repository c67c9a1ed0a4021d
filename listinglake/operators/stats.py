"""Distribution statistics per area: approximate quantiles and distinct
counts for cheap refreshes, and exact medians for outlier checks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake import functions as LF
from listinglake.operators.market import with_filled_area
from listinglake.operators.ranking import with_position

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def price_per_m2(sale: DataFrame) -> DataFrame:
    """Sale rows with a usable price per m² (strict price, size above 0)."""
    price = LF.cast_price_strict("price")
    size = F.col("size_numeric")
    rows = with_filled_area(sale).withColumn(
        "ratio", F.when(size > 0, price / size.cast("double"))
    )
    return rows.filter(F.col("ratio").isNotNull())


def approx_price_quantiles(sale: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per area: ratio count and approximate median and 90th percentile.

    The sketches merge on the map side, so the cost does not depend on how
    many rows an area has; rank error is at most rows / accuracy.
    """
    q = F.percentile_approx("ratio", [0.5, 0.9], accuracy)
    return (
        price_per_m2(sale)
        .groupBy("area")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("area", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_listings(silver: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Snapshots and an estimate of distinct adverts per listing type and area."""
    lid = LF.listing_id("url")
    rows = with_filled_area(silver).withColumn("listing_id", lid)
    rows = rows.filter(F.col("listing_id").isNotNull() & (F.col("listing_id") != ""))
    return rows.groupBy("listing_type", "area").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.approx_count_distinct("listing_id", rsd).alias("distinct_listings"),
    )


def price_outliers(sale: DataFrame, factor: float = 5.0, min_rows: int = 5) -> DataFrame:
    """Sale snapshots whose price per m² is beyond ``factor`` × the area median.

    The median is exact: the lower median (rank ceil(n/2)) is read off a
    global sort by (area, ratio), which range partitioning spreads over many
    tasks even when one area holds a large share of the rows.
    """
    ratios = price_per_m2(sale).select("record_id", "area", "ratio")
    ranked = with_position(ratios, [F.col("area"), F.col("ratio"), F.col("record_id")], "_pos")
    per_area = ranked.groupBy("area").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    target = per_area.select(
        "area", "_n", (F.col("_first") + F.ceil(F.col("_n") / 2) - 1).alias("_pos")
    )
    medians = ranked.join(target, ["area", "_pos"]).select(
        "area", "_n", F.col("ratio").alias("area_median")
    )
    joined = ratios.join(medians.filter(F.col("_n") >= min_rows), "area")
    far = (F.col("ratio") < F.col("area_median") / factor) | (
        F.col("ratio") > F.col("area_median") * factor
    )
    return joined.filter(far).select("record_id", "area", "ratio", "area_median")


def quantiles_from_counts(counts: DataFrame, keys: Sequence[str], value: str, rows: str, shares: Mapping[str, str]) -> DataFrame:
    """Exact quantiles per ``keys`` from how many ``rows`` have each ``value``.

    ``shares`` names each quantile with its share as a decimal: '0.9' gives the
    value at rank ceil(0.9 n), never interpolated.  Windows hold one row per
    distinct value.
    """
    group = Window.partitionBy(*keys)
    ranked = counts.withColumn("_upto", F.sum(rows).over(group.orderBy(value))).withColumn("_all", F.sum(rows).over(group))
    at = lambda share: F.col("_upto") >= F.ceil(F.lit(Decimal(share)) * F.col("_all"))
    return ranked.groupBy(*keys).agg(*[F.min(F.when(at(share), F.col(value))).alias(name) for name, share in shares.items()])
