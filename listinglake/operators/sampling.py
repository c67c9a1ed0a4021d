"""Reproducible stratified samples.

Every row gets a pseudo-random number from a seeded hash of its advert key,
so the draw does not depend on partitioning or row order.  Each stratum
keeps its rows with the smallest numbers: first a threshold cut keeps a few
more candidates than needed, then only the candidates are ranked, by a
range-partitioned sort that spreads even the largest stratum over tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.operators.ranking import with_position
from listinglake.operators.valuation import split_key

_HASH_BITS = 52


def _uniform(seed: int) -> F.Column:
    bits = F.xxhash64(F.lit(seed), F.lit("sample"), split_key())
    return F.pmod(bits, F.lit(1 << _HASH_BITS)) / float(1 << _HASH_BITS)


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """About ``fraction`` of each stratum, at least one row, no row twice.

    Stratum n keeps exactly max(1, round(fraction × n)) rows.  Only the
    candidates (about the sample's size) are sorted and ranked.
    """
    rows = df.withColumn("_u", _uniform(seed))
    sizes = rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    want = F.greatest(F.lit(1), F.round(F.col("_n") * fraction)).cast("long")
    margin = want + 4 * F.sqrt(want) + 10
    sizes = sizes.withColumn("_m", want).withColumn("_t", F.least(F.lit(1.0), margin / F.col("_n")))
    cut = rows.join(sizes, stratum).filter(F.col("_u") <= F.col("_t"))
    got = cut.groupBy(stratum).agg(F.count(F.lit(1)).alias("_c"))
    short = (
        sizes.join(got, stratum, "left")
        .filter(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_m"))
        .select(stratum)
    )
    # Strata whose cut fell short (very unlikely) are redrawn from all rows.
    redo = rows.join(short, stratum, "left_semi").join(sizes, stratum)
    candidates = cut.join(short, stratum, "left_anti").unionByName(redo)
    order = [F.col(stratum), F.col("_u"), F.col("listing_id"), F.col("price")]
    ranked = with_position(candidates, order, "_pos")
    first = ranked.groupBy(stratum).agg(F.min("_pos").alias("_first"))
    kept = ranked.join(first, stratum).filter(F.col("_pos") - F.col("_first") < F.col("_m"))
    return kept.drop("_u", "_n", "_m", "_t", "_pos", "_first")


def expected_size(n: int, fraction: float) -> int:
    return max(1, int(math.floor(fraction * n + 0.5)))
