"""Nearest rows along a sorted axis, without pairs or windows over a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.operators.ranking import with_position

BLOCK_ROWS = 10_000


def rows_around(
    df: DataFrame, group: Sequence[str], axis: Sequence[str], value: Column, reach: int, name: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``value`` of up to ``reach`` rows on either side, own row included, within ``group`` in ``axis`` order.

    All rows are sorted once and cut into blocks of ``block_rows``; rows near
    the edge of a block are copied to the block beside it.  Windows run
    inside blocks, so no task ever holds a whole group.  ``group`` and
    ``axis`` together must be unique.
    """
    size = max(block_rows, reach)
    place = F.col("_place") - 1
    placed = with_position(df, [F.col(c) for c in (*group, *axis)], "_place")
    home = F.floor(place / size)
    inside = place % size
    blocks = F.array(
        F.struct(home.alias("block"), F.lit(True).alias("own")),
        F.when(inside < reach, F.struct((home - 1).alias("block"), F.lit(False).alias("own"))),
        F.when(inside >= size - reach, F.struct((home + 1).alias("block"), F.lit(False).alias("own"))),
    )
    dealt = placed.withColumn("_block", F.explode(F.array_compact(blocks)))
    near = Window.partitionBy("_block.block", *group).orderBy("_place").rowsBetween(-reach, reach)
    return dealt.withColumn(name, F.collect_list(value).over(near)).where("_block.own").drop("_place", "_block")


def comparable_sales(homes: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every home the ``k`` others of its area closest in size, ties by smaller ``listing_id``.

    ``homes`` has unique ``listing_id`` with ``area``, ``size_numeric`` and
    ``price``.  Homes of one area and size have the same neighbours but for
    themselves, so only the first ``k + 1`` homes of each size take part in
    the search, and the answer is looked up by area and size.  With fewer
    than ``k`` others in an area all are given; a home alone in its area has
    no row.
    """
    same = Window.partitionBy("area", "size_numeric").orderBy("listing_id")
    # The rank limit is applied before the shuffle, so a size that very many homes share costs little.
    first = homes.select("area", "size_numeric", "listing_id", "price").withColumn("_rank", F.row_number().over(same))
    home = F.struct("listing_id", F.col("size_numeric").alias("size"), "price")
    sizes = first.where(F.col("_rank") <= k + 1).groupBy("area", "size_numeric").agg(F.collect_list(home).alias("homes"))
    around = rows_around(sizes, ["area"], ["size_numeric"], F.col("homes"), k + 1, "around", block_rows)
    by_distance = F.transform(
        F.flatten("around"),
        lambda h: F.struct(F.abs(h["size"] - F.col("size_numeric")).alias("distance"), h["listing_id"].alias("id"), h["size"].alias("size"), h["price"].alias("price")),
    )
    nearest = around.select("area", "size_numeric", F.slice(F.array_sort(by_distance), 1, k + 1).alias("nearest"))
    found = homes.select("listing_id", "area", "size_numeric", "price").join(nearest, ["area", "size_numeric"])
    others = F.slice(F.filter("nearest", lambda h: h["id"] != F.col("listing_id")), 1, k)
    listed = found.select("listing_id", "area", "size_numeric", "price", F.posexplode(others).alias("_at", "_home"))
    return listed.select(
        "listing_id",
        (F.col("_at") + 1).alias("position"),
        "area",
        "size_numeric",
        "price",
        F.col("_home.id").alias("comparable_id"),
        F.col("_home.size").alias("comparable_size"),
        F.col("_home.price").alias("comparable_price"),
    )
