"""Joins with a small side whose size is checked, and with the latest earlier row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest row count a dimension table may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 100_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is small.

    The row count of ``small`` is measured first (a cheap aggregate on a
    dimension table).  Beyond ``max_rows`` the join is left to the optimizer,
    which shuffles both sides or broadcasts at run time based on measured
    sizes.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def latest_before(rows: DataFrame, known: DataFrame, keys: Sequence[str], on: str, value: str) -> DataFrame:
    """Add to each row the ``value`` of the latest row in ``known`` up to and including its own ``on``.

    NULL without one.  ``known`` has at most one row per ``keys`` and ``on``.
    Both sides are merged in order and the value is carried forward, so each
    row is read once; a window holds the rows of one key.
    """
    left = rows.withColumn("_row", F.struct(*rows.columns)).select(*keys, on, "_row", F.lit(None).alias("_known"))
    right = known.select(*keys, on, F.lit(None).alias("_row"), F.col(value).alias("_known"))
    # Of equal times, the known value comes first.
    so_far = Window.partitionBy(*keys).orderBy(on, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = left.unionByName(right).withColumn(value, F.last("_known", ignorenulls=True).over(so_far))
    return carried.where("_row IS NOT NULL").select("_row.*", value)
