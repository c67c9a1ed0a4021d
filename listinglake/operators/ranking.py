"""Skew-safe survivor selection and row numbering.

Both operators avoid a window over a whole group or over the whole table,
which would put a hot group (or everything) into one task:

* ``keep_first`` uses an aggregate, so copies of a hot key collapse in the
  map-side partial aggregation before anything is shuffled.
* ``with_position`` numbers rows after a range-partitioned sort, which
  spreads even a single hot key over several tasks, and adds per-partition
  offsets computed from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglake.sources.workspace import checkpointed


def latest_first(date_col: Column | str) -> Column:
    """Ascending sort key that puts the latest date first."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.datediff(F.lit("1970-01-01").cast("date"), c)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys`` (NULL equal to NULL): the first row by ``order``.

    ``order`` holds ascending sort keys; together they must be a total order
    (end with a unique column) so the survivor is deterministic.  Extra
    aggregates over the group (counts, first and last dates) can be computed
    in the same pass.
    """
    cols = df.columns
    sort_key = F.struct(
        *[o.alias(f"_k{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    agg = df.groupBy(*keys).agg(F.min(sort_key).alias("_first"), *extra_aggs)
    extra_names = [c for c in agg.columns if c not in set(keys) | {"_first"}]
    return agg.select(*[F.col(f"_first._row.{c}").alias(c) for c in cols], *extra_names)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based position in a total ``order`` without a global window.

    The sorted rows are checkpointed to the shared folder so that partition
    contents are fixed, then each row gets the row count of all earlier
    partitions plus its index inside its own partition.
    """
    ordered = checkpointed(df.orderBy(*order))
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    )
    # One row per partition of the sorted data: a bounded broadcast.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + F.col("_row") - F.col("_first_row") + 1
    return numbered.withColumn(name, position).drop(
        "_part", "_row", "_n", "_first_row", "_offset"
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``limit`` after ``orderBy`` plans as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so only ``k`` rows are ranked
    in the final window.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
