"""Parallelism for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu_work(
    df: DataFrame, source: DataFrame | None = None, min_partitions: int | None = None
) -> DataFrame:
    """Spread rows over at least as many partitions as the cluster has cores.

    A few large input files scan as a few tasks; work that costs much more
    CPU than it costs to move a row (HTML parsing, n-gram features, regex
    parsing of long texts) would then run on a few cores.  The decision is
    taken on ``source`` (default ``df``), which must be a scan or a
    checkpoint so that counting its partitions runs no job.  Rows are only
    moved when the input would keep fewer than half of the cores busy; a
    large table, with many more partitions than cores, is left as it is and
    gets no extra shuffle.  Streaming inputs are left as they are.
    """
    if df.isStreaming:
        return df
    source = df if source is None else source
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if 2 * source.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
