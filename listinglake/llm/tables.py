"""Tables between steps, membership filters and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.sources.workspace import new_dir

FILTER_BLOCKS = 1 << 20  # of 64 bits each: a filter never exceeds 16 MB of rows


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of
    earlier steps, and several readers share one computation.
    """
    path = new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, from its id alone."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def unit_hash(id_col: str) -> Column:
    """A fixed pseudo-random number in [0, 1) for each id."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 30)) / float(1 << 30)


def _places(key: Column, blocks: int) -> tuple[Column, Column]:
    """The filter block of a 64-bit key and its four bits in there."""
    bits = F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        place = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.shiftrightunsigned(key, 24), F.lit(blocks)).cast("int"), bits


def repeated_filter(keys: DataFrame, key: str, least: int = 2) -> DataFrame:
    """Bloom filter of the 64-bit keys that occur ``least`` times or more.

    First pass: the bit patterns of the keys are counted, combining on the map
    side, so a key that a third of all rows share costs one row per task.  The
    patterns seen often enough form the filter: one row per block of 64 bits,
    at most ``FILTER_BLOCKS`` rows.  A fuller filter lets more rows through to
    the exact step after it and never loses one.
    """
    block, bits = _places(F.col(key), FILTER_BLOCKS)
    seen = keys.select(block.alias("_block"), bits.alias("_bits")).groupBy("_block", "_bits").count()
    return stored(
        seen.where(F.col("count") >= least).groupBy("_block").agg(F.bit_or("_bits").alias("_set")),
        "filter",
    )


def maybe_in(df: DataFrame, key: str, members: DataFrame, name: str) -> DataFrame:
    """Second pass: add whether the filter may hold ``key``; no row moves."""
    block, bits = _places(F.col(key), FILTER_BLOCKS)
    found = df.withColumn("_block", block).join(F.broadcast(members), "_block", "left")
    hit = F.coalesce(F.col("_set").bitwiseAND(bits) == bits, F.lit(False))
    return found.withColumn(name, hit).drop("_block", "_set")


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` in one, so that working columns beside them can have any name."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row")


def without(df: DataFrame, gone: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``df`` whose id is not in ``gone``, with all their columns as they were.

    Rows that a Bloom filter clears pass straight through; only the others
    are shuffled for the exact anti-join.  Rows without an id stay.
    """
    gone = stored(gone.select(F.col(id_col).alias("_gone")), "gone")
    members = repeated_filter(gone.select(F.xxhash64("_gone").alias("_key")), "_key", least=1)
    keyed = df.select(whole_row(df), F.col(id_col).alias("_id"), F.xxhash64(id_col).alias("_key"))
    asked = maybe_in(keyed, "_key", members, "_maybe")
    checked = asked.where("_maybe").join(gone.hint("merge"), F.col("_id") == F.col("_gone"), "left_anti")
    return asked.where("NOT _maybe").select("_row.*").unionByName(checked.select("_row.*"))
