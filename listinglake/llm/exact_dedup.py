"""Exact duplicates by two passes of Bloom filtering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.tables import maybe_in, repeated_filter, stored, whole_row

WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, text)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which rows repeat another row's text, white space aside.

    Returns one row per input row: the id, ``keep_id`` (the row of its group
    that stays: most code points, then smallest id), ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space.  A first pass over
    hashes builds a Bloom filter of those that may occur twice; in the second,
    only rows in that filter are shuffled and compared by SHA-256, all others
    are alone in their group at once.

    NULL text counts as empty, and all empty texts form one group.  Of rows
    that repeat an id and text, exactly one is kept.  A NULL id sorts last.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("_id"),
            F.char_length(text).alias("_size"),
            F.sha2(without_white_space(text).cast("binary"), 256).alias("text_sha256"),
        ),
        "hashes",
    ).withColumn("_key", F.xxhash64("text_sha256")).withColumn("_row", F.monotonically_increasing_id())
    asked = maybe_in(rows, "_key", repeated_filter(rows, "_key"), "_maybe")
    alone = asked.where("NOT _maybe").select(
        F.col("_id").alias(id_col), F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256",
    )
    first = F.min(F.struct(-F.col("_size"), F.col("_id").isNull(), F.col("_id").alias("id"), F.col("_row").alias("row")))
    again = asked.where("_maybe")
    groups = stored(again.groupBy("text_sha256").agg(first.alias("_first"), F.count(F.lit(1)).alias("group_size")), "groups")
    shared = again.join(groups, "text_sha256").select(
        F.col("_id").alias(id_col), F.col("_first.id").alias("keep_id"), "group_size",
        (F.col("_first.row") == F.col("_row")).alias("kept"), "text_sha256",
    )
    return alone.unionByName(shared)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, white space aside.

    The row that stays has the most code points, then the smallest id; of rows
    alike in both, any one.  Texts decide, not ids: different texts under one
    id all stay, and a repeated row stays once.  Rows whose text is not repeated
    pass straight through, and of the others only hashes are shuffled before
    it is known which stay.  Columns may have any name.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sha = F.sha2(without_white_space(text).cast("binary"), 256)
    rows = docs.select(whole_row(docs), F.col(id_col).alias("_id"), F.char_length(text).alias("_size"), sha.alias("_sha"))
    rows = rows.withColumn("_key", F.xxhash64("_sha"))
    asked = maybe_in(rows, "_key", repeated_filter(rows.select("_key"), "_key"), "_maybe")
    again = asked.where("_maybe")
    first = F.min(F.struct((-F.col("_size")).alias("less"), F.col("_id").isNull().alias("none"), F.col("_id").alias("id"))).alias("_first")
    groups = stored(again.groupBy("_sha").agg(first), "groups")
    stays = (F.col("_first.less") == -F.col("_size")) & F.col("_first.id").eqNullSafe(F.col("_id"))
    kept = again.join(groups, "_sha").where(stays).dropDuplicates(["_sha"])
    return asked.where("NOT _maybe").select("_row.*").unionByName(kept.select("_row.*"))
