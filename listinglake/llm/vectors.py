"""Near-duplicate embeddings through a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.components import components
from listinglake.llm.tables import stored, unit_hash

PIVOTS = 64
NEAREST = 4
BLOCK = 128  # vectors of a posting list that are compared in one piece


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """``count`` reference points: vectors from a sample of ten times as many, no two alike."""
    rows = vectors.orderBy(unit_hash("id"), "id").limit(10 * count).select("vector").toArrow()["vector"]
    sample = np.array(rows.to_pylist(), float)
    if not len(sample):
        return np.zeros((0, 0))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    chosen: list[int] = []
    for i in range(len(sample)):
        if len(chosen) < count and (not chosen or (sample[chosen] @ sample[i]).max() < 0.8):
            chosen.append(i)
    return sample[chosen]


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _posting_batches(pivots: np.ndarray, nearest: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector under every pair of its nearest pivots."""
    nearest = min(nearest, len(pivots))
    first, second = np.triu_indices(nearest, 1)
    if nearest == 1:
        first = second = np.zeros(1, int)
    for batch in batches:
        if not batch.num_rows:
            continue
        near = np.sort(np.argsort(-(_matrix(batch.column("vector")) @ pivots.T), axis=1, kind="stable")[:, :nearest], axis=1)
        rows = pa.array(np.repeat(np.arange(len(near)), len(first)))
        pairs = near[:, first] * len(pivots) + near[:, second]
        taken = batch.take(rows)
        near = pa.array(list(np.repeat(near, len(first), axis=0)), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*taken.columns, near, pa.array(pairs.ravel())], names=[*taken.schema.names, "near", "pair"])


def _compared(least: float, pivots: int, table: pa.Table) -> pa.Table:
    """Links inside one block or between two blocks of a posting list.

    Gives each vector's number of links and the smallest id it is connected
    with here, never the pairs.  A pair found in several lists counts only in
    that of its two first shared pivots.
    """
    table = table.combine_chunks()
    ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
    near = np.array(table["near"].to_pylist())
    unit = _matrix(table["vector"].chunk(0))
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if table["left"][0].as_py() != table["right"][0].as_py():
        linked &= side[:, None] != side[None, :]
    a, b = np.nonzero(linked)
    shared = (near[a][:, :, None] == near[b][:, None, :]).any(2)
    place = np.argsort(~shared, axis=1, kind="stable")[:, :2]
    key = np.take_along_axis(near[a], place, 1) @ np.array([pivots, 1]) if near.shape[1] > 1 else near[a][:, 0] * (pivots + 1)
    counted = key == table["pair"][0].as_py()
    links = np.bincount(a[counted], copies[b[counted]], len(ids)).astype(np.int64)
    order = np.argsort(ids)
    label = np.argsort(order)  # rank of each id
    while len(a):
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        if (lower == label).all():
            break
        label = lower
    return pa.table({"id": ids, "links": links, "root": ids[order[label]]})


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links between vectors of equal label with a cosine of ``least`` or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (it has that id).  Vectors are described by their nearest
    reference points and looked up in inverted lists by pairs of these, so two
    vectors meet when they share two or more; cosines in double precision then
    decide.  Equal vectors are compared once and counted as many times as they
    occur.  Lists are split into blocks, and every pair of blocks is compared,
    so no list grows beyond a task.

    Rows with a NULL id or label, NULL or zero vectors, and vectors with a NULL
    or non-finite component link with nothing.  Vectors of different lengths
    don't link either; each length is searched on its own.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = stored(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    result = rows.where("NOT usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for r in rows.where("usable").select(F.size("vector").alias("length")).distinct().collect():
        result = result.unionByName(_linked(rows.where(F.col("usable") & (F.size("vector") == r["length"])), least, kind))
    return result.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))).withColumnRenamed("id", id_col)


def _linked(rows: DataFrame, least: float, kind: str) -> DataFrame:
    """``id, n_links, component_id`` of usable vectors of one length."""
    distinct = stored(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct")
    pivots = choose_pivots(distinct)
    label_kind = rows.schema["label"].dataType.simpleString()
    vector_kind = rows.schema["vector"].dataType.simpleString()
    posted = distinct.mapInArrow(
        partial(_posting_batches, pivots, NEAREST),
        f"label {label_kind}, vector {vector_kind}, id {kind}, copies bigint, near array<bigint>, pair bigint",
    )
    posted = stored(posted, "postings")
    lists = ["label", "pair"]
    sizes = stored(posted.groupBy(*lists).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1"), "sizes")
    # Lists longer than a block are few: at most one for every BLOCK postings.
    sized = posted.join(sizes, lists, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    side = F.pmod(F.xxhash64("id"), F.col("blocks"))
    met = sized.withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("left", F.least("side", "other")).withColumn("right", F.greatest("side", "other"))

    def compared(block: pa.Table) -> pa.Table:
        return _compared(least, len(pivots), block)

    found = met.groupBy(*lists, "left", "right").applyInArrow(compared, f"id {kind}, links bigint, root {kind}")
    found = stored(found.where("links > 0 OR id <> root"), "found")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "_linked")
    groups = components(found.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = distinct.join(links, F.col("id") == F.col("_linked"), "left").join(groups, F.col("id") == F.col("node"), "left")
    classes = stored(
        classes.select(
            F.col("label").alias("_label"), F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
            F.coalesce("component", "id").alias("_component"),
        ),
        "classes",
    )
    same = (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return rows.join(classes, same).select("id", F.col("_links").alias("n_links"), F.col("_component").alias("component_id"))
