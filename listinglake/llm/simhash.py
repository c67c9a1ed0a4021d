"""Near-duplicate documents by SimHash fingerprints and deletion variants."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.components import components
from listinglake.llm.tables import stored, without
from listinglake.llm.text import slices

# The five primes of the XXH64 hash.
PRIMES = [
    np.uint64(p)
    for p in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
]


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64(text: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many spans of one byte string at once."""
    p1, p2, p3, p4, p5 = PRIMES
    padded = text + bytes(8)
    lanes = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))  # the 8 bytes from each position on
    data = np.frombuffer(padded, np.uint8)
    mixed_in = lambda acc, lane: _rotated(acc + lane * p2, 31) * p1
    plus = lambda *terms: sum(map(int, terms)) % (1 << 64)
    length = (ends - starts).astype(np.uint64)
    h = np.full(len(starts), plus(seed, p5), np.uint64)
    at = starts.copy()
    long = np.flatnonzero(length >= 32)
    if len(long):
        state = [np.full(len(long), s, np.uint64) for s in (plus(seed, p1, p2), plus(seed, p2), seed, plus(seed, -int(p1)))]
        live = np.arange(len(long))
        while len(live):
            where = at[long[live]]
            for k in range(4):
                state[k][live] = mixed_in(state[k][live], lanes[where + 8 * k])
            at[long[live]] += 32
            live = live[ends[long[live]] - at[long[live]] >= 32]
        total = sum(_rotated(s, r) for s, r in zip(state, (1, 7, 12, 18)))
        for s in state:
            total = (total ^ mixed_in(np.uint64(0), s)) * p1 + p4
        h[long] = total
    h += length
    left = np.flatnonzero(ends - at >= 8)
    while len(left):
        h[left] = _rotated(h[left] ^ mixed_in(np.uint64(0), lanes[at[left]]), 27) * p1 + p4
        at[left] += 8
        left = left[ends[left] - at[left] >= 8]
    left = np.flatnonzero(ends - at >= 4)
    h[left] = _rotated(h[left] ^ ((lanes[at[left]] & np.uint64(0xFFFFFFFF)) * p1), 23) * p2 + p3
    at[left] += 4
    left = np.flatnonzero(ends > at)
    while len(left):
        h[left] = _rotated(h[left] ^ (data[at[left]].astype(np.uint64) * p5), 11) * p1
        at[left] += 1
        left = left[ends[left] > at[left]]
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def fingerprints(texts: list[bytes], shingle: int = 4) -> np.ndarray:
    """64-bit SimHash of each text: a bit is 1 if set in over half of its shingles' hashes."""
    words = [t.lower().split() for t in texts]
    out = np.zeros(len(texts), np.uint64)
    full = [i for i, w in enumerate(words) if w]
    if not full:
        return out
    joined = b" ".join([b" ".join(words[i]) for i in full])
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(joined)]])
    counts = np.array([len(words[i]) for i in full])
    shingles = np.maximum(counts - shingle + 1, 1)
    first = np.repeat(np.cumsum(counts) - counts - np.cumsum(shingles) + shingles, shingles) + np.arange(shingles.sum())
    last = first + np.repeat(np.minimum(counts, shingle), shingles) - 1
    hashes = xxh64(joined, starts[first], ends[last])
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, np.cumsum(shingles) - shingles, axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def _fingerprint_batches(shingle: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros(0, np.uint64)]
        for part in slices(batch.column(1)):
            edges = part.offsets.tolist()
            data = part.data.tobytes()
            found.append(fingerprints([data[a:b] for a, b in zip(edges, edges[1:])], shingle))
        bits = pa.array(np.concatenate(found).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column(0), bits], names=["id", "bits"])


def _variants(bits: Column, segments: int) -> Column:
    """The keys ``(wildcard bit, segment without that bit)`` of a fingerprint."""
    edges = [round(64 * k / segments) for k in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        segment = F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        keys += [
            F.struct(F.lit(low + i).alias("bit"), segment.bitwiseAND(F.lit(~(1 << i))).alias("rest"))
            for i in range(high - low)
        ]
    return F.array(*keys)


def close_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``bits``) that differ in ``distance`` bits or fewer.

    Cut into ``distance // 2 + 1`` segments, two such fingerprints have a
    segment that differs in at most one bit, so they share the variant of it
    in which that bit is a wildcard.  Each pair is taken only at its first such
    segment, and at the segment's first bit if that is equal, so that no pair
    comes out twice.
    """
    segments = distance // 2 + 1
    edges = [round(64 * k / segments) for k in range(segments + 1)]
    keyed = prints.select("bits", F.explode(_variants(F.col("bits"), segments)).alias("key")).select("bits", "key.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    differ = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    place = F.lit(-1)
    for low, high in reversed(list(zip(edges, edges[1:]))):
        part = F.shiftrightunsigned(differ, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        # The lowest set bit's position is the number of ones below it.
        bit = F.when(part == 0, F.lit(low)).otherwise(F.lit(low) + F.bit_count(part - 1))
        place = F.when(F.bit_count(part) <= 1, bit).otherwise(place)
    same = (F.col("a.bit") == F.col("b.bit")) & (F.col("a.rest") == F.col("b.rest"))
    near = (F.col("a.bits") < F.col("b.bits")) & (F.bit_count(differ) <= distance) & (place == F.col("a.bit"))
    # Each fingerprint has become 64 rows, so the size of its file says nothing about what a broadcast would hold.
    return a.join(b.hint("merge"), same & near).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """The near-duplicate group of every document.

    Returns one row per input row: the id, ``bits`` (the fingerprint as a
    signed 64-bit number) and ``component_id``, the smallest id reachable over
    fingerprints that differ in ``distance`` bits or fewer.  Texts are
    lower-cased (A-Z) and cut at white space; fewer words than a shingle make
    one shingle, and NULL or empty texts have fingerprint 0, linked like any
    other.  Documents with equal fingerprints are one node of the link graph,
    so copies add no pairs.  A NULL id is never chosen while a group has
    another.  Other columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(source.mapInArrow(partial(_fingerprint_batches, shingle), f"id {kind}, bits bigint"), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("id").alias("first")), "nodes")
    found = components(close_pairs(nodes, distance))
    joined = nodes.join(found.hint("merge"), nodes.bits == found.node)
    smallest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = joined.join(smallest.hint("merge"), "component").select(F.col("bits").alias("_bits"), "smallest")
    groups = nodes.join(linked.hint("merge"), nodes.bits == linked["_bits"], "left")
    groups = stored(groups.select("bits", F.coalesce("smallest", "first").alias("component_id")), "groups")
    return prints.join(groups.hint("merge"), "bits").select(F.col("id").alias(id_col), "bits", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group.

    Rows that share an id are one document: they stay or go together, so ids
    should be unique.  Rows without an id stay.  Other columns may have any name.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, distance)
    gone = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return without(docs, gone, id_col)
