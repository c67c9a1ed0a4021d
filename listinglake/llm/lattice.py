"""Sampled subword segmentation over the lattice of pieces, and lossless decoding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.text import Texts, mixed, slices, worker_state

BYTE_LOG = -25.0  # single bytes are used where no piece fits
SPACE = 32
SLICE = 1 << 19  # bytes; larger slices share more lattices, but leave the processor cache


@dataclass
class Pieces:
    """A vocabulary: the bytes of every id (a space for the word mark) and its log-probability."""

    texts: list[bytes]
    logs: np.ndarray
    bytes_: np.ndarray  # the id of each single byte


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte fallback.

    Models that were built by merging pairs have ranks for scores; a piece's
    probability then follows from its rank by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts, logs, single = [], np.full(model.vocab_size(), -np.inf), np.zeros(256, np.int64)
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            single[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.replace("▁", " ").encode())
            logs[i] = model.get_score(i)
    if np.nanmin(logs[np.isfinite(logs)]) < -1000:
        logs[np.argsort(-logs, kind="stable")] = np.where(np.isfinite(np.sort(logs)[::-1]), -np.log(2.0 + np.arange(len(logs))), -np.inf)
    return Pieces(texts, logs - np.log(np.exp(logs[np.isfinite(logs)]).sum()), single)


class _Index:
    """Piece ids by the hash of their bytes."""

    def __init__(self, pieces: Pieces):
        ids = np.flatnonzero(np.isfinite(pieces.logs))
        joined = b"".join(pieces.texts[i] for i in ids)
        ends = np.cumsum([len(pieces.texts[i]) for i in ids])
        starts = np.append(0, ends[:-1])
        hashes = Texts(np.frombuffer(joined, np.uint8), np.array([0, len(joined)]), 0).span_hashes(starts, ends, lower=False)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        self.lengths = np.unique(ends - starts)
        self.single = np.zeros(256, bool)  # bytes that are a piece
        self.single[[pieces.texts[i][0] for i in ids if len(pieces.texts[i]) == 1]] = True
        # Where the hashes with the same first 20 bits start; there are only a few of each.
        self.bucket = np.searchsorted(self.hashes, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)
        sizes = np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
        self.maybe, self.fullest = sizes > 0, int(sizes.max(initial=0))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and their ids."""
        bucket = (hashes >> np.uint64(44)).astype(np.int64)
        hit = np.flatnonzero(self.maybe[bucket])
        asked, place = hashes[hit], self.bucket[bucket[hit]]
        for _ in range(self.fullest - 1):
            place = np.minimum(place + (self.hashes[place] < asked), len(self.hashes) - 1)
        right = self.hashes[place] == asked
        return hit[right], self.ids[place[right]]


def _units(data: np.ndarray) -> np.ndarray:
    """Starts of words with the spaces before them; no piece reaches across such a start."""
    space = data == SPACE
    return np.flatnonzero(space & ~np.append(False, space[:-1]))


def _segmented(data: np.ndarray, starts: np.ndarray, seeds: np.ndarray, pieces: Pieces, index: _Index) -> tuple[np.ndarray, np.ndarray]:
    """Sample one segmentation of every unit; gives all piece ids in order and each unit's count.

    Equal units share one lattice.  Forward filtering sums the probability of
    all segmentations up to each byte; sampling then walks backwards, taking
    each piece in proportion to what it adds to that sum.
    """
    ends = np.append(starts[1:], len(data))
    text = Texts(data, np.array([0, len(data)]), 0)
    _, first, unit = np.unique(text.span_hashes(starts, ends, lower=False), return_index=True, return_inverse=True)
    begin, size = starts[first], (ends - starts)[first]
    base = np.cumsum(size + 1) - size - 1  # each unit has a node before its first byte and after every byte
    node_unit = np.repeat(np.arange(len(size)), size)
    depth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + 1
    end_byte, node = begin[node_unit] + depth, base[node_unit] + depth
    # A single byte is an edge of its own where no piece is that byte.
    lone = np.flatnonzero(~index.single[data[end_byte - 1]])
    edges = [(node[lone], np.ones(len(lone), np.int64), pieces.bytes_[data[end_byte[lone] - 1]], np.full(len(lone), BYTE_LOG), depth[lone])]
    for length in index.lengths:
        fits = np.flatnonzero(depth >= length)
        hit, ids = index.find(text.span_hashes(end_byte[fits] - length, end_byte[fits], lower=False))
        hit = fits[hit]
        edges.append((node[hit], np.full(len(hit), length), ids, pieces.logs[ids], depth[hit]))
    to, length, piece, log, level = (np.concatenate(x) for x in zip(*edges))
    total = np.zeros(int((size + 1).sum()))
    order = np.argsort((level * len(total) + to) * 64 + length)  # shallow nodes first; no two edges are alike
    to, source, piece, log = to[order], (to - length)[order], piece[order], log[order]
    levels = np.append(0, np.cumsum(np.bincount(level)[1:])) if len(level) else np.zeros(1, int)
    for a, b in zip(levels[:-1], levels[1:]):
        value = total[source[a:b]] + log[a:b]
        new = np.flatnonzero(np.append(True, to[a + 1 : b] != to[a : b - 1]))
        top = np.maximum.reduceat(value, new)
        spread = np.repeat(top, np.diff(np.append(new, b - a)))
        total[to[a:b][new]] = top + np.log(np.add.reduceat(np.exp(value - spread), new))
    share = np.cumsum(np.exp(total[source] + log - total[to]))
    new = np.flatnonzero(np.append(True, to[1:] != to[:-1])) if len(to) else np.zeros(0, int)
    ends_at, starts_at, before = np.zeros(len(total), np.int32), np.zeros(len(total), np.int32), np.zeros(len(total))
    starts_at[to[new]], ends_at[to[new]], before[to[new]] = new, np.append(new[1:], len(to)) - 1, np.append(0.0, share)[new]
    at, stop = base[unit] + size[unit], base[unit]
    live, steps = np.argsort(unit, kind="stable"), []  # equal units side by side, for the memory's sake
    while len(live):
        here = at[live]
        random = (mixed(seeds[live] + np.uint64(len(steps) + 1)) >> np.uint64(11)) / float(1 << 53)
        edge, last = starts_at[here], ends_at[here]
        value = before[here] + random * (share[last] - before[here])
        # A node has few edges, side by side: walking along them is faster than a search.
        behind = np.flatnonzero((share[edge] <= value) & (edge < last))
        while len(behind):
            edge[behind] += 1
            now = edge[behind]
            behind = behind[(share[now] <= value[behind]) & (now < last[behind])]
        steps.append((live, piece[edge]))
        at[live] = source[edge]
        live = live[at[live] > stop[live]]
    counts = np.bincount(np.concatenate([s[0] for s in steps]), minlength=len(unit)) if steps else np.zeros(0, int)
    after = np.cumsum(counts)
    out = np.zeros(int(counts.sum()), np.int32)
    for k, (which, ids) in enumerate(steps):
        out[after[which] - 1 - k] = ids
    return out, counts


def _encode_batches(pieces: Pieces, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state = worker_state()
    if state.get("pieces") != pieces.texts:
        state["pieces"], state["piece index"] = pieces.texts, _Index(pieces)
    index = state["piece index"]
    for batch in batches:
        keys = batch.column("_key").to_numpy().view(np.uint64)
        kept = batch.drop_columns(["_key", "_text"])
        for texts in slices(batch.column("_text"), SLICE):
            # A space before each text, as the vocabulary expects; it also keeps texts apart.
            data = np.insert(texts.data, texts.offsets[:-1], SPACE)
            begin = texts.offsets[:-1] + np.arange(texts.count)
            starts = np.union1d(_units(data), begin)
            text = np.searchsorted(begin, starts, "right") - 1
            seeds = mixed(keys[texts.first + text] + mixed((starts - begin[text]).astype(np.uint64) + np.uint64(1)))
            ids, counts = _segmented(data, starts, seeds, pieces, index)
            empty = np.diff(texts.offsets) == 0
            per_text = np.bincount(text, counts, texts.count).astype(np.int64)
            ids = ids[~np.repeat(empty, per_text)]
            per_text[empty] = 0
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_text)), pa.int32()), pa.array(ids))
            own = kept.slice(texts.first, texts.count)
            yield pa.RecordBatch.from_arrays([*own.columns, lists], names=[*own.schema.names, "piece_ids"])


def encode(docs: DataFrame, pieces: Pieces, keep: list[str], key_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """The ``keep`` columns and ``piece_ids``, one sampled segmentation of every whole text.

    A row's key and ``seed`` fix the sample, wherever and however often the
    row is processed.  NULL and empty texts have no pieces.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    source = docs.select(*keep, F.xxhash64(F.lit(seed), key_col).alias("_key"), F.col(text_col).alias("_text"))
    return source.mapInArrow(partial(_encode_batches, pieces), f"{schema}, piece_ids array<int>")


def _decode_batches(texts: list[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("piece_ids")
        flat, edges = ids.flatten().to_numpy(), (ids.offsets.to_numpy() - ids.offsets[0].as_py()).tolist()
        text = [b"".join(map(texts.__getitem__, flat[a:b].tolist()))[1:].decode() for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], names=[*batch.schema.names, "decoded"])


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``decoded``, the exact text that ``piece_ids`` came from, whichever segmentation was sampled."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(partial(_decode_batches, pieces.texts), f"{schema}, decoded string")
