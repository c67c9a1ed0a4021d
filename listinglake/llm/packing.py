"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.tables import stored
from listinglake.llm.text import slices, worker_state
from listinglake.operators.ranking import with_position

CACHED_WORDS = 200_000
# Up to here, letters are ASCII or precomposed Latin: lower-casing and normal form are simple.
LATIN_END = "\u0250"
PUNCTUATION = frozenset(".,;:!?")


class WordTokens(dict):
    """Token ids of white-space separated words, as little-endian unsigned 32-bit numbers.

    The tokenizer drops white space and never merges across it, so a text's
    ids are those of its words in order, and each word is tokenised once.
    Plain words, with a mark at the end or without, go straight to the merge
    step; all others through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}
        # Byte-level vocabularies write printable bytes as themselves, others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            written = piece if piece.isascii() else "".join(map(self.letters.__getitem__, piece.encode()))
            ids = self.pieces[piece] = array("I", [t.id for t in self.merges.tokenize(written)]).tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        low = text.lower()
        core, mark = (low[:-1], low[-1]) if low[-1] in PUNCTUATION else (low, "")
        if core.isalpha() and max(core) < LATIN_END:
            ids = self._piece(core) + (self._piece(mark) if mark else b"")
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def ids(self, texts: list[bytes]) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            self.clear()
            self.pieces.clear()
        return [b"".join(map(self.__getitem__, t.split())) for t in texts]


def _piece_batches(definition: str, end_id: int, size: int, id_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state, key = worker_state(), ("tokens", hash(definition))
    if key not in state:
        state[key] = WordTokens(definition)
    tokens = state[key]
    end = np.array([end_id], "<u4").tobytes()
    try:
        for batch in batches:
            for part in slices(batch.column(1)):
                edges, data = part.offsets.tolist(), part.data.tobytes()
                rows, starts, pieces, totals = [], [], [], []
                for i, ids in enumerate(tokens.ids([data[a:b] for a, b in zip(edges, edges[1:])])):
                    ids += end
                    total = len(ids) // 4
                    if id_bytes != 4:
                        ids = np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes()
                    at = range(0, len(ids), id_bytes * size)
                    rows += [part.first + i] * len(at)
                    starts += [x // id_bytes for x in at]
                    pieces += [ids[x : x + id_bytes * size] for x in at]
                    totals += [total] * len(at)
                lengths = pa.array([len(p) // id_bytes for p in pieces], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), lengths, pa.array(pieces, pa.binary()), pa.array(totals, pa.int64())],
                    names=["id", "start", "length", "ids", "doc_tokens"],
                )
    finally:  # the worker lives on; its memory is for the next task
        tokens.clear()
        tokens.pieces.clear()


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = 2048,
    end_id: int = 1,
    id_bytes: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenised documents, cut where they exceed ``size`` tokens.

    Every document ends with ``end_id``; one with NULL or empty text is that
    id alone.  Returns per piece: the document's id, ``start`` (its tokens
    before the piece), ``length``, ``ids`` (token ids as
    little-endian unsigned numbers of ``id_bytes`` bytes; two are enough for a
    vocabulary below 65,536) and ``doc_tokens``.  The tokenizer's file is read here and sent
    to the tasks.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    run = partial(_piece_batches, Path(tokenizer_file).read_text(), end_id, size, id_bytes)
    rows = source.mapInArrow(run, f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint")
    return rows.withColumnRenamed("id", id_col)


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use which combination of lengths: shortest pack first.

    Lengths are placed longest first.  Each goes into the least filled packs
    that have room; a group of equal packs is handled as one pattern with a
    count, so the work depends on the number of lengths, not of documents.
    When no pack has room, just enough new ones are opened, each filled with
    as many pieces of this length as it holds.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by tokens in use
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for used in sorted(u for u in packs if u + length <= size):
            while left and packs[used]:
                count, lengths = packs[used].pop()
                copies = min((size - used) // length, -(-left // count))
                taken = min(count, left // copies)
                if taken < count:
                    packs[used].append((count - taken, lengths))
                packs[used + copies * length].append((taken, lengths + (length,) * copies))
                left -= taken * copies
        copies = size // length
        for count, held in ((left // copies, copies), (1, left % copies)):
            if count and held:
                packs[held * length].append((count, (length,) * held))
    return [pack for used in sorted(packs, reverse=True) for pack in packs[used]]


def _places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows of (first rank, first sequence, offset) for pieces ranked from short to long."""
    slots, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            slots.append((length, sequence, offset, count))
            offset += length
        sequence += count
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    return np.column_stack([np.cumsum(slots[:, 3]) - slots[:, 3], slots[:, 1], slots[:, 2]])


def _placed(places: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rank = batch.column("_rank").to_numpy() - 1
        slot = np.searchsorted(places[:, 0], rank, "right") - 1
        sequence = places[slot, 1] + rank - places[slot, 0]
        columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_rank"]
        names = [n for n in batch.schema.names if n != "_rank"]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(sequence), pa.array(places[slot, 2])], names=[*names, "sequence_id", "offset"]
        )


def pack(pieces: DataFrame, size: int = 2048, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Place pieces (column ``length``, 1 to ``size``) into sequences of at most ``size`` tokens.

    Adds ``sequence_id`` and ``offset`` to every row.  Only the histogram of
    lengths, at most ``size`` rows, reaches the driver, where it is turned into
    packing patterns.  Pieces find their place in a pattern by their rank among
    those of equal length, from a range-partitioned sort, so one very common
    length is spread over many tasks.  Columns named ``sequence_id`` or
    ``offset`` are replaced; an empty table gives an empty result.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = with_position(pieces, [F.col(c) for c in ("length", *order)], "_rank")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint"
    places = _places(packing_patterns(histogram, size))
    return ranked.mapInArrow(partial(_placed, places), schema)
