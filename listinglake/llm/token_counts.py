"""Token counts under a byte-level BPE vocabulary, by rank-synchronous array merging.

Distinct pre-tokens of a batch are held as one ragged array of symbols.  In
each round every sequence merges all places of its own lowest-ranked pair at
once; a sequence without any known pair is done, and its surviving symbols are
its tokens.  A merged symbol only takes part in later (higher) ranks, so this
gives what merging one pair at a time gives.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from listinglake.llm.text import Texts, slices, worker_state

NO_PAIR = np.iinfo(np.int32).max
LETTER, NUMBER, SPACE, OTHER = range(4)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")  # split off after letters and digits
KNOWN_WORDS = 1 << 20  # distinct pre-tokens a worker remembers before it starts anew


def byte_names() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = sorted(set(range(256)) - plain)  # these take the characters from 256 on
    return [chr(b) if b in plain else chr(256 + hidden.index(b)) for b in range(256)]


@dataclass
class Vocabulary:
    """Merges in rank order, character classes as runs, and strings that are one token as they stand."""

    first: np.ndarray  # symbol of each byte
    pairs: np.ndarray  # left * symbols + right of every merge, ascending
    ranks: np.ndarray  # rank of each of ``pairs``
    merged: np.ndarray  # symbol made by each rank
    symbols: int
    class_starts: np.ndarray
    classes: np.ndarray
    specials: list[bytes]
    digest: int  # of the file, so that a worker knows what its remembered counts belong to

    def class_table(self) -> np.ndarray:
        return np.repeat(self.classes, np.diff(np.append(self.class_starts, 0x110000)))


def _character_classes(pre_tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters, numbers, white space and others, as the tokenizer's own Unicode tables have them.

    All code points in a row are pre-tokenised; no piece mixes classes, apart
    from a leading space.  One character of each piece is then tried after a
    letter, a digit and a space.
    """
    codes = np.array([c for c in range(0x110000) if not 0xD800 <= c < 0xE000])
    pieces = pre_tokenizer.pre_tokenize_str("".join(map(chr, codes)))
    starts, classes = [], []
    for _, (start, end) in pieces:
        for at in (start, start + 1) if codes[start] == 32 and end > start + 1 else (start,):
            c = chr(codes[at])
            joins = lambda before: len(pre_tokenizer.pre_tokenize_str(before + c)) == 1
            starts.append(codes[at])
            classes.append(LETTER if joins("a") else NUMBER if joins("1") else OTHER if joins("!") else SPACE)
    starts[0] = 0
    return np.array(starts), np.array(classes, np.uint8)


def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Read a byte-level BPE file of the ``tokenizers`` library."""
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    plain = not (spec["normalizer"] or split.get("add_prefix_space") or model.get("dropout") or model.get("ignore_merges"))
    added = spec["added_tokens"]
    if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or not plain:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE vocabulary")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{tokenizer_file} has added tokens that take in their surroundings")
    ids = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    symbols = max(ids.values()) + 1
    keys = np.array([ids[a] * symbols + ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    starts, classes = _character_classes(Tokenizer.from_file(tokenizer_file).pre_tokenizer)
    return Vocabulary(
        first=np.array([ids[c] for c in byte_names()], np.int32),
        pairs=keys[order],
        ranks=order.astype(np.int32),
        merged=np.array([ids[a + b] for a, b in merges], np.int32),
        symbols=symbols,
        class_starts=starts,
        classes=classes,
        specials=[t["content"].encode() for t in added],
        digest=zlib.crc32(json.dumps(spec).encode()),
    )


def _pair_ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = left.astype(np.int64) * vocabulary.symbols + right
    at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
    return np.where(vocabulary.pairs[at] == keys, vocabulary.ranks[at], NO_PAIR)


def merged_lengths(symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """How many symbols of each non-empty sequence are left when no pair can be merged."""
    lengths = np.diff(offsets)
    result = lengths.copy()
    owner = np.repeat(np.arange(len(lengths)), lengths)  # sequence of each symbol
    rank = np.full(len(symbols), NO_PAIR, np.int32)
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    rank[inner] = _pair_ranks(vocabulary, symbols[inner], symbols[inner + 1])
    while len(symbols):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(starts, len(owner)))
        lowest = np.minimum.reduceat(rank, starts)
        result[owner[starts]] = sizes
        going = lowest != NO_PAIR
        if not going.all():
            stay = np.repeat(going, sizes)
            symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
            lowest, sizes = lowest[going], sizes[going]
            if not len(symbols):
                break
        hit = rank == np.repeat(lowest, sizes)
        places = np.flatnonzero(hit)
        # In a run such as "aaa" pairs overlap: every second one is merged, from the left.
        run = np.append(True, np.diff(places) != 1)
        since = np.arange(len(places)) - np.flatnonzero(run)[np.cumsum(run) - 1]
        places = places[since % 2 == 0]
        symbols[places] = vocabulary.merged[rank[places]]
        keep = np.ones(len(symbols), bool)
        keep[places + 1] = False
        now = places - np.arange(len(places))  # where merged symbols are after the others are gone
        symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
        changed = np.unique(np.concatenate([now, now[now > 0] - 1]))
        last = (changed + 1 >= len(symbols)) | (owner[np.minimum(changed + 1, len(owner) - 1)] != owner[changed])
        rank[changed[last]] = NO_PAIR
        changed = changed[~last]
        rank[changed] = _pair_ranks(vocabulary, symbols[changed], symbols[changed + 1])
    return result


def _special_spans(part: Texts, specials: Sequence[bytes]) -> list[tuple[int, int]]:
    """Byte spans of strings that are one token wherever they stand in a text."""
    data, found, at = part.data.tobytes(), [], 0
    while specials:
        hits = [(data.find(s, at), -len(s)) for s in specials]
        start, size = min((h for h in hits if h[0] >= 0), default=(-1, 0))
        if start < 0:
            break
        end = start - size
        within = np.searchsorted(part.offsets, start, "right") == np.searchsorted(part.offsets, end, "left")
        found += [(start, end)] if within else []
        at = end if within else start + 1
    return found


def pre_tokens(part: Texts, classes: np.ndarray, specials: Sequence[bytes] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pre-tokens start, and which of them are special strings.

    Runs of letters, of numbers and of other characters take one space before
    them along; further white space stands alone.
    """
    data = part.data
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    code = data[lead].astype(np.int32)
    wide = np.flatnonzero(code >= 0x80)
    if len(wide):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int32)
        b = [padded[lead[wide] + i] & 0x3F for i in (1, 2, 3)]
        head = code[wide]
        two, three = (head & 0x1F) << 6 | b[0], (head & 0x0F) << 12 | b[0] << 6 | b[1]
        four = (head & 0x07) << 18 | b[0] << 12 | b[1] << 6 | b[2]
        code[wide] = np.where(head < 0xE0, two, np.where(head < 0xF0, three, four))
    kind = classes[code]
    spans = _special_spans(part, specials)
    edge = np.zeros(len(lead) + 1, bool)  # a text or special string starts here, or one has just ended
    edge[np.searchsorted(lead, np.concatenate([part.offsets, *spans]).astype(np.int64))] = True
    edge, ends = edge[:-1], edge[1:]

    before = np.append(np.uint8(SPACE), kind[:-1])
    after = np.append(kind[1:], np.uint8(SPACE))
    previous = np.append(0, code[:-1])
    start = np.where(
        kind == SPACE,
        (before != SPACE) | ((after != SPACE) & ~ends),
        (before != kind) & (previous != 32),
    )
    start |= edge
    # A contraction is split off where its apostrophe starts a pre-token.
    for i in np.flatnonzero(start & (code == ord("'")) & (after == LETTER) & ~ends):
        for c in CONTRACTIONS:
            stop = i + len(c)
            if stop <= len(code) and not edge[i + 1 : stop].any() and "".join(map(chr, code[i:stop])) == c:
                start[i + 1] = False
                if stop < len(code) and kind[stop] == LETTER:
                    start[stop] = True
                break
    positions = lead[start]
    special = np.zeros(len(positions), bool)
    if spans:
        inside = np.zeros(len(data) + 1, np.int8)
        for s, e in spans:
            inside[s + 1 : e] = 1
        positions = positions[inside[positions] == 0]
        special = np.isin(positions, [s for s, _ in spans])
    return positions, special


def token_counts(part: Texts, vocabulary: Vocabulary, state: dict) -> np.ndarray:
    """Tokens of each text; ``state`` remembers the pre-tokens met so far."""
    if "classes" not in state:
        state["classes"] = vocabulary.class_table()
    starts, special = pre_tokens(part, state["classes"], vocabulary.specials)
    ends = np.append(starts[1:], len(part.data))
    hashes, one, which = np.unique(part.span_hashes(starts, ends, lower=False), return_index=True, return_inverse=True)
    known, sizes = state.get("known", (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    met = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
    count = np.zeros(len(hashes), np.int64)
    count[met] = sizes[at[met]]
    new = np.flatnonzero(~met)
    if len(new):
        start, length = starts[one[new]], (ends - starts)[one[new]]
        offsets = np.append(0, np.cumsum(length))
        letters = part.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], length)]
        count[new] = merged_lengths(vocabulary.first[letters], offsets, vocabulary)
        if len(known) + len(new) > KNOWN_WORDS:
            known, sizes = hashes, count
        else:
            known, sizes = np.append(known, hashes[new]), np.append(sizes, count[new])
            order = np.argsort(known)
            known, sizes = known[order], sizes[order]
        state["known"] = known, sizes
    total = np.append(0, np.cumsum(np.where(special, 1, count[which])))
    bounds = np.searchsorted(starts, part.offsets)
    return total[bounds[1:]] - total[bounds[:-1]]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """``keep`` columns of every row with ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    Counts are those of the tokenizer file without begin, end or other added
    tokens; special strings inside a text count as one token.  NULL and empty
    texts have 0 of both.  Rows are independent, so repeated rows and ids are
    counted each.  Columns in ``keep`` may have any name but the two results'.
    """
    kept = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(keep)], F.col(text_col).alias("text"))
    names = kept.columns[:-1]
    counts = [StructField("n_bytes", LongType(), False), StructField("n_tokens", LongType(), False)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state().setdefault("token counts", {})
        if state.get("digest") != vocabulary.digest:
            state.clear()
            state["digest"] = vocabulary.digest
        for batch in batches:
            n_bytes, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in slices(batch.column("text")):
                n_bytes.append(np.diff(part.offsets))
                n_tokens.append(token_counts(part, vocabulary, state))
            columns = [batch.column(c) for c in names] + [pa.array(np.concatenate(x).astype(np.int64)) for x in (n_bytes, n_tokens)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_bytes", "n_tokens"])

    schema = StructType([*[f for f in kept.schema if f.name in names], *counts])
    return kept.mapInArrow(count, schema).toDF(*keep, "n_bytes", "n_tokens")
