"""Language-model scores by online logistic mixing of hashed-context bit predictors.

A token is coded as binary decisions.  First, whether it follows the token
before it as it did last time in this text.  If not, whether the corpus has it.
A known word is then coded by eight bits that follow from its own bytes, and by
its share of the corpus among the words with equal bits; an unknown one is spelt
out, each letter after the three before it.  All of this follows from a word's bytes and from what came before it, so
the probabilities of all next tokens add up to one at most.

Each predictor has a hashed context of its own (the word before, the one before
that, the endings of both) and knows how often each bit was 1 there in all
training texts.  Gated weights combine the predictors in the logistic domain.
Every text starts with the same weights, and they move on with each block of it
by the error made there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.tables import stored
from listinglake.llm.text import LOWER, Texts, mixed, slices, sums

END = np.uint64(0x51ED270B27D4EB2F)  # the token that ends every text
CHUNK_BYTES = 8 << 20  # texts that get their word counts together; a longer text is alone
CODE_BITS = 8
CODES = 1 << CODE_BITS
CONTEXT_BITS = 13
CONTEXTS = 3
TABLE = 1 << (CONTEXT_BITS + CODE_BITS)  # places of one predictor
SPELLING_BITS = 14  # of the hashed context of three letters
PLACES = CONTEXTS * TABLE + (256 << SPELLING_BITS)
BLOCK = 1 << 12  # places that travel in one row
MIX_BLOCK = 32  # tokens between two changes of the weights
START_WEIGHTS = np.array([-0.4, 0.5, 0.7, 0.4], np.float32)  # no context, then one for each context
LEAN = 5  # observations that the usual odds are worth
RATE = 0.015
SLICE_BYTES = 1 << 19  # scored at once: every bit of every token has its own numbers
LN10 = np.log(10)
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _hashed(values: np.ndarray, bits: int) -> np.ndarray:
    return (mixed((values.astype(np.uint64) + np.uint64(1)) * SPREAD) >> np.uint64(64 - bits)).astype(np.int64)


class Tokens:
    """The tokens of some texts: their words, each text closed by an end."""

    def __init__(self, texts: Texts):
        starts, ends, at = texts.words()
        self.texts, self.starts, self.ends = texts, starts, ends
        whole = np.insert(texts.span_hashes(starts, ends), at[1:], END)
        self.at = at + np.arange(len(at))
        self.text = np.repeat(np.arange(texts.count), np.diff(self.at))
        self.place = np.arange(len(whole)) - self.at[self.text]
        data = LOWER[texts.data].astype(np.int64)
        more = ends - starts > 1
        first = data[starts] * 256 + data[starts + more] * more
        self._last = np.insert(data[ends - 1] * 256 + data[ends - 1 - more] * more, at[1:], 0)
        half = CODE_BITS // 2
        own = (whole >> np.uint64(20)).astype(np.int64) & ((1 << half) - 1)
        self.codes = np.insert(_hashed(first, CODE_BITS - half), at[1:], 0) << half | own
        # A token's hash starts with its code.
        self.hashes = self.codes.astype(np.uint64) << np.uint64(64 - CODE_BITS) | whole >> np.uint64(CODE_BITS)
        self.is_end = whole == END

    def earlier(self, values: np.ndarray, empty: int) -> np.ndarray:
        """The value of the token before, in the same text."""
        out = np.empty_like(values)
        out[1:] = values[:-1]
        out[self.at[:-1]] = empty
        return out

    def contexts(self) -> list[np.ndarray]:
        before = self.earlier(self.hashes, END)
        second = self.earlier(before, END)
        last = self.earlier(self._last, 0)
        endings = _hashed(last << 16 | self.earlier(last, 0), CONTEXT_BITS)
        return [_hashed(before, CONTEXT_BITS), endings, _hashed(second, CONTEXT_BITS)]

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Whether the token before occurred earlier in the text, and whether the same token followed."""
        pair = mixed(self.earlier(self.hashes, END) + self.text.astype(np.uint64) * SPREAD)
        order = np.argsort(pair, kind="stable")
        again = np.flatnonzero(pair[order][1:] == pair[order][:-1])
        asked, hit = np.zeros((2, len(pair)), bool)
        asked[order[again + 1]] = True
        hit[order[again + 1]] = self.hashes[order[again + 1]] == self.hashes[order[again]]
        return asked, hit

    def so_far(self, flags: np.ndarray) -> np.ndarray:
        """How many earlier tokens of the same text are flagged."""
        total = np.cumsum(flags) - flags
        return total - total[self.at[self.text]]


def _letters(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of words, each closed by a space; the hashed three before each; and the words' offsets."""
    size = ends - starts + 1
    at = np.append(0, np.cumsum(size))
    place = np.arange(at[-1]) - np.repeat(at[:-1], size)
    where = np.minimum(np.repeat(starts, size) + place, len(texts.data) - 1)
    letter = np.where(place == np.repeat(size - 1, size), 32, LOWER[texts.data[where]]).astype(np.int64)
    back = [np.where(place >= k, np.append(np.zeros(k, np.int64), letter)[: len(letter)], 32) for k in (1, 2, 3)]
    return letter, _hashed(back[2] << 16 | back[1] << 8 | back[0], SPELLING_BITS), at


@dataclass
class Mixer:
    """What scoring needs of the corpus besides word counts; its size is fixed."""

    odds: np.ndarray  # predictor x context and node: log-odds that the next bit is 1
    masses: np.ndarray  # code -> tokens in the corpus
    spelling: np.ndarray  # hashed context and letter: log-probability
    total: int  # tokens in the corpus
    kinds: int  # distinct ones
    new: float  # share of tokens that are new to the corpus

    @classmethod
    def of(cls, counts: np.ndarray, masses: np.ndarray, kinds: int, once: int) -> Mixer:
        followed = counts[: CONTEXTS * TABLE].reshape(CONTEXTS, -1, CODES)
        usual = _node_odds(followed[0].sum(0, keepdims=True) + 0.01, 0.0)
        odds = np.stack([_node_odds(f, usual) for f in followed])
        spelt = counts[CONTEXTS * TABLE :].reshape(-1, 256)
        letters = (spelt.sum(0) + 0.1) / (spelt.sum() + 25.6)
        spelling = np.log((spelt + 2 * letters) / (spelt.sum(1, keepdims=True) + 2)).astype(np.float32)
        total = int(masses.sum())
        return cls(np.concatenate([usual.ravel(), odds.ravel()]), masses, spelling, total, kinds, (once + 1) / (total + 2))


def _node_odds(counts: np.ndarray, usual: np.ndarray | float) -> np.ndarray:
    """Context x node: log-odds of a 1, from how often each code occurred; few counts lean on the ``usual`` odds."""
    out = np.zeros((len(counts), CODES), np.float32)
    likely = np.broadcast_to(1 / (1 + np.exp(-np.asarray(usual, np.float64))), (1, CODES))
    for depth in range(CODE_BITS):
        nodes = slice(1 << depth, 2 << depth)
        zeros, ones = np.moveaxis(counts.reshape(len(counts), 1 << depth, 2, -1).sum(-1), 2, 0)
        p = (ones + LEAN * likely[:, nodes]) / (zeros + ones + LEAN)
        out[:, nodes] = np.log(np.clip(p, 1e-5, 1 - 1e-5) / np.clip(1 - p, 1e-5, 1 - 1e-5))
    return out


def code_log_probabilities(tokens: Tokens, mixer: Mixer, which: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of the codes of some tokens, given in order."""
    depth = np.arange(CODE_BITS)
    # Blocks of all texts in turn: first blocks, second blocks and so on.
    block = tokens.place[which] // MIX_BLOCK
    order = np.argsort(block, kind="stable")
    which, text = which[order], tokens.text[which[order]]
    code = tokens.codes[which][:, None]
    node, sign = (1 << depth) + (code >> (CODE_BITS - depth)), (code >> (CODE_BITS - 1 - depth) & 1).astype(np.float32)
    said = np.empty((len(which), CODE_BITS, CONTEXTS + 1), np.float32)
    said[..., 0] = mixer.odds[node]
    for k, context in enumerate(tokens.contexts()):
        said[..., k + 1] = mixer.odds[CODES + k * TABLE + context[which][:, None] * CODES + node]
    weights = np.tile(START_WEIGHTS, (tokens.texts.count, CODE_BITS, 1))
    out = np.empty(len(which))
    edges = np.flatnonzero(np.diff(block[order], prepend=-1, append=-1)) if len(which) else []
    for a, b in zip(edges[:-1], edges[1:]):
        odds = np.clip(np.einsum("tdk,tdk->td", said[a:b], weights[text[a:b]]), -12, 12)
        p = 1 / (1 + np.exp(-odds))
        out[a:b] = np.log(np.where(sign[a:b] == 1, p, 1 - p)).sum(1)
        first = np.flatnonzero(np.diff(text[a:b], prepend=-1))
        weights[text[a:b][first]] += RATE * np.add.reduceat((sign[a:b] - p)[..., None] * said[a:b], first, axis=0)
    back = np.empty(len(which))
    back[order] = out
    return back


def log_probabilities(tokens: Tokens, counts: np.ndarray, mixer: Mixer) -> np.ndarray:
    """Natural logarithm of the probability of each token, after those before it in its text."""
    asked, hit = tokens.repeats()
    # Repeats come in runs: the last guess tells which of two running shares holds.
    guesses, hits = tokens.so_far(asked), tokens.so_far(hit)
    running = tokens.earlier(hit.astype(np.int8), 0) == 1
    good, all_good = tokens.so_far(running & hit), tokens.so_far(running & asked)
    p = np.where(running, (good + 1.0) / (all_good + 2.0), (hits - good + 0.1) / (guesses - all_good + 4.0))
    out = np.where(asked, np.log(np.where(hit, p, 1 - p)), 0.0)
    new = (counts == 0) & ~hit
    share = (tokens.so_far(new) + 4 * mixer.new) / (tokens.so_far(~hit) + 4)
    known = np.flatnonzero(~hit & (counts > 0))
    out[known] += np.log1p(-share[known]) + np.log(counts[known] / mixer.masses[tokens.codes[known]])
    out[known] += code_log_probabilities(tokens, mixer, known)
    fresh = np.flatnonzero(new)
    if len(fresh):
        word = fresh - tokens.text[fresh]  # every earlier text has an end among the tokens
        is_end = tokens.is_end[fresh]
        out[fresh] += np.log(share[fresh])
        fresh, word = fresh[~is_end], word[~is_end]
        letter, context, at = _letters(tokens.texts, tokens.starts[word], tokens.ends[word])
        out[fresh] += sums(mixer.spelling[context, letter], at)
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the texts of a partition by chunks of bounded size, the same in every pass."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        numbers = []
        for length in pc.binary_length(batch.column("text")).to_pylist():
            if size and size + length > CHUNK_BYTES:
                chunk, size = chunk + 1, 0
            size += length + 8
            numbers.append(chunk)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64())], names=[*batch.schema.names, "chunk"])


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct tokens of each chunk with their training counts; at the end what followed each context."""
    seen = np.zeros(PLACES, np.uint32)
    current, found = None, []
    names = ["chunk", "word", "count", "block", "data"]

    def merged() -> pa.RecordBatch:
        words, which = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        counts = np.bincount(which, np.concatenate([f[1] for f in found])).astype(np.int64)
        n = len(words)
        columns = [pa.array(np.full(n, current)), pa.array(words.view(np.int64)), pa.array(counts)]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)

    for batch in _chunks(batches):
        chunks = batch.column("chunk").to_numpy()
        training = batch.column("training").to_numpy(zero_copy_only=False).astype(np.int64)
        edges = np.flatnonzero(np.append(True, chunks[1:] != chunks[:-1])) if len(chunks) else []
        for a, b in zip(edges, [*edges[1:], len(chunks)]):
            if found and chunks[a] != current:
                yield merged()
                found = []
            current = chunks[a]
            for texts in slices(batch.column("text").slice(a, b - a)):
                tokens = Tokens(texts)
                used = training[a + texts.first + tokens.text]
                words, first, which = np.unique(tokens.hashes, return_index=True, return_inverse=True)
                counts = np.bincount(which, used)
                found.append((words, counts))
                learnt = np.flatnonzero(used)
                for k, context in enumerate(tokens.contexts()):
                    place = k * TABLE + context[learnt] * CODES + tokens.codes[learnt]
                    np.add.at(seen, place, np.uint32(1))
                spelt = first[(counts > 0) & ~tokens.is_end[first]]
                spelt -= tokens.text[spelt]
                letter, context, _ = _letters(texts, tokens.starts[spelt], tokens.ends[spelt])
                np.add.at(seen, CONTEXTS * TABLE + context * 256 + letter, np.uint32(1))
    if found:
        yield merged()
    blocks = seen.reshape(-1, BLOCK)
    filled = np.flatnonzero(blocks.any(1))
    for some in np.array_split(filled, len(filled) // 256 + 1):
        data = pa.array([pa.compress(blocks[i].tobytes(), "lz4_raw", asbytes=True) for i in some], pa.binary())
        empty = [pa.nulls(len(some), t) for t in (pa.int64(), pa.int64(), pa.int64())]
        yield pa.RecordBatch.from_arrays([*empty, pa.array(some.astype(np.int32)), data], names=names)


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks of a partition as they arrive."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
            counts = np.frombuffer(pa.decompress(data.as_buffer(), 4 * BLOCK, "lz4_raw"), np.uint32)
            total[block] = total.get(block, np.zeros(BLOCK, np.int64)) + counts
    columns = [pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, names=["block", "data"])


def _scores(mixer: Mixer, texts: pa.Table, told: pa.Table) -> pa.Table:
    words = told["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, counts = np.append(words[order], END), np.append(told["count"].to_numpy()[order], 0)
    rows = []
    for part in slices(texts["text"].combine_chunks(), SLICE_BYTES):
        tokens = Tokens(part)
        place = np.searchsorted(words[:-1], tokens.hashes)
        c = np.where(words[place] == tokens.hashes, counts[place], 0)
        base = sums(np.log10((c + 0.1) / (mixer.total + 0.1 * (mixer.kinds + 1))), tokens.at)
        score = sums(log_probabilities(tokens, c, mixer), tokens.at) / LN10
        rows.append(np.column_stack([np.diff(tokens.at), sums(c > 0, tokens.at), np.diff(part.offsets), base, score]))
    rows = np.concatenate(rows) if rows else np.zeros((0, 5))
    whole = [pa.array(rows[:, k].astype(np.int64)) for k in range(3)]
    return pa.table([texts["id"], *whole, pa.array(rows[:, 3]), pa.array(rows[:, 4])], names=["id", "n_tokens", "n_known", "n_bytes", "base_score", "score"])


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every whole text under a model of the ``training`` rows.

    The model is fitted on all training texts.  Word counts are never gathered
    in one place: texts are handled in chunks of bounded size, and each chunk
    gets the counts of its own words.  Only the mixer, whose size is fixed, is
    sent to every task.  ``docs`` must be read from stored files, so that both
    passes see the same rows in the same chunks.

    Returns the id, ``n_tokens``, ``n_known`` (tokens that the corpus has),
    ``train_tokens``, ``base_score`` (the corpus's smoothed word frequencies
    alone), ``score`` and ``bits_per_byte``.  NULL text counts as empty: its
    only token is the end, and its bits per byte are NULL.  Repeated rows count
    as often as they occur, and each gets its own result.  Other columns are
    ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counted = stored(rows.mapInArrow(_count_batches, "chunk bigint, word bigint, count bigint, block int, data binary"), "words")
    # One shuffle by word serves the sums and the way back to the chunks.
    asked = counted.where("word IS NOT NULL").select("chunk", "word", "count").repartition("word")
    counts = asked.groupBy("word").agg(F.sum("count").alias("total")).where("total > 0")
    code = F.shiftrightunsigned("word", 64 - CODE_BITS)
    sizes = [F.sum("total").alias("mass"), F.count(F.lit(1)).alias("kinds"), F.count_if(F.col("total") == 1).alias("once")]
    by_code = counts.groupBy(code.alias("code")).agg(*sizes).collect()
    masses = np.zeros(CODES)
    for r in by_code:
        masses[r["code"]] = r["mass"]
    blocks = counted.where("block IS NOT NULL").select("block", "data").repartition("block").mapInArrow(_block_sums, "block int, data binary").toArrow()
    seen = np.zeros((PLACES // BLOCK, BLOCK))
    for block, data in zip(blocks["block"].to_pylist(), blocks["data"]):
        seen[block] = np.frombuffer(data.as_buffer(), np.int64)
    mixer = Mixer.of(seen.ravel(), masses, sum(r["kinds"] for r in by_code), sum(r["once"] for r in by_code))

    def scores(texts: pa.Table, words: pa.Table) -> pa.Table:
        return _scores(mixer, texts, words)

    told = asked.join(counts, "word").select("chunk", "word", F.col("total").alias("count"))
    texts = rows.mapInArrow(_chunks, f"id {kind}, text string, training boolean, chunk bigint").select("chunk", "id", "text")
    scored = texts.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(
        scores, f"id {kind}, n_tokens bigint, n_known bigint, n_bytes bigint, base_score double, score double"
    )
    bits = F.try_divide(-F.col("score") * float(np.log2(10)), F.col("n_bytes"))
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(mixer.total).cast("long").alias("train_tokens"), "base_score", "score",
        bits.alias("bits_per_byte"),
    )
