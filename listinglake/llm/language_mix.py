"""The languages of a document as a mixture."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.sampling import sample_per_class
from listinglake.llm.text import LOWER, Texts, mixed, slices, sums

SLOT_BITS = 16
GRAM = 4
ROUNDS = 5
WORD_CAP = 12.0  # one word speaks for a language by this log-likelihood at most
_SIZE = 1 << SLOT_BITS


@dataclass
class LanguageModel:
    languages: list[str]
    logs: np.ndarray  # log-probability of each n-gram slot in each language


def word_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of the n-gram at each byte, the offsets of words, and the words of each text.

    An n-gram starts up to one byte before its word and ends with the space after it.
    """
    low = LOWER[texts.data]
    low = np.concatenate([np.full(1, 32, np.uint8), low, np.full(GRAM, 32, np.uint8)]).astype(np.uint64)
    grams = low[: len(texts.data)].copy()
    within = np.ones(len(grams), bool)
    for k in range(1, GRAM):
        grams |= np.where(within, low[k : k + len(grams)], 0) << np.uint64(8 * k)
        within &= low[k : k + len(grams)] > 32
    starts, _, at = texts.words()
    return (mixed(grams) >> np.uint64(64 - SLOT_BITS)).astype(np.int32), np.append(starts, len(grams)), at


def _count_batches(languages: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), _SIZE), np.int64)
    number = {name: i for i, name in enumerate(languages)}
    for batch in batches:
        which = np.array([number.get(x, -1) for x in batch.column("lang").to_pylist()])
        for texts in slices(batch.column("text")):
            slots, _, _ = word_slots(texts)
            of = np.repeat(which[texts.first : texts.first + texts.count], np.diff(texts.offsets))
            for i in np.unique(of[of >= 0]):
                counts[i] += np.bincount(slots[of == i], minlength=_SIZE)
    lang, slot = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(lang), pa.array(slot), pa.array(counts[lang, slot])], names=["lang", "slot", "count"]
    )


def fit(labelled: DataFrame, most: int = 2000, id_col: str = "doc_id") -> LanguageModel:
    """N-gram statistics of each language from rows of id, ``lang`` and ``text``.

    Of each language about ``most`` documents are read.  Counts are summed on
    the executors; at most 2^16 rows for each language reach the driver.
    """
    sample = sample_per_class(labelled, "lang", most, id_col)
    languages = [r["lang"] for r in labelled.where("lang IS NOT NULL").select("lang").distinct().orderBy("lang").collect()]
    counted = sample.select("lang", "text").mapInArrow(partial(_count_batches, languages), "lang bigint, slot bigint, count bigint")
    rows = counted.groupBy("lang", "slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((_SIZE, len(languages)), 0.5)
    counts[rows["slot"].to_numpy(), rows["lang"].to_numpy()] += rows["count"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(0)))


def _mixture(likely: np.ndarray, at: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text by expectation-maximisation, and the log-likelihood they give."""
    texts = np.repeat(np.arange(len(at) - 1), np.diff(at))
    share = allowed / allowed.sum(1, keepdims=True)
    ones = np.ones(likely.shape[1])
    for _ in range(ROUNDS):
        joint = likely * share[texts]
        share = sums(joint / (joint @ ones)[:, None], at) / np.maximum(np.diff(at), 1)[:, None]
        share = np.where(allowed, np.maximum(share, 1e-6), 0)
        share /= share.sum(1, keepdims=True)
    return share, sums(np.log((likely * share[texts]) @ ones), at)


def mixtures(texts: Texts, logs: np.ndarray, penalty: float) -> np.ndarray:
    """Language shares of each text, over the language set that penalised likelihood selects.

    Languages that some word of the text favours are ranked by their share in
    a mixture of all.  Sets of the
    first one, two and so on are compared by their log-likelihood less
    ``penalty`` times the logarithm of the number of words for each language.
    """
    slots, starts, at = word_slots(texts)
    if len(starts) < 2:
        return np.zeros((texts.count, logs.shape[1]))
    words = np.add.reduceat(logs[slots[starts[0] :]], starts[:-1] - starts[0], axis=0)
    likely = np.exp(np.maximum(words - words.max(1, keepdims=True), -WORD_CAP))
    everything = np.ones((texts.count, logs.shape[1]), bool)
    share, _ = _mixture(likely, at, everything)
    favoured = sums(likely >= 1, at) > 0
    rank = np.argsort(np.argsort(-share * favoured, axis=1, kind="stable"), axis=1)
    best = rank == 0
    value = sums((np.log(likely) * best[np.repeat(np.arange(texts.count), np.diff(at))]).sum(1), at)
    result, cost = best.astype(float), penalty * np.log(np.maximum(np.diff(at), 2))
    left = np.flatnonzero(np.diff(at) > 0)
    for size in range(2, logs.shape[1] + 1):
        left = left[favoured[left].sum(1) >= size]
        if not len(left):
            break
        chosen = np.concatenate([np.arange(at[i], at[i + 1]) for i in left])
        tried, reached = _mixture(likely[chosen], np.append(0, np.cumsum(np.diff(at)[left])), rank[left] < size)
        reached -= (size - 1) * cost[left]
        better = reached > value[left]
        left = left[better]
        result[left], value[left] = tried[better], reached[better]
    return result


def _identified(model: LanguageModel, penalty: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    logs, names = model.logs.astype(np.float32), np.array([*model.languages, "und"], object)
    for batch in batches:
        share = [np.zeros((0, len(model.languages)))]
        share += [mixtures(texts, logs, penalty) for texts in slices(batch.column("_text"))]
        share = np.concatenate(share)
        share[~batch.column("_letter").to_numpy(zero_copy_only=False)] = 0
        top = np.column_stack([share, np.where(share.any(1), 0.0, 1e-9)]).argmax(1)
        order = np.argsort(-share, axis=1, kind="stable")
        found = [[names[k] for k in o if s[k] > 0] for o, s in zip(order, share)]
        columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in ("_text", "_letter")}
        columns["lang_pred"] = pa.array(names[top], pa.string())
        columns["score"] = pa.array(share.max(1, initial=0))
        columns["languages"] = pa.array(found, pa.list_(pa.string()))
        columns["shares"] = pa.array([s[o][s[o] > 0] for o, s in zip(order, share)], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: list[str], penalty: float = 3.0, text_col: str = "text"
) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, its ``score``, and all ``languages`` with their ``shares``.

    ``lang_pred`` has the largest share of the document's words, which is the
    score.  A text that is NULL or has no letter is ``und`` with score 0, and so
    is every text if the model knows no language.
    """
    if not model.languages:
        none = {"lang_pred": F.lit("und"), "score": F.lit(0.0), "languages": F.array().cast("array<string>"), "shares": F.array().cast("array<double>")}
        return docs.select(*keep, *[value.alias(name) for name, value in none.items()])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    letter = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False))
    source = docs.select(*keep, F.col(text_col).alias("_text"), letter.alias("_letter"))
    return source.mapInArrow(
        partial(_identified, model, penalty),
        f"{schema}, lang_pred string, score double, languages array<string>, shares array<double>",
    )
