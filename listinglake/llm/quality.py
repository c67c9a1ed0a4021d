"""Document quality by ordinal regression on graded ratings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.sampling import sample_per_class, with_text
from listinglake.llm.text import Texts, mixed, slices, sums

SLOT_BITS = 16
REPEAT_SCALE = 10.0
_SIZE = 1 << SLOT_BITS


@dataclass
class OrdinalModel:
    """P(grade > k) = sigmoid(weights . features - thresholds[k]), thresholds rising."""

    grades: list[float]
    weights: np.ndarray
    thresholds: np.ndarray


def _slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A hashed slot for the three bytes at every position, and each text's share of words that repeat the one before."""
    data = np.concatenate([texts.data, np.zeros(2, np.uint8)]).astype(np.uint64)
    grams = data[:-2] | (data[1:-1] << np.uint64(8)) | (data[2:] << np.uint64(16))
    slots = (mixed(grams) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)
    starts, ends, at = texts.words()
    words = texts.span_hashes(starts, ends)
    same = np.zeros(len(words) + 1)
    same[1:-1] = words[1:] == words[:-1]
    return slots, REPEAT_SCALE * sums(same[:-1], at) / np.maximum(np.diff(at), 1)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column("text")):
            slots, repeats = _slots(texts)
            found = []
            for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
                slot, count = np.unique(slots[a:b], return_counts=True)
                slot = np.append(slot, _SIZE).astype("<i4")
                found.append((slot.tobytes(), np.append(count / max(b - a, 1), repeats[i]).astype("<f4").tobytes()))
            grades = batch.column("grade").slice(texts.first, texts.count)
            yield pa.RecordBatch.from_arrays(
                [grades, *(pa.array([f[k] for f in found], pa.binary()) for k in (0, 1))], names=["grade", "slots", "shares"]
            )


def fit(graded: DataFrame, passes: int = 200, rate: float = 0.05, scale: float = 30.0, decay: float = 1e-6) -> OrdinalModel:
    """Fit on rows of ``grade, text``: a bounded sample, whose hashed features reach the driver.

    One weight vector is shared by all grades; the thresholds between them are
    kept in order by writing their distances as exponentials.  Without rows of
    two grades or more, every text gets the only grade known (0 if none).
    """
    rows = graded.select(F.col("grade").cast("double").alias("grade"), "text").mapInArrow(
        _feature_batches, "grade double, slots binary, shares binary"
    ).toArrow()
    grade = rows["grade"].to_numpy()
    grades = sorted(set(grade.tolist()))
    weights = np.zeros(_SIZE + 1)
    if len(grades) < 2:
        return OrdinalModel(grades or [0.0], weights, np.zeros(0))
    slots = [np.frombuffer(x.as_buffer(), "<i4") for x in rows["slots"]]
    which = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    slots = np.concatenate(slots)
    shares = np.concatenate([np.frombuffer(x.as_buffer(), "<f4") for x in rows["shares"]]) * np.where(slots < _SIZE, scale, 1.0)
    above = (grade[:, None] > np.array(grades[:-1])).astype(float)
    balance = np.zeros(len(grade))  # each grade weighs the same in total
    for g in grades:
        balance[grade == g] = 1 / (len(grades) * np.count_nonzero(grade == g))
    first = np.zeros(len(grades) - 1)  # the first threshold, then the logarithms of the steps
    moment = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(first), np.zeros_like(first)]
    for step in range(1, passes + 1):
        thresholds = np.cumsum(np.append(first[:1], np.exp(first[1:])))
        score = np.bincount(which, weights[slots] * shares, len(grade))
        wrong = (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30))) - above) * balance[:, None]
        back = np.cumsum(-wrong.sum(0)[::-1])[::-1]
        slopes = (
            np.bincount(slots, wrong.sum(1)[which] * shares, len(weights)) + decay * weights,
            back * np.append(1, np.exp(first[1:])),
        )
        for k, (value, slope) in enumerate(zip((weights, first), slopes)):  # Adam
            m, v = moment[2 * k], moment[2 * k + 1]
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    weights[:_SIZE] *= scale
    return OrdinalModel(grades, weights, np.cumsum(np.append(first[:1], np.exp(first[1:]))))


def _scored(model: OrdinalModel, tail: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grades = np.array(model.grades)
    beyond = np.searchsorted(grades, tail) - 1  # the threshold below the grade asked for
    for batch in batches:
        expected, high = [np.zeros(0)], [np.zeros(0)]
        for texts in slices(batch.column("_text")):
            slots, repeats = _slots(texts)
            score = sums(model.weights[slots], texts.offsets) / np.maximum(np.diff(texts.offsets), 1)
            score += model.weights[_SIZE] * repeats
            over = 1 / (1 + np.exp(np.clip(model.thresholds - score[:, None], -30, 30)))
            expected.append(grades[0] + over @ np.diff(grades))
            inside = 0 <= beyond < over.shape[1]
            high.append(over[:, beyond] if inside else np.full(texts.count, float(beyond < 0)))
        columns = [c for n, c in zip(batch.schema.names, batch.columns) if n != "_text"]
        names = [n for n in batch.schema.names if n != "_text"]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.concatenate(expected)), pa.array(np.concatenate(high))],
            names=[*names, "expected_grade", "tail_probability"],
        )


def grade_documents(docs: DataFrame, model: OrdinalModel, tail: float, keep: list[str], text_col: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, that of grade ``tail`` or better.

    Returns the ``keep`` columns and these two for every row.  NULL and empty
    texts are graded by the thresholds alone, as a text without features.
    """
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    source = docs.select(*keep, F.col(text_col).alias("_text"))
    return source.mapInArrow(partial(_scored, model, tail), f"{schema}, expected_grade double, tail_probability double")


def fit_on_ratings(docs: DataFrame, ratings: DataFrame, most: int = 3000, id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Fit on at most about ``most`` documents of each grade (columns: the id and ``grade``)."""
    sample = sample_per_class(ratings.select(id_col, "grade"), "grade", most, id_col)
    return fit(with_text(sample, docs, id_col, text_col).select("grade", F.col(text_col).alias("text")))
