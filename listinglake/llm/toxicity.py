"""Toxic language by class-conditional Kneser-Ney models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglake.llm.sampling import sample_per_class, with_text
from listinglake.llm.text import LOWER, Texts, mixed, slices, sums

PREFIXES = (4, 6)  # bytes of a word's beginning that are expressions of their own
DISCOUNT = 0.75
SLOT_BITS = 22
LEAST_RATIO = 0.3  # smaller log-ratios say nothing and are left out of the table


@dataclass
class ToxicityModel:
    ratios: np.ndarray  # toxic less ordinary log-probability by expression slot
    weights: np.ndarray  # of the features of a text, the last one constant


def _expressions(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its beginnings from short to long and itself, hashed; and the words of each text.

    Inflected forms are often rare, but share a beginning.
    """
    starts, ends, at = texts.words()
    parts = [texts.span_hashes(starts, np.minimum(starts + p, ends)) for p in PREFIXES] + [texts.span_hashes(starts, ends)]
    return np.column_stack([mixed(h + np.uint64(level)) for level, h in enumerate(parts)]), at


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many ordinary and toxic texts each expression occurs, with the shorter one before it."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        for texts in slices(batch.column("text")):
            words, at = _expressions(texts)
            text = np.repeat(np.arange(texts.count), np.diff(at))
            for level in range(words.shape[1]):
                own = words[:, level]
                order = np.lexsort((own, text))
                new = np.ones(len(order), bool)
                new[1:] = (own[order][1:] != own[order][:-1]) | (text[order][1:] != text[order][:-1])
                once = order[new]
                unit, first, which = np.unique(own[once], return_index=True, return_inverse=True)
                context = words[once[first], level - 1] if level else np.zeros(len(unit), np.uint64)
                bad = toxic[texts.first + text[once]]
                columns = [pa.array(unit.view(np.int64)), pa.array(context.view(np.int64))]
                columns += [pa.array(np.bincount(which[bad == c], minlength=len(unit))) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays(columns, names=["unit", "context", "ordinary", "toxic"])


def _backed_off(counts: np.ndarray, contexts: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Kneser-Ney: discounted counts, the mass taken away spread by ``shared``."""
    total = np.bincount(contexts, counts)[contexts]
    kinds = np.bincount(contexts, counts > 0)[contexts]
    own = (np.maximum(counts - DISCOUNT, 0) + DISCOUNT * kinds * shared) / np.maximum(total, 1)
    return np.where(total > 0, own, shared)


def log_ratios(units: np.ndarray, contexts: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """By how much likelier each expression is in toxic text, given the shorter one, as a logarithm.

    Both classes fall back on one shared estimate: in how many longer
    expressions a unit occurs, in either class.  So a rare expression is
    about as likely in both, whichever class happened to show it.
    """
    _, which = np.unique(contexts, return_inverse=True)
    longer, times = np.unique(contexts, return_counts=True)
    found = np.minimum(np.searchsorted(longer, units), len(longer) - 1)
    kinds = np.where(longer[found] == units, times[found], 1)
    shared = kinds / np.bincount(which, kinds)[which]
    return np.log(_backed_off(toxic, which, shared) / _backed_off(ordinary, which, shared))


def _features(texts: Texts, ratios: np.ndarray) -> np.ndarray:
    """Log-ratio of the most toxic word, and the mean over all words; the last column is constant."""
    words, at = _expressions(texts)
    each = ratios[(words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].sum(1)
    out = np.zeros((texts.count, 3))
    out[:, 2] = 1
    full = np.diff(at) > 0
    if len(each):
        out[full, 0] = np.maximum.reduceat(each, at[:-1][full])
        out[:, 1] = 10 * sums(each, at) / np.maximum(np.diff(at), 1)
    return out


def _feature_batches(ratios: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.concatenate([np.zeros((0, 3)), *(_features(t, ratios) for t in slices(batch.column("text")))])
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(rows), pa.list_(pa.float64()))], names=["toxic", "features"])


def _logistic(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by damped Newton steps; the constant is not regularised."""
    weights = np.append(np.zeros(features.shape[1] - 1), -3.0)
    if len(set(toxic.tolist())) < 2:
        return weights
    held = np.append(np.ones(features.shape[1] - 1), 1e-3)

    def loss(w: np.ndarray) -> float:
        z = features @ w
        return np.logaddexp(0, z).sum() - z[toxic > 0].sum() + (held * w**2).sum() / 2

    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag(held)
        step = np.linalg.solve(curve, features.T @ (p - toxic) + held * weights)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-6:
            step = step / 2
        weights = weights - step
    return weights


def fit(docs: DataFrame, labels: DataFrame, most: int = 3000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on about ``most`` documents of each class (``labels``: the id and ``toxic``).

    Three quarters of the sample give the counts of the two models, the
    rest the weights that turn their log-likelihoods into a probability.
    """
    labelled = labels.where("toxic IS NOT NULL").select(id_col, F.col("toxic").cast("int").alias("toxic"))
    sample = sample_per_class(labelled, "toxic", most, id_col)
    text = with_text(sample, docs, id_col, text_col).withColumnRenamed(text_col, "text")
    counting = F.pmod(F.xxhash64(F.lit("counting"), id_col), F.lit(4)) > 0
    counted = text.where(counting).select("toxic", "text").mapInArrow(
        _count_batches, "unit bigint, context bigint, ordinary bigint, toxic bigint"
    )
    total = [F.sum(c).alias(c) for c in ("ordinary", "toxic")]
    rows = counted.groupBy("unit", "context").agg(*total).toArrow()
    ratios = np.zeros(1 << SLOT_BITS, np.float32)
    if len(rows):
        units, contexts = (rows[c].to_numpy().view(np.uint64) for c in ("unit", "context"))
        ratio = log_ratios(units, contexts, rows["ordinary"].to_numpy(), rows["toxic"].to_numpy())
        told = np.abs(ratio) >= LEAST_RATIO
        ratios[(units[told] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = ratio[told]
    rows = text.where(~counting).select("toxic", "text").mapInArrow(partial(_feature_batches, ratios), "toxic int, features array<double>").toArrow()
    toxic = rows["toxic"].to_numpy()
    features = np.array(rows["features"].to_pylist()).reshape(-1, 3)
    return ToxicityModel(ratios, _logistic(features, toxic))


def _score_batches(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [1 / (1 + np.exp(-_features(t, model.ratios) @ model.weights)) for t in slices(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]))], names=["id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the probability that the text is toxic, for every row.

    NULL and empty texts have no features and get the model's constant, a low
    score.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(partial(_score_batches, model), f"id {kind}, score double").withColumnRenamed("id", id_col)
