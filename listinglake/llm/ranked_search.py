"""Ranked lexical search by the Best Position Algorithm.

Each task indexes its own documents: for every term asked for, a list of
documents by falling impact.  A query reads its lists from the top, block by
block, and looks every document it meets up in all of them.  Each list has a
best position, up to which every place has been seen, by reading or by such a
direct access.  No document unseen so far can score more than the impacts at
the best positions together, so a search ends once that sum is strictly below
its k-th best score.  The best of all tasks are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from listinglake.llm.tables import stored
from listinglake.llm.text import Texts, slices

ITEMS_AT_ONCE = 2_000  # queries searched in one pass over the documents
SHARD_DOCS, SHARD_POSTINGS = 1 << 15, 1 << 22  # a task's index never holds more than a batch beyond these
FIRST_BLOCK = 32  # places read per list before the first check, doubled each time
MERGED_TASKS = 100  # task results merged per group before the last merge

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


@dataclass
class Queries:
    """A block of queries: hashes of their terms, ascending, and the terms of each."""

    hashes: np.ndarray
    terms: list[np.ndarray]
    weights: np.ndarray | None = None
    docs: int = 0
    length: int = 0


def _terms(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in some texts, and the offsets of each text's terms."""
    spaced = Texts(TERM_BYTES[part.data], part.offsets, part.first)
    starts, ends, offsets = spaced.words()
    return spaced.span_hashes(starts, ends), offsets


def _queries(texts: list[str | None]) -> Queries:
    found = []
    for part in slices(pa.array(texts, pa.string())):
        hashes, offsets = _terms(part)
        found += [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    return Queries(known, [np.searchsorted(known, h) for h in found])


def _postings(part: Texts, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and frequency of every asked-for term in some texts, and all terms of each text."""
    words, offsets = _terms(part)
    size = np.diff(offsets)
    at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    asked = hashes[at] == words
    doc = np.repeat(np.arange(part.count), size)[asked]
    key, tf = np.unique(doc * len(hashes) + at[asked], return_counts=True)
    return key // len(hashes), key % len(hashes), tf, size


def _with_statistics(docs: DataFrame, queries: Queries) -> Queries:
    """Add what the weights need: documents with any term, their length, and documents per term."""
    hashes = queries.hashes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(hashes) + 2, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                _, term, _, size = _postings(part, hashes)
                total += np.append(np.bincount(term, minlength=len(hashes)), [np.count_nonzero(size), size.sum()])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "n"])

    counted = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    total = np.zeros(len(queries.hashes) + 2, np.int64)
    for r in counted.collect():  # one row per term of this block of queries at most
        total[r.place] = r.n
    *df, n, length = total.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * f + 1))) for f in df], np.int64)
    return Queries(queries.hashes, queries.terms, weights, n, length)


class Shard:
    """Impact lists over some documents, with the place of every document in them."""

    def __init__(self, doc, term, tf, size, queries: Queries):
        self.count = len(size)
        norm = 50 + (50 * size * queries.docs) // max(queries.length, 1)
        impact = queries.weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * norm[doc]))
        keep = impact > 0
        doc, term, impact = doc[keep], term[keep], impact[keep]
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.bounds = np.searchsorted(term[order], np.arange(len(queries.hashes) + 1))

    def search(self, terms: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least the ``k`` best; those below ``floor`` may be missing."""
        lists = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms if self.bounds[t] < self.bounds[t + 1]]
        places = np.full((len(lists), self.count), -1, np.int32)  # direct access: a document's place in each list
        impacts = np.zeros((len(lists), self.count), np.int64)
        for i, s in enumerate(lists):
            places[i, self.doc[s]] = np.arange(s.stop - s.start)
            impacts[i, self.doc[s]] = self.impact[s]
        seen = [np.zeros(s.stop - s.start + 1, bool) for s in lists]  # one place more, never seen
        best = [0] * len(lists)
        met = np.zeros(self.count, bool)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, block = 0, FIRST_BLOCK
        while any(b < len(s) - 1 for b, s in zip(best, seen)):
            now = [self.doc[s.start + read : min(s.start + read + block, s.stop)] for s in lists]
            new = np.unique(np.concatenate(now))
            new = new[~met[new]]
            met[new] = True
            found, scores = np.append(found, new), np.append(scores, impacts[:, new].sum(axis=0))
            limit = 0
            for i, s in enumerate(lists):
                seen[i][places[i, new]] = True  # -1, a document not in the list, hits the extra place
                seen[i][-1] = False
                best[i] += int(np.argmin(seen[i][best[i] :]))
                if best[i] < s.stop - s.start:
                    limit += int(self.impact[s.start + best[i] - 1])
            if len(scores) > k:
                top = np.partition(scores, len(scores) - k)[len(scores) - k]
                floor = max(floor, int(top))
                found, scores = found[scores >= top], scores[scores >= top]
            elif len(scores) == k:
                floor = max(floor, int(scores.min()))
            if limit < floor:
                break
            read, block = read + block, 2 * block
        return found, scores


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``query, id, score`` of the ``k`` best documents of every task for each query, ties included."""
    id_type = docs.schema[0].dataType

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.terms]  # row of ``ids``, score
        ids = None
        waiting, ready, rows, postings = [], [], 0, 0

        def finish() -> None:
            nonlocal ids, waiting, ready, rows, postings
            base = len(ids) if ids is not None else 0
            ids = pa.concat_arrays([*([ids] if ids is not None else []), *ready])
            shard = Shard(*(np.concatenate(x) for x in zip(*waiting)), queries)
            for q, terms in enumerate(queries.terms):
                row, score = best[q]
                floor = int(np.partition(score, len(score) - k)[len(score) - k]) if len(score) >= k else 0
                found, scores = shard.search(terms, k, floor)
                row, score = np.append(row, found + base), np.append(score, scores)
                if len(score) > k:
                    keep = score >= np.partition(score, len(score) - k)[len(score) - k]
                    row, score = row[keep], score[keep]
                if len(score) > 4 * k:  # many ties: the smallest ids are enough
                    order = np.lexsort((_order_of(ids.take(pa.array(row))), -score))[:k]
                    row, score = row[order], score[order]
                best[q] = row, score
            # Only ids that are still among the best are kept.
            used = np.unique(np.concatenate([row for row, _ in best]))
            ids = ids.take(pa.array(used))
            best[:] = [(np.searchsorted(used, row), score) for row, score in best]
            waiting, ready, rows, postings = [], [], 0, 0

        for batch in batches:
            for part in slices(batch.column(1)):
                doc, term, tf, size = _postings(part, queries.hashes)
                waiting.append((doc + rows, term, tf, size))
                ready.append(batch.column(0).slice(part.first, part.count))
                rows, postings = rows + part.count, postings + len(doc)
                if rows >= SHARD_DOCS or postings >= SHARD_POSTINGS:
                    finish()
        if waiting:
            finish()
        if ids is not None:
            query = np.repeat(np.arange(len(best)), [len(row) for row, _ in best])
            row, score = (np.concatenate(x) for x in zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(row)), pa.array(score)], ["query", "id", "score"])

    schema = StructType([StructField("query", LongType()), StructField("id", id_type), StructField("score", LongType())])
    return docs.mapInArrow(search, schema)


def _order_of(ids: pa.Array) -> np.ndarray:
    """The rank of each id, NULL last."""
    import pyarrow.compute as pc

    return pc.rank(ids, sort_keys="ascending", null_placement="at_end", tiebreaker="dense").to_numpy()


def ranked_search(
    docs: DataFrame, items: DataFrame, k: int = 50,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each item, by the terms they share.

    A term weighs floor(1000 ln((2 N + 2) / (2 df + 1))), for N documents with
    any term and df with this one; its impact also grows with its frequency tf
    in the document and falls with the document's length n against the mean:
    1000000000 tf div (1000 tf + 20 m), m = 50 + 50 n div mean.  Scores are
    exact integers.  Returns ``item_col, rank, id_col, score``: rank from 1,
    equal scores by ascending id (NULL last), only scores above 0.

    Texts are used whole.  NULL and empty texts have no terms: such items get
    no rows.  Rows that share an item id are one query with the terms of all
    of them.  Repeated documents are ranked each.  Other columns are ignored.
    The items are read in blocks; for each, documents are read twice and only
    the best of each task are shuffled.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = stored(items.groupBy(F.col(item_col).alias("item")).agg(F.concat_ws("\n", F.collect_set(item_text_col)).alias("text")), "items")
    columns = [(item_col, items.schema["item"].dataType), ("rank", IntegerType()), (id_col, docs.schema["id"].dataType), ("score", LongType())]
    result = docs.sparkSession.createDataFrame([], StructType([StructField(*c) for c in columns]))
    blocks = math.ceil(items.count() / ITEMS_AT_ONCE)
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).orderBy("item").collect()
        queries = _queries([r.text for r in part])
        if not len(queries.hashes):
            continue
        found = _search_block(docs, _with_statistics(docs.select("text"), queries), k)
        names = docs.sparkSession.createDataFrame(
            [(q, r.item) for q, r in enumerate(part)], StructType([StructField("query", LongType()), items.schema["item"]])
        )
        # Tasks are merged in groups first, so that no task gets the results of all of them.
        order = [F.col("score").desc(), F.col("id").asc_nulls_last()]
        found = found.withColumn("_group", F.floor(F.spark_partition_id() / MERGED_TASKS))
        for keys in (["query", "_group"], ["query"]):
            found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
        found = found.join(F.broadcast(names), "query").select(
            F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score"
        )
        result = result.unionByName(found)
    return result
