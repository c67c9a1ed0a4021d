"""The corpus pipeline and the corpus queries as wired, on small made-up tables with odd rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from listinglake.llm import exact_dedup, language_mix, queries, tables, vectors

ENGLISH = "the harbour window of stone and a quiet market with lantern bridge cloud paper orange".split()
FRENCH = "le port fenêtre de pierre et un marché calme avec lanterne pont nuage papier orange".split()


def text(seed: int, words: list[str], size: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(words, size))


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Documents, labels, embeddings, pages and benchmark items made up for the test; junk is rated 0 and toxic."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text(i, ENGLISH if i % 2 else FRENCH), "en" if i % 2 else "fr") for i in range(160)]
    rows += [(i, text(i, ["###", "buy", "now!!!", "$$$"]), "en") for i in range(160, 200)]
    near = rows[1][1].split()
    rows += [(300, rows[1][1], None), (301, " " + rows[1][1] + "\n", "en"), (302, None, None), (303, "", "en"), (304, "...", None)]
    rows += [(305, " ".join(near * 400), "en"), (305, " ".join(near * 400), "en")]
    # Columns named like those that the operators work with.
    extra = "_key int, _set int, _text string, expected_grade int, _row string, `a.b` int"
    docs = spark.createDataFrame([(*r, "src", len(r[1] or ""), r[0], 1, "t", 2, "r", 3) for r in rows], f"doc_id bigint, text string, lang string, source string, n_chars int, {extra}")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 160), int(i >= 160)) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, rows[3][1]), (1, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, "u", f"<body><article><p>{rows[1][1]}</p></article></body>"), (1, None, None)], "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    points = np.random.default_rng(1).normal(size=(40, 8)).tolist()
    spark.createDataFrame([(i, p, i % 2) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_stages_keep_clean_documents_whole(spark, data):
    docs = source = tables.read(spark, data, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, data), "stage")
        assert docs.columns == source.columns
        # What stays is unchanged, whatever the columns are called.
        assert docs.exceptAll(source).isEmpty()
        kept[name] = Counter(r.doc_id for r in docs.collect())
    assert all(kept["quality classifier"][i] == (i < 160) for i in range(200))
    assert not {302, 303, 304} & set(kept["language ID"]) and kept["language ID"][305] == 2
    assert kept["exact dedup"][305] == 1 and kept["exact dedup"][301] == 1 and not kept["exact dedup"][1] + kept["exact dedup"][300]
    packed = corpus_pipeline.run(spark, data)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["SimHash near-dedup"])


def test_stages_on_an_empty_table(spark, data):
    empty = tables.stored(tables.read(spark, data, "documents").limit(0), "empty")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, data).count() == 0


def test_exact_dedup_goes_by_text_not_id(spark):
    rows = [(5, "A"), (7, "A"), (7, "B unique text"), (8, "C"), (8, "C"), (None, "D"), (None, " D"), (9, "d")]
    left = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([(5, "A"), (7, "B unique text"), (8, "C"), (None, " D"), (9, "d")])


def test_no_known_language_is_und(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id bigint, text string, lang string")
    found = language_mix.identify_languages(docs, language_mix.fit(docs), ["doc_id"])
    assert [(r.lang_pred, r.score, r.languages) for r in found.collect()] == [("und", 0.0, [])] * 2


def test_vectors_of_several_lengths_and_without_id(spark):
    a, b = [1.0, 2.0, 3.0], [1.0, 2.0]
    rows = [(1, a, 0), (2, a, 0), (3, b, 0), (4, b, 0), (None, a, 0), (5, None, 0)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    got = Counter((r.vec_id, r.n_links, r.component_id) for r in found.collect())
    assert got == Counter([(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (None, 0, None), (5, 0, 5)])


COLUMNS = {
    queries.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    queries.near_duplicates: "doc_id fingerprint component_id",
    queries.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.document_grades: "doc_id expected_grade tail_probability held_out",
    queries.document_languages: "doc_id held_out lang_pred score",
    queries.document_toxicity: "doc_id held_out score predicted",
    queries.near_duplicate_embeddings: "vec_id n_links component_id kept",
    queries.page_texts: "page_id url text n_chars",
    queries.sampled_pieces: "doc_id piece_ids n_pieces lossless",
    queries.document_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.document_token_counts: "doc_id n_bytes n_tokens over_limit",
    queries.word_variants: "word form root n n_near form_n",
    queries.benchmark_matches: "item_id rank doc_id score",
}
ROWS = {queries.packed_sequences: None, queries.word_variants: None, queries.benchmark_matches: None, queries.page_texts: 2, queries.near_duplicate_embeddings: 40}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_queries_return_their_columns_for_every_row(spark, data, query):
    found = tables.stored(query(spark, data), "query")
    assert set(COLUMNS[query].split()) <= set(found.columns)
    want = ROWS.get(query, 207)
    assert found.count() == want if want else not found.isEmpty()
    if "held_out" in found.columns and query != queries.document_scores:
        assert found.where(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)).isEmpty()
    if "lossless" in found.columns:
        assert found.where("NOT lossless").isEmpty()
