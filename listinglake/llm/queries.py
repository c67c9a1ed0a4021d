"""The operators of this package over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.llm import exact_dedup, language_mix, lattice, mixing, packing, quality, ranked_search, simhash, spelling, token_counts
from listinglake.llm import toxicity, vectors, wrappers
from listinglake.llm.tables import fold, read


def held_out() -> Column:
    """The quarter of the documents that no classifier learns from."""
    return fold("doc_id", 4) == 2


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which stay."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2,048 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read(spark, data_dir, "documents"), tokenizer_file)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and its chance of the best one."""
    docs = read(spark, data_dir, "documents")
    ratings = read(spark, data_dir, "labels").where(~held_out()).withColumn("grade", F.col("quality").cast("double"))
    model = quality.fit_on_ratings(docs, ratings)
    graded = quality.grade_documents(docs, model, model.grades[-1], ["doc_id"])
    return graded.withColumn("held_out", held_out())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages of every document, learnt from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = language_mix.fit(docs.where(~held_out()).select("doc_id", "lang", "text"))
    return language_mix.identify_languages(docs, model, ["doc_id"]).withColumn("held_out", held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit(docs, read(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.withColumn("held_out", held_out()).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings that are nearly the same."""
    return vectors.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return wrappers.extract_main_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def sampled_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """One sampled subword segmentation of every document, decoded again to prove that nothing is lost."""
    pieces = lattice.load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read(spark, data_dir, "documents")
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    encoded = lattice.encode(docs.withColumn("digest", digest), pieces, ["doc_id", "digest"])
    decoded = lattice.decode(encoded, pieces)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), (F.xxhash64("decoded") == F.col("digest")).alias("lossless"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model of nine tenths of them."""
    unseen = fold("doc_id", 10) == 0
    return mixing.score_texts(read(spark, data_dir, "documents"), ~unseen).withColumn("held_out", unseen)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether it exceeds a context of 512."""
    vocabulary = token_counts.load_vocabulary(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counted = token_counts.count_tokens(read(spark, data_dir, "documents"), vocabulary, ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of the documents are rare spellings of frequent ones, with a few made slips among them."""
    runs = spelling.word_runs(read(spark, data_dir, "documents"))
    return spelling.spelling_variants(spelling.word_counts(spelling.with_dropped_letters(runs, every=199)))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to find leaked test passages."""
    return ranked_search.ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
