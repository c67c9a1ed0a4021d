"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the session, what the stage before
kept, and the folder with the source tables.  All but the last return the
columns of ``documents``, so stages can be left out or run on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglake.llm import exact_dedup, language_mix, packing, quality, simhash
from listinglake.llm.tables import read, stored

MIN_GOOD = 0.5  # least probability of the best grade
MIN_LANGUAGE_SHARE = 0.5  # least share of the words in the main language


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns renamed, so that none clashes with what an operator adds."""
    return docs.select(*[F.col(f"`{c}`").alias(f"d_{i}") for i, c in enumerate(docs.columns)])


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return found.select(*[F.col(f"d_{i}").alias(c) for i, c in enumerate(docs.columns)])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unlikely to be rated good."""
    ratings = read(spark, sf_dir, "labels").withColumn("grade", F.col("quality").cast("double"))
    model = quality.fit_on_ratings(docs, ratings)
    named = apart(docs)
    graded = quality.grade_documents(named, model, model.grades[-1], named.columns, text_col=f"d_{docs.columns.index('text')}")
    return restored(graded.where(F.col("tail_probability") >= MIN_GOOD), docs)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a known main language."""
    model = language_mix.fit(docs.select("doc_id", "lang", "text"))
    named = apart(docs)
    found = language_mix.identify_languages(named, model, named.columns, text_col=f"d_{docs.columns.index('text')}")
    kept = found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SHARE))
    return restored(kept, docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left, with 16-bit token ids, and place it in sequences of 2,048 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer_file, id_bytes=2))


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_languages),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
