"""Spelling variants: words one edit apart, found through asymmetric q-chunks.

A word is cut into two disjoint chunks; one edit leaves one of them whole.
The other word offers its grams at every place where such a chunk can lie,
which is the chunk's own place or one beside it.  Words that share a chunk in
this way are joined by equality and then verified.

A common beginning or ending would bring very many words together.  The edit
then lies in the rest of the word, so the rest is cut in the same way, and the
half that stays whole is part of the join key too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.llm.tables import stored

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, run``: every run of Latin letters, with only A to Z lower-cased; NULL text has none."""
    runs = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("run"))


def with_dropped_letters(runs: DataFrame, every: int) -> DataFrame:
    """``word``: the run, without one letter in about one of ``every`` rows.

    Which rows and which letter follow from the hash of id and run, so the
    same slips of the pen come back on every run of the job.
    """
    chance = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), "run").cast("binary"))
    hashed = runs.select("run", chance.alias("h"))
    place = (F.col("h") % F.char_length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.char_length("run")))
    return hashed.select(F.when(F.col("h") % every == 0, shorter).otherwise(F.col("run")).alias("word"))


def word_counts(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough."""
    counts = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def _keys(size: Column, shift: int) -> Column:
    """Join keys of a word for partners of ``size`` letters, itself ``shift`` letters longer.

    The partner is cut at its middle and each half again.  Each key leaves one
    quarter out, the one with the edit, and holds the chunk and the half chunk
    around it; what follows the edit lies ``shift`` places further on here.
    """
    middle = F.floor(size / 2).cast("int")
    cuts = [F.lit(0), F.floor(middle / 2).cast("int"), middle, (middle + F.floor((size - middle) / 2)).cast("int"), size]
    return F.array(*[
        F.struct(
            size.alias("size"), F.lit(i).alias("gap"),
            F.substring("word", F.lit(1), cuts[i]).alias("before"),
            F.substring("word", cuts[i + 1] + shift + 1, size - cuts[i + 1]).alias("after"),
        )
        for i in range(4)
    ])


def near_words(counts: DataFrame) -> DataFrame:
    """``a, b, n_a, n_b``: each pair of distinct words one inserted, deleted or replaced letter apart, once."""
    size = F.char_length("word")
    chunks = counts.select(F.explode(_keys(size, 0)).alias("key"), F.col("word").alias("a"), F.col("n").alias("n_a"))
    grams = F.concat(_keys(size, 0), _keys(size - 1, 1))
    grams = counts.select(F.explode(grams).alias("key"), F.col("word").alias("b"), F.col("n").alias("n_b"))
    # Of two words of equal length, the smaller one offers the chunks.
    ordered = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    met = chunks.join(grams, "key").where(ordered & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "b", "n_a", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of each chain of forms, by doubling the steps of every pointer.

    Counts grow at every step, so chains have no loops, and few passes do.
    """
    up = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = up.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(up.join(further, "root", "left"), "roots")
        if moved.where("_next IS NOT NULL").isEmpty():
            return up
        up = moved.select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """Which words look like a rarer spelling of a frequent one.

    ``counts`` has distinct words and how often each occurs.  Returns one row
    per word: ``form``, its most frequent near word (ties: first in code-point
    order) if that is at least ``times`` as frequent, else NULL; ``root``, the
    last word reached through forms, or the word itself; ``n``, ``n_near``
    (number of near words) and ``form_n``.  An empty table gives no rows.
    """
    counts = stored(counts.select("word", "n"), "words")
    pairs = near_words(counts)
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n"))
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = counts.join(near, "word", "left")
    follows = -F.col("best.less") >= times * F.col("n")
    found = stored(joined.select(
        "word", F.when(follows, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(follows, -F.col("best.less")).alias("form_n"),
    ), "forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
