"""A title language tagger learnt from labelled titles.

Titles are lower-cased, trimmed and padded with spaces, split into
characters, and described by their character 1-, 2- and 3-grams (hashed).
A multinomial Naive Bayes model trained with MLlib then tags any title.
Titles without letters get no tag, as under the script rule.  Everything
runs as MLlib stages, so training and tagging scale with the tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.functions.language import letter_count

HASH_FEATURES = 1 << 18


def normalized_chars(title: Column | str) -> Column:
    """Characters of the lower-cased, trimmed title with single spaces, padded."""
    c = F.col(title) if isinstance(title, str) else title
    squeezed = F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
    return F.split(F.concat(F.lit(" "), squeezed, F.lit(" ")), "")


def tagger_pipeline(smoothing: float = 0.1) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="lang", outputCol="label", stringOrderType="alphabetAsc"),
            NGram(n=2, inputCol="chars", outputCol="bigrams"),
            NGram(n=3, inputCol="chars", outputCol="trigrams"),
            NGram(n=4, inputCol="chars", outputCol="fourgrams"),
            SQLTransformer(
                statement="SELECT *, concat(chars, bigrams, trigrams, fourgrams, "
                "transform(filter(split(concat_ws('', chars), ' '), w -> w != ''), "
                "w -> concat('word:', w))) AS grams FROM __THIS__"
            ),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_FEATURES),
            NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features", labelCol="label"),
        ]
    )


def fit_tagger(labelled: DataFrame) -> PipelineModel:
    """Train on (title, lang) rows; each row counts, repeats included."""
    rows = labelled.filter(F.col("title").isNotNull() & F.col("lang").isNotNull())
    return tagger_pipeline().fit(rows.withColumn("chars", normalized_chars("title")))


def tag_titles(model: PipelineModel, df: DataFrame, title: str = "title", spread: bool = True) -> DataFrame:
    """Add ``title_language``: the predicted label, NULL without letters.

    ``df`` should be a scan when ``spread`` is on (see
    ``spread_for_cpu_work``).
    """
    from listinglake.operators.partitioning import spread_for_cpu_work

    labels = model.stages[0].labels
    has_letters = F.col(title).isNotNull() & (letter_count(title) > 0)
    rows = (spread_for_cpu_work(df) if spread else df).withColumn("chars", F.when(has_letters, normalized_chars(title)).otherwise(F.array()))
    # The label indexer is only needed for training.
    scored = PipelineModel(stages=model.stages[1:]).transform(rows)
    named = IndexToString(inputCol="prediction", outputCol="_predicted", labels=labels).transform(scored)
    return named.withColumn("title_language", F.when(has_letters, F.col("_predicted"))).select(
        *df.columns, "title_language"
    )


def tag_distinct_titles(model: PipelineModel, df: DataFrame, title: str = "title") -> DataFrame:
    """Like ``tag_titles``, but each distinct title is featurised once.

    Titles repeat heavily (an advert keeps its title for as long as it is
    listed), and n-gram features cost far more than moving a row, so the
    distinct titles are tagged and joined back.  NULL titles never match and
    stay untagged; a very common title is a skewed join key, which adaptive
    execution splits.
    """
    distinct = df.select(title).where(F.col(title).isNotNull()).distinct()
    tagged = tag_titles(model, distinct, title, spread=False)
    return df.join(tagged, title, "left").select(*df.columns, "title_language")


def holdout_accuracy(labelled: DataFrame, holdout: Column) -> float:
    """Share of held-out labelled rows tagged with their own label."""
    model = fit_tagger(labelled.filter(~holdout))
    tested = tag_titles(model, labelled.filter(holdout))
    hits = tested.agg(F.avg((F.col("title_language") == F.col("lang")).cast("double"))).collect()[0][0]
    return float(hits or 0.0)
