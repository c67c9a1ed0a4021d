"""Valuation: feature vectors, a deterministic split, the random-forest price
model, its error metrics and the fair-value score of each listing.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglake.operators import forest

log = logging.getLogger(__name__)

NUMERIC_FEATURES = ("size_numeric", "bedrooms", "bathrooms")
SPLIT_SEED = 42
TEST_SHARE = 0.2
SPLIT_BUCKETS = 10_000

FOREST_TREES = 50
FOREST_DEPTH = 15
FOREST_SEED = 42


def complete_rows(features: DataFrame) -> DataFrame:
    """Model rows whose numeric features are all known."""
    cond = None
    for c in NUMERIC_FEATURES:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return features.filter(cond)


def encoding_stages() -> list:
    """Index area and compound category by frequency, one-hot both, assemble.

    Indexes are by descending frequency with ties alphabetical; a value not
    seen when fitting gets index n and, after one-hot encoding with the last
    slot dropped, an all-zero vector.
    """
    return [
        StringIndexer(
            inputCols=["area", "compound_final"],
            outputCols=["area_index", "compound_index"],
            stringOrderType="frequencyDesc",
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=["area_index", "compound_index"],
            outputCols=["area_encoded", "compound_encoded"],
            dropLast=True,
        ),
        VectorAssembler(
            inputCols=[
                *NUMERIC_FEATURES,
                "area_encoded",
                "is_compound",
                "compound_encoded",
            ],
            outputCol="features",
        ),
    ]


def assemble_features(features: DataFrame) -> DataFrame:
    """Feature arrays of complete model rows; encoders fitted on all rows.

    Order: size, bedrooms, bathrooms, area one-hot, is_compound, compound
    one-hot.
    """
    model = Pipeline(stages=encoding_stages()).fit(features)
    encoded = model.transform(complete_rows(features))
    return encoded.select("listing_id", "price", vector_to_array("features").alias("features"))


def split_key() -> Column:
    """The advert's id, or its price when the id is missing."""
    lid = F.col("listing_id")
    by_price = F.concat(F.lit("price:"), F.col("price").cast("string"))
    return F.when(lid.isNull() | (lid == ""), by_price).otherwise(F.concat(F.lit("id:"), lid))


def split_side(seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """'test' or 'train' from a seeded hash of the split key.

    The side depends only on the key and the seed, so all rows of one advert
    share a side whatever the partitioning or rerun.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), split_key()), F.lit(SPLIT_BUCKETS))
    return F.when(bucket < int(test_share * SPLIT_BUCKETS), "test").otherwise("train")


def train_test_split(rows: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    return rows.withColumn("side", split_side(seed, test_share))


def fit_price_model(
    train: DataFrame,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    seed: int = FOREST_SEED,
) -> forest.Forest:
    """Encodings and forest fitted together, on the training rows only."""
    return forest.fit(train, trees, depth, seed)


def regression_metrics(df: DataFrame, label: str = "price", prediction: str = "prediction") -> DataFrame:
    """Rows, RMSE and R² (against the population variance) in one pass."""
    err = F.col(label) - F.col(prediction)
    mse = F.avg(err * err)
    return df.filter(F.col(prediction).isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.when(F.var_pop(label) != 0, F.var_pop(label)))).alias("r2"),
    )


def fair_value_score(price: Column | str = "price", prediction: Column | str = "prediction") -> Column:
    """Percent the price lies above (+) or below (-) the prediction, 2 places.

    Rounded half away from zero; NULL when the prediction is NULL or 0.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.round(F.try_divide(p - q, F.when(q != 0, q)) * 100, 2)


def stand_in_prediction(features: DataFrame, market: DataFrame) -> DataFrame:
    """Prediction = size × the area's mean price per m², for sizes above 0.

    A reference valuation that needs no model: the gold market table gives
    one number per area, joined on the filled area.
    """
    sized = features.filter(F.col("size_numeric") > 0)
    per_m2 = market.select("area", "avg_price_per_m2")
    joined = sized.join(per_m2, "area", "left")
    return joined.withColumn("prediction", F.col("size_numeric") * F.col("avg_price_per_m2"))


def score(predicted: DataFrame) -> DataFrame:
    return predicted.select(
        "listing_id",
        "price",
        "url",
        "area",
        "prediction",
        fair_value_score().alias("fair_value_score"),
    )
