"""Valuation jobs: model rows, encodings, the price forest and fair-value
reports.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglake import functions as LF
from listinglake.operators import features as feat
from listinglake.operators import history, market, reports
from listinglake.operators import valuation as val
from listinglake.operators.ranking import keep_first, latest_first
from listinglake.plans import sql_fragments as Q
from listinglake.plans.gold import gold_market
from listinglake.plans.listings import FEATURE_RAW, silver
from listinglake.sources import lake, model_store
from listinglake.sources.workspace import checkpointed, new_dir, stored

log = logging.getLogger(__name__)


def model_rows(spark: SparkSession, data_dir: str, store: bool = False, snapshots: DataFrame | None = None) -> DataFrame:
    """prepare_features rows computed from the bronze table.

    Priced silver is built once (it feeds the bin means, the compound
    counts and the rows themselves); with ``store`` the model rows are also
    stored, for jobs that read them in several branches.  A job that has
    stored silver already passes it as ``snapshots``.
    """
    if snapshots is None:
        priced = stored(feat.valid_sale_prices(silver(spark, data_dir, FEATURE_RAW, listing_type="sale")))
        rows = feat.prepare_priced(priced)
    else:
        rows = feat.prepare_features(snapshots)
    return stored(rows) if store else rows


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair-value scores against the size × area-price reference valuation.

    The model rows and the gold market table come from one silver.
    """
    rows = silver(spark, data_dir, FEATURE_RAW, store=True)
    predicted = val.stand_in_prediction(feat.prepare_features(rows), gold_market(spark, data_dir, rows))
    return val.score(predicted)


# --- model rows ---------------------------------------------------------------

VALID_SALE_PRICES_SQL = (
    "WITH " + Q.SILVER_CTE + ", p AS (SELECT record_id, " + Q.fn(Q.PRICE_LENIENT, "price")
    + " AS price FROM silver WHERE listing_type = 'sale') SELECT * FROM p WHERE price > 200000"
)


def valid_sale_prices(spark: SparkSession, data_dir: str, floor: float = feat.PRICE_FLOOR) -> DataFrame:
    """Sale rows the price model may learn from."""
    return feat.valid_sale_prices(silver(spark, data_dir, []), floor).select("record_id", "price")


_SALE_BINNED = (
    "sale AS (SELECT *, " + Q.fn(Q.SIZE_BIN, "size_numeric") + " AS size_bin FROM silver "
    "WHERE listing_type = 'sale'), means AS (SELECT size_bin, avg(bedrooms_numeric) AS "
    "avg_bedrooms_for_bin, avg(bathrooms_numeric) AS avg_bathrooms_for_bin, count(*) AS rows "
    "FROM sale GROUP BY size_bin)"
)

ROOM_MEANS_BY_SIZE_BIN_SQL = "WITH " + Q.SILVER_CTE + ", " + _SALE_BINNED + " SELECT * FROM means"


def room_means_by_size_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rooms per size bin over all sale snapshots."""
    return feat.room_means(market.sale_rows(silver(spark, data_dir, FEATURE_RAW)))


IMPUTE_ROOMS_SQL = (
    "WITH " + Q.SILVER_CTE + ", " + _SALE_BINNED + " SELECT s.record_id, s.size_bin, "
    "coalesce(CAST(s.bedrooms_numeric AS DOUBLE), round(m.avg_bedrooms_for_bin)) AS bedrooms, "
    "coalesce(CAST(s.bathrooms_numeric AS DOUBLE), round(m.avg_bathrooms_for_bin)) AS bathrooms, "
    "s.bedrooms_numeric IS NULL AS bedrooms_is_predicted, "
    "s.bathrooms_numeric IS NULL AS bathrooms_is_predicted "
    "FROM sale s JOIN means m ON s.size_bin = m.size_bin"
)


def impute_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room counts of sale snapshots with gaps filled by size-bin means."""
    filled = feat.impute_rooms(market.sale_rows(silver(spark, data_dir, FEATURE_RAW, store=True)))
    return filled.select(
        "record_id",
        "size_bin",
        "bedrooms",
        "bathrooms",
        "bedrooms_is_predicted",
        "bathrooms_is_predicted",
    )


IMPUTED_ROOMS_AUDIT_SQL = (
    "SELECT record_id, size_bin, bedrooms, bathrooms, bedrooms_is_predicted FROM ("
    + IMPUTE_ROOMS_SQL + ") WHERE bedrooms_is_predicted ORDER BY record_id LIMIT 10"
)


def imputed_rooms_audit(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` imputed-bedroom rows with the smallest record_id, for review."""
    filled = impute_rooms(spark, data_dir).filter(F.col("bedrooms_is_predicted"))
    return (
        filled.orderBy("record_id")
        .limit(k)
        .select("record_id", "size_bin", "bedrooms", "bathrooms", "bedrooms_is_predicted")
    )


COMPOUND_CATEGORIES_SQL = (
    "WITH " + Q.FEATURES_CTE + " SELECT compound_raw, rows, CASE WHEN compound_raw IS NULL "
    "THEN 'no_compound' WHEN rows >= 10 THEN compound_raw ELSE 'other_compound' END "
    "AS compound_final FROM compound_counts"
)


def compound_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per compound name among priced sale rows and its model category."""
    return feat.compound_counts(feat.valid_sale_prices(silver(spark, data_dir, [])))


PREPARE_FEATURES_SQL = "WITH " + Q.FEATURES_CTE + " SELECT * FROM features"


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price model's feature rows."""
    return model_rows(spark, data_dir)


COLLAPSE_RARE_AREAS_SQL = (
    "WITH " + Q.FEATURES_CTE + " SELECT area, count(*) AS rows, CASE WHEN count(*) >= 10 "
    "THEN area ELSE 'other_area' END AS area_final FROM features GROUP BY area"
)


def collapse_rare_areas(spark: SparkSession, data_dir: str, min_count: int = feat.MIN_AREA_ROWS) -> DataFrame:
    """Model area category with rare areas folded together."""
    return feat.collapse_rare_areas(model_rows(spark, data_dir), min_count)


COMPOUND_MARKET_SQL = (
    "WITH " + Q.FEATURES_CTE + " SELECT compound_final, count(*) AS listings, "
    "avg(price) AS avg_price, avg(CASE WHEN size_numeric > 0 THEN price / size_numeric END) "
    "AS avg_price_per_m2, count(*) / (SELECT count(*) FROM features) AS share "
    "FROM features GROUP BY compound_final"
)


def compound_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level per compound category among model rows."""
    return feat.compound_market(model_rows(spark, data_dir, store=True))


CATEGORY_INDEX_SQL = (
    "WITH " + Q.FEATURES_CTE + ", c AS (SELECT 'area' AS feature, area AS value, count(*) AS rows "
    "FROM features GROUP BY area UNION ALL SELECT 'compound_final', compound_final, count(*) "
    "FROM features GROUP BY compound_final) SELECT feature, value, rows, CAST(row_number() OVER ("
    "PARTITION BY feature ORDER BY rows DESC, value) - 1 AS INTEGER) AS idx FROM c"
)


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of the model's area and compound categories."""
    return feat.category_index(model_rows(spark, data_dir, store=True))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric feature arrays of complete model rows.

    Rows with a NULL size, bedroom or bathroom count cannot be encoded; how
    many were dropped is logged.
    """
    rows = model_rows(spark, data_dir, store=True)
    feat.count_dropped(rows, val.complete_rows(rows), "assemble_features: NULL numeric feature")
    return val.assemble_features(rows)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = val.SPLIT_SEED) -> DataFrame:
    """Side of every complete model row in a seeded 80/20 split by advert."""
    rows = val.complete_rows(model_rows(spark, data_dir))
    return val.train_test_split(rows, seed).select("listing_id", "price", "side")


# --- stand-in valuation and fair-value reports --------------------------------

FAIR_VALUE_SCORES_SQL = (
    "WITH " + Q.SCORED_CTE + " SELECT listing_id, price, url, area, prediction, "
    "fair_value_score FROM scored"
)


def fair_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of model rows against the size × area-price valuation."""
    return stand_in_scores(spark, data_dir)


HOLDOUT_METRICS_SQL = (
    "WITH " + Q.SCORED_CTE + " SELECT count(*) AS rows, sqrt(avg((price - prediction) ^ 2)) "
    "AS rmse, 1 - avg((price - prediction) ^ 2) / NULLIF(var_pop(price), 0) AS r2 "
    "FROM scored WHERE prediction IS NOT NULL"
)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R² of the reference valuation."""
    return val.regression_metrics(stand_in_scores(spark, data_dir))


DEAL_FINDER_SQL = (
    "WITH " + Q.SCORED_CTE + " SELECT CAST(row_number() OVER (ORDER BY fair_value_score, "
    "listing_id NULLS FIRST, price) AS INTEGER) AS position, listing_id, area, "
    "CAST(round_even(price, 0) AS BIGINT) AS price, "
    "CAST(round_even(prediction, 0) AS BIGINT) AS prediction, fair_value_score, url FROM scored "
    "WHERE (area IS NULL OR area <> 'unknown') AND fair_value_score <= -20"
)


def deal_finder(spark: SparkSession, data_dir: str, pct: float = 20) -> DataFrame:
    """Listings at least ``pct`` percent below their predicted value."""
    return reports.deal_finder(stand_in_scores(spark, data_dir), pct)


DEAL_KPIS_SQL = (
    "WITH " + Q.SCORED_CTE + " SELECT count(*) AS deals, min(fair_value_score) AS best_score "
    "FROM scored WHERE (area IS NULL OR area <> 'unknown') AND fair_value_score <= -20"
)


def deal_kpis(spark: SparkSession, data_dir: str, pct: float = 20) -> DataFrame:
    """How many deals there are and how deep the best one is."""
    return reports.deal_kpis(stand_in_scores(spark, data_dir), pct)


MOST_UNDERVALUED_SQL = (
    "WITH " + Q.SCORED_CTE + " SELECT CAST(row_number() OVER (ORDER BY fair_value_score "
    "NULLS LAST, listing_id NULLS FIRST, price) AS INTEGER) AS position, listing_id, price, url, "
    "area, prediction, fair_value_score FROM scored "
    "ORDER BY fair_value_score NULLS LAST, listing_id NULLS FIRST, price LIMIT 15"
)


def most_undervalued(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` listings priced furthest below their predicted value."""
    return reports.most_undervalued(stand_in_scores(spark, data_dir), k)


AREA_MISPRICING_SQL = (
    "WITH " + Q.SCORED_CTE + " SELECT area, count(*) AS scored, "
    "count(*) FILTER (WHERE fair_value_score <= -20) AS under, "
    "count(*) FILTER (WHERE fair_value_score >= 20) AS over, avg(fair_value_score) AS mean_score, "
    "count(*) FILTER (WHERE fair_value_score <= -20) / count(*) AS under_share FROM scored "
    "WHERE fair_value_score IS NOT NULL GROUP BY area"
)


def area_mispricing(spark: SparkSession, data_dir: str, pct: float = 20) -> DataFrame:
    """Per area, how many scored listings look under- or overpriced."""
    return reports.area_mispricing(stand_in_scores(spark, data_dir), pct)


# --- the price forest -----------------------------------------------------------

def _split_rows(spark: SparkSession, data_dir: str, seed: int, snapshots: DataFrame | None = None) -> DataFrame:
    """Complete model rows with their side, written once.

    Training, testing and scoring all read them without
    recomputing silver and the feature joins each time.  Rows with
    a NULL numeric feature are counted (and logged) from the same table.
    """
    rows = model_rows(spark, data_dir, snapshots=snapshots)
    complete = None
    for c in val.NUMERIC_FEATURES:
        known = F.col(c).isNotNull()
        complete = known if complete is None else complete & known
    flagged = val.train_test_split(rows.withColumn("_complete", complete), seed)
    rows = stored(flagged)
    dropped = rows.filter(~F.col("_complete")).count()
    log.info("price model: dropped %d rows with a NULL numeric feature", dropped)
    return rows.filter(F.col("_complete")).drop("_complete")


def fit_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    trees: int = val.FOREST_TREES,
    depth: int = val.FOREST_DEPTH,
    seed: int = val.FOREST_SEED,
    snapshots: DataFrame | None = None,
):
    """Fit the forest on the training side; return model, rows and test metrics.

    ``snapshots`` is stored silver, for jobs that have it already.
    """
    rows = _split_rows(spark, data_dir, val.SPLIT_SEED, snapshots)
    train = rows.filter(F.col("side") == "train")
    test = rows.filter(F.col("side") == "test")
    model = val.fit_price_model(train, trees, depth, seed)
    metrics = val.regression_metrics(model.transform(test)).collect()[0]
    return model, rows, metrics


def fit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest and report the side sizes and held-out error."""
    model, rows, metrics = fit_and_evaluate(spark, data_dir)
    sides = rows.groupBy().agg(
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "test").alias("test_rows"),
    )
    return sides.select(
        "train_rows",
        "test_rows",
        F.lit(metrics["rmse"]).cast("double").alias("rmse"),
        F.lit(metrics["r2"]).cast("double").alias("r2"),
    )


EXPORTED_SCORES = "url string, area string, price double, prediction double, fair_value_score double"


def value_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None, single_file: bool = True) -> DataFrame:
    """Valuation job: fit, score every complete model row, export the scores.

    Encoders and forest see only the training side; all rows are scored.
    The held-out RMSE and R² are logged and written next to the export.  The
    dashboards read one CSV file; the scores grow with the listings, so without
    ``single_file`` they are a folder of part files (each with a header),
    written in parallel.
    """
    out_dir = out_dir or new_dir(spark, "valuation")
    model, rows, metrics = fit_and_evaluate(spark, data_dir)
    log.info("price model held-out rmse=%s r2=%s", metrics["rmse"], metrics["r2"])
    scored = stored(val.score(model.transform(rows)))
    lake.export_csv(
        scored.select("url", "area", "price", "prediction", "fair_value_score"),
        f"{out_dir}/fair_value_csv",
        single_file=single_file,
    )
    spark.createDataFrame(
        [(int(metrics["rows"]), metrics["rmse"], metrics["r2"])],
        "test_rows long, rmse double, r2 double",
    ).write.mode("overwrite").json(f"{out_dir}/metrics")
    log.info("valuation metrics: %s", json.dumps(metrics.asDict()))
    return scored


def forest_deals(spark: SparkSession, data_dir: str, pct: float = 20) -> DataFrame:
    """Listings at least ``pct`` percent below what the trained forest says they are worth."""
    return reports.deal_finder(value_listings(spark, data_dir), pct)


def model_deals(spark: SparkSession, data_dir: str, pct: float = 20, valuation_dir: str | None = None) -> DataFrame:
    """The deal finder over the scores that a valuation job exported to ``valuation_dir``.

    Nothing is trained where an export is given; without one, listings are valued first.
    """
    if valuation_dir is None:
        valuation_dir = new_dir(spark, "valuation")
        value_listings(spark, data_dir, valuation_dir)
    scores = lake.read_export(spark, f"{valuation_dir}/fair_value_csv", StructType.fromDDL(EXPORTED_SCORES))
    return reports.deal_finder(scores.withColumn("listing_id", LF.listing_id("url")), pct)


def value_rental_homes(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """What every home offered for rent would sell for, and the yearly rent as a share of that.

    The newest model saved in ``model_dir`` is used, with the room means and
    compound categories it was trained with; where there is none, one is
    trained on sale rows and saved first.  Homes whose room counts stay
    unknown get no estimate.
    """
    model_dir = model_dir or new_dir(spark, "model")
    rows = silver(spark, data_dir, FEATURE_RAW, store=True)
    if not model_store.newest_version(spark, model_dir):
        model, _, metrics = fit_and_evaluate(spark, data_dir, snapshots=rows)
        log.info("price model held-out rmse=%s r2=%s", metrics["rmse"], metrics["r2"])
        model_store.save_model(model, feat.valid_sale_prices(rows), model_dir)
    folder = model_store.version_dir(model_dir, model_store.newest_version(spark, model_dir))
    rent = history.observations(rows.filter(F.col("listing_type") == "rent"))
    latest = keep_first(rent, history.ADVERT, [latest_first("scrape_date"), F.col("record_id")])
    homes = latest.filter((F.col("size_numeric") > 0) & (F.col("price_lenient") > 0))
    prepared = checkpointed(model_store.prepare_rows(homes, folder))
    known = val.complete_rows(prepared)
    scored = model_store.load_model(spark, folder).transform(known).withColumnRenamed("prediction", "estimated_value")
    rooms_missing = F.col("bedrooms").isNull() | F.col("bathrooms").isNull()
    unscored = prepared.filter(rooms_missing).withColumn("estimated_value", F.lit(None).cast("double"))
    annual = (F.col("price_lenient") * 12).alias("annual_rent")
    columns = ["listing_id", "url", "area", "size_numeric", annual, "estimated_value"]
    valued = scored.select(*columns).unionByName(unscored.select(*columns))
    share = F.try_divide("annual_rent", F.when(F.col("estimated_value") != 0, F.col("estimated_value")))
    return valued.withColumn("gross_yield_percent", share * 100)


def backtest_price_model(
    spark: SparkSession, data_dir: str, trees: int = val.FOREST_TREES, depth: int = val.FOREST_DEPTH
) -> DataFrame:
    """How well a model trained on all earlier days values the new adverts of each month.

    One row per month with sale rows but the first.  Room means, compound
    categories, encodings and forest come from earlier days only; tested are
    adverts first seen in the month.  One forest is trained per month.
    """
    rows = silver(spark, data_dir, FEATURE_RAW).filter(F.col("listing_type") == "sale")
    first = rows.groupBy(LF.listing_id("url").alias("_id")).agg(F.min("scrape_date").alias("first_seen"))
    known = F.col("_id").isNotNull() & (F.col("_id") != "")
    rows = checkpointed(rows.withColumn("_id", LF.listing_id("url")).join(first.filter(known), "_id", "left").drop("_id"))
    month = F.trunc("scrape_date", "month")
    months = sorted(r[0] for r in rows.select(month).distinct().collect())
    results = []
    for start in months[1:]:
        past = rows.filter(F.col("scrape_date") < F.lit(start)).drop("first_seen")
        priced = feat.valid_sale_prices(past)
        train = checkpointed(val.complete_rows(feat.prepare_features(past)))
        new = feat.valid_sale_prices(rows.filter((month == F.lit(start)) & (F.col("first_seen") >= F.lit(start))))
        prepared = feat.with_learnt_features(new, feat.room_means(priced), feat.compound_counts(priced))
        test = keep_first(prepared, ["listing_id", "price"], [latest_first("scrape_date"), F.col("record_id")])
        test = checkpointed(val.complete_rows(test))
        sizes = train.count(), test.count()
        rmse = r2 = None
        if all(sizes):
            _, rmse, r2 = val.regression_metrics(val.fit_price_model(train, trees, depth).transform(test)).collect()[0]
        log.info("backtest of %s: %d training rows, %d test rows, rmse=%s r2=%s", start, *sizes, rmse, r2)
        results.append((start, *sizes, rmse, r2))
    return spark.createDataFrame(results, "month date, train_rows long, test_rows long, rmse double, r2 double")


def cross_validate_price_model(
    spark: SparkSession,
    data_dir: str,
    trees: tuple[int, ...] = (20, 50),
    depths: tuple[int, ...] = (5, 10, 15),
    folds: int = 3,
) -> DataFrame:
    """k-fold cross-validation over forest sizes and depths on the training side.

    Folds come from a seeded hash of the advert, like the split, so an advert
    never sits in a fitting and a validation fold at once.  The best grid
    point (lowest mean validation RMSE) is refitted on all training rows and
    evaluated on the held-out side.  One row per grid point.
    """
    rows = _split_rows(spark, data_dir, val.SPLIT_SEED)
    train = rows.filter(F.col("side") == "train").withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(7), val.split_key()), F.lit(folds)).cast("int")
    )
    grid = [(t, d) for t in trees for d in depths]
    errors = [0.0] * len(grid)
    for fold in range(folds):
        # The smaller forests of the grid are parts of the largest, so one is grown per fold.
        largest = val.fit_price_model(train.filter(F.col("fold") != fold), max(trees), max(depths))
        validation = train.filter(F.col("fold") == fold)
        for i, (t, d) in enumerate(grid):
            errors[i] += val.regression_metrics(largest.cut(t, d).transform(validation)).first()["rmse"] / folds
    best_index = min(range(len(grid)), key=lambda i: errors[i])
    best_model = val.fit_price_model(train, *grid[best_index])
    held_out = val.regression_metrics(best_model.transform(rows.filter(F.col("side") == "test"))).first()
    out = []
    for i, (t, d) in enumerate(grid):
        best = i == best_index
        out.append((t, d, errors[i], best, held_out["rmse"] if best else None, held_out["r2"] if best else None))
    return spark.createDataFrame(
        out,
        "num_trees int, max_depth int, cv_rmse double, is_best boolean, "
        "test_rmse double, test_r2 double",
    )
