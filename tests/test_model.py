"""Laws of the learnt models: the price forest beats the mean, the title
tagger is accurate on held-out titles, and scores match their inputs.
"""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from table_checks import scale_dir
from listinglake.operators import language_model, reports
from listinglake.plans import listings, model
from listinglake.plans import sql_fragments as Q
from listinglake.sources import lake, tables

SF = "sf0.01"


def test_forest_beats_the_mean(spark):
    row = model.fit_price_model(spark, scale_dir(SF)).first()
    assert row["r2"] > 0
    share = row["test_rows"] / (row["train_rows"] + row["test_rows"])
    assert abs(share - 0.2) <= 0.02


def test_value_listings_scores_every_row(spark, tmp_path):
    out = str(tmp_path / "valuation")
    scored = model.value_listings(spark, scale_dir(SF), out)
    rows = model.train_test_split(spark, scale_dir(SF))
    assert scored.count() == rows.count()
    assert scored.select("listing_id", "price").distinct().count() == scored.count()
    for r in scored.limit(200).collect():
        if r["prediction"]:
            expected = round((r["price"] - r["prediction"]) / r["prediction"] * 100, 2)
            assert math.isclose(r["fair_value_score"], expected, abs_tol=0.011)
    metrics = spark.read.json(f"{out}/metrics").first()
    assert metrics["r2"] > 0
    export = spark.read.option("header", True).csv(f"{out}/fair_value_csv")
    assert export.columns == ["url", "area", "price", "prediction", "fair_value_score"]
    assert export.count() == scored.count()


def test_forest_deals_are_the_scores_below_the_threshold(spark, monkeypatch):
    scored = model.stand_in_scores(spark, scale_dir("sf0.001"))
    monkeypatch.setattr(model, "value_listings", lambda spark, data_dir: scored)
    got = model.forest_deals(spark, scale_dir("sf0.001"), 10).collect()
    want = scored.filter("fair_value_score <= -10 AND NOT area <=> 'unknown'")
    assert len(got) == want.count() > 0
    assert [r["position"] for r in sorted(got, key=lambda r: (r["fair_value_score"], r["position"]))] == list(range(1, len(got) + 1))


def test_stored_scores_give_deals_without_training(spark, tmp_path, monkeypatch):
    scored = model.stand_in_scores(spark, scale_dir("sf0.001"))
    exported = scored.select("url", "area", "price", "prediction", "fair_value_score")
    lake.export_csv(exported, f"{tmp_path}/fair_value_csv")
    monkeypatch.setattr(model, "fit_and_evaluate", None)
    got = model.model_deals(spark, "no bronze here", 10, str(tmp_path)).collect()
    assert got == reports.deal_finder(scored, 10).collect() and got
    # A larger percentage gives the first rows of the same list.
    fewer = model.model_deals(spark, "no bronze here", 30, str(tmp_path)).collect()
    assert 0 < len(fewer) < len(got) and fewer == got[: len(fewer)]


def test_rental_homes_are_valued_by_the_saved_model(spark, tmp_path, monkeypatch):
    data = scale_dir("sf0.001")
    valued = model.value_rental_homes(spark, data, str(tmp_path)).collect()
    monkeypatch.setattr(model, "fit_and_evaluate", None)  # the second run must not train
    again = model.value_rental_homes(spark, data, str(tmp_path)).collect()
    assert sorted(valued) == sorted(again) and len({r.listing_id for r in valued}) == len(valued) > 0
    known = [r for r in valued if r.estimated_value is not None]
    assert known and all(math.isclose(r.gross_yield_percent, r.annual_rent / r.estimated_value * 100) for r in known)


def test_valuing_rental_homes_cleans_the_listings_once(spark, tmp_path, monkeypatch):
    cleaned, silver = [], model.silver
    monkeypatch.setattr(model, "silver", lambda *args, **options: cleaned.append(args) or silver(*args, **options))
    model.value_rental_homes(spark, scale_dir("sf0.001"), str(tmp_path))
    assert len(cleaned) == 1


def test_backtest_counts_against_plain_sql(spark, duck):
    got = model.backtest_price_model(spark, scale_dir(SF), trees=10, depth=8).collect()
    assert [str(r.month) for r in got] == ["2026-04-01", "2026-05-01"] and all(r.r2 > 0 for r in got)
    count = lambda sql: duck(SF).sql(sql).df().iloc[0, 0]
    for r in got:
        day = f"DATE '{r.month}'"
        earlier = Q.FEATURES_CTE.replace("FROM bronze_listings", f"FROM (SELECT * FROM bronze_listings WHERE scrape_date < {day})")
        assert r.train_rows == count(f"WITH {earlier} SELECT count(size_numeric) FROM features WHERE bedrooms + bathrooms IS NOT NULL")
        assert r.test_rows == count(f"""WITH {Q.SILVER_CTE}, s AS (SELECT *, {Q.fn(Q.LISTING_ID, "url")} AS lid,
            {Q.fn(Q.PRICE_LENIENT, "price")} AS p FROM silver WHERE listing_type = 'sale'),
            f AS (SELECT *, min(scrape_date) OVER (PARTITION BY lid) AS first FROM s),
            m AS (SELECT * FROM f WHERE lid <> '' AND p > 200000 AND first >= {day} AND date_trunc('month', scrape_date) = {day}
            QUALIFY row_number() OVER (PARTITION BY lid, p ORDER BY scrape_date DESC, record_id) = 1) SELECT count(size_numeric) FROM m""")


def test_title_tagger_holdout_accuracy(spark):
    labelled = tables.labelled_titles(spark, scale_dir(SF))
    assert language_model.holdout_accuracy(labelled, (F.col("title_id") % 5) == 0) >= 0.9


def test_title_tagger_output(spark):
    tagged = listings.title_language_model(spark, scale_dir("sf0.001"))
    bronze = tables.bronze_listings(spark, scale_dir("sf0.001"))
    assert tagged.count() == bronze.count()
    joined = tagged.join(bronze, "record_id")
    no_letters = F.col("title").isNull() | ~F.col("title").rlike(r"\p{L}")
    assert joined.filter(no_letters & F.col("title_language").isNotNull()).count() == 0
    assert joined.filter(~no_letters & F.col("title_language").isNull()).count() == 0
    assert {r[0] for r in tagged.select("title_language").distinct().collect()} <= {None, "ar", "en", "fr"}
    # Titles made up for the test: case and surrounding spaces do not matter.
    model_ = language_model.fit_tagger(tables.labelled_titles(spark, scale_dir(SF)))
    df = spark.createDataFrame(
        [(1, "Apartment for sale in Maadi"), (2, "  APARTMENT FOR SALE IN MAADI  "), (3, "شقة للبيع"), (4, " شقة للبيع")],
        "record_id long, title string",
    )
    tags = {r["record_id"]: r["title_language"] for r in language_model.tag_titles(model_, df).collect()}
    assert tags[1] == tags[2] and tags[3] == tags[4]


def test_cross_validation_picks_and_refits_the_best(spark):
    grid = model.cross_validate_price_model(spark, scale_dir(SF)).collect()
    assert {(r["num_trees"], r["max_depth"]) for r in grid} == {(t, d) for t in (20, 50) for d in (5, 10, 15)}
    best = [r for r in grid if r["is_best"]]
    assert len(best) == 1
    assert best[0]["cv_rmse"] == min(r["cv_rmse"] for r in grid)
    assert best[0]["test_r2"] > 0
    assert all(r["test_rmse"] is None for r in grid if not r["is_best"])


def test_cross_validation_grows_one_forest_per_fold(spark, monkeypatch):
    fit, grown = model.val.fit_price_model, []
    monkeypatch.setattr(model.val, "fit_price_model", lambda train, *size: grown.append(size) or fit(train, *size))
    grid = model.cross_validate_price_model(spark, scale_dir("sf0.001"), (2, 3), (2, 4), folds=2).collect()
    best = next(r for r in grid if r.is_best)
    assert len(grid) == 4 and grown == [(3, 4), (3, 4), (best.num_trees, best.max_depth)]
