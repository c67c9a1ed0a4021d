"""Small hand-worked cases and properties of the DataFrame operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from listinglake.operators import features, history, market, reports, sampling, valuation
from listinglake.operators.ranking import keep_first, with_position

D1, D2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)

SILVER_DDL = (
    "record_id long, listing_type string, scrape_date date, price string, size_numeric int, "
    "bedrooms_numeric int, bathrooms_numeric int, area string, location_detail string, url string"
)


@pytest.fixture(scope="module")
def small_silver(spark):
    sale = [
        (1, "a", "1000000", 100, 2),
        (2, "a", "3000000", 150, 3),
        (3, "a", None, 120, 3),
        (4, "a", "2000000", 0, 1),
        (5, "b", "EGP 900000", 90, None),
        (6, None, "500000", None, 4),
        (7, "", "700000", 140, None),
    ]
    rent = [(11, "a", "10000"), (12, "a", "20000"), (13, "c", "5000"), (14, None, "4000")]
    rows = [(i, "sale", D1, p, s, b, 1, a, None, f"u{i}") for i, a, p, s, b in sale]
    rows += [(i, "rent", D1, p, 80, 1, 1, a, None, f"u{i}") for i, a, p in rent]
    return spark.createDataFrame(rows, SILVER_DDL)


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_market_overview_small(small_silver):
    got = as_dict(market.market_overview(market.sale_rows(small_silver)), "area")
    assert set(got) == {"a", "b", "unknown"}
    assert (got["a"]["listing_count"], got["a"]["avg_price"], got["a"]["avg_price_per_m2"]) == (4, 2e6, 15000)
    assert (got["b"]["listing_count"], got["b"]["avg_price"], got["b"]["avg_price_per_m2"]) == (1, None, None)
    unknown = got["unknown"]
    assert (unknown["listing_count"], unknown["avg_price"], unknown["avg_price_per_m2"]) == (2, 600000, 5000)


def test_missing_area_count_small(small_silver):
    row = market.missing_area_count(market.sale_rows(small_silver)).first()
    assert (row["missing_area"], row["total"]) == (2, 7)


def test_rental_yield_small(small_silver):
    sale = market.market_overview(market.sale_rows(small_silver))
    rent = market.rent_overview(market.rent_rows(small_silver))
    rows = market.rental_yield(sale, rent).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["area"], r["rent_listing_count"], r["avg_monthly_rent"]) == ("a", 2, 15000)
    assert math.isclose(r["rental_yield_percent"], 9.0)


def test_impute_rooms_half_up(small_silver):
    filled = as_dict(features.impute_rooms(market.sale_rows(small_silver)), "record_id")
    assert filled[5]["bedrooms"] == 1.0 and filled[5]["bedrooms_is_predicted"]
    # The medium bin holds 2 and 3 bedrooms: the mean 2.5 rounds half up to 3.
    assert filled[7]["bedrooms"] == 3.0 and filled[7]["bedrooms_is_predicted"]
    assert filled[1]["bedrooms"] == 2.0 and not filled[1]["bedrooms_is_predicted"]
    assert len(filled) == 7


def test_price_floor(spark):
    df = spark.createDataFrame(
        [(1, "sale", "200000", None), (2, "sale", "200001", None), (3, "rent", "900000", None)],
        "record_id long, listing_type string, price string, area string",
    )
    kept = [r["record_id"] for r in features.valid_sale_prices(df).collect()]
    assert kept == [2]


def test_compound_categories_threshold(spark):
    rows = [("x-compounds-often",)] * 10 + [("x-compounds-rare",)] * 9 + [(None,)] * 2
    df = spark.createDataFrame(rows, "location_detail string")
    got = as_dict(features.compound_counts(df), "compound_raw")
    assert got["often"]["compound_final"] == "often"
    assert got["rare"]["compound_final"] == "other_compound"
    assert got[None]["compound_final"] == "no_compound" and got[None]["rows"] == 2


def test_snapshot_and_listing_dedup(spark):
    # One advert at one price on two days: kept twice per day, once per listing.
    ddl = "listing_type string, scrape_date date, url string, price string, record_id long"
    url = "https://listings.example/en/listing/9-for-sale-cairo-a-b-c/"
    df = spark.createDataFrame(
        [("sale", D1, url, "100", 1), ("sale", D2, url, "100", 2), ("sale", D2, url, "100", 3)], ddl
    )
    from listinglake.operators.clean import dedup_snapshot

    assert sorted(r["record_id"] for r in dedup_snapshot(df).collect()) == [1, 2]
    by_listing = keep_first(
        df.withColumn("listing_id", F.lit("9")),
        ["listing_id", "price"],
        [F.datediff(F.lit(dt.date(1970, 1, 1)), F.col("scrape_date")), F.col("record_id")],
    )
    assert [r["record_id"] for r in by_listing.collect()] == [2]


def test_keep_first_is_idempotent_and_partition_independent(spark):
    ddl = "k string, v long"
    rows = [(None, 5), (None, 3), ("a", 2), ("a", 9), ("b", 1)]
    df = spark.createDataFrame(rows, ddl)
    once = keep_first(df, ["k"], [F.col("v")])
    twice = keep_first(once, ["k"], [F.col("v")])
    spread = keep_first(df.repartition(5), ["k"], [F.col("v")])
    expected = {(None, 3), ("a", 2), ("b", 1)}
    for out in (once, twice, spread):
        assert {(r["k"], r["v"]) for r in out.collect()} == expected


def test_with_position_matches_sorting(spark):
    # Many ties on the first key, including a hot key holding most rows.
    rows = [(i % 3 if i % 4 else 0, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(7)
    got = with_position(df, [F.col("g").desc(), F.col("v")]).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r["position"], r["g"], r["v"]) for r in got) == [
        (i + 1, g, v) for i, (g, v) in enumerate(expected)
    ]


def test_regression_metrics_small(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "price double, prediction double")
    row = valuation.regression_metrics(df).first()
    assert math.isclose(row["rmse"], 1.1547, rel_tol=1e-4)
    assert math.isclose(row["r2"], -1.0)


def test_fair_value_score_and_deals(spark):
    ddl = "listing_id string, price double, url string, area string, prediction double"
    df = spark.createDataFrame(
        [("1", 800000.0, "u1", "a", 1e6), ("2", 800100.0, "u2", "a", 1e6), ("3", 1.0, "u3", "unknown", 10.0)],
        ddl,
    )
    scored = valuation.score(df)
    got = as_dict(scored, "listing_id")
    assert got["1"]["fair_value_score"] == -20.0
    assert got["2"]["fair_value_score"] == -19.99
    deals = reports.deal_finder(scored).collect()
    assert [r["listing_id"] for r in deals] == ["1"]
    kpi = reports.deal_kpis(scored).first()
    assert (kpi["deals"], kpi["best_score"]) == (1, -20.0)
    assert reports.most_undervalued(scored, 1).first()["listing_id"] == "3"


def test_market_table_rounds_half_even(spark):
    ddl = "area string, listing_count long, avg_price double, avg_price_per_m2 double"
    df = spark.createDataFrame([("a", 9, 2.5, 3.5), ("b", 9, None, 1.0), ("unknown", 99, 1.0, 1.0)], ddl)
    rows = reports.market_table(df).orderBy("position").collect()
    assert [(r["position"], r["area"], r["avg_price"], r["avg_price_per_m2"]) for r in rows] == [
        (1, "a", 2, 4),
        (2, "b", None, 1),
    ]


def test_kpis_of_nothing(spark):
    ddl = "area string, listing_count long, avg_price double, avg_price_per_m2 double"
    empty = spark.createDataFrame([], ddl)
    row = reports.market_kpis(empty).first()
    assert (row["total_listings"], row["areas"], row["mean_avg_price"]) == (0, 0, None)
    assert reports.priciest_area(empty).count() == 0


def test_split_is_by_advert(spark):
    rows = [(str(i // 3), float(i)) for i in range(3000)] + [(None, 5.0), ("", 6.0)]
    df = spark.createDataFrame(rows, "listing_id string, price double")
    split = valuation.train_test_split(df)
    sides = split.groupBy("listing_id").agg(F.countDistinct("side").alias("n"))
    assert sides.filter(F.col("n") > 1).filter(F.col("listing_id") != "").count() == 0
    again = valuation.train_test_split(df.repartition(11))
    assert set(split.collect()) == set(again.collect())
    share = split.filter(F.col("side") == "test").count() / split.count()
    assert abs(share - 0.2) < 0.03


def test_stratified_sample_sizes(spark):
    rows = [(f"id{i}", float(i), "hot" if i % 10 < 7 else f"a{i % 10}", "u") for i in range(5000)]
    df = spark.createDataFrame(rows, "listing_id string, price double, area string, url string")
    sample = sampling.stratified_sample(df, "area", 0.05, seed=7)
    counts = {r["area"]: r["count"] for r in sample.groupBy("area").count().collect()}
    sizes = {r["area"]: r["count"] for r in df.groupBy("area").count().collect()}
    for area, n in sizes.items():
        assert counts[area] == sampling.expected_size(n, 0.05)
    assert sample.count() == sample.distinct().count()
    again = sampling.stratified_sample(df.repartition(9), "area", 0.05, seed=7)
    assert sorted(sample.collect()) == sorted(again.collect())
    # Tiny strata and a fraction so small that a cut may keep nothing.
    tiny = sampling.stratified_sample(df, "area", 0.0001, seed=3)
    assert {r["area"]: r["count"] for r in tiny.groupBy("area").count().collect()} == {a: 1 for a in sizes}


def test_price_history(spark):
    ddl = "listing_type string, listing_id string, scrape_date date, record_id long, price_lenient double"
    d = [dt.date(2026, 3, day) for day in range(1, 6)]
    obs = spark.createDataFrame(
        [
            ("sale", "1", d[0], 1, 100.0),
            ("sale", "1", d[1], 2, 100.0),
            ("sale", "1", d[2], 3, 90.0),
            ("sale", "1", d[2], 4, 95.0),
            ("sale", "1", d[3], 5, None),
            ("sale", "1", d[4], 6, 99.0),
            ("sale", "2", d[1], 7, 50.0),
            ("sale", "2", d[2], 8, 55.0),
        ],
        ddl,
    )
    changes = {(r["listing_id"], r["scrape_date"]): r for r in history.price_changes(obs).collect()}
    assert set(changes) == {("1", d[2]), ("1", d[4]), ("2", d[2])}
    assert changes[("1", d[4])]["prev_date"] == d[2]
    assert math.isclose(changes[("1", d[2])]["change_pct"], -10.0)
    life = as_dict(history.listing_lifetimes(obs), "listing_id")
    assert (life["1"]["days_seen"], life["1"]["observations"]) == (5, 6)
    assert (life["1"]["first_price"], life["1"]["last_price"]) == (100.0, 99.0)
    index = {r["scrape_date"]: r for r in history.daily_price_index(obs).collect()}
    assert index[d[0]]["price_index"] == 100.0 and index[d[0]]["link"] is None
    link = math.sqrt(0.9 * 1.1)
    assert math.isclose(index[d[2]]["link"], link) and index[d[2]]["matched"] == 2
    # No advert is priced on both d[2] and d[4]'s previous day d[2] except listing 1.
    assert math.isclose(index[d[4]]["price_index"], 100.0 * link * 99.0 / 90.0)


def test_current_state_merge_order_free(spark):
    ddl = "listing_type string, listing_id string, record_id long, scrape_date date, url string, " \
          "price_lenient double, area string, size_numeric int"
    day1 = spark.createDataFrame([("sale", "1", 5, D1, "u", 1.0, "a", 10)], ddl)
    day2 = spark.createDataFrame([("sale", "1", 9, D2, "u", 2.0, "a", 10), ("sale", "1", 8, D2, "u", 3.0, "a", 10)], ddl)
    a = history.merge_current(history.merge_current(None, history.as_current_rows(day1)), history.as_current_rows(day2))
    b = history.merge_current(history.merge_current(None, history.as_current_rows(day2)), history.as_current_rows(day1))
    c = history.merge_current(a, history.as_current_rows(day2))
    for out in (a, b, c):
        rows = out.collect()
        assert len(rows) == 1
        assert (rows[0]["record_id"], rows[0]["first_seen"]) == (8, D1)


def test_relisted_adverts_rule(spark):
    ddl = (
        "listing_type string, listing_id string, scrape_date date, record_id long, price_lenient double, "
        "area string, size_numeric int, bedrooms_numeric int, bathrooms_numeric int, title string"
    )
    d = [dt.date(2026, 3, day) for day in range(1, 29)]
    # Adverts made up for the test: 1 is relisted as 2, then as 3 at too high a
    # price; 4 overlaps 3; 5 sits in another block; 6 has a different title.
    rows = []

    def seen(lid, days, price, title, size=100, area="a-b-c"):
        for i, day in enumerate(days):
            rows.append(("sale", lid, d[day], int(lid) * 100 + i, price, area, size, 2, 1, title))

    seen("1", [0, 1, 2], 1000.0, "nice flat near park")
    seen("2", [5, 6], 1050.0, "nice flat near the park")
    seen("3", [9, 10], 2000.0, "nice flat near the park")
    seen("4", [10, 11], 2000.0, "nice flat near the park")
    seen("5", [20], 1000.0, "nice flat near park", size=90)
    seen("6", [25], 2000.0, "villa with pool")
    # Unrelated adverts between 7 and its relisting 9 in one block.
    seen("7", [0, 1], 500.0, "ground floor garden", size=70)
    seen("8", [3, 4], 900.0, "roof terrace", size=70)
    seen("9", [8], 480.0, "garden ground floor", size=70)
    obs = spark.createDataFrame(rows, ddl)
    links = {(r["previous_listing_id"], r["listing_id"]): r for r in history.relisted_adverts(obs).collect()}
    assert set(links) == {("1", "2"), ("7", "9")}
    assert links[("1", "2")]["gap_days"] == 3
    assert math.isclose(links[("1", "2")]["price_change_pct"], 5.0)


def test_assembled_vector_layout(spark):
    from table_checks import scale_dir
    from listinglake.plans import model as model_plans

    rows = model_plans.model_rows(spark, scale_dir("sf0.001"), store=True)
    index = {(r["feature"], r["value"]): r["idx"] for r in features.category_index(rows).collect()}
    areas = sum(1 for f, _ in index if f == "area")
    compounds = sum(1 for f, _ in index if f == "compound_final")
    assembled = valuation.assemble_features(rows).join(
        rows.select("listing_id", "price", "area", "compound_final", "is_compound", "size_numeric"),
        ["listing_id", "price"],
    )
    for r in assembled.collect():
        vec = r["features"]
        assert len(vec) == 4 + areas + compounds
        assert vec[0] == r["size_numeric"]
        area_part = vec[3 : 3 + areas]
        assert area_part[index[("area", r["area"])]] == 1.0 and sum(area_part) == 1.0
        assert vec[3 + areas] == r["is_compound"]
        compound_part = vec[4 + areas :]
        assert compound_part[index[("compound_final", r["compound_final"])]] == 1.0


def test_snapshot_dedup_properties(spark):
    from table_checks import scale_dir
    from listinglake.operators.clean import SNAPSHOT_KEY, dedup_snapshot
    from listinglake.sources import tables

    bronze = tables.bronze_listings(spark, scale_dir("odd"))
    once = dedup_snapshot(bronze)
    keys = lambda df: {tuple(r) for r in df.select("record_id", *SNAPSHOT_KEY).collect()}
    first = keys(once)
    assert keys(dedup_snapshot(once)) == first
    assert keys(dedup_snapshot(bronze.repartition(13))) == first
    # Brute force: the smallest record_id of each key, NULL equal to NULL.
    pdf = bronze.select("record_id", *SNAPSHOT_KEY).toPandas().astype(object)
    pdf = pdf.where(pdf.notna(), "<null>")
    expected = pdf.groupby(SNAPSHOT_KEY, dropna=False)["record_id"].min()
    assert {r[0] for r in first} == set(int(v) for v in expected.values)


def test_imputation_keeps_rows_and_known_values(spark):
    from table_checks import scale_dir
    from listinglake.plans import listings

    sale = market.sale_rows(listings.silver(spark, scale_dir("odd"), listings.FEATURE_RAW))
    filled = features.impute_rooms(sale)
    assert filled.count() == sale.count()
    for room in ("bedrooms", "bathrooms"):
        changed = filled.filter(
            F.col(f"{room}_numeric").isNotNull() & (F.col(room) != F.col(f"{room}_numeric").cast("double"))
        )
        assert changed.count() == 0
        flags = filled.filter(F.col(f"{room}_is_predicted") != F.col(f"{room}_numeric").isNull())
        assert flags.count() == 0


def test_approximate_statistics_within_tolerance(spark):
    from table_checks import scale_dir
    from listinglake.operators import stats
    from listinglake.plans import listings

    silver = listings.silver(spark, scale_dir("odd"), listings.MARKET_RAW, store=True)
    approx = {
        (r["listing_type"], r["area"]): r["distinct_listings"]
        for r in stats.approx_distinct_listings(silver).collect()
    }
    exact_rows = (
        market.with_filled_area(silver)
        .withColumn("lid", F.regexp_extract("url", r"listing/([0-9]+)-", 1))
        .filter(F.col("lid") != "")
        .groupBy("listing_type", "area")
        .agg(F.countDistinct("lid").alias("n"))
        .collect()
    )
    exact = {(r["listing_type"], r["area"]): r["n"] for r in exact_rows}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(2, 0.05 * n)
    quantiles = stats.approx_price_quantiles(market.sale_rows(silver)).collect()
    ratios = stats.price_per_m2(market.sale_rows(silver)).select("area", "ratio").toPandas()
    for r in quantiles:
        values = sorted(ratios[ratios.area == r["area"]].ratio)
        assert r["rows"] == len(values)
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(p * len(values))
            slack = max(1, math.ceil(0.01 * len(values)))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
