"""Comparable homes, rent indexes, relistings, time on market, cities and page layouts on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from listinglake import functions as LF
from listinglake.operators import history, market, neighbours, reports
from listinglake.operators.joins import latest_before
from listinglake.plans import crawl, gold
from listinglake.plans import history as history_plans
from listinglake.sources import layouts
from table_checks import scale_dir

DAY = dt.date(2026, 3, 1)


@pytest.mark.parametrize("block_rows", [6, 10_000])
def test_comparable_sales_against_all_pairs(spark, block_rows):
    draw = random.Random(1)
    # One area holds most homes and one of its sizes a third of them; another has a single home.
    homes = [(f"{draw.randrange(10**6):06d}{i}", "hot", draw.choice([100, 100, *range(50, 90), 400]), float(i)) for i in range(300)]
    homes += [(f"b{i}", "few", 100 + i % 2, 1.0) for i in range(4)] + [("c", "alone", 100, 1.0)]
    want = set()
    for lid, area, size, price in homes:
        others = sorted((abs(s - size), i, s, p) for i, a, s, p in homes if a == area and i != lid)[:5]
        want |= {(lid, n + 1, area, size, price, i, s, p) for n, (_, i, s, p) in enumerate(others)}
    df = spark.createDataFrame(homes, "listing_id string, area string, size_numeric int, price double")
    rows = neighbours.comparable_sales(df, 5, block_rows).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_latest_before_takes_the_same_day_along(spark):
    day = lambda n: DAY + dt.timedelta(n)
    rows = spark.createDataFrame([("a", day(0), 1), ("a", day(2), 2), ("a", day(5), 3), ("b", day(9), 4)], "k string, d date, n int")
    known = spark.createDataFrame([("a", day(2), 0.5), ("a", day(4), None), ("a", day(6), 0.9), ("c", day(0), 0.1)], "k string, d date, v double")
    assert {r.n: r.v for r in latest_before(rows, known, ["k"], "d", "v").collect()} == {1: None, 2: 0.5, 3: 0.5, 4: None}


def test_rent_index_ignores_the_level_of_rents(spark):
    draw = random.Random(2)
    obs = [
        (kind, f"{kind}{i}", DAY + dt.timedelta(d), i * 100 + d, area, draw.uniform(1, 2))
        for kind in ("rent", "sale") for i, area in enumerate(["x", "x", "y", None, "rare"]) for d in range(6) if draw.random() < 0.8
    ]
    df = spark.createDataFrame(obs, "listing_type string, listing_id string, scrape_date date, record_id long, area string, price_lenient double")
    groups = spark.createDataFrame([("x", "x"), ("y", "y"), ("rare", "other_area")], "area string, area_final string")
    index = lambda factor: {
        (r.area_group, r.scrape_date): (r.matched, r.rent_index, r.sale_index)
        for r in history.rent_price_index(
            df.withColumn("price_lenient", F.when(F.col("listing_type") == "rent", F.col("price_lenient") * factor).otherwise(F.col("price_lenient"))),
            groups, "other_area",
        ).collect()
    }
    one, seven = index(1.0), index(7.0)
    assert {g for g, _ in one} == {"x", "y", "other_area"} and one.keys() == seven.keys()
    for key, values in one.items():
        assert seven[key] == pytest.approx(values)


def test_relisted_homes_follow_chains(spark):
    adverts = spark.createDataFrame([("sale", str(i)) for i in range(12)] + [("rent", "3")], "listing_type string, listing_id string")
    # 9 -> 8 -> ... -> 4, two relistings of 1, all others alone.
    back = [(str(i), str(i - 1)) for i in range(5, 10)] + [("2", "1"), ("3", "1")]
    links = spark.createDataFrame([("sale", *b) for b in back], "listing_type string, listing_id string, previous_listing_id string")
    homes = history.relisted_homes(adverts, links)
    got = {(r.listing_type, r.listing_id): r.home for r in homes.collect()}
    want = {("sale", str(i)): "1" if i in (1, 2, 3) else "4" if 4 <= i < 10 else str(i) for i in range(12)} | {("rent", "3"): "3"}
    assert got == want
    pairs = [(1, 9, 4, True), (2, 2, 3, True), (3, 3, 4, False), (4, 10, 99, True), (5, 1, 3, False)]
    linked = history.linked_pairs(spark.createDataFrame(pairs, "pair_id long, listing_id_a long, listing_id_b long, same_home boolean"), homes)
    assert {r.pair_id: r.linked for r in linked.collect()} == {1: True, 2: True, 3: False, 4: False, 5: True}
    accuracy = history.link_accuracy(linked).first()
    assert (accuracy.precision, accuracy.recall) == (pytest.approx(2 / 3), pytest.approx(2 / 3))


def test_relisting_links_are_mostly_right(spark):
    accuracy = history.link_accuracy(history_plans.relisting_accuracy(spark, scale_dir("sf0.01"))).first()
    assert accuracy.precision >= 0.9 and accuracy.recall >= 0.6


def test_city_that_comes_first_wins(spark):
    urls = {
        "h/1-for-sale-cairo-a-b-c-d/": ("cairo", "a-b-c-d"),
        "h/1-for-sale-New-Cairo-Hills-x/y/": ("new-cairo", "Hills-x/y"),
        "h/1-for-sale-giza-old-cairo-x/": ("giza", "old-cairo-x"),
        "h/1-cairo-x": ("", ""),
        "h/cairo-x/1-giza-y": ("cairo", "x"),
        "h/new-x/": ("", ""),
        None: ("", ""),
    }
    city, slug = LF.city_and_slug("url", ["Cairo", "new-cairo", "GIZA", "a.c"])
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", city.alias("c"), slug.alias("s"))
    assert {r.url: (r.c, r.s) for r in got.collect()} == urls


def test_every_sale_row_counts_in_one_city(spark):
    rows = gold.silver(spark, scale_dir("sf0.001"), gold.MARKET_RAW, store=True)
    by_city = market.market_by_city(rows, ["cairo", "giza"])
    assert by_city.agg(F.sum("listing_count")).first()[0] == rows.filter("listing_type = 'sale'").count()


def test_dashboard_figures_follow_stored_gold(spark, tmp_path):
    gold_dir = str(tmp_path)
    first = gold.dashboard_from_gold(spark, scale_dir("sf0.001"), gold_dir).count()
    paths = gold.gold_paths(gold_dir)
    made = [("b", 7, 10.0, 3.0), ("a", 5, None, 3.0), ("unknown", 90, 1.0, 99.0), ("small", 4, 1.0, 50.0)]
    spark.createDataFrame(made, gold.GOLD_MARKET).write.mode("overwrite").parquet(paths["market"])
    spark.createDataFrame([], gold.GOLD_YIELD).write.mode("overwrite").parquet(paths["rental_yield"])
    got = {(r.page, r.figure): (r.area, r.value) for r in gold.dashboard_from_gold(spark, "no bronze here", gold_dir).collect()}
    assert first == len(got) == 7
    assert got["market", "total_listings"] == (None, 12.0) and got["market", "mean_avg_price"] == (None, 10.0)
    assert got["market", "priciest_area"] == ("a", 3.0)
    assert got["yield", "areas"] == (None, 0.0) and got["yield", "best_yield"] == got["yield", "mean_yield"] == (None, None)


PAGE = """<p class="total">12 <b>homes</b></p>
<div class="card wide"><h3>A &amp; B <!-- x --> <i>nice</i> home</h3><a name="top"></a><a href=" /x?a=1&amp;b=2 ">go</a><br/>
  <div class="card"><h3></h3></div></div><div class="cards"><h3>no card</h3></div><DIV CLASS="card">5 < 6<script><h3>no</h3></script></DIV>"""


def test_fields_by_layout():
    own = {"card": ["div", "card"], "fields": {"head": ["h3"], "link": ["a", "href"], "go": ["a"], "inner": ["div"]}}
    from_json = json.loads(json.dumps({"own": own, "other": {"card": ["h3", ""], "fields": {}}}))
    got = {(pos, field): value for _, pos, field, value in layouts.page_fields(PAGE, from_json)}
    assert got == {
        (1, "head"): "A & Bnicehome", (1, "link"): None, (1, "go"): "", (1, "inner"): "",
        (2, "head"): "", (2, "link"): None, (2, "go"): None, (2, "inner"): None,
        (3, "head"): None, (3, "link"): None, (3, "go"): None, (3, "inner"): None,
    }
    assert list(layouts.page_fields(PAGE, {"own": own})) == [r for r in layouts.page_fields(PAGE, from_json) if r[0] == "own"]


def test_layout_job_agrees_with_card_extraction(spark):
    data = scale_dir("sf0.001")
    fields = crawl.extract_by_layout(spark, data)
    wide = fields.filter("layout = 'listing'").groupBy("page_id", "card_pos").pivot("field", ["title", "price"]).agg(F.first("value"))
    cards = crawl.card_fields(spark, data).select("page_id", "card_pos", "title", "price")
    assert wide.count() == cards.count() > 0 and wide.exceptAll(cards).isEmpty()
