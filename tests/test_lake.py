"""Round trips and rerun behaviour of the lake jobs, and plan checks."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import scale_dir
from listinglake.operators import clean, crawl
from listinglake.operators import history as history_ops
from listinglake.plans import crawl as crawl_plans
from listinglake.plans import gold, history, lake_jobs, listings
from listinglake.sources import lake, tables
from listinglake.sources.schemas import BRONZE, GOLD_MARKET

SF = "sf0.001"


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="listinglake-test-")


def rows(df, cols=None):
    out = [tuple(r) for r in df.select(*(cols or df.columns)).collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_land_bronze_round_trip_and_rerun(spark):
    folder = fresh_dir()
    src = tables.bronze_listings(spark, scale_dir(SF))
    first = rows(lake_jobs.land_bronze(spark, scale_dir(SF), folder), BRONZE.fieldNames())
    assert first == rows(src, BRONZE.fieldNames())
    again = rows(lake_jobs.land_bronze(spark, scale_dir(SF), folder), BRONZE.fieldNames())
    assert again == first
    # Rewriting a day replaces it whole, also where a listing type has no rows left.
    day = src.select(F.min("scrape_date")).first()[0]
    of_day = F.col("scrape_date") == day
    lake.write_bronze(src.filter(of_day & (F.col("listing_type") == "sale")).limit(1), folder)
    after = lake.read_bronze(spark, folder)
    assert [r["listing_type"] for r in after.filter(of_day).collect()] == ["sale"]
    assert after.filter(~of_day).count() == src.filter(~of_day).count()
    lake.write_bronze(src.limit(0), folder, [day])
    assert lake.read_bronze(spark, folder).filter(of_day).count() == 0


def test_clean_listings_rerun_replaces_days(spark):
    folder = fresh_dir()
    once = rows(listings.clean_listings(spark, scale_dir(SF), folder))
    twice = rows(listings.clean_listings(spark, scale_dir(SF), folder))
    assert once == twice


def test_ingest_day_rerun_and_other_days(spark):
    folder = fresh_dir()
    pages = tables.result_pages(spark, scale_dir(SF))
    days = sorted(r[0] for r in pages.select("scrape_date").distinct().collect())
    first, second = days[0], days[-1]
    a = rows(crawl_plans.ingest_day(spark, scale_dir(SF), first, folder))
    b = rows(crawl_plans.ingest_day(spark, scale_dir(SF), second, folder))
    again = rows(crawl_plans.ingest_day(spark, scale_dir(SF), first, folder))
    assert a == again and len(a) > 0
    stored = spark.read.parquet(f"{folder}/silver")
    assert stored.count() == len(a) + len(b)
    bronze = lake.read_bronze(spark, f"{folder}/bronze", crawl_plans.EXTRACTED_BRONZE)
    assert bronze.filter(F.col("scrape_date") == F.lit(first)).count() == crawl.extract_listings(
        pages.filter(F.col("scrape_date") == F.lit(first)), tables.search_targets(spark, scale_dir(SF))
    ).count()
    assert rows(crawl_plans.ingest_day(spark, scale_dir(SF), dt.date(1999, 1, 1), folder)) == []


def test_backfill_resumes_and_leaves_other_days(spark, monkeypatch):
    folder = fresh_dir()
    bronze = tables.bronze_listings(spark, scale_dir(SF))
    days = sorted(r[0] for r in bronze.select("scrape_date").distinct().collect())
    start, end = days[2], days[-3]
    in_range = [d for d in days if start <= d <= end]
    # A day outside the range already in silver must stay as it is.
    outside = days[0]
    marker = clean.clean_listings(bronze.filter(F.col("scrape_date") == outside)).limit(1)
    lake.write_silver(marker, f"{folder}/silver")
    # A run that stops at the fourth day goes on there.
    write_day, written = lake_jobs._backfill_day, []

    def stopping(spark, bronze, day, *folders):
        if len(written) == 3:
            raise RuntimeError("stopped")
        written.append(day)
        return write_day(spark, bronze, day, *folders)

    monkeypatch.setattr(lake_jobs, "_backfill_day", stopping)
    args = spark, bronze, in_range, f"{folder}/silver", f"{folder}/_progress"
    with pytest.raises(RuntimeError):
        lake_jobs.backfill_silver_days(*args, parallel_days=1)
    monkeypatch.setattr(lake_jobs, "_backfill_day", write_day)
    assert lake_jobs.backfill_silver_days(*args) == in_range[3:]
    # The next run starts anew, so that late rows are picked up.
    got = lake_jobs.backfill_silver(spark, scale_dir(SF), start, end, folder)
    want = clean.clean_listings(bronze).filter(F.col("scrape_date").between(start, end))
    assert rows(got) == rows(want, lake_jobs.BACKFILL_COLUMNS)
    assert spark.read.parquet(f"{folder}/silver").filter(F.col("scrape_date") == outside).count() == 1


def test_read_silver_range_schema_evolution(spark):
    folder = fresh_dir()
    silver = listings.silver(spark, scale_dir(SF))
    days = sorted(r[0] for r in silver.select("scrape_date").distinct().collect())
    old, new = silver.filter(F.col("scrape_date") == days[0]), silver.filter(F.col("scrape_date") == days[1])
    lake.write_silver(old.drop("title_language"), folder)
    lake.write_silver(new, folder)
    got = lake.read_silver(spark, folder, "sale", days[0], days[1])
    by_day = {r[0]: r[1] for r in got.groupBy("scrape_date").agg(F.count("title_language")).collect()}
    assert by_day[days[0]] == 0 and by_day[days[1]] > 0
    assert got.count() == silver.filter(
        (F.col("listing_type") == "sale") & F.col("scrape_date").isin(days[0], days[1])
    ).count()
    plan = _plan(got)
    assert "PartitionFilters" in plan and "scrape_date" in plan


def test_open_range_ignores_days_outside_it(spark):
    folder = fresh_dir()
    src = listings.silver(spark, scale_dir(SF), store=True)
    days = sorted(r[0] for r in src.select("scrape_date").distinct().collect())[:3]
    lake.write_silver(src.filter(F.col("scrape_date").isin(days[1:])), folder)
    changed = src.filter(F.col("scrape_date") == days[0]).withColumn("size_numeric", F.col("size_numeric").cast("string"))
    lake.write_silver(changed, folder)
    assert {r.scrape_date for r in lake.read_silver(spark, folder, None, days[1]).collect()} == set(days[1:])
    with pytest.raises(TypeError):
        lake.read_silver(spark, folder, None, None, days[0])


def test_backfill_empties_days_that_left_bronze(spark, tmp_path):
    # Bronze made up for the test: the first day's rows are gone at the second run.
    folder, data = fresh_dir(), str(tmp_path)
    src = tables.bronze_listings(spark, scale_dir(SF))
    days = sorted(r[0] for r in src.select("scrape_date").distinct().collect())[:2]
    days_in = lambda df: {r[0] for r in df.select("scrape_date").distinct().collect()}
    src.filter(F.col("scrape_date").isin(days)).write.parquet(f"{data}/bronze_listings.parquet")
    assert days_in(lake_jobs.backfill_silver(spark, data, days[0], days[1], folder)) == set(days)
    src.filter(F.col("scrape_date") == days[1]).write.mode("overwrite").parquet(f"{data}/bronze_listings.parquet")
    assert days_in(lake_jobs.backfill_silver(spark, data, days[0], days[1], folder)) == {days[1]}
    empty = lake_jobs.backfill_silver(spark, data, "1999-01-01", "1999-01-02", fresh_dir())
    assert empty.columns == lake_jobs.BACKFILL_COLUMNS and empty.count() == 0


def test_a_day_without_pages_returns_no_rows(spark):
    folder = fresh_dir()
    got = crawl_plans.ingest_day(spark, scale_dir(SF), "1999-01-01", folder)
    assert got.columns == crawl_plans.INGEST_COLUMNS and got.count() == 0


def test_silver_type_change_is_an_error(spark):
    folder = fresh_dir()
    silver = listings.silver(spark, scale_dir(SF)).limit(5)
    lake.write_silver(silver.withColumn("size_numeric", F.col("size_numeric").cast("string")), folder)
    with pytest.raises(Exception):
        lake.read_silver(spark, folder).collect()


def test_silver_narrower_number_is_an_error(spark):
    folder = fresh_dir()
    silver = listings.silver(spark, scale_dir(SF))
    days = sorted(r[0] for r in silver.select("scrape_date").distinct().collect())[:2]
    lake.write_silver(silver.filter(F.col("scrape_date") == days[0]), folder)
    lake.write_silver(silver.filter(F.col("scrape_date") == days[1]).withColumn("record_id", F.col("record_id").cast("int")), folder)
    assert lake.read_silver(spark, folder, "sale", days[0], days[0]).count() > 0
    with pytest.raises(TypeError, match="record_id int"):
        lake.read_silver(spark, folder, None, days[1], days[1])
    with pytest.raises(Exception):
        lake.read_silver(spark, folder)
    assert lake.read_silver(spark, folder, "sale", "1999-01-01", "1999-01-02").count() == 0


def test_reports_read_stored_gold(spark):
    folder = fresh_dir()
    gold.build_gold(listings.silver(spark, scale_dir(SF)), folder)
    for report in (gold.market_table, gold.yield_table, gold.top_areas_by_yield):
        stored = report(spark, "no such folder", gold_dir=folder)
        assert rows(stored) == rows(report(spark, scale_dir(SF))) != []


def test_gold_exports_one_csv_file_and_reads_back(spark):
    folder = fresh_dir()
    first = rows(gold.export_gold_csv(spark, scale_dir(SF), folder))
    second = rows(gold.export_gold_csv(spark, scale_dir(SF), folder))
    assert first == second == rows(gold.gold_market(spark, scale_dir(SF)), GOLD_MARKET.fieldNames())
    assert len(glob.glob(os.path.join(folder, "market_csv", "part-*.csv"))) == 1
    paths = gold.build_gold(listings.silver(spark, scale_dir(SF)), folder)
    for key in ("market_csv", "rental_yield_csv"):
        assert len(glob.glob(os.path.join(paths[key], "part-*.csv"))) == 1


def test_current_listings_equals_latest_observation(spark):
    got = rows(history.current_listings(spark, scale_dir(SF), fresh_dir()))
    obs = history_ops.observations(listings.silver(spark, scale_dir(SF)))
    from pyspark.sql import Window

    w = Window.partitionBy("listing_type", "listing_id")
    latest = obs.withColumn("first_seen", F.min("scrape_date").over(w)).withColumn(
        "_r", F.row_number().over(w.orderBy(F.col("scrape_date").desc(), "record_id"))
    )
    want = latest.filter("_r = 1").select(*history_ops.CURRENT_COLUMNS)
    assert got == rows(want)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_and_gold_run_without_python(spark):
    for df in (listings.silver(spark, scale_dir(SF)), gold.gold_yield(spark, scale_dir(SF))):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(listings.parse_size(spark, scale_dir(SF)))
    assert "ReadSchema: struct<record_id:bigint,size:string>" in plan


def test_validate_bronze_writes_the_quarantine(spark):
    folder = fresh_dir()
    flags = history.validate_bronze(spark, scale_dir("odd"), folder)
    invalid = flags.filter(~F.col("is_valid"))
    quarantined = spark.read.parquet(folder)
    assert quarantined.count() == invalid.count() > 0
    assert quarantined.filter(F.col("is_valid")).count() == 0
    assert {"bad_type", "no_url", "no_area", "bad_price"} <= set(quarantined.columns)
    assert rows(quarantined.select("record_id")) == rows(invalid.select("record_id"))


def test_ingest_day_keeps_first_card_per_snapshot_key(spark):
    folder = fresh_dir()
    pages = tables.result_pages(spark, scale_dir("odd"))
    day = sorted(r[0] for r in pages.select("scrape_date").distinct().collect())[1]
    got = crawl_plans.ingest_day(spark, scale_dir("odd"), day, folder)
    cards = crawl.extract_listings(
        pages.filter(F.col("scrape_date") == F.lit(day)), tables.search_targets(spark, scale_dir("odd"))
    ).toPandas()
    cards = cards.astype(object).where(cards.notna(), None)
    keys = ["listing_type", "url", "price"]
    first = (
        cards.assign(_k=cards[keys].apply(lambda r: tuple(r), axis=1))
        .sort_values(["page_id", "card_pos"])
        .drop_duplicates("_k")
    )
    want = [(r.listing_type, r.url, r.price, r.title) for r in first.itertuples()]
    have = [(r["listing_type"], r["url"], r["price"], r["title"]) for r in got.collect()]
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(have, key=key) == sorted(want, key=key)


def test_landed_day_becomes_silver_and_damaged_lines_do_not(spark):
    folder = fresh_dir()
    src = tables.bronze_listings(spark, scale_dir(SF))
    day = src.select(F.max("scrape_date")).first()[0]
    lake.write_bronze(src.filter(F.col("scrape_date") == day), f"{folder}/bronze")
    # A line damaged on purpose.
    with open(f"{folder}/bronze/listing_type=sale/scrape_date={day}/part-damaged.json", "w") as landed:
        landed.write('{"record_id": 12, "price": \n')
    got = lake_jobs.clean_landed_day(spark, scale_dir(SF), day, folder)
    want = clean.clean_listings(src.filter(F.col("scrape_date") == day))
    assert rows(got, lake_jobs.BACKFILL_COLUMNS) == rows(want, lake_jobs.BACKFILL_COLUMNS)


def test_csv_export_keeps_spaces(spark):
    folder = fresh_dir()
    lake.export_csv(spark.createDataFrame([("maadi",), ("maadi ",), (" maadi",)], "area string"), folder)
    back = lake.read_export(spark, folder, spark.createDataFrame([], "area string").schema)
    assert sorted(r["area"] for r in back.collect()) == [" maadi", "maadi", "maadi "]
