"""Literal edge cases of the column functions, under ANSI mode on and off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listinglake import functions as LF

BASE = "https://listings.example/en/"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def evaluate(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_parse_size(session):
    values = ["150 m²", "1,200 m²", "120.5 m²", "150 m2", "١٥٠ m²", "99999999999", "0 m²", None, "", "m²"]
    expected = [150, 1200, 1205, 1502, None, None, 0, None, None, None]
    assert evaluate(session, LF.parse_size, values) == expected


def test_parse_rooms(session):
    values = ["3", "3.5", "3+", "Studio", "", None, " 2 ", "-1", "99999999999", "3.", ".5"]
    expected = [3, 3, None, None, None, None, 2, -1, None, None, None]
    assert evaluate(session, LF.parse_rooms, values) == expected


def test_parse_price_lenient(session):
    values = ["1,500,000", "EGP 900000", "-500", "1.2.3", "Ask", None, "", "2350000.0", "."]
    expected = [1500000.0, 900000.0, 500.0, None, None, None, None, 2350000.0, None]
    assert evaluate(session, LF.parse_price_lenient, values) == expected


def test_cast_price_strict(session):
    values = ["1500000", "1500000.0", "0", "1,500,000", "EGP 900000", "Ask", "-", "", None, " 12 ", "1e3"]
    expected = [1500000.0, 1500000.0, 0.0, None, None, None, None, None, None, 12.0, 1000.0]
    assert evaluate(session, LF.cast_price_strict, values) == expected


def test_size_bin(session):
    values = [99, 100, 150, 200, 300, None, 0, -5]
    expected = ["small", "medium", "large", "xlarge", "huge", "huge", "small", "small"]
    assert evaluate(session, LF.size_bin, values, "int") == expected


URL_CASES = [
    # url suffix, listing id, area, detail, is_compound, compound name
    ("listing/101-for-sale-cairo-new-cairo-fifth-settlement-compounds-palm-park/", "101",
     "new-cairo-fifth", "settlement-compounds-palm-park", 1, "palm-park"),
    ("listing/102-for-sale-cairo-maadi/", "102", "maadi", None, 0, None),
    ("listing/103-for-sale-cairo-new-cairo-compounds-palm-park/", "103",
     "new-cairo-compounds", "palm-park", 0, None),
    ("listing/104-for-sale-cairo-a-b-c-compound/", "104", "a-b-c", "compound", 1, None),
    ("listing/105-for-sale-cairo-maadi", "105", "", None, 0, None),
    ("listing/106-for-sale-giza-dokki/", "106", "", None, 0, None),
    ("project/cairo-a-b-c-d/photos/", "", "a-b-c", "d/photos", 0, None),
    (None, None, None, None, 0, None),
]


def test_url_fields(session):
    urls = [None if c[0] is None else BASE + c[0] for c in URL_CASES]
    df = session.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    slug = LF.location_slug("url")
    out = (
        df.select(
            "i",
            LF.listing_id("url").alias("id"),
            LF.area_of(slug).alias("area"),
            LF.location_detail_of(slug).alias("detail"),
        )
        .withColumn("is_compound", LF.is_compound("detail"))
        .withColumn("compound", LF.compound_raw("detail"))
        .orderBy("i")
        .collect()
    )
    got = [(r["id"], r["area"], r["detail"], r["is_compound"], r["compound"]) for r in out]
    assert got == [c[1:] for c in URL_CASES]


def test_compound_name_rule(session):
    values = ["compounds-palm-park", "a-compound-x-y", "compound", "compound-", None, "compounds-"]
    expected = ["palm-park", "x-y", None, None, None, None]
    assert evaluate(session, LF.compound_raw, values) == expected


def test_fill_area(session):
    assert evaluate(session, LF.fill_area, [None, "", "unknown", "a"]) == ["unknown", "unknown", "unknown", "a"]


def test_title_language_rule(session):
    values = [None, "12345", "شقة مميزة", "Apartment for sale", "khadamat kamel", "شقة fl", "شقة flats!"]
    expected = [None, None, "ar", "en", "en", "ar", "en"]
    assert evaluate(session, LF.title_language_rule, values) == expected


def test_utc_date_ignores_session_zone(session):
    before = session.conf.get("spark.sql.session.timeZone")
    session.conf.set("spark.sql.session.timeZone", "Africa/Cairo")
    try:
        df = session.sql("SELECT TIMESTAMP '2026-03-01 23:30:00+00:00' AS ts")
        assert str(df.select(LF.utc_date("ts")).first()[0]) == "2026-03-01"
    finally:
        session.conf.set("spark.sql.session.timeZone", before)


def test_each_raw_field_is_searched_once(spark):
    """Parsing is most of the work of cleaning, so no field may be searched twice."""
    raw = spark.createDataFrame([("120 m²", "3", "1,500,000", "new-area-west-street-5")], "size string, rooms string, price string, slug string")
    fields = [LF.parse_size("size"), LF.parse_rooms("rooms"), LF.parse_price_lenient("price"), LF.location_detail_of("slug")]
    parsed = raw.select(*[field.alias(f"f{i}") for i, field in enumerate(fields)])
    assert [*parsed.first()] == [120, 3, 1_500_000.0, "street-5"]
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_") == 3 and "RLIKE" not in plan.upper()
