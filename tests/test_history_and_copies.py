"""Stored listing history under late and repeated days, and near copies of titles."""

from __future__ import annotations

import datetime as dt

from listinglake.operators import history
from listinglake.plans.history import merge_listing_history

OBS = "listing_type string, listing_id string, scrape_date date, record_id bigint, price_lenient double, " \
    "size_numeric int, bedrooms_numeric int, bathrooms_numeric int"


def day(n: int) -> dt.date:
    return dt.date(2026, 3, n)


def test_history_takes_late_and_repeated_days(spark, tmp_path):
    rows = [("sale", "1", day(n), n, price, 90, None, 1) for n, price in ((1, 5.0), (2, 5.0), (5, 5.0), (6, None), (7, None))]
    late = [("sale", "1", day(3), 9, 4.0, 90, None, 1), ("sale", "1", day(7), 3, 5.0, 90, None, 1)]
    whole = history.merge_history(None, spark.createDataFrame(rows + late, OBS))
    want = sorted(tuple(r) for r in whole.select("valid_from", "valid_to", "days_seen", "price_lenient").collect())
    assert want == [
        (day(1), day(2), 2, 5.0), (day(3), day(4), 1, 4.0), (day(5), day(5), 1, 5.0), (day(6), day(6), 1, None), (day(7), None, 1, 5.0)
    ]
    folder = str(tmp_path / "history")
    for part in (rows[3:], rows[:3], late, rows):  # out of order, the last part once more
        got = merge_listing_history(spark, folder, spark.createDataFrame(part, OBS))
    assert sorted(map(str, got.collect())) == sorted(map(str, whole.collect()))
