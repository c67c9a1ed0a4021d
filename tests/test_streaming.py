"""The streaming silver sink: replays change nothing and arrival order does
not matter, so a restarted stream ends with the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from table_checks import scale_dir
from listinglake.operators import clean
from listinglake.plans import model
from listinglake.sources import tables
from listinglake.sources.schemas import GOLD_MARKET, SILVER
from listinglake.streaming.silver import PARTIALS_DDL, SilverSink


def rows(df):
    out = [tuple(r) for r in df.select(*SILVER.fieldNames()).collect()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _sink():
    root = tempfile.mkdtemp(prefix="listinglake-stream-")
    sink = SilverSink(f"{root}/silver", f"{root}/staging", f"{root}/partials", f"{root}/gold")
    return root, sink


def test_replayed_and_reordered_batches_give_the_batch_result(spark):
    bronze = tables.bronze_listings(spark, scale_dir("odd"))
    cut = bronze.agg(F.percentile_approx("record_id", 0.5)).first()[0]
    early, late = bronze.filter(F.col("record_id") <= cut), bronze.filter(F.col("record_id") > cut)
    want = rows(clean.clean_listings(bronze))

    root, sink = _sink()
    sink(early, 0)
    sink(late, 1)
    sink(late, 1)  # a replayed batch after a restart
    got = spark.read.schema(SILVER).parquet(f"{root}/silver")
    assert rows(got) == want

    other, sink2 = _sink()
    sink2(late, 0)
    sink2(early, 1)  # rows with smaller record ids arriving last
    assert rows(spark.read.schema(SILVER).parquet(f"{other}/silver")) == want

    gold = {r["area"]: r for r in spark.read.schema(GOLD_MARKET).parquet(f"{root}/gold").collect()}
    partials = spark.read.schema(PARTIALS_DDL).parquet(f"{root}/partials")
    assert sum(r["listing_count"] for r in gold.values()) == partials.agg(F.sum("rows")).first()[0]
    assert sum(r["listing_count"] for r in gold.values()) == sum(1 for r in want if r[1] == "sale")
