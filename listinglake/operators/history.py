"""Advert histories across days: lifetimes, repricing, inflow, a chained
price index and a merged current-state table.

An advert is (listing_type, listing_id); snapshots first collapse to one row
per advert and day with a map-side-combined aggregate.  Windows then run per
advert over its days, so a window partition is bounded by the number of
observation days, whatever the data volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglake import functions as LF
from listinglake.operators.joins import latest_before
from listinglake.operators.ranking import keep_first, latest_first
from listinglake.operators.stats import quantiles_from_counts
from listinglake.sources.workspace import checkpointed

ADVERT = ["listing_type", "listing_id"]


def observations(silver: DataFrame) -> DataFrame:
    """Silver rows of adverts with a listing id, with their lenient price."""
    rows = silver.withColumn("listing_id", LF.listing_id("url")).withColumn(
        "price_lenient", LF.parse_price_lenient("price")
    )
    return rows.filter(F.col("listing_id").isNotNull() & (F.col("listing_id") != ""))


def daily_prices(obs: DataFrame, advert: Sequence[str] = ADVERT) -> DataFrame:
    """One row per advert and observation day: its lowest price and row count."""
    return obs.groupBy(*advert, "scrape_date").agg(
        F.min("price_lenient").alias("daily_price"),
        F.count(F.lit(1)).alias("rows"),
    )


def listing_lifetimes(obs: DataFrame) -> DataFrame:
    """First and last day seen, days seen, rows, and first and last daily price."""
    daily = daily_prices(obs)
    priced_day = F.when(F.col("daily_price").isNotNull(), F.col("scrape_date"))
    return daily.groupBy(*ADVERT).agg(
        F.min("scrape_date").alias("first_seen"),
        F.max("scrape_date").alias("last_seen"),
        F.count(F.lit(1)).alias("days_seen"),
        F.sum("rows").alias("observations"),
        F.min_by("daily_price", priced_day).alias("first_price"),
        F.max_by("daily_price", priced_day).alias("last_price"),
    )


def price_changes(obs: DataFrame) -> DataFrame:
    """Each priced day whose daily price differs from the previous priced day."""
    priced = daily_prices(obs).filter(F.col("daily_price").isNotNull())
    by_day = Window.partitionBy(*ADVERT).orderBy("scrape_date")
    paired = priced.select(
        *ADVERT,
        "scrape_date",
        F.lag("scrape_date").over(by_day).alias("prev_date"),
        F.lag("daily_price").over(by_day).alias("old_price"),
        F.col("daily_price").alias("new_price"),
    )
    changed = paired.filter(F.col("prev_date").isNotNull() & (F.col("new_price") != F.col("old_price")))
    old = F.col("old_price")
    pct = F.try_divide(F.col("new_price") - old, F.when(old != 0, old)) * 100
    return changed.withColumn("change_pct", pct)


def new_listings_per_day(obs: DataFrame) -> DataFrame:
    """Per listing type and day: adverts active that day and adverts new that day."""
    days = obs.select(*ADVERT, "scrape_date").distinct()
    first = days.withColumn(
        "first_seen", F.min("scrape_date").over(Window.partitionBy(*ADVERT))
    )
    return first.groupBy("listing_type", "scrape_date").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("scrape_date") == F.col("first_seen")).alias("new_listings"),
    )


def daily_price_index(obs: DataFrame, base: float = 100.0, by: Sequence[str] = ("listing_type",)) -> DataFrame:
    """Chain-linked asking-price index per listing type, or per group of adverts.

    Each day is linked to the previous observation day of its group by the
    geometric mean of price ratios of adverts priced on both days; a day with
    no matched advert repeats the previous level.
    """
    # Read three times below: computed once and checkpointed.
    advert = [*ADVERT, *[c for c in by if c not in ADVERT]]
    positive = daily_prices(obs, advert).filter(F.col("daily_price") > 0)
    priced = checkpointed(positive.select(*advert, "scrape_date", "daily_price"))
    days = priced.select(*by, "scrape_date").distinct()
    days = days.withColumn(
        "prev_date",
        F.lag("scrape_date").over(Window.partitionBy(*by).orderBy("scrape_date")),
    )
    current = priced.join(days, [*by, "scrape_date"])
    before = priced.select(
        *advert,
        F.col("scrape_date").alias("prev_date"),
        F.col("daily_price").alias("prev_price"),
    )
    matched = current.join(before, [*advert, "prev_date"])
    links = matched.groupBy(*by, "scrape_date").agg(
        F.count(F.lit(1)).alias("matched"),
        F.exp(F.avg(F.log(F.col("daily_price") / F.col("prev_price")))).alias("link"),
    )
    per_day = days.join(links, [*by, "scrape_date"], "left").withColumn(
        "matched", F.coalesce("matched", F.lit(0)).cast("long")
    )
    so_far = (
        Window.partitionBy(*by)
        .orderBy("scrape_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    factors = F.collect_list(F.coalesce(F.col("link"), F.lit(1.0))).over(so_far)
    index = F.aggregate(factors, F.lit(base), lambda acc, x: acc * x)
    return per_day.select(
        *by,
        "scrape_date",
        "matched",
        F.when(F.col("prev_date").isNotNull(), F.col("link")).alias("link"),
        index.alias("price_index"),
    )


def rent_price_index(obs: DataFrame, area_groups: DataFrame, other: str) -> DataFrame:
    """Chained rent index per area group, next to the group's latest sale index.

    ``area_groups`` has ``area`` and ``area_final``; areas not in there belong
    to ``other``.  An advert's area is the one at its latest observation.
    """
    grouped = advert_areas(obs).join(area_groups.select("area", "area_final"), "area", "left")
    grouped = grouped.select(*ADVERT, F.coalesce("area_final", F.lit(other)).alias("area_group"))
    index = checkpointed(daily_price_index(obs.join(grouped, ADVERT), by=("listing_type", "area_group")))
    side = lambda kind: index.filter(F.col("listing_type") == kind).drop("listing_type")
    rent = side("rent").withColumnRenamed("price_index", "rent_index")
    sale = side("sale").select("area_group", "scrape_date", F.col("price_index").alias("sale_index"))
    return latest_before(rent, sale, ["area_group"], "scrape_date", "sale_index")


CURRENT_COLUMNS = [
    "listing_type",
    "listing_id",
    "record_id",
    "scrape_date",
    "url",
    "price_lenient",
    "area",
    "size_numeric",
    "first_seen",
]


def as_current_rows(obs: DataFrame) -> DataFrame:
    """Observations shaped as current-state rows (first seen = their own day)."""
    return obs.withColumn("first_seen", F.col("scrape_date")).select(*CURRENT_COLUMNS)


def merge_current(state: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert current-state rows: keep each advert's latest observation.

    Latest means the later scrape_date, then the smaller record_id; the
    earliest first_seen survives.  The merge is commutative and idempotent,
    so the order in which days arrive, or replaying a day, does not change
    the result.
    """
    rows = incoming if state is None else state.select(*CURRENT_COLUMNS).unionByName(incoming)
    merged = keep_first(
        rows,
        ADVERT,
        [latest_first("scrape_date"), F.col("record_id")],
        extra_aggs=[F.min("first_seen").alias("_earliest")],
    )
    return merged.withColumn("first_seen", F.col("_earliest")).select(*CURRENT_COLUMNS)


STATE_COLUMNS = ["price_lenient", "size_numeric", "bedrooms_numeric", "bathrooms_numeric"]
PERIOD_COLUMNS = [*ADVERT, "valid_from", "valid_to", "days_seen", *STATE_COLUMNS]


def merge_history(stored: DataFrame | None, obs: DataFrame) -> DataFrame:
    """Merge observations into adverts' periods without a change of price, size or rooms.

    A period keeps the days and ids of its ``records``, so a late day can split
    it.  An advert's record of a day is the one with the smallest record_id.
    The merge depends neither on the order of days nor on repeated ones.
    """
    columns = [*ADVERT, "scrape_date", "record_id", *STATE_COLUMNS]
    rows = obs.select(*columns)
    if stored is not None:
        rows = stored.select(*ADVERT, *STATE_COLUMNS, F.inline("records")).select(*columns).unionByName(rows)
    daily = keep_first(rows, [*ADVERT, "scrape_date"], [F.col("record_id")])
    in_time = Window.partitionBy(*ADVERT).orderBy("scrape_date")
    state = F.struct(*STATE_COLUMNS)
    changed = daily.withColumn("_new", (~state.eqNullSafe(F.lag(state).over(in_time))).cast("int"))
    numbered = changed.withColumn("_period", F.sum("_new").over(in_time))
    periods = numbered.groupBy(*ADVERT, "_period").agg(
        F.min("scrape_date").alias("valid_from"),
        F.count(F.lit(1)).alias("days_seen"),
        *[F.min(c).alias(c) for c in STATE_COLUMNS],  # all equal
        F.array_sort(F.collect_list(F.struct("scrape_date", "record_id"))).alias("records"),
    )
    next_start = F.lead("valid_from").over(Window.partitionBy(*ADVERT).orderBy("valid_from"))
    return periods.withColumn("valid_to", F.date_sub(next_start, 1)).select(*PERIOD_COLUMNS, "records")


RELIST_KEY = ["listing_type", "area", "size_numeric", "bedrooms_numeric", "bathrooms_numeric"]
RELIST_PRICE_TOLERANCE = 0.15
RELIST_MIN_TITLE_OVERLAP = 0.5


def _title_words(title: F.Column) -> F.Column:
    return F.array_distinct(F.split(F.lower(F.trim(title)), r"\s+"))


def relisted_adverts(
    obs: DataFrame,
    price_tolerance: float = RELIST_PRICE_TOLERANCE,
    min_title_overlap: float = RELIST_MIN_TITLE_OVERLAP,
) -> DataFrame:
    """Adverts that look like an earlier advert of the same home, relisted.

    Adverts are blocked by listing type, area, size and room counts (all
    known).  A link needs an earlier advert of the block that was last seen
    before the later one's first day (two adverts listed on the same day are
    concurrent, not a relisting), a first price within ``price_tolerance`` of
    the earlier last price, and title word sets overlapping by at least
    ``min_title_overlap`` (Jaccard).  Of several such adverts the one last
    seen latest is linked, then the one with the smallest listing id.

    Blocks are never expanded into pairs.  Titles that overlap enough share a
    word among the first few of each in one fixed order, and prices that are
    close enough lie in the same or neighbouring bands, so adverts meet only
    on block, word and price band.  Adverts with the same words, price and day
    have the same partners, so they take part in the search as one: a title
    that very many sellers use adds no pairs of its own.
    """
    known = obs.filter(
        F.col("area").isNotNull() & (F.col("area") != "")
        & F.col("size_numeric").isNotNull()
        & F.col("bedrooms_numeric").isNotNull()
        & F.col("bathrooms_numeric").isNotNull()
    )
    latest = keep_first(
        known.select(*ADVERT, *RELIST_KEY[1:], "title", "scrape_date", "record_id"),
        ADVERT,
        [latest_first("scrape_date"), F.col("record_id")],
    ).drop("scrape_date", "record_id")
    # An advert whose attributes changed belongs to the block of its latest look.
    adverts = latest.join(listing_lifetimes(obs), ADVERT)
    words = F.array_sort(F.filter(_title_words(F.col("title")), lambda w: w != ""))
    adverts = checkpointed(adverts.withColumn("_words", words).drop("title"))
    # Long words first: they are rarer.  A set of n words that overlaps another
    # by a share of t has one of its first n - ceil(t * n) + 1 words in common.
    ordered = F.array_sort(F.transform("_words", lambda w: F.struct((-F.length(w)).alias("rank"), w.alias("word"))))
    leading = (F.size("_words") - F.ceil(F.size("_words") * F.lit(min_title_overlap)) + 1).cast("int")
    leading_words = F.slice(ordered, 1, F.greatest(leading, F.lit(1)))["word"]
    width = math.log((1 + price_tolerance) / (1 - price_tolerance))

    def band(price: str) -> F.Column:
        return F.floor(F.ln(F.when(F.col(price) > 0, F.col(price))) / width)

    profile = [*RELIST_KEY, "_words", "first_seen", "first_price"]
    later = adverts.select(*profile).distinct().withColumn("_word", F.explode(leading_words)).withColumn("_band", band("first_price"))
    near = F.array(*[band("last_price") + k for k in (-1, 0, 1)])
    earlier = adverts.groupBy(*RELIST_KEY, "_words", "last_seen", "last_price").agg(F.min("listing_id").alias("listing_id"))
    earlier = earlier.withColumn("_word", F.explode(leading_words)).withColumn("_band", F.explode(near))
    keys = [*RELIST_KEY, "_word", "_band"]
    earlier = earlier.select(
        *keys, *[F.col(c).alias(f"prev_{c}") for c in ("listing_id", "last_seen", "last_price", "_words")]
    )
    pairs = later.join(earlier, keys).filter(F.col("first_seen") > F.col("prev_last_seen"))
    shared = F.size(F.array_intersect("_words", "prev__words"))
    overlap = shared / F.size(F.array_union("_words", "prev__words"))
    change = F.try_divide(F.col("first_price") - F.col("prev_last_price"), F.col("prev_last_price"))
    rated = pairs.select(
        *profile,
        F.col("prev_listing_id").alias("previous_listing_id"),
        F.col("prev_last_seen").alias("previous_last_seen"),
        F.datediff("first_seen", "prev_last_seen").alias("gap_days"),
        F.col("prev_last_price").alias("previous_price"),
        (change * 100).alias("price_change_pct"),
        F.coalesce(overlap, F.lit(0.0)).alias("title_overlap"),
    )
    found = rated.filter(
        (F.abs(F.col("price_change_pct")) <= price_tolerance * 100) & (F.col("title_overlap") >= min_title_overlap)
    )
    best = keep_first(found, profile, [F.col("gap_days"), F.col("previous_listing_id")])
    return adverts.join(best, profile).select(
        "listing_type",
        "listing_id",
        "previous_listing_id",
        "area",
        "size_numeric",
        "bedrooms_numeric",
        "bathrooms_numeric",
        "previous_last_seen",
        "first_seen",
        "gap_days",
        "previous_price",
        F.col("first_price").alias("price"),
        "price_change_pct",
        "title_overlap",
    )


def relisted_homes(adverts: DataFrame, links: DataFrame) -> DataFrame:
    """``home`` of every advert: the id of the first advert in its chain of relistings.

    ``adverts`` has unique adverts, ``links`` the result of
    ``relisted_adverts``.  A link leads to one earlier advert, so chains have no
    loops; each pass doubles the steps that an advert looks back.
    """
    back = links.select(*ADVERT, F.col("previous_listing_id").alias("home"))
    homes = checkpointed(adverts.select(*ADVERT).join(back, ADVERT, "left").withColumn("home", F.coalesce("home", "listing_id")))
    while True:
        further = homes.where("home <> listing_id").select("listing_type", F.col("listing_id").alias("home"), F.col("home").alias("_further"))
        moved = checkpointed(homes.join(further, ["listing_type", "home"], "left"))
        if moved.where("_further IS NOT NULL").isEmpty():
            return homes
        homes = moved.select(*ADVERT, F.coalesce("_further", "home").alias("home"))


def linked_pairs(pairs: DataFrame, homes: DataFrame) -> DataFrame:
    """Whether the two adverts of each labelled pair are taken for the same home.

    Listing ids are compared as numbers.  Adverts without rows are not linked.
    """
    numbered = homes.select(F.col("listing_id").try_cast("long").alias("_id"), F.struct("listing_type", "home").alias("_home"))
    side = lambda x: numbered.select(F.col("_id").alias(f"listing_id_{x}"), F.col("_home").alias(f"_{x}"))
    both = pairs.join(side("a"), "listing_id_a", "left").join(side("b"), "listing_id_b", "left")
    linked = F.coalesce(F.bool_or(F.col("_a") == F.col("_b")), F.lit(False))
    return both.groupBy("pair_id", "same_home").agg(linked.alias("linked"))


def link_accuracy(linked: DataFrame) -> DataFrame:
    """One row: the share of linked pairs that are the same home, and of same homes that are linked."""
    right = F.count_if(F.col("linked") & F.col("same_home"))
    return linked.agg(
        F.try_divide(right, F.count_if("linked")).alias("precision"),
        F.try_divide(right, F.count_if("same_home")).alias("recall"),
    )


def advert_areas(obs: DataFrame) -> DataFrame:
    """Each advert's area at its latest observation, NULL or '' as 'unknown'."""
    latest = keep_first(
        obs.select(*ADVERT, "area", "scrape_date", "record_id"),
        ADVERT,
        [latest_first("scrape_date"), F.col("record_id")],
    )
    return latest.select(*ADVERT, LF.fill_area("area").alias("area"))


def time_on_market(obs: DataFrame) -> DataFrame:
    """Per listing type and area: adverts gone and still listed, and how long
    the gone ones stayed.

    An advert has ended when it was last seen before the last observation
    day of its listing type.  Days on market count both ends (first to last
    day seen).  The advert's area is the one at its latest observation.
    """
    life = listing_lifetimes(obs).join(advert_areas(obs), ADVERT)
    # One row per listing type.
    last_day = obs.groupBy("listing_type").agg(F.max("scrape_date").alias("_last_day"))
    rows = life.join(F.broadcast(last_day), "listing_type")
    ended = F.col("last_seen") < F.col("_last_day")
    days = F.datediff("last_seen", "first_seen") + 1
    return rows.groupBy("listing_type", "area").agg(
        F.count_if(ended).alias("ended_adverts"),
        F.count_if(~ended).alias("active_adverts"),
        F.avg(F.when(ended, days)).alias("avg_days_on_market"),
        F.max(F.when(ended, days)).alias("max_days_on_market"),
    )


def time_on_market_quantiles(current: DataFrame, last_days: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of days on market, per listing type and area.

    ``current`` has one row per advert (see ``merge_current``), ``last_days`` the
    latest ``last_day`` of each listing type; an advert seen then is still
    listed.  Adverts are counted per number of days first, and exact
    quantiles are read off those counts, so no group of adverts is sorted.
    """
    keys = ["listing_type", "area"]
    # One row per listing type.
    rows = current.withColumn("area", LF.fill_area("area")).join(F.broadcast(last_days), "listing_type")
    days = F.when(F.col("scrape_date") < F.col("last_day"), F.datediff("scrape_date", "first_seen").cast("long") + 1)
    counts = checkpointed(rows.groupBy(*keys, days.alias("days")).agg(F.count(F.lit(1)).alias("adverts")))
    ended = F.col("days").isNotNull()
    totals = counts.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(ended, F.col("adverts"))), F.lit(0)).alias("ended"),
        F.coalesce(F.sum(F.when(~ended, F.col("adverts"))), F.lit(0)).alias("still_listed"),
        F.try_divide(F.sum(F.col("days") * F.col("adverts")), F.sum(F.when(ended, F.col("adverts")))).alias("mean_days"),
    )
    ranked = quantiles_from_counts(counts.filter(ended), keys, "days", "adverts", {"median_days": "0.5", "p90_days": "0.9"})
    return totals.join(ranked, keys, "left")


def price_cut_share(obs: DataFrame) -> DataFrame:
    """Per area and week (Monday start): sale adverts seen that week, those
    with a price cut that week, and the cut share.

    A cut is a price_changes row with a negative change; the advert's area
    is the one at its latest observation.
    """
    sale = obs.filter(F.col("listing_type") == "sale")
    week = F.date_trunc("week", F.col("scrape_date")).cast("date")
    seen = sale.select(*ADVERT, week.alias("week_start")).distinct()
    cuts = (
        price_changes(sale)
        .filter(F.col("change_pct") < 0)
        .select(*ADVERT, week.alias("week_start"))
        .distinct()
        .withColumn("_cut", F.lit(True))
    )
    weekly = seen.join(cuts, [*ADVERT, "week_start"], "left").join(advert_areas(sale), ADVERT)
    return weekly.groupBy("area", "week_start").agg(
        F.count(F.lit(1)).alias("active_adverts"),
        F.count_if(F.col("_cut")).alias("cut_adverts"),
        (F.count_if(F.col("_cut")) / F.count(F.lit(1))).alias("cut_share"),
    )
