"""Reference SQL building blocks, written for DuckDB over the source tables.

The plans use them to state, in plain SQL, what a job returns; tests run
that SQL in DuckDB over the same Parquet files and compare it with the Spark
result.  Each fragment is the SQL twin of one Column function.
"""

# ASCII-digit size, glued digit runs, NULL when nothing or out of int range.
SIZE_NUMERIC = (
    "CASE WHEN regexp_replace({c}, '[^0-9]', '', 'g') <> '' "
    "THEN TRY_CAST(regexp_replace({c}, '[^0-9]', '', 'g') AS INTEGER) END"
)

# Integer part of an optionally signed plain decimal number.
ROOMS_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"
ROOMS_NUMERIC = (
    "CASE WHEN regexp_matches({c}, '" + ROOMS_PATTERN + "') "
    "THEN TRY_CAST(regexp_extract({c}, '" + ROOMS_PATTERN + "', 1) AS INTEGER) END"
)

# Digits and dots of the price, read as double.
PRICE_LENIENT = (
    "CASE WHEN regexp_replace({c}, '[^0-9.]', '', 'g') <> '' "
    "THEN TRY_CAST(regexp_replace({c}, '[^0-9.]', '', 'g') AS DOUBLE) END"
)

# Plain number literal after trimming white space.
PRICE_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
PRICE_STRICT = (
    "CASE WHEN regexp_matches({c}, '" + PRICE_PATTERN + "') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

SLUG = "regexp_extract({c}, 'cairo-(.*)/', 1)"
AREA = "array_to_string(list_slice(string_split({c}, '-'), 1, 3), '-')"
DETAIL = (
    "CASE WHEN len(string_split({c}, '-')) > 3 THEN "
    "array_to_string(list_slice(string_split({c}, '-'), 4, len(string_split({c}, '-'))), '-') END"
)
LISTING_ID = "regexp_extract({c}, 'listing/([0-9]+)-', 1)"
FILL_AREA = "CASE WHEN {c} IS NULL OR {c} = '' THEN 'unknown' ELSE {c} END"
SIZE_BIN = (
    "CASE WHEN {c} < 100 THEN 'small' WHEN {c} < 150 THEN 'medium' "
    "WHEN {c} < 200 THEN 'large' WHEN {c} < 300 THEN 'xlarge' ELSE 'huge' END"
)
IS_COMPOUND = "CASE WHEN contains({c}, 'compound') THEN 1 ELSE 0 END"
COMPOUND_RAW = "NULLIF(regexp_extract({c}, 'compounds?-(.+)$', 1), '')"

_LETTERS = "regexp_replace({c}, '\\P{{L}}', '', 'g')"
TITLE_LANGUAGE = (
    "CASE WHEN length(" + _LETTERS + ") > 0 THEN CASE WHEN "
    "2 * length(regexp_replace(" + _LETTERS + ", '\\P{{Arabic}}', '', 'g')) > length(" + _LETTERS + ") "
    "THEN 'ar' ELSE 'en' END END"
)


def fn(template: str, column: str) -> str:
    """Instantiate a fragment for one column expression."""
    return template.format(c=column)


# Silver: same-day repeats removed (smallest record_id kept), fields parsed.
SILVER_CTE = (
    "dedup AS (SELECT * FROM bronze_listings QUALIFY row_number() OVER ("
    "PARTITION BY listing_type, scrape_date, url, price ORDER BY record_id) = 1), "
    "sluged AS (SELECT *, " + fn(SLUG, "url") + " AS _slug FROM dedup), "
    "silver AS (SELECT record_id, listing_type, scrape_date, price, title, size, bedrooms, "
    "bathrooms, url, "
    + fn(SIZE_NUMERIC, "size") + " AS size_numeric, "
    + fn(ROOMS_NUMERIC, "bedrooms") + " AS bedrooms_numeric, "
    + fn(ROOMS_NUMERIC, "bathrooms") + " AS bathrooms_numeric, "
    + fn(AREA, "_slug") + " AS area, "
    + fn(DETAIL, "_slug") + " AS location_detail, "
    + fn(TITLE_LANGUAGE, "title") + " AS title_language FROM sluged)"
)

# Gold market over all sale snapshots, area filled.
GOLD_MARKET_CTE = (
    "gold_market AS (SELECT " + fn(FILL_AREA, "area") + " AS area, "
    "count(*) AS listing_count, "
    "avg(" + fn(PRICE_STRICT, "price") + ") AS avg_price, "
    "avg(CASE WHEN size_numeric <> 0 THEN " + fn(PRICE_STRICT, "price")
    + " / size_numeric END) AS avg_price_per_m2 "
    "FROM silver WHERE listing_type = 'sale' GROUP BY 1)"
)

RENT_OVERVIEW_CTE = (
    "rent_gold AS (SELECT area, count(*) AS rent_listing_count, "
    "avg(" + fn(PRICE_STRICT, "price") + ") AS avg_monthly_rent "
    "FROM silver WHERE listing_type = 'rent' GROUP BY area)"
)

RENTAL_YIELD_CTE = (
    "rental_yield AS (SELECT m.area, m.listing_count, m.avg_price, m.avg_price_per_m2, "
    "r.rent_listing_count, r.avg_monthly_rent, "
    "r.avg_monthly_rent * 12 / NULLIF(m.avg_price, 0) * 100 AS rental_yield_percent "
    "FROM gold_market m JOIN rent_gold r ON m.area = r.area)"
)

GOLD_CTES = SILVER_CTE + ", " + GOLD_MARKET_CTE + ", " + RENT_OVERVIEW_CTE + ", " + RENTAL_YIELD_CTE

# Model rows: priced sale rows, area filled, rooms imputed by size-bin means,
# compound category, then one row per (listing_id, price).
FEATURES_CTE = (
    SILVER_CTE + ", "
    "priced AS (SELECT *, " + fn(PRICE_LENIENT, "price") + " AS price_lenient FROM silver "
    "WHERE listing_type = 'sale'), "
    "valid AS (SELECT * EXCLUDE (price, area, bedrooms, bathrooms), price_lenient AS price, "
    + fn(FILL_AREA, "area") + " AS area, " + fn(SIZE_BIN, "size_numeric") + " AS size_bin, "
    + fn(IS_COMPOUND, "location_detail") + " AS is_compound, "
    + fn(COMPOUND_RAW, "location_detail") + " AS compound_raw, "
    + fn(LISTING_ID, "url") + " AS listing_id "
    "FROM priced WHERE price_lenient > 200000), "
    "bin_means AS (SELECT size_bin, avg(bedrooms_numeric) AS avg_bedrooms_for_bin, "
    "avg(bathrooms_numeric) AS avg_bathrooms_for_bin FROM valid GROUP BY size_bin), "
    "compound_counts AS (SELECT compound_raw, count(*) AS rows FROM valid GROUP BY compound_raw), "
    "imputed AS (SELECT v.*, "
    "coalesce(CAST(v.bedrooms_numeric AS DOUBLE), round(b.avg_bedrooms_for_bin)) AS bedrooms, "
    "coalesce(CAST(v.bathrooms_numeric AS DOUBLE), round(b.avg_bathrooms_for_bin)) AS bathrooms, "
    "v.bedrooms_numeric IS NULL AS bedrooms_is_predicted, "
    "v.bathrooms_numeric IS NULL AS bathrooms_is_predicted, "
    "CASE WHEN v.compound_raw IS NULL THEN 'no_compound' WHEN c.rows >= 10 THEN v.compound_raw "
    "ELSE 'other_compound' END AS compound_final "
    "FROM valid v JOIN bin_means b ON v.size_bin = b.size_bin "
    "LEFT JOIN compound_counts c ON v.compound_raw = c.compound_raw), "
    "features AS (SELECT listing_id, price, record_id, scrape_date, url, area, size_numeric, "
    "bedrooms, bathrooms, bedrooms_is_predicted, bathrooms_is_predicted, size_bin, is_compound, "
    "compound_raw, compound_final FROM imputed QUALIFY row_number() OVER ("
    "PARTITION BY listing_id, price ORDER BY scrape_date DESC, record_id) = 1)"
)

# Stand-in valuation: size times the area's gold mean price per m².
SCORED_CTE = (
    FEATURES_CTE + ", " + GOLD_MARKET_CTE + ", "
    "predicted AS (SELECT f.listing_id, f.price, f.url, f.area, "
    "f.size_numeric * g.avg_price_per_m2 AS prediction FROM features f "
    "LEFT JOIN gold_market g ON f.area = g.area WHERE f.size_numeric > 0), "
    "scored AS (SELECT *, CASE WHEN prediction <> 0 THEN "
    "round((price - prediction) / prediction * 100, 2) + 0.0 END AS fair_value_score FROM predicted)"
)

# Observations of adverts that have an id, and their daily (lowest) price.
DAILY_PRICES_CTE = (
    SILVER_CTE + ", "
    "obs AS (SELECT listing_type, " + fn(LISTING_ID, "url") + " AS listing_id, scrape_date, "
    "record_id, " + fn(PRICE_LENIENT, "price") + " AS price_lenient FROM silver), "
    "observations AS (SELECT * FROM obs WHERE listing_id IS NOT NULL AND listing_id <> ''), "
    "daily AS (SELECT listing_type, listing_id, scrape_date, min(price_lenient) AS daily_price, "
    "count(*) AS n FROM observations GROUP BY ALL)"
)
