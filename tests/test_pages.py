"""The HTML pass: a hand-made page, a render-and-extract round trip, and the
page-level jobs compared with a plain-Python parse of the stored pages.
"""

from __future__ import annotations

import datetime as dt
import html as html_lib

import pandas as pd
import pytest
from listinglake.operators import crawl
from listinglake.sources.schemas import RESULT_PAGES, SEARCH_TARGETS

BASE = "https://listings.example"

# A page made up for the test, shaped like a stored results page.
SAMPLE_PAGE = """<p class="results-total">1,234 results</p>
<article class="listing-card featured">
  <a name="top"></a>
  <a href="/en/listing/102-for-sale-cairo-maadi/"><h2 title="Flat &amp; garden">Flat</h2></a>
  <data value="1500000">1,500,000 EGP</data>
  <ul>
    <li><i class="icon size-icon"></i><span> 150 <b>m²</b></span></li>
    <li><i class="bedroom-icon"></i><span>3</span></li>
    <li><i class="bathroom-icon"></i></li>
  </ul>
</article>
<article class="listing-card"></article>
<article class="advert"><data value="1"></data></article>"""


def _card(row) -> str:
    parts = ['<article class="listing-card">']
    if row["url"] is not None:
        parts.append(f'<a href="{html_lib.escape(row["url"])}">')
    if row["title"] is not None:
        parts.append(f'<h2 title="{html_lib.escape(row["title"])}">t</h2>')
    if row["url"] is not None:
        parts.append("</a>")
    if row["price"] is not None:
        parts.append(f'<data value="{html_lib.escape(row["price"])}">p</data>')
    parts.append("<ul>")
    for name, icon in (("size", "icon size-icon"), ("bedrooms", "bedroom-icon"), ("bathrooms", "bathroom-icon")):
        if row[name] is not None:
            parts.append(f'<li><i class="{icon}"></i><span>{html_lib.escape(row[name])}</span></li>')
    parts.append("</ul></article>")
    return "".join(parts)


def test_render_and_extract_round_trip(spark):
    # Listing rows made up for the test, with odd values on purpose.
    rows = [
        {"price": "2350000", "title": "Flat & \"garden\" <view>", "size": "150m²", "bedrooms": "3",
         "bathrooms": "2", "url": "/en/listing/1-for-sale-cairo-a-b-c/"},
        {"price": None, "title": None, "size": None, "bedrooms": None, "bathrooms": None, "url": None},
        {"price": "EGP 9", "title": "شقة مميزة", "size": "١٥٠م²", "bedrooms": "Studio", "bathrooms": "",
         "url": "https://listings.example/en/listing/2-for-sale-cairo-x/?ref=featured"},
        {"price": "Ask", "title": "x" * 2000, "size": "0m²", "bedrooms": "3+", "bathrooms": "3.5",
         "url": "en/listing/3-for-rent-cairo-y/"},
    ] * 13
    pages = []
    for page_no, start in enumerate(range(0, len(rows), 20), start=1):
        body = "".join(_card(r) for r in rows[start : start + 20])
        html = f'<p class="results-total">{len(rows)} results</p><article class="advert"></article>{body}'
        pages.append((page_no, 1, "sale", dt.date(2026, 3, 1), page_no, "u", 200, None, html))
    pages.append((99, 1, "sale", dt.date(2026, 3, 1), 9, "u", 404, None, pages[0][-1]))
    pages_df = spark.createDataFrame(pages, RESULT_PAGES)
    targets = spark.createDataFrame(
        [(1, "sale", "apartment", "cairo", BASE, "/en/for-sale/", 20, 30, 2.0)], SEARCH_TARGETS
    )
    got = crawl.extract_listings(pages_df, targets).orderBy("page_id", "card_pos").collect()
    assert len(got) == len(rows)
    from urllib.parse import urljoin

    for out, row in zip(got, rows):
        for name in ("price", "title", "size", "bedrooms", "bathrooms"):
            assert out[name] == row[name], name
        assert out["url"] == (None if row["url"] is None else urljoin(BASE, row["url"]))


def test_page_counts_from_count_paragraphs(spark):
    # Pages made up for the test: Arabic-Indic digits, no paragraph, a zero count.
    htmls = [
        '<p class="results-total">١٢٣ results</p>',
        '<p class="results-total">12,345 results</p>',
        "<p>no count here</p>",
        '<p class="results-total">0 results</p>',
        '<p class="results-total">many results</p>',
    ]
    pages = [(i + 1, 1, "sale", dt.date(2026, 3, 1), 0, "u", 200, None, h) for i, h in enumerate(htmls)]
    pages.append((9, 1, "sale", dt.date(2026, 3, 1), 0, "u", 500, None, htmls[0]))
    pages_df = spark.createDataFrame(pages, RESULT_PAGES)
    targets = spark.createDataFrame(
        [(1, "sale", "apartment", "cairo", BASE, "/en/for-sale/", 20, None, 2.0)], SEARCH_TARGETS
    )
    got = {r["page_id"]: (r["total_results"], r["page_count"]) for r in crawl.page_counts(pages_df, targets).collect()}
    assert got == {1: (123, 7), 2: (12345, 618), 3: (None, None), 4: (0, 0), 5: (None, None)}
    manifest = crawl.crawl_manifest(pages_df, targets).collect()
    # A NULL page cap means 30 pages; failed, empty and count-less pages plan nothing.
    assert sorted({r["landing_page_id"] for r in manifest}) == [1, 2]
    assert sum(1 for r in manifest if r["landing_page_id"] == 1) == 7
    assert sum(1 for r in manifest if r["landing_page_id"] == 2) == 30
    assert {r["page_url"] for r in manifest if r["landing_page_id"] == 1 and r["page_num"] == 3} == {
        BASE + "/en/for-sale/?page=3"
    }
