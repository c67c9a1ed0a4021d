"""Fields of stored pages by layouts that are data, not code.

A layout says which element starts a card and where each field stands in it:

    {"listing": {"card": ["article", "listing-card"],
                 "fields": {"title": ["h2", "title"], "headline": ["h2"]}}}

``card`` is an element and one of its class tokens.  A field is an element and,
optionally, an attribute of it; without one its text is taken.  Layouts can
come from a JSON file or a table, so a changed page needs no new code.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from listinglake.operators.partitioning import spread_for_cpu_work
from listinglake.sources.pages import PAGES_PER_SLICE, ElementReader, Open

LISTING_PAGES = {
    "listing": {
        "card": ["article", "listing-card"],
        "fields": {"title": ["h2", "title"], "headline": ["h2"], "price": ["data", "value"], "first_item": ["li"]},
    },
    "sponsored": {"card": ["article", "advert"], "fields": {"label": ["a"], "link": ["a", "href"]}},
}


class Card:
    """A card of one layout and what its fields were found to be."""

    def __init__(self, layout: str, position: int, wanted: Mapping[str, list[tuple[str, str | None]]]):
        self.layout, self.position, self.wanted = layout, position, wanted
        self.found: dict[str, str | list[str] | None] = {}  # an attribute, or pieces of text


class LayoutReader(ElementReader):
    """Collects the cards of several layouts in one pass over a page."""

    def __init__(self, layouts: Mapping[str, dict]):
        super().__init__()
        self.layouts = []
        for name, layout in layouts.items():
            wanted: dict[str, list] = {}
            for field, (element, *attribute) in layout["fields"].items():
                wanted.setdefault(element, []).append((field, attribute[0] if attribute else None))
            self.layouts.append((name, *layout["card"], wanted))
        self.cards: list[Card] = []
        self.around: list[tuple[Open, Card]] = []  # open elements that are cards
        self.counts = dict.fromkeys(layouts, 0)

    def start_element(self, tag: str, values: dict[str, str]) -> Open:
        element = Open(tag)
        still_open = set(map(id, self.open))
        self.around = [(e, card) for e, card in self.around if id(e) in still_open]
        for _, card in self.around:
            for field, attribute in card.wanted.get(tag, ()):
                if field in card.found:
                    continue  # the first such element decides, whether or not it has the attribute
                if attribute is None:
                    element.text = [] if element.text is None else element.text
                    card.found[field] = element.text
                else:
                    card.found[field] = values.get(attribute)
        for name, card_tag, token, wanted in self.layouts:
            if tag == card_tag and token in values.get("class", "").split():
                self.counts[name] += 1
                card = Card(name, self.counts[name], wanted)
                self.cards.append(card)
                self.around.append((element, card))
        return element


def page_fields(html: str, layouts: Mapping[str, dict]) -> Iterator[tuple[str, int, str, str | None]]:
    """``layout, card_pos, field, value`` of every card and field on one page."""
    page = LayoutReader(layouts)
    page.feed(html)
    page.close()
    for card in page.cards:
        for field in layouts[card.layout]["fields"]:
            value = card.found.get(field)
            yield card.layout, card.position, field, "".join(t.strip() for t in value) if isinstance(value, list) else value


def _field_batches(layouts: dict, keep: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["layout", "card_pos", "field", "value"]
    types = [pa.string(), pa.int32(), pa.string(), pa.string()]
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_PER_SLICE):
            batch = whole.slice(start, PAGES_PER_SLICE)
            rows = [(i, *row) for i, html in enumerate(batch.column("html").to_pylist()) if html for row in page_fields(html, layouts)]
            page, *columns = zip(*rows) if rows else [()] * 5
            kept = [batch.column(c).take(pa.array(page, pa.int64())) for c in keep]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, t) for c, t in zip(columns, types))], [*keep, *names])


# Executors may not have this package installed; ship the parser by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_fields(pages: DataFrame, layouts: Mapping[str, dict], keep: list[str], source: DataFrame | None = None) -> DataFrame:
    """One row per card and field of every page: ``keep``, ``layout``, ``card_pos``, ``field`` and ``value``.

    ``card_pos`` counts a layout's cards on the page from 1.  An attribute is
    taken as it stands; text is joined from its pieces, each without white
    space around it.  ``value`` is NULL where the card has no such element or
    the element no such attribute.  Layouts don't influence each other.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*keep).schema)
    rows = spread_for_cpu_work(pages.select(*keep, "html"), source=source or pages)
    return rows.mapInArrow(partial(_field_batches, dict(layouts), keep), f"{schema}, layout string, card_pos int, field string, value string")
