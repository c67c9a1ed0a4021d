"""Location and identity fields read from a listing URL.

A listing URL looks like
``https://host/en/listing/<id>-for-<type>-cairo-<area tokens>-<detail>/``.
The area is a token rule (the first three hyphen tokens after the city
marker), not a gazetteer lookup, so it is cheap and deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_AREA = "unknown"
AREA_TOKENS = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_slug(url: Column | str, city: str = "cairo") -> Column:
    """Text after the first '<city>-' that has a '/' later, up to the last '/'.

    '' when there is no such match (no trailing slash, other city, other
    case); NULL for a NULL url.
    """
    return F.regexp_extract(_col(url), f"{city}-(.*)/", 1)


def city_and_slug(url: Column | str, cities: Sequence[str]) -> tuple[Column, Column]:
    """The city whose '<city>-' comes first in a URL, in lower case, and the text after it up to the last '/'.

    Case is ignored and a '/' must follow.  Where two names start at the same
    place the longer one wins, as it is tried first.  Both are '' without a match.
    """
    names = sorted({c.lower() for c in cities if c}, key=lambda c: (-len(c), c))
    if not names:
        return F.lit(""), F.lit("")
    pattern = "(?iu)(" + "|".join(rf"\Q{name}\E" for name in names) + ")-(.*)/"
    found = lambda group: F.coalesce(F.regexp_extract(_col(url), pattern, group), F.lit(""))
    return F.lower(found(1)), found(2)


def area_of(slug: Column | str, n: int = AREA_TOKENS) -> Column:
    """The first ``n`` hyphen tokens of the slug (the whole slug if shorter)."""
    return F.substring_index(_col(slug), "-", n)


def location_detail_of(slug: Column | str, n: int = AREA_TOKENS) -> Column:
    """Tokens after the ``n``-th joined by '-'; NULL when there are none."""
    c = _col(slug)
    after = F.length(area_of(c, n)) + 2
    return F.when(F.length(c) >= after - 1, F.substr(c, after))


def listing_id(url: Column | str) -> Column:
    """The site's advert id: digits between the first 'listing/<digits>-'.

    Kept as a string (leading zeros survive); '' without the pattern, NULL
    for a NULL url.
    """
    return F.regexp_extract(_col(url), r"listing/([0-9]+)-", 1)


def fill_area(area: Column | str, label: str = UNKNOWN_AREA) -> Column:
    """Replace a NULL or empty area by a label, keeping other values as they are."""
    c = _col(area)
    return F.when(c.isNull() | (c == ""), F.lit(label)).otherwise(c)


def is_compound(detail: Column | str) -> Column:
    """1 when the location detail mentions 'compound' (case-sensitive), else 0."""
    return F.when(_col(detail).contains("compound"), 1).otherwise(0)


def compound_raw(detail: Column | str) -> Column:
    """Compound name: text after the first 'compound-' or 'compounds-'.

    NULL when the detail has no such marker followed by at least one
    character.
    """
    name = F.regexp_extract(_col(detail), r"compounds?-(.+)$", 1)
    return F.when(name != "", name)
