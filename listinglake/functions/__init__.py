"""Column expressions: every function takes and returns a ``Column``.

All of them are built from Spark SQL built-ins, so they run inside
whole-stage code generation and never fail under ANSI mode (they use
``try_cast`` / ``try_divide`` and guard regular expressions instead).
"""

from listinglake.functions.parsing import (
    cast_price_strict,
    parse_price_lenient,
    parse_rooms,
    parse_size,
    size_bin,
    utc_date,
)
from listinglake.functions.location import (
    UNKNOWN_AREA,
    area_of,
    city_and_slug,
    compound_raw,
    fill_area,
    is_compound,
    listing_id,
    location_detail_of,
    location_slug,
)
from listinglake.functions.language import title_language_rule

__all__ = [
    "UNKNOWN_AREA",
    "area_of",
    "cast_price_strict",
    "city_and_slug",
    "compound_raw",
    "fill_area",
    "is_compound",
    "listing_id",
    "location_detail_of",
    "location_slug",
    "parse_price_lenient",
    "parse_rooms",
    "parse_size",
    "size_bin",
    "title_language_rule",
    "utc_date",
]
