"""Parsing of the raw strings scraped from listing cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size bins used by imputation and reports: upper bounds (exclusive) and labels.
# A size at or above the last bound, or a missing size, is 'huge'.
SIZE_BIN_EDGES = (100, 150, 200, 300)
SIZE_BIN_LABELS = ("small", "medium", "large", "xlarge", "huge")

_DECIMAL_ROOMS = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"
_DECIMAL_LITERAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_size(size: Column | str) -> Column:
    """Square metres: drop every character but ASCII 0-9 and read an int.

    Digit runs are glued ('120.5 m²' -> 1205, '150 m2' -> 1502).  NULL when no
    ASCII digit remains or the value is outside the int range.
    """
    return F.regexp_replace(_col(size), r"[^0-9]+", "").try_cast("int")


def parse_rooms(rooms: Column | str) -> Column:
    """Room count: the integer part of a plain decimal number, else NULL.

    '3' -> 3, '3.5' -> 3, '-1' -> -1; '3+', 'Studio' and '' -> NULL.
    """
    return F.regexp_extract(_col(rooms), _DECIMAL_ROOMS, 1).try_cast("int")


def parse_price_lenient(price: Column | str) -> Column:
    """Valuation price: keep ASCII digits and dots, read as double.

    '1,500,000' -> 1500000.0, 'EGP 900000' -> 900000.0, '-500' -> 500.0,
    '1.2.3' -> NULL.
    """
    return F.regexp_replace(_col(price), r"[^0-9.]+", "").try_cast("double")


def cast_price_strict(price: Column | str) -> Column:
    """Gold price: a double only when the trimmed text is a plain number literal.

    '1500000' and '1500000.0' -> 1500000.0; '1,500,000', 'EGP 900000', 'Ask',
    '-' and '' -> NULL.
    """
    c = _col(price)
    return F.when(
        c.rlike(_DECIMAL_LITERAL),
        F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("double"),
    )


def size_bin(size_numeric: Column | str) -> Column:
    """Fixed size bins; a NULL size counts as 'huge'."""
    c = _col(size_numeric)
    expr = None
    for edge, label in zip(SIZE_BIN_EDGES, SIZE_BIN_LABELS):
        expr = F.when(c < edge, label) if expr is None else expr.when(c < edge, label)
    return expr.otherwise(SIZE_BIN_LABELS[-1])


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
