"""Script-based language tag of a listing title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letters_of(text: Column | str) -> Column:
    """The text's Unicode letters, everything else removed."""
    return F.regexp_replace(_col(text), r"\P{L}", "")


def letter_count(text: Column | str) -> Column:
    """Number of Unicode letters in the text."""
    return F.length(letters_of(text))


def language_from_letters(letters: Column | str) -> Column:
    """'ar' when Arabic-script letters are more than half, 'en' otherwise,
    NULL without letters; takes the output of ``letters_of``."""
    c = _col(letters)
    arabic = F.length(F.regexp_replace(c, r"\P{IsArabic}", ""))
    return F.when(F.length(c) > 0, F.when(arabic * 2 > F.length(c), "ar").otherwise("en"))


def title_language_rule(title: Column | str) -> Column:
    """'ar' when Arabic letters are more than half of the letters, else 'en'.

    NULL for a NULL title or one without letters.  Digits, punctuation,
    white space and case play no part, so Arabic written in Latin letters is
    'en' under this rule.
    """
    return language_from_letters(letters_of(title))
