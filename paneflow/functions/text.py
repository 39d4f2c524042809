"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping fields: space, tab, line
# feed, carriage return, vertical tab and form feed.  Plain ``trim`` only
# removes spaces, which would leave the CR of a CRLF line in place.
WHITESPACE = " \t\n\r\x0b\x0c"

# Punctuation the food-order cleanser deletes from every field.
FOOD_ORDER_REMOVED_CHARS = "?%&"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, CR and LF included."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def rstrip_ws(c: Column | str) -> Column:
    """Remove trailing white space, CR and LF included."""
    return F.rtrim(_col(c), F.lit(WHITESPACE))


def remove_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def words(c: Column | str) -> Column:
    """Array of words: lower-case the text, then every maximal run of the
    letters a-z is a word.  Digits, apostrophes, accented and non-Latin
    letters all separate words.  Null text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(c)), F.lit("([a-z]+)"), 1),
        F.array().cast("array<string>"),
    )


def is_integer_text(c: Column | str) -> Column:
    """True when the text, trimmed, is an optionally signed decimal integer."""
    return F.coalesce(strip_ws(c).rlike(r"^[+-]?[0-9]+$"), F.lit(False))
