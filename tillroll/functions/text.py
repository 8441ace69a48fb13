"""Text rule: trim white space, then turn missing-value spellings into null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes: ASCII and Unicode spaces,
# tabs, line and paragraph breaks and the four information separators.
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

# Spellings of a missing value, compared case-sensitively after trimming: the
# empty string and the tokens a CSV reader treats as missing by default.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


_WHITESPACE_CHARS = list(WHITESPACE)


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space of any kind.

    Most values have none, so the trim only runs when the first or last
    character is white space; a one-character set lookup is much cheaper than
    trimming with a character set. No white space lies between '!' and '~', so
    a comparison spares most values the lookup as well.
    """
    first, last = F.substring(col, 1, 1), F.substring(col, -1, 1)
    edge = (~col.between("!", "~") & first.isin(_WHITESPACE_CHARS)) | (~last.between("!", "~") & last.isin(_WHITESPACE_CHARS))
    return F.when(edge, F.btrim(col, F.lit(WHITESPACE))).otherwise(col)


def null_missing_token(col: Column, missing: list[str] | None = None) -> Column:
    """Null out a (trimmed) value spelled as missing; ``missing`` overrides the list."""
    tokens = MISSING_TOKENS if missing is None else missing
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)


def clean_text(col: Column, missing: list[str] | None = None) -> Column:
    """Trim, then null out a value spelled as missing (``missing`` overrides the list)."""
    return null_missing_token(strip_text(col), missing)


def email_local_part(email: Column) -> Column:
    """Text before the first '@'; the whole value without '@'; '' for '@x'."""
    return F.substring_index(email, "@", 1)
