"""Identifier rule: numeric keys lose leading zeros and a zero fraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key of digits, optionally followed by a point and zeros, as a spreadsheet
# or a float-typed reader writes it ('007', '7.0').
_NUMERIC_KEY = r"^0*([0-9]+)(?:\.0+)?$"


def normalize_identifier(col: Column) -> Column:
    """'007' and '7.0' give '7', '000' gives '0'; other text is left as it is.

    Apply after the text rule, so the value is already trimmed.
    """
    # Only a leading zero or a point can change; other keys skip the regex.
    maybe = col.startswith("0") | col.contains(".")
    return F.when(maybe, F.regexp_replace(col, _NUMERIC_KEY, "$1")).otherwise(col)
