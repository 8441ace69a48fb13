"""Column expressions: the cleaning rules and exact rounding, all JVM-side."""

from tillroll.functions.dates import parse_date_format, parse_day_first_date, utc_date
from tillroll.functions.identifiers import normalize_identifier
from tillroll.functions.numbers import (
    parse_integral,
    parse_money,
    parse_number,
    round_half_away,
    rounded_ratio,
)
from tillroll.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    clean_text,
    email_local_part,
    null_missing_token,
    strip_text,
)

__all__ = [
    "MISSING_TOKENS", "WHITESPACE", "clean_text", "email_local_part",
    "normalize_identifier", "null_missing_token", "strip_text", "parse_date_format",
    "parse_day_first_date", "parse_integral",
    "parse_money", "parse_number", "round_half_away", "rounded_ratio", "utc_date",
]
