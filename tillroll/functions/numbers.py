"""Numeric conversion of extract text, and exact rounding half away from zero.

Only a plain decimal numeral (optional sign, digits, optional point and
digits) is a number. A direct cast would also accept 'NaN', 'inf' or '4d',
so every conversion is guarded by that pattern.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_INTEGRAL = r"^[+-]?[0-9]+(\.0+)?$"


def parse_money(col: Column, scale: int = 2, missing_as_zero: bool = True) -> Column:
    """Numeral → decimal(18, scale), rounded half away from zero; junk → null.

    Rounding half away from zero at ``scale`` digits depends only on the digit
    after them, so the fraction is cut to ``scale + 1`` digits before the
    cast, which then rounds once (0.0049 → 0.004 → 0.00). One anchored pattern both checks the numeral and
    cuts it; a non-numeral extracts as '' and casts to null. A missing value
    becomes 0 unless ``missing_as_zero`` is false.
    """
    head = F.regexp_extract(col, rf"^([+-]?[0-9]+(?:\.[0-9]{{1,{scale + 1}}})?)[0-9]*$", 1)
    parsed = head.try_cast(f"decimal(18,{scale})")
    if not missing_as_zero:
        return parsed
    return F.when(col.isNull(), F.lit(0).cast(f"decimal(18,{scale})")).otherwise(parsed)


def parse_integral(col: Column, missing_as_zero: bool = True) -> Column:
    """Numeral with an integral value ('2', '2.0', '-1') → int; '2.5' or junk → null."""
    parsed = F.regexp_extract(col, r"^([+-]?[0-9]+)(?:\.0+)?$", 1).try_cast("int")
    if not missing_as_zero:
        return parsed
    return F.when(col.isNull(), F.lit(0)).otherwise(parsed)


def parse_number(col: Column) -> Column:
    """Numeral → double ('4.5' → 4.5, '9' → 9.0); null and junk → null, never 0."""
    return F.when(col.rlike(NUMERAL), col.try_cast("double"))


def round_half_away(col: Column, digits: int = 2) -> Column:
    """Round an exact decimal half away from zero (Spark's HALF_UP on decimals)."""
    return F.round(col, digits)


def _millionths(col: Column) -> Column:
    """An exact integral or decimal value (at most 6 decimals) as whole millionths."""
    return (col.cast("decimal(38,6)") * F.lit(1_000_000)).cast("decimal(38,0)")


def rounded_ratio(num: Column, den: Column, factor: int = 1, digits: int = 2) -> Column:
    """round(factor * num / den, digits), half away from zero, computed exactly.

    Decimal division in Spark (and double division elsewhere) keeps a limited
    number of places, so rounding its result can round twice: 50.00 / 10001
    must give 0.00, yet a quotient cut to six places rounds to 0.01. Here the
    operands become whole millionths and the rounded quotient is formed in
    integers as floor((2|n|·f·10^d + |d|) / (2|d|)) with the sign restored.
    Null when either side is null or the denominator is 0.
    """
    n = _millionths(num)
    d = _millionths(den)
    top = F.abs(n) * F.lit(2 * factor * 10 ** digits) + F.abs(d)
    # never 0, so no branch can divide by zero; a zero denominator gives null below
    bottom = F.greatest(F.abs(d) * F.lit(2), F.lit(1).cast("decimal(38,0)"))
    whole = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    unit = F.lit(Decimal(1).scaleb(-digits))
    result = (signed * unit).cast(f"decimal(38,{digits})")
    return F.when(d != 0, result)


def mean_rating(rating: Column) -> Column:
    """Mean of decimal numerals, rounded to two places half away from zero; null without any.

    Ratings are exact decimals as long as all of a group stay below 10^12. With a larger one among them the mean
    is taken in floating point, and is null where it has no place in decimal(38,2).
    """
    small = F.when(F.abs(rating.cast("double")) < 1e12, rating.try_cast("decimal(38,6)"))
    exact = rounded_ratio(F.sum(small), F.count(rating))
    rough = F.round(F.avg(rating.cast("double")), 2).try_cast("decimal(38,2)")
    return F.when(F.count(small) == F.count(rating), exact).otherwise(rough)


def rounded_ratio_sql(num: str, den: str, factor: int = 1) -> str:
    """DuckDB SQL for round(factor * num / den, 2), half away from zero, in exact integers."""
    n = f"CAST(CAST({num} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    d = f"CAST(CAST({den} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    q = f"((abs({n}) * {2 * factor * 100} + abs({d})) // (2 * abs({d})))"
    return (f"CAST(CASE WHEN {d} = 0 THEN NULL WHEN ({n} < 0) <> ({d} < 0) "
            f"THEN CAST(-{q} AS DECIMAL(38,0)) * 0.01 ELSE CAST({q} AS DECIMAL(38,0)) * 0.01 END "
            f"AS DECIMAL(38,2))")
