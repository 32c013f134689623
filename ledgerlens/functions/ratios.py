"""Ratio arithmetic, rounding and labels as Spark column expressions.

All expressions stay inside whole-stage code generation: no Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.rules import Ratio


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """True division in double precision; NULL for a NULL operand or a zero divisor.

    A NaN operand with a non-zero divisor gives NaN.  ``try_divide`` keeps the
    result independent of the session's ANSI setting.
    """
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def nan_as_null(c: str | Column) -> Column:
    """Replace NaN by NULL, for consumers that treat NaN as a missing value."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def fraction(ratio: Ratio) -> Column:
    """Unrounded fraction such as 0.16 for a 16% capital ratio."""
    return safe_ratio(ratio.numerator, ratio.denominator)


def percent_rounded(ratio: Ratio) -> Column:
    """Percentage rounded to 2 places, halves away from zero.

    Spark rounds a double through its shortest decimal text, so 1.005 gives
    1.01.  Order: divide, scale by 100, round.
    """
    return F.round(fraction(ratio) * F.lit(100.0), 2)


def grade_percent(value: Column, ratio: Ratio) -> Column:
    """PASS/FAIL against the percentage benchmark; NULL fails.

    Spark orders NaN above every number, so a NaN passes a floor and fails a
    ceiling.
    """
    bench = F.lit(ratio.benchmark_pct)
    ok = value >= bench if ratio.higher_is_better else value <= bench
    return F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL"))


def meets_minimum(value: Column, ratio: Ratio, *, percent: bool = False) -> Column:
    """Boolean test against the regulatory limit; NULL gives NULL.

    CAR and LCR need at least the minimum; NPL must stay strictly below its
    guideline.  ``percent`` selects the limit stated as a percentage.
    """
    limit = F.lit(ratio.limit_pct if percent else ratio.limit_fraction)
    return value >= limit if ratio.higher_is_better else value < limit


def in_breach(value: Column, ratio: Ratio) -> Column:
    """Fraction in breach of the regulatory limit; NULL gives NULL."""
    limit = F.lit(ratio.limit_fraction)
    return value < limit if ratio.higher_is_better else value >= limit


def report_round(value: Column) -> Column:
    """Round to 2 places with halves to even on the binary value, as the report does."""
    return F.rint(value * F.lit(100.0)) / F.lit(100.0)


def report_percent(fraction_value: Column) -> Column:
    """Fraction to report percentage: x × 100, then rounded half-even to 2 places."""
    return report_round(fraction_value * F.lit(100.0))


def percent_label(value: Column) -> Column:
    """Text such as ``16.0%`` or ``133.33%`` for a value rounded to 2 places.

    The shortest decimal that reads back as the same double, with at least one
    digit after the point and never an exponent.  Spark's text of a double is
    already the shortest form; only magnitudes written with an exponent
    (10 million and more) are rewritten through a 2-place decimal.  NULL and
    NaN give NULL.
    """
    text = value.cast("string")
    as_decimal = F.regexp_replace(value.try_cast("decimal(38,2)").cast("string"), r"0+$", "")
    plain = F.when(as_decimal.endswith("."), F.concat(as_decimal, F.lit("0"))).otherwise(as_decimal)
    text = F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
    return F.when(value.isNull() | F.isnan(value), F.lit(None).cast("string")).otherwise(
        F.concat(text, F.lit("%"))
    )
