"""Exact arithmetic for prices and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.schemas import METRIC_TYPE

# Asking prices are quoted in units of 10,000 yuan.
YUAN_PER_PRICE_UNIT = 10_000


def ratio(numerator: str, denominator: str) -> Column:
    """Divide integers or decimals, rounding half-even to 2 places. Return null for a zero divisor.

    Spark's decimal division does its own rounding, which can turn a near tie into a tie. To avoid double
    rounding, this uses integer division in units of 0.005, and a non-zero remainder breaks the tie.
    """
    scaled_numerator = f"(({numerator}) * 200)"
    divisor = f"if(({denominator}) = 0, NULL, {denominator})"
    tie_breaker = f"bigint(sign({scaled_numerator} % {divisor}) * sign({divisor}))"
    return F.expr(
        f"try_cast(bround(({scaled_numerator} div {divisor} * 2 + {tie_breaker}) * 0.0025, 2) AS {METRIC_TYPE})"
    )


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, where 5.00 means 5%."""
    return ratio(f"({part}) * 100", total)


def price_per_m2(price: str, area: str) -> Column:
    """Return the price in yuan per square metre."""
    return ratio(f"({price}) * {YUAN_PER_PRICE_UNIT}", area)


def avg_unit_price(price: str = "total_price", area: str = "gross_area") -> Column:
    """Aggregate to the area-weighted average unit price: total price divided by total area."""
    return price_per_m2(f"sum({price})", f"sum({area})").alias("avg_unit_price")


def to_hundredths_sql(value: str) -> str:
    """Return SQL that scales a two-place decimal to an integer, which is exact and cheaper to compute with."""
    return f"bigint({value} * 100)"
