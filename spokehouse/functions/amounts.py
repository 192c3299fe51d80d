"""Monetary expressions: order line totals and parsing of formatted amounts in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,4)"

# Indonesian scale words mapped to their base-10 exponents.
SCALE_EXPONENTS = {"triliun": 12, "miliar": 9, "juta": 6}


def line_total(quantity: Column, price: Column, discount: Column) -> Column:
    """Compute ``quantity * (price - discount)``. The discount is an amount per unit, not a rate."""
    return (quantity * (price - discount)).cast(MONEY_TYPE)


def grouped_integer(text: Column) -> Column:
    """Parse an integer with comma thousands separators as a bigint; null if invalid."""
    return F.translate(text, ",", "").try_cast("bigint")


def parse_scaled_amount(number: Column, scale_word: Column) -> Column:
    """Parse an Indonesian amount such as ``1.234,5`` ``Juta`` into whole units.

    Dots are thousands separators and the comma is the decimal separator. Scaling is done on the
    string to avoid floating-point error, and any remaining fraction is truncated. Returns null
    for a malformed number, an unknown scale word or a result that overflows 64 bits.
    """
    exponents = F.create_map(
        *(F.lit(item) for pair in SCALE_EXPONENTS.items() for item in pair)
    )
    cleaned = F.translate(number, ".", "")
    integer_part = F.substring_index(cleaned, ",", 1)
    fraction = F.split_part(cleaned, F.lit(","), F.lit(2))
    scaled = F.concat(
        integer_part, F.rpad(fraction, exponents[F.lower(scale_word)], "0")
    )
    return F.when(cleaned.rlike(r"\A(?:\d++,?\d*+|,\d++)\z"), scaled.try_cast("bigint"))
