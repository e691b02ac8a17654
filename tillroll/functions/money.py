"""Expressions for line amounts, US dollar conversion and totals accurate to the cent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when


def line_amount(
    price_col: str = "product_price", quantity_col: str = "quantity_sold"
) -> Column:
    """Multiply price by quantity as a long, so 32-bit inputs cannot overflow."""
    return col(price_col).cast("long") * col(quantity_col)


def to_usd(amount: Column, rate: Column) -> Column:
    """Divide by a rate in units per dollar and round to cents. A null or zero rate gives null."""
    return round_to_cents(try_divide(amount.cast("double"), rate))


def round_to_cents(amount: Column) -> Column:
    """Round to cents, with ties away from zero. A faster equivalent of ``round(amount, 2)``.

    Spark rounds a double by converting it to decimal, which is about 20 times slower than
    floating-point arithmetic. That is only needed near a half cent and for very large amounts.
    """
    cents = amount * 100
    use_fast_path = (F.abs(cents - rint(cents)) < 0.499) & (F.abs(cents) < 1e12)
    # Adding zero normalizes the -0.0 produced by a tiny negative amount to 0.0.
    return when(use_fast_path, cents_to_dollars(rint(cents)) + 0).otherwise(
        F.round(amount, 2)
    )


def sum_cents(amount_col: str = "amount_usd") -> Column:
    """Sum rounded dollar amounts as whole cents, returning 0 if all are null.

    Integer addition is exact throughout the range in which a double has cent precision, so the
    sum is independent of row order, and it cannot overflow.
    """
    return coalesce(F.sum(rint(col(amount_col) * 100)), lit(0.0))


def cents_to_dollars(cents: Column) -> Column:
    """Convert whole cents to a dollar amount."""
    return cents / 100


def sum_usd(amount_col: str = "amount_usd") -> Column:
    """Sum rounded dollar amounts exactly to the cent, returning 0 if all are null."""
    return cents_to_dollars(sum_cents(amount_col))
