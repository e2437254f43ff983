"""Integer arithmetic without overflow or precision loss, with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    shiftright,
    try_divide,
    try_subtract,
)

from tallytide.functions.columns import ColumnOrName, column

EXACT_DECIMAL_TYPE = "decimal(38,0)"

# The range of a signed 32-bit integer.
INT_MIN = -2147483648
INT_MAX = 2147483647

BIGINT_MAX = 2**63 - 1


def exact(value: ColumnOrName) -> Column:
    """Cast an integer to a decimal wide enough for any sum or difference of 64-bit values."""
    return column(value).cast(EXACT_DECIMAL_TYPE)


def exact_sum(value: ColumnOrName) -> Column:
    """Sum the non-null values without 64-bit overflow. Returns null if there are none."""
    return F.sum(exact(value))


def exact_weighted_sum(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Sum `value * weight` exactly, for non-negative weights that total less than 2 ** 41.

    Each value is split into three 22-bit digits, whose weighted sums all fit in 64 bits. This
    avoids a decimal multiplication per row.
    """
    base = 2**22
    digits = [
        shiftright(value, 44),
        pmod(shiftright(value, 22), base),
        pmod(value, base),
    ]
    high, middle, low = (exact(F.sum(digit * column(weight))) for digit in digits)
    return (high * base + middle) * base + low


def as_bigint(value: ColumnOrName) -> Column:
    """Cast an exact value to bigint, returning null on overflow."""
    return column(value).try_cast("bigint")


def fits_int(value: ColumnOrName) -> Column:
    return column(value).between(INT_MIN, INT_MAX)


def ratio(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `total / count` as a double, or null if the count is zero."""
    return try_divide(column(total).cast("double"), count)


def offset_from(value: ColumnOrName, origin: ColumnOrName) -> Column:
    """Return `value - origin` as a double. Casting last keeps small deltas between large values."""
    return coalesce(
        try_subtract(value, origin).cast("double"),
        column(value).cast("double") - column(origin),
    )


def split_high_low_bits(value: ColumnOrName) -> tuple[Column, Column]:
    """Split an integer into its high and low 32 bits, as doubles with the integer's sign.

    Summing the halves separately is much faster than summing decimals, and avoids losing small
    values when large ones cancel out.
    """
    value, base = column(value), lit(2**32)
    return call_function("div", value, base).cast("double"), (value % base).cast(
        "double"
    )


def combine_high_low_bits(high: ColumnOrName, low: ColumnOrName) -> Column:
    return column(high) * float(2**32) + column(low)


def floor_to(number: ColumnOrName, step: int | Column, origin: int = 0) -> Column:
    """Round `number` down to the nearest `origin + n * step`, including below the origin."""
    number = column(number)
    return number - pmod(number - origin if origin else number, lit(step))


def ceil_to(number: ColumnOrName, step: int | Column) -> Column:
    """Round `number` up to the nearest multiple of `step`."""
    return -floor_to(-column(number), step)


def floor_div(number: ColumnOrName, divisor: int) -> Column:
    """Floor-divide by a positive integer. Exact over the full 64-bit range."""
    number = column(number)
    return call_function("div", number, lit(divisor)) - (number % divisor < 0).cast(
        "int"
    )
