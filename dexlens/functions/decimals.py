"""Exact decimal arithmetic on Spark columns.

Spark's default decimal rules silently drop scale once a result would need
more than 38 digits: a quotient of two decimal(20,9) values is rounded to 18
places, a product of two decimal(38,9) values keeps only 6.  Prices in this
domain go down to 1e-9 SOL, so every division and product here is built from
operand casts whose result type Spark can hold exactly.  All helpers are plain
column expressions, so they stay inside whole-stage code generation.

Bounds (beyond them ANSI mode raises rather than returning a wrong value, unless NULL is stated):
  div9        operands fit decimal(20,9)
  div9_wide   the dividend fits decimal(29,9), the divisor decimal(20,9), their quotient decimal(37,9)
  mul9        |x| < 1e17, y fits decimal(20,9)
  mul_exact   |x| < 1e20, y fits decimal(20,9); NULL when the product does not fit decimal(38,18)
  mul_round9  |x| < 1e18, |y| < 1e20; NULL when the whole part of the result has more than 28 digits
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType



def _lit(text: str) -> Column:
    return F.lit(Decimal(text))


def NANO() -> Column:
    return _lit("0.000000001")


def ONE() -> Column:
    return _lit("1")


def E9() -> Column:
    return _lit("1000000000")


def E18() -> Column:
    return _lit("1000000000000000000")


def HALF_E18() -> Column:
    return _lit("500000000000000000")


def dec(p: int, s: int) -> DecimalType:
    return DecimalType(p, s)


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div9(a: Column | str, b: Column | str) -> Column:
    """a / b truncated toward zero to 9 decimals, as decimal(38,9); NULL when b is 0.

    The remainder of a modulo one billionth of b is removed first, so the
    quotient is an exact multiple of 1e-9 and no rounding step is involved.
    """
    a = as_col(a).cast(dec(20, 9))
    b = as_col(b).cast(dec(20, 9))
    unit = b * NANO()
    exact = (a - a % unit) / b
    return F.when(b != 0, exact.cast(dec(38, 9)))


def div9_wide(a: Column | str, b: Column | str) -> Column:
    """As ``div9``, for a dividend up to decimal(29,9): the whole quotient first, then the remainder's."""
    a = as_col(a).cast(dec(29, 9))
    b = as_col(b).cast(dec(20, 9))
    rest = a % b
    whole = ((a - rest) / b).cast(dec(28, 0))
    return F.when(b != 0, (whole + div9(rest, b).cast(dec(18, 9))).cast(dec(38, 9)))


def mean9(total: Column | str, count: Column | str) -> Column:
    """total / count truncated toward zero to 9 decimals, for a scale-9 sum and a row count; NULL when count is 0."""
    a = as_col(total).cast(dec(37, 9))
    n = as_col(count).cast(dec(20, 0))
    exact = (a - a % (n * NANO())) / n
    return F.when(n != 0, exact.cast(dec(38, 9)))


def mul9(x: Column | str, y: Column | str) -> Column:
    """x * y rounded half up to 9 decimals, as decimal(38,9).

    x is split into its whole and fractional parts; the whole part times y is
    exact at scale 9 and only the fractional product needs rounding.
    """
    x = as_col(x).cast(dec(26, 9))
    y = as_col(y).cast(dec(20, 9))
    frac = x % ONE()
    whole = (x - frac).cast(dec(17, 0))
    p1 = (whole * y).cast(dec(37, 9))
    p2 = F.round(frac.cast(dec(10, 9)) * y, 9)
    return (p1 + p2).cast(dec(38, 9))


def mul_exact(x: Column | str, y: Column | str) -> Column:
    """Exact product of two scale-9 values, as decimal(38,18).

    When |x| < 1e11 and |y| < 1e8 (an amount times a SOL rate) one multiply of
    decimal(20,9) by decimal(17,9) is already exact; up to 1e18 x is split into
    whole and fractional parts, and beyond that the digits are put together as text.
    NULL when the product does not fit.
    """
    fast = (as_col(x).cast(dec(20, 9)) * as_col(y).cast(dec(17, 9))).cast(dec(38, 18))
    small = (F.abs(as_col(x)) < F.lit(Decimal("100000000000"))) & (F.abs(as_col(y)) < F.lit(Decimal("100000000")))
    usual = (F.abs(as_col(x)) < 1e17) & (F.abs(as_col(x).cast("double") * as_col(y).cast("double")) < 1e18)
    return F.when(small, fast).when(usual, _mul_exact_split(x, y)).otherwise(_mul_exact_digits(x, y))


def _mul_exact_split(x: Column | str, y: Column | str) -> Column:
    x = as_col(x).cast(dec(26, 9))
    y = as_col(y).cast(dec(20, 9))
    frac = x % ONE()
    whole = (x - frac).cast(dec(17, 0))
    p1 = (whole * y).cast(dec(37, 18))
    p2 = (frac.cast(dec(10, 9)) * y).cast(dec(37, 18))
    return (p1 + p2).cast(dec(38, 18))


def _mul_exact_digits(x: Column | str, y: Column | str) -> Column:
    """The product's whole part and its 18 decimals as digits, since no sum of decimals has room for both."""
    x, y = as_col(x), as_col(y)
    ax, ay = F.abs(x.cast(dec(29, 9))), F.abs(y.cast(dec(20, 9)))
    xw, xf = F.floor(ax).cast(dec(20, 0)), (ax % ONE()).cast(dec(9, 9))
    yw, yf = F.floor(ay).cast(dec(11, 0)), (ay % ONE()).cast(dec(9, 9))
    parts = [(xw * yf).cast(dec(38, 18)), (xf * ay).cast(dec(38, 18))]
    rest = sum(((p % ONE()).cast(dec(19, 18)) for p in parts[1:]), (parts[0] % ONE()).cast(dec(19, 18)))
    whole = xw * yw + sum((F.floor(p).cast(dec(20, 0)) for p in parts[1:]), F.floor(parts[0]).cast(dec(20, 0))) + F.floor(rest).cast(dec(2, 0))
    decimals = F.substring_index((rest % ONE()).cast(dec(19, 18)).cast("string"), ".", -1)
    sign = F.when((x < 0) != (y < 0), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole.cast("string"), F.lit("."), decimals).try_cast(dec(38, 18))


def _int(c: Column) -> Column:
    return c.cast(dec(38, 0))


def _div_pow(c: Column, p: Column) -> tuple[Column, Column]:
    """Quotient and remainder of a non-negative integer decimal by a power of ten."""
    r = _int(c % p)
    q = _int((c - r) / p)
    return q, r


def mul_round9(x: Column | str, y: Column | str) -> Column:
    """x * y rounded half up (away from zero) to 9 decimals, as decimal(38,9).

    x has at most 9 decimals and y at most 18, so the exact product can need
    27 decimals and more than 38 digits.  Both operands are split into
    integer limbs (whole part and scaled fraction); every partial product of
    limbs fits decimal(38,0) exactly, and the carries are added back by hand.
    """
    x = as_col(x)
    y = as_col(y)
    sign = F.signum(x.cast("double")) * F.signum(y.cast("double"))
    ax = F.abs(x.cast(dec(30, 9)))
    ay = F.abs(y.cast(dec(38, 18)))
    x1 = _int(F.floor(ax))
    x0 = _int((ax % ONE()) * E9())
    y1 = _int(F.floor(ay))
    y0 = _int((ay % ONE()) * E18())
    a = _int(x1 * y1)
    b = _int(x0 * y1)
    cq, cr = _div_pow(_int(x1 * y0), E9())
    e = _int(cr * E9() + x0 * y0)
    eq, er = _div_pow(e, E18())
    carry = F.when(er >= HALF_E18(), F.lit(Decimal(1))).otherwise(F.lit(Decimal(0)))
    units = _int(_int(b + cq) + _int(eq + carry))
    uq, ur = _div_pow(units, E9())
    whole = _int(a + uq).try_cast(dec(28, 0))
    value = (whole + (ur.cast(dec(9, 0)) * NANO())).cast(dec(38, 9))
    return F.when(sign < 0, -value).otherwise(value)

