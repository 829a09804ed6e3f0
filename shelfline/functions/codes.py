"""Codes with a trailing check digit.

A *base* code is a plain integer; its *full* id is `base * 10 + digit`, where
the digit is modulo 11 with weights 2, 3, 4, ... from the rightmost digit:
r = weighted sum mod 11, digit = 0 when r < 2, else 11 - r.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.config import DEFAULT_CONFIG


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(c, n) -> Column:
    """Integer division that truncates toward zero, exact on longs."""
    return F.call_function("div", _col(c), n if isinstance(n, Column) else F.lit(n))


def check_digit(base, first_weight: int | None = None, max_digits: int | None = None) -> Column:
    """Modulo-11 check digit of a non-negative integer base code."""
    w0 = DEFAULT_CONFIG.check_digit_first_weight if first_weight is None else first_weight
    n = DEFAULT_CONFIG.check_digit_max_digits if max_digits is None else max_digits
    b = _col(base).cast("long")
    # A digit is q[i] - 10 * q[i + 1], where q[i] is the base without its last i digits, and -10 is 1 modulo 11.
    # Summed up that way the expression is short enough for the JVM to compile the code that Spark makes of it.
    weights = [0, *range(w0, w0 + n), 0]
    total = None
    for i in range(min(n, 18) + 1):  # a long has 19 digits
        weight = (weights[i] + weights[i + 1]) % 11
        if weight:
            q = idiv(b, 10 ** i) if i else b
            term = (q % 11 if i < 2 else q) * weight  # never too large for a long
            total = term if total is None else total + term
    return F.when(b < 0, 0).otherwise((11 - total % 11) % 11 % 10).cast("int")


def full_id(base) -> Column:
    """Full id `base * 10 + check_digit(base)` of a base code."""
    b = _col(base).cast("long")
    return (b * 10 + check_digit(b)).cast("long")


def base_code(full) -> Column:
    """Base code of a full id: the id without its last digit."""
    return idiv(_col(full).cast("long"), 10)


def parse_id(text) -> Column:
    """Integer value of an id sent as text, with blanks and leading zeros.

    Returns null when the trimmed text is not an integer.
    """
    return F.trim(_col(text)).try_cast("long")
