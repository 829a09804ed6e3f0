"""The ERP's integer date encodings.

*d7*: `(year - 1900) * 10000 + month * 100 + day`; 0 means none or open end.
*d6*: `day * 10000 + month * 100 + yy` (DDMMYY); 0 means none.  Two-digit
years 00-49 are 2000-2049 and 50-99 are 1950-1999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.codes import _col, idiv

D6_PIVOT = 50


def d7_to_date(c) -> Column:
    """Decode a d7 integer; 0, null and impossible dates give null."""
    n = _col(c)
    # Eight digits exactly, so that a code out of range cannot pass for a date.
    return F.when(n.between(1, 80991231), F.try_to_date((n + 19000000).cast("string"), "yyyyMMdd"))


def date_to_d7(c) -> Column:
    """Encode a date as a d7 integer; null gives 0."""
    d = _col(c)
    return F.coalesce(
        ((F.year(d) - 1900) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"), F.lit(0)
    )


def _d6_yyyymmdd(n: Column) -> Column:
    day = idiv(n, 10000)
    month = idiv(n, 100) % 100
    yy = n % 100
    year = F.when(yy < D6_PIVOT, yy + 2000).otherwise(yy + 1900)
    return F.when(day.between(1, 31), (year * 10000 + month * 100 + day).cast("string"))


def d6_to_date(c) -> Column:
    """Decode a DDMMYY integer; 0, null and impossible dates give null."""
    n = _col(c)
    return F.when((n.isNull()) | (n == 0), F.lit(None).cast("date")).otherwise(
        F.try_to_date(_d6_yyyymmdd(n), "yyyyMMdd")
    )


def d6_is_bad(c) -> Column:
    """True for a non-zero DDMMYY value that is not a real calendar date."""
    n = _col(c)
    return F.when(n.isNull() | (n == 0), F.lit(False)).otherwise(
        F.try_to_date(_d6_yyyymmdd(n), "yyyyMMdd").isNull()
    )
