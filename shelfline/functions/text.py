"""Text rules: the ERP treats an empty or all-blank string as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.codes import _col


def blank_to_null(c) -> Column:
    """Null when the value is empty or only blanks, else the value unchanged."""
    x = _col(c)
    return F.when(F.trim(x) == "", F.lit(None).cast("string")).otherwise(x)


def trim_blank(c, length: int | None = None) -> Column:
    """Trimmed value, optionally cut to `length` characters; blank becomes null."""
    x = F.trim(_col(c))
    if length is not None:
        x = F.substring(x, 1, length)
    return F.when(x == "", F.lit(None).cast("string")).otherwise(x)
