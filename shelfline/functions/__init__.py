"""Column expressions shared by every job: codes, dates and text rules.

All are built from Spark SQL built-ins, so they run inside whole-stage
codegen; none is a Python UDF.
"""

from shelfline.functions.codes import base_code, check_digit, full_id, idiv, parse_id
from shelfline.functions.dates import d6_to_date, d7_to_date, date_to_d7, d6_is_bad
from shelfline.functions.text import blank_to_null, trim_blank

__all__ = [
    "base_code", "check_digit", "full_id", "idiv", "parse_id",
    "d6_to_date", "d7_to_date", "date_to_d7", "d6_is_bad",
    "blank_to_null", "trim_blank",
]
