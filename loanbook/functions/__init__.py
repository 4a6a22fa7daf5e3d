"""Column expressions shared by the mart builders and the measures."""

from loanbook.functions.dates import (FRENCH_MONTH_NAMES, bucket_index, date_key, date_literal_array,
                                      month_name_fr, year_month)
from loanbook.functions.numeric import (blank_subtract, count_distinct_with_null, null_if_zero_rows,
                                        safe_divide)
from loanbook.functions.text import ARROW_DOWN, ARROW_UP, format_fixed, format_percent, trend_arrow

__all__ = [
    "FRENCH_MONTH_NAMES", "bucket_index", "date_key", "date_literal_array", "month_name_fr", "year_month",
    "blank_subtract", "count_distinct_with_null", "null_if_zero_rows", "safe_divide",
    "ARROW_DOWN", "ARROW_UP", "format_fixed", "format_percent", "trend_arrow",
]
