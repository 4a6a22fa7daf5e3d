"""Text expressions for card labels and summary sentences.

Numbers are printed rounded half away from zero (a decimal cast rounds that
way), with a point as decimal separator and no grouping; a missing number
prints as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARROW_UP = "▲"
ARROW_DOWN = "▼"


def format_fixed(x: Column, decimals: int = 1) -> Column:
    """``x`` printed with exactly ``decimals`` decimals; empty text when NULL."""
    return F.coalesce(x.cast(f"decimal(38,{decimals})").cast("string"), F.lit(""))


def format_percent(ratio: Column, decimals: int = 1, sign: str = "%") -> Column:
    """``ratio * 100`` with ``decimals`` decimals followed by ``sign``; empty text when NULL."""
    return F.when(ratio.isNull(), F.lit("")).otherwise(
        F.concat(format_fixed(ratio.cast("double") * 100, decimals), F.lit(sign)))


def trend_arrow(v: Column) -> Column:
    """Up arrow when ``v`` (NULL as 0) is at least 0, else down arrow."""
    return F.when(F.coalesce(v, F.lit(0.0)) >= 0, F.lit(ARROW_UP)).otherwise(F.lit(ARROW_DOWN))
