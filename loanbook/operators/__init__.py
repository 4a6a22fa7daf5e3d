"""Relational operators that Spark has no single built-in for."""

from loanbook.operators.compare import with_prior_year
from loanbook.operators.keys import dense_key, kept_key
from loanbook.operators.latest import asc_nulls_last, desc_nulls_last, latest_per_key
from loanbook.operators.positions import (arrears_class, due_date_timeline, installment_balances_at,
                                          live_grid, oldest_unpaid, positions_at)
from loanbook.operators.ranking import nth_largest, top_n_with_ties

__all__ = [
    "with_prior_year", "dense_key", "kept_key", "asc_nulls_last", "desc_nulls_last", "latest_per_key",
    "arrears_class", "due_date_timeline", "installment_balances_at", "live_grid", "oldest_unpaid",
    "positions_at", "nth_largest", "top_n_with_ties",
]
