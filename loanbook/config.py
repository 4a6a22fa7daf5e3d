"""Parameters of a mart load.

Everything a lender would tune lives in one frozen object: the snapshot
dates, the instalment period, the calendar range, the arrears-class bounds,
the unpaid tolerance, the status lists, the branch label map and the
recovery-desk officer codes.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class MartConfig:
    # Portfolio photo dates (periodic snapshot fact and the snapshot dimension).
    snapshot_dates: tuple[date, ...] = (date(2022, 9, 30), date(2023, 9, 30), date(2024, 9, 30))
    # Instalment flow period; the end date is also the cutoff for counting payments.
    installment_start: date = date(2021, 1, 1)
    installment_end: date = date(2024, 9, 30)
    # Calendar dimension range, both ends included.
    calendar_start: date = date(2015, 1, 1)
    calendar_end: date = date(2025, 12, 31)
    # Upper bounds, in days past due, of arrears classes 1 to 4; class 5 is above the last.
    class_bounds: tuple[int, ...] = (0, 30, 90, 120)
    # An instalment is unpaid only when more than this amount remains on it.
    unpaid_tolerance: Decimal = Decimal("1")
    # Statuses of loans that run (live at a date) and of loans that produce flows.
    live_statuses: tuple[str, ...] = ("DC", "SD")
    flow_statuses: tuple[str, ...] = ("DC", "SD", "PE")
    loss_status: str = "PE"
    # Last month of the comparable January-to-month window.
    fiscal_last_month: int = 9
    # Neutral branch labels, as (code, label) pairs; an unmapped code is its own label.
    branch_labels: tuple[tuple[str, str], ...] = ()
    # Officer codes of the central recovery desk, which inherits degraded loans.
    recovery_codes: tuple[str, ...] = ("000001", "000004")
    # Thresholds of the PAR measures, in days past due.
    par_thresholds: tuple[int, ...] = field(default=(30, 90, 120))

    def with_changes(self, **changes) -> "MartConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = MartConfig()


def month_ends(start: date, end: date) -> tuple[date, ...]:
    """Last day of every month from the month of ``start`` to that of ``end``."""
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(date.fromordinal(date(ny, nm, 1).toordinal() - 1))
        y, m = ny, nm
    return tuple(out)
