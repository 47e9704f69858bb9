"""Scheduling jobs: shift validation, and reconciliation of shifts with worked cases and paid hours."""

from caretally.plans.scheduling.reconciliation import (
    callback_work,
    case_providers,
    overtime_work,
    working_hours_by_case,
    working_hours_report,
)
from caretally.plans.scheduling.roster import (
    overlapping_shifts,
    roster_set_comparison,
    scheduled_vs_paid_hours,
    trailing_week_hours,
)

__all__ = [
    "callback_work",
    "case_providers",
    "overlapping_shifts",
    "overtime_work",
    "roster_set_comparison",
    "scheduled_vs_paid_hours",
    "trailing_week_hours",
    "working_hours_by_case",
    "working_hours_report",
]
