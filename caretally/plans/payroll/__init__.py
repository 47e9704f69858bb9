"""Payroll: hours, bonuses, awards and the month-end close."""

from caretally.plans.payroll.awards import (
    award_reconciliation,
    facility_bonus_distribution,
    unallocated_awards,
)
from caretally.plans.payroll.bonuses import (
    bonus_allocation_by_hours,
    bonus_allocation_to_the_cent,
    location_contribution,
)
from caretally.plans.payroll.facts import payroll_fact_load
from caretally.plans.payroll.hours import (
    hours_pay_code_pivot,
    hours_rollup,
    staff_location_lists,
)
from caretally.plans.payroll.month_end import location_monthly_cost
from caretally.plans.payroll.upkeep import (
    awards_write_modes,
    deduplicate_hours_export,
    hours_update_delete,
)

__all__ = [
    "award_reconciliation",
    "awards_write_modes",
    "bonus_allocation_by_hours",
    "bonus_allocation_to_the_cent",
    "deduplicate_hours_export",
    "facility_bonus_distribution",
    "hours_pay_code_pivot",
    "hours_rollup",
    "hours_update_delete",
    "location_contribution",
    "location_monthly_cost",
    "payroll_fact_load",
    "staff_location_lists",
    "unallocated_awards",
]
