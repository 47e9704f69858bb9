"""Staff jobs: change data capture, history, reporting hierarchy and exports."""

from caretally.plans.staff.changes import (
    staff_apply_changes,
    staff_as_of,
    staff_history_scd2,
    staff_upsert,
)
from caretally.plans.staff.directory import (
    staff_credential_lists,
    staff_directory_labels,
)
from caretally.plans.staff.organisation import (
    second_highest_salary,
    staff_reporting_chain,
    staff_subquery_flags,
    team_payroll_totals,
)

__all__ = [
    "second_highest_salary",
    "staff_apply_changes",
    "staff_as_of",
    "staff_credential_lists",
    "staff_directory_labels",
    "staff_history_scd2",
    "staff_reporting_chain",
    "staff_subquery_flags",
    "staff_upsert",
    "team_payroll_totals",
]
