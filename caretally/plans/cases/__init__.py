"""Jobs that process the patient case log."""

from caretally.plans.cases.layout import cases_zorder_layout
from caretally.plans.cases.measures import case_custom_functions
from caretally.plans.cases.notes import case_note_patterns
from caretally.plans.cases.review import (
    cases_error_routing,
    facility_month_coverage,
    unbilled_cases,
)

__all__ = [
    "case_custom_functions",
    "case_note_patterns",
    "cases_error_routing",
    "cases_zorder_layout",
    "facility_month_coverage",
    "unbilled_cases",
]
