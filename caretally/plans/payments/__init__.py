"""Electronic payment messages."""

from caretally.plans.payments.loading import (
    compact_payments,
    payments_incremental_load,
    payments_partition_backfill,
)
from caretally.plans.payments.remittance import (
    remittance_adjustment_lines,
    remittance_tag_maps,
)
from caretally.plans.payments.reports import (
    account_running_payments,
    payment_approx_quartiles,
    payment_calendar_fields,
    payment_sequence_gaps,
    payments_above_average,
)

__all__ = [
    "account_running_payments",
    "compact_payments",
    "payment_approx_quartiles",
    "payment_calendar_fields",
    "payment_sequence_gaps",
    "payments_above_average",
    "payments_incremental_load",
    "payments_partition_backfill",
    "remittance_adjustment_lines",
    "remittance_tag_maps",
]
