"""Claims jobs: ingestion, data quality, revenue, receivables and accounts."""

from caretally.plans.claims.accounts import (
    account_surrogate_keys,
    account_visit_sequence,
    claim_payer_check,
    claims_account_carriers,
)
from caretally.plans.claims.loading import (
    claims_layered_load,
    claims_remove_duplicates,
    load_claim_sources,
    load_claims_extract,
)
from caretally.plans.claims.quality import (
    claims_column_profile,
    claims_quality_checks,
    claims_summary_stats,
    claims_value_counts,
)
from caretally.plans.claims.receivables import (
    carrier_pair_comparison,
    claims_balance_extremes,
    days_to_pay_median,
    receivables_aging,
)
from caretally.plans.claims.revenue import (
    carrier_payment_stats,
    claim_payment_ranks,
    claim_payments_unpivot,
    claims_cube,
    claims_enriched,
    fee_schedule_utilization,
    top_charge_per_category,
    top_procedures_per_category,
)
from caretally.plans.claims.storage import (
    claims_bucketed_reconciliation,
    claims_format_conversion,
    claims_partition_balance,
)

__all__ = [
    "account_surrogate_keys",
    "account_visit_sequence",
    "carrier_pair_comparison",
    "carrier_payment_stats",
    "claim_payer_check",
    "claim_payment_ranks",
    "claim_payments_unpivot",
    "claims_account_carriers",
    "claims_balance_extremes",
    "claims_bucketed_reconciliation",
    "claims_column_profile",
    "claims_cube",
    "claims_enriched",
    "claims_format_conversion",
    "claims_layered_load",
    "claims_partition_balance",
    "claims_quality_checks",
    "claims_remove_duplicates",
    "claims_summary_stats",
    "claims_value_counts",
    "days_to_pay_median",
    "fee_schedule_utilization",
    "load_claim_sources",
    "load_claims_extract",
    "receivables_aging",
    "top_charge_per_category",
    "top_procedures_per_category",
]
