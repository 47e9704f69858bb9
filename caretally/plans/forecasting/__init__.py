"""Claim payment date forecasting."""

from caretally.plans.forecasting.features import (
    claim_features_basic,
    claim_features_full,
)
from caretally.plans.forecasting.payment_dates import (
    expected_cash_by_week,
    payment_date_boosted,
    payment_date_forest,
    payment_days_at_filing,
    payment_model_evaluation,
)
from caretally.plans.forecasting.preparation import (
    claim_one_hot_encoding,
    claim_standard_scaling,
    claim_train_test_split,
    open_claim_imputation,
)

__all__ = [
    "claim_features_basic",
    "claim_features_full",
    "claim_one_hot_encoding",
    "claim_standard_scaling",
    "claim_train_test_split",
    "expected_cash_by_week",
    "open_claim_imputation",
    "payment_date_boosted",
    "payment_date_forest",
    "payment_days_at_filing",
    "payment_model_evaluation",
]
