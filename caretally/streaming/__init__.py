"""Structured Streaming jobs. All are checkpointed and resume without losing or duplicating output."""

from caretally.streaming.files import stream_file_ingest
from caretally.streaming.payments import (
    stream_hourly_payments,
    stream_late_payments,
    stream_location_revenue,
    stream_payment_dedup,
    stream_remittance_decode,
)
from caretally.streaming.scoring import stream_claim_scoring
from caretally.streaming.staff import stream_staff_replica

__all__ = [
    "stream_claim_scoring",
    "stream_file_ingest",
    "stream_hourly_payments",
    "stream_late_payments",
    "stream_location_revenue",
    "stream_payment_dedup",
    "stream_remittance_decode",
    "stream_staff_replica",
]
