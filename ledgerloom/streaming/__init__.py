"""Structured Streaming jobs: continuous ingest and continuously maintained rollups."""

from ledgerloom.streaming.jobs import (
    compact_state_log,
    customer_spend_stream,
    daily_revenue_stream,
    ingest_stream,
    latest_state,
    raw_transaction_stream,
)

__all__ = [
    "compact_state_log",
    "customer_spend_stream",
    "daily_revenue_stream",
    "ingest_stream",
    "latest_state",
    "raw_transaction_stream",
]
