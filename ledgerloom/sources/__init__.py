"""Readers for the input tables, always under a declared schema."""

from ledgerloom.sources.schemas import (
    ENRICHED_COLUMNS,
    FEED_LINE_SCHEMA,
    RAW_COLUMNS,
    RAW_TXN_SCHEMA,
    SEGMENT_RULE_SCHEMA,
)
from ledgerloom.sources.tables import (
    read_feed_lines,
    read_segment_rules,
    read_txn_raw,
    table_path,
)

__all__ = [
    "ENRICHED_COLUMNS",
    "FEED_LINE_SCHEMA",
    "RAW_COLUMNS",
    "RAW_TXN_SCHEMA",
    "SEGMENT_RULE_SCHEMA",
    "read_feed_lines",
    "read_segment_rules",
    "read_txn_raw",
    "table_path",
]
