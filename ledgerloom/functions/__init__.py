"""Column-level building blocks: money arithmetic, strict time parsing, calendar parts."""

from ledgerloom.functions.money import (
    cents,
    exact_cents,
    cents_to_amount,
    half_up_div,
    mean_amount,
    revenue_from_price,
    sum_amount,
    sum_cents,
)
from ledgerloom.functions.timeparse import SALE_TIME_FORMAT, parse_sale_time

__all__ = [
    "SALE_TIME_FORMAT",
    "cents",
    "exact_cents",
    "cents_to_amount",
    "half_up_div",
    "mean_amount",
    "parse_sale_time",
    "revenue_from_price",
    "sum_amount",
    "sum_cents",
]
