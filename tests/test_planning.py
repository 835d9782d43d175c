"""Forecasts, clusters and stored summaries: laws and small rows invented for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from ledgerloom.operators import customer_history
from ledgerloom.plans.transactions import load_tx

AS_OF = dt.date(2025, 9, 29)


def test_customer_history_is_dealt_by_customer_once(spark, small_dir, monkeypatch):
    tx = load_tx(spark, small_dir)
    whole = sorted(map(str, customer_history.feature_history(tx).collect()))
    monkeypatch.setattr(customer_history, "ROWS_PER_TASK", 100)
    history = customer_history.feature_history(tx)
    assert sorted(map(str, history.collect())) == whole
    # No step gathers customers again, so each task has few of them however many there are.
    assert history._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
