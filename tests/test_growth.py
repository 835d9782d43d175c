"""Laws of the growth analyses, on small invented rows and the test tables."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import growth, repurchase
from ledgerloom.plans.transactions import load_tx
from tests.conftest import data_root


AS_OF = dt.date(2025, 10, 1)


def test_repurchase_model_beats_the_base_rate(spark):
    tx = load_tx(spark, f"{data_root()}/sf0.01")
    result = repurchase.repurchase_probabilities(tx, AS_OF)
    row = result.agg(
        F.avg(F.pow(F.col("purchase_probability") - F.col("bought_again").cast("int"), 2)).alias("error"),
        F.avg(F.col("bought_again").cast("int")).alias("share"), F.count(F.lit(1)).alias("n"), F.count("purchase_probability").alias("filled"),
    ).first()
    assert row.n == row.filled == tx.where("customer is not null and event_time < '2025-10-01'").select("customer").distinct().count()
    assert row.error <= 0.5 * row.share * (1 - row.share)


def test_repurchase_ignores_later_sales(spark, small_dir):
    tx = load_tx(spark, small_dir)
    with_later = {r.customer: r.purchase_probability for r in repurchase.repurchase_probabilities(tx, AS_OF).collect()}
    without = repurchase.repurchase_probabilities(tx.where("event_time < '2025-10-01'").repartition(5), AS_OF).collect()
    assert {r.customer: r.purchase_probability for r in without} == pytest.approx(with_later, abs=1e-9)
    assert not any(r.bought_again for r in without)
    none_before = repurchase.repurchase_probabilities(tx, dt.date(2020, 1, 1))
    assert none_before.count() == 0
