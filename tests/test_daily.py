"""The daily run, windowed ingest and the comparison of the two feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricelake.plans import daily, ingest
from tests import brute
from tests.conftest import data_root


def test_windowed_ingest_appends_only_its_window_and_only_once(spark, sf_small, work_dir):
    runs = brute.load(sf_small, "fetch_runs")
    as_of = max(r["requested_at"] for r in runs).date()
    new = [r for r in ingest.new_price_rows(spark, sf_small).collect()]

    def within(days: int) -> set[tuple]:
        return {(r["ticker"], r["timestamp"]) for r in new if as_of - dt.timedelta(days) <= r["timestamp"].date() <= as_of}

    first = ingest.windowed_ingest(spark, sf_small, warehouse=f"{work_dir}/w").collect()
    assert {(r["ticker"], r["timestamp"]) for r in first} == within(3) and {r["lookback_days"] for r in first} <= {3}
    assert ingest.windowed_ingest(spark, sf_small, warehouse=f"{work_dir}/w").isEmpty()
    rest = ingest.windowed_ingest(spark, sf_small, backfill=True, warehouse=f"{work_dir}/w").collect()
    assert {(r["ticker"], r["timestamp"]) for r in rest} == within(90) - within(3) and {r["lookback_days"] for r in rest} <= {90}
    sent = spark.read.json(f"{work_dir}/w/_messages").count()
    assert sent >= len(first) + len(rest)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_reconciliation_of_both_feeds(spark, data_set):
    data_dir = os.path.join(data_root(), data_set)
    ticks = {key: close[0] for key, close in brute.daily_closes(brute.decoded_ticks(data_dir)).items()}
    bars: dict[tuple, tuple] = {}
    for order, table in ((1, "index_prices"), (0, "commodity_prices")):
        for r in brute.load(data_dir, table):
            price = r["price"] if r["price"] == r["price"] else None
            bar = (r["timestamp"], order, price is not None, price or 0.0, price)
            key = (r["ticker"], r["timestamp"].date())
            bars[key] = max(bar, bars.get(key, bar), key=lambda b: b[:4])
    found = daily.price_reconciliation(spark, data_dir).collect()
    assert len(found) == len(bars.keys() | ticks.keys())
    for r in found:
        key = (r["ticker"], r["bar_date"])
        stored, tick = bars[key][-1] if key in bars else None, ticks.get(key)
        assert (r["stored_close"], r["tick_close"]) == (stored, tick)
        status = "stored only" if key not in ticks else "tick only" if key not in bars else "equal" if stored == tick else "different"
        assert r["status"] == status
        assert (r["rel_diff"] is None) == (not stored or tick is None)
