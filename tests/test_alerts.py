"""Price alerts equal a plain-Python search, whatever the batches, and are raised once."""

from __future__ import annotations

import os

import pytest

from pricelake.sources.tables import read_prices
from pricelake.streaming import alerts, jobs
from tests import brute
from tests.conftest import data_root
from tests.test_streaming import land, split_log


def expected_alerts(data_dir: str) -> dict[tuple, tuple]:
    bars: dict[str, list] = {}
    for order, table in ((1, "index_prices"), (0, "commodity_prices")):
        for r in brute.load(data_dir, table):
            if r["price"] and r["price"] == r["price"]:
                bars.setdefault(r["ticker"], []).append((r["timestamp"], order, r["price"]))
    first: dict[tuple, tuple] = {}
    for m in brute.load(data_dir, "tick_messages"):
        if m["topic"] == "market.ticks":
            place = (m["arrival_ts"], m["kafka_partition"], m["msg_offset"])
            message = (m["msg_key"], m["payload"])
            first[message] = min(place, first.get(message, place))
    found = {}
    for (_, payload), (_, partition, offset) in first.items():
        tick = brute.decode(payload, brute.TICK_FIELDS)
        time = brute.parse_bar(tick["timestamp"]) if tick else None
        if time is None or tick["ticker"] is None or tick["price"] is None:
            continue
        earlier = [b for b in bars.get(tick["ticker"], []) if b[0].date() < time.date()]
        if earlier:
            ref_time, _, ref = max(earlier)
            move = (tick["price"] - ref) / ref
            if abs(move) > 0.5:
                found[partition, offset] = (tick["ticker"], time, tick["price"], ref_time, ref, move)
    return found


def as_dict(df) -> dict[tuple, tuple]:
    rows = [tuple(r) for r in df.collect()]
    found = {r[:2]: r[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_alerts_of_a_data_set(spark, data_set):
    data_dir = os.path.join(data_root(), data_set)
    expected = expected_alerts(data_dir)
    assert expected and as_dict(alerts.price_alerts(spark, data_dir)) == expected


def test_each_alert_is_raised_once_over_batches_and_restarts(spark, sf_small, work_dir):
    source_dir = f"{work_dir}/log"
    os.makedirs(source_dir)
    pieces = split_log(sf_small, 3)
    source, prices = jobs.StreamSource(path=source_dir, max_files_per_trigger=1), read_prices(spark, sf_small)
    # The last part of the log comes first, and again at the end.
    for start, part in ((0, [pieces[2], pieces[0]]), (2, [pieces[1], pieces[2]])):
        land(source_dir, part, start)
        alerts.run_price_alerts(spark, source, prices, f"{work_dir}/out")
    expected = expected_alerts(sf_small)
    assert as_dict(alerts.alert_table(spark, f"{work_dir}/out")) == expected
    raised = spark.read.parquet(f"{work_dir}/out/alerts").where("raised")
    assert raised.count() == raised.select("msg_key", "payload").distinct().count() == len(expected)
