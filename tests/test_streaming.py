"""Streaming jobs equal their batch answers, also when the stream stops and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import threading
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pricelake import schemas
from pricelake.streaming import jobs
from tests import brute
from tests.frames import assert_same_rows, spark_rows


def split_log(data_dir: str, parts: int) -> list[pa.Table]:
    """The message log cut into ``parts`` arrival-time ranges (arrival order across files)."""
    table = pq.read_table(f"{data_dir}/tick_messages.parquet").sort_by("arrival_ts")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def land(folder: str, pieces: list[pa.Table], start: int) -> None:
    for i, piece in enumerate(pieces):
        pq.write_table(piece, os.path.join(folder, f"part-{start + i:03d}.parquet"))


@pytest.fixture()
def source_dir():
    return tempfile.mkdtemp(prefix="tick-source-")


def message(offset: int, second: float, ticker: str = "A", topic: str = "market.ticks", **fields) -> dict:
    """A made-up message that arrives ``second`` seconds after nine o'clock."""
    arrival = dt.datetime(2025, 3, 3, 9) + dt.timedelta(seconds=second)
    payload = json.dumps({"ticker": ticker, "price": 1.0, **fields})
    return {"topic": topic, "kafka_partition": 0, "msg_offset": offset, "arrival_ts": arrival, "msg_key": None, "payload": payload}


def as_log(spark, messages: list[dict]) -> pa.Table:
    return spark.createDataFrame([tuple(m[c] for c in schemas.TICK_MESSAGES.names) for m in messages], schemas.TICK_MESSAGES).toArrow()


def test_late_and_repeated_messages_join_their_burst(spark, source_dir, work_dir):
    source = jobs.StreamSource(path=source_dir, max_files_per_trigger=1)
    first = [message(1, 0), message(2, 10), message(3, 100), message(4, 130)]
    # A copy of the first message, one before it, and one that joins the last two bursts.
    second = [message(1, 0), message(5, -5, "B"), message(6, 115, "C")]
    land(source_dir, [as_log(spark, first), as_log(spark, second)], 0)
    jobs.run_quiet_periods(spark, source, work_dir)
    found = [tuple(r) for r in jobs.read_bursts(spark, work_dir).orderBy("burst_start").drop("topic", "is_last").collect()]
    nine = dt.datetime(2025, 3, 3, 9)
    at = [nine + dt.timedelta(seconds=s) for s in (-5, 10, 100, 130)]
    assert found == [(at[0], at[1], 4, 2, 4), (at[2], at[3], 3, 2, 7)]


def test_refresh_once_per_burst_over_restarts(spark, sf_small, source_dir, work_dir, monkeypatch):
    refreshes, refresh = [], jobs.run_refresh_models
    monkeypatch.setattr(jobs, "run_refresh_models", lambda *a, **k: refreshes.append(1) or refresh(*a, **k))
    source = jobs.StreamSource(path=source_dir, max_files_per_trigger=1)
    jobs.refresh_ended_bursts(spark, sf_small, work_dir, 15, "start", stream_ended=True)
    assert not refreshes
    expected = []
    for run in range(3):
        land(source_dir, [as_log(spark, [message(run, 100 * run)])], run)
        for _ in range(2):
            jobs.run_refresh_on_quiet(spark, source, sf_small, work_dir)
        expected.append((dt.datetime(2025, 3, 3, 9) + dt.timedelta(seconds=100 * run), run + 1, True))
        assert len(refreshes) == run + 1
        assert [tuple(r) for r in jobs.refresh_log(spark, work_dir).collect()] == expected


def test_refresh_on_quiet_once_per_burst(spark, sf_small, source_dir, work_dir):
    pieces = split_log(sf_small, 2)
    source = jobs.StreamSource(path=source_dir, max_files_per_trigger=1)
    land(source_dir, pieces, 0)
    jobs.run_refresh_on_quiet(spark, source, sf_small, work_dir)
    log = jobs.refresh_log(spark, work_dir)
    msgs = [m for m in brute.load(sf_small, "tick_messages") if m["topic"] == "market.ticks"]
    expected, cum = [], 0
    for b in brute.bursts(msgs):
        cum += b[4]
        expected.append((b[1], cum, True))
    assert_same_rows(spark_rows(log), (["burst_end", "rows_appended", "refreshed"], expected))
    assert spark.read.parquet(f"{work_dir}/models/metrics").count() > 0


def test_earliest_raw_row_wins_across_batches(spark, sf_small, source_dir, work_dir):
    source = jobs.StreamSource(path=source_dir, max_files_per_trigger=1)
    bar = {"topic": "index_data", "timestamp": "2031-01-01 00:00:00", "name": "Made up"}
    late, early = message(2, 50, "NEW", price=2.0, **bar), message(1, 20, "NEW", price=3.0, **bar)
    land(source_dir, [as_log(spark, [late]), as_log(spark, [early])], 0)
    jobs.run_raw_row_stream_load(spark, source, sf_small, work_dir)
    assert [r["price"] for r in jobs.stored_after_load(spark, sf_small, work_dir).where("ticker = 'NEW'").collect()] == [3.0]


def test_raw_row_stream_load_inserts_only_new_keys(spark, sf_small, source_dir, work_dir):
    pieces = split_log(sf_small, 3)
    source = jobs.StreamSource(path=source_dir, max_files_per_trigger=1)
    land(source_dir, pieces[:1], 0)
    jobs.run_raw_row_stream_load(spark, source, sf_small, work_dir)
    land(source_dir, pieces[1:], 1)
    jobs.run_raw_row_stream_load(spark, source, sf_small, work_dir)
    got = spark_rows(jobs.stored_after_load(spark, sf_small, work_dir))

    stored = [("index", r["timestamp"], r["country"], r["name"], r["ticker"], r["price"]) for r in brute.load(sf_small, "index_prices")]
    stored += [("commodity", r["timestamp"], None, r["name"], r["ticker"], r["price"]) for r in brute.load(sf_small, "commodity_prices")]
    keys = {(r[0], r[1], r[4]) for r in stored}
    fields = {"timestamp": "text", "country": "text", "name": "text", "ticker": "text", "price": "num"}
    best = {}
    for m in brute.load(sf_small, "tick_messages"):
        kind = {"index_data": "index", "commodity_data": "commodity"}.get(m["topic"])
        if kind is None:
            continue
        d = brute.decode(m["payload"], fields)
        if d is None or d["ticker"] is None or d["price"] is None or d["timestamp"] is None:
            continue
        if not brute.DATETIME.match(d["timestamp"]):
            continue
        ts_ = brute.parse_bar(d["timestamp"])
        if ts_ is None:
            continue
        key = (kind, ts_, d["ticker"])
        if key in keys:
            continue
        rank = (m["arrival_ts"], m["msg_offset"])
        if key not in best or rank < best[key][0]:
            country = d["country"] if kind == "index" else None
            best[key] = (rank, (kind, ts_, country, d["name"], d["ticker"], d["price"]))
    expected = stored + [v[1] for v in best.values()]
    assert_same_rows(got, (["type", "timestamp", "country", "name", "ticker", "price"], expected))


def wait_for(predicate, timeout: float = 120.0, step: float = 0.5) -> bool:
    end = time.monotonic() + timeout
    while time.monotonic() < end:
        if predicate():
            return True
        time.sleep(step)
    return False


def test_a_live_ingest_takes_only_new_messages(spark, sf_small, source_dir, work_dir):
    pieces = split_log(sf_small, 3)
    source = jobs.StreamSource(path=source_dir)
    land(source_dir, pieces[:2], 0)
    jobs.run_tick_ingest_from(spark, source, work_dir)
    assert jobs.raw_tick_table(spark, work_dir).isEmpty()
    newest = pa.Table.from_pylist([message(10**9, 5), message(10**9 + 1, 6)], pieces[0].schema)
    land(source_dir, [newest], 2)
    jobs.run_tick_ingest_from(spark, source, work_dir)
    assert {r["msg_offset"] for r in jobs.raw_tick_table(spark, work_dir).collect()} == {10**9, 10**9 + 1}
