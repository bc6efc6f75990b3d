"""Ingest, publishing, export and refresh laws on the smallest data set."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.plans import analytics, ingest
from pricelake.sources.messages import MessageSink
from pricelake.sources.quotes import landed_quotes
from pricelake.sources.tables import StoredTable, stored_tables
from tests.frames import assert_same_rows, spark_rows


def test_ingest_is_idempotent(spark, sf_small, work_dir):
    sink = MessageSink(folder=os.path.join(work_dir, "messages"))
    first = spark_rows(ingest.ingest(spark, sf_small, work_dir, sink))
    appended = sum(t.read(spark).count() for t in stored_tables(sf_small, work_dir).values())
    second = spark_rows(ingest.ingest(spark, sf_small, work_dir, sink))
    again = sum(t.read(spark).count() for t in stored_tables(sf_small, work_dir).values())
    assert appended == again
    assert_same_rows(first, second)
    remaining = ingest.new_rows_for(landed_quotes(spark, sf_small), ingest.stored_prices(spark, stored_tables(sf_small, work_dir)))
    assert remaining.count() == 0
    keys = spark.createDataFrame([r for r in first[1]], "type string, timestamp timestamp_ntz, country string, name string, ticker string, price double")
    assert keys.groupBy("type", "timestamp", "ticker").count().filter("count > 1").count() == 0


def test_raw_row_messages_parse_back_to_source(spark, sf_small):
    landed = {(r["run_id"], r["line_no"]): r for r in landed_quotes(spark, sf_small).collect()}
    messages = ingest.raw_row_messages(landed_quotes(spark, sf_small)).collect()
    assert len(messages) == len(landed)
    for m in messages:
        src = landed[(m["run_id"], m["line_no"])]
        body = json.loads(m["payload"])
        assert m["msg_key"] is None
        assert m["topic"] == schemas.RAW_ROW_TOPICS[src["type"]]
        assert body["timestamp"] == src["timestamp"].strftime("%Y-%m-%d %H:%M:%S")
        assert body["ticker"] == src["ticker"] and body["name"] == src["name"]
        assert body["price"] == src["price"]
        assert ("country" in body) == (src["type"] == "index")
        if src["type"] == "index":
            assert body["country"] == src["country"]


def test_tick_publish_payloads(spark, sf_small, work_dir):
    sink = MessageSink(folder=os.path.join(work_dir, "ticks"))
    messages = ingest.tick_publish(spark, sf_small, sink).collect()
    snap = analytics.price_analytics(spark, sf_small)
    snap = {r["ticker"]: r for r in snap.join(snap.groupBy("type").agg(F.max("timestamp").alias("timestamp")), ["type", "timestamp"]).collect()}
    assert {m["ticker"] for m in messages} == set(snap)
    for m in messages:
        body = json.loads(m["payload"])
        src = snap[m["ticker"]]
        assert m["topic"] == "market.ticks" and m["msg_key"] == f"{body['type']}|{m['ticker']}"
        assert body["price"] == (None if src["close"] is None else round(src["close"], 2)) or math.isclose(body["price"], src["close"], abs_tol=0.0051)
        if src["daily_return"] is None:
            assert body["daily_return"] is None
        else:
            assert math.isclose(body["daily_return"], src["daily_return"], abs_tol=5.1e-7)
    assert spark.read.json(os.path.join(work_dir, "ticks")).count() == len(messages)


def test_missing_broker_does_not_stop_the_job(spark, sf_small):
    sink = MessageSink(bootstrap_servers="127.0.0.1:1", retries=2, retry_wait=0.0)
    assert sink.publish(ingest.raw_row_messages(landed_quotes(spark, sf_small)).limit(3)) is False


def test_analytics_export_reads_back_equal(spark, sf_small, work_dir):
    back = spark_rows(analytics.analytics_export(spark, sf_small, work_dir))
    assert_same_rows(back, spark_rows(analytics.price_analytics(spark, sf_small)), rel=0.0)
    for asset in ("index", "commodity"):
        matrix = spark.read.option("header", "true").csv(os.path.join(work_dir, f"{asset}_correlation_matrix"))
        assert matrix.columns[0] == "ticker"
        assert matrix.count() == len(matrix.columns) - 1
        sharpe = spark.read.option("header", "true").csv(os.path.join(work_dir, f"{asset}_sharpe_ratios"))
        assert sharpe.columns == ["ticker", "sharpe_ratio"]


def test_raw_table_init_creates_missing_and_keeps_existing(spark, sf_small, work_dir):
    created = ingest.raw_table_init(spark, work_dir)
    assert created.count() == 0
    for asset, name in schemas.PRICE_TABLES.items():
        table = StoredTable(asset, os.path.join(work_dir, f"{name}.parquet"))
        assert table.read(spark).schema == schemas.PRICE_SCHEMAS[asset]
        assert os.path.exists(os.path.join(work_dir, f"{name}.parquet", "_table_key"))
    assert ingest.raw_table_init(spark, work_dir).count() == 0
    kept = ingest.raw_table_init(spark, sf_small).count()
    assert kept == sum(t.read(spark).count() for t in stored_tables(sf_small).values())


def test_returns_matrix_cells(spark, sf_small):
    matrix = analytics.returns_matrix(spark, sf_small)
    a = analytics.price_analytics(spark, sf_small)
    assert matrix.count() == a.select("type", "timestamp").distinct().count()
    tickers = sorted(r[0] for r in a.select("ticker").distinct().collect())
    assert matrix.columns == ["type", "timestamp", *tickers]
    sample = a.filter(F.col("daily_return").isNotNull()).orderBy("ticker", "timestamp").limit(20).collect()
    for r in sample:
        cell = matrix.filter((F.col("type") == r["type"]) & (F.col("timestamp") == F.lit(r["timestamp"]))).select(F.col(f"`{r['ticker']}`")).first()[0]
        assert cell == r["daily_return"]
