"""Declared schemas for every table and message the jobs read or write.

Every boundary uses an explicit StructType so that scans never infer types
and a changed upstream file fails loudly instead of silently re-typing.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

EXCHANGES = T.StructType(
    [
        T.StructField("exchange_code", T.StringType()),
        T.StructField("exchange_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

INSTRUMENTS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

INDEX_PRICES = T.StructType(
    [
        T.StructField("timestamp", TS),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

COMMODITY_PRICES = T.StructType(
    [
        T.StructField("timestamp", TS),
        T.StructField("name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

UNIVERSE_CLOSES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("timestamp", TS),
        T.StructField("price", T.DoubleType()),
    ]
)

FETCH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("requested_at", TS),
        T.StructField("lookback", T.StringType()),
        T.StructField("full_backfill", T.BooleanType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("requested_tickers", T.ArrayType(T.StringType())),
    ]
)

QUOTE_ROWS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_time", T.StringType()),
        T.StructField("close", T.DoubleType()),
    ]
)

# Landed quotes delivered as headed CSV: the bar time is parsed on read.
QUOTE_ROWS_CSV = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_time", TS),
        T.StructField("close", T.DoubleType()),
    ]
)

TICK_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("arrival_ts", TS),
    ]
)

TICK_LANDINGS = T.StructType([T.StructField("landing_id", T.LongType()), T.StructField("landed_at", TS)])

# JSON body of a message on the tick topic.
TICK_PAYLOAD = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("daily_return", T.DoubleType()),
        T.StructField("type", T.StringType()),
    ]
)

# JSON body of a raw-row message on the index_data / commodity_data topics.
RAW_ROW_PAYLOAD = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# The unified price frame used by every time-series job.
PRICES = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("timestamp", TS),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

TABLES = {
    "exchanges": EXCHANGES,
    "instruments": INSTRUMENTS,
    "index_prices": INDEX_PRICES,
    "commodity_prices": COMMODITY_PRICES,
    "fetch_runs": FETCH_RUNS,
    "quote_rows": QUOTE_ROWS,
    "tick_messages": TICK_MESSAGES,
    "tick_landings": TICK_LANDINGS,
    "universe_closes": UNIVERSE_CLOSES,
}

# Stored price tables by asset class.
PRICE_TABLES = {"index": "index_prices", "commodity": "commodity_prices"}
PRICE_SCHEMAS = {"index": INDEX_PRICES, "commodity": COMMODITY_PRICES}

# Topics of the message log.
TICK_TOPIC = "market.ticks"
RAW_ROW_TOPICS = {"index": "index_data", "commodity": "commodity_data"}
