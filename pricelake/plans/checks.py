"""Data-quality checks bound to the market data set.

Each job returns the violations of one check on the stored tables, the
landed quotes, the message log or the reference tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import quality as q
from pricelake.operators import suite
from pricelake.sources.messages import decoded_ticks
from pricelake.sources.tables import ntz_literal, read_prices, read_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored index bars whose price is NULL (NaN is a value)."""
    prices = read_table(spark, data_dir, "index_prices")
    return q.not_null_violations(prices, "price").select("timestamp", "ticker", "price")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded tick types outside {index, commodity}, with their row counts."""
    ticks = decoded_ticks(read_table(spark, data_dir, "tick_messages"))
    return q.accepted_values_violations(ticks, "type", ["index", "commodity"])


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bars whose price is not strictly positive (NULL and NaN pass)."""
    prices = read_prices(spark, data_dir)
    return q.accepted_range_violations(prices, "price", min_value=0, inclusive=False).select(
        "type", "timestamp", "ticker", "price"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument display names used by more than one instrument."""
    return q.unique_violations(read_table(spark, data_dir, "instruments"), "name")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, ticker, bar_time) tuples repeated within a run's payload."""
    rows = read_table(spark, data_dir, "quote_rows")
    return q.unique_combination_violations(rows, ["run_id", "ticker", "bar_time"])


def check_not_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed-request HTTP statuses that occur among fetch runs, with counts."""
    return q.not_accepted_values_violations(read_table(spark, data_dir, "fetch_runs"), "http_status", [429, 500, 503])


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments violating 'every index carries a country'."""
    dims = read_table(spark, data_dir, "instruments")
    pred = (F.col("type") == "commodity") | F.col("country").isNotNull()
    return q.expression_violations(dims, pred).select("ticker", "type", "country", "name")


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange cities and countries that are empty after trimming."""
    ex = read_table(spark, data_dir, "exchanges")
    parts = [
        q.not_empty_string_violations(ex, c).select("exchange_code", F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for c in ("city", "country")
    ]
    return parts[0].unionByName(parts[1])


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed tickers that never received a non-null close."""
    return q.at_least_one_violations(read_table(spark, data_dir, "quote_rows"), "close", ["ticker"])


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tickers whose price never changes (frozen quotes)."""
    prices = read_prices(spark, data_dir)
    return q.not_constant_violations(prices, "price", ["type", "ticker"]).select("type", "ticker", "price", "n_rows")


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed runs where fewer than 99% of quote rows carry a close."""
    rows = read_table(spark, data_dir, "quote_rows")
    return q.not_null_proportion_violations(rows, "close", 0.99, 1.0, ["run_id"])


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed quote rows with a close whose ticker has no instrument."""
    rows = read_table(spark, data_dir, "quote_rows")
    dims = read_table(spark, data_dir, "instruments")
    return q.relationship_violations(rows, "ticker", dims, "ticker", from_condition=F.col("close").isNotNull()).select(
        "run_id", "line_no", "ticker"
    )


def name_periods(prices: DataFrame) -> DataFrame:
    """Per (ticker, name): the first and last bar carrying that name."""
    return prices.groupBy("ticker", "name").agg(
        F.min("timestamp").alias("lower_bound"), F.max("timestamp").alias("upper_bound")
    )


def check_exclusive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping or zero-length name periods of a stored ticker."""
    periods = name_periods(read_prices(spark, data_dir))
    return q.exclusive_range_violations(
        periods, "lower_bound", "upper_bound", ["ticker"], "allowed", False, tie_breakers=["name"]
    ).select(
        "ticker", "name", "lower_bound", "upper_bound", "next_lower_bound"
    )


def check_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message offsets that do not follow the previous offset by one within a topic partition."""
    log = read_table(spark, data_dir, "tick_messages").select("topic", "kafka_partition", "msg_offset")
    out = q.sequential_violations(log, "msg_offset", 1, ["topic", "kafka_partition"])
    return out.select("topic", "kafka_partition", "msg_offset", F.col("previous_value").alias("previous_offset"))


# In the message log, rows equal in (topic, kafka_partition, msg_offset) are copies of one
# message, equal in every column.  Removing identical rows therefore only needs those three
# small columns (plus the grouping column), never the payloads, in the shuffle.
MESSAGE_IDENTITY = ["topic", "kafka_partition", "msg_offset"]


def distinct_messages(log: DataFrame, *extra: str) -> DataFrame:
    return log.select(*MESSAGE_IDENTITY, *extra).distinct()


def check_equal_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics whose row count changes when identical duplicate rows are removed."""
    log = read_table(spark, data_dir, "tick_messages")
    return q.equal_rowcount_violations(log, distinct_messages(log), ["topic"]).select(
        "topic", "count_a", "count_b", "difference"
    )


def check_fewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fails when the commodity table does not hold strictly fewer rows than the index table."""
    return q.fewer_rows_violations(
        read_table(spark, data_dir, "commodity_prices"), read_table(spark, data_dir, "index_prices")
    ).select("count_model", "count_compare", "failures")


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick-topic message keys whose count changes when redelivered copies are removed."""
    ticks = read_table(spark, data_dir, "tick_messages").filter(F.col("topic") == schemas.TICK_TOPIC)
    return q.cardinality_violations(ticks, "msg_key", distinct_messages(ticks, "msg_key"), "msg_key").select(
        "side", "msg_key", "n_records"
    )


def check_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange codes present in only one of the exchange list and the instruments."""
    a = read_table(spark, data_dir, "exchanges").select("exchange_code")
    b = read_table(spark, data_dir, "instruments").select("exchange_code")
    return q.equality_violations(a, b, ["exchange_code"])


def check_recency(spark: SparkSession, data_dir: str, as_of: datetime | None = None, days: int = 3) -> DataFrame:
    """Stored tickers whose latest bar is more than ``days`` days before ``as_of``.

    ``as_of`` defaults to the latest bar over both tables (one small aggregate).
    """
    prices = read_prices(spark, data_dir)
    if as_of is None:
        as_of = prices.agg(F.max("timestamp")).first()[0]
    as_of_col = ntz_literal(as_of)
    return q.recency_violations(prices, "timestamp", as_of_col, "DAY", days, ["type", "ticker"]).select(
        "type", "ticker", "latest", "threshold"
    )


# What is expected of the tables that deliveries and stored prices consist of.
DECLARED_CHECKS = (
    {"table": "index_prices", "kind": "not_null", "column": "price", "where": "timestamp >= '2025-01-01'", "error_after": 10},
    {"table": "commodity_prices", "kind": "accepted_range", "column": "price", "min_value": 0, "inclusive": False, "error_after": 10},
    {"table": "instruments", "kind": "unique", "column": "name", "where": "type = 'index'", "error_after": 5},
    {
        "table": "quote_rows",
        "kind": "unique_combination",
        "columns": ["run_id", "ticker", "bar_time"],
        "where": "close is not null",
        "error_after": 100,
    },
    {
        "table": "quote_rows",
        "kind": "relationships",
        "column": "ticker",
        "parent": "instruments",
        "field": "ticker",
        "where": "close is not null",
        "error_after": 100,
    },
    {"table": "fetch_runs", "kind": "accepted_values", "column": "http_status", "values": [200], "where": "lookback = '3d'", "error_after": 2},
    {"table": "index_prices", "kind": "recency", "field": "timestamp", "datepart": "DAY", "interval": 3, "group_by": ["ticker"], "error_after": 5},
    {"table": "commodity_prices", "kind": "fewer_rows", "compare": "index_prices"},
)


def check_suite(spark: SparkSession, data_dir: str, config: Iterable[Mapping[str, Any]] = DECLARED_CHECKS) -> DataFrame:
    """Outcome of every configured check over the tables of a data set, passing ones included."""
    declared = suite.checks_from(config)
    named = {c.table for c in declared} | {c.options[k] for c in declared for k in suite.TABLE_OPTIONS if k in c.options}
    return suite.run_checks({name: read_table(spark, data_dir, name) for name in named}, declared)
