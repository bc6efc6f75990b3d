"""Jobs that add computed columns to the data set's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions import columns as fx
from pricelake.plans.ingest import landed_vs_stored
from pricelake.plans.models import returns_frame
from pricelake.sources.messages import decoded_ticks
from pricelake.sources.tables import broadcast_if_small, read_prices, read_table


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: landed rows per landed ticker, NULL when nothing landed."""
    runs = read_table(spark, data_dir, "fetch_runs").select("run_id")
    per_run = read_table(spark, data_dir, "quote_rows").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_distinct("ticker").alias("landed_tickers")
    )
    joined = runs.join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce("landed_rows", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce("landed_tickers", F.lit(0)).cast("bigint").alias("landed_tickers"),
    )
    return joined.withColumn("rows_per_ticker", fx.safe_divide("landed_rows", "landed_tickers"))


def safe_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: rows in stored prices, landed quotes and decoded ticks, and their NULL-safe total.

    The three sources are reduced to (ticker, source, rows) and combined with
    one grouped aggregation instead of two full outer joins.
    """
    stored = read_prices(spark, data_dir).groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).withColumn("src", F.lit("stored"))
    landed = read_table(spark, data_dir, "quote_rows").groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).withColumn("src", F.lit("landed"))
    ticks = decoded_ticks(read_table(spark, data_dir, "tick_messages")).groupBy("ticker").agg(F.count(F.lit(1)).alias("n")).withColumn("src", F.lit("tick"))
    parts = stored.unionByName(landed).unionByName(ticks).filter(F.col("ticker").isNotNull())
    wide = parts.groupBy("ticker").agg(
        F.sum(F.when(F.col("src") == "stored", F.col("n"))).alias("stored_bars"),
        F.sum(F.when(F.col("src") == "landed", F.col("n"))).alias("landed_rows"),
        F.sum(F.when(F.col("src") == "tick", F.col("n"))).alias("tick_rows"),
    )
    return wide.withColumn("total_rows", fx.safe_add(["stored_bars", "landed_rows", "tick_rows"]).cast("bigint"))


def safe_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed quote with a stored bar of the same key: landed minus stored, NULL as zero."""
    rows = landed_vs_stored(spark, data_dir)
    return rows.select(
        "run_id", "line_no", "stored_price", "landed_price",
        fx.safe_subtract(["landed_price", "stored_price"]).cast("double").alias("revision"),
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable MD5 key for every stored daily bar from ticker and timestamp."""
    prices = read_prices(spark, data_dir)
    return prices.select("type", "ticker", "timestamp", fx.surrogate_key(["ticker", "timestamp"]).alias("price_key"))


def return_buckets(spark: SparkSession, data_dir: str, low: float = -0.1, high: float = 0.1, buckets: int = 20) -> DataFrame:
    """Histogram of daily returns per asset class with under- and overflow buckets."""
    returns = returns_frame(read_prices(spark, data_dir))
    return returns.groupBy(
        "type", fx.width_bucket("daily_return", low, high, buckets).cast("int").alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def exchange_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance for every ordered pair of located exchanges.

    The exchange list is a fixed-size reference table; the pairing is a
    broadcast nested-loop join on ``from_code != to_code`` whose build side
    passes the size check.
    """
    located = read_table(spark, data_dir, "exchanges").filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("exchange_code", "latitude", "longitude")
    a = located.select(F.col("exchange_code").alias("from_code"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    b = located.select(F.col("exchange_code").alias("to_code"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    pairs = a.join(broadcast_if_small(b), F.col("from_code") != F.col("to_code"), "inner")
    return pairs.select(
        "from_code",
        "to_code",
        fx.haversine_distance("lat1", "lon1", "lat2", "lon2", "mi").alias("distance_mi"),
        fx.haversine_distance("lat1", "lon1", "lat2", "lon2", "km").alias("distance_km"),
    )


def url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "fetch_runs")
    return runs.select("run_id", fx.url_host("request_url").alias("url_host"))


def url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "fetch_runs")
    return runs.select("run_id", fx.url_path("request_url").alias("url_path"))


def url_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "fetch_runs")
    return runs.select(
        "run_id",
        fx.url_parameter("request_url", "range").alias("range_value"),
        fx.url_parameter("request_url", "medium").alias("medium_value"),
    )
