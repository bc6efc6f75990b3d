"""Landed quote downloads: parsing, normalisation to long price rows, ingest windows.

A quote download is one ``fetch_runs`` row (its request) and its payload
rows in ``quote_rows``.  Normalisation keeps only successful runs, usable
closes, strictly parsed bar times and tickers of the run's asset class
(exact text), and labels each row from the instrument dimension.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.tables import broadcast_if_small, read_table

DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_bar_time(col: Column, allow_date_only: bool = True) -> Column:
    """Strictly parse 'yyyy-MM-dd HH:mm:ss' (or 'yyyy-MM-dd' as midnight) to timestamp_ntz.

    Any other text, an impossible date or time, empty or NULL gives NULL.
    The fields are taken from the validated text and assembled without a
    time zone, so the session zone (and its daylight-saving gaps) cannot
    shift or reject a bar time.
    """
    full = col.rlike(DATETIME_PATTERN)
    day_only = col.rlike(DATE_PATTERN) if allow_date_only else F.lit(False)

    def part(start: int, length: int) -> Column:
        return F.substring(col, start, length).cast("int")

    hour = F.when(full, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(full, part(15, 2)).otherwise(F.lit(0))
    second = F.when(full, part(18, 2)).otherwise(F.lit(0))
    built = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute, second.cast("decimal(8,6)"))
    return F.when((full | day_only) & (second < 60), built)


def _local_time(when: Column) -> Column:
    """Date text without zero fractions and zone offset: a bar belongs to the day of its exchange."""
    return F.regexp_replace(when, r"(?<=:[0-9]{2})(\.0+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z", "")


def successful_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("http_status") == 200)


def normalize_quotes(runs: DataFrame, quote_rows: DataFrame, instruments: DataFrame, asset_type: str | None = None) -> DataFrame:
    """Usable landed rows as long price rows.

    Output: type, run_id, line_no, requested_at, timestamp, country, name,
    ticker, price.  ``country`` is NULL for commodities.  Repeated lines and
    bars landed by several runs are all kept.
    """
    ok_runs = successful_runs(runs)
    dims = instruments.select(
        F.col("ticker").alias("_dim_ticker"),
        F.col("type").alias("_dim_type"),
        F.when(F.col("type") == "index", F.col("country")).alias("_dim_country"),
        F.col("name").alias("_dim_name"),
    )
    if asset_type is not None:
        ok_runs = ok_runs.filter(F.col("asset_type") == asset_type)
        dims = dims.filter(F.col("_dim_type") == asset_type)
    ok_runs = ok_runs.select("run_id", "asset_type", "requested_at")
    rows = (
        quote_rows.filter(F.col("close").isNotNull() & ~F.isnan("close"))
        .withColumn("timestamp", parse_bar_time(F.col("bar_time")))
        .filter(F.col("timestamp").isNotNull())
        .join(broadcast_if_small(ok_runs), "run_id")
    )
    joined = rows.join(
        broadcast_if_small(dims),
        (F.col("ticker") == F.col("_dim_ticker")) & (F.col("asset_type") == F.col("_dim_type")),
    )
    return joined.select(
        F.col("asset_type").alias("type"),
        "run_id",
        "line_no",
        "requested_at",
        "timestamp",
        F.col("_dim_country").alias("country"),
        F.col("_dim_name").alias("name"),
        "ticker",
        F.col("close").alias("price"),
    )


def landed_quotes(spark: SparkSession, data_dir: str, asset_type: str | None = None) -> DataFrame:
    return normalize_quotes(
        read_table(spark, data_dir, "fetch_runs"),
        read_table(spark, data_dir, "quote_rows"),
        read_table(spark, data_dir, "instruments"),
        asset_type,
    )


def normalize_index_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed index downloads as long rows with country and name."""
    return landed_quotes(spark, data_dir, "index").select(
        "run_id", "line_no", "timestamp", "country", "name", "ticker", "price"
    )


def normalize_commodity_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed commodity downloads as long rows with name."""
    return landed_quotes(spark, data_dir, "commodity").select("run_id", "line_no", "timestamp", "name", "ticker", "price")


BACKFILL_DAYS = 90
INCREMENTAL_DAYS = 3


def lookback_days(stored_rows: int, backfill: bool = False) -> int:
    """90 days for an empty table or an explicit backfill, else 3."""
    return BACKFILL_DAYS if backfill or stored_rows == 0 else INCREMENTAL_DAYS


def ingest_window(as_of: date, stored_rows: int, backfill: bool = False) -> tuple[int, date, date]:
    days = lookback_days(stored_rows, backfill)
    return days, as_of - timedelta(days=days), as_of


def _label(long: DataFrame, instruments: DataFrame, asset_type: str) -> DataFrame:
    dims = instruments.filter(F.col("type") == asset_type).select(
        F.col("ticker").alias("_dim_ticker"),
        F.when(F.col("type") == "index", F.col("country")).alias("country"),
        F.col("name"),
    )
    joined = long.join(broadcast_if_small(dims), F.col("ticker") == F.col("_dim_ticker"), "inner")
    return joined.select(
        F.lit(asset_type).alias("type"), "timestamp", "country", "name", "ticker", F.col("close").alias("price")
    )


def wide_quotes_to_long(wide: DataFrame, instruments: DataFrame, asset_type: str = "index", date_col: str = "Date") -> DataFrame:
    """A wide download (a date column, then one close column per ticker) as long price rows.

    Columns are unpivoted in one scan; missing or NaN closes and rows whose
    date does not parse are dropped; tickers absent from the dimension (for
    the asset class) drop out, and a ticker absent from the download simply
    has no column.  Output: type, timestamp, country, name, ticker, price.
    """
    tickers = [c for c in wide.columns if c != date_col]
    long = wide.select(
        F.col(f"`{date_col}`").cast("string").alias("_when"),
        *[F.col(f"`{t}`").cast("double").alias(t) for t in tickers],
    ).unpivot(["_when"], tickers, "ticker", "close")
    long = long.withColumn("timestamp", parse_bar_time(_local_time(F.col("_when"))))
    long = long.filter(F.col("close").isNotNull() & ~F.isnan("close") & F.col("timestamp").isNotNull())
    return _label(long, instruments, asset_type)


def stack_histories(histories: dict[str, DataFrame], instruments: DataFrame, asset_type: str = "commodity", date_col: str = "Date", close_col: str = "Close") -> DataFrame:
    """Per-ticker histories (each a date and a close column) stacked into long price rows.

    Rows without a parseable date or with a missing close are dropped, as
    are tickers absent from the dimension.  One union, no per-ticker job.
    """
    parts = [
        df.select(
            F.lit(ticker).alias("ticker"),
            F.col(f"`{date_col}`").cast("string").alias("_when"),
            F.col(f"`{close_col}`").cast("double").alias("close"),
        )
        for ticker, df in histories.items()
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    long = long.withColumn("timestamp", parse_bar_time(_local_time(F.col("_when"))))
    long = long.filter(F.col("close").isNotNull() & ~F.isnan("close") & F.col("timestamp").isNotNull())
    return _label(long, instruments, asset_type)
