"""Daily ingest of landed quote downloads into the stored price tables.

The stored key is (timestamp, ticker) and a stored row always wins: new
landed bars are appended only for absent keys (insert-if-absent), so a
revised close is ignored and a rerun on the same landings appends nothing.
Every usable landed row is also published to its raw-row topic.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import timeseries as ts
from pricelake.session import new_run_dir
from pricelake.sources import messages as msg
from pricelake.sources.quotes import ingest_window, landed_quotes, normalize_quotes, parse_bar_time
from pricelake.sources.storage import path_exists, write_text
from pricelake.plans.analytics import price_analytics
from pricelake.sources.tables import (
    StoredTable,
    broadcast_if_small,
    nan_to_null,
    ntz_literal,
    read_table,
    stored_tables,
    with_type,
)

PRICE_COLUMNS = ["type", "timestamp", "country", "name", "ticker", "price"]
KEY = ["type", "timestamp", "ticker"]


def stored_keys_in_range(stored: DataFrame, candidates: DataFrame, *more: Column) -> DataFrame:
    """Stored keys, and ``more`` columns, restricted to the candidates' time range.

    The bounds are one tiny aggregate; the filter is pushed into the Parquet
    scan, so only row groups overlapping the landed dates are read.
    """
    bounds = candidates.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    keys = stored.select(*KEY, *more)
    if bounds is None or bounds["lo"] is None:
        return keys.limit(0)
    return keys.filter(
        (F.col("timestamp") >= ntz_literal(bounds["lo"])) & (F.col("timestamp") <= ntz_literal(bounds["hi"]))
    )


def first_landing_per_key(candidates: DataFrame) -> DataFrame:
    """Among landed rows of one key, the earliest request wins, then the lowest run_id, then line_no."""
    w = Window.partitionBy(*KEY).orderBy("requested_at", "run_id", "line_no")
    return candidates.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def new_rows_for(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed rows whose key is absent from the stored table, one per key."""
    absent = candidates.join(stored_keys_in_range(stored, candidates), KEY, "left_anti")
    return first_landing_per_key(absent).select(*PRICE_COLUMNS)


def stored_prices(spark: SparkSession, tables: dict[str, StoredTable]) -> DataFrame:
    parts = [with_type(t.read(spark), asset) for asset, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed bars an append would add to the stored tables."""
    return new_rows_for(landed_quotes(spark, data_dir), stored_prices(spark, stored_tables(data_dir)))


def raw_row_messages(landed: DataFrame) -> DataFrame:
    """One unkeyed JSON message per usable landed row for index_data / commodity_data."""
    topic = F.when(F.col("type") == "index", schemas.RAW_ROW_TOPICS["index"]).otherwise(
        schemas.RAW_ROW_TOPICS["commodity"]
    )
    index_payload = msg.json_payload(
        [
            ("timestamp", msg.format_ts(F.col("timestamp"))),
            ("country", F.col("country")),
            ("name", F.col("name")),
            ("ticker", F.col("ticker")),
            ("price", F.col("price")),
        ]
    )
    commodity_payload = msg.json_payload(
        [
            ("timestamp", msg.format_ts(F.col("timestamp"))),
            ("name", F.col("name")),
            ("ticker", F.col("ticker")),
            ("price", F.col("price")),
        ]
    )
    payload = F.when(F.col("type") == "index", index_payload).otherwise(commodity_payload)
    return landed.select(
        "run_id", "line_no", topic.alias("topic"), F.lit(None).cast("string").alias("msg_key"), payload.alias("payload")
    )


def raw_rows_publish(spark: SparkSession, data_dir: str, sink: msg.MessageSink | None = None) -> DataFrame:
    """Encode every usable landed row as a raw-row message and send it."""
    messages = raw_row_messages(landed_quotes(spark, data_dir))
    sink = sink or msg.MessageSink(folder=f"{new_run_dir(spark, 'raw_rows_publish')}/messages")
    sink.publish(messages)
    return messages


def append_landed(landed: DataFrame, tables: dict[str, StoredTable], warehouse: str, sink: msg.MessageSink | None = None) -> DataFrame:
    """Append the landed bars that the stored tables lack, publish all landed rows, and return the appended ones.

    The normalised landings are staged once and every later step reads the
    staged copy (time bounds, new keys, messages), so the quote rows are
    scanned and joined once.  New rows are staged too before the append,
    because the plan reads the tables it extends.  Each asset class is
    appended on its own.
    """
    spark = landed.sparkSession
    run_stage = f"{warehouse.rstrip('/')}/_staging/{new_run_dir(spark, 'ingest').rsplit('/', 1)[-1]}"
    landed.write.mode("overwrite").parquet(f"{run_stage}/landed")
    landed = spark.read.parquet(f"{run_stage}/landed")
    new_rows_for(landed, stored_prices(spark, tables)).write.mode("overwrite").parquet(f"{run_stage}/new")
    staged = spark.read.parquet(f"{run_stage}/new")
    for asset, table in tables.items():
        rows = staged.filter(F.col("type") == asset)
        if not rows.isEmpty():
            table.append(rows)
    (sink or msg.MessageSink(folder=f"{warehouse.rstrip('/')}/_messages")).publish(raw_row_messages(landed))
    return staged


def ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    sink: msg.MessageSink | None = None,
) -> DataFrame:
    """Append new landed bars to the stored tables (extended in ``warehouse``), publish, and return the tables after that."""
    tables = stored_tables(data_dir, warehouse)
    append_landed(landed_quotes(spark, data_dir), tables, warehouse, sink)
    return stored_prices(spark, tables).select(*PRICE_COLUMNS)


def windowed_ingest(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    backfill: bool = False,
    warehouse: str | None = None,
    sink: msg.MessageSink | None = None,
) -> DataFrame:
    """Ingest only the bars of each stored table's lookback window; returns the appended bars.

    The windows are decided before anything is appended.  Bar times are text
    that sorts by time, so the widest window already limits the scan.
    """
    warehouse = warehouse or new_run_dir(spark, "windowed_ingest")
    tables = stored_tables(data_dir, warehouse)
    windows = lookback_windows(spark, data_dir, tables, as_of, backfill)
    begin, end = min(w[3] for w in windows), max(w[4] for w in windows)
    bar = F.col("bar_time")
    rows = read_table(spark, data_dir, "quote_rows").where(
        (bar >= begin.isoformat()) & (bar < (end + timedelta(days=1)).isoformat())
    )
    landed = normalize_quotes(read_table(spark, data_dir, "fetch_runs"), rows, read_table(spark, data_dir, "instruments"))
    day, inside, days = F.col("timestamp").cast("date"), F.lit(False), F.lit(None).cast("int")
    for asset, _, lookback, start, last in windows:
        own = F.col("type") == asset
        inside = inside | (own & day.between(start, last))
        days = F.when(own, F.lit(lookback)).otherwise(days)
    appended = append_landed(landed.where(inside), tables, warehouse, sink)
    return appended.select(*PRICE_COLUMNS, days.alias("lookback_days"))


def ingest_quotes(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Daily ingest over a data set; the stored tables are extended in a fresh warehouse folder."""
    return ingest(spark, data_dir, warehouse or new_run_dir(spark, "ingest_quotes"))


def lookback_windows(
    spark: SparkSession, data_dir: str, tables: dict[str, StoredTable], as_of: date | None = None, backfill: bool = False
) -> list[tuple[str, int, int, date, date]]:
    """Per stored table its asset class, row count, lookback days and the first and last day to ingest."""
    if as_of is None:
        as_of = read_table(spark, data_dir, "fetch_runs").agg(F.max(F.to_date("requested_at"))).first()[0]
    counts = [(asset, table.read(spark).count()) for asset, table in tables.items()]
    return [(asset, n, *ingest_window(as_of, n, backfill)) for asset, n in counts]


def ingest_lookback(spark: SparkSession, data_dir: str, as_of: date | None = None, backfill: bool = False) -> DataFrame:
    """Per stored table: row count, lookback days and the [start, end] ingest window."""
    return spark.createDataFrame(
        lookback_windows(spark, data_dir, stored_tables(data_dir), as_of, backfill),
        "asset_type string, stored_rows bigint, lookback_days int, window_start date, window_end date",
    )


def init_raw_tables(spark: SparkSession, location: str) -> dict[str, StoredTable]:
    """Create each missing price table empty, with its schema and key; never touch an existing one."""
    tables = {}
    for asset, name in schemas.PRICE_TABLES.items():
        path = f"{location.rstrip('/')}/{name}.parquet"
        table = StoredTable(asset, path)
        if not table.exists(spark):
            spark.createDataFrame([], schemas.PRICE_SCHEMAS[asset]).write.mode("ignore").parquet(path)
            key_file = f"{path}/_table_key"
            if not path_exists(spark, key_file):
                write_text(spark, key_file, "timestamp,ticker\n")
        tables[asset] = table
    return tables


def raw_table_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the raw price tables in ``data_dir`` when absent and return their rows."""
    tables = init_raw_tables(spark, data_dir)
    return stored_prices(spark, tables).select(*PRICE_COLUMNS)


def instrument_dimension_frame(instruments: DataFrame) -> DataFrame:
    return instruments.select("type", "country", "name", "ticker")


def instrument_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the instrument dimension as one compact table for broadcast joins."""
    out_dir = out_dir or new_run_dir(spark, "instrument_dimension")
    dim = instrument_dimension_frame(read_table(spark, data_dir, "instruments"))
    dim.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/instruments")
    return spark.read.parquet(f"{out_dir}/instruments")


def landed_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows matched on (type, timestamp, ticker) to the stored bar; stored NaN as NULL."""
    landed = landed_quotes(spark, data_dir)
    stored = stored_prices(spark, stored_tables(data_dir)).select(
        *KEY, nan_to_null("price").alias("stored_price")
    )
    return landed.join(stored, KEY, "inner").withColumnRenamed("price", "landed_price")


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed closes that differ from the stored price of the same key."""
    rows = landed_vs_stored(spark, data_dir).filter(~F.col("landed_price").eqNullSafe(F.col("stored_price")))
    return rows.select(
        "type",
        "ticker",
        "timestamp",
        "run_id",
        "line_no",
        "stored_price",
        "landed_price",
        F.try_divide(F.col("landed_price") - F.col("stored_price"), F.col("stored_price")).alias("rel_change"),
    )


def latest_landings(landed: DataFrame) -> DataFrame:
    """Of each bar's landed rows the one of the most recent run; ties go to the higher run, then line."""
    w = Window.partitionBy("type", "ticker", "timestamp").orderBy(
        F.desc("requested_at"), F.desc("run_id"), F.desc("line_no")
    )
    return landed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (ticker, bar timestamp) the close of the most recent successful run."""
    rows = latest_landings(landed_quotes(spark, data_dir))
    return rows.select("type", "ticker", "timestamp", "price", "run_id", "requested_at")


def price_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every close that a bar has had in landed downloads, and from when until when it was the latest known.

    A run of equal closes is one version; a close that comes back after another
    one is a new version.  Of the rows of one request time the highest run and
    line count.
    """
    bar = ["type", "ticker", "timestamp"]
    latest = F.max(F.struct("run_id", "line_no", "price"))["price"].alias("price")
    known = landed_quotes(spark, data_dir).groupBy(*bar, "requested_at").agg(latest)
    in_order = Window.partitionBy(*bar).orderBy("requested_at")
    changed = known.withColumn("before", F.lag("price").over(in_order)).where("before is null or before != price")
    return changed.select(
        *bar,
        F.row_number().over(in_order).cast("long").alias("version"),
        "price",
        F.col("requested_at").alias("valid_from"),
        F.lead("requested_at").over(in_order).alias("valid_to"),
    )


def missing_requested_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful run, requested tickers without any usable landed quote."""
    runs = read_table(spark, data_dir, "fetch_runs").filter(F.col("http_status") == 200)
    requested = runs.select(
        "run_id", "asset_type", "requested_at", F.explode(F.array_distinct("requested_tickers")).alias("ticker")
    )
    landed = landed_quotes(spark, data_dir).select("run_id", "ticker").distinct()
    return requested.join(landed, ["run_id", "ticker"], "left_anti").select("run_id", "asset_type", "requested_at", "ticker")


def tick_messages_for_snapshot(analytics: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keyed JSON tick messages for each asset class's latest snapshot of the analytics."""
    snap = ts.latest_snapshot(analytics, ("type",))
    dims = instruments.select(F.col("ticker").alias("_t"), F.col("type").alias("_asset"))
    joined = snap.join(broadcast_if_small(dims), F.col("ticker") == F.col("_t"), "left")
    asset = F.coalesce(F.col("_asset"), F.lit("unknown"))
    payload = msg.json_payload(
        [
            ("timestamp", msg.format_ts(F.col("timestamp"))),
            ("ticker", F.col("ticker")),
            ("price", F.round(F.col("close"), 2)),
            ("daily_return", F.round(F.col("daily_return"), 6)),
            ("type", asset),
        ]
    )
    return joined.select(
        "ticker",
        "timestamp",
        F.lit(schemas.TICK_TOPIC).alias("topic"),
        F.concat_ws("|", asset, F.col("ticker")).alias("msg_key"),
        payload.alias("payload"),
    )


def tick_publish(spark: SparkSession, data_dir: str, sink: msg.MessageSink | None = None) -> DataFrame:
    """Publish each class's latest snapshot as keyed tick messages (retried, never fatal)."""
    messages = tick_messages_for_snapshot(price_analytics(spark, data_dir), read_table(spark, data_dir, "instruments"))
    if not messages.isEmpty():
        sink = sink or msg.MessageSink(folder=f"{new_run_dir(spark, 'tick_publish')}/messages")
        sink.publish(messages)
    return messages


def run_landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run: what landed, what was usable, and why the rest was dropped.

    Each landed row is classified once, in this order: no usable close
    (NULL or NaN), unparseable bar time, ticker not in the dimension for the
    run's asset class, else usable; rows of failed runs are never usable.
    Requested tickers count once per run; ``missing_tickers`` are requested
    tickers without a usable row.  One aggregation over the quote rows, one
    over the requested lists, joined to the runs (all of them, failed ones
    included).
    """
    runs = read_table(spark, data_dir, "fetch_runs")
    rows = read_table(spark, data_dir, "quote_rows")
    dims = read_table(spark, data_dir, "instruments").select(
        F.col("ticker").alias("_dim_ticker"), F.col("type").alias("_dim_type")
    )
    run_info = runs.select("run_id", "asset_type", "http_status")
    classified = rows.join(broadcast_if_small(run_info), "run_id", "left").join(
        broadcast_if_small(dims),
        (F.col("ticker") == F.col("_dim_ticker")) & (F.col("asset_type") == F.col("_dim_type")),
        "left",
    )
    no_close = F.col("close").isNull() | F.isnan("close")
    bad_time = parse_bar_time(F.col("bar_time")).isNull()
    unknown = F.col("_dim_ticker").isNull()
    usable = ~no_close & ~bad_time & ~unknown & (F.col("http_status") == 200)
    per_run = classified.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(usable).alias("usable_rows"),
        F.count_if(no_close).alias("dropped_no_close"),
        F.count_if(~no_close & bad_time).alias("dropped_bad_bar_time"),
        F.count_if(~no_close & ~bad_time & unknown).alias("dropped_unknown_ticker"),
        F.count_distinct(F.when(usable, F.col("ticker"))).alias("landed_tickers"),
    )
    requested = runs.select("run_id", F.explode(F.array_distinct("requested_tickers")).alias("ticker"))
    got = classified.filter(usable).select("run_id", "ticker").distinct()
    missing = requested.join(got, ["run_id", "ticker"], "left_anti").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("missing_tickers")
    )
    n_requested = runs.select("run_id", F.size(F.array_distinct("requested_tickers")).alias("requested_tickers"))
    out = (
        runs.select("run_id", "asset_type", "requested_at", "http_status")
        .join(n_requested, "run_id", "left")
        .join(per_run, "run_id", "left")
        .join(missing, "run_id", "left")
    )
    counts = ["landed_rows", "usable_rows", "dropped_no_close", "dropped_bad_bar_time", "dropped_unknown_ticker", "landed_tickers", "missing_tickers"]
    return out.select(
        "run_id", "asset_type", "requested_at", "http_status",
        F.col("requested_tickers").cast("bigint").alias("requested_tickers"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
