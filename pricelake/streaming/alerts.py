"""Alerts on ticks whose price lies implausibly far from the ticker's last stored close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.plans.ticks import dated_ticks
from pricelake.session import new_run_dir
from pricelake.sources.messages import decode_ticks
from pricelake.sources.tables import nan_to_null, read_prices
from pricelake.streaming.jobs import StreamSource, batch_dir, data_set_source, read_batches, run_batches

MAX_MOVE = 0.5
MESSAGE = ["msg_key", "payload"]
POSITION = ["arrival_ts", "kafka_partition", "msg_offset"]
ALERT = ["ticker", "tick_time", "price", "ref_time", "ref_close", "move"]


def usable_closes(prices: DataFrame) -> DataFrame:
    """The last bar with a price other than 0 of each ticker and day; at equal times the index table wins."""
    bar = F.struct(F.col("timestamp").alias("time"), (F.col("type") == "index").alias("index"), F.col("price").alias("close"))
    valid = prices.withColumn("price", nan_to_null("price")).where("price != 0")
    return valid.groupBy("ticker", F.to_date("timestamp").alias("bar_date")).agg(F.max(bar).alias("bar"))


def closes_before(days: DataFrame, closes: DataFrame) -> DataFrame:
    """For each wanted (ticker, bar_date) the latest close of an earlier day, if there is one.

    Days are distinct, so a ticker with most of the ticks weighs no more than its calendar.
    """
    wanted = days.select("ticker", "bar_date").distinct()
    history = closes.join(wanted.select("ticker").distinct(), "ticker", "left_semi")
    both = wanted.withColumn("wanted", F.lit(True)).unionByName(history, allowMissingColumns=True)
    earlier = Window.partitionBy("ticker").orderBy("bar_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A close counts from the day after its own.
    placed = both.withColumn("bar_date", F.when(F.col("wanted"), F.col("bar_date")).otherwise(F.date_add("bar_date", 1)))
    found = placed.withColumn("bar", F.max("bar").over(earlier)).where("wanted and bar is not null")
    return found.select("ticker", "bar_date", F.col("bar.time").alias("ref_time"), F.col("bar.close").alias("ref_close"))


def raise_alerts(batch: DataFrame, batch_id: int, closes_path: str, work_dir: str) -> None:
    """Write the alerts of one micro-batch, one row per message; ``raised`` marks those that no earlier batch had.

    A copy of a message that comes later isn't raised again, but kept: its place
    in the log may be the earlier one.
    """
    spark, root = batch.sparkSession, f"{work_dir}/alerts"
    ticks = dated_ticks(decode_ticks(batch, keep=(*MESSAGE, *POSITION)).where("_decodable and price is not null"))
    closes = closes_before(ticks, spark.read.parquet(closes_path))
    move = (F.col("price") - F.col("ref_close")) / F.col("ref_close")
    far = ticks.join(closes, ["ticker", "bar_date"]).withColumn("move", move).where(F.abs("move") > MAX_MOVE)
    found = first_copies(far.withColumnRenamed("bar_ts", "tick_time"))
    earlier = read_batches(spark, root)
    if earlier is None:
        found = found.withColumn("raised", F.lit(True))
    else:
        seen = earlier.where(F.col("batch_id") < batch_id).select(*[F.col(c).alias(f"_{c}") for c in MESSAGE]).distinct()
        same = F.col("payload").eqNullSafe(F.col("_payload")) & F.col("msg_key").eqNullSafe(F.col("_msg_key"))
        found = found.join(seen, same, "left").select(*found.columns, F.col("_payload").isNull().alias("raised"))
    found.write.mode("overwrite").parquet(batch_dir(root, batch_id))


def first_copies(alerts: DataFrame) -> DataFrame:
    """One row per message key and payload, that of the copy that arrived first."""
    first = F.min(F.struct(*POSITION, *ALERT)).alias("first")
    return alerts.groupBy(*MESSAGE).agg(first).select(*MESSAGE, "first.*")


def run_price_alerts(
    spark: SparkSession, source: StreamSource, prices: DataFrame, work_dir: str, trigger: dict | None = None
) -> None:
    """Watch the tick stream and raise each alert once, also after a restart in the same ``work_dir``."""
    closes = f"{work_dir}/closes"
    usable_closes(prices).write.mode("overwrite").parquet(closes)
    run_batches(
        source.read(spark, [schemas.TICK_TOPIC]),
        lambda batch, batch_id: raise_alerts(batch, batch_id, closes, work_dir),
        f"{work_dir}/checkpoints/price_alerts",
        trigger,
    )


def alert_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """All alerts so far, each at the place of its message's first copy."""
    return first_copies(spark.read.parquet(f"{work_dir}/alerts")).select("kafka_partition", "msg_offset", *ALERT)


def price_alerts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts of a data set's tick stream against its stored prices."""
    work_dir = work_dir or new_run_dir(spark, "price_alerts")
    run_price_alerts(spark, data_set_source(data_dir), read_prices(spark, data_dir), work_dir)
    return alert_table(spark, work_dir)
