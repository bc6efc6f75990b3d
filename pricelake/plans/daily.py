"""The whole daily run, and reports that compare months, countries and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import timeseries as ts
from pricelake.plans.analytics import price_analytics_frame
from pricelake.plans.ingest import ingest
from pricelake.plans.models import refresh_from
from pricelake.plans.report import SUMMARY_COLUMNS, daily_summary_frame
from pricelake.plans.ticks import tick_daily_close
from pricelake.session import new_run_dir
from pricelake.sources.tables import broadcast_if_small, nan_to_null, read_prices, read_table


def end_of_day_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ingest landed quotes, rebuild and check the models, and summarise the latest day from the updated prices.

    Every later step reads the stored tables as they are after the append.
    Failed checks of a row's asset class are counted beside it.  Another run in
    the same ``warehouse`` appends nothing and gives the same rows.
    """
    warehouse = warehouse or new_run_dir(spark, "end_of_day_run")
    prices = ingest(spark, data_dir, warehouse)
    checked = refresh_from(prices, f"{warehouse}/models")
    failed = checked.groupBy(F.split_part("table_name", F.lit("_"), F.lit(1)).alias("type")).agg(
        F.count_if(F.col("failures") > 0).alias("failed_checks")
    )
    # The checks run once, before the summary is written.
    failed = spark.createDataFrame(failed.collect(), failed.schema)
    summary = daily_summary_frame(price_analytics_frame(prices), read_table(spark, data_dir, "instruments"))
    found = summary.join(F.broadcast(failed), "type").select(*SUMMARY_COLUMNS, "failed_checks")
    path = f"{warehouse}/summary"
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path).orderBy("type", F.desc("daily_return"), "ticker")


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return of the indices of each country: their number, mean, best and worst.

    A month's return compares its last close with that of the latest earlier
    month that has one.  Equal returns go to the smaller ticker.
    """
    prices = read_table(spark, data_dir, "index_prices").withColumn("price", nan_to_null("price")).where("price is not null")
    month = F.trunc(F.col("timestamp").cast("date"), "month").alias("month")
    closes = prices.groupBy("ticker", month).agg(F.max(F.struct("timestamp", "price"))["price"].alias("close"))
    previous = F.lag("close").over(ts.series_window(["ticker"], "month"))
    moved = closes.withColumn("r", F.try_divide("close", previous) - 1).where("r is not null")
    countries = read_table(spark, data_dir, "instruments").select("ticker", "country")
    named = moved.join(countries, "ticker", "left").withColumn("country", F.coalesce("country", F.lit("unknown")))
    best, worst = (F.min(F.struct((sign * F.col("r")).alias("rank"), "ticker", "r")) for sign in (F.lit(-1), F.lit(1)))
    found = named.groupBy("country", "month").agg(
        F.count("*").alias("indices"), F.avg("r").alias("mean_return"), best.alias("best"), worst.alias("worst")
    )
    ends = [F.col(f"{end}.{c}").alias(f"{end}_{name}") for end in ("best", "worst") for c, name in (("ticker", "ticker"), ("r", "return"))]
    return found.select("country", "month", "indices", "mean_return", *ends)


def price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and streamed close of each ticker and day side by side, with the status of the comparison."""
    stored = read_prices(spark, data_dir).select(
        "ticker",
        F.col("timestamp").cast("date").alias("bar_date"),
        F.struct("timestamp", (F.col("type") == "index").alias("index"), nan_to_null("price").alias("price")).alias("bar"),
    )
    stored = stored.groupBy("ticker", "bar_date").agg(F.max("bar").alias("bar"))
    ticks = tick_daily_close(spark, data_dir).select("ticker", "bar_date", F.struct("close").alias("tick"))
    both = stored.join(ticks, ["ticker", "bar_date"], "full").withColumns(
        {"stored_close": F.col("bar.price"), "tick_close": F.col("tick.close")}
    )
    status = (
        F.when(F.col("tick").isNull(), "stored only")
        .when(F.col("bar").isNull(), "tick only")
        .when(F.col("stored_close") == F.col("tick_close"), "equal")
        .otherwise("different")
    )
    change = F.try_divide(F.col("tick_close") - F.col("stored_close"), F.col("stored_close"))
    return both.select("ticker", "bar_date", "stored_close", "tick_close", change.alias("rel_diff"), status.alias("status"))
