"""Jobs over stored history: restating it, finding its gaps, and reading it as it once was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.operators import timeseries as ts
from pricelake.operators.ranks import running_percentile
from pricelake.plans.analytics import price_analytics, price_analytics_frame
from pricelake.plans.ingest import KEY, latest_landings, lookback_windows, stored_keys_in_range
from pricelake.plans.models import METRICS_COLUMNS, MONTH_ROWS, metrics_frame, returns_frame, write_by_type
from pricelake.plans.report import instrument_names
from pricelake.session import new_run_dir
from pricelake.sources.quotes import BACKFILL_DAYS, INCREMENTAL_DAYS, landed_quotes
from pricelake.sources.storage import has_data_files
from pricelake.sources.tables import nan_to_null, read_prices, read_table, stored_tables


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movers summary as it read at every past bar time of its asset class, without hindsight.

    A ticker is in the summary of a report time only with a bar at that time, so
    every bar is judged once, over the bars of its series up to it.
    """
    scored = price_analytics_frame(read_prices(spark, data_dir)).withColumn("z_score", ts.z_score("daily_return", 7))
    known = ts.running_frame()
    sharpe = F.try_divide(F.avg("daily_return").over(known), F.stddev_samp("daily_return").over(known))
    columns = ["type", "ticker", "timestamp", "daily_return", "z_score", "rolling_volatility"]
    ranked = running_percentile(
        scored.withColumn("sharpe_ratio", sharpe).select(*columns, "sharpe_ratio"), "rolling_volatility", "volatility_pctile"
    )
    kept = ranked.where("daily_return is not null and z_score is not null")
    names = instrument_names(read_table(spark, data_dir, "instruments"))
    return kept.join(names, F.col("ticker") == F.col("_name_ticker"), "left").select(
        "type",
        F.col("timestamp").alias("report_time"),
        "ticker",
        F.col("_name").alias("name"),
        "daily_return",
        "sharpe_ratio",
        "z_score",
        "volatility_pctile",
    )


def asked_days(runs: DataFrame) -> DataFrame:
    """Each weekday that any run asked for, once per asset class and ticker.

    The ranges of a ticker are merged before they become days, so repeated
    requests for the same days cost no rows.
    """
    end = F.to_date("requested_at")
    days = F.when(F.col("lookback") == f"{BACKFILL_DAYS}d", BACKFILL_DAYS).otherwise(INCREMENTAL_DAYS)
    asked = runs.select(
        F.col("asset_type").alias("type"),
        F.explode("requested_tickers").alias("ticker"),
        F.date_sub(end, days).alias("start"),
        end.alias("end"),
    )
    ranges = asked.groupBy("type", "ticker", "end").agg(F.min("start").alias("start"))
    # Of the ranges in order of their end, each keeps the days after the range before it.
    before = F.lag("end").over(Window.partitionBy("type", "ticker").orderBy("end"))
    # A later range may begin before all earlier ones.
    reach = F.min("start").over(
        Window.partitionBy("type", "ticker").orderBy("end").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    own = ranges.select("type", "ticker", "end", F.greatest(reach, F.date_add(before, 1)).alias("start")).where("start <= end")
    return own.select("type", "ticker", F.explode(F.sequence("start", "end")).alias("day")).where(F.weekday("day") < 5)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day ranges per ticker that were asked for, are still empty, and that the scheduled ingest no longer covers.

    Days on which no ticker of the asset class has a bar are holidays.  They and
    weekends don't end a range.
    """
    landed = landed_quotes(spark, data_dir).select("type", "ticker", "timestamp")
    bars = read_prices(spark, data_dir).select("type", "ticker", "timestamp").unionByName(landed)
    present = bars.select("type", "ticker", F.to_date("timestamp").alias("day")).distinct()
    open_days = present.where(F.weekday("day") < 5).select("type", "day").distinct()
    # One row per class and day of the calendar.
    numbered = open_days.withColumn("day_no", F.row_number().over(Window.partitionBy("type").orderBy("day")))

    known = read_table(spark, data_dir, "instruments").select("type", "ticker")
    asked = asked_days(read_table(spark, data_dir, "fetch_runs")).join(known, ["type", "ticker"], "left_semi")
    scheduled = F.lit(False)
    for asset, _, _, first, last in lookback_windows(spark, data_dir, stored_tables(data_dir)):
        scheduled = scheduled | ((F.col("type") == asset) & F.col("day").between(first, last))
    empty = asked.where(~scheduled).join(numbered, ["type", "day"]).join(present, ["type", "ticker", "day"], "left_anti")

    place = F.row_number().over(Window.partitionBy("type", "ticker").orderBy("day"))
    return (
        empty.withColumn("run", F.col("day_no") - place)
        .groupBy("type", "ticker", "run")
        .agg(F.min("day").alias("from_day"), F.max("day").alias("to_day"), F.count("*").alias("missing_days"))
        .drop("run")
    )


RESTATED_COLUMNS = ["type", "ticker", "timestamp", "change", "price", *METRICS_COLUMNS[3:]]


def with_corrections(prices: DataFrame, corrections: DataFrame) -> DataFrame:
    """Prices in which each corrected bar takes the place of the stored one, if there is one.

    The corrections are few beside the history, which stays where it is.
    """
    return prices.join(corrections, KEY, "left_anti").unionByName(corrections, allowMissingColumns=True)


def corrected_prices(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Both stored price tables with the latest correction of each bar from ``warehouse``."""
    prices, path = read_prices(spark, data_dir), f"{warehouse.rstrip('/')}/corrections"
    if not has_data_files(spark, path):
        return prices
    newest = F.max_by(F.struct("country", "name", "price"), "version").alias("bar")
    return with_corrections(prices, spark.read.parquet(path).groupBy(*KEY).agg(newest).select(*KEY, "bar.*"))


def restate_prices(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Take over revised and absent closes of landed downloads, and recompute the metrics they touch.

    The given price tables stay as they are; ``warehouse`` holds their
    corrections (``corrected_prices`` applies them) and the metrics tables.
    Corrections are stored last: a run that fails before that is repeated in
    full, and one that finds no difference changes nothing.  Returns the metrics
    of every revised or added bar and of the 20 bars after it.
    """
    warehouse = (warehouse or new_run_dir(spark, "restate_prices")).rstrip("/")
    staging = f"{warehouse}/_staging/{new_run_dir(spark, 'restate').rsplit('/', 1)[-1]}"
    prices = corrected_prices(spark, data_dir, warehouse)

    landed = latest_landings(landed_quotes(spark, data_dir))
    bar = F.struct("country", "name", nan_to_null("price").alias("price")).alias("stored")
    both = landed.join(stored_keys_in_range(prices, landed, bar), KEY, "left")
    known = F.col("stored").isNotNull()
    both.where(~known | ~F.col("price").eqNullSafe(F.col("stored.price"))).select(
        *KEY,
        *[F.when(known, F.col(f"stored.{c}")).otherwise(F.col(c)).alias(c) for c in ("country", "name")],
        "price",
        F.when(known, "revised").otherwise("added").alias("change"),
        F.current_timestamp().alias("version"),
    ).write.parquet(staging)
    changed = spark.read.parquet(staging)

    near = F.count("change").over(ts.trailing_frame(MONTH_ROWS + 1))
    marked = with_corrections(prices, changed.drop("version")).withColumn(
        "change", F.coalesce("change", F.when(near > 0, "recomputed"))
    )
    metrics = metrics_frame(returns_frame(marked, keep=["change"]), keep=["change", "price"])
    if changed.isEmpty():
        return metrics.select(*RESTATED_COLUMNS).limit(0)
    write_by_type(metrics, f"{warehouse}/metrics")
    changed.write.mode("append").parquet(f"{warehouse}/corrections")
    return spark.read.parquet(f"{warehouse}/metrics").where("change is not null").select(*RESTATED_COLUMNS)


def commodity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the indices of each country move with each commodity: correlation and beta over common days.

    Returns are averaged per country and per commodity and day first, so the
    join by day grows with the calendar, not with the number of indices.  Every
    country is listed with every commodity, also without a common day.
    """
    moves = price_analytics(spark, data_dir).where("daily_return is not null").select(
        "type", "ticker", F.to_date("timestamp").alias("day"), "daily_return"
    )
    places = read_table(spark, data_dir, "instruments").where("country is not null").select("ticker", "country")
    countries = moves.where("type = 'index'").join(places, "ticker").groupBy("country", "day").agg(F.avg("daily_return").alias("y"))
    commodities = (
        moves.where("type = 'commodity'").groupBy(F.col("ticker").alias("commodity"), "day").agg(F.avg("daily_return").alias("x"))
    )
    flat_x, flat_y = F.min("x") == F.max("x"), F.min("y") == F.max("y")
    scaled = F.try_divide(F.try_divide(F.covar_pop("y", "x"), F.stddev_pop("x")), F.stddev_pop("y"))
    common = countries.join(commodities, "day").groupBy("country", "commodity").agg(
        F.count("*").alias("common_days"),
        F.when(~flat_x & ~flat_y, scaled).alias("correlation"),
        F.when(~flat_x, F.try_divide(F.covar_pop("y", "x"), F.var_pop("x"))).alias("beta"),
    )
    # Countries and commodities are short lists, and each pair of them is a row of the result.
    pairs = countries.select("country").distinct().join(commodities.select("commodity").distinct())
    found = pairs.join(common, ["country", "commodity"], "left")
    return found.withColumn("common_days", F.coalesce("common_days", F.lit(0))).select(
        "country", "commodity", "common_days", "correlation", "beta"
    )
