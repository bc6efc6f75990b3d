"""Price analytics, Sharpe ratios, correlations, the returns matrix and CSV export.

These follow the analytics conventions: returns are percent changes over
forward-filled closes (NULL on the first row), and 7-row statistics need a
full window of non-null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import risk
from pricelake.operators import timeseries as ts
from pricelake.session import new_run_dir
from pricelake.sources import csv as csv_io
from pricelake.sources.tables import nan_to_null, read_prices

WINDOW_ROWS = 7
ANALYTICS_COLUMNS = ["type", "ticker", "timestamp", "close", "daily_return", "rolling_avg", "rolling_volatility", "drawdown"]


def price_analytics_frame(prices: DataFrame) -> DataFrame:
    """Percent change, 7-row mean close, 7-row return volatility and drawdown per bar.

    One exchange by (type, ticker) and one sort serve every window.
    """
    bars = prices.select("type", "ticker", "timestamp", nan_to_null("price").alias("close"))
    out = ts.pct_change(bars, "close")
    out = (
        out.withColumn("rolling_avg", ts.rolling_mean("close", WINDOW_ROWS, WINDOW_ROWS))
        .withColumn("rolling_volatility", ts.rolling_std("daily_return", WINDOW_ROWS, WINDOW_ROWS))
        .withColumn("drawdown", ts.drawdown("close"))
    )
    return out.select(*ANALYTICS_COLUMNS)


def price_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_analytics_frame(read_prices(spark, data_dir))


def sharpe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: mean / sample stddev of its daily returns."""
    return risk.sharpe_ratio(price_analytics(spark, data_dir)).select("type", "ticker", "sharpe_ratio")


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of daily returns for every ordered ticker pair per class."""
    analytics = price_analytics(spark, data_dir)
    return risk.pairwise_correlations(analytics).select("type", "ticker_a", "ticker_b", "n_common", "correlation")


def returns_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns pivoted to one row per (type, timestamp) and one column per ticker."""
    return risk.returns_matrix(price_analytics(spark, data_dir))


def correlation_matrix(correlations: DataFrame, tickers: list[str]) -> DataFrame:
    """Wide correlation matrix for export: a ``ticker`` row label, then one field per ticker, as ready CSV lines.

    The one column is named like the header line.  A column per ticker would
    make plans and rows of tens of thousands of columns.  ``tickers`` are all
    tickers in ascending order; each has a pair with every other.
    """
    fields = F.sort_array(F.collect_list(F.struct("ticker_b", F.coalesce(F.col("correlation").cast("string"), F.lit("")).alias("text"))))
    lines = correlations.groupBy("ticker_a").agg(fields["text"].alias("fields")).orderBy("ticker_a")
    header = ",".join(csv_io.quoted(name) for name in ["ticker", *tickers])
    return lines.select(F.concat_ws(",", csv_io.quoted_text(F.col("ticker_a")), F.array_join("fields", ",")).alias(header))


def export_analytics(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write per-class analytics, Sharpe ratios and correlation matrices as headed CSV.

    Returns the output folder of every dataset.  The analytics pass is
    persisted once because three outputs per class read it.
    """
    analytics = price_analytics(spark, data_dir).persist()
    try:
        sharpe = risk.sharpe_ratio(analytics)
        outputs: dict[str, str] = {}
        classes = [r[0] for r in analytics.select("type").distinct().collect()]
        for asset in sorted(classes):
            a_path = f"{out_dir}/{asset}_analytics"
            csv_io.write_csv(
                analytics.filter(F.col("type") == asset).orderBy("ticker", "timestamp").drop("type"), a_path
            )
            outputs[f"{asset}_analytics"] = a_path
            s_path = f"{out_dir}/{asset}_sharpe_ratios"
            csv_io.write_csv(
                sharpe.filter(F.col("type") == asset).select("ticker", "sharpe_ratio").orderBy("ticker"), s_path
            )
            outputs[f"{asset}_sharpe_ratios"] = s_path
            tickers = [
                r[0]
                for r in analytics.filter(F.col("type") == asset).select("ticker").distinct().orderBy("ticker").collect()
            ]
            m_path = f"{out_dir}/{asset}_correlation_matrix"
            pairs = risk.pairwise_correlations(analytics.filter(F.col("type") == asset))
            csv_io.write_csv_lines(correlation_matrix(pairs, tickers), m_path)
            outputs[f"{asset}_correlation_matrix"] = m_path
        return outputs
    finally:
        analytics.unpersist()


ANALYTICS_CSV_SCHEMA = "ticker string, timestamp timestamp_ntz, close double, daily_return double, rolling_avg double, rolling_volatility double, drawdown double"


def analytics_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the CSV datasets, then read the analytics files back with their declared schema."""
    out_dir = out_dir or new_run_dir(spark, "analytics_export")
    outputs = export_analytics(spark, data_dir, out_dir)
    frames = []
    for key, path in sorted(outputs.items()):
        if key.endswith("_analytics"):
            asset = key[: -len("_analytics")]
            frames.append(
                csv_io.read_csv(spark, path, ANALYTICS_CSV_SCHEMA).select(F.lit(asset).alias("type"), "*")
            )
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.select(*ANALYTICS_COLUMNS)


def max_drawdown_frame(analytics: DataFrame) -> DataFrame:
    """Per series: the worst drawdown, its peak and trough times, and the recovery time.

    ``max_drawdown`` is the most negative drawdown (earliest trough on ties);
    ``peak_timestamp`` is the last bar at or before the trough whose close
    set the running peak; ``recovery_timestamp`` is the first later bar whose
    close is back at or above that peak (NULL when it never recovers).
    Series without a drawdown value have no row.  The window pass and both
    aggregations share the (type, ticker) partitioning.
    """
    keys = ["type", "ticker"]
    running = ts.running_frame(keys)
    marked = analytics.withColumn("_peak", F.max("close").over(running)).withColumn(
        "_peak_ts", F.last(F.when(F.col("close") == F.col("_peak"), F.col("timestamp")), ignorenulls=True).over(running)
    )
    trough = (
        marked.filter(F.col("drawdown").isNotNull())
        .groupBy(*keys)
        .agg(
            F.min_by(
                F.struct(
                    F.col("drawdown").alias("max_drawdown"),
                    F.col("timestamp").alias("trough_timestamp"),
                    F.col("_peak_ts").alias("peak_timestamp"),
                    F.col("_peak").alias("peak_close"),
                ),
                F.struct("drawdown", "timestamp"),
            ).alias("_t")
        )
        .select(*keys, "_t.*")
    )
    later = marked.join(trough, keys, "inner").filter(
        (F.col("timestamp") > F.col("trough_timestamp")) & (F.col("close") >= F.col("peak_close"))
    )
    recovery = later.groupBy(*keys).agg(F.min("timestamp").alias("recovery_timestamp"))
    return trough.join(recovery, keys, "left").select(
        *keys, "max_drawdown", "peak_timestamp", "trough_timestamp", "recovery_timestamp"
    )


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst peak-to-trough fall of every stored ticker, with peak, trough and recovery times."""
    return max_drawdown_frame(price_analytics(spark, data_dir))
