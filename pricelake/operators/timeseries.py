"""Per-series window operators over long price tables.

A series is identified by ``keys`` (default ``type, ticker``) and ordered by
``order`` (default ``timestamp``).  Every frame counts rows, not days.  All
windows of one job share the same partitioning and ordering, so Catalyst
plans them as a single exchange and a single sort.

Two families of rolling statistics coexist and must not be mixed up:

* SQL-style frames accept partial windows at the start of a series
  (``min_periods=1``), used by the returns and metrics models.
* Analytics-style frames need a full window of non-null values
  (``min_periods=n``), used by the price analytics and the report.

Spark compares NaN as larger than every number, so inputs are normalised
with :func:`pricelake.sources.tables.nan_to_null` before they reach these
operators.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERIES_KEYS = ("type", "ticker")


def series_window(keys: Sequence[str] = SERIES_KEYS, order: str = "timestamp"):
    return Window.partitionBy(*keys).orderBy(order)


def trailing_frame(n: int, keys: Sequence[str] = SERIES_KEYS, order: str = "timestamp"):
    """The current row and the ``n - 1`` rows before it."""
    return series_window(keys, order).rowsBetween(-(n - 1), Window.currentRow)


def running_frame(keys: Sequence[str] = SERIES_KEYS, order: str = "timestamp"):
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling_mean(col: str, n: int, min_periods: int = 1, keys=SERIES_KEYS, order="timestamp") -> Column:
    """Mean of the non-null values in the last ``n`` rows, once ``min_periods`` of them exist."""
    w = trailing_frame(n, keys, order)
    return F.when(F.count(col).over(w) >= min_periods, F.avg(col).over(w))


def rolling_std(col: str, n: int, min_periods: int = 2, keys=SERIES_KEYS, order="timestamp") -> Column:
    """Sample standard deviation of the last ``n`` rows (NULL with fewer than two values)."""
    w = trailing_frame(n, keys, order)
    return F.when(F.count(col).over(w) >= max(min_periods, 2), F.stddev_samp(col).over(w))


def _trailing_stats(values: np.ndarray, known: np.ndarray, place: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and sample deviation of each row's last ``n`` rows, oldest first as a window frame adds them up.

    ``values`` and ``known`` begin before the first row of ``place``, the row numbers within the series.
    """
    first = len(values) - len(place)
    count, total, mean, squares = np.zeros((4, len(place)))
    for back in range(n - 1, -1, -1):
        part = slice(first - back, len(values) - back)
        value, use = values[part], known[part] & (place > back)
        count += use
        np.add(total, value, out=total, where=use)
        delta = value - mean
        step = delta / np.maximum(count, 1.0)
        np.add(mean, step, out=mean, where=use)
        np.add(squares, delta * (delta - step), out=squares, where=use)
    return count, total / count, np.sqrt(squares / (count - 1.0))


def with_rolling_stats(
    df: DataFrame, col: str, means: dict[str, int], deviations: dict[str, int], keys=SERIES_KEYS, order="timestamp"
) -> DataFrame:
    """Add rolling means and sample deviations, each named with its number of rows, for many rows at a time.

    The values are those of :func:`rolling_mean` and :func:`rolling_std` with
    partial windows.  A window frame visits all its rows again for every row;
    here a batch of sorted rows is added up in one step for each place of the frame.
    """
    lengths = sorted({*means.values(), *deviations.values()})
    kept = lengths[-1] - 1
    given = df.columns
    # The workers needn't have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, known = np.zeros(kept), np.zeros(kept, dtype=bool)
        for batch in batches:
            column, place = batch.column(col), batch.column("_place").to_numpy()
            values = np.concatenate([values[len(values) - kept :], column.fill_null(0.0).to_numpy(zero_copy_only=False)])
            known = np.concatenate([known[len(known) - kept :], column.is_valid().to_numpy(zero_copy_only=False)])
            with np.errstate(all="ignore"):
                stats = {n: _trailing_stats(values, known, place, n) for n in lengths}
            added = [pa.array(stats[n][1], mask=stats[n][0] < 1) for n in means.values()]
            added += [pa.array(stats[n][2], mask=stats[n][0] < 2) for n in deviations.values()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, given), *added], names=[*given, *means, *deviations])

    schema = T.StructType([*df.schema.fields, *(T.StructField(name, T.DoubleType()) for name in (*means, *deviations))])
    return df.withColumn("_place", F.row_number().over(series_window(keys, order))).mapInArrow(add, schema)


def daily_returns(df: DataFrame, price: str = "price", keys=SERIES_KEYS, order="timestamp") -> DataFrame:
    """Add ``prev_price`` and the simple return ``daily_return``.

    The return is 0 on a series' first row and whenever either price is
    NULL; it is NULL when the previous price is 0 (instead of failing on a
    division by zero).
    """
    prev = F.lag(price).over(series_window(keys, order))
    ret = F.when(
        F.col(price).isNotNull() & (F.col("prev_price") == 0), F.lit(None).cast("double")
    ).otherwise(F.coalesce(F.try_divide(F.col(price) - F.col("prev_price"), F.col("prev_price")), F.lit(0.0)))
    return df.withColumn("prev_price", prev).withColumn("daily_return", ret)


def nullable_returns(df: DataFrame, price: str = "price", keys=SERIES_KEYS, order="timestamp") -> DataFrame:
    """Simple return that is NULL on the first row, next to a NULL price and after a zero price."""
    prev = F.lag(price).over(series_window(keys, order))
    return df.withColumn("daily_return", F.try_divide(F.col(price) - prev, prev))


def pct_change(df: DataFrame, price: str = "close", forward_fill: bool = True, keys=SERIES_KEYS, order="timestamp") -> DataFrame:
    """``price / previous price - 1`` with missing prices forward-filled first.

    NULL on the first row, while no earlier price exists, and after a zero
    price.
    """
    filled = F.last(price, ignorenulls=True).over(running_frame(keys, order)) if forward_fill else F.col(price)
    df = df.withColumn("_filled", filled)
    prev = F.lag("_filled").over(series_window(keys, order))
    return df.withColumn("daily_return", F.try_divide(F.col("_filled"), prev) - F.lit(1.0)).drop("_filled")


def drawdown(price: str = "close", keys=SERIES_KEYS, order="timestamp") -> Column:
    """``(price - running peak) / running peak`` on every row; NULL for a NULL price or a zero peak."""
    peak = F.max(price).over(running_frame(keys, order))
    return F.try_divide(F.col(price) - peak, peak)


def trend(col: str = "daily_return") -> Column:
    """'up' for a positive value, 'down' for a negative one, else 'flat' (NULL included)."""
    return F.when(F.col(col) > 0, "up").when(F.col(col) < 0, "down").otherwise("flat")


def z_score(col: str, n: int, min_periods: int | None = None, keys=SERIES_KEYS, order="timestamp") -> Column:
    """``(x - rolling mean) / rolling sample stddev``, the frame including the current row."""
    mp = n if min_periods is None else min_periods
    return F.try_divide(
        F.col(col) - rolling_mean(col, n, mp, keys, order),
        rolling_std(col, n, mp, keys, order),
    )


def last_value_percentile(df: DataFrame, col: str, keys=SERIES_KEYS, order="timestamp") -> DataFrame:
    """Per series, the average-tie percentile (x100) of its last row's value within its own history.

    ``100 * (below + (equal + 1) / 2) / count`` over the non-null values,
    where ``equal`` counts the last value itself; NULL when the last value
    is NULL.  Two aggregations over the series partitioning, no Python.
    """
    whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_last = df.withColumn("_v", F.last(col).over(whole)).withColumn("_last_ts", F.max(order).over(whole))
    stats = with_last.groupBy(*keys).agg(
        F.first("_v").alias("_v"),
        F.first("_last_ts").alias("last_timestamp"),
        F.count_if(F.col(col) < F.col("_v")).alias("_below"),
        F.count_if(F.col(col) == F.col("_v")).alias("_equal"),
        F.count(col).alias("_n"),
    )
    pct = F.when(
        F.col("_v").isNotNull(),
        F.lit(100.0) * (F.col("_below") + (F.col("_equal") + 1) / 2.0) / F.col("_n"),
    )
    return stats.select(*keys, "last_timestamp", pct.alias("volatility_pctile"))


def minmax_normalize(df: DataFrame, col: str, group_keys: Sequence[str], out: str = "normalized") -> DataFrame:
    """``(x - min) / (max - min)`` within each group; NULL when the group is flat."""
    w = Window.partitionBy(*group_keys)
    lo = F.min(col).over(w)
    hi = F.max(col).over(w)
    return df.withColumn(out, F.try_divide(F.col(col) - lo, hi - lo))


def latest_per_scope(df: DataFrame, scope: Sequence[str] = ("type",), ts: str = "timestamp") -> DataFrame:
    """The latest timestamp per scope (for example per asset class): one small row per scope value."""
    return df.groupBy(*scope).agg(F.max(ts).alias("_latest"))


def latest_snapshot(df: DataFrame, scope: Sequence[str] = ("type",), ts: str = "timestamp") -> DataFrame:
    """Rows at their scope's latest timestamp; a series without that bar drops out.

    The maxima are one row per scope value, so the semi-join broadcasts a
    table whose size is bounded by the number of scopes.
    """
    latest = latest_per_scope(df, scope, ts).select(
        *[F.col(c).alias(f"_scope_{c}") for c in scope], "_latest"
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_scope_{c}")) for c in scope] + [F.col(ts) == F.col("_latest")]
    return df.join(F.broadcast(latest), cond, "left_semi")


def trailing_days(df: DataFrame, days: int, scope: Sequence[str] = ("type",), ts: str = "timestamp") -> DataFrame:
    """Rows with ``ts >= latest(ts of the scope) - days`` (calendar days, inclusive)."""
    latest = latest_per_scope(df, scope, ts).withColumn(
        "_cutoff", F.col("_latest") - F.expr(f"INTERVAL {int(days)} DAYS")
    )
    joined = df.join(F.broadcast(latest.select(*scope, "_cutoff")), list(scope), "inner")
    return joined.filter(F.col(ts) >= F.col("_cutoff")).drop("_cutoff")
