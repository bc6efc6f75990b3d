"""Ranks of values within the history that was known at their time."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators.timeseries import SERIES_KEYS


def running_percentile(df: DataFrame, value: str, out: str, keys=SERIES_KEYS, order: str = "timestamp") -> DataFrame:
    """Add each row's average-tie percentile (x100) among the values of its series up to that row.

    NULL for a NULL value.  A window function would have to hold or rescan the
    whole frame for every row; here each series is ranked in one pass over a
    sorted list.  A series is one group, as long as its calendar.
    """

    def rank_series(series: pa.Table) -> pa.Table:
        series = series.sort_by(order)
        seen: list[float] = []
        found: list[float | None] = []
        for v in series[value].to_pylist():
            if v is None:
                found.append(None)
                continue
            below, at_most = bisect_left(seen, v), bisect_right(seen, v)
            seen.insert(at_most, v)
            found.append(100.0 * (below + (at_most - below + 2) / 2.0) / len(seen))
        return series.append_column(out, pa.array(found, pa.float64()))

    schema = T.StructType([*df.schema.fields, T.StructField(out, T.DoubleType())])
    return df.groupBy(*[F.col(k) for k in keys]).applyInArrow(rank_series, schema)
