"""Property tests: series windows equal their pandas definitions on random series.

Random closes include missing values and zeros, so forward fill, the
zero-price rule and the full-window requirements are all exercised.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from fractions import Fraction

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.operators import quality as q
from pricelake.operators import timeseries as ts
from pricelake.plans.analytics import price_analytics_frame
from pricelake.schemas import PRICES
from pricelake.sources.messages import decoded_ticks
from tests import brute

DAY0 = dt.datetime(2024, 1, 1)

close_value = st.one_of(
    st.none(),
    st.just(0.0),
    st.floats(min_value=0.5, max_value=500.0, allow_nan=False, allow_infinity=False).map(lambda x: round(x, 2)),
)
series_strategy = st.dictionaries(
    keys=st.sampled_from(["A", "B", "C"]),
    values=st.lists(close_value, min_size=1, max_size=30),
    min_size=1,
    max_size=3,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, series):
    rows = [
        ("index", DAY0 + dt.timedelta(days=i), None, t, t, v)
        for t, values in series.items()
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, PRICES)


def clean(x):
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) or math.isinf(x) else x


def same(a, b, tol=1e-7):
    a, b = clean(a), clean(b)
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=1e-9)


def expected_analytics(values):
    close = pd.Series([np.nan if v is None else v for v in values], dtype="float64")
    filled = close.ffill()
    prev = filled.shift(1)
    ret = (filled / prev.where(prev != 0)) - 1
    peak = close.expanding(min_periods=1).max()
    return {
        "daily_return": ret,
        "rolling_avg": close.rolling(7).mean(),
        "rolling_volatility": ret.rolling(7).std(),
        "drawdown": (close - peak) / peak.where(peak != 0),
    }


@SETTINGS
@given(series=series_strategy)
def test_price_analytics_match_pandas(spark, series):
    got = {}
    for r in price_analytics_frame(frame(spark, series)).collect():
        got[(r["ticker"], r["timestamp"])] = r
    for ticker, values in series.items():
        exp = expected_analytics(values)
        for i in range(len(values)):
            row = got[(ticker, DAY0 + dt.timedelta(days=i))]
            for col, s in exp.items():
                assert same(row[col], s.iloc[i]), (ticker, i, col, row[col], s.iloc[i])


def exact_correlation(xs: list[float], ys: list[float]) -> float:
    """Pearson correlation with exact rational sums; only the final square root is rounded."""
    fx, fy = [Fraction(v) for v in xs], [Fraction(v) for v in ys]
    mx, my = sum(fx) / len(fx), sum(fy) / len(fy)
    sxy = sum((x - mx) * (y - my) for x, y in zip(fx, fy))
    sxx = sum((x - mx) ** 2 for x in fx)
    syy = sum((y - my) ** 2 for y in fy)
    r2 = sxy * sxy / (sxx * syy)
    return math.copysign(math.sqrt(float(r2)), float(sxy))


gappy_returns = st.lists(
    st.one_of(st.none(), st.sampled_from([-0.02, 0.0, 0.01, 0.03]), st.floats(min_value=-0.1, max_value=0.1, allow_nan=False)),
    min_size=0,
    max_size=25,
)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.sampled_from([0.1, 0.2, 0.2, 0.3])), min_size=1, max_size=20))
def test_last_value_percentile_matches_pandas_rank(spark, values):
    rows = [("index", "T", DAY0 + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "type string, ticker string, timestamp timestamp_ntz, rolling_volatility double")
    got = ts.last_value_percentile(df, "rolling_volatility").first()["volatility_pctile"]
    s = pd.Series([np.nan if v is None else v for v in values], dtype="float64")
    expected = s.rank(pct=True).iloc[-1] * 100
    assert same(got, expected, tol=1e-12), (values, got, expected)


arrival_offsets = st.lists(st.integers(min_value=0, max_value=200), min_size=1, max_size=40)


@SETTINGS
@given(values=st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=40), width=st.sampled_from([1, 3, 8, 1 << 20]))
def test_sequential_check_matches_a_sorted_scan(spark, values, width):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v long")
    got = sorted((r["v"], r["previous_value"]) for r in q.sequential_violations(df, "v", 1, ["g"], bucket_width=width).collect())
    ordered = sorted(values)
    expected = sorted((cur, prev) for prev, cur in zip(ordered, ordered[1:]) if cur != prev + 1)
    assert got == expected


json_leaf = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-10**6, max_value=10**6),
    st.floats(allow_infinity=False, width=64),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8),
)
json_value = st.one_of(json_leaf, st.dictionaries(st.sampled_from(["ticker", "price", "x"]), json_leaf, max_size=2), st.lists(json_leaf, max_size=2))
payload_dicts = st.dictionaries(
    st.sampled_from(["timestamp", "ticker", "price", "daily_return", "type", "note", "meta"]), json_value, max_size=6
)


@SETTINGS
@given(objects=st.lists(st.tuples(payload_dicts, st.booleans()), min_size=1, max_size=12))
def test_tick_decoding_matches_python_json(spark, objects):
    # Made-up payloads for the test; some are cut short to be invalid JSON.
    payloads = [json.dumps(o)[:-2] if cut and len(o) else json.dumps(o) for o, cut in objects]
    rows = [("market.ticks", 0, i, None, p, DAY0) for i, p in enumerate(payloads)]
    log = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset bigint, msg_key string, payload string, arrival_ts timestamp_ntz")
    got = {r["msg_offset"]: r for r in decoded_ticks(log).collect()}
    for i, p in enumerate(payloads):
        expected = brute.decode(p, brute.TICK_FIELDS)
        if expected is None:
            assert i not in got, p
            continue
        row = got[i]
        for field, kind in brute.TICK_FIELDS.items():
            if kind == "text":
                assert row[field] == expected[field], (p, field, row[field])
            else:
                assert same(row[field], expected[field], tol=1e-15), (p, field, row[field])
