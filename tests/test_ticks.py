"""Tick-log jobs against plain-Python reference computations, on the smallest and the odd data sets."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.plans import checks, columns
from pricelake.plans.analytics import price_analytics
from pricelake.sources import messages
from pricelake.sources.messages import decode_json
from tests import brute
from tests.conftest import data_root
from tests.frames import assert_same_rows, spark_rows

DATA_SETS = ["sf0.001", "odd"]


@pytest.fixture(params=DATA_SETS)
def data_dir(request) -> str:
    return os.path.join(data_root(), request.param)


def test_accepted_values_on_decoded_type(spark, data_dir):
    counts = Counter(r["type"] for r in brute.decoded_ticks(data_dir) if r["type"] is not None)
    expected = [(v, n) for v, n in counts.items() if v not in ("index", "commodity")]
    assert_same_rows(spark_rows(checks.check_accepted_values(spark, data_dir)), (["value", "n_records"], expected))


def test_safe_add(spark, data_dir):
    counts = defaultdict(lambda: [None, None, None])

    def bump(ticker, i):
        if ticker is None:
            return
        counts[ticker][i] = (counts[ticker][i] or 0) + 1

    for t in ("index_prices", "commodity_prices"):
        for r in brute.load(data_dir, t):
            bump(r["ticker"], 0)
    for r in brute.load(data_dir, "quote_rows"):
        bump(r["ticker"], 1)
    for r in brute.decoded_ticks(data_dir):
        bump(r["ticker"], 2)
    expected = [(k, *v, sum(x or 0 for x in v)) for k, v in counts.items()]
    cols = ["ticker", "stored_bars", "landed_rows", "tick_rows", "total_rows"]
    assert_same_rows(spark_rows(columns.safe_add(spark, data_dir)), (cols, expected))


def test_payloads_are_parsed_strictly(spark):
    # Made-up payloads; None marks those that are no single JSON object.
    cases = {
        '{"price": 1.5}': (1.5,),
        '{"price": "Infinity"}': (None,),
        '{"price": "1.5"}': (None,),
        '{"price": 1} x': None,
        '{"price": 1}}': None,
        '{"price": 1}{"price": 2}': None,
        "{'price': 1}": None,
        "[1]": None,
        ' {"price": 1} ': (1.0,),
    }
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    ok, fields = decode_json(F.col("payload"), T.StructType([T.StructField("price", T.DoubleType())]))
    found = {r["payload"]: (r["price"],) if r["ok"] else None for r in df.select("payload", ok.alias("ok"), *fields).collect()}
    assert found == cases


def test_text_after_a_payload_makes_it_undecodable(spark):
    """Made-up payloads; the closing bracket could end an array that a parser puts around them."""
    good = '{"ticker":"A","price":1.0}'
    payloads = [good, f" {good} ", f"{good}] junk", f"{good},0] junk", f'{good},"x"]', f"{good},{good}", f"{good} x"]
    rows = [("market.ticks", 0, i, None, p, None) for i, p in enumerate(payloads)]
    decoded = messages.decoded_ticks(spark.createDataFrame(rows, schemas.TICK_MESSAGES)).collect()
    assert sorted(r["msg_offset"] for r in decoded) == [0, 1]
