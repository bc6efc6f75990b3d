"""Restated prices, the archive of summaries and the days to fetch again."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricelake.plans import history, ingest
from pricelake.sources.tables import read_table


def test_asked_days_of_overlapping_requests(spark):
    requests = [
        (dt.datetime(2024, 5, 31, 9), "3d", ["A", "B", "A"]),
        (dt.datetime(2024, 6, 20, 9), "3d", ["A"]),
        (dt.datetime(2024, 6, 25, 9), "90d", ["A"]),
        (dt.datetime(2024, 6, 26, 9), "1d", ["A"]),
    ]
    runs = spark.createDataFrame(
        [("index", *r) for r in requests], "asset_type string, requested_at timestamp_ntz, lookback string, requested_tickers array<string>"
    )
    found = [(r["ticker"], r["day"]) for r in history.asked_days(runs).collect()]
    expected = {
        (t, day)
        for at, lookback, tickers in requests
        for t in tickers
        for back in range(91 if lookback == "90d" else 4)
        if (day := at.date() - dt.timedelta(back)).weekday() < 5
    }
    assert sorted(found) == sorted(expected)
