"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

import pytest
from pricelake.plans import analytics, checks, columns, ingest
from pricelake.sources import quotes
from pricelake.sources.tables import read_prices, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hash_exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


@pytest.fixture(autouse=True)
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_price_analytics_uses_one_shuffle_and_sort(spark, sf_small):
    plan = plan_text(analytics.price_analytics(spark, sf_small))
    assert len(hash_exchanges(plan)) == 1
    assert "type" in hash_exchanges(plan)[0] and "ticker" in hash_exchanges(plan)[0]
    assert len(re.findall(r"\bSort \[", plan)) == 1


@pytest.mark.parametrize("job", [checks.check_sequential, analytics.price_analytics])
def test_no_window_over_a_whole_table(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        first = spec.split(",")[0].strip()
        assert not first.startswith(("specifiedwindowframe", "ROWS", "RANGE")), spec
        assert " ASC " in f" {spec} " or " DESC " in f" {spec} " or "ASC" in spec


def test_landed_scan_bounds_are_pushed_down(spark, sf_small):
    stored = read_prices(spark, sf_small)
    landed = quotes.landed_quotes(spark, sf_small)
    plan = plan_text(ingest.stored_keys_in_range(stored, landed))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp", plan)


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_text(checks.check_sequential(spark, sf_small))
    schemas_read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas_read and all("payload" not in s for s in schemas_read)
