"""Generic table, column and check operators on small inputs built here."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from pricelake.functions import columns as fx
from pricelake.operators import quality as q
from pricelake.operators import suite
from pricelake.sources import quotes
from pricelake.sources.messages import format_ts
from pricelake.sources.quotes import parse_bar_time
from pricelake.sources.tables import read_catalog_table, read_table


def order_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in (cols or df.columns)) for r in df.collect()), key=order_key)


# ---------------------------------------------------------------- reshaping


# ---------------------------------------------------------------- column functions


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(6, 0, 1, None, 3), (10, 5, None, None, 2), (0, 5, None, None, None)], "n int, d int, a int, b int, c int")
    out = df.select(
        fx.safe_divide("n", "d").alias("div"),
        fx.safe_add(["a", "b", "c"]).alias("add"),
        fx.safe_subtract(["a", "b", "c"]).alias("sub"),
    ).collect()
    assert [r["div"] for r in out] == [None, 2.0, 0.0]
    assert [r["add"] for r in out] == [4, 2, 0]
    assert [r["sub"] for r in out] == [-2, -2, 0]
    assert spark.range(1).select(fx.safe_divide(F.lit(7), F.lit(2))).first()[0] == 3.5


def test_surrogate_key(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, "c")], "c1 string, c2 string, c3 string")
    keys = [r[0] for r in df.select(fx.surrogate_key(["c1", "c2", "c3"])).collect()]
    assert keys[0] == "7b193b3d33184464106f41ddf733783b"
    assert keys[1] == hashlib.md5(f"a-{fx.SURROGATE_KEY_NULL}-c".encode()).hexdigest()


def test_width_bucket_edges(spark):
    df = spark.createDataFrame([(190000.0,), (400000.0,), (610000.0,), (600000.0,), (None,)], "amount double")
    got = [r[0] for r in df.select(fx.width_bucket("amount", 200000.0, 600000.0, 4)).collect()]
    assert got == [0, 3, 5, 5, None]


def test_haversine_distance(spark):
    df = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    r = df.select(fx.haversine_distance("a", "b", "c", "d").alias("mi"), fx.haversine_distance("a", "b", "c", "d", "km").alias("km")).first()
    assert round(r["mi"]) == 267 and round(r["km"]) == 430
    with pytest.raises(ValueError):
        fx.haversine_distance("a", "b", "c", "d", "yards")


def test_url_parts(spark):
    urls = [
        ("https://www.example.test/path/page?utm_medium=email&x=1",),
        ("android-app://com.example.app/deep/link",),
        ("example.test:8080?range=3d",),
        ("www.example.test",),
        ("http://host/p#frag?range=&source=a",),
    ]
    df = spark.createDataFrame(urls, "u string")
    got = df.select(
        fx.url_host("u").alias("h"), fx.url_path("u").alias("p"),
        fx.url_parameter("u", "medium").alias("m"), fx.url_parameter("u", "range").alias("r"),
    ).collect()
    assert [r["h"] for r in got] == ["www.example.test", "com.example.app", "example.test:8080", "www.example.test", "host"]
    assert [r["p"] for r in got] == ["path/page", "/com.example.app/deep/link", "", "www.example.test", "p#frag"]
    assert [r["m"] for r in got] == ["email", None, None, None, None]
    assert [r["r"] for r in got] == [None, None, "3d", None, None]


# ---------------------------------------------------------------- checks


def test_accepted_range_bounds_and_nulls(spark):
    df = spark.createDataFrame([(-1,), (11,), (5,), (None,), (12,)], "id int")
    assert rows(q.accepted_range_violations(df, "id", -1, 11)) == [(12,)]
    assert rows(q.accepted_range_violations(df, "id", -1, 11, inclusive=False)) == [(-1,), (11,), (12,)]
    assert rows(q.accepted_range_violations(df, "id", max_value=5)) == [(11,), (12,)]


def test_uniqueness_checks(spark):
    df = spark.createDataFrame([("2020-01", "a"), ("2020-01", "a"), ("2020-01", "b"), (None, None), (None, None)], "month string, product string")
    assert rows(q.unique_combination_violations(df, ["month", "product"])) == sorted([("2020-01", "a", 2), (None, None, 2)], key=order_key)
    assert rows(q.unique_violations(df, "product")) == [("a", 2)]


def test_value_list_checks(spark):
    df = spark.createDataFrame([(1, "Madrid"), (2, "Paris"), (3, None), (4, "madrid")], "id int, city string")
    assert rows(q.not_accepted_values_violations(df, "city", ["Madrid", "Berlin"])) == [("Madrid", 1)]
    assert rows(q.accepted_values_violations(df, "city", ["Paris"])) == [("Madrid", 1), ("madrid", 1)]


def test_expression_and_empty_string(spark):
    df = spark.createDataFrame([(0.4, 0.6, "x"), (0.5, 0.4, "  "), (None, 1.0, None), (0.5, 0.5, "")], "a double, b double, s string")
    assert q.expression_violations(df, "abs(a + b - 1) < 1e-9").count() == 1
    assert q.not_empty_string_violations(df, "s").count() == 2
    assert q.not_empty_string_violations(df, "s", trim_whitespace=False).count() == 1


def test_group_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None), ("b", None), ("c", 2), ("c", 2)], "field string, value int")
    assert rows(q.at_least_one_violations(df, "value", ["field"])) == [("b", 2)]
    assert q.at_least_one_violations(df.limit(0), "value").count() == 1
    assert rows(q.not_constant_violations(df, "value", ["field"]), "field", "value", "n_rows") == [("a", 1, 2), ("c", 2, 2)]
    props = {r["field"]: r["not_null_proportion"] for r in q.not_null_proportion_violations(df, "value", 0.6, 1.0, ["field"]).collect()}
    assert props == {"a": 0.5, "b": 0.0}


def test_relationships_with_filters(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert rows(q.relationship_violations(child, "id", parent, "id")) == [(4,)]
    assert q.relationship_violations(child, "id", parent, "id", from_condition="id <> 4").count() == 0
    assert rows(q.relationship_violations(child, "id", parent, "id", to_condition="id > 1")) == [(1,), (4,)]


def test_exclusive_range_gap_modes(spark):
    touching = spark.createDataFrame([(0, 5), (5, 10)], "lo int, hi int")
    gapped = spark.createDataFrame([(0, 5), (6, 10)], "lo int, hi int")
    overlapping = spark.createDataFrame([(0, 6), (5, 10)], "lo int, hi int")
    zero = spark.createDataFrame([(0, 5), (5, 5), (5, 10)], "lo int, hi int")
    assert q.exclusive_range_violations(touching, "lo", "hi", gaps="not_allowed").count() == 0
    assert q.exclusive_range_violations(touching, "lo", "hi", gaps="required").count() == 1
    assert q.exclusive_range_violations(gapped, "lo", "hi", gaps="required").count() == 0
    assert q.exclusive_range_violations(gapped, "lo", "hi", gaps="not_allowed").count() == 1
    assert q.exclusive_range_violations(overlapping, "lo", "hi").count() == 1
    assert q.exclusive_range_violations(zero, "lo", "hi", zero_length_range_allowed=True).count() == 0
    assert q.exclusive_range_violations(zero, "lo", "hi").count() == 1


def test_sequential_numeric_and_time_steps(spark):
    evens = spark.createDataFrame([("a", v) for v in (2, 4, 6, 6, 10)], "g string, v int")
    bad = q.sequential_violations(evens, "v", 2, ["g"], bucket_width=4)
    assert sorted((r["v"], r["previous_value"]) for r in bad.collect()) == [(6, 6), (10, 6)]
    base = dt.datetime(2021, 1, 1)
    hourly = spark.createDataFrame([(base + dt.timedelta(hours=h),) for h in (0, 1, 2, 4)], "t timestamp_ntz")
    bad_t = q.sequential_violations(hourly, "t", 1, datepart="HOUR", bucket_width=3_600_000_000)
    assert [r["t"] for r in bad_t.collect()] == [base + dt.timedelta(hours=4)]


def test_rowcount_comparisons(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "field int")
    b = spark.createDataFrame([(1,), (2,), (3,)], "field int")
    assert q.equal_rowcount_violations(a, a).count() == 0
    assert rows(q.equal_rowcount_violations(a, b, ["field"]), "field", "difference") == [(1, 1)]
    assert rows(q.equal_rowcount_violations(a, b, ["field"], strict=True), "field", "difference") == [(1, 1), (3, 1)]
    with_null = a.unionByName(spark.createDataFrame([(None,)], "field int"))
    assert rows(q.equal_rowcount_violations(with_null, b, ["field"]), "field", "difference") == [(1, 1)]
    assert rows(q.equal_rowcount_violations(with_null, b, ["field"], strict=True), "field", "difference") == [(1, 1), (3, 1), (None, 1)]
    small = spark.createDataFrame([(1,)] * 3, "field int")
    big = spark.createDataFrame([(1,)] * 4, "field int")
    assert q.fewer_rows_violations(small, big).count() == 0
    assert q.fewer_rows_violations(big, big).first()["failures"] == 1
    assert q.fewer_rows_violations(big, small).first()["failures"] == 1


def test_cardinality_and_equality(spark):
    a = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (1,), (2,)], "y int")
    assert q.cardinality_violations(a, "x", b, "y").count() == 0
    c = spark.createDataFrame([(1,), (1,), (2,)], "y int")
    assert rows(q.cardinality_violations(a, "x", c, "y"), "side", "x", "n_records") == [
        ("a_minus_b", 1, 1), ("a_minus_b", 2, 2), ("b_minus_a", 1, 2), ("b_minus_a", 2, 1)
    ]
    f1 = spark.createDataFrame([("a", 1.23456789), ("b", None)], "id string, v double")
    f2 = spark.createDataFrame([("a", 1.23456701), ("b", None)], "id string, v double")
    assert q.equality_violations(f1, f2, precision=4).count() == 0
    assert q.equality_violations(f1, f2, precision=8).count() == 2
    with pytest.raises(ValueError):
        q.equality_violations(f1, f2.drop("v"))
    with pytest.raises(ValueError):
        q.equality_violations(f1.drop("v"), f2)


def test_recency(spark):
    now = dt.datetime(2024, 5, 10, 12, 0)
    df = spark.createDataFrame([("a", now - dt.timedelta(days=1)), ("b", now - dt.timedelta(days=5))], "g string, t timestamp_ntz")
    out = q.recency_violations(df, "t", F.lit(now).cast("timestamp_ntz"), "DAY", 3, ["g"])
    assert [r["g"] for r in out.collect()] == ["b"]
    assert q.recency_violations(df.limit(0), "t", F.lit(now).cast("timestamp_ntz"), "DAY", 3).count() == 0


def test_check_suite_thresholds(spark):
    df = spark.createDataFrame([(1, "up"), (None, "sideways"), (3, "sideways"), (None, "up")], "v int, trend string")
    checks = [
        q.RowCheck("t", "not_null", "v", F.col("v").isNull(), warn_after=0, error_after=5),
        q.RowCheck("t", "accepted_values", "trend", ~F.col("trend").isin("up", "down"), distinct_values=True),
    ]
    checks.append(q.RowCheck("t", "not_null", "v", F.col("v").isNull(), where=F.col("trend") == "up"))
    out = q.check_suite({"t": df}, checks).collect()
    assert [(r["failures"], r["should_warn"], r["should_error"]) for r in out] == [(2, True, False), (1, True, True), (1, True, True)]
    assert not math.isnan(out[0]["failures"])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_bar_time_parsing_is_strict_and_zone_free(spark, zone):
    texts = ["2025-03-09 02:30:00", "2025-01-02", "2025-02-30", "2025-01-02 24:00:00", "2025-01-02 23:59:60",
             "NaT", "", None, "Adj Close", "2025-1-02", " 2025-01-02"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r[0] for r in df.select(parse_bar_time(F.col("t"))).collect()]
        strict = [r[0] for r in df.select(parse_bar_time(F.col("t"), allow_date_only=False)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 1, 2)] + [None] * 9
    assert strict == [dt.datetime(2025, 3, 9, 2, 30)] + [None] * 10


def test_catalog_table_is_conformed(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/index_prices.parquet").selectExpr("TICKER", "price", "name", "country", "timestamp")
    raw.createOrReplaceTempView("landed_index_prices")
    conformed = read_catalog_table(spark, "landed_index_prices", "index_prices")
    assert conformed.schema == read_table(spark, sf_small, "index_prices").schema
    assert conformed.count() == raw.count()


def test_wide_and_stacked_downloads_become_long_rows(spark):
    dims = spark.createDataFrame(
        [("^AAA", "index", "Land", "Alpha", None, None), ("^BBB", "index", "Land", "Beta", None, None), ("CC=F", "commodity", None, "Gamma", None, None)],
        "ticker string, type string, country string, name string, exchange_code string, currency string",
    )
    wide = spark.createDataFrame(
        [("2025-01-02 00:00:00", 10.0, None, 7.0), ("2025-01-03", float("nan"), 20.0, 8.0), ("not a date", 1.0, 2.0, 3.0)],
        "Date string, `^AAA` double, `^BBB` double, `^ZZZ` double",
    )
    long = sorted((r["ticker"], r["timestamp"], r["price"], r["name"]) for r in quotes.wide_quotes_to_long(wide, dims).collect())
    assert long == [("^AAA", dt.datetime(2025, 1, 2), 10.0, "Alpha"), ("^BBB", dt.datetime(2025, 1, 3), 20.0, "Beta")]
    hist = {
        "CC=F": spark.createDataFrame([(dt.date(2025, 1, 2), 5.0), (dt.date(2025, 1, 3), None)], "Date date, Close double"),
        "DD=F": spark.createDataFrame([(dt.date(2025, 1, 2), 6.0)], "Date date, Close double"),
    }
    stacked = [(r["type"], r["ticker"], r["timestamp"], r["price"], r["country"]) for r in quotes.stack_histories(hist, dims).collect()]
    assert stacked == [("commodity", "CC=F", dt.datetime(2025, 1, 2), 5.0, None)]


def test_white_space_is_empty_text(spark):
    df = spark.createDataFrame([("",), (" \t\n",), (" a ",), (None,)], "v string")
    assert q.not_empty_string_violations(df, "v").count() == 2


def test_suite_runs_every_kind_with_filters_and_thresholds(spark):
    rows = [(1, "a", 5.0, dt.datetime(2025, 1, 1)), (2, "a", None, dt.datetime(2025, 1, 2)), (4, " ", -1.0, dt.datetime(2025, 1, 9)), (4, None, 7.0, None)]
    t = spark.createDataFrame(rows, "id int, name string, price double, at timestamp_ntz")
    tables = {"t": t, "ids": spark.createDataFrame([(1,), (2,)], "key int")}
    # Kind, options, row filter and expected failures.
    cases = [
        ("not_null", {"column": "price"}, None, 1),
        ("not_null", {"column": "price"}, "id > 2", 0),
        ("not_empty_string", {"column": "name"}, None, 1),
        ("accepted_range", {"column": "price", "min_value": 0}, None, 1),
        ("expression", {"predicate": "price < 6"}, None, 1),
        ("accepted_values", {"column": "id", "values": [1]}, None, 2),
        ("not_accepted_values", {"column": "id", "values": [4, 9]}, None, 1),
        ("unique", {"column": "id"}, None, 1),
        ("unique", {"column": "id"}, "price < 0", 0),
        ("unique_combination", {"columns": ["id", "name"]}, None, 0),
        ("at_least_one", {"column": "price", "group_by": ["id"]}, None, 1),
        ("not_constant", {"column": "id"}, "id = 4", 1),
        ("not_null_proportion", {"column": "price", "at_least": 0.8}, None, 1),
        ("relationships", {"column": "id", "parent": "ids", "field": "key"}, None, 2),
        ("sequential", {"column": "id"}, None, 2),
        ("equal_rowcount", {"b": "ids"}, None, 1),
        ("fewer_rows", {"compare": "ids"}, None, 2),
        ("cardinality", {"column": "id", "b": "ids", "field": "key"}, "id < 3", 0),
        ("recency", {"field": "at", "datepart": "DAY", "interval": 3, "group_by": ["name"]}, None, 1),
    ]
    config = [{"table": "t", "kind": k, **o, **({"where": w} if w else {}), "error_after": 1} for k, o, w, _ in cases]
    found = suite.run_checks(tables, suite.checks_from(config)).collect()
    assert [(r["check_name"], r["failures"]) for r in found] == [(k, n) for k, _, _, n in cases]
    assert all(r["should_warn"] == (r["failures"] > 0) and r["should_error"] == (r["failures"] > 1) for r in found)
    with pytest.raises(ValueError):
        suite.run_checks(tables, [suite.Check("t", "no_such_kind")])
