"""Reshaping jobs over the data set's tables (projection, pivots, unions, generators)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.operators import reshape
from pricelake.sources.storage import list_children
from pricelake.sources.tables import read_table, table_path

PRICE_UNION_COLUMNS = ["source_table", "timestamp", "country", "name", "ticker", "price"]


def select_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instrument columns except currency and exchange code, prefixed with 'dim_'."""
    dims = read_table(spark, data_dir, "instruments")
    return reshape.select_except(dims, ["CURRENCY", "Exchange_Code"], prefix="dim_")


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange list with empty strings turned into NULL."""
    return reshape.blank_to_null(read_table(spark, data_dir, "exchanges"))


def column_values(spark: SparkSession, data_dir: str, top: int = 25) -> DataFrame:
    """The most frequent message keys on the tick topic."""
    log = read_table(spark, data_dir, "tick_messages")
    return reshape.column_values(
        log, "msg_key", max_records=top, where=F.col("topic") == schemas.TICK_TOPIC
    ).select("value", "n_records", "position")


def pivot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instruments per country with one count column per asset type."""
    dims = read_table(spark, data_dir, "instruments")
    out = reshape.pivot_values(dims, ["country"], "type", ["index", "commodity"], suffix="_count")
    return out.select("country", F.col("index_count").cast("bigint"), F.col("commodity_count").cast("bigint"))


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exchange list's descriptive columns as (field_name, value) text rows."""
    ex = read_table(spark, data_dir, "exchanges")
    return reshape.unpivot_columns(ex, "string", exclude=["exchange_code"], remove=["opened_on"])


def _price_relations(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n.lower(): spark.read.parquet(table_path(data_dir, n)) for n in names}


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and commodity price tables unioned by column name with a source tag."""
    rel = {
        "index_prices": read_table(spark, data_dir, "index_prices"),
        "commodity_prices": read_table(spark, data_dir, "commodity_prices"),
    }
    return reshape.union_tables(rel, source_column_name="source_table").select(*PRICE_UNION_COLUMNS)


def data_set_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the tables stored in a data set folder."""
    suffix = ".parquet"
    return sorted(n[: -len(suffix)] for n in list_children(spark, data_dir) if n.endswith(suffix))


def union_by_pattern(spark: SparkSession, data_dir: str, pattern: str = "%_prices", exclude: str | None = None) -> DataFrame:
    """Every table whose name matches a LIKE pattern, unioned by column name with a source tag."""
    names = reshape.tables_matching(data_set_tables(spark, data_dir), pattern, exclude)
    if not names:
        raise ValueError(f"no table matches {pattern!r}")
    out = reshape.union_tables(_price_relations(spark, data_dir, names), source_column_name="source_table")
    cols = [c for c in PRICE_UNION_COLUMNS if c in out.columns] + [c for c in out.columns if c not in PRICE_UNION_COLUMNS]
    return out.select(*cols)


def profile_tables(spark: SparkSession, data_dir: str, prefix: str = "tick_") -> DataFrame:
    """Rows, missing and distinct values of every column of all tables whose name begins with ``prefix``."""
    out = spark.createDataFrame([], "table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint")
    for name in reshape.tables_with_prefix(data_set_tables(spark, data_dir), prefix):
        profile = reshape.profile_columns(spark.read.parquet(table_path(data_dir, name)))
        out = out.union(profile.select(F.lit(name.lower()), F.lower("column_name"), "row_count", "null_count", "distinct_count"))
    return out


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers 1..n, n being the number of instruments."""
    n = read_table(spark, data_dir, "instruments").count()
    return reshape.generate_series(spark, n)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per calendar day of the stored index history (end excluded)."""
    bounds = read_table(spark, data_dir, "index_prices").agg(
        F.min(F.to_date("timestamp")).alias("lo"), F.max(F.to_date("timestamp")).alias("hi")
    ).first()
    return reshape.date_spine(spark, "day", bounds["lo"], bounds["hi"])
