"""Table scans with declared schemas, and the stored price tables.

A data set is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Every scan uses the
declared schema from :mod:`pricelake.schemas`, so Catalyst can prune columns
and push filters into the Parquet reader.

Stored price tables are *layered*: a base snapshot (which may live in a
read-only folder) plus an optional folder of appended increments.  Appends
only ever add files to the increments folder, so a job can extend a table
it is not allowed to rewrite.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import schemas
from pricelake.sources.storage import has_data_files


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data set with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal from a Python ``datetime`` or ``date``.

    Built from text, so neither the Python process's local zone nor the
    session zone can shift it (a plain ``lit(datetime)`` is a zoned timestamp).
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's declared columns (by name, case-insensitively)."""
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields]
    )


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """A table registered in the session catalog (or a view), conformed to the declared schema of ``name``."""
    return conform(spark.table(table), name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A database table read over JDBC, conformed to the declared schema of ``name``.

    With ``partition_column`` and its bounds the read is split into
    ``num_partitions`` range queries, so a large table is read in parallel
    instead of through one connection.  The JDBC driver must be on the
    classpath.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(), name)


def nan_to_null(col: Column | str) -> Column:
    """Missing-value normalisation: NaN becomes NULL (Spark orders NaN above all numbers)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


@dataclass(frozen=True)
class StoredTable:
    """A stored price table: a base snapshot plus appended increments.

    ``base`` may be absent (a table created empty); ``increments`` is the
    folder new rows are appended to.
    """

    asset_type: str
    base: str | None
    increments: str | None = None

    @property
    def schema(self):
        return schemas.PRICE_SCHEMAS[self.asset_type]

    def paths(self, spark: SparkSession) -> list[str]:
        found = []
        for path in (self.base, self.increments):
            if path and has_data_files(spark, path):
                found.append(path)
        return found

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.paths(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        paths = self.paths(spark)
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def append(self, df: DataFrame) -> None:
        if not self.increments:
            raise ValueError(f"{self.asset_type} table has no increments folder to append to")
        (
            df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
            .sortWithinPartitions("ticker", "timestamp")
            .write.mode("append")
            .parquet(self.increments)
        )


def stored_tables(data_dir: str, warehouse: str | None = None) -> dict[str, StoredTable]:
    """The index and commodity tables of a data set, optionally extended in ``warehouse``."""
    return {
        asset: StoredTable(
            asset,
            table_path(data_dir, table),
            f"{warehouse.rstrip('/')}/{table}" if warehouse else None,
        )
        for asset, table in schemas.PRICE_TABLES.items()
    }


def with_type(df: DataFrame, asset_type: str) -> DataFrame:
    """Conform a stored price table to the unified price schema."""
    country = F.col("country") if "country" in df.columns else F.lit(None).cast("string")
    return df.select(
        F.lit(asset_type).alias("type"),
        "timestamp",
        country.alias("country"),
        "name",
        "ticker",
        "price",
    )


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored price tables in one frame: type, timestamp, country, name, ticker, price.

    Values are passed through unchanged (NaN and NULL prices included).
    """
    tables = stored_tables(data_dir)
    return with_type(tables["index"].read(spark), "index").unionByName(
        with_type(tables["commodity"].read(spark), "commodity")
    )


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan's output (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Hint a broadcast only when the optimizer's size estimate is below ``max_bytes``.

    Larger inputs are left to the planner (sort-merge join, or AQE's runtime
    conversion once real shuffle sizes are known).
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
