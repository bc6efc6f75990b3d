"""Word splitting and intermediate tables shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import new_run_dir

SPACES = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str, *columns: str, table: str = "documents") -> DataFrame:
    """The named columns of a text table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts the lineage with files that survive lost executors, so a result used
    several times is computed once.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/data"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_order(docs: DataFrame) -> Column | None:
    """A number for each row of a table that Spark wrote, ascending in the order in which it was written.

    It is the same in every read, however the files are spread over tasks, so
    a sorted table finds its order again and rows can be joined to themselves.
    ``docs`` must be the table as read.  None if its files aren't those of one write.
    """
    names = [re.search(r"part-(\d+)-[^/]*?(?:-c(\d+))?\.[^/]*$", unquote(path)) for path in docs.inputFiles()]
    if not names or not all(names) or len({n.groups() for n in names if n}) < len(names):
        return None
    name, row = docs["_metadata.file_name"], docs["_metadata.row_index"]
    task, file = (F.regexp_extract(name, r"part-(\d+)-[^/]*?(?:-c(\d+))?\.[^/]*$", i).try_cast("long") for i in (1, 2))
    return F.shiftleft(task, 40) + F.shiftleft(F.coalesce(file, F.lit(0)), 32) + row
