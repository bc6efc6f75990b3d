"""Small document tables with odd rows; all texts and secrets are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, kept string, score string, row_id string, size string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    made = ["".join(rnd.choice("aeiou") + rnd.choice("bdlmnrst") for _ in range(rnd.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(made))


def odd_documents() -> list[tuple]:
    """NULLs in every column, empty, blank and very long texts, repeated rows, other scripts, clashing columns."""
    base = prose(1, 200)
    texts = [None, "", " \n\t ", "one", "a b c", base, base, base + " extra", base.upper(), prose(2, 20000)]
    texts += [prose(i, 60) for i in range(10, 20)] + ["Ünïcode 日本語 😀 ΑΣ İ", "x" * 50000, "same line here now\n" * 40]
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "k", None, "7", "") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, base, None, None, None, None, None), (None, None, None, None, None, None, None)]


def documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    return spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)


def save(df: DataFrame, folder: str, table: str = "documents") -> str:
    df.write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder
