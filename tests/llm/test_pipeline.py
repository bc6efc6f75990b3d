"""The whole pipeline on small documents over several partitions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pricelake.llm import mixing, text
from tests.llm.rows import documents, odd_documents, prose, save

corpus_pipeline = pytest.importorskip("corpus_pipeline", exc_type=ModuleNotFoundError)


@pytest.fixture()
def no_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(name, "-1")
    yield
    spark.conf.unset(name)


def test_rows_end_up_in_training_order(spark, work_dir, no_broadcasts, monkeypatch):
    rows = [(100 + i, prose(i, 40 + i % 60), f"s{i % 7}", "k", None, "7", "") for i in range(500)]
    rows += [(700 + i, prose(i, 40 + i % 60) + " end", "copies", "k", None, "7", "") for i in range(40)] + odd_documents()
    save(documents(spark, rows).withColumn("token_ids", F.lit("clash")).repartition(6), work_dir)
    planned, plan = [], mixing.training_order

    def remembered(docs, row_id):
        found = mixing.mix_sources(docs, row_id=row_id).select("row.doc_id", F.explode("positions").alias("at"))
        planned.extend(r["doc_id"] for r in found.orderBy("at").collect())
        return plan(docs, row_id)

    monkeypatch.setattr(mixing, "training_order", remembered)
    found = corpus_pipeline.run(spark, work_dir).orderBy("position").collect()
    assert [r["doc_id"] for r in found] == planned and len(planned) > 400
    assert all(r["n_tokens"] == len(r["token_ids"]) > 0 for r in found)
    assert not {r["doc_id"] for r in found} & {6, *range(700, 740)}


def test_stages_keep_the_columns_of_documents(spark, work_dir):
    docs = documents(spark)
    docs.write.parquet(f"{work_dir}/stage0")
    docs = spark.read.parquet(f"{work_dir}/stage0")
    assert [name for name, _ in corpus_pipeline.STAGES][1] == "near duplicates"
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        stage(spark, docs, work_dir).write.parquet(f"{work_dir}/stage{n}")
        after = spark.read.parquet(f"{work_dir}/stage{n}")
        assert after.columns == docs.columns
        docs = after
    assert os.path.isdir(f"{work_dir}/stage4")


def test_written_order(spark, work_dir):
    spark.range(1000).repartitionByRange(7, "id").sortWithinPartitions("id").write.option("maxRecordsPerFile", 50).parquet(f"{work_dir}/t")
    table = spark.read.parquet(f"{work_dir}/t")
    numbered = table.select("id", text.written_order(table).alias("at")).orderBy("at").collect()
    assert [r["id"] for r in numbered] == list(range(1000)) and len({r["at"] for r in numbered}) == 1000
    spark.range(5).write.mode("append").parquet(f"{work_dir}/t")
    assert text.written_order(spark.read.parquet(f"{work_dir}/t")) is None
    assert text.written_order(spark.range(3)) is None
