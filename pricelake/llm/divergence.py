"""How far the sources of a language differ in their vocabulary.

A term is a run of ASCII letters and non-ASCII characters, with A-Z counted as
a-z.  A language keeps the terms found in enough of its documents.  Every
source of a language, and the language itself, gives each kept term a smoothed
share in parts per billion, in whole numbers, so reruns agree to the last digit.

Two reports come out of it.  ``source_distances`` sums, for each two sources
of a language, the differences between their shares.  ``overused_terms`` ranks
the terms that a source uses more than its language does.  A term's rank
depends only on its count in the source and in the language, so terms are
first grouped into cells of equal counts; the cells are ranked with the number
of terms in them, cells of equal value are merged, and only those that reach
the wanted ranks are expanded into terms, in UTF-8 order.

Tasks count the terms of their documents before anything is shuffled, so a
frequent term or a large source is a few rows for each task.

Edge cases: NULL in text, language or source counts as an empty string; a
source without kept terms still takes part; a language without kept terms has
distances of 0; repeated rows count as often as they occur; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.text import materialize, read_documents

LEAST_DOCUMENTS, RANKS = 30, 50
PARTS, SMOOTHING = 1_000_000_000, 5
COUNTERS_HELD = 400_000
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def task_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by ``lang`` and ``source``, added up within a task."""
    uses: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: defaultdict[tuple[str, str], Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            found = documents[lang, source]
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string())]
            columns += [pa.array(terms, pa.binary()).cast(pa.string()), pa.array(terms.values(), pa.int64())]
            columns += [pa.array([found[t] for t in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[name].to_pylist() for name in ("lang", "source", "text"))):
            terms = text.translate(LETTERS).split()
            uses[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, uses.values())) > COUNTERS_HELD:
            yield from counted()
    yield from counted()


def share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a count among ``total`` uses of ``kept`` terms; 0 if there are no terms."""
    parts = F.lit(PARTS).cast("decimal(38,0)") * (n + SMOOTHING)
    return F.when(kept > 0, F.call_function("div", parts, (total + SMOOTHING * kept).cast("decimal(38,0)")) + 1).otherwise(0)


def vocabulary(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Shares of the kept terms in every source that uses them, and the sources.

    Terms: ``lang``, ``source``, ``term``, ``n``, ``n_lang``, ``p`` and ``q``, the shares in source and language.
    Sources: ``lang``, ``source``, ``kept`` (terms of the language), ``used`` (those the source has) and
    ``rest``, the share of a term that the source lacks.
    """
    named = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")))
    texts = named.withColumn("text", F.col("text").cast("binary"))
    counts = texts.mapInArrow(task_counts, "lang string, source string, term string, n long, docs long")
    everywhere = Window.partitionBy("lang", "term")
    terms = (
        counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"n_lang": F.sum("n").over(everywhere), "docs": F.sum("docs").over(everywhere)})
        .where(F.col("docs") >= least_documents)
        .drop("docs")
    )
    terms = materialize(terms, "divergence")
    languages = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("kept"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    sources = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = sources.na.fill(0)
    sources = materialize(sources.withColumn("rest", share(F.lit(0), F.col("total"), F.col("kept"))), "divergence")
    placed = terms.join(sources, ["lang", "source"]).select(
        *terms.columns,
        share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("n_lang"), F.col("lang_total"), F.col("kept")).alias("q"),
    )
    return materialize(placed, "divergence"), sources


def source_distances(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """Sum of the share differences over all kept terms, for every two sources of a language (both ways).

    Terms that a source lacks all have its ``rest`` share.  So each source's
    terms are first compared with the other's rest, and the terms that both
    use are then put right.
    """
    one = sources.select("lang", "source", F.col("rest").alias("rest_a"), F.col("used").alias("used_a"), "kept")
    other = sources.select("lang", F.col("source").alias("item"), F.col("rest").alias("rest_b"), F.col("used").alias("used_b"))
    pairs = one.join(other, "lang").where("source < item")
    cells = terms.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    cells = cells.groupBy("lang", "source").agg(F.collect_list(F.struct("p", "terms")).alias("cells"))

    def against(rest: str) -> Column:
        return F.expr(f"aggregate(cells, 0L, (sum, c) -> sum + c.terms * abs(c.p - {rest}))")

    first = pairs.join(cells, ["lang", "source"]).select("lang", "source", "item", against("rest_b").alias("value"))
    second = pairs.join(cells.withColumnRenamed("source", "item"), ["lang", "item"]).select(
        "lang", "source", "item", against("rest_a").alias("value")
    )
    neither = pairs.select("lang", "source", "item", F.expr("(kept - used_a - used_b) * abs(rest_a - rest_b)").alias("value"))
    known = terms.join(sources, ["lang", "source"]).select("lang", "term", "source", "p", "rest")
    shared = known.alias("a").join(known.alias("b"), ["lang", "term"]).where("a.source < b.source")
    shared = shared.select("lang", "a.source", F.col("b.source").alias("item"), F.expr(
        "abs(a.p - b.p) - abs(a.p - b.rest) - abs(a.rest - b.p) + abs(a.rest - b.rest)"
    ).alias("value"))
    parts = first.unionByName(second).unionByName(neither).unionByName(shared)
    half = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return half.select("lang", "value", both).withColumn("rank", F.row_number().over(ranked))


def overused_terms(terms: DataFrame, ranks: int = RANKS) -> DataFrame:
    """The terms with the largest surplus of their share in a source over that in its language."""
    cells = terms.where("p > q").groupBy("lang", "source", "n", "n_lang").agg(
        F.first(F.expr("p - q")).alias("value"), F.count("*").alias("terms")
    )
    levels = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    levels = levels.withColumn("level", F.row_number().over(by_value)).where(F.col("level") <= ranks)
    above = F.sum("terms").over(by_value) - F.col("terms")
    levels = levels.withColumn("above", above).where(F.col("above") < ranks).select("lang", "source", "value", "above")
    in_level = Window.partitionBy("lang", "source", "value").orderBy("term")
    expanded = terms.where("p > q").withColumn("value", F.expr("p - q")).join(levels, ["lang", "source", "value"])
    expanded = expanded.withColumn("place", F.row_number().over(in_level)).where(F.col("place") <= ranks)
    rank = (F.col("above") + F.col("place")).cast("int")
    return expanded.select("lang", "source", F.col("term").alias("item"), "value", rank.alias("rank")).where(F.col("rank") <= ranks)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports over all documents in one table; ``part`` is ``pair`` or ``term``."""
    terms, sources = vocabulary(read_documents(spark, data_dir, "lang", "source", "text"))
    reports = {"pair": source_distances(terms, sources), "term": overused_terms(terms)}
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pair, term = (df.withColumn("part", F.lit(part)).select(columns) for part, df in reports.items())
    return pair.union(term)
