"""Mixing document sources to target weights over the course of training.

Every source has a weight schedule: its relative weight at points of training
progress between 0 and 1, linear in between.  The integral of the schedule is
the source's overall weight; its share of all words is its target, capped at a
multiple of its own size.  The source's documents form a stream in hash order,
repeated as often as the target asks.  A document's word offset in that stream
is looked up in the cumulative demand, which gives its training position, and
range partitioning by position gives the training order.

Edge cases: a NULL or empty text has size 0 and is never taken; a NULL source
is a source of its own; repeated rows are documents of their own; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.text import materialize, read_documents, words

Schedule = Sequence[tuple[float, float]]

# Weights 5, 2 and 1 on average: the first kind fades out, the others fade in.
SCHEDULES: tuple[Schedule, ...] = (
    ((0.0, 6.5), (1.0, 3.5)),
    ((0.0, 1.0), (0.5, 2.0), (1.0, 3.0)),
    ((0.0, 0.5), (1.0, 1.5)),
)
MAX_REPEATS = 3
BUCKETS = 1024

SEGMENT = "struct<below:double,u0:double,u1:double,w0:double,w1:double>"


def schedule_weight(schedule: Schedule) -> float:
    """The integral of a schedule over training."""
    return sum((u1 - u0) * (w0 + w1) / 2 for (u0, w0), (u1, w1) in zip(schedule, schedule[1:]))


def _segments(schedule: Schedule) -> Column:
    """The schedule's pieces, each with the share of the demand that lies before it."""
    total, below, out = schedule_weight(schedule), 0.0, []
    for (u0, w0), (u1, w1) in zip(schedule, schedule[1:]):
        out.append(F.struct(*[F.lit(float(x)) for x in (below / total, u0, u1, w0 / total, w1 / total)]))
        below += (u1 - u0) * (w0 + w1) / 2
    return F.array(*out).cast(f"array<{SEGMENT}>")


def demand_position(segments: Column, share: Column) -> Column:
    """Training progress at which the cumulative demand reaches ``share`` (0 to 1).

    Within a piece the demand is quadratic in the progress; the root is taken
    in the form that stays exact for constant weights.
    """
    s = F.element_at(F.filter(segments, lambda s: s["below"] <= share), -1)
    slope = (s["w1"] - s["w0"]) / (s["u1"] - s["u0"])
    rest = share - s["below"]
    root = F.sqrt(F.greatest(s["w0"] * s["w0"] + 2 * slope * rest, F.lit(0.0)))
    return F.when(rest <= 0, s["u0"]).otherwise(F.least(s["u1"], s["u0"] + 2 * rest / (s["w0"] + root)))


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], max_repeats: float) -> DataFrame:
    """Per source (``source``, ``source_size``) its ``target`` in words and its schedule's ``segments``.

    Sources take the schedules in turn, by code point, NULL last.  All words
    are shared by weight; a source whose share exceeds ``max_repeats`` times
    its size gets that much, and the excess is shared again.  Sources reach
    their cap in the order of cap over weight, so one pass of running sums
    over the sources settles all rounds.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(schedules)))
    weight = F.element_at(F.array(*[F.lit(schedule_weight(s)) for s in schedules]), F.col("turn") + 1)
    segments = F.element_at(F.array(*[_segments(s) for s in schedules]), F.col("turn") + 1)
    whole = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shared = (
        sizes.withColumn("turn", turn)
        .withColumns({"weight": weight, "segments": segments, "cap": F.col("source_size") * float(max_repeats)})
        .withColumns({"total": F.sum("source_size").over(whole).cast("double"), "weights": F.sum("weight").over(whole)})
        .withColumn("level", level)
        .withColumn("open", F.col("level") * F.col("weight") <= F.col("cap"))
        .withColumn("level", F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.col("cap") / F.col("weight"))).over(whole))
    )
    return shared.select(
        "source",
        "source_size",
        F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"),
        "segments",
    )


def mix_sources(
    docs: DataFrame,
    schedules: Sequence[Schedule] = SCHEDULES,
    max_repeats: int = MAX_REPEATS,
    source: str = "source",
    text: str = "text",
    keep: Sequence[str] | None = None,
    row_id: Column | None = None,
) -> DataFrame:
    """Plan the mix: per document ``row`` (the kept columns), ``size``, ``source_size``, ``target``, ``positions``.

    ``positions`` holds the training progress of each use of the document, and
    is empty where the mix leaves it out.  Offsets in a source's stream are
    running sums within hash buckets plus the sums of the earlier buckets, so
    no source has to fit into one task.  ``row_id`` may name a number for each
    row that is the same in every read; without it the rows are first written.
    """
    sized = docs.select(
        F.struct(*[docs[c] for c in (keep or docs.columns)]).alias("row"),
        docs[source].alias("source"),
        F.size(words(docs[text])).cast("long").alias("size"),
        F.xxhash64(docs[text], *[docs[c] for c in docs.columns if c == "doc_id"]).alias("order"),
        (F.monotonically_increasing_id() if row_id is None else row_id).alias("row_id"),
    )
    if row_id is None:
        sized = materialize(sized, "mixing")
    small = sized.select("row_id", "source", "size", "order", F.pmod("order", F.lit(BUCKETS)).alias("bucket"))
    if row_id is not None:
        small = materialize(small, "mixing")
    per_bucket = materialize(small.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")), "mixing")
    targets = source_targets(
        per_bucket.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), schedules, max_repeats
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        F.col("source").alias("_source"),
        F.col("bucket").alias("_bucket"),
        F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"),
    ).join(
        targets.select(F.col("source").alias("_s"), "source_size", "target", "segments"),
        F.col("_source").eqNullSafe(F.col("_s")),
    )
    within = (
        Window.partitionBy("source", "bucket").orderBy("order", "size", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        small.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
        .withColumn("start", F.col("offset") + F.col("inside"))
    )
    middle = F.col("start") + F.col("size") / 2
    uses = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: middle + k * F.col("source_size")),
        lambda at: at < F.col("target"),
    )
    positions = F.when(
        F.col("size") > 0, F.transform(uses, lambda at: demand_position(F.col("segments"), at / F.col("target")))
    ).otherwise(F.array().cast("array<double>"))
    plan = placed.select("row_id", "size", "source_size", "target", positions.alias("positions"))
    return sized.select("row", "row_id").join(plan, "row_id").drop("row_id")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents, in the order of their first use."""
    plan = mix_sources(read_documents(spark, data_dir, "doc_id", "source", "text"), keep=["doc_id"])
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    return (
        plan.select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("positions")).alias("taken"),
            first.alias("first"),
            "positions",
        )
        .repartitionByRange("first", "doc_id")
        .sortWithinPartitions("first", "doc_id")
        .drop("first")
    )


def training_order(docs: DataFrame, row_id: Column | None = None) -> DataFrame:
    """The documents as the mix uses them: one row per use, sorted by training position."""
    uses = mix_sources(docs, row_id=row_id).select("row", F.explode("positions").alias("at"))
    return uses.repartitionByRange("at").sortWithinPartitions("at").select("row.*")
