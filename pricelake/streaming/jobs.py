"""Structured Streaming jobs over the message log.

All jobs read the log as a stream (a Kafka topic, or a folder of Parquet
message files) and process micro-batches with ``foreachBatch``.  Every
output of batch ``N`` lives in its own ``batch_id=N`` folder written with
overwrite, so a batch replayed after a failure replaces its earlier,
possibly partial, output instead of doubling it; progress is kept in the
checkpoint folder.

Burst detection keeps counts per topic, time slot and ticker of every
micro-batch.  They add up to the same bursts in whatever order messages
arrive, so late and redelivered messages count where they belong.  Bursts
and refreshes are known by topic and start.
"""

from __future__ import annotations

import threading
import time
import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.operators.sessions import bursts_of, slot_bursts, slot_of
from pricelake.plans.ingest import stored_keys_in_range
from pricelake.plans.models import refresh_models as run_refresh_models
from pricelake.plans.ticks import QUIET_GAP_SECONDS, message_slots
from pricelake.session import new_run_dir
from pricelake.sources.messages import TICK_COLUMNS, decode_raw_rows, decode_ticks
from pricelake.sources.storage import has_data_files, is_file, parent_and_name
from pricelake.sources.tables import ntz_literal, stored_tables, table_path, with_type


@dataclass(frozen=True)
class StreamSource:
    """Where the message log is read from.

    ``path`` is a Parquet message table (file or folder); with
    ``kafka_servers`` the topics are subscribed on a broker instead.

    ``start`` is where a new stream begins: ``"earliest"``, ``"latest"`` or a
    time, which stands for the first offset of each partition that arrived then
    or later.  A restarted stream goes on from its checkpoint.  Every batch is
    limited, the first included, to ``max_files_per_trigger`` files, to files of
    ``max_bytes_per_trigger`` together, or to ``max_offsets_per_trigger``
    messages from a broker.  A limit in bytes keeps the number of batches in
    proportion to the data, however many small files hold it.
    """

    path: str | None = None
    kafka_servers: str | None = None
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    start: str | datetime = "earliest"

    def _kafka_start(self) -> dict[str, str]:
        if isinstance(self.start, str):
            return {"startingOffsets": self.start}
        millis = round(self.start.replace(tzinfo=timezone.utc).timestamp() * 1000)
        # A partition without a later message begins with its next one.
        return {"startingTimestamp": str(millis), "startingOffsetsByTimestampStrategy": "latest"}

    def read(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        if self.kafka_servers:
            reader = spark.readStream.format("kafka").options(**self._kafka_start())
            if self.max_offsets_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger))
            raw = reader.option("kafka.bootstrap.servers", self.kafka_servers).option("subscribe", ",".join(topics)).load()
            return raw.select(
                "topic",
                F.col("partition").alias("kafka_partition"),
                F.col("offset").alias("msg_offset"),
                F.col("key").cast("string").alias("msg_key"),
                F.col("value").cast("string").alias("payload"),
                F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
            )
        reader = spark.readStream.schema(schemas.TICK_MESSAGES)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        if self.max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", str(self.max_bytes_per_trigger))
        if is_file(spark, self.path):
            parent, name = parent_and_name(self.path)
            stream = reader.option("pathGlobFilter", name).parquet(parent)
        else:
            stream = reader.parquet(self.path)
        return stream.filter(F.col("topic").isin(topics))


def data_set_source(data_dir: str, max_bytes_per_trigger: int | None = None) -> StreamSource:
    return StreamSource(path=table_path(data_dir, "tick_messages"), max_bytes_per_trigger=max_bytes_per_trigger)


def run_batches(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None) -> None:
    """Run a foreachBatch stream until its trigger completes (``availableNow`` by default)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def batch_dir(root: str, batch_id) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    if not has_data_files(spark, root):
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


# ----------------------------------------------------------------------------
# Tick ingest: decode and append every message, quarantine undecodable ones.
# ----------------------------------------------------------------------------


def append_ticks(batch: DataFrame, batch_id: int, work_dir: str) -> DataFrame:
    """Decode one micro-batch; write decoded rows and quarantined payloads for this batch id."""
    decoded = decode_ticks(batch, keep=("topic", "kafka_partition", "msg_offset", "arrival_ts", "payload")).persist()
    try:
        decoded.filter("_decodable").select(*TICK_COLUMNS).write.mode("overwrite").parquet(
            batch_dir(f"{work_dir}/raw_ticks", batch_id)
        )
        decoded.filter(~F.col("_decodable")).select("topic", "kafka_partition", "msg_offset", "arrival_ts", "payload").write.mode(
            "overwrite"
        ).parquet(batch_dir(f"{work_dir}/quarantine", batch_id))
    finally:
        decoded.unpersist()
    return batch


RAW_TICKS_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_ts", schemas.TS),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("daily_return", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def run_tick_ingest(spark: SparkSession, source: StreamSource, work_dir: str, trigger: dict | None = None) -> None:
    stream = source.read(spark, [schemas.TICK_TOPIC])
    run_batches(stream, lambda df, bid: append_ticks(df, bid, work_dir), f"{work_dir}/checkpoints/tick_ingest", trigger)


def raw_tick_table(spark: SparkSession, work_dir: str) -> DataFrame:
    found = read_batches(spark, f"{work_dir}/raw_ticks", RAW_TICKS_SCHEMA)
    if found is None:
        return spark.createDataFrame([], RAW_TICKS_SCHEMA).select(*TICK_COLUMNS)
    return found.select(*TICK_COLUMNS)


def tick_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the tick topic into the raw tick table; return the table."""
    work_dir = work_dir or new_run_dir(spark, "tick_stream_ingest")
    run_tick_ingest(spark, data_set_source(data_dir), work_dir)
    return raw_tick_table(spark, work_dir)


# ----------------------------------------------------------------------------
# Tick ingest from a chosen start position.
# ----------------------------------------------------------------------------

CATCH_UP_BYTES = 256 * 1024 * 1024
START_SCHEMA = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("first_offset", T.LongType())])


def start_offsets(spark: SparkSession, source: StreamSource, work_dir: str) -> DataFrame:
    """First offset to consume of each partition that a folder of messages holds when the stream is first started.

    They are written once, so a restart doesn't choose them anew.  A partition
    without a message at or after the start begins behind its last one, and one
    that appears later is consumed in full.
    """
    path = f"{work_dir}/start_offsets"
    if not has_data_files(spark, path):
        log = spark.read.schema(schemas.TICK_MESSAGES).parquet(source.path).where(F.col("topic") == schemas.TICK_TOPIC)
        behind = F.max("msg_offset") + 1
        if source.start == "latest":
            first = behind
        else:
            first = F.coalesce(F.min(F.when(F.col("arrival_ts") >= ntz_literal(source.start), F.col("msg_offset"))), behind)
        log.groupBy("kafka_partition").agg(first.alias("first_offset")).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(START_SCHEMA).parquet(path)


def run_tick_ingest_from(
    spark: SparkSession, source: StreamSource, work_dir: str, start: str | datetime = "latest", trigger: dict | None = None
) -> None:
    """Append ticks from a start position on; without one, only what arrives from now on."""
    source = replace(source, start=start)
    stream = source.read(spark, [schemas.TICK_TOPIC])
    if source.path and start != "earliest":
        # One row per partition of the topic.
        first = F.broadcast(start_offsets(spark, source, work_dir))
        stream = stream.join(first, "kafka_partition", "left").where("first_offset is null or msg_offset >= first_offset")
        stream = stream.drop("first_offset")
    run_batches(stream, lambda df, bid: append_ticks(df, bid, work_dir), f"{work_dir}/checkpoints/tick_ingest", trigger)


def tick_stream_from_time(
    spark: SparkSession, data_dir: str, start_at: datetime = datetime(2025, 4, 1), work_dir: str | None = None
) -> DataFrame:
    """Catch up on the tick topic from a given time; return the raw tick table."""
    work_dir = work_dir or new_run_dir(spark, "tick_stream_from_time")
    run_tick_ingest_from(spark, data_set_source(data_dir, CATCH_UP_BYTES), work_dir, start_at)
    return raw_tick_table(spark, work_dir)


# ----------------------------------------------------------------------------
# Bursts across micro-batches.
# ----------------------------------------------------------------------------

SLOT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("slot", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("first_ts", schemas.TS),
        T.StructField("last_ts", schemas.TS),
        T.StructField("messages", T.LongType()),
        T.StructField("decoded", T.LongType()),
    ]
)


def add_slots(batch: DataFrame, batch_id: int, work_dir: str, gap_seconds: float) -> None:
    """Write the slot counts of one micro-batch; a replayed batch replaces its own."""
    message_slots(batch, gap_seconds).write.mode("overwrite").parquet(batch_dir(f"{work_dir}/slots", batch_id))


def read_slots(spark: SparkSession, work_dir: str) -> DataFrame:
    found = read_batches(spark, f"{work_dir}/slots", SLOT_SCHEMA)
    return spark.createDataFrame([], SLOT_SCHEMA) if found is None else found.select(*SLOT_SCHEMA.names)


def read_bursts(spark: SparkSession, work_dir: str, gap_seconds: float = QUIET_GAP_SECONDS) -> DataFrame:
    """All bursts so far, with ``rows_appended``, the decoded messages up to their end, and ``is_last`` of their topic."""
    in_order = Window.partitionBy("topic").orderBy("burst_start")
    return (
        bursts_of(read_slots(spark, work_dir), gap_seconds)
        .withColumn("rows_appended", F.sum("decoded").over(in_order))
        .withColumn("is_last", F.lead("burst_start").over(in_order).isNull())
        .drop("decoded")
    )


def run_quiet_periods(
    spark: SparkSession,
    source: StreamSource,
    work_dir: str,
    gap_seconds: float = QUIET_GAP_SECONDS,
    trigger: dict | None = None,
) -> None:
    stream = source.read(spark, [schemas.TICK_TOPIC])
    run_batches(
        stream,
        lambda df, bid: add_slots(df, bid, work_dir, gap_seconds),
        f"{work_dir}/checkpoints/quiet_periods",
        trigger,
    )


def quiet_periods(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the tick topic and emit one row per burst of arrivals."""
    work_dir = work_dir or new_run_dir(spark, "quiet_periods")
    run_quiet_periods(spark, data_set_source(data_dir), work_dir)
    return read_bursts(spark, work_dir).select("topic", "burst_start", "burst_end", "messages", "tickers")


# ----------------------------------------------------------------------------
# Refresh the models when a burst ends.
# ----------------------------------------------------------------------------

REFRESHED_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("burst_start", schemas.TS)])


def _refreshed_bursts(spark: SparkSession, work_dir: str, gap_seconds: float) -> DataFrame:
    """Topic and present start of the bursts that had their refresh.

    A late message can move the start of a burst or join two, so the noted
    start is looked up by its slot.
    """
    noted = read_batches(spark, f"{work_dir}/refreshed", REFRESHED_SCHEMA)
    if noted is None:
        return spark.createDataFrame([], REFRESHED_SCHEMA)
    slots = noted.select("topic", slot_of(F.col("burst_start"), gap_seconds).alias("slot"))
    return slot_bursts(read_slots(spark, work_dir), gap_seconds).join(slots, ["topic", "slot"]).select("topic", "burst_start").distinct()


def refresh_ended_bursts(
    spark: SparkSession, data_dir: str, work_dir: str, gap_seconds: float, tag, stream_ended: bool = False
) -> None:
    """Refresh the models if bursts have ended since the last refresh, then note those bursts.

    The last burst of a topic counts as ended only when the stream has ended
    or gone quiet.  Bursts are noted after the refresh succeeds: a failed one
    is tried again with the next batch or start, and a noted burst never again.
    """
    ended = read_bursts(spark, work_dir, gap_seconds).where(F.lit(stream_ended) | ~F.col("is_last"))
    due = ended.join(_refreshed_bursts(spark, work_dir, gap_seconds), ["topic", "burst_start"], "left_anti")
    due = due.select("topic", "burst_start")
    if due.isEmpty():
        return
    run_refresh_models(spark, data_dir, out_dir=f"{work_dir}/models").collect()
    due.write.parquet(batch_dir(f"{work_dir}/refreshed", f"{tag}-{uuid.uuid4().hex[:12]}"))


def refresh_step(spark: SparkSession, batch: DataFrame, batch_id: int, data_dir: str, work_dir: str, gap_seconds: float) -> None:
    append_ticks(batch, batch_id, work_dir)
    add_slots(batch, batch_id, work_dir, gap_seconds)
    refresh_ended_bursts(spark, data_dir, work_dir, gap_seconds, batch_id)


def run_refresh_on_quiet(
    spark: SparkSession,
    source: StreamSource,
    data_dir: str,
    work_dir: str,
    gap_seconds: float = QUIET_GAP_SECONDS,
    trigger: dict | None = None,
) -> None:
    stream = source.read(spark, [schemas.TICK_TOPIC])
    run_batches(
        stream,
        lambda df, bid: refresh_step(spark, df, bid, data_dir, work_dir, gap_seconds),
        f"{work_dir}/checkpoints/refresh_on_quiet",
        trigger,
    )
    refresh_ended_bursts(spark, data_dir, work_dir, gap_seconds, "final", stream_ended=True)


def run_refresh_on_quiet_continuous(
    spark: SparkSession,
    source: StreamSource,
    data_dir: str,
    work_dir: str,
    gap_seconds: float = QUIET_GAP_SECONDS,
    idle_seconds: float | None = None,
    trigger_interval: str = "1 second",
    poll_seconds: float = 1.0,
    stop_event: threading.Event | None = None,
    max_seconds: float | None = None,
) -> None:
    """Run the tick stream continuously and refresh the models when the feed goes quiet.

    Bursts that later messages close are handled per micro-batch as in
    :func:`run_refresh_on_quiet`.  In addition, a timer on the driver
    ends the last burst once no new data has arrived for ``idle_seconds``
    of wall-clock time (default: the burst gap), runs the refresh once and
    re-arms on the next message.  It also runs after a start, for a burst
    that an earlier run left open.  The timer and the batch handler
    share a lock, so a close never interleaves with a micro-batch; only
    control decisions, not rows, pass through the driver.  Runs until
    ``stop_event`` is set, ``max_seconds`` pass, or the query fails.
    """
    idle = gap_seconds if idle_seconds is None else idle_seconds
    lock = threading.Lock()
    status = {"last_data": time.monotonic(), "armed": True}

    def handler(df: DataFrame, batch_id: int) -> None:
        with lock:
            refresh_step(spark, df, batch_id, data_dir, work_dir, gap_seconds)
            status.update(last_data=time.monotonic(), armed=True)

    stream = source.read(spark, [schemas.TICK_TOPIC])
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{work_dir}/checkpoints/refresh_on_quiet")
        .trigger(processingTime=trigger_interval)
        .start()
    )
    started = time.monotonic()
    try:
        while query.isActive:
            if stop_event is not None and stop_event.is_set():
                break
            if max_seconds is not None and time.monotonic() - started > max_seconds:
                break
            time.sleep(poll_seconds)
            with lock:
                if status["armed"] and time.monotonic() - status["last_data"] > idle:
                    refresh_ended_bursts(spark, data_dir, work_dir, gap_seconds, "idle", stream_ended=True)
                    status["armed"] = False
        failure = query.exception()
        if failure is not None:
            raise RuntimeError(f"tick stream failed: {failure}")
    finally:
        query.stop()


def refresh_log(spark: SparkSession, work_dir: str, gap_seconds: float = QUIET_GAP_SECONDS) -> DataFrame:
    """One row per refreshed burst, in order: its end, the rows appended up to then, and ``refreshed``."""
    done = read_bursts(spark, work_dir, gap_seconds).join(
        _refreshed_bursts(spark, work_dir, gap_seconds), ["topic", "burst_start"], "left_semi"
    )
    return done.select("burst_end", "rows_appended", F.lit(True).alias("refreshed")).orderBy("burst_end")


def refresh_on_quiet(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append ticks as they stream in and rebuild the models once per ended burst."""
    work_dir = work_dir or new_run_dir(spark, "refresh_on_quiet")
    run_refresh_on_quiet(spark, data_set_source(data_dir), data_dir, work_dir)
    return refresh_log(spark, work_dir)


# ----------------------------------------------------------------------------
# Raw-row topics into the stored price tables (insert-if-absent).
# ----------------------------------------------------------------------------

PRICE_INCREMENT_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("timestamp", schemas.TS),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("arrival_ts", schemas.TS),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def earliest_rows(rows: DataFrame) -> DataFrame:
    """One row per key: the earliest arrival, then the lowest offset."""
    first = F.min(F.struct("arrival_ts", "msg_offset", "country", "name", "price")).alias("_first")
    return rows.groupBy("type", "timestamp", "ticker").agg(first).select("type", "timestamp", "ticker", "_first.*")


def load_raw_rows(spark: SparkSession, batch: DataFrame, batch_id: int, data_dir: str, work_dir: str) -> None:
    """Append the earliest row of each key in the batch that the base tables lack.

    A key can come again in later batches, even with an earlier arrival.  Rows
    keep their arrival, and readers take the earliest of all batches, so a
    batch never has to read what others wrote.  The batch is persisted because
    its time bounds and its rows are both read.
    """
    rows = earliest_rows(decode_raw_rows(batch)).persist()
    keys = None
    for asset, table in stored_tables(data_dir).items():
        part = with_type(table.read(spark), asset).select("type", "timestamp", "ticker")
        keys = part if keys is None else keys.unionByName(part)
    # Only stored keys inside this batch's time range can clash; the bound is pushed into the scans.
    new = rows.join(stored_keys_in_range(keys, rows), ["type", "timestamp", "ticker"], "left_anti")
    try:
        new.select(*PRICE_INCREMENT_SCHEMA.names[:-1]).write.mode("overwrite").parquet(
            batch_dir(f"{work_dir}/increments", batch_id)
        )
    finally:
        rows.unpersist()


def run_raw_row_stream_load(spark: SparkSession, source: StreamSource, data_dir: str, work_dir: str, trigger: dict | None = None) -> None:
    stream = source.read(spark, list(schemas.RAW_ROW_TOPICS.values()))
    run_batches(
        stream,
        lambda df, bid: load_raw_rows(spark, df, bid, data_dir, work_dir),
        f"{work_dir}/checkpoints/raw_row_load",
        trigger,
    )


def stored_after_load(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    parts = [with_type(t.read(spark), a) for a, t in stored_tables(data_dir).items()]
    base = parts[0].unionByName(parts[1])
    inc = read_batches(spark, f"{work_dir}/increments", PRICE_INCREMENT_SCHEMA)
    if inc is not None:
        base = base.unionByName(earliest_rows(inc).drop("arrival_ts", "msg_offset"))
    return base.select("type", "timestamp", "country", "name", "ticker", "price")


def raw_row_stream_load(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the raw-row topics into the stored price tables (new keys only)."""
    work_dir = work_dir or new_run_dir(spark, "raw_row_stream_load")
    run_raw_row_stream_load(spark, data_set_source(data_dir), data_dir, work_dir)
    return stored_after_load(spark, data_dir, work_dir)
