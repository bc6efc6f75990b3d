"""Message encoding and decoding for the tick and raw-row topics, and message sinks.

Decoding is JVM-side JSON parsing with declared schemas:

* A payload is *decodable* when it parses as a JSON object.  The typed
  parse flags records it could not convert; only those get a map-typed
  parse, which is NULL for invalid JSON, arrays and scalars.
* Fields come from a typed parse with partial results: an absent or null
  field, or a field of another JSON type, gives NULL; extra fields are
  ignored; integers become doubles; NaN becomes NULL.
* Text fields must be JSON strings (checked on a variant parse of the
  field): a number or an object where text is expected is NULL.

Sinks write ``(topic, key, value)`` messages to Kafka when a broker is
configured, else to a folder; a missing broker never stops the job.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake import schemas
from pricelake.sources.quotes import parse_bar_time

log = logging.getLogger(__name__)


CORRUPT_FIELD = "_corrupt_record"
JSON_VALUES = T.ArrayType(T.StringType())
JSON_OBJECT_MAP = T.MapType(T.StringType(), T.StringType())


def decode_json(payload: Column, schema: T.StructType) -> tuple[Column, list[Column]]:
    """(is_object, typed field columns) for a JSON payload column.

    One typed parse with partial results; the parser flags a record it
    could not fully convert.  Only flagged records (invalid JSON, non-object
    JSON, or a field of an unexpected type) get a second, map-typed parse
    to tell a JSON object apart from anything else.  Text fields are parsed
    as variants and kept only when their JSON type is a string, so a number
    or an object where text is expected gives NULL.
    """
    fields_in = [
        T.StructField(f.name, T.VariantType()) if isinstance(f.dataType, T.StringType) else f for f in schema.fields
    ]
    typed = T.StructType(fields_in + [T.StructField(CORRUPT_FIELD, T.StringType())])
    parsed = F.from_json(payload, typed, {"columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"})
    clean = parsed.isNotNull() & parsed.getField(CORRUPT_FIELD).isNull()
    # As the first of two elements, a payload with anything after its closing brace doesn't leave its own hash second.
    mark = F.xxhash64(payload).cast("string")
    pair = F.from_json(F.concat(F.lit("["), payload, F.lit(","), mark, F.lit("]")), JSON_VALUES)
    alone = (F.size(pair) == 2) & (F.get(pair, F.lit(1)) == mark)
    is_object = F.coalesce(alone, F.lit(False)) & F.when(clean, F.lit(True)).otherwise(F.from_json(payload, JSON_OBJECT_MAP, {"allowSingleQuotes": "false"}).isNotNull())
    fields = []
    for f in schema.fields:
        value = parsed.getField(f.name)
        if isinstance(f.dataType, T.StringType):
            value = F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)
        fields.append(value.alias(f.name))
    return is_object, fields


def decode_ticks(messages: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "msg_offset", "arrival_ts")) -> DataFrame:
    """Decoded tick rows plus an ``_decodable`` flag (False rows belong in quarantine)."""
    is_object, fields = decode_json(F.col("payload"), schemas.TICK_PAYLOAD)
    return messages.select(*keep, is_object.alias("_decodable"), *fields)


TICK_COLUMNS = ["kafka_partition", "msg_offset", "arrival_ts", "timestamp", "ticker", "price", "daily_return", "type"]


def decoded_ticks(messages: DataFrame, topic: str = schemas.TICK_TOPIC) -> DataFrame:
    """Decodable tick rows of ``topic``: every row counts, replays and copies included."""
    rows = decode_ticks(messages.filter(F.col("topic") == topic))
    return rows.filter("_decodable").select(*TICK_COLUMNS)


def quarantined_ticks(messages: DataFrame, topic: str = schemas.TICK_TOPIC) -> DataFrame:
    """Undecodable messages with their topic, partition and offset."""
    is_object, _ = decode_json(F.col("payload"), schemas.TICK_PAYLOAD)
    return messages.filter((F.col("topic") == topic) & ~is_object).select(
        "topic", "kafka_partition", "msg_offset", "arrival_ts", "payload"
    )


def decode_raw_rows(messages: DataFrame) -> DataFrame:
    """Usable raw-row messages as price rows: type, timestamp, country, name, ticker, price.

    Usable: a JSON object whose timestamp parses as 'yyyy-MM-dd HH:mm:ss',
    with a text ticker and a numeric price.  Keeps arrival_ts and msg_offset
    for ordering.
    """
    topic_type = F.when(F.col("topic") == schemas.RAW_ROW_TOPICS["index"], "index").when(
        F.col("topic") == schemas.RAW_ROW_TOPICS["commodity"], "commodity"
    )
    is_object, fields = decode_json(F.col("payload"), schemas.RAW_ROW_PAYLOAD)
    rows = messages.select(
        topic_type.alias("type"), "kafka_partition", "msg_offset", "arrival_ts", is_object.alias("_ok"), *fields
    ).filter(F.col("type").isNotNull() & F.col("_ok"))
    rows = rows.withColumn("timestamp", parse_bar_time(F.col("timestamp"), allow_date_only=False))
    rows = rows.filter(F.col("timestamp").isNotNull() & F.col("ticker").isNotNull() & F.col("price").isNotNull())
    return rows.withColumn("country", F.when(F.col("type") == "index", F.col("country"))).drop("_ok")


def json_payload(columns: list[tuple[str, Column]]) -> Column:
    """A JSON object of the named columns with explicit nulls."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in columns]), {"ignoreNullFields": "false"})


def format_ts(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a zone-free timestamp, whatever the session's zone."""
    return F.substring(col.cast("string"), 1, 19)


@dataclass(frozen=True)
class MessageSink:
    """Where messages go: a Kafka broker list, or a folder of JSON-lines files.

    ``retries`` attempts are made ``retry_wait`` seconds apart; when all
    fail the batch is logged and the job carries on (``required=False``).
    """

    folder: str | None = None
    bootstrap_servers: str | None = None
    retries: int = 5
    retry_wait: float = 2.0
    required: bool = False

    def _write_once(self, messages: DataFrame) -> None:
        if self.bootstrap_servers:
            (
                messages.select("topic", F.col("msg_key").alias("key"), F.col("payload").alias("value"))
                .write.format("kafka")
                .option("kafka.bootstrap.servers", self.bootstrap_servers)
                .option("kafka.retries", str(self.retries))
                .save()
            )
        elif self.folder:
            messages.select("topic", "msg_key", "payload").write.mode("append").partitionBy("topic").json(self.folder)
        else:
            raise RuntimeError("no message sink configured")

    def publish(self, messages: DataFrame) -> bool:
        """Send ``messages`` (topic, msg_key, payload).  Returns True when delivered."""
        last_error: Exception | None = None
        for attempt in range(max(1, self.retries)):
            try:
                self._write_once(messages)
                return True
            except Exception as err:  # broker or connector unavailable
                last_error = err
                log.warning("publish attempt %d failed: %s", attempt + 1, err)
                if attempt + 1 < self.retries:
                    time.sleep(self.retry_wait)
        if self.required:
            raise RuntimeError("message publishing failed") from last_error
        log.error("messages not published; carrying on without a broker: %s", last_error)
        return False
