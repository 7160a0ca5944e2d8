"""Change-feed and topic ingestion: envelopes, routing, parsing and rejects.

Change events arrive with a log position ``seq``; copies of one event share
it.  Topic records are identified by (topic, partition, offset); copies share
all three.  Both kinds of copies are exact, so a copy can be dropped on any
key that contains the identity, which lets callers fold the dedupe into a
shuffle they need anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostpulse.functions import samples as S
from hostpulse.functions.timecols import clock_ms
from hostpulse.schemas import CHANGE_EVENT, METRIC_ROW, SAMPLE_COLUMNS

# Databases and tables the collect job captures by default.
CAPTURED_DB = "monitor"
CAPTURED_TABLE = "metric"
# The metric names that have a topic; matching is exact.
ROUTES = ("cpu.usage", "mem.used")
# Where unreadable change events go.
REJECTS = "rejects"
# Operation codes of the change feed and their names.
OP_NAMES = {"c": "CREATE", "u": "UPDATE", "d": "DELETE", "r": "READ"}

RECORD_KEY = ["topic", "partition", "offset"]


# --------------------------------------------------------------------------
# Change feed
# --------------------------------------------------------------------------

def from_captured_table(changes: DataFrame, db: str = CAPTURED_DB,
                        table: str = CAPTURED_TABLE) -> DataFrame:
    """Events of one captured database table; the filter reaches the scan."""
    return changes.where((F.col("source.db") == F.lit(db)) & (F.col("source.table") == F.lit(table)))


def distinct_events(changes: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies are exact, so any one is kept."""
    return changes.dropDuplicates(["seq"])


def empty_image() -> Column:
    """A present row image whose fields are all null (the empty object)."""
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in METRIC_ROW.fields])


def op_name(op: Column) -> Column:
    expr = None
    for code, name in OP_NAMES.items():
        expr = (F.when(op == code, F.lit(name)) if expr is None
                else expr.when(op == code, F.lit(name)))
    return expr


def cdc_envelope(changes: DataFrame) -> DataFrame:
    """Each change reduced to seq, operation name and both images.

    A missing image becomes the empty object rather than a null struct, as
    the change serialiser writes ``{}`` for it.
    """
    return changes.select(
        "seq",
        op_name(F.col("op")).alias("op"),
        F.coalesce(F.col("before"), empty_image()).alias("before"),
        F.coalesce(F.col("after"), empty_image()).alias("after"),
    )


def ingest_stamp(changes: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stamp each present image with the processing clock in ms; missing stays null."""
    now = clock_ms(clock)
    return changes.select(
        "seq", "op",
        F.when(F.col("before").isNotNull(), now).alias("before_timenew"),
        F.when(F.col("after").isNotNull(), now).alias("after_timenew"),
    )


def cdc_after_image(changes: DataFrame) -> DataFrame:
    """A new sample per change whose after image has a name; deletes vanish."""
    return (changes.where(F.col("after.name").isNotNull())
            .select("seq", *[F.col(f"after.{f.name}").alias(f.name) for f in METRIC_ROW.fields]))


def route_by_name(samples: DataFrame, routes: Sequence[str] = ROUTES) -> DataFrame:
    """Samples whose name equals a route exactly, with that name as the topic."""
    return (samples.where(F.col("name").isin(list(routes)))
            .select(F.col("name").alias("topic"), *samples.columns))


def collected_changes(changes: DataFrame, db: str = CAPTURED_DB, table: str = CAPTURED_TABLE,
                      routes: Sequence[str] = ROUTES, dedupe: bool = True) -> DataFrame:
    """What the collect job emits: routed after images of non-snapshot changes.

    The job starts at the latest log position, so snapshot reads are skipped;
    deletes have no after image and emit nothing.
    """
    events = from_captured_table(changes, db, table).where(F.col("op") != F.lit("r"))
    events = events.where(F.col("after.name").isin(list(routes)))
    if dedupe:
        events = distinct_events(events.select("seq", "op", "after"))
    return route_by_name(cdc_after_image(events), routes)


def parse_change_events(events: DataFrame, text: str = "text") -> DataFrame:
    """Add ``event``: the change that a JSON text holds, or null if it is unreadable."""
    parsed = F.struct(S.wrapped(F.col(text), CHANGE_EVENT).alias("_event"))
    # The generator keeps later filters from repeating the parse.
    return events.select("*", F.inline(F.array(parsed))).withColumn("event", F.when(
        S.is_whole(F.col("_event"), F.col(text)), F.get(F.col("_event.w"), F.lit(0)))).drop("_event")


def with_event_topic(parsed: DataFrame, db: str = CAPTURED_DB, table: str = CAPTURED_TABLE,
                     routes: Sequence[str] = ROUTES) -> DataFrame:
    """Parsed events that go anywhere, with their ``topic``; unreadable ones go to ``rejects``."""
    event = F.col("event")
    routed = ((event["source"]["db"] == F.lit(db)) & (event["source"]["table"] == F.lit(table))
              & event["op"].isin("c", "u") & event["after"]["name"].isin(list(routes)))
    topic = F.when(event.isNull(), F.lit(REJECTS)).when(routed, event["after"]["name"])
    return parsed.withColumn("topic", topic).where(F.col("topic").isNotNull())


# --------------------------------------------------------------------------
# Topic records
# --------------------------------------------------------------------------

def dedupe_records(records: DataFrame, keys: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per (topic, partition, offset); copies are exact."""
    return records.dropDuplicates(list(keys))


def parse_records(records: DataFrame) -> DataFrame:
    """Records with the sample fields parsed and typed, and a reject reason.

    Adds ``record_ts`` (the record time), ``record_ms``, the typed sample
    columns and ``reason`` (null for a good sample).  The raw ``value`` text
    is kept as ``raw``.
    """
    typed = S.with_parsed(records.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("record_ts"),
        F.col("value").alias("raw"),
    ), value="raw")
    j = F.col("_j")
    return typed.select(
        "topic", "partition", "offset", "record_ts",
        F.unix_millis("record_ts").alias("record_ms"),
        "raw",
        S.integer_or_null(j.getField("id")).alias("id"),
        j.getField("name").alias("name"),
        j.getField("hostname").alias("hostname"),
        S.integer_or_null(j.getField("value")).alias("value"),
        S.integer_or_null(j.getField("timestamp")).alias("timestamp"),
        S.integer_or_null(j.getField("timenew")).alias("timenew"),
        S.reject_reason(j).alias("reason"),
    )


def good_samples(records: DataFrame, topic: str | Sequence[str] | None = None,
                 dedupe: bool = True) -> DataFrame:
    """Typed samples of the records that parse, optionally of some topics only.

    Columns: the parsed sample columns plus ``record_ts`` and ``record_ms``.
    The topic filter is applied before parsing so it reaches the scan; the
    dedupe runs after the projection so only narrow rows are shuffled.
    """
    if topic is not None:
        topics = [topic] if isinstance(topic, str) else list(topic)
        records = records.where(F.col("topic").isin(topics))
    good = (parse_records(records).where(F.col("reason").isNull())
            .select(*SAMPLE_COLUMNS, "record_ts", "record_ms"))
    return dedupe_records(good) if dedupe else good


def parse_metrics(records: DataFrame) -> DataFrame:
    """Good samples of all topics, one row per record, in the published columns."""
    return good_samples(records).select(*SAMPLE_COLUMNS)


def parse_metrics_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be used, with their raw text and the reason."""
    rejects = (parse_records(records).where(F.col("reason").isNotNull())
               .select("topic", "partition", "offset", F.col("raw").alias("value"), "reason"))
    return dedupe_records(rejects)


def union_metric_streams(memory: DataFrame, cpu: DataFrame) -> DataFrame:
    """Both sample streams in one, by column name, keeping every row."""
    return memory.unionByName(cpu)
