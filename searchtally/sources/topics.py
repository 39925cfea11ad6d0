"""Message topics: the broker source, a stored envelope table, and selection.

Live jobs read Kafka through Spark's ``kafka`` source.  The same seven-column
envelope can be stored as a table (a topic export); the functions here give
that table the same selection and offset semantics, so the jobs run unchanged
on either.

Offset specs map topic -> partition -> offset, where -2 means earliest and -1
means latest, exactly as the Kafka source's ``startingOffsets`` and
``endingOffsets`` options take them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.sources.tables import file_stream

# The Kafka source's record envelope.
ENVELOPE_SCHEMA = ("key binary, value binary, topic string, partition int, "
                   "offset bigint, timestamp timestamp, timestampType int")
ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp",
                    "timestampType")

EARLIEST = -2
LATEST = -1


def selection_options(topics: Iterable[str] | None = None,
                      assign: Mapping[str, Iterable[int]] | None = None,
                      pattern: str | None = None) -> dict[str, str]:
    """Kafka source options for exactly one way of selecting input."""
    given = [x is not None for x in (topics, assign, pattern)]
    if sum(given) != 1:
        raise ValueError("give exactly one of topics, assign or pattern")
    if topics is not None:
        return {"subscribe": ",".join(topics)}
    if assign is not None:
        return {"assign": json.dumps({t: [int(p) for p in ps] for t, ps in assign.items()})}
    return {"subscribePattern": pattern}


def offset_spec_json(spec: Mapping[str, Mapping[str | int, int]]) -> str:
    """Render an offset spec as the JSON string the Kafka source takes."""
    return json.dumps({t: {str(p): int(o) for p, o in parts.items()}
                       for t, parts in spec.items()}, sort_keys=True)


def stream_topic(spark: SparkSession, servers: str, topics: Iterable[str] | None = None,
                 assign: Mapping[str, Iterable[int]] | None = None,
                 pattern: str | None = None, starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None,
                 extra_options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka; by default from the latest offset, as live jobs do.

    ``starting_offsets`` is ``latest``, ``earliest`` or a JSON offset spec
    (see :func:`offset_spec_json`).  It only seeds a new query: a restarted
    query resumes from its checkpoint.  ``max_offsets_per_trigger`` bounds
    each micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting_offsets))
    for key, value in selection_options(topics, assign, pattern).items():
        reader = reader.option(key, value)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_range(spark: SparkSession, servers: str, topics: Iterable[str],
                     starting_offsets: str = "earliest",
                     ending_offsets: str = "latest") -> DataFrame:
    """Batch-read a fixed offset range from Kafka, start inclusive, end exclusive."""
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", ending_offsets)
            .load())


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Read text lines from a TCP socket as a stream (column ``value``).

    The socket source keeps no replayable position, so it is for tests and
    demos; production input comes from files or a topic.
    """
    return (spark.readStream.format("socket")
            .option("host", host).option("port", port).load())


def stream_stored_topic(spark: SparkSession, directory: str,
                        max_files_per_trigger: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """Stream a stored envelope table (Parquet files under ``directory``).

    Files are found in sub-folders too, taken oldest first and each exactly
    once; ``glob`` restricts the files that belong to the topic export.
    """
    reader = file_stream(spark, max_files_per_trigger).schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(directory)


def select_topics(envelopes: DataFrame, topics: Iterable[str] | None = None,
                  assign: Mapping[str, Iterable[int]] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """Select stored messages by a topic list, a partition assignment, or a
    regular expression over the whole topic name; exactly one may be given.

    The list and the assignment become literal predicates that Parquet can
    prune by; a pattern must match the whole topic name, case-sensitively.
    """
    selection_options(topics, assign, pattern)
    if topics is not None:
        return envelopes.filter(F.col("topic").isin(list(topics)))
    if assign is not None:
        cond = F.lit(False)
        for topic, parts in assign.items():
            cond = cond | ((F.col("topic") == topic)
                           & F.col("partition").isin([int(p) for p in parts]))
        return envelopes.filter(cond)
    return envelopes.filter(F.col("topic").rlike(f"^(?:{pattern})\\z"))


def _bounds_frame(spark: SparkSession,
                  start: Mapping[str, Mapping[str | int, int]] | None,
                  end: Mapping[str, Mapping[str | int, int]] | None) -> DataFrame:
    rows = {}
    for spec, slot in ((start, 0), (end, 1)):
        for topic, parts in (spec or {}).items():
            for part, off in parts.items():
                rows.setdefault((topic, int(part)), [None, None])[slot] = int(off)
    data = [(t, p, s, e) for (t, p), (s, e) in sorted(rows.items())]
    return spark.createDataFrame(
        data, "topic string, partition int, start_offset bigint, end_offset bigint")


def apply_offset_bounds(envelopes: DataFrame, bounds: DataFrame, others: bool = False) -> DataFrame:
    """Keep messages of the partitions named in ``bounds`` whose offset lies in
    ``[start_offset, end_offset)``, and with ``others`` all of any other partition.

    ``bounds`` has one row per topic partition with ``start_offset`` (-2
    earliest, -1 latest, null earliest) and ``end_offset`` (-1 latest, null
    latest).  Earliest is the partition's lowest offset and latest one past its
    highest, so neither needs a scan: earliest admits every stored record and
    latest as a start admits none.  The bounds come from a spec that a caller
    wrote, one row per partition, so they are broadcast.
    """
    start = F.col("b.start_offset")
    end = F.col("b.end_offset")
    offset = F.col("m.offset")
    lower_ok = start.isNull() | (start == EARLIEST) | ((start >= 0) & (offset >= start))
    upper_ok = end.isNull() | (end == LATEST) | ((end >= 0) & (offset < end))
    joined = envelopes.alias("m").join(
        F.broadcast(bounds.alias("b")),
        (F.col("m.topic") == F.col("b.topic")) & (F.col("m.partition") == F.col("b.partition")),
        "left" if others else "inner")
    return joined.filter(lower_ok & upper_ok).select("m.*")


def scan_offset_range(envelopes: DataFrame, start: Mapping[str, Mapping[str | int, int]] | None = None,
                      end: Mapping[str, Mapping[str | int, int]] | None = None) -> DataFrame:
    """Batch-read ``[start, end)`` per topic partition from stored messages.

    A start of latest or an end of earliest is rejected, as the Kafka source
    rejects them.  Partitions absent from ``end`` read to the latest offset.
    Without ``start``, every partition is read from the earliest.
    """
    for parts in (start or {}).values():
        if any(int(o) == LATEST for o in parts.values()):
            raise ValueError("a starting offset cannot be latest in a batch read")
    for parts in (end or {}).values():
        if any(int(o) == EARLIEST for o in parts.values()):
            raise ValueError("an ending offset cannot be earliest")
    spark = envelopes.sparkSession
    if not start and not end:
        return envelopes
    return apply_offset_bounds(envelopes, _bounds_frame(spark, start, end), others=not start)


def from_offsets(envelopes: DataFrame, start: Mapping[str, Mapping[str | int, int]],
                 others: bool = False) -> DataFrame:
    """Start reading each named partition at its offset, inclusive (-2 earliest).

    A stream that starts at the latest offset needs it resolved first (see
    :func:`resolve_latest`), or later messages would stay out too.  Partitions
    not named are left out, or with ``others`` read from the earliest offset, as
    those that a topic gains later must be.
    """
    return apply_offset_bounds(envelopes, _bounds_frame(envelopes.sparkSession, start, None), others)


def resolve_latest(spec: DataFrame, envelopes: DataFrame) -> DataFrame:
    """``spec`` (topic, partition, start_offset) with each latest (-1) replaced by
    the offset that the partition's next message will have."""
    ends = (envelopes.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset")))
    return (spec.join(ends, ["topic", "partition"], "left")
            .select("topic", "partition",
                    F.when(F.col("start_offset") == LATEST, F.coalesce("end_offset", F.lit(EARLIEST)))
                    .otherwise(F.col("start_offset")).cast("bigint").alias("start_offset")))


def spec_frame(spark: SparkSession, start: Mapping[str, Mapping[str | int, int]]) -> DataFrame:
    """A start spec as a table (topic, partition, start_offset)."""
    return _bounds_frame(spark, start, None).select("topic", "partition", "start_offset")
