"""Publishing records to a message topic."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from searchtally.sources.tables import is_directory
from searchtally.sources.topics import ENVELOPE_SCHEMA


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write (key, value) messages to a Kafka topic in one batch job.  Kafka
    delivery is at least once: a retried task may publish its rows again."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def publish_stream(messages: DataFrame, servers: str, topic: str,
                   checkpoint: str) -> DataStreamWriter:
    """A stream writer publishing (key, value) messages to a Kafka topic."""
    return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint))


class StoredTopic:
    """A message topic kept as files under ``root``, for one publisher at a time.

    A publication's messages are written first.  Its commit record, written after
    them, gives each task's messages a partition and the offsets that are next there.
    Readers see committed publications only, so one that failed can be repeated:
    nothing is lost, and a publication of the same name is there once.
    """

    def __init__(self, root: str, topic: str, partitions: int = 6):
        self.root, self.topic, self.partitions = root.rstrip("/"), topic, partitions

    def _commits(self, spark: SparkSession) -> DataFrame:
        schema = "task bigint, partition int, first_offset bigint, messages bigint, timestamp timestamp, publication string"
        if not is_directory(spark, f"{self.root}/commits"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.root}/commits")

    def publish(self, messages: DataFrame, publication: str | None = None) -> None:
        """Publish ``messages`` (value, and key if there is one).  If ``publication``
        is the name of one that was committed, nothing happens."""
        spark, publication = messages.sparkSession, publication or uuid.uuid4().hex
        commits = self._commits(spark)
        if not commits.filter(F.col("publication") == publication).isEmpty():
            return
        key = F.col("key") if "key" in messages.columns else F.lit(None)
        # The upper bits of this number are those of the task, the lower ones count its rows.
        path = f"{self.root}/messages/publication={publication}"
        (messages.select(key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                         F.monotonically_increasing_id().alias("place")).write.mode("overwrite").parquet(path))
        tasks = (spark.read.parquet(path).groupBy(F.shiftright("place", 33).alias("task")).agg(F.count("*").alias("messages"))
                 .withColumn("partition", F.pmod("task", F.lit(self.partitions)).cast("int")))
        ends = commits.groupBy("partition").agg(F.max(F.col("first_offset") + F.col("messages")).alias("end"))
        before = F.sum("messages").over(Window.partitionBy("partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
        (tasks.withColumn("before", before).join(ends, "partition", "left")
         .select("task", "partition", (F.coalesce("end", F.lit(0)) + F.coalesce("before", F.lit(0))).alias("first_offset"),
                 "messages", F.current_timestamp().alias("timestamp"))
         .write.mode("overwrite").parquet(f"{self.root}/commits/publication={publication}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """All published messages, as a broker's records (see
        :data:`searchtally.sources.topics.ENVELOPE_SCHEMA`)."""
        if not is_directory(spark, f"{self.root}/commits"):
            return spark.createDataFrame([], ENVELOPE_SCHEMA)
        stored = spark.read.schema("key binary, value binary, place bigint, publication string").parquet(f"{self.root}/messages")
        placed = stored.withColumn("task", F.shiftright("place", 33)).join(self._commits(spark), ["publication", "task"])
        return placed.select("key", "value", F.lit(self.topic).alias("topic"), "partition",
                             (F.col("first_offset") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
                             "timestamp", F.lit(0).alias("timestampType"))
