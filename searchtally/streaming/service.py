"""The whole live search service over the collectors' lines.

Lines of all hosts are merged and cleaned.  One query delivers every batch of them
to the message topic, the archive, the ingest counter and the quarantine of
rejected lines; another keeps the count of each title and serves its totals.  All
outputs and checkpoints lie under one folder: started again with it, the service
goes on where it stopped, and a batch that is delivered again replaces what it wrote.
So the size of batches, restarts and repeated batches leave the stores the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchtally.functions.text import normalize_delimiters, strip_brackets
from searchtally.operators.archive import latest_per_key
from searchtally.operators.counts import COUNTER_COLUMN, COUNTER_ROW
from searchtally.operators.records import WEBLOG_COLUMNS, merge_feeds, with_fields, with_row_key
from searchtally.sinks.stream import ServingTable, read_batches, run_until_done, write_batch
from searchtally.sources.tables import is_directory
from searchtally.streaming.jobs import LINE_ORDER, read_archive, serving_stream


class SearchService:
    """A search service with its stores under ``root``."""

    def __init__(self, root: str, topic: str = "weblog"):
        self.root, self.topic = root.rstrip("/"), topic
        self.serving = ServingTable(f"{self.root}/serving")
        self.queries: list[StreamingQuery] = []

    def deliver(self, lines: DataFrame, batch_id: int) -> None:
        """Write one batch of cleaned lines (file_name, line_no, raw_value, value) to
        all stores but the serving table."""
        parsed = with_fields(lines).withColumn("file_day", F.regexp_extract("file_name", r"\d{4}-\d{2}-\d{2}", 0)).persist()
        try:
            write_batch(parsed.select(F.lit(self.topic).alias("topic"), F.lit(None).cast("string").alias("key"), "value"),
                        f"{self.root}/topic", batch_id)
            whole = len(WEBLOG_COLUMNS)
            valid = with_row_key(parsed.filter(F.col("n_fields") == whole).select(
                *LINE_ORDER, *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(WEBLOG_COLUMNS)]))
            write_batch(latest_per_key(valid, "id", LINE_ORDER, [*LINE_ORDER, *WEBLOG_COLUMNS]), f"{self.root}/archive", batch_id)
            n_fields = F.coalesce("n_fields", F.lit(0))
            refused_by = F.filter(F.array(F.when(n_fields < whole, "count"), F.when(n_fields != whole, "archive")),
                                  lambda path: path.isNotNull())
            write_batch(parsed.withColumn("refused_by", F.explode(refused_by)).select(
                "refused_by", "file_name", "line_no", F.col("raw_value").alias("value"), "n_fields"), f"{self.root}/rejects", batch_id)
            received = parsed.agg(F.count("*").alias("count"))
            write_batch(received.select(F.lit(COUNTER_ROW).alias("id"), F.lit(COUNTER_COLUMN).alias("qualifier"), "count"),
                        f"{self.root}/counter", batch_id)
        finally:
            parsed.unpersist()

    def start(self, feeds: list[DataFrame], trigger: str | None = "5 seconds") -> SearchService:
        """Start the service over the hosts' line streams (file_name, line_no, value),
        with a batch at every ``trigger``, or with None over what is there now."""
        lines = merge_feeds(*[f.select("file_name", "line_no", F.col("value").alias("raw_value"),
                                       normalize_delimiters("value").alias("value")) for f in feeds])
        delivery = lines.writeStream.option("checkpointLocation", f"{self.root}/checkpoints/delivery").foreachBatch(self.deliver)
        if trigger:
            delivery = delivery.trigger(processingTime=trigger)
        self.queries = [run_until_done(delivery, available_now=not trigger, wait=False)]
        try:
            self.queries.append(serving_stream(lines, self.serving, f"{self.root}/checkpoints/serving", trigger, wait=False))
        except Exception:
            self.stop()
            raise
        return self

    def stop(self) -> None:
        """Stop all queries; the service can be started again."""
        for query in self.queries:
            query.stop()

    def wait(self) -> None:
        """Wait for the end of the service.  If one query fails, the others are
        stopped too, so that no store runs ahead, and the failure is raised."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        except Exception:
            self.stop()
            raise

    def archive(self, spark: SparkSession, columns: Sequence[str] = WEBLOG_COLUMNS) -> DataFrame:
        """The archive: the last record of each id, with those of its ``columns``."""
        return read_archive(spark, f"{self.root}/archive", LINE_ORDER, columns)

    def lines_received(self, spark: SparkSession) -> DataFrame:
        """The ingest counter over all lines, rejected ones included: (id, qualifier, count)."""
        return read_batches(spark, f"{self.root}/counter").groupBy("id", "qualifier").agg(F.sum("count").alias("count"))

    def titles(self, spark: SparkSession) -> DataFrame:
        """Both stores by title: (titleName, count, archived).  ``archived`` is the
        number of archive records with that title.  No lines give no titles."""
        if not is_directory(spark, f"{self.root}/archive"):
            return spark.createDataFrame([], "titleName string, count bigint, archived bigint")
        kept = (self.archive(spark, ["searchname"]).groupBy(strip_brackets("searchname").alias("titleName"))
                .agg(F.count("*").alias("archived")))
        return self.serving.current(spark).join(kept, "titleName", "left").na.fill(0, ["archived"]).select(
            "titleName", "count", "archived")
