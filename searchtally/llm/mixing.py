"""Mixing sources into one training stream by weights that change over training.

Each source has a schedule: its weight at evenly spaced moments of training,
straight lines between them.  Integrated over time, the schedules say how many
tokens each source owes by any moment.  Turned round, they say when a source's
next token is due, which is the training position of the document it begins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.llm.shared import cut_lineage, running_total
from searchtally.sources.tables import read_table

TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
# Weights of the sources in order of their names, over and over.
WEIGHT_CYCLE = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


@dataclass
class Share:
    """What the mix takes of one source."""

    size: int
    target: float
    due: np.ndarray  # share of the target owed by each of the schedule's moments

    def moments(self, taken: np.ndarray) -> np.ndarray:
        """When, from 0 to 1, so many words of this source are due."""
        steps = len(self.due) - 1
        return np.interp(taken / max(self.target, 1e-9), self.due, np.arange(steps + 1) / steps)


def integrate_schedules(sizes: dict[str | None, int], schedules: dict[str | None, list[float]],
                        total: float, max_repeats: float = MAX_REPEATS, steps: int = 256) -> dict[str | None, Share]:
    """Each source's words in the mix, and when they are due.

    At any moment the sources share the stream in proportion to their weights.
    No target exceeds ``max_repeats`` times its source's size; what is over is
    shared again among the others by weight, until none is above.
    """
    time = np.linspace(0, 1, steps + 1)
    weight = {s: np.interp(time, np.linspace(0, 1, len(w)), w) if len(w) > 1 else np.full(steps + 1, float(w[0]))
              for s, w in schedules.items() if s in sizes}
    together = np.maximum(sum(weight.values(), np.zeros(steps + 1)), 1e-12)
    owed = {s: np.append(0, np.cumsum((w / together)[1:] + (w / together)[:-1]) / 2 / steps) for s, w in weight.items()}
    targets: dict[str | None, float] = {}
    open_sources, left = dict(owed), total
    while open_sources:
        all_weight = sum(due[-1] for due in open_sources.values())
        offered = {s: left * due[-1] / all_weight if all_weight else 0.0 for s, due in open_sources.items()}
        full = [s for s in offered if offered[s] > max_repeats * sizes[s]]
        if not full:
            targets.update({s: float(n) for s, n in offered.items()})
            break
        for s in full:
            targets[s] = max_repeats * sizes[s]
            left -= targets[s]
            del open_sources[s]
    return {s: Share(sizes[s], targets[s], due / due[-1] if due[-1] else time) for s, due in owed.items()}


def fill_gaps(left: DataFrame, gaps: dict[str | None, tuple[int, float]]) -> DataFrame:
    """The documents that fill what is missing of each source: (late_source,
    late_before, late_begin), the last being the words taken before each.

    ``left`` has the columns source, before (tells a source's documents apart, in
    order), doc_id, text_hash and size; ``gaps`` the words taken and missing by
    source.  A pass takes documents in order up to the first that does not fit.
    The next pass leaves out all that are too long by then, until none fits.
    """
    spark, gaps = left.sparkSession, dict(gaps)
    schema = "late_source string, late_before long, late_begin long"
    passes, left = [], left.select("source", "before", "doc_id", "text_hash", "size").filter("size > 0")
    every = left

    def with_gaps(rows: DataFrame) -> DataFrame:
        known = spark.createDataFrame([(s, int(r), float(g)) for s, (r, g) in gaps.items()],
                                      "gap_source string, reached long, gap double")
        return rows.join(F.broadcast(known), rows["source"].eqNullSafe(known["gap_source"])).drop("gap_source")

    while True:
        fitting = cut_lineage(with_gaps(left).filter("size <= gap"))
        if fitting.isEmpty():
            break
        ranked = cut_lineage(running_total(fitting, "source", "size", ["doc_id", "text_hash"], "ahead"))
        taken = ranked.filter("ahead + size <= gap")
        passes.append(taken.select("source", "before", F.col("reached") + F.col("ahead")))
        for source, words in taken.groupBy("source").agg(F.max(F.col("ahead") + F.col("size"))).collect():
            reached, gap = gaps[source]
            gaps[source] = reached + words, gap - words
        left = ranked.filter("ahead + size > gap").select(*left.columns)
    found = spark.createDataFrame([], schema)
    for rows in passes:
        found = found.union(rows)
    # Whatever is left is longer than the gap; one may still come closer than none.
    closest = (with_gaps(every).filter("size > gap and size < 2 * gap")
               .join(found, every["source"].eqNullSafe(found["late_source"]) & (every["before"] == found["late_before"]), "left_anti")
               .groupBy("source", "reached").agg(F.min_by("before", F.struct("size", "before")).alias("before")))
    return found.union(spark.createDataFrame([(r.source, r.before, r.reached) for r in closest.collect()], schema))


def mix(docs: DataFrame, schedules: dict[str | None, list[float]] | None = None, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text", total_share: float = TOTAL_SHARE,
        max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Which documents the mix takes, how often and when.

    Returns (doc_id, text_hash, size, source_size, target, copies, positions) for
    every row of ``docs``: ``size`` in words, the source's words and target,
    and a training position from 0 to 1 for each copy.  The stream holds
    ``total_share`` times all words.  A source is taken whole as often as its
    target allows, then each document that still fits, in the order of a hash,
    and last the one document that goes over the target if that comes closer.
    So reruns agree, and what is missing is less than any document left out.

    Without ``schedules``, sources in order of their names (null last) weigh
    :data:`WEIGHT_CYCLE` throughout.  With them, a source without one is not
    used.  A null source is a source of its own, a null text has size 0, and
    repeated rows are mixed one by one.  An empty table gives no rows.  Sources
    are as many as schedules, so their totals are handled in the Spark driver.
    """
    sized = cut_lineage(docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
                                    F.xxhash64(docs[text_col]).alias("text_hash"),
                                    word_count(docs[text_col]).alias("size")))
    sizes = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("size")).collect()}
    if schedules is None:
        # Python orders text by code point.
        named = sorted(sizes, key=lambda s: (s is None, s or ""))
        schedules = {s: [WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)]] for i, s in enumerate(named)}
    shares = integrate_schedules(sizes, schedules, total_share * sum(sizes.values()), max_repeats)
    rows = [(s, n, shares[s].target if s in shares else 0.0) for s, n in sizes.items()]
    spark = docs.sparkSession
    sources = spark.createDataFrame(rows, "name string, source_size long, target double")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    placed = cut_lineage(
        running_total(sized, "source", "size", ["doc_id", "text_hash"], "before")
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumn("whole", whole).withColumn("part", F.col("target") - whole * F.col("source_size")))
    fits = F.col("before") + F.col("size") <= F.col("part")
    # Where each further document of the last part begins in it.
    later = fill_gaps(placed.filter(~fits), {
        r.source: (r.reached, r.part - r.reached) for r in placed.groupBy("source").agg(
            F.coalesce(F.max(F.when(fits, F.col("before") + F.col("size"))), F.lit(0)).alias("reached"),
            F.first("part").alias("part")).collect()})
    taken = placed.join(later, placed["source"].eqNullSafe(later["late_source"])
                        & (placed["before"] == later["late_before"]) & (placed["size"] > 0), "left")

    @F.pandas_udf("array<double>")
    def due(source: pd.Series, begins: pd.Series) -> pd.Series:
        return pd.Series([shares[s].moments(np.asarray(b, float)).tolist() if len(b) else []
                          for s, b in zip(source.where(source.notna(), None), begins)], dtype=object)

    begins = F.slice(F.transform(F.sequence(F.lit(0), F.col("whole").cast("int")),
                                 lambda n: n * F.col("source_size") + F.col("before")), 1, F.col("whole").cast("int"))
    in_part = F.when(fits, F.col("before")).otherwise(F.col("late_begin"))
    chosen = F.when(in_part.isNull(), begins).otherwise(
        F.concat(begins, F.array(F.col("whole") * F.col("source_size") + in_part)))
    # There are as many copies as begins; counting these needs no Python, where a filter by copies
    # would have the positions worked out twice, each time in a process of its own.
    return taken.select("doc_id", "text_hash", "size", "source_size", "target",
                        F.size(chosen).alias("copies"), due("source", chosen).alias("positions"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    **options) -> DataFrame:
    """``docs`` as the training stream has them: a row for every copy that
    :func:`mix` takes, range-sorted by training position, with the columns of
    ``docs``.  Rows that repeat both id and text count as one document here,
    taken as often as all of them."""
    plan = (mix(docs, None, id_col, source_col, text_col, **options)
            .filter("copies > 0").groupBy(F.xxhash64("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_text"))
            .agg(F.flatten(F.collect_list("positions")).alias("mix_positions")))
    one_each = (docs.withColumns({"mix_id": F.xxhash64(docs[id_col]), "mix_text": F.xxhash64(docs[text_col])})
                .dropDuplicates(["mix_id", "mix_text"]))
    copies = one_each.join(plan, ["mix_id", "mix_text"]).withColumn("mix_position", F.explode("mix_positions"))
    return copies.sort("mix_position", id_col).select(*docs.columns)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """The mix of all documents: (doc_id, size, source_size, target, taken, copies, positions)."""
    mixed = mix(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies", "positions")
