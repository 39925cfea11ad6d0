"""Connected components of a link table.

Alternates two steps until nothing changes: every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones.  Links are never
multiplied, so a component of any size stays as many rows as it had links, and
the number of steps grows with the logarithm of its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchtally.llm.shared import cut_lineage


def _hand_over(pairs: DataFrame) -> DataFrame:
    """Link each ``other`` of (node, other) to the smallest value seen at its node."""
    smallest = (pairs.groupBy("node").agg(F.min("other").alias("other"))
                .select("node", F.least("node", "other").alias("least")))
    return pairs.join(smallest, "node")


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links (high, low) between different nodes."""
    return pairs.filter("high <> low").select("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component_id), where the id is
    the smallest node of the component.

    ``links`` has two bigint columns, in either direction and repeated at will.
    Rows with a null end and rows that link a node to itself are ignored; nodes
    without links do not occur in the result.  No links give no rows.
    """
    first, second = links.columns[:2]
    current = cut_lineage(_links(links.select(F.greatest(first, second).alias("high"),
                                              F.least(first, second).alias("low"))
                                 .filter(links[first].isNotNull() & links[second].isNotNull())))
    seen = None
    while True:
        # (0, 0) for no links; the sum of hashes changes whenever the links do.
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if tuple(state) == seen or state[0] == 0:
            break
        seen = tuple(state)
        both = current.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            current.select(F.col("low").alias("node"), F.col("high").alias("other")))
        larger = _links(_hand_over(both).filter("other > node")
                        .select(F.col("other").alias("high"), F.col("least").alias("low")))
        handed = _hand_over(larger.select(F.col("high").alias("node"), F.col("low").alias("other")))
        current = cut_lineage(_links(
            handed.select(F.explode(F.array(
                F.struct(F.col("node").alias("high"), F.col("least").alias("low")),
                F.struct(F.col("other").alias("high"), F.col("least").alias("low")))).alias("link"))
            .select("link.*")))
    return current.select(F.col("high").alias("node"), F.col("low").alias("component_id")).union(
        current.select(F.col("low").alias("node"), F.col("low").alias("component_id"))).distinct()
