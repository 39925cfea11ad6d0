"""How the sources of a corpus differ in the terms they use, language by language.

Terms are found in a text's bytes: one translation table lower-cases letters and
blanks whatever separates terms, so splitting at blanks is all that is left.  Each
document's counts are added up where they arise, and only terms that a source has
are kept; what all other terms contribute follows from their number.

A source's share of a term is p = 1 + floor(10^9 (count + 1) / (N + V)), where N
counts its terms and V is the number of different terms of the language.  One
share p differs from another q by floor((p - q)^2 / q).  All of it is whole
numbers, so results are the same for any order of documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchtally.llm.shared import cut_lineage
from searchtally.sources.tables import read_table

# Letters stay, with A-Z lower-cased, as does every byte of other characters.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Counts that a task keeps before it passes them on.
KEPT_COUNTS = 400_000


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: maximal runs of letters A-Z, lower-cased, and of
    anything beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of ``docs`` (lang, source, text): how often each
    term occurs, and in how many documents; a row may come in parts, to be summed."""
    schema = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64(), "docs": pa.int64()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = defaultdict(Counter), defaultdict(Counter)

        def found() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in occurrences.items():
                held = documents[lang, source]
                yield pa.record_batch([
                    pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                    pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                    pa.array([held[t] for t in counts], pa.int64())], schema=schema)
            occurrences.clear()
            documents.clear()

        kept = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                counted, counts = Counter(terms(text)), occurrences[lang, source]
                kept -= len(counts)
                counts.update(counted)
                kept += len(counts)
                documents[lang, source].update(counted.keys())
                if kept >= KEPT_COUNTS:
                    yield from found()
                    kept = 0
        yield from found()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def share(count: str, space: str) -> Column:
    """1 + floor(10^9 (count + 1) / space), exact for any counts."""
    return F.expr(f"1 + (1000000000BD * ({count} + 1)) div {space}")


def differs(p: str, q: str) -> Column:
    """floor((p - q)^2 / q)."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})")


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """What sets each source of a language apart: (lang, source, part, item, value, rank).

    ``part`` is ``pair`` for the other sources of the language, ranked by how much
    the source's terms differ from theirs, or ``term`` for the ``top_terms`` terms
    that the source uses more than the language does, ranked by how much.  Equal
    values are ranked by item, in the order of its UTF-8 bytes.  Only terms in at
    least ``min_docs`` documents of a language count.  Nulls are empty strings,
    repeated rows count each time, other columns are not used.  A source without
    terms is compared like others, and an empty table gives no rows.
    """
    text = [F.coalesce(docs[c], F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))]
    docs = docs.select(*text)
    # Dealt by term once, for both the sums and the choice of terms.
    same_term = Window.partitionBy("lang", "term")
    used = cut_lineage(
        term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"docs": F.sum("docs").over(same_term), "total": F.sum("n").over(same_term)})
        .filter(F.col("docs") >= min_docs).drop("docs"))
    by_lang = used.groupBy("lang", "term").agg(F.first("total").alias("total")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("total").alias("lang_n"))
    sources = cut_lineage(
        docs.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
        .join(by_lang, "lang", "left").na.fill(0)
        # Without any terms, all shares are alike.
        .select("lang", "source", "terms", F.expr("greatest(source_n + terms, 1)").alias("space"),
                F.expr("lang_n + terms").alias("lang_space"))
        .withColumn("none", share("0L", "space")))
    shares = cut_lineage(used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "none", share("n", "space").alias("p"), share("total", "lang_space").alias("q")))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(best)
    typical = (shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                             differs("p", "q").alias("value"))
               .withColumn("rank", rank).filter(F.col("rank") <= top_terms))
    pairs = (pair_differences(shares, sources).select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
             .withColumn("rank", rank))
    return pairs.union(typical)


def pair_differences(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, other, value): the differences of two sources' shares, summed
    over all terms of their language.

    At first every term counts as if neither source had it, with the share
    ``none``.  Terms of one source correct that, taken together where their share
    is the same; terms that both have correct it once more.
    """
    names = {"source": "other", "none": "other_none", "p": "other_p"}
    others = sources.select("lang", *(F.col(c).alias(n) for c, n in names.items() if c != "p"))
    alike = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("times"))
    neither = differs("none", "other_none")
    value = {
        "all": (sources, others, F.col("terms") * neither),
        "source": (alike, others, F.col("times") * (differs("p", "other_none") - neither)),
        "other": (sources, alike.select("lang", "times", *(F.col(c).alias(n) for c, n in names.items())),
                  F.col("times") * (differs("none", "other_p") - neither)),
    }
    found = [left.join(right, "lang").filter("source <> other").select("lang", "source", "other", v.alias("value"))
             for left, right, v in value.values()]
    # At most as many entries as the language has sources.
    users = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "none", "p")).alias("users"))
    both = (users.select("lang", "users", F.inline("users"))
            .select("lang", "source", "none", "p", F.inline("users").alias(*names.values())).filter("source <> other"))
    found.append(both.select("lang", "source", "other", (
        differs("p", "other_p") - differs("p", "other_none") - differs("none", "other_p") + neither).alias("value")))
    summed = [f.groupBy("lang", "source", "other").agg(F.sum("value").alias("value")) for f in found]
    return summed[0].union(summed[1]).union(summed[2]).union(summed[3]).groupBy("lang", "source", "other").agg(
        F.sum("value").alias("value"))


def document_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """What sets each source of the documents apart from the others of its language."""
    return source_divergence(read_table(spark, base, "documents"))
