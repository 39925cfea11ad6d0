"""From collected documents to packed training sequences.

Each stage takes what the one before kept, and its result is stored before the
next one reads it, so that a lost executor costs no finished stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.llm.language import keep_identified
from searchtally.llm.mixing import mixed_documents
from searchtally.llm.packing import pack_in_order
from searchtally.llm.personal_data import mask_personal_data
from searchtally.llm.simhash import keep_one_of_each_group
from searchtally.session import run_dir
from searchtally.sources.tables import read_table


# Texts that a task hands to Python at a time; the default of ten thousand takes much
# memory where documents are long.
TEXTS_AT_ONCE = "1000"


def few_texts_at_once(stage: Callable) -> Callable:
    """``stage`` with that number set in the session, for it and for what follows."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
        return stage(spark, docs, base)

    return run_stage


@few_texts_at_once
def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without letters."""
    return keep_identified(docs)


@few_texts_at_once
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


@few_texts_at_once
def mask_private(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in texts by its kind, and count characters again."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


@few_texts_at_once
def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take documents from the sources by weight, in training order."""
    return mixed_documents(docs)


@few_texts_at_once
def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place the documents' tokens in training sequences, in training order."""
    return pack_in_order(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data masking", mask_private),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base``.

    Each stage's rows are kept as Parquet in a new folder under the session's
    checkpoint folder.
    """
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
