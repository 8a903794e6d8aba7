"""Prepares a corpus for training: each stage takes the documents that the one before it kept.

``STAGES`` names the stages in order. A stage takes (spark, docs, folder of the tables) and returns a
DataFrame; all but the last return the columns of ``docs``. ``run`` applies them to the table
``documents``, writing the result of each stage to the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import decontamination, line_dedup, quality_rules, sentencepiece_codec, simhash
from podium.llm.queries import vocabulary_path
from podium.llm.tables import read_table, unused_name
from podium.workspace import saved


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose text is long enough, not repetitive and no outlier in its language and source."""
    return quality_rules.without_rejected(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the lines that an earlier document has."""
    name = unused_name(docs, "lines")
    changed = line_dedup.with_deduplicated_lines(docs, name).withColumn("text", F.col(name)["text"])
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that don't consist of test items to a twentieth or more."""
    name = unused_name(docs, "passages")
    found = decontamination.with_passages(docs, read_table(spark, base, "benchmark"), name)
    return found.where(~F.coalesce(decontamination.is_contaminated(F.col(name)), F.lit(False))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents as ids of a SentencePiece vocabulary, checked by decoding them."""
    vocabulary = sentencepiece_codec.read_vocabulary(vocabulary_path())
    return sentencepiece_codec.with_ids(spark, vocabulary, docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_test_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents in the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), f"stage-{name.replace(' ', '-')}")
    return docs
