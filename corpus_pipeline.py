"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before kept, and the
folder of tables.  :func:`run` writes every stage's result as a table and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import exact_dedup, language_id, mixing, packing, simhash
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in some language, learned from the documents' own labels.  Null texts and texts
    without a letter go."""
    return language_id.drop_unidentified(docs, language_id.learn_languages(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out until every source has its share of the words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_identified),
    ("exact duplicates", keep_one_copy),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
