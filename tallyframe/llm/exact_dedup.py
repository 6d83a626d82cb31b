"""Exact duplicates found by progressive refinement.

Rows are grouped by text length, then by a hash of the first characters, then by a hash of the
whole text.  Each step looks only at the rows whose group still has company, so most texts are
set aside by a cheap test and few are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.joins import has_at_most, join_dimension
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table

HEAD_CHARS = 256


def whole_text_hash(text_col: str = "text"):
    """SHA-256 of the text in UTF-8, as lowercase hex; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)


def shared(rows: DataFrame, *keys: str) -> DataFrame:
    """The combinations of ``keys`` that several rows have."""
    return cut_lineage(rows.groupBy(*keys).count().where("count > 1").select(*keys))


def measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc`` (the whole row), ``_id``, ``_text``, its ``_bytes`` and a hash of its ``_head``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    head = F.xxhash64(F.substring(text, 1, HEAD_CHARS))
    return docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("_id"), text.alias("_text"), F.octet_length(text).alias("_bytes"), head.alias("_head"))


def shared_heads(rows: DataFrame) -> DataFrame:
    """The lengths and first characters that several texts have in common: ``_bytes, _head``."""
    return shared(join_dimension(rows, shared(rows, "_bytes"), "_bytes", "left_semi"), "_bytes", "_head")


def groups_below(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """:func:`duplicate_groups` of measured rows, given their :func:`shared_heads`."""
    if has_at_most(heads):
        left = rows.join(F.broadcast(heads), ["_bytes", "_head"], "left_semi").withColumn("_hash", F.sha2("_text", 256))
    else:  # Too many to send to every task: hash first, so that the join moves no texts.
        hashed = rows.select("_id", "_bytes", "_head", F.sha2("_text", 256).alias("_hash"))
        left = hashed.join(heads, ["_bytes", "_head"], "left_semi")
    groups = left.groupBy("_bytes", "_hash").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
    return cut_lineage(groups.where("group_size > 1").select(F.col("_hash").alias("text_sha256"), "keep_id", "group_size"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that several rows share: ``text_sha256, keep_id, group_size``.

    ``keep_id`` is the largest id of the group.  A null text equals an empty one.  Rows that
    repeat both id and text count as copies of each other.
    """
    rows = measured(docs, id_col, text_col)
    return groups_below(rows, shared_heads(rows))


def hashed_if_shared(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """Measured rows with the ``_hash`` of their text, null where :func:`shared_heads` show that
    no other text can equal it."""
    if not has_at_most(heads):  # Hashing all texts costs less than moving them.
        return rows.withColumn("_hash", F.sha2("_text", 256))
    flagged = rows.join(F.broadcast(heads.withColumn("_several", F.lit(True))), ["_bytes", "_head"], "left")
    return flagged.withColumn("_hash", F.when(F.col("_several"), F.sha2("_text", 256)))


def once_each(rows: DataFrame) -> DataFrame:
    """Measured rows without those that repeat both id and text.  Only rows whose id occurs
    again are brought together."""
    again = shared(rows, "_id")
    if again.isEmpty():
        return rows
    same = F.col("_id").eqNullSafe(F.col("_again"))
    again = again.withColumnRenamed("_id", "_again")
    once = join_dimension(rows, again, same, "left_anti")
    return once.unionByName(join_dimension(rows, again, same, "left_semi").dropDuplicates(["_id", "_text"]))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A row with no copy is its own group of one.  Other columns of ``docs`` are not read.
    """
    hashed = docs.select(id_col, whole_text_hash(text_col).alias("text_sha256"))
    joined = join_dimension(hashed, duplicate_groups(docs, id_col, text_col), "text_sha256", "left")
    keep_id = F.coalesce("keep_id", id_col)
    return joined.select(
        id_col,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col(id_col) == keep_id).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with one row of each text, the one with the largest id.

    A null text equals an empty one.  Texts never move while few enough are shared: each task
    tests its rows against the table of shared texts.  Only rows that repeat both id and text
    are brought together, to keep one of them.
    """
    rows = measured(docs, id_col, text_col)
    heads = shared_heads(rows)
    groups = groups_below(rows, heads).select(F.col("text_sha256").alias("_hash"), F.col("keep_id").alias("_keep"))
    joined = join_dimension(hashed_if_shared(rows, heads), groups, "_hash", "left")
    return once_each(joined.where(F.col("_keep").isNull() | (F.col("_keep") == F.col("_id")))).select("doc.*")


def documents_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return mark_duplicates(read_table(spark, tables_dir, "documents"))
