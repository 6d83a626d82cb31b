"""Document collections in which a field can have another type in every document.

An inferred schema gives a field one type, so mixed numbers, texts and lists all become text.
Here each document stays one ``VARIANT`` value instead, which keeps the type of everything in
it, in memory as well as in stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.store import FolderStore


def read_mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """A JSON Lines export as one column ``document``.  A line that isn't JSON stops the job:
    skipping it would lose its values."""
    return spark.read.option("singleVariantColumn", "document").option("mode", "FAILFAST").json(path)


def json_type(value: Column) -> Column:
    """``text``, ``number``, ``boolean``, ``list``, ``object`` or ``null``, as JSON tells them apart."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"STRING": "text", "BOOLEAN": "boolean", "ARRAY": "list", "OBJECT": "object", "VOID": "null"}
    named = F.create_map(*(F.lit(text) for pair in names.items() for text in pair))
    return F.coalesce(F.try_element_at(named, kind), F.lit("number"))


def field_types(documents: DataFrame) -> DataFrame:
    """``field, type, documents``: how many documents hold each top-level field with each type.

    All documents are read, so a type that occurs once is found.
    """
    fields = documents.lateralJoin(documents.sparkSession.tvf.variant_explode(F.col("document").outer()))
    typed = fields.select(F.col("key").alias("field"), json_type(F.col("value")).alias("type"))
    return typed.groupBy("field", "type").agg(F.count("*").alias("documents"))


def store_mixed_documents(spark: SparkSession, path: str, store: FolderStore, name: str) -> DataFrame:
    """Load an export into table ``name`` as it is, and report the types of its fields."""
    store.replace(read_mixed_documents(spark, path), name)
    return field_types(store.read(spark, name))
