"""Document collections: a document store read through its Spark connector, or a collection
exported as JSON Lines (one object per line, a field omitted where its value is NULL).

The schema is inferred from the documents: whole numbers read as bigint, decimals as double,
text as string, and a field missing from a document is NULL.  Options such as the store's
partitioner settings are passed through to the connector unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def read_document_export(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, schema: str | None = None, **options: str
) -> DataFrame:
    """A JSON Lines export.  ``sampling_ratio`` is the share of documents used to infer the
    schema (1.0 reads every document, so no rare field is missed); a given ``schema`` saves
    that pass."""
    return spark.read.options(**options).option("samplingRatio", str(sampling_ratio)).json(path, schema=schema)


def write_document_export(df: DataFrame, path: str) -> None:
    """Replace a JSON Lines export with ``df``."""
    df.write.mode("overwrite").json(path)


@dataclass(frozen=True)
class DocumentExports:
    """Collections as JSON Lines exports ``<root>/<collection>``."""

    root: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, collection: str, schema: str | None = None) -> DataFrame:
        return read_document_export(spark, f"{self.root.rstrip('/')}/{collection}", schema=schema, **self.options)

    def replace(self, df: DataFrame, collection: str) -> None:
        write_document_export(df, f"{self.root.rstrip('/')}/{collection}")


@dataclass(frozen=True)
class DocumentStore:
    """Collections of a database behind a document-store connector; the connection address and
    partitioner settings come from ``options`` or the session configuration."""

    database: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    fmt: str = "mongodb"

    def _options(self, collection: str) -> dict[str, str]:
        return {"database": self.database, "collection": collection} | self.options

    def read(self, spark: SparkSession, collection: str, schema: str | None = None) -> DataFrame:
        return spark.read.format(self.fmt).options(**self._options(collection)).load(schema=schema)

    def replace(self, df: DataFrame, collection: str) -> None:
        df.write.format(self.fmt).mode("overwrite").options(**self._options(collection)).save()
