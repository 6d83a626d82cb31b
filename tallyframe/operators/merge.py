"""Merging batches of rows into a keyed table.

Each batch is published as a part of its own, so a merge costs no more than the batch and a stop
at any point leaves the stored rows as they were.  Reading keeps one row per key over all parts.
When many parts have gathered they are merged into one complete version.

Merges are idempotent: merging the last rows again leaves the table unchanged, so a streaming
batch that is re-run after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.versions import finished_versions, publish

# Parts that a table gathers before they are merged into one version.
PARTS_TO_MERGE = 16
_VERSION = "_version"


def pick_per_key(df: DataFrame, keys: Sequence[str], preference: Column) -> DataFrame:
    """One row per key: the row with the smallest ``preference``.

    ``min_by`` has a partial phase, so a key with many rows is reduced inside every task
    before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), preference).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.`{c}`").alias(c) for c in others]).select(*df.columns)


def read_keyed_table(
    spark: SparkSession, path: str, keys: Sequence[str], preference: Sequence[Column] = ()
) -> DataFrame | None:
    """The merged table, or None if nothing was merged yet.

    For each key the surviving row is the one that sorts first by ``preference``; among rows
    that tie, the latest merged one.
    """
    versions = finished_versions(spark, path.rstrip("/"))
    if not versions:
        return None
    parts = [spark.read.parquet(v.folder).withColumn(_VERSION, F.lit(v.version)) for v in versions]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part, allowMissingColumns=True)
    if len(parts) > 1:
        table = pick_per_key(table, keys, F.struct(*preference, -F.col(_VERSION)))
    return table.drop(_VERSION)


def merge_into(batch: DataFrame, path: str, keys: Sequence[str], preference: Sequence[Column] = ()) -> None:
    """Merge ``batch`` into the keyed table at ``path``, to be read with the same ``preference``.

    With no ``preference`` this is a plain upsert: new keys are inserted and known keys replaced
    by the batch's row.
    """
    publish(pick_per_key(batch, keys, F.struct(*(preference or [F.lit(0)]))), path, complete=False)
    if len(finished_versions(batch.sparkSession, path.rstrip("/"))) >= PARTS_TO_MERGE:
        merge_parts(batch.sparkSession, path, keys, preference)


def merge_parts(
    spark: SparkSession, path: str, keys: Sequence[str], preference: Sequence[Column] = ()
) -> DataFrame | None:
    """Publish the merged table as one complete version and return it."""
    if len(finished_versions(spark, path.rstrip("/"))) > 1:
        publish(read_keyed_table(spark, path, keys, preference), path)
    return read_keyed_table(spark, path, keys, preference)
