"""Bringing a stored table in line with a new full export, and telling what changed.

The stored table is published in versions: readers see the old rows or the new ones, never a
mix, and a job that stops part-way can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.lineage import cut_lineage
from tallyframe.operators.merge import read_keyed_table
from tallyframe.operators.versions import publish


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns`` for every row that isn't the same in both tables.

    Both have the same columns and each ``key`` once.  ``change`` is ``added``, ``removed`` or
    ``changed``; only the last names columns, in table order.  Two NULLs are equal, and so are
    two NaNs.
    """
    old, new = (side.select(F.struct("*").alias(name)) for side, name in ((before, "old"), (after, "new")))
    both = old.join(new, F.col(f"old.`{key}`").eqNullSafe(F.col(f"new.`{key}`")), "full")
    changed = [F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in after.columns if c != key]
    kept = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    names = F.when(kept, F.array_compact(F.array(*changed))).otherwise(F.array().cast("array<string>"))
    compared = both.select(F.coalesce(f"new.`{key}`", f"old.`{key}`").alias(key), change.alias("change"), names.alias("changed_columns"))
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def replace_and_compare(export: DataFrame, path: str, key: str) -> DataFrame:
    """Publish ``export`` as the table at ``path`` and return how it differs from the one before.

    Rows of ``export`` that share a ``key`` count as copies.  The changes are written before the
    table is replaced, so they can still be read afterwards.  Without an earlier table, every
    row is new.
    """
    after = cut_lineage(export.dropDuplicates([key]))
    before = read_keyed_table(export.sparkSession, path, [key])
    changes = cut_lineage(table_changes(after.limit(0) if before is None else before, after, key))
    publish(after, path)
    return changes
