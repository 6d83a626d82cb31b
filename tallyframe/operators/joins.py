"""Joining a large fact table to a dimension whose size is checked, not assumed.

A broadcast join ships the dimension to every task; that is only safe when the dimension is
known to be small.  :func:`join_dimension` proves a row bound by counting the dimension (a
distributed count: each task counts its share and only the partial counts are combined, and a
Parquet table is counted from its metadata).  Beyond the bound it leaves the join to Spark,
whose adaptive execution splits the partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (by default, ``BROADCAST_MAX_ROWS``)."""
    return df.count() <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | str | list[str],
    how: str = "inner",
    max_rows: int | None = None,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when it has at most ``max_rows`` rows.

    ``bound``, when given, is a table with at least as many rows as ``dim`` (for example the
    table ``dim`` was reduced from) that is cheaper to count.
    """
    small = has_at_most(dim if bound is None else bound, max_rows)
    return fact.join(F.broadcast(dim) if small else dim, on, how)
