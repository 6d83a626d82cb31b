"""Ordering, top-k and per-group winners.

All rankings are deterministic: after the measure, ties are broken by the group keys ascending
with NULL first, so a top-k report never depends on the physical layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def measure_then_keys(measure: str, keys: Sequence[str], descending: bool = True) -> list[Column]:
    """Sort order: the measure (NULL last), then each key ascending with NULL first."""
    first = F.desc_nulls_last(measure) if descending else F.asc_nulls_last(measure)
    return [first, *[F.asc_nulls_first(k) for k in keys]]


def top_k(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows in ``order``; ``k=None`` keeps every row, sorted.

    ``orderBy`` directly followed by ``limit`` plans as ``TakeOrderedAndProject``: each task
    keeps only its own best ``k`` rows, so no full sort or single-task gather of the input.
    """
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def rank_within(keys: Sequence[str], order: Sequence[Column]) -> Column:
    """SQL ``rank()`` within groups of ``keys``: 1 plus the number of rows strictly ahead."""
    return F.rank().over(Window.partitionBy(*keys).orderBy(*order))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``; ties at the boundary all stay.

    Meant for already-aggregated inputs (one row per group member).  Catalyst turns the
    ``rank() <= k`` filter into a ``WindowGroupLimit`` that trims each group before the
    window runs.
    """
    name = rank_col or "_place"
    ranked = df.withColumn(name, rank_within(keys, order)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)
