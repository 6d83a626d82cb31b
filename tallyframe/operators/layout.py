"""Physical layout: partition profiles, global numbering and range splits.

Global numbering (row numbers, running sizes) normally means a window with no partition
clause, which sends the whole table through one task.  Here Spark first deals the rows out in
contiguous key ranges (:func:`deal_ranges`), each range is numbered on its own, and the totals
of the ranges before it, a table with one row per range, give its offset.  The number of ranges
follows ``spark.sql.shuffle.partitions``, so tasks stay the same size as the table grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.lineage import cut_lineage

# Copies of one row regenerated by a single task; more copies are split into chunks of this
# size and the chunks shuffled across tasks.
COPY_CHUNK = 1_000_000


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df`` as loaded: ``partition_id, count``."""
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def report_partition_profile(df: DataFrame, label: str, report: Callable[[str], None]) -> None:
    """Report how ``df`` spreads over partitions: the total partition count, then one line per
    non-empty partition.  The driver receives the lines one partition of the profile at a time."""
    report(f"{label}: {partition_count(df)} partitions")
    for row in partition_profile(df).orderBy("partition_id").toLocalIterator():
        report(f"  partition {row.partition_id}: {row['count']} rows")


def partition_count(df: DataFrame) -> int:
    """Number of partitions of ``df``, empty ones included.  Plans the scan; reads no rows."""
    return df.rdd.getNumPartitions()


def deal_ranges(df: DataFrame, order: Sequence[str | Column], out: str = "_range", ranges: int | None = None) -> DataFrame:
    """``df`` dealt out in contiguous ranges of ``order``, with each row's range number in
    ``out``: every row of a range sorts before every row of the next.

    Spark samples the boundaries, so two runs may cut differently; the result is written once
    and read back, which fixes the numbers.  Rows that are equal in ``order`` share a range, so
    end the order with a unique column where one key may hold many rows.
    """
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(n, *order).withColumn(out, F.spark_partition_id()))


def ordered_running_sum(
    df: DataFrame,
    key: str | Sequence[str],
    value: str | Column,
    out: str,
    inclusive: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to this one in ``key`` order.

    ``inclusive=False`` sums only the rows strictly before.  Rows with equal keys are taken in
    an arbitrary order among themselves, so ``key`` should be unique or its duplicates
    interchangeable.  See the module notes for how the work is spread.
    """
    order = [key] if isinstance(key, str) else list(key)
    v = F.col(value) if isinstance(value, str) else value
    dealt = deal_ranges(df.withColumn("_value", v), order, ranges=ranges)
    totals = dealt.groupBy("_range").agg(F.sum("_value").alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = (
        Window.partitionBy("_range")
        .orderBy(*[F.asc_nulls_first(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    numbered = dealt.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return numbered.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + F.col("_within")).alias(out)
    )


def previous_in_order(df: DataFrame, order: Sequence[str], carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add, for each row, the ``carry`` columns of the row just before it in ``order`` (NULL for
    the first row), without a window over the whole table or over one hot group.

    ``order`` must make rows unique.  Inside a range the previous row comes from a window; the
    first row of a range takes the last row of the nearest non-empty range before it, looked up
    in a table of one row per range.
    """
    dealt = deal_ranges(df, order)
    carried = F.struct(*[F.col(c) for c in carry])
    in_order = F.struct(*[F.col(c) for c in order])
    with_prev = dealt.withColumn("_prev", F.lag(carried).over(Window.partitionBy("_range").orderBy(*order)))
    lasts = dealt.groupBy("_range").agg(F.max_by(carried, in_order).alias("_last"))
    shifted = lasts.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_from_before"))
    joined = with_prev.join(F.broadcast(shifted), "_range", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_from_before"))
    return joined.select(*df.columns, *[prev[c].alias(f"{prefix}{c}") for c in carry])


def row_number_buckets(
    df: DataFrame, key: str, n: int, out: str = "bucket", unique_key: bool = True
) -> DataFrame:
    """Number rows 1, 2, ... in ``key`` order and add ``out`` = number modulo ``n``.

    Bucket sizes differ by at most one, and the buckets do not depend on the layout.  With
    ``unique_key=False`` rows may share a key, and identical rows may repeat any number of
    times: identical rows are first counted once (a partial aggregate, so a heavily repeated
    row never gathers in one task), the distinct rows are numbered in (key, other columns)
    order, and the copies are regenerated in chunks of at most ``COPY_CHUNK`` rows that are
    shuffled across tasks.
    """
    if unique_key:
        numbered = ordered_running_sum(df, key, F.lit(1).cast("bigint"), "_rn", inclusive=True)
        return numbered.withColumn(out, (F.col("_rn") % F.lit(n)).cast("int")).drop("_rn")
    cols = df.columns
    others = [c for c in cols if c != key]
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = ordered_running_sum(distinct, [key, *others], "_copies", "_before", inclusive=False)
    last_chunk = F.ceil(F.col("_copies") / F.lit(COPY_CHUNK)).cast("bigint") - 1
    chunks = numbered.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    spread = chunks.repartition("_before", "_chunk")
    first = F.col("_chunk") * F.lit(COPY_CHUNK)
    last = F.least(F.col("_copies"), first + F.lit(COPY_CHUNK)) - 1
    copies = spread.withColumn("_i", F.explode(F.sequence(first, last)))
    number = F.col("_before") + F.col("_i") + 1
    return copies.select(*cols, (number % F.lit(n)).cast("int").alias(out))


def split_by_size(
    df: DataFrame, key: str, size: Column, target_bytes: int, out: str = "chunk"
) -> DataFrame:
    """Contiguous key ranges of about ``target_bytes``: ``out`` = floor(size of all rows with
    a smaller key / target_bytes), so chunks are numbered from 0 and none exceeds the target
    by more than one row."""
    before = ordered_running_sum(df, key, size.cast("bigint"), "_before", inclusive=False)
    return before.withColumn(out, F.floor(F.col("_before") / F.lit(target_bytes)).cast("bigint")).drop("_before")


def split_by_sample(df: DataFrame, key: str, n: int, out: str = "chunk") -> DataFrame:
    """``n`` balanced, non-overlapping key ranges whose boundaries come from Spark's sample of
    the key; ``out`` is the range number, 0 to n-1."""
    return deal_ranges(df, [key], out, n)
