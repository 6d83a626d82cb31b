"""Nearest neighbours by inner product, along shifted space-filling curves.

Vectors are projected to a few dimensions and put in the order of a Hilbert curve, which keeps
near points near; each of several curves has its own projection and shift, so that neighbours
parted by one meet on another.  Spark sorts all curves at once.  A query is compared exactly
with every vector in a window around its place on each curve, and the best of all curves merge.

Where vectors spread evenly over many dimensions, neighbours are barely nearer than others on
any curve, so the window is a share of the table rather than a fixed number of rows.

Longer vectors have larger inner products.  An added coordinate brings all vectors to one
length, after which the nearest by angle are those with the largest inner product.  Beside a much
longer vector, that coordinate would leave the others little room on the curves.  So vectors are
put in bands by length, each with its own curves, and a query searches every band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.layout import ordered_running_sum
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table

NEIGHBOURS = 20
CURVES = 10
# Dimensions of a curve and bits for each; their product fits a signed bigint.
DIMENSIONS, BITS = 8, 7
# A query's window on each curve: this share of the band's vectors, and this many at least.
WINDOW_SHARE, LEAST_WINDOW = 0.2, 2_000
# Vectors and queries that meet in one group, and queries scored at a time.
TILE_ROWS, TILE_QUERIES, QUERIES_AT_A_TIME = 4_096, 16_384, 256
# Scores this close to the last place are worked out again before ties are broken.
MARGIN = 1e-9


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along the Hilbert curve of points with whole coordinates below ``2 ** bits``.

    From the highest bit down, each coordinate either mirrors the lower bits of the first one or
    trades them with it, which turns the curve of every cell to meet the next cell's.
    """
    axes = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            upper = axis >> bit & 1 == 1
            traded = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(upper, low, traded)
            axis ^= traded
    gray = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(gray.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(gray[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    gray ^= flips
    key = np.zeros(gray.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in gray:
            key = key << 1 | axis >> bit & 1
    return key


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null, not all zero, free of null and non-finite components, and
    of the table's commonest length."""
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    sound = vectors.where(v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0))
    common = sound.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size(v) == (common.n if common else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


class Band(NamedTuple):
    """Vectors whose lengths differ by less than a factor of two: how many, the longest one's
    length, the curves they are put on, and how many places all earlier bands' curves have."""

    rows: int
    longest: float
    curves: int
    start: int


def half_window(rows: int, window_share: float) -> int:
    return max(LEAST_WINDOW, int(rows * window_share)) // 2


def bands_of(vectors: DataFrame, curves: int, window_share: float) -> dict[int, Band]:
    """The bands of a table with ``band, length``.  One that fits in half a window needs a single
    curve, on which every query meets all of it."""
    bands, start = {}, 0
    for band, rows, longest in vectors.groupBy("band").agg(F.count("*"), F.max("length")).orderBy("band").collect():
        bands[band] = Band(rows, longest, curves if rows > half_window(rows, window_share) else 1, start)
        start += rows * bands[band].curves
    return bands


def place_on_curves(vectors: DataFrame, bands: dict[int, Band], seed: int = 7) -> DataFrame:
    """``curve, key`` added to each row of ``id, is_query, vector, band``, once for each curve of
    its band; a query is put on the curves of all bands."""

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, own_band = matrix(batch.column(2)), batch.column(3).to_numpy()
            query = batch.column(1).to_numpy(zero_copy_only=False)
            rows /= np.where(query, np.linalg.norm(rows, axis=1), [bands[band].longest for band in own_band])[:, None]
            added = np.where(query, 0, np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", rows, rows))))
            rows = np.column_stack([rows, added])
            random = np.random.default_rng(seed)
            for curve in range(max(band.curves for band in bands.values())):
                turn = np.linalg.qr(random.standard_normal((rows.shape[1], rows.shape[1])))[0][:, :DIMENSIONS]
                shift = random.uniform(0, 2, turn.shape[1])
                # Coordinates have about unit variance; six of their eight units are in use.
                cells = (rows @ turn * np.sqrt(rows.shape[1]) + 3 + shift) * (2**BITS / 8)
                key = hilbert_key(np.clip(cells, 0, 2**BITS - 1))
                for band in (band for band in bands if curve < bands[band].curves):
                    here = np.flatnonzero(query | (own_band == band))
                    columns = [column.take(pa.array(here)) for column in batch.columns[:3]]
                    columns += [pa.array(np.full(len(here), value, np.int32)) for value in (band, curve)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(key[here])], [*batch.schema.names, "curve", "key"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.mapInArrow(place, f"id bigint, is_query boolean, vector {kind}, band int, curve int, key bigint")


def best_of_tile(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest vectors of a tile to each query in it, ties to the smaller id.  Of the
    rows that share an id, the nearest counts."""
    table = table.combine_chunks()
    is_query = table.column("is_query").to_numpy()
    ids, rows = table.column("id").to_numpy(), matrix(table.column("vector").combine_chunks())
    queries, query_ids, rows, ids = rows[is_query], ids[is_query], rows[~is_query], ids[~is_query]
    by_id = np.argsort(ids, kind="stable")
    rows, ids = rows[by_id], ids[by_id]
    starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(0, len(queries) if len(ids) else 0, QUERIES_AT_A_TIME):
        part, part_ids = queries[start : start + QUERIES_AT_A_TIME], query_ids[start : start + QUERIES_AT_A_TIME]
        scores = np.where(part_ids[:, None] == ids, -np.inf, part @ rows.T)
        best = np.maximum.reduceat(scores, starts, axis=1) if len(starts) < len(ids) else scores
        last = np.partition(best, -k, axis=1)[:, -k] if len(starts) > k else np.full(len(part), -np.inf)
        q, v = np.nonzero((scores >= last[:, None] - MARGIN) & np.isfinite(scores))
        exact = np.einsum("ij,ij->i", part[q], rows[v])
        order = np.lexsort((-exact, ids[v], q))
        order = order[np.diff(q[order], prepend=-1).astype(bool) | np.diff(ids[v[order]], prepend=0).astype(bool)]
        order = order[np.lexsort((ids[v[order]], -exact[order], q[order]))]
        q, v, exact = q[order], v[order], exact[order]
        first = np.searchsorted(q, q)
        kept = np.arange(len(q)) - first < k
        found.append((part_ids[q[kept]], ids[v[kept]], exact[kept]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding",
    curves: int = CURVES, window_share: float = WINDOW_SHARE,
) -> DataFrame:
    """For each row that ``queries`` selects, its ``k`` nearest other rows found: ``query_id,
    rank, vec_id, score``, with the exact inner product in double precision as the score.

    Unusable vectors (see :func:`usable_vectors`) take no part.  Rows with a query's own id are
    not its neighbours, and rows that repeat an id count once.  Other columns are not read.
    """
    named = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), queries.alias("chosen"))
    # Copies of a row would fill the windows in place of other vectors.
    sound = cut_lineage(usable_vectors(named, "vector").distinct())
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # The bounds keep the length of extreme vectors, whose square is no double, a number.
    measured = sound.withColumn("length", F.greatest(F.lit(1e-162), F.least(F.lit(1e154), F.sqrt(square))))
    longest, asking = measured.agg(F.max("length"), F.count_if("chosen")).first()
    measured = measured.withColumn("band", F.floor(F.greatest(F.lit(0.0), F.log2(F.lit(longest or 1.0)) - F.log2("length"))).cast("int"))
    bands = bands_of(measured, curves, window_share) or {0: Band(0, 1.0, 1, 0)}
    roles = measured.withColumn("is_query", F.explode(F.when(F.col("chosen"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
    placed = place_on_curves(roles.select("id", "is_query", "vector", "band"), bands)
    passed = ordered_running_sum(placed, ["band", "curve", "key", "id", "is_query"], F.when(F.col("is_query"), 0).otherwise(1), "passed", inclusive=False)

    def of_band(value: Callable[[Band], int]) -> Column:
        known = F.create_map(*[F.lit(x) for band in bands for x in (band, value(bands[band]))])
        return F.element_at(known, F.col("band")).cast("bigint")

    def shares_of(band: Band) -> int:
        """In how many groups the queries that meet at one tile are dealt."""
        met = min(1, (2 * half_window(band.rows, window_share) + TILE_ROWS) / max(1, band.rows))
        return int(asking * met) // TILE_QUERIES + 1

    # Every curve holds all vectors of its band, so a vector's place on its curve is what is left over.
    place = F.col("passed") - of_band(lambda band: band.start) - F.col("curve") * of_band(lambda band: band.rows)
    reach, shares = of_band(lambda band: half_window(band.rows, window_share)), of_band(shares_of)
    last_tile = of_band(lambda band: max(0, band.rows - 1) // TILE_ROWS)
    tile = F.floor(F.col("place") / TILE_ROWS).cast("bigint")
    first = F.greatest(F.lit(0), F.floor((F.col("place") - reach) / TILE_ROWS)).cast("bigint")
    last = F.least(last_tile, F.floor((F.col("place") + reach) / TILE_ROWS)).cast("bigint")
    tiles = F.when(F.col("is_query"), F.sequence(first, last)).otherwise(F.array(tile))
    share = F.when(F.col("is_query"), F.array(F.pmod(F.xxhash64("id"), shares))).otherwise(F.sequence(F.lit(0).cast("bigint"), shares - 1))
    meeting = passed.withColumn("place", place).withColumn("tile", F.explode(tiles)).withColumn("share", F.explode(share))
    near = meeting.select("id", "is_query", "vector", "band", "curve", "tile", "share").groupBy("band", "curve", "tile", "share").applyInArrow(
        lambda table: best_of_tile(table, k), "query_id bigint, vec_id bigint, score double"
    )
    merged = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embeddings_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors to every twentieth one."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
