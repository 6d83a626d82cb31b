"""Near-duplicate texts by SimHash fingerprints, compared exactly.

A fingerprint sums up a text's word shingles in 64 bits, so that similar texts differ in few
bits.  All fingerprints within a radius are found without missing any: the distinct ones are
laid in tiles by the population counts of their four 16-bit quarters.  Every differing bit
changes one count by one, so two tiles whose counts differ by more than the radius in all hold
no pair and are skipped.  Pairs in the remaining tiles are compared with exclusive-or and bit
counts, many at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.operators.components import connected_components
from tallyframe.llm.exact_dedup import measured, once_each
from tallyframe.llm.texts import map_texts, text_bytes, word_blocks
from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
QUARTERS = 4
# Population counts of a quarter run from 0 to 16.
COUNTS = 17
# Rows of a tile that form a block, rows that a task compares in all, and rows compared at a time.
BLOCK_ROWS = 20_000
GROUP_ROWS = 400_000
ROWS_AT_A_TIME = 1024
FIRST_BLOCK = (1 << 20) - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash: bit i is set when it is set in over half of the shingle hashes.

    ASCII capitals count as small letters; a shingle is ``shingle_words`` consecutive words
    joined by a space, repeats included.  A shorter text is one shingle; one without words is 0.
    """
    ones, total, before = np.zeros(64, np.int64), 0, []
    for block in word_blocks(text):
        words = before + [w.lower() for w in block]
        if len(words) < shingle_words:
            before = words
            continue
        joined = b" ".join(words)
        starts = [0, *accumulate(len(w) + 1 for w in words)]
        hashes = [xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, starts[shingle_words:])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
        before = words[len(words) - shingle_words + 1 :]
    if not total and before:
        return xxh64_intdigest(b" ".join(before), HASH_SEED)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` per row, the 64 bits as a signed bigint.  A null text counts as empty."""

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return map_texts(docs.select(F.col(id_col).cast("bigint"), text_col), hash_texts, "id bigint, fingerprint bigint")


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``left`` and ``right`` of all pairs that differ in at most ``radius`` bits."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(left), ROWS_AT_A_TIME):
        for other in range(0, len(right), ROWS_AT_A_TIME):
            apart = left[start : start + ROWS_AT_A_TIME, None] ^ right[None, other : other + ROWS_AT_A_TIME]
            a, b = np.nonzero(np.bitwise_count(apart) <= radius)
            found.append((a + start, b + other))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def linked_fingerprints(classes: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` between the ids of all distinct fingerprints at most ``radius`` bits apart.

    ``classes`` has one row per distinct fingerprint: ``fingerprint, id``.  Each row lives in
    the tile of its own counts and visits the tiles within the radius that come after it, so
    every pair meets exactly once.
    """
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(QUARTERS)]
    visits = F.array(*[F.array(*map(F.lit, s)) for s in steps])
    placed = classes.select("fingerprint", "id", F.array(*quarter).alias("_home"), F.explode(visits).alias("_step"))
    counts = [F.col("_home")[i] + F.col("_step")[i] for i in range(QUARTERS)]
    tile = sum((c * COUNTS**i for i, c in enumerate(counts)), F.lit(0)).cast("int")
    inside = F.greatest(*counts) < COUNTS
    lives = F.forall("_step", lambda x: x == 0)
    tiles = placed.where(inside & (F.least(*counts) >= 0)).select("fingerprint", "id", tile.alias("tile"), lives.alias("lives"))
    # A crowded tile is cut into blocks, and every two blocks meet in a group of their own.
    # There are at most COUNTS ** QUARTERS tiles.
    sizes = cut_lineage(tiles.groupBy("tile").agg(F.count("*").alias("rows"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    groups = (sizes.agg(F.sum(F.col("rows") * F.col("blocks"))).first()[0] or 0) // GROUP_ROWS + 1
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meeting = tiles.join(F.broadcast(sizes), "tile").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    unit = (F.col("tile").cast("bigint") * F.lit(1 << 20) + F.least("own", "other")) * F.lit(1 << 20) + F.greatest("own", "other")
    units = meeting.select("fingerprint", "id", "lives", unit.alias("unit"), (F.col("own") > F.col("other")).alias("second"))

    def compare(table: pa.Table) -> pa.Table:
        prints, ids, unit, lives, second = (table.column(c).to_numpy() for c in ("fingerprint", "id", "unit", "lives", "second"))
        order = np.lexsort((~lives, second, unit))
        prints, ids, unit, lives, second = prints[order].view(np.uint64), ids[order], unit[order], lives[order], second[order]
        borders = np.flatnonzero(np.diff(unit, prepend=-1, append=-1))
        pairs = [np.zeros((2, 0), np.int64)]
        for start, end in zip(borders, borders[1:]):
            middle = end - int(second[start:end].sum())
            home, other_home = start + int(lives[start:middle].sum()), middle + int(lives[middle:end].sum())
            if unit[start] >> 20 & FIRST_BLOCK == unit[start] & FIRST_BLOCK:  # A block meets itself.
                a, b = close_pairs(prints[start:home], prints[start:end], radius)
                pairs.append(np.stack([ids[start + a], ids[start + b]])[:, a < b])
                continue
            for left, left_end, right, right_end in ((start, home, middle, end), (home, middle, middle, other_home)):
                a, b = close_pairs(prints[left:left_end], prints[right:right_end], radius)
                pairs.append(np.stack([ids[left + a], ids[right + b]]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"a": a, "b": b})

    return units.groupBy(F.pmod(F.xxhash64("unit"), F.lit(groups))).applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE,
) -> DataFrame:
    """``id, fingerprint, component_id`` per row: the smallest id that the row reaches over
    fingerprints at most ``radius`` bits apart, its own id included.

    Rows with equal fingerprints, repeated rows and texts without words among them, reach each
    other.  A null text is empty.  Ids must be whole numbers; a row without one links no others.
    Other columns are not read.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    classes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    roots = connected_components(linked_fingerprints(classes.where("id IS NOT NULL"), radius))
    rooted = join_dimension(classes.withColumnRenamed("id", "node"), cut_lineage(roots), "node", "left")
    reached = cut_lineage(rooted.select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return join_dimension(prints, reached, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with one row of each group of near duplicates, the one with the
    smallest id.  Null texts equal empty ones.  Of rows that repeat id and text one stays.  Rows
    without an id stay."""
    found = near_duplicates(docs, id_col, text_col)
    dropped = cut_lineage(found.where("id > component_id").select(F.col("id").alias("_dropped")).distinct())
    rows = measured(docs, id_col, text_col)
    return once_each(join_dimension(rows, dropped, F.col("_id") == F.col("_dropped"), "left_anti")).select("doc.*")


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, as 16 hex digits, and its group of near duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
