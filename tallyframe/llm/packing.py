"""Packing documents into training sequences of several permitted lengths.

Every shard of the corpus is packed on its own, longest documents first.  A document goes to the
open sequence that it fills best.  Where none has room, a new one is opened in the length that
costs least for each token it can be expected to hold, given the documents still to come.  At
the end every sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.token_counts import TOKENIZER_FILE, count_tokens
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table

CAPACITIES = (512, 1024, 2048, 4096)
# Attention costs as much as all other work at this length, and grows with its square.
EVEN_COST_LENGTH = 32_768
# Tokens and pieces of documents that one task packs: enough for tight packing, few enough for
# one task's memory.
SHARD_TOKENS, SHARD_PIECES = 8_000_000, 1_000_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence of ``length`` tokens."""
    return length * (1 + length / EVEN_COST_LENGTH)


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``lengths``, sorted from longest to shortest and none above the largest capacity.

    Returns for each its sequence, its offset there, and the final length of that sequence.
    """
    after = np.append(np.cumsum(lengths[::-1])[::-1], 0)  # tokens from each place to the end
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    opened: list[int] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some sequence has exactly r tokens of room

    def room_cost(capacity: int, size: int, place: int) -> float:
        """Cost for each token, if the later documents short enough fill the rest."""
        first = max(place + 1, int(np.searchsorted(-lengths, -(capacity - size))))
        return sequence_cost(capacity) / max(1, size + min(capacity - size, int(after[first])))

    for place, size in enumerate(lengths.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min((c for c in capacities if c >= size), key=lambda c: room_cost(c, size, place))
            chosen = len(used)
            used.append(0)
            opened.append(room)
        sequence[place], offset[place] = chosen, used[chosen]
        used[chosen] += size
        with_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    permitted = np.array(sorted(capacities))
    final = permitted[np.searchsorted(permitted, np.array(used, np.int64))] if used else permitted[:0]
    return sequence, offset, final[sequence]


def pack(lengths: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """One row per piece of a document: id, ``start`` and ``length`` in the document, the
    ``sequence_id``, the piece's ``offset`` there, and the sequence's ``capacity``.

    A document longer than the largest capacity is cut into pieces of that length and a rest, so
    every token has a place.  An empty document is one piece of length 0.  A null length counts
    as 0 and repeated rows are packed each.  Other columns are not read.
    """
    longest = max(capacities)
    length = F.coalesce(F.col(length_col), F.lit(0)).cast("bigint")
    sized = cut_lineage(lengths.select(F.col(id_col).alias("id"), length.alias("_tokens")))
    last_piece = F.expr(f"greatest(0, _tokens - 1) div {longest}")
    tokens, count = sized.agg(F.sum("_tokens"), F.sum(last_piece + 1)).first()
    shards = max((tokens or 0) // SHARD_TOKENS, (count or 0) // SHARD_PIECES) + 1
    pieces = sized.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), last_piece)))
    start = F.col("_piece") * longest
    placed = pieces.select(
        "id", start.alias("start"), F.least(F.lit(longest), F.col("_tokens") - start).alias("length"),
        F.pmod(F.xxhash64("id", "_piece"), F.lit(shards)).alias("shard"),
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        sequence, offset, capacity = best_fit(table.column("length").to_numpy(), capacities)
        number = table.column("shard").to_numpy() * (1 << 32) + sequence
        columns = {"sequence_id": number, "offset": offset, "capacity": capacity}
        return pa.table({c: table.column(c) for c in ("id", "start", "length")} | columns)

    kind = lengths.schema[id_col].dataType.simpleString()
    packed = placed.groupBy("shard").applyInArrow(
        pack_shard, f"id {kind}, start bigint, length bigint, sequence_id bigint, offset bigint, capacity bigint"
    )
    return packed.withColumnRenamed("id", id_col)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed by their tokens; see :func:`pack`."""
    return pack(count_tokens(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
