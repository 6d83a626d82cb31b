"""Rearranging texts so that a language model learns to fill in a missing middle.

A text is cut in two places between its units, and its parts are written in another order, each
behind a mark.  The places come from random numbers, so both cuts ask for the end of the k-th
unit.  The ends of all units are kept as a compressed set of byte offsets: every stretch of
65,536 bytes has a container, which holds its offsets as a sorted array, a bitmap or a list of
runs, whichever is smallest.  The counts of the containers, summed up, lead to the one that
holds the k-th end, and a search inside it gives the offset.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.texts import map_texts, text_bytes
from tallyframe.sources.tables import read_table

SEED = 42
# Percent of the texts that are rearranged, and of these, percent that start with their suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
CONTAINER_BYTES = 1 << 16
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_ends(part: np.ndarray) -> np.ndarray:
    """For each byte but the last: whether it ends a word, with the white space before it."""
    space = IS_SPACE[part]
    return ~space[:-1] & space[1:]


def character_ends(part: np.ndarray) -> np.ndarray:
    """For each byte but the last: whether it ends a UTF-8 character."""
    return part[1:] & 0xC0 != 0x80


class Offsets:
    """A sorted set of 16-bit offsets in its smallest form."""

    def __init__(self, present: np.ndarray):
        """``present`` tells for each offset whether it is in the set."""
        found = np.flatnonzero(present)
        firsts = np.flatnonzero(np.diff(found, prepend=-2) > 1)
        self.size = len(found)
        sizes = {"array": 2 * len(found), "bitmap": len(present) // 8 + 1, "runs": 6 * len(firsts)}
        self.form = min(sizes, key=sizes.get)
        if self.form == "array":
            self.values = found.astype(np.uint16)
        elif self.form == "bitmap":
            self.values = np.packbits(present, bitorder="little")
            self.ranks = np.cumsum(np.bitwise_count(self.values), dtype=np.int32)
        else:
            self.values, self.ranks = found[firsts].astype(np.uint16), firsts.astype(np.int32)

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones."""
        if self.form == "array":
            return int(self.values[rank])
        if self.form == "runs":
            run = int(np.searchsorted(self.ranks, rank, "right")) - 1
            return int(self.values[run]) + rank - int(self.ranks[run])
        byte = int(np.searchsorted(self.ranks, rank, "right"))
        bits = np.flatnonzero(np.unpackbits(self.values[byte : byte + 1], bitorder="little"))
        return 8 * byte + int(bits[rank - int(self.ranks[byte])])  # counted from the byte's end


class Boundaries:
    """Where the units of a text end.  White space after the last word is a unit of its own."""

    def __init__(self, text: bytes, ends: Callable[[np.ndarray], np.ndarray] = word_ends):
        self.containers = []
        for start in range(0, len(text), CONTAINER_BYTES):
            part = np.frombuffer(text[start : start + CONTAINER_BYTES + 1], np.uint8)
            present = ends(part)
            if start + CONTAINER_BYTES >= len(text):
                present = np.append(present, True)[: len(text) - start]
                present[-1] = True
            self.containers.append(Offsets(present))
        self.counts = np.cumsum([c.size for c in self.containers], dtype=np.int64)

    def __len__(self) -> int:
        return int(self.counts[-1]) if self.containers else 0

    def after(self, units: int) -> int:
        """The byte offset at which that many units have ended."""
        if not units:
            return 0
        at = int(np.searchsorted(self.counts, units))
        before = int(self.counts[at - 1]) if at else 0
        return at * CONTAINER_BYTES + self.containers[at].select(units - 1 - before) + 1


def characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def rearranged(text: bytes, draws: tuple[int, int, int, int], ends: Callable = word_ends) -> tuple:
    """The text's units, form, characters of its prefix and middle, and its new wording."""
    boundaries = Boundaries(text, ends)
    n = len(boundaries)
    if not text or draws[2] % 100 >= REARRANGED or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text
    first, second = sorted(boundaries.after(draw % (n + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    suffix_first = draws[3] % 100 < SUFFIX_FIRST
    start, then, last = MARKS
    parts = (then, suffix, start, prefix, last, middle) if suffix_first else (start, prefix, then, suffix, last, middle)
    return n, "spm" if suffix_first else "psm", characters(prefix), characters(middle), b"".join(parts)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED, ends: Callable = word_ends) -> DataFrame:
    """Per row of ``docs``: its id, the units ``n`` of its text, ``form``, ``prefix_chars``,
    ``middle_chars`` and the rearranged text as ``output``.

    ``form`` is ``psm`` or ``spm`` for the order of prefix, suffix and middle, or ``plain`` for
    a text left as it is: those that chance leaves out, empty ones, and those that hold a mark
    already.  Plain texts have no prefix or middle.  A null text is empty.  Chance depends on
    ``seed`` and id alone, so repeated rows come out alike.  Other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    types = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary()}

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                digest = sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
                rows.append(rearranged(text, struct.unpack(">4I", digest[:16]), ends))
            columns = [pa.array(values, type) for values, type in zip(zip(*rows), types.values())] if rows else [pa.array([], t) for t in types.values()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns[:-1], columns[-1].view(pa.string())], [id_col, *types])

    schema = f"`{id_col}` {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return map_texts(docs.select(id_col, text_col), transform, schema)


def original_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that :func:`fill_in_middle` rearranged, rebuilt from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def part(mark: str) -> Column:
        """From the mark to the next one."""
        found = F.split_part(output, F.lit(mark), F.lit(2))
        for other in (m for m in (PREFIX, SUFFIX, MIDDLE) if m != mark):
            found = F.split_part(found, F.lit(other), F.lit(1))
        return found

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))


def documents_rearranged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and rearranged, with digests of the new text and of the one rebuilt from it."""
    done = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256"),
    )
