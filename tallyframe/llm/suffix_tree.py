"""Scoring texts with a probabilistic suffix tree of words.

The tree predicts each word from the longest known run of words before it.  A run is a context
when it occurs at least ``LEAST_COUNT`` times, in a corpus of any size, and a divergence test
shows that its successors differ from those of the next shorter context by more than the context
costs to keep.  Its frequent successors have their own probabilities; the rest of the distribution is
the shorter context's, scaled to the mass that is left.  The root is the distribution of single
words over the whole training vocabulary.

The tree grows with the corpus, and Spark tables hold it.  The log10 probability of a text is a sum
over its runs of words: each run adds what its last word gains in that context, and the scale that
it brings to the word after it.  So every task holds only the commonest words and runs, up to
``MOST_WORDS`` and ``MOST_RUNS`` of a length.  What the others add is joined to the texts that use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.texts import map_texts, text_bytes, word_blocks
from tallyframe.operators.layout import ordered_running_sum
from tallyframe.operators.lineage import cut_lineage, shuffles_removed
from tallyframe.sources.tables import read_table

# Occurrences that a word needs for a number, and a run of words to enter the tree.
LEAST_COUNT = 4
# Words, and runs of one length, that every task holds.
MOST_WORDS, MOST_RUNS = 400_000, 2_000_000
# Bits a context must save on the training texts for each probability that it stores.
BITS_TO_KEEP = 32
DISCOUNT = 0.5
# Inside tasks a run of up to three held words is one key, in which each number has so many bits.
WORD_BITS = 21
LARGEST = (1 << WORD_BITS) - 1
# In tables a run is its ``first`` word and the ``rest``, one or two numbers of 32 bits.
HALF = (1 << 32) - 1
# Words and keys a task gathers before it passes their counts on.
WORDS_AT_A_TIME, KEYS_AT_A_TIME = 400_000, 4_000_000
# A sketch of a set of runs has a bit for each of so many hashes; Spark builds it in pieces.
SKETCH_BITS, PIECE_BITS = 27, 15
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Stands for the end of a text, which is predicted like a word.
END = b""
# The number of a word without one.  It also leads each text, so no context reaches into the text before.
NONE = 0


def token_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text with ASCII capitals lowered, then its end."""
    words: list[bytes] = []
    for block in word_blocks(text.lower()):
        if words:
            yield words
        words = block
    yield [*words, END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over a table with one text column, the ends of texts among them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for rows in batches:
            for text in text_bytes(rows.column(0)):
                for block in token_blocks(text):
                    seen.update(block)
                if len(seen) > WORDS_AT_A_TIME:
                    yield batch()
                    seen.clear()
        yield batch()

    return map_texts(texts, count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def before(values: np.ndarray) -> np.ndarray:
    """For each place the value just before it; zero for the first."""
    return np.concatenate([np.zeros_like(values[:1]), values[:-1]])


@dataclass
class Level:
    """The commonest runs of one length: their sorted ``keys``, and what the last word of each gains
    in its context (``added``).  For the runs that are one word shorter, ``kept`` tells which are
    contexts, and ``scale`` is their log10 factor for all successors.  Place 0 is for no run."""

    keys: np.ndarray
    added: np.ndarray
    kept: np.ndarray
    scale: np.ndarray

    def places(self, keys: np.ndarray, possible: np.ndarray) -> np.ndarray:
        """Where each possible key stands, or 0."""
        found, asked = np.zeros(len(keys), np.int64), np.flatnonzero(possible)
        at = np.minimum(np.searchsorted(self.keys, keys[asked]), len(self.keys) - 1)
        found[asked] = np.where(self.keys[at] == keys[asked], at, 0)
        return found


@dataclass
class SuffixTree:
    """The part of the tree that every task holds, and tables of the rest.

    ``number`` has the commonest words, from 1 on, and ``root`` their log10 probabilities.
    ``words`` is a table of all frequent words (``id, n, best``), and ``rare_words`` one of the numbers that
    are not in ``number``.  Two tables have what the runs outside ``levels`` add to a text: ``more_runs``
    those of words in ``number``, and ``rare_runs`` those with other words."""

    number: dict[bytes, int]
    root: np.ndarray
    tokens: int
    norm: float
    words: DataFrame | None
    rare_words: DataFrame | None
    more_runs: DataFrame | None = None
    rare_runs: DataFrame | None = None
    levels: list[Level] = field(default_factory=list)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.number.get, words, repeat(NONE)), np.int32, len(words))

    def score(self, numbers: np.ndarray) -> np.ndarray:
        """Log10 probability of each word by the runs held here; for a word that is not in
        ``number``, without its part from the root."""
        words = numbers.astype(np.int64)
        found, places, keys, known = self.root[words], words, words, words > 0
        for size, level in enumerate(self.levels, 2):
            context = before(places)
            found += level.scale[context]
            keys, known = before(keys) << WORD_BITS | words, before(known) & known
            # A run of two may be a context itself, even where its first word is none.
            places = level.places(keys, known if size < len(self.levels) + 1 else known & level.kept[context])
            found += level.added[places]
        return found


def least_held(counted: DataFrame, most: int) -> int:
    """The lowest ``n`` for which fewer than ``most`` rows have as much or more; 0 if all rows are
    fewer.  Many rows share an ``n``, so few different ones are gathered."""
    sizes = counted.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    fitting = int((np.cumsum(sizes.column("count").to_numpy()) < most).sum())
    if fitting == len(sizes):
        return 0
    return sizes.column("n")[fitting - 1].as_py() if fitting else np.iinfo(np.int64).max


def number_words(counts: DataFrame) -> SuffixTree:
    """A tree without contexts from :func:`word_counts`, in which each frequent word has a number."""
    spark = counts.sparkSession
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    norm = tokens + 0.5 * (vocabulary + 1)
    frequent = cut_lineage(counts.where(F.col("n") >= LEAST_COUNT))
    least = least_held(frequent, MOST_WORDS)
    held = frequent.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    n = held.column("n").to_numpy()
    words = spark.createDataFrame(pa.table({"id": pa.array(np.arange(1, len(n) + 1)), "n": pa.array(n)}), "id bigint, n bigint")
    rare_words = None
    if least:
        rare = ordered_running_sum(frequent.where(F.col("n") < least), "word", F.lit(1), "place")
        rare_words = cut_lineage(rare.select("word", (F.col("place") + len(n)).cast("bigint").alias("id"), "n"))
        words = words.union(rare_words.select("id", "n"))
    words = cut_lineage(words.withColumn("best", F.log10((F.col("n") + 0.5) / F.lit(norm))))
    number = {word: i for i, word in enumerate(held.column("word").to_pylist(), 1)}
    return SuffixTree(number, np.append(0, np.log10((n + 0.5) / norm)), tokens, norm, words, rare_words)


def other_words(counts: DataFrame, tree: SuffixTree) -> DataFrame:
    """``word, number, n`` for the training words that are not in ``tree.number``; only frequent ones have a number."""
    infrequent = counts.where(F.col("n") < LEAST_COUNT).select("word", F.lit(None).cast("bigint").alias("number"), "n")
    return infrequent if tree.rare_words is None else infrequent.union(tree.rare_words.select("word", "id", "n"))


def number_texts(docs: DataFrame, tree: SuffixTree, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The texts as word numbers, and the words that not every task holds.

    The first table has ``id, row, numbers``: 32-bit integers, led by NONE, one for each word and one
    for the end.  The second has a row for each word not in ``tree.number``: the ``id`` and ``row`` of its
    text, how often it occurs in training (``n``) and, if that is frequent, its ``number``, its ``place``,
    and ``around``, the numbers of the two words before and the two after it."""
    shared = docs.sparkSession.sparkContext.broadcast(tree.number)
    kind = docs.schema[id_col].dataType.simpleString()

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = shared.value, TaskContext.get().partitionId() << 32
        names = ["id", "row", "numbers", "place", "word", "around"]
        for batch in filter(len, batches):
            found, starts, rare, places, size = [], [], [], [np.zeros(0, np.int64)], 0
            for text in text_bytes(batch.column(1)):
                starts.append(size)
                found.append(np.full(1, NONE, np.int32))
                size += 1
                for block in token_blocks(text):
                    found.append(np.fromiter(map(known.get, block, repeat(NONE)), np.int32, len(block)))
                    unknown = np.flatnonzero(found[-1] == NONE)
                    rare += map(block.__getitem__, unknown.tolist())
                    places.append(unknown + size)
                    size += len(block)
            count, numbers, place = len(batch), np.concatenate(found), np.concatenate(places)
            ends = pa.py_buffer((4 * np.array([*starts, size])).astype(np.int32))
            columns = [batch.column(0), pa.array(np.arange(row, row + count)), pa.Array.from_buffers(pa.binary(), count, [None, ends, pa.py_buffer(numbers)])]
            columns += [pa.nulls(count, kind) for kind in (pa.int32(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)
            owner = np.searchsorted(starts, place, "right") - 1
            padded = np.append(numbers, np.zeros(2, np.int32))
            around = np.column_stack([padded[place + i] for i in (-2, -1, 1, 2)]).astype(">i4").ravel()
            columns = [batch.column(0).take(pa.array(owner)), pa.array(row + owner), pa.nulls(len(rare), pa.binary()), pa.array(place, pa.int32())]
            ends = pa.py_buffer(np.arange(0, 16 * len(rare) + 1, 16, dtype=np.int32))
            columns += [pa.array(rare, pa.binary()), pa.Array.from_buffers(pa.binary(), len(rare), [None, ends, pa.py_buffer(around)])]
            yield pa.RecordBatch.from_arrays(columns, names)
            row += count

    schema = f"id {kind}, row bigint, numbers binary, place int, word binary, around binary"
    table = cut_lineage(map_texts(docs.select(id_col, text_col), number, schema))
    shared.destroy()
    found = table.where("word IS NOT NULL").join(other_words(counts, tree), "word", "left")
    frequent = F.col("number").isNotNull()
    others = found.select("id", "row", F.coalesce("n", F.lit(0)).alias("n"), "number", *(F.when(frequent, F.col(c)).alias(c) for c in ("place", "around")))
    return table.where("numbers IS NOT NULL").select("id", "row", "numbers"), cut_lineage(others)


def rare_word_runs(others: DataFrame) -> DataFrame:
    """``row, first, rest`` for each run of one to three frequent words in which not all are held by
    every task.  Each run is found from the first such word in it."""
    following = Window.partitionBy("row").orderBy("place")
    ahead = [(F.lead("place", i).over(following) - F.col("place"), F.lead("number", i).over(following)) for i in (1, 2)]
    numbers = [F.conv(F.hex(F.substring("around", 4 * i + 1, 4)), 16, 10).cast("bigint") for i in range(4)]
    late = others.where("number IS NOT NULL").select(
        "row", F.col("number").alias("word"), numbers[0].alias("b2"), numbers[1].alias("b1"),
        F.when(ahead[0][0] == 1, ahead[0][1]).otherwise(numbers[2]).alias("a1"),
        F.when(ahead[0][0] == 2, ahead[0][1]).when(ahead[1][0] == 2, ahead[1][1]).otherwise(numbers[3]).alias("a2"),
    )
    runs = [["word"], ["b1", "word"], ["word", "a1"], ["b2", "b1", "word"], ["b1", "word", "a1"], ["word", "a1", "a2"]]

    def run(words: list[str]) -> Column:
        first = F.lit(0).cast("bigint") if len(words) == 1 else F.col(words[0])
        rest = F.col(words[-1]) if len(words) < 3 else F.shiftleft(words[1], 32).bitwiseOR(F.col(words[2]))
        return F.when(F.least(F.lit(1), *words, F.lit(1)) > 0, F.struct(first.alias("first"), rest.alias("rest")))

    return late.select("row", F.explode(F.array_compact(F.array(*map(run, runs)))).alias("run")).select("row", "run.*")


def laid_out(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of many texts in one array, and where each text starts."""
    column = column.cast(pa.large_binary())
    _, offsets, numbers = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(numbers, np.int32, (ends[-1] - ends[0]) // 4, ends[0]), (ends[:-1] - ends[0]) // 4


def fill_in(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, id, numbers`` with the numbers ``ids`` put in at their ``places`` in each text."""
    for batch in filter(len, batches):
        numbers, starts = laid_out(batch.column(2))
        numbers, (places, ids) = numbers.copy(), batch.columns[3:]
        owners = np.repeat(starts, places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        numbers[owners + places.flatten().to_numpy()] = ids.flatten().to_numpy()
        ends = np.append(4 * starts, numbers.nbytes).astype(np.int32)
        filled = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(numbers)])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), filled], ["row", "id", "numbers"])


def windows(numbers: np.ndarray, size: int) -> list[np.ndarray]:
    """All runs of ``size`` words, as one array for each of their words."""
    return [numbers[i : max(i, len(numbers) - size + 1 + i)] for i in range(size)]


def hashes(run: list[np.ndarray]) -> np.ndarray:
    mixed = np.zeros(len(run[0]), np.uint64)
    for words in run:
        mixed = (mixed + words.astype(np.uint64)) * HASH_FACTOR
    return (mixed >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def may_hold(sketch: np.ndarray, run: list[np.ndarray]) -> np.ndarray:
    """Whether each run may be in the set: true for all that are, and for few others."""
    at = hashes(run)
    return (sketch[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def sketch_runs(runs: DataFrame) -> np.ndarray:
    """A sketch of the runs ``first, rest``, of the same size for any number of them."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rest = (column.to_numpy() for column in batch.columns)
            # Leading zeros do not change a hash, so runs of all lengths are taken as three words.
            middle = rest >> 32
            words = [np.where(middle > 0, first, 0), np.where(middle > 0, middle, first), rest & HALF]
            yield pa.RecordBatch.from_arrays([pa.array(hashes(words))], ["hash"])

    place, bit = F.shiftright("hash", PIECE_BITS), F.col("hash").bitwiseAND((1 << PIECE_BITS) - 1)
    pieces = runs.select("first", "rest").mapInArrow(hashed, "hash bigint").groupBy(place.alias("piece")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    sketch = np.zeros((1 << SKETCH_BITS - PIECE_BITS, 1 << PIECE_BITS - 3), np.uint8)
    for piece in pieces.toArrow().to_pylist():
        sketch[piece["piece"]] = np.frombuffer(piece["bits"], np.uint8)
    return sketch.ravel()


def table_columns(run: list[np.ndarray]) -> list[pa.Array]:
    """``first, rest`` of runs of one to three words."""
    run = [np.zeros(len(run[0]), np.int64)] * (len(run) == 1) + [words.astype(np.int64) for words in run]
    return [pa.array(run[0]), pa.array(run[1] if len(run) == 2 else run[1] << 32 | run[2])]


def run_counts(texts: DataFrame, size: int, shorter: np.ndarray | None) -> DataFrame:
    """``first, rest, n`` for the runs of two or three held words in numbered texts.  Of three words,
    only those that may be frequent, by a sketch of the frequent runs of two."""
    shared = texts.sparkSession.sparkContext.broadcast(shorter)
    names = ["first", "rest"] if size == 3 else ["pair"]

    def rows(run: list[np.ndarray], n: np.ndarray) -> pa.RecordBatch:
        columns = table_columns(run) if size == 3 else [pa.array(run[0] << 32 | run[1])]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*names, "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, gathered = [np.zeros(0, np.int64)], 0

        def batch() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            return rows([keys >> WORD_BITS * i & LARGEST for i in reversed(range(size))], n)

        for texts in filter(len, batches):
            numbers, _ = laid_out(texts.column(0))
            possible = (numbers[:-1] > 0) & (numbers[1:] > 0)
            if size == 3:
                possible &= may_hold(shared.value, windows(numbers, 2))
                possible = possible[:-1] & possible[1:]
            run = [words[possible].astype(np.int64) for words in windows(numbers, size)]
            keys = run[0]
            for words in run[1:]:
                keys = keys << WORD_BITS | words
            found.append(keys)
            gathered += len(keys)
            if gathered > KEYS_AT_A_TIME:
                yield batch()
                found, gathered = found[:1], 0
        yield batch()

    schema = ", ".join(f"{name} bigint" for name in [*names, "n"])
    counted = map_texts(texts.select("numbers"), count, schema).groupBy(*names).agg(F.sum("n").alias("n"))
    return counted if size == 3 else counted.select(F.shiftright("pair", 32).alias("first"), F.col("pair").bitwiseAND(HALF).alias("rest"), "n")


def learn_contexts(texts: DataFrame, others: DataFrame, tree: SuffixTree) -> SuffixTree:
    """``tree`` with contexts of one and two words, learned from the tables of :func:`number_texts`."""
    rare = None if tree.rare_words is None else cut_lineage(
        rare_word_runs(others).groupBy("first", "rest").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)
    )
    shorter, sketch, parts = tree.words, None, []
    together = Window.partitionBy("context")
    n, total, prob, best, scale = map(F.col, ("n", "total", "prob", "shorter", "scale"))
    for size in (2, 3):
        context = F.shiftleft("first", 32).bitwiseOR(F.shiftright("rest", 32)) if size == 3 else F.col("first")
        frequent = run_counts(texts, size, sketch).where(n >= LEAST_COUNT)
        if rare is not None:
            frequent = frequent.union(rare.where(f"rest > {HALF}" if size == 3 else f"first > 0 AND rest <= {HALF}"))
        frequent = frequent.withColumn("context", context)
        totals = shorter.select(F.col("id").alias("context"), n.alias("total"))
        runs = frequent.join(shorter.select(F.col("id").alias("rest"), F.col("best").alias("shorter")), "rest").join(totals, "context")
        # Sums over the successors of a context, which the join has brought together.
        runs = runs.withColumn("prob", F.log10((n - DISCOUNT) / total))
        left, left_shorter = (F.greatest(F.lit(1e-9), 1 - F.sum(F.pow(F.lit(10.0), p)).over(together)) for p in (prob, best))
        gain, followed, successors = (F.sum(x).over(together) for x in (n * (prob - best), n, F.lit(1)))
        runs = runs.select("*", F.log10(left / left_shorter).alias("scale"), gain.alias("gain"), followed.alias("followed"), successors.alias("size"))
        saved = (F.col("gain") + (total - F.col("followed")) * scale) * float(np.log2(10))
        kept = F.when(saved >= BITS_TO_KEEP * (1 + F.col("size")), scale)
        known = cut_lineage(runs.select("first", "rest", "context", "n", "total", "prob", "shorter", kept.alias("scale")))
        followed_runs = known.where(scale.isNotNull())
        parts.append(followed_runs.select("first", "rest", "n", (prob - best - scale).alias("added"), F.lit(None).cast("double").alias("scale")))
        contexts = followed_runs.groupBy("context").agg(F.max("total").alias("total"), F.max("scale").alias("scale"))
        parts.append(contexts.select(F.shiftright("context", 32), F.col("context").bitwiseAND(HALF), "total", F.lit(None).cast("double"), "scale"))
        if size == 2:
            shorter = known.select(
                "first", "rest", F.shiftleft("first", 32).bitwiseOR(F.col("rest")).alias("id"), "n", F.when(scale.isNull(), best).otherwise(prob).alias("best")
            )
            sketch = sketch_runs(shorter)
    table = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    return hold_commonest(tree, cut_lineage(table.groupBy("first", "rest").agg(F.max("n").alias("n"), F.max("added").alias("added"), F.max("scale").alias("scale"))))


def hold_commonest(tree: SuffixTree, runs: DataFrame) -> SuffixTree:
    """``tree`` with the commonest ``runs`` of held words in its levels, and tables of the others.  No run
    is commoner than its parts, so one that is held has all its parts held, too."""
    of_held = F.greatest("first", F.shiftright("rest", 32), F.col("rest").bitwiseAND(HALF)) < len(tree.root)
    common = runs.where(of_held)
    lengths = "first = 0", f"first > 0 AND rest <= {HALF}", f"rest > {HALF}"
    least = max(least_held(common.where(length), MOST_RUNS) for length in lengths[1:])
    first, middle, last = F.col("first"), F.shiftright("rest", 32), F.col("rest").bitwiseAND(HALF)
    keys = last, F.shiftleft(first, WORD_BITS).bitwiseOR(last), F.shiftleft(first, 2 * WORD_BITS).bitwiseOR(F.shiftleft(middle, WORD_BITS)).bitwiseOR(last)

    def held(size: int, value: str) -> list[np.ndarray]:
        """The keys of the held runs of ``size`` words that have the value, and their values."""
        found = common.where(lengths[size - 1]).where((F.col("n") >= least) & F.col(value).isNotNull())
        return [column.to_numpy() for column in found.select(keys[size - 1], value).toArrow().columns]

    shorter_kept, shorter_scale = np.zeros(len(tree.root), bool), np.zeros(len(tree.root))
    words, scale = held(1, "scale")
    shorter_kept[words], shorter_scale[words] = True, scale
    levels = []
    for size in (2, 3):
        (runs_added, added), (contexts, scale) = held(size, "added"), held(size, "scale")
        level = Level(np.union1d(np.append(0, runs_added), contexts), np.zeros(0), shorter_kept, shorter_scale)
        level.added, shorter_scale = np.zeros(len(level.keys)), np.zeros(len(level.keys))
        shorter_kept = np.zeros(len(level.keys), bool)
        level.added[np.searchsorted(level.keys, runs_added)] = added
        at = np.searchsorted(level.keys, contexts)
        shorter_kept[at], shorter_scale[at] = True, scale
        levels.append(level)
    score = F.coalesce("added", F.lit(0.0)) + F.coalesce("scale", F.lit(0.0))
    more, rare = (part.select("first", "rest", score.alias("score")) for part in (common.where(F.col("n") < least), runs.where(~of_held)))
    return replace(tree, levels=levels, more_runs=more if least else None, rare_runs=None if tree.rare_words is None else rare)


def learn_tree(texts: DataFrame, counts: DataFrame) -> SuffixTree:
    """The suffix tree of a table with one text column, given its :func:`word_counts`."""
    tree = number_words(counts)
    return learn_contexts(*number_texts(texts.select(F.lit(0).alias("id"), F.col(texts.columns[0]).alias("text")), tree, counts, "id"), tree)


def more_run_scores(texts: DataFrame, more_runs: DataFrame) -> DataFrame:
    """``row, score`` for each of the tree's ``more_runs`` in numbered texts."""
    shared = texts.sparkSession.sparkContext.broadcast(sketch_runs(more_runs))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            numbers, starts = laid_out(batch.column(1))
            rows = np.repeat(batch.column(0).to_numpy(), np.diff(starts, append=len(numbers)))
            for size in (1, 2, 3):
                run = windows(numbers, size)
                found = np.flatnonzero((np.minimum.reduce(run) > 0) & may_hold(shared.value, run))
                yield pa.RecordBatch.from_arrays([pa.array(rows[found]), *table_columns([words[found] for words in run])], ["row", "first", "rest"])

    runs = map_texts(texts.select("row", "numbers"), find, "row bigint, first bigint, rest bigint")
    return runs.join(more_runs, ["first", "rest"]).select("row", "score")


def score_texts(docs: DataFrame, tree: SuffixTree, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_known`` (seen in training), and the log10
    probability of the whole text by single words (``base_score``) and by the tree (``score``).

    A null text is empty and has one token, its end.  Repeated rows are scored each; other
    columns are not read.
    """
    return score_numbered(*number_texts(docs, tree, counts, id_col, text_col), tree).withColumnRenamed("id", id_col)


def score_numbered(texts: DataFrame, others: DataFrame, tree: SuffixTree) -> DataFrame:
    """:func:`score_texts` for the two tables of :func:`number_texts`."""
    held = replace(tree, number={}, words=None, rare_words=None, more_runs=None, rare_runs=None)
    shared = texts.sparkSession.sparkContext.broadcast(held)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value
        for batch in filter(len, batches):
            numbers, starts = laid_out(batch.column(2))
            columns = [np.diff(starts, append=len(numbers)) - 1, np.add.reduceat(tree.root[numbers], starts), np.add.reduceat(tree.score(numbers), starts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns)], ["id", "row", "n_tokens", "base_score", "score"])

    scored = map_texts(texts, score, f"id {texts.schema['id'].dataType.simpleString()}, row bigint, n_tokens bigint, base_score double, score double")
    by_word = F.log10((F.col("n") + 0.5) / F.lit(tree.norm))
    more = others.select("row", by_word.alias("_base"), F.lit(0.0).alias("_runs"), (F.col("n") == 0).cast("int").alias("_new"))
    runs = [] if tree.more_runs is None else [more_run_scores(texts, tree.more_runs)]
    if tree.rare_runs is not None:
        runs.append(rare_word_runs(others).join(tree.rare_runs, ["first", "rest"]))
    for part in runs:
        more = more.union(part.select("row", F.lit(0.0), "score", F.lit(0)))
    sums = more.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("_base", "_runs", "_new")))
    base, best, new = (F.coalesce(c, F.lit(0)) for c in ("_base", "_runs", "_new"))
    return scored.join(sums, "row", "left").select(
        "id", "n_tokens", (F.col("n_tokens") - new).alias("n_known"), (F.col("base_score") + base).alias("base_score"),
        (F.col("score") + base + best).alias("score"),
    )


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, set aside to measure the model."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 1


def documents_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a suffix tree learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    with shuffles_removed(spark):
        counts = cut_lineage(word_counts(docs.where(~held_out()).select("text")))
        tree = number_words(counts)
        texts, others = number_texts(docs, tree, counts)
        tree = learn_contexts(texts.where(~held_out("id")), others.where(~held_out("id")), replace(tree, number={}))
    return score_numbered(texts, others, tree).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
