"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long, learned from a sample of
labelled texts.  A byte is coded from the longest context that has seen it; each shorter context
costs an escape.  ASCII capitals count as small letters.  A text's language is the one whose
frozen tree codes its bytes in fewest bits.

A tree stores only what its language has seen, so it stays small however many languages there
are.  Texts share most of their runs of four bytes, so many texts are scored at once: each
different run is looked up once in each tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.texts import map_texts, text_bytes
from tallyframe.operators.lineage import cut_lineage
from tallyframe.sources.tables import read_table

UNDETERMINED = "und"
ORDER = 3
# The labelled sample: about this many rows of each language, with their whole texts.
SAMPLE_ROWS = 400
# A context is kept when the language's sample shows it this often, and a run of bytes when it
# makes up this share of the sample, which bounds a tree to a million runs of each length.
LEAST_COUNT, LEAST_SHARE = 8, 1e-6
SLICE_BYTES = 1 << 18
# Runs a task gathers before it passes their counts on.
RUNS_AT_A_TIME = 2_000_000
# Stands before the first byte of every text.
LEAD = b"\n" * ORDER


def byte_runs(text: bytes) -> Iterator[np.ndarray]:
    """For each byte of a text the number that it and the ``ORDER`` bytes before it form."""
    text = LEAD + text.lower()
    for start in range(0, len(text) - ORDER, SLICE_BYTES):
        part = np.frombuffer(text[start : start + SLICE_BYTES + ORDER], np.uint8).astype(np.uint32)
        yield sum(part[i : len(part) - ORDER + i] << np.uint32(8 * (ORDER - i)) for i in range(ORDER + 1))


def found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted table has, and where those stand in it."""
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    there = table[at] == keys
    return there, at[there]


class ContextTree:
    """Frozen byte statistics of one language."""

    def __init__(self, orders: np.ndarray, runs: np.ndarray, counts: np.ndarray):
        """``runs`` of order + 1 bytes each and their ``counts``, sorted by order and run."""
        self.levels = []
        for order in range(ORDER + 1):
            here = orders == order
            run, count = runs[here].astype(np.uint32), counts[here]
            context, first, distinct = np.unique(run >> 8, return_index=True, return_counts=True)
            if not len(run):
                break
            total = np.add.reduceat(count, first) + distinct
            bits = -np.log2(count / np.repeat(total, distinct))
            self.levels.append((context, -np.log2(distinct / total).astype(np.float32), run, bits.astype(np.float32)))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """What the last byte of each run costs after the bytes before it."""
        cost = np.full(len(runs), 8.0)
        for order, (contexts, escapes, known, bits) in enumerate(self.levels):
            run = runs & np.uint32((1 << 8 * (order + 1)) - 1)
            there, at = found(contexts, run >> np.uint32(8))
            cost[there] += escapes[at]
            there, at = found(known, run)
            cost[there] = bits[at]
        return cost


class ContextTrees(dict):
    """A :class:`ContextTree` for each language."""

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language's tree takes for each whole text."""
        total = np.zeros((len(texts), len(self)))
        waiting: list[tuple[int, np.ndarray]] = []
        size = 0

        def add_up() -> None:
            runs, place = np.unique(np.concatenate([r for _, r in waiting]), return_inverse=True)
            starts = np.cumsum([0, *(len(r) for _, r in waiting[:-1])])
            for language, tree in enumerate(self.values()):
                np.add.at(total[:, language], [text for text, _ in waiting], np.add.reduceat(tree.bits(runs)[place], starts))

        for number, text in enumerate(texts):
            for runs in byte_runs(text):
                waiting.append((number, runs))
                size += len(runs)
                if size > SLICE_BYTES:
                    add_up()
                    waiting, size = [], 0
        if waiting:
            add_up()
        return total

    def identify(self, texts: list[bytes], letters: list[bool]) -> list[tuple[str, float]]:
        """For each text the language of the shortest code, and its share of the probability of
        the text when all languages are equally likely beforehand.  A text without a letter has
        no language."""
        if not self:
            return [(UNDETERMINED, 0.0)] * len(texts)
        lengths = self.code_lengths([text if letter else b"" for text, letter in zip(texts, letters)])
        best = lengths.argmin(axis=1)
        shares = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
        names = list(self)
        return [(names[i], float(s)) if letter else (UNDETERMINED, 0.0) for i, s, letter in zip(best, shares, letters)]


def count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, run, n`` over batches of languages and texts."""
    seen: dict[str, list[np.ndarray]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, runs in seen.items():
            run, n = np.unique(np.concatenate(runs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(run), pa.string()), pa.array(run.astype(np.int64)), pa.array(n)], ["lang", "run", "n"])
        seen.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            for runs in byte_runs(text):
                seen.setdefault(lang, []).append(runs)
                size += len(runs)
                if size > RUNS_AT_A_TIME:
                    yield from counted()
                    size = 0
    yield from counted()


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Context trees from about ``SAMPLE_ROWS`` rows of each language, chosen by a hash of the id.

    Rows without text or label are left out.  Texts are counted whole, where they are read, and
    only the runs that the trees keep reach Spark's driver.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    rows = usable.groupBy(lang_col).count()
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) * F.col("count") < SAMPLE_ROWS * 1_000_000
    picked = usable.join(F.broadcast(rows), lang_col).where(draw).select(F.col(lang_col).alias("lang"), text_col)
    runs = cut_lineage(map_texts(picked, count_runs, "lang string, run bigint, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n")))
    sizes = runs.groupBy("lang").agg(F.sum("n").alias("size"))
    order = F.explode(F.sequence(F.lit(0), F.lit(ORDER)))
    shorter = runs.select("lang", order.alias("order"), "run", "n").withColumn("run", F.expr("run & (shiftleft(1L, 8 * (order + 1)) - 1)"))
    counted = shorter.groupBy("lang", "order", "run").agg(F.sum("n").alias("n"))
    in_context = Window.partitionBy("lang", "order", F.shiftright("run", 8))  # 256 runs at most
    kept = counted.withColumn("total", F.sum("n").over(in_context)).where(F.col("total") >= LEAST_COUNT)
    frequent = kept.join(F.broadcast(sizes), "lang").where(F.col("n") >= LEAST_SHARE * F.col("size"))
    table = frequent.select("lang", "order", "run", "n").toArrow().sort_by([(c, "ascending") for c in ("lang", "order", "run")])
    langs, first = np.unique(table.column("lang").to_numpy(), return_index=True)
    columns = [table.column(c).to_numpy() for c in ("order", "run", "n")]
    parts = [np.split(column, first[1:]) for column in columns]
    return ContextTrees({str(lang): ContextTree(*part) for lang, *part in zip(langs, *parts)})


def has_letter(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred`` and ``score`` (0 to 1), from the whole text.

    A null text, one without any letter, and every text when nothing was learned are
    ``UNDETERMINED`` with score 0.  Repeated rows are judged each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = shared.value.identify(list(text_bytes(batch.column(1))), batch.column(2).to_pylist())
            langs, scores = pa.array([j[0] for j in judged], pa.string()), pa.array([j[1] for j in judged], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), langs, scores], names)

    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "lang_pred", "score"]
    return map_texts(
        docs.select(id_col, text_col, has_letter(text_col).alias("letters")), identify, f"`{id_col}` {kind}, lang_pred string, score double"
    )


def drop_unidentified(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """``docs``, all columns, without the rows whose text is ``UNDETERMINED``: null texts, those
    without any letter, and all when nothing was learned.  Repeated rows are judged each."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, letters = list(text_bytes(batch.column(place))), batch.column(batch.num_columns - 1).to_pylist()
            known = [lang != UNDETERMINED for lang, _ in shared.value.identify(texts, letters)]
            yield batch.select(range(batch.num_columns - 1)).filter(pa.array(known, pa.bool_()))

    place = docs.columns.index(text_col)
    return map_texts(docs.select("*", has_letter(text_col)), keep, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, set aside to measure the model."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def documents_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    predicted = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
