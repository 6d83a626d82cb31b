"""Repairing conversations whose turns are missing, repeated, cut off or in the wrong role.

A repaired conversation may open with a system turn; then user and assistant take turns, and the
assistant ends it.  Every turn is kept, given another role or deleted, and empty turns can be
inserted.  Each edit has a cost, and the cheapest edits win.

For this choice only the role and the fault of a turn matter, so a conversation is a short string
of symbols.  Between the four places of the pattern where a string can begin and end, a symbol
is a matrix of least costs, each with its *audit*: the initials of the edits made.  Matrices of
neighbours multiply to that of both (costs add up, the least counts), in any grouping.  Many
conversations have strings in common, so Re-Pair first replaces frequent pairs of symbols by a
rule, again and again.  Each rule's matrix is then computed once, for all conversations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.texts import map_texts, text_bytes
from tallyframe.operators.joins import join_dimension
from tallyframe.operators.lineage import cut_lineage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# What keeping a cut-off turn adds, in its own role or another.
CUT_OFF_COST = 1
# Places in the pattern: before all turns, after the system turn, after a user's, an assistant's.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
PLACES = range(4)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The place after a user or assistant turn that is written at each place.
NEXT = {BEGIN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Symbols: turns to delete, then initials s, u, a and others, sound or cut off.
DELETED, SYMBOLS = "-", "-suaoSUAO"
# Turns whose symbols a task gathers before it looks for pairs, and the least uses of a rule.
TURNS_AT_A_TIME, LEAST_USES = 200_000, 16
LEGAL_NEIGHBOURS = ("su", "ua", "au")
SPACES, SENTENCE_ENDS = " \t\n\x0b\x0c\r", ".!?"
OPENING_CHARS = 64

# An audit is a text or a pair of audits, so that long ones share their parts.
Audit = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Audit]]


def written(audit: Audit) -> str:
    parts, left = [], [audit]
    while left:
        part = left.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            left += reversed(part)
    return "".join(parts)


def cheaper(a: tuple[int, Audit], b: tuple[int, Audit]) -> tuple[int, Audit]:
    """The cheaper of two, or the one whose audit sorts first.  Audits of equal cost between the
    same places never begin with each other, so what follows them can't change their order."""
    if a[0] != b[0]:
        return min(a, b, key=lambda x: x[0])
    return a if a[1] is b[1] or written(a[1]) <= written(b[1]) else b


def times(left: Matrix, right: Matrix) -> Matrix:
    """The matrix of two neighbours."""
    product: Matrix = {}
    for (start, middle), (cost, audit) in left.items():
        for end in PLACES:
            if (middle, end) in right:
                more, rest = right[middle, end]
                found = cost + more, (audit, rest) if audit and rest else audit or rest
                product[start, end] = cheaper(product[start, end], found) if (start, end) in product else found
    return product


def inserted() -> Matrix:
    """Any number of inserted turns, of which more than three are never cheapest."""
    one = {(place, place): (0, "") for place in PLACES} | {(place, after): (COST[INSERT], INSERT) for place, after in NEXT.items()}
    return reduce(times, [one] * 3)


@cache
def turn_matrix(symbol: str) -> Matrix:
    """Insertions, then the edit of one turn."""
    edits: Matrix = {(place, place): (COST[DELETE], DELETE) for place in PLACES}
    if symbol != DELETED:
        extra = CUT_OFF_COST if symbol.isupper() else 0
        role = INITIALS.get(symbol.lower())
        edits |= {(place, after): (COST[REROLE] + extra, REROLE) for place, after in NEXT.items()}
        kept = [(place, after) for place, after in [*NEXT.items(), (BEGIN, SYSTEM)] if after == role]
        edits |= {step: (COST[KEEP] + extra, KEEP) for step in kept}
    return times(inserted(), edits)


def paired(strings: list[str]) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """The strings with frequent pairs of neighbours replaced by rules, most frequent first, and
    the rules' pairs.  Symbol numbers follow ``SYMBOLS``, then rule numbers."""
    text = np.array([-1 if c == "\n" else SYMBOLS.index(c) for c in "\n".join(strings)], np.int64)
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        size = len(SYMBOLS) + len(rules)
        pairs = np.where((text[:-1] >= 0) & (text[1:] >= 0), text[:-1] * size + text[1:], -1)
        counts = np.bincount(pairs[pairs >= 0], minlength=1)
        best = int(counts.argmax())
        if counts[best] < LEAST_USES:
            break
        at = np.flatnonzero(pairs == best)
        if best // size == best % size:  # In a run of equal symbols only every other pair is free.
            run = np.cumsum(np.diff(at, prepend=-2) > 1) - 1
            first = at[np.flatnonzero(np.diff(run, prepend=-1))]
            at = at[(at - first[run]) % 2 == 0]
        text[at] = size
        text = np.delete(text, at + 1)
        rules.append((best // size, best % size))
    return np.split(text, np.flatnonzero(text == -1)), rules


def cheapest_edits(strings: list[str]) -> list[tuple[int, str]]:
    """The least cost of repairing each string of symbols, and its audit."""
    different = sorted(set(strings))
    if not different:
        return []
    shortened, rules = paired(different)
    matrices = [turn_matrix(symbol) for symbol in SYMBOLS]
    for a, b in rules:
        matrices.append(times(matrices[a], matrices[b]))
    found = {}
    for string, symbols in zip(different, shortened):
        parts = [matrices[s] for s in symbols if s >= 0] or [{(BEGIN, BEGIN): (0, "")}]
        while len(parts) > 1:  # In pairs, so that audits grow in few steps.
            parts = [times(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        ends = times(parts[0], inserted())
        cost, audit = reduce(cheaper, [ends[BEGIN, end] for end in (BEGIN, ASSISTANT) if (BEGIN, end) in ends])
        found[string] = cost, written(audit)
    return [found[s] for s in strings]


class Editor:
    """Carries out the audit of one conversation, turn by turn."""

    def __init__(self, audit: str):
        self.edits, self.place = iter(audit), BEGIN

    def write(self, role: str = "", text: bytes = b"") -> Iterator[tuple[str, str, bytes]]:
        """``edit, role, text`` of the insertions before the next turn, then of that turn unless
        it is deleted; after the last turn, of the insertions at the end."""
        for edit in self.edits:
            if edit == DELETE:
                return
            self.place = INITIALS[role[0]] if edit == KEEP else NEXT[self.place]
            if edit == INSERT:
                yield edit, ROLES[self.place], b""
                continue
            yield edit, role if edit == KEEP else ROLES[self.place], text
            return


def prepared(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """``conv, turn, role, text`` without nulls but for turns; the text's ``opening``, which
    orders turns with the same number; and a ``key`` that is equal for equal texts."""
    text = F.coalesce(text_col, F.lit(""))
    named = turns.select(F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).cast("bigint").alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), text.alias("text"))
    return named.withColumns({"opening": F.left("text", F.lit(OPENING_CHARS)), "key": F.unhex(F.md5("text"))})


def in_order(turns: DataFrame, *first: str) -> DataFrame:
    """All turns of a conversation in one partition, by number; ties by role, then text."""
    return turns.repartition("conv").sortWithinPartitions("conv", *first, F.asc_nulls_first("turn"), "role", "opening", "key")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = pa.schema({"conv": pa.int64()} | dict.fromkeys(COUNTS, pa.int64()) | {"audit": pa.string()})
REPORT_COLUMNS = f"conv bigint, {' bigint, '.join(COUNTS)} bigint, audit string"


class Examination:
    """What is known of one conversation after its turns so far."""

    def __init__(self, conv: int):
        self.row = dict.fromkeys(REPORT.names, 0) | {"conv": conv}
        self.symbols: list[str] = []
        self.last: tuple = ()
        self.turns: tuple = ()  # the first and the last number, and how many different ones

    def add(self, turn: int | None, role: str, key: bytes, blank: bool, cut_off: bool, later: bool) -> None:
        """``later`` tells that a turn of a smaller number has the same role and text; equal
        turns of one number are neighbours."""
        initial = role[:1]
        fault = "blank" if blank else "duplicate" if later or self.last == (turn, role, key) else "truncated" if cut_off else None
        if fault:
            self.row[fault] += 1
        symbol = initial if initial in INITIALS else "o"
        self.symbols.append(symbol if fault is None else symbol.upper() if fault == "truncated" else DELETED)
        if self.last:
            self.row["illegal"] += self.last[1][:1] + initial not in LEGAL_NEIGHBOURS
        if turn is not None and (not self.turns or turn != self.turns[1]):
            first, _, different = self.turns or (turn, turn, 0)
            self.turns = first, turn, different + 1
            self.row["gaps"] = turn - first - different
        self.last = turn, role, key


def examined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``REPORT`` for every conversation, from its turns in order."""
    found: list[Examination] = []
    size = 0

    def reported(ready: list[Examination]) -> pa.RecordBatch:
        edits = cheapest_edits(["".join(x.symbols) for x in ready])
        return pa.RecordBatch.from_pylist([x.row | {"cost": cost, "audit": audit} for x, (cost, audit) in zip(ready, edits)], REPORT)

    for batch in batches:
        for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if not found or found[-1].row["conv"] != conv:
                if size > TURNS_AT_A_TIME:
                    yield reported(found)
                    found, size = [], 0
                found.append(Examination(conv))
            found[-1].add(*turn)
            size += 1
    yield reported(found)


def examine(turns: DataFrame) -> DataFrame:
    """``REPORT`` for every conversation of :func:`prepared` turns.

    Only a few facts on each text move, so a task holds some bytes for each turn.
    """
    number = F.struct(F.col("turn").isNotNull(), "turn")  # sorts nulls first
    same = ["conv", "role", "key"]
    repeated = turns.groupBy(*same).agg(F.min(number).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    facts = turns.withColumn("end", end).drop("text")
    marked = join_dimension(facts, cut_lineage(repeated), same, "left")
    ordered = in_order(marked.withColumn("later", F.coalesce(number > F.col("first"), F.lit(False))))
    blank, cut_off = (F.col("end") == "").alias("blank"), (~F.col("end").isin(*SENTENCE_ENDS)).alias("cut_off")
    return map_texts(ordered.select("conv", "turn", "role", "key", blank, cut_off, "later"), examined, REPORT_COLUMNS)


def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """For each batch of turns in order, led by their conversation's report: that report alone,
    or ``None`` and the ``edit, role, text`` of a turn in the repaired conversation."""
    editor = Editor("")
    for batch in batches:
        reports = batch.select(REPORT.names).to_pylist()
        found: list[tuple] = []
        for report, role, text in zip(reports, batch.column("role").to_pylist(), text_bytes(batch.column("text"))):
            if report["audit"] is None:
                found += [(None, *turn) for turn in editor.write(role, text)]
                continue
            found += [(None, *turn) for turn in editor.write()]
            found.append((report,))
            editor = Editor(report["audit"])
        yield found
    yield [(None, *turn) for turn in editor.write()]


def with_reports(turns: DataFrame) -> DataFrame:
    """Prepared turns in order, each conversation led by a row with its report."""
    reports = cut_lineage(examine(turns))
    led = reports.withColumn("is_turn", F.lit(False)).unionByName(turns.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    return in_order(led, "is_turn").select(*REPORT.names, "role", "text")


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The repaired conversations: ``conv_col, place, edit, role, text``, with ``place`` from 0.

    Turns are taken by number, nulls first, and those with equal numbers by role, then text.
    Blank turns and those that repeat an earlier one's role and text go.  ``edit`` is ``K`` for
    a turn kept as it was, ``R`` for one in a new role and ``I`` for an inserted empty one.
    Null roles and texts are empty; ids and numbers are whole; other columns are not read.  A
    conversation of which nothing stays has no row.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, place = None, 0
        for found in edited(batches):
            rows = []
            for report, *turn in found:
                if report is not None:
                    conv, place = report["conv"], 0
                    continue
                rows.append((conv, place, *turn))
                place += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].view(pa.string())], names)

    names, types = [conv_col, "place", "edit", "role", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    ordered = with_reports(prepared(turns, conv_col, turn_col, role_col, text_col))
    return map_texts(ordered, write, f"`{conv_col}` bigint, place bigint, edit string, role string, text string")


def conversation_reports(
    turns: DataFrame, every_id: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Per conversation in ``every_id``, a table of distinct ids: the missing turn numbers
    (``gaps``); its ``blank``, ``duplicate`` and ``truncated`` turns; neighbours whose roles
    can't follow each other (``illegal``); the ``cost`` and ``audit`` of the cheapest repair; and
    ``repaired_sha256``, a digest of the repaired turns as lines of ``role:text``.

    See :func:`repair_conversations`.  A conversation without turns needs no repair.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, lines = None, sha256(), 0
        for found in edited(batches):
            rows = []
            for report, *turn in found:
                if report is not None:
                    rows += [current | {"repaired_sha256": digest.hexdigest()}] if current else []
                    current, digest, lines = report, sha256(), 0
                    continue
                digest.update(b"\n" * (lines > 0) + turn[1].encode() + b":" + turn[2])
                lines += 1
            yield pa.RecordBatch.from_pylist(rows, schema)
        yield pa.RecordBatch.from_pylist([current | {"repaired_sha256": digest.hexdigest()}] if current else [], schema)

    schema = REPORT.append(pa.field("repaired_sha256", pa.string()))
    ordered = with_reports(prepared(turns, conv_col, turn_col, role_col, text_col))
    reported = map_texts(ordered, digest, f"{REPORT_COLUMNS}, repaired_sha256 string")
    found = every_id.select(F.col(conv_col).cast("bigint").alias("conv")).join(reported, "conv", "left")
    empty = {"audit": "", "repaired_sha256": sha256().hexdigest()} | dict.fromkeys(COUNTS, 0)
    return found.fillna(empty).withColumnRenamed("conv", conv_col)
