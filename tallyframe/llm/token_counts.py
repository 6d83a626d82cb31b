"""Counting a byte-pair tokenizer's tokens with a finite-state transducer compiled from its file.

Byte-pair encoding looks global, but where a prefix of a word ends in a given token, only the
last few characters decide how the next character changes the encoding.  A state therefore
holds that tail and, for each position in it, the token that ends there; a transition carries
the change in the number of tokens.  States are built when a text first needs them.

Two neighbouring tokens stand in an encoding exactly when no merge across their border would
have come before the merges that built them, which :meth:`CountingTransducer.apart` tests.

Long texts are cut into chunks.  Since white space always returns the transducer to its start,
a chunk acts on any state alike between its first and last white space, and only the open ends
depend on the neighbours.  Such chunk maps compose associatively, in pairs.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallyframe.llm.texts import map_texts, text_bytes
from tallyframe.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_TOKENS = 2048
CHUNK_BYTES = 1 << 18
# When so many states or word counts are held, they are dropped and built anew.
MAX_STATES = 400_000
MAX_WORDS = 500_000
MAX_WORD_BYTES = 64
# Bits for a token's number and for a character; the latter also hold a change in tokens, which
# is stored above NO_CHANGE because it can be negative.
TOKEN_BITS, CHAR_BITS, NO_CHANGE = 20, 21, 1 << 15
LAST_TOKEN, LAST_CHAR = (1 << TOKEN_BITS) - 1, (1 << CHAR_BITS) - 1
# ASCII punctuation but for the apostrophe, which may start a contraction.
PUNCTUATION = r"[!-&(-/:-@\[-`{-~]"
# Letters below this one never join with each other into other letters.
LETTERS_UNTIL = 0x250
# First bytes of the combining marks that can join an ASCII letter (U+0300 to U+036F).
COMBINING = re.compile(rb"[\xcc\xcd]")


class CountingTransducer(dict):
    """Tokens per white-space separated word, by the word's UTF-8 bytes.

    Tokens and states are numbers, and a state is spelled as one string: its ``tail`` text; for
    each border in the tail the token that ends there; and the tokens up to there, less those of
    the whole.  Every worker holds a transducer, so this keeps its many states small."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain byte-pair tokenizers can be compiled")
        self.number = {token: i for i, token in enumerate(model["vocab"], 1)}  # 0 is no token
        self.sorted = sorted(self.number)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        # The rank of each merge by its pair, and for each token the merge that makes it.
        self.rank = {self.number[a] << TOKEN_BITS | self.number[b]: i for i, (a, b) in enumerate(merges)}
        self.made_by = array("q", [-1]) * (len(self.number) + 1)
        for (a, b), pair in zip(merges, self.rank):
            self.made_by[self.number[a + b]] = pair
        self.word_end = model.get("end_of_word_suffix") or ""
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.lowered_special = re.compile(b"|".join(re.escape(s.encode().lower()) for s in special) or rb"(?!)")
        # The library normalises and splits texts, for which it needs no vocabulary.
        library = Tokenizer.from_str(json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": [], "post_processor": None}))
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        # Whether capitals can be lowered first, and words cut from the punctuation after them.
        self.lowers = self.normalize("A") == "a"
        cuts = self.normalize("ab,") == "ab," and [p for p, _ in self.split("ab,;")] == ["ab", ",;"]
        # How the tokenizer spells each letter, where it takes letters one by one.
        self.spelling = self.spelled_letters() if cuts else {}
        letters = "".join(map(chr, self.spelling))
        self.lettered = re.compile(f"([{letters}]+)({PUNCTUATION}*)" if letters else r"(?!)")
        self.usable: dict[int, bool] = {}
        self.restart()

    def spelled_letters(self) -> dict[int, str]:
        """The spelling of each Latin letter; none if letters change each other."""
        spelling = {}
        for letter in filter(str.isalpha, map(chr, range(LETTERS_UNTIL))):
            pieces = self.split(self.normalize(letter))
            if len(pieces) == 1 and len(self.normalize(letter)) == 1:
                spelling[ord(letter)] = pieces[0][0]
        together = self.split(self.normalize("".join(map(chr, spelling))))
        return spelling if [p for p, _ in together] == ["".join(spelling.values())] else {}

    def restart(self) -> None:
        self.borders: dict[int, bool] = {}
        self.endings: dict[str, dict[str, str]] = {"": {}, self.word_end: {}}
        self.cuts: dict[str, int] = {}
        self.spelled = [chr(0) + chr(NO_CHANGE)]
        self.states = {self.spelled[0]: 0}
        # By state and next character: the state after it and the change in tokens; and the
        # change if the word ends there.
        self.steps: dict[int, int] = {}
        self.ends: dict[int, int] = {}

    def apart(self, left: int, right: int, before: float = math.inf) -> bool:
        """Whether no merge across the border of two tokens comes before both are complete."""
        a, a_until = left, before
        while True:
            b, b_until = right, before
            while True:
                rank = self.rank.get(a << TOKEN_BITS | b, math.inf)
                if rank < a_until and rank <= b_until and rank < before:
                    return False
                made_by = self.made_by[b]
                if made_by < 0:
                    break
                b_until, b = self.rank[made_by], made_by >> TOKEN_BITS
            made_by = self.made_by[a]
            if made_by < 0:
                return True
            a_until, a = self.rank[made_by], made_by & LAST_TOKEN

    def reachable(self, token: int) -> bool:
        """Whether the token's own text encodes to it."""
        known = self.usable.get(token)
        if known is None:
            known, made_by = token > 0, self.made_by[token]
            if made_by >= 0:
                a, b = made_by >> TOKEN_BITS, made_by & LAST_TOKEN
                known = self.reachable(a) and self.reachable(b) and self.apart(a, b, self.rank[made_by])
            self.usable[token] = known
        return known

    def starts_token(self, text: str) -> bool:
        """Whether some token is longer than ``text`` and starts with it."""
        at = bisect_right(self.sorted, text)
        return at < len(self.sorted) and self.sorted[at].startswith(text)

    def tokens_ending(self, text: str, suffix: str) -> str:
        """The tokens that end ``text`` and ``suffix``, longest first: each one's start in the text
        and its number, as characters."""
        found = ((i, self.number.get(text[i:] + suffix, 0)) for i in range(len(text)))
        return "".join(chr(i) + chr(token) for i, token in found if self.reachable(token))

    def last_token(self, state: int, char: str, suffix: str = "") -> tuple[int, int]:
        """The token that ends the encoding when ``char`` and ``suffix`` follow the state, and
        the change in tokens."""
        spelled = self.spelled[state]
        size = len(spelled) // 3
        text = spelled[:size] + char
        known = self.endings[suffix].get(text)
        if known is None:
            known = self.endings[suffix][text] = self.tokens_ending(text, suffix)
        borders, places = self.borders, iter(map(ord, known))
        for i, token in zip(places, places):
            end = ord(spelled[size + i])
            border = end << TOKEN_BITS | token
            fits = not end or borders.get(border)
            if fits is None:
                fits = borders[border] = self.apart(end, token)
            if fits:
                return token, ord(spelled[2 * size + 1 + i]) - NO_CHANGE + 1
        raise ValueError(f"the tokenizer has no token for {char!r}")

    def extend(self, state: int, char: str) -> int:
        """The step from a state by ``char``."""
        token, change = self.last_token(state, char)
        spelled = self.spelled[state]
        size = len(spelled) // 3
        tail = spelled[:size] + char
        cut = self.cuts.get(tail)
        if cut is None:
            cut = 0
            while cut < len(tail) and not self.starts_token(tail[cut:]):
                cut += 1
            self.cuts[tail] = cut
        counts = spelled[2 * size + 1 + cut :] + chr(NO_CHANGE + change)
        if change:
            counts = "".join([chr(ord(c) - change) for c in counts])
        after = tail[cut:] + spelled[size + cut : 2 * size + 1] + chr(token) + counts
        number = self.states.setdefault(after, len(self.spelled))
        if number == len(self.spelled):
            self.spelled.append(after)
        step = self.steps[state << CHAR_BITS | ord(char)] = number << CHAR_BITS | NO_CHANGE + change
        return step

    def piece_tokens(self, piece: str) -> int:
        state, total, steps = 0, 0, self.steps
        for char in map(ord, piece[:-1]):
            step = steps.get(state << CHAR_BITS | char) or self.extend(state, chr(char))
            state, total = step >> CHAR_BITS, total + (step & LAST_CHAR) - NO_CHANGE
        end = state << CHAR_BITS | ord(piece[-1])
        change = self.ends.get(end)
        if change is None:
            change = self.ends[end] = self.last_token(state, piece[-1], self.word_end)[1]
        return total + change

    def word_tokens(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        if cut := self.lettered.fullmatch(text):
            letters, marks = cut.groups()
            return self[letters.encode()] + self[marks.encode()] if marks else self.piece_tokens(letters.translate(self.spelling))
        total = len(self.special.findall(text))
        for part in self.special.split(text) if total else [text]:
            total += sum(self.piece_tokens(piece) for piece, _ in self.split(self.normalize(part)))
        return total

    def __missing__(self, word: bytes) -> int:
        total = self.word_tokens(word)
        if len(self.states) > MAX_STATES:
            self.restart()
        if len(self) > MAX_WORDS:
            self.clear()
        if len(word) <= MAX_WORD_BYTES:
            self[word] = total
        return total

    def chunk_map(self, chunk: bytes) -> tuple[bytes, int | None, bytes]:
        """What a chunk does to the text around it: its open start, the tokens between its first
        and last white space, and its open end.  Without white space it is all start."""
        words = chunk.split()
        if not words:
            return (b"", 0, b"") if chunk else (b"", None, b"")
        if words[0] == chunk:
            return chunk, None, b""
        end = b"" if chunk[-1:].isspace() else words.pop()
        begin = b"" if chunk[:1].isspace() or not words else words[0]
        return begin, sum(map(self.__getitem__, words[1:] if begin else words)), end

    def joined(self, a: tuple, b: tuple) -> tuple:
        """The map of two neighbouring chunks."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        middle = a[2] + b[0]
        return a[0], a[1] + b[1] + (self[middle] if middle else 0), b[2]

    def text_tokens(self, text: bytes) -> int:
        """Tokens of a whole text."""
        if self.lowers and not COMBINING.search(text):
            lowered = text.lower()
            text = text if self.lowered_special.search(lowered) else lowered
        maps = [self.chunk_map(text[i : i + CHUNK_BYTES]) for i in range(0, len(text), CHUNK_BYTES)]
        while len(maps) > 1:
            maps = [self.joined(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return sum((inside or 0) + sum(self[w] for w in (begin, end) if w) for begin, inside, end in maps)


@lru_cache(maxsize=2)
def transducer(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``tokenizer_file`` is a byte-pair tokenizer in the ``tokenizers`` library's JSON format, at
    a path that every executor has.  Counts are the library's, without begin or end tokens;
    special tokens written out in a text count as one token each.  A null or empty text has
    none.  Repeated rows are counted each, and other columns are not read.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = transducer(tokenizer_file).text_tokens
        before, n = b"", 0
        for batch in batches:
            counted = []
            for text in text_bytes(batch.column(1)):
                if text != before:  # Copies of a document often follow each other.
                    before, n = text, tokens(text)
                counted.append((len(text), n))
            sizes = [pa.array([c[i] for c in counted], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *sizes], names)

    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "n_bytes", "n_tokens"]
    return map_texts(docs.select(id_col, text_col), count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")


def documents_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, and whether they exceed a training sequence of ``MAX_TOKENS``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counted.withColumn("over_limit", counted.n_tokens > MAX_TOKENS)
