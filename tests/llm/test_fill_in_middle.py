"""Texts rearranged around a missing middle, against a plain version that splits with a regular expression."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm.fill_in_middle import Boundaries, Offsets, character_ends, documents_rearranged, fill_in_middle, original_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts: white space at either end, wide characters, long runs, and marks in the text.
TEXTS = [
    "a", " ", "a b", " a  b\t\n", "né à l'été  x", "漢字 kana 𝄞 ", "x" * 70_000 + " y", "ab " * 60_000, " " * 70_000, "z " * 40_000 + "\n\n",
    "before <P> after", "<S><M>", "a < b <P ><", "<P", "P> q <", "\r\x0b\x0c", "",
]


def plain_version(doc_id, text):
    units = UNIT.findall(text)
    h = [int(sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, first), (first, second), (second, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_restores(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "other") for i in range(12 * len(TEXTS))] + [(-1, None, None), (3, TEXTS[3], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string").repartition(4)
    done = fill_in_middle(docs)
    got = sorted(tuple(r) for r in done.collect())
    assert got == sorted((i, *plain_version(i, t or "")) for i, t, _ in rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    restored = done.select("doc_id", original_text().alias("text"))
    assert sorted(map(tuple, restored.collect())) == sorted((i, t or "") for i, t, _ in rows)


@pytest.mark.parametrize("density, form", [(0.01, "array"), (0.3, "bitmap"), (1.0, "runs")])
def test_every_container_finds_every_offset(density, form):
    present = np.random.default_rng(5).random(1 << 16) < density
    offsets = Offsets(present)
    assert offsets.form == form
    want = np.flatnonzero(present)
    assert [offsets.select(r) for r in range(0, len(want), 97)] == want[::97].tolist()


def test_boundaries_between_characters():
    text = ("aé漢𝄞" * 20_000).encode()
    found = Boundaries(text, character_ends)
    assert len(found) == 80_000
    assert [found.after(k) for k in (0, 1, 2, 3, 4, 79_999, 80_000)] == [0, 1, 3, 6, 10, len(text) - 4, len(text)]


def test_odd_tables(docs, no_docs):
    assert fill_in_middle(no_docs).count() == 0
    assert fill_in_middle(docs).count() == docs.count()


def test_documents_give_back_their_texts(spark, data_root):
    found = documents_rearranged(spark, f"{data_root}/sf0.01")
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    wrong = found.join(docs, "doc_id").where(F.col("restored_sha256") != F.sha2(F.coalesce("text", F.lit("")), 256))
    assert found.count() == docs.count() and wrong.count() == 0
