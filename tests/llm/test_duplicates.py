"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyframe.operators.components import connected_components
from tallyframe.llm.exact_dedup import drop_duplicates, hashed_if_shared, mark_duplicates, measured, shared_heads
from tallyframe.llm.simhash import close_pairs, drop_near_duplicates, fingerprint, linked_fingerprints, near_duplicates
from tallyframe.operators import joins


def expected_marks(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.text or ""].append(row.doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )


@pytest.mark.parametrize("limit", [joins.BROADCAST_MAX_ROWS, 0])
def test_exact_duplicates_match_brute_force(docs, documents, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", limit)
    for table in (docs, documents):
        got = sorted(tuple(r) for r in mark_duplicates(table).collect())
        assert got == expected_marks(table.select("doc_id", "text").collect())


def test_one_row_of_each_text_stays_even_when_whole_rows_repeat(docs):
    kept = drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6, 7, 8, 9, 10]


def test_dropping_keeps_odd_columns_and_distinct_rows(spark):
    # Made-up rows: whole rows repeat, one id has two texts, and columns are named like helpers.
    rows = [(1, "a b c d", 1, 2), (1, "a b c d", 1, 2), (2, "e f g h", 3, 4), (2, "quite another text", 3, 4), (3, None, 5, 6), (3, None, 5, 6), (None, "no id", 0, 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, _id int, _hash int")
    want = sorted(set(rows), key=str)
    for drop in (drop_duplicates, drop_near_duplicates):
        assert sorted(map(tuple, drop(table).collect()), key=str) == want


def test_only_texts_that_can_have_copies_are_hashed(docs):
    rows = measured(docs, "doc_id", "text")
    hashed = {r._id: r._hash for r in hashed_if_shared(rows, shared_heads(rows)).collect()}
    assert {i for i, h in hashed.items() if h} == {1, 2, 5, 6} and len(hashed) == 10


def test_no_documents(no_docs):
    assert mark_duplicates(no_docs).count() == drop_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def plain_fingerprint(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_majorities_of_shingle_hashes(monkeypatch):
    text = "One two three four FIVE six seven eight nine ten eleven two three four five"
    assert fingerprint(text.encode()) == plain_fingerprint(text)
    assert fingerprint(b"Two words") == plain_fingerprint("two words") and fingerprint(b" \n") == 0
    monkeypatch.setattr("tallyframe.llm.texts.word_blocks.__defaults__", (9,))
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_crowded_tiles_are_compared_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("tallyframe.llm.simhash.BLOCK_ROWS", 50)
    monkeypatch.setattr("tallyframe.llm.simhash.GROUP_ROWS", 500)
    rng = np.random.default_rng(1)
    # Made-up fingerprints: most have four bits in every quarter, so they share a tile.
    crowded = [sum(1 << int(b) + 16 * q for q in range(4) for b in rng.choice(6, 4, replace=False)) for _ in range(500)]
    prints = np.unique(np.array(crowded + [p ^ 1 << int(rng.integers(64)) for p in crowded[:60]], np.uint64))
    classes = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fingerprint bigint, id bigint")
    links = linked_fingerprints(classes, 2)
    found = [tuple(sorted(r)) for r in links.select("a", "b").collect()]
    a, b = close_pairs(prints, prints, 2)
    assert len(found) == len(set(found)) and set(found) == set(zip(a[a < b].tolist(), b[a < b].tolist()))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert links.select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_near_duplicates_match_all_pairs(documents):
    got = {r.id: r for r in near_duplicates(documents, radius=6).collect()}
    ids = np.array(sorted(got))
    prints = np.array([got[i].fingerprint for i in ids], np.int64).view(np.uint64)
    root = np.arange(len(ids))
    for _ in range(len(ids)):
        a, b = close_pairs(prints, prints, 6)
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        if (lower == root).all():
            break
        root = lower
    assert [got[i].component_id for i in ids] == ids[root].tolist()
    assert len(set(root)) < len(set(prints))


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 230)]
    links = spark.createDataFrame(chain + star + [(3, 3), (160, 100)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 230)]}
