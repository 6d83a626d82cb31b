"""URL rules, licences, source mixing, packing, neighbour search and the whole pipeline."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm.licences import SENTENCES, find_licences, licences_of, sentence_names
from tallyframe.llm.mixing import documents_mix, mix_documents
from tallyframe.llm.neighbours import best_of_tile, hilbert_key, nearest_neighbours
from tallyframe.llm.packing import CAPACITIES, pack
from tallyframe.llm.url_rules import CRAWL_RULES, judge_urls

URLS = [
    "https://WWW.Example.com/en/a?x=/es/", "http://blog.example.com/en/1", "http://example.com/EN/1", "http://example.com",
    "http://notexample.com/en/", "http://a.net/es/1#top", "http://a.net/es", "http://net/fr/", "http://x.community/en/",
    "no scheme.com/en/", "", None, "://", "http://a.b.c.d.e.com/en/deep", "http://example.com/en/deep/er", "x://y://example.com/en/",
]
MORE_RULES = [("example.com", "/en/deep/", "allow"), ("e.com", "", "block"), ("e.com", "", "allow"), ("com", "/en/deep", "block")]


def plain_verdict(url, rules):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    cut = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[3] if fits else None, max(fits)[2] if fits else "allow"


@pytest.mark.parametrize("rules", [list(CRAWL_RULES), [*CRAWL_RULES, *MORE_RULES], []])
def test_url_rules_match_brute_force(spark, rules):
    urls = spark.createDataFrame([(i % 20, u, "old") for i, u in enumerate(URLS * 2)], "page_id bigint, url string, host string")
    got = judge_urls(urls, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    want = [(i % 20, u, *plain_verdict(u, rules)) for i, u in enumerate(URLS * 2)]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(want, key=str)


def test_licences_from_notices_and_wrapped_texts(docs, no_docs):
    mit = (SENTENCES["permission"] + ":\n\n" + SENTENCES["keep notice"] + ".").replace(" copy ", "\n * copy ")
    bsd = ". ".join(SENTENCES[s] for s in ("redistribution", "source form", "binary form")).replace("met.", "met:")
    assert licences_of(sentence_names(mit.encode())) == ["MIT"]
    assert licences_of(sentence_names(bsd.encode())) == ["BSD-2-Clause"]
    assert licences_of(sentence_names((bsd + ". " + SENTENCES["no endorsement"]).encode())) == ["BSD-3-Clause"]
    text = b"Some words. Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.\nThe MIT campus."
    assert licences_of(sentence_names(text)) == ["Apache-2.0", "MIT"]
    assert {tuple(r.licences) for r in find_licences(docs).collect()} == {()}
    assert find_licences(no_docs).count() == 0


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer.
   * Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the
distribution.
"""
GOOGLE = """   * Neither the name of Google Inc. nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission.
"""
AUTHOR = """3. The name of the author may not be used to endorse or promote products
   derived from this software without specific prior written permission.
"""
LGPL_2 = """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
"""
LGPL_3 = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU Lesser General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
"""


ADVERTISING = """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by the organization.
"""
GPL_2_ONLY = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License version 2 as
 * published by the Free Software Foundation.
"""
APACHE = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""


@pytest.mark.parametrize(("text", "licence"), [
    (BSD + GOOGLE, "BSD-3-Clause"),
    (BSD + GOOGLE.replace("Google Inc.", "the University of\nCalifornia, Berkeley"), "BSD-3-Clause"),
    (BSD + AUTHOR, "BSD-3-Clause"),
    (BSD + "Neither the name of the project nor its logo matters.\n" * 50, "BSD-2-Clause"),
    (BSD + ADVERTISING + GOOGLE, "BSD-4-Clause"), (BSD + ADVERTISING + AUTHOR, "BSD-4-Clause"),
    (LGPL_2, "LGPL-2.1-or-later"), (LGPL_3, "LGPL-3.0-or-later"), (LGPL_3.replace("program", "library"), "LGPL-3.0-or-later"),
    (LGPL_3.replace("Lesser", "Affero"), "AGPL-3.0-or-later"), (LGPL_3.replace("Lesser ", ""), "GPL-3.0-or-later"),
    (GPL_2_ONLY, "GPL-2.0"), (GPL_2_ONLY.replace(" version 2", "").replace("Foundation.", "Foundation; version 2\nof the License."), "GPL-2.0"),
    (APACHE, "Apache-2.0"), ("\n\n        GNU GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0"),
    ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", "MPL-2.0"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later\nint x;", "GPL-2.0-or-later"), ("# SPDX-License-Identifier: MIT", "MIT"),
])
def test_licences_from_standard_texts(text, licence):
    assert licences_of(sentence_names(text.encode())) == [licence]


def test_licence_expressions():
    text = b"/* SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0 */\nSPDX-License-Identifier:ISC"
    assert licences_of(sentence_names(text)) == ["MIT", "Apache-2.0", "GPL-2.0", "ISC"]


def plain_targets(sizes):
    """Every source's target, from its size: shares are given out again until all fit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = {}, 1.5 * sum(sizes.values())
    while len(target) < len(sizes):
        unit = left / sum(weight[s] for s in order if s not in target)
        full = [s for s in order if s not in target and weight[s] * unit >= 2 * sizes[s]]
        if not full:
            return target | {s: weight[s] * unit for s in order if s not in target}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
    return target


def test_mix_takes_whole_documents_near_targets(spark, docs, documents, no_docs):
    clashing = {"n_chars": "key", "keep_id": "doc", "size": "source_size"}
    for table in (docs.withColumnsRenamed(clashing), documents):
        rows = [(r.doc_id, r.source, r.text, len((r.text or "").encode().split())) for r in table.collect()]
        sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
        for _, source, _, size in rows:
            sizes[source] += size
            largest[source] = max(largest[source], size)
        mixed = mix_documents(table)
        assert mixed.columns == table.columns
        copies = Counter((r.doc_id, r.source, r.text) for r in mixed.collect())
        for i, source, text, size in rows:
            assert copies[i, source, text] <= (2 if size else 0)
            taken[source] += size * copies.pop((i, source, text), 0)
        assert not +copies
        for source, target in plain_targets(sizes).items():
            assert abs(taken[source] - target) <= largest[source] / 2 + 0.5
    assert mix_documents(no_docs).count() == 0


def test_documents_mix(spark, data_root, documents):
    rows = documents_mix(spark, os.path.join(data_root, "sf0.01"))
    assert rows.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    texts = {r.doc_id: (r.source, len((r.text or "").encode().split())) for r in documents.collect()}
    sizes, words = defaultdict(int), Counter()
    for source, size in texts.values():
        sizes[source] += size
    targets = plain_targets(sizes)
    for r in rows.collect():
        source, size = texts.pop(r.doc_id)
        assert (r.size, r.source_size) == (size, sizes[source]) and r.target == pytest.approx(targets[source])
        words[r.doc_id] = r.taken
    mixed = mix_documents(documents).groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n"))
    assert not texts and {r.doc_id for r in mixed.collect()} == set(+words)


def test_many_empty_documents_make_several_groups(spark, monkeypatch):
    monkeypatch.setattr("tallyframe.llm.packing.SHARD_PIECES", 100)
    rows = pack(spark.range(1000).selectExpr("id doc_id", "0 n_tokens")).collect()
    assert len(rows) == 1000 and len({r.sequence_id >> 32 for r in rows}) > 5


def test_packing_places_every_token_once(spark):
    lengths = [0, 1, 511, 512, 513, 4096, 4097, 12_288, 20_001, None, *range(3, 3000, 17)]
    table = spark.createDataFrame(list(enumerate(lengths)) + [(2, 511)], "doc_id bigint, n_tokens bigint")
    rows = pack(table).collect()
    placed, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        placed[r.doc_id] += r.length
        sequences[r.sequence_id].append(r)
    assert all(placed[i] == (n or 0) * (2 if i == 2 else 1) for i, n in enumerate(lengths))
    for parts in sequences.values():
        end = 0
        for r in sorted(parts, key=lambda r: (r.offset, r.length)):
            assert r.offset == end
            end += r.length
        assert parts[0].capacity == min(c for c in CAPACITIES if c >= end)
    assert sum(n or 0 for n in lengths) > 0.97 * sum(parts[0].capacity for parts in sequences.values())
    assert pack(table.limit(0)).count() == 0


def test_hilbert_curve_visits_every_cell_through_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_key(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("lengths", ["equal", "one long", "uneven"])
def test_neighbours_reach_nine_tenths_of_brute_force(spark, data_root, monkeypatch, lengths):
    monkeypatch.setattr("tallyframe.llm.neighbours.LEAST_WINDOW", 10)
    monkeypatch.setattr("tallyframe.llm.neighbours.TILE_ROWS", 64)
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    factor = {"equal": F.lit(1.0), "one long": F.when(F.col("vec_id") == 7, 100.0).otherwise(1.0), "uneven": F.exp(F.col("vec_id") % 101 / 50)}[lengths]
    table = table.select("vec_id", F.transform("embedding", lambda x: x * factor).alias("embedding"))
    rows = table.toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    found = defaultdict(set)
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for place in np.flatnonzero(ids % 20 == 0):
        scores = np.where(ids == ids[place], -np.inf, vectors @ vectors[place])
        hits += len(found[ids[place]] & set(ids[np.argsort(-scores)[:20]]))
    assert hits >= 0.9 * 20 * (ids % 20 == 0).sum()


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [9.0, 9.0]), (4, [0.0, 0.0]), (5, None), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [1.0]), (9, [None, 1.0]), (20, [0.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = sorted(tuple(r) for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect())
    assert got == [
        (0, 1, 3, 9.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0), (0, 4, 20, 0.0),
        (20, 1, 0, 0.0), (20, 2, 1, 0.0), (20, 3, 2, 0.0), (20, 4, 3, -9.0),
    ]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_repeated_rows_take_no_neighbours_place(spark):
    # Made-up vectors: every row stands twice, the nearest one 30 times more, and id 2 also has a worse vector.
    rows = [(i, [1.0, 1 - i / 100]) for i in range(60)] * 2 + [(1, [1.0, 0.99])] * 30 + [(2, [0.5, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(i, i) for i in range(1, 21)]
    columns = {"id": [0] + [r[0] for r in rows], "is_query": [True] + [False] * len(rows), "vector": [[1.0, 1.0]] + [r[1] for r in rows]}
    assert best_of_tile(pa.table(columns), 20).column("vec_id").to_pylist() == list(range(1, 21))


def test_pipeline_stages_on_odd_rows_and_no_rows(spark, docs, no_docs, data_root):
    counts = []
    for table in (docs.union(docs), no_docs):
        for _, stage in corpus_pipeline.STAGES:
            columns, table = table.columns, stage(spark, table, data_root).cache()
            counts.append(table.count())
        assert table.columns != columns
    assert counts[1:3] == [5, 5] and counts[5:] == [0] * 5
