"""Token counts, languages and language-model scores."""

from __future__ import annotations

import math
import os
import pickle
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyframe.llm import suffix_tree as trees
from tallyframe.llm import token_counts
from tallyframe.llm.language_id import LEAST_COUNT, ContextTree, byte_runs, drop_unidentified, held_out, identify_languages, learn_languages

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
LIBRARY = Tokenizer.from_file(PATH)


def library_count(text: str) -> int:
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("aabcdest'.,!<|>0９² \n\tÉéñßİΣ漢か🙂\u0301\u0331H\x85"), max_size=40), st.integers(1, 9))
def test_counts_are_the_librarys_however_texts_are_cut(text, chunk):
    counting = token_counts.transducer(PATH)
    old, token_counts.CHUNK_BYTES = token_counts.CHUNK_BYTES, chunk
    try:
        for written in (text, text + "<|endoftext|>" + text, text + "<|EndOfText|>"):
            assert counting.text_tokens(written.encode()) == library_count(written)
    finally:
        token_counts.CHUNK_BYTES = old


def test_counts_survive_dropped_caches(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 3)
    monkeypatch.setattr(token_counts, "MAX_WORDS", 2)
    text = "Several unrelated words, counted while every cache keeps being emptied."
    assert token_counts.CountingTransducer(PATH).text_tokens(text.encode()) == library_count(text)


def test_words_of_accented_letters_are_counted_without_the_splitter(monkeypatch):
    counting, text = token_counts.CountingTransducer(PATH), "Où évoluée Été über Straße mañana"
    expected = library_count(text)
    monkeypatch.setattr(counting, "split", None)
    assert counting.text_tokens(text.encode()) == expected


def test_token_counts_of_odd_rows(docs, no_docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = token_counts.count_tokens(docs.union(docs), PATH).collect()
    assert len(got) == 2 * len(texts)
    assert all((r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), library_count(texts[r.doc_id])) for r in got)
    assert token_counts.count_tokens(no_docs, PATH).count() == 0


def test_languages_of_held_out_documents(documents):
    predicted = identify_languages(documents, learn_languages(documents.where(~held_out())))
    judged = predicted.join(documents.where(held_out()), "doc_id").where("lang IS NOT NULL AND n_chars > 100")
    assert judged.where("lang = lang_pred").count() >= 0.98 * judged.count() > 100
    assert predicted.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up texts that differ only after a long common start.
    start, fox, hund = "12 34 " * 2000, "the quick brown fox jumps ", "der schnelle braune fuchs springt "
    labelled = spark.createDataFrame([(1, start + fox * 50, "en"), (2, start + hund * 50, "de")], "doc_id bigint, text string, lang string")
    texts = spark.createDataFrame([(1, fox), (2, hund)], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(texts, learn_languages(labelled)).collect()} == {1: "en", 2: "de"}


def plain_code_length(samples, text):
    """Bits for a text after counting all contexts of the samples, one byte at a time."""
    after = defaultdict(Counter)
    for sample in samples:
        data = b"\n" * 3 + sample.encode().lower()
        for i in range(3, len(data)):
            for order in range(4):
                after[data[i - order : i]][data[i]] += 1
    bits, data = 0.0, b"\n" * 3 + text.encode().lower()
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0, None):
            if order is None:
                bits += 8
                break
            seen = after[data[i - order : i]]
            if seen.total() < LEAST_COUNT:
                continue
            if seen[data[i]]:
                bits -= math.log2(seen[data[i]] / (seen.total() + len(seen)))
                break
            bits -= math.log2(len(seen) / (seen.total() + len(seen)))
    return bits


def test_code_lengths_equal_a_plain_version(spark, monkeypatch):
    # Made-up texts; all byte values must be told apart.
    rare = "".join(map(chr, range(160, 700)))
    samples = {"en": ["The quick brown fox jumps. " * 9, "a the"], "xx": [rare, "Жук ел мёд " * 5], "yy": ["aaa"]}
    rows = [(i, text, lang) for i, (lang, text) in enumerate((lang, t) for lang, texts in samples.items() for t in texts)]
    trees = learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    monkeypatch.setattr("tallyframe.llm.language_id.SLICE_BYTES", 50)
    texts = ["the fox", "", "ёжик Ж", rare, "漢字 x", "The quick " * 40]
    got = trees.code_lengths([t.encode() for t in texts])
    for place, lang in enumerate(trees):
        assert got[:, place] == pytest.approx([plain_code_length(samples[lang], t) for t in texts], rel=1e-5)


def test_many_languages_stay_small(documents):
    texts = [r.text.encode() for r in documents.where("lang = 'en' AND text IS NOT NULL").limit(400).collect()]
    runs, n = np.unique(np.concatenate([r for t in texts for r in byte_runs(t)]), return_counts=True)
    grams = [np.unique(runs & np.uint32((1 << 8 * (o + 1)) - 1), return_inverse=True) for o in range(4)]
    orders = np.concatenate([np.full(len(run), o) for o, (run, _) in enumerate(grams)])
    counts = np.concatenate([np.bincount(place, n).astype(int) for _, place in grams])
    tree = ContextTree(orders, np.concatenate([run for run, _ in grams]), counts)
    assert 200 * len(pickle.dumps(tree)) < 200_000_000


def test_languages_of_odd_rows(docs, no_docs):
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, learn_languages(docs)).collect()}
    assert got[1][0] == "en" and got[4][0] == "de" and got[9][0] == "en"
    assert {i for i, (lang, _) in got.items() if lang == "und"} == {5, 6, 7, 8}
    kept = drop_unidentified(docs, learn_languages(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 9, 10]
    assert identify_languages(no_docs, learn_languages(no_docs)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(no_docs)).collect()} == {"und"}


def plain_scores(training, texts):
    """Scores by single words, and the training counts."""
    counts = Counter(w for t in training for w in [*(t or "").encode().lower().split(), b""])
    total, norm = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts}
    return total, {i: (len(w), sum(counts[x] > 0 for x in w), sum(math.log10((counts[x] + 0.5) / norm) for x in w)) for i, w in words.items()}


def test_tree_beats_single_words_on_held_out_documents(documents):
    training = documents.where(~trees.held_out()).select("text")
    counts = trees.word_counts(training)
    tree = trees.learn_tree(training, counts)
    got = trees.score_texts(documents, tree, counts).join(documents.select("doc_id", trees.held_out().alias("new")), "doc_id").collect()
    total, want = plain_scores([r.text for r in training.collect()], [(r.doc_id, r.text) for r in documents.collect()])
    assert tree.tokens == total and len(got) == len(want)
    for r in got:
        assert (r.n_tokens, r.n_known) == want[r.doc_id][:2] and r.base_score == pytest.approx(want[r.doc_id][2])
    assert sum(r.score for r in got if r.new) > sum(r.base_score for r in got if r.new)


def plain_model(texts):
    """A function of a word and the words before it: the log10 probability that the tree should
    give, from counts of all runs of up to three words."""
    texts = [[*t.encode().lower().split(), b""] for t in texts]
    counts = [Counter(tuple(t[i : i + size]) for t in texts for i in range(len(t) - size + 1)) for size in (1, 2, 3)]
    norm = counts[0].total() + 0.5 * (len(counts[0]) + 1)
    known = [{run: n for run, n in c.items() if n >= trees.LEAST_COUNT} for c in counts]
    levels: list[dict] = []

    def score(before, word):
        found = math.log10((counts[0][word,] + 0.5) / norm)
        for size, level in enumerate(levels, 1):
            context = tuple(before[-size:])
            if len(context) == size and context in level:
                probs, scale = level[context]
                found = probs.get(word, found + scale)
        return found

    for size in (1, 2):
        level = {}
        for context, total in known[size - 1].items():
            after = {run[-1]: n for run, n in known[size].items() if run[:-1] == context}
            shorter = {w: score(context[1:], w) for w in after}
            probs = {w: math.log10((n - trees.DISCOUNT) / total) for w, n in after.items()}
            left, left_shorter = (max(1e-9, 1 - sum(10**p for p in side.values())) for side in (probs, shorter))
            scale = math.log10(left / left_shorter)
            gain = sum(n * (probs[w] - shorter[w]) for w, n in after.items()) + (total - sum(after.values())) * scale
            if gain * math.log2(10) >= trees.BITS_TO_KEEP * (1 + len(after)):
                level[context] = probs, scale
        levels.append(level)
    return score, levels


def test_scores_equal_a_plain_version(spark):
    rng = random.Random(6)
    # Made-up texts: some words follow each other often, in runs of two and three.
    phrases = ["the old river bank", "a b c", "c b a", "x y", "Y x z", "of the", "end"] + [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(25))) for _ in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counts = trees.word_counts(table.select("text"))
    score, levels = plain_model(texts)
    assert all(levels)
    got = trees.score_texts(table, trees.learn_tree(table.select("text"), counts), counts)
    for r in got.collect():
        words = [*texts[r.doc_id].encode().lower().split(), b""]
        assert r.score == pytest.approx(sum(score(words[:i], w) for i, w in enumerate(words)))


@pytest.mark.parametrize("words, runs", [(12, 10), (10**6, 5), (1, 1)])
def test_scores_do_not_depend_on_what_tasks_hold(spark, monkeypatch, words, runs):
    rng = random.Random(7)
    # Made-up texts with frequent runs of two and three words.
    phrases = ["the old river bank", "a b c", "c b a", "x y", "of the", "end"] + [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(25))) for _ in range(400)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    counts = trees.word_counts(table.select("text"))
    monkeypatch.setattr(trees, "MOST_WORDS", words)
    monkeypatch.setattr(trees, "MOST_RUNS", runs)
    score, levels = plain_model(texts)
    assert all(levels)
    got = trees.score_texts(table, trees.learn_tree(table.select("text"), counts), counts).collect()
    assert len(got) == len(texts)
    for r in got:
        tokens = [*texts[r.doc_id].encode().lower().split(), b""]
        assert r.score == pytest.approx(sum(score(tokens[:i], w) for i, w in enumerate(tokens)))


def test_runs_of_held_words_are_held_while_they_fit(spark, monkeypatch):
    # Made-up texts: "a b" is rarer than "c", which is not held itself.
    texts = spark.createDataFrame([("a b",)] * 180 + [("a",)] * 30 + [("b",)] * 120 + [("c",)] * 195, "text string")
    monkeypatch.setattr(trees, "MOST_WORDS", 4)
    tree = trees.learn_tree(texts, trees.word_counts(texts))
    assert set(tree.number) == {b"a", b"b", trees.END} and tree.more_runs is None
    assert tree.number[b"a"] << trees.WORD_BITS | tree.number[b"b"] in tree.levels[0].keys


def test_tree_grows_with_the_corpus(spark, data_root, monkeypatch):
    texts = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text")
    sizes = []
    for part in (texts.where("doc_id % 10 = 0"), texts):
        tree = trees.learn_tree(part.select("text"), trees.word_counts(part.select("text")))
        sizes.append([int(level.kept.sum()) for level in tree.levels])
    assert all(large > 2 * small for small, large in zip(*sizes))
    monkeypatch.setattr(trees, "MOST_RUNS", 500)
    few = trees.learn_tree(part.select("text"), trees.word_counts(part.select("text")))
    assert all(0 < len(level.keys) <= 500 for level in few.levels)


def test_distributions_of_the_tree_add_up_to_one(spark):
    # Made-up texts in which "b" follows "a" and "x" follows "c d", with other words around.
    rows = [(f"a b q{i % 7} c d x e d y a b",) for i in range(300)]
    texts = spark.createDataFrame(rows, "text string")
    counts = trees.word_counts(texts)
    tree = trees.learn_tree(texts, counts)
    words, unseen = list(tree.number), 0.5 / tree.norm
    for before in ([], [b"a"], [b"c", b"d"], [b"e", b"d"], [b"q1", b"c"]):
        last = [tree.score(tree.numbers([*before, w]))[-1] for w in words]
        rare = tree.score(tree.numbers([*before, b"never seen"]))[-1]
        assert sum(10**p for p in last) + 10**rare * unseen == pytest.approx(1, abs=1e-6)
    assert tree.levels[0].kept.any() and tree.levels[1].kept.any()


def test_scores_of_odd_rows(docs, no_docs):
    counts = trees.word_counts(docs.select("text"))
    tree = trees.learn_tree(docs.select("text"), counts)
    got = {r.doc_id: r for r in trees.score_texts(docs, tree, counts).collect()}
    assert len(got) == docs.count() and got[5].n_tokens == got[6].n_tokens == got[7].n_tokens == 1
    assert trees.score_texts(no_docs, tree, counts).count() == 0
    nothing = trees.word_counts(no_docs.select("text"))
    untrained = trees.score_texts(docs, trees.learn_tree(no_docs.select("text"), nothing), nothing).collect()
    assert {r.n_known for r in untrained} == {0} and {r.base_score for r in untrained} == {0.0}
