"""Lexical search, whitening and byte pairs against plain versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from tavola.llm import byte_pairs, lexical, whitening
from tavola.llm.tokens import tokenizer_file

#: Made up for the tests: nulls, blanks, repeats, other scripts, ties and a very long text.
TEXTS = [None, "", " \n ", "One two", "one TWO", "one two two", "Ünï çödé 日本語 😀", "a  b\n\n c\td\x85 ", "x y one " * 30_000, "ÀB àb"]


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.BytePairs(tokenizer_file("byte_bpe_multi_50k.tiktoken"), limit=500)


@pytest.fixture(scope="module")
def plain(pairs):
    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})


def random_texts(count, most=14):
    pick = random.Random(5)
    parts = ["a", "Zß", "é", " ", "  ", "\n", "\n\n", "\t", ".", ",", "'s", "1", "\xa0", "\x85", "日本", "\x1c", "ing", "tion", "的", "  x", "и"]
    return ["".join(pick.choices(parts, k=pick.randint(0, most))) for _ in range(count)]


def test_ids_are_those_of_merging(pairs, plain):
    for text in random_texts(3000) + TEXTS[1:]:
        ids = pairs.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text), repr(text)
        assert pairs.decode(ids) == text.encode()


def test_known_words_are_not_worked_out_again(monkeypatch, plain):
    pairs, pieces = byte_pairs.BytePairs(tokenizer_file("byte_bpe_multi_50k.tiktoken")), []
    work_out = pairs.piece_ids
    monkeypatch.setattr(pairs, "piece_ids", lambda piece: pieces.append(piece) or work_out(piece))
    text = "Some quixotry quixotry, (quixotry) quixotry! quixotry,"
    assert pairs.encode(text).tolist() == plain.encode_ordinary(text)
    assert pieces.count(b" quixotry") == 1


def test_prefix_tables_grow_and_follow_edits(pairs):
    pick, tokens = random.Random(6), list(pairs.ranks)
    for _ in range(500):
        piece, new = (b"".join(pick.choices(tokens, k=pick.randint(0, most))) for most in (40, 3))
        table = pairs.last_tokens(piece)
        cut = pick.randint(0, len(piece))
        assert pairs.last_tokens(piece, table[:cut]) == table
        stop = pick.randint(cut, len(piece))
        edited, found = pairs.edited_last_tokens(piece, table, cut, stop, new)
        assert edited == piece[:cut] + new + piece[stop:] and found == pairs.last_tokens(edited)


def test_edited_texts_keep_the_ids_of_a_fresh_encoding(pairs, plain):
    pick, texts = random.Random(7), random_texts(600, 30)
    for text, other in zip(texts, texts[1:]):
        start = pick.randint(0, len(text))
        edited = text[:start] + other[: pick.randint(0, 5)] + text[pick.randint(start, len(text)) :]
        assert pairs.reencode(pairs.encode(text), edited).tolist() == plain.encode_ordinary(edited)


def test_encoding_tables(spark, plain):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)] + [(None, "no id", "y")], "doc_id long, text string, ids string")
    tokens = byte_pairs.encode_texts(docs, ranks)
    expected = {(i, tuple(plain.encode_ordinary(text or ""))) for i, text in [*enumerate(TEXTS), (None, "no id")]}
    assert {(r.doc_id, tuple(r.ids)) for r in tokens.collect()} == expected
    decoded = {(r.doc_id, bytes(r.bytes)) for r in byte_pairs.decode_tokens(tokens, ranks).collect()}
    assert decoded == {(i, (text or "").encode()) for i, text in [*enumerate(TEXTS), (None, "no id")]}
    changed = spark.createDataFrame([(3, "One two three"), (6, None), (77, "new")], "doc_id long, text string")
    again = {(r.doc_id, tuple(r.ids)) for r in byte_pairs.reencode_texts(tokens, changed, ranks).collect()}
    assert again == {(3, tuple(plain.encode_ordinary("One two three"))), (6, ()), (77, tuple(plain.encode_ordinary("new")))}
    assert byte_pairs.round_trip_digests(docs.limit(0), ranks).count() == 0


# ------------------------------------------------------------------ lexical search

def plain_ranking(docs, items, k):
    """Every document scored for every item, one term after the other."""
    word = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

    def terms(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(terms(text))) for i, text in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    spread = Counter(term for _, c in counts for term in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 10 + 90 * c.total() * total // max(length, 1)
            scores.append((-sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t in set(terms(text)) if c[t]
            ), i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1))


@pytest.mark.parametrize("at_once", [50_000, 20])
def test_ranking_agrees_with_scoring_everything(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical, "CELLS", 2000)
    pick = random.Random(8)
    words = [f"{w}{n}" for w in ("a", "Ñu", "TÜ", "日") for n in range(12)]
    docs = [(i, " ".join(pick.choices(words[: pick.randint(1, 48)], k=pick.randint(0, 30)))) for i in range(300)]
    docs += [(300 + i, text) for i, text in enumerate(TEXTS)]
    items = [(i, "-".join(pick.choices(words, k=pick.randint(1, 15)))) for i in range(40)] + [(90, None), (91, "unknown"), (92, " "), (93, "one two")]
    frame = spark.createDataFrame([(*d, 1) for d in docs] + [(None, "a1 one", 1)], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items + items[:3] + [(None, "a1")], "item_id long, text string")
    found = [tuple(r) for r in lexical.rank_documents(frame, asked, 7).collect()]
    assert sorted(found) == sorted(plain_ranking(docs, items, 7))


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.rank_documents(docs.limit(0), items).count() == lexical.rank_documents(docs, items.limit(0)).count() == 0


def test_shared_sums_hold_each_term_once():
    pick = random.Random(9)
    queries = [set(pick.sample(range(30), pick.randint(1, 20))) for _ in range(60)]
    sums = lexical.share_sums(queries + queries[:5], 30)
    held = {leaf: Counter([leaf]) for leaf in range(30)}
    for level in sums.levels:
        held |= {node: held[a] + held[b] for node, a, b in zip(*(x.tolist() for x in level))}
    assert [held[top] for top in sums.tops.tolist()] == [Counter(query) for query in queries + queries[:5]]
    assert sums.nodes - sums.leaves < 0.7 * sum(len(query) - 1 for query in queries)


# ------------------------------------------------------------------ whitening

def test_polynomial_of_known_roots(spark):
    roots, turn = [9, 9, 5, 1, 0], np.array([[1, 1, 0, 0, 0], [0, 1, 2, 0, 0], [0, 0, 1, 0, 3], [0, 0, 0, 1, 1], [0, 0, 0, 0, 1]], object)
    back = np.round(np.linalg.inv(turn.astype(float))).astype(int).astype(object)
    found = whitening.characteristic_polynomial(spark, turn @ np.diag(roots).astype(object) @ back)
    assert found == np.poly(roots)[::-1].round().astype(int).tolist()
    assert [(round(float(root), 12), times) for root, times in whitening.largest_roots(found, 3)] == [(9, 2), (5, 1)]


def whitened(spark, rows, **options):
    frame = spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows)], "vec_id long, terms array<long>, n string")
    return whitening.whiten(frame.repartition(3), **options).orderBy("vec_id", "component").collect()


def test_whitening_agrees_with_floating_point(spark):
    vectors = np.random.default_rng(4).integers(-900, 900, (200, 6)) @ np.diag([1, 2, 3, 4, 5, 6]) + 100_000
    found = whitened(spark, [None, *vectors.tolist(), *vectors[:9].tolist()], most=4)
    vectors = np.concatenate([vectors, vectors[:9]])
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    expected = (vectors - vectors.mean(0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([row.whitened for row in found]).reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert np.allclose(got.T @ got / len(got), np.eye(4), atol=1e-9) and found[0].identity_error < 1e-9
    assert np.allclose([row.explained for row in found[:4]], (values / values.sum())[::-1][:4])
    exact = ((vectors * len(vectors) - vectors.sum(0)) ** 2).sum(1)
    assert [int(row.deviation) for row in found[::4]] == exact.tolist()


def test_whitening_of_equal_variances_and_flat_dimensions(spark):
    corners = [[x * 10**12, y * 10**12, 7] for x in (1, -1) for y in (1, -1)]
    found = whitened(spark, corners)
    got = np.array([row.whitened for row in found]).reshape(4, 2)
    assert np.allclose(got.T @ got / 4, np.eye(2)) and {row.component for row in found} == {1, 2}
    assert {int(row.deviation) for row in found} == {2 * 16 * 10**24}


def test_vectors_without_variance_have_no_components(spark):
    assert whitened(spark, [[1, 2]] * 5) == whitened(spark, [None]) == whitened(spark, [[]]) == []
    assert [row.component for row in whitened(spark, [[1], [1, 6], [0, 0]], fill=5)] == [1, 2] * 3


def test_embeddings_with_missing_numbers_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[0.1, 0.2], [0.3, -0.2], [0.5, 0.9], [nan, 1.0], [inf, 1.0], [None, 1.0], None]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = whitening.whitened_embeddings(frame).collect()
    assert {row.vec_id for row in found} == {0, 1, 2} and {row.n for row in found} == {3}
