"""The n-gram join, whitened embeddings and ranked search against brute force on small invented rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from meterlake.llm import ngram_join, ranked_search, whitening
from tests.llm.corpus import frame, odd_texts, sentence


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def related_texts(seed=3):
    """Texts with copies at many distances, a large group of near copies, and a passage that many share."""
    rng = random.Random(seed)
    texts = odd_texts()
    for words in (3, 4, 5, 8, 12, 20, 40, 90, 200, 500):
        for _ in range(6):
            base = sentence(rng, words)
            texts += [base, base + " end", edited(rng, base, 1), edited(rng, base, max(1, words // 50)), edited(rng, base, max(1, words // 25))]
    base, passage = sentence(rng, 150), sentence(rng, 60)
    texts += [edited(rng, base, rng.randrange(4)) for _ in range(60)]
    texts += [passage + " " + sentence(rng, rng.randrange(5, 80)) for _ in range(60)]
    return texts


def brute_components(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        size = min(4, len(words))
        sets.append({tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set())
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * min(len(sets[a]), len(sets[b])) >= 85 * max(len(sets[a]), len(sets[b])):
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in range(len(texts))}


@pytest.mark.parametrize("long_group", [ngram_join.LONG_GROUP, 3])
def test_components_equal_brute_force(spark, monkeypatch, long_group):
    monkeypatch.setattr(ngram_join, "LONG_GROUP", long_group)
    monkeypatch.setattr(ngram_join, "TILE", min(long_group, 512))
    monkeypatch.setattr(ngram_join, "MOST_SENT", long_group)
    texts = related_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(frame(spark, texts)).collect()}
    assert got == brute_components(texts)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(7)
    for percent in (60, 85, 95):
        partition = ngram_join.Partition(percent)
        for _ in range(1500):
            size = int(rng.integers(1, 12) if rng.random() < 0.5 else rng.integers(12, 700))
            one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            lost = int(rng.integers(0, len(one)))
            new = np.unique(np.r_[one[lost:], rng.integers(0, 2**63, int(rng.integers(0, lost + 2))).astype(np.uint64)])
            shared = len(np.intersect1d(one, new))
            if 100 * shared >= percent * (len(one) + len(new) - shared):
                assert len(np.intersect1d(partition.sign(one), partition.sign(new))), (len(one), len(new), shared)


def test_documents_without_ids_or_rows(spark):
    same = "one two three four five six"
    got = ngram_join.ngram_components(frame(spark, [same, same, None, "other words only here", same], [None, 7, None, None, 7])).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(None, 3, 7), (7, 3, 7), (7, 3, 7), (None, 0, None), (None, 1, None)], key=repr)
    assert ngram_join.ngram_components(frame(spark, ["x"]).limit(0)).count() == 0


def vectors(spark, rows, ids=None):
    ids = range(len(rows)) if ids is None else ids
    made = [(i, None if r is None else [None if c is None else float(c) for c in r], k, "w") for k, (i, r) in enumerate(zip(ids, rows, strict=True))]
    return spark.createDataFrame(made, "vec_id long, embedding array<float>, x int, component string")


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 20)) * np.exp(-np.arange(20) / 6)).astype(np.float32)
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] * 20, [1.0] * 19]
    rows = [*good, *odd, good[0], good[0]]
    got = whitening.whitened_vectors(vectors(spark, rows)).toPandas()
    x = np.floor(good.astype(float) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert sorted(got["vec_id"].unique()) == [*range(300), 306, 307] and set(got["n"]) == {n}
    assert (got["identity_error"] < 1e-9).all()
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (np.r_[x, x[:1], x[:1]] - sums / n) @ axes / np.sqrt(values)
    signs = np.sign((table * want).sum(axis=0))
    assert table.shape == (302, 16) and np.allclose(table, want * signs, atol=1e-8)
    first = got[got["vec_id"] == 5]
    assert set(first["deviation"]) == {int(((n * x[5] - sums) ** 2).sum())}
    assert np.allclose(first.sort_values("component")["explained"], values / np.trace(np.cov(x.T, bias=True)))


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_whitening_without_variance_is_empty(spark, rows):
    assert whitening.whitened_vectors(vectors(spark, rows)).count() == 0


def test_few_vectors_have_few_components(spark):
    got = whitening.whitened_vectors(vectors(spark, [[0.0, 0, 0], [1.0, 0, 0], [0.0, 2, 0]])).toPandas()
    assert sorted(got["component"].unique()) == [1, 2] and len(got) == 6 and got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("spread", [[5.0] * 30, [9.0] * 13 + [4.0] * 13 + [0.0] * 4, list(2.0 ** -np.arange(30)), [0.0, 1.0]])
def test_eigenvalues_that_repeat_or_vanish(spread):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spread), len(spread))))
    matrix = turn @ np.diag(spread) @ turn.T
    values, axes = whitening.top_components((matrix + matrix.T) / 2, 16)
    want = sorted((v for v in spread if v), reverse=True)[:16]
    assert np.allclose(values, want, atol=1e-12) and np.allclose(axes.T @ axes, np.eye(len(want)), atol=1e-9)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-12)


def words(text):
    cleaned = "".join(c.lower() if "A" <= c <= "Z" else c if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in text or "")
    return [w for w in cleaned.split(" ") if w]


def brute_ranking(texts, items, k):
    docs = [Counter(words(t)) for t in texts]
    total, length = sum(1 for d in docs if d), sum(sum(d.values()) for d in docs)
    held = Counter(w for d in docs for w in d)
    out = []
    queries = defaultdict(set)
    for item, text in items:
        if text is not None:
            queries[item].update(words(text))
    for item, terms in queries.items():
        scores = []
        for doc, own in enumerate(docs):
            m = 50 + 50 * sum(own.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in terms if t in own)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("k, block_bytes", [(5, 4_000_000), (50, 300)])
def test_ranking_equals_brute_force(spark, k, block_bytes):
    rng = random.Random(9)
    common = [sentence(rng, 1) for _ in range(60)]
    texts = odd_texts() + [" ".join(common[min(int(rng.expovariate(0.12)), 59)] for _ in range(rng.randrange(1, 60))) for _ in range(400)]
    texts += texts[-30:]
    items = [(f"i{k}", " ".join(rng.sample(common, 12)) + " Sentinel") for k in range(25)]
    items += [("none", None), ("empty", ""), ("unknown", "zzzz"), ("i0", common[3]), (None, common[5])]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        found = ranked_search.ranked_documents(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string"), k, block_bytes)
        got = sorted(map(tuple, found.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == sorted(brute_ranking(texts, items, k), key=repr)


def test_ranking_of_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.ranked_documents(frame(spark, ["a"]).limit(0), items).count() == 0
    assert ranked_search.ranked_documents(frame(spark, ["a"]), items.limit(0)).count() == 0
