"""The tiled kernel against a brute-force computation on random sparse vectors."""

import itertools
import math
import random
import tracemalloc

import numpy as np
import pytest

from tomesim.operators.distance import nearest_documents, pairwise_distances
from tomesim.operators.tiles import _Side, pair_sums


def _random_weights(seed, n_docs=40, vocab=25):
    rnd = random.Random(seed)
    rows = []
    for d in range(n_docs):
        terms = rnd.sample(range(vocab), rnd.randint(0, 8))
        for t in terms:
            rows.append((d, f"t{t}", rnd.choice([0.25, 0.5, 1.0, rnd.random()])))
    # Exact copies of another document, made up for the test.
    rows += [(100, t, w) for d, t, w in rows if d == 3]
    rows += [(101, t, w) for d, t, w in rows if d == 3]
    return rows, sorted({d for d, _, _ in rows} | set(range(n_docs)))


def _brute(rows, docs, metric):
    vec = {d: {} for d in docs}
    for d, t, w in rows:
        vec[d][t] = w
    out = {}
    for a, b in itertools.combinations(sorted(docs), 2):
        va, vb = vec[a], vec[b]
        if metric == "one_sided":
            if not va:
                continue
            terms = va.keys()
        else:
            terms = va.keys() | vb.keys()
        out[(a, b)] = math.sqrt(sum((va.get(t, 0.0) - vb.get(t, 0.0)) ** 2 for t in terms))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("metric", ["one_sided", "euclidean"])
@pytest.mark.parametrize("blocks", [1, 4])
def test_pairs_match_brute_force(spark, seed, metric, blocks):
    rows, docs = _random_weights(seed)
    weights = spark.createDataFrame(rows, "doc_id long, term string, weight double")
    doc_df = spark.createDataFrame([(d,) for d in docs], "doc_id long")
    got = {(r["doc_a"], r["doc_b"]): r["distance"]
           for r in pairwise_distances(weights, doc_df, metric, blocks=blocks).collect() if r["doc_a"] != r["doc_b"]}
    want = _brute(rows, docs, metric)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert got[(3, 100)] == 0.0 and got[(100, 101)] == 0.0


@pytest.mark.parametrize("metric", ["one_sided", "euclidean"])
def test_top_k_matches_brute_force(spark, metric):
    rows, docs = _random_weights(7)
    weights = spark.createDataFrame(rows, "doc_id long, term string, weight double")
    doc_df = spark.createDataFrame([(d,) for d in docs], "doc_id long")
    want = {}
    for (a, b), d in _brute(rows, docs, metric).items():
        want.setdefault(a, []).append((round(d, 6), b))
        want.setdefault(b, []).append((round(d, 6), a))
    want = {d: [n for _, n in sorted(v)[:5]] for d, v in want.items()}
    for blocks in (1, 3):
        got = {}
        for r in nearest_documents(weights, doc_df, 5, metric, blocks=blocks).orderBy("doc_id", "rank").collect():
            got.setdefault(r["doc_id"], []).append(r["neighbor_id"])
        assert got == want


def test_string_keys_order_by_code_point(spark):
    rows = [("B", "x", 1.0), ("a", "x", 0.5), ("a", "y", 1.0)]
    weights = spark.createDataFrame(rows, "doc_id string, term string, weight double")
    docs = spark.createDataFrame([("B",), ("a",)], "doc_id string")
    got = [tuple(r) for r in pairwise_distances(weights, docs, "one_sided", blocks=2).collect() if r[0] != r[1]]
    assert got == [("B", "a", 0.5)]


def test_memory_of_a_tile_does_not_follow_its_shared_terms():
    rng = np.random.default_rng(5)
    docs, own, vocabulary = 200, 3000, 30_000
    block = lambda: _Side(np.arange(docs), np.repeat(np.arange(docs), own), np.concatenate([rng.permutation(vocabulary)[:own] for _ in range(docs)]), rng.random(docs * own))
    a, b = block(), block()
    tracemalloc.start()
    dot, _, _ = pair_sums(a, b, vocabulary, want_sh=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    dense_a, dense_b = (np.zeros((docs, vocabulary)) for _ in "ab")
    dense_a[a.doc, a.term], dense_b[b.doc, b.term] = a.w, b.w
    assert np.allclose(dot, dense_a @ dense_b.T)
    assert peak < 100 << 20
