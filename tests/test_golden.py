"""The four-book golden corpus, derived by hand, through every stage and option."""

import math

import pytest
from pyspark.sql import functions as F

from shelf_samples import book, fetch_log
from tomesim.operators import weights as W
from tomesim.operators.distance import nearest_documents, pairwise_distances
from tomesim.operators.neighbors import neighbor_listing
from tomesim.plans.shelf import Shelf

BOOKS = [
    ("alpha.txt", book("Alpha", "The the THE the cat, cat. dog!")),
    ("beta.txt", book("Beta", "the cat fish fish")),
    ("delta.txt", book("Delta", "the")),
    ("gamma.txt", book("Gamma", "the the dog bird")),
    ("omega.txt", "Title: Omega\nthe cat\n"),
]


@pytest.fixture(scope="module")
def shelf(spark):
    return Shelf(spark, fetch_log(spark, BOOKS))


def _vectors(shelf, tf_scope):
    v = W.document_vectors(shelf.weights(tf_scope), shelf.docs())
    return {r["doc_id"]: dict(r["vector"]) for r in v.collect()}


def test_counts(shelf):
    got = {(r["doc_id"], r["term"]): r["freq"] for r in shelf.counts().collect()}
    assert got == {
        ("alpha", "the"): 4, ("alpha", "cat"): 2, ("alpha", "dog"): 1,
        ("beta", "the"): 1, ("beta", "cat"): 1, ("beta", "fish"): 2,
        ("delta", "the"): 1,
        ("gamma", "the"): 2, ("gamma", "dog"): 1, ("gamma", "bird"): 1,
    }


def test_statistics(shelf):
    idf = {r["term"]: (r["df"], r["idf"]) for r in W.inverse_document_frequency(shelf.counts()).collect()}
    assert idf == {"the": (4, 0.0), "cat": (2, 1.0), "dog": (2, 1.0), "fish": (1, 2.0), "bird": (1, 2.0)}
    assert W.corpus_size(shelf.counts()).first()["n_docs"] == 4
    assert W.max_frequency(shelf.counts()).first()["max_freq"] == 4


@pytest.mark.parametrize(
    "scope, expected",
    [
        ("corpus", {"alpha": {"cat": 0.5, "dog": 0.25}, "beta": {"cat": 0.25, "fish": 1.0}, "delta": {},
                    "gamma": {"bird": 0.5, "dog": 0.25}}),
        ("document", {"alpha": {"cat": 0.5, "dog": 0.25}, "beta": {"cat": 0.5, "fish": 2.0}, "delta": {},
                      "gamma": {"bird": 1.0, "dog": 0.5}}),
    ],
)
def test_vectors(shelf, scope, expected):
    assert _vectors(shelf, scope) == expected


def test_inverted_index(shelf):
    postings = {r["term"]: [tuple(p) for p in r["postings"]]
                for r in W.inverted_index(W.term_frequency(shelf.counts())).collect()}
    assert postings["cat"] == [("alpha", 2, 4), ("beta", 1, 4)]
    assert len(postings["the"]) == 4


EXPECTED = {
    ("corpus", "one_sided"): {("alpha", "beta"): 0.353553, ("alpha", "delta"): 0.559017, ("alpha", "gamma"): 0.5,
                              ("beta", "delta"): 1.030776, ("beta", "gamma"): 1.030776},
    ("corpus", "euclidean"): {("alpha", "beta"): 1.060660, ("alpha", "delta"): 0.559017, ("alpha", "gamma"): 0.707107,
                              ("beta", "delta"): 1.030776, ("beta", "gamma"): 1.172604, ("delta", "gamma"): 0.559017},
    ("document", "euclidean"): {("alpha", "beta"): 2.015564, ("alpha", "delta"): 0.559017,
                                ("alpha", "gamma"): 1.145644, ("beta", "delta"): 2.061553,
                                ("beta", "gamma"): 2.345208, ("delta", "gamma"): 1.118034},
}


@pytest.mark.parametrize("strategy", ["tiled", "join"])
@pytest.mark.parametrize("blocks", [1, 3])
@pytest.mark.parametrize("scope, metric", list(EXPECTED))
def test_distances(shelf, scope, metric, strategy, blocks):
    d = pairwise_distances(shelf.weights(scope), shelf.docs(), metric, strategy, blocks=blocks)
    rows = {(r["doc_a"], r["doc_b"]): r["distance"] for r in d.collect()}
    diagonal = {k: v for k, v in rows.items() if k[0] == k[1]}
    assert diagonal == {(x, x): 0.0 for x in ("alpha", "beta", "delta", "gamma")}
    off = {k: round(v, 6) for k, v in rows.items() if k[0] != k[1]}
    assert off == EXPECTED[(scope, metric)]


@pytest.mark.parametrize("strategy", ["tiled", "join"])
def test_neighbours(shelf, strategy):
    near = nearest_documents(shelf.weights(), shelf.docs(), 30, "one_sided", strategy, blocks=2)
    by_rank = {}
    for r in near.orderBy("doc_id", "rank").collect():
        by_rank.setdefault(r["doc_id"], []).append(r["neighbor_id"])
    assert by_rank == {"alpha": ["beta", "gamma", "delta"], "beta": ["alpha", "delta", "gamma"],
                       "delta": ["alpha", "beta"], "gamma": ["alpha", "beta"]}
    listing = {}
    for r in neighbor_listing(near).orderBy("doc_id", "position").collect():
        listing.setdefault(r["doc_id"], []).append(r["neighbor_id"])
    assert listing["alpha"] == ["beta", "delta", "gamma"]
    two = nearest_documents(shelf.weights(), shelf.docs(), 2, "one_sided", strategy, blocks=2)
    two_listing = {}
    for r in neighbor_listing(two).orderBy("doc_id", "position").collect():
        two_listing.setdefault(r["doc_id"], []).append(r["neighbor_id"])
    assert two_listing == {"alpha": ["beta", "gamma"], "beta": ["alpha", "delta"],
                           "delta": ["alpha", "beta"], "gamma": ["alpha", "beta"]}


def test_one_sided_never_exceeds_euclidean(shelf):
    one = pairwise_distances(shelf.weights(), shelf.docs(), "one_sided", blocks=2)
    euc = pairwise_distances(shelf.weights(), shelf.docs(), "euclidean", blocks=2)
    joined = one.alias("o").join(euc.alias("e"), ["doc_a", "doc_b"])
    assert joined.where(F.col("o.distance") > F.col("e.distance") + 1e-12).count() == 0
    assert all(not math.isnan(r["distance"]) for r in one.collect())
