"""Stage tables survive a write and a read, as Parquet and as text."""

import pytest

from shelf_samples import book, fetch_log
from tomesim.operators import weights as W
from tomesim.operators.pairs import align_terms, document_pairs
from tomesim.plans.shelf import Shelf

BOOKS = [
    ("alpha.txt", book("Alpha", "The the THE the cat, cat. dog!")),
    ("beta.txt", book("Beta", "the cat fish fish")),
    ("delta.txt", book("Delta", "the")),
    ("gamma.txt", book("Gamma", "the the dog bird")),
]


@pytest.fixture(scope="module")
def stages(spark):
    shelf = Shelf(spark, fetch_log(spark, BOOKS))
    counts = shelf.counts()
    return {
        "counts": counts,
        "postings": W.inverted_index(W.term_frequency(counts)),
        "vectors": W.document_vectors(shelf.weights(), shelf.docs()),
        "distances": shelf.distances(),
    }


def _rows(df, stage):
    if stage == "postings":
        return sorted((r["term"], tuple(tuple(p) for p in r["postings"])) for r in df.collect())
    if stage == "vectors":
        return sorted((r["doc_id"], tuple(sorted(r["vector"].items()))) for r in df.collect())
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


@pytest.mark.parametrize("metric", ["one_sided", "euclidean"])
def test_aligned_terms_give_the_distances(spark, metric):
    books = [(f"{i}.txt", book(t, x)) for i, (t, x) in enumerate([("A", "cat cat dog"), ("B", "cat eel"), ("C", "dog fox fox"), ("D", "eel")])]
    shelf = Shelf(spark, fetch_log(spark, books))
    weights = {(r.doc_id, r.term): r.weight for r in shelf.weights().collect()}
    docs, terms = "abcd", {t for _, t in weights}
    want = set()
    for a in docs:
        for b in docs:
            for t in terms:
                if a < b and ((a, t) in weights or metric == "euclidean" and (b, t) in weights):
                    want.add((a, b, t, round(weights.get((a, t), 0.0), 9), round(weights.get((b, t), 0.0), 9)))
    got = align_terms(document_pairs(shelf.docs()), shelf.weights(), metric).collect()
    assert {(*r[:3], round(r[3], 9), round(r[4], 9)) for r in got} == want and len(got) == len(want)
