"""Top-k cut-offs, ties and degenerate corpora."""

from pyspark.sql import functions as F

from tomesim.operators import weights as W
from tomesim.operators.distance import nearest_documents, pairwise_distances
from tomesim.operators.neighbors import nearest_neighbors
from tomesim.operators.terms import count_document_terms


def _matrix(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, neighbor_id string, distance double")


def test_top_k_keeps_the_closest(spark):
    rows = [("q", f"d{i:02d}", float(36 - i)) for i in range(1, 36)]
    got = nearest_neighbors(_matrix(spark, rows), 30).orderBy("rank").collect()
    assert [r["neighbor_id"] for r in got] == [f"d{i:02d}" for i in range(35, 5, -1)]
    assert got[0]["neighbor_id"] == "d35" and got[0]["rank"] == 1


def test_ties_break_by_key(spark):
    rows = [("q", f"d{i:02d}", 1.0) for i in range(1, 36)]
    got = nearest_neighbors(_matrix(spark, rows), 30).orderBy("rank").collect()
    assert [r["neighbor_id"] for r in got] == [f"d{i:02d}" for i in range(1, 31)]


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _run(spark, texts, metric="one_sided", strategy="tiled"):
    counts = count_document_terms(_table(spark, texts))
    docs = W.document_list(counts)
    weights = W.tfidf_weights(counts)
    dist = pairwise_distances(weights, docs, metric, strategy, blocks=2)
    near = nearest_documents(weights, docs, 30, metric, strategy, blocks=2)
    return counts, weights, dist, near


def test_empty_corpus(spark):
    counts, weights, dist, near = _run(spark, [])
    assert W.corpus_size(counts).first()["n_docs"] == 0
    assert dist.count() == 0 and near.count() == 0
    assert "distance" in dist.columns


def test_one_document(spark):
    counts, weights, dist, near = _run(spark, ["a b"])
    assert weights.count() == 0
    assert [tuple(r) for r in dist.collect()] == [(0, 0, 0.0)]
    assert near.count() == 0


def test_two_identical_documents(spark):
    for strategy in ("tiled", "join"):
        _, weights, one, _ = _run(spark, ["a b", "a b"], "one_sided", strategy)
        assert weights.count() == 0
        assert sorted(tuple(r) for r in one.collect()) == [(0, 0, 0.0), (1, 1, 0.0)]
        _, _, euc, _ = _run(spark, ["a b", "a b"], "euclidean", strategy)
        assert sorted(tuple(r) for r in euc.collect()) == [(0, 0, 0.0), (0, 1, 0.0), (1, 1, 0.0)]


def test_duplicates_are_at_zero(spark):
    for strategy in ("tiled", "join"):
        _, _, dist, _ = _run(spark, ["a b", "a b", "c"], "one_sided", strategy)
        got = {(r["doc_a"], r["doc_b"]): r["distance"] for r in dist.collect()}
        assert got[(0, 1)] == 0.0


def test_repeated_keys_merge(spark):
    counts = count_document_terms(spark.createDataFrame([(1, "a b"), (1, "a"), (2, None)], "doc_id long, text string"))
    assert {(r["doc_id"], r["term"]): r["freq"] for r in counts.collect()} == {(1, "a"): 2, (1, "b"): 1}


def test_missing_weights_mean_zero(spark):
    counts, weights, dist, near = _run(spark, ["x y", "y z", "q r s", "x"])
    assert dist.where(F.isnan("distance")).count() == 0
    assert near.groupBy("doc_id").count().where("count > 3").count() == 0
