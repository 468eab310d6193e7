"""Groups of similar books: settled, complete, and equal books together."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tomesim.operators.grouping import group_documents
from tomesim.plans.shelf import Shelf, group_books


def _scaled(rows):
    """Unit vectors of ``(doc, term, weight)`` rows as a matrix, with the documents in order."""
    docs, terms = sorted({r[0] for r in rows}), {t: i for i, t in enumerate(sorted({r[1] for r in rows}))}
    x = np.zeros((len(docs), len(terms)))
    for d, t, w in rows:
        x[docs.index(d), terms[t]] = w
    return docs, x / np.linalg.norm(x, axis=1, keepdims=True)


def _check(rows, got, groups):
    docs, x = _scaled(rows)
    assert all(got[d] is None for d in got if d not in docs)
    group = np.array([got[d] for d in docs])
    distinct = {tuple(np.round(v, 9)): set() for v in x}
    for v, g in zip(x, group, strict=True):
        distinct[tuple(np.round(v, 9))].add(g)
    assert all(len(g) == 1 for g in distinct.values())
    assert set(group) == set(range(min(groups, len(distinct))))
    centres = np.array([x[group == g].mean(0) for g in range(group.max() + 1)])
    far = np.linalg.norm(x[:, None] - centres[None], axis=2)
    assert (far[np.arange(len(x)), group] - far.min(1) > 1e-6).sum() <= 0.01 * len(x)
    return group


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_shelf_is_settled(spark, data_dir, scale):
    shelf = Shelf.from_tables(spark, f"{data_dir}/{scale}")
    got = {r.doc_id: r.group_id for r in group_books(spark, f"{data_dir}/{scale}").collect()}
    assert set(got) == {r.doc_id for r in shelf.docs().collect()}
    _check([tuple(r) for r in shelf.weights().collect()], got, 12)


def test_copies_and_kinds_of_documents(spark):
    """Made-up counts: five kinds of documents, some with all counts doubled or tripled, and one without a weight."""
    rng = np.random.default_rng(5)
    counts = defaultdict(int)
    for d in range(300):
        counts[d, "all"] = 1
        for t in rng.integers(0, 12, 25):
            counts[d, f"kind{d % 5}-{t}"] += 1
    for d in range(300, 420):
        for (e, t), n in [(k, n) for k, n in counts.items() if k[0] == d % 7]:
            counts[d, t] = n * (1 if t == "all" else d % 3 + 1)
    counts[999, "all"] = 7
    rows = [(d, t, int(n)) for (d, t), n in counts.items()]
    n_docs, df = len({r[0] for r in rows}), defaultdict(int)
    for _, t, _ in rows:
        df[t] += 1
    weights = [(d, t, n * math.log2(n_docs / df[t])) for d, t, n in rows if df[t] < n_docs]
    frame = spark.createDataFrame(rows, "doc_id long, term string, freq long")
    got = {r.doc_id: r.group_id for r in group_documents(frame, 5).collect()}
    _check(weights, got, 5)
    assert got[999] is None and len(got) == 421
    few = frame.where("doc_id in (0, 1, 300, 301, 307, 999)")
    assert len({r.group_id for r in group_documents(few, 12).collect()} - {None}) <= 4
    assert group_documents(frame.limit(0)).count() == 0
