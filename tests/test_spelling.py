"""The most similarly spelled keys against a comparison of everything with everything."""

import re

import numpy as np
import pytest

from tomesim.functions.edits import edit_distances
from tomesim.operators.spelling import nearest_spellings
from tomesim.plans.console import loaded_matrix, lookup_misses, suggest_titles


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(form, keys):
    return min((edits(form, f), k) for f, k in keys)


@pytest.mark.parametrize("radii", [(0, 1, 3), (2,), (4,), ()])
def test_nearest_of_made_up_words(spark, radii):
    rng = np.random.default_rng(6)
    words = {"".join(rng.choice(list("abé🙂"), rng.integers(0, 12))) for _ in range(160)}
    keys = [(w, f"k{i:03d}") for i, w in enumerate(sorted(words)[::2])] + [("ab", "a-second-key"), ("ab", "another"), (None, "none")]
    values = [(w,) for w in sorted(words)] * 2 + [("abababababababababab",), (None,)]
    got = nearest_spellings(spark.createDataFrame(values, "form string"), spark.createDataFrame(keys, "form string, key string"), radii, tile_rows=30)
    want = {(f, k, e) for f in {v[0] for v in values} - {None} for e, k in [nearest(f, [p for p in keys if p[0] is not None])]}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_a_tile_is_measured_at_once():
    rng = np.random.default_rng(7)
    words = lambda n, least, most: ["".join(rng.choice(list("abcé🙂"), rng.integers(least, most + 1))) for _ in range(n)]
    values, keys = [*words(50, 0, 90), "", "zz"], [*words(30, 1, 64), "a" * 64]
    assert edit_distances(values, keys).tolist() == [[edits(v, k) for k in keys] for v in values]


def test_keys_of_any_length(spark):
    keys = [("", "empty"), ("ab" * 32, "64"), ("ab" * 33, "66"), ("ab" * 50, "100")]
    values = ["abcdefgh", "ab" * 31 + "xyxy", "ab" * 34 + "xyxyxy", "ab" * 48 + "xyxyx", "x"]
    got = nearest_spellings(spark.createDataFrame([(v,) for v in values], "form string"), spark.createDataFrame(keys, "form string, key string"), ())
    assert {tuple(r) for r in got.collect()} == {(v, k, e) for v in values for e, k in [nearest(v, keys)]}


def test_no_keys_or_no_values(spark):
    none, one = spark.createDataFrame([], "form string, key string"), spark.createDataFrame([("a", "a")], "form string, key string")
    assert nearest_spellings(one, none).count() == 0 and nearest_spellings(none, one).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_suggestions_for_logged_misses(spark, data_dir, scale):
    def form(title):
        return re.sub("[ \t\n\x0b\f\r]", "", title).lower()

    folder = f"{data_dir}/{scale}"
    keys = [(form(r.doc_id), r.doc_id) for r in loaded_matrix(spark, folder).select("doc_id").distinct().collect()]
    typed = sorted({r.typed for r in lookup_misses(spark, folder).collect()} - {None})
    got = {r.typed: (r.edits, r.suggestion) for r in suggest_titles(spark, folder).collect()}
    assert set(got) == {t for t in typed if form(t)}
    assert all(got[t] == nearest(form(t), keys) for t in typed[::9] if form(t))
