import re

import numpy as np
import pyarrow as pa
from tomesim.llm.periodic_runs import CommonExtensions, run_digests, text_runs

WORDS = re.compile("[^\x20\x09-\x0d]+")


def plain_runs(words, times=4, least=6):
    """Every maximal stretch of each period, kept for its smallest period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, times * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Made-up texts of few different words, many of them periodic."""
    rng = np.random.default_rng(3)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "ab ab\tab\nab ab ab é"]
    for _ in range(300):
        words = list(rng.choice(list("abcdé"), rng.integers(0, 60)))
        for _ in range(rng.integers(0, 3)):
            unit = list(rng.choice(list("abxyz"), rng.integers(1, 12)))
            words += (unit * 9)[: rng.integers(1, 9 * len(unit))] + list(rng.choice(list("abc"), rng.integers(0, 9)))
        texts.append("".join(w + rng.choice([" ", "\n", " \t"]) for w in words))
    return texts


def test_runs_and_collapsed_texts_equal_their_definitions():
    texts = made_up_texts()
    for text, got in zip(texts, text_runs(pa.array(texts, pa.string())).to_pylist(), strict=True):
        words = WORDS.findall(text or "")
        runs = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == runs
        assert got["collapsed"] == plain_collapse(words, runs)


def test_long_texts_of_one_period():
    unit = [f"w{i}" for i in range(997)]
    long = "x " + " ".join((unit * 60)[:50_000]) + " y"
    got = text_runs(pa.array([long, "same " * 30_000])).to_pylist()
    assert got[0]["runs"] == [{"start": 1, "length": 50_000, "period": 997}]
    assert got[0]["collapsed"] == "x " + " ".join(unit) + " y"
    assert got[1] == {"runs": [{"start": 0, "length": 30_000, "period": 1}], "collapsed": "same"}


def test_common_extensions_equal_word_by_word_comparison():
    rng = np.random.default_rng(4)
    words = np.tile(rng.integers(1, 4, 70).astype(np.uint64), 12)
    words[rng.integers(0, len(words), 12)] = 9
    a, b = np.sort(rng.integers(0, len(words), (2, 4000)), axis=0)
    a, b = a[a < b], b[a < b]
    want = [next((k for k in range(len(words) - y) if words[x + k] != words[y + k]), len(words) - y) for x, y in zip(a, b, strict=True)]
    assert CommonExtensions(words, len(words))(a, b, len(words) - b).tolist() == want


def test_digests_of_documents(spark):
    rows = [(1, "a b a b a b a b c", "x"), (2, None, "x"), (None, "q", None), (1, "a b a b a b a b c", "x"), (3, "t t t t t t u u u u u u", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(map(tuple, run_digests(docs).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect()), key=str)
    assert got == [(1, 1, 0, 8, 2, 4000), (1, 1, 0, 8, 2, 4000), (2, 0, None, None, None, None), (3, 2, 0, 6, 1, 6000), (None, 0, None, None, None, None)]
    assert run_digests(docs.limit(0)).count() == 0
