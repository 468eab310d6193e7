import hashlib
import random

import numpy as np
from tomesim.llm.repeated_bytes import remove_repeated_bytes
from tomesim.llm.windows import sliding_argmin


def test_sliding_argmin():
    values = np.random.default_rng(1).integers(0, 9, 200)
    for width in (1, 2, 7, 64):
        assert sliding_argmin(values, width).tolist() == [i + int(np.argmin(values[i : i + width])) for i in range(201 - width)]


def without_repeats(rows, length):
    """Every row's bytes without those in a string seen earlier, window by window."""
    seen, out = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = [False] * len(data)
        for s in range(len(data) - length + 1 if i is not None else 0):
            first = seen.setdefault(data[s : s + length], (i, s))
            if first < (i, s):
                gone[s : s + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    return out


def test_kept_bytes_equal_brute_force(spark):
    rng = random.Random(10)
    prose = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [prose(n) for n in (90, 110, 150, 400)]
    rows = [(i, prose(rng.randint(0, 200)) + rng.choice(shared)[rng.randint(0, 40) :] + prose(30) + rng.choice(shared)) for i in range(50)]
    rows += [(60, None), (61, ""), (62, "a" * 700), (63, "ab" * 300), (64, "a" * 120), (65, rows[3][1]), (None, rows[3][1]), (66, "x" + rows[4][1])]
    docs = spark.createDataFrame([(*r, 5, 6) for r in rows], "doc_id int, text string, start int, n int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeated_bytes(docs).collect()}
    assert got == without_repeats(rows, 100)
