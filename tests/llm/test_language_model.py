import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F
from tomesim.llm.language_model import FAILURE_COUNTS, _grams, _tokens, score_documents


def expected(rows):
    """Tokens, known tokens, base score and score of each text, word by word."""
    split = lambda t: [*(t or "").lower().split(), None]
    train = [split(t) for i, t in rows if i % 3]
    one = Counter(w for t in train for w in t)
    two = Counter(p for t in train for p in zip([None, *t], t))
    three = Counter(p for t in train for p in zip([None, *t], t, t[1:]))
    total, out = sum(one.values()), {}
    for i, t in rows:
        base = score = 0.0
        words = [None, *split(t)]
        for at in range(1, len(words)):
            low = p = (one[words[at]] + 1) / (total + len(one) + 1)
            p = (two[tuple(words[at - 1 : at + 1])] + FAILURE_COUNTS[0] * p) / (one[words[at - 1]] + FAILURE_COUNTS[0])
            if at > 1:
                p = (three[tuple(words[at - 2 : at + 1])] + FAILURE_COUNTS[1] * p) / (two[tuple(words[at - 2 : at])] + FAILURE_COUNTS[1])
            base += math.log10(low)
            score += math.log10(p)
        out[i] = (len(split(t)), sum(one[w] > 0 for w in split(t)), round(base, 6), round(score, 6))
    return out


def test_scores_equal_a_plain_model(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["a", "b", "The", "the", "cat", "sat", "rare" + str(i)], k=rng.randint(0, 30)))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, "\n\t"), (43, "unseen words here"), (45, "unseen again"), (46, "long text " * 30_000), (1, rows[1][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, bucket int")
    got = score_documents(docs, F.col("doc_id") % 3 != 0, bucket_bytes=1500, range_bytes=400).collect()
    assert len(got) == len(rows)
    plain = expected(rows)
    # The long text adds up 60,000 logarithms, so scores are compared to a relative error.
    for r in got:
        n_tokens, n_known, base, score = plain[r.doc_id]
        assert (r.n_tokens, r.n_known) == (n_tokens, n_known)
        assert math.isclose(r.base_score, base, rel_tol=1e-6, abs_tol=1e-5) and math.isclose(r.score, score, rel_tol=1e-6, abs_tol=1e-5)
    assert {r.held_out for r in got if r.doc_id % 3 == 0} == {True}
    assert score_documents(docs.limit(0), F.lit(True)).collect() == []
    assert {r.train_tokens for r in score_documents(docs, F.lit(None).cast("boolean")).collect()} == {0}


def test_ngrams_of_a_text_do_not_depend_on_its_neighbours():
    first, second = (pa.chunked_array([texts]) for texts in (["a b", "c", ""], ["", "c", "a b"]))
    grams = lambda texts: {g for row in _grams(*_tokens(texts)) for g in row.tolist()}
    assert grams(first) == grams(second)
