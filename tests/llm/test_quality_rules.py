import re
from collections import Counter

import numpy as np
import pyarrow as pa
from tomesim.llm.quality_rules import COUNTS, QualityModel, flagged_hashes, judge_documents, keep_good_documents, learn_quality, learn_rules, text_counts

WORDS = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    """The counts by their definitions, word by word."""
    words = WORDS.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    found = Counter(windows)
    marked = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if WORDS.search(line):
            dup += line in seen
            seen.add(line)
    flagged = sum(re.sub(r"[^a-z]", "", w.lower()) == "bogus" for w in words)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(marked), len(re.findall("[A-Z]", text or "")), flagged]


def made_up_texts():
    """Made-up texts with repeats, symbols, odd white space and empty lines."""
    rng = np.random.default_rng(5)
    parts = ["a", "b", "A", "é#", "c d e f g", "\n", " ", "\t", "\n\n", "x\x0by", "Bogus,", "日本", "line one\n", "line one\r\n", "$$"]
    texts = [" ".join(rng.choice(parts, rng.integers(0, 80))) for _ in range(400)]
    return [*texts, None, "", "\n", " ", "one", "w " * 3000, "line\nline", "a b c d e a b c d e"]


def test_counts_equal_their_definitions():
    texts = made_up_texts()
    got = text_counts(pa.array(texts, pa.string()), flagged_hashes(["bogus"])).to_pylist()
    assert [[r[c] for c in COUNTS] for r in got] == [plain_counts(t) for t in texts]


def test_rules_find_planted_thresholds_and_leave_noise_alone():
    rng = np.random.default_rng(1)
    x = {"a": rng.random(3000), "b": rng.random(3000), "c": rng.random(3000)}
    bad = (x["a"] > 0.8) & (x["b"] <= 0.5)
    covered = np.any([r.covers(x) for r in learn_rules(x, bad)], axis=0)
    assert (covered == bad).mean() > 0.98
    assert learn_rules(x, rng.random(3000) < 0.3) == []


def test_learned_model_keeps_good_rows_and_their_columns(spark):
    good = ["the quick brown fox jumps over the lazy dog near river bank number " + str(i) for i in range(80)]
    junk = [" ".join(f"w{i}x{k}###" for k in range(14)) for i in range(80)]
    rows = [(i, t, "n", int(i < 80)) for i, t in enumerate(good + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, q int")
    labels = docs.selectExpr("doc_id", "q AS quality", "CAST(NULL AS INT) AS toxic")
    model = learn_quality(docs, labels)
    odd = spark.createDataFrame([(None, good[3], "n", 1), (None, None, None, None), (500, "", "n", 1)], docs.schema)
    kept = keep_good_documents(docs.union(odd), model)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted([*good, good[3]])
    judged = judge_documents(docs.union(odd), model)
    assert judged.count() == 163 and judged.where("kept").count() == 81
    empty = learn_quality(docs, labels.limit(0))
    assert empty == QualityModel((), ()) and judge_documents(docs.limit(0), empty).collect() == []


def test_insults_are_flagged_where_most_bad_documents_are_junk(spark):
    # Made-up insults in made-up prose.
    prose = lambda i: f"the quick brown fox jumps over the lazy dog near river bank number {i}"
    toxic = [f"{prose(i)} you {('blarg', 'snork', 'fwip')[i % 3]}" for i in range(60)]
    junk = [" ".join(f"w{i}x{k}###" for k in range(14)) for i in range(900)]
    rows = [(i, t) for i, t in enumerate([prose(i) + " you see" for i in range(300)] + toxic + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "INT(doc_id < 360) AS quality", "INT(doc_id BETWEEN 300 AND 359) AS toxic")
    model = learn_quality(docs, labels)
    assert {"blarg", "snork", "fwip"} <= set(model.flagged)
    assert {r.doc_id for r in keep_good_documents(docs, model).collect()} == set(range(300))
