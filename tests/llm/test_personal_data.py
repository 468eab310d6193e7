import hashlib
import re
import time

import numpy as np
from tomesim.llm.personal_data import document_personal_data, find_spans, is_iban, mask_personal_data, passes_luhn, personal_spans

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    """The fixed kinds by a search of the whole text for each pattern."""
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 * (d > 9) for d in double) % 10 == 0
            keep = (True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 13 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)
            if keep[kind]:
                out.append((kind, *m.span()))
    return out


def test_fixed_kinds_equal_a_search_of_the_whole_text():
    """Made-up texts of pieces that resemble addresses and numbers."""
    rng = np.random.default_rng(8)
    parts = ["@", "a", "b.c", ".", "..", "-", "+", "+1", " ", "  ", "(", ")", "1", "12", "255", "256", "0", "é", "x@y.z", "1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1111", "+44 20 7946 0958", "\n", "%_"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        got = [s for s in find_spans(text) if s[0] < 4]
        assert got == plain_spans(text), text
        found += len(got)
    assert found > 10_000


def test_long_runs_are_read_in_one_go():
    for unit in ("1", "1.", "a", "@", "+1", "a@", "1 ", "+1(", "://", "://a:b:", "token=", "account 1 "):
        text = unit * (2_000 // len(unit))
        assert [s for s in find_spans(text) if s[0] < 4] == plain_spans(text)
        started = time.monotonic()
        find_spans(unit * 300_000)
        assert time.monotonic() - started < 20


def test_announced_values_and_logins():
    """Invented numbers and passwords."""
    texts = {
        "IBAN: GB82 WEST 1234 5698 7654 32.": ("iban", "GB82 WEST 1234 5698 7654 32"),
        "his account number is 1234-567890, he said": ("account", "1234-567890"),
        'token = "04dbebab91ab"': ("secret", "04dbebab91ab"),
        "see ftp://ann:pw1@files.example/x": ("login", "ftp://ann:pw1@files.example"),
    }
    for text, (kind, value) in texts.items():
        start = text.index(value)
        assert kind in str(mask_kinds(text)) and (start, start + len(value)) in [s[1:] for s in find_spans(text)]
    clean = ["iban GB82 WEST 1234 5698 7654 33", "the account of 1849 was long", "a token of friendship", "https://example.com/a:b", "tokens=12345678", None, ""]
    assert [find_spans(t) for t in clean] == [[]] * len(clean)
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112") and is_iban("DE89370400440532013000")


def mask_kinds(text):
    from tomesim.llm.personal_data import KINDS

    return [KINDS[k] for k, _, _ in find_spans(text)]


def test_columns(spark):
    """Invented addresses."""
    docs = spark.createDataFrame([(1, "é mail ann@a.example, then 10.0.0.1"), (2, None), (2, None), (3, "")], "spans long, text string")
    got = docs.select("spans", personal_spans(docs.text).alias("found")).orderBy("spans").collect()
    assert [tuple(s) for s in got[0].found] == [("email", 7, 20), ("ip", 27, 35)] and [r.found for r in got[1:]] == [[], [], []]
    masked = mask_personal_data(docs).orderBy("spans").collect()
    assert [r.text for r in masked] == ["é mail <email>, then <ip>", None, None, ""]
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_documents_equal_a_search_of_the_whole_text(spark, data_dir):
    kinds = ("email", "ip", "card", "phone")
    for scale in ("sf0.001", "odd"):
        docs = dict(spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").select("doc_id", "text").collect())
        for row in document_personal_data(spark, f"{data_dir}/{scale}").collect():
            want = plain_spans(docs[row.doc_id])
            joined = ",".join(f"{kinds[k]}:{a}:{b}" for k, a, b in want)
            assert [row[f"n_{k}"] for k in kinds] == [sum(w[0] == i for w in want) for i in range(4)]
            assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and row.spans.startswith(joined)
