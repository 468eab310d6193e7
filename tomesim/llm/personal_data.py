"""Personal data in texts, found by anchors and local parsers.

One pass of an Aho-Corasick automaton finds the few characters that such data
cannot be without: an at-sign, a plus before a digit, digits next to each other or
before a dot, the end of a URL scheme, and words that announce an account or a
secret.  At each anchor a small parser expands to the exact boundaries and checks
what it found: the checksum of a card or bank account, the parts of an address.
The rest of the text is never looked at again.
"""

from __future__ import annotations

import functools
import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed; the first four have fixed forms.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "account", "secret")
FIXED_KINDS = KINDS[:4]

#: Words that announce an account number, a bank account or a secret value.
CUES = {
    "account": ("account", "acct", "passport", "ssn", "social security", "customer no", "tax id"),
    "iban": ("iban",),
    "secret": ("password", "passwd", "api_key", "api-key", "apikey", "secret", "token"),
}

LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
DIGITS = frozenset(string.digits)
SCHEME_CHARS = frozenset(string.ascii_letters + string.digits + "+.-")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_INFO = re.compile(r"[^\s/?#@\"'<>:]+:[^\s/?#@\"'<>]+@[A-Za-z0-9.-]+")
#: What may stand between a cue and its value.
LINK = r"(?:[ \t]*(?:number|no\.?|nr\.?|#))?[\"']?[ \t]*(?:[:=#]|is)?[ \t]*[\"']?"
VALUES = {
    "account": re.compile(LINK + r"([0-9]+(?:[ -][0-9]+)*|[A-Z]{1,2}[0-9]{5,})(?![A-Za-z0-9])"),
    "iban": re.compile(LINK + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])"),
    "secret": re.compile(r"[\"']?[ \t]*[:=][ \t]*[\"']?([^\s\"',;]{8,})"),
}


def _digits(text: str) -> str:
    return "".join(c for c in text if c in DIGITS)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn checksum of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_iban(value: str) -> bool:
    """Whether an international bank account number leaves 1 modulo 97."""
    compact = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


class _Finder:
    """Spans of one text; ``done`` is where the last match of each kind ended, since those don't overlap."""

    def __init__(self, text: str):
        self.text = text
        self.done = dict.fromkeys(KINDS, 0)
        self.spans: list[tuple[int, int, int]] = []

    def _take(self, kind: str, start: int, end: int, valid: bool) -> None:
        self.done[kind] = end
        if valid:
            self.spans.append((KINDS.index(kind), start, end))

    def _left(self, kind: str, at: int, chars: frozenset[str]) -> int:
        """Start of the run of ``chars`` before a position, after the last match."""
        while at > self.done[kind] and self.text[at - 1] in chars:
            at -= 1
        return at

    def email(self, at: int) -> None:
        start, domain = self._left("email", at, LOCAL_CHARS), DOMAIN.match(self.text, at + 1)
        if domain and start < at:
            self._take("email", start, domain.end(), True)

    def ip(self, at: int) -> None:
        if at >= self.done["ip"]:
            start = self._left("ip", at, DIGITS)
            match = IP.match(self.text, start)
            if match:
                self._take("ip", start, match.end(), all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in match[0].split(".")))

    def card(self, at: int) -> None:
        if at >= self.done["card"]:
            match = CARD.match(self.text, at)
            digits = _digits(match[0])
            self._take("card", at, match.end(), 13 <= len(digits) <= 19 and passes_luhn(digits))

    def phone(self, at: int) -> None:
        match = PHONE.match(self.text, at)
        if match:
            self._take("phone", at, match.end(), 9 <= len(_digits(match[0])) <= 15)

    def login(self, at: int) -> None:
        start, user = self._left("login", at, SCHEME_CHARS), USER_INFO.match(self.text, at + 3)
        if user and start < at:
            self._take("login", start, user.end(), True)

    def cued(self, kind: str, at: int, end: int) -> None:
        if at < self.done[kind] or (at and self.text[at - 1].isalnum()):
            return
        match = VALUES[kind].match(self.text, end)
        if match:
            value = match[1]
            valid = {"account": 6 <= len(_digits(value)) <= 20, "secret": bool(_digits(value))}.get(kind)
            self._take(kind, match.start(1), match.end(1), is_iban(value) if valid is None else valid)


@functools.cache
def anchors():
    """The automaton; its values are the parser of an anchor and the anchor's length."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("email", 1))
    automaton.add_word("://", ("login", 3))
    for a in string.digits:
        automaton.add_word(f"+{a}", ("phone", 2))
        automaton.add_word(f"{a}.", ("ip", 2))
        for b in string.digits:
            for gap in ("", " ", "-"):
                automaton.add_word(a + gap + b, ("card", 2 + len(gap)))
    for kind, cues in CUES.items():
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Sorted (index in KINDS, start, end) of the personal data in a text, in code points."""
    if not text:
        return []
    finder = _Finder(text)
    for last, (kind, size) in anchors().iter(text):
        at = last - size + 1
        if kind in CUES:
            finder.cued(kind, at, last + 1)
        else:
            getattr(finder, kind)(at)
    return sorted(finder.spans)


def personal_spans(text: Column) -> Column:
    """Array of (kind, start, end) of a text's personal data, by kind as in KINDS, then start; empty for null.

    Spans of one kind don't overlap; those of different kinds may.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [find_spans(t.as_py()) for t in texts]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in r] for r in rows], kind)

    return find(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in the text replaced by its kind, as in ``<email>``.

    Of overlapping spans, the one that starts first is replaced, with all the others reach.
    A null text stays null.
    """

    def masked(text: str) -> str:
        parts, end = [], 0
        for start, stop, kind in sorted((a, b, k) for k, a, b in find_spans(text)):
            if start >= end:
                parts += [text[end:start], f"<{KINDS[kind]}>"]
            end = max(end, stop)
        return "".join([*parts, text[end:]])

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([None if (v := t.as_py()) is None else masked(v) for t in texts], pa.string())

    return docs.withColumn(text_col, mask(F.col(text_col)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: how much of each fixed kind, a digest of those spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in FIXED_KINDS]
    fixed = F.filter("found", lambda s: s["kind"].isin(*FIXED_KINDS))
    return found.select("doc_id", *counts, F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
