"""Quality rules learned from labelled documents and applied as one Spark conditional expression.

Every text is described by a few counts.  Fixed rules reject texts that are too
short or repeat themselves; a decision list learned by sequential covering
rejects the rest of the junk.  Each rule of the list is a conjunction of
thresholds: it is grown on two thirds of the labelled rows, condition by
condition, pruned on the other third, and kept only if it is nearly always right
there.  The rows it covers are then set aside and the next rule is grown.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.llm import wordhash

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: At most this many labelled documents train the rules.
TRAINING_ROWS = 20_000
#: At most this many words of each kind of bad documents count as flagged, the most frequent first.
FLAGGED_WORDS = 1_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_flagged"]
STATS_TYPE = "struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ">"

#: What the rules may test, as expressions over the counts.
FEATURES = {
    "n_words": lambda s: s["n_words"],
    "symbols_per_word": lambda s: s["n_symbols"] / s["n_words"],
    "chars_per_word": lambda s: s["word_chars"] / s["n_words"],
    "upper_per_char": lambda s: s["n_upper"] / s["word_chars"],
    "repeats_per_word": lambda s: s["n_repeat_words"] / s["n_words"],
    "n_dup_lines": lambda s: s["n_dup_lines"],
    "n_flagged": lambda s: s["n_flagged"],
    "flagged_per_word": lambda s: s["n_flagged"] / s["n_words"],
}


def flagged_hashes(words: list[str]) -> np.ndarray:
    """Sorted hashes of words, as ``text_counts`` looks them up."""
    if not words:
        return np.zeros(0, np.uint64)
    blobs = [w.encode() for w in words]
    starts = np.cumsum([0] + [len(b) for b in blobs[:-1]])
    return np.sort(wordhash.segment_hashes(np.frombuffer(b"".join(blobs), np.uint8), starts, wordhash.LETTERS))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _repeated_words(words: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """Words of each text that lie in an ``n``-word window found twice or more in that text."""
    at, row = wordhash.gram_positions(bounds, n)
    keys = wordhash.gram_hashes(words, n)[at] + wordhash.mix(row.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int32)
    np.add.at(edge, at[repeated], 1)
    np.add.at(edge, at[repeated] + n, -1)
    return _per_text(np.cumsum(edge[:-1]) > 0, bounds)


def _duplicate_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    begins = np.union1d(np.flatnonzero(data == 10) + 1, offsets[:-1])
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, begins)
    lines = wordhash.segment_hashes(data, begins, wordhash._CODES * (np.arange(256) != 10))[filled]
    row = np.searchsorted(offsets, begins[filled], "right") - 1
    _, first = np.unique(lines + wordhash.mix(row.astype(np.uint64)), return_index=True)
    return np.bincount(row, minlength=len(offsets) - 1) - np.bincount(row[first], minlength=len(offsets) - 1)


def text_counts(texts: pa.Array, flagged: np.ndarray) -> pa.StructArray:
    """The counts that describe each text; a null text counts as empty."""
    parts = [np.zeros((0, len(COUNTS)), np.int64)]
    symbol = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
    upper = (np.arange(256) >= 65) & (np.arange(256) < 91)
    for i, j, data, offsets in wordhash.text_slices(texts):
        if not len(data):
            parts.append(np.zeros((j - i, len(COUNTS)), np.int64))
            continue
        starts, bounds = wordhash.word_starts(data, offsets)
        words = wordhash.segment_hashes(data, starts, wordhash.RAW)
        hits = np.isin(wordhash.segment_hashes(data, starts, wordhash.LETTERS), flagged)
        parts.append(np.column_stack([
            np.diff(bounds),
            _per_text(~wordhash.SPACE[data] & ((data & 0xC0) != 0x80), offsets),
            _per_text(symbol[data], offsets),
            _duplicate_lines(data, offsets, starts),
            _repeated_words(words, bounds, REPEAT_WORDS),
            _per_text(upper[data], offsets),
            _per_text(hits, bounds),
        ]))
    table = np.concatenate(parts)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in table.T], names=COUNTS)


def text_stats(text: Column, flagged: list[str] | None = None) -> Column:
    """The counts of ``text_counts`` as one struct column."""
    hashes = flagged_hashes(flagged or [])
    return F.arrow_udf(lambda texts: text_counts(texts, hashes), STATS_TYPE)(text)


def base_failed(stats: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


@dataclass(frozen=True)
class Rule:
    """Reject a text if every condition (feature, above, threshold) holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return reduce(np.logical_and, [x[f] > t if above else x[f] <= t for f, above, t in self.conditions])

    def column(self, stats: Column) -> Column:
        return reduce(Column.__and__, [FEATURES[f](stats) > t if above else FEATURES[f](stats) <= t for f, above, t in self.conditions])

    def __str__(self) -> str:
        return " and ".join(f"{f} {'>' if above else '<='} {t:g}" for f, above, t in self.conditions)


def _gain(covered: np.ndarray, bad: np.ndarray, before: float) -> float:
    """Information gained on the bad rows still covered."""
    hit = int((covered & bad).sum())
    return hit * (np.log2(hit / covered.sum()) - before) if hit else 0.0


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, most: int = 4) -> Rule | None:
    covered, conditions = np.ones(len(bad), bool), ()
    while len(conditions) < most and (covered & ~bad).any():
        before, best = np.log2((covered & bad).sum() / covered.sum()), (1e-9, None, covered)
        for name, v in x.items():
            values = np.unique(v[covered])
            at = np.unique(np.linspace(0, len(values) - 2, 65).astype(int)) if len(values) > 1 else []
            cuts = [(values[k] + values[k + 1]) / 2 for k in at]
            for t in cuts:
                for above in (True, False):
                    now = covered & (v > t if above else v <= t)
                    gain = _gain(now, bad, before)
                    if gain > best[0]:
                        best = (gain, (name, above, float(t)), now)
        if best[1] is None:
            break
        conditions, covered = (*conditions, best[1]), best[2]
    return Rule(conditions) if conditions else None


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.97, least: int = 3, most: int = 24) -> list[Rule]:
    """An ordered list of rules that cover bad rows; each is nearly always right on rows it was not grown on.

    ``precision`` is asked of each rule on the held-out third (with one good row
    added, so that small counts prove little), ``least`` bad rows there at least.
    """
    held = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most:
        grow, prune = left & ~held, left & held
        if (bad & grow).sum() < least or not (bad & prune).any():
            break
        rule = _grow({k: v[grow] for k, v in x.items()}, bad[grow])
        if rule is None:
            break
        held_x, held_bad = {k: v[prune] for k, v in x.items()}, bad[prune]

        def worth(r: Rule, held_x=held_x, held_bad=held_bad) -> float:
            c = r.covers(held_x)
            return ((c & held_bad).sum() - 4 * (c & ~held_bad).sum()) / max(1, held_bad.sum())

        rule = max((Rule(rule.conditions[:n]) for n in range(1, len(rule.conditions) + 1)), key=worth)
        covered = rule.covers(held_x)
        right = int((covered & held_bad).sum())
        if right < least or right / covered.sum() < precision:
            break
        rules.append(rule)
        left &= ~rule.covers(x)
    return rules


def training_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str, text_col: str) -> DataFrame:
    """Text and verdict (``poor``, ``toxic``, and ``bad`` for either) of at most ``rows`` labelled documents, spread evenly by a hash of the id."""
    poor, toxic = F.coalesce(F.col("quality"), F.lit(1)) == 0, F.coalesce(F.col("toxic"), F.lit(0)) == 1
    chosen = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), poor.alias("poor"), toxic.alias("toxic"), (poor | toxic).alias("bad"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(rows)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")


def learn_flagged_words(sample: DataFrame, most: int = FLAGGED_WORDS, common: float = 0.05, share: float = 0.9) -> list[str]:
    """Words that many toxic or many poor documents have in common and good ones hardly use.

    Each kind is judged by itself, so that many documents of one do not hide the
    words of the other.  A word counts if at least a ``common`` part of the kind's
    documents (and four of them) hold it, which leaves out words of a few texts and
    their copies, and if they are at least a ``share`` of those and the good ones
    that hold it.
    """
    kinds = ("toxic", "poor")
    sizes = sample.agg(*[F.count_if(k).alias(k) for k in kinds]).first()
    words = sample.select("bad", *kinds, F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = words.where(F.length("word") > 2).groupBy("word").agg(F.count_if(~F.col("bad")).alias("good"), *[F.count_if(k).alias(k) for k in kinds])
    telling = [F.when((F.col(k) >= max(4, common * sizes[k])) & (F.col(k) >= share * (F.col(k) + F.col("good"))), F.col(k)).alias(k) for k in kinds]
    # A text has few words, so few can stand in a fixed part of all texts.
    found = counts.select("word", *telling).where("toxic IS NOT NULL OR poor IS NOT NULL").collect()
    best = [sorted((-r[k], r.word) for r in found if r[k])[:most] for k in kinds]
    return sorted({word for ranked in best for _, word in ranked})


@dataclass(frozen=True)
class QualityModel:
    """The learned rules, in order, and the words that they count as flagged."""

    rules: tuple[Rule, ...]
    flagged: tuple[str, ...]

    def stats(self, text: Column) -> Column:
        return text_stats(text, list(self.flagged))

    def broken_rule(self, stats: Column) -> Column:
        """The first rule that a text breaks, written out, or null."""
        out = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            out = F.when(rule.column(stats), F.lit(str(rule))).otherwise(out)
        return F.when(stats["n_words"] > 0, out)


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Rules from a bounded sample of labelled documents (``quality`` 0 or ``toxic`` 1 is bad); none if nothing is labelled."""
    sample = training_sample(docs, labels, rows, id_col, text_col)
    flagged = learn_flagged_words(sample)
    counted = sample.select("id", "bad", text_stats(F.col("text"), flagged).alias("s"))
    table = counted.where(~base_failed(F.col("s"))).select("id", "bad", "s.*").toPandas().sort_values("id")
    if not table["bad"].any():
        return QualityModel((), tuple(flagged))
    x = {name: np.asarray(f(table), float) for name, f in FEATURES.items()}
    return QualityModel(tuple(learn_rules(x, table["bad"].to_numpy(bool))), tuple(flagged))


def judge_documents(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, counts, whether it fails the fixed rules, the learned rule it breaks, and the verdict.

    A null or empty text has no words and fails; repeated rows and null ids stay;
    other columns are left out.
    """
    s = F.col("s")
    judged = docs.select(F.col(id_col), model.stats(F.col(text_col)).alias("s"))
    judged = judged.select(id_col, *[s[c].alias(c) for c in COUNTS], base_failed(s).alias("base_failed"), model.broken_rule(s).alias("broken_rule"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("broken_rule").isNull())


def keep_good_documents(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that neither fail the fixed rules nor break a learned one."""
    probe = docs.select(F.struct("*").alias("doc"), model.stats(F.col(text_col)).alias("s"))
    return probe.where(~base_failed(F.col("s")) & model.broken_rule(F.col("s")).isNull()).select("doc.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every document, with rules learned from the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rule"]
    return judge_documents(docs, model).select(columns)
