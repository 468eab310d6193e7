"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads each run of bytes between white space from both ends and labels
every byte; a document's probabilities pool the labels of all its bytes.  Its state
starts afresh at white space, so each distinct word is read once per task and
weighted by how often it occurs, which gives the same pool as reading the text
byte by byte.  Training is backpropagation through time on a bounded sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.llm import wordhash

#: At most so many documents, and so many characters of each, train the network.
TRAINING_DOCS = 3_000
TRAINING_CHARS = 600
HIDDEN = 16
#: Longer runs without white space are read in pieces of so many bytes.
PIECE = 24
WORD_CACHE = 1_000_000

_CACHE: dict[int, dict] = {}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class ByteGru:
    """A GRU in each direction and a softmax over both states at every position."""

    def __init__(self, labels: list[str], hidden: int = HIDDEN, seed: int = 9):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.w: dict[str, np.ndarray] = {"out": rng.normal(0, 0.1, (2 * hidden, len(labels))).astype(np.float32), "bias": np.zeros(len(labels), np.float32)}
        for side in "fb":
            self.w[f"{side}x"] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.w[f"{side}h"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)

    def _read(self, side: str, x: np.ndarray, mask: np.ndarray, steps: list | None) -> np.ndarray:
        """States at every position of a batch of words (rows), in reading order of the side."""
        n, length, k = len(x), x.shape[1], self.hidden
        states, h = np.zeros((length, n, k), np.float32), np.zeros((n, k), np.float32)
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            given, own = self.w[f"{side}x"][x[:, t]], h @ self.w[f"{side}h"]
            gate = _sigmoid(given[:, : 2 * k] + own[:, : 2 * k])
            update, reset = gate[:, :k], gate[:, k:]
            new = np.tanh(given[:, 2 * k :] + reset * own[:, 2 * k :])
            m = mask[:, t, None]
            if steps is not None:
                steps.append((t, h, update, reset, new, own[:, 2 * k :], m))
            h = h + m * update * (new - h)
            states[t] = h
        return states

    def log_probabilities(self, x: np.ndarray, mask: np.ndarray, steps: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Label log-probabilities at every position, and the states they come from."""
        both = np.concatenate([self._read(s, x, mask, None if steps is None else steps.setdefault(s, [])) for s in "fb"], axis=2)
        score = both @ self.w["out"] + self.w["bias"]
        score -= score.max(2, keepdims=True)
        return score - np.log(np.exp(score).sum(2, keepdims=True)), both

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per byte and its gradient, by backpropagation through time."""
        steps: dict[str, list] = {}
        logp, both = self.log_probabilities(x, mask, steps)
        m, k = mask.T[:, :, None], self.hidden
        size = mask.sum()
        error = np.exp(logp)
        error[:, np.arange(len(y)), y] -= 1
        error *= m / size
        loss = -float((logp[:, np.arange(len(y)), y] * mask.T).sum() / size)
        grad = {"out": np.einsum("tnh,tnl->hl", both, error), "bias": error.sum((0, 1))}
        back = error @ self.w["out"].T
        for s, side in enumerate("fb"):
            gx, gh, dh = np.zeros_like(self.w[f"{side}x"]), np.zeros_like(self.w[f"{side}h"]), np.zeros((len(y), k), np.float32)
            for t, h, update, reset, new, own, on in reversed(steps[side]):
                dh = dh + back[t, :, s * k : (s + 1) * k]
                moved = dh * on
                d_new = moved * update * (1 - new**2)
                d_update = moved * (new - h) * update * (1 - update)
                d_reset = d_new * own * reset * (1 - reset)
                inner = np.concatenate([d_update, d_reset, d_new * reset], 1)
                gx += (x[:, t] == np.arange(256)[:, None]).astype(np.float32) @ np.concatenate([d_update, d_reset, d_new], 1)
                gh += h.T @ inner
                dh = dh - moved * update + inner @ self.w[f"{side}h"].T
            grad[f"{side}x"], grad[f"{side}h"] = gx, gh
        return loss, grad


def batch_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of at most ``PIECE`` bytes as rows of a matrix, and which cells are filled."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    width = int(size.max(initial=1))
    cells = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    return cells, (np.arange(width) < size[:, None]).astype(np.float32)


def train(texts: list[str], langs: list[str], steps: int = 600, batch: int = 256, rate: float = 0.01, seed: int = 9) -> ByteGru:
    """Fit the network to the words of labelled texts; every language weighs the same."""
    labels = sorted(set(langs))
    net, rng = ByteGru(labels, seed=seed), np.random.default_rng(seed)
    pools = [[w[:PIECE] for t, lang in zip(texts, langs, strict=True) if lang == label for w in t.encode().split()] or [b"?"] for label in labels]
    first, second = ({k: np.zeros_like(v) for k, v in net.w.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(labels) > 1 else 1):
        y = rng.integers(0, len(labels), batch)
        x, mask = batch_words([pools[k][rng.integers(len(pools[k]))] for k in y])
        _, grad = net.gradients(x, mask, y)
        for k, g in grad.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            pace = rate * min(1.0, 2 * (1 - step / steps) + 0.02)
            net.w[k] -= (pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def _pooled(net: ByteGru, texts: pa.Array, known: dict[int, np.ndarray]) -> np.ndarray:
    """Per text, the summed log-probabilities of each language over all bytes, and the number of bytes."""
    out = [np.zeros((0, len(net.labels) + 1))]
    for i, j, data, offsets in wordhash.text_slices(texts):
        starts, bounds = wordhash.word_starts(data, offsets)
        if not len(starts):
            out.append(np.zeros((j - i, len(net.labels) + 1)))
            continue
        hashes, first, word = np.unique(wordhash.segment_hashes(data, starts, wordhash.RAW), return_index=True, return_inverse=True)
        if len(known) > WORD_CACHE:
            known.clear()
        raw, keys = data.tobytes(), hashes.tolist()
        new = [k for k, h in enumerate(keys) if h not in known]
        begin = starts[first[new]]
        end = wordhash.word_ends(data, offsets, begin)
        pieces = [(k, raw[p : min(p + PIECE, b)]) for k, a, b in zip(new, begin.tolist(), end.tolist(), strict=True) for p in range(a, b, PIECE)]
        pieces.sort(key=lambda p: len(p[1]))
        known.update((keys[k], np.zeros(len(net.labels) + 1, np.float32)) for k in new)
        for a in range(0, len(pieces), 2048):
            part = pieces[a : a + 2048]
            x, mask = batch_words([p for _, p in part])
            logp, _ = net.log_probabilities(x, mask)
            sums = np.column_stack([(logp * mask.T[:, :, None]).sum(0), mask.sum(1)])
            for (k, _), row in zip(part, sums, strict=True):
                known[keys[k]] = known[keys[k]] + row
        table = np.array([known[k] for k in keys], np.float64)
        total = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(table[word], axis=0)])
        out.append(total[bounds[1:]] - total[bounds[:-1]])
    return np.concatenate(out)


def language(text: Column, net: ByteGru) -> Column:
    """``lang`` and ``score`` of a text column; ``und`` and 0 for texts that are null or have no letter."""
    key = hash(net.w["out"].tobytes())

    def predict(texts: pa.Array) -> pa.Array:
        pool = _pooled(net, texts, _CACHE.setdefault(key, {}))
        mean = pool[:, :-1] / np.maximum(pool[:, -1:], 1)
        chance = np.exp((mean - mean.max(1, keepdims=True)) * np.minimum(pool[:, -1:], 200))
        best = chance.argmax(1)
        return pa.StructArray.from_arrays([pa.array([net.labels[k] for k in best], pa.string()), pa.array(1 / chance.sum(1))], names=["lang", "score"])

    found = F.arrow_udf(predict, "struct<lang: string, score: double>")(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score")))


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = TRAINING_DOCS) -> ByteGru | None:
    """A network trained on at most ``most`` labelled documents, spread by a hash of the text; None if there are none."""
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sample = labelled.select(F.xxhash64("text").alias("at"), F.substring("text", 1, TRAINING_CHARS).alias("text"), "lang").orderBy("at", "lang").limit(most).collect()
    sample = [r for r in sample if r.text.split()]
    return train([r.text for r in sample], [r.lang for r in sample]) if sample else None


def identify_languages(docs: DataFrame, net: ByteGru | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score`` (0 to 1); all ``und`` without a network."""
    found = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score")) if net is None else language(F.col(text_col), net)
    return docs.select(F.col(id_col), found.alias("found")).select(id_col, F.col("found.lang").alias("lang_pred"), "found.score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them, dealt by a checksum of the id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_languages(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
