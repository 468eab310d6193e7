"""Exact token counts of whole texts, however long, under a byte-level BPE tokenizer.

A pre-token of such a tokenizer depends only on the text from its own start and
a few characters past its end.  So once two encodings of overlapping pieces both
begin a pre-token at the same position, they agree from there on.  A huge text is
encoded in overlapping chunks with offsets and spliced at such a position; if
none lies in the overlap, the overlap is widened.  In the other texts, every
start of a white-space run is such a position, so the text falls into units
that are each encoded once and then looked up.
"""

from __future__ import annotations

import os
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space as the tokenizer's pattern sees it; Python's own class also holds four separators.
_WS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNITS = re.compile(f"[{_WS}]*[^{_WS}]+|[{_WS}]+")
UNIT_CACHE = 400_000
UNIT_CHARS = 64
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256

_LOADED: dict[str, object] = {}


def load_tokenizer(path: str):
    """The tokenizer of a file, read once per Python process and kept to one thread."""
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _LOADED[path] = tokenizer
    return _LOADED[path]


def unproven_tail(tokenizer) -> int:
    """Characters before a chunk's end in which its pre-tokens may differ from the whole text's."""
    return 3 + max([0, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])


def _encode(tokenizer, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
    """Of a piece: tokens before each position where a pre-token begins, and all its tokens."""
    encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
    begins, last = {}, None
    for i, (word, (a, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if word is None or word != last:
            begins.setdefault(start + a, i)
        last = word
    return begins, len(encoding)


def count_long_text(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, encoded in overlapping chunks that are spliced where both begin a pre-token."""
    tail = unproven_tail(tokenizer)
    start, end, joint, total = 0, min(len(text), chunk), 0, 0  # the chunk's tokens count from position joint on
    begins, size = _encode(tokenizer, text, start, end)
    while end < len(text):
        proven = [p for p in begins if joint < p <= end - tail]
        if not proven:  # one pre-token fills the chunk, which has to grow
            end = min(len(text), end + (end - start))
            begins, size = _encode(tokenizer, text, start, end)
            continue
        width, splice = overlap, None
        while splice is None:  # an overlap that begins at the last proven position aligns there
            again = min(end - width, proven[-1])
            again = proven[-1] if again < start else again
            right_end = min(len(text), again + max(chunk, 2 * (end - again)))
            right, right_size = _encode(tokenizer, text, again, right_end)
            splice = next((p for p in proven if p in right), None)
            width *= 2
        total += begins[splice] - begins[joint]
        begins, size, start, end, joint = right, right_size, again, right_end, splice
    return total + size - begins.get(joint, 0)


def count_texts(tokenizer, texts: list[str], cache: dict[str, int], chunk: int = CHUNK_CHARS) -> list[int]:
    """Tokens of each text; ``cache`` keeps the counts of short units between calls."""
    counts = []
    for text in texts:
        if not text:
            counts.append(0)
        elif len(text) > chunk:
            counts.append(count_long_text(tokenizer, text, chunk))
        else:
            units = UNITS.findall(text)
            new = [u for u in set(units) if u not in cache]
            if new:
                if len(cache) > UNIT_CACHE:
                    cache.clear()
                    new = list(set(units))
                cache.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            counts.append(sum(map(cache.__getitem__, units)))
            for unit in new:
                if len(unit) > UNIT_CHARS:
                    del cache[unit]
    return counts


def token_count(text: Column, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS) -> Column:
    """Tokens of a text column, without added special tokens; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        cache = _LOADED.setdefault(f"{tokenizer_path} units", {})
        return pa.array(count_texts(load_tokenizer(tokenizer_path), texts.to_pylist(), cache, chunk_chars), pa.int64())

    return count(text)


def count_document_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    A null text counts as empty; repeated rows and null ids stay as they are; other
    columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, tokenizer_path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, to find those longer than a model's context."""
    return count_document_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
