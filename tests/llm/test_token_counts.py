import os
import random

import pytest
from tomesim.llm.token_counts import count_document_tokens, count_long_text, count_texts, load_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(seed, n):
    """Made-up texts of words, runs of white space, contractions, rare letters and special strings."""
    rng = random.Random(seed)
    parts = [" ", "  ", "\n", "\t ", "\xa0", " ", "\x1c", "word", "it's", "we'll", "'re", "été", "日本語", "123", "!!", "<|endoftext|>", "<|end", "é", "x" * 40, "'", "\r\n\r\n"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 200))) for _ in range(n)]


def test_units_and_spliced_chunks_equal_the_whole_encoding():
    tokenizer = load_tokenizer(PATH)
    texts = [*odd_texts(1, 300), "", " ", "a" * 3000, " " * 900 + "b", "ab " * 500 + "é" * 2000 + " end"]
    whole = [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert count_texts(tokenizer, texts, {}) == whole
    for chunk, overlap in ((40, 4), (97, 16), (500, 50)):
        assert [count_long_text(tokenizer, t, chunk, overlap) if t else 0 for t in texts] == whole


def test_rows_with_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, "two words", 9), (1, "two words", 9), (None, None, 9), (2, "", 9), (3, "a b c " * 400, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = sorted(map(tuple, count_document_tokens(docs, PATH).collect()), key=str)
    whole = len(load_tokenizer(PATH).encode(rows[4][1], add_special_tokens=False))
    assert got == sorted([(1, 9, 2, False)] * 2 + [(None, 0, 0, False), (2, 0, 0, False), (3, 2400, whole, whole > 512)], key=str)
    assert count_document_tokens(docs.limit(0), PATH).collect() == []


@pytest.mark.parametrize("size", ["sf0.001"])
def test_counts_of_a_table_equal_the_library(spark, data_dir, size):
    docs = spark.read.parquet(f"{data_dir}/{size}/documents.parquet")
    tokenizer = load_tokenizer(PATH)
    got = {r.doc_id: r.n_tokens for r in count_document_tokens(docs, PATH).collect()}
    assert got == {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False)) for r in docs.collect()}
