import os
import zlib
from collections import defaultdict

import numpy as np
from tomesim.llm.packing import Bm25Index, pack_documents, sequence_starts
from tomesim.llm.token_counts import load_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_pieces(rows, texts, window):
    """Every id of every text in one piece, sequences gapless and unpadded unless their length is a power of two."""
    tokenizer = load_tokenizer(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for doc, pieces in by_doc.items():
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            at += p.length
            assert p.ids_crc32 == zlib.crc32(ids[p.start : at].tobytes())
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= window and at.bit_count() == 1


def test_table_round_trip(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    check_pieces(pack_documents(docs, PATH).collect(), {r.doc_id: r.text for r in docs.collect()}, 4096)


def test_odd_texts_and_small_windows(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "It's 12 o'CLOCK\xa0now <|endoftext|>x é́ ́a\x1cb", 5: "long " * 5000, 6: "Σας ΣΑΣ İ", 7: "same words", 8: "same words", 9: "x" * 3000}
    docs = spark.createDataFrame([(k, v, "s") for k, v in texts.items()], "doc_id long, text string, start string").coalesce(1)
    check_pieces(pack_documents(docs, PATH, window=64).collect(), texts, 64)
    assert pack_documents(docs.limit(0), PATH).collect() == []


def test_index_finds_related_documents_first():
    words = [[1, 2, 3, 9], [4, 5, 6, 9], [1, 2, 7, 9], [4, 8, 6, 9], [10, 11, 12, 9]]
    index = Bm25Index(np.concatenate(words), np.arange(6) * 4)
    assert index.neighbours(0, np.array([0, 1, 1, 1, 1], bool))[0] == 2
    assert index.neighbours(1, np.array([1, 0, 1, 1, 1], bool))[0] == 3
    assert np.diff(np.append(sequence_starts(150, 64), 150)).tolist() == [64, 64, 16, 4, 2]
