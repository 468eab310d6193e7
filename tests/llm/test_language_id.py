import numpy as np
from pyspark.sql import functions as F
from tomesim.llm.language_id import ByteGru, batch_words, identify_languages, learn_languages


def test_gradients_equal_differences():
    net = ByteGru(["a", "b", "c"], hidden=3)
    net.w = {k: v.astype(float) for k, v in net.w.items()}
    x, mask = batch_words([b"abc", b"a", b"cabba"])
    y = np.array([0, 2, 1])
    _, grad = net.gradients(x, mask, y)
    for name, at in (("fx", (97, 1)), ("fx", (98, 5)), ("bx", (99, 8)), ("fh", (1, 4)), ("bh", (2, 7)), ("bh", (0, 0)), ("out", (4, 1)), ("bias", (2,))):
        loss = []
        for step in (1e-3, -1e-3):
            net.w[name][at] += step
            loss.append(net.gradients(x, mask, y)[0])
            net.w[name][at] -= step
        assert abs((loss[0] - loss[1]) / 2e-3 - grad[name][at]) < 1e-3


def test_held_out_accuracy_and_odd_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = learn_languages(docs.where(~held))
    rows = docs.where(held & F.col("text").isNotNull()).join(identify_languages(docs.where(held), net), "doc_id").collect()
    long = [r for r in rows if len(r.text.split()) >= 10 and r.lang and r.lang_pred != "und"]
    assert sum(r.lang == r.lang_pred for r in long) >= 0.95 * len(long)
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "12 !?", 0.5), (None, "the " * 9, 0.5), (4, "é" * 9000, 0.5)], "doc_id long, text string, score double")
    found = {r.doc_id: r for r in identify_languages(odd, net).collect()}
    assert [found[k].lang_pred for k in (1, 2, 3)] == ["und"] * 3 and found[None].lang_pred in net.labels and 0 <= found[4].score <= 1
    assert learn_languages(docs.limit(0)) is None
