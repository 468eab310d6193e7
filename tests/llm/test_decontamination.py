import random

from tomesim.llm.decontamination import drop_contaminated, find_benchmark_items


def test_items_in_documents_are_found_and_others_left(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, prose(rng.choice([15, 40, 60]))) for i in range(30)] + [(30, None), (31, ""), (32, "too short"), (33, "a b c d e " * 6)]
    rows, expected = [], set()
    for i, text in items:
        if i < 30 or i == 33:
            edited = text.split()
            if len(edited) > 50:
                edited[len(edited) // 2] = "other"
            rows.append((i, f"{prose(rng.choice([0, 5, 300]))}\n{' '.join(edited).upper()} {prose(20)}"))
            expected.add((i, i))
            rows.append((100 + i, f"{prose(50)} {' '.join(text.split()[: len(text.split()) // 2])} {prose(50)}"))
    rows += [(200, None), (201, ""), (202, "too short"), (None, prose(50)), rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, item int, start int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_items(docs, bench)
    assert {(r.doc_id, r.item_id) for r in got.collect()} - {(133, 33)} == expected
    kept = drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} | {133} == {r[0] for r in rows} - {i for i, _ in expected} | {133}
    assert drop_contaminated(docs, bench.limit(0)).count() == len(rows)
