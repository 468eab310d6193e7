import itertools
import random

from tomesim.llm.components import connected_components
from tomesim.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n):
    """Smallest id reachable over links, by comparing all pairs."""
    group = {i: i for i, _ in rows}
    sets = [(i, shingles(t, n)) for i, t in rows if i is not None]
    links = [(i, j) for (i, a), (j, b) in itertools.combinations(sets, 2) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in rows:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"), (None, "one"), (906, "x " * 50)]
    for i in range(60):
        base = rng.choices(words, k=rng.choice([6, 40, 120]))
        for j in range(rng.choice([1, 1, 2, 12])):
            copy = list(base)
            for _ in range(j % 4):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((i * 15 + j, " ".join(copy)))
    rows.append(rows[-1])
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, id int, component string")
    got = near_duplicate_groups(docs, n=4).collect()
    wanted = brute_force(rows, 4)
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == wanted
    assert sorted((str(r.doc_id), r.n_shingles) for r in got) == sorted((str(i), len(shingles(t, 4))) for i, t in rows)
    kept = keep_one_of_each_group(docs, n=4)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, c in wanted.items() if i == c)
    assert near_duplicate_groups(docs.limit(0)).collect() == []


def test_copies_that_resemble_only_the_original_join_its_group(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    original, rows = rng.choices(words, k=300), []
    for i in range(150):
        copy = list(original)
        for k in range(7 if i != 70 else 0):
            copy[20 + 40 * k + rng.randrange(30)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_duplicate_groups(docs, n=4)
    assert {r.component_id for r in groups.collect()} == {0}


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 99 + i) for i in range(5, 20)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 104 for i in range(104, 120)}
