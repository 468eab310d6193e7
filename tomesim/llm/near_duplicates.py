"""Groups of near-duplicate documents, found by an inverted join of MinHash signatures.

Documents with equal shingle sets are one class and take part once.  Each class is
posted under ``POSTED`` pairs of signature coordinates: two signatures that agree in
at least ``MATCHES`` of all coordinates must agree in one whole pair of those.
Within a posting list every class first meets the member that shares its lists with
the most others.  Of an original and its edited copies that is the original, so most
groups are joined at the cost of a pair a member.  Members that are not in one
component after that meet in blocks with their full shingle sets.  A pair of blocks is
compared as a whole and returns only as many links as it takes to join what belongs
together, so the rows formed grow with the members and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.llm import wordhash
from tomesim.llm.components import connected_components
from tomesim.session import materialize

COORDINATES = 64
MATCHES = 38
POSTED = COORDINATES - MATCHES + 1
#: Members of a posting list in one block, about as many shingles in one, and shingles compared at once.
BLOCK = 512
BLOCK_SHINGLES = 250_000
COLUMNS = 4_096

_RNG = np.random.default_rng(64)
_FACTORS = _RNG.integers(1, 2**32, COORDINATES, dtype=np.uint32) | np.uint32(1)
_MASKS = _RNG.integers(1, 2**32, COORDINATES, dtype=np.uint32)


def shingle_hashes(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: hashes of all their ``n``-word shingles, and the number before each text (and in all).

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    for _, _, data, offsets in wordhash.text_slices(texts):
        if not len(data):
            yield np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
            continue
        words, bounds = wordhash.word_hashes(data, offsets)
        at, _ = wordhash.gram_positions(bounds, n)
        grams, size = wordhash.gram_hashes(words, n)[at], np.diff(bounds)
        short = np.flatnonzero((size > 0) & (size < n))
        ends = np.concatenate([[0], np.cumsum(np.maximum(size - n + 1, 0))])
        whole = [wordhash.gram_hashes(words[bounds[i] : bounds[i + 1]], int(size[i]))[0] + np.uint64(size[i]) for i in short]
        grams = np.insert(grams, ends[short], np.array(whole, np.uint64)) if len(short) else grams
        yield grams, np.concatenate([[0], np.cumsum(np.where(size > 0, np.maximum(size - n + 1, 1), 0))])


def _signatures(texts: pa.Array, n: int) -> pa.StructArray:
    sizes, sums, mixed, coordinates = [], [], [], []
    for grams, bounds in shingle_hashes(texts, n):
        sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        sizes += [len(s) for s in sets]
        sums += [s.sum(dtype=np.uint64) for s in sets]
        mixed += [wordhash.mix(s).sum(dtype=np.uint64) for s in sets]
        values, filled = np.zeros((len(sets), COORDINATES), np.uint32), np.flatnonzero(np.diff(bounds))
        if len(filled):
            half = (grams >> np.uint64(32)).astype(np.uint32)
            for k in range(COORDINATES):
                values[filled, k] = np.minimum.reduceat((half ^ _MASKS[k]) * _FACTORS[k], bounds[:-1][filled])
        coordinates.append(values)
    flat = np.concatenate(coordinates).view(np.int32).ravel() if coordinates else np.zeros(0, np.int32)
    lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, COORDINATES, dtype=np.int32), pa.array(flat))
    longs = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sizes, sums, mixed)]
    return pa.StructArray.from_arrays([*longs, lists], names=["n_shingles", "sum", "mixed", "signature"])


def signatures(text: Column, n: int) -> Column:
    """Size, digest and MinHash signature of a text's set of ``n``-word shingles."""
    return F.arrow_udf(lambda t: _signatures(t, n), "struct<n_shingles: long, sum: long, mixed: long, signature: array<int>>")(text)


def shingle_set(text: Column, n: int) -> Column:
    """The sorted hashes of a text's ``n``-word shingles."""

    def sets(texts: pa.Array) -> pa.Array:
        out = [np.unique(g[a:b]).view(np.int64) for g, bounds in shingle_hashes(texts, n) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(sets, "array<long>")(text)


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = ((x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b, strict=True))
    return pa.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs], pa.int64())


def _postings(classes: DataFrame) -> DataFrame:
    """Key and id of every class in every posting list."""
    value = lambda i: F.element_at("signature", i)
    keys = F.transform(F.sequence(F.lit(1), F.lit(2 * POSTED), F.lit(2)), lambda i: F.xxhash64(i, value(i), value(i + 1)))
    return classes.select("id", F.explode(keys).alias("key"))


def _candidates(posts: DataFrame, classes: DataFrame) -> DataFrame:
    """One pair for each member of a posting list, with the list's most central one, if they agree in enough coordinates."""
    sizes = posts.groupBy("key").agg(F.count("*").alias("n"))
    company = posts.join(sizes, "key").groupBy("id").agg(F.sum("n").alias("company"))
    centre = posts.join(company, "id").groupBy("key").agg(F.min(F.struct(-F.col("company"), "id"))["id"].alias("other"))
    pairs = posts.join(centre, "key").where("id <> other").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    side = lambda c: classes.select(F.col("id").alias(c), F.col("signature").alias(f"{c}_signature"))
    same = F.aggregate(F.zip_with("a_signature", "b_signature", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", same.alias("matches")).where(F.col("matches") >= MATCHES)


def shared_counts(rows: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Shingles that each ``left`` member has in common with each ``right`` one; ``rows`` says whose each shingle is."""
    n = int(rows.max(initial=-1)) + 1
    place = np.full((2, max(n, 1)), -1)
    place[0, left], place[1, right] = np.arange(len(left)), np.arange(len(right))
    sides = [(place[k, rows[place[k, rows] >= 0]], shingles[place[k, rows] >= 0]) for k in (0, 1)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    both = np.zeros((len(left), len(right)), np.float32)
    entries = []
    for member, values in sides:
        at = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
        known = common[at] == values if len(common) else np.zeros(len(values), bool)
        order = np.argsort(at[known], kind="stable")
        entries.append((member[known][order], at[known][order]))
    for begin in range(0, len(common), COLUMNS):
        tables = []
        for (member, at), size in zip(entries, both.shape, strict=True):
            part = slice(*np.searchsorted(at, [begin, begin + COLUMNS]))
            table = np.zeros((size, min(COLUMNS, len(common) - begin)), np.float32)
            table[member[part], at[part] - begin] = 1
            tables.append(table)
        both += tables[0] @ tables[1].T
    return both


def joining_links(tile: pa.Table, percent: int) -> pa.Table:
    """Similar pairs between two blocks, as few as join the components that they connect."""
    block, first, second, ids, component = (tile[c].to_numpy() for c in ("block", "first", "second", "id", "component"))
    sets = tile["set"].combine_chunks()
    size = sets.value_lengths().to_numpy()
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    both = shared_counts(np.repeat(np.arange(len(ids)), size), sets.flatten().to_numpy(), left, right)
    similar = 100 * both >= percent * (np.add.outer(size[left], size[right]) - both)
    row, column = np.nonzero(similar & (component[left][:, None] != component[right]))
    ends = np.column_stack([component[left[row]], component[right[column]]])
    _, one = np.unique(np.sort(ends, axis=1), axis=0, return_index=True)
    root, links = {}, []
    for i in one.tolist():
        a, b = ends[i].tolist()
        while a in root:
            a = root[a]
        while b in root:
            b = root[b]
        if a != b:
            root[max(a, b)] = min(a, b)
            links.append(sorted((int(ids[left[row[i]]]), int(ids[right[column[i]]]))))
    return pa.table({c: pa.array([pair[k] for pair in links], pa.int64()) for k, c in enumerate("ab")})


def _apart(posts: DataFrame, classes: DataFrame, found: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links by ``joining_links`` in all posting lists whose members are not in one component."""
    spark = posts.sparkSession
    named = classes.join(found, F.col("id") == F.col("node"), "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
    members = posts.join(named, "id")
    digest = [F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"x{k}") for k in (0, 1)]
    room = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES).alias("room")
    parts = members.groupBy("key", "component").agg(room, F.count("*").alias("n"), *digest)
    lists = parts.groupBy("key").agg(F.count("*").alias("parts"), F.sum("n").alias("n"), F.sum("room").alias("room"), F.max(F.struct("n", "component", "room")).alias("main"), F.bit_xor("x0").alias("x0"), F.bit_xor("x1").alias("x1"))
    # Of lists with the same members one is enough.
    lists = lists.where("parts > 1").groupBy("n", "x0", "x1").agg(F.min(F.struct("key", "main", "room")).alias("list"))
    blocks = lambda room: F.greatest(F.ceil(F.round(room, 6)), F.lit(1)).cast("int")
    lists = lists.select("list.key", F.col("list.main.component").alias("main"), blocks(F.col("list.room") - F.col("list.main.room")).alias("others"), blocks(F.col("list.main.room")).alias("mains"))
    # The largest component of a list needs no pairs within it, so its blocks meet only those of the others.
    inside, dealt = F.col("component") == F.col("main"), F.xxhash64("id", "key")
    block = F.when(inside, F.col("others") + F.pmod(dealt, F.col("mains"))).otherwise(F.pmod(dealt, F.col("others"))).cast("int")
    last = F.col("others") + F.when(inside, 0).otherwise(F.col("mains")) - 1
    apart = materialize(spark, members.join(lists, "key").select("key", "id", "component", block.alias("block"), last.alias("last")), "apart")
    short = F.transform(shingle_set(F.col("text"), n), lambda h: F.shiftright(h, 32).cast("int"))
    sets = materialize(spark, docs.join(apart.select("id").distinct(), "id", "left_semi").select("id", short.alias("set")), "sets")
    tiles = apart.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
    tiles = tiles.select("key", "id", "component", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return tiles.join(sets, "id").groupBy("key", "first", "second").applyInArrow(lambda t: joining_links(t, percent), "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = materialize(pairs.sparkSession, docs.join(asked, "id", "left_semi").select("id", shingle_set(F.col("text"), n).alias("set")), "sets")
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    shared = F.arrow_udf(_shared, "long")(F.col("a_set"), F.col("b_set"))
    both = both.select("a", "b", shared.alias("shared"), (F.size("a_set") + F.size("b_set")).alias("total"))
    return both.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets of lower-cased ``n``-word shingles have a Jaccard
    similarity of at least ``percent``; ``component_id`` is the smallest id reachable
    over links, and ``kept`` marks the row that has it.  A text without words, or
    null, has no shingles and stands alone.  Ids are integers; a row without one is
    linked with nothing and kept.  Repeated rows stay and share their group.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(spark, texts.select("id", signatures(F.col("text"), n).alias("s")).select("id", "s.*"), "signatures")
    linked = signed.where("n_shingles > 0 AND id IS NOT NULL")
    firsts = materialize(spark, linked.groupBy("n_shingles", "sum", "mixed").agg(F.min("id").alias("class")), "classes")
    members = linked.join(firsts, ["n_shingles", "sum", "mixed"]).select("id", "class").distinct()
    classes = linked.join(firsts.withColumnRenamed("class", "id"), ["n_shingles", "sum", "mixed", "id"], "left_semi").select("id", "n_shingles", "signature")
    classes = materialize(spark, classes, "class-signatures")
    posts = _postings(classes)
    shared = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    posts = materialize(spark, posts.join(shared, "key", "left_semi"), "postings")
    pairs = materialize(spark, _candidates(posts, classes), "pairs")

    # The closest partner of each class first: most other pairs then lie within a component and need no proof.
    closest = pairs.groupBy("b").agg(F.max(F.struct("matches", "a")).alias("best")).select("best.a", "b")
    links = materialize(spark, _confirmed(closest, texts, n, percent), "confirmed")
    found = connected_components(links)
    side = lambda c: found.select(F.col("node").alias(c), F.col("component").alias(f"{c}_in"))
    apart = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left").where("a_in IS NULL OR b_in IS NULL OR a_in <> b_in")
    apart = materialize(spark, apart.select("a", "b").join(closest, ["a", "b"], "left_anti"), "apart")
    links = materialize(spark, links.union(_confirmed(apart, texts, n, percent)), "confirmed")
    met = _apart(posts, classes, materialize(spark, connected_components(links), "components"), texts, n, percent)
    links = links.union(_confirmed(materialize(spark, met.distinct(), "met"), texts, n, percent))
    found = materialize(spark, connected_components(links.union(members.where("id <> class"))), "components")
    out = signed.select("id", "n_shingles").join(found, F.col("id") == F.col("node"), "left")
    out = out.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def keep_one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, with one row of each near-duplicate group; rows without an id stay."""
    groups = near_duplicate_groups(docs, n, percent, id_col, text_col).where(F.col(id_col).isNotNull())
    fate = groups.groupBy(F.col(id_col).alias("id")).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    fate = materialize(docs.sparkSession, fate.where("NOT kept OR rows > 1"), "repeats")
    rows = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc")[id_col] == F.col("id")
    once = rows.join(fate.where("kept"), same).groupBy("id").agg(F.first("doc").alias("doc")).select("doc.*")
    return rows.join(fate, same, "left_anti").select("doc.*").union(once)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by sets of four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), n=4)
