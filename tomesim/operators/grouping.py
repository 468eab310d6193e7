"""Groups of documents with similar content.

Documents are points: their weights, scaled to length 1, so that long and short
ones compare.  Starting from a few documents as centres, every document goes to the
nearest centre and centres move to the mean of their documents, until hardly any
document is nearer to another group's centre (Lloyd's algorithm).  A group that
loses all its documents takes over the one that lies farthest from its centre.

Centres are as wide as the vocabulary.  They stay on the cluster, as one row per
term that holds the term's weight in every group; only two numbers per group reach
the driver.  Documents with equal points are one member with a multiplicity, which
keeps them together and makes a group of copies cost no more than one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomesim.operators.weights import document_list, inverse_document_frequency
from tomesim.session import materialize

#: A document moves only to a centre that is nearer by more than this.
MARGIN = 1e-6
#: Rows of one term that meet in one join group.
TERM_ROWS = 50_000


def unit_vectors(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct weight vectors scaled to length 1, and the documents of each.

    Returns ``(member, term, salt, salts, x)`` and ``(doc_id, member)``; ``member`` is
    the smallest document of its class.  Vectors point the same way exactly when
    their counts, divided by the document's largest, are equal, so classes are found
    on those quotients and not on rounded weights.  A term in very many documents
    is dealt to several ``salt`` groups.
    """
    spark = counts.sparkSession
    stats = inverse_document_frequency(counts).where("idf <> 0")
    weighted = materialize(spark, counts.join(stats, "term"), "weighted-counts")
    top = weighted.groupBy("doc_id").agg(F.max("freq").alias("top"))
    part = F.col("freq") / F.col("top")
    scaled = materialize(spark, weighted.join(top, "doc_id").select("doc_id", "term", "df", part.alias("part"), (part * F.col("idf")).alias("weight")), "scaled")
    shape = [F.bit_xor(F.xxhash64("term", "part", F.lit(seed))).alias(f"h{seed}") for seed in (1, 2)]
    shapes = scaled.groupBy("doc_id").agg(*shape, F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    classes = shapes.groupBy("h1", "h2").agg(F.min_by(F.struct("doc_id", "length"), "doc_id").alias("first"))
    members = shapes.join(classes, ["h1", "h2"]).select("doc_id", F.col("first.doc_id").alias("member"))
    salts = F.ceil(F.col("df") / F.lit(TERM_ROWS)).cast("int")
    vectors = scaled.join(classes.select("first.*"), "doc_id").select(
        F.col("doc_id").alias("member"), "term", F.pmod(F.xxhash64("doc_id"), salts).cast("int").alias("salt"), salts.alias("salts"),
        (F.col("weight") / F.col("length")).alias("x"),
    )
    return materialize(spark, vectors, "unit-vectors"), materialize(spark, members, "vector-classes")


def _group_products(vectors: DataFrame, placed: DataFrame, groups: int) -> DataFrame:
    """``placed`` with ``products``: each member's dot product with the sum of every group's vectors."""
    share = F.col("n") * F.col("x")
    sums = [F.sum(F.when(F.col("group_id") == g, share).otherwise(0.0)).alias(f"s{g}") for g in range(groups)]
    centres = vectors.join(placed.where("group_id IS NOT NULL"), "member").groupBy("term", "salts").agg(*sums)
    centres = centres.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))).drop("salts")
    products = [F.sum(F.col("x") * F.col(f"s{g}")) for g in range(groups)]
    found = vectors.join(centres, ["term", "salt"]).groupBy("member").agg(F.array(*products).alias("products"))
    none = F.array(*[F.lit(0.0)] * groups)
    return placed.join(found, "member", "left").withColumn("products", F.coalesce("products", none))


def _distances(totals: dict[int, tuple[int, float]], groups: int) -> Column:
    """Distance of a member to every centre, from its products and each group's size and squared sum."""
    parts = []
    for g in range(groups):
        if g in totals:
            n, square = totals[g]
            parts.append(F.sqrt(F.greatest(1.0 + square / n**2 - F.get("products", F.lit(g)) * (2.0 / n), F.lit(0.0))))
        else:
            parts.append(F.lit(float("inf")))
    return F.array(*parts)


def group_documents(counts: DataFrame, groups: int = 12, unsettled: float = 0.01) -> DataFrame:
    """``(doc_id, group_id)`` for every document of ``counts``: ``groups`` groups, numbered from 0.

    At most the share ``unsettled`` of the documents is nearer to another group's
    centre than to its own.  Documents with equal scaled weights share a group;
    those without a weight have none.  With fewer different vectors than
    ``groups``, each makes a group.
    """
    spark = counts.sparkSession
    vectors, members = unit_vectors(counts)
    sizes = materialize(spark, members.groupBy("member").agg(F.count(F.lit(1)).alias("n")), "members")
    seeds = [r["member"] for r in sizes.orderBy(F.xxhash64("member"), "member").limit(groups).collect()]
    groups, n_docs = len(seeds), members.count()
    place = F.lit(None).cast("int")
    for g, seed in enumerate(seeds):
        place = F.when(F.col("member") == F.lit(seed), g).otherwise(place)
    placed = sizes.withColumn("group_id", place)
    while groups:
        scored = materialize(spark, _group_products(vectors, placed, groups), "group-products")
        own = F.get("products", F.col("group_id"))
        filled = scored.where("group_id IS NOT NULL").groupBy("group_id").agg(F.sum("n").alias("n"), F.sum(F.col("n") * own).alias("square"))
        totals = {r["group_id"]: (r["n"], r["square"]) for r in filled.collect()}
        near = scored.withColumn("d", _distances(totals, groups)).withColumn("least", F.array_min("d"))
        stays = F.coalesce(F.get("d", F.col("group_id")) - F.col("least") <= MARGIN, F.lit(False))
        nearest = F.array_position("d", F.col("least")).cast("int") - 1
        moved = near.select("member", "n", F.when(stays, F.col("group_id")).otherwise(nearest).alias("group_id"), (~stays).alias("moves"), "least")
        after = {r["group_id"]: r["moving"] for r in moved.groupBy("group_id").agg(F.sum(F.when(F.col("moves"), F.col("n")).otherwise(0)).alias("moving")).collect()}
        if sum(after.values()) <= unsettled * n_docs and len(totals) == groups and sum(n for n, _ in totals.values()) == n_docs:
            placed = scored
            break
        empty = sorted(set(range(groups)) - set(after))
        far = moved.orderBy(F.col("least").desc(), "member").limit(len(empty)).collect() if empty else []
        place = F.col("group_id")
        for g, row in zip(empty, far, strict=True):
            place = F.when(F.col("member") == F.lit(row["member"]), g).otherwise(place)
        placed = moved.select("member", "n", place.alias("group_id"))
    grouped = members.join(placed.select("member", "group_id"), "member").select("doc_id", "group_id")
    return document_list(counts).join(grouped, "doc_id", "left")
