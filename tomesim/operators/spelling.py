"""The most similarly spelled key of every value, by edit distance, for any number of edits.

Comparing every value with every key is avoided where a key is near.  For a radius
``r``, each key is cut into ``r + 1`` pieces.  A value within ``r`` edits of the key
holds one of the pieces unchanged, shifted by no more than the edits before it, so
an equality join on pieces finds all keys within the radius, and the nearest of
them is the answer.  The radius is widened for the values still without one.

Pieces of a wide radius are so short that they select nothing.  Values farther from
all keys than the last radius are therefore compared with all keys, in tiles of a
bounded number of values and keys.  A NumPy kernel measures a whole tile at once.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomesim.functions import edits as _edits
from tomesim.session import materialize

# The kernel travels to the Python workers by value, as that of the distances does.
cloudpickle.register_pickle_by_value(_edits)

RADII = (0, 1, 3)
#: Values and keys in one tile of the final comparison, and the most tasks that share the tiles.
TILE_ROWS = 1_000
MAX_TILE_TASKS = 20_000


def _key_pieces(keys: DataFrame, radius: int) -> DataFrame:
    """``(n, i, piece, form, key)``: the pieces of every key, with its length and their number."""
    return (
        keys.withColumn("n", F.char_length("form"))
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(radius))))
        .withColumn("begin", F.expr(f"int(i * n div {radius + 1})"))
        .selectExpr("n", "i", f"substring(form, begin + 1, int((i + 1) * n div {radius + 1}) - begin) AS piece", "form AS key_form", "key")
    )


def _value_pieces(values: DataFrame, radius: int) -> DataFrame:
    """``(n, i, piece, form)``: what a value would share with a key of length ``n`` within the radius.

    Piece ``i`` has at most ``i`` edits before it and the rest after it, which bounds its shift.
    """
    lengths = values.withColumn("size", F.char_length("form")).withColumn(
        "n", F.explode(F.expr(f"sequence(greatest(size - {radius}, 0), size + {radius})"))
    )
    places = (
        lengths.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(radius))))
        .withColumn("begin", F.expr(f"int(i * n div {radius + 1})"))
        .withColumn("width", F.expr(f"int((i + 1) * n div {radius + 1}) - begin"))
        .withColumn("first", F.expr(f"greatest(begin - i, begin + size - n - ({radius} - i), 0)"))
        .withColumn("last", F.expr(f"least(begin + i, begin + size - n + ({radius} - i), size - width)"))
        .where("first <= last")
    )
    return places.withColumn("at", F.expr("explode(sequence(first, last))")).selectExpr(
        "n", "i", "substring(form, at + 1, width) AS piece", "form"
    )


def _best(pairs: DataFrame) -> DataFrame:
    """The nearest key of each value, ties to the smallest key; ``edits`` below 0 are out of reach."""
    best = pairs.where("edits >= 0").groupBy("form").agg(F.min(F.struct("edits", "key")).alias("best"))
    return best.select("form", "best.key", "best.edits")


def _within(values: DataFrame, keys: DataFrame, radius: int) -> DataFrame:
    if radius == 0:
        return values.join(keys, "form").select("form", "key", F.lit(0).alias("edits"))
    pairs = _value_pieces(values, radius).join(_key_pieces(keys, radius), ["n", "i", "piece"])
    return _best(pairs.select("form", "key", F.levenshtein("form", "key_form", radius).alias("edits")))


def _in_tiles(values: DataFrame, keys: DataFrame, tile_rows: int) -> DataFrame:
    """The nearest key of each value among all keys; a tile holds about ``tile_rows`` of each.

    The rows are few and the work on them is long, so the number of tasks follows the tiles, not the bytes.
    """
    value_blocks, key_blocks = (max(1, math.ceil(side.count() / tile_rows)) for side in (values, keys))

    def block(blocks: int):
        return F.pmod(F.xxhash64("form"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = values.select("form", block(value_blocks).alias("a")).select("*", every(key_blocks).alias("b"))
    known = keys.select(F.col("form").alias("key_form"), "key", block(key_blocks).alias("b")).select("*", every(value_blocks).alias("a"))
    tasks = min(value_blocks * key_blocks, MAX_TILE_TASKS)
    asked, known = asked.repartition(tasks, "a", "b"), known.repartition(tasks, "a", "b")
    short = F.char_length("key_form").between(1, _edits.LONGEST_KEY)
    schema = T.StructType([values.schema["form"], keys.schema["key"], T.StructField("edits", T.IntegerType())])
    tiles = asked.groupBy("a", "b").cogroup(known.where(short).groupBy("a", "b"))
    near = tiles.applyInArrow(_edits.nearest_in_tile, schema)
    rest = asked.join(known.where(~short), ["a", "b"]).select("form", "key", F.levenshtein("form", "key_form").alias("edits"))
    return _best(near.union(rest))


def nearest_spellings(values: DataFrame, keys: DataFrame, radii: tuple[int, ...] = RADII, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``(form, key, edits)``: for each distinct ``values.form``, the key with the fewest edits.

    ``keys`` has ``(form, key)``: what is compared and what is returned.  Edits are
    insertions, deletions and replacements of one code point; ties go to the
    smallest key.  Null forms are left out; without keys there are no rows.
    """
    spark = values.sparkSession
    keys = materialize(spark, keys.where("form IS NOT NULL").groupBy("form").agg(F.min("key").alias("key")), "spelling-keys")
    left = materialize(spark, values.where("form IS NOT NULL").select("form").distinct(), "spelling-values")
    answers = []
    for radius in radii:
        answers.append(materialize(spark, _within(left, keys, radius), "spelling-near"))
        left = left.join(answers[-1], "form", "left_anti")
    answers.append(_in_tiles(materialize(spark, left, "spelling-far"), keys, tile_rows))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found
