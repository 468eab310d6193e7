"""Header rules: titles, markers and bodies of plain-text books."""

import pytest
from pyspark.sql import functions as F

from tomesim.operators.corpus import assign_titles, extract_body
from tomesim.sources.shelf import corpus_lines


def _docs(spark, text, eol="\n"):
    content = eol.join(text.split(" / ")) + eol
    files = spark.createDataFrame([("p.txt", content)], "path string, content string")
    body = extract_body(assign_titles(corpus_lines(files)))
    return [(r["doc_id"], r["text"]) for r in body.orderBy("line_no").collect()]


S, E = "*** START OF X", "*** END OF X"


@pytest.mark.parametrize("eol", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize(
    "text, expected",
    [
        (f"Title: Moby  Dick; or, The Whale / {S} / a / {E} / b", [("mobydick;or,thewhale", "a")]),
        (f"{S} / a", [("UNKNOWN", "a")]),
        (f"Title: One / Title: Two / {S} / a", [("two", "a")]),
        (f"Title: One / {S} / Title: Two / {E}", [("one", "Title: Two")]),
        (f"Title: One / {S} / a / {E} / Title: Two / {S} / b / {E}", [("one", "a"), ("two", "b")]),
        (f"Title: One / {S} / a / {E} / {S} / b", [("one", "a"), ("one", "b")]),
        ("Title: One / ***START OF X / a", []),
        (f"Original Title: A Title: B / {S} / a", [("a", "a")]),
        ("Title: One / *** END OF X *** START OF X / a", [("one", "a")]),
        (f"Title: / {S} / a", [("UNKNOWN", "a")]),
        (f"Title:    / {S} / a", [("UNKNOWN", "a")]),
        (f"Title: a_b|c / {S} / a", [("a_b|c", "a")]),
        (f"Title: One / *** start of x / a", []),
        (f"Title: One / {S} /   / {E}", [("one", " ")]),
    ],
)
def test_header_rules(spark, text, expected, eol):
    assert _docs(spark, text, eol) == expected


def test_titles_flag_each_line(spark):
    files = spark.createDataFrame([("p", f"Title: T\n{S}\nx\n{E}\nfoot\n")], "path string, content string")
    rows = assign_titles(corpus_lines(files)).orderBy("line_no").collect()
    assert [r["in_body"] for r in rows] == [False, False, True, False, False]
    assert {r["doc_id"] for r in rows} == {"t"}


def test_lines_are_partitioned_by_path(spark):
    files = spark.createDataFrame(
        [("a", f"Title: A\n{S}\nx y\n"), ("b", f"Title: B\n{S}\nz\n")], "path string, content string"
    )
    body = extract_body(assign_titles(corpus_lines(files)))
    got = sorted((r["doc_id"], r["text"]) for r in body.collect())
    assert got == [("a", "x y"), ("b", "z")]
    assert body.where(F.col("doc_id") == "a").count() == 1
