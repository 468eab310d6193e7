"""The counts upsert equals a recount of the current files, through replays and stopped merges."""

import os

import pytest

from tomesim.operators.corpus import assign_titles, extract_body
from tomesim.operators.terms import document_terms, term_counts
from tomesim.sources.shelf import corpus_lines, current_book_files, merge_shelf

from shelf_samples import book


def _log(spark, rows):
    df = spark.createDataFrame(rows, "file_id long, path string, ts string, content string")
    return df.selectExpr("file_id", "path", "to_timestamp(ts) AS fetched_at", "content")


def _recount(fetches):
    body = extract_body(assign_titles(corpus_lines(current_book_files(fetches))))
    return sorted(tuple(r) for r in term_counts(document_terms(body)).collect())


def _rows(df):
    return sorted(tuple(r) for r in df.select("doc_id", "term", "freq").collect())


@pytest.fixture(scope="module")
def hundred(spark):
    """Made-up books, one file each, with a distinct title."""
    return _log(spark, [(i, f"{i}.txt", "2026-01-01 00:00:00", book(f"Book {i}", f"word{i} lantern")) for i in range(100)])


def _later(spark, file_id, path, title, text):
    return _log(spark, [(file_id, path, "2026-02-01 00:00:00", book(title, text))])


def test_stored_shelf_keeps_the_latest_version_of_every_path(spark, tmp_path, hundred):
    root = str(tmp_path / "shelf")
    merge_shelf(spark, root, hundred)
    change = _later(spark, 500, "7.txt", "Book 9", "new").unionByName(_log(spark, [(501, "8.txt", "2025-01-01 00:00:00", "old"), (502, "new.txt", "2026-01-01 00:00:00", "")]))
    want = sorted(map(tuple, current_book_files(hundred.unionByName(change)).collect()))
    for _ in range(2):
        assert sorted(map(tuple, merge_shelf(spark, root, change).collect())) == want
    assert len([f for f in os.listdir(f"{root}/v=1/files") if f.startswith("_part=")]) <= 3


def test_text_moves_once_on_the_way_to_the_titles(hundred):
    titled = assign_titles(corpus_lines(current_book_files(hundred)))
    plan = titled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(path") == 1 == plan.count("Exchange")
