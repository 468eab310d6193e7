"""Physical plans: pruned scans, bounded top-k, partitioned windows, salted hot keys."""

import contextlib
import io
import re

import pytest

from tomesim.operators.neighbors import nearest_neighbors, neighbor_listing
from tomesim.plans import console, shelf


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_lookup_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(console.lookup_misses(spark, folder))
    schemas = set(re.findall(r"ReadSchema: (.*)", plan))
    assert "struct<lookup_id:bigint,typed:string,asked_at:timestamp>" in schemas
    assert not any("session_id" in s or "logged_at" in s for s in schemas)


def test_top_k_is_limited_before_the_sort(spark):
    matrix = spark.createDataFrame([(f"d{i}", f"d{j}", float(abs(i - j))) for i in range(40) for j in range(40)],
                                   "doc_id string, neighbor_id string, distance double")
    assert "WindowGroupLimit" in _plan(nearest_neighbors(matrix, 30))


@pytest.mark.parametrize(
    "job",
    [shelf.titles, shelf.body_text, shelf.similar_books_from_files, console.answer_lookups],
    ids=lambda j: j.__name__,
)
def test_every_window_is_partitioned(spark, folder, job):
    plan = _plan(job(spark, folder))
    windows = re.findall(r"\(\d+\) Window\n.*?Arguments: ([^\n]*)", plan, flags=re.S)
    assert windows
    for arguments in windows:
        assert not re.match(r"\[.*?\], \[\], ", arguments), arguments


def test_listing_window_is_partitioned(spark):
    chosen = spark.createDataFrame([("a", "b", 1.0, 1)], "doc_id string, neighbor_id string, distance double, rank int")
    plan = _plan(neighbor_listing(chosen))
    assert re.search(r"Window\n.*?Arguments: \[.*?\], \[doc_id", plan, flags=re.S)


def test_hot_lookup_keys_are_salted(spark, folder):
    plan = _plan(console.answer_lookups(spark, folder))
    assert "_salt" in plan
    assert "BroadcastHashJoin" in plan
