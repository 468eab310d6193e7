"""Neighbours of a few query documents equal those rows of the all-pairs answer."""

import pytest

from tomesim.operators import distance
from tomesim.operators.distance import nearest_documents, nearest_for_queries
from tomesim.operators.neighbors import neighbor_listing
from tomesim.operators.weights import document_list, tfidf_weights
from tomesim.plans import console
from tomesim.plans.shelf import Shelf
from tomesim.sources.tables import read_table

from shelf_samples import book, fetch_log


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_string_keys_and_empty_vectors(spark, data_dir):
    shelf = Shelf.from_tables(spark, f"{data_dir}/odd")
    weights, docs = shelf.weights(), shelf.docs()
    queries = docs.orderBy("doc_id").limit(5)
    want = nearest_documents(weights, docs, 30, blocks=2).join(queries, "doc_id", "left_semi")
    assert _rows(nearest_for_queries(weights, docs, queries, 30, blocks=2)) == _rows(want)


def test_a_file_of_many_books_is_cut_into_blocks(spark):
    books = "".join(book(f"Book {i}", f"word{i} shared") for i in range(distance.DEFAULT_BLOCK_DOCS + 1))
    assert Shelf(spark, fetch_log(spark, [("all.txt", books)])).blocks() == 2


def test_lookups_answered_for_typed_books_only_equal_the_full_answer(spark, data_dir):
    folder = f"{data_dir}/odd"
    listing = neighbor_listing(Shelf.from_tables(spark, folder).neighbours(30))
    want = console.answers(read_table(spark, folder, "title_lookups"), listing)
    assert _rows(console.answer_lookups_from_files(spark, folder)) == _rows(want) != []
