from tomesim.plans.console import matrix_listing


def test_listing_ranks_by_the_stored_distance(spark):
    rows = [("book", "a", 3.0e-7), ("book", "b", 1.0e-7), ("book", "book", 0.0), ("b", "book", 1.0e-7)]
    matrix = spark.createDataFrame(rows, "doc_id string, neighbor_id string, distance double")
    assert {(r.doc_id, r.neighbor_id) for r in matrix_listing(matrix, k=1).collect()} == {("book", "b"), ("b", "book")}
