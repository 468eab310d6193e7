"""tomesim: content-based document similarity on Apache Spark.

Plain-text books or any keyed text table go in; term counts, an inverted
index, sparse TF-IDF vectors, pairwise distances and each document's nearest
neighbours come out, all as lazily composed DataFrames.
"""

__version__ = "0.1.0"
