"""The fetch log of plain-text book files and the shelf snapshot derived from it.

``book_files(file_id, path, fetched_at, content)`` logs every fetch; a path
fetched again later is replaced by its newer version.  The *current* files
(one row per path, the latest fetch) are what every file job reads.  A
folder of text files can stand in for the log: :func:`fetch_log_from_files`
reads each file whole, with its path and modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.functions.text import split_lines
from tomesim.sources.parts import PartStore

FILE_COLUMNS = ("file_id", "path", "fetched_at", "content")


def current_book_files(fetches: DataFrame) -> DataFrame:
    """One row per distinct path: the fetch with the latest ``fetched_at``, ties to the larger ``file_id``.

    ``max_by`` runs partially before the shuffle, so a path fetched very many
    times is reduced map-side; the output rows are input rows, unchanged.
    They stay partitioned by ``path``, so the text, which moves here, is not
    moved again by the windows over each file's lines.
    """
    rest = [c for c in FILE_COLUMNS if c != "path"]
    latest = fetches.groupBy("path").agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "file_id")).alias("f"))
    return latest.select(*[F.col(c if c == "path" else f"f.{c}").alias(c) for c in FILE_COLUMNS])


def merge_shelf(spark: SparkSession, root: str, fetches: DataFrame) -> DataFrame:
    """Merge ``fetches`` into the shelf stored at ``root`` and return it: the current version of every path.

    Only parts of the shelf that hold a fetched path are read and written.
    """
    store = PartStore(spark, root, {"files": "path"})
    fetched = fetches.select(*FILE_COLUMNS)
    if "files" in store.schemas:
        parts = store.touched("files", fetched.select("path"))
        store.write("files", current_book_files(store.read("files", parts).unionByName(fetched)), parts)
    else:
        store.write("files", current_book_files(fetched))
    store.commit()
    return store.read("files")


def read_text_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """``(path, content)``: every file under ``path`` (a file, folder or glob), whole, one row each.

    Each file is read as one value, so its line order is certain and header
    state never crosses a split; a single file must fit in a task's memory
    (books are a few megabytes).  Content is decoded as UTF-8, line breaks kept.
    """
    reader = spark.read.option("recursiveFileLookup", recursive)
    return reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def fetch_log_from_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """A fetch log over the files under ``path``: one fetch per file, stamped with its modification time."""
    files = spark.read.option("recursiveFileLookup", recursive).text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("content"),
    )


def read_corpus(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """``(path, line_no, line)``: the ordered lines of every text file under ``path``."""
    return corpus_lines(read_text_files(spark, path, recursive))


def corpus_lines(files: DataFrame) -> DataFrame:
    """``(path, line_no, line)``: every file split at CRLF, CR or LF, numbered from 1.

    Splitting happens inside each file's row, so lines keep their file order
    without a shuffle; null or empty content yields no rows.
    """
    return files.select("path", F.posexplode(split_lines(F.col("content"))).alias("pos", "line")).select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
