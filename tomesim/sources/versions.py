"""Numbered versions of a stored table: ``<root>/v=<n>``, the highest complete one current.

A job that replaces a stored table writes the next version and never
deletes the one it read, so a failed run leaves the previous version intact
and a rerun simply writes again.  A version counts once Spark has committed
it (its ``_SUCCESS`` marker exists).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none if it doesn't exist."""
    fs, hpath, _ = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name[2:]) for name in folder_names(spark, root) if name.startswith("v=") and name[2:].isdigit())


def mark_complete(spark: SparkSession, path: str) -> None:
    """Commit a version made of several tables by writing its ``_SUCCESS`` marker last."""
    fs, hpath, jvm = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    fs.create(hpath, True).close()


def latest_version(spark: SparkSession, root: str) -> str:
    """Path of the highest committed version under ``root``."""
    for v in reversed(_versions(spark, root)):
        path = f"{root.rstrip('/')}/v={v}"
        if is_complete(spark, path):
            return path
    raise FileNotFoundError(f"no committed version under {root}")


def has_version(spark: SparkSession, root: str) -> bool:
    try:
        latest_version(spark, root)
        return True
    except FileNotFoundError:
        return False


def next_version_path(spark: SparkSession, root: str) -> str:
    """Path for the next version (one above every version present, committed or not)."""
    versions = _versions(spark, root)
    return f"{root.rstrip('/')}/v={versions[-1] + 1 if versions else 0}"


BATCH_PREFIX = "batch_id="


def write_batch(df, spark: SparkSession, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the next version of ``<sink>/batch_id=<n>``.

    A replayed batch writes a new version beside the one a failed attempt
    left, and readers take the latest committed one, so nothing is deleted.
    """
    df.write.parquet(next_version_path(spark, f"{sink.rstrip('/')}/{BATCH_PREFIX}{batch_id}"))


def committed_batches(spark: SparkSession, sink: str) -> list[str]:
    """The latest committed version of every batch folder under ``sink`` (a listing of folder names only)."""
    fs, hpath, _ = _fs(spark, sink)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BATCH_PREFIX):
            root = f"{sink.rstrip('/')}/{name}"
            if has_version(spark, root):
                found.append(latest_version(spark, root))
    return sorted(found)


def read_batches(spark: SparkSession, sink: str):
    """Rows of every committed batch under ``sink``, with its ``batch_id``."""
    paths = committed_batches(spark, sink)
    if not paths:
        raise FileNotFoundError(f"no committed batch under {sink}")
    return spark.read.option("basePath", sink).parquet(*paths).drop("v")
