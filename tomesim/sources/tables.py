"""Reading the engine's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed text table ``documents`` as ``(doc_id, text)``; the scan reads only those columns."""
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")
