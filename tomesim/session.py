"""Spark session defaults and the shared working folder.

Jobs that store stages or stream state keep them under the cluster's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster must be a
shared file system.  Only a local session without one gets a fresh folder
under the machine's temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (such as the ids of every lookup answered) on local disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One BLAS thread per Python worker: Spark already runs a task per core.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tomesim", **conf) -> SparkSession:
    """A session with the engine's defaults; extra ``conf`` entries override them."""
    os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only for a local master."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="tomesim-checkpoint-")
        sc.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    base = checkpoint_folder(spark).rstrip("/")
    return f"{base}/tomesim-{label}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, label: str = "stage", together: str | None = None):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used for intermediates that feed several branches of a plan (term counts
    feed the maximum, the document frequencies, the corpus size and the
    weights).  Later stages read the stored rows, which cuts the lineage, so
    a lost executor costs a re-read rather than a recomputation from the raw
    text; and the Parquet scan gives the optimizer true sizes (an RDD
    checkpoint has none, which can make a large side look broadcastable) and
    prunes columns.

    Rows with equal values in the column ``together`` are stored side by side.
    The files, and shuffles that read them in order, then compress far better.
    """
    path = work_folder(spark, label)
    if together is not None:
        df = df.sortWithinPartitions(together)
    df.write.parquet(path)
    return spark.read.parquet(path)
