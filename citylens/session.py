"""Session-level helpers: the shared work folder and size limits.

Jobs that write tables, checkpoint intermediate results or keep streaming
state put them under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster). The folder is read from the session; on
a cluster a missing setting is an error, so a job cannot silently write to a
machine-local path. Only a local-mode session, whose local disk is the shared
disk, gets a fresh folder of its own when the setting is absent.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

# Largest number of rows a side may have before it is broadcast to every
# executor. A block table row is about 100 bytes, so the bound is ~100 MB.
BROADCAST_ROW_LIMIT = 1_000_000

_FOLDER_LOCK = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required. A local-mode session without it
    (a single machine, where local disk is the shared disk) gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not path:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder "
                    "before running jobs that write tables or checkpoints"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="citylens-"))
            path = sc.getCheckpointDir()
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the folder of ``shared_dir``."""
    if spark.sparkContext.getCheckpointDir() is None:
        folder = shared_dir(spark) + "/checkpoints"
        with _FOLDER_LOCK:
            if spark.sparkContext.getCheckpointDir() is None:
                spark.sparkContext.setCheckpointDir(folder)


def run_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job`` over the given input paths.

    The same job over the same inputs always maps to the same folder, so a
    rerun replaces earlier output and a restarted stream finds its checkpoint.
    A URI is taken as it is; a local path is made absolute first.
    """
    paths = (p if "://" in p or p.startswith("file:") else os.path.abspath(p) for p in inputs)
    digest = hashlib.sha1("\n".join(paths).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/citylens/{job}-{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The data is persisted while the checkpoint is written so it is computed a
    single time; the result reads from the checkpoint files, which survive
    the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
