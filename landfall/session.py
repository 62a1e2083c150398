"""Where jobs put the folders they create when the caller names none.

New folders go under the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster is a shared folder every executor and the driver can reach.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def show_reports() -> None:
    """Print what the ``landfall`` logger says about finished runs, once, to standard error."""
    log = logging.getLogger("landfall")
    log.setLevel(logging.INFO)
    if not log.handlers:
        log.addHandler(logging.StreamHandler())


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory, set from ``spark.checkpoint.dir``.

    Local sessions without one get a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path under ``work_root`` for one run."""
    return f"{work_root(spark)}/landfall/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under ``work_root`` and read back.

    The result no longer depends on lost executors or on recomputing its inputs.
    """
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
