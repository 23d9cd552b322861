"""Where derived tables and stream checkpoints are written.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
so that every executor (and a restarted job) sees the same files.  Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="dispatchlens-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables derived from one data folder.

    Keyed by a digest of the data folder's path so runs over different
    inputs never overwrite each other's outputs.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/dispatchlens/{tag}"
