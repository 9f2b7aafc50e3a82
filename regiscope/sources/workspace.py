"""Where jobs put the tables they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``,
so every executor reaches it and written tables survive the loss of an executor.
Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for a local session if unset."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="regiscope-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/regiscope/{name}/{uuid.uuid4().hex}"
