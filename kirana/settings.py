"""Where jobs write: the shared work folder of the Spark session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, shared by all executors.

    When the setting is absent on a local master a fresh temporary folder is set
    for this session; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="kirana-")
    sc.setCheckpointDir(folder)
    return folder


def new_warehouse(spark: SparkSession, label: str = "lakehouse") -> str:
    """A fresh folder for one run's tables inside the shared work folder."""
    return f"{shared_dir(spark)}/kirana-{label}-{uuid.uuid4().hex[:12]}"
