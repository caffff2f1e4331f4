"""Where jobs keep their checkpoints, sink folders and result tables.

Everything a job writes goes below one shared root that every executor can
reach: the folder the session names in ``spark.checkpoint.dir`` (or the
SparkContext checkpoint directory). Each run takes its own fresh subfolder,
so reruns never collide and nothing outside the run's folder is touched.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job state, from the session's settings.

    Raises if the session names none: a machine-local default would break on
    a cluster, where executors and restarts must see the same files.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach "
            "(HDFS, object store or shared mount) before running tallyflow jobs"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", job)
    return f"{shared_root(spark)}/tallyflow/{safe}-{uuid.uuid4().hex[:12]}"


def table_name(prefix: str) -> str:
    """A unique catalog table name for results of one run."""
    return f"{re.sub(r'[^A-Za-z0-9_]', '_', prefix)}_{uuid.uuid4().hex[:10]}"


def under(root: str, configured: str) -> str:
    """Place a configured path (possibly absolute) below ``root``.

    Pipeline metadata names paths such as ``/data/quarantine/emp``; a job
    given a storage root keeps them inside it instead of writing to the
    host's root folder.
    """
    if not root:
        return configured
    return f"{root.rstrip('/')}/{configured.lstrip('/')}"
