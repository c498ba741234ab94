"""Where jobs write the tables they store.

Stored outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach, so written tables
survive the loss of any executor and cut long lineages. Each run writes to a
fresh folder ``<shared>/epipanel/<dataset>/run-<time>-<id>`` and never deletes
earlier runs: a rerun replaces what the published names point at, it does not
append to or remove earlier files. Retiring old run folders is left to the
storage's own lifecycle policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, dataset: str) -> str:
    """A folder no earlier run has used, for one run's copy of ``dataset``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/epipanel/{dataset}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, dataset: str) -> DataFrame:
    """``df`` written once to a new run folder and read back, for results used more than once."""
    path = new_run_dir(df.sparkSession, dataset)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
