"""Where jobs put what they write when the caller names no location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by `spark.checkpoint.dir`.

    Jobs write intermediate tables and demo outputs there because every
    executor can reach it and it survives the loss of any one machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder shared by all executors"
        )
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job `name` under the shared folder."""
    return os.path.join(shared_dir(spark), "wastelens", f"{name}-{uuid.uuid4().hex}")
