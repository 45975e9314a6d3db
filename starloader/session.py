"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC session clock (calendar days and wall-clock
# timestamps are UTC), adaptive execution for skewed keys and partition sizing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``RECOMMENDED_CONF`` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def job(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of ``(spark, folder, ...)`` a job: its session gets the settings and the checkpoint folder first."""

    @functools.wraps(run)
    def prepared(spark: SparkSession, *args, **kwargs) -> DataFrame:
        configure(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
        return run(spark, *args, **kwargs)

    return prepared


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stored profiles and lineage cuts live under it so
    that a lost executor or a restarted job finds them again. The folder must
    be set by whoever runs the session; jobs never pick a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
