"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Recommended runtime SQL settings: AQE with skew handling, ANSI casts, UTC session zone.

    Results do not depend on the session zone; UTC only makes displayed timestamps match the
    UTC wall times the feeds store.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Stored tables, stream checkpoints and lineage cuts live below it, so they
    survive the loss of any executor.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


# Version of the layout of stored tables and progress records; a new layout gets new folders.
STATE_LAYOUT = 5


def output_dir(spark: SparkSession, job: str, key: str) -> str:
    """Stable folder for a job's stored tables, one per input location ``key``."""
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/marginflow/layout{STATE_LAYOUT}/{job}/{digest}"


def materialize(df):
    """Write a small derived frame to the shared checkpoint folder and read it back.

    Used for daily series that several branches of one plan consume: without
    it each branch would recompute the series and rescan the raw feeds behind
    it. The data lands in ``spark.checkpoint.dir``, which survives executor loss.
    """
    return df.checkpoint(eager=True)
