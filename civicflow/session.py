"""Session settings every job relies on, and the shared folder for lineage cuts."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Day and month boundaries, and text timestamps, are UTC by contract.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Ragged CSV records are only detected when the parser sees every column.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on for correct results."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "No checkpoint folder is set: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return path
