"""Reliable cuts in long plans, so that a lost executor costs one step and not the whole job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import checkpoint_dir


def shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which the driver and all executors reach."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once and keep it as Parquet in the shared folder, so that later steps read single columns.

    The result belongs to the session ``reader``, by default that of ``df``.
    """
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def row_by_row(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that reads Parquet, and feeds Python functions, one row at a time.

    For rows of some megabytes: by default, thousands of them would be in memory together.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    return session
