"""Intermediate tables of one run, and small documents, in folders that the whole cluster reaches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import checkpoint_dir


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


@contextmanager
def staged(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Compute `df` once into the shared checkpoint folder and read it from there.

    Later steps read only the columns they need, and a lost executor recomputes nothing before
    this point. The copy is removed when the block ends, after a failure too, so results must
    be written or collected inside it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/staged-{uuid.uuid4().hex}"
    try:
        df.write.partitionBy(*partition_by).parquet(path)
        # The schema is given because a table without rows may leave no file to take it from.
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(spark, path)


def write_document(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file, replacing an earlier one of that name."""
    files, target = _file_system(spark, path)
    out = files.create(target, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
