"""Source order, row identity and global ordinals without moving rows to one task.

Delivered rows carry their source position (file, record number). Exact repeats share a
position, so each physical row also gets a row id at the scan; it only breaks ties between
identical copies, so which copy counts as "first" never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.lineage import stored

ROW_ID = "_row_id"


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag each physical row with an id unique within this scan.

    Apply it directly on a file scan, before any shuffle: there the partitions and the row
    order inside them are fixed by the files, so a recomputed task assigns the same ids.
    (`civicflow.sources.csv_files.csv_scan` assigns them at the scan for CSV files.)"""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def first_in_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    flag: str = "is_first",
) -> DataFrame:
    """Mark the earliest row of each group, ordered by `order_cols`, whose last column must
    be unique per row (the row id).

    The earliest position per group comes from an aggregate, which combines map-side, so a
    group holding a third of all rows never lands in one task. The winning row is then
    identified by its unique id alone, and rows meet the winners through an equi-join on
    that one long column: its hash spreads a hot group evenly over every partition, and
    sorting or hashing a long is cheap. Rows with a NULL group column are never first.
    """
    # A column that is part of the group is constant inside it and orders nothing.
    order_cols = [c for c in order_cols if c not in group_cols]
    row_id = order_cols[-1]
    firsts = firsts_from(df, group_cols, order_cols, flag)
    joined = df.join(firsts, on=row_id, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col(flag), F.lit(False)).alias(flag),
    )


def firsts_from(df: DataFrame, group_cols, order_cols, flag: str) -> DataFrame:
    """Row id of the earliest row per group (an aggregate combined map-side). The first row
    of a group with a NULL key column is flagged false. That is a projection, not a filter:
    a filter on the group key would be pushed below the aggregate and re-evaluate the
    expressions that compute the key."""
    pos = F.struct(*[F.col(c) for c in order_cols])
    present = F.lit(True)
    for c in group_cols:
        present = present & F.col(c).isNotNull()
    return (
        df.groupBy(*group_cols)
        .agg(F.min(pos).alias("_first"))
        .select(F.col(f"_first.{order_cols[-1]}").alias(order_cols[-1]), present.alias(flag))
    )


def first_rows(df: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Only the earliest row of each group, as `first_in_group` picks it, where no group column is NULL.

    Whole rows pass through one aggregate, which leaves them partitioned by group: a following join on
    the group columns moves them no further."""
    rest = [c for c in df.columns if c not in group_cols]
    first = F.min_by(F.struct(*rest), F.struct(*order_cols)).alias("_first")
    return df.groupBy(*group_cols).agg(first).select(*[c if c in group_cols else f"_first.{c}" for c in df.columns])


def global_ordinal(
    df: DataFrame,
    order_cols: list[str],
    name: str = "ordinal",
) -> DataFrame:
    """Number rows 0..n-1 in `order_cols` order (unique columns), with no single-task step.
    Needs the session's checkpoint folder (`spark.checkpoint.dir`).

    A range-partitioned sort puts every row of partition p before those of p+1. Per-partition
    row counts (one small row per partition) give each partition its starting offset, and a
    row's ordinal is that offset plus its index inside the partition.
    """
    # An explicit count: adaptive execution never merges these partitions, so both readers
    # of the shuffle (sizes and rows) see the same partition ids.
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(width, *order_cols).sortWithinPartitions(*order_cols)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # The sizes and the rows must come from the same partitioning. Range bounds are sampled
    # from the input, whose row order may differ between two evaluations when it comes out
    # of a shuffle, so the tagged rows are written once to the shared checkpoint folder, as Parquet,
    # which takes a fraction of a checkpoint's space.
    tagged = stored(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid", "_m0", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    # One row per partition: its size is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_mid") - F.col("_m0")).alias(name),
    )

