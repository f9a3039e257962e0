"""Writing the stored request table.

The request table is a Parquet folder keyed by unique_key. Parquet has no key constraint,
so every write is an anti-join against the stored keys followed by an append: the stored
row always wins, and a rerun after a partial write adds only what is still missing. One
writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.plans.staging import staged

def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(C.STORED_SCHEMA).parquet(path)


def typed_columns(df: DataFrame, *more: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in C.REQUEST_SCHEMA.fields], *more)


def _bucketed_table(spark: SparkSession, path: str, key_buckets: int) -> str:
    """Name by which this session knows the bucketed request table at `path`."""
    name = f"requests_{hashlib.sha256(path.encode()).hexdigest()[:16]}_{key_buckets}"
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in C.STORED_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
        f"CLUSTERED BY (unique_key) INTO {int(key_buckets)} BUCKETS LOCATION '{path}'"
    )
    # Other sessions may have appended since.
    spark.catalog.refreshTable(name)
    return name


def create_table(spark: SparkSession, table_path: str, key_buckets: int | None = None) -> None:
    """Create the request table, empty, where it doesn't exist. An existing one keeps its rows."""
    nothing = spark.createDataFrame([], C.STORED_SCHEMA)
    if key_buckets is None:
        nothing.write.mode("ignore").parquet(table_path)
    else:
        # Makes the folder only: a file outside the buckets would make the table unreadable by bucket.
        nothing.write.insertInto(_bucketed_table(spark, table_path, key_buckets))


def stored_keys(spark: SparkSession, table_path: str, key_buckets: int | None = None) -> DataFrame:
    """The table's unique_key column. With buckets, a join on it leaves the stored keys where they are."""
    if key_buckets is None:
        return read_requests(spark, table_path).select("unique_key")
    return spark.table(_bucketed_table(spark, table_path, key_buckets)).select("unique_key")


def absent_rows(rows: DataFrame, keys: DataFrame, *more: str) -> DataFrame:
    """`rows` as typed request columns (and `more`), without those whose key is among `keys`."""
    return typed_columns(rows, *more).join(keys, "unique_key", "left_anti")


def insert_if_absent(
    rows: DataFrame,
    table_path: str,
    ingested_at: dt.datetime | None = None,
    known_keys: DataFrame | None = None,
    key_buckets: int | None = None,
    stamps: Column | None = None,
) -> tuple[int, dt.datetime]:
    """Append `rows` (typed request columns, distinct keys) whose key is not stored.

    `known_keys` (unique_key) replaces the table's keys where the caller knows that no other
    stored key can match. `key_buckets` must be the same for every write to one table. Returns the
    number appended and the load stamp written into `ingested_at`, which is the same for every row
    of this write, so the appended rows can be read back by it. `stamps`, a timestamp computed from
    `rows`, replaces it where rows of several loads are written at once.
    """
    spark = rows.sparkSession
    stamp = ingested_at or utc_now()
    keys = stored_keys(spark, table_path, key_buckets) if known_keys is None else known_keys
    obs = Observation(f"inserted_{uuid.uuid4().hex}")
    stamped = rows.withColumn("ingested_at", F.lit(stamp).cast("timestamp") if stamps is None else stamps)
    new = absent_rows(stamped, keys, "ingested_at")
    if key_buckets is not None:
        # One file per bucket and load.
        new = new.repartition(key_buckets, "unique_key")
    new = new.select(*C.STORED_SCHEMA.names).observe(obs, F.count(F.lit(1)).alias("n"))
    if key_buckets is None:
        new.write.mode("append").parquet(table_path)
    else:
        new.write.insertInto(_bucketed_table(spark, table_path, key_buckets))
    return int(obs.get["n"]), stamp


def rows_loaded_at(spark: SparkSession, table_path: str, stamp: dt.datetime) -> DataFrame:
    """Rows of the table written by the load that stamped them with `stamp`."""
    return read_requests(spark, table_path).where(
        F.col("ingested_at") == F.lit(stamp).cast("timestamp")
    )


ALREADY_STORED = "unique_key is stored"


def constraint_violation() -> "F.Column":
    """Reason a typed row breaks the stored table's NOT NULL or borough CHECK constraints."""
    return (
        F.when(F.col("unique_key").isNull(), F.lit("unique_key is null"))
        .when(F.col("created_at").isNull(), F.lit("created_at is null"))
        .when(F.col("complaint_type").isNull(), F.lit("complaint_type is null"))
        .when(
            F.col("borough").isNotNull() & ~F.col("borough").isin(*C.BOROUGHS),
            F.lit("borough not allowed"),
        )
    )


def constraint_checked_write(
    rows: DataFrame,
    table_path: str,
    rejects_path: str,
    ingested_at: dt.datetime | None = None,
    key_buckets: int | None = None,
) -> DataFrame:
    """Write rows that keep the table's constraints and whose key is new.

    All others are kept under `rejects_path` with their reason: the constraint they break, or that
    their key is stored. `rows` have distinct keys. Returns written, skipped_constraint,
    skipped_present."""
    spark = rows.sparkSession
    stored = stored_keys(spark, table_path, key_buckets).select("unique_key", F.lit(True).alias("_stored"))
    reason = F.coalesce(constraint_violation(), F.when(F.col("_stored"), F.lit(ALREADY_STORED)))
    # Judged once, before the table changes.
    with staged(rows.join(stored, "unique_key", "left").withColumn("reason", reason).drop("_stored")) as judged:
        skipped = judged.where("reason is not null")
        skipped.write.mode("append").parquet(rejects_path)
        counts = judged.agg(
            F.count_if(F.col("reason") == ALREADY_STORED).alias("present"), F.count("reason").alias("skipped")
        ).first()
        # Stored keys are matched already.
        nothing = spark.createDataFrame([], "unique_key long")
        written, _ = insert_if_absent(judged.where("reason is null"), table_path, ingested_at, nothing, key_buckets)
    return spark.createDataFrame(
        [(written, counts["skipped"] - counts["present"], counts["present"])],
        "written bigint, skipped_constraint bigint, skipped_present bigint",
    )


def clustered_write(requests: DataFrame, out_path: str) -> DataFrame:
    """Rewrite the table partitioned by UTC creation year, rows ordered by creation time.

    A range shuffle on created_at gives each task a contiguous time slice, so each year folder
    gets a few large, time-ordered files whose min/max statistics let time filters skip most
    of them. Returns per year: rows, min and max created_at, read back from what was written.
    """
    spark = requests.sparkSession
    (
        requests.withColumn("created_year", F.year("created_at"))
        .repartitionByRange("created_at")
        .sortWithinPartitions("created_year", "created_at")
        .write.mode("overwrite")
        .partitionBy("created_year")
        .parquet(out_path)
    )
    written = spark.read.parquet(out_path)
    return written.groupBy(F.col("created_year").cast("int").alias("created_year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("created_at").alias("min_created_at"),
        F.max("created_at").alias("max_created_at"),
    )


def write_statistics(stats: DataFrame, path: str) -> None:
    """Store column statistics beside the table they describe."""
    stats.coalesce(1).write.mode("overwrite").parquet(path)


def jdbc_insert_new(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = 10_000,
    num_partitions: int = 8,
) -> DataFrame:
    """Deliver typed rows to a relational table keyed by unique_key, inserting only keys the
    database lacks. The stored keys are read over one connection and anti-joined in Spark. The new
    rows are fixed in the checkpoint folder before the table changes, then appended in batches over
    `num_partitions` connections."""
    spark = rows.sparkSession
    keys = spark.read.jdbc(url, f"(SELECT unique_key FROM {table}) k", properties=properties)
    with staged(typed_columns(rows).join(keys, "unique_key", "left_anti")) as new:
        inserted = new.count()
        new.repartition(num_partitions).write.option("batchsize", batch_size).jdbc(
            url, table, mode="append", properties=properties
        )
    total = spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) c", properties=properties).first()[0]
    return spark.createDataFrame([(inserted, int(total))], "inserted bigint, table_rows bigint")
