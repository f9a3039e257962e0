"""The run ledger: one appended row per status change of a load run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import contract as C

_LEDGER_COLS = [f.name for f in C.LEDGER_SCHEMA.fields]


def run_ledger(ledger: DataFrame) -> DataFrame:
    """Each run once, at its latest recorded status (greatest id), ordered by start."""
    latest = ledger.groupBy("run_id").agg(
        F.max_by(F.struct(*_LEDGER_COLS), "id").alias("_r")
    )
    return latest.select("_r.*").orderBy("started_at", "id")


def last_run_report(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """The latest run (greatest started_at, ties greatest id) at its current state, with
    the stored row count; one row even when the ledger is empty."""
    pick = ledger.agg(F.max_by("run_id", F.struct("started_at", "id")).alias("run_id"))
    state = (
        ledger.join(pick, "run_id", "left_semi")
        .agg(F.max_by(F.struct(*_LEDGER_COLS), "id").alias("_r"))
        .select("_r.*")
        .withColumn("_one", F.lit(1))
    )
    count = requests.agg(F.count(F.lit(1)).alias("record_count")).withColumn("_one", F.lit(1))
    return count.join(state, "_one", "left").select(
        "run_id", "status", "run_mode", "started_at", "completed_at", "rows_processed",
        "rows_inserted", "rows_skipped", "last_created_at", "last_unique_key", "record_count",
    )


def ledger_reconciliation(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows each completed run claims to have inserted against rows stored up to its end.

    A stored row belongs to the first completed run that ended when it was ingested or later. A last
    row without a run holds what no run accounts for. Rows are counted per ingestion time, then
    matched to runs within a day; only one row per day is ordered as a whole."""
    runs = run_ledger(ledger).where((F.col("status") == "completed") & F.col("completed_at").isNotNull())
    rows = requests.groupBy(F.col("ingested_at").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    ends = runs.select(F.col("completed_at").alias("t"), F.lit(0).cast("long").alias("n"), "id", "run_id")
    none = [F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("run_id")]
    times = rows.select("t", "n", *none).unionByName(ends).withColumn("day", F.to_date("t"))

    # From the latest time back, ends before rows of the same time: the last end seen owns the row.
    back = Window.partitionBy("day").orderBy(F.desc("t"), F.desc_nulls_last("id"))
    matched = times.withColumn("owner", F.last("run_id", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    days = times.groupBy("day").agg(F.min(F.when(F.col("id").isNotNull(), F.struct("t", "id", "run_id"))).alias("first"))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.where("day is not null").select("day", F.last("first.run_id", ignorenulls=True).over(later).alias("next_run"))
    stored = (
        matched.join(days, "day", "left")
        .groupBy(F.coalesce("owner", "next_run").alias("run_id"))
        .agg(F.sum("n").alias("stored"))
    )
    claims = runs.select("run_id", "completed_at", F.col("rows_inserted").alias("claimed"))
    of_runs = claims.join(stored, "run_id", "left")
    rest = stored.where("run_id is null").agg(F.sum("stored").alias("stored")).select(
        F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("timestamp").alias("completed_at"),
        F.lit(0).cast("long").alias("claimed"), "stored",
    )
    held = F.coalesce("stored", F.lit(0).cast("long"))
    return of_runs.unionByName(rest).select(
        "run_id", "completed_at", "claimed", held.alias("stored"), (held - F.col("claimed")).alias("difference")
    )


def completed_watermark(ledger: DataFrame) -> tuple[dt.datetime | None, int | None]:
    """(last_created_at, last_unique_key) of the completed row with a watermark and the
    greatest completed_at (ties: greatest id); (None, None) when there is none."""
    row = (
        ledger.where((F.col("status") == "completed") & F.col("last_created_at").isNotNull())
        .agg(F.max_by(F.struct("last_created_at", "last_unique_key"),
                      F.struct("completed_at", "id")).alias("w"))
        .first()
    )
    if row is None or row["w"] is None:
        return None, None
    return row["w"]["last_created_at"], row["w"]["last_unique_key"]


class Ledger:
    """Append-only ledger stored as Parquet at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(C.LEDGER_SCHEMA).parquet(self.path)
        except Exception as exc:  # a ledger that was never written is empty
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], C.LEDGER_SCHEMA)
            raise

    def next_id(self) -> int:
        row = self.read().agg(F.max("id").alias("m")).first()
        return (row["m"] or 0) + 1

    def append(self, **values) -> dict:
        return self.append_all([values])[0]

    def append_all(self, runs: list[dict]) -> list[dict]:
        """Append one row per entry of `runs`, in this order and in one write."""
        rows = [{c: values.get(c) for c in _LEDGER_COLS} | {"id": i} for i, values in enumerate(runs, self.next_id())]
        for row in rows:
            for c in ("rows_processed", "rows_inserted", "rows_skipped"):
                row[c] = int(row[c] or 0)
        self.spark.createDataFrame(rows, C.LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        return rows

    def watermark(self) -> tuple[dt.datetime | None, int | None]:
        return completed_watermark(self.read())


# Reference SQL (DuckDB dialect) over `etl_watermarks` and `service_requests` views.

RUN_LEDGER_SQL = """
SELECT id, run_id, last_created_at, last_unique_key, run_mode, rows_processed, rows_inserted,
       rows_skipped, started_at, completed_at, status
FROM etl_watermarks QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY id DESC) = 1
ORDER BY started_at, id
"""

LAST_RUN_REPORT_SQL = """
WITH latest AS (
    SELECT arg_max(run_id, (started_at, id)) AS run_id FROM etl_watermarks),
state AS (
    SELECT * FROM etl_watermarks WHERE run_id = (SELECT run_id FROM latest)
    QUALIFY row_number() OVER (ORDER BY id DESC) = 1)
SELECT s.run_id, s.status, s.run_mode, s.started_at, s.completed_at, s.rows_processed,
       s.rows_inserted, s.rows_skipped, s.last_created_at, s.last_unique_key,
       (SELECT count(*) FROM service_requests) AS record_count
FROM (SELECT 1) one LEFT JOIN state s ON true
"""

LEDGER_RECONCILIATION_SQL = """
WITH runs AS (
    SELECT * FROM (SELECT * FROM etl_watermarks QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY id DESC) = 1)
    WHERE status = 'completed' AND completed_at IS NOT NULL),
times AS (SELECT ingested_at, count(*) AS n FROM service_requests GROUP BY 1),
owned AS (
    SELECT t.ingested_at, any_value(t.n) AS n, arg_min(r.run_id, (r.completed_at, r.id)) AS run_id
    FROM times t LEFT JOIN runs r ON r.completed_at >= t.ingested_at GROUP BY 1)
SELECT r.run_id, r.completed_at, r.rows_inserted AS claimed, coalesce(sum(o.n), 0) AS stored,
       coalesce(sum(o.n), 0) - r.rows_inserted AS difference
FROM runs r LEFT JOIN owned o USING (run_id) GROUP BY 1, 2, 3
UNION ALL
SELECT NULL, NULL, 0, coalesce(sum(n), 0), coalesce(sum(n), 0) FROM owned WHERE run_id IS NULL
"""
