"""The nightly load: every file that arrived since the last night, then summaries, statistics and a report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.plans import tables as T
from civicflow.plans.loads import Run, Warehouse, report_as_json, store_statistics, table_state
from civicflow.plans.staging import write_document
from civicflow.session import configure
from civicflow.streaming.file_stream import COUNTS, FileStreamLoad

_REPORT = (
    "files long, late_files long, records long, rejected long, inserted long, already_present long, "
    "table_rows long, last_created_at timestamp, last_unique_key long"
)


def nightly_load(
    spark: SparkSession, incoming: str, wh: Warehouse, base: str | None = None, clock: Callable[[], dt.datetime] = T.utc_now
) -> DataFrame:
    """Load all files of `incoming` that aren't finished, whatever their dates, and report on the night.

    `late_files` sort before a file that an earlier night finished. The report is one row, also written
    as JSON under the warehouse's `runs`, named for the run's start. A night that broke off is completed
    by the next call; a call that finds no new file changes no request and no summary.
    """
    configure(spark)
    load = FileStreamLoad(wh, clock=clock)
    load.initialise(spark)
    run = Run(spark, wh, "incremental", clock, None)
    try:
        earlier = load.progress(spark).agg(F.max("src_file").alias("name"), F.coalesce(F.max("stamp"), F.lit(0)).alias("stamp")).first()
        load.load_arrived(spark, incoming, base, files_at_once=None)
        store_statistics(spark, wh)
        tonight = load.progress(spark).where(F.col("stamp") > earlier["stamp"])
        totals = tonight.agg(
            F.count("*").alias("files"), F.count_if(F.col("src_file") < F.lit(earlier["name"])).alias("late_files"),
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        ).first()
        table_rows, watermark = table_state(spark, wh.requests_path)
        run.finish("completed", totals["records"], totals["inserted"], totals["records"] - totals["inserted"], watermark)
    except Exception:
        run.finish("failed")
        raise
    names = ("files", "late_files", "records", "rejected", "inserted", "already_present")
    report = spark.createDataFrame([(*[totals[n] for n in names], table_rows, *watermark)], _REPORT)
    written = report.select(F.lit(run.run_id).alias("run_id"), F.lit("completed").alias("status"), *report.columns)
    write_document(spark, f"{wh.reports_root}/nightly-{run.started_at:%Y%m%dT%H%M%S}.json", report_as_json(written))
    return report
