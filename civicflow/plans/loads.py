"""Load runs: full, dry, batched, incremental (with optional lookback), per-file replay,
and the per-run JSON report.

A run labels the feed once and stages it as Parquet in the cluster's checkpoint folder until
the run ends, so the counters, the quarantine and the insert all see the same labels and a
lost executor recomputes nothing upstream. Data is written before the ledger's
`completed` row, and every insert is an anti-join on the stored keys, so a rerun after a
crash completes the load without inserting a key twice.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.operators.labelling import label_feed, label_parsed
from civicflow.operators.ordering import ROW_ID, first_in_group, global_ordinal, with_row_id
from civicflow.operators.parsing import parse_records, parsed_rows
from civicflow.operators.rules import default_rules, first_failed_rule
from civicflow.plans import quality as Q
from civicflow.plans import summaries as S
from civicflow.plans import stored_summaries as SS
from civicflow.plans import tables as T
from civicflow.plans.ledger import Ledger
from civicflow.plans.staging import staged, write_document
from civicflow.session import checkpoint_dir, configure


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one deployment: the request table, the ledger, the summaries,
    the quarantine, run reports and rejected-write logs.

    With `key_buckets` the request table is kept in that many buckets of its key, so that loads don't
    shuffle stored keys. Choose it when the table is created, about one per 200 million requests or at
    least one per core, and keep it."""

    root: str
    key_buckets: int | None = None

    @property
    def requests_path(self) -> str:
        return f"{self.root}/{C.REQUESTS_TABLE}"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/{C.LEDGER_TABLE}"

    @property
    def views_root(self) -> str:
        return f"{self.root}/summaries"

    @property
    def statistics_path(self) -> str:
        return f"{self.root}/statistics"

    @property
    def statistics_totals_root(self) -> str:
        return f"{self.root}/statistics_totals"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/file_progress"

    @property
    def quarantine_root(self) -> str:
        return f"{self.root}/bad_rows"

    @property
    def reports_root(self) -> str:
        return f"{self.root}/runs"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejected_writes"


def persist_labels(df: DataFrame) -> DataFrame:
    """Materialise a labelled frame in the shared checkpoint folder (eager, reliable)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _greatest(a: tuple, b: tuple) -> tuple:
    if a[0] is None:
        return b
    if b[0] is None:
        return a
    return max(a, b)


def table_watermark(spark: SparkSession, table_path: str) -> tuple:
    row = S.high_watermark(T.read_requests(spark, table_path)).first()
    return (row["last_created_at"], row["last_unique_key"])


def table_state(spark: SparkSession, table_path: str) -> tuple[int, tuple]:
    """Row count and watermark of the stored table, in one scan."""
    row = T.read_requests(spark, table_path).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("created_at", "unique_key")).alias("w")
    ).first()
    w = row["w"]
    return row["n"], ((w["created_at"], w["unique_key"]) if w is not None else (None, None))


def write_quarantine(labelled_raw: DataFrame, wh: Warehouse, run_id: str, run_date: dt.date) -> None:
    """Rejected rows with their raw text, as CSV, one folder per run date and run."""
    (
        Q.quarantine_rows(labelled_raw, run_id)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{wh.quarantine_root}/run_date={run_date.isoformat()}/run_id={run_id}")
    )


def _raw_text_of_rejected(labelled_raw: DataFrame) -> DataFrame:
    """Only the quarantine needs raw text, so clean rows are staged without theirs."""
    rejected = F.col("disposition") != C.CLEAN
    return labelled_raw.withColumns({f"raw_{c}": F.when(rejected, F.col(f"raw_{c}")) for c in C.RAW_COLUMNS})


def _counters_row(labelled: DataFrame) -> dict:
    return Q.label_counters(labelled).first().asDict()


def _check_mode(mode: str) -> None:
    if mode not in C.RUN_MODES:
        raise ValueError(f"unknown run mode {mode!r}; expected one of {C.RUN_MODES}")


def create_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create the request table and the ledger, empty, where they don't exist."""
    T.create_table(spark, wh.requests_path, wh.key_buckets)
    spark.createDataFrame([], C.LEDGER_SCHEMA).write.mode("ignore").parquet(wh.ledger_path)


def init_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create all tables of a warehouse where they don't exist: requests, ledger and both summaries.

    Existing tables keep their rows, so it may be called before every run. A missing summary
    is computed from the request table.
    """
    create_tables(spark, wh)
    views = SS.VersionedSummaries(spark, wh.views_root)
    if any(views.current_path(name) is None for name in SS.SUMMARIES):
        views.refresh(T.read_requests(spark, wh.requests_path))


def store_statistics(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Bring the column statistics beside the request table up to date, and return them as stored.

    Only rows loaded since the last call are read in full."""
    totals = SS.VersionedSummaries(spark, wh.statistics_totals_root, SS.COLUMN_STATISTICS)
    totals.refresh_incremental(T.read_requests(spark, wh.requests_path))
    found = totals.read("columns")
    T.write_statistics(found, wh.statistics_path)
    return spark.read.schema(found.schema).parquet(wh.statistics_path)


class Run:
    """Ledger bookkeeping of one run: a running row now, completed or failed at the end."""

    def __init__(self, spark: SparkSession, wh: Warehouse, mode: str, clock: Callable[[], dt.datetime],
                 run_id: str | None):
        _check_mode(mode)
        create_tables(spark, wh)
        self.ledger = Ledger(spark, wh.ledger_path)
        self.mode = mode
        self.clock = clock
        self.run_id = run_id or str(uuid.uuid4())
        self.started_at = clock()
        self.ledger.append(run_id=self.run_id, run_mode=mode, started_at=self.started_at, status="running")

    def finish(self, status: str, processed: int = 0, inserted: int = 0, skipped: int = 0,
               watermark: tuple = (None, None)) -> None:
        self.ledger.append(
            run_id=self.run_id, run_mode=self.mode, started_at=self.started_at, completed_at=self.clock(),
            status=status, rows_processed=processed, rows_inserted=inserted, rows_skipped=skipped,
            last_created_at=watermark[0], last_unique_key=watermark[1],
        )


def full_load(
    feed: DataFrame,
    wh: Warehouse,
    mode: str = "full",
    clock: Callable[[], dt.datetime] = T.utc_now,
    run_id: str | None = None,
    formats: tuple[str, ...] = C.TIMESTAMP_FORMATS,
    timings: dict | None = None,
) -> DataFrame:
    """Label the whole feed, quarantine rejected rows, insert clean rows with new keys, and
    record the run. 'Full' does not empty the table. Returns one row of run counters."""
    spark = configure(feed.sparkSession)
    run = Run(spark, wh, mode, clock, run_id)
    try:
        t0 = time.perf_counter()
        with staged(_raw_text_of_rejected(label_feed(feed, formats=formats, keep_raw=True))) as labelled:
            t1 = time.perf_counter()
            counters = _counters_row(labelled)
            write_quarantine(labelled, wh, run.run_id, run.started_at.date())
            t2 = time.perf_counter()
            inserted, stamp = T.insert_if_absent(Q.clean_rows(labelled), wh.requests_path, clock(), key_buckets=wh.key_buckets)
            t3 = time.perf_counter()
        table_rows, wm = table_state(spark, wh.requests_path)
        run.finish("completed", counters["rows_in"], inserted, counters["rows_in"] - inserted, wm)
    except Exception:
        run.finish("failed")
        raise
    if timings is not None:
        timings.update(extract=0, transform=int((t1 - t0) * 1000), load=int((t3 - t2) * 1000),
                       watermark=wm, run_id=run.run_id, counters=counters, inserted=inserted,
                       stamp=stamp, started_at=run.started_at)
    clean = counters["would_load"]
    row = dict(
        rows_in=counters["rows_in"], parse_errors=counters["parse_errors"], extracted=counters["extracted"],
        duplicates=counters["duplicates"], invalid=counters["invalid"], rejected=counters["rejected"],
        clean=clean, inserted=inserted, already_present=clean - inserted, table_rows=table_rows,
    )
    schema = ", ".join(f"{k} bigint" for k in row)
    return spark.createDataFrame([tuple(row.values())], schema)


def dry_run(feed: DataFrame, batch_size: int = C.DEFAULT_BATCH_SIZE,
            formats: tuple[str, ...] = C.TIMESTAMP_FORMATS) -> DataFrame:
    """The counters a load would report; nothing is written and the table is not read."""
    configure(feed.sparkSession)
    return Q.dry_run_counters(label_feed(feed, formats=formats), batch_size)


def assign_batches(feed: DataFrame, batch_size: int = C.DEFAULT_BATCH_SIZE,
                   formats: tuple[str, ...] = C.TIMESTAMP_FORMATS) -> DataFrame:
    """Parsed rows (no parse error) numbered from 0 in source order, with batch = ordinal / N.
    A batch size of 0 acts as 1."""
    return _in_batches(parsed_rows(parse_records(with_row_id(feed), formats=formats)), batch_size)


def _in_batches(rows: DataFrame, batch_size: int) -> DataFrame:
    n = max(int(batch_size), 1)
    numbered = global_ordinal(rows, ["src_file", "src_row", ROW_ID])
    return numbered.withColumn("batch", F.floor(F.col("ordinal") / F.lit(n)).cast("long"))


def label_batches(feed: DataFrame, batch_size: int = C.DEFAULT_BATCH_SIZE,
                  formats: tuple[str, ...] = C.TIMESTAMP_FORMATS) -> DataFrame:
    """Parsed rows labelled within their batch alone (chunked cleaning)."""
    return label_parsed(assign_batches(feed, batch_size, formats), group_cols=("batch",))


def earliest_clean_per_key(batch_labelled: DataFrame) -> DataFrame:
    """Among rows clean in their batch, the one in the earliest batch (then position) per key."""
    clean = Q.clean_rows(batch_labelled)
    marked = first_in_group(clean, ["unique_key"], ["batch", "src_file", "src_row", ROW_ID], flag="_keep")
    return marked.where(F.col("_keep")).drop("_keep")


def batched_load(
    feed: DataFrame,
    wh: Warehouse,
    batch_size: int = C.DEFAULT_BATCH_SIZE,
    clock: Callable[[], dt.datetime] = T.utc_now,
    run_id: str | None = None,
    formats: tuple[str, ...] = C.TIMESTAMP_FORMATS,
) -> DataFrame:
    """Clean each batch of N parsed rows separately, then insert clean rows whose key is in
    neither the table nor an earlier batch. Returns extracted, batches, rejected,
    would_load, inserted."""
    spark = configure(feed.sparkSession)
    run = Run(spark, wh, "full", clock, run_id)
    try:
        # Rows are numbered and labelled by what that takes; only those to insert are moved as a whole.
        parsed = parsed_rows(parse_records(with_row_id(feed), formats=formats))
        narrow = parsed.select(
            "src_file", "src_row", ROW_ID, "unique_key", "parse_error", first_failed_rule(default_rules()).alias("failed_rule")
        )
        labels = label_parsed(_in_batches(narrow, batch_size), group_cols=("batch",), failed_rule=F.col("failed_rule"))
        with staged(labels.select(ROW_ID, "ordinal", "batch", "unique_key", "disposition")) as labelled:
            c = labelled.agg(
                F.count(F.lit(1)).alias("extracted"),
                F.coalesce(F.max("batch") + 1, F.lit(0)).alias("batches"),
                F.count_if(F.col("disposition") != C.CLEAN).alias("rejected"),
            ).first()
            # Batches follow the source order, so a key's least ordinal is in the earliest batch.
            firsts = Q.clean_rows(labelled).groupBy("unique_key").agg(F.min_by(ROW_ID, "ordinal").alias(ROW_ID))
            new = firsts.join(T.stored_keys(spark, wh.requests_path, wh.key_buckets), "unique_key", "left_anti")
            inserted, _ = T.insert_if_absent(
                parsed.join(new.select(ROW_ID), ROW_ID, "left_semi"), wh.requests_path, clock(),
                known_keys=spark.createDataFrame([], "unique_key long"), key_buckets=wh.key_buckets,
            )
        wm = table_watermark(spark, wh.requests_path)
        run.finish("completed", c["extracted"], inserted, c["extracted"] - inserted, wm)
    except Exception:
        run.finish("failed")
        raise
    return spark.createDataFrame(
        [(c["extracted"], c["batches"], c["rejected"], c["extracted"] - c["rejected"], inserted)],
        "extracted bigint, batches bigint, rejected bigint, would_load bigint, inserted bigint",
    )


def _above(w_time, w_key):
    """(created_at, unique_key) strictly greater than the pair, time compared first."""
    wt = F.lit(w_time).cast("timestamp")
    return (F.col("created_at") > wt) | ((F.col("created_at") == wt) & (F.col("unique_key") > F.lit(w_key)))


def incremental_load(
    feed: DataFrame,
    wh: Warehouse,
    lookback: dt.timedelta | None = None,
    mode: str = "incremental",
    clock: Callable[[], dt.datetime] = T.utc_now,
    run_id: str | None = None,
    formats: tuple[str, ...] = C.TIMESTAMP_FORMATS,
) -> DataFrame:
    """Insert clean rows past the last completed run's watermark (less `lookback`) whose
    key is not stored, then advance the watermark, which never moves back."""
    spark = configure(feed.sparkSession)
    run = Run(spark, wh, mode, clock, run_id)
    try:
        w_before = run.ledger.watermark()
        if w_before[0] is None:
            qualifies = F.lit(True)
        else:
            start = w_before[0] - (lookback or dt.timedelta(0))
            qualifies = _above(start, w_before[1])
        with staged(label_feed(feed, formats=formats)) as labelled:
            is_clean = F.col("disposition") == C.CLEAN
            counts = labelled.agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(is_clean).alias("clean"),
                F.count_if(is_clean & qualifies).alias("qualifying"),
            ).first()
            inserted, _ = T.insert_if_absent(Q.clean_rows(labelled).where(qualifies), wh.requests_path, clock(), key_buckets=wh.key_buckets)
        rows_in = counts["rows_in"]
        wm_after = _greatest(table_watermark(spark, wh.requests_path), w_before)
        run.finish("completed", rows_in, inserted, rows_in - inserted, wm_after)
    except Exception:
        run.finish("failed")
        raise
    return spark.createDataFrame(
        [(w_before[0], w_before[1], counts["clean"] - counts["qualifying"], inserted,
          counts["qualifying"] - inserted, wm_after[0], wm_after[1])],
        "wm_before_created_at timestamp, wm_before_key bigint, below_watermark bigint, inserted bigint, "
        "already_present bigint, wm_after_created_at timestamp, wm_after_key bigint",
    )


_MARKS = "src_file string, run int, started_at timestamp, before struct<created_at:timestamp,unique_key:bigint>"


def replay_incremental(
    feed: DataFrame,
    wh: Warehouse,
    clock: Callable[[], dt.datetime] = T.utc_now,
    formats: tuple[str, ...] = C.TIMESTAMP_FORMATS,
) -> DataFrame:
    """Replay the feed as nightly incremental runs, one per delivered file in path order.

    The result is that of one run after another: each starts from the table and watermark that the
    one before it left, and the watermark after a run is the greatest pair in the table. All runs are
    worked out together, however. Files are labelled in one pass (duplicates counted within each file)
    and matched once with the stored keys. What a run inserts depends only on the watermarks of
    earlier runs, so all watermarks are guessed and computed anew from the rows they let in until they
    stay the same. Every pass settles at least one more run; two or three settle all, unless files
    deliver old requests again with a newer creation time.

    Each run has a load stamp of its own, a microsecond after the one before.
    """
    spark = configure(feed.sparkSession)
    create_tables(spark, wh)
    ledger = Ledger(spark, wh.ledger_path)
    w = ledger.watermark()
    table_max = _greatest(table_watermark(spark, wh.requests_path), w)
    parsed = parse_records(with_row_id(feed), formats=formats)
    labelled = label_parsed(parsed, group_cols=("src_file",))
    stored = T.stored_keys(spark, wh.requests_path, wh.key_buckets).distinct().withColumn("_stored", F.lit(True))
    clean = Q.clean_rows(labelled).drop("disposition", "parse_error").join(stored, "unique_key", "left")
    # One short row per file.
    files = feed.groupBy("src_file").agg(F.count(F.lit(1)).alias("n")).orderBy("src_file").collect()
    started = clock()
    stamps = [started + dt.timedelta(microseconds=i) for i in range(len(files))]
    pair = F.struct("created_at", "unique_key")
    is_above = F.coalesce(pair > F.col("before"), F.lit(True))

    with staged(clean) as clean_rows:

        def compared(marks: list[tuple]) -> DataFrame:
            """The clean rows with their run, its start and the watermark before it."""
            runs = [(f["src_file"], i, stamps[i], None if m[0] is None else m) for i, (f, m) in enumerate(zip(files, marks))]
            return clean_rows.join(F.broadcast(spark.createDataFrame(runs, _MARKS)), "src_file")

        marks, settled = [w] + [table_max] * (len(files) - 1), False
        while not settled:
            fresh = compared(marks).where(is_above & F.col("_stored").isNull())
            inserted = fresh.groupBy("unique_key").agg(F.min(F.struct("run", "created_at")).alias("_first")).select("_first.*", "unique_key")
            added = {r["run"]: r for r in inserted.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.max(pair).alias("top")).collect()}
            after, top = [], table_max
            for i in range(len(files)):
                top = _greatest(top, tuple(added[i]["top"])) if i in added else top
                after.append(top)
            settled = marks[1:] == after[:-1]
            marks = [w, *after[:-1]]

        rows = compared(marks)
        below = {r["run"]: r["n"] for r in rows.where(~is_above).groupBy("run").agg(F.count(F.lit(1)).alias("n")).collect()}
        firsts = first_in_group(rows.where(is_above & F.col("_stored").isNull()), ["unique_key"], ["run", ROW_ID], "_keep")
        # Stored keys are matched already.
        T.insert_if_absent(
            firsts.where("_keep"), wh.requests_path, started, known_keys=spark.createDataFrame([], "unique_key long"),
            key_buckets=wh.key_buckets, stamps=F.col("started_at"),
        )
    out, runs = [], []
    for i, (f, mark) in enumerate(zip(files, after)):
        n = added[i]["n"] if i in added else 0
        out.append((f["src_file"], below.get(i, 0), n, *mark))
        runs.append(dict(
            run_id=str(uuid.uuid4()), run_mode="incremental", started_at=stamps[i], completed_at=stamps[i], status="completed",
            rows_processed=f["n"], rows_inserted=n, rows_skipped=f["n"] - n, last_created_at=mark[0], last_unique_key=mark[1],
        ))
    ledger.append_all(runs)
    return spark.createDataFrame(
        out, "src_file string, below_watermark bigint, inserted bigint, wm_created_at timestamp, wm_key bigint"
    )


REPORT_SCHEMA = (
    "run_id string, mode string, input string, "
    "rows struct<`in`:bigint,clean:bigint,dupe:bigint,bad:bigint>, "
    "durations_ms struct<extract:bigint,transform:bigint,load:bigint,refresh_mv:bigint>, "
    "watermarks struct<last_created_at:timestamp,last_unique_key:bigint>, status string"
)


def full_load_with_report(feed: DataFrame, wh: Warehouse, input_path: str,
                          clock: Callable[[], dt.datetime] = T.utc_now) -> DataFrame:
    """Run a full load, refresh the summaries, and write the run's report as one JSON document,
    runs/YYYYMMDD.json under the warehouse, named for the day the run began. Returns the report
    as one row."""
    spark = feed.sparkSession
    info: dict = {}
    t_read = time.perf_counter()
    full_load(feed, wh, clock=clock, timings=info)
    t0 = time.perf_counter()
    SS.refresh_views(T.read_requests(spark, wh.requests_path), wh.views_root)
    store_statistics(spark, wh)
    refresh_ms = int((time.perf_counter() - t0) * 1000)
    c = info["counters"]
    report = {
        "run_id": info["run_id"],
        "mode": "full",
        "input": input_path,
        "rows": {"in": c["rows_in"], "clean": c["would_load"], "dupe": c["duplicates"],
                 "bad": c["parse_errors"] + c["invalid"]},
        "durations_ms": {"extract": max(0, int((t0 - t_read) * 1000) - info["transform"] - info["load"]),
                         "transform": info["transform"], "load": info["load"], "refresh_mv": refresh_ms},
        "watermarks": {"last_created_at": info["watermark"][0], "last_unique_key": info["watermark"][1]},
        "status": "success",
    }
    df = spark.createDataFrame([report], REPORT_SCHEMA)
    write_document(spark, f"{wh.reports_root}/{info['started_at']:%Y%m%d}.json", report_as_json(df))
    return df


def report_as_json(report: DataFrame) -> str:
    """The report row as one JSON document (timestamps in ISO-8601)."""
    row = report.select(F.to_json(F.struct(*report.columns)).alias("j")).first()
    return json.dumps(json.loads(row["j"]))
