"""Load CSV files from an incoming folder as they arrive, and keep count of every file.

A progress log says which files are finished. What is left of the folder's listing is loaded in path
order, whatever the files' ages, so a file that was held up on its way is loaded like any other. The
stream source only reports that something arrived.

Each file is labelled on its own; its rejected records go to the quarantine, its clean records with a
new key are inserted (of one key in several files, the first in path order), and both stored summaries
take in the new rows.

Files that wait together are loaded in one pass, with the results of one after the other: every file has
its own time stamp, and each summary gets a version for the table as it is after that file.

Before a group of files is loaded, the log names them and the time stamps that their rows will carry. If
the load breaks off, the next one takes the same files with the same stamps. It can tell the rows that are
already in from those of other loads, so no row is inserted twice and the counts come out the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicflow import contract as C
from civicflow.operators.labelling import label_parsed
from civicflow.operators.ordering import ROW_ID, first_in_group
from civicflow.operators.parsing import parse_records
from civicflow.plans import quality as Q
from civicflow.plans import tables as T
from civicflow.plans.loads import Warehouse, init_tables
from civicflow.plans.staging import staged
from civicflow.plans.stored_summaries import VersionedSummaries
from civicflow.session import configure
from civicflow.sources.csv_files import _base_path, as_feed, csv_scan, relative_name

COUNTS = ("records", "inserted", "rejected", "already_present")
# `stamp` is the ingestion time of the file's rows in microseconds, `first_stamp` that of the first file
# loaded with it (NULL if it was loaded alone); the counts are NULL until the file is finished.
PROGRESS_SCHEMA = "src_file string, stamp long, first_stamp long, finished boolean, " + ", ".join(f"{c} long" for c in COUNTS)
# The source forgets nothing by age: files are chosen by the progress log.
_ANY_AGE = "36500d"
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass
class FileStreamLoad:
    """What arriving files are loaded into: the warehouse, its summaries and its progress log."""

    wh: Warehouse
    formats: tuple[str, ...] = C.TIMESTAMP_FORMATS
    clock: Callable[[], dt.datetime] = T.utc_now
    _summaries: VersionedSummaries | None = field(default=None, init=False, repr=False)

    def summaries(self, spark: SparkSession) -> VersionedSummaries:
        """The warehouse's summaries; always the same object, which removes the versions it replaced."""
        if self._summaries is None:
            self._summaries = VersionedSummaries(spark, self.wh.views_root)
        return self._summaries

    def initialise(self, spark: SparkSession) -> None:
        """Create the warehouse's tables, both summaries and the progress log, where they don't exist."""
        init_tables(spark, self.wh)
        spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("ignore").parquet(self.wh.progress_path)

    def _log(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(self.wh.progress_path)

    def progress(self, spark: SparkSession) -> DataFrame:
        """Every finished file once, with its counts: records = inserted + rejected + already_present."""
        done = self._log(spark).where("finished").groupBy("src_file")
        return done.agg(F.min(F.struct("stamp", *COUNTS)).alias("p")).select("src_file", *[f"p.{c}" for c in COUNTS], "p.stamp")

    def waiting(self, spark: SparkSession, incoming: str, base: str) -> DataFrame:
        """Files of the folder that aren't finished; those of a load that broke off have their stamps."""
        listed = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(incoming)
            .select(relative_name(F.col("_metadata.file_path"), base).alias("src_file"), "path")
        )
        first = F.max(F.coalesce("first_stamp", "stamp")).alias("first_stamp")
        known = self._log(spark).groupBy("src_file").agg(F.max("stamp").alias("stamp"), first, F.max("finished").alias("finished"))
        waiting = listed.join(known, "src_file", "left").where(~F.coalesce("finished", F.lit(False)))
        return waiting.select("src_file", "path", "stamp", "first_stamp")

    def load_arrived(self, spark: SparkSession, incoming: str, base: str | None = None, files_at_once: int | None = 1) -> int:
        """Load all files that wait in `incoming`, in path order; returns how many.

        `files_at_once` files are loaded in one pass, all of them if it is None. Results don't depend
        on it; more files at once take less time, fewer are visible sooner.
        """
        configure(spark)
        self.initialise(spark)
        base = _base_path(base if base is not None else incoming)
        # One short row per new file.
        files = self.waiting(spark, incoming, base).orderBy("src_file").collect()
        begun: dict[int, list] = {}
        for f in files:
            if f["stamp"] is not None:
                begun.setdefault(f["first_stamp"], []).append((f["src_file"], f["path"], f["stamp"]))
        for first in sorted(begun):
            self._load(spark, begun[first], base, first)
        fresh = [f for f in files if f["stamp"] is None]
        last = self._log(spark).agg(F.coalesce(F.max("stamp"), F.lit(0))).first()[0]
        step = files_at_once or max(len(fresh), 1)
        for i in range(0, len(fresh), step):
            first = max(last + 1, (self.clock() - _EPOCH) // dt.timedelta(microseconds=1))
            group = [(f["src_file"], f["path"], stamp) for stamp, f in enumerate(fresh[i : i + step], first)]
            last = group[-1][2]
            names = [(name, stamp, first, False, None, None, None, None) for name, _, stamp in group]
            spark.createDataFrame(names, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.wh.progress_path)
            self._load(spark, group, base, first)
        return len(files)

    def _load(self, spark: SparkSession, files: list[tuple[str, str, int]], base: str, first: int) -> None:
        """Load files, given as name, path and stamp in path order, whose stamps begin at `first`."""
        loaded_at = _EPOCH + dt.timedelta(microseconds=first)
        stamps = spark.createDataFrame([(name, stamp) for name, _, stamp in files], "src_file string, stamp long")
        records = as_feed(csv_scan(spark, [path for _, path, _ in files], recursive=False, base=base, with_row_id=True))
        records = records.withColumn("raw_unique_key", F.col("unique_key"))
        parsed = parse_records(records, formats=self.formats, keep=("src_file", "src_row", "raw_unique_key"))
        # Labelling reads the rows twice; the files are parsed once.
        with staged(parsed) as rows, staged(label_parsed(rows, group_cols=("src_file",))) as labelled:
            labelled.where(F.col("disposition") != C.CLEAN).select(
                "src_file", F.col("src_row").alias("record_no"), "disposition", F.col("raw_unique_key").alias("unique_key")
            ).write.mode("overwrite").parquet(f"{self.wh.quarantine_root}/stream/run_date={loaded_at:%Y-%m-%d}/batch={first}")

            marked = first_in_group(Q.clean_rows(labelled), ["unique_key"], ["src_file", "src_row", ROW_ID], "_keep")
            table = T.read_requests(spark, self.wh.requests_path)
            mine = F.col("ingested_at").between(*[F.timestamp_micros(F.lit(s)) for s in (first, max(f[2] for f in files))])
            of_others = table.where(~mine).select("unique_key")
            with staged(marked.where("_keep").join(of_others, "unique_key", "left_anti").join(F.broadcast(stamps), "src_file")) as new:
                T.insert_if_absent(
                    new, self.wh.requests_path, loaded_at, table.where(mine).select("unique_key"), self.wh.key_buckets,
                    stamps=F.timestamp_micros("stamp"),
                )
                self.summaries(spark).refresh_each_load(T.read_requests(spark, self.wh.requests_path))
                self._finish(spark, stamps, first, labelled, new)

    def _finish(self, spark: SparkSession, names: DataFrame, first: int, labelled: DataFrame, new: DataFrame) -> None:
        read = labelled.groupBy("src_file").agg(F.count("*").alias("records"), F.count_if(F.col("disposition") != C.CLEAN).alias("rejected"))
        added = new.groupBy("src_file").agg(F.count("*").alias("inserted"))
        counts = names.join(read, "src_file", "left").join(added, "src_file", "left").fillna(0, ["records", "rejected", "inserted"])
        counts.select(
            "src_file", "stamp", F.lit(first).cast("long").alias("first_stamp"), F.lit(True).alias("finished"), "records", "inserted", "rejected",
            (F.col("records") - F.col("rejected") - F.col("inserted")).alias("already_present"),
        ).coalesce(1).write.mode("append").parquet(self.wh.progress_path)


def start_file_stream(
    spark: SparkSession,
    incoming: str,
    load: FileStreamLoad,
    checkpoint_location: str,
    available_now: bool = True,
    base: str | None = None,
) -> StreamingQuery:
    """Start the stream over `incoming` (searched recursively for *.csv files).

    With `available_now` the query loads every file present and stops; otherwise it keeps polling.
    File names are reported relative to `base` (by default the watched folder).
    """
    configure(spark)
    load.initialise(spark)
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", _ANY_AGE)
        .load(incoming)
        .select("path")
    )
    writer = arrivals.writeStream.foreachBatch(lambda batch, _: load.load_arrived(batch.sparkSession, incoming, base, files_at_once=None) and None)
    writer = writer.option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_quarantine(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Records of arrived files that were rejected so far, one row per record."""
    schema = "src_file string, record_no long, disposition string, unique_key string"
    return spark.read.schema(schema).parquet(f"{wh.quarantine_root}/stream").select(
        "src_file", "record_no", "disposition", "unique_key"
    )


def rows_inserted_since(spark: SparkSession, wh: Warehouse, since: dt.datetime) -> DataFrame:
    """Typed rows the stream (or any load) stamped after `since`."""
    return T.typed_columns(
        T.read_requests(spark, wh.requests_path).where(F.col("ingested_at") > F.lit(since).cast("timestamp"))
    )
