"""Ready-to-run jobs over a table folder: each takes (spark, tables_dir) and returns a
DataFrame. `tables_dir` holds one Parquet table per name (request_feed, feed_lines,
service_requests, etl_watermarks). Jobs that write take explicit output locations instead;
see `civicflow.plans.loads`, `civicflow.plans.tables` and `civicflow.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.functions import (
    normalize_category,
    normalize_or_null,
    parse_coordinate,
    parse_key,
    parse_timestamp,
    trim_text,
)
from civicflow.operators import rules as R
from civicflow.operators.labelling import label_feed
from civicflow.operators.ordering import with_row_id
from civicflow.operators.parsing import closed_state, parse_records, parsed_rows
from civicflow.plans import followup as U
from civicflow.plans import ledger as L
from civicflow.plans import loads
from civicflow.plans import quality as Q
from civicflow.plans import summaries as S
from civicflow.plans import versions as V
from civicflow.session import configure
from civicflow.sources.csv_files import header_check as _header_check
from civicflow.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, C.FEED_TABLE)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, C.REQUESTS_TABLE)


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, C.LEDGER_TABLE)


def _labelled(spark, tables_dir, keep_raw=False) -> DataFrame:
    return label_feed(_feed(spark, tables_dir), keep_raw=keep_raw)


def _parsed(spark, tables_dir) -> DataFrame:
    return parse_records(with_row_id(_feed(spark, tables_dir)))


def _parsed_ok(spark, tables_dir) -> DataFrame:
    return parsed_rows(_parsed(spark, tables_dir))


# Summaries of the stored table ----------------------------------------------------------


def record_count(spark, tables_dir):
    """Number of stored requests."""
    return S.record_count(_requests(spark, tables_dir))


def complaints_by_day_borough(spark, tables_dir):
    """Stored requests per UTC creation date and borough (NULL boroughs left out)."""
    return S.complaints_by_day_borough(_requests(spark, tables_dir))


def complaints_by_type_month(spark, tables_dir):
    """Stored requests per creation month and type, with mean hours to close over closed ones."""
    return S.complaints_by_type_month(_requests(spark, tables_dir))


def complaints_by_borough(spark, tables_dir):
    """Stored requests per borough, NULL as its own group, largest first."""
    return S.complaints_by_borough(_requests(spark, tables_dir))


def high_watermark(spark, tables_dir):
    """Greatest (created_at, unique_key) pair of the stored table: the incremental bookmark."""
    return S.high_watermark(_requests(spark, tables_dir))


def recent_complaints(spark, tables_dir):
    """The ten newest stored requests."""
    return S.recent_complaints(_requests(spark, tables_dir), k=10)


def ordered_day_borough(spark, tables_dir):
    """The day-by-borough summary, newest day first, then borough."""
    return S.ordered_day_borough(S.complaints_by_day_borough(_requests(spark, tables_dir)))


def ordered_type_month(spark, tables_dir):
    """The type-by-month summary, newest month first, then largest count, then type."""
    return S.ordered_type_month(S.complaints_by_type_month(_requests(spark, tables_dir)))


def daily_volume_resolution(spark, tables_dir):
    """Per creation day: created, closed, open, mean and maximum hours to close."""
    return S.daily_volume_resolution(_requests(spark, tables_dir))


def monthly_borough_resolution(spark, tables_dir):
    """Per creation month and borough: requests, closed, mean hours to close."""
    return S.monthly_borough_resolution(_requests(spark, tables_dir))


def open_backlog_by_borough(spark, tables_dir):
    """Requests still open as stored, per borough, with the oldest creation time."""
    return S.open_backlog_by_borough(_requests(spark, tables_dir))


def top_types_by_borough(spark, tables_dir):
    """The five most frequent complaint types of each borough."""
    return S.top_types_by_borough(_requests(spark, tables_dir), k=5)


def lookup_requests(spark, tables_dir, start="2022-01-01 00:00:00", end="2022-02-01 00:00:00",
                    borough="BROOKLYN", complaint_type=None):
    """Stored requests created in [start, end), optionally of one borough and one type."""
    return S.lookup_requests(_requests(spark, tables_dir), start, end, borough, complaint_type)


def ingestion_lag_by_day(spark, tables_dir):
    """Per load day: rows and mean and maximum hours from creation to storage."""
    return S.ingestion_lag_by_day(_requests(spark, tables_dir))


def resolution_hours_quantiles(spark, tables_dir):
    """Approximate median and 90th percentile of hours to close per type."""
    return S.resolution_hours_quantiles(_requests(spark, tables_dir))


def table_statistics(spark, tables_dir):
    """Per stored column: NULL count, min, max and an approximate distinct count."""
    return S.table_statistics(_requests(spark, tables_dir))


# The run ledger -------------------------------------------------------------------------


def run_ledger(spark, tables_dir):
    """Each load run once, at its latest recorded status."""
    return L.run_ledger(_ledger(spark, tables_dir))


def last_run_report(spark, tables_dir):
    """The latest run's current ledger state with the stored row count."""
    return L.last_run_report(_ledger(spark, tables_dir), _requests(spark, tables_dir))


# Parsing the landed feed ------------------------------------------------------------------


def parse_records_job(spark, tables_dir):
    """Landed rows as typed requests, with the first parse error of each failing row."""
    p = _parsed(spark, tables_dir)
    return p.select("src_file", "src_row", *C.TYPED_COLUMNS, "parse_error")


def parse_keys(spark, tables_dir):
    """Request numbers read as signed 64-bit integers, with whether each parsed."""
    k = parse_key("unique_key")
    return _feed(spark, tables_dir).select("src_file", "src_row", k.alias("key"), k.isNotNull().alias("key_ok"))


def parse_timestamps(spark, tables_dir):
    """Creation times read in the accepted layouts as UTC, with whether each parsed."""
    t = parse_timestamp("created_date")
    return _feed(spark, tables_dir).select(
        "src_file", "src_row", t.alias("created_at"), t.isNotNull().alias("created_ok"))


def parse_optional_timestamps(spark, tables_dir):
    """Closing times: absent, parsed, or bad (which rejects the row)."""
    t = parse_timestamp("closed_date")
    state = closed_state(F.col("closed_date"), t)
    return _feed(spark, tables_dir).select(
        "src_file", "src_row", F.when(state == "parsed", t).alias("closed_at"), state.alias("closed_state"))


def parse_coordinates(spark, tables_dir):
    """Latitude and longitude read as doubles; unreadable text becomes NULL."""
    return _feed(spark, tables_dir).select(
        "src_file", "src_row", parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"))


def trim_text_job(spark, tables_dir):
    """Complaint type and descriptor stripped of surrounding white space."""
    return _feed(spark, tables_dir).select(
        "src_file", "src_row", trim_text("complaint_type", null_as_empty=True).alias("complaint_type"),
        trim_text("descriptor").alias("descriptor"))


def normalize_category_job(spark, tables_dir):
    """Borough trimmed and upper-cased, without judging validity."""
    return _feed(spark, tables_dir).select("src_file", "src_row", normalize_category("borough").alias("borough"))


def normalize_or_null_job(spark, tables_dir):
    """Borough normalised, anything outside the five boroughs as NULL."""
    return _feed(spark, tables_dir).select("src_file", "src_row", normalize_or_null("borough").alias("borough"))


def header_check(spark, tables_dir):
    """Per delivered file: header columns, missing and extra names, BOM, CRLF, fatal."""
    configure(spark)
    return _header_check(read_table(spark, tables_dir, C.LINES_TABLE))


# Validity rules, one at a time over parsed rows ---------------------------------------------


def rule_positive_key(spark, tables_dir):
    """Parsed rows with whether the request number is positive."""
    return _parsed_ok(spark, tables_dir).select(
        "src_file", "src_row", "unique_key", R.positive_key().alias("passes"))


def rule_allowlist(spark, tables_dir):
    """Parsed rows with whether a present borough is one of the five."""
    return _parsed_ok(spark, tables_dir).select(
        "src_file", "src_row", "borough", R.borough_allowed().alias("passes"))


def rule_bounding_box(spark, tables_dir):
    """Parsed rows with whether a complete coordinate pair lies in the city box."""
    return _parsed_ok(spark, tables_dir).select(
        "src_file", "src_row", "latitude", "longitude", R.in_bounding_box().alias("passes"))


def rule_time_order(spark, tables_dir):
    """Parsed rows with whether a present closing time is not before creation."""
    return _parsed_ok(spark, tables_dir).select(
        "src_file", "src_row", "created_at", "closed_at", R.time_ordered().alias("passes"))


def rule_non_blank(spark, tables_dir):
    """Parsed rows with whether the complaint type is non-empty (an opt-in rule)."""
    return _parsed_ok(spark, tables_dir).select(
        "src_file", "src_row", "complaint_type", R.non_blank().alias("passes"))


def rule_violations(spark, tables_dir):
    """Parsed rows breaking any rule, with every rule each one breaks."""
    return R.rule_violations(_parsed_ok(spark, tables_dir))


# Labelling and de-duplication ---------------------------------------------------------------


def clean_records(spark, tables_dir):
    """One disposition per landed row: parse error, duplicate, failed rule, or clean."""
    return _labelled(spark, tables_dir).select("src_file", "src_row", "disposition")


def dedup_first(spark, tables_dir):
    """The first parsed row per request number in source order."""
    from civicflow.operators.ordering import ROW_ID, first_in_group

    ok = _parsed_ok(spark, tables_dir)
    marked = first_in_group(ok, ["unique_key"], ["src_file", "src_row", ROW_ID], flag="_keep")
    return marked.where(F.col("_keep")).select(
        "unique_key", "src_file", "src_row", *[c for c in C.TYPED_COLUMNS if c != "unique_key"])


def batch_assign(spark, tables_dir, batch_size=C.DEFAULT_BATCH_SIZE):
    """Parsed rows numbered in source order and grouped into batches of N."""
    return loads.assign_batches(_feed(spark, tables_dir), batch_size).select(
        "src_file", "src_row", "ordinal", "batch")


def dedup_per_batch(spark, tables_dir, batch_size=C.DEFAULT_BATCH_SIZE):
    """Chunked cleaning: the earliest row clean within its batch, per key."""
    kept = loads.earliest_clean_per_key(loads.label_batches(_feed(spark, tables_dir), batch_size))
    return kept.select("unique_key", "batch", "src_file", "src_row")


# Feed reports -------------------------------------------------------------------------------


def disposition_counts(spark, tables_dir):
    """Landed rows per disposition: the data-quality summary of a run."""
    return Q.disposition_counts(_labelled(spark, tables_dir))


def disposition_by_file(spark, tables_dir):
    """Landed rows per delivered file and disposition, to find bad deliveries."""
    return Q.disposition_by_file(_labelled(spark, tables_dir))


def valid_requests_by_day_borough(spark, tables_dir):
    """Clean landed rows per UTC creation date and borough, nothing stored."""
    return Q.valid_requests_by_day_borough(_labelled(spark, tables_dir))


def run_counters(spark, tables_dir):
    """All load counters for the landed feed against the stored table, without writing."""
    return Q.run_counters(_labelled(spark, tables_dir), _requests(spark, tables_dir))


def etl_dry_run(spark, tables_dir, batch_size=C.DEFAULT_BATCH_SIZE):
    """The counters a load would report, without reading or writing the stored table."""
    return loads.dry_run(_feed(spark, tables_dir), batch_size)


def new_keys(spark, tables_dir):
    """Clean landed rows whose request number is not stored yet."""
    return Q.new_keys(_labelled(spark, tables_dir), _requests(spark, tables_dir))


def key_conflicts(spark, tables_dir):
    """Clean landed rows a load skips because the key is stored, and whether they differ."""
    return Q.key_conflicts(_labelled(spark, tables_dir), _requests(spark, tables_dir))


def duplicate_key_report(spark, tables_dir):
    """Request numbers delivered more than once: copies, versions, first row."""
    return Q.duplicate_key_report(_parsed(spark, tables_dir))


def late_rows_report(spark, tables_dir):
    """Late clean rows an incremental load would skip, per creation month."""
    w = L.completed_watermark(_ledger(spark, tables_dir))
    return Q.late_rows_report(_labelled(spark, tables_dir), _requests(spark, tables_dir), w)


def coordinate_quality_by_borough(spark, tables_dir):
    """How complete and plausible coordinates are, per normalised borough."""
    return Q.coordinate_quality_by_borough(_parsed(spark, tables_dir))


def complaint_type_spellings(spark, tables_dir):
    """Complaint types delivered under several case or white-space spellings."""
    return Q.complaint_type_spellings(_feed(spark, tables_dir))


def approx_distinct_keys_by_file(spark, tables_dir):
    """Rows with a readable key and an estimate of distinct keys, per file."""
    return Q.approx_distinct_keys_by_file(_feed(spark, tables_dir))


def quarantine_sample(spark, tables_dir, n=100, seed=7):
    """A seeded uniform sample of up to n rejected rows per disposition."""
    return Q.quarantine_sample(_labelled(spark, tables_dir, keep_raw=True), n=n, seed=seed)


def quarantine_rows(spark, tables_dir, run_id="review"):
    """Every rejected landed row with its raw text and disposition, for review."""
    return Q.quarantine_rows(_labelled(spark, tables_dir, keep_raw=True), run_id)


def complaint_hotspots(spark, tables_dir):
    """Small areas of the city with their volume and most frequent complaint."""
    return S.complaint_hotspots(_requests(spark, tables_dir))


def ledger_reconciliation(spark, tables_dir):
    """Stored rows against the rows each completed run claims, to find half-finished loads."""
    return L.ledger_reconciliation(_ledger(spark, tables_dir), _requests(spark, tables_dir))


def current_requests(spark, tables_dir):
    """The latest known state of every request, closings delivered after its load included."""
    return V.current_requests(_parsed(spark, tables_dir), _requests(spark, tables_dir))


def recoverable_requests(spark, tables_dir):
    """Requests that a load lost entirely to rejected rows and that a lenient borough rule saves."""
    return V.recoverable_requests(_labelled(spark, tables_dir), _requests(spark, tables_dir))


def request_history(spark, tables_dir):
    """Every state that a request went through, with the files that began and ended it."""
    return V.request_history(_parsed(spark, tables_dir), _requests(spark, tables_dir))


def time_to_close(spark, tables_dir):
    """Hours to close per complaint type, with requests that are still open taken into account."""
    return U.time_to_close(_requests(spark, tables_dir))


def backlog_by_day(spark, tables_dir):
    """Requests opened, closed and still open at the end of each day, per borough."""
    return U.backlog_by_day(current_requests(spark, tables_dir))


def recurring_complaints(spark, tables_dir):
    """How often complaints come back to the same small area within 30 days of being closed."""
    return U.recurring_complaints(current_requests(spark, tables_dir))


def borough_from_location(spark, tables_dir):
    """Missing and unknown boroughs, worked out from the stored requests around them."""
    return U.borough_from_location(_labelled(spark, tables_dir), _requests(spark, tables_dir))
