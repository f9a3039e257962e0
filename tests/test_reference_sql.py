"""Spark jobs against independent DuckDB statements over the same tables."""

import math

import duckdb
import pandas as pd
import pytest

from civicflow import jobs
from civicflow.plans import followup as U
from civicflow.plans import ledger as L
from civicflow.plans import quality as Q
from civicflow.plans import summaries as S
from civicflow.plans import versions as V

TABLES = ["request_feed", "service_requests", "etl_watermarks"]

CASES = [
    ("record_count", jobs.record_count, S.RECORD_COUNT_SQL),
    ("complaints_by_day_borough", jobs.complaints_by_day_borough, S.COMPLAINTS_BY_DAY_BOROUGH_SQL),
    ("complaints_by_type_month", jobs.complaints_by_type_month, S.COMPLAINTS_BY_TYPE_MONTH_SQL),
    ("complaints_by_borough", jobs.complaints_by_borough, S.COMPLAINTS_BY_BOROUGH_SQL),
    ("high_watermark", jobs.high_watermark, S.HIGH_WATERMARK_SQL),
    ("recent_complaints", jobs.recent_complaints, S.RECENT_COMPLAINTS_SQL),
    ("daily_volume_resolution", jobs.daily_volume_resolution, S.DAILY_VOLUME_RESOLUTION_SQL),
    ("monthly_borough_resolution", jobs.monthly_borough_resolution, S.MONTHLY_BOROUGH_RESOLUTION_SQL),
    ("open_backlog_by_borough", jobs.open_backlog_by_borough, S.OPEN_BACKLOG_BY_BOROUGH_SQL),
    ("top_types_by_borough", jobs.top_types_by_borough, S.TOP_TYPES_BY_BOROUGH_SQL),
    ("ingestion_lag_by_day", jobs.ingestion_lag_by_day, S.INGESTION_LAG_BY_DAY_SQL),
    ("clean_records", jobs.clean_records, Q.clean_records_sql()),
    ("parse_records", jobs.parse_records_job, Q.parse_records_sql()),
    ("disposition_counts", jobs.disposition_counts, Q.disposition_counts_sql()),
    ("disposition_by_file", jobs.disposition_by_file, Q.disposition_by_file_sql()),
    ("valid_requests_by_day_borough", jobs.valid_requests_by_day_borough, Q.valid_requests_by_day_borough_sql()),
    ("new_keys", jobs.new_keys, Q.new_keys_sql()),
    ("dedup_first", jobs.dedup_first, Q.dedup_first_sql()),
    ("run_counters", jobs.run_counters, Q.run_counters_sql()),
    ("etl_dry_run", jobs.etl_dry_run, Q.etl_dry_run_sql()),
    ("coordinate_quality_by_borough", jobs.coordinate_quality_by_borough, Q.coordinate_quality_by_borough_sql()),
    ("key_conflicts", jobs.key_conflicts, Q.key_conflicts_sql()),
    ("ordered_day_borough", jobs.ordered_day_borough, S.ORDERED_DAY_BOROUGH_SQL),
    ("ordered_type_month", jobs.ordered_type_month, S.ORDERED_TYPE_MONTH_SQL),
    ("lookup_requests", jobs.lookup_requests, S.LOOKUP_REQUESTS_SQL),
    ("run_ledger", jobs.run_ledger, L.RUN_LEDGER_SQL),
    ("last_run_report", jobs.last_run_report, L.LAST_RUN_REPORT_SQL),
    ("parse_keys", jobs.parse_keys, Q.parse_keys_sql()),
    ("parse_timestamps", jobs.parse_timestamps, Q.parse_timestamps_sql()),
    ("parse_optional_timestamps", jobs.parse_optional_timestamps, Q.parse_optional_timestamps_sql()),
    ("parse_coordinates", jobs.parse_coordinates, Q.parse_coordinates_sql()),
    ("trim_text", jobs.trim_text_job, Q.trim_text_sql()),
    ("normalize_category", jobs.normalize_category_job, Q.normalize_category_sql()),
    ("normalize_or_null", jobs.normalize_or_null_job, Q.normalize_or_null_sql()),
    ("rule_positive_key", jobs.rule_positive_key, Q.rule_sql("unique_key", "non_positive_key")),
    ("rule_allowlist", jobs.rule_allowlist, Q.rule_sql("borough", "bad_borough")),
    ("rule_bounding_box", jobs.rule_bounding_box, Q.rule_sql("latitude, longitude", "out_of_bounds")),
    ("rule_time_order", jobs.rule_time_order, Q.rule_sql("created_at, closed_at", "closed_before_created")),
    ("rule_non_blank", jobs.rule_non_blank, Q.rule_sql("complaint_type", "blank_type")),
    ("rule_violations", jobs.rule_violations, Q.rule_violations_sql()),
    ("duplicate_key_report", jobs.duplicate_key_report, Q.duplicate_key_report_sql()),
    ("complaint_type_spellings", jobs.complaint_type_spellings, Q.complaint_type_spellings_sql()),
    ("batch_assign", jobs.batch_assign, Q.batch_assign_sql()),
    ("dedup_per_batch", jobs.dedup_per_batch, Q.dedup_per_batch_sql()),
    ("quarantine_rows", jobs.quarantine_rows, Q.quarantine_rows_sql()),
    ("late_rows_report", jobs.late_rows_report, Q.late_rows_report_sql()),
    ("complaint_hotspots", jobs.complaint_hotspots, S.COMPLAINT_HOTSPOTS_SQL),
    ("ledger_reconciliation", jobs.ledger_reconciliation, L.LEDGER_RECONCILIATION_SQL),
    ("current_requests", jobs.current_requests, V.current_requests_sql()),
    ("request_history", jobs.request_history, V.request_history_sql()),
    ("time_to_close", jobs.time_to_close, U.TIME_TO_CLOSE_SQL),
    ("backlog_by_day", jobs.backlog_by_day, U.backlog_by_day_sql()),
    ("recurring_complaints", jobs.recurring_complaints, U.recurring_complaints_sql()),
    ("borough_from_location", jobs.borough_from_location, U.borough_from_location_sql()),
    ("recoverable_requests", jobs.recoverable_requests, V.recoverable_requests_sql()),
]


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return "<null-or-nan>" if v is None else "<nan>"
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None) - (v.utcoffset() or pd.Timedelta(0))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    return str(v)


def _rows(records):
    return sorted(tuple(_norm_list(x) for x in r) for r in records)


def _norm_list(v):
    if isinstance(v, (list, tuple)):
        return str([_norm(x) for x in v])
    return _norm(v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, dataset, name, job, sql):
    d, con = dataset
    spark_df = job(spark, d)
    got = _rows(spark_df.collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
