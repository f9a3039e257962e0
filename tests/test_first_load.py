"""Warehouses that start from nothing, and values that must survive a write."""

from civicflow import contract as C
from civicflow.plans import loads
from civicflow.plans import stored_summaries as SS
from civicflow.plans import tables as T

# Made-up feed rows: one clean, one with a padded key that can't be parsed.
ROWS = [
    ("a.csv", 1, "7", "2024-01-02 03:04:05", None, "Noise", "loud", "BRONX", "40.8", "-73.9", 8),
    ("a.csv", 2, "  x7 ", "2024-01-02 03:04:05", None, "Noise", "  padded ", "BRONX", "40.8", "-73.9", 8),
]


def feed(spark, rows=ROWS):
    schema = "src_file string, src_row long, " + ", ".join(f"{c} string" for c in C.RAW_COLUMNS) + ", field_count int"
    return spark.createDataFrame(rows, schema)


def test_first_load_creates_tables_and_repeats_change_nothing(spark, scratch):
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.init_tables(spark, wh)
    loads.full_load(feed(spark), wh)
    SS.refresh_views(T.read_requests(spark, wh.requests_path), wh.views_root)
    before = SS.read_view(spark, wh.views_root, C.TYPE_MONTH_VIEW).collect()
    loads.init_tables(spark, wh)
    assert T.read_requests(spark, wh.requests_path).count() == 1
    assert SS.read_view(spark, wh.views_root, C.TYPE_MONTH_VIEW).collect() == before
    assert len(before) == 1


def test_refresh_keeps_published_versions_readable(spark, scratch):
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.init_tables(spark, wh)
    versions = SS.VersionedSummaries(spark, wh.views_root)
    old = versions.current_path(C.TYPE_MONTH_VIEW)
    loads.full_load(feed(spark), wh)
    SS.refresh_views(T.read_requests(spark, wh.requests_path), wh.views_root)
    assert versions.read(C.TYPE_MONTH_VIEW).count() == 1
    assert spark.read.parquet(old).count() == 0


def test_replay_without_clean_rows_reports_every_file(spark, scratch):
    out = loads.replay_incremental(feed(spark, ROWS[1:]), loads.Warehouse(f"{scratch}/wh")).collect()
    assert [(r["src_file"], r["inserted"]) for r in out] == [("a.csv", 0)]


def test_quarantine_keeps_surrounding_white_space(spark, scratch):
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.full_load(feed(spark), wh)
    stored = spark.read.option("header", True).option("escape", '"').csv(wh.quarantine_root).collect()
    assert [(r["unique_key"], r["descriptor"]) for r in stored] == [("  x7 ", "  padded ")]
