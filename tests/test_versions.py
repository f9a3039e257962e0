"""Later deliveries of a request: its current state, and recovery of what a load lost."""

from datetime import datetime

from civicflow import contract as C
from civicflow.operators.labelling import label_feed
from civicflow.plans import loads
from civicflow.plans import tables as T
from civicflow.plans import versions as V

# Made-up feed rows. Request 1 closes in its second delivery and arrives open again in the third.
# Request 2 has an unknown borough first, then a valid one. Request 3 is out of bounds only.
ROWS = [
    ("a.csv", 1, "1", "2024-01-02 03:00:00", None, "Noise", "first", "BRONX", "40.8", "-73.9", 8),
    ("a.csv", 2, "2", "2024-01-02 03:00:00", None, "Noise", "unknown", "Nowhere", "40.8", "-73.9", 8),
    ("a.csv", 3, "3", "2024-01-02 03:00:00", None, "Noise", "far", "BRONX", "10", "10", 8),
    ("b.csv", 1, "1", "2024-01-02 03:00:00", "2024-01-03 03:00:00", "Noise", "second", "BRONX", None, None, 8),
    ("b.csv", 2, "2", "2024-01-02 03:00:00", None, "Noise", "known", "QUEENS", "40.8", "-73.9", 8),
    ("c.csv", 1, "1", "2024-01-02 03:00:00", None, "Noise", "third", "BRONX", "40.8", "-73.9", 8),
]


def labelled(spark):
    schema = "src_file string, src_row long, " + ", ".join(f"{c} string" for c in C.RAW_COLUMNS) + ", field_count int"
    return label_feed(spark.createDataFrame(ROWS, schema))


def test_last_closed_version_wins_whole(spark, scratch):
    stored = T.read_requests(spark, _empty(spark, scratch).requests_path)
    found = V.write_current_requests(labelled(spark), stored, f"{scratch}/current").orderBy("unique_key").collect()
    assert [(r["unique_key"], r["descriptor"], r["src_file"]) for r in found] == [(1, "second", "b.csv"), (2, "known", "b.csv")]
    assert found[0]["closed_at"] == datetime(2024, 1, 3, 3) and found[0]["latitude"] is None


def test_recovery_appends_once(spark, scratch):
    wh = _empty(spark, scratch)
    rows = labelled(spark)
    found = V.recover_requests(rows, wh.requests_path).collect()
    assert [(r["unique_key"], r["descriptor"], r["borough"], r["lost_to"]) for r in found] == [(2, "unknown", None, "bad_borough")]
    assert V.recover_requests(rows, wh.requests_path).count() == 0
    assert [r["unique_key"] for r in T.read_requests(spark, wh.requests_path).collect()] == [2]


def _empty(spark, scratch):
    wh = loads.Warehouse(f"{scratch}/wh")
    loads.init_tables(spark, wh)
    return wh
