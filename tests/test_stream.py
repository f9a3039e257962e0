"""The file stream: a restart resumes without loading or quarantining anything twice, a file of any
age is loaded, and a file sent again under another name adds nothing. The delivered rows are made up."""

import os
import tempfile
import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.operators.labelling import label_parsed
from civicflow.plans import loads
from civicflow.plans import summaries as S
from civicflow.plans import tables as T
from civicflow.streaming import file_stream
from civicflow.streaming.file_stream import FileStreamLoad, start_file_stream, stream_quarantine
from civicflow.streaming.nightly import nightly_load

HEADER = "unique_key,created_date,closed_date,complaint_type,descriptor,borough,latitude,longitude\n"
DAY1 = HEADER + "10,2024-12-01 08:00:00,,Heat,,BRONX,,\n11,2024-12-01 09:00:00,,Heat,,Nowhere,,\n10,2024-12-01 10:00:00,,Heat,,QUEENS,,\n"
DAY2 = HEADER + "12,2024-12-02 08:00:00,,Noise,,QUEENS,,\n10,2024-12-02 09:00:00,,Noise,,BRONX,,\n"
DAY3 = HEADER + "13,2024-12-03 08:00:00,,Noise,,MANHATTAN,,\nx,2024-12-03 08:00:00,,Noise,,MANHATTAN,,\n"


def _deliver(folder, name, text, days_old=0):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    t = time.time() - 86400 * days_old
    os.utime(path, (t, t))


def _new_warehouse(spark):
    wh = loads.Warehouse(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    spark.createDataFrame([(1, None, None, "Heat", None, None, None, None, None)], "unique_key long, created_at timestamp, closed_at timestamp, complaint_type string, descriptor string, borough string, latitude double, longitude double, ingested_at timestamp") \
        .withColumn("created_at", F.lit("2024-11-30 00:00:00").cast("timestamp")) \
        .withColumn("ingested_at", F.current_timestamp()).write.parquet(wh.requests_path)
    return wh


def _run(spark, incoming, wh, ckpt):
    q = start_file_stream(spark, incoming, FileStreamLoad(wh), ckpt, base=os.path.dirname(incoming))
    q.awaitTermination()


def test_restart_matches_one_run(spark):
    # Two deliveries, stop, then a third and a resend of the first under another name.
    wh = _new_warehouse(spark)
    incoming = f"{wh.root}/incoming"
    _deliver(incoming, "2024/12/01/sr_1.csv", DAY1)
    _deliver(incoming, "2024/12/02/sr_2.csv", DAY2)
    _run(spark, incoming, wh, f"{wh.root}/ckpt")
    _deliver(incoming, "2024/12/03/sr_3.csv", DAY3)
    _deliver(incoming, "2024/12/03/sr_1_resend.csv", DAY1, days_old=10)
    _run(spark, incoming, wh, f"{wh.root}/ckpt")

    once = _new_warehouse(spark)
    incoming2 = f"{once.root}/incoming"
    # The last in path order is the oldest.
    for i, (n, t) in enumerate([("2024/12/01/sr_1.csv", DAY1), ("2024/12/02/sr_2.csv", DAY2),
                                ("2024/12/03/sr_3.csv", DAY3), ("2024/12/03/sr_1_resend.csv", DAY1)]):
        _deliver(incoming2, n, t, days_old=20 * i)
    _run(spark, incoming2, once, f"{once.root}/ckpt")

    got = sorted(T.typed_columns(T.read_requests(spark, wh.requests_path)).collect())
    want = sorted(T.typed_columns(T.read_requests(spark, once.requests_path)).collect())
    assert got == want
    assert sorted(r["unique_key"] for r in got) == [1, 10, 12, 13]

    q = stream_quarantine(spark, wh)
    assert q.count() == q.distinct().count()
    labels = sorted((r["src_file"], r["record_no"], r["disposition"]) for r in q.collect())
    assert ("incoming/2024/12/01/sr_1.csv", 2, "bad_borough") in labels
    assert ("incoming/2024/12/01/sr_1.csv", 3, "duplicate") in labels
    assert ("incoming/2024/12/03/sr_3.csv", 2, "bad_key") in labels
    assert sorted(labels) == sorted((r["src_file"], r["record_no"], r["disposition"])
                                    for r in stream_quarantine(spark, once).collect())

    summary = FileStreamLoad(wh).summaries(spark).read("complaints_by_day_borough")
    expected = S.complaints_by_day_borough(T.read_requests(spark, wh.requests_path))
    assert sorted(summary.collect()) == sorted(expected.collect())


def _counts(spark, wh):
    return {r["src_file"][-8:]: tuple(r)[1:5] for r in FileStreamLoad(wh).progress(spark).collect()}


def test_a_load_that_broke_off_is_counted_once(spark, monkeypatch):
    wh = _new_warehouse(spark)
    incoming = f"{wh.root}/incoming"
    _deliver(incoming, "sr_1.csv", DAY1)
    _deliver(incoming, "sr_2.csv", DAY2)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        # Rows are in the table by then, but the file isn't finished.
        patch.setattr(FileStreamLoad, "_finish", stop)
        with pytest.raises(KeyboardInterrupt):
            FileStreamLoad(wh).load_arrived(spark, incoming)
    assert T.read_requests(spark, wh.requests_path).count() == 2 and _counts(spark, wh) == {}
    # A file that sorts first arrives in between; what had begun is completed before it.
    _deliver(incoming, "sr_0.csv", DAY1, days_old=30)
    assert FileStreamLoad(wh).load_arrived(spark, incoming) == 3
    # records, inserted, rejected, already_present
    assert _counts(spark, wh) == {"sr_0.csv": (3, 0, 2, 1), "sr_1.csv": (3, 1, 2, 0), "sr_2.csv": (2, 1, 0, 1)}
    assert FileStreamLoad(wh).load_arrived(spark, incoming) == 0
    assert stream_quarantine(spark, wh).count() == 4
    table = T.read_requests(spark, wh.requests_path)
    assert sorted(r["unique_key"] for r in table.collect()) == [1, 10, 12]
    for name, fn in ((C.DAY_BOROUGH_VIEW, S.complaints_by_day_borough), (C.TYPE_MONTH_VIEW, S.complaints_by_type_month)):
        assert sorted(FileStreamLoad(wh).summaries(spark).read(name).collect()) == sorted(fn(table).collect())


def test_files_that_broke_off_together_are_completed_once(spark, monkeypatch):
    wh = _new_warehouse(spark)
    incoming = f"{wh.root}/incoming"
    for name, text in (("sr_1.csv", DAY1), ("sr_2.csv", DAY2), ("sr_3.csv", DAY3)):
        _deliver(incoming, name, text)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(FileStreamLoad, "_finish", stop)
        with pytest.raises(KeyboardInterrupt):
            FileStreamLoad(wh).load_arrived(spark, incoming, files_at_once=None)
    assert T.read_requests(spark, wh.requests_path).count() == 4 and _counts(spark, wh) == {}
    assert FileStreamLoad(wh).load_arrived(spark, incoming, files_at_once=None) == 3
    assert _counts(spark, wh) == {"sr_1.csv": (3, 1, 2, 0), "sr_2.csv": (2, 1, 0, 1), "sr_3.csv": (2, 1, 1, 0)}
    assert T.read_requests(spark, wh.requests_path).count() == 4
    assert sorted(r["record_no"] for r in stream_quarantine(spark, wh).collect()) == [2, 2, 3]


def test_files_loaded_together_each_have_their_summary(spark):
    wh = _new_warehouse(spark)
    incoming = f"{wh.root}/incoming"
    for name, text in (("sr_1.csv", DAY1), ("sr_2.csv", DAY2), ("sr_3.csv", DAY3), ("sr_4.csv", DAY1)):
        _deliver(incoming, name, text)
    load = FileStreamLoad(wh)
    assert load.load_arrived(spark, incoming, files_at_once=None) == 4
    assert _counts(spark, wh) == {"sr_1.csv": (3, 1, 2, 0), "sr_2.csv": (2, 1, 0, 1), "sr_3.csv": (2, 1, 1, 0), "sr_4.csv": (3, 0, 2, 1)}
    table = T.read_requests(spark, wh.requests_path)
    stamps = [r["stamp"] for r in load.progress(spark).orderBy("src_file").collect()]
    pointers = spark.read.parquet(f"{wh.views_root}/_pointers").where(F.col("newest") >= stamps[0]).orderBy("seq").collect()
    for name, fn in ((C.DAY_BOROUGH_VIEW, S.complaints_by_day_borough), (C.TYPE_MONTH_VIEW, S.type_month_totals)):
        versions = [p for p in pointers if p["view_name"] == name]
        # The last file adds nothing, so it leaves the summaries as they are.
        assert [p["newest"] for p in versions] == stamps[:3]
        for p in versions:
            then = table.where(F.unix_micros("ingested_at") <= p["newest"])
            assert sorted(spark.read.parquet(p["path"]).collect()) == sorted(fn(then).collect())
            assert p["row_count"] == fn(then).count() and p["requests"] == then.count()


def test_arrived_files_are_parsed_before_they_are_labelled(spark, monkeypatch):
    wh = _new_warehouse(spark)
    _deliver(f"{wh.root}/incoming", "sr_1.csv", DAY1)
    plans = []

    def label(parsed, **options):
        plans.append(parsed._jdf.queryExecution().optimizedPlan().toString())
        return label_parsed(parsed, **options)

    monkeypatch.setattr(file_stream, "label_parsed", label)
    assert FileStreamLoad(wh).load_arrived(spark, f"{wh.root}/incoming") == 1
    assert len(plans) == 1 and " parquet" in plans[0] and " csv" not in plans[0]
    assert _counts(spark, wh) == {"sr_1.csv": (3, 1, 2, 0)}


def test_summaries_are_written_at_the_same_time(spark):
    wh = _new_warehouse(spark)
    _deliver(f"{wh.root}/incoming", "sr_1.csv", DAY1)
    load = FileStreamLoad(wh)
    load.initialise(spark)
    both = threading.Barrier(2)

    def waiting(summary):
        def totals(*args):
            both.wait(timeout=60)
            return summary.totals(*args)

        return replace(summary, totals=totals)

    stored = load.summaries(spark)
    stored.summaries = {name: waiting(s) for name, s in stored.summaries.items()}
    assert load.load_arrived(spark, f"{wh.root}/incoming") == 1
    table = T.read_requests(spark, wh.requests_path)
    assert sorted(stored.read(C.DAY_BOROUGH_VIEW).collect()) == sorted(S.complaints_by_day_borough(table).collect())


def test_nightly_load_takes_late_files(spark):
    wh = _new_warehouse(spark)
    incoming = f"{wh.root}/incoming"
    _deliver(incoming, "2024/12/02/sr_2.csv", DAY2)
    first = nightly_load(spark, incoming, wh).first()
    _deliver(incoming, "2024/12/01/sr_1.csv", DAY1, days_old=10)
    _deliver(incoming, "2024/12/03/sr_3.csv", DAY3)
    second = nightly_load(spark, incoming, wh).first()
    # files, late files, records, rejected, inserted, already present, table rows
    assert tuple(first)[:7] == (1, 0, 2, 0, 2, 0, 3)
    assert tuple(second)[:7] == (2, 1, 5, 3, 1, 1, 4) and second["last_unique_key"] == 13
    assert tuple(nightly_load(spark, incoming, wh).first())[:7] == (0, 0, 0, 0, 0, 0, 4)
    assert spark.read.parquet(wh.statistics_path).where("column_name = 'unique_key'").first()["max_value"] == "13"
    assert len([f for f in os.listdir(wh.reports_root) if f.startswith("nightly-")]) == 3
