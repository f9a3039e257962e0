"""Loads against a scratch copy of the stored table: idempotence, batching, incremental
watermarks, crash recovery and the per-file replay."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.operators.ordering import ROW_ID, first_in_group, first_rows, with_row_id
from civicflow.operators.parsing import parse_records, parsed_rows
from civicflow.operators.rules import borough_allowed, in_bounding_box, positive_key, rule_violations, time_ordered
from civicflow.plans import loads
from civicflow.plans import tables as T
from civicflow.plans.ledger import Ledger
from civicflow.sources.tables import read_table


@pytest.fixture
def feed(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", C.FEED_TABLE)


@pytest.fixture
def wh(spark, data_root, scratch):
    w = loads.Warehouse(scratch)
    read_table(spark, f"{data_root}/sf0.001", C.REQUESTS_TABLE).write.parquet(w.requests_path)
    read_table(spark, f"{data_root}/sf0.001", C.LEDGER_TABLE).write.parquet(w.ledger_path)
    return w


def _keys(spark, wh):
    return T.read_requests(spark, wh.requests_path)


def test_full_load_is_idempotent(spark, feed, wh):
    before = _keys(spark, wh).count()
    first = loads.full_load(feed, wh).first().asDict()
    assert first["parse_errors"] + first["duplicates"] + first["invalid"] + first["clean"] == first["rows_in"]
    assert first["clean"] == first["inserted"] + first["already_present"]
    assert first["table_rows"] == before + first["inserted"] and first["inserted"] > 0
    table = _keys(spark, wh)
    assert table.count() == table.select("unique_key").distinct().count()
    second = loads.full_load(feed, wh).first().asDict()
    assert second["inserted"] == 0 and second["table_rows"] == first["table_rows"]
    ledger = Ledger(spark, wh.ledger_path).read()
    assert ledger.where(F.col("status") == "completed").count() >= 2
    quarantined = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{wh.quarantine_root}/*/*")
    assert quarantined.count() == 2 * (first["rows_in"] - first["clean"])


def test_empty_feed_inserts_nothing(spark, feed, wh):
    out = loads.full_load(feed.limit(0), wh).first()
    assert out["rows_in"] == 0 and out["inserted"] == 0


def test_unknown_mode_is_rejected(feed, wh):
    with pytest.raises(ValueError):
        loads.full_load(feed, wh, mode="nightly")


def _chunked_reference(parsed: pd.DataFrame, stored: set, n: int) -> tuple[int, int, int]:
    """Chunked cleaning by hand: (extracted, rejected, inserted)."""
    ok = parsed[parsed["parse_error"].isna()].sort_values(["src_file", "src_row", "_row_id"]).reset_index(drop=True)
    ok["batch"] = ok.index // n
    rejected, seen_insert = 0, set(stored)
    inserted = 0
    for _, chunk in ok.groupby("batch", sort=True):
        seen = set()
        for r in chunk.itertuples():
            if r.unique_key in seen:
                rejected += 1
                continue
            seen.add(r.unique_key)
            if not r.passes:
                rejected += 1
                continue
            if r.unique_key not in seen_insert:
                seen_insert.add(r.unique_key)
                inserted += 1
    return len(ok), rejected, inserted


@pytest.mark.parametrize("batch_size", [97, 1000, 100000])
def test_batched_load_matches_chunked_reference(spark, feed, wh, batch_size):
    parsed = parse_records(with_row_id(feed)).withColumn(
        "passes", positive_key() & borough_allowed() & in_bounding_box() & time_ordered()
    ).select("src_file", "src_row", "_row_id", "unique_key", "parse_error", "passes").toPandas()
    stored = {r[0] for r in _keys(spark, wh).select("unique_key").collect()}
    extracted, rejected, inserted = _chunked_reference(parsed, stored, batch_size)
    out = loads.batched_load(feed, wh, batch_size=batch_size).first()
    assert (out["extracted"], out["rejected"], out["inserted"]) == (extracted, rejected, inserted)
    assert out["batches"] == -(-extracted // batch_size)


def test_batched_load_with_large_batches_equals_full_load(spark, feed, wh, data_root, scratch):
    batched = loads.batched_load(feed, wh, batch_size=10**9).first()
    other = loads.Warehouse(scratch + "/other")
    read_table(spark, f"{data_root}/sf0.001", C.REQUESTS_TABLE).write.parquet(other.requests_path)
    full = loads.full_load(feed, other).first()
    assert batched["inserted"] == full["inserted"]
    assert batched["would_load"] == full["clean"]


def test_incremental_load_and_rerun(spark, feed, wh):
    first = loads.incremental_load(feed, wh).first()
    assert first["wm_before_created_at"] is not None
    assert (first["wm_after_created_at"], first["wm_after_key"]) >= (
        first["wm_before_created_at"], first["wm_before_key"])
    again = loads.incremental_load(feed, wh).first()
    assert again["inserted"] == 0


def test_lookback_zero_equals_incremental(spark, feed, wh, data_root, scratch):
    a = loads.incremental_load(feed, wh, lookback=dt.timedelta(0)).first()
    other = loads.Warehouse(scratch + "/other")
    read_table(spark, f"{data_root}/sf0.001", C.REQUESTS_TABLE).write.parquet(other.requests_path)
    read_table(spark, f"{data_root}/sf0.001", C.LEDGER_TABLE).write.parquet(other.ledger_path)
    b = loads.incremental_load(feed, other).first()
    assert a.asDict() == b.asDict()
    c = loads.incremental_load(feed, other, lookback=dt.timedelta(days=7)).first()
    assert c["wm_after_created_at"] >= b["wm_after_created_at"]
    # The look back reaches rows below the watermark that the first load left out.
    assert c["below_watermark"] < b["below_watermark"] + b["inserted"] + b["already_present"]


def _staged_copies(spark) -> list[str]:
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return [name for name in os.listdir(folder) if name.startswith("staged-")]


class _CrashOnce:
    """A clock that fails once, at a chosen call, to stop a run between steps."""

    def __init__(self, fail_at: int):
        self.calls, self.fail_at = 0, fail_at

    def __call__(self):
        self.calls += 1
        if self.calls == self.fail_at:
            raise RuntimeError("stopped for the test")
        return T.utc_now()


def test_rerun_after_crash_completes_the_load(spark, feed, wh, data_root, scratch):
    # Calls: run start, insert stamp, completion (fails) -> the data is written, the ledger
    # says failed, and the watermark has not moved.
    failed = Ledger(spark, wh.ledger_path).read().where(F.col("status") == "failed").count()
    with pytest.raises(RuntimeError):
        loads.incremental_load(feed, wh, clock=_CrashOnce(3))
    assert Ledger(spark, wh.ledger_path).read().where(F.col("status") == "failed").count() == failed + 1
    assert not _staged_copies(spark)
    rerun = loads.incremental_load(feed, wh).first()
    assert rerun["inserted"] == 0
    clean = loads.Warehouse(scratch + "/clean")
    read_table(spark, f"{data_root}/sf0.001", C.REQUESTS_TABLE).write.parquet(clean.requests_path)
    read_table(spark, f"{data_root}/sf0.001", C.LEDGER_TABLE).write.parquet(clean.ledger_path)
    loads.incremental_load(feed, clean)
    got = T.typed_columns(T.read_requests(spark, wh.requests_path))
    want = T.typed_columns(T.read_requests(spark, clean.requests_path))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replay_watermark_never_decreases(spark, feed, wh):
    before = _keys(spark, wh).count()
    out = loads.replay_incremental(feed, wh).orderBy("src_file").collect()
    assert len(out) == feed.select("src_file").distinct().count()
    marks = [(r["wm_created_at"], r["wm_key"]) for r in out]
    assert all(a <= b for a, b in zip(marks, marks[1:]))
    table = _keys(spark, wh)
    assert table.count() == before + sum(r["inserted"] for r in out)
    assert table.count() == table.select("unique_key").distinct().count()


def test_replay_equals_single_file_loads(spark, feed, wh, data_root, scratch):
    other = loads.Warehouse(scratch + "/other")
    read_table(spark, f"{data_root}/sf0.001", C.REQUESTS_TABLE).write.parquet(other.requests_path)
    read_table(spark, f"{data_root}/sf0.001", C.LEDGER_TABLE).write.parquet(other.ledger_path)
    files = [r[0] for r in feed.select("src_file").distinct().orderBy("src_file").limit(3).collect()]
    some = feed.where(F.col("src_file").isin(files))
    replayed = loads.replay_incremental(some, wh).orderBy("src_file").collect()
    for row, name in zip(replayed, files, strict=True):
        one = loads.incremental_load(some.where(F.col("src_file") == name), other).first()
        assert (row["below_watermark"], row["inserted"]) == (one["below_watermark"], one["inserted"])
        assert (row["wm_created_at"], row["wm_key"]) == (one["wm_after_created_at"], one["wm_after_key"])
    runs = [Ledger(spark, w.ledger_path).read().where("status = 'completed'").groupBy()
            .sum("rows_processed", "rows_inserted").first() for w in (wh, other)]
    assert runs[0] == runs[1]


def test_replay_takes_as_many_jobs_for_many_files(spark, scratch):
    """Made-up deliveries, some of them of old requests with a newer creation time, against a plain walk."""
    columns = "src_file string, src_row long, unique_key string, created_date string, closed_date string, complaint_type string, descriptor string, borough string, latitude string, longitude string, field_count int"
    rows = []
    for i in range(400):
        file, key, day = i // 10, (i * 37) % 90 + 1, (i * i) % 23 + i // 16
        created = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        rows.append((f"f{file:02d}.csv", i % 10, str(key), f"{created:%Y-%m-%d %H:%M:%S}", None, "Noise", None, "BRONX", None, None, 8))
    jobs = []
    for n_files in (2, 40):
        wh = loads.Warehouse(f"{scratch}/{n_files}")
        some = [r for r in rows if r[0] < f"f{n_files:02d}.csv"]
        group = f"replay {scratch} {n_files}"
        spark.sparkContext.setJobGroup(group, group)
        out = loads.replay_incremental(spark.createDataFrame(some, columns), wh).orderBy("src_file").collect()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        spark.sparkContext.setJobGroup("", "")
        table, mark, want = {}, None, []
        for name in sorted({r[0] for r in some}):
            seen, below, inserted = set(), 0, 0
            for r in (r for r in some if r[0] == name and not (r[2] in seen or seen.add(r[2]))):
                pair = (dt.datetime.fromisoformat(r[3]), int(r[2]))
                if mark is not None and pair <= mark:
                    below += 1
                elif pair[1] not in table:
                    table[pair[1]], inserted = pair, inserted + 1
            mark = max(table.values())
            want.append((name, below, inserted, *mark))
        assert [tuple(r) for r in out] == want
        assert {r["unique_key"]: (r["created_at"], r["unique_key"]) for r in _keys(spark, wh).collect()} == table
        completed = Ledger(spark, wh.ledger_path).read().orderBy("id").collect()
        assert [(r["rows_inserted"], r["last_unique_key"]) for r in completed] == [(w[2], w[4]) for w in want]
        per_load = {r["ingested_at"]: r["count"] for r in _keys(spark, wh).groupBy("ingested_at").count().collect()}
        assert [per_load.get(r["completed_at"], 0) for r in completed] == [w[2] for w in want]
    assert jobs[1] < 2 * jobs[0]


def test_report_is_one_document_of_the_day_the_run_began(spark, feed, wh):
    times = iter([dt.datetime(2024, 12, 1, 23, 59, tzinfo=dt.timezone.utc)])
    later = dt.datetime(2024, 12, 2, 0, 5, tzinfo=dt.timezone.utc)
    row = loads.full_load_with_report(feed, wh, "feed", clock=lambda: next(times, later)).first()
    with open(f"{wh.reports_root}/20241201.json") as fh:
        document = json.load(fh)
    assert document["rows"] == row["rows"].asDict() and document["status"] == "success"
    assert document["watermarks"]["last_unique_key"] == row["watermarks"]["last_unique_key"]


def test_batched_load_stores_no_texts_between_its_steps(spark, feed, wh, monkeypatch):
    kept, staged = [], loads.staged
    monkeypatch.setattr(loads, "staged", lambda df, *by: (kept.append(df.columns), staged(df, *by))[1])
    before = _keys(spark, wh).count()
    out = loads.batched_load(feed, wh, batch_size=100).first()
    assert kept and not {"complaint_type", "descriptor", "latitude"} & set(kept[0])
    assert out["inserted"] > 0 and _keys(spark, wh).count() == before + out["inserted"]


def test_first_rows_stay_where_their_key_is_matched(spark, feed, wh):
    ok = parsed_rows(parse_records(with_row_id(feed)))
    order = ["src_file", "src_row", ROW_ID]
    rows = first_rows(ok, ["unique_key"], order)
    want = first_in_group(ok, ["unique_key"], order, "_keep").where("_keep").drop("_keep")
    assert rows.count() > 0 and rows.exceptAll(want).count() == want.exceptAll(rows).count() == 0
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rows.join(T.stored_keys(spark, wh.requests_path), "unique_key", "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("Exchange hashpartitioning") == 2


def test_rules_dont_run_the_parser_again(spark, feed):
    parsed = parse_records(with_row_id(feed))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (parsed, rule_violations(parsed_rows(parsed)))]
    assert 0 < plans[1].count("created_date") <= plans[0].count("created_date")


def test_insert_if_absent_never_updates(spark, feed, wh):
    stored = _keys(spark, wh).cache()
    rows = T.typed_columns(stored.limit(5)).withColumn("complaint_type", F.lit("changed"))
    n, _ = T.insert_if_absent(rows, wh.requests_path)
    assert n == 0
    assert _keys(spark, wh).where(F.col("complaint_type") == "changed").count() == 0
