"""Stored summaries, the clustered rewrite, column statistics, estimates and the reject
sampler, each checked against an exact computation over the same rows."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow import jobs
from civicflow.operators.labelling import label_feed
from civicflow.plans import quality as Q
from civicflow.plans import summaries as S
from civicflow.plans import stored_summaries as SS
from civicflow.plans import tables as T
from civicflow.plans.loads import Warehouse, create_tables, store_statistics
from civicflow.sources.tables import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def requests(spark, sf):
    return spark.read.parquet(f"{sf}/service_requests.parquet")


VIEWS = {C.DAY_BOROUGH_VIEW: S.complaints_by_day_borough, C.TYPE_MONTH_VIEW: S.complaints_by_type_month}


def loaded(rows, day):
    return rows.withColumn("ingested_at", F.to_timestamp(F.lit(f"2030-01-{day:02d}")))


def test_incremental_refresh_equals_full_refresh(spark, requests, scratch):
    """New rows are merged; rows that went missing or came with an older stamp are noticed."""
    part = F.pmod("unique_key", F.lit(4))
    versions = SS.VersionedSummaries(spark, f"{scratch}/views")
    touched = {}
    for day, rows in ((2, part == 0), (3, (part == 1) & (F.col("created_at") >= "2023-01-01")), (4, F.lit(False)), (1, part == 2)):
        added = loaded(requests.where(rows), day)
        added.write.mode("append").parquet(f"{scratch}/t")
        table = spark.read.parquet(f"{scratch}/t")
        out = {r["view_name"]: r for r in versions.refresh_incremental(table).collect()}
        for name, fn in VIEWS.items():
            assert sorted(versions.read(name).collect()) == sorted(fn(table).collect())
            assert out[name]["row_count"] == fn(table).count()
            touched[day, name] = (out[name]["rewritten"], fn(added).count(), fn(table).count())
    for name in VIEWS:
        assert touched[3, name][0] == touched[3, name][1] < touched[3, name][2]
        assert touched[4, name][0] == 0
        assert touched[1, name][0] == touched[1, name][2]


def test_incremental_refresh_reads_new_rows_only(spark, requests, scratch, monkeypatch):
    loaded(requests, 2).write.parquet(f"{scratch}/t")
    versions = SS.VersionedSummaries(spark, f"{scratch}/views")
    versions.refresh(spark.read.parquet(f"{scratch}/t"))
    loaded(requests.limit(50), 3).write.mode("append").parquet(f"{scratch}/t")
    plans = []
    publish = versions._publish

    def explained(totals, *covered):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in totals.values())
        return publish(totals, *covered)

    monkeypatch.setattr(versions, "_publish", explained)
    versions.refresh_incremental(spark.read.parquet(f"{scratch}/t"))
    assert len(plans) == 2 and all("GreaterThan(ingested_at,2030-01-02" in p for p in plans)


def test_versioned_refresh_keeps_old_contents_readable(spark, requests, scratch):
    versions = SS.VersionedSummaries(spark, f"{scratch}/views")
    versions.refresh(requests.where(F.col("created_at") < "2022-01-01"))
    name = C.DAY_BOROUGH_VIEW
    held = versions.read(name)
    old_rows = sorted(held.collect())
    versions.refresh(requests)
    assert sorted(held.collect()) == old_rows
    assert sorted(versions.read(name).collect()) == sorted(S.complaints_by_day_borough(requests).collect())


def test_failed_refresh_changes_no_summary(spark, requests, scratch):
    """The second summary breaks off while it is written, after the first one was written whole."""
    SS.VersionedSummaries(spark, f"{scratch}/views").refresh(requests.where(F.col("created_at") < "2022-01-01"))
    before = {name: sorted(SS.read_view(spark, f"{scratch}/views", name).collect()) for name in VIEWS}
    broken = SS.Summary(("month",), lambda df: S.type_month_totals(df).withColumn("month", F.raise_error(F.lit("broken"))))
    with pytest.raises(Exception, match="broken"):
        SS.VersionedSummaries(spark, f"{scratch}/views", SS.SUMMARIES | {C.TYPE_MONTH_VIEW: broken}).refresh(requests)
    assert {name: sorted(SS.read_view(spark, f"{scratch}/views", name).collect()) for name in VIEWS} == before


def test_replaced_versions_go_when_no_reader_can_hold_them(spark, requests, scratch):
    """Only versions that the same object wrote and replaced go; young ones and those of others stay."""
    others = SS.VersionedSummaries(spark, f"{scratch}/views")
    others.refresh(requests)
    name = C.DAY_BOROUGH_VIEW
    paths = [others.current_path(name)]
    versions = SS.VersionedSummaries(spark, f"{scratch}/views")
    for keep_for in (dt.timedelta(hours=1), dt.timedelta(hours=1), dt.timedelta(0)):
        versions.keep_for = keep_for
        assert all(os.path.exists(p) for p in paths)
        versions.refresh(requests)
        paths.append(versions.current_path(name))
    assert [os.path.exists(p.removeprefix("file:")) for p in paths] == [True, False, False, True]


def test_statistics_stay_exact_over_several_loads(spark, requests, scratch):
    wh = Warehouse(scratch)
    for day in (1, 2, 3):
        part = F.pmod("unique_key", F.lit(3)) == day - 1
        loaded(requests.where(part), day).write.mode("append").parquet(wh.requests_path)
        merged = {r["column_name"]: r for r in store_statistics(spark, wh).collect()}
    table = spark.read.parquet(wh.requests_path)
    for name in table.columns:
        c = F.col(name)
        nulls, low, high, distinct = table.agg(F.count_if(c.isNull()), F.min(c), F.max(c), F.count_distinct(c)).first()
        assert merged[name]["null_count"] == nulls
        assert abs(merged[name]["distinct_estimate"] - distinct) <= 0.05 * distinct
        if isinstance(low, (int, str)):
            assert (merged[name]["min_value"], merged[name]["max_value"]) == (str(low), str(high))


def test_lookup_opens_only_the_years_it_needs(spark, requests, scratch):
    T.clustered_write(requests, f"{scratch}/c")
    by_year = spark.read.parquet(f"{scratch}/c")
    for start, end in (("2022-01-01", "2022-02-01"), ("2021-12-01", "2022-01-01"), ("2021-12-20", "2022-01-10")):
        found = S.lookup_requests(by_year, start, end)
        expected = sorted(S.lookup_requests(requests, start, end).select("unique_key").collect())
        assert expected and sorted(found.select("unique_key").collect()) == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_year" in plan and ">= 2021" in plan and "<= 2022" in plan


def test_refresh_views_overwrites(spark, requests, scratch):
    out = {r["view_name"]: r["row_count"] for r in SS.refresh_views(requests, f"{scratch}/v").collect()}
    assert out[C.DAY_BOROUGH_VIEW] == S.complaints_by_day_borough(requests).count()
    stored = SS.read_view(spark, f"{scratch}/v", C.TYPE_MONTH_VIEW)
    assert sorted(stored.collect()) == sorted(S.complaints_by_type_month(requests).collect())


def test_clustered_write_keeps_every_row(spark, requests, scratch):
    per_year = T.clustered_write(requests, f"{scratch}/c").collect()
    written = spark.read.parquet(f"{scratch}/c").drop("created_year")
    assert written.exceptAll(requests).count() == 0 and requests.exceptAll(written).count() == 0
    assert sum(r["rows"] for r in per_year) == requests.count()
    assert all(r["min_created_at"].year == r["created_year"] == r["max_created_at"].year for r in per_year)


def test_table_statistics_against_pandas(spark, sf, requests):
    stats = {r["column_name"]: r for r in jobs.table_statistics(spark, sf).collect()}
    pdf = requests.toPandas()
    assert set(stats) == set(pdf.columns)
    for col in pdf.columns:
        s = stats[col]
        assert s["null_count"] == int(pdf[col].isna().sum())
        exact = pdf[col].dropna().nunique()
        assert abs(s["distinct_estimate"] - exact) <= 0.05 * max(exact, 1)
    assert stats["unique_key"]["min_value"] == str(int(pdf["unique_key"].min()))
    assert stats["borough"]["max_value"] == pdf["borough"].dropna().max()
    assert stats["created_at"]["min_value"].endswith("Z")


def test_resolution_quantiles_rank_condition(spark, sf, requests):
    out = {r["complaint_type"]: r for r in jobs.resolution_hours_quantiles(spark, sf).collect()}
    pdf = requests.where(F.col("closed_at").isNotNull()).select(
        "complaint_type",
        ((F.unix_micros("closed_at") - F.unix_micros("created_at")) / 3.6e9).alias("h"),
    ).toPandas()
    for t, g in pdf.groupby("complaint_type"):
        values = sorted(g["h"])
        n = len(values)
        assert out[t]["closed_rows"] == n
        for q, col in [(0.5, "p50_hours"), (0.9, "p90_hours")]:
            est = out[t][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            tol = max(1, math.floor(0.01 * n))
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_approx_distinct_keys_within_five_percent(spark, sf):
    est = {r["src_file"]: r for r in jobs.approx_distinct_keys_by_file(spark, sf).collect()}
    keys = jobs.parse_keys(spark, sf).where("key_ok").toPandas()
    exact = keys.groupby("src_file")["key"].agg(["size", "nunique"])
    assert set(est) == set(exact.index)
    for f, row in exact.iterrows():
        assert est[f]["rows"] == row["size"]
        assert abs(est[f]["distinct_keys_est"] - row["nunique"]) <= 0.05 * row["nunique"]


def test_quarantine_sample_does_not_depend_on_file_splits(spark, sf, scratch):
    feed = read_table(spark, sf, C.FEED_TABLE)
    feed.repartition(5, "unique_key").write.parquet(f"{scratch}/feed")
    samples = [
        sorted(map(str, Q.quarantine_sample(label_feed(f, keep_raw=True), n=20).collect()))
        for f in (feed, spark.read.parquet(f"{scratch}/feed"))
    ]
    assert samples[0] == samples[1]


def test_quarantine_sample(spark, sf):
    sample = jobs.quarantine_sample(spark, sf, n=25, seed=3).toPandas()
    again = jobs.quarantine_sample(spark, sf, n=25, seed=3).toPandas()
    labels = jobs.clean_records(spark, sf).toPandas()
    counts = labels[labels.disposition != "clean"].groupby("disposition").size()
    got = sample.groupby("disposition").size()
    for label, c in counts.items():
        assert got.get(label, 0) == min(25, c)
    real = set(map(tuple, labels[["disposition", "src_file", "src_row"]].values))
    assert all((d, f, r) in real for d, f, r in sample[["disposition", "src_file", "src_row"]].values)
    key = ["disposition", "src_file", "src_row"]
    assert sample.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True))


@pytest.fixture
def no_broadcasts(spark):
    """Joins as they are between large tables."""
    conf = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "-1")
    yield
    spark.conf.set(conf, before)


def test_bucketed_table_takes_the_same_rows_without_moving_stored_ones(spark, requests, scratch, no_broadcasts):
    """Three loads into a plain and a bucketed table; the joins with stored keys shuffle new rows only."""
    new = [requests.where(F.pmod("unique_key", F.lit(4)).isin(*parts)) for parts in ((0, 1), (1, 2), (0, 1, 2))]
    tables = {}
    for buckets in (None, 8):
        wh = Warehouse(f"{scratch}/{buckets}", key_buckets=buckets)
        create_tables(spark, wh)
        counts = [T.insert_if_absent(rows, wh.requests_path, key_buckets=buckets)[0] for rows in new]
        create_tables(spark, wh)
        tables[buckets] = (counts, sorted(T.typed_columns(T.read_requests(spark, wh.requests_path)).collect(), key=lambda r: r[0]))
    assert tables[None] == tables[8] and tables[8][0][2] == 0
    absent = T.absent_rows(requests, T.stored_keys(spark, f"{scratch}/8/service_requests", 8))
    plan = absent._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
    assert absent.count() == requests.where(F.pmod("unique_key", F.lit(4)) == 3).count()
