"""Summaries stored beside the request table, kept up to date from its new rows alone.

What is stored are totals that add up: counts, sums, extremes and distinct-count sketches. Rows that
later loads append are totalled on their own and merged, so an update reads those rows and the old
totals, never the requests behind them. The result is the same as after a full refresh.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.plans import summaries as S
from civicflow.plans.staging import remove_folder


@dataclass(frozen=True)
class Summary:
    """How a summary is totalled (one row per `keys`), merged column by column, and shown to readers.

    For `refresh_each_load`, `totals` also takes the name of a column to total by besides the keys."""

    keys: tuple[str, ...]
    totals: Callable[..., DataFrame]
    merge: Callable[[str], Column] = F.sum
    shown: Callable[[DataFrame], DataFrame] = lambda totals: totals


SUMMARIES = {
    C.DAY_BOROUGH_VIEW: Summary(("complaint_date", "borough"), S.complaints_by_day_borough),
    C.TYPE_MONTH_VIEW: Summary(("month", "complaint_type"), S.type_month_totals, shown=S.type_month_means),
}
COLUMN_STATISTICS = {"columns": Summary((), S.column_totals, S.merge_column_totals, S.column_statistics)}

# `requests` and `newest` (microseconds) say which rows of the request table a version holds.
_POINTERS = "view_name string, path string, seq long, row_count long, requests long, newest long"
_NEW = "_from_new_rows"
T = TypeVar("T")


class VersionedSummaries:
    """Summaries stored as immutable versions, switched for readers in one step.

    Each refresh writes complete new version folders beside the old ones, then appends one row per
    summary to a small pointer log. Readers resolve the newest pointer and read only that folder, so
    they see either the complete old or the complete new contents; a failed refresh leaves no pointer
    and the old versions stay current.

    Readers may hold a replaced version for `keep_for`. After that a later refresh through the same
    object removes it, so a stream that refreshes with every file doesn't fill the storage. Versions
    written by other runs are left alone.
    """

    def __init__(self, spark: SparkSession, root: str, summaries: dict[str, Summary] = SUMMARIES,
                 keep_for: dt.timedelta = dt.timedelta(hours=1)):
        self.spark = spark
        self.root = root
        self.summaries = summaries
        self.keep_for = keep_for
        self.pointer_path = f"{root}/_pointers"
        self._written: list[str] = []
        self._replaced: dict[str, float] = {}

    def _current(self) -> dict[str, Row]:
        """The newest pointer of each summary that has one."""
        try:
            pointers = self.spark.read.schema(_POINTERS).parquet(self.pointer_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        newest = pointers.groupBy("view_name").agg(F.max_by(F.struct(*pointers.columns), "seq").alias("p"))
        return {r["view_name"]: r["p"] for r in newest.collect()}

    def current_path(self, name: str) -> str | None:
        pointer = self._current().get(name)
        return pointer["path"] if pointer else None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"summary {name!r} has never been refreshed")
        return self.summaries[name].shown(self.spark.read.parquet(path))

    def _for_each(self, write: Callable[[str], T]) -> dict[str, T]:
        """Call `write` for all summaries at the same time: one alone leaves most of the cluster idle."""
        with ThreadPoolExecutor(len(self.summaries)) as pool:
            return dict(zip(self.summaries, pool.map(inheritable_thread_target(self.spark)(write), self.summaries), strict=True))

    def _publish(self, totals: dict[str, DataFrame], requests: int, newest: int | None) -> list[tuple[str, int, int]]:
        """Write every summary, then switch readers to all of them at once."""
        seq = time.time_ns()

        def write(name: str) -> tuple[str, dict]:
            path = f"{self.root}/{name}/v{seq}_{uuid.uuid4().hex[:8]}"
            seen = Observation(f"summary_{uuid.uuid4().hex}")
            observed = totals[name].observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(_NEW).alias("new"))
            observed.drop(_NEW).write.parquet(path)
            return path, seen.get

        pointers, counts = [], []
        for name, (path, seen) in self._for_each(write).items():
            pointers.append((name, path, seq, seen["rows"], requests, newest))
            counts.append((name, seen["rows"], seen["new"]))
        written = [p[1] for p in pointers]
        self._switch(pointers, written, written)
        return counts

    def _switch(self, pointers: list[tuple], current: list[str], written: list[str]) -> None:
        """Point readers to the folders `current`. `written` are all that this refresh made."""
        self.spark.createDataFrame(pointers, _POINTERS).coalesce(1).write.mode("append").parquet(self.pointer_path)
        now, mine = time.monotonic(), [*self._written, *written]
        self._replaced |= {path: now for path in mine if path not in current}
        self._written = [path for path in mine if path in current]
        for path in [p for p, since in self._replaced.items() if now - since >= self.keep_for.total_seconds()]:
            remove_folder(self.spark, path)
            del self._replaced[path]

    @staticmethod
    def _is_new(newest: int | None) -> Column:
        stamp = F.col("ingested_at")
        return stamp.isNotNull() if newest is None else stamp > F.timestamp_micros(F.lit(newest))

    def _recompute(self, requests: DataFrame) -> list[tuple[str, int, int]]:
        held = requests.agg(F.count(F.lit(1)).alias("n"), F.unix_micros(F.max("ingested_at")).alias("newest")).first()
        totals = {name: s.totals(requests).withColumn(_NEW, F.lit(True)) for name, s in self.summaries.items()}
        return self._publish(totals, held["n"], held["newest"])

    def refresh(self, requests: DataFrame) -> DataFrame:
        """Recompute all summaries from the whole table. Returns view_name and row_count."""
        return self.spark.createDataFrame([c[:2] for c in self._recompute(requests)], "view_name string, row_count bigint")

    def refresh_incremental(self, requests: DataFrame) -> DataFrame:
        """Merge the rows that were loaded since the last refresh into all summaries.

        New rows are those with a later load stamp than any before. If the others are not as many as
        the summaries hold (a load went back in time, or rows were deleted), everything is recomputed.
        Returns view_name, row_count and how many summary rows were `rewritten`.
        """
        return self.spark.createDataFrame(self._update(requests), "view_name string, row_count bigint, rewritten bigint")

    def _update(self, requests: DataFrame) -> list[tuple[str, int, int]]:
        current = self._current()
        known = {(p["requests"], p["newest"]) for p in current.values()}
        if current.keys() != self.summaries.keys() or len(known) != 1:
            return self._recompute(requests)
        held, newest = known.pop()
        is_new = self._is_new(newest)
        found = requests.agg(
            F.count(F.lit(1)).alias("n"), F.count_if(is_new).alias("new"), F.unix_micros(F.max("ingested_at")).alias("newest")
        ).first()
        if found["n"] - found["new"] != held:
            return self._recompute(requests)
        if not found["new"]:
            return [(name, current[name]["row_count"], 0) for name in self.summaries]
        merged = {name: self._merged(s, current[name]["path"], requests.where(is_new)) for name, s in self.summaries.items()}
        return self._publish(merged, found["n"], found["newest"])

    def refresh_each_load(self, requests: DataFrame) -> None:
        """Merge the rows loaded since the last refresh, with a version for the table after every single load.

        Loads are told apart by their stamp. All their versions are written in one pass, so many small
        loads take little longer than one. Where `refresh_incremental` would recompute, this does too.
        """
        current = self._current()
        known = {(p["requests"], p["newest"]) for p in current.values()}
        if current.keys() != self.summaries.keys() or len(known) != 1:
            self._recompute(requests)
            return
        held, newest = known.pop()
        is_new, stamp = self._is_new(newest), F.unix_micros("ingested_at")
        # One short row per load, and one for all rows that the summaries hold.
        found = requests.groupBy(F.when(is_new, stamp).alias("stamp")).agg(F.count(F.lit(1)).alias("n")).collect()
        loads = sorted((r["stamp"], r["n"]) for r in found if r["stamp"] is not None)
        if sum(r["n"] for r in found if r["stamp"] is None) != held:
            self._recompute(requests)
            return
        if not loads:
            return
        places = self.spark.createDataFrame([(s, i) for i, (s, _) in enumerate(loads)], "_stamp long, _load int")
        added = requests.where(is_new).withColumn("_stamp", stamp).join(F.broadcast(places), "_stamp")
        seq, pointers, last, written = time.time_ns(), [], [], []

        def write(name: str) -> tuple[str, dict[int, int]]:
            root = f"{self.root}/{name}/v{seq}_{uuid.uuid4().hex[:8]}"
            states = self._after_each_load(self.summaries[name], current[name]["path"], added, len(loads))
            states.repartition("_load").write.partitionBy("_load").parquet(root)
            stored = self.spark.read.schema(states.schema).parquet(root)
            return root, {r["_load"]: r["count"] for r in stored.groupBy("_load").count().collect()}

        for name, (root, rows) in self._for_each(write).items():
            written += [f"{root}/_load={i}" for i in rows]
            path, requests_then = current[name]["path"], held
            for i, (loaded_at, n) in enumerate(loads):
                requests_then += n
                # Without a row to show there is no folder, and the version before stays the right one.
                path = f"{root}/_load={i}" if i in rows else path
                pointers.append((name, path, seq + i, rows.get(i, 0), requests_then, loaded_at))
            last.append(path)
        self._switch(pointers, last, written)

    def _after_each_load(self, summary: Summary, path: str, added: DataFrame, n_loads: int) -> DataFrame:
        """The whole summary as it stands after each load, numbered from 0 in `_load`."""
        old = self.spark.read.parquet(path)
        values = [c for c in old.columns if c not in summary.keys]
        changes = old.withColumn("_load", F.lit(-1)).unionByName(summary.totals(added, "_load"))
        in_order = Window.partitionBy(*summary.keys).orderBy("_load")
        so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        states = changes.select(
            *summary.keys, *[summary.merge(c).over(so_far).alias(c) for c in values],
            F.greatest("_load", F.lit(0)).alias("_from"), F.lead("_load", 1, n_loads).over(in_order).alias("_next"),
        )
        # A total stays as it is until the next load that changes it.
        return states.where("_from < _next").select(*summary.keys, *values, F.explode(F.sequence("_from", F.expr("_next - 1"))).alias("_load"))

    def _merged(self, summary: Summary, path: str, added: DataFrame) -> DataFrame:
        old = self.spark.read.parquet(path)
        values = [c for c in old.columns if c not in summary.keys]
        both = old.withColumn(_NEW, F.lit(False)).unionByName(summary.totals(added).withColumn(_NEW, F.lit(True)))
        return both.groupBy(*summary.keys).agg(*[summary.merge(c).alias(c) for c in values], F.max(_NEW).alias(_NEW))


def refresh_views(requests: DataFrame, views_root: str) -> DataFrame:
    """Recompute both summaries from the whole table and make them the current versions."""
    return VersionedSummaries(requests.sparkSession, views_root).refresh(requests)


def read_view(spark: SparkSession, views_root: str, name: str) -> DataFrame:
    """The current version of a stored summary."""
    return VersionedSummaries(spark, views_root).read(name)
