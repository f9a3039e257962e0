"""Summaries and lookups over the stored request table.

All are single-pass aggregates (partial aggregation before the shuffle) or pushed-down
scans; ordered outputs use a global sort, top-k uses a bounded take.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.rules import in_bounding_box

_MICROS_PER_HOUR = 3_600_000_000.0


def _resolution_micros() -> Column:
    return F.unix_micros("closed_at") - F.unix_micros("created_at")


def _mean_hours(micros: Column) -> Column:
    """Mean of a micro-second interval in hours, from an exact integer sum; NULL if none."""
    return F.try_divide(F.sum(micros).cast("double"), F.count(micros) * F.lit(_MICROS_PER_HOUR))


def record_count(requests: DataFrame) -> DataFrame:
    return requests.agg(F.count(F.lit(1)).alias("record_count"))


def complaints_by_day_borough(requests: DataFrame, *by: str) -> DataFrame:
    """Rows per UTC creation date and borough (and the columns `by`); NULL boroughs left out, empty days absent."""
    return (
        requests.where(F.col("borough").isNotNull())
        .groupBy(F.to_date("created_at").alias("complaint_date"), "borough", *by)
        .agg(F.count(F.lit(1)).alias("complaint_count"))
    )


def type_month_totals(requests: DataFrame, *by: str) -> DataFrame:
    """Rows per creation month and complaint type, how many are closed, and their summed time to close."""
    micros = _resolution_micros()
    return (
        requests.where(F.col("complaint_type").isNotNull())
        .groupBy(F.date_trunc("month", "created_at").alias("month"), "complaint_type", *by)
        .agg(
            F.count(F.lit(1)).alias("complaint_count"),
            F.count(micros).alias("closed_count"),
            F.sum(micros).alias("closed_micros"),
        )
    )


def type_month_means(totals: DataFrame) -> DataFrame:
    """Totals per month and type with the time to close as a mean in hours; NULL if none is closed."""
    mean = F.try_divide(F.col("closed_micros").cast("double"), F.col("closed_count") * F.lit(_MICROS_PER_HOUR))
    return totals.select("month", "complaint_type", "complaint_count", mean.alias("avg_resolution_hours"))


def complaints_by_type_month(requests: DataFrame) -> DataFrame:
    """Rows per creation month and complaint type, with mean hours to close over closed rows."""
    return type_month_means(type_month_totals(requests))


def complaints_by_borough(requests: DataFrame) -> DataFrame:
    """Rows per borough, NULL as its own group, largest first."""
    return (
        requests.groupBy("borough")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("borough"))
    )


def high_watermark(requests: DataFrame) -> DataFrame:
    """The greatest (created_at, unique_key) pair; both NULL for an empty table."""
    top = F.max(F.struct("created_at", "unique_key")).alias("_w")
    return requests.agg(top).select(
        F.col("_w.created_at").alias("last_created_at"),
        F.col("_w.unique_key").alias("last_unique_key"),
    )


def recent_complaints(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k newest requests, ties broken by the greater key (a bounded top-k take)."""
    return (
        requests.select("unique_key", "created_at", "complaint_type", "borough")
        .orderBy(F.desc("created_at"), F.desc("unique_key"))
        .limit(k)
    )


def ordered_day_borough(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.desc("complaint_date"), F.asc("borough"))


def ordered_type_month(summary: DataFrame) -> DataFrame:
    return summary.orderBy(F.desc("month"), F.desc("complaint_count"), F.asc("complaint_type"))


def view_preview(summary: DataFrame, name: str, n: int = 10) -> DataFrame:
    """First n rows of a summary in its defined order."""
    from civicflow.contract import DAY_BOROUGH_VIEW, TYPE_MONTH_VIEW

    if name == DAY_BOROUGH_VIEW:
        return ordered_day_borough(summary).limit(n)
    if name == TYPE_MONTH_VIEW:
        return ordered_type_month(summary).limit(n)
    raise ValueError(f"unknown summary {name!r}")


def daily_volume_resolution(requests: DataFrame) -> DataFrame:
    hours = _resolution_micros() / F.lit(_MICROS_PER_HOUR)
    return (
        requests.groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("created"),
            F.count("closed_at").alias("closed"),
            _mean_hours(_resolution_micros()).alias("avg_resolution_hours"),
            F.max(hours).alias("max_resolution_hours"),
        )
        .select("day", "created", "closed", (F.col("created") - F.col("closed")).alias("open"),
                "avg_resolution_hours", "max_resolution_hours")
    )


def monthly_borough_resolution(requests: DataFrame) -> DataFrame:
    return (
        requests.where(F.col("borough").isNotNull())
        .groupBy(F.date_trunc("month", "created_at").alias("month"), "borough")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("closed_at").alias("closed"),
            _mean_hours(_resolution_micros()).alias("avg_resolution_hours"),
        )
    )


def complaint_hotspots(requests: DataFrame) -> DataFrame:
    """Requests per square of 0.01 degrees inside the city's box, with the most frequent type.

    Ties go to the smallest type. A NULL type counts as a request but is never the top type."""
    placed = requests.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & in_bounding_box())
    by_type = placed.groupBy(
        F.floor(F.col("latitude") * 100.0).alias("lat_cell"),
        F.floor(F.col("longitude") * 100.0).alias("lon_cell"),
        "complaint_type",
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("closed_at").isNull()).alias("open"))
    top = F.min(F.when(F.col("complaint_type").isNotNull(), F.struct((-F.col("n")).alias("less"), "complaint_type")))
    return (
        by_type.groupBy("lat_cell", "lon_cell")
        .agg(F.sum("n").alias("requests"), F.sum("open").alias("open_requests"), top.alias("top"))
        .select("lat_cell", "lon_cell", "requests", "open_requests",
                F.col("top.complaint_type").alias("top_complaint_type"),
                F.coalesce(-F.col("top.less"), F.lit(0).cast("long")).alias("top_requests"))
    )


def open_backlog_by_borough(requests: DataFrame) -> DataFrame:
    return (
        requests.where(F.col("closed_at").isNull())
        .groupBy("borough")
        .agg(F.count(F.lit(1)).alias("open_requests"), F.min("created_at").alias("oldest_created_at"))
    )


def top_types_by_borough(requests: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent types per borough. Ranking runs over the (borough, type) counts,
    one row per pair, never over the requests themselves."""
    counts = (
        requests.where(F.col("borough").isNotNull())
        .groupBy("borough", "complaint_type")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("borough").orderBy(F.desc("requests"), F.asc("complaint_type"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("borough", F.col("rank").cast("int"), "complaint_type", "requests")
    )


def lookup_requests(
    requests: DataFrame,
    start: datetime | str,
    end: datetime | str,
    borough: str | None = None,
    complaint_type: str | None = None,
) -> DataFrame:
    """Requests created in [start, end), optionally of one borough and one type. The
    predicates reach the Parquet scan, so row groups outside the range are skipped. Of a table
    that is partitioned by creation year, only the folders of the range's years are opened."""
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    cond = (F.col("created_at") >= first) & (F.col("created_at") < last)
    if "created_year" in requests.columns:
        cond = cond & F.col("created_year").between(F.year(first), F.year(last))
    if borough is not None:
        cond = cond & (F.col("borough") == F.lit(borough))
    if complaint_type is not None:
        cond = cond & (F.col("complaint_type") == F.lit(complaint_type))
    return requests.where(cond)


def ingestion_lag_by_day(requests: DataFrame) -> DataFrame:
    lag = (F.unix_micros("ingested_at") - F.unix_micros("created_at")) / F.lit(_MICROS_PER_HOUR)
    return requests.groupBy(F.to_date("ingested_at").alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(lag).alias("avg_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
    )


def resolution_hours_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours to close per type. Each estimate is
    an observed value whose rank is within 1/accuracy of the exact rank."""
    hours = _resolution_micros() / F.lit(_MICROS_PER_HOUR)
    q = F.percentile_approx(hours, [0.5, 0.9], accuracy)
    return (
        requests.where(F.col("closed_at").isNotNull())
        .groupBy("complaint_type")
        .agg(F.count(F.lit(1)).alias("closed_rows"), q.alias("_q"))
        .select("complaint_type", "closed_rows",
                F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
    )


def _as_text(c: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")
        frac = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        return F.when(F.unix_micros(c) % 1_000_000 == 0, whole).otherwise(frac)
    return c.cast("string")


# Sketches of 2**14 registers are within 0.8 % of the exact distinct count (standard error).
_SKETCH_BITS = 14


def column_totals(table: DataFrame) -> DataFrame:
    """One row: per column its NULL count, extremes and a sketch of its distinct values."""
    parts = []
    for name in table.columns:
        c = F.col(name)
        parts += [
            F.count_if(c.isNull()).alias(f"{name}__nulls"),
            F.min(c).alias(f"{name}__min"),
            F.max(c).alias(f"{name}__max"),
            F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), _SKETCH_BITS).alias(f"{name}__distinct"),
        ]
    return table.agg(*parts)


def merge_column_totals(column: str) -> Column:
    """Aggregate that merges one column of several `column_totals` rows."""
    merge = {"nulls": F.sum, "min": F.min, "max": F.max, "distinct": F.hll_union_agg}
    return merge[column.rsplit("__", 1)[1]](column)


def column_statistics(totals: DataFrame) -> DataFrame:
    """`column_totals` as one row per column, with extremes as text."""
    dtypes = dict(totals.dtypes)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__nulls").alias("null_count"),
            _as_text(F.col(f"{name}__min"), dtypes[f"{name}__min"]).alias("min_value"),
            _as_text(F.col(f"{name}__max"), dtypes[f"{name}__max"]).alias("max_value"),
            F.hll_sketch_estimate(f"{name}__distinct").cast("double").alias("distinct_estimate"),
        )
        for name in [c.removesuffix("__nulls") for c in totals.columns if c.endswith("__nulls")]
    ]
    return totals.select(F.inline(F.array(*rows)))


def table_statistics(table: DataFrame) -> DataFrame:
    """Per column: exact NULL count, exact min and max as text, and the approximate number of
    distinct non-NULL values."""
    return column_statistics(column_totals(table))


# Reference SQL (DuckDB dialect) over a `service_requests` view, stating each summary
# independently of the Spark plan; tests compare the two.

RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM service_requests"

COMPLAINTS_BY_DAY_BOROUGH_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS complaint_date, borough,
       count(*) AS complaint_count
FROM service_requests WHERE borough IS NOT NULL GROUP BY 1, 2
"""

COMPLAINTS_BY_TYPE_MONTH_SQL = """
SELECT date_trunc('month', created_at AT TIME ZONE 'UTC') AS month, complaint_type,
       count(*) AS complaint_count,
       CAST(sum(epoch_us(closed_at) - epoch_us(created_at)) AS DOUBLE)
           / (count(closed_at) * 3600000000.0) AS avg_resolution_hours
FROM service_requests WHERE complaint_type IS NOT NULL GROUP BY 1, 2
"""

COMPLAINTS_BY_BOROUGH_SQL = """
SELECT borough, count(*) AS count FROM service_requests GROUP BY 1
ORDER BY count DESC, borough ASC NULLS LAST
"""

HIGH_WATERMARK_SQL = """
SELECT max(created_at) AS last_created_at,
       max(unique_key) FILTER (WHERE created_at = (SELECT max(created_at) FROM service_requests))
           AS last_unique_key
FROM service_requests
"""

RECENT_COMPLAINTS_SQL = """
SELECT unique_key, created_at, complaint_type, borough FROM service_requests
ORDER BY created_at DESC, unique_key DESC LIMIT 10
"""

DAILY_VOLUME_RESOLUTION_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS created,
       count(closed_at) AS closed, count(*) - count(closed_at) AS open,
       CAST(sum(epoch_us(closed_at) - epoch_us(created_at)) AS DOUBLE)
           / (count(closed_at) * 3600000000.0) AS avg_resolution_hours,
       max(epoch_us(closed_at) - epoch_us(created_at)) / 3600000000.0 AS max_resolution_hours
FROM service_requests GROUP BY 1
"""

MONTHLY_BOROUGH_RESOLUTION_SQL = """
SELECT date_trunc('month', created_at AT TIME ZONE 'UTC') AS month, borough,
       count(*) AS requests, count(closed_at) AS closed,
       CAST(sum(epoch_us(closed_at) - epoch_us(created_at)) AS DOUBLE)
           / (count(closed_at) * 3600000000.0) AS avg_resolution_hours
FROM service_requests WHERE borough IS NOT NULL GROUP BY 1, 2
"""

OPEN_BACKLOG_BY_BOROUGH_SQL = """
SELECT borough, count(*) AS open_requests, min(created_at) AS oldest_created_at
FROM service_requests WHERE closed_at IS NULL GROUP BY 1
"""

TOP_TYPES_BY_BOROUGH_SQL = """
SELECT borough, CAST(rank AS INTEGER) AS rank, complaint_type, requests FROM (
    SELECT borough, complaint_type, count(*) AS requests,
           row_number() OVER (PARTITION BY borough ORDER BY count(*) DESC, complaint_type) AS rank
    FROM service_requests WHERE borough IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 5
"""

INGESTION_LAG_BY_DAY_SQL = """
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS ingest_day, count(*) AS rows,
       avg((epoch_us(ingested_at) - epoch_us(created_at)) / 3600000000.0) AS avg_lag_hours,
       max((epoch_us(ingested_at) - epoch_us(created_at)) / 3600000000.0) AS max_lag_hours
FROM service_requests GROUP BY 1
"""

ORDERED_DAY_BOROUGH_SQL = COMPLAINTS_BY_DAY_BOROUGH_SQL + " ORDER BY complaint_date DESC, borough ASC"

ORDERED_TYPE_MONTH_SQL = (
    COMPLAINTS_BY_TYPE_MONTH_SQL + " ORDER BY month DESC, complaint_count DESC, complaint_type ASC"
)

LOOKUP_REQUESTS_SQL = """
SELECT * FROM service_requests
WHERE created_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2022-02-01 00:00:00+00'
  AND borough = 'BROOKLYN'
"""

COMPLAINT_HOTSPOTS_SQL = """
WITH placed AS (
    SELECT CAST(floor(latitude * 100.0::DOUBLE) AS BIGINT) AS lat_cell,
           CAST(floor(longitude * 100.0::DOUBLE) AS BIGINT) AS lon_cell, complaint_type, closed_at
    FROM service_requests WHERE latitude BETWEEN 40.4 AND 41.2 AND longitude BETWEEN -74.3 AND -73.4),
areas AS (
    SELECT lat_cell, lon_cell, count(*) AS requests, count(*) - count(closed_at) AS open_requests
    FROM placed GROUP BY 1, 2),
tops AS (
    SELECT lat_cell, lon_cell, complaint_type, count(*) AS n FROM placed
    WHERE complaint_type IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY lat_cell, lon_cell ORDER BY n DESC, complaint_type) = 1)
SELECT lat_cell, lon_cell, requests, open_requests, complaint_type AS top_complaint_type,
       coalesce(n, 0) AS top_requests
FROM areas LEFT JOIN tops USING (lat_cell, lon_cell)
"""
