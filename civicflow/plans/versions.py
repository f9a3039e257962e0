"""Requests seen over all their deliveries: the current state, and those that a load lost.

A load stores the first clean version of a request and never changes it. The jobs here read later
deliveries as well. Each is one aggregate per request, combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.operators.parsing import parsed_rows
from civicflow.operators.rules import default_rules, first_failed_rule, in_bounding_box, positive_key, time_ordered
from civicflow.plans.quality import labelled_feed_sql
from civicflow.plans.tables import insert_if_absent, read_requests

_PAYLOAD = [f.name for f in C.REQUEST_SCHEMA.fields if f.name != "unique_key"]


def request_versions(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    """The stored row and all valid delivered rows of every request.

    They follow each other by `delivered`, `src_file` and `src_row`. `src_file` names the file a version
    came from, NULL for the stored row."""
    delivered = parsed_rows(parsed, first_failed_rule(default_rules()).isNull())
    return requests.select(
        "unique_key", *_PAYLOAD, F.lit(None).cast("string").alias("src_file"), F.lit(None).cast("long").alias("src_row"),
        F.lit(False).alias("delivered"),
    ).unionByName(delivered.select("unique_key", *_PAYLOAD, "src_file", "src_row", F.lit(True).alias("delivered")))


def current_requests(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    """The latest closed version of every request or, if none is closed, the latest."""
    # The values follow the position, so that rows sharing a position have a fixed winner.
    latest = F.max(F.struct(F.col("closed_at").isNotNull().alias("closed"), "delivered", "src_file", "src_row", *_PAYLOAD))
    return request_versions(parsed, requests).groupBy("unique_key").agg(latest.alias("v")).select(
        "unique_key", *[f"v.{c}" for c in _PAYLOAD], "v.src_file"
    )


def request_history(parsed: DataFrame, requests: DataFrame) -> DataFrame:
    """Every state of every request, from its first version to the next that differs in any value.

    `changed` names the values that differ from the state before. `from_file` and `to_file` name the
    files that began and ended the state. A request's versions are ordered together; their number is
    bounded by its deliveries."""
    order = ["delivered", "src_file", "src_row", *_PAYLOAD]
    by_key = Window.partitionBy("unique_key").orderBy(*order)
    before = {f"before_{c}": F.lag(c).over(by_key) for c in _PAYLOAD}
    versions = request_versions(parsed, requests).withColumns({**before, "is_first": F.row_number().over(by_key) == 1})
    names = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before_{c}")), F.lit(c)) for c in _PAYLOAD]))
    states = versions.withColumn("changed", F.when(F.col("is_first"), F.array().cast("array<string>")).otherwise(names))
    states = states.where(F.col("is_first") | (F.size("changed") > 0))
    return states.select(
        "unique_key", F.row_number().over(by_key).alias("state_no"), *_PAYLOAD,
        F.col("src_file").alias("from_file"), F.lead("src_file").over(by_key).alias("to_file"), "changed",
    )


def written(found: DataFrame, path: str) -> DataFrame:
    """Write a result as a new table at `path` and return it as stored."""
    found.write.parquet(path)
    return found.sparkSession.read.schema(found.schema).parquet(path)


def write_current_requests(parsed: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Write the current requests as a new table at `path` and return it as stored."""
    return written(current_requests(parsed, requests), path)


def write_request_history(parsed: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Write all states of the requests as a new table at `path` and return it as stored."""
    return written(request_history(parsed, requests), path)


def recoverable_requests(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests neither stored nor clean, with a delivery that is valid if an unknown borough is NULL.

    The earliest such delivery is returned; `lost_to` is the label of the request's first parsed row."""
    borough = F.when(F.col("borough").isin(*C.BOROUGHS), F.col("borough")).alias("borough")
    values = [borough if c == "borough" else F.col(c) for c in _PAYLOAD]
    lost = (
        labelled.where(F.col("parse_error").isNull() & positive_key())
        .groupBy("unique_key")
        .agg(
            F.max(F.when(F.col("disposition") != C.DUPLICATE, F.col("disposition"))).alias("lost_to"),
            F.min(F.when(in_bounding_box() & time_ordered(), F.struct("src_file", "src_row", *values))).alias("v"),
        )
        .where((F.col("lost_to") != C.CLEAN) & F.col("v").isNotNull())
    )
    return lost.join(requests.select("unique_key"), "unique_key", "left_anti").select(
        "unique_key", *[f"v.{c}" for c in _PAYLOAD], "lost_to"
    )


def recover_requests(labelled: DataFrame, table_path: str) -> DataFrame:
    """Append the recoverable requests to the stored table and return them.

    Needs the session's checkpoint folder: the rows are fixed there before the table changes."""
    found = recoverable_requests(labelled, read_requests(labelled.sparkSession, table_path)).checkpoint()
    insert_if_absent(found, table_path)
    return found


# Reference SQL (DuckDB dialect) over `request_feed` and `service_requests` views.


def versions_sql() -> str:
    """Leading statements that define `versions`, the stored and all valid delivered rows."""
    return f"""
WITH labelled AS ({labelled_feed_sql()}),
versions AS (
    SELECT unique_key, created_at, closed_at, complaint_type, descriptor, borough, latitude, longitude,
           NULL AS src_file, 0 AS src_row, 0 AS delivered FROM service_requests
    UNION ALL
    SELECT unique_key, created_at, closed_at, complaint_type, descriptor, borough, latitude, longitude,
           src_file, src_row, 1 FROM labelled
    WHERE parse_error IS NULL AND unique_key > 0
      AND (borough IS NULL OR borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND'))
      AND (latitude IS NULL OR longitude IS NULL
           OR (latitude BETWEEN 40.4 AND 41.2 AND longitude BETWEEN -74.3 AND -73.4))
      AND (closed_at IS NULL OR closed_at >= created_at))"""


def current_requests_sql() -> str:
    return f"""{versions_sql()}
SELECT unique_key, created_at, closed_at, complaint_type, descriptor, borough, latitude, longitude, src_file
FROM versions
QUALIFY row_number() OVER (PARTITION BY unique_key
    ORDER BY closed_at IS NOT NULL DESC, delivered DESC, src_file DESC, src_row DESC) = 1
"""


def request_history_sql() -> str:
    differs = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _PAYLOAD)
    return f"""{versions_sql()},
compared AS (
    SELECT *, row_number() OVER w AS n, list_filter([{differs}], lambda x: x IS NOT NULL) AS changed
    FROM versions WINDOW w AS (PARTITION BY unique_key ORDER BY delivered, src_file, src_row))
SELECT unique_key, row_number() OVER s AS state_no, {", ".join(_PAYLOAD)}, src_file AS from_file,
       lead(src_file) OVER s AS to_file, CASE WHEN n = 1 THEN [] ELSE changed END AS changed
FROM compared WHERE n = 1 OR len(changed) > 0 WINDOW s AS (PARTITION BY unique_key ORDER BY n)
"""


def recoverable_requests_sql() -> str:
    return f"""
WITH labelled AS ({labelled_feed_sql()}),
first_label AS (
    SELECT unique_key, disposition AS lost_to FROM labelled
    WHERE parse_error IS NULL AND disposition <> 'duplicate'),
candidates AS (
    SELECT * REPLACE (CASE WHEN borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')
                           THEN borough END AS borough)
    FROM labelled
    WHERE parse_error IS NULL AND unique_key > 0
      AND unique_key NOT IN (SELECT unique_key FROM service_requests)
      AND unique_key NOT IN (SELECT unique_key FROM labelled WHERE disposition = 'clean')
      AND (latitude IS NULL OR longitude IS NULL
           OR (latitude BETWEEN 40.4 AND 41.2 AND longitude BETWEEN -74.3 AND -73.4))
      AND (closed_at IS NULL OR closed_at >= created_at)
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY src_file, src_row, copy_no) = 1)
SELECT unique_key, created_at, closed_at, complaint_type, descriptor, borough, latitude, longitude, lost_to
FROM candidates JOIN first_label USING (unique_key)
"""
