"""Data-quality reports over a landed feed, labelled as the load labels it.

Inputs are the outputs of `civicflow.operators.labelling.label_feed` (typed columns,
parse_error, disposition) or of `parse_records`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.functions import parse_key, trim_white_space
from civicflow.operators.ordering import ROW_ID
from civicflow.operators.rules import in_bounding_box

_PAYLOAD = ["created_at", "closed_at", "complaint_type", "descriptor", "borough", "latitude", "longitude"]


def disposition_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("disposition").agg(F.count(F.lit(1)).alias("rows"))


def disposition_by_file(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("src_file", "disposition").agg(F.count(F.lit(1)).alias("rows"))


def clean_rows(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("disposition") == C.CLEAN)


def valid_requests_by_day_borough(labelled: DataFrame) -> DataFrame:
    """Clean rows per UTC creation date and borough, NULL boroughs left out."""
    return (
        clean_rows(labelled)
        .where(F.col("borough").isNotNull())
        .groupBy(F.to_date("created_at").alias("complaint_date"), "borough")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
    )


def label_counters(labelled: DataFrame) -> DataFrame:
    """rows_in, parse_errors, extracted, duplicates, invalid, rejected, would_load."""
    d = F.col("disposition")
    agg = labelled.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(d.isin(*C.PARSE_LABELS)).alias("parse_errors"),
        F.count_if(d == C.DUPLICATE).alias("duplicates"),
        F.count_if(d.isin(*C.RULE_LABELS) | (d == C.BLANK_TYPE)).alias("invalid"),
    )
    return agg.select(
        "rows_in",
        "parse_errors",
        (F.col("rows_in") - F.col("parse_errors")).alias("extracted"),
        "duplicates",
        "invalid",
        (F.col("duplicates") + F.col("invalid")).alias("rejected"),
        (F.col("rows_in") - F.col("parse_errors") - F.col("duplicates") - F.col("invalid")).alias(
            "would_load"
        ),
    )


def already_stored(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Clean rows whose key is stored (a semi-join on the key column alone)."""
    return clean_rows(labelled).join(requests.select("unique_key"), "unique_key", "left_semi")


def run_counters(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Load counters, plus how many clean rows are already stored, in one pass over the
    labelled rows.

    Every row meets the stored keys through an equi-join on (is clean, key). A rejected row
    carries its row id instead of a key, so it can never match and rejected rows spread
    over all partitions instead of piling onto one NULL key."""
    clean = F.col("disposition") == C.CLEAN
    probe = labelled.select(
        "disposition",
        clean.alias("_c"),
        F.when(clean, F.col("unique_key")).otherwise(F.col(ROW_ID)).alias("_k"),
    )
    stored = requests.select(F.lit(True).alias("_c"), F.col("unique_key").alias("_k"), F.lit(True).alias("_s"))
    joined = probe.join(stored, ["_c", "_k"], "left")
    d = F.col("disposition")
    agg = joined.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(d.isin(*C.PARSE_LABELS)).alias("parse_errors"),
        F.count_if(d == C.DUPLICATE).alias("duplicates"),
        F.count_if(d.isin(*C.RULE_LABELS) | (d == C.BLANK_TYPE)).alias("invalid"),
        F.count_if(F.col("_s").isNotNull()).alias("already_present"),
    )
    would_load = F.col("rows_in") - F.col("parse_errors") - F.col("duplicates") - F.col("invalid")
    return agg.select(
        "rows_in",
        "parse_errors",
        (F.col("rows_in") - F.col("parse_errors")).alias("extracted"),
        "duplicates",
        "invalid",
        (F.col("duplicates") + F.col("invalid")).alias("rejected"),
        would_load.alias("would_load"),
        "already_present",
        (would_load - F.col("already_present")).alias("new_rows"),
    )


def dry_run_counters(labelled: DataFrame, batch_size: int = C.DEFAULT_BATCH_SIZE) -> DataFrame:
    n = max(int(batch_size), 1)
    c = label_counters(labelled)
    return c.select(
        "rows_in", "parse_errors", "extracted",
        F.ceil(F.col("extracted") / F.lit(n)).cast("long").alias("batches"),
        "duplicates", "invalid", "rejected", "would_load",
    )


def new_keys(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Clean rows whose key is not stored (an anti-join on the key column alone)."""
    return (
        clean_rows(labelled)
        .join(requests.select("unique_key"), "unique_key", "left_anti")
        .select("unique_key", "src_file", "src_row")
    )


def key_conflicts(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """Clean rows whose key is stored, with whether the delivered version differs."""
    stored = requests.select("unique_key", *[F.col(c).alias(f"s_{c}") for c in _PAYLOAD])
    j = clean_rows(labelled).join(stored, "unique_key")
    same = F.lit(True)
    for c in _PAYLOAD:
        same = same & F.col(c).eqNullSafe(F.col(f"s_{c}"))
    return j.select(
        "unique_key",
        F.col("s_closed_at").alias("stored_closed_at"),
        F.col("closed_at").alias("feed_closed_at"),
        (~same).alias("differs"),
    )


def duplicate_key_report(parsed: DataFrame) -> DataFrame:
    """Keys held by two or more parsed rows: copies, distinct payload versions, and the
    earliest row. Two aggregation levels (key+payload, then key), each combined map-side."""
    ok = parsed.where(F.col("parse_error").isNull())
    pos = F.struct("src_file", "src_row", ROW_ID)
    per_version = ok.groupBy("unique_key", F.struct(*_PAYLOAD).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(pos).alias("_p")
    )
    per_key = per_version.groupBy("unique_key").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"), F.min("_p").alias("_p")
    )
    return per_key.where(F.col("copies") >= 2).select(
        "unique_key", "copies", "versions",
        F.col("_p.src_file").alias("first_src_file"), F.col("_p.src_row").alias("first_src_row"),
    )


def late_rows_report(
    labelled: DataFrame,
    requests: DataFrame,
    watermark: tuple[dt.datetime | None, int | None],
) -> DataFrame:
    """Clean rows at or below the watermark whose key is not stored, per creation month."""
    w_time, w_key = watermark
    if w_time is None:
        return labelled.sparkSession.createDataFrame([], "month timestamp, late_rows bigint, max_days_behind bigint")
    wt = F.lit(w_time).cast("timestamp")
    at_or_below = (F.col("created_at") < wt) | ((F.col("created_at") == wt) & (F.col("unique_key") <= F.lit(w_key)))
    late = clean_rows(labelled).where(at_or_below).join(
        requests.select("unique_key"), "unique_key", "left_anti"
    )
    days = F.floor((F.unix_micros(wt) - F.unix_micros("created_at")) / F.lit(86_400_000_000)).cast("long")
    return late.groupBy(F.date_trunc("month", "created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max(days).alias("max_days_behind")
    )


def coordinate_quality_by_borough(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("parse_error").isNull())
    lat, lon = F.col("latitude"), F.col("longitude")
    both_present = lat.isNotNull() & lon.isNotNull()
    inside = in_bounding_box()
    return ok.groupBy("borough").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lat.isNull() & lon.isNull()).alias("both_missing"),
        F.count_if(lat.isNull() != lon.isNull()).alias("one_missing"),
        F.count_if(both_present & ~inside).alias("outside_box"),
        F.count_if(both_present & inside).alias("inside_box"),
    )


def complaint_type_spellings(feed: DataFrame) -> DataFrame:
    """Raw type spellings per normalised type (trimmed, upper-cased)."""
    raw = feed.where(F.col("complaint_type").isNotNull())
    per_spelling = raw.groupBy(
        F.upper(trim_white_space("complaint_type")).alias("type_key"), "complaint_type"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("type_key").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("rows"),
        F.min_by("complaint_type", F.struct(-F.col("n"), F.col("complaint_type"))).alias("most_common"),
    )


def approx_distinct_keys_by_file(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows with a readable key and an estimate of distinct keys per file (HyperLogLog++)."""
    keyed = feed.select("src_file", parse_key("unique_key").alias("k")).where(F.col("k").isNotNull())
    return keyed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("k", rsd).cast("double").alias("distinct_keys_est"),
    )


def quarantine_rows(labelled_raw: DataFrame, run_id: str) -> DataFrame:
    """Every non-clean row with its raw text as landed, its disposition and the run id."""
    return labelled_raw.where(F.col("disposition") != C.CLEAN).select(
        "src_file", "src_row",
        *[F.col(f"raw_{c}").alias(c) for c in C.RAW_COLUMNS],
        "disposition", F.lit(run_id).alias("run_id"),
    )


def quarantine_sample(
    labelled_raw: DataFrame,
    n: int = 100,
    seed: int = 7,
) -> DataFrame:
    """min(n, count) rows per non-clean label, drawn uniformly without replacement.

    Every row gets a seeded uniform draw; the sample is the n smallest draws of its label. The
    draw hashes what the row shows and the number of its copy, so a seed gives the same sample
    however the files are split. Spark keeps only n rows a label in each task before ranking.
    """
    shown = ["disposition", "src_file", "src_row", "unique_key"]
    rejected = labelled_raw.where(F.col("disposition") != C.CLEAN).withColumn("unique_key", F.col("raw_unique_key"))
    copies = rejected.groupBy(*shown).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.select(*shown, F.explode(F.sequence(F.lit(1).cast("long"), "_copies")).alias("_copy"))
    drawn = rows.withColumn("_draw", F.xxhash64(F.lit(seed), *shown, "_copy"))
    w = Window.partitionBy("disposition").orderBy("_draw", "src_file", "src_row", "unique_key", "_copy")
    return drawn.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).select(*shown)


# Reference SQL (DuckDB dialect) over `request_feed` and `service_requests` views, built on
# the labelled-feed statement; tests compare each with its Spark job.


def _sql_file(name: str) -> str:
    import os

    path = os.path.join(os.path.dirname(os.path.dirname(__file__)), "operators", name)
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def parsed_feed_sql() -> str:
    """The parsed-feed reference statement: every landed row, every field parsed."""
    return _sql_file("parsed_feed.sql")


def labelled_feed_sql() -> str:
    """The labelled-feed reference statement (one row per landed row)."""
    labelled = _sql_file("labelled_feed.sql")
    body = labelled[labelled.index("\nWITH ") + len("\nWITH "):]
    return f"WITH parsed AS ({parsed_feed_sql()}), {body}"


def _over_parsed(select: str) -> str:
    return f"WITH parsed AS ({parsed_feed_sql()}) {select}"


def _over_labelled(select: str) -> str:
    return f"WITH labelled AS ({labelled_feed_sql()}) {select}"


def clean_records_sql() -> str:
    return _over_labelled("SELECT src_file, src_row, disposition FROM labelled")


def parse_records_sql() -> str:
    return _over_labelled(
        "SELECT src_file, src_row, unique_key, created_at, closed_at, complaint_type, descriptor, "
        "borough, latitude, longitude, parse_error FROM labelled"
    )


def disposition_counts_sql() -> str:
    return _over_labelled("SELECT disposition, count(*) AS rows FROM labelled GROUP BY 1")


def disposition_by_file_sql() -> str:
    return _over_labelled("SELECT src_file, disposition, count(*) AS rows FROM labelled GROUP BY 1, 2")


def valid_requests_by_day_borough_sql() -> str:
    return _over_labelled(
        "SELECT CAST(created_at AS DATE) AS complaint_date, borough, count(*) AS complaint_count "
        "FROM labelled WHERE disposition = 'clean' AND borough IS NOT NULL GROUP BY 1, 2"
    )


def new_keys_sql() -> str:
    return _over_labelled(
        "SELECT unique_key, src_file, src_row FROM labelled WHERE disposition = 'clean' "
        "AND unique_key NOT IN (SELECT unique_key FROM service_requests)"
    )


def dedup_first_sql() -> str:
    return _over_labelled(
        "SELECT unique_key, src_file, src_row, created_at, closed_at, complaint_type, descriptor, "
        "borough, latitude, longitude FROM labelled WHERE parse_error IS NULL "
        "QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY src_file, src_row, copy_no) = 1"
    )


def run_counters_sql() -> str:
    return _over_labelled(
        """SELECT count(*) AS rows_in,
               count(*) FILTER (WHERE parse_error IS NOT NULL) AS parse_errors,
               count(*) FILTER (WHERE parse_error IS NULL) AS extracted,
               count(*) FILTER (WHERE disposition = 'duplicate') AS duplicates,
               count(*) FILTER (WHERE disposition IN ('non_positive_key', 'bad_borough',
                   'out_of_bounds', 'closed_before_created')) AS invalid,
               count(*) FILTER (WHERE disposition NOT IN ('clean', 'malformed_row', 'bad_key',
                   'bad_created', 'bad_closed')) AS rejected,
               count(*) FILTER (WHERE disposition = 'clean') AS would_load,
               count(*) FILTER (WHERE disposition = 'clean'
                   AND unique_key IN (SELECT unique_key FROM service_requests)) AS already_present,
               count(*) FILTER (WHERE disposition = 'clean'
                   AND unique_key NOT IN (SELECT unique_key FROM service_requests)) AS new_rows
           FROM labelled"""
    )


def etl_dry_run_sql(batch_size: int = C.DEFAULT_BATCH_SIZE) -> str:
    return _over_labelled(
        f"""SELECT count(*) AS rows_in,
               count(*) FILTER (WHERE parse_error IS NOT NULL) AS parse_errors,
               count(*) FILTER (WHERE parse_error IS NULL) AS extracted,
               CAST(ceil(count(*) FILTER (WHERE parse_error IS NULL) / {max(int(batch_size), 1)}.0) AS BIGINT) AS batches,
               count(*) FILTER (WHERE disposition = 'duplicate') AS duplicates,
               count(*) FILTER (WHERE disposition IN ('non_positive_key', 'bad_borough',
                   'out_of_bounds', 'closed_before_created')) AS invalid,
               count(*) FILTER (WHERE disposition NOT IN ('clean', 'malformed_row', 'bad_key',
                   'bad_created', 'bad_closed')) AS rejected,
               count(*) FILTER (WHERE disposition = 'clean') AS would_load
           FROM labelled"""
    )


def coordinate_quality_by_borough_sql() -> str:
    return _over_labelled(
        """SELECT borough, count(*) AS rows,
               count(*) FILTER (WHERE latitude IS NULL AND longitude IS NULL) AS both_missing,
               count(*) FILTER (WHERE (latitude IS NULL) <> (longitude IS NULL)) AS one_missing,
               count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT
                   (latitude BETWEEN 40.4 AND 41.2 AND longitude BETWEEN -74.3 AND -73.4)) AS outside_box,
               count(*) FILTER (WHERE latitude BETWEEN 40.4 AND 41.2 AND longitude BETWEEN -74.3 AND -73.4)
                   AS inside_box
           FROM labelled WHERE parse_error IS NULL GROUP BY 1"""
    )


def key_conflicts_sql() -> str:
    return _over_labelled(
        """SELECT l.unique_key, s.closed_at AS stored_closed_at, l.closed_at AS feed_closed_at,
               NOT (l.created_at IS NOT DISTINCT FROM s.created_at AT TIME ZONE 'UTC'
                    AND l.closed_at IS NOT DISTINCT FROM s.closed_at AT TIME ZONE 'UTC'
                    AND l.complaint_type IS NOT DISTINCT FROM s.complaint_type
                    AND l.descriptor IS NOT DISTINCT FROM s.descriptor
                    AND l.borough IS NOT DISTINCT FROM s.borough
                    AND l.latitude IS NOT DISTINCT FROM s.latitude
                    AND l.longitude IS NOT DISTINCT FROM s.longitude) AS differs
           FROM labelled l JOIN service_requests s USING (unique_key)
           WHERE l.disposition = 'clean'"""
    )


def parse_keys_sql() -> str:
    return _over_parsed("SELECT src_file, src_row, unique_key AS key, unique_key IS NOT NULL AS key_ok FROM parsed")


def parse_timestamps_sql() -> str:
    return _over_parsed(
        "SELECT src_file, src_row, created_at, created_at IS NOT NULL AS created_ok FROM parsed")


def parse_optional_timestamps_sql() -> str:
    return _over_parsed(
        """SELECT src_file, src_row, closed_at,
               CASE WHEN cl IS NULL OR cl = '' THEN 'absent'
                    WHEN closed_at IS NOT NULL THEN 'parsed' ELSE 'bad' END AS closed_state
           FROM parsed""")


def parse_coordinates_sql() -> str:
    return _over_parsed("SELECT src_file, src_row, latitude, longitude FROM parsed")


def trim_text_sql() -> str:
    return _over_parsed("SELECT src_file, src_row, complaint_type, descriptor FROM parsed")


def normalize_category_sql() -> str:
    return _over_parsed("SELECT src_file, src_row, borough FROM parsed")


def normalize_or_null_sql() -> str:
    return _over_parsed(
        "SELECT src_file, src_row, CASE WHEN borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', "
        "'STATEN ISLAND') THEN borough END AS borough FROM parsed")


_RULES_SQL = {
    "non_positive_key": "unique_key > 0",
    "bad_borough": "borough IS NULL OR borough IN ('BRONX', 'BROOKLYN', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')",
    "out_of_bounds": "latitude IS NULL OR longitude IS NULL OR "
                     "(latitude BETWEEN 40.4 AND 41.2 AND longitude BETWEEN -74.3 AND -73.4)",
    "closed_before_created": "closed_at IS NULL OR closed_at >= created_at",
    "blank_type": "length(complaint_type) > 0",
}


def rule_sql(columns: str, rule: str) -> str:
    return _over_parsed(
        f"SELECT src_file, src_row, {columns}, coalesce({_RULES_SQL[rule]}, false) AS passes "
        "FROM parsed WHERE parse_error IS NULL")


def rule_violations_sql() -> str:
    items = ", ".join(f"CASE WHEN NOT coalesce({cond}, false) THEN '{label}' END"
                      for label, cond in _RULES_SQL.items())
    return _over_parsed(
        f"""SELECT src_file, src_row, unique_key, failed FROM (
               SELECT src_file, src_row, unique_key, list_filter([{items}], lambda x: x IS NOT NULL) AS failed
               FROM parsed WHERE parse_error IS NULL)
           WHERE len(failed) > 0""")


def duplicate_key_report_sql() -> str:
    return _over_parsed(
        """SELECT unique_key, count(*) AS copies,
               count(DISTINCT (created_at, closed_at, complaint_type, descriptor, borough, latitude, longitude)) AS versions,
               arg_min(src_file, (src_file, src_row, copy_no)) AS first_src_file,
               arg_min(src_row, (src_file, src_row, copy_no)) AS first_src_row
           FROM parsed WHERE parse_error IS NULL
           GROUP BY unique_key HAVING count(*) >= 2""")


def complaint_type_spellings_sql() -> str:
    ws = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    return f"""WITH spellings AS (
                   SELECT upper(regexp_replace(complaint_type, '^{ws}+|{ws}+$', '', 'g')) AS type_key,
                          complaint_type, count(*) AS n
                   FROM request_feed WHERE complaint_type IS NOT NULL GROUP BY 1, 2)
               SELECT type_key, count(*) AS spellings, sum(n) AS rows,
                      arg_min(complaint_type, (-n, complaint_type)) AS most_common
               FROM spellings GROUP BY 1"""


def batch_assign_sql(batch_size: int = C.DEFAULT_BATCH_SIZE) -> str:
    n = max(int(batch_size), 1)
    return _over_parsed(
        f"""SELECT src_file, src_row, ordinal, ordinal // {n} AS batch FROM (
               SELECT src_file, src_row,
                      row_number() OVER (ORDER BY src_file, src_row, copy_no) - 1 AS ordinal
               FROM parsed WHERE parse_error IS NULL)""")


def quarantine_rows_sql(run_id: str = "review") -> str:
    return _over_labelled(
        f"""SELECT l.src_file, l.src_row, r.unique_key, r.created_date, r.closed_date, r.complaint_type,
                   r.descriptor, r.borough, r.latitude, r.longitude, l.disposition, '{run_id}' AS run_id
            FROM labelled l JOIN (SELECT DISTINCT * FROM request_feed) r
              ON l.src_file = r.src_file AND l.src_row = r.src_row
            WHERE l.disposition <> 'clean'""")


def late_rows_report_sql() -> str:
    return _over_labelled(
        """, w AS (
               SELECT arg_max(last_created_at, (completed_at, id)) AS wt,
                      arg_max(last_unique_key, (completed_at, id)) AS wk
               FROM etl_watermarks WHERE status = 'completed' AND last_created_at IS NOT NULL)
           SELECT date_trunc('month', l.created_at) AS month, count(*) AS late_rows,
                  max(floor((epoch_us(w.wt AT TIME ZONE 'UTC') - epoch_us(l.created_at)) / 86400000000.0))::BIGINT
                      AS max_days_behind
           FROM labelled l, w
           WHERE l.disposition = 'clean' AND w.wt IS NOT NULL
             AND (l.created_at < w.wt AT TIME ZONE 'UTC'
                  OR (l.created_at = w.wt AT TIME ZONE 'UTC' AND l.unique_key <= w.wk))
             AND l.unique_key NOT IN (SELECT unique_key FROM service_requests)
           GROUP BY 1""")


def dedup_per_batch_sql(batch_size: int = C.DEFAULT_BATCH_SIZE) -> str:
    n = max(int(batch_size), 1)
    passes = " AND ".join(f"coalesce({cond}, false)" for label, cond in _RULES_SQL.items()
                          if label != "blank_type")
    return _over_parsed(
        f""", batched AS (
               SELECT *, (row_number() OVER (ORDER BY src_file, src_row, copy_no) - 1) // {n} AS batch
               FROM parsed WHERE parse_error IS NULL),
           survivors AS (
               SELECT * FROM batched
               QUALIFY row_number() OVER (PARTITION BY batch, unique_key ORDER BY src_file, src_row, copy_no) = 1)
           SELECT unique_key, batch, src_file, src_row FROM survivors WHERE {passes}
           QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY batch, src_file, src_row, copy_no) = 1""")
