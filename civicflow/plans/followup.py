"""What happens to requests after they are made: how long they stay open, how the backlog moves, and
whether complaints return; and which borough a request without one belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.functions import trim_white_space
from civicflow.operators.rules import in_bounding_box
from civicflow.plans.quality import labelled_feed_sql
from civicflow.plans.versions import current_requests_sql

_HOUR = 3_600_000_000
_DAYS_30 = 30 * 24 * _HOUR
# A share this near to a limit reaches it.
_NEAR = 1e-9


def _placed() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & in_bounding_box()


def _area() -> list[Column]:
    """The square of 0.01 degrees that holds a position."""
    return [F.floor(F.col("latitude") * 100.0).alias("lat_cell"), F.floor(F.col("longitude") * 100.0).alias("lon_cell")]


def time_to_close(requests: DataFrame) -> DataFrame:
    """Median and 90th percentile of the hours to close per type, open requests taken into account.

    This is the Kaplan-Meier estimate: a request still open when it was stored counts as at risk until
    then. Rows are counted per type and time first, so only distinct times are put in order."""
    end = F.coalesce("closed_at", "ingested_at")
    times = requests.select("complaint_type", (F.unix_micros(end) - F.unix_micros("created_at")).alias("t"), "closed_at").where("t >= 0")
    counts = times.groupBy("complaint_type", "t").agg(F.count("*").alias("n"), F.count("closed_at").alias("c"))
    longest_first = Window.partitionBy("complaint_type").orderBy(F.desc("t"))
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longest_first)).withColumn("all_closed", F.col("c") == F.col("at_risk"))
    so_far = Window.partitionBy("complaint_type").orderBy("t")
    log_share = F.sum(F.when(~F.col("all_closed"), F.log1p(-F.col("c") / F.col("at_risk"))).otherwise(0.0)).over(so_far)
    shares = at_risk.withColumn("s", F.when(F.max("all_closed").over(so_far), 0.0).otherwise(F.exp(log_share)))

    def reached(limit: float) -> Column:
        return F.min(F.when((F.col("c") > 0) & (F.col("s") <= limit + _NEAR), F.col("t"))) / F.lit(float(_HOUR))

    return shares.groupBy("complaint_type").agg(
        F.sum("n").alias("requests"), F.sum("c").alias("closed"), reached(0.5).alias("median_hours"), reached(0.1).alias("p90_hours"),
        F.coalesce(F.min(F.when(F.col("t") <= 168 * _HOUR, F.col("s"))), F.lit(1.0)).alias("open_after_week"),
    )


def backlog_by_day(current: DataFrame) -> DataFrame:
    """Requests opened, closed and still open per day and borough, days without events included.

    `current` holds each request once, at its latest state."""
    rows = current.where(F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at")))
    events = F.array(
        F.struct(F.to_date("created_at").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.to_date("closed_at").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    daily = rows.select("borough", F.explode(events).alias("e")).where("e.day is not null").groupBy("borough", "e.day").agg(
        F.sum("e.opened").alias("opened"), F.sum("e.closed").alias("closed")
    )
    # One row per borough: all get the same days.
    every = Window.partitionBy(F.lit(0))
    spans = daily.groupBy("borough").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spans = spans.select("borough", F.min("lo").over(every).alias("lo"), F.max("hi").over(every).alias("hi"))
    days = spans.select("borough", F.explode(F.sequence("lo", "hi")).alias("day"), F.lit(0).alias("opened"), F.lit(0).alias("closed"))
    full = daily.unionByName(days).groupBy("borough", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("borough").orderBy("day")
    return full.select("day", "borough", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"))


def recurring_complaints(current: DataFrame) -> DataFrame:
    """How often a complaint of one type comes back to the same area within 30 days of being closed.

    Requests closed less than 30 days before the last creation aren't judged yet. Each closing looks for
    the next creation within its own and the next 30-day period, so a busy area is split by time."""
    rows = current.where(_placed() & (F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("created_at"))))
    rows = rows.select(
        F.upper(trim_white_space("complaint_type")).alias("type_key"), *_area(),
        F.unix_micros("created_at").alias("created"), F.unix_micros("closed_at").alias("closed"),
    )
    last = rows.agg(F.max("created")).first()[0]
    period = F.floor(F.col("at") / F.lit(_DAYS_30))
    place = ["type_key", "lat_cell", "lon_cell"]
    closings = rows.where(F.col("closed") <= F.lit(last) - _DAYS_30).select(*place, F.col("closed").alias("at"), F.lit(False).alias("created"))
    creations = rows.select(*place, F.col("created").alias("at"), F.lit(True).alias("created"))
    events = closings.withColumn("period", period).unionByName(creations.withColumn("period", F.explode(F.array(period, period - 1))))
    # From the latest time back. A creation at the very time of a closing is not after it.
    back = Window.partitionBy(*place, "period").orderBy(F.desc("at"), "created").rowsBetween(Window.unboundedPreceding, 0)
    wait = F.last(F.when(F.col("created"), F.col("at")), ignorenulls=True).over(back) - F.col("at")
    judged = events.withColumn("wait", wait).where(~F.col("created")).withColumn("wait", F.when(F.col("wait") <= _DAYS_30, F.col("wait")))
    return judged.groupBy("type_key").agg(
        F.count("*").alias("resolved"), F.count("wait").alias("came_back"), (F.count("wait") / F.count("*")).alias("return_share"),
        F.try_divide(F.sum("wait"), F.count("wait") * F.lit(24.0 * _HOUR)).alias("avg_days_to_return"),
    )


def borough_from_location(labelled: DataFrame, requests: DataFrame) -> DataFrame:
    """The likeliest borough of requests without a known one, by the stored requests around them.

    These are stored requests without a borough, and delivered ones that aren't stored and whose borough
    is missing or unknown. Filled boroughs never count as known."""
    votes = requests.where(_placed() & F.col("borough").isNotNull()).groupBy(*_area(), "borough").agg(F.count("*").alias("n"))
    areas = votes.groupBy("lat_cell", "lon_cell").agg(F.min(F.struct((-F.col("n")).alias("less"), "borough")).alias("top"), F.sum("n").alias("known"))
    position = [F.when(_placed(), a).alias(name) for a, name in zip(_area(), ("lat_cell", "lon_cell"), strict=True)]
    stored = requests.where("borough is null").select("unique_key", F.lit(True).alias("stored"), F.lit(None).cast("string").alias("delivered_borough"), *position)
    unknown = (F.col("disposition") == C.BAD_BOROUGH) | ((F.col("disposition") == C.CLEAN) & F.col("borough").isNull())
    delivered = labelled.where(unknown).join(requests.select("unique_key"), "unique_key", "left_anti")
    delivered = delivered.select("unique_key", F.lit(False).alias("stored"), F.col("borough").alias("delivered_borough"), *position)
    return stored.unionByName(delivered).join(areas, ["lat_cell", "lon_cell"], "left").select(
        "unique_key", "stored", "delivered_borough", "top.borough",
        F.coalesce(-F.col("top.less"), F.lit(0)).alias("agreeing"), F.coalesce("known", F.lit(0)).alias("known_requests"),
    )


# Reference SQL (DuckDB dialect) over `request_feed` and `service_requests` views.

_IN_BOX = "latitude BETWEEN 40.4 AND 41.2 AND longitude BETWEEN -74.3 AND -73.4"
_CELLS = "CAST(floor(latitude * 100.0::DOUBLE) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100.0::DOUBLE) AS BIGINT) AS lon_cell"

TIME_TO_CLOSE_SQL = """
WITH times AS (
    SELECT complaint_type, epoch_us(coalesce(closed_at, ingested_at)) - epoch_us(created_at) AS t, closed_at IS NOT NULL AS closed
    FROM service_requests WHERE coalesce(closed_at, ingested_at) >= created_at),
steps AS (SELECT complaint_type, t, count(*) AS n, count_if(closed) AS c FROM times GROUP BY ALL),
risks AS (SELECT *, sum(n) OVER (PARTITION BY complaint_type ORDER BY t DESC) AS at_risk FROM steps),
shares AS (SELECT *, product(1 - c / at_risk) OVER (PARTITION BY complaint_type ORDER BY t) AS s FROM risks)
SELECT complaint_type, sum(n) AS requests, sum(c) AS closed,
       min(t) FILTER (c > 0 AND s <= 0.5 + 1e-9) / 3.6e9 AS median_hours,
       min(t) FILTER (c > 0 AND s <= 0.1 + 1e-9) / 3.6e9 AS p90_hours,
       coalesce(min(s) FILTER (t <= 168 * 3600000000), 1.0) AS open_after_week
FROM shares GROUP BY 1
"""


def backlog_by_day_sql() -> str:
    return f"""
WITH rows AS (SELECT * FROM ({current_requests_sql()}) WHERE closed_at IS NULL OR closed_at >= created_at),
days AS (SELECT unnest(generate_series(min(created_at)::DATE, greatest(max(created_at), max(closed_at))::DATE, INTERVAL 1 DAY))::DATE AS day FROM rows),
grid AS (SELECT day, borough FROM days, (SELECT DISTINCT borough FROM rows)),
opened AS (SELECT created_at::DATE AS day, borough, count(*) AS n FROM rows GROUP BY ALL),
closed AS (SELECT closed_at::DATE AS day, borough, count(*) AS n FROM rows WHERE closed_at IS NOT NULL GROUP BY ALL)
SELECT g.day, g.borough, coalesce(o.n, 0) AS opened, coalesce(c.n, 0) AS closed,
       sum(coalesce(o.n, 0) - coalesce(c.n, 0)) OVER (PARTITION BY g.borough ORDER BY g.day) AS open_at_end
FROM grid g LEFT JOIN opened o ON o.day = g.day AND o.borough IS NOT DISTINCT FROM g.borough
LEFT JOIN closed c ON c.day = g.day AND c.borough IS NOT DISTINCT FROM g.borough
"""


def recurring_complaints_sql() -> str:
    ws = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    return f"""
WITH rows AS (
    SELECT unique_key, created_at, closed_at, {_CELLS},
           upper(regexp_replace(complaint_type, '^{ws}+|{ws}+$', '', 'g')) AS type_key
    FROM ({current_requests_sql()}) WHERE {_IN_BOX} AND (closed_at IS NULL OR closed_at >= created_at)),
resolved AS (SELECT * FROM rows WHERE closed_at <= (SELECT max(created_at) FROM rows) - INTERVAL 720 HOUR),
returns AS (
    SELECT r.unique_key, r.type_key, min(epoch_us(n.created_at) - epoch_us(r.closed_at)) AS wait
    FROM resolved r LEFT JOIN rows n ON n.type_key = r.type_key AND n.lat_cell = r.lat_cell AND n.lon_cell = r.lon_cell
         AND n.created_at > r.closed_at AND n.created_at <= r.closed_at + INTERVAL 720 HOUR
    GROUP BY ALL)
SELECT type_key, count(*) AS resolved, count(wait) AS came_back, count(wait) / count(*) AS return_share,
       avg(wait) / 86400e6 AS avg_days_to_return
FROM returns GROUP BY 1
"""


def borough_from_location_sql() -> str:
    return f"""
WITH labelled AS ({labelled_feed_sql()}),
votes AS (SELECT {_CELLS}, borough, count(*) AS n FROM service_requests WHERE borough IS NOT NULL AND {_IN_BOX} GROUP BY ALL),
areas AS (SELECT lat_cell, lon_cell, arg_min(borough, (-n, borough)) AS borough, max(n) AS agreeing, sum(n) AS known FROM votes GROUP BY 1, 2),
wanted AS (
    SELECT unique_key, true AS stored, NULL AS delivered_borough, latitude, longitude FROM service_requests WHERE borough IS NULL
    UNION ALL
    SELECT unique_key, false, borough, latitude, longitude FROM labelled
    WHERE (disposition = 'bad_borough' OR (disposition = 'clean' AND borough IS NULL))
      AND unique_key NOT IN (SELECT unique_key FROM service_requests)),
placed AS (SELECT unique_key, {_CELLS} FROM wanted WHERE {_IN_BOX})
SELECT w.unique_key, w.stored, w.delivered_borough, a.borough, coalesce(a.agreeing, 0) AS agreeing, coalesce(a.known, 0) AS known_requests
FROM wanted w LEFT JOIN placed p USING (unique_key) LEFT JOIN areas a USING (lat_cell, lon_cell)
"""
