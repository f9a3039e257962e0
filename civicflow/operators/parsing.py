"""From delivered text rows to typed requests, naming the first parse error of each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.functions import (
    normalize_category,
    parse_coordinate,
    parse_key,
    parse_timestamp,
    trim_text,
    trim_white_space,
)

CLOSED_ABSENT = "absent"
CLOSED_PARSED = "parsed"
CLOSED_BAD = "bad"


def closed_state(closed_text: Column, closed_at: Column) -> Column:
    """'absent' for NULL or blank text, 'parsed' for a readable time, else 'bad'."""
    t = trim_white_space(closed_text)
    return (
        F.when(t.isNull() | (t == ""), F.lit(CLOSED_ABSENT))
        .when(closed_at.isNotNull(), F.lit(CLOSED_PARSED))
        .otherwise(F.lit(CLOSED_BAD))
    )


def malformed_flag(df: DataFrame, expected_fields: int = C.EXPECTED_FIELD_COUNT) -> Column:
    """A record is malformed when its field count differs from its file's header.

    Rows read by `civicflow.sources` carry that comparison as `malformed`; landed tables
    carry only `field_count`, checked against the standard layout.
    """
    if "malformed" in df.columns:
        return F.coalesce(F.col("malformed"), F.lit(False))
    return F.coalesce(F.col("field_count") != F.lit(expected_fields), F.lit(True))


def parse_records(
    feed: DataFrame,
    formats: tuple[str, ...] = C.TIMESTAMP_FORMATS,
    keep: tuple[str, ...] = ("src_file", "src_row"),
) -> DataFrame:
    """Typed request columns plus `parse_error` (NULL when the row parsed).

    The first failing check names the error: malformed_row, bad_key, bad_created,
    bad_closed. Error rows get NULL typed columns. Columns in `keep` (and any row id) pass
    through unchanged.

    Each text field is trimmed once in its own projection and every parser reads the
    trimmed value, so no trim or timestamp parse is evaluated twice per row.
    """
    passthrough = [F.col(c) for c in feed.columns if c in keep or c.startswith("_")]
    trimmed = feed.select(
        *passthrough,
        malformed_flag(feed).alias("_malformed"),
        trim_white_space("unique_key").alias("_t_key"),
        trim_white_space("created_date").alias("_t_created"),
        trim_white_space("closed_date").alias("_t_closed"),
        trim_text("complaint_type", null_as_empty=True).alias("_type"),
        trim_text("descriptor").alias("_descriptor"),
        normalize_category("borough").alias("_borough"),
        trim_white_space("latitude").alias("_t_lat"),
        trim_white_space("longitude").alias("_t_lon"),
    )
    kept = [c for c in trimmed.columns if not c.startswith("_") or c == "_row_id"]
    staged = trimmed.select(
        *kept,
        "_malformed",
        parse_key(F.col("_t_key"), trimmed=True).alias("_key"),
        parse_timestamp(F.col("_t_created"), formats, trimmed=True).alias("_created"),
        parse_timestamp(F.col("_t_closed"), formats, trimmed=True).alias("_closed"),
        F.col("_t_closed"),
        "_type",
        "_descriptor",
        "_borough",
        parse_coordinate(F.col("_t_lat"), trimmed=True).alias("_lat"),
        parse_coordinate(F.col("_t_lon"), trimmed=True).alias("_lon"),
    )
    closed_bad = F.col("_t_closed").isNotNull() & (F.col("_t_closed") != "") & F.col("_closed").isNull()
    error = (
        F.when(F.col("_malformed"), F.lit(C.MALFORMED_ROW))
        .when(F.col("_key").isNull(), F.lit(C.BAD_KEY))
        .when(F.col("_created").isNull(), F.lit(C.BAD_CREATED))
        .when(closed_bad, F.lit(C.BAD_CLOSED))
    )
    labelled = staged.withColumn("parse_error", error)
    ok = F.col("parse_error").isNull()

    def typed(c: str) -> Column:
        return F.when(ok, F.col(c))

    return labelled.select(
        *kept,
        typed("_key").alias("unique_key"),
        typed("_created").alias("created_at"),
        typed("_closed").alias("closed_at"),
        typed("_type").alias("complaint_type"),
        typed("_descriptor").alias("descriptor"),
        typed("_borough").alias("borough"),
        typed("_lat").alias("latitude"),
        typed("_lon").alias("longitude"),
        "parse_error",
    )


def parsed_rows(parsed: DataFrame, condition: Column | None = None) -> DataFrame:
    """Rows of `parse_records` without a parse error, which meet `condition` over the typed columns.

    A condition on a new id can't move below the parser, which would otherwise run anew for every
    condition, here and in later steps."""
    valid = (F.col("_checked") >= 0) & F.col("parse_error").isNull()
    if condition is not None:
        valid = valid & condition
    return parsed.withColumn("_checked", F.monotonically_increasing_id()).where(valid).drop("_checked")
