"""One disposition per delivered row: a parse error, duplicate, a failed rule, or clean.

Order of checks: parse errors first (such rows claim no key), then de-duplication on the
key in source order (so an invalid first row hides a valid later one), then the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.operators.ordering import ROW_ID, first_in_group, with_row_id
from civicflow.operators.parsing import parse_records
from civicflow.operators.rules import default_rules, first_failed_rule

SOURCE_ORDER = ["src_file", "src_row", ROW_ID]


def label_parsed(
    parsed: DataFrame,
    group_cols: tuple[str, ...] = (),
    include_blank_type: bool = False,
    failed_rule: Column | None = None,
) -> DataFrame:
    """Add `disposition` to parsed rows. `group_cols` (e.g. a batch or a file) scope the
    de-duplication: the first row per key *within each group* survives. `failed_rule` is the
    label of the first failed rule, for rows that no longer carry the columns the rules read."""
    marked = first_in_group(
        parsed.withColumn("_dedup_key", F.when(F.col("parse_error").isNull(), F.col("unique_key"))),
        group_cols=[*group_cols, "_dedup_key"],
        order_cols=SOURCE_ORDER,
        flag="_is_first",
    )
    rule_label = first_failed_rule(default_rules(include_blank_type)) if failed_rule is None else failed_rule
    disposition = (
        F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(~F.col("_is_first"), F.lit(C.DUPLICATE))
        .otherwise(F.coalesce(rule_label, F.lit(C.CLEAN)))
    )
    return marked.withColumn("disposition", disposition).drop("_dedup_key", "_is_first")


def label_feed(
    feed: DataFrame,
    formats: tuple[str, ...] = C.TIMESTAMP_FORMATS,
    include_blank_type: bool = False,
    keep_raw: bool = False,
) -> DataFrame:
    """Parse and label a landed feed (src_file, src_row, the raw text columns, field_count).

    Returns src_file, src_row, the row id, the typed columns, parse_error and disposition;
    with `keep_raw` the raw text columns ride along under a `raw_` prefix.
    """
    if ROW_ID not in feed.columns:
        feed = with_row_id(feed)
    # De-duplication joins on the row id. Partitioning by it before parsing serves that join and
    # spreads the parsing of a file that arrives as one split.
    feed = feed.repartition(ROW_ID)
    keep = ("src_file", "src_row")
    if keep_raw:
        feed = feed.select(*feed.columns, *[F.col(c).alias(f"raw_{c}") for c in C.RAW_COLUMNS])
        keep = keep + tuple(f"raw_{c}" for c in C.RAW_COLUMNS)
    parsed = parse_records(feed, formats=formats, keep=keep)
    return label_parsed(parsed, include_blank_type=include_blank_type)
