"""The validity rules. Each is a named boolean column over typed request columns, so a
caller can add, drop or reorder rules without touching the labelling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import contract as C


def positive_key(key: Column | str = "unique_key") -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return k > 0


def borough_allowed(borough: Column | str = "borough", allowed=C.BOROUGHS) -> Column:
    """A NULL borough passes; a present one must be in the allowlist (already normalised)."""
    b = F.col(borough) if isinstance(borough, str) else borough
    return b.isNull() | b.isin(*allowed)


def in_bounding_box(
    lat: Column | str = "latitude",
    lon: Column | str = "longitude",
    lat_range=C.LATITUDE_RANGE,
    lon_range=C.LONGITUDE_RANGE,
) -> Column:
    """A lone coordinate is never judged; a full pair must lie in the box. NaN fails."""
    la = F.col(lat) if isinstance(lat, str) else lat
    lo = F.col(lon) if isinstance(lon, str) else lon
    inside = la.between(*lat_range) & lo.between(*lon_range)
    return la.isNull() | lo.isNull() | inside


def time_ordered(created: Column | str = "created_at", closed: Column | str = "closed_at") -> Column:
    """A present closing time must not be before creation; equal times pass."""
    cr = F.col(created) if isinstance(created, str) else created
    cl = F.col(closed) if isinstance(closed, str) else closed
    return cl.isNull() | (cl >= cr)


def non_blank(complaint_type: Column | str = "complaint_type") -> Column:
    t = F.col(complaint_type) if isinstance(complaint_type, str) else complaint_type
    return F.coalesce(F.length(t) > 0, F.lit(False))


@dataclass(frozen=True)
class Rule:
    label: str
    passes: Column


def default_rules(include_blank_type: bool = False) -> list[Rule]:
    """The load's rules in checking order; the blank-type rule is opt-in and last."""
    rules = [
        Rule(C.NON_POSITIVE_KEY, positive_key()),
        Rule(C.BAD_BOROUGH, borough_allowed()),
        Rule(C.OUT_OF_BOUNDS, in_bounding_box()),
        Rule(C.CLOSED_BEFORE_CREATED, time_ordered()),
    ]
    if include_blank_type:
        rules.append(Rule(C.BLANK_TYPE, non_blank()))
    return rules


def first_failed_rule(rules: list[Rule]) -> Column:
    """Label of the first rule a row fails, or NULL when it passes them all."""
    expr = None
    for r in rules:
        expr = (F.when(~r.passes, F.lit(r.label)) if expr is None
                else expr.when(~r.passes, F.lit(r.label)))
    return expr if expr is not None else F.lit(None).cast("string")


def failed_rules(rules: list[Rule]) -> Column:
    """All labels of failed rules, in rule order (an empty array when none fail)."""
    return F.filter(
        F.array(*[F.when(~r.passes, F.lit(r.label)) for r in rules]),
        lambda x: x.isNotNull(),
    )


def rule_violations(parsed_ok: DataFrame, include_blank_type: bool = True) -> DataFrame:
    """Every parsed row that breaks at least one rule, with all the rules it breaks."""
    rules = default_rules(include_blank_type=include_blank_type)
    return (
        parsed_ok.select("src_file", "src_row", "unique_key", failed_rules(rules).alias("failed"))
        .where(F.size("failed") > 0)
    )
