"""Properties of labelling, first-row-per-key and global ordinals on generated feeds,
checked against brute-force Python over the same parsed rows. Feeds are made up: few keys
(so some are hot), exact copies, parse errors and rule failures."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.operators.labelling import label_feed
from civicflow.operators.ordering import ROW_ID, global_ordinal, with_row_id
from civicflow.operators.parsing import parse_records
from civicflow.operators.rules import borough_allowed, in_bounding_box, positive_key, time_ordered

SCHEMA = ("src_file string, src_row long, unique_key string, created_date string, closed_date string, "
          "complaint_type string, descriptor string, borough string, latitude string, longitude string, "
          "field_count int")

row_content = st.tuples(
    st.sampled_from(["1", "2", "2", "2", "3", "0", "-4", "x9", " 3 "]),
    st.sampled_from(["2024-01-01 10:00:00", "2024-01-02 10:00:00", "01/02/2024 01:00:00 PM", "bad"]),
    st.sampled_from([None, "", "2024-01-01 09:00:00", "2024-01-03 00:00:00", "pending"]),
    st.sampled_from(["BRONX", " queens ", "Nowhere", None, "  "]),
    st.sampled_from([None, "40.7", "42.0", "NaN"]),
    st.sampled_from([None, "-73.9", "-75"]),
    st.sampled_from([8, 8, 8, 8, 7, 9]),
)

feeds = st.dictionaries(
    st.tuples(st.sampled_from(["f/a.csv", "f/b.csv", "g/c.csv"]), st.integers(1, 6)),
    st.tuples(row_content, st.integers(1, 3)),
    min_size=0,
    max_size=25,
)


def _rows(feed):
    out = []
    for (f, r), ((k, cr, cl, b, la, lo, fc), copies) in feed.items():
        out += [(f, r, k, cr, cl, "Heat", None, b, la, lo, fc)] * copies
    return out


def _brute_force(parsed):
    """Dispositions by walking rows in source order with a set of seen keys."""
    seen, out = set(), []
    for r in sorted(parsed, key=lambda r: (r["src_file"], r["src_row"], r[ROW_ID])):
        if r["parse_error"] is not None:
            out.append((r["src_file"], r["src_row"], r["parse_error"]))
            continue
        if r["unique_key"] in seen:
            out.append((r["src_file"], r["src_row"], C.DUPLICATE))
            continue
        seen.add(r["unique_key"])
        label = next((lab for lab, ok in [(C.NON_POSITIVE_KEY, r["k"]), (C.BAD_BOROUGH, r["b"]),
                                          (C.OUT_OF_BOUNDS, r["box"]), (C.CLOSED_BEFORE_CREATED, r["t"])]
                      if not ok), C.CLEAN)
        out.append((r["src_file"], r["src_row"], label))
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_labels_match_brute_force(spark, feed):
    df = spark.createDataFrame(_rows(feed), SCHEMA)
    parsed = parse_records(with_row_id(df)).withColumns({
        "k": positive_key(), "b": borough_allowed(), "box": in_bounding_box(), "t": time_ordered()})
    labelled = label_feed(df)
    got = sorted((r["src_file"], r["src_row"], r["disposition"]) for r in labelled.collect())
    assert got == _brute_force(parsed.collect())
    assert len(got) == df.count()
    clean = labelled.where(F.col("disposition") == C.CLEAN)
    assert clean.select("unique_key").distinct().count() == clean.count()


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(feeds)
def test_relabelling_clean_rows_keeps_them_clean(spark, feed):
    df = spark.createDataFrame(_rows(feed), SCHEMA)
    clean_keys = label_feed(df).where(F.col("disposition") == C.CLEAN).select("src_file", "src_row")
    again = label_feed(df.join(clean_keys.distinct(), ["src_file", "src_row"], "left_semi")
                       .dropDuplicates(["src_file", "src_row"]))
    assert {r["disposition"] for r in again.collect()} <= {C.CLEAN}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50)), max_size=60),
       st.integers(1, 7))
def test_global_ordinal_has_no_gaps(spark, rows, parts):
    df = with_row_id(spark.createDataFrame(rows, "f string, r long").repartition(parts))
    out = global_ordinal(df, ["f", "r", ROW_ID]).collect()
    assert sorted(r["ordinal"] for r in out) == list(range(len(rows)))
    ordered = sorted(out, key=lambda r: r["ordinal"])
    assert [(r["f"], r["r"]) for r in ordered] == sorted(rows)
