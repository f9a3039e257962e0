"""Vector clusters, language-model scores and the filter audit against plain Python, on made-up rows."""

import hashlib
import math
import re
import tempfile
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicflow.llm import context_mixing
from civicflow.llm.centroids import cluster_vectors
from civicflow.llm.context_mixing import score_texts
from civicflow.llm.filter_audit import count_failures, report_orders

_DOCS = "doc_id long, text string, lang string, held_out boolean, score string"


def test_clusters_equal_exact_distances(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(i % 3, 0.3, 5)).tolist()) for i in range(200)]
    rows += [(7, rows[7][1]), (None, rows[3][1]), (900, [1e30, 0.0, 0.0, 0.0, 0.0])]
    odd = [(901, None), (902, [1.0] * 4), (903, [float("nan")] * 5), (904, [float("inf")] * 5), (905, [None] * 5), (906, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    got = cluster_vectors(df, "vec_id", "v", size=5, clusters=4, rounds=3).collect()

    x = np.clip(np.floor(1024 * np.array([v for _, v in rows])), -(1 << 27), 1 << 27).astype(np.int64)
    names = [hashlib.sha256(f"3:{'null' if i is None else i}".encode()).hexdigest() for i, _ in rows]
    centroids = x[sorted(range(len(x)), key=lambda i: names[i])[:4]]
    for step in range(4):
        distances = ((x[:, None] - centroids) ** 2).sum(2)
        found = distances.argmin(1)
        if step < 3:
            centroids = np.stack([x[found == c].sum(0) // (found == c).sum() if (found == c).any() else centroids[c] for c in range(4)])
    least = distances.min(1)
    expected = [
        (i, int(c), int(d), int(least[found == c].sum()), int(least.sum()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
        for (i, _), c, d in zip(rows, found, least, strict=True)
    ]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert cluster_vectors(df.where("vec_id > 900"), "vec_id", "v", size=5).collect() == []


def test_scores_of_texts(spark):
    rng = np.random.default_rng(2)
    common = [f"word{i}" for i in range(60)]
    texts = [" ".join(common[min(int(rng.exponential(9)), 59)] for _ in range(300)) for _ in range(60)]
    rows = [(i, t, "x", i % 7 == 2, None) for i, t in enumerate(texts)]
    # A held-out copy, then odd ones: null, blank, a very long word, mixed case, a repeated row, a null flag.
    rows += [(100, texts[0], "x", True, None), (101, None, None, True, "s"), (102, " \n ", "x", False, None), (103, "z" * 300_000, "x", True, None)]
    rows += [(104, "WORD1 É word1", "x", False, None)] * 2 + [(None, "word2", "x", None, None)]
    got = score_texts(spark.createDataFrame(rows, _DOCS), "doc_id", "text", F.col("held_out")).collect()

    words = [(i, bool(h), re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]) for i, t, _, h, _ in rows]
    counts = Counter(w for _, held_out, ws in words if not held_out for w in ws)
    n, v = sum(counts.values()), len(counts)
    expected = [(i, h, len(ws), sum(w in counts for w in ws), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), 6)) for i, h, ws in words]
    assert sorted(((*tuple(r)[:5], round(r["base_score"], 6)) for r in got), key=str) == sorted(expected, key=str)
    assert all(r["score"] < 0 and r["bits_per_byte"] > 0 for r in got)
    by_id = {r["id"]: r for r in got}
    # A copy of a known text is far likelier than its words alone; others that are held out cost little more.
    assert by_id[100]["score"] > 0.8 * by_id[100]["base_score"]
    unseen = [by_id[i] for i in range(60) if i % 7 == 2]
    assert sum(r["score"] for r in unseen) > 1.1 * sum(r["base_score"] for r in unseen)
    assert score_texts(spark.createDataFrame([], _DOCS), "doc_id", "text", F.col("held_out")).collect() == []


@pytest.mark.parametrize("files_at_once", [1, 100])
def test_audit_takes_back_what_a_smaller_id_changes(spark, files_at_once):
    long = " ".join(f"w{i}" for i in range(250))
    texts = {0: long, 1: "a b", 2: None, 3: "", 4: "SHOUT " * 300, 5: long + " #", 6: "É" * 10}
    rows = [(90 - i, texts[i % 7], ("en", "de", None)[i % 3]) for i in range(60)]
    rows += [(90, texts[0], "en"), (None, "a b", "en")]
    labels = [(90 - i, i % 2, i % 5 == 0 and 1 or 0) for i in range(0, 60, 2)] + [(None, 1, 1)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in range(4):
        spark.createDataFrame(rows[part::4], "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(folder)
    stream = spark.readStream.schema("doc_id long, text string, lang string").option("maxFilesPerTrigger", files_at_once).parquet(folder)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = report_orders(count_failures(stream, "doc_id", "text", "lang", known, "doc_id", "quality", "toxic", buckets=3)).collect()

    end = 2**63
    least, cells = {}, Counter()
    for i, t, _ in rows:
        least[t or ""] = min(least.get(t or "", end), end if i is None else i)
    marks = {i: (q, x) for i, q, x in labels if i is not None}
    for i, t, lang in rows:
        t, ws = t or "", (t or "").split()
        fails = (len(ws) < 200, 2 * len(set(ws)) < len(ws), 100 * len(re.findall("[A-Z]", t)) > 3 * len(t), bool(re.search(r"[#$%&*|]", t)), (end if i is None else i) > least[t])
        cells[lang or "", "".join(f for f, bad in zip("ABCDE", fails, strict=True) if bad), *marks.get(i, (0, 0))] += 1
    expected, shares = {}, Counter()
    for part in {c[0] for c in cells}:
        for order in permutations("ABCDE"):
            for step, f in enumerate(order):
                mine = [(n, f in bad, bool(set(order[:step]) & set(bad)), bad == f, q, x) for (p, bad, q, x), n in cells.items() if p == part]
                row = [sum(m[0] for m in mine if test(m)) for test in (
                    lambda m: not m[1] and not m[2], lambda m: m[1] and not m[2], lambda m: m[1] and m[2], lambda m: m[3],
                    lambda m: m[1] and not m[2] and m[4], lambda m: m[1] and not m[2] and m[5])]
                expected[part, "".join(order), step + 1] = row
                shares[part, f] += row[1]
    found = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")] for r in got}
    assert found == {(p, o, s): [*row, shares[p, o[s - 1]]] for (p, o, s), row in expected.items()}


def test_mixing_learns_its_weights_from_all_texts(spark, monkeypatch):
    # Made-up texts, one block of them per partition.
    texts = spark.range(0, 70, 1, 70).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words and number "), "id").alias("text"))
    used, gathered = [], context_mixing._gathered
    monkeypatch.setattr(context_mixing, "_gathered", lambda blocks, run: (used.append(blocks.count()), gathered(blocks, run))[1])
    assert context_mixing.score_texts(texts, "doc_id", "text", F.lit(False)).count() == 70
    assert used == [70, 70]


def test_mixing_reads_one_block_of_texts_at_a_time(spark, monkeypatch):
    # Made-up texts: four blocks of them in one partition.
    texts = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words and number "), "id").alias("text"))
    at_once, gathered = [], context_mixing._gathered

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    def watched(blocks, run):
        at_once.append([r["n"] for r in blocks.mapInArrow(sizes, "n long").collect()])
        return gathered(blocks, run)

    monkeypatch.setattr(context_mixing, "_gathered", watched)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        scores = context_mixing.score_texts(texts, "doc_id", "text", F.lit(False))
        assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10"
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert at_once == [[1] * 4] * 2
    # The result belongs to the caller's session.
    scores.createOrReplaceTempView("mixing_scores")
    assert spark.table("mixing_scores").count() == 40
