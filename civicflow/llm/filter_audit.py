"""What each of several text filters removes, alone and after the others, kept up to date file by file.

Files are read as a stream. The first copy of a text, by document id, passes the filter for repeated
texts. So the state of a text holds its least id; when a smaller one arrives later, the
document that passed until then is taken out of the counters and put back as a repeated one. All that
leaves the stream are changes of counters, and the counters alone answer every order of the filters.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civicflow.llm.lineage import saved, shared_dir
from civicflow.llm.rowwise import with_results
from civicflow.plans.staging import remove_folder
from civicflow.sources.tables import read_table, table_path

FILTERS = "ABCDE"
REPEATED, GOOD, TOXIC = 16, 32, 64
#: Files are taken in about this many micro-batches, however many there are.
MICRO_BATCHES = 4

#: Texts that share a state, on average. A state is read and written as a whole.
TEXTS_PER_STATE = 20_000

_STORED = ["digest", "id", "part", "bits", "n"]
_ROWS = "digest binary, id long, part string, bits int, beaten boolean, n long, bucket long"
_CHANGES = "part string, bits int, n long"


_CAPITALS = bytes(range(65, 91))
_CONTINUED = bytes(range(128, 192))


def failed_filters(text: bytes) -> int:
    """Bits 1, 2, 4 and 8 for a UTF-8 text that is short, repetitive, in capitals, or holds markup signs."""
    words = text.split()
    characters = len(text.translate(None, _CONTINUED))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < 200)
        + 2 * (100 * len(set(words)) < 50 * len(words))
        + 4 * (100 * capitals > 3 * characters)
        + 8 * (len(text.translate(None, b"#$%&*|")) < len(text))
    )


def _judge(texts: pa.Array) -> list[pa.Array]:
    texts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    return [pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()), pa.array(map(failed_filters, texts), pa.int32())]


def _first_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count equal rows, so that a text with very many copies reaches its state as a few rows.

    Only copies with the least id here can be the first; the others are ``beaten`` and need no id.
    """
    for rows in batches:
        least = rows.groupby("digest")["id"].transform("min")
        rows["beaten"] = rows["id"] > least
        rows["id"] = least
        yield rows.groupby(["digest", "id", "part", "bits", "beaten", "bucket"], as_index=False).size().rename(columns={"size": "n"})


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters by new copies of the texts of one bucket.

    The state holds the first copies so far, as an Arrow file.
    """
    old = pa.ipc.open_file(state.get[0]).read_all().to_pandas() if state.exists else None
    rows = pd.concat([*([] if old is None else [old.assign(beaten=False)]), *frames])
    least = rows["id"].where(~rows["beaten"]).groupby(rows["digest"]).transform("min")
    is_first = ~rows["beaten"] & (rows["id"] == least)
    first = rows[is_first].groupby(_STORED[:-1], as_index=False)["n"].sum()
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(first[_STORED], preserve_index=False)
    with pa.ipc.new_file(sink, table.schema) as out:
        out.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    now = rows.assign(bits=rows["bits"].where(is_first, rows["bits"] | REPEATED))
    changes = pd.concat([now, *([] if old is None else [old.assign(n=-old["n"])])]).groupby(["part", "bits"], as_index=False)["n"].sum()
    yield changes[changes["n"] != 0]


def count_failures(
    documents: DataFrame, id_col: str, text_col: str, part_col: str, labels: DataFrame, label_id: str, good: str, toxic: str, buckets: int
) -> DataFrame:
    """Documents per ``part`` and combination of failed filters and labels (``bits``), from a stream of them.

    ``documents`` is a streaming table. Null texts and parts count as empty, null ids as larger than all
    others. Copies that share the least id all pass the filter for repeated texts. Documents without
    labels have neither. An empty stream gives an empty table. The states of texts are kept in ``buckets``
    by the texts' digests.
    """
    spark = documents.sparkSession
    known = labels.where(F.col(label_id).isNotNull()).groupBy(F.col(label_id).alias("id")).agg(
        F.max(F.when(F.col(good) == 1, GOOD).otherwise(0)).alias("good"), F.max(F.when(F.col(toxic) == 1, TOXIC).otherwise(0)).alias("toxic")
    )
    whole = documents.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        F.col(text_col).alias("text"),
    )
    fields = [T.StructField("digest", T.BinaryType()), T.StructField("bits", T.IntegerType())]
    narrow, _ = with_results(whole, "text", fields, _judge, keep_text=False)
    labelled = narrow.join(known, "id", "left").select(
        "digest", "id", "part", (F.col("bits") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))).alias("bits"),
        F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket"),
    )
    copies = labelled.mapInPandas(_first_copies, _ROWS).groupBy("bucket")
    changes = copies.applyInPandasWithState(_update, _CHANGES, "copies binary", "update", GroupStateTimeout.NoTimeout)
    folder = f"{shared_dir(spark)}/audit-{uuid.uuid4().hex}"

    def keep(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a stop replaces its own changes.
        batch.groupBy("part", "bits").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")

    try:
        query = changes.writeStream.foreachBatch(keep).outputMode("update").option("checkpointLocation", f"{folder}/progress")
        query.trigger(availableNow=True).start().awaitTermination()
        spark.createDataFrame([], _CHANGES).write.parquet(f"{folder}/changes/batch=-1")
        found = spark.read.schema(_CHANGES).parquet(f"{folder}/changes")
        return saved(found.groupBy("part", "bits").agg(F.sum("n").alias("n")).where("n <> 0"))
    finally:
        remove_folder(spark, folder)


def report_orders(counts: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what the step's filter removes, and what it would alone.

    ``shapley`` sums what the filter removes over all orders.
    """
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "letter": f, "fails": 1 << FILTERS.index(f), "earlier": sum(1 << FILTERS.index(e) for e in order[:i])}
        for order in permutations(FILTERS)
        for i, f in enumerate(order)
    ]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,letter:string,fails:int,earlier:int>>")
    rows = counts.select("part", "bits", "n", F.explode(steps).alias("s")).select("part", "bits", "n", "s.*")
    bits, fails = F.col("bits"), F.col("bits").bitwiseAND(F.col("fails")) != 0
    before = bits.bitwiseAND(F.col("earlier")) != 0
    removed = fails & ~before

    def count(of: Column) -> Column:
        return F.sum(F.when(of, F.col("n")).otherwise(0))

    found = rows.groupBy("part", "filter_order", "step", "letter").agg(
        count(~fails & ~before).alias("kept"),
        count(removed).alias("removed"),
        count(fails & before).alias("redundant"),
        count(bits.bitwiseAND(F.lit(31)) == F.col("fails")).alias("unique_fails"),
        count(removed & (bits.bitwiseAND(F.lit(GOOD)) != 0)).alias("good_lost"),
        count(removed & (bits.bitwiseAND(F.lit(TOXIC)) != 0)).alias("toxic_lost"),
    )
    shares = found.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return found.join(shares, ["part", "letter"]).drop("letter")


def audited_filters(spark: SparkSession, tables_dir: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """The report over all documents, by language."""
    documents = read_table(spark, tables_dir, "documents")
    files = len(documents.inputFiles())
    # As a pattern, the path may name a folder or a single file.
    path = table_path(tables_dir, "documents")
    stream = (
        spark.readStream.schema(documents.schema)
        .option("maxFilesPerTrigger", max(1, -(-files // micro_batches)))
        .parquet(f"{path[:-1]}[{path[-1]}]")
    )
    labels = read_table(spark, tables_dir, "labels")
    buckets = 1 + documents.count() // TEXTS_PER_STATE
    return report_orders(count_failures(stream, "doc_id", "text", "lang", labels, "doc_id", "quality", "toxic", buckets))
