"""Exact duplicates: rows whose texts are the same but for the case of A-Z."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.byte_text import LOWER_ASCII
from civicflow.llm.cuckoo_index import CuckooIndex
from civicflow.llm.lineage import saved
from civicflow.llm.rowwise import with_results
from civicflow.sources.tables import read_table


def _digests(texts: pa.Array) -> list[pa.Array]:
    whole = texts.cast(pa.large_binary())
    return [
        pa.array(
            [hashlib.sha256((t.as_buffer().to_pybytes() if t.is_valid else b"").translate(LOWER_ASCII)).digest() for t in whole],
            pa.binary(),
        )
    ]


def _live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the rows of each digest, leave the last one live, with the number of rows it stands for."""
    index, schema = CuckooIndex(), None
    for batch in batches:
        schema = batch.schema
        columns = [batch.column(name).to_pylist() for name in ("digest", "id", "row", "n")]
        for digest, key, row, n in zip(*columns, strict=True):
            rank = (key is not None, key, row)
            live = index.get(digest)
            if live is None:
                index.put(digest, (rank, n))
            elif live[0][0] == rank[0] and (live[0] if key is not None else live[0][2:]) > (rank if key is not None else rank[2:]) or live[0][0] > rank[0]:
                index.put(digest, (live[0], live[1] + n))
            else:
                # A later row takes over: the old one leaves the index.
                index.delete(digest)
                index.put(digest, (rank, live[1] + n))
    if schema is not None:
        items = list(index.items())
        for at in range(0, len(items), 50_000):
            part = items[at : at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([d for d, _ in part], pa.binary()),
                    pa.array([v[0][1] for _, v in part], schema.field("id").type),
                    pa.array([v[0][2] for _, v in part], pa.int64()),
                    pa.array([v[1] for _, v in part], pa.int64()),
                ],
                ["digest", "id", "row", "n"],
            )


def exact_duplicates(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Tell for each row which row of the same text stays.

    Texts are the same if their UTF-8 bytes are, after lower-casing A-Z only; null counts as empty.
    The row with the largest id stays; null ids come first, and of rows that repeat the id any one
    stays. Each task first keeps one live row per digest, so a text that fills a third of
    the table sends one row per task to the task that decides on it.

    Returns one row per input row: ``id``, ``digest`` (SHA-256), ``keep_id``, ``group_size``, ``kept``.
    """
    texts = df.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row")
    )
    rows, _ = with_results(texts, "text", [T.StructField("digest", T.BinaryType())], _digests, keep_text=False)
    rows = saved(rows)
    schema = T.StructType(
        [
            T.StructField("digest", T.BinaryType()),
            T.StructField("id", texts.schema["id"].dataType),
            T.StructField("row", T.LongType()),
            T.StructField("n", T.LongType()),
        ]
    )
    entries = rows.select("digest", "id", "row", F.lit(1).cast("long").alias("n"))
    live = entries.mapInArrow(_live, schema).repartition("digest").mapInArrow(_live, schema)
    groups = live.select("digest", F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("n").alias("group_size"))
    return rows.join(groups, "digest").select(
        "id", "digest", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept")
    )


def duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Every document with the document of the same text that stays."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
