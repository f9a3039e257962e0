"""Add results of a Python function over whole texts to the rows of a table, in one pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_results(
    df: DataFrame,
    text_col: str,
    fields: list[T.StructField],
    function: Callable[[pa.Array], list[pa.Array]],
    keep_text: bool = True,
) -> tuple[DataFrame, list[str]]:
    """Append the arrays that ``function`` returns for each batch of texts.

    The other columns pass through as they are, whatever their names. Returns the table and the
    names of the new columns, changed where ``df`` has such a column already. ``keep_text=False``
    leaves the text column out, so that texts don't travel back.
    """
    at = [c.lower() for c in df.columns].index(text_col.lower())
    kept = [i for i in range(len(df.columns)) if keep_text or i != at]
    names = [free_name(df, f.name) for f in fields]
    schema = T.StructType(
        [T.StructField(f"c{i}", df.schema[i].dataType) for i in kept]
        + [T.StructField(f"r{i}", f.dataType) for i, f in enumerate(fields)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = function(batch.column(at))
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + found, schema.names)

    plain = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return plain.mapInArrow(run, schema).toDF(*[df.columns[i] for i in kept], *names), names


def keyed_texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text``, and a hash of each: ``id_key`` and ``text_key`` name a text in a later pass."""
    id_key, text_key = F.xxhash64(id_col).alias("id_key"), F.xxhash64(text_col).alias("text_key")
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), id_key, text_key)


def texts_of(texts: DataFrame, wanted: DataFrame, carried: list[str]) -> DataFrame:
    """The text of every row of ``wanted``, found by its two keys, and its ``carried`` columns.

    Rows of ``wanted`` that share both keys each get the text, however often ``texts`` repeats it.
    Both steps use one partitioning, so texts are shuffled once.
    """
    keys = ["id_key", "text_key"]
    asks = wanted.groupBy(*keys).agg(F.collect_list(F.struct(*carried)).alias("asks"))
    found = texts.select("text", *keys).join(asks, keys).dropDuplicates(keys)
    return found.select("text", F.explode("asks").alias("ask")).select("text", "ask.*")
