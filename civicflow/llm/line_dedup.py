"""Remove blocks of lines that other documents hold too.

A rolling hash over the hashes of the lines names every two neighbouring ones. Where such a pair stands
earlier too, a chunk goes on; where the pairs no longer follow an earlier document line by line, it ends.
So the content sets the boundaries: a repeated block is one chunk from its first line to its last, whatever
stands around it and however long it is. A chunk goes once its bytes equal those of the earlier lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.byte_text import BLOCK_BYTES, RollingHash, mix64, text_blocks
from civicflow.llm.lineage import saved
from civicflow.llm.rowwise import keyed_texts
from civicflow.sources.tables import read_table


_HASHES = (RollingHash(11), RollingHash(12))


def line_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of neighbouring lines: two hashes, its text, its first line there, and where its bytes begin and end."""
    newline = data == 10
    breaks = np.unique(np.concatenate([offsets, np.flatnonzero(newline) + 1]))
    starts, ends = breaks[:-1], breaks[1:]
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.flatnonzero(text[1:] == text[:-1])
    # A last line is the same with and without its line feed.
    stops = ends - newline[ends - 1] if len(ends) else ends
    names = []
    for rolling in _HASHES:
        lines = rolling.spans(rolling.prefix(data), starts, stops)
        names.append(mix64(lines[first] * np.uint64(RollingHash.BASE) + lines[first + 1]))
    line = first - np.searchsorted(text, text[first])
    return np.stack(names, 1).view(np.int64), text[first], line, np.stack([starts[first], stops[first + 1]], 1)


def _places(ids: list, keys: list) -> np.ndarray:
    """Where each text stands in order of id, nulls last, then of text; the same for the same document."""
    names = [(i is None, 0 if i is None else i, k) for i, k in zip(ids, keys, strict=True)]
    order = {name: place for place, name in enumerate(sorted(set(names)))}
    return np.array([order[name] for name in names], np.int64)


def _pairs(schema: pa.Schema):
    """Pairs of lines. Of pairs with equal bytes in a block the first goes on; the others are cuts (``end`` is set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, data, offsets in text_blocks(batch.column("text"), lower=False):
                digests, text, line, span = line_pairs(data, offsets)
                if not len(text):
                    continue
                rows = batch.slice(base, len(offsets) - 1)
                keys = rows.column("text_key").to_numpy()
                place = _places(rows.column("id").to_pylist(), keys.tolist())[text]
                order = np.lexsort((line, place, digests[:, 1], digests[:, 0]))
                new = np.ones(len(order), np.bool_)
                new[1:] = (np.diff(digests[order], axis=0) != 0).any(1)
                kept = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
                same_text = place[order] == place[kept]
                # A pair that overlaps the kept one leaves it whole.
                start = np.where(same_text, np.maximum(line[order], line[kept] + 2), line[order])
                gone = ~new & ~(same_text & (line[order] == line[kept]))
                raw, repeated = data.tobytes(), np.flatnonzero(gone)
                sides = zip(span[order[repeated]].tolist(), span[kept[repeated]].tolist(), strict=True)
                gone[repeated] = [raw[a:z] == raw[b:y] for (a, z), (b, y) in sides]
                cut_text, start, end = text[order][gone], start[gone], line[order][gone] + 2
                # Cuts that touch are one.
                along = np.lexsort((end, start, cut_text))
                cut_text, start, end = cut_text[along], start[along], end[along]
                begins = np.ones(len(start), np.bool_)
                begins[1:] = (cut_text[1:] != cut_text[:-1]) | (start[1:] > end[:-1])
                stops = np.append(begins[1:], True)[: len(begins)]
                cut_text, start, end = cut_text[begins], start[begins], end[stops]
                first = order[new]
                # Cuts need no comparison and go anywhere.
                anywhere = mix64(keys[cut_text].view(np.uint64) + start.astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([digests[first, 0], anywhere])),
                        pa.array(np.concatenate([digests[first, 1], anywhere])),
                        rows.column("id").take(pa.array(np.concatenate([text[first], cut_text]))),
                        pa.array(np.concatenate([keys[text[first]], keys[cut_text]])),
                        pa.array(np.concatenate([line[first], start]).astype(np.int32)),
                        pa.array(np.concatenate([np.zeros(len(first)), end]).astype(np.int32), mask=np.arange(len(first) + len(end)) < len(first)),
                    ],
                    schema=schema,
                )

    return run


def _lines(text: str) -> list[str]:
    """The lines of a text, each with its line feed; nothing follows a last one."""
    lines = text.split("\n")
    return [line + "\n" for line in lines[:-1]] + ([lines[-1]] if lines[-1] else [])


def _block(lines: list[str], start: int, end: int) -> str:
    return "".join(lines[start:end]).removesuffix("\n")


def _contents(schema: pa.Schema):
    """The lines of every chunk that other texts ask for, a few megabytes at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for row in range(batch.num_rows):
                id_key, text_key, text, asks = (batch.column(n)[row].as_py() for n in ("id_key", "text_key", "text", "asks"))
                lines = _lines(text)
                for ask in asks:
                    block = _block(lines, ask["from"], ask["from"] + ask["n"])
                    rows.append((id_key, text_key, ask["from"], ask["n"], block))
                    size += len(block)
                    if size > BLOCK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their cuts. A cut that comes with the earlier document's lines must equal them."""
    for batch in batches:
        texts, before, removed = [], [], []
        for text, cuts in zip(batch.column("text"), batch.column("cuts"), strict=True):
            text, cuts = text.as_py(), cuts.as_py()
            lines = _lines(text or "")
            before.append(len(lines))
            if cuts:
                kept, at = [], 0
                for start, end in sorted(
                    (c["start"], c["end"]) for c in cuts if c["block"] is None or c["block"] == _block(lines, c["from"], c["end"])
                ):
                    kept += lines[at:start]
                    at = max(at, end)
                kept += lines[at:]
                text = "".join(kept)
            removed.append(len(lines) - len(kept) if cuts else 0)
            texts.append(text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(texts, pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
            ["id", "text", "n_lines", "n_removed"],
        )


def _chunks(pairs: DataFrame) -> DataFrame:
    """Maximal runs of pairs that follow an earlier document line by line: ``from`` to ``end`` here, from line ``of_from`` there."""
    earliest = Window.partitionBy("high", "low").orderBy(F.col("id").isNull(), "id", "text_key", "start")
    same_text = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("text_key") == F.col("kept.text_key"))
    repeated = (
        pairs.where("end is null")
        .withColumn("kept", F.first(F.struct("id", "text_key", "start")).over(earliest))
        .where(~(same_text & (F.col("start") == F.col("kept.start"))))
        .select(
            F.xxhash64("id").alias("id_key"), "text_key", "start", same_text.alias("same_text"),
            F.xxhash64("kept.id").alias("of_id"), F.col("kept.text_key").alias("of_text"), (F.col("start") - F.col("kept.start")).alias("shift"),
        )
    )
    along = ["id_key", "text_key", "of_id", "of_text", "shift", "same_text"]
    # Lines that follow each other keep their distance to their rank.
    run = F.col("start") - F.row_number().over(Window.partitionBy(*along).orderBy("start"))
    runs = repeated.withColumn("run", run).groupBy(*along, "run").agg(F.min("start").alias("from"), (F.max("start") + 2).alias("end"))
    of_from = F.col("from") - F.col("shift")
    # A chunk that overlaps the lines it repeats leaves them whole.
    start = F.when(F.col("same_text"), F.greatest("from", of_from + 2)).otherwise(F.col("from"))
    return runs.select("id_key", "text_key", start.alias("start"), "from", "end", "of_id", "of_text", of_from.alias("of_from"), (F.col("end") - F.col("from")).alias("n"))


def remove_repeated_lines(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Take out all neighbouring lines that stand together in an earlier document, or earlier in the same one.

    Lines end with a line feed; a single line that repeats between others stays. Of equal pairs of
    lines the one in the document with the least id comes first (null ids come last), and within a
    document the upper one. Rows that repeat both id and text are one document and stay alike. Null
    texts stay null, and texts of one line whole.

    Returns one row per input row: ``id``, ``text``, ``n_lines`` (before) and ``n_removed`` lines.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    texts = keyed_texts(df, id_col, text_col)
    id_field = T.StructField("id", texts.schema["id"].dataType)
    long, integer = T.LongType(), T.IntegerType()
    fields = [T.StructField("high", long), T.StructField("low", long), id_field, T.StructField("text_key", long)]
    schema = T.StructType([*fields, T.StructField("start", integer), T.StructField("end", integer)])
    pairs = saved(texts.select("id", "text", "text_key").mapInArrow(_pairs(to_arrow_schema(schema)), schema))
    chunks = saved(_chunks(pairs))

    # Each distinct block of an earlier document is read there once, however many documents repeat it.
    keys, block = ["id_key", "text_key"], ["of_id", "of_text", "of_from", "n"]
    asks = chunks.select(*block).distinct().groupBy(F.col("of_id").alias("id_key"), F.col("of_text").alias("text_key"))
    asked = texts.join(asks.agg(F.collect_list(F.struct(F.col("of_from").alias("from"), "n")).alias("asks")), keys).dropDuplicates(keys)
    content = T.StructType([*[T.StructField(n, long) for n in block[:2]], *[T.StructField(n, integer) for n in block[2:]], T.StructField("block", T.StringType())])
    blocks = asked.mapInArrow(_contents(to_arrow_schema(content)), content)

    found = chunks.join(blocks, block).select(*keys, "start", "from", "end", "block")
    within = pairs.where("end is not null").select(
        F.xxhash64("id").alias("id_key"), "text_key", "start", F.col("start").alias("from"), "end", F.lit(None).cast("string").alias("block")
    )
    cuts = found.unionByName(within).groupBy(*keys).agg(F.collect_list(F.struct("start", "from", "end", "block")).alias("cuts"))
    cleaned = T.StructType([id_field, T.StructField("text", T.StringType()), T.StructField("n_lines", long), T.StructField("n_removed", long)])
    return texts.join(cuts, keys, "left").select("id", "text", "cuts").mapInArrow(_without, cleaned)


def documents_without_repeated_lines(spark, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier one holds too."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"), "doc_id", "text").withColumnRenamed("id", "doc_id")
