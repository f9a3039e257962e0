"""N-gram Jaccard join: which texts share nearly all of their word n-grams.

Texts with the same set of n-grams are one node. Min-hash band keys bring nodes together that may
link; within each bucket a signature tree over the exact sets decides every link. A pair at the
threshold shares no bucket with a probability below one in a billion. Full sets travel only for
nodes that share a bucket, first to one bucket each; later passes compare what is still apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.byte_text import RollingHash, mix64, text_blocks, word_bounds
from civicflow.llm.components import connected_components
from civicflow.llm.lineage import saved
from civicflow.llm.rowwise import free_name, keyed_texts, texts_of
from civicflow.llm.signature_tree import similar_components

#: Words are runs of bytes other than the space and the control characters from tab to return.
WORD_BYTES = np.ones(256, np.bool_)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

BAND_ROWS = 3
#: Buckets with more n-grams than this are compared in pieces, so that no task holds a whole group.
PIECE_SHINGLES = 1 << 19


def bands_for(percent: int) -> int:
    """Bands that leave a pair at the threshold apart with a probability below 1e-9."""
    return math.ceil(math.log(1e-9) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield (first row, sorted distinct n-gram hashes of each text) for runs of texts."""
    rolling = RollingHash()
    for first, data, offsets in text_blocks(texts):
        starts, ends, first_word = word_bounds(data, offsets, WORD_BYTES)
        word = rolling.spans(rolling.prefix(data), starts, ends)
        grams = np.zeros(max(0, len(word) - words + 1), np.uint64)
        for j in range(words):
            grams = mix64(grams + word[j : j + len(grams)])
        sets = []
        for a, b in zip(first_word[:-1].tolist(), first_word[1:].tolist(), strict=True):
            if b - a >= words:
                sets.append(np.unique(grams[a : b - words + 1]))
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for w in word[a:b]:
                    short = mix64(short + w)
                sets.append(short)
            else:
                sets.append(np.zeros(0, np.uint64))
        yield first, sets


def _digests(sets: list[np.ndarray]) -> list[bytes | None]:
    """A 128-bit name for each set; null for an empty one."""
    return [
        np.array([s.sum(), mix64(s + np.uint64(len(s))).sum()], np.uint64).tobytes() if len(s) else None for s in sets
    ]


def _band_keys(sets: list[np.ndarray], bands: int) -> pa.Array:
    full = [s for s in sets if len(s)]
    keys = np.zeros((len(full), bands), np.uint64)
    if full:
        tokens = np.concatenate(full)
        cuts = np.concatenate([[0], np.cumsum([len(s) for s in full])[:-1]])
        factors = np.random.default_rng(11).integers(1, 2**63, (bands, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
        for band in range(bands):
            key = np.full(len(full), band, np.uint64)
            for factor in factors[band]:
                key = mix64(key + np.minimum.reduceat(tokens * factor, cuts))
            keys[:, band] = key
    ends = np.concatenate([[0], np.cumsum([bands if len(s) else 0 for s in sets])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))


def _sketch(words: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), words):
                rows = batch.slice(first, len(sets))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        rows.column("id_key"),
                        rows.column("text_key"),
                        pa.array(_digests(sets), pa.binary()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        _band_keys(sets, bands),
                    ],
                    ["id", "id_key", "text_key", "node", "n_shingles", "keys"],
                )

    return run


#: A node and where it is compared first: its fullest bucket, its piece there and how many there are.
_PLACE = ["node", "key", "piece", "pieces"]


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), words):
                placed = batch.slice(first, len(sets)).select(_PLACE)
                yield pa.RecordBatch.from_arrays(
                    placed.columns + [pa.array([s.tobytes() for s in sets], pa.binary())], [*_PLACE, "shingles"]
                )

    return run


def _compare(percent: int):
    """Link the nodes of one bucket or piece; each row gets the least label of its component."""

    def run(table: pa.Table) -> pa.Table:
        labels = np.array(table.column("label").to_pylist(), object)
        sets = [np.frombuffer(b, np.uint64) for b in table.column("shingles").to_pylist()]
        _, codes = np.unique(labels, return_inverse=True)
        root = similar_components(sets, percent, codes)
        least: dict[int, bytes] = {}
        for r, label in zip(root.tolist(), labels, strict=True):
            least[r] = min(label, least.get(r, label))
        joined = [least[r] for r in root.tolist()]
        return pa.table({"node": table.column("node"), "label": table.column("label"), "joined": pa.array(joined, pa.binary())})

    return run


_COMPARED = "node binary, label binary, joined binary"


def _pieces(load: str):
    return F.greatest(F.lit(1), F.ceil(F.col(load) / PIECE_SHINGLES)).cast("int")


def ngram_components(df: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Give every row the component of texts that links of n-gram similarity reach.

    A text's set holds its distinct n-grams of ``words`` words, A-Z lower-cased; a shorter text is
    one n-gram. Two texts link when ``100 * common >= percent * union`` of their sets. Null, empty
    and blank texts have no n-grams and link with nothing.

    Returns one row per input row: ``id``, hashes of id and text (``id_key``, ``text_key``),
    ``n_shingles``, ``node`` (names the set; null without n-grams), ``component`` (least node reachable; null without
    n-grams) and ``component_id`` (least id in the component, nulls left out; the row's own id
    without n-grams). Rows that repeat an id or a text are rows like any other. Other columns of
    ``df`` are neither read nor returned, so their names do not matter.
    """
    texts = keyed_texts(df, id_col, text_col)
    id_type = texts.schema["id"].dataType
    schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("id_key", T.LongType()),
            T.StructField("text_key", T.LongType()),
            T.StructField("node", T.BinaryType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("keys", T.ArrayType(T.LongType())),
        ]
    )
    rows = saved(texts.mapInArrow(_sketch(words, bands_for(percent)), schema))
    nodes = saved(
        rows.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("id").alias("first_id"),
            F.min(F.struct("id_key", "text_key")).alias("source"),
            F.first("n_shingles").alias("n"),
            F.first("keys").alias("keys"),
        )
    )

    # Buckets that hold at least two nodes.
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = saved(keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    members = saved(keyed.join(shared, "key").join(nodes.select("node", "n"), "node"))

    # The sets of nodes in such buckets, each from one of its texts.
    loads = members.groupBy("key").agg(F.sum("n").alias("load"))
    fullest = members.groupBy("node").agg(F.max(F.struct("size", "key", "n")).alias("b")).select("node", "b.key", "b.n")
    fullest = saved(fullest.join(loads, "key"))
    pieces = _pieces("load")
    placed = fullest.select("node", "key", F.pmod(F.xxhash64("node"), pieces).alias("piece"), pieces.alias("pieces"))
    sources = nodes.select("node", "source").join(placed, "node").select(*_PLACE, "source.*")
    sets = saved(
        texts_of(texts, sources, _PLACE).mapInArrow(
            _full_sets(words), "node binary, key long, piece long, pieces int, shingles binary"
        )
    )

    # First every node meets the others of its fullest bucket, in pieces if that is large.
    compare = _compare(percent)
    near = saved(
        sets.select("key", "piece", "node", F.col("node").alias("label"), "shingles")
        .groupBy("key", "piece")
        .applyInArrow(compare, _COMPARED)
    ).select("node", F.col("joined").alias("label"))

    # One node of each component then stands for it, to bring the pieces of a bucket together.
    split = sets.where("pieces > 1")
    heads = fullest.join(near.where("node = label"), "node").where(_pieces("load") > 1)
    head_loads = heads.groupBy("key").agg(F.sum("n").alias("head_load"))
    merged = saved(
        heads.join(head_loads, "key")
        .withColumn("piece", F.pmod(F.xxhash64("node", F.lit(1)), _pieces("head_load")))
        .join(split.select("node", "shingles"), "node")
        .select("key", "piece", "node", "label", "shingles")
        .groupBy("key", "piece")
        .applyInArrow(compare, _COMPARED)
    ).select("label", "joined")
    near = saved(near.join(merged, "label", "left").select("node", F.coalesce("joined", "label").alias("label")))

    # Last, buckets whose members are still apart. Buckets of the same members count once. The
    # largest component of a bucket is cut into pieces and the other members into blocks; each piece
    # meets each block, and the blocks meet in pairs. So no task holds more than two of them.
    labelled = members.select("key", "node", "n").join(near, "node")
    by_label = labelled.groupBy("key", "label").agg(
        F.sum("n").alias("load"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("names")
    )
    apart = (
        by_label.groupBy("key")
        .agg(
            F.max(F.struct("load", "label")).alias("top"),
            F.sum("load").alias("load"),
            F.count("*").alias("labels"),
            F.sum("names").alias("names"),
        )
        .where("labels > 1")
        .groupBy("names")
        .agg(F.min(F.struct("key", "top", "load")).alias("b"))
        .select("b.key", F.col("b.top.label").alias("top"), F.col("b.top.load").alias("top_load"), (F.col("b.load") - F.col("b.top.load")).alias("rest"))
        .select("key", "top", _pieces("top_load").cast("long").alias("pieces"), _pieces("rest").cast("long").alias("blocks"))
    )
    pieces, blocks = F.col("pieces"), F.col("blocks")
    piece, block = F.pmod(F.xxhash64("node"), pieces), F.pmod(F.xxhash64("node", F.lit(2)), blocks)
    upto = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    others = F.filter(upto(blocks), lambda b: b != block)
    spread = F.when(F.col("label") == F.col("top"), F.transform(upto(blocks), lambda b: piece * blocks + b)).otherwise(
        F.concat(
            F.transform(upto(pieces), lambda p: p * blocks + block),
            F.transform(others, lambda b: (pieces + F.least(b, block)) * blocks + F.greatest(b, block)),
        )
    )
    links = (
        labelled.join(apart, "key")
        .select("key", "node", "label", F.explode(spread).alias("piece"))
        .join(sets.select("node", "shingles"), "node")
        .select("key", "piece", "node", "label", "shingles")
        .groupBy("key", "piece")
        .applyInArrow(compare, _COMPARED)
        .where("label != joined")
        .select(F.col("label").alias("u"), F.col("joined").alias("v"))
    )
    merged = connected_components(links)
    near = near.join(merged, near["label"] == merged["node"], "left").select(near["node"], F.coalesce("component", "label").alias("component"))

    named = nodes.select("node", "first_id").join(near, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = saved(named.select("node", "component").join(least, "component"))
    return rows.drop("keys").join(classes, "node", "left").select(
        "id",
        "id_key",
        "text_key",
        "n_shingles",
        "node",
        "component",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def similar_documents(spark, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word n-grams overlap by nine tenths or more."""
    from civicflow.sources.tables import read_table

    return ngram_components(read_table(spark, tables_dir, "documents"), "doc_id", "text", words=3, percent=90).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id"
    )


def drop_similar(df: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each component: that with the least id, nulls last, then any of its texts.

    Rows without n-grams belong to no component and all stay. Of rows that repeat both id and text,
    one stays. All columns stay as they are.
    """
    found = ngram_components(df, id_col, text_col, words, percent)
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "id_key", "text_key", "copies")
    kept = (
        found.where("component is not null")
        .groupBy("component", "id", "id_key", "text_key")
        .agg(F.count("*").alias("copies"))
        .groupBy("component")
        .agg(F.min(first).alias("first"))
        .select("first.id_key", "first.text_key", "first.copies")
    )
    loose = found.where("component is null").groupBy("id_key", "text_key").agg(F.count("*").alias("copies"))
    names = {c: free_name(df, f"kept_{c}") for c in ("id_key", "text_key", "copies")}
    kept = saved(kept.unionByName(loose)).select(*[F.col(c).alias(n) for c, n in names.items()])
    rows = df.join(kept, (F.xxhash64(id_col) == F.col(names["id_key"])) & (F.xxhash64(text_col) == F.col(names["text_key"])))
    single = rows.where(F.col(names["copies"]) == 1)
    several = rows.where(F.col(names["copies"]) > 1).dropDuplicates([names["id_key"], names["text_key"]])
    return single.unionByName(several).select(*df.columns)
