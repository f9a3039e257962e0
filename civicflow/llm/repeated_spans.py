"""Remove passages that stand anywhere else in a corpus, byte for byte.

Every window of ``length`` bytes has an anchor: the substring of ``ANCHOR`` bytes with the least
hash in it. Equal windows have equal anchors at the same place, so only windows whose anchor
repeats can repeat. Around such anchors, the bytes to the right and to the left are sorted as
suffixes; two windows are the same if both sides agree far enough, which the common prefixes of
neighbours in the sorted order tell. Around an anchor that stands in very many places, every window
gets a 128-bit hash instead, and equal hashes tell: those spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.byte_text import RollingHash, mix64, text_blocks
from civicflow.llm.lineage import saved
from civicflow.llm.rowwise import keyed_texts, texts_of, with_results
from civicflow.llm.suffix_sort import blind_trie_sort, shallow_groups
from civicflow.sources.tables import read_table

ANCHOR = 64
#: Contexts sorted at a time within a task. Windows around anchors with more places are hashed.
CONTEXTS_AT_ONCE = 50_000
#: Windows hashed at a time, unless one context has more.
WINDOWS_AT_ONCE = 1 << 19


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int, rolling: RollingHash):
    """Runs of window starts with the same anchor: (first start, last start, anchor, anchor's hash, text)."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.view(np.uint64), none
    grams = np.arange(len(data) - ANCHOR + 1)
    hashes = rolling.spans(rolling.prefix(data), grams, grams + ANCHOR)
    # Least upper half of the hash, then the leftmost: the lower half holds the position.
    keyed = (hashes & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    wide = length - ANCHOR + 1
    blocks = np.full(-(-len(keyed) // wide) * wide, np.uint64(2**64 - 1))
    blocks[: len(keyed)] = keyed
    blocks = blocks.reshape(-1, wide)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    anchors = (np.minimum(behind[:windows], ahead[wide - 1 : wide - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Windows that cross into the next text don't count.
    inside = np.zeros(windows + 1, np.int8)
    sizes = np.diff(offsets)
    full = sizes >= length
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, offsets[1:][full] - length + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    new = np.ones(windows, np.bool_)
    new[1:] = (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    new[offsets[:-1][full]] = True
    first = np.flatnonzero(new & inside)
    after = np.append(new[1:] | ~inside[1:], True)
    last = np.flatnonzero(after & inside)
    at = anchors[first]
    return first, last, at, hashes[at], np.searchsorted(offsets, first, "right") - 1


def _anchor_keys(length: int):
    def run(texts: pa.Array) -> list[pa.Array]:
        rolling, keys, sizes, digests, counts = RollingHash(), [], [], [], []
        for _, data, offsets in text_blocks(texts, lower=False):
            _, _, _, hashes, text = anchor_runs(data, offsets, length, rolling)
            keys.append(hashes.view(np.int64))
            counts.append(np.bincount(text, minlength=len(offsets) - 1))
            sizes.append(np.diff(offsets))
            digests += [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(join(counts))]).astype(np.int32)
        return [
            pa.array(join(sizes), pa.int64()),
            pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(join(keys), pa.int64())),
        ]

    return run


def _contexts(length: int):
    """Bytes around repeated anchors; the same bytes at several places of a batch go out once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash()
        for batch in batches:
            rows, wanted = batch.column("row").to_numpy(), batch.column("runs")
            for base, data, offsets in text_blocks(batch.column("text"), lower=False):
                first, last, anchor, hashes, text = anchor_runs(data, offsets, length, rolling)
                start = np.searchsorted(text, np.arange(len(offsets) - 1))
                mine = wanted.slice(base, len(offsets) - 1)
                picked = mine.flatten().to_numpy() + np.repeat(start, mine.value_lengths().to_numpy())
                raw, found = data.tobytes(), {}
                for i in picked.tolist():
                    a, z = int(first[i]), int(last[i])
                    key = (int(hashes[i]), int(anchor[i]) - a, raw[a : z + length])
                    found.setdefault(key, []).append((int(rows[base + text[i]]), a - int(offsets[text[i]])))
                if found:
                    places = list(found.values())
                    ends = np.concatenate([[0], np.cumsum([len(p) for p in places])]).astype(np.int32)
                    flat = np.array([x for p in places for x in p], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.array([k for k, _, _ in found], np.uint64).view(np.int64)),
                            pa.array([left for _, left, _ in found], pa.int32()),
                            pa.array([bytes_ for _, _, bytes_ in found], pa.binary()),
                            pa.ListArray.from_arrays(pa.array(ends), pa.array(flat[:, 0])),
                            pa.ListArray.from_arrays(pa.array(ends), pa.array(flat[:, 1])),
                        ],
                        ["key", "left", "context", "rows", "starts"],
                    )

    return run


def repeated_windows(lefts: np.ndarray, contexts: list[bytes], many: np.ndarray, length: int) -> np.ndarray:
    """For each context, which of its windows stand in another one too: column i is the i-th window.

    ``lefts`` has the bytes before each anchor; ``many`` marks contexts that stand at several places.
    """
    n = len(contexts)
    right_at, right_common = np.zeros(n, np.int64), np.zeros(n, np.int64)
    left_at, left_common = np.zeros(n, np.int64), np.zeros(n, np.int64)
    rights = [c[left:] for c, left in zip(contexts, lefts.tolist(), strict=True)]
    done = 0
    for group in shallow_groups(rights):
        rows = group.tolist()
        for at, common, strings in (
            (right_at, right_common, [rights[i] for i in rows]),
            (left_at, left_common, [contexts[i][: lefts[i]][::-1] for i in rows]),
        ):
            order, shared = blind_trie_sort(strings)
            at[done : done + len(rows)] = group[order]
            # The first of a group agrees with nothing before it.
            common[done : done + len(rows)] = [-1, *shared[1:]]
        done += len(rows)
    sizes = np.fromiter(map(len, contexts), np.int64, n)
    windows = sizes - length + 1
    out = np.zeros((n, int(windows.max(initial=1))), np.bool_)
    right_class, left_class = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for before in range(int(lefts.max(initial=0)) + 1):
        # Windows that begin this many bytes before their anchor.
        at = lefts - before
        here = np.flatnonzero((at >= 0) & (at < windows))
        if not len(here):
            continue
        right_class[right_at] = np.cumsum(right_common < length - before)
        left_class[left_at] = np.cumsum(left_common < before)
        both = right_class[here] * np.int64(n + 1) + left_class[here]
        order = np.argsort(both, kind="stable")
        same = np.diff(both[order]) == 0
        twin = np.zeros(len(here), np.bool_)
        twin[order[1:][same]] = True
        twin[order[:-1][same]] = True
        out[here, at[here]] = twin | many[here]
    return out


def _spans(length: int):
    """Byte spans that repeated windows cover, for every place of every context."""

    def found(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        places = table.column("rows").combine_chunks()
        counts = places.value_lengths().to_numpy()
        twins = repeated_windows(
            table.column("left").to_numpy().astype(np.int64), table.column("context").to_pylist(), counts > 1, length
        )
        edges = np.diff(twins.astype(np.int8), axis=1, prepend=0, append=0)
        context, begin = np.nonzero(edges == 1)
        _, end = np.nonzero(edges == -1)
        rows, starts = places.flatten().to_numpy(), table.column("starts").combine_chunks().flatten().to_numpy()
        first = np.concatenate([[0], np.cumsum(counts)])[:-1]
        repeat = counts[context]
        place = np.repeat(first[context] - np.concatenate([[0], np.cumsum(repeat)])[:-1], repeat) + np.arange(repeat.sum())
        return pa.RecordBatch.from_arrays(
            [
                pa.array(rows[place]),
                pa.array(starts[place] + np.repeat(begin, repeat)),
                pa.array(starts[place] + np.repeat(end, repeat) + length - 1),
            ],
            ["row", "start", "end"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted by key; a block ends between two keys.
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            if size >= CONTEXTS_AT_ONCE and (new := np.flatnonzero(keys != held[-1].column("key")[-1].as_py())).size:
                yield found(pa.Table.from_batches([*held, batch.slice(0, new[0])]))
                batch, held, size = batch.slice(new[0]), [], 0
            held.append(batch)
            size += batch.num_rows
        if held:
            yield found(pa.Table.from_batches(held))

    return run


def _window_hashes(length: int):
    """Windows of contexts by hash. Those found twice at once are spans already (``end`` is set).

    Each hash goes on once from a block, so that no task gets all places of a common window.
    """

    def found(contexts: list[bytes], rows: list[list[int]], starts: list[list[int]], one: RollingHash, two: RollingHash):
        data = np.frombuffer(b"".join(contexts), np.uint8)
        sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
        windows = sizes - length + 1
        context = np.repeat(np.arange(len(contexts)), windows)
        at = np.arange(len(context)) - np.repeat(np.cumsum(windows) - windows, windows)
        begin = at + (np.cumsum(sizes) - sizes)[context]
        high, low = (h.spans(h.prefix(data), begin, begin + length) for h in (one, two))
        order = np.lexsort((low, high))
        new = np.ones(len(order), np.bool_)
        new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
        group = np.cumsum(new) - 1
        places = np.fromiter(map(len, rows), np.int64, len(rows))
        several = np.bincount(group, places[context[order]]) > 1
        twice = np.zeros(len(order), np.bool_)
        twice[order] = several[group]
        first = order[new]
        # One place stands for each hash.
        out = [
            high[first].view(np.int64),
            low[first].view(np.int64),
            np.array([r[0] for r in rows], np.int64)[context[first]],
            np.array([s[0] for s in starts], np.int64)[context[first]] + at[first],
            np.full(len(first), -1),
        ]
        # Runs of repeated windows, for every place of their context.
        opens = twice.copy()
        opens[1:] &= ~twice[:-1] | (context[1:] != context[:-1])
        shuts = twice.copy()
        shuts[:-1] &= ~twice[1:] | (context[1:] != context[:-1])
        spans = [
            (row, start + a, start + z + length)
            for c, a, z in zip(context[opens].tolist(), at[opens].tolist(), at[shuts].tolist(), strict=True)
            for row, start in zip(rows[c], starts[c], strict=True)
        ]
        done = np.array(spans, np.int64).reshape(-1, 3)
        anywhere = mix64(done[:, 0].view(np.uint64) + done[:, 1].astype(np.uint64)).view(np.int64)
        columns = [np.concatenate(c) for c in zip(out, [anywhere, anywhere, *done.T], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["high", "low", "row", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = RollingHash(), RollingHash(23)
        for batch in batches:
            sizes = pc.binary_length(batch.column("context")).to_numpy()
            cuts = np.cumsum(sizes - length + 1) // WINDOWS_AT_ONCE
            for part in np.split(np.arange(len(cuts)), np.flatnonzero(np.diff(cuts)) + 1):
                if len(part):
                    some = batch.slice(part[0], len(part))
                    yield found(*(some.column(c).to_pylist() for c in ("context", "rows", "starts")), one, two)

    return run


def _common_spans(contexts: DataFrame, length: int) -> DataFrame:
    """The spans of ``_spans``, for contexts of anchors that stand in too many places to sort."""
    hashed = contexts.mapInArrow(_window_hashes(length), "high long, low long, row long, start long, end long")
    same = Window.partitionBy("high", "low", F.col("end") < 0).orderBy("row", "start")
    # Another block has the window too if a neighbour in this order has its hash.
    twin = F.lag("row").over(same).isNotNull() | F.lead("row").over(same).isNotNull()
    end = F.when(F.col("end") < 0, F.col("start") + length).otherwise(F.col("end"))
    return hashed.withColumn("twin", twin).where("twin or end >= 0").select("row", "start", end.alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist(), strict=True):
            raw, out, end = text.as_py() or b"", [], 0
            removed = runs = 0
            for span in spans:
                a, b = max(span["start"], end), span["end"]
                if span["start"] > end or not runs:
                    out.append(raw[end : span["start"]])
                    runs += 1
                removed += max(0, b - a)
                end = max(end, b)
            kept.append(b"".join([*out, raw[end:]]))
            counts.append((removed, runs))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row"),
                pa.array([r for r, _ in counts], pa.int64()),
                pa.array([n for _, n in counts], pa.int64()),
                pa.array(kept, pa.binary()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            ],
            ["row", "n_removed", "n_spans", "kept", "kept_sha256"],
        )


_CUT = "row long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def remove_repeats(df: DataFrame, id_col: str, text_col: str, length: int = 400) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts elsewhere.

    Texts count as UTF-8 bytes, null as empty. Strings never cross texts; one that starts twice in
    the same text, overlaps included, is repeated. All is judged on the texts as given, and no copy stays. Texts
    shorter than ``length`` stay whole. Rows may repeat ids and texts: each is a text of its own.

    Returns one row per input row: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept`` (the bytes left, which may split a character; null where nothing was cut) and
    ``kept_sha256``.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    texts = keyed_texts(df, id_col, text_col)
    fields = [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("whole_sha256", T.StringType()),
        T.StructField("keys", T.ArrayType(T.LongType())),
    ]
    rows, _ = with_results(texts, "text", fields, _anchor_keys(length), keep_text=False)
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()))
    anchors = rows.select("row", F.posexplode("keys").alias("run", "key"))
    # Saved, so that the join below may split a key that many rows have.
    repeated = saved(anchors.groupBy("key").count().where("count > 1"))
    runs = anchors.join(repeated, "key", "left_semi").groupBy("row").agg(F.array_sort(F.collect_list("run")).alias("runs"))

    wanted = rows.select("row", "id_key", "text_key").join(runs, "row")
    found = saved(texts_of(texts, wanted, ["row", "runs"]))
    contexts = found.mapInArrow(_contexts(length), "key long, left int, context binary, rows array<long>, starts array<long>")
    common = repeated.where(F.col("count") > CONTEXTS_AT_ONCE).select("key")
    several = not common.isEmpty()
    spans = (
        (contexts.join(F.broadcast(common), "key", "left_anti") if several else contexts)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_spans(length), "row long, start long, end long")
    )
    if several:
        spans = spans.unionByName(_common_spans(contexts.join(F.broadcast(common), "key", "left_semi"), length))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    cut = found.select("row", "text").join(spans, "row").mapInArrow(_cut, _CUT)
    return rows.select("id", "row", "n_bytes", "whole_sha256").join(cut, "row", "left").select(
        "id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        "kept",
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
    )


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that stand elsewhere too."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")
