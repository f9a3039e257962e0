"""Language-model scores by logistic context mixing.

Every word is a series of binary choices: does it continue a passage that another text holds too, is it
known, which of 32 classes holds it, and, if it is new, which bits spell it. For each choice, hashed contexts of several lengths count what followed them in the
corpus. Their log-odds are added up with weights that a gate picks by how often the contexts were seen,
and a last table corrects the result by how such predictions turned out. Weights and corrections are
learned online, choice after choice, on words that are left out of their own counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.byte_text import RollingHash, mix64, text_blocks, word_bounds
from civicflow.llm.lineage import row_by_row, stored
from civicflow.sources.tables import read_table

#: Slots of the table that all contexts share, and of the parts it is summed in.
TABLE_BITS, PART_BITS = 20, 16
CLASS_BITS, FINE_BITS = 5, 16
#: After one in so many words, the words that follow are looked up by the last three.
EVERY = FOLLOWED = 32
CONTEXTS = 3
#: Words that one task adds up, on average.
WORDS_AT_ONCE = 1_000_000
#: Words taken at once, so that their choices stay in the processor's cache.
SLICE = 1 << 14
#: Choices learned from at once.
STEP = 8192
RATE = 0.02
#: Words are divided at ASCII white space; this one ends a text.
END = b"\n"

_IN_WORD = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_KINDS, _SEEN, _BUCKETS = 4, 4, 33
_GATES = _KINDS * _SEEN * _SEEN
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ZSTD = pa.Codec("zstd", compression_level=3)


def _encode(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of texts as numbers of their distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 20
        for batch in batches:
            for base, data, offsets in text_blocks(batch.column("text")):
                starts, ends, first = word_bounds(data, offsets, _IN_WORD)
                letters, bounds = data[_IN_WORD[data]], np.concatenate([[0], np.cumsum(ends - starts)])
                words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)]).dictionary_encode()
                distinct = b" ".join([*words.dictionary.to_pylist(), END])
                tokens = np.insert(words.indices.to_numpy().astype(np.int32), first[1:], len(words.dictionary))
                sizes = np.diff(first) + 1
                rows = batch.slice(base, len(sizes))
                learned = ~rows.column("held_out").to_numpy(zero_copy_only=False)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (rows.column("id"), rows.column("held_out"), pa.array(sizes))]
                columns = [[number], [len(words.dictionary) + 1], [int(sizes[learned].sum())], [len(distinct)]]
                # All lowest bytes first, then the next ones: they pack better that way.
                packed = [pa.array([_packed(b)], pa.binary()) for b in (tokens.view(np.uint8).reshape(-1, 4).T, np.frombuffer(distinct, np.uint8))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *packed, *lists], schema=schema)
                number += 1

    return run


def _packed(values: np.ndarray) -> bytes:
    return _ZSTD.compress(values.tobytes(), asbytes=True)


def _unpacked(data: bytes, n: int, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd"), kind)


class Words:
    """The words of one encoded block, by number, and a hash of each."""

    def __init__(self, row: dict, hashes: RollingHash):
        self.sizes, self.held_out = row["sizes"].to_numpy(), row["held_out"].to_numpy(zero_copy_only=False)
        self.number = row["block"].as_py()
        by_byte = _unpacked(row["tokens"].as_py(), 4 * int(self.sizes.sum()), np.uint8).reshape(4, -1)
        self.tokens = np.ascontiguousarray(by_byte.T).view(np.int32).ravel()
        words = pa.decompress(row["words"].as_py(), row["n_letters"].as_py(), "zstd", asbytes=True).split(b" ")
        self.letters = np.frombuffer(b"".join(words), np.uint8)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.lengths)
        self.hashes = hashes.spans(hashes.prefix(self.letters), self.ends - self.lengths, self.ends)
        self.word = self.hashes[self.tokens]
        self.opens = np.cumsum(self.sizes) - self.sizes
        self.learned = np.repeat(~self.held_out, self.sizes)

    def before(self, values: np.ndarray) -> np.ndarray:
        """What stood one place earlier in the same text, or 0."""
        out = np.concatenate([[0], values[:-1]]).astype(values.dtype)
        out[self.opens] = 0
        return out

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places picked by the three words that end there, a name for these, and the text's number."""
        last = self.before(self.word)
        name = mix64((self.word * _ODD + last) * _ODD + self.before(last))
        at = np.flatnonzero(name % np.uint64(EVERY) == 0)
        return at, name[at], (self.number << 20) + np.searchsorted(self.opens, at, "right") - 1

    def followers(self, at: np.ndarray) -> np.ndarray:
        """Classes of the words after each place, 0 beyond its text."""
        fine = np.append(self.word >> np.uint64(64 - FINE_BITS), np.zeros(FOLLOWED, np.uint64)).astype(np.uint16)
        where = at[:, None] + np.arange(1, FOLLOWED + 1)
        stop = (self.opens + self.sizes)[np.searchsorted(self.opens, at, "right") - 1]
        return np.where(where < stop[:, None], fine[where], 0).astype(np.uint16)


class Block(Words):
    """The texts of one block with what the corpus knows of them, and the choices their words are made of."""

    def __init__(self, row: dict, hashes: RollingHash):
        super().__init__(row, hashes)
        self.ids = row["ids"]
        self.classes = (self.hashes >> np.uint64(64 - FINE_BITS)).astype(np.int64)
        answers = sorted(row["answers"].to_pylist(), key=lambda a: a["bucket"])
        self.counts, self.spelled = np.empty((2, len(self.hashes)), np.int64)
        order = np.argsort(self.hashes)
        for of_word, name in ((self.counts, "totals"), (self.spelled, "spelled")):
            of_word[order] = np.concatenate([_unpacked(a[name], a["n_words"]) for a in answers])
        self.expected = np.zeros(len(self.tokens) + FOLLOWED, np.int64)
        found = np.concatenate([_unpacked(a["passages"], a["n_passages"], PASSAGE) for a in answers])
        if len(found):
            at, name, text = self.anchors()
            for side in ("right", "left"):
                mine = np.searchsorted(found["name"], name, side) - (side == "right")
                mine = np.clip(mine, 0, len(found) - 1)
                # A text does not continue itself, and of two others the first counts.
                good = np.flatnonzero((found["name"][mine] == name) & (found["source"]["text"][mine] != text))
                follows = found["source"]["follows"][mine[good]]
                where = at[good][:, None] + np.arange(1, FOLLOWED + 1)
                self.expected[where[follows > 0]] = follows[follows > 0]
        self.expected = self.expected[: len(self.tokens)]
        self.fulfilled = (self.expected > 0) & (self.classes[self.tokens] == self.expected) & (self.counts[self.tokens] > 0)
        place = np.arange(len(self.tokens))
        missed = np.maximum.accumulate(np.where(self.fulfilled, -1, place))
        self.run = np.minimum(np.concatenate([[0], (place - missed)[:-1]]), 15)
        self.last = self.before(self.word)
        self.earlier = self.before(self.last)

    def choices(self, tokens: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (kind, places in ``tokens``, slot of every context, bit) for the words at ``tokens``."""
        every = np.arange(len(tokens))
        expected, run = self.expected[tokens], self.run[tokens].astype(np.uint64)
        hit = self.fulfilled[tokens] & known
        asked = every[expected > 0]
        if len(asked):
            of_match = [mix64(run[asked] + np.uint64(1 << 50)), mix64(expected[asked].astype(np.uint64) + np.uint64(1 << 51))]
            yield 3, asked, _slots([*of_match, mix64(of_match[0] + of_match[1])], np.uint64(0)), hit[asked]
        tokens, known, every = tokens[~hit], known[~hit], every[~hit]
        last, earlier = self.last[tokens], self.earlier[tokens]
        contexts = [np.zeros(len(tokens), np.uint64), mix64(last + np.uint64(1)), mix64(last * _ODD + earlier + np.uint64(2))]
        yield 0, every, _slots(contexts, np.uint64(0)), known
        inside = every[known]
        contexts = [c[known] for c in contexts]
        classes = self.classes[self.tokens[tokens[known]]] >> (FINE_BITS - CLASS_BITS)
        for i in range(CLASS_BITS):
            node = (classes | (1 << CLASS_BITS)) >> (CLASS_BITS - i)
            yield 1, inside, _slots(contexts, node.astype(np.uint64)), (classes >> (CLASS_BITS - 1 - i) & 1).astype(np.bool_)
        new = every[~known]
        if len(new):
            yield from self.spelling(new, self.tokens[tokens[~known]])

    def spelling(self, places: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """The bits of the letters of ``words`` and of the space that ends each."""
        sizes = self.lengths[words] + 1
        owner = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        padded = np.append(self.letters, np.uint8(0))

        def letter(back: int) -> np.ndarray:
            where = (self.ends - self.lengths)[words][owner] + at - back
            return np.where(at >= back, padded[np.minimum(where, len(padded) - 1)], 0).astype(np.uint64)

        past, orders = np.zeros(len(owner), np.uint64), []
        for back in range(1, 6):
            past = (past << np.uint64(8)) + letter(back)
            if back in (2, 3, 5):
                orders.append(mix64(past + np.uint64(back << 48)))
        now = np.where(at == sizes[owner] - 1, 32, letter(0)).astype(np.int64)
        for i in range(8):
            node = (now | 256) >> (8 - i)
            yield 2, places[owner], _slots(orders, node.astype(np.uint64)), (now >> (7 - i) & 1).astype(np.bool_)


def _slices(values: np.ndarray) -> Iterator[np.ndarray]:
    return (values[i : i + SLICE] for i in range(0, len(values), SLICE))


def _slots(contexts: list[np.ndarray], node: np.ndarray) -> np.ndarray:
    """Where the table counts a choice (``node``) after each of the contexts."""
    node = np.atleast_1d(node)
    spread = [(c ^ (node + np.uint64(i << 10)) * _ODD) * np.uint64(0xC4CEB9FE1A85EC53) for i, c in enumerate(contexts)]
    return np.stack([(h >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for h in spread])


SOURCE = np.dtype([("text", np.int64), ("follows", np.uint16, FOLLOWED)])
PASSAGE = np.dtype([("name", np.uint64), ("source", SOURCE)])
_ASKED = "bucket int, block long, words binary, counts binary, names binary, sources binary"
_ANSWERED = "bucket int, block long, n_words long, totals binary, spelled binary, n_passages long, passages binary, n_distinct long"


def _ask(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What each block says and asks about its words and passages, in ranges of their hashes."""
    borders = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches, Words):
            order = np.argsort(block.hashes)
            words, counts = block.hashes[order], np.bincount(block.tokens[block.learned], minlength=len(order))[order]
            at, names, texts = block.anchors()
            texts = np.where(block.learned[at], texts, -1)
            # Of one passage, its first and last text to learn from and one that is held out speak for the block.
            order = np.lexsort((texts, names))
            names, texts, at = names[order], texts[order], at[order]
            new = np.ones(len(at) + 1, np.bool_)
            new[1:-1] = (names[1:] != names[:-1]) | ((texts[:-1] < 0) & (texts[1:] >= 0))
            kept = new[:-1] | (new[1:] & (texts >= 0))
            names, sources = names[kept], np.zeros(kept.sum(), SOURCE)
            sources["text"], sources["follows"] = texts[kept], np.where(texts[kept, None] < 0, 0, block.followers(at[kept]))
            pieces = [np.split(v, np.searchsorted(by, borders)) for v, by in ((words, words), (counts, words), (names, names), (sources, names))]
            pieces[1::2] = [[_packed(v) for v in p] for p in pieces[1::2]]
            columns = [pa.array([bytes(v) for v in p], pa.binary()) for p in pieces]
            where = [pa.array(np.arange(buckets, dtype=np.int32)), pa.array(np.full(buckets, block.number))]
            yield pa.RecordBatch.from_arrays([*where, *columns], ["bucket", "block", "words", "counts", "names", "sources"])

    return run


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Total counts of the words, and the first and last text with each passage, for every block that asked."""
    batches = list(batches)
    if not batches:
        return
    rows = pa.Table.from_batches(batches)

    def column(name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
        values = rows[name].to_pylist()
        return np.frombuffer(b"".join(values), kind), np.cumsum([len(v) for v in values])[:-1] // np.dtype(kind).itemsize

    words, ends = column("words", np.uint64)
    sizes = np.diff(ends, prepend=0, append=len(words))
    counts = np.concatenate([_unpacked(c, n) for c, n in zip(rows["counts"].to_pylist(), sizes.tolist(), strict=True)])
    distinct, word = np.unique(words, return_inverse=True)
    totals = np.bincount(word, counts, len(distinct)).astype(np.int64)
    # New words are spelled like known ones, each as often as blocks hold it; the first of these blocks counts for all.
    holds = np.flatnonzero(counts)
    _, first = np.unique(word[holds], return_index=True)
    spelled = np.zeros(len(words), np.int64)
    spelled[holds[first]] = np.bincount(word[holds], minlength=len(distinct))[word[holds[first]]]
    spelled[totals[word] < 2] = 0
    n_distinct = np.zeros(len(rows), np.int64)
    n_distinct[0] = (totals > 0).sum()

    names, name_ends = column("names", np.uint64)
    n_names = np.diff(name_ends, prepend=0, append=len(names)).tolist()
    sources = np.concatenate([_unpacked(s, n, SOURCE) for s, n in zip(rows["sources"].to_pylist(), n_names, strict=True)])
    order = np.lexsort((sources["text"], names))
    order = order[sources["text"][order] >= 0]
    known, first = np.unique(names[order], return_index=True)
    last = order[np.append(first[1:], len(order)) - 1] if len(order) else order
    first = order[first]
    answers = []
    for asked, texts in zip(np.split(names, name_ends), np.split(sources["text"], name_ends), strict=True):
        place = np.searchsorted(known, asked)
        place[place == len(known)] = 0
        found = known[place] == asked if len(known) else np.zeros(len(asked), np.bool_)
        place, texts = place[found], texts[found]
        source = sources[np.where(sources["text"][first[place]] == texts, last[place], first[place])]
        passages = np.zeros(len(source), PASSAGE)
        passages["name"], passages["source"] = asked[found], source
        answers.append(passages[source["text"] != texts])
    packed = [pa.array([_packed(v) for v in np.split(of_word, ends)], pa.binary()) for of_word in (totals[word], spelled)]
    columns = [pa.array(sizes), *packed, pa.array(list(map(len, answers))), pa.array(list(map(_packed, answers)), pa.binary()), pa.array(n_distinct)]
    table = pa.table([rows["bucket"], rows["block"], *columns], names=["bucket", "block", "n_words", "totals", "spelled", "n_passages", "passages", "n_distinct"])
    yield from table.combine_chunks().to_batches()


def _rows(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[Words]:
    """The encoded blocks one by one; none is held here while the next is made."""
    hashes = RollingHash()
    for batch in batches:
        for i in range(len(batch)):
            yield kind({n: c[i].values if pa.types.is_list(c.type) else c[i] for n, c in zip(batch.schema.names, batch.columns, strict=True)}, hashes)


_SUMS = ["part", "sums", "n"]


def _parts(name: str, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(values), 1 << PART_BITS):
        part = values[i : i + (1 << PART_BITS)]
        yield pa.RecordBatch.from_arrays([pa.array([f"{name} {i >> PART_BITS:06d}"]), pa.array([_packed(part)], pa.binary()), pa.array([len(part)])], _SUMS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What followed every context in the texts to learn from."""
    table, classes = np.zeros(2 << TABLE_BITS), np.zeros(1 << FINE_BITS)

    def count(block: Block) -> None:
        tokens = np.flatnonzero(block.learned)
        words = block.tokens[tokens]
        classes[:] += np.bincount(block.classes[words], minlength=len(classes))
        # A word that stands nowhere else is new where it stands.
        chosen = (block.choices(t, block.counts[block.tokens[t]] > 1) for t in _slices(tokens))
        for _, _, slots, bit in chain.from_iterable(chosen):
            np.add.at(table, (2 * slots + bit).ravel(), 1.0)
        spelled = (block.spelling(known, known) for known in _slices(np.flatnonzero(block.spelled)))
        for _, known, slots, bit in chain.from_iterable(spelled):
            np.add.at(table, (2 * slots + bit).ravel(), np.tile(block.spelled[known].astype(np.float64), CONTEXTS))

    # A function's names go when it returns, so that only one block is in memory at a time.
    for _ in map(count, _rows(batches, Block)):
        pass
    yield from _parts("classes", classes)
    yield from _parts("table", table)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        for part, sums, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held[part] = held.get(part, 0) + _unpacked(sums, n, np.float64)
    for part, sums in held.items():
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([_packed(sums)], pa.binary()), pa.array([len(sums)])], _SUMS)


def _gathered(blocks: DataFrame, run: Callable) -> dict[str, np.ndarray]:
    """Sums of the arrays that ``run`` makes in every task; their size is fixed, whatever the corpus."""
    schema = "part string, sums binary, n long"
    some = blocks.mapInArrow(run, schema).repartition("part", F.spark_partition_id() % 32).mapInArrow(_add_up, schema)
    found: dict[str, list] = {}
    for row in sorted(some.repartition("part").mapInArrow(_add_up, schema).collect()):
        found.setdefault(row["part"].split()[0], []).append(_unpacked(row["sums"], row["n"], np.float64))
    return {name: np.concatenate(parts) for name, parts in found.items()}


class MixingModel:
    """Counts by context, weights by gate, and how predictions turned out."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.table = counts.get("table", np.zeros(2 << TABLE_BITS)).astype(np.float32).reshape(-1, 2)
        self.fine = counts.get("classes", np.zeros(1 << FINE_BITS))
        self.classes = self.fine.reshape(1 << CLASS_BITS, -1).sum(1)
        self.weights = np.full((_GATES, CONTEXTS), 0.4, np.float32)
        self.corrections = np.zeros((_GATES * _BUCKETS,), np.float32)

    def inputs(self, kind: int, slots: np.ndarray, left_out: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of a one by each context, and the gate. ``left_out`` bits don't count themselves."""
        zeros, ones = np.moveaxis(np.take(self.table, slots, 0), -1, 0)
        if left_out is not None:
            zeros, ones = zeros - ~left_out, ones - left_out
        seen = np.minimum(np.log2(1 + zeros[1:] + ones[1:]) / 3, _SEEN - 1).astype(np.int64)
        return np.log((ones + 0.3) / (zeros + 0.3)), (kind * _SEEN + seen[0]) * _SEEN + seen[1]

    def mixed(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(sum(self.weights[gate, i] * x[i] for i in range(CONTEXTS)), -12, 12)

    def bucket(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return gate * _BUCKETS + np.rint((odds + 12) * ((_BUCKETS - 1) / 24)).astype(np.int64)

    def learn(self, kind: int, slots: np.ndarray, bit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Move the weights after every step; yield its buckets, bits and gates."""
        for i in range(0, len(bit), STEP):
            now = bit[i : i + STEP]
            x, gate = self.inputs(kind, slots[:, i : i + STEP], now)
            odds = self.mixed(x, gate)
            missed = now - 1 / (1 + np.exp(-odds))
            seen = np.bincount(gate, minlength=_GATES)
            for c in range(CONTEXTS):
                self.weights[:, c] += RATE * np.bincount(gate, missed * x[c], _GATES) / np.sqrt(np.maximum(seen, 1))
            yield self.bucket(odds, gate), now, seen

    def within_class(self, block: Block) -> np.ndarray:
        """Bits that tell a known word from the others of its class."""
        fine = block.classes[block.tokens]
        others = np.where(block.fulfilled, self.fine[fine], self.classes[fine >> (FINE_BITS - CLASS_BITS)])
        return np.log2(np.maximum(others, 1) / np.maximum(block.counts[block.tokens], 1))

    def bits(self, kind: int, slots: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """The length of every choice in bits."""
        x, gate = self.inputs(kind, slots)
        odds = self.mixed(x, gate)
        odds += self.corrections[self.bucket(odds, gate)]
        return np.logaddexp(0, np.where(bit, -odds, odds)) / np.log(2)


def fit_mixing(blocks: DataFrame) -> MixingModel:
    """Learn counts, weights and corrections from all encoded texts that aren't held out."""
    shared = blocks.sparkSession.sparkContext.broadcast
    model = MixingModel(_gathered(blocks, _count))
    start = shared(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = start.value
        mine.weights = np.full_like(mine.weights, 0.4)
        sums, turned = np.zeros((_GATES, CONTEXTS + 1)), np.zeros((3, _GATES * _BUCKETS))

        def weigh(block: Block) -> None:
            chosen = (block.choices(t, block.counts[block.tokens[t]] > 1) for t in _slices(np.flatnonzero(block.learned)))
            for kind, _, slots, bit in chain.from_iterable(chosen):
                for bucket, now, seen in mine.learn(kind, slots, bit):
                    sums[:] += np.column_stack([mine.weights, np.ones(_GATES)]) * seen[:, None]
                    turned[0] += np.bincount(bucket, minlength=turned.shape[1])
                    turned[1] += np.bincount(bucket, now, turned.shape[1])

        for _ in map(weigh, _rows(batches, Block)):
            pass
        yield from _parts("weights", sums.ravel())
        yield from _parts("seen", turned[0])
        yield from _parts("ones", turned[1])

    learned = _gathered(blocks, learn)
    if learned:
        sums = learned["weights"].reshape(_GATES, CONTEXTS + 1)
        used = sums[:, -1] > 0
        model.weights[used] = (sums[used, :-1] / sums[used, -1:]).astype(np.float32)
        middle = np.tile(np.linspace(-12, 12, _BUCKETS), _GATES)
        expected = 1 / (1 + np.exp(-middle))
        share = (learned["ones"] + 50 * expected) / (learned["seen"] + 50)
        model.corrections = (np.log(share / (1 - share)) - middle).astype(np.float32)
    return model


def score_texts(df: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """Log10 probability of every text, learned from those that aren't ``held_out``.

    A-Z count as a-z. Texts are their words and an end; null texts count as empty, and a null
    ``held_out`` as false. Repeated rows are learned from and scored one by one. With nothing to learn
    from, every word is new. Returns ``id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that stand in
    the texts learned from), ``train_tokens``, ``base_score`` (by word counts alone), ``score`` and
    ``bits_per_byte``, with one byte between words.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    id_type = texts.schema["id"].dataType
    longs = [T.StructField(name, T.LongType()) for name in ("block", "n_words", "n_learned", "n_letters")]
    packed = [T.StructField(name, T.BinaryType()) for name in ("tokens", "words")]
    lists = [T.StructField(name, T.ArrayType(kind)) for name, kind in (("ids", id_type), ("held_out", T.BooleanType()), ("sizes", T.LongType()))]
    fields = T.StructType([*longs, *packed, *lists])
    # A row holds a block of texts from here on, which takes megabytes.
    large_rows = row_by_row(df.sparkSession)
    encoded = stored(texts.mapInArrow(_encode(to_arrow_schema(fields)), fields), large_rows)
    n_words, n = encoded.agg(F.coalesce(F.sum("n_words"), F.lit(0)), F.coalesce(F.sum("n_learned"), F.lit(0))).first()

    # A block speaks once of each word, so no word or passage has more entries than there are blocks.
    buckets = 1 + n_words // WORDS_AT_ONCE
    answers = encoded.mapInArrow(_ask(buckets), _ASKED).repartition(buckets, "bucket").mapInArrow(_answer, _ANSWERED)
    of_block = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "n_words", "totals", "spelled", "n_passages", "passages")).alias("answers"), F.sum("n_distinct").alias("n_distinct"))
    blocks = stored(encoded.join(of_block, "block"))
    distinct = blocks.agg(F.coalesce(F.sum("n_distinct"), F.lit(0))).first()[0]
    model = df.sparkSession.sparkContext.broadcast(fit_mixing(blocks))

    result = T.StructType(
        [T.StructField("id", id_type), T.StructField("held_out", T.BooleanType()), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
         T.StructField("train_tokens", T.LongType()), T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType()), T.StructField("bits_per_byte", T.DoubleType())]
    )
    schema = to_arrow_schema(result)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def scored(block: Block) -> pa.RecordBatch:
            count = block.counts[block.tokens]
            known = count > 0
            bits = np.where(known, model.value.within_class(block), 0.0)
            for tokens in _slices(np.arange(len(count))):
                for kind, places, slots, bit in block.choices(tokens, known[tokens]):
                    bits[tokens] += np.bincount(places, model.value.bits(kind, slots, bit), len(tokens))
            starts = np.cumsum(block.sizes) - block.sizes
            base, total, n_bytes = (np.add.reduceat(v, starts) for v in (np.log10((count + 1) / (n + distinct + 1)), bits, block.lengths[block.tokens] + 1))
            columns = [block.sizes, np.add.reduceat(known.astype(np.int64), starts), np.full(len(starts), n), base, -total * np.log10(2), total / n_bytes]
            return pa.RecordBatch.from_arrays([block.ids, pa.array(block.held_out), *map(pa.array, columns)], schema=schema)

        return map(scored, _rows(batches, Block))

    return stored(blocks.mapInArrow(score, result), df.sparkSession)


def scored_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's probability; one id in seven, by its checksum, is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return score_texts(read_table(spark, tables_dir, "documents"), "doc_id", "text", held_out).withColumnRenamed("id", "doc_id")
