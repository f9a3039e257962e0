"""Benchmark decontamination: find passages of test items in documents.

The runs of words that count as a leak go into one Aho-Corasick automaton. Each text is scanned
once in normalised form; hits are mapped back to byte offsets in the original text.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.byte_text import LOWER_ASCII, word_bounds
from civicflow.llm.lineage import saved
from civicflow.llm.rowwise import free_name, with_results
from civicflow.sources.tables import read_table

#: Words are runs of digits, letters a-z and all bytes of non-ASCII characters.
WORD_BYTES = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_NORMAL = bytes(b if WORD_BYTES[b] else 32 for b in LOWER_ASCII)

#: Text of test items in one automaton, whose states take about 500 bytes per byte of text. A
#: larger benchmark is scanned for in parts, one after the other.
AUTOMATON_BYTES = 256 << 10

_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMAL).split()


def build_automaton(items: list[str | None], window: int) -> ahocorasick.Automaton:
    """Automaton over every run of ``window`` words of the items, or the whole item if it is shorter.

    A run's value is its number of words and the items that hold it. Bytes stand for characters.
    """
    runs: dict[bytes, tuple[int, list[int]]] = {}
    for i, text in enumerate(items):
        words = _words((text or "").encode("utf-8", "replace"))
        n = min(window, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            holders = runs.setdefault(b" %s " % b" ".join(words[at : at + n]), (n, []))[1]
            if not holders or holders[-1] != i:
                holders.append(i)
    automaton = ahocorasick.Automaton()
    for run, value in runs.items():
        automaton.add_word(run.decode("latin-1"), value)
    automaton.make_automaton()
    return automaton


def scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[int]]:
    """Number of words, maximal runs of hit words as [first, after last), and the items found."""
    words = _words(text)
    if not words or automaton.kind != ahocorasick.AHOCORASICK:
        return len(words), [], set()
    normal = b" %s " % b" ".join(words)
    found = list(automaton.iter(normal.decode("latin-1")))
    if not found:
        return len(words), [], set()
    gaps = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in found])
    change = np.zeros(len(words) + 2, np.int64)
    np.add.at(change, last - [n for _, (n, _) in found] + 1, 1)
    np.add.at(change, last + 1, -1)
    hit = np.diff((np.cumsum(change)[:-1] > 0).astype(np.int8), prepend=0, append=0)
    runs = zip((np.flatnonzero(hit == 1) - 1).tolist(), (np.flatnonzero(hit == -1) - 1).tolist(), strict=True)
    return len(words), list(runs), {i for _, (_, holders) in found for i in holders}


def byte_spans(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte offsets in the original text of runs of words."""
    data = np.frombuffer(text.translate(LOWER_ASCII), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]), WORD_BYTES)
    return [(int(starts[a]), int(ends[b - 1])) for a, b in runs]


class _Scanner:
    """Scans batches of texts; each worker builds the automaton once.

    ``items`` is a broadcast list of (id, text).
    """

    def __init__(self, items, window: int):
        self.items, self.window, self.automaton = items, window, None

    def __getstate__(self):
        return {"items": self.items, "window": self.window, "automaton": None}

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if self.automaton is None:
            self.automaton = build_automaton([text for _, text in self.items.value], self.window)
        counts, hits, items = [], [], []
        for value in texts.cast(pa.large_binary()):
            text = value.as_buffer().to_pybytes() if value.is_valid else b""
            n, runs, found = scan(text, self.automaton)
            counts.append(n)
            hits.append([[*run, *span] for run, span in zip(runs, byte_spans(text, runs), strict=True)] if runs else [])
            items.append([self.items.value[i][0] for i in sorted(found)])
        return [
            pa.array(counts, pa.int64()),
            pa.array(hits, pa.list_(pa.list_(pa.int64()))),
            pa.array(items, pa.list_(pa.string())),
        ]


def find_leaks(
    df: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str, window: int = 10, keep_text: bool = True
) -> tuple[DataFrame, str]:
    """Add a column of what each text holds of the benchmark; returns the table and the column's name.

    Words are compared with A-Z lower-cased; punctuation and spacing between them don't matter. A
    word is hit if it stands in any occurrence of ``window`` consecutive words of an item, or of a
    whole shorter item. The new struct has ``n_words``, ``n_hit``, ``spans`` (byte offsets of hit
    runs in the original text, by benchmark part) and ``items`` (sorted distinct ids as text). Null
    and empty texts have no words; items without words find nothing; items without an id hit words
    but aren't listed. Rows and their other columns stay as they are.
    """
    spark = df.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / AUTOMATON_BYTES))
    columns, made = df.columns, []
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect()
        texts = spark.sparkContext.broadcast([(row["item"], row["text"]) for row in mine])
        last = part == parts - 1
        df, names = with_results(df, text_col, _FIELDS, _Scanner(texts, window), keep_text=keep_text or not last)
        made.append(names)
        if not last:
            df = saved(df)
    hits = F.flatten(F.array(*[F.col(h) for _, h, _ in made]))
    # Words that several parts hit count once: sorted runs add what reaches beyond the runs before.
    n_hit = F.aggregate(
        F.array_sort(hits),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, run: F.struct(
            (s["n"] + F.greatest(F.lit(0), run[1] - F.greatest(s["end"], run[0]))).cast("long").alias("n"),
            F.greatest(s["end"], run[1]).alias("end"),
        ),
        lambda s: s["n"],
    )
    found = F.array_sort(F.array_distinct(F.filter(F.flatten(F.array(*[F.col(i) for _, _, i in made])), lambda i: i.isNotNull())))
    name = free_name(df, "leaks")
    df = df.withColumn(
        name,
        F.struct(
            F.col(made[0][0]).alias("n_words"),
            n_hit.alias("n_hit"),
            F.transform(hits, lambda run: F.struct(run[2].alias("start"), run[3].alias("end"))).alias("spans"),
            found.alias("items"),
        ),
    )
    return df.select(*[c for c in columns if keep_text or c.lower() != text_col.lower()], name), name


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """How much of every document stands in passages of the benchmark, and in which items."""
    found, leaks = find_leaks(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        "text",
        read_table(spark, tables_dir, "benchmark"),
        "item_id",
        "text",
        keep_text=False,
    )
    return found.select(
        "doc_id",
        F.col(leaks)["n_words"].alias("n_words"),
        F.col(leaks)["n_hit"].alias("n_hit"),
        F.size(F.col(leaks)["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.col(leaks)["items"], ","), 256).alias("items_sha256"),
        (F.col(leaks)["n_hit"] > 0).alias("contaminated"),
    )
