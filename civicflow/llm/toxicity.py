"""Toxicity: abusive terms, misspelled ones too, weighed by the words around them.

The lexicon is learned: words and word beginnings that labelled toxic texts hold far more often than
others. Each occurrence adds the logarithm of that ratio. Around it, a window of words tells quotation
from abuse: words within quotation marks take weight away, more terms add to it. Of misspelled terms only
the weightiest counts: a text in an unknown language may hold many words that resemble some term.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.fuzzy_lexicon import FuzzyLexicon
from civicflow.llm.labels import held_out, training_labels
from civicflow.llm.lineage import saved
from civicflow.llm.rowwise import with_results
from civicflow.sources.tables import read_table

#: Terms stand in at least this share of toxic texts, and in three of them.
MIN_SHARE = 0.01
#: Natural logarithm of how much more often a term stands in toxic texts.
MIN_LOG_RATIO = 4.0
STEM_SIZES = (4, 5, 6)
#: Labelled texts that the lexicon is learned from, at most; their ids are broadcast.
MAX_TRAINING = 30_000
WINDOW = 8
QUOTED = 0.2
_WORD = re.compile(r"[^\W\d_]+")
_QUOTE = re.compile(r"\"[^\"\n]*\"|“[^”\n]*”|«[^»\n]*»|„[^“”\n]*[“”]")
_CACHED_WORDS = 400_000


class ToxicityModel:
    """A lexicon and the log-odds of a toxic text before anything is read."""

    def __init__(self, lexicon: FuzzyLexicon, prior: float):
        self.lexicon, self.prior, self._weights, self._misspelled = lexicon, prior, {}, set()

    def __getstate__(self):
        return {"lexicon": self.lexicon, "prior": self.prior, "_weights": {}, "_misspelled": set()}

    def _weight(self, word: str) -> float:
        if len(self._weights) >= _CACHED_WORDS:
            self._weights.clear()
            self._misspelled.clear()
        weight = self.lexicon.weight(word)
        if not weight and (weight := self.lexicon.misspelling_weight(word)):
            self._misspelled.add(word)
        self._weights[word] = weight
        return weight

    def score(self, text: str | None) -> float:
        """Chance that the text is toxic; the prior's alone if it holds no term."""
        text = (text or "").lower()
        known, evidence, misspelled = self._weights, 0.0, 0.0
        words = _WORD.findall(text)
        distinct = set(words)
        if any([known[w] if w in known else self._weight(w) for w in distinct]):
            quotes = [m.span() for m in _QUOTE.finditer(text)]
            spans, at, quoted = [m.span() for m in _WORD.finditer(text)], 0, []
            for start, _ in spans:
                while at < len(quotes) and quotes[at][1] <= start:
                    at += 1
                quoted.append(at < len(quotes) and quotes[at][0] <= start)
            weights = [known[w] if w in known else self._weight(w) for w in words]
            guess = [w in self._misspelled for w in words]
            for i in (i for i, w in enumerate(weights) if w):
                window = range(max(0, i - WINDOW), min(len(words), i + WINDOW + 1))
                others = sum(1 for j in window if weights[j] and j != i and not quoted[j] and not guess[j])
                context = QUOTED if quoted[i] else 1 + 0.1 * others
                if guess[i]:
                    misspelled = max(misspelled, weights[i] * context)
                else:
                    evidence = max(evidence, weights[i] * context) if quoted[i] else evidence + weights[i] * context
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.prior + evidence + misspelled))))


def _hash_with(seed: int):
    return lambda word: F.xxhash64(word, F.lit(seed))


def _log_ratio(toxic: str, clean: str, n_toxic: int, n_clean: int):
    return F.log((F.col(toxic) + 0.5) / (n_toxic + 1)) - F.log((F.col(clean) + 0.5) / (n_clean + 1))


def fit_toxicity(
    df: DataFrame, id_col: str, text_col: str, training: DataFrame, max_training: int = MAX_TRAINING
) -> ToxicityModel:
    """Learn a lexicon from the texts whose ``id`` has a ``label`` in ``training``.

    Of more than ``max_training`` labels, those whose ids have the least hashes count.
    Copies and near copies count as one text, by the least hashes of their longer words: otherwise the
    rare words of a text that was copied often would pass for terms. Only terms that pass ``MIN_SHARE`` reach the driver. Without toxic texts the lexicon is empty.
    """
    sample = F.broadcast(training.orderBy(F.xxhash64("id"), "id").limit(max_training))
    texts = df.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text")).join(sample, "id")
    words = texts.select("label", F.array_distinct(F.split("text", r"[^\p{L}]+")).alias("words"))
    longer = F.filter("words", lambda w: F.length(w) > 5)
    names = [F.array_min(F.transform(longer, _hash_with(n))) for n in range(3)]
    whole = F.when(F.size(longer) < 3, F.xxhash64("words"))
    words = saved(words.select("label", "words", F.xxhash64(whole, *names).alias("name")).dropDuplicates(["name", "label"]))
    table = saved(
        words.select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    sizes = {r["label"]: r["count"] for r in words.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    enough = max(3.0, MIN_SHARE * n_toxic)
    ratio = _log_ratio("toxic", "clean", n_toxic, n_clean)
    terms = table.where((F.length("word") > 2) & (F.col("toxic") >= enough)).withColumn("weight", ratio).where(F.col("weight") >= MIN_LOG_RATIO)
    stems = (
        table.select("*", F.explode(F.array(*map(F.lit, STEM_SIZES))).alias("size"))
        .where(F.length("word") > F.col("size"))
        .groupBy(F.expr("substring(word, 1, size)").alias("word"))
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= 2 * enough)
        .withColumn("weight", ratio)
        .where((F.col("weight") >= MIN_LOG_RATIO) & (F.col("clean") <= 0.002 * F.col("toxic")))
    )
    lexicon = FuzzyLexicon({r["word"]: r["weight"] for r in terms.collect()}, {r["word"]: r["weight"] for r in stems.collect()})

    def resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for w in batch.column("word").to_pylist() if not lexicon.weight(w) and lexicon.misspelled(w)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["word"])

    # Words of other texts that look like a term: a small part of the sample's words.
    ordinary = table.where("clean > 0").select("word").mapInArrow(resembling, "word string").collect()
    lexicon = FuzzyLexicon(lexicon.terms, lexicon.stems, frozenset(r["word"] for r in ordinary))
    return ToxicityModel(lexicon, math.log((n_toxic + 1) / (n_clean + 1)))


def score_toxicity(df: DataFrame, text_col: str, model: ToxicityModel, keep_text: bool = True) -> tuple[DataFrame, str]:
    """Add a column with each text's chance of being toxic; returns the table and the column's name.

    Null and empty texts get the score of a text without terms. All rows and columns stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())]

    df, names = with_results(df, text_col, [T.StructField("toxicity", T.DoubleType())], run, keep_text)
    return df, names[0]


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that aren't held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    training = training_labels(read_table(spark, tables_dir, "labels"), "doc_id", "toxic")
    scores, name = score_toxicity(documents, "text", fit_toxicity(documents, "doc_id", "text", training), keep_text=False)
    return scores.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col(name).alias("score"),
        (F.col(name) >= 0.5).cast("int").alias("predicted"),
    )
