"""From crawled documents to shards for training: filter, deduplicate, decontaminate, mix, shard.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and returns a table, which
is written and read again as the next one's ``docs``; all but the last return the columns of
``docs``. ``tables_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.decontamination import find_leaks
from civicflow.llm.labels import training_labels
from civicflow.llm.lineage import shared_dir
from civicflow.llm.mixing import WEIGHTS, length_class, mix_sources
from civicflow.llm.ngram_join import drop_similar
from civicflow.llm.sharding import assign_shards
from civicflow.llm.toxicity import fit_toxicity, score_toxicity
from civicflow.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are rather not toxic, judged by what the labelled ones teach."""
    training = training_labels(read_table(spark, tables_dir, "labels"), "doc_id", "toxic")
    scored, score = score_toxicity(docs, "text", fit_toxicity(docs, "doc_id", "text", training))
    return scored.where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams overlap by four fifths or more."""
    return drop_similar(docs, "doc_id", "text", words=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    found, leaks = find_leaks(docs, "text", read_table(spark, tables_dir, "benchmark"), "item_id", "text")
    return found.where(F.col(leaks)["n_hit"] == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents worth nine tenths of all words, as near to the target weights as they allow."""
    levels = [length_class("text"), F.col("lang"), F.col("source")]
    return mix_sources(docs, levels, ["doc_id"], "text", WEIGHTS, share=0.9)[0].select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with the shard each belongs to."""
    return assign_shards(docs, ["doc_id"], SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's result stays in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
