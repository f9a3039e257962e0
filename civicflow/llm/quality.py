"""Document quality from the shape of a text, by regularised quadratic discriminant analysis.

Each text becomes a short vector of statistics, transformed so that they spread evenly. Each class
has a mean and a covariance that is shrunk towards a multiple of the identity. The score compares the
two classes' Gaussian log-densities, from Mahalanobis distances by Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.byte_text import RollingHash, mix64, text_blocks, word_bounds
from civicflow.llm.labels import held_out, training_labels
from civicflow.llm.lineage import saved
from civicflow.llm.rowwise import with_results
from civicflow.sources.tables import read_table

_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def _class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


#: Shares of a text's bytes that count as statistics.
_BYTE_CLASSES = [
    _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _class("abcdefghijklmnopqrstuvwxyz"),
    _class("0123456789"),
    _class(".,;:"),
    _class("!?"),
    _class("#$%&*+=<>@\\^_`{|}~[]"),
    _class("\n"),
]
N_FEATURES = len(_BYTE_CLASSES) + 5


def document_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``N_FEATURES`` numbers for each text; all but a constant are 0 for an empty one."""
    rolling, blocks = RollingHash(), []
    for _, data, offsets in text_blocks(texts, lower=False):
        out = np.zeros((len(offsets) - 1, N_FEATURES))
        size = np.maximum(1, np.diff(offsets))

        def per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[cuts])

        for i, members in enumerate(_BYTE_CLASSES):
            out[:, i] = np.arcsin(np.sqrt(per_text(members[data], offsets) / size))
        starts, ends, first = word_bounds(data, offsets, ~_SPACE)
        words = np.maximum(1, np.diff(first))
        hashes = rolling.spans(rolling.prefix(data), starts, ends)
        again = np.zeros(len(hashes), np.bool_)
        again[1:] = hashes[1:] == hashes[:-1]
        pairs = mix64(hashes[:-1] + mix64(hashes[1:])) if len(hashes) else hashes
        distinct = [len(np.unique(pairs[a : max(a, b - 1)])) for a, b in zip(first[:-1], first[1:], strict=True)]
        i = len(_BYTE_CLASSES)
        out[:, i] = np.arcsin(np.sqrt(per_text(again, first) / words))
        out[:, i + 1] = np.arcsin(np.sqrt(1 - np.minimum(1, np.array(distinct) / np.maximum(1, words - 1))))
        out[:, i + 2] = np.log(per_text(ends - starts, first) / words + 1)
        out[:, i + 3] = np.log1p(np.diff(first))
        long = ends - starts > 20
        out[:, i + 4] = np.arcsin(np.sqrt(per_text(long, first) / words))
        blocks.append(out)
    return np.concatenate(blocks) if blocks else np.zeros((0, N_FEATURES))


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log scale of class 0 and class 1."""

    means: tuple[np.ndarray, np.ndarray]
    whitenings: tuple[np.ndarray, np.ndarray]
    offsets: tuple[float, float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of class 1 for each row."""
        low, high = (
            offset - 0.5 * np.square((rows - mean) @ whitening.T).sum(1)
            for mean, whitening, offset in zip(self.means, self.whitenings, self.offsets, strict=True)
        )
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def fit(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.05) -> QualityModel:
    """Model from each class's count, sum and sum of outer products.

    A class without rows gets the other's shape, so that its prior alone decides.
    """
    means, whitenings, offsets = [], [], []
    total = sum(n for n, _, _ in moments.values())
    for label in (0, 1):
        n, sums, products = moments.get(label) or next(iter(moments.values()), (0, np.zeros(N_FEATURES), np.eye(N_FEATURES)))
        mean = sums / max(n, 1)
        spread = products / max(n, 1) - np.outer(mean, mean)
        even = max(np.trace(spread) / len(mean), 1e-6)
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * even * np.eye(len(mean)))
        means.append(mean)
        whitenings.append(np.linalg.inv(factor))
        share = (moments[label][0] if label in moments else 0) + 1
        offsets.append(float(np.log(share / (total + 2)) - np.log(np.diag(factor)).sum()))
    return QualityModel(tuple(means), tuple(whitenings), tuple(offsets))


def _statistics(texts: pa.Array) -> list[pa.Array]:
    rows = document_statistics(texts)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, labels = _matrix(batch.column("statistics")), batch.column("label").to_numpy()
        for label in np.unique(labels):
            mine = rows[labels == label]
            flat = np.concatenate([[len(mine)], mine.sum(0), (mine.T @ mine).ravel()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(flat), label, np.int32)), pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)],
                ["label", "place", "value"],
            )


def class_moments(statistics: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of outer products per class; a few hundred numbers, whatever the rows."""
    sums = (
        statistics.mapInArrow(_partial_moments, "label int, place int, value double")
        .groupBy("label", "place")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    out = {}
    for label in {row["label"] for row in sums}:
        flat = np.zeros(1 + N_FEATURES + N_FEATURES**2)
        for row in sums:
            if row["label"] == label:
                flat[row["place"]] = row["value"]
        out[label] = (flat[0], flat[1 : 1 + N_FEATURES], flat[1 + N_FEATURES :].reshape(N_FEATURES, N_FEATURES))
    return out


def score_quality(df: DataFrame, id_col: str, text_col: str, training: DataFrame) -> DataFrame:
    """``id`` and ``score`` of every row: the chance that its text is of class 1.

    ``training`` has ``id`` and ``label``. Null and empty texts have statistics of their own and get
    a score like any other. Repeated ids and texts are scored row by row; without any training rows
    every score is 0.5.
    """
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = [T.StructField("statistics", T.ArrayType(T.DoubleType()))]
    rows = saved(with_results(texts, "text", fields, _statistics, keep_text=False)[0])
    model = fit(class_moments(rows.join(training, "id").select("label", "statistics")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(_matrix(batch.column("statistics"))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), scores], ["id", "score"])

    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(run, schema)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    training = training_labels(read_table(spark, tables_dir, "labels"), "doc_id", "quality")
    scores = score_quality(read_table(spark, tables_dir, "documents"), "doc_id", "text", training)
    return scores.select(
        F.col("id").alias("doc_id"),
        held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
