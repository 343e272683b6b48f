"""Text quality by a vote of the labelled documents that are most alike."""

from __future__ import annotations

import operator
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.llm.common import table
from hashlake.llm.labelled import fold, training_sample

# Bytes by kind: capitals, small letters and bytes of other scripts, digits; marks stand for themselves.
KINDS = bytes(65 if 65 <= b < 91 else 97 if 97 <= b < 123 or b > 127 else 48 if 48 <= b < 58 else b for b in range(256))
RUN = re.compile(rb"(.)\1+", re.S)


def term_counts(text: str) -> Counter:
    """Terms of a text with their numbers: its words, its words' shapes (``Aa,`` for ``Then,``), and how often a word
    follows itself."""
    words = text.split()
    counts = Counter(words)
    for shape, n in Counter(text.encode("utf-8", "replace").translate(KINDS).split()).items():
        counts[RUN.sub(rb"\1", shape)] += n
    counts[b"="] = sum(map(operator.eq, words, words[1:]))
    return counts


@dataclass(frozen=True)
class Neighbours:
    """Labelled documents as unit vectors of a latent space, and the way from terms into that space."""

    terms: dict[str | bytes, int]
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: int = 15

    def embed(self, texts: list[str]) -> np.ndarray:
        matrix = np.zeros((len(texts), len(self.weights)), np.float32)
        for row, text in zip(matrix, texts):
            counts = term_counts(text)
            known = [(self.terms[t], n) for t, n in counts.items() if t in self.terms]
            if known:
                at, n = zip(*known)
                row[list(at)] = np.array(n) / max(1, counts.total())
        # Square roots keep frequent terms from covering all others.
        latent = (np.sqrt(matrix) * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, each counting by its cosine to a high power."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = self.embed(texts) @ self.vectors.T
        k = min(self.votes, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, near, 1), 0).astype(float) ** 8
        prior = 0.01  # texts unlike all examples get the share among all examples
        return ((weight * self.labels[near]).sum(1) + prior * self.labels.mean()) / (weight.sum(1) + prior)


def fit_neighbours(texts: list[str], labels: list[int], terms: int = 2000, axes: int = 48) -> Neighbours:
    """Weigh the sample's most widespread terms by rarity and keep the strongest axes of the weighed matrix."""
    counts = [term_counts(t) for t in texts]
    spread = Counter(t for c in counts for t, n in c.items() if n)
    chosen = sorted(spread, key=lambda t: (-spread[t], str(t)))[:terms]
    weights = np.array([1 + np.log((1 + len(texts)) / (1 + spread[t])) for t in chosen], np.float32)
    plain = Neighbours({t: i for i, t in enumerate(chosen)}, weights, np.eye(len(chosen), dtype=np.float32), np.zeros((0, 0)), np.zeros(0))
    if not texts or not chosen:
        return plain
    matrix = plain.embed(texts)
    _, found = np.linalg.eigh((matrix.T @ matrix).astype(float))
    kept = found[:, ::-1][:, :axes].astype(np.float32)
    latent = matrix @ kept
    vectors = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return Neighbours(plain.terms, weights, kept, vectors, np.array(labels, float))


def quality_neighbours(docs: DataFrame, labels: DataFrame, train_rows: int = 3000) -> Neighbours:
    """At most ``train_rows`` labelled documents that vote; a quarter of all documents is held out."""
    sample = training_sample(docs, labels, "quality", fold("doc_id", 4) == 2, train_rows).collect()
    return fit_neighbours([r.text for r in sample], [r.label for r in sample])


def score_quality(docs: DataFrame, neighbours: Neighbours, score: str = "score") -> DataFrame:
    """``docs`` plus ``score`` (0 to 1).  The neighbours, a bounded number, are sent to every executor.

    Null and empty texts have no neighbours and get the share of label 1 among the examples.  A column that has the
    name of the new one is replaced.
    """
    docs = docs.drop(score)
    names = docs.columns
    voters = docs.sparkSession.sparkContext.broadcast(neighbours)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                scores = voters.value.score([x or "" for x in batch.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.clip(scores, 0, 1))], names=[*names, score])

    return docs.mapInArrow(vote, docs.withColumn(score, F.lit(0.0)).schema)


def quality_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document."""
    scored = score_quality(docs.select("doc_id", "text"), quality_neighbours(docs, labels))
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones."""
    return quality_of(table(spark, folder, "documents"), table(spark, folder, "labels"))
