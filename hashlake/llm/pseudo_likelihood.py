"""Language-model scores of documents by masked pseudo-likelihood."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.llm.common import store, table

# Bytes of text that a task holds at a time.
BLOCK_BYTES = 16_000_000
# Counts are told apart by half powers of two, in so many bits each: those of the word, of its left and right
# neighbour, and of the word beside each of them.
BITS = 7
# The network is trained on whole powers: all levels but for their last bit.
COARSE = sum(((1 << BITS) - 2) << (BITS * k) for k in range(5))
HIDDEN, STEPS, RATE = 8, 100, 0.05
EDGE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x5851F42D4C957F2D)


def text_units(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, hashes of all words with an edge before, between and behind the texts, and of all pairs of
    neighbours."""
    words = [word_hashes(t) for t in texts]
    line = np.concatenate([[EDGE], *(part for w in words for part in (w, [EDGE]))]).astype(np.uint64)
    return np.array([len(w) for w in words], np.int64), line, pair_hashes(line[:-1], line[1:])


def level(counts: np.ndarray) -> np.ndarray:
    return np.rint(2 * np.log2(counts + 1.0)).astype(np.int64)


def counts_of(levels: np.ndarray) -> np.ndarray:
    return 2 ** (levels / 2) - 1


def context_cells(line: np.ndarray, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """A number for each word of ``line`` that holds the levels of its five counts, from those of all words and pairs.

    Its own occurrence is left out of its pairs.
    """
    single, double = level(words), level(pairs - 1)
    word = (line != EDGE).nonzero()[0]
    cell = single[word]
    for part in (single[word - 1], single[word + 1], double[word - 1], double[word]):
        cell = (cell << BITS) | part
    return cell


class WindowNetwork:
    """Predicts a hidden word from the words on both of its sides.

    The word's chance is a mixture of its share after its left neighbour, its share before its right neighbour and its
    share of all words.  How far each is trusted depends on the neighbours: a layer of hidden units turns their
    frequencies into weights that add up to one.
    """

    def __init__(self, total: int, seed: int = 5) -> None:
        draws = np.random.default_rng(seed)
        self.total = max(total, 1)
        self.values = [draws.normal(0, 0.3, (2, HIDDEN)), np.zeros(HIDDEN), draws.normal(0, 0.3, (HIDDEN, 3)), np.zeros(3)]

    def read(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours' frequencies as inputs, and the word's three shares."""
        levels = np.stack([(cells >> (BITS * k)) & ((1 << BITS) - 1) for k in (4, 3, 2, 1, 0)])
        own, left, right, after, before = counts_of(levels)
        shares = [after / np.maximum(left - 1, 1), before / np.maximum(right - 1, 1), np.maximum(own, 1) / self.total]
        return levels[1:3].T / 20 - 1, np.minimum(np.stack(shares, 1), 1)

    def forward(self, cells: np.ndarray) -> tuple[np.ndarray, ...]:
        inputs, shares = self.read(cells)
        into, base, out, bias = self.values
        hidden = np.tanh(inputs @ into + base)
        trust = np.exp(hidden @ out + bias)
        trust /= trust.sum(1, keepdims=True)
        return inputs, shares, hidden, trust, (trust * shares).sum(1)

    def log_chance(self, cells: np.ndarray) -> np.ndarray:
        return np.log(self.forward(cells)[-1])

    def train(self, cells: np.ndarray, times: np.ndarray) -> None:
        """Steps against the gradient over all words, which stand in cells with the ``times`` of each."""
        portion = (times / max(times.sum(), 1))[:, None]
        mean, square = ([np.zeros_like(v) for v in self.values] for _ in range(2))
        for step in range(1, STEPS + 1):
            inputs, shares, hidden, trust, chance = self.forward(cells)
            error = portion * (trust - trust * shares / chance[:, None])
            back = error @ self.values[2].T * (1 - hidden**2)
            for i, slope in enumerate((inputs.T @ back, back.sum(0), hidden.T @ error, error.sum(0))):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.01 * (slope**2 - square[i])
                self.values[i] = self.values[i] - RATE * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-9)


def planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers as all their first bytes, all their second bytes, and so on: small ones then compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def read_contexts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``cells`` (see ``context_cells``) of every document, counted over all documents.

    Documents are dealt to blocks, and words and pairs each to as many ranges of their hashes.  A block sends each range its
    sorted hashes with their counts, and gets back the totals in the same order.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).alias("block")
    source = docs.select(block, "doc_id", "text")

    def count(rows: pa.Table) -> pa.Table:
        parts, steps, counts = [], [], []
        _, line, pairs = text_units(rows.column("text").to_pylist())
        for start, hashes in ((0, line[1:]), (blocks, pairs)):  # an edge for each text
            units, times = np.unique(hashes, return_counts=True)
            part = start + ((units >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            first = np.diff(part, prepend=-1).nonzero()[0]
            parts += part[first].tolist()
            steps += [planes(np.diff(u, prepend=np.uint64(0))) for u in np.split(units, first[1:])]
            counts += [planes(t) for t in np.split(times, first[1:])]
        return pa.table({"block": np.full(len(parts), rows.column("block")[0].as_py()), "part": parts, "units": pa.array(steps, pa.binary()), "counts": pa.array(counts, pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        units = [np.cumsum(from_planes(u, np.uint64)) for u in rows.column("units").to_pylist()]
        _, place = np.unique(np.concatenate(units), return_inverse=True)
        totals = np.zeros(place.max() + 1, np.int64)
        np.add.at(totals, place, np.concatenate([from_planes(c) for c in rows.column("counts").to_pylist()]))
        ends = np.cumsum([len(u) for u in units])
        return rows.select(["block", "part"]).append_column("counts", pa.array([planes(t) for t in np.split(totals[place], ends[:-1])], pa.binary()))

    own = source.groupBy("block").applyInArrow(count, "block long, part long, units binary, counts binary")
    totals = own.groupBy("part").applyInArrow(add, "block long, part long, counts binary")

    def look_up(known: pa.Table, rows: pa.Table) -> pa.Table:
        sizes, line, pairs = text_units(rows.column("text").to_pylist())
        known, times = known.sort_by("part"), []
        words_end = int((known.column("part").to_numpy() < blocks).sum())
        for counts, hashes in ((known.slice(0, words_end), line[1:]), (known.slice(words_end), pairs)):
            totals = np.concatenate([from_planes(c) for c in counts.column("counts").to_pylist()])
            times.append(totals[np.unique(hashes, return_inverse=True)[1]])
        words, pairs = times
        cells = context_cells(line, np.r_[words[-1], words], pairs)  # the first edge is like the last
        offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
        return pa.table({"doc_id": rows.column("doc_id"), "cells": pa.ListArray.from_arrays(offsets, pa.array(cells))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return totals.groupBy("block").cogroup(source.groupBy("block")).applyInArrow(look_up, f"doc_id {kind}, cells array<long>")


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``per_word`` (their quotient) of every document.

    Each word is hidden in turn and predicted from the words on both sides.  What is known of words and their
    neighbours is counted over all documents, however many words there are, and leaves the hidden word itself out: a
    phrase that stands nowhere else is unlikely, one that other documents share is likely.  Only the counts of equal
    contexts reach the driver, where the network is trained on all of them; their number is bounded by the levels.

    Null and empty texts have no words, a sum of 0 and no mean.  Repeated rows are scored each by itself, as documents
    that occur twice.  An empty table gives an empty result, and other columns are ignored.
    """
    read = store(read_contexts(docs.select("doc_id", "text")), "word-contexts")
    found = read.select(F.explode("cells").alias("cell")).groupBy(F.col("cell").bitwiseAND(COARSE).alias("cell")).agg(F.count(F.lit(1)).alias("times")).toArrow()
    cells, times = (found.column(c).to_numpy() for c in ("cell", "times"))
    network = WindowNetwork(int(times.sum()))
    network.train(cells, times)
    model = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("cells").offsets.to_numpy()).astype(np.int64)
            kinds, place = np.unique(batch.column("cells").flatten().to_numpy(), return_inverse=True)
            sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), model.value.log_chance(kinds)[place], len(sizes))
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "log_likelihood"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = read.mapInArrow(score, f"doc_id {kind}, n_words long, log_likelihood double")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of all documents."""
    return score_documents(table(spark, folder, "documents"))
