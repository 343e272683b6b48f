"""Ranked lexical search: the documents that score highest for each question, over impact lists with early stopping."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlake.llm.common import store, table

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
# Bytes of questions that are answered at a time: they go to every task.
QUESTION_BYTES = 4_000_000
# Postings that a task holds at a time.
SHARD_POSTINGS = 1_000_000
# Places read from each list before the first look at the threshold.
FIRST_READ = 32


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def length_norm(lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """100 for a document of average length, 25 points of it in proportion to the length; rounded down."""
    return 75 + 25 * lengths * documents // max(total, 1)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def merge_best(k: int, *found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 with their keys; smaller keys first among equal scores."""
    scores, keys = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((keys, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], keys[order]


class ImpactLists:
    """Postings of some documents, read in two ways: by term with the highest impact first, and by document."""

    def __init__(self, keys: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int) -> None:
        self.keys, self.starts, self.terms, self.impacts = keys, starts, terms, impacts
        order = np.lexsort((-impacts, terms))
        self.documents = np.repeat(np.arange(len(keys)), np.diff(starts))[order]
        self.falling = impacts[order]
        self.lists = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.places = np.empty(len(terms), np.int64)  # of each posting in its term's list
        self.places[order] = np.arange(len(terms)) - self.lists[terms[order]]
        self.times = np.zeros(vocabulary, np.int64)
        self.offsets = np.zeros(vocabulary, np.int64)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best``, a ranking of other documents, with these documents added.

        All lists are read in step.  Each new document's other places are looked up at once, which gives its full
        score and marks those places as seen.  A document not yet found lies behind the unbroken run of seen places of
        each list, so it can't score more than the next impacts together.  Reading stops when that is strictly below
        the score ranked ``k``: an equal score could still win by its key.
        """
        begin, end = self.lists[terms], self.lists[terms + 1]
        held = end > begin
        terms, times, begin, end = terms[held], times[held], begin[held], end[held]
        offsets = np.cumsum(np.r_[0, end - begin + 1])  # one more place for each list, never seen
        seen = np.zeros(offsets[-1], bool)
        self.times[terms], self.offsets[terms] = times, offsets[:-1]
        known = np.zeros(len(self.keys), bool)
        run, depth, step = begin.copy(), 0, FIRST_READ
        while (begin + depth < end).any():
            read = np.concatenate([self.documents[min(a + depth, b) : min(a + depth + step, b)] for a, b in zip(begin, end)])
            new = np.unique(read[~known[read]])
            depth, step = depth + step, step * 2
            if len(new):
                known[new] = True
                sizes = self.starts[new + 1] - self.starts[new]
                first = np.cumsum(np.r_[0, sizes[:-1]])
                postings = np.arange(sizes.sum()) + np.repeat(self.starts[new] - first, sizes)
                their = self.terms[postings]
                scores = np.add.reduceat(self.impacts[postings] * self.times[their], first)
                asked = self.times[their] > 0
                seen[self.offsets[their[asked]] + self.places[postings[asked]]] = True
                best = merge_best(k, best, (scores, self.keys[new]))
            run = np.array([r + int(seen[o + r - a : o + b - a + 1].argmin()) for r, o, a, b in zip(run, offsets, begin, end)])
            ahead = run < end
            if len(best[0]) == k and best[0][-1] > (self.falling[run[ahead]] * times[ahead]).sum():
                break
        self.times[terms] = 0
        return best


def search_block(docs: DataFrame, questions: DataFrame, k: int, key: str) -> DataFrame:
    """``search_documents`` for as many questions as every task can hold."""
    spark, id_column = docs.sparkSession, questions.columns[0]
    rows = questions.distinct().collect()
    counts = [Counter(terms_of(r[1])) for r in rows]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for c in counts for t in c))}
    asked = [(np.array([numbers[t] for t in c], np.int64), np.array([*c.values()], np.int64)) for c in counts]
    size = max(len(numbers), 1)
    shared = spark.sparkContext.broadcast((numbers, asked))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value[0].get
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                lengths, found = [], []
                for text in batch.column(1).to_pylist():
                    words = terms_of(text)
                    lengths.append(len(words))
                    found.append(np.fromiter(map(number, words, repeat(-1)), np.int64, len(words)))
                term, owner = np.concatenate(found), np.repeat(np.arange(len(found)), lengths)
                held, times = np.unique((owner * size + term)[term >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(held, np.arange(len(found) + 1) * size), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (held % size, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["key", "n", "terms", "times"])

    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), "text")
    postings = store(source.mapInArrow(read, "key long, n long, terms array<int>, times array<int>"), "postings")
    documents, total = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # a row for each term asked
    weights = np.zeros(size, np.int64)
    for r in holding:
        weights[r.term] = term_weight(documents, r["count"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value[1]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)

        def add(shard: list[pa.RecordBatch]) -> None:
            keys, lengths = (np.concatenate([b.column(c).to_numpy() for b in shard]) for c in ("key", "n"))
            terms, times = (np.concatenate([b.column(c).flatten().to_numpy() for b in shard]).astype(np.int64) for c in ("terms", "times"))
            sizes = np.concatenate([np.diff(b.column("terms").offsets.to_numpy()) for b in shard])
            norm = np.repeat(length_norm(lengths, documents, total), sizes)
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm))
            lists = ImpactLists(keys, np.cumsum(np.r_[0, sizes]), terms, impacts, size)
            best[:] = [lists.best(*question, k, own) for question, own in zip(asked, best)]

        shard, held = [], 0
        for batch in batches:
            shard.append(batch)
            held += len(batch.column("terms").flatten())
            if held >= SHARD_POSTINGS:
                add(shard)
                shard, held = [], 0
        if shard:
            add(shard)
        owner = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        scores, keys = (np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(keys), pa.array(scores)], names=["question", key, "score"])

    found = postings.mapInArrow(rank, f"question long, `{key}` long, score long")
    place = F.row_number().over(Window.partitionBy("question").orderBy(F.desc("score"), key))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"question long, `{id_column}` {questions.schema[0].dataType.simpleString()}")
    return ranked.join(names, "question").select(id_column, "rank", key, "score")


def search_documents(docs: DataFrame, questions: DataFrame, k: int = 20, key: str = "doc_id", question_key: str = "item_id") -> DataFrame:
    """``question_key``, ``rank`` (from 1), ``key`` and ``score`` of each question's ``k`` highest-scoring documents.

    A document gains by each of the question's terms that it holds, more for rare terms and for repeated ones, less for
    long documents; all but the terms' weights is whole-number arithmetic.  One pass over the texts stores the postings
    of the terms asked.  Each task then ranks its own documents with impact lists in memory, a bounded number of
    postings at a time, and only its ``k`` best for each question are shuffled.  Many questions are dealt with in
    blocks, each with a pass of its own.

    Equal scores rank by the smaller key.  A document without terms scores nothing, one with a null key takes no part,
    and a question without terms finds nothing.  Repeated rows of ``questions`` count once.  Empty tables give an empty
    result, and other columns are ignored.
    """
    questions = questions.select(question_key, "text")
    blocks = 1 + (questions.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUESTION_BYTES
    block = F.pmod(F.xxhash64(question_key, "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (search_block(docs, questions.where(block == i), k, key) for i in range(blocks)))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark question best."""
    return search_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
