"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.llm.common import store, table, with_positions

# Words whose ids the tokenizer's model gives directly: Latin letters, then at most one mark.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
# Words a worker remembers; it then starts afresh.
REMEMBERED = 1_000_000


def _byte_letters() -> dict[int, str]:
    """Bytes without a printable Latin-1 letter stand as the letters from 256 on, in byte order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


class WordIds:
    """Token ids of texts, as bytes of 32-bit numbers, by a tokenizer that never merges across white space.

    A word's ids are then the same in every text, so each word is tokenized once and remembered.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED:
            self.known.clear()
        rest = []
        for word in words:
            if m := PLAIN_WORD.fullmatch(word):
                letters = m[1].lower().encode().decode("latin-1").translate(self.letters)
                ids = [x.id for x in self.model.tokenize(letters)]
                if m[2]:
                    ids += [x.id for x in self.model.tokenize(m[2])]
                self.known[word] = np.array(ids, "<u4").tobytes()
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def __call__(self, texts: list[str | None]) -> Iterator[bytes]:
        split = [(x or "").replace("\n", " ").split(" ") for x in texts]
        new = set().union(*split).difference(self.known)
        if new:
            before = len(self.known)
            self._learn(new)
            if len(self.known) < before:
                self._learn(set().union(*split).difference(self.known))
        known = self.known
        return (b"".join([known[w] for w in words]) for words in split)


_worker: dict[str, WordIds] = {}


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of each document: ``key``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit ids).

    A document's ids are those of its text and then ``end_id``; only documents longer than ``capacity`` are cut.  A
    null or empty text has ``end_id`` alone.
    """
    source = docs.select(F.col(key), F.col(text).alias("_text"))
    schema = source.drop("_text").withColumns({"piece": F.lit(0), "start": F.lit(0).cast("long"), "length": F.lit(0).cast("long"), "ids": F.lit(b"")}).schema
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _worker.setdefault(tokenizer, None) or WordIds(tokenizer)
        _worker[tokenizer] = ids
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows, piece, start, length, out = [], [], [], [], []
                for row, found in enumerate(ids(batch.column(1).to_pylist())):
                    found += end
                    for k, first in enumerate(range(0, len(found), 4 * capacity)):
                        part = found[first : first + 4 * capacity]
                        rows.append(row)
                        piece.append(k)
                        start.append(first // 4)
                        length.append(len(part) // 4)
                        out.append(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(out, pa.binary())],
                    names=[key, "piece", "start", "length", "ids"],
                )

    return source.mapInArrow(cut, schema)


class SequencePlan:
    """Which lengths share a sequence, for given numbers of pieces of each length.

    ``runs`` rows are (length, first rank, pieces, first sequence, pieces in each sequence, offset): the pieces of
    a length from that rank on fill consecutive sequences from that offset.  The work depends on the number of
    different lengths, not on the number of pieces.
    """

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = [0] * (capacity + 1)
        for length, n in counts.items():
            self.left[length] = n
        self.ranks = [0] * (capacity + 1)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        # Where the search for a sum goes on.  Pieces only get fewer, so a combination passed over never comes back.
        self.pair_at = [s // 2 for s in range(capacity + 1)]
        self.triple_at = [s // 3 for s in range(capacity + 1)]
        self._fill_exactly()
        self._fit_rest()

    def _put(self, length: int, each: int, sequences: int, first: int, offset: int) -> None:
        self.runs.append((length, self.ranks[length], each * sequences, first, each, offset))
        self.ranks[length] += each * sequences
        self.left[length] -= each * sequences

    def _pair(self, total: int) -> tuple[int, ...] | None:
        left, a = self.left, self.pair_at[total]
        while a > 0 and not (left[a] and left[total - a] and (2 * a != total or left[a] > 1)):
            a -= 1
        self.pair_at[total] = a
        return (a, total - a) if a > 0 else None

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that add up to ``gap``."""
        if gap == 0:
            return ()
        if self.left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        while (c := self.triple_at[gap]) > 0:
            if self.left[c] and (pair := self._pair(gap - c)) and self.left[c] > pair.count(c):
                return (c, *pair)
            self.triple_at[gap] -= 1
        return None

    def _fill_exactly(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                self.left[length] -= 1
                found = self._complement(self.capacity - length)
                self.left[length] += 1
                if found is None:
                    break
                parts = Counter((length, *found))
                times = min(self.left[x] // n for x, n in parts.items())
                if not times:
                    break
                offset = 0
                for x, n in parts.items():
                    self._put(x, n, times, self.sequences, offset)
                    offset += x * n
                self.sequences += times

    def _fit_rest(self) -> None:
        """Longest first, each into the open sequences with the least room that holds it."""
        room: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        is_open = np.zeros(self.capacity + 1, bool)
        for length in range(self.capacity, 0, -1):
            while n := self.left[length]:
                tight = int(np.argmax(is_open[length:])) + length
                if is_open[tight]:
                    first, sequences = room[tight].pop()
                else:
                    tight, first = self.capacity, self.sequences
                    sequences = -(-n // (self.capacity // length))
                    self.sequences += sequences
                each = min(tight // length, n)
                times = min(sequences, n // each)
                self._put(length, each, times, first, self.capacity - tight)
                if times < sequences:
                    room[tight].append((first + times, sequences - times))
                is_open[tight] = bool(room[tight])
                rest = tight - each * length
                if rest:
                    room[rest].append((first, times))
                    is_open[rest] = True


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """``pieces`` (with ``length``, 1 to ``capacity``) plus ``sequence_id`` and ``offset``.

    Only the number of pieces of each length, at most ``capacity`` numbers, goes to the driver, which pairs lengths
    that fill a sequence exactly and fits the rest where least room stays.  Pieces find their place by their rank
    among those of their length.  ``order`` makes rows distinct; rows equal in it still get places of their own.
    An empty table gives an empty result.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(sorted(SequencePlan(counts, capacity).runs), np.int64).reshape(-1, 6)
    starts = np.cumsum(runs[:, 2]) - runs[:, 2]
    placed = with_positions(pieces, [F.col("length"), *map(F.col, order)], "_place", "packing")
    schema = placed.drop("_place").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("_place").to_numpy(zero_copy_only=False)
            k = np.searchsorted(starts, place, "right") - 1
            length, _, _, first, each, offset = runs[k].T
            nth = place - starts[k]
            kept = [batch.column(c) for c in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(first + nth // each), pa.array(offset + nth % each * length)], names=schema.names)

    return placed.mapInArrow(put, schema)


def token_sequences(pieces: DataFrame, placed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The training sequences: ``sequence_id``, ``ids`` (little-endian 32-bit ids) and ``doc_ids``, in order.

    A sequence holds at most as many ids as its capacity, so its pieces meet in one small group.
    """
    both = placed.select(key, "piece", "sequence_id", "offset").join(pieces.select(key, "piece", "ids"), [key, "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"), F.col(key).alias("doc"))))
    joined = both.groupBy("sequence_id").agg(parts.alias("parts"))
    return joined.select("sequence_id", F.unhex(F.array_join("parts.ids", "")).alias("ids"), F.col("parts.doc").alias("doc_ids"))


def pack_table(docs: DataFrame, tokenizer_folder: str | None = None, capacity: int = 4096) -> DataFrame:
    """Every document's pieces with their places in sequences of at most ``capacity`` tokens."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = tokenize_pieces(docs, os.path.join(folder, "word_bpe_49k.json"), capacity, end_id=1)
    # The checksum is taken once here, so that the packing itself moves a few numbers for each piece.
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(store(digests, "pieces"), capacity, ["doc_id", "piece"])


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_table(table(spark, folder, "documents"))
