"""Exact removal of repeated passages: all bytes in strings of a given length that also start earlier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlake.llm.common import mark_keys, store, table

# Bytes that two strings must share before they are compared in full.
GRAM = 40
# Bytes of a digit when strings are sorted: whole words of eight.
DIGIT = 32
# Bytes of text that are hashed at a time, so that the arrays stay in the processor's cache.
CHUNK = 1 << 15
# Segments that are sorted together, and most of them with one gram.
BLOCK_SEGMENTS, GRAM_SEGMENTS = 50_000, 20_000
# Most bits of the bitmap of shared grams that every executor gets (32 MB).
MOST_PLACES = 1 << 28
FACTOR = 0x5851F42D4C957F2D
HALF = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> HALF)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> HALF)


def over_runs(values: np.ndarray, size: int, join) -> np.ndarray:
    """``values`` joined over each run of ``size``, by runs of 1, 2, 4, ... that ``join`` puts together.

    ``join`` gets the left runs, the right runs and the length of the right ones.
    """
    done, length, run, span = None, 0, values, 1
    while True:
        if size & span:
            done = run if done is None else join(run[: len(done) - span], done[span:], length) if len(done) > span else done[:0]
            length += span
        if span * 2 > size:
            return done[: max(0, len(values) - size + 1)]
        run = join(run[: max(0, len(run) - span)], run[span:], span)
        span *= 2


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A number for the ``size`` bytes from each place."""
    return mix(over_runs(data.astype(np.uint64) + np.uint64(1), size, lambda a, b, n: a * np.uint64(pow(FACTOR, n, 1 << 64)) + b))


def find_anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The strings of ``length`` bytes in each text by their anchors: text, gram, first and last start, anchor.

    A string's anchor is the gram in it with the smallest hash, the first of equal ones.  Equal strings have the same
    anchor at the same place, wherever they stand, so only strings with a common gram need comparing.  Neighbouring
    strings mostly share their anchor, which leaves few anchors.
    """
    size = min(GRAM, length)
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    hashes = gram_hashes(np.frombuffer(b"".join(texts), np.uint8), size)
    ranked = (hashes >> HALF << HALF) | np.arange(len(hashes), dtype=np.uint64)
    lowest = over_runs(ranked, length - size + 1, lambda a, b, n: np.minimum(a, b))
    # Strings that run over a text's end belong to none; they part the texts.
    change = np.ones(len(lowest) + 1, bool)
    np.not_equal(lowest[1:], lowest[:-1], out=change[1:-1])
    ends = np.maximum(begin + sizes - length + 1, begin)
    change[np.minimum(np.r_[begin, ends], len(lowest))] = True
    edges = change.nonzero()[0]
    first, last = edges[:-1], edges[1:] - 1
    text = np.searchsorted(begin, first, "right") - 1
    inside = first < ends[text]
    text, first, last = text[inside], first[inside], last[inside]
    anchor = (lowest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return text, hashes[anchor].view(np.int64), first - begin[text], last - begin[text], anchor - begin[text]


def in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Keys and texts, ``CHUNK`` bytes at a time or one longer text."""
    for batch in batches:
        texts, at, held = batch.column(1).to_pylist(), 0, 0
        for i, text in enumerate(texts):
            held += len(text)
            if held >= CHUNK or i == len(texts) - 1:
                yield batch.column(0).slice(at, i + 1 - at), texts[at : i + 1]
                at, held = i + 1, 0


def refine(group: np.ndarray, *digit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts strings of equal group and digit side by side, and the number of each one's new group.

    A digit is one or more words.
    """
    joint = group.astype(np.uint64)
    for word in digit:
        joint = mix(joint * np.uint64(FACTOR) + word)
    order = np.argsort(joint)
    joint = joint[order]
    for _ in range(2):
        change = np.zeros(max(0, len(order) - 1), bool)
        for word in (group, *digit):
            word = word[order]
            change |= word[1:] != word[:-1]
        if not (change & (joint[1:] == joint[:-1])).any():
            break
        order = np.lexsort((*digit, group))  # unequal strings had one number
        joint = np.arange(len(order))
    return order, np.cumsum(np.r_[0, change])


def earlier_copies(segments: list[bytes], grams: np.ndarray, backs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For segments in the order of their places: each string's segment, its start there, and whether an equal one
    stands in an earlier segment.

    The strings are sorted by most significant digits of ``DIGIT`` bytes, each pass within the groups of the one before.
    Strings alone in their group are done, and after ``length`` bytes the groups are exactly the equal strings.
    """
    counts = np.array([len(s) - length + 1 for s in segments], np.int64)
    owner = np.repeat(np.arange(len(segments)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    data = np.frombuffer(b"".join(segments) + bytes(8), np.uint8)
    place = at + np.repeat(np.cumsum(np.r_[0, counts[:-1] + length - 1]), counts)
    words = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    alive, group = np.arange(len(owner)), grams[owner]
    digit = [(backs[owner] - at).view(np.uint64)]  # equal strings hold their anchor at the same place
    for depth in range(0, length + DIGIT, DIGIT):
        order, number = refine(group, *digit)
        several = np.bincount(number)[number] > 1
        alive, group = alive[order[several]], number[several]
        if depth >= length or not len(alive):
            break
        # The last words overlap, so that they end with the string.
        digit = [words[place[alive] + min(i, length - 8)].astype(np.uint64) for i in range(depth, min(depth + DIGIT, length), 8)]
    repeated = np.zeros(len(owner), bool)
    if len(alive):
        first = np.minimum.reduceat(owner[alive], np.diff(group, prepend=-1).nonzero()[0])
        repeated[alive] = owner[alive] != first[np.cumsum(np.diff(group, prepend=group[0]) != 0)]
    return owner, at, repeated


def find_repeats(docs: DataFrame, key: str, length: int) -> DataFrame:
    """``key``, ``first``, ``last``: runs of starts of strings that also start earlier.  ``docs`` holds key and bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in in_chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(find_anchors(texts, length)[1])], names=["gram"])

    grams = docs.mapInArrow(count, "gram long").groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    grams = store(grams, "shared-grams")
    shared, segments = grams.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in in_chunks(batches):
            text, gram, first, last, anchor = find_anchors(texts, length)
            parts = [texts[t][a:b] for t, a, b in zip(text.tolist(), first.tolist(), (last + length).tolist())]
            columns = [pa.array(gram), keys.take(pa.array(text)), pa.array(first), pa.array(anchor - first), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["gram", key, "first", "back", "segment"])

    places = min(MOST_PLACES, max(1 << 24, 1 << (8 * shared).bit_length()))
    met = mark_keys(docs.mapInArrow(cut, f"gram long, `{key}` long, first long, back long, segment binary"), grams, "gram", "shared", places).where("shared")
    # A gram with very many segments is split by document.  There are few, so Spark can send them to all tasks.
    frequent = store(grams.where(F.col("n") > GRAM_SEGMENTS).select("gram", F.ceil(F.col("n") / GRAM_SEGMENTS).alias("parts")), "frequent-grams")
    met = met.join(frequent, "gram", "left").withColumn("part", F.pmod(F.xxhash64(key), F.coalesce("parts", F.lit(1))))
    block = F.pmod(F.xxhash64("gram", "part"), F.lit(1 + segments // BLOCK_SEGMENTS))
    met = met.select(block.alias("block"), "gram", key, "first", "back", "segment", F.col("parts").isNotNull().alias("split"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(key, "ascending"), ("first", "ascending")])
        keys, firsts, backs, grams = (rows.column(c).to_numpy() for c in (key, "first", "back", "gram"))
        split, parts = rows.column("split").to_numpy(), rows.column("segment").to_pylist()
        seen: dict = {}
        new = np.array([seen.setdefault(x, i) == i for i, x in enumerate(zip(backs.tolist(), parts))], bool)
        copy, own = (~new).nonzero()[0], new.nonzero()[0]
        owner, at, repeated = earlier_copies([parts[i] for i in own], grams[own], backs[own], length)
        # Runs of repeated strings, ending with their segment.
        edge = np.diff(np.r_[False, repeated, False].astype(np.int8)) != 0
        edge[1:-1] |= (np.diff(owner) != 0) & repeated[1:] & repeated[:-1]
        begin = (edge[:-1] & repeated).nonzero()[0]
        end = (edge[1:] & repeated).nonzero()[0]
        alone = (~repeated & split[own[owner]]).nonzero()[0]  # equal ones may stand in another part
        text = [parts[own[o]][a : a + length] for o, a in zip(owner[alone].tolist(), at[alone].tolist())]
        whole = np.array([len(parts[i]) - length for i in copy], np.int64)
        first = [firsts[copy], firsts[own[owner[begin]]] + at[begin], firsts[own[owner[alone]]] + at[alone]]
        last = [firsts[copy] + whole, firsts[own[owner[end]]] + at[end], first[2]]
        marks = pa.array([None] * (len(copy) + len(begin)) + [xxhash.xxh3_128_digest(t) for t in text], pa.binary())
        return pa.table({key: keys[np.r_[copy, own[owner[begin]], own[owner[alone]]]], "first": np.concatenate(first), "last": np.concatenate(last), "string": marks})

    found = store(met.groupBy("block").applyInArrow(compare, f"`{key}` long, first long, last long, string binary"), "repeats")
    place = F.row_number().over(Window.partitionBy("string").orderBy(key, "first"))
    across = found.where("string is not null").withColumn("place", place).where("place > 1")
    return found.where("string is null").select(key, "first", "last").unionByName(across.select(key, "first", "last"))


def cut_repeats(docs: DataFrame, key: str = "doc_id", length: int = 100) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) for every document.

    A byte goes if any string of ``length`` bytes of the text that covers it also starts earlier: in a document with a
    smaller key, or before it in its own.  Strings may overlap and are judged on the texts as they came.

    1. Strings are known by an anchor in them, and only those whose anchor's bytes occur twice can be repeated.  They
       travel as segments of neighbouring strings with one anchor.
    2. Each task sorts the strings of its segments by most significant digits, down to ``length`` bytes.  Segments with
       very frequent bytes are split among tasks, which pass on one string of each kind for a last comparison.
    3. Only texts with repeats meet them again, to be cut.

    ``length`` is 8 or more.  A null text is empty and texts under ``length`` bytes stay whole, as do rows with a null key.  Keys are otherwise
    distinct whole numbers.  An empty table gives an empty result, and other columns are ignored.  Long runs of one
    character or a short pattern have an anchor at every turn, so they cost more than other text.
    """
    source = docs.select(F.col(key).cast("long").alias(key), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    repeats = find_repeats(source.where(F.col(key).isNotNull() & (F.length("text") >= length)), key, length)
    runs = store(repeats.groupBy(key).agg(F.collect_list(F.struct("first", "last")).alias("runs")), "runs")
    marked = mark_keys(source, runs, key, "met")
    nothing = F.lit(None).cast(runs.schema["runs"].dataType)
    rows = marked.where("not met").withColumn("runs", nothing).unionByName(marked.where("met").join(runs, key, "left"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                parts, end, n = [], 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in runs or []):
                    if first > end or not n:
                        parts.append(text[end:first])
                        n += 1
                    end = max(end, last + length)
                kept.append(b"".join([*parts, text[end:]]))
                removed.append(len(text) - len(kept[-1]))
                spans.append(n)
            columns = [batch.column(key), pa.array([len(t) for t in batch.column("text").to_pylist()], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select(key, "text", "runs").mapInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier, as counts and a checksum."""
    return cut_repeats(table(spark, folder, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
