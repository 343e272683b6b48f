"""Near-duplicate documents: a join of all word-shingle sets within a Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.llm.common import connected_components, mark_keys, store, table

SMALL_LETTERS = bytes(b + 32 if 65 <= b < 91 else b for b in range(256))
# Most shingles on either side of one task's join, and most cells of the table that it looks overlaps up in.
BLOCK_SHINGLES = 1_000_000
TABLE_CELLS = 16_000_000
# Minima that make up a mark, and the chance that a pair right at the threshold shares no mark (more similar
# pairs have a smaller one).
MINIMA = 5
MISSED = 1e-10


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, which end at ASCII white space; only A to Z are lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(SMALL_LETTERS).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """A text's distinct runs of ``size`` words (all its words if it has fewer) as sorted numbers."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    mixed = words[:runs]
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[k : runs + k]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))


def digest(shingles: np.ndarray) -> int:
    """One number for a set; documents with the same are copies."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


class Marks:
    """Numbers that similar sets have in common: hashes of ``MINIMA`` smallest members under as many random orders.

    Minima agree with a chance equal to the similarity.  There are enough marks that a pair at ``least`` shares one
    but for a chance of ``MISSED``.  Sets that only share a passage agree in next to none, however long they are.
    """

    def __init__(self, least: float) -> None:
        self.number = math.ceil(math.log(MISSED) / math.log(1 - least**MINIMA)) if least < 1 else 1
        self.flips, factors = np.random.default_rng(11).integers(0, 1 << 32, (2, self.number * MINIMA), np.uint32)
        self.factors = factors | np.uint32(1)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        lowest = np.full(len(self.flips), np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(short), 256):
            lowest = np.minimum(lowest, ((short[at : at + 256] ^ self.flips) * self.factors).min(0))
        mark = np.arange(1, self.number + 1, dtype=np.uint64)
        for minimum in lowest.reshape(self.number, MINIMA).T:
            mark = (mark ^ (mark >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + minimum
        return ((mark ^ (mark >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)).astype(np.int64)


def linked_sets(sets: list[np.ndarray], least: Fraction) -> np.ndarray:
    """For each set, the lowest place of a set that it reaches by links (Jaccard similarity of ``least`` or more).

    The sets, most frequent shingle first, form a trie; sorted, they are its paths from left to right.  The walk
    keeps, for the nodes on the current path, how many of the path's shingles each set holds.  Sets that share a
    beginning share that count.  Below a node, a set is passed over once its own remaining shingles can't lift the
    overlap to what the similarity takes.
    """
    sizes = np.array([len(s) for s in sets])
    labels = np.arange(len(sets))
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    columns = np.empty(len(times), np.int64)
    columns[np.argsort(-times, kind="stable")] = np.arange(len(times))
    owner = np.repeat(np.arange(len(sets)), sizes)
    kept = times[place] > 1  # shingles of one set alone add to no overlap
    owner, column = owner[kept], columns[place[kept]]
    width = int((times > 1).sum())
    order = np.lexsort((column, owner))
    owner, column = owner[order], column[order]
    paths = np.split(column, np.searchsorted(owner, np.arange(1, len(sets))))
    walk = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    common = [0] * (len(sets) + 1)
    for k in range(1, len(walk)):
        a, b = paths[walk[k - 1]], paths[walk[k]]
        n = min(len(a), len(b))
        differ = (a[:n] != b[:n]).nonzero()[0]
        common[k] = int(differ[0]) if len(differ) else n
    up, down = least.numerator, least.denominator
    step = max(1, TABLE_CELLS // max(1, width))
    for first in range(0, len(sets), step):
        probes = np.arange(first, min(first + step, len(sets)))
        inside = (owner >= first) & (owner < first + step)
        held = np.zeros((width + 1, len(probes)), np.uint8)
        held[column[inside], owner[inside] - first] = 1
        left = np.cumsum(held[::-1], axis=0, dtype=np.int32)[::-1]  # shingles from a column on
        nodes = [(0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        for k, i in enumerate(walk):
            path = paths[i]

            def down_to(depth: int) -> None:
                start, alive, overlap = nodes[-1]
                if depth > start and len(alive):
                    part = path[start:depth]
                    overlap = overlap + (held[part].sum(0, dtype=np.int64) if len(alive) == len(probes) else held[np.ix_(part, alive)].sum(0, dtype=np.int64))
                    enough = (overlap + left[part[-1] + 1, alive]) * down >= up * sizes[probes[alive]]
                    alive, overlap = alive[enough], overlap[enough]
                nodes.append((depth, alive, overlap))

            while nodes[-1][0] > common[k]:
                nodes.pop()
            if common[k] > nodes[-1][0]:
                down_to(common[k])
            if common[k + 1] > nodes[-1][0]:
                down_to(common[k + 1])
            down_to(len(path))
            _, alive, overlap = nodes.pop()
            both = sizes[i] + sizes[probes[alive]] - overlap
            near = np.append(labels[probes[alive[overlap * down >= up * both]]], labels[i])
            if near.min() < near.max():
                labels[np.isin(labels, near)] = near.min()
    return labels


def mark_ties(sets: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that tie each set (``record``) to the smallest one with the same mark, for all its marks."""
    each = sets.select("record", F.explode("marks").alias("mark"))
    hubs = each.groupBy("mark").agg(F.min("record").alias("hub"), F.max("record").alias("last")).where("hub < last")
    return each.join(hubs, "mark").where("record != hub").select(F.col("record").alias("a"), F.col("hub").alias("b"))


def near_documents(docs: DataFrame, key: str = "doc_id", size: int = 3, least: float = 0.9) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (smallest key reachable by links) for every document.

    1. Sets that share a mark are tied, and ties make families.  All links lie inside families (see ``Marks``), and
       most documents have none.
    2. Each family's sets meet in a trie.  Only large families are cut, by size and then into blocks, and each pair
       of blocks is a task.  A task returns one edge for each set, not all pairs.

    Copies are joined once, as one set.  A document without words links with nothing, and neither does one with a
    null text.  Keys are whole numbers and distinct; an empty table gives an empty result.
    """
    least = Fraction(str(least))
    marks = Marks(float(least))
    # Sets under this size have no partner but their copies.
    smallest = math.ceil(least / (1 - least)) if least < 1 else math.inf
    source = docs.select(key, "text")
    empty = {"n_shingles": "long", "record": "long", "marks": "array<long>"}
    schema = source.drop("text").withColumns({name: F.lit(None).cast(kind) for name, kind in empty.items()}).schema

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, records, found = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, size)
                sizes.append(len(shingles))
                records.append(digest(shingles) if len(shingles) else None)
                found.append(marks.of(shingles) if len(shingles) >= smallest else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(records, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=schema.names)

    digested = store(source.mapInArrow(digests, schema), "shingle-digests")
    rows = digested.drop("marks")
    sets = digested.where("marks is not null").groupBy("record").agg(F.first("marks").alias("marks"))
    families = connected_components(mark_ties(sets), "families").withColumnsRenamed({"node": "record", "component": "family"})

    # In a large family, partners lie in the same band of sizes or in neighbouring ones.
    ratio = math.log(1 / float(least)) * 1.001 if least < 1 else 1.0
    members = rows.groupBy("record").agg(F.min(key).alias(key), F.first("n_shingles").alias("n")).join(families, "record")
    members = store(members.withColumn("band", F.floor(F.log("n") / ratio)), "family-members")
    large = members.groupBy("family").agg(F.sum("n").alias("shingles")).where(F.col("shingles") > BLOCK_SHINGLES).select("family", F.lit(True).alias("large"))
    cells = members.join(large, "family", "left")
    cells = cells.withColumn("band", F.when(F.col("large"), F.col("band")).otherwise(0)).withColumn("cell", F.explode(F.when(F.col("large"), F.array("band", F.col("band") + 1)).otherwise(F.array("band"))))
    sizes = cells.groupBy("family", "cell").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"), F.count(F.lit(1)).alias("sets"), F.max("band").alias("top"))
    # A cell without sets of its own band only repeats the one before.
    cells = cells.join(sizes.where("sets > 1 and top = cell"), ["family", "cell"])
    cells = cells.withColumn("own", F.pmod(F.xxhash64("record"), "blocks"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    task = F.struct("family", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    tasks = store(cells.groupBy(key, "record").agg(F.collect_list(task).alias("tasks")), "family-tasks")
    near = mark_keys(docs.select(key, "text"), tasks, key, "near").where("near")
    texts = near.join(tasks, key).select("record", "text", "tasks")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                tasks = batch.column("tasks")
                row = np.repeat(np.arange(len(batch)), np.diff(tasks.offsets.to_numpy()))
                sets = [shingle_set(x, size).tobytes() for x in batch.column("text").to_pylist()]
                columns = [batch.column("record"), pa.array(sets, pa.binary())]
                yield pa.RecordBatch.from_arrays([*tasks.flatten().flatten(), *(c.take(pa.array(row)) for c in columns)], names=["family", "cell", "i", "j", "record", "shingles"])

    cells = texts.mapInArrow(deal, "family long, cell long, i long, j long, record long, shingles binary")

    def search(block: pa.Table) -> pa.Table:
        records = block.column("record").to_numpy()
        labels = linked_sets([np.frombuffer(x, np.uint64) for x in block.column("shingles").to_pylist()], least)
        told = labels != np.arange(len(labels))
        return pa.table({"a": records[told], "b": records[labels[told]]})

    links = store(cells.groupBy("family", "cell", "i", "j").applyInArrow(search, "a long, b long"), "set-links")
    joined = connected_components(links, "document-components").withColumnRenamed("node", "record")
    groups = rows.where("record is not null").groupBy("record").agg(F.min(key).alias("first")).join(joined, "record", "left")
    group = F.coalesce("component", "record")
    lowest = groups.groupBy(group.alias("component")).agg(F.min("first").alias("component_id"))
    groups = groups.select("record", group.alias("component")).join(lowest, "component").select("record", "component_id")
    return rows.join(groups, "record", "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among all documents: three-word shingles, similarity of 0.9 or more."""
    return near_documents(table(spark, folder, "documents"))
