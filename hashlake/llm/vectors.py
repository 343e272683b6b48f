"""Near-duplicate embeddings: an exact join of all vectors within a cosine."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashlake.llm.common import connected_components, store, table

# Most vectors in a block, and most bytes of them.
BLOCK, BLOCK_BYTES = 4000, 1 << 22


def unit_rows(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    v = values.astype(float)
    v /= np.abs(v).max(1, keepdims=True)  # so squares neither vanish nor overflow
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def marked_vectors(vectors: DataFrame, key: str, column: str) -> DataFrame:
    """``key``, ``vector`` and ``mark``, equal for vectors of one direction; null where a vector is null, empty, zero or
    not finite."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for values in batch.column(1).to_pylist():
                v = np.array([values if values else [np.nan]], float)
                usable = np.isfinite(v).all() and v.any()
                marks.append(blake2b(unit_rows(v).tobytes(), digest_size=16).digest() if usable else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.binary())], names=[key, "vector", "mark"])

    element = vectors.schema[column].dataType.elementType.typeName()
    source = vectors.select(key, F.col(column).cast(f"array<{'float' if element == 'float' else 'double'}>").alias("vector"))
    return source.mapInArrow(mark, source.withColumn("mark", F.lit(None).cast("binary")).schema)


def rows_of(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, in their own precision."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def spread_pivots(sample: np.ndarray, number: int) -> np.ndarray:
    """Sample vectors chosen one by one, each farthest from those before."""
    chosen, near = [0], sample @ sample[0]
    while len(chosen) < min(number, len(sample)) and near.min() < 1 - 1e-9:
        chosen.append(int(near.argmin()))
        near = np.maximum(near, sample @ sample[chosen[-1]])
    return sample[chosen]


def reach(units: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cell (its nearest pivot), and which cells can hold a vector within ``radius`` of it.

    By the triangle inequality a cell is out of reach if its pivot is farther than the nearest one by over twice the
    radius, and also if the plane halfway between both pivots is farther than the radius.
    """
    near = units @ pivots.T
    home = near.argmax(1)
    far = np.sqrt(np.maximum(2 - 2 * near, 0))
    best = np.take_along_axis(far, home[:, None], 1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    slack = 1e-9
    within = (far <= best + 2 * radius + slack) & (far**2 - best**2 <= 2 * radius * apart + slack)
    within[np.arange(len(units)), home] = True
    return home, within


def link_block(left_ids: np.ndarray, left: np.ndarray, left_copies: np.ndarray, right_ids: np.ndarray, right: np.ndarray, right_copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of linked vectors, left ones first, their links to the other side (each counting its copies), and the smallest
    id that they reach within both blocks."""
    # Single precision finds what may link; its error stays below the slack.
    slack = (left.shape[1] + 4) * np.finfo(np.float32).eps
    rough, other = left.astype(np.float32), right.astype(np.float32).T
    may, met = np.zeros(len(left), bool), np.zeros(len(right), bool)
    for at in range(0, len(left), 500):
        near = rough[at : at + 500] @ other >= least - slack
        may[at : at + 500] = near.any(1)
        met |= near.any(0)
    a, b = may.nonzero()[0], met.nonzero()[0]
    graph = np.zeros((len(a), len(b)), bool)
    for at in range(0, len(a), 500):
        part = a[at : at + 500]
        graph[at : at + 500] = (left[part] @ right[b].T >= least) & (left_ids[part, None] != right_ids[b])
    linked, partners = graph.any(1), graph.any(0)
    a, b, graph = a[linked], b[partners], graph[np.ix_(linked, partners)]
    low, high, none = left_ids[a], right_ids[b], np.iinfo(np.int64).max
    while len(a):
        before = low.sum(dtype=float), high.sum(dtype=float)
        low = np.minimum(low, np.where(graph, high, none).min(1))
        high = np.minimum(high, np.where(graph.T, low, none).min(1))
        if before == (low.sum(dtype=float), high.sum(dtype=float)):
            break
    return np.r_[left_ids[a], right_ids[b]], np.r_[graph @ right_copies[b], left_copies[a] @ graph], np.r_[low, high]


def pack(group: tuple, block: pa.Table) -> pa.Table:
    """The vectors of one block as a single row, with the cells that any of them reaches."""
    bits = np.frombuffer(b"".join(block.column("within").to_pylist()), np.uint8).reshape(block.num_rows, -1)
    plain = {c: [block.column(c).to_numpy().tobytes()] for c in ("id", "copies")}
    vectors = rows_of(block.column("vector").combine_chunks()).tobytes()
    reached = np.unpackbits(np.bitwise_or.reduce(bits, 0)).nonzero()[0]
    return pa.table({"cell": [group[0].as_py()], "place": [[g.as_py() for g in group]], "reached": [reached], **plain, "within": [bits.tobytes()], "vector": [vectors]})


def near_duplicates(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", least: float = 0.95, sample_rows: int = 5000) -> DataFrame:
    """``key``, ``n_links`` (other vectors with a cosine of at least ``least``), ``component_id`` (smallest key
    reachable by links) and ``kept`` for every vector.

    Equal vectors are first joined to one with a number of copies.  Pivots from a sample of at most ``sample_rows``
    vectors cut the rest into cells, and cells into blocks.  Two blocks meet if each has vectors that can have a partner
    in the other's cell, and only those are compared.  Blocks are read where they are stored, so the space needed grows
    with the vectors, however many cells one of them reaches.  Tasks return counts and one edge for each vector, not all
    pairs.  No choice of pivots loses a link: they only set the cost.

    Vectors that are null, empty, zero or not finite link with nothing.  All others have one length.  Keys are whole
    numbers and distinct.
    """
    spark = vectors.sparkSession
    marked = marked_vectors(vectors, key, column)
    marks = store(marked.select(key, "mark"), "vector-marks")
    own = F.col(key).cast("long")
    alike = marks.where("mark is not null").groupBy("mark").agg(F.min(own).alias("id"), F.count(F.lit(1)).alias("copies"))
    usable = marked.where("mark is not null")
    sample = usable.orderBy(F.xxhash64("mark")).limit(sample_rows).select("vector").toArrow().column(0).combine_chunks()
    if not len(sample):
        return marks.select(key, F.lit(0).cast("long").alias("n_links"), own.alias("component_id"), F.lit(True).alias("kept"))
    n, kind = alike.count(), rows_of(sample).dtype
    sample = unit_rows(rows_of(sample))
    size = max(1, min(BLOCK, BLOCK_BYTES // (sample.shape[1] * kind.itemsize)))
    # Cells as the root of the number of vectors, so that looking for a cell costs less than searching one.
    chosen = spread_pivots(sample, 1 + math.isqrt(n) // 8)
    radius = math.sqrt(2 - 2 * least)
    # Large cells are dealt to several tasks, by their share of the sample.
    shares = np.bincount((sample @ chosen.T).argmax(1), minlength=len(chosen)) / len(sample)
    pivots = spark.sparkContext.broadcast((chosen, 1 + (shares * n / size).astype(np.int64)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, within = reach(unit_rows(rows_of(batch.column("vector"))), pivots.value[0], radius)
                bits = pa.array([row.tobytes() for row in np.packbits(within, 1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home), pa.array(pivots.value[1][home]), bits], names=[*batch.schema.names, "cell", "shares", "within"])

    single = usable.groupBy("mark").agg(F.min(own).alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")).drop("mark")
    dealt = single.mapInArrow(deal, f"id long, copies long, vector {single.schema['vector'].dataType.simpleString()}, cell long, shares long, within binary")
    dealt = dealt.withColumn("share", F.pmod(F.xxhash64("id"), "shares")).repartition(8 + n // (32 * size), "cell", "share")
    number = F.row_number().over(Window.partitionBy("cell", "share").orderBy("id"))
    blocks = dealt.withColumn("block", F.floor((number - 1) / size)).groupBy("cell", "share", "block")
    blocks = store(blocks.applyInArrow(pack, "cell long, place array<long>, reached array<long>, id binary, copies binary, within binary, vector binary"), "vector-blocks")

    def side(row: dict, name: str, cell: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, copies = (np.frombuffer(row[name + c], np.int64) for c in ("id", "copies"))
        bits = np.frombuffer(row[name + "within"], np.uint8).reshape(len(ids), -1)
        reaches = (bits[:, cell // 8] >> (7 - cell % 8) & 1).astype(bool)
        return ids[reaches], unit_rows(np.frombuffer(row[name + "vector"], kind).reshape(len(ids), -1)[reaches]), copies[reaches]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                left, right = side(row, "a_", row["b_cell"]), side(row, "b_", row["a_cell"])
                found = link_block(*left, *right, least)
                if row["a_place"] == row["b_place"]:  # both sides are the same
                    found = [c[: len(c) // 2] for c in found]
                yield pa.RecordBatch.from_arrays([*map(pa.array, found)], names=["id", "links", "root"])

    a, b = (blocks.select(*(F.col(c).alias(name + c) for c in blocks.columns)) for name in ("a_", "b_"))
    meet = (F.col("a_place") <= F.col("b_place")) & F.array_contains("a_reached", F.col("b_cell")) & F.array_contains("b_reached", F.col("a_cell"))
    # This join reads the blocks again for each task; others would copy them for each meeting or send them to all machines.
    met = a.join(b.hint("shuffle_replicate_nl"), meet).drop("a_reached", "b_reached")
    found = store(met.mapInArrow(search, "id long, links long, root long"), "links")
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-components")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = alike.join(links, "id", "left").join(joined, F.col("id") == F.col("node"), "left")
    classes = classes.select("mark", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    rows = marks.join(classes, "mark", "left")
    component = F.coalesce("component_id", own)
    return rows.select(key, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (component == F.col(key)).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all embeddings, whatever their labels."""
    return near_duplicates(table(spark, folder, "embeddings"))
