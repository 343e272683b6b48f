"""Hard negatives for contrastive training: rows of other labels that come close to an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashlake.llm.common import store

# Rows whose dimensions lie side by side, and anchors that meet them at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 512
# Dimensions read between two looks at the bounds.
STEP = 8
# Scores are 64-bit whole numbers.
LARGEST = (1 << 63) - 1


def scan_dimensions(anchor: np.ndarray, columns: np.ndarray, lows: np.ndarray, highs: np.ndarray, bitmap: np.ndarray, windows: list[tuple[int, int]], k: int, keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, its ``k`` best rows of the bitmap by inner product with the anchor: places, scores.

    ``columns`` holds a dimension in each row, ``lows`` and ``highs`` its smallest and largest value.  Dimensions are
    read in falling order of the anchor's own magnitude, so what the rest can add or take away shrinks fast.  A row
    leaves the bitmap once its possible scores miss every window, or once ``k`` others surely beat it in each.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack([anchor * lows, anchor * highs]), 0)[:, order]
    rest_low, rest_high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in ends)
    rows = bitmap.nonzero()[0]
    scores = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        part = columns[read]
        scores += anchor[read] @ (part if len(rows) == part.shape[1] else part[:, rows])
        down, up = rest_low[min(at + STEP, len(order))], rest_high[min(at + STEP, len(order))]
        keep = np.zeros(len(rows), bool)
        for low, high in windows:
            inside = (scores + up >= low) & (scores + down <= high)
            sure = scores[(scores + down >= low) & (scores + up <= high)]
            if len(sure) > k:
                inside &= scores + up >= np.partition(sure, -k)[-k] + down
            keep |= inside
        rows, scores = rows[keep], scores[keep]
        if not len(rows):
            break
    found = []
    for low, high in windows:
        inside = ((scores >= low) & (scores <= high)).nonzero()[0]
        best = inside[np.lexsort((keys[rows[inside]], -scores[inside]))[:k]]
        found.append((rows[best], scores[best]))
    return found


def pack_columns(rows: DataFrame, block: Column) -> DataFrame:
    """One row for each block: keys, labels and the vectors, dimension by dimension, as bytes."""
    kinds = {"key": np.int64, "label": np.int64}

    def pack(group: tuple, block: pa.Table) -> pa.Table:
        vectors = np.array(block.column("vector").to_pylist(), np.int64).T
        plain = [block.column(c).to_numpy().astype(kind).tobytes() for c, kind in kinds.items()]
        windows = block.column("windows").to_pylist()
        return pa.table({"size": [group[0].as_py()], "block": [group[1].as_py()], "keys": [plain[0]], "labels": [plain[1]], "vectors": [vectors.tobytes()], "windows": pa.array([windows], pa.list_(pa.list_(pa.list_(pa.int64()))))})

    rows = rows.select("key", "label", "vector", "windows", F.size("vector").cast("long").alias("size"), block.alias("block"))
    return rows.groupBy("size", "block").applyInArrow(pack, "size long, block long, keys binary, labels binary, vectors binary, windows array<array<array<long>>>")


def meet(blocks: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor``, ``window`` (its place among the anchor's), ``key`` and ``score``: the ``k`` best rows of each window.

    Every block of rows meets every block of anchors, which are a stated share of the rows.  Only the ``k`` best of
    each meeting are shuffled.
    """
    number = blocks.agg(F.max("block")).first()[0]
    spread = (number or 0) + 1
    packed = pack_columns(anchors, F.pmod(F.xxhash64("key"), F.lit(1 + anchors.count() // BLOCK_ANCHORS)))
    packed = packed.select("size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1))).alias("block"), *(F.col(c).alias(f"anchor_{c}") for c in ("keys", "labels", "vectors", "windows")))
    met = blocks.drop("windows").repartition(2 * spread, "size", "block").join(packed.repartition(2 * spread, "size", "block"), ["size", "block"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, labels, own_keys, own_labels = (np.frombuffer(row[c], np.int64) for c in ("keys", "labels", "anchor_keys", "anchor_labels"))
                columns, own = (np.frombuffer(row[c], np.int64).reshape(row["size"], -1) for c in ("vectors", "anchor_vectors"))
                if int(np.abs(columns).max()) * int(np.abs(own).max()) * row["size"] < 1 << 52:
                    columns, own = columns.astype(float), own.astype(float)  # exact as well, and faster
                lows, highs, out = columns.min(1), columns.max(1), []
                for i, (key, label, windows) in enumerate(zip(own_keys, own_labels, row["anchor_windows"])):
                    bitmap = (labels == label) == same_label
                    bitmap &= keys != key
                    for w, (place, score) in enumerate(scan_dimensions(own[:, i], columns, lows, highs, bitmap, windows, k, keys)):
                        out.append((np.full(len(place), key), np.full(len(place), w), keys[place], score.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["anchor", "window", "key", "score"])

    found = met.mapInArrow(search, "anchor long, window long, key long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", column: str = "embedding", positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components count as whole 256ths, rounded down, so scores are exact inner products; higher ones come first, and the
    smaller key among equal ones.  An anchor's positives are its best other rows of the same label.  For each of them,
    the negatives are the best rows of other labels that score at least ``lowest`` and at most ``highest`` percent of
    the positive's score: close, but not so close that they may be unlabelled positives.

    Rows take no part if the key or the label is null, or if the vector is null, empty, has a null or non-finite
    component or one so large that scores pass 64 bits.  Vectors are compared with those of their own length.  Keys are
    distinct whole numbers.  An empty table gives an empty result, and other columns are ignored.
    """
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * 256))
    usable = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * 256 < F.sqrt(F.lit(float(LARGEST)) / F.size(column)) - 1))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(column) > 0) & usable)
    nothing = F.lit(None).cast("array<array<long>>")
    rows = store(rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("anchor"), nothing.alias("windows")), "whole-vectors")
    blocks = store(pack_columns(rows, F.pmod(F.xxhash64("key"), F.lit(1 + rows.count() // BLOCK_ROWS))), "vector-columns")
    anchors = rows.where("anchor")
    everything = F.array(F.array(F.lit(-LARGEST), F.lit(LARGEST)))
    near = store(meet(blocks, anchors.withColumn("windows", everything), True, positives), "positives")
    # Whole percents, rounded towards the inside of the window.
    percent = lambda n: F.col("score").cast("decimal(19,0)") * n / 100
    window = F.array(F.ceil(percent(lowest)).cast("long"), F.floor(percent(highest)).cast("long"))
    wanted = near.groupBy(F.col("anchor").alias("key")).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", window.alias("window")))), lambda x: x["window"]).alias("windows"))
    far = meet(blocks, anchors.drop("windows").join(wanted, "key"), False, negatives)
    near = near.select(F.col("anchor"), (F.col("rank") - 1).alias("window"), F.col("key").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(near, ["anchor", "window"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
