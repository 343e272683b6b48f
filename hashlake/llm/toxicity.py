"""Toxic passages of documents, found as runs of words whose summed log-odds no clean text would reach."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.llm.common import table
from hashlake.llm.labelled import fold, training_sample

WORD = re.compile(r"[^\W\d_]+")
# Inflected words share their beginnings; a word not known as a whole counts as its longest known beginning.
STEMS = (6, 4)
# What a word without evidence takes from the passage it stands in.
GAP = 0.25


def units(word: str) -> tuple[str, ...]:
    """A word and its beginnings, longest first; beginnings end in ``*``."""
    return (word, *(word[:k] + "*" for k in STEMS if len(word) >= k))


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of units that speak for toxicity, and how sums of them are distributed over clean text.

    In clean text of n words, about ``k * n * exp(-decay * s)`` passages reach the sum s by chance.
    """

    odds: dict[str, float]
    decay: float
    k: float

    def of(self, word: str) -> float | None:
        return next((self.odds[u] for u in units(word) if u in self.odds), None)


def count_units(sample: DataFrame) -> DataFrame:
    """``unit``, ``toxic`` and ``clean``: the sample's documents of either label that hold each unit."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                seen[label != 0].update({u for w in set(WORD.findall(text.lower())) for u in units(w)})
                seen[label != 0][""] += 1
        names = list(seen[0] | seen[1])
        for at in range(0, len(names), 100_000):
            part = names[at : at + 100_000]
            yield pa.RecordBatch.from_pydict({"unit": part, "toxic": [seen[1][u] for u in part], "clean": [seen[0][u] for u in part]})

    return sample.mapInArrow(count, "unit string, toxic long, clean long").groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_lexicon(sample: DataFrame, prior: float = 20.0, least: float = 3.0, sure: float = 4.5) -> Lexicon:
    """Log-odds with a Dirichlet prior that follows each unit's overall share.

    A unit is kept if its log-odds reach ``least`` and its counts differ between the labels by ``sure`` standard
    deviations (the root of twice their log-likelihood ratio, which also holds for units that clean documents lack).
    Equal texts count once, so that words of one text copied a few times are no evidence, however rare a language is.
    A beginning is dropped where one whole word accounts for it.  The sample is bounded, and so are its units.  Without examples of both labels nothing is toxic.
    """
    counts = count_units(sample.dropDuplicates(["text", "label"]))
    total = counts.where("unit = ''").first()
    if total is None or not total.toxic or not total.clean:
        return Lexicon({}, 1.0, 1.0)
    portion = total.toxic / (total.toxic + total.clean)
    both = F.col("toxic") + F.col("clean")
    weight = both / (total.toxic + total.clean) * prior
    toxic, clean = F.col("toxic") + weight * portion, F.col("clean") + weight * (1 - portion)
    odds = F.log(toxic / total.toxic) - F.log(clean / total.clean)
    surprise = F.col("toxic") * F.log(F.col("toxic") / (both * portion)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - portion)))).otherwise(0)
    scored = counts.where((F.col("unit") != "") & (F.col("toxic") > 1)).select("unit", "toxic", odds.alias("odds"), (2 * surprise).alias("ratio"), (clean / total.clean).alias("chance"))
    found = scored.where((F.col("odds") >= least) & (F.col("ratio") >= sure**2)).collect()
    whole = Counter()
    for r in found:
        if not r.unit.endswith("*"):
            whole |= Counter({u: r.toxic for u in units(r.unit)[1:]})
    found = [r for r in found if whole[r.unit] < 0.9 * r.toxic]
    if not found:
        return Lexicon({}, 1.0, 1.0)
    # Chance of each unit at a word of clean text; documents count words by the hundred.
    steps = [(r.odds, r.chance / 100) for r in found]
    rest = max(0.0, 1 - sum(p for _, p in steps))
    low, high = 1e-6, 50.0
    for _ in range(80):
        mid = (low + high) / 2
        mean = rest * math.exp(-GAP * mid) + sum(p * math.exp(min(700.0, s * mid)) for s, p in steps)
        low, high = (mid, high) if mean < 1 else (low, mid)
    return Lexicon({r.unit: r.odds for r in found}, low, GAP)


def segments(scores: list[tuple[int, float]], gap: float = GAP) -> list[tuple[float, int, int]]:
    """All maximal scoring runs of a word sequence as (sum, first word, last word), in linear time.

    ``scores`` holds the places and scores of words that add to a run, in order; every other word takes ``gap``.  A
    run is maximal when no longer run around it has a higher sum and none of its own beginnings or ends takes away.
    """
    # Sums before and after the run, first and last word, and place of the nearest earlier run that starts lower.
    runs: list[tuple[float, float, int, int, int]] = []
    total, last = 0.0, -1
    for place, score in scores:
        total -= gap * (place - last - 1)
        before, total, first, last = total, total + score, place, place
        k = len(runs) - 1
        while True:
            # Runs passed over on the way start higher and stay as they are.
            while k >= 0 and runs[k][0] >= before:
                k = runs[k][4]
            if k < 0 or runs[k][1] >= total:
                break
            before, _, first, _, lower = runs[k]
            del runs[k:]
            k = lower
        runs.append((before, total, first, place, k))
    return [(after - before, first, end) for before, after, first, end, _ in runs]


def passages(text: str, lexicon: Lexicon, at_most: float = 1.0) -> tuple[int, list[tuple[float, int, int]]]:
    """Words of a text, and its passages as (number expected by chance, first word, last word), rarest first."""
    words = WORD.findall(text.lower())
    odds = {w: s for w in set(words) if (s := lexicon.of(w)) is not None}
    if not odds:
        return len(words), []
    runs = segments([(i, odds[w]) for i, w in enumerate(words) if w in odds])
    expected = ((lexicon.k * len(words) * math.exp(-lexicon.decay * s), a, b) for s, a, b in runs)
    return len(words), sorted(x for x in expected if x[0] <= at_most)


def toxic_score(expected: list[float]) -> float:
    """One less the chance that clean text holds so many passages so rare: for the r-th rarest, with e expected, at
    most e^r / r!.  The lowest of these counts."""
    chance = min((math.exp(min(0.0, r * math.log(max(e, 1e-300)) - math.lgamma(r + 1))) for r, e in enumerate(expected, 1)), default=1.0)
    return 1.0 - chance


def toxicity_lexicon(docs: DataFrame, labels: DataFrame, train_rows: int = 10_000) -> Lexicon:
    """The lexicon of at most ``train_rows`` labelled documents; a fifth of all documents is held out."""
    return fit_lexicon(training_sample(docs, labels, "toxic", fold("doc_id", 5) == 0, train_rows))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, score: str = "score", found: str = "passages") -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) and ``passages``: first and last word of every significant toxic passage.

    Null and empty texts have no passage and score 0.  Whole texts are read, however long.  Columns that have the
    names of the new ones are replaced.
    """
    docs = docs.drop(score, found)
    names = docs.columns
    none = F.array().cast("array<struct<expected: double, first: bigint, last: bigint>>")
    schema = docs.withColumns({score: F.lit(0.0), found: none}).schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("expected", pa.float64()), ("first", pa.int64()), ("last", pa.int64())]))
        for batch in batches:
            each = [passages(x or "", lexicon)[1] for x in batch.column("text").to_pylist()]
            scores = pa.array([toxic_score([p[0] for p in x]) for x in each], pa.float64())
            spans = pa.array([[dict(zip(("expected", "first", "last"), p)) for p in x] for x in each], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, scores, spans], names=[*names, score, found])

    return docs.mapInArrow(search, schema)


def toxicity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``passages`` of every document."""
    scored = score_toxicity(docs.select("doc_id", "text"), toxicity_lexicon(docs, labels))
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones."""
    return toxicity_of(table(spark, folder, "documents"), table(spark, folder, "labels"))
