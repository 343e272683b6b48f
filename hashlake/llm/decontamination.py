"""Benchmark questions in documents, also where their numbers, names or quantities were changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.llm.common import table

UNITS = "km|cm|mm|m|kg|g|mg|lb|lbs|oz|l|ml|s|ms|min|h|hours|minutes|seconds|days|weeks|months|years|miles|feet|inches|percent|dollars|euros"
# Kinds of slots and the words that fill them.  A name is a capitalised word inside a sentence.  Elsewhere, as at its
# start, a capitalised word may be a name or not.
SLOTS = {
    "unit": rf"(?<=\d ?)((?:{UNITS})(?![\p{{L}}\p{{N}}]))",
    "number": r"(?<![\p{L}\p{N}])(\d(?:[\d.,:]*\d)?)",
    "name": r"(?<=[\p{Ll},;] )(\p{Lu}\p{Ll}+)",
    "start": r"(?<![\p{L}\p{N}\x02])(\p{Lu}\p{Ll}+)",
}
# Word ends: all but letters, digits and the marks inside numbers.
BREAK = r"[^\p{L}\p{N}\x01\x02.,:]+|[.,:](?!\p{N})|(?<!\p{N})[.,:]"
WINDOW = 8
# Different ordinary words, those that fill no slot, that a window and a whole match must hold.
WINDOW_WORDS, MATCH_WORDS = 3, 5
# Bytes of benchmark text whose windows every executor gets at a time.
BENCHMARK_BYTES = 1_000_000


def template_words(text: Column) -> Column:
    """Words of a text in small letters, without the marks around them.

    A word that fills a slot is written as the slot's kind and the word, between control characters.
    """
    for kind, pattern in SLOTS.items():
        text = F.regexp_replace(text, pattern, f" \x01{kind}\x02$1 ")
    return F.filter(F.split(F.lower(text), BREAK), lambda w: w != "")


def is_start(word: Column) -> Column:
    return F.startswith(word, F.lit("\x01start\x02"))


def as_word(word: Column) -> Column:
    return F.substring_index(word, "\x02", -1)


def as_name(word: Column) -> Column:
    return F.concat(F.lit("\x01name\x02"), as_word(word))


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id``, ``item_place`` and ``words`` of every run of ``size`` template words, once for each way to read its
    words that may be names."""
    rows = benchmark.select("item_id", template_words(F.coalesce("text", F.lit(""))).alias("all")).where(F.size("all") >= size)
    rows = rows.select("item_id", "all", F.explode(F.sequence(F.lit(0), F.size("all") - size)).alias("item_place"))
    rows = rows.select("item_id", "item_place", F.slice("all", F.col("item_place") + 1, size).alias("words"))
    for k in range(size):
        word = F.col("words")[k]
        read = F.when(is_start(word), F.array(as_name(word), as_word(word))).otherwise(F.array(word))
        rows = rows.withColumn("read", F.explode(read))
        rows = rows.withColumn("words", F.transform("words", lambda w, i: F.when(i == k, F.col("read")).otherwise(w))).drop("read")
    return rows


def document_words(docs: DataFrame, common: list[str]) -> DataFrame:
    """``doc_id`` and template ``words``.  Capitalised words that may be names are, unless they are ``common``."""
    read = lambda w: F.when(is_start(w), F.when(as_word(w).isin(common), as_word(w)).otherwise(as_name(w))).otherwise(w)
    return docs.select("doc_id", F.transform(template_words(F.coalesce("text", F.lit(""))), read).alias("words"))


def windows(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``key``, ``hash``, ``place`` and ``slots`` of every run of ``size`` of the ``words``."""
    def cut(t: Column) -> Column:
        def window(i: Column) -> Column:
            return F.struct(F.xxhash64(F.slice(t["kinds"], i + 1, size)).alias("hash"), i.alias("place"), F.slice(t["values"], i + 1, size).alias("slots"))

        return F.when(F.size(t["kinds"]) >= size, F.transform(F.sequence(F.lit(0), F.size(t["kinds"]) - size), window))

    # Each word is read once, not once for each window that holds it.
    read = F.transform(F.array("words"), lambda w: F.struct(F.transform(w, lambda x: F.substring_index(x, "\x02", 1)).alias("kinds"), F.transform(w, lambda x: F.when(F.startswith(x, F.lit("\x01")), as_word(x))).alias("values")))
    return rows.select(key, F.explode(F.transform(read, cut)[0]).alias("w")).select(key, "w.*")


def exact_leaks(docs: DataFrame, items: DataFrame, size: int) -> DataFrame | None:
    """``doc_id``, ``item_id`` and ``first_word`` of ``items`` (``item_id``, ``all`` words) that documents hold word for
    word; None without items.

    An item is cut into pieces of ``size`` words, the last ending with the item; all must stand at their places.
    """
    n = F.least(F.size("all"), F.lit(size))
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), F.size("all") - n, n), F.array(F.size("all") - n)))
    items = items.where(F.size("all") > 0).select("item_id", F.transform("all", as_word).alias("all"))
    pieces = items.select("item_id", "all", n.alias("n"), F.size(starts).alias("pieces"), F.explode(starts).alias("item_place"))
    pieces = pieces.select("item_id", "n", "pieces", "item_place", F.xxhash64(F.slice("all", F.col("item_place") + 1, F.col("n"))).alias("hash"))
    lengths = [r.n for r in pieces.select("n").distinct().collect()]  # up to ``size`` of them
    if not lengths:
        return None

    def runs(w: Column, n: int) -> Column:
        starts = F.when(F.size(w) >= n, F.sequence(F.lit(0), F.size(w) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.lit(n).alias("n"), F.xxhash64(F.slice(w, i + 1, n)).alias("hash"), i.alias("place")))

    words = F.transform(template_words(F.coalesce("text", F.lit(""))), as_word)
    every = F.transform(F.array(words), lambda w: F.concat(*(runs(w, n) for n in sorted(lengths))))[0]
    met = docs.select("doc_id", F.explode(every).alias("run")).select("doc_id", "run.*").join(F.broadcast(pieces), ["n", "hash"])
    whole = met.groupBy("doc_id", "item_id", "pieces", (F.col("place") - F.col("item_place")).alias("first_word")).agg(F.count_distinct("item_place").alias("found"))
    return whole.where("found = pieces").groupBy("doc_id", "item_id").agg(F.min("first_word").alias("first_word"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, least_words: int = 13, consistent: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id``, ``item_id``, ``shared_windows``, ``coverage``
    (share of the item's windows found), ``first_word`` (its place in the document) and ``changed`` (whether slots
    hold other values than the item's).

    Both sides are read as templates and joined by hashes of ``size`` consecutive template words.  A pair counts with
    ``least_words`` words in shared windows, or all of a shorter item, and only if equal values of the item's slots
    became equal values in the document for a share ``consistent`` of them: a question with other numbers uses each
    new number wherever the old one stood.  Each copy of an item in a document is judged by itself, so that a second
    copy with other values takes nothing from the first; parts of a copy with words put in or left out are joined,
    longest first, as far as their values agree.

    A name may also start a sentence.  There, a document's capitalised word is taken for a name unless the items have
    it in small letters; what an item has there matches both a name and the word itself.

    Lists of numbers or names all fit one template, so only windows with ``WINDOW_WORDS`` different ordinary words are
    joined, and a match needs ``MATCH_WORDS`` of them.  Items that can't have so many, and those under ``size`` words,
    count only word for word, as one window.

    Null or empty texts on either side match nothing.  Repeated items are reported under each of their ids; repeated
    documents count once for each ``doc_id``.  A large benchmark is dealt with in blocks of ``BENCHMARK_BYTES``, each
    with a pass over the documents.
    """
    blocks = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BENCHMARK_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (leaks_of_block(docs, benchmark.where(block == i), size, least_words, consistent) for i in range(blocks)))


def leaks_of_block(docs: DataFrame, benchmark: DataFrame, size: int, least_words: int, consistent: float) -> DataFrame:
    """``find_leaks`` for as many items as every task can hold."""
    items = item_windows(benchmark, size)
    small = benchmark.select(F.explode(template_words(F.col("text"))).alias("word")).where(~F.startswith("word", F.lit("\x01")))
    common = [r.word for r in small.distinct().collect()]
    ordinary = F.array_distinct(F.filter("words", lambda w: ~F.startswith(w, F.lit("\x01"))))
    items = items.withColumn("plain", ordinary).where(F.size("plain") >= WINDOW_WORDS)
    items = windows(items.select(F.struct("item_id", "item_place", "plain").alias("item"), "words"), "item", size).select("item.*", "hash", F.col("slots").alias("item_slots"))
    words_held = F.size(F.array_distinct(F.flatten(F.collect_set("plain"))))
    total = items.groupBy("item_id").agg(F.count_distinct("item_place").alias("windows"), words_held.alias("held")).where(F.col("held") >= MATCH_WORDS).drop("held")
    total = F.broadcast(total)
    items = items.join(total.select("item_id"), "item_id", "left_semi")
    met = windows(document_words(docs, common), "doc_id", size).join(F.broadcast(items), "hash").drop("hash")
    old, new = (F.coalesce(c, F.array().cast("array<string>")) for c in ("item_slots", "slots"))
    values = F.filter(F.zip_with(old, new, lambda old, new: F.struct(old.alias("old"), new.alias("new"))), lambda v: v["old"].isNotNull())
    # Windows that lie equally far apart on both sides belong to one copy of the item.
    copies = met.groupBy("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"), F.min("place").alias("first_word"), F.array_distinct(F.flatten(F.collect_set(values))).alias("values"),
        F.array_distinct(F.flatten(F.collect_set("plain"))).alias("plain"),
    )
    changed = F.exists("values", lambda v: v["old"] != v["new"])
    copy = F.struct((-F.size("places")).alias("rank"), changed.alias("changed"), "first_word", "places", "values", "plain")
    found = copies.groupBy("doc_id", "item_id").agg(F.array_sort(F.collect_list(copy)).alias("copies")).join(total, "item_id")
    needed = F.least(F.col("windows"), F.lit(least_words - size + 1))
    # Few pairs share so many windows; only their slots are compared.
    found = found.where(F.size(F.array_distinct(F.flatten("copies.places"))) >= needed)

    def agree(values: Column) -> Column:
        return F.size(F.array_distinct(F.transform(values, lambda v: v["old"]))) >= consistent * F.size(values)

    def joined(one: Column, other: Column) -> Column:
        return F.struct(
            F.least(one["first_word"], other["first_word"]).alias("first_word"), F.array_union(one["places"], other["places"]).alias("places"),
            F.array_union(one["values"], other["values"]).alias("values"), F.array_union(one["plain"], other["plain"]).alias("plain"),
        )

    def add(one: Column, other: Column) -> Column:
        return F.when(((F.size(one["places"]) < needed) | (F.size(one["plain"]) < MATCH_WORDS)) & agree(F.array_union(one["values"], other["values"])), joined(one, other)).otherwise(one)

    nothing = F.struct(F.lit(None).cast("int").alias("first_word"), F.array().cast("array<int>").alias("places"), F.filter(F.col("copies")[0]["values"], lambda v: F.lit(False)).alias("values"), F.array().cast("array<string>").alias("plain"))
    ways = F.array(F.aggregate("copies", nothing, add), F.aggregate("copies", nothing, joined))
    found = found.withColumn("way", F.get(F.filter(ways, lambda w: (F.size(w["places"]) >= needed) & (F.size(w["plain"]) >= MATCH_WORDS) & agree(w["values"])), F.lit(0))).where("way is not null")
    shared = F.size("way.places").cast("long")
    changed = F.exists("way.values", lambda v: v["old"] != v["new"])
    found = found.select("doc_id", "item_id", shared.alias("shared_windows"), (shared / F.col("windows")).alias("coverage"), "way.first_word", changed.alias("changed"))
    rest = benchmark.select("item_id", template_words(F.coalesce("text", F.lit(""))).alias("all")).join(total.select("item_id"), "item_id", "left_anti")
    short = exact_leaks(docs, rest, size)
    if short is None:
        return found
    return found.unionByName(short.select("*", F.lit(1).cast("long").alias("shared_windows"), F.lit(1.0).alias("coverage"), F.lit(False).alias("changed")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
