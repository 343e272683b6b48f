"""Licence notices in documents, by fixed phrases and by likeness to known notices."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashlake.llm.common import table

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Known notices and the label of each, in the words that stand in documents.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by nd 4 0": "cc-by-nd-4.0",
}

# Texts are read as blocks of so many words, each starting halfway through the one before.
BLOCK = 60


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, although ``use`` reads it for every array element."""
    return F.transform(F.array(value), use)[0]


def phrase_places(words: Column, phrase: str) -> Column:
    """Places (from 0) at which the phrase's words stand one after the other."""
    parts = phrase.split(" ")

    def search(w: Column) -> Column:
        def here(i: Column) -> Column:
            found = F.lower(F.get(w, i)) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                found &= F.lower(F.get(w, i + k)) == part
            return found

        starts = F.sequence(F.lit(0), F.size(w) - len(parts))
        return F.when(F.size(w) >= len(parts), F.filter(starts, here)).otherwise(F.array().cast("array<int>"))

    return _once(words, search)


def find_phrases(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``base``, the labels found."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<int>")
    rows = docs.select("doc_id", text.alias("text"), F.size(words_of(text)).cast("long").alias("n_words"))
    # The words of a text are compared one by one only where a quick search finds the phrase.
    places = {p: F.when(F.col("text").rlike("(?i)" + p.replace(" ", BETWEEN)), phrase_places(words_of(F.col("text")), p)).otherwise(none) for p in phrases}
    rows = rows.select("doc_id", "n_words", F.array(*places.values()).alias("places"))
    every = F.flatten("places")
    labels = F.array(*(F.when(F.size(F.col("places")[k]) > 0, F.lit(label)) for k, label in enumerate(phrases.values())))
    return rows.select(
        "doc_id", "n_words", F.size(every).cast("long").alias("n_base"), F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"), F.array_compact(labels).alias("base"),
    )


def token_spread(docs: DataFrame, tokens: list[str]) -> dict[str, int]:
    """In how many documents each of a few tokens stands."""
    found = F.array_intersect(words_of(F.lower("text")), F.array(*map(F.lit, tokens)))
    return dict(docs.select(F.explode(found).alias("token")).groupBy("token").count().collect())


def similar_blocks(docs: DataFrame, notices: dict[str, str], least: float = 0.8) -> DataFrame:
    """``doc_id``, ``block`` (its words), ``label`` and ``share`` for every block that holds at least ``least`` of a
    notice's different words, once for each label.

    A notice with all words of another and more (cc-by-sa beside cc-by) counts only where the first word more stands
    by its place.  It then takes the other's place, unless that one also stands there word for word.

    With the notices' words ordered from rarest to most frequent over all documents, a block that holds enough of a
    notice holds one of its first words: only lines with such a word are split into blocks, and only blocks that
    have one meet the notice.  The first common word bounds how much can still follow, and so does the block's size.
    """
    sets = {text: sorted(set(text.split(" "))) for text in notices}
    spread = token_spread(docs, sorted(set().union(*sets.values())))
    index = []
    for text, tokens in sets.items():
        ordered = sorted(tokens, key=lambda t: (spread.get(t, 0), t))
        need = math.ceil(least * len(tokens))
        order = text.split(" ")
        more = {order.index(w): notices[t] for t, own in sets.items() if set(own) < set(tokens) for w in order if w not in own}
        near = f" {order[min(more) - 1]} ([^ ]+ )?{order[min(more)]} " if more else ""
        index += [(ordered[k], k, ordered, need, notices[text], f" {text} ", near, sorted(set(more.values()))) for k in range(len(tokens) - need + 1)]
    known = docs.sparkSession.createDataFrame(index, "token string, place int, notice array<string>, need int, label string, whole string, near string, replaces array<string>")
    rare = "(?i)(?<![0-9a-z])(" + "|".join(sorted({row[0] for row in index})) + ")(?![0-9a-z])"
    # Notices run over line ends, so the whole text is cut; single lines are cut too, as one may lie across two blocks.
    parts = F.concat(F.array("text"), F.filter(F.split("text", "\n"), lambda line: line.rlike(rare)))
    rows = docs.where(F.col("text").rlike(rare)).select("doc_id", F.explode(parts).alias("part"))
    rows = rows.select("doc_id", words_of(F.lower("part")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - BLOCK // 2), F.lit(BLOCK // 2))
    blocks = rows.select("doc_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, BLOCK))).alias("block"))
    blocks = blocks.select("doc_id", "block", F.array_distinct("block").alias("tokens"))
    meeting = blocks.withColumn("token", F.explode(F.array_intersect("tokens", F.array(*(F.lit(t) for t in sorted({row[0] for row in index})))))).join(F.broadcast(known), "token")
    meeting = meeting.where((F.size("tokens") >= F.col("need")) & (F.size("notice") - F.col("place") >= F.col("need")))
    common = F.size(F.array_intersect("tokens", "notice"))
    scored = meeting.withColumn("common", common).where("common >= need")
    plain = F.concat(F.lit(" "), F.array_join("block", " "), F.lit(" "))
    scored = scored.withColumn("plain", plain).where("near = '' or plain rlike near")
    one = F.struct("label", (F.col("common") / F.size("notice")).alias("share"), F.contains("plain", "whole").alias("whole"), "replaces")
    found = scored.groupBy("doc_id", "block").agg(F.collect_set(one).alias("found"))
    kept = F.filter("found", lambda n: n["whole"] | ~F.array_contains(F.flatten("found.replaces"), n["label"]))
    return found.select("doc_id", "block", F.explode(kept).alias("n")).groupBy("doc_id", "block", "n.label").agg(F.max("n.share").alias("share"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row for each document: its words, places and labels of the phrases, labels of both ways, and ``score``.

    ``score`` is 1 where a phrase stands, else the largest share of a notice that one block holds, else 0.  Null
    and empty texts have no words, places or labels.  Rows that repeat a ``doc_id`` share the labels of its blocks.
    """
    blocks = similar_blocks(docs, notices).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    rows = find_phrases(docs, phrases).join(blocks, "doc_id", "left")
    both = F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))
    text = {name: F.array_join(F.array_sort(F.array_distinct(labels)), ",") for name, labels in (("base_labels", F.col("base")), ("labels", both))}
    score = F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0)))
    return rows.select("doc_id", "n_words", "n_base", "first_word", "last_word", *(c.alias(n) for n, c in text.items()), score.alias("score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan_licenses(table(spark, folder, "documents"))
