"""Text operators against brute force, round trips and held-out accuracy.  All rows are made up for the tests."""

from __future__ import annotations

import json
import os
import random
import time
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashlake.llm import vectors
from hashlake.llm.common import mark_keys, without_keys
from hashlake.llm.decontamination import find_leaks
from hashlake.llm.licenses import scan_licenses
from hashlake.llm.packing import SequencePlan, WordIds, pack_table
from hashlake.llm.pseudo_likelihood import score_documents
from hashlake.llm.quality import quality_of
from hashlake.llm.sharding import interleave_shards
from hashlake.llm.shingle_join import Marks, linked_sets, near_documents
from hashlake.llm.tool_calls import argument_faults, link_tool_calls
from hashlake.llm.toxicity import fit_lexicon, segments, toxicity_of
from hashlake.llm.vectors import near_duplicates
from hashlake.session import checkpoint_root

ODD = ["", None, "a", "a b", "the  same\twords", "THE same words", "\x00 é́ \U0001f600", "long " * 30_000]


def documents(spark, texts):
    return spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("score", F.lit("clash"))


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_packing_round_trip(spark):
    rng = random.Random(1)
    texts = [*ODD, *(" ".join(rng.choice(["Cat,", "dog", "été.", "don't", "42"]) for _ in range(rng.randint(0, 300))) for _ in range(60))]
    rows = pack_table(documents(spark, texts), capacity=256).collect()
    ids = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = [[*e.ids, 1] for e in ids.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    sequences = {}
    for r in rows:
        part = np.array(plain[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(part) == r.length <= 256 and zlib.crc32(part.tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, plain))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_plan_fills_gaps_exactly():
    plan = SequencePlan({60: 10, 40: 10, 50: 4, 30: 2, 20: 4, 3: 1}, 100)
    assert plan.sequences == 14 and not any(plan.left)


def test_shards_share_the_mixture(spark):
    rows = spark.range(803).select("id", F.when(F.col("id") % 3 > 0, "big").when(F.col("id") % 2 > 0, "small").alias("source"))
    got = interleave_shards(rows, "id", "source", 8).collect()
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len({r.id for r in got}) == 803
    assert all(sorted(r.slot for r in got if r.shard == k) == [*range(n)] for k, n in sizes.items())
    big = Counter(r.shard for r in got if r.source == "big").values()
    assert max(big) - min(big) <= 2
    assert interleave_shards(rows.limit(0), "id", "source", 8).count() == 0


def test_shingle_join_matches_brute_force(spark):
    rng = random.Random(2)
    base = [[str(rng.randrange(10**6)) for _ in range(n)] for n in (12, 40, 90)]
    texts = [*ODD]
    for _ in range(80):
        words = [*rng.choice(base)]
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            words[rng.choice([0, -1, rng.randrange(len(words))])] = str(rng.random())
        texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = [x.decode().lower() for x in (t or "").encode().split()]
        sets.append({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    low = [*range(len(texts))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 10 * len(a & b) >= 9 * len(a | b) and low[i] != low[j]:
                x, y = sorted((low[i], low[j]))
                low = [x if v == y else v for v in low]
    got = {r.doc_id: r for r in near_documents(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == low
    assert [got[i].n_shingles for i in range(len(texts))] == [*map(len, sets)]
    assert near_documents(documents(spark, ["x"]).limit(0)).count() == 0


def test_trie_finds_all_links():
    sets = [np.arange(k, k + 20, dtype=np.uint64) for k in (0, 1, 2, 50, 51, 200)]
    assert linked_sets(sets, Fraction(9, 10)).tolist() == [0, 0, 0, 3, 3, 5]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    v = np.repeat(rng.normal(size=(40, 8)), 6, 0) + rng.normal(size=(240, 8)) * 0.15
    v[5] = v[6]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1e300] * 8, [1e-300] * 8]
    rows = [*enumerate([*v.tolist(), *odd])]
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(240)] == (link.sum(1) - 1).tolist()
    low = np.arange(240)
    for _ in range(240):
        low = np.array([low[x].min() for x in link])
    assert [got[i].component_id for i in range(240)] == low.tolist()
    assert [got[240 + i].n_links for i in range(8)] == [0] * 6 + [1, 1]


def test_vector_join_stores_each_vector_once_however_many_cells_it_reaches(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 300)
    v = np.random.default_rng(5).normal(size=(4000, 64))
    v[2000:] = v[:2000] + 0.01 * v[2000:]
    folder = Path(checkpoint_root(spark).removeprefix("file:"), "hashlake")
    files = lambda: {f: f.stat().st_size for f in folder.rglob("*.parquet")}
    before = files()
    found = near_duplicates(spark.createDataFrame([*enumerate(v.tolist())], "vec_id long, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 1, i % 2000) for i in range(4000)}
    assert sum(size for f, size in files().items() if f not in before) < 1.5 * v.nbytes


def test_classifiers_on_held_out_documents(labelled):
    docs, labels = labelled
    for scores, label in ((quality_of(docs, labels), "quality"), (toxicity_of(docs, labels), "toxic")):
        rows = scores.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
        assert sum(r[0] == r[1] for r in rows) >= 0.9 * len(rows) > 0
        assert scores.where("score not between 0 and 1 or score is null").count() == 0


def test_toxic_words_of_a_small_language_count(spark):
    rows = [(f"vile {i}", 1) for i in range(400)] + [(f"fine day {i}", 0) for i in range(3600)]
    rows += [(f"ruin {'x' * i}", 1) for i in range(1, 9)] + [("one copied text", 1)] * 20
    odds = fit_lexicon(spark.createDataFrame(rows, "text string, label int")).odds
    assert {"vile", "ruin"} <= set(odds) and not {"one", "copied", "text"} & set(odds)


def test_segments_are_maximal():
    assert segments([(0, 1.0), (2, 1.0), (50, 3.0)], gap=0.5) == [(1.5, 0, 2), (3.0, 50, 50)]
    rng = random.Random(8)
    for _ in range(300):
        scores = [(i, rng.randint(1, 9)) for i in range(30) if rng.random() < 0.4]
        values = [dict(scores).get(i, -2) for i in range(30)]

        def best(low, high):  # the highest sum, the shortest and first of equal ones, and then what lies beside it
            runs = [(-sum(values[a:b]), b - a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            if not runs or (top := min(runs))[0] >= 0:
                return []
            return [*best(low, top[2]), (-top[0], top[2], top[3] - 1), *best(top[3], high)]

        assert segments(scores, gap=2) == best(0, 30)


def test_segments_take_time_by_their_number():
    seconds = []
    for n in (20_000, 40_000):
        scores = [(i * (2 + i // 100), 1.0) for i in range(n)]  # every hit is a run of its own
        began = time.process_time()
        assert len(segments(scores, gap=1.0)) == n
        seconds.append(time.process_time() - began)
    assert seconds[1] < 3 * seconds[0] + 0.05


def test_license_places_and_labels(spark):
    texts = [*ODD, "CC-BY cc by 4.0", "x\nLicensed under the Apache License, Version 2.0.", "All rights\nreserved; all rights reserved"]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [got[i].n_words for i in range(8)] == [0, 0, 1, 2, 3, 3, 2, 30_000]
    assert (got[8].n_base, got[8].first_word, got[8].last_word, got[8].base_labels) == (2, 0, 2, "cc-by")
    assert (got[9].n_base, got[9].first_word, got[9].labels) == (0, None, "apache-2.0")
    assert (got[10].n_base, got[10].first_word, got[10].last_word) == (2, 0, 3)


def test_wrapped_notices_are_found(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy"
    filler = "word\n" * 45
    got = {r.doc_id: r.labels for r in scan_licenses(documents(spark, [bsd, mpl, filler + bsd + "\n" + filler])).collect()}
    assert got == {0: "bsd", 1: "mpl-2.0", 2: "bsd"}


def test_every_notice_of_a_dual_licence_counts(spark):
    texts = ["Dual licensed under the MIT license or the Apache License, Version 2.0", "Licensed under CC BY 4.0 nd", "Licensed under CC BY-SA 4.0",
             "Licensed under CC BY 4.0, images licensed under CC BY-SA 4.0"]
    got = {r.doc_id: r.labels for r in scan_licenses(documents(spark, texts), phrases={"none of these": "x"}).collect()}
    assert got == {0: "apache-2.0,mit", 1: "cc-by-4.0", 2: "cc-by-sa-4.0", 3: "cc-by-4.0,cc-by-sa-4.0"}


def test_changed_questions_are_found(spark):
    item = "Anna walks to school with Peter and buys 12 apples for 3 dollars each, then Peter eats 12 of the apples at home"
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    changed = item.replace("Peter", "Mary").replace("12", "15")
    mixed = item.replace("with Peter", "with Mary").replace("buys 12", "buys 19").replace("for 3", "for 8")
    got = find_leaks(documents(spark, [*ODD, f"Intro. {changed}.", item, mixed]), items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {(8, 7, True), (9, 7, False)}


def test_each_copy_of_a_question_is_judged_by_itself(spark):
    item = "Anna walks to school with Peter and buys 12 apples for 3 dollars each, then Peter eats 12 of the apples at home"
    other = item.replace("Peter", "Mary").replace("12", "15").replace("for 3", "for 8")
    repeats = "the list holds " + " and ".join(f"then {n} red balls" for n in range(20, 32))
    split = "we saw that 4 big dogs ran off to 7 small farms where 9 old men sat and told 3 long tales of home"
    texts = [f"{item}. {other}.", repeats, split.replace("farms where", "farms far away where"), f"{other}. {item.replace('for 3', 'for 5')}."]
    items = spark.createDataFrame([(7, item), (8, repeats), (9, split)], "item_id long, text string")
    got = find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {(0, 7, False), (1, 8, False), (2, 9, False), (3, 7, True)}
    assert all(r.coverage == 1 for r in got if r.doc_id < 2)


def test_names_at_sentence_starts_may_change(spark):
    tom = "Tom has 5 apples. Tom buys 3 more. Tom eats 2. How many apples does Tom have?"
    short = "Maria sells old books at the big market"
    plain = "apples from the old garden are sold by the road on warm days"
    texts = [tom.replace("Tom", "Ann"), short.replace("Maria", "Olga"), short, plain.capitalize(), plain, "Calculate: " + tom.replace("How", "how")]
    items = spark.createDataFrame([(7, tom), (8, short), (9, plain)], "item_id long, text string")
    got = find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {(0, 7, True), (1, 8, True), (2, 8, False), (3, 9, False), (4, 9, False), (5, 7, False)}
    assert all(r.coverage == 1 for r in got)


def test_lists_are_no_leaks_of_other_lists(spark):
    sort = "Sort these numbers: 5 3 8 1 9 2 7 4 6 12 11 15 13"
    team = "Anna Bauer, Tom Fischer, Lena Wolf, Paul Koch, Nina Berg, Karl Lang, Ida Roth"
    items = spark.createDataFrame([(7, sort), (8, team)], "item_id long, text string")
    rain = "Rainfall by month: 4 8 2 6 9 12 14 11 7 5 3 2 1 8 9 4 5 6"
    texts = [rain, "Players: Max Kern, Eva Busch, Jan Haas, Mia Vogel, Tim Frank, Lea Otto, Ben Graf", f"Task. {sort}!", f"We met {team}.", sort.replace("12", "10")]
    got = find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in got} == {(2, 7, False), (3, 8, False)} and len(got) == 2


def test_short_questions_are_found_word_for_word(spark):
    items = spark.createDataFrame([(7, "Who wrote Faust?"), (8, "What is 7 + 5?"), (9, "?")], "item_id long, text string")
    texts = [*ODD, "Quiz: who wrote FAUST, and when?", "what is 7 + 6? What is 7 + 5? What is 7 + 5?", "Who wrote Emma?"]
    got = find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.changed) for r in got} == {(8, 7, 1, False), (9, 8, 4, False)} and len(got) == 2


def test_scores_prefer_the_usual_order(spark):
    words = "the cat sat on the mat and the dog lay by the door".split()
    shuffled = random.Random(4).sample(words, len(words))
    texts = [" ".join(words)] * 300 + [" ".join(shuffled), *ODD]
    got = {r.doc_id: r for r in score_documents(documents(spark, texts)).collect()}
    assert got[0].log_likelihood > got[300].log_likelihood
    assert (got[301].n_words, got[301].log_likelihood, got[301].per_word) == (0, 0.0, None)


def test_calls_are_linked_in_order(spark):
    calls = [("b", "sum", '{"of":"${a}"}'), ("a", "get", '{"z":1,"id":2}')]
    rows = [(1, 0, "assistant", "x", calls, None), (1, 1, "tool", "two", [], "a"), (1, 2, "tool", "one", [], "b"), (1, 3, "tool", "lost", [], "q")]
    kind = "conv_id long, turn long, role string, text string, calls array<struct<id: string, name: string, arguments: string>>, call_id string"
    schemas = {"sum": {"required": ["of"], "properties": {"of": {"type": "number"}}}, "get": {"properties": {"id": {"type": "string"}}}}
    got = {r.turn: r for r in link_tool_calls(spark.createDataFrame(rows, kind), schemas).collect()}
    assert [(c["id"], c["result"]) for c in json.loads(got[0].json)["calls"]] == [("a", "two"), ("b", "one")]
    assert got[0].faults == ["a: id has another type", "a: z is unknown"] and got[3].faults == ["result without an open call"]
    assert sorted(got) == [0, 3]


def test_arguments_that_are_no_plain_json(spark):
    texts = ['{"of":"\\ud83d"}', '{"\\udc00":1}', "[" * 50_000 + "]" * 50_000, '{"of":' + "[" * 900 + "]" * 900 + "}", '{"of":NaN}', '{"of":1e999}', "", None, '{"of":1' + "0" * 5000 + "}"]
    rows = [(1, i, "assistant", None, [("a", "sum", t)], None) for i, t in enumerate(texts)]
    rows += [(2, 0, None, None, None, None)] * 3 + [(None, None, "tool", None, None, None)]
    kind = "conv_id long, turn long, role string, text string, calls array<struct<id: string, name: string, arguments: string>>, call_id string"
    messages = spark.createDataFrame(rows, kind).withColumn("json", F.lit("clash"))
    got = link_tool_calls(messages, {"sum": {"properties": {"of": {"type": "string"}}}}).collect()
    no_constant = lambda x: pytest.fail(f"{x} in {rows}")
    told = {r.turn: (json.loads(r.json, parse_constant=no_constant), r.faults) for r in got if r.conv_id == 1}
    assert told[0][0]["calls"][0]["arguments"] == {"of": "\ud83d"} and told[0][1] == ["a: no result"]
    assert told[1][1][0] == "a: \\udc00 is unknown"
    assert all(told[i][0]["calls"][0]["arguments"] == texts[i] for i in (2, 4, 5, 6, 7, 8))
    assert [told[i][1][0] for i in (2, 4, 5)] == ["a: arguments are nested too deeply", "a: arguments are not JSON", "a: arguments hold a number that is too large"]
    assert len(got) == len(texts) + 2 and link_tool_calls(messages.limit(0), {}).count() == 0


def test_arguments_are_checked_in_depth():
    kinds = {"unit": {"enum": ["m", "ft"]}, "note": {"type": ["string", "null"]}, "at": {"type": "object", "required": ["x"], "properties": {"x": {"type": "number"}}}}
    schemas = {"go": {"properties": kinds | {"tags": {"type": "array", "items": {"type": "string"}}}}}
    check = lambda **given: argument_faults("go", json.dumps(given), schemas)[1]
    assert check(unit="m", note=None, at={"x": 1}, tags=["a", "${b}"]) == []
    assert check(unit="kg", note=3, at={"y": 1}, tags=["a", 2]) == ["at.x is missing", "at.y is unknown", "note has another type", "tags[1] has another type", "unit is not an allowed value"]


def test_rows_without_keys(spark):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(-50, 3000)] + [(None, "no key"), (7, "again")], "doc_id long, text string")
    keys = spark.createDataFrame([(i,) for i in range(-60, 3000, 7)] + [(None,)], "doc_id long")
    gone = set(range(-60, 3000, 7))
    want = sorted(r.text for r in rows.collect() if r.doc_id not in gone)
    assert sorted(r.text for r in without_keys(rows, keys, "doc_id").collect()) == want
    marked = mark_keys(rows, keys, "doc_id", "found").where("found").count()
    assert sum(r.doc_id in gone for r in rows.collect()) <= marked < 500
    assert without_keys(rows, keys.limit(0), "doc_id").count() == rows.count()


def test_similar_sets_share_a_mark():
    draws, marks = np.random.default_rng(3), Marks(0.8)
    for n in (4, 40, 900):
        for _ in range(200):
            union = draws.integers(0, 1 << 64, n + n // 4, np.uint64)
            assert (marks.of(union) == marks.of(union[: -(len(union) // 5)])).any()
    long, other = draws.integers(0, 1 << 64, (2, 5000), np.uint64)
    other[:60] = long[:60]  # a passage that both hold
    assert not (marks.of(long) == marks.of(other)).any()
