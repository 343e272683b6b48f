"""Ranked search, hard negatives, passage removal and pseudo-likelihood against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashlake.llm import hard_negatives, lexical_search, pseudo_likelihood, repeated_passages
from tests.llm.test_text_operators import ODD, documents


def ranking(texts, question, k):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = {i: Counter(split(t)) for i, t in enumerate(texts) if split(t)}
    total, frequency = sum(sum(c.values()) for c in held.values()), Counter(t for c in held.values() for t in c)
    weight = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * n + 1))) for t, n in frequency.items()}
    scores = []
    for i, c in held.items():
        m = 100 - 25 + 25 * sum(c.values()) * len(held) // total
        scores.append((-sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in split(question) if t in c), i))
    return [(i, -s) for s, i in sorted(scores)[:k] if s]


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)  # so that reading stops early here as well
    rng = random.Random(5)
    words = [f"w{n}" for n in range(60)] + ["Été", "naïve"]
    texts = [*ODD, *(" ".join(rng.choices(words, [1 / (n + 1) for n in range(62)], k=rng.randint(1, 80))) for _ in range(400))]
    texts += texts[-50:]
    questions = ["W3 w9, w9 w17! ÉTÉ", "w0 w1 w2", "été w40", "missing", "", None, texts[20]]
    items = spark.createDataFrame([*enumerate(questions), (0, questions[0])], "item_id long, text string").withColumn("score", F.lit(1))
    docs = documents(spark, texts).withColumn("rank", F.lit(1))
    got = {}
    for r in lexical_search.search_documents(docs, items, k=7).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == {i: x for i, q in enumerate(questions) if (x := ranking(texts, q or "", 7))}
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0


def test_search_stops_before_the_lists_end():
    keys, impacts = np.arange(1000), np.r_[[900] * 5, [1] * 995]
    lists = lexical_search.ImpactLists(keys, np.arange(1001), np.zeros(1000, np.int64), impacts, 1)
    lists.documents[100:] = 10**6  # reading on would fail
    none = np.zeros(0, np.int64)
    scores, found = lists.best(np.array([0]), np.array([2]), 5, (none, none))
    assert (scores.tolist(), found.tolist()) == ([1800] * 5, [0, 1, 2, 3, 4])
    better = np.full(5, 2000), np.arange(5) + 5000
    assert lists.best(np.array([0]), np.array([2]), 5, better)[1].tolist() == better[1].tolist()


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(6)
    v = (rng.normal(size=(12, 20))[rng.integers(0, 12, 300)] + rng.normal(size=(300, 20)) * 0.4).astype(np.float32)
    v[7] = v[8] = v[9]
    labels = rng.integers(0, 3, 300)
    rows = [(i, int(x), y.tolist()) for i, (x, y) in enumerate(zip(labels, v))]
    odd = [(None, 1, [1.0] * 20), (400, None, [1.0] * 20), (410, 1, None), (420, 1, []), (430, 1, [None] * 20), (440, 1, [float("nan")] * 20), (450, 1, [float("inf")] * 20), (460, 1, [3e38] * 20), (470, 1, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, label int, embedding array<float>").withColumn("key", F.lit("clash")).withColumn("score", F.lit(0))
    got = sorted(map(tuple, hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    whole, want = np.floor(v.astype(float) * 256).astype(int), []
    for a in range(0, 300, 10):
        scores = whole @ whole[a]
        order = np.lexsort((np.arange(300), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            want += [(a, p, n + 1, i, scores[p], scores[i]) for n, i in enumerate(fit)]
    assert got == sorted(want) and want
    assert hard_negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


def without_repeats(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            gone[i : i + length] |= part in seen
            seen.add(part)
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.append((len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


def test_repeats_match_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(n)) for n in (30, 60, 99, 100, 101, 250, 700)]
    texts = [*ODD, "a" * 500, "ab" * 300, passages[5], passages[5][:100], passages[5][3:104]]
    texts += ["".join(rng.choice([*passages, str(rng.random())]) for _ in range(rng.randint(1, 8))) for _ in range(120)]
    want = dict(enumerate(without_repeats(texts, 100)))
    docs = documents(spark, texts).withColumn("first", F.lit("clash")).withColumn("n_bytes", F.lit(0))
    for sizes in ((50_000, 20_000), (300, 7)):  # the second splits frequent passages among tasks
        monkeypatch.setattr(repeated_passages, "BLOCK_SEGMENTS", sizes[0])
        monkeypatch.setattr(repeated_passages, "GRAM_SEGMENTS", sizes[1])
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.cut_repeats(docs).collect()}
        assert got == want
    assert repeated_passages.cut_repeats(docs.limit(0)).count() == 0
    short = {r.doc_id: bytes(r.kept) for r in repeated_passages.cut_repeats(docs.where("doc_id >= 8"), length=9).collect()}
    assert short == {i + 8: x[3] for i, x in enumerate(without_repeats(texts[8:], 9))}


def test_pseudo_likelihood_matches_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "BLOCK_BYTES", 2_000)  # so that totals come from many blocks
    networks, train = [], pseudo_likelihood.WindowNetwork.train
    monkeypatch.setattr(pseudo_likelihood.WindowNetwork, "train", lambda self, *a: (train(self, *a), networks.append(self)))
    rng = random.Random(9)
    texts = [*ODD, *(" ".join(rng.choices([f"w{n}" for n in range(40)], k=rng.randint(1, 60))) for _ in range(150))]
    texts += texts[-3:]
    lines = [["", *(t or "").lower().split(), ""] for t in texts]
    words = Counter(w for line in lines for w in line[1:])
    pairs = Counter(p for line in lines for p in zip(line, line[1:]))
    docs = documents(spark, texts).withColumn("cells", F.lit(0))
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(docs).collect()}
    into, base, out, bias = networks[0].values
    step = lambda n: round(2 * math.log2(n + 1))
    near = lambda n: 2 ** (step(n) / 2) - 1  # counts are kept by half powers of two
    for i, line in enumerate(lines):
        total = 0.0
        for left, word, right in zip(line, line[1:], line[2:]):
            shares = [near(pairs[left, word] - 1) / max(near(words[left]) - 1, 1), near(pairs[word, right] - 1) / max(near(words[right]) - 1, 1), near(words[word]) / networks[0].total]
            hidden = [math.tanh(sum((step(words[w]) / 20 - 1) * into[k][h] for k, w in enumerate((left, right))) + base[h]) for h in range(len(base))]
            trust = [math.exp(sum(x * out[h][k] for h, x in enumerate(hidden)) + bias[k]) for k in range(3)]
            total += math.log(sum(t * min(s, 1) for t, s in zip(trust, shares)) / sum(trust))
        assert got[i].n_words == len(line) - 2 and got[i].log_likelihood == pytest.approx(total, rel=1e-9, abs=1e-9)
        assert got[i].per_word == (pytest.approx(total / (len(line) - 2)) if len(line) > 2 else None)
    assert pseudo_likelihood.score_documents(docs.limit(0)).count() == 0


def test_words_of_equal_frequency_are_told_apart(spark):
    usual = ["the cat drinks milk at night"] * 50 + ["the dog guards sheep at night"] * 50
    got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_documents(documents(spark, [*usual, "the cat guards milk at night"])).collect()}
    assert got[0] > got[100] + 1 and got[50] > got[100] + 1


def test_documents_that_occur_twice_are_likelier(spark):
    rng = random.Random(10)
    texts = [" ".join(rng.choices([f"w{n}" for n in range(500)], k=60)) for _ in range(200)]
    got = {r.doc_id: r.per_word for r in pseudo_likelihood.score_documents(documents(spark, [*texts, *texts[:20]])).collect()}
    assert min(got[i] for i in range(20)) > max(got[i] for i in range(20, 200))
