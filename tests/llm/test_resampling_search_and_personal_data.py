"""Resampling, ranked search and personal data, against plain restatements over small rows made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from svcmaturity.llm import label_chain, personal_data, ranked_search, resampling

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


@pytest.fixture(scope="module")
def corpus():
    """Texts with Zipf-like words, copies, long and odd ones."""
    random = np.random.default_rng(3)
    vocabulary = [a + b for a in "ba ce di fo gü HA 7k".split() for b in "n r st x lm é 1".split()]
    shares = 1 / np.arange(1, len(vocabulary) + 1)
    make = lambda n: " ".join(random.choice(vocabulary, n, p=shares / shares.sum()))
    texts = [make(int(n)) for n in random.integers(1, 90, 400)]
    return texts + [texts[5]] * 30 + [None, "", " \n!?", "ban", "ban-cer, BAN " * 20_000, make(30).upper()]


def plain_resample(texts, target, percent, seed, longest=1):
    runs = lambda t: [" ".join(w[k : k + n]) for w in [words(t)] for n in range(1, longest + 1) for k in range(len(w) - n + 1)]
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    have, want = (Counter(bucket(r) for t in x for r in runs(t)) for x in (texts, target))
    s, t = sum(have.values()) + 10_000, sum(want.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * s / ((have[b] + 1) * t)))
    rows = {}
    for i, text in enumerate(texts):
        found = runs(text)
        weight = sum(gain(bucket(r)) for r in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((i for i in rows if len(words(texts[i])) >= 20), key=lambda i: (-rows[i][2], i))
    rank = {i: n + 1 for n, i in enumerate(able[: percent * len(able) // 100])}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 55), (1, 100)])
def test_resampling_equals_a_full_sort(spark, corpus, longest, percent):
    table = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(7)
    target = [corpus[3], "ban cer dist", None]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(table, wanted, percent, seed=7, longest=longest).collect()
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in found} == plain_resample(corpus, target, percent, 7, longest)
    assert len(found) == len(corpus)


def test_resampling_odd_tables(spark):
    table = spark.createDataFrame([(1, "a " * 30), (1, "a " * 30), (1, "a " * 30), (None, "b " * 30), (2, None)], "doc_id long, text string")
    target = table.limit(0).select("text")
    found = resampling.resample(table, target, 67, seed=1).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 5
    assert resampling.resample(table.limit(0), target, 10, seed=1).count() == 0


def test_last_drawn_place_among_many_ties(spark):
    keys = [(int(k), i) for i, k in enumerate(np.random.default_rng(8).integers(0, 4, 500))]
    places = spark.createDataFrame(keys, "key long, doc_id long").repartition(5).cache()
    for rank in (1, 77, 250, 500):
        assert resampling.last_drawn(places, rank, 500) == sorted(keys)[rank - 1]


def plain_search(texts, items, many):
    counted = {i: Counter(words(t)) for i, t in enumerate(texts) if words(t)}
    n, total = len(counted), sum(c.total() for c in counted.values())
    holding = Counter(w for c in counted.values() for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for w, df in holding.items()}
    found = set()
    for item, text in items:
        scores = {}
        for i, c in counted.items():
            m = 25 + 75 * c.total() * n // total
            scores[i] = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words(text) if c[w])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:many]
        found |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    return found


@pytest.mark.parametrize("cells", [12 << 20, 2_000])
def test_ranked_search_equals_scoring_every_document(spark, corpus, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "_SHARD_CELLS", cells)
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(corpus)], "doc_id long, text string, n_terms string").repartition(3)
    texts = [*corpus[:12], corpus[-1], "ban ban cer", "unknown words only", "", None]
    items = list(enumerate(texts))
    found = ranked_search.search(table, spark.createDataFrame(items, "item_id int, text string"), 10)
    assert {tuple(r) for r in found.collect()} == plain_search(corpus, items, 10)


def test_ranked_search_in_blocks_of_items_and_on_odd_tables(spark, corpus, monkeypatch):
    table = spark.createDataFrame(list(enumerate(corpus[:60])), "doc_id long, text string")
    items = spark.createDataFrame([("x", "ban cer"), ("y", "dist"), ("x", "dist"), (None, "fon")], "item_id string, text string")
    monkeypatch.setattr(ranked_search, "_ITEM_BYTES", 8)
    found = {tuple(r) for r in ranked_search.search(table, items, 3).collect()}
    assert found == plain_search(corpus[:60], [("x", "ban cer dist"), ("y", "dist"), (None, "fon")], 3)
    assert ranked_search.search(table.limit(0), items, 3).count() == 0
    assert ranked_search.search(table, items.limit(0), 3).count() == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda s: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(s))) % 10 == 0
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, fits) in enumerate(kinds) for m in re.finditer(p, text) if fits(m[0]))


def test_patterns_equal_plain_expressions():
    random = np.random.default_rng(1)
    # Made-up pieces that put matches next to and inside each other.
    pieces = "12.34.56.78|1.2.3.4.5|@|a@b.c|a.b@c.d@e.f|+1 (222) 333-4444|+|4111 1111-1111 1111| |-|999.1.1.1|0001.02.3.4|x|é|\n|12|..|(".split("|")
    for _ in range(4000):
        text = "".join(random.choice(pieces, int(random.integers(1, 9))))
        assert personal_data.pattern_spans(text) == plain_spans(text)


@pytest.fixture(scope="module")
def labeller():
    return personal_data.train(personal_data.labelled_sentences())


def test_labeller_finds_new_data_and_leaves_numbers_alone(labeller):
    # Made-up data that the training table does not hold.
    texts = {
        'and then token = "00ff13a9c1d24be0aa7719c0ffee42deadbeef10" came': "secret:18:58",
        "Bitte auf das Konto 7391846250174 zahlen": "account:20:33",
        "the number is (417) 555-0199 as before": "local_phone:14:28",
        "her SSN is 219-09-9999, she said": "identity:11:22",
        "In 1987 there were 312 people on page 4 of chapter 12.": "",
        "Licensed under the Apache License, Version 2.0.": "",
        "mail me@here.example.org or see 10.0.0.1": "email:5:24,ip:32:40",
    }
    found = personal_data.find_spans([t.encode() for t in texts], labeller)
    assert [personal_data.written(every) for _, every in found] == list(texts.values())


def test_personal_data_of_odd_rows(spark, labeller):
    texts = [None, "", "no data", "é +1 (222) 333-4444", "1 " * 3000, "x@y.zz " * 2000]
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_email int")
    found = {r["doc_id"]: r for r in personal_data.personal_data(table, labeller).collect()}
    for i, text in enumerate(texts):
        base = plain_spans(text or "")
        assert [found[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(x[1] == k for x in base) for k in range(4)]
        assert found[i]["base_sha256"] == hashlib.sha256(personal_data.written(base).encode()).hexdigest()
        assert set(filter(None, personal_data.written(base).split(","))) <= set(found[i]["spans"].split(","))
    assert personal_data.personal_data(table.limit(0), labeller).count() == 0


def test_best_labels_equal_trying_all():
    random = np.random.default_rng(4)
    features = {c: i for i, c in enumerate("abc")}
    chain = label_chain.LabelChain(("x", "y", "z"), features, random.normal(size=(4, 3)), random.normal(size=3), random.normal(size=(3, 3)))
    sequences = [[[c] for c in random.choice(list("abcd"), n)] for n in (1, 4, 0, 6, 2)]
    for sequence, found in zip(sequences, chain.best_labels(sequences), strict=True):
        rows = [chain.emission[features.get(c, 3)] for (c,) in sequence]

        def score(path):
            return sum(r[k] for r, k in zip(rows, path, strict=True)) + (chain.start[path[0]] if path else 0) + sum(chain.step[a, b] for a, b in zip(path, path[1:], strict=False))

        paths = [()]
        for _ in sequence:
            paths = [(*p, k) for p in paths for k in range(3)]
        assert tuple(found) == max(paths, key=score)
