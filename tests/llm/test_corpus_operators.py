"""The operators that compare documents with each other, against brute force over small made-up rows."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from svcmaturity.llm import components, language_model, mixing, repeats, simhash, top_k


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in random.normal(size=6)]) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(12)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.inf] * 6), (903, [math.nan] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = top_k.top_k(top_k.scaled_vectors(table), F.col("vec_id") % 10 == 0, 5).collect()
    ids = np.array([i for i, _ in vectors])
    values = np.floor(np.array([v for _, v in vectors], np.float32).astype(float) * 256).astype(int)
    wanted = set()
    for q in np.flatnonzero(ids % 10 == 0):
        scores = values @ values[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        wanted |= {(int(ids[q]), r + 1, int(ids[i]), int(scores[i])) for r, i in enumerate(best)}
    assert {tuple(r) for r in found} == wanted
    assert top_k.top_k(top_k.scaled_vectors(table.limit(0)), F.col("vec_id") % 10 == 0, 5).count() == 0


def test_near_pairs_connect_what_brute_force_connects(spark):
    random = np.random.default_rng(4)
    base = random.integers(0, 2**64, 1500, np.uint64)
    near = [v ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for v, a, b in zip(base[:500], random.integers(0, 64, 500), random.integers(0, 64, 500), strict=True)]
    values = np.unique(np.concatenate([base, np.array(near, np.uint64)]))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "value long")
    found = {r["node"]: r["component"] for r in components.components(simhash.fingerprint_links(table)).collect()}
    parent = {int(v): int(v) for v in values.view(np.int64)}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ v) <= 2):
            a, b = root(int(v.view(np.int64))), root(int(values[i + 1 + j].view(np.int64)))
            parent[max(a, b)] = min(a, b)
    assert all(found.get(v, v) == root(v) for v in parent)


def test_one_document_of_each_group_stays(spark):
    same = "many words that two documents share from the first to the last one"
    rows = [(5, same, 1), (3, same.upper(), 2), (9, "another text about other things altogether", 3), (11, "", 4), (10, None, 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    assert {r["doc_id"] for r in simhash.keep_one_of_each(table).collect()} == {3, 9, 10}
    assert simhash.near_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_repeats_equal_brute_force(spark, seed):
    random = np.random.default_rng(seed)
    make = lambda n, letters="abcdefgh ": "".join(random.choice(list(letters), n))
    shared, length = make(150), 60
    texts = [make(200) + shared[int(a) : int(b)] + make(90) for a, b in zip(random.integers(0, 40, 12), random.integers(70, 150, 12), strict=True)]
    texts += [texts[0], "ab" * 120, make(30), "", None, "é" * 80, make(100) + texts[1][20:140]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(table, length).collect()}
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    for doc_id, value in enumerate(raw):
        gone = np.zeros(len(value), bool)
        for i in range(len(value) - length + 1):
            if seen[value[i : i + length]] > 1:
                gone[i : i + length] = True
        assert found[doc_id] == bytes(b for b, g in zip(value, gone, strict=True) if not g)


def test_language_model_counts_and_gains(spark):
    random = np.random.default_rng(6)
    rows = [(i, " ".join(f"{w} after{w}" for w in random.choice(list("abcdefghij"), 30))) for i in range(120)] + [(500, None), (501, "")]
    found = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    split = {i: [*(t or "").split(), None] for i, t in rows}
    counts = Counter(w for i, t in split.items() if not language_model.is_held_out(i) for w in t)
    total = sum(counts.values())
    for i, t in split.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (found[i]["n_tokens"], found[i]["train_tokens"]) == (len(t), total)
        assert math.isclose(found[i]["base_score"], base, rel_tol=1e-9)
    held = [r for r in found.values() if r["held_out"]]
    assert held and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_mix_takes_the_document_that_reaches_the_budget(spark):
    table = spark.createDataFrame([(i, "w " * 1000, f"s{i}") for i in range(5)], "doc_id long, text string, source string")
    assert mixing.mix(table, {"source": F.col("source")}, {}, share=0.9).count() == 5


def test_language_model_keeps_rare_pairs_and_sums_to_one(spark):
    learned = [i for i in range(200) if not language_model.is_held_out(i)]
    held = [i for i in range(200) if language_model.is_held_out(i)]
    texts = ["a b", "a c", "a b", "d c", "b d a"]
    words = ["a", "b", "c", "d", "unknown"]
    rows = [*zip(learned, texts, strict=False), *((i, f"a {w}") for i, w in zip(held, words, strict=False)), (held[5], "a")]
    found = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    split = [[*t.split(), None] for t in texts]
    counts, pairs = Counter(w for t in split for w in t), Counter(p for t in split for p in zip(t, t[1:], strict=False))
    single = lambda w: (counts[w] + 1) / (sum(counts.values()) + len(counts) + 1)
    after = lambda c, w: (pairs[c, w] + language_model.PRIOR_WORDS * single(w)) / (counts[c] + language_model.PRIOR_WORDS)
    for i, w in zip(held, words, strict=False):
        assert math.isclose(found[i]["score"], math.log10(single("a") * after("a", w) * after(w, None)), rel_tol=1e-9)
    ends = {w: after(w, None) for w in words}
    total = sum(10 ** found[i]["score"] / single("a") / ends[w] for i, w in zip(held, words, strict=False)) + 10 ** found[held[5]]["score"] / single("a")
    assert math.isclose(total, 1, rel_tol=1e-9)


def test_pair_keys_stay_distinct_in_a_large_vocabulary():
    words = np.random.default_rng(9).integers(0, 2**64, 3_000_000, np.uint64)
    assert np.unique(language_model.pair_keys(words[:1], words)).size == words.size
    assert np.unique(language_model.pair_keys(words, words[:1])).size == words.size


def test_mix_follows_weights_and_shares_out_shortages(spark):
    rows = [(i, "w " * 10, lang, source) for i, (lang, source) in enumerate([("en", "a")] * 600 + [("en", "b")] * 50 + [("de", "c")] * 400 + [(None, None)] * 2)]
    table = spark.createDataFrame([*rows, (9999, None, "de", "c")], "doc_id long, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(table, levels, {"lang": {"en": 3.0}}, share=0.4)
    many = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 4208 tokens: the unnamed branch fills at 20, English gets three quarters of the rest, and source b fills at 500.
    assert many[None] == 2 and many["b"] == 50
    assert abs(many["a"] - (0.75 * 4188 - 500) / 10) <= 2 and abs(many["c"] - 0.25 * 4188 / 10) <= 2
    twice = mixing.mix(table.where("source = 'b'"), levels, {}, share=1.5, max_epochs=2, epoch="epoch")
    assert abs(twice.count() - 75) <= 1 and mixed.columns == table.columns
    assert mixing.mix(table.limit(0), levels, {}).count() == 0
