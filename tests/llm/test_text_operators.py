"""The operators on single documents, against plain restatements over small texts made up for the tests."""

import os
import re
import time
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from svcmaturity.llm import abuse, jobs, licenses, line_dedup, ngram_trie, packing, quality_rules, simhash, text, tokens, weak_labels

PROSE = "The quick brown fox jumps over the lazy dog and then it rests in the warm sun of the garden. "
TEXTS = [None, "", " \n\t", "one", "a a a a", "é ß ñ", "x" * 5000, PROSE * 3, "The THE the " * 90, "# | & $ %\n" * 40, "tab\x1cstays one word"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", f"s{i % 2}", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


def plain_words(value):
    return re.findall("[^\x20\x09-\x0d]+", value or "")


def test_statistics_match_a_plain_count(spark, documents):
    found = {r["doc_id"]: r for r in quality_rules.apply_rules(documents, None).collect()}
    for i, value in enumerate(TEXTS):
        words = plain_words(value)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
        lines = [x for x in (value or "").split("\n") if plain_words(x)]
        row = found[i]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", value or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def labelled(spark, n=240):
    random = np.random.default_rng(1)
    vocabulary = [a + b for a in "ban cor del fum gat".split() for b in "ing er al os".split()] + ["the", "of", "and"]
    rows = []
    for i in range(n):
        words = list(random.choice(vocabulary, 80))
        rows.append((i, " ".join(words) if i % 3 else " ".join(w.upper() + "!!" for w in words), int(i % 3 > 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_trained_rules_separate_held_back_documents(spark):
    rows = labelled(spark)
    model = quality_rules.train(rows, rows.where("doc_id < 160").select("doc_id", "quality"))
    wrong = quality_rules.apply_rules(rows, model).join(rows, "doc_id").where("doc_id >= 160 and kept != (quality = 1)")
    assert wrong.count() == 0


def test_rules_without_labels_use_the_limits_alone(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.train(documents, none) is None


def test_votes_alone_teach_the_classifier(spark):
    rows = labelled(spark)
    found = weak_labels.classify(rows, weak_labels.train(rows)).join(rows, "doc_id")
    assert found.where("kept != (quality = 1)").count() == 0


def test_abusive_texts_of_ordinary_form_are_rejected(spark):
    rows = labelled(spark)
    # Made-up abuse: every seventh text is insulted, most of them well-formed.
    insulted = rows.withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit(" you idiot, pathetic loser."))).otherwise(F.col("text")))
    found = weak_labels.classify(insulted, weak_labels.train(insulted)).join(rows, "doc_id")
    assert found.where("kept != (quality = 1 and doc_id % 7 != 0)").count() == 0
    assert weak_labels.votes(b"The clown met another clown at the circus.")[-3:] == (weak_labels.SILENT,) * 3


def test_abuse_beyond_the_word_list_is_learned_from_labels(spark):
    random = np.random.default_rng(3)
    words = [a + b + c for a in "ban cor del fum gat".split() for b in "ing er al os".split() for c in "ta mo ri".split()] + ["the", "of", "and"] * 9
    rows = []
    for i in range(400):
        text = list(random.choice(words, 80))
        # Made-up slang that no list holds: inflected forms of one stem, in every fifth text.
        if i % 5 == 0:
            text[10], text[40] = (f"zworble{random.choice(['s', 'd', 'ry', 'st'])}" for _ in range(2))
        rows.append((i, " ".join(text)))
    # Copies of one abusive text don't turn its other words into signs.
    rows += [(i, "the zworbles of zworbled northern villages and the " + " ".join(words[:60])) for i in range(1000, 1060)]
    rows += [(2000, "northern villages and the " + " ".join(random.choice(words, 60))), (2001, None), (None, "zworbles zworbles")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = documents.where("doc_id % 2 = 0").select("doc_id", (F.col("text").contains("zworble")).cast("int").alias("toxic"))
    signs = abuse.learn_signs(documents, labels.union(spark.createDataFrame([(None, 1), (4, None)], labels.schema)))
    assert [int(x).to_bytes(8, "little").rstrip(b"\0") for x in (*signs.short, *signs.long)] == [b"zworb", b"zworble"]
    found = weak_labels.classify(documents, weak_labels.train(documents, labels)).join(documents, "doc_id")
    assert found.where("text is not null and kept = contains(text, 'zworble')").count() == 0
    assert not abuse.learn_signs(documents, labels.limit(0)).short.size


def test_classifier_on_odd_rows(spark, documents):
    scored = weak_labels.classify(documents, weak_labels.train(documents))
    assert scored.count() == len(TEXTS)
    assert weak_labels.train(documents.limit(0)) is None


def test_boilerplate_goes_and_copies_do_not_make_it(spark):
    rows = [(i, f"menu\nown line {i}", "a") for i in range(20)] + [(100 + i, "a copied page\nwith its lines", "a") for i in range(30)]
    rows += [(200, "menu\nelsewhere", "b"), (201, None, "a"), (202, "menu", None), (203, "", "a")]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(pages, dropped="lost").collect()}
    assert len(found) == len(rows)
    assert found[3]["text"] == "own line 3" and found[3]["lost"] == 1
    assert found[105]["text"] == "a copied page\nwith its lines"
    assert (found[200]["text"], found[201]["text"], found[202]["text"], found[203]["text"]) == ("menu\nelsewhere", None, "menu", "")


def test_small_sites_lose_their_boilerplate_too(spark):
    words = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(10 * n + i, f"menu\n{words(10 * n + i)}", f"site of {n}") for n in (3, 4, 9) for i in range(n)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(pages).collect()}
    assert found == {i: words(i) for i, _, _ in rows}


def test_edited_copies_of_a_page_do_not_make_boilerplate(spark):
    # Made-up pages: 40 of their own and 30 edited copies of one, all below the same menu.
    random = np.random.default_rng(8)
    line = lambda: " ".join(f"w{x}" for x in random.integers(0, 5000, 12))
    page = [line() for _ in range(10)]
    texts = ["\n".join(["home news", *(line() for _ in range(8))]) for _ in range(40)]
    for i in range(30):
        edited = list(page)
        edited[i % 10] = edited[i % 10].replace(" ", f" new{i} ", 1)
        texts.append("\n".join(["home news", *edited]))
    pages = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(pages).collect()}
    assert found == {i: t.removeprefix("home news\n") for i, t in enumerate(texts)}


def test_packing_places_every_piece_once():
    histogram = {10: 3, 7: 5, 3: 9, 1: 4}
    plan = packing.plan_packing(histogram, 10)
    cells = set()
    for length, many in histogram.items():
        for rank in range(many):
            k = max(i for i in range(plan.length.size) if plan.length[i] == length and plan.first_rank[i] <= rank)
            sequence, offset = plan.first_sequence[k] + rank - plan.first_rank[k], plan.offset[k]
            here = {(sequence, offset + d) for d in range(length)}
            assert not here & cells and offset + length <= 10
            cells |= here
    assert len(cells) == sum(k * v for k, v in histogram.items())


def test_pieces_hold_the_library_ids(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    odd = ["don't stop", "A—b = ̸c", "x1y22", "ΟΔΟΣ ΣΑΣ", "<|StartOfText|> hi <|endoftext|>", "été!!??", "ǅ ſ K"]
    for value in [t for t in TEXTS if t] + odd:
        assert tokens.encoder(path).ids(value.encode()) == np.array(whole.encode(value, add_special_tokens=False).ids, "<u4").tobytes()
    packed = packing.pack(tokens.token_pieces(documents, path, 64, 2), 64).collect()
    assert {r["doc_id"] for r in packed} == set(range(len(TEXTS)))
    for r in packed:
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and len(r["ids"]) == 4 * r["length"]


def test_training_sequences_can_be_built_from_packed_pieces(spark, documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sequences, placed = {}, jobs.packed(documents).collect()
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        sequence = sequences.setdefault(r["sequence_id"], [])
        assert len(sequence) == r["offset"]
        sequence += np.frombuffer(r["ids"], "<u4").tolist()
    for i, value in enumerate(TEXTS):
        found = [x for r in sorted(placed, key=lambda r: r["start"]) if r["doc_id"] == i for x in sequences[r["sequence_id"]][r["offset"] :][: r["length"]]]
        assert found == [*np.frombuffer(tokens.encoder(path).ids((value or "").encode()), "<u4").tolist(), jobs.END_OF_TEXT]
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    sums = {(r["doc_id"], r["start"]): r["ids_crc32"] for r in jobs.sequence_packing(spark, str(tmp_path)).collect()}
    assert sums == {(r["doc_id"], r["start"]): zlib.crc32(r["ids"]) for r in placed}


def test_misspelt_notice_is_found_with_its_span(spark):
    value = "Some text.\nLicenced under the Apachee License, 2.0. All Rights\nReserved by CC-BY."
    rows = spark.createDataFrame([(1, value), (2, "a plain text"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.license_summary(rows).collect()}
    assert found[1]["labels"] == "apache-2.0,cc-by,reserved" and found[1]["base_labels"] == "cc-by,reserved"
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (2, 9, 13)
    notice = next(n for n in found[1]["notices"] if n["label"] == "apache-2.0")
    assert notice["first_word"] == 2 and notice["last_word"] == 6 and notice["edits"] == 2
    assert (found[2]["score"], found[3]["n_words"], found[3]["labels"]) == (0.0, 0, "")


def test_license_places_equal_a_plain_search(spark):
    random = np.random.default_rng(7)
    bits = ["cc by", "CC", "by", "general public license", "all rights", "reserved", "rights", "é", "x9", "license"]
    texts = [" ".join(random.choice(bits, int(random.integers(1, 30)))) for _ in range(300)] + [None, "", "cc-by " * 500, "all rights reserved " * 2]
    found = {r["doc_id"]: r for r in licenses.license_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, value in enumerate(texts):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (value or "").lower())
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(words), len(places), ",".join(sorted({x for _, x in places})))
        assert (row["first_word"], row["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert licenses.license_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_license_scan_of_a_very_long_text_full_of_phrases():
    text, n_words = licenses.normalised(b"cc by, Licenced under the Apachee License. " * 24_000)
    start = time.process_time()
    exact, near = licenses.exact_places(text, licenses.PHRASES), licenses.near_places(text, tuple(licenses.prepare(*n) for n in licenses.NOTICES))
    assert time.process_time() - start < 30
    assert n_words == 7 * 24_000 and len(exact) == 24_000 and exact[-1]["word"] == n_words - 7
    assert [x["first_word"] for x in near if x["label"] == "apache-2.0"] == list(range(2, n_words, 7))


def test_trie_finds_what_it_holds():
    random = np.random.default_rng(3)
    keys = np.unique((random.integers(0, 40, 900, np.uint64) << np.uint64(24)) | random.integers(0, 2**24, 900, np.uint64))
    counts = random.integers(1, 5000, keys.size)
    trie = ngram_trie.SuccessorTrie(keys, counts, 24)
    assert np.abs(ngram_trie.restored(trie.codes_of(keys)) / counts - 1).max() < 0.05
    assert not trie.codes_of(np.setdiff1d(keys + np.uint64(1), keys)).any()
    values = np.sort(random.integers(0, 10**6, 700))
    assert (ngram_trie.EliasFano(values, 10**6).values() == values).all()


def test_long_texts_are_hashed_in_slices_like_whole_ones():
    word, line = b"word%d ", b"no space but lines %d\n"
    for raw in (b"".join(word % i for i in range(60_000)), b"".join(line % i for i in range(20_000)), b"x" * 400_000, b"a " + b"y" * 300_000 + b" b"):
        assert b"".join(text.slices(raw)) == raw
        alone = [text.word_hashes_of_slice(w)[0] for w in raw.split()]
        assert text.word_hashes(raw).tolist() == alone
