"""The whole pipeline on documents that the test makes up."""

import numpy as np
import pytest

import corpus_pipeline
from svcmaturity.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string"


def written(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int("worthless" in (r[1] or ""))) for r in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_keeps_one_of_each_good_document_whole(spark, tmp_path):
    random = np.random.default_rng(9)
    words = [a + b + c for a in "ban cor del fum gat".split() for b in "ing er al os".split() for c in ("", "ta", "mo")] + ["the", "of", "and"] * 6

    def prose(n=150):
        return " ".join(random.choice(words, n)).capitalize() + "."

    rows = [(i, prose(), "en", f"s{i % 2}", 0, "clash") for i in range(120)]
    copied = {200 + i: rows[i][1] for i in range(20)}
    # Made-up abuse and noise, and odd rows.
    bad = {300 + i: f"{prose(60)} You worthless idiot, you pathetic loser." for i in range(20)} | {400 + i: "$$ ## %% !!! " * 60 for i in range(20)}
    odd = {500: None, 501: "", 502: " \n\t"}
    rows += [(i, t, "en", "s0", 0, None) for i, t in (copied | bad | odd).items()]
    rows += [(600, prose(), None, None, None, None), (601, prose(20_000), "en", "s1", 0, None)]
    folder = written(spark, tmp_path, rows)

    docs = jobs.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")], name
    assert {r["doc_id"] for r in docs.select("doc_id").collect()} == {*range(120), 600, 601}

    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "start", "length", "doc_tokens").collect()
    tokens = {r["doc_id"]: r["doc_tokens"] for r in pieces}
    assert set(tokens) <= {*range(120), 600, 601}
    assert sum(r["length"] for r in pieces) == sum(tokens.values())


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, None)]])
def test_pipeline_without_good_documents(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, rows)).count() == 0
