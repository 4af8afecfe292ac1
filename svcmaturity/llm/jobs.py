"""Ready-made jobs: each reads whole tables from a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    language_model,
    licenses,
    line_dedup,
    mixing,
    packing,
    personal_data,
    ranked_search,
    repeats,
    resampling,
    simhash,
    tokens,
    top_k,
    weak_labels,
)
from . import quality_rules as rules
from .storage import send_small_batches

#: Target weights by language; the other branches of the tree weigh the same.
LANGUAGE_WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 1.0}}
SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document, with a scorer trained on the labelled ones."""
    documents = table(spark, tables_dir, "documents")
    return rules.apply_rules(documents, rules.train(documents, table(spark, tables_dir, "labels")))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, learned from voting heuristics; those on abuse also learn from labels."""
    documents = table(spark, tables_dir, "documents")
    return weak_labels.classify(documents, weak_labels.train(documents, table(spark, tables_dir, "labels")))


def boilerplate_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that a large share of its source's pages carry."""
    send_small_batches(spark)
    documents = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(documents, "source", dropped="n_dropped_lines")


def source_tree() -> dict[str, Column]:
    """Domain, language, source.  The documents name no domain, so sources are put into four by a checksum of their names."""
    return {"domain": F.crc32("source") % 4, "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that make up a mix with :data:`LANGUAGE_WEIGHTS`, as large as the whole corpus, in at most two epochs."""
    documents = table(spark, tables_dir, "documents")
    mixed = mixing.mix(documents, source_tree(), LANGUAGE_WEIGHTS, max_epochs=2, epoch="epoch")
    return mixed.select("doc_id", "lang", "source", "epoch")


def sequence_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document's tokens stands in training sequences of 4096, with a checksum of its ids.

    ``tokenizer_dir`` holds the tokenizer files; the default is the environment variable TOKENIZER_DIR.
    """
    send_small_batches(spark)
    pieces = packed(table(spark, tables_dir, "documents"), tokenizer_dir)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of the documents' tokens with its ``ids`` and its place in a training sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.token_pieces(documents, path, SEQUENCE_TOKENS, END_OF_TEXT, compact=True)
    return packing.pack(pieces, SEQUENCE_TOKENS).withColumn("ids", tokens.expanded_ids(F.col("ids")))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product of whole 256ths."""
    vectors = top_k.scaled_vectors(table(spark, tables_dir, "embeddings"))
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document that links of up to two bits lead to."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and misspelt notices in every document."""
    return licenses.license_summary(table(spark, tables_dir, "documents"))


def with_char_counts(documents: DataFrame) -> DataFrame:
    """Count ``n_chars`` anew, where the documents have that column."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return repeats.repeat_summary(table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability by a model learned from six sevenths of them."""
    return language_model.score_texts(table(spark, tables_dir, "documents"))


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=10, seed=2024)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    send_small_batches(spark)
    return ranked_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), 10)


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, cards, phone numbers, and other personal data in every document."""
    model = personal_data.train(personal_data.labelled_sentences())
    return personal_data.personal_data(table(spark, tables_dir, "documents"), model)
