"""From raw documents to packed training sequences.

Five stages run one after the other.  Each takes the session, the documents that
its predecessor kept, and the folder of tables, and returns a DataFrame.  All but
the last return the columns of the documents.  Stages that read texts in Python
bound the session's Arrow batches to 2 MB, which keeps executors small.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from svcmaturity.llm import jobs, line_dedup, mixing, simhash, weak_labels
from svcmaturity.llm.storage import send_small_batches
from svcmaturity.session import checkpoint_dir

#: Share of the tokens that the mix keeps; branches above their target weight give up the rest.
MIXED_SHARE = 0.9


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from these documents rejects."""
    send_small_batches(spark)
    return weak_labels.keep_good(docs, weak_labels.train(docs, jobs.table(spark, sf_dir, "labels")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that a large share of a source's documents carry; ``n_chars`` follows the text."""
    send_small_batches(spark)
    return jobs.with_char_counts(line_dedup.drop_boilerplate(docs, "source"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    send_small_batches(spark)
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources closer to their target weights; no document is used twice."""
    return mixing.mix(docs, jobs.source_tree(), jobs.LANGUAGE_WEIGHTS, share=MIXED_SHARE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    send_small_batches(spark)
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what a stage keeps is written to the shared checkpoint folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
