"""Boilerplate removal: drop the lines that a large share of a site's pages carry.

For each site, the pages that contain a line are divided by the site's pages.
Lines whose ratio exceeds the limit leave every page of that site.  Copies of a
page count as one, also edited ones, so they do not turn its own lines into
boilerplate.

Edited copies share most of their word pairs.  Minimum hashes of these pairs put
likely copies into common buckets, where each page is compared with the bucket's
first; links are then followed to whole groups.

A site can have at most (mean distinct lines of its pages / ratio) such lines,
so the list kept for each site stays short however many pages it has.

Null texts stay null, and pages without a site are left alone.  Lines without a
word are never boilerplate.  A page may lose all its lines; it stays, with an
empty text.  Lines are compared without the white space around them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import checkpointed, small_side
from .text import as_bytes, mixed, word_hashes

#: A line on more than this share of a site's pages is boilerplate,
#: which takes in menus that belong to one of up to a dozen equal sections of a site;
MAX_RATIO = 0.08
#: if at least so many different pages of the site carry it: two may just quote each other.
MIN_PAGES = 3
#: Copies differ in at most so many of their sketches' 64 bits.  Pages that share a part J of all
#: their word pairs differ in 32 * (1 - J) bits on average, so copies share about 0.7 or more.
COPY_BITS = 10

_SITE, _LINES = "_line_dedup_site", "_line_dedup_lines"
_FACTORS = np.random.default_rng(17).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BUCKET_HASHES = 4


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(F.translate(line, "\t\r", "  ")))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _sketch(raw: bytes) -> tuple[int, list[int]]:
    """One bit for each of 64 minimum hashes of the text's word pairs, and a bucket for every four of them."""
    words = word_hashes(raw)
    pairs = mixed(words[:-1] + mixed(words[1:])) if words.size > 1 else words
    least = np.full(_FACTORS.size, 2**64 - 1, np.uint64)
    for at in range(0, pairs.size, 1024):
        np.minimum(least, (pairs[at : at + 1024, None] * _FACTORS).min(axis=0), out=least)
    least = mixed(least)
    buckets = np.zeros(_FACTORS.size // _BUCKET_HASHES, np.uint64) + np.arange(_FACTORS.size // _BUCKET_HASHES, dtype=np.uint64)
    for column in least.reshape(-1, _BUCKET_HASHES).T:
        buckets = mixed(buckets + column)
    return int(np.packbits((least >> np.uint64(63)).astype(np.uint8)).view(np.int64)[0]), buckets.view(np.int64).tolist()


def _sketch_column(text: Column) -> Column:
    @F.arrow_udf("struct<bits: bigint, buckets: array<bigint>>")
    def of(column: pa.Array) -> pa.Array:
        bits, buckets = zip(*map(_sketch, as_bytes(column)), strict=True) if len(column) else ([], [])
        return pa.StructArray.from_arrays([pa.array(bits, pa.int64()), pa.array(buckets, pa.list_(pa.int64()))], ["bits", "buckets"])

    return of(text)


def _copies(sketched: DataFrame) -> DataFrame:
    """``node, component`` for every ``page`` that has an edited copy."""
    entries = sketched.select("page", "sketch.bits", F.explode("sketch.buckets").alias("bucket")).distinct()
    first = entries.groupBy("bucket").agg(F.min(F.struct("page", "bits")).alias("first"), F.count("*").alias("many"))
    met = entries.join(first.where("many > 1"), "bucket").where("page != first.page")
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("first.bits"))) <= COPY_BITS
    return components(met.where(near).select(F.col("page").alias("a"), F.col("first.page").alias("b")))


def boilerplate_lines(pages: DataFrame, site: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row for each site with boilerplate: the site and its lines' keys."""
    # One aggregation for lines and pages: a null line stands for the page itself.
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: F.trim(x) != ""), _line_key))
    known = pages.where(F.col(site).isNotNull() & F.col("text").isNotNull()).select(
        F.col(site).alias(_SITE),
        F.xxhash64("text").alias("page"),
        F.concat(keys, F.array(F.lit(None).cast("bigint"))).alias("keys"),
        _sketch_column(F.col("text")).alias("sketch"),
    )
    known = checkpointed(known)
    copies = small_side(_copies(known))
    page = F.coalesce("component", "page").alias("page")
    carried = known.join(copies, known["page"] == copies["node"], "left").select(_SITE, page, F.explode("keys").alias("line")).distinct()
    counted = carried.groupBy(_SITE, "line").agg(F.count("*").alias("n_pages")).where(F.col("n_pages") >= min_pages)
    counted = checkpointed(counted)
    totals = counted.where("line is null").select(_SITE, F.col("n_pages").alias("of_pages"))
    return (
        counted.where("line is not null")
        .join(totals, _SITE)
        .where(F.col("n_pages") > max_ratio * F.col("of_pages"))
        .groupBy(_SITE)
        .agg(F.collect_set("line").alias(_LINES))
    )


def drop_boilerplate(
    pages: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES, dropped: str | None = None
) -> DataFrame:
    """The pages with boilerplate lines taken out of ``text``; their other columns are unchanged.

    With ``dropped``, a column of that name tells how many lines each page lost.
    """
    found = small_side(boilerplate_lines(pages, site, max_ratio, min_pages))
    joined = pages.join(found, pages[site] == found[_SITE], "left")
    lines, has = _lines(pages["text"]), found[_LINES].isNotNull()
    left = F.filter(lines, lambda x: ~F.array_contains(found[_LINES], _line_key(x)) | (F.trim(x) == ""))
    columns = [(F.when(has, F.array_join(left, "\n")).otherwise(pages[c]) if c == "text" else pages[c]).alias(c) for c in pages.columns]
    if dropped:
        lost = F.when(has & pages["text"].isNotNull(), F.size(lines) - F.size(left)).otherwise(0)
        columns.append(lost.cast("bigint").alias(dropped))
    return joined.select(*columns)
