"""Removal of lines that many sites share.

A line's spread is the number of distinct sites whose documents have it.  It is
estimated from HyperLogLog sketches, which merge in any order and stay small
however often a line occurs.  Where the estimate is too close to the threshold
to decide, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.storage import sent_if_small, stored

SKETCH_BITS = 10  # 1,024 registers: a standard error of about 3 %
UNSURE = 0.2  # estimates within this share of the threshold are counted exactly


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def document_lines(docs: DataFrame, site: str) -> DataFrame:
    """doc_id, text_key, site, line, share (of the text): the distinct lines of each document that are not blank."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.trim(x) != "")
    described = F.transform(lines, lambda x: F.struct(line_key(x).alias("line"), F.char_length(F.trim(x)).alias("size")))
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.col(site).alias("site"),
        F.char_length("text").alias("_length"),
        F.explode(F.array_distinct(described)).alias("_of"),
    ).select("doc_id", "text_key", "site", "_of.line", (F.col("_of.size") / F.col("_length")).cast("float").alias("share"))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """line, keeper: lines on at least ``min_sites`` distinct sites, and the smallest doc_id with each."""
    spread = stored(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), F.lit(SKETCH_BITS))).alias("sites"),
            F.min("doc_id").alias("keeper"),
        )
        .where(F.col("sites") >= (1 - UNSURE) * min_sites),
        "line_spread",
    )
    sure = F.col("sites") > (1 + UNSURE) * min_sites
    counted = (
        lines.join(spread.where(~sure).select("line", "keeper"), "line")
        .select("line", "keeper", "site")
        .distinct()
        .groupBy("line", "keeper")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return spread.where(sure).select("line", "keeper").union(counted.select("line", "keeper"))


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = 5, most_shared: float | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share; the first document keeps them.

    All columns and rows stay; ``text`` loses the lines, and ``lines_removed``
    (int, in place of any column of that name) says how many.  Lines are compared without surrounding blanks, and blank
    lines stay.  A widespread line remains in the document with the smallest
    doc_id, so text that was merely copied is not lost.  Null texts stay null,
    a null site counts as none, and documents without an id lose the line unless
    no document with it has an id.  An empty table gives no rows.

    Where several widespread lines make up more than ``most_shared`` of a text, it
    is a copy of other documents rather than one with boilerplate in it.  Such a
    text stays whole, so that a later search for near copies still recognises it.
    By default every text is cut.
    """
    lines = stored(document_lines(docs, site), "lines")
    widespread = stored(widespread_lines(lines, min_sites), "widespread_lines")
    elsewhere = F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    drops = stored(
        lines.join(widespread, "line")
        .where(elsewhere)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"))
        .agg(F.collect_set("line").alias("_drop"), F.sum("share").alias("_shared"))
        .where(F.lit(most_shared is None) | (F.size("_drop") < 2) | (F.col("_shared") <= F.lit(most_shared)))
        .drop("_shared"),
        "lines_to_drop",
    )
    listed = drops.agg(F.sum(F.size("_drop") + 2)).first()[0] or 0
    all_lines = F.split("text", "\n")
    kept = F.filter(all_lines, lambda x: ~F.array_contains("_drop", line_key(x)) | (F.trim(x) == ""))
    joined = docs.join(
        sent_if_small(drops, listed), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text")), "left"
    )
    cut = F.col("_drop").isNotNull()
    text = F.when(cut, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text")
    return joined.select(
        *[text if c == "text" else docs[c] for c in docs.columns if c != "lines_removed"],
        F.when(cut, F.size(all_lines) - F.size(kept)).otherwise(0).alias("lines_removed"),
    )
