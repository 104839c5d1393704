"""Clean a document corpus and pack it for training.

Five stages run one after the other.  Each reads what the one before it wrote:

1. ``toxicity``: documents that the classifier rejects go.
2. ``line_dedup``: lines shared by many sources go, and documents left without text.
3. ``near_duplicates``: of each group of similar documents, the first stays.
4. ``decontamination``: documents that hold benchmark passages go.
5. ``packing``: what is left is tokenized and packed into training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from matchlytics.llm.storage import sent_if_small, stored
from matchlytics.llm.token_ids import tokenizer_path
from matchlytics.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below one half; ``labels`` teaches the classifier."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.reject_toxic(docs, toxicity.train(docs, labels))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that several sources share; documents that had nothing else are dropped.

    Near copies of widely copied documents would lose most of their lines here and then
    pass for different documents, so they go on whole to the search for similar documents.
    """
    cut = line_dedup.remove_widespread_lines(docs, most_shared=0.5)
    emptied = (F.col("lines_removed") > 0) & (F.trim(F.regexp_replace("text", "\n", "")) == "")
    return cut.where(~emptied).withColumn(
        "n_chars", F.when(F.col("lines_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*docs.columns)


def _rows_in(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with stored ``rows`` (doc_id, text_key): a decision holds for an id and its text together."""
    keys = sent_if_small(rows.select(F.col("doc_id").alias("_row_id"), F.col("text_key").alias("_row_text")))
    same = docs["doc_id"].eqNullSafe(F.col("_row_id")) & (F.xxhash64(docs["text"]) == F.col("_row_text"))
    return docs.join(keys, same, how).select(*docs.columns)


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles: that with the smallest id.

    Documents without an id give way to others.  Of rows that repeat an id and its text one stays, and
    documents without words all stay.
    """
    groups = jaccard_join.jaccard_components(docs, words=5, percent=80).where("component_key is not null")
    members = groups.groupBy("component_key", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    members = stored(members, "similar_documents")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = members.groupBy("component_key").agg(F.min_by("text_key", order).alias("kept_text"), F.min("doc_id").alias("kept_id"))
    judged = members.join(kept, "component_key")
    first = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_text"))
    later = stored(judged.where(~first).select("doc_id", "text_key"), "later_duplicates")
    repeated = stored(judged.where(first & (F.col("rows") > 1)).select("doc_id", "text_key"), "repeated_rows")
    unlike = _rows_in(docs, later, "left_anti")
    once = _rows_in(unlike, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return _rows_in(unlike, repeated, "left_anti").union(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a window of ten benchmark words occurs; null texts stay."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontamination.find_contamination(docs, benchmark).where("contaminated")
    leaks = stored(found.select("doc_id", "text_key").distinct(), "contaminated_documents")
    return _rows_in(docs, leaks, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document's pieces and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", keep_first_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
