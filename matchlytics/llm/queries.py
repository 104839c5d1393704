"""Whole-table queries: each takes (spark, base) and returns the operator's result as rows."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlytics.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    line_dedup,
    lm_scoring,
    merkle,
    packing,
    personal_data,
    phrases,
    sharding,
    token_files,
    toxicity,
    warc,
)
from matchlytics.llm.storage import sent_if_small, stored
from matchlytics.llm.token_ids import encoder, tokenizer_path
from matchlytics.sources.tables import table_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _ids_crc32(df: DataFrame) -> DataFrame:
    """``df`` with ids_crc32, of the ids as little-endian 32-bit integers, in place of ``ids``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # a worker that has tokenized still holds the words it met
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            ids = batch.column(at)
            raw, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            crcs = np.array([zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])], np.int64)
            yield batch.set_column(at, "ids_crc32", pa.array(crcs))

    columns = [("ids_crc32", "bigint") if name == "ids" else (name, kind) for name, kind in df.dtypes]
    return df.mapInArrow(digest, ", ".join(f"`{name}` {kind}" for name, kind in columns))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces, by the CRC-32 of their ids, and their places in sequences of 1024 tokens."""
    return _ids_crc32(packing.pack_documents(_table(spark, base, "documents"), tokenizer_path("byte_bpe_50k.json")))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC files and return what reading them back gives."""
    archive = warc.write_archive(_table(spark, base, "pages"))
    return warc.read_archive(archive, payloads=False).drop("url", "payload")


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard among 24 of nearly equal bytes, and its place there."""
    placed, _ = sharding.shard_documents(_table(spark, base, "documents"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + sharding.RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids as coded files and return what reading them back gives."""
    written = token_files.write_token_files(_table(spark, base, "documents"), tokenizer_path("word_bpe_49k.json"))
    return token_files.read_token_files(*written)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    found = decontamination.find_contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.drop("text_key")


def documents_without_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return line_dedup.remove_widespread_lines(_table(spark, base, "documents"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    groups = jaccard_join.jaccard_components(_table(spark, base, "documents"), words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id")


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings of equal label with a cosine of at least 0.93."""
    return embedding_dedup.link_embeddings(_table(spark, base, "embeddings"))


def likeness_to_good_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's loss under a model of good-quality documents, less that under one of all."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    good = stored(labels.where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct(), "good_documents")
    return lm_scoring.score_documents(docs.join(sent_if_small(good), "doc_id", "left"), F.col("good"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity, learnt without the fifth of the ids that is held out for tests."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def audited_documents(spark: SparkSession, base: str) -> DataFrame:
    """The Merkle manifest of all documents, and which of them it shows to have changed.

    Every fifth document (by the CRC-32 of its id) is read as if its letters A-Z had become lower-case.
    """
    docs = _table(spark, base, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", merkle.UPPER, merkle.LOWER)
    leaves = docs.select(
        "doc_id",
        "source",
        merkle.row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(altered, merkle.row_digest(*fields, lowered)).alias("found"),
    )
    return merkle.audit(leaves).drop("source")


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of every language."""
    return phrases.strongest_phrases(_table(spark, base, "documents"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where personal data stands in every document, with counts and a digest of what its form alone tells."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    seeds = F.filter("spans", lambda s: s["seed"])

    def count(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    found = personal_data.find_personal_data(_table(spark, base, "documents"))
    return found.select("doc_id", *counts, F.sha2(joined(seeds), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
