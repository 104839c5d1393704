"""Binary files of Huffman-coded token ids, in ascending document order.

Layout of a file::

    magic "MTOK1\\n" | u32 size of the code | zlib(code length of each id, one byte each)
    blocks, each independent of the others:
        u32 size of the header | zlib(JSON header) | u32 bit offsets of the checkpoints | bits
    JSON list of the blocks' offsets | u32 its size | magic

A block holds whole documents.  Its header gives their ids and lengths, the
number of ids before it in the whole output, and the sizes of what follows.
Names sort as the documents do.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.llm.huffman import Codec, code_lengths
from matchlytics.llm.storage import new_file, open_file_system, stored
from matchlytics.llm.token_ids import encoder
from matchlytics.session import fresh_location

MAGIC = b"MTOK1\n"
IDS_PER_BLOCK = 1 << 18
BYTES_PER_READ = 8 << 20  # of coded ids that one task decodes
ID_BLOCKS = "part int, block int, before long, n_ids long, doc_ids array<long>, lengths array<int>, ids binary"
ID_BLOCK_TYPES = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("before", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("ids", pa.binary()),
    ]
)
BLOCKS = "file string, offset long, length long"
BLOCK_TYPES = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def tokenized_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of ``docs`` in blocks of whole documents; ascending by doc_id over (part, block)."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.uint32(end_id).tobytes()
        part, block, before, size = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, lengths, ids = [], [], []

        def full() -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(ids), "<u4")
            narrow = joined.astype("<u2") if joined.max() < 1 << 16 else joined
            row = (part, block, before, size, doc_ids, lengths, narrow.tobytes())
            return pa.RecordBatch.from_pylist([dict(zip(ID_BLOCK_TYPES.names, row))], schema=ID_BLOCK_TYPES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = encode(text.as_py()) + end
                doc_ids.append(doc_id)
                lengths.append(len(own) // 4)
                ids.append(own)
                size += len(own) // 4
                if size >= IDS_PER_BLOCK:
                    yield full()
                    block, before, size = block + 1, before + size, 0
                    doc_ids, lengths, ids = [], [], []
        if ids:
            yield full()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(tokenize, ID_BLOCKS)


def block_ids(row: dict) -> np.ndarray:
    narrow = len(row["ids"]) == 2 * row["n_ids"]
    return np.frombuffer(row["ids"], "<u2" if narrow else "<u4").astype(np.uint32)


def id_counts(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                own = np.bincount(block_ids(row), minlength=len(total))
                own[: len(total)] += total
                total = own
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = blocks.select("n_ids", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(1 + max((r[0] for r in rows), default=0), np.int64)
    for token, n in rows:
        counts[token] = n
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2) -> tuple[str, DataFrame]:
    """Encode ``docs`` (doc_id, text) and write them as files; returns the folder and its blocks.

    Every document ends with ``end_id``; a null text has only that.  Documents
    without an id come first, and rows that share an id follow each other.
    Further columns are ignored; an empty table writes no file.
    """
    blocks = stored(tokenized_blocks(docs, tokenizer, end_id), "token_ids")
    lengths = code_lengths(id_counts(blocks))
    # One number for each part, of which there are as many as shuffle partitions.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts, total = {}, 0
    for part, n in sizes:
        starts[part], total = total, total + n
    folder = fresh_location(docs.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(lengths)
        code = zlib.compress(codec.lengths.tobytes())
        files, root = open_file_system(folder)
        files.create_dir(root, recursive=True)
        out, name, at, offsets, follows = None, "", 0, [], None

        def close() -> None:
            directory = json.dumps(offsets).encode()
            out.write(directory + struct.pack("<I", len(directory)) + MAGIC)
            out.close()

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if (row["part"], row["block"]) != follows:  # a file holds consecutive blocks only
                    if out is not None:
                        close()
                    name = new_file(root, ".huff", prefix=f"ids-{row['part']:06d}-{row['block']:06d}-")
                    out, offsets = files.open_output_stream(name, compression=None), []
                    out.write(MAGIC + struct.pack("<I", len(code)) + code)
                    at = len(MAGIC) + 4 + len(code)
                packed = pack_block(codec, row, starts[row["part"]] + row["before"])
                out.write(packed)
                rows.append({"file": name, "offset": at, "length": len(packed)})
                offsets.append(at)
                at += len(packed)
                follows = (row["part"], row["block"] + 1)
            yield pa.RecordBatch.from_pylist(rows, schema=BLOCK_TYPES)
        if out is not None:
            close()

    return folder, stored(blocks.mapInArrow(write, BLOCKS), "token_blocks")


def pack_block(codec: Codec, row: dict, start: int) -> bytes:
    bits, checkpoints = codec.encode(block_ids(row))
    header = {
        "start": start,
        "n_ids": row["n_ids"],
        "doc_ids": row["doc_ids"],
        "lengths": row["lengths"],
        "checkpoints": len(checkpoints),
    }
    packed = zlib.compress(json.dumps(header).encode())
    return struct.pack("<I", len(packed)) + packed + checkpoints.astype("<u4").tobytes() + bits


def unpack_block(codec: Codec, block: bytes) -> tuple[dict, np.ndarray]:
    """A block's header and its ids."""
    (size,) = struct.unpack_from("<I", block)
    header = json.loads(zlib.decompress(block[4 : 4 + size]))
    at = 4 + size
    checkpoints = np.frombuffer(block, "<u4", header["checkpoints"], at)
    return header, codec.decode(block[at + 4 * len(checkpoints) :], header["n_ids"], checkpoints)


def read_codec(source) -> Codec:
    """The code at the head of an open token file."""
    head = source.read_at(len(MAGIC) + 4, 0)
    if not head.startswith(MAGIC):
        raise ValueError("not a token file")
    (size,) = struct.unpack_from("<I", head, len(MAGIC))
    return Codec(np.frombuffer(zlib.decompress(source.read_at(size, len(head))), np.uint8))


def read_token_files(folder: str, blocks: DataFrame) -> DataFrame:
    """Decode every block: each document's start, number of ids and their CRC-32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_file_system(folder)
        source, name, codec = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    source = files.open_input_file(name)
                    codec = read_codec(source)
                header, ids = unpack_block(codec, source.read_at(row["length"], row["offset"]))
                lengths = np.array(header["lengths"], np.int64)
                ends = np.cumsum(lengths)
                raw = ids.astype("<u4").tobytes()
                crcs = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                columns = [
                    pa.array(header["doc_ids"], pa.int64()),
                    pa.array(header["start"] + ends - lengths),
                    pa.array(lengths),
                    pa.array(crcs, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The blocks' addresses are tiny, so without a number Spark would merge them all into one task.
    tasks = -(-(blocks.agg(F.sum("length")).first()[0] or 1) // BYTES_PER_READ)
    return blocks.repartition(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, DOCUMENTS)
