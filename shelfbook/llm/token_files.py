"""Token ids in bit-packed blocks: a compact file format with random access.

A file is a Parquet file whose rows are blocks of whole documents, in ascending
order of document id over all files.  A block holds each id in the fewest bits
that the vocabulary needs, least significant bit first, and where each document
begins.  Parquet's statistics on `first_doc` and `last_doc` let a reader fetch
the block of one document alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfbook.llm.storage import fresh_folder
from shelfbook.llm.token_ids import encoder, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
#: A block is closed once it has so many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 20

BLOCKS = ("part int, block int, first_doc long, last_doc long, bits int, n_ids long, "
          "docs array<long>, lengths array<long>, packed binary")


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Each id in `bits` bits, without gaps."""
    out = np.zeros(-(-len(ids) * bits // 8) + 8, np.uint8)
    for lane in range(8):  # ids of one lane begin at the same bit of a byte, `bits` bytes apart
        shifted = ids[lane::8].astype(np.uint64) << np.uint64(lane * bits % 8)
        begin = lane * bits // 8
        for byte in range(-(-(lane * bits % 8 + bits) // 8)):
            part = out[begin + byte::bits][:len(shifted)]
            part |= (shifted[:len(part)] >> np.uint64(8 * byte)).astype(np.uint8)
    return out[:-(-len(ids) * bits // 8)].tobytes()


def unpack_bits(packed: bytes, bits: int, begin: int, end: int) -> np.ndarray:
    """The ids from `begin` to before `end`, reading only the bytes that hold them."""
    at = np.arange(begin, end, dtype=np.int64) * bits
    if not len(at):
        return np.empty(0, np.uint32)
    data = np.frombuffer(packed, np.uint8, offset=int(at[0] // 8))
    data = np.concatenate((data[:(end - begin) * bits // 8 + 2], np.zeros(8, np.uint8)))
    byte, found = at // 8 - at[0] // 8, np.zeros(len(at), np.uint64)
    for k in range(-(-(bits + 7) // 8)):
        found |= data[byte + k].astype(np.uint64) << np.uint64(8 * k)
    return ((found >> (at % 8).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append `end_id` and write the blocks to `folder`.

    A null text is an empty one.  Rows without an id can't be found again and
    are an error.  Repeated ids are kept, next to each other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            nonlocal number
            number += 1
            ids = np.concatenate(held)
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": number, "first_doc": docs_held[0], "last_doc": docs_held[-1], "bits": bits,
                "n_ids": len(ids), "docs": docs_held, "lengths": [len(x) for x in held],
                "packed": pack_bits(ids, bits)}], schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_doc", pa.int64()),
                            ("last_doc", pa.int64()), ("bits", pa.int32()), ("n_ids", pa.int64()),
                            ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("packed", pa.binary())])
        tokenizer = encoder(path)
        bits = max(end_id, tokenizer.tokenizer.get_vocab_size() - 1).bit_length()
        part, number, size, docs_held, held = 0, -1, 0, [], []
        for batch in batches:
            for part, doc, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                      tokenizer.encode(batch.column(2)), strict=True):
                docs_held.append(doc)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    size, docs_held, held = 0, [], []
        if held:
            yield block()

    (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
     .repartitionByRange("doc").sortWithinPartitions("doc").select(F.spark_partition_id().alias("part"), "doc", "text")
     .mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks of a folder, each with the ids that its files hold before it (`start`).

    A file of blocks has one row for about a million ids; their counts are
    summed within each file, and only one number for each file in one place.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn("before", F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.withColumn("within", within).join(parts.select("part", "before"), "part").select(
        "part", "block", (F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))).alias("start"))
    return blocks.join(starts, ["part", "block"])


def describe_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Per document, from the files: id, start, n_tokens and the CRC-32 of its ids as 32-bit integers."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(unpack_bits(row["packed"], row["bits"], int(end - n), int(end)).astype("<u4").tobytes())
                        for end, n in zip(ends, lengths, strict=True)]
                yield pa.record_batch([pa.array(row["docs"], pa.int64()), pa.array(row["start"] + ends - lengths),
                                       pa.array(lengths), pa.array(sums, pa.int64())],
                                      [id_col, "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, folder).select("docs", "lengths", "bits", "packed", "start").mapInArrow(
        describe, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table as token files under the checkpoint folder and describe what they hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = fresh_folder(docs, "token-files")
    write_token_files(docs, target, tokenizer_file(TOKENIZER))
    return describe_token_files(spark, target)
