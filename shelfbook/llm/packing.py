"""Packing of documents into training sequences of nearly equal length.

Documents longer than a sequence give up whole sequences first.  What is left
of them, and all shorter ones, is dealt out to as few sequences as could hold
it by the multiway form of Karmarkar and Karp's differencing method: partial
partitions are merged so that their imbalances cancel out.  If a sequence came
out too long, one more is allowed.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.llm.token_ids import encoder, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CAPACITY = 4096
#: Pieces that are balanced against each other; a task handles one such group after the other.
GROUP_PIECES = 2048

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], ways: int) -> list[list[int]]:
    """Indices of `sizes` in `ways` parts with nearly equal sums.

    Each size starts as a partition of its own, all other parts empty.  The two
    partitions with the largest spread are merged, largest parts with smallest.
    """
    # Parts are numbers: 0 is empty, i + 1 holds index i alone, and larger ones join two others.
    heap, halves, free = [], np.zeros((2, 2 * len(sizes) + 1), np.int64), len(sizes) + 1
    for i, size in enumerate(sizes):
        sums, parts = np.zeros((2, ways), np.int64)
        sums[-1], parts[-1] = size, i + 1
        heap.append((-size, i, sums, parts))
    heapq.heapify(heap)
    count = len(heap)
    while len(heap) > 1:
        _, _, one, one_parts = heapq.heappop(heap)
        _, _, two, two_parts = heap[0]
        sums, two_parts = one + two[::-1], two_parts[::-1]
        parts, both = one_parts + two_parts, np.flatnonzero(one_parts * two_parts)
        if len(both):
            joined = slice(free, free + len(both))
            halves[0, joined], halves[1, joined] = one_parts[both], two_parts[both]
            parts[both] = np.arange(free, joined.stop)
            free = joined.stop
        order = sums.argsort(kind="stable")
        sums = sums[order]
        sums -= sums[0]
        count += 1
        heapq.heapreplace(heap, (-int(sums[-1]), count, sums, parts[order]))
    found = [[] for _ in range(ways if heap else 0)]
    way = np.zeros(free, np.int64)
    if heap:
        way[heap[0][3]] = np.arange(ways)
    way, (left, right) = way.tolist(), halves.tolist()
    for part in range(free - 1, len(sizes), -1):
        way[left[part]] = way[right[part]] = way[part]
    for i in range(len(sizes)):
        found[way[i + 1]].append(i)
    return found


def deal(sizes: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Indices of `sizes` (none over `capacity`) in near-equal sequences within the capacity."""
    ways = -(-sum(sizes) // capacity)
    while True:
        found = difference(sizes, ways)
        if all(sum(sizes[i] for i in part) <= capacity for part in found):
            return [part for part in found if part]
        ways += 1


def pack_documents(docs: DataFrame, path: str, end_id: int = END_ID, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it comes from and in which sequence it lies.

    A document is its token ids and `end_id`; a null or empty text is `end_id`
    alone.  The pieces of a sequence fill it from offset 0 without gaps, and no
    sequence has more than `capacity` ids.  `ids` has the piece's ids unless
    `with_ids` is false.  Sequence ids are unique, not consecutive.  Rows that
    share an id, or have none, are packed like any other.
    """
    schema = f"`{id_col}` long, {PIECES}" + ", ids array<int>" * with_ids

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, ids, total in pieces:
                    out.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset,
                                ids.astype(np.int32) if with_ids else None))
                    offset += len(ids)
                sequence += 1
            columns = list(zip(*out, strict=True))
            arrays = [pa.array(x, pa.int64()) for x in columns[:7]]
            return pa.record_batch(arrays + [pa.array(columns[7], pa.list_(pa.int32()))] * with_ids, names)

        names = [id_col, *(x.split()[0] for x in PIECES.split(", ")), *["ids"] * with_ids]
        tokenizer, sequence = encoder(path), TaskContext.get().partitionId() << 32
        full, rest = [], []
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                whole = len(ids) // capacity * capacity
                full += [[(doc, at, ids[at:at + capacity], len(ids))] for at in range(0, whole, capacity)]
                if whole < len(ids):
                    rest.append((doc, whole, ids[whole:], len(ids)))
                if len(full) >= GROUP_PIECES:
                    yield rows(full)
                    full = []
                if len(rest) >= GROUP_PIECES:
                    yield rows([[rest[i] for i in part] for part in deal([len(x[2]) for x in rest], capacity)])
                    rest = []
        if rest:
            full += [[rest[i] for i in part] for part in deal([len(x[2]) for x in rest], capacity)]
        if full:
            yield rows(full)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, schema)


def packed_documents(spark, folder: str) -> DataFrame:
    """The packing plan of the whole documents table."""
    return pack_table(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_table(docs: DataFrame) -> DataFrame:
    """The packing plan of `docs` with the standard tokenizer."""
    return pack_documents(docs, tokenizer_file(TOKENIZER), with_ids=False)
