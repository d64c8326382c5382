"""Packing of whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut.  Pieces are put where they leave
the least room, the largest ones first.  A local search then tries to save
sequences: it takes the emptiest one and moves its pieces to others, or swaps
one or two of them for a smaller piece, so that the sum of squared fills grows
with every step.  It stops when no fewer sequences could hold the tokens, or
no such step is left.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.llm.token_ids import encoder, tokenizer_file

TOKENIZER = "word_bpe_49k.json"
END_ID = 0
CAPACITY = 2048
#: Pieces that are packed together; a task handles one such group after the other.
GROUP_PIECES = 4096

PIECES = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each size, each put where it leaves the least room, in descending order."""
    rooms: list[tuple[int, int]] = []
    place, bins = np.zeros(len(sizes), np.int64), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen, bins = capacity, bins, bins + 1
        place[i] = chosen
        if room > size:
            insort(rooms, (room - size, chosen))
    return place


def _exchange(sizes: np.ndarray, place: np.ndarray, fill: np.ndarray, giver: int, capacity: int) -> bool:
    """Take the most out of a bin that one exchange can; false if none raises the sum of squared fills.

    One or two pieces go to another bin, for a smaller piece of that bin or for nothing.
    """
    own = np.flatnonzero(place == giver)
    own = own[np.unique(sizes[own], return_index=True)[1]]  # equal pieces are as good as each other
    twins = [np.flatnonzero((place == giver) & (sizes == sizes[i]))[:2] for i in own]
    gifts = [(i,) for i in own.tolist()] + list(combinations(own.tolist(), 2)) + [tuple(x.tolist()) for x in twins if len(x) == 2]
    given = np.array([sizes[list(gift)].sum() for gift in gifts])
    others, bins = np.flatnonzero(place != giver), np.flatnonzero(fill > 0)
    back = np.concatenate([sizes[others], np.zeros(len(bins), np.int64)])
    taker = np.concatenate([place[others], bins])
    more = given[:, None] - back
    room = capacity - fill[taker]
    fits = (more > 0) & (more <= room) & (fill[taker] + more > fill[giver]) & (taker != giver)
    if not fits.any():
        return False
    # The most tokens; among equals, the bin that is left with the least room.
    gift, at = np.unravel_index(np.where(fits, more * (2 * capacity) - (room - more), -1).argmax(), fits.shape)
    place[list(gifts[gift])] = taker[at]
    if at < len(others):
        place[others[at]] = giver
    fill[taker[at]] += more[gift, at]
    fill[giver] -= more[gift, at]
    return True


def save_bins(sizes: np.ndarray, place: np.ndarray, capacity: int) -> np.ndarray:
    """Bins after exchanges between underfull ones, which leave some of them empty where they can."""
    place, fill = place.copy(), np.bincount(place, sizes).astype(np.int64)
    least, changed = -(-int(sizes.sum()) // capacity), True
    while changed and np.count_nonzero(fill) > least:
        changed = False
        for giver in np.argsort(fill, kind="stable").tolist():
            while fill[giver] and fill[giver] < capacity and _exchange(sizes, place, fill, giver, capacity):
                changed = True
            if np.count_nonzero(fill) <= least:
                break
    return place


def pack(sizes: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Indices of `sizes` (none over `capacity`), by the bin that holds them."""
    sizes = np.array(sizes, np.int64)
    place = save_bins(sizes, best_fit(sizes, capacity), capacity) if len(sizes) else sizes
    order = np.argsort(place, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(place[order])) + 1) if len(part)]


def pack_whole_documents(docs: DataFrame, path: str, end_id: int = END_ID, capacity: int = CAPACITY,
                         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: which one it is and where it lies in which sequence.

    A document is its token ids and `end_id`; a null or empty text is `end_id`
    alone.  Documents of at most `capacity` ids are one piece, longer ones are
    cut into pieces of `capacity` ids and a rest.  The pieces of a sequence fill
    it from offset 0 without gaps.  `ids` has the piece's ids unless `with_ids`
    is false.  Sequence ids are unique, not consecutive.  Rows that share an id,
    or have none, are packed like any other; other columns are left out.
    """
    names = [id_col, *(x.split()[0] for x in PIECES.split(", ")), *["ids"] * with_ids]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, *[pa.list_(pa.int32())] * with_ids]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(sequences: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in sequences:
                offset = 0
                for doc, start, ids in pieces:
                    row = (doc, start // capacity, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), sequence, offset)
                    out.append(row + (ids.astype(np.int32),) * with_ids)
                    offset += len(ids)
                sequence += 1
            return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), kinds, strict=True)], names)

        tokenizer, sequence = encoder(path), TaskContext.get().partitionId() << 32
        full, rest = [], []
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                for start in range(0, len(ids), capacity):
                    piece = (doc, start, ids[start:start + capacity])
                    if len(piece[2]) == capacity:
                        full.append([piece])
                    else:
                        rest.append(piece)
                if len(full) >= GROUP_PIECES:
                    yield rows(full)
                    full = []
                if len(rest) >= GROUP_PIECES:
                    yield rows([[rest[i] for i in part] for part in pack([len(x[2]) for x in rest], capacity)])
                    rest = []
        full += [[rest[i] for i in part] for part in pack([len(x[2]) for x in rest], capacity)]
        if full:
            yield rows(full)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        place, f"`{id_col}` long, {PIECES}" + ", ids array<int>" * with_ids)


def packed_whole_documents(spark, folder: str) -> DataFrame:
    """The packing plan of the documents table in sequences of 2048 tokens."""
    return pack_whole_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file(TOKENIZER), with_ids=False)
