"""Packing of whole documents.  All sizes and texts are made up for the tests."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shelfbook.llm.best_fit import best_fit, pack, pack_whole_documents, save_bins
from shelfbook.llm.token_ids import tokenizer_file


def test_exchanges_empty_bins_and_lose_nothing():
    drawn = np.random.default_rng(3)
    for low, high, count, within in ((1, 300, 900, 1.0), (80, 1000, 700, 1.01), (400, 1100, 900, 1.04), (1, 2047, 600, 1.02)):
        sizes = drawn.integers(low, high, count)
        first = best_fit(sizes, 2048)
        place = save_bins(sizes, first, 2048)
        fill = np.bincount(place, sizes)
        assert fill.max() <= 2048 and fill.sum() == sizes.sum()
        assert np.count_nonzero(fill) <= min(len(set(first)), np.ceil(within * np.ceil(sizes.sum() / 2048)))
    # Best fit needs three bins here; exchanging pieces saves one.
    sizes = np.array([5, 4, 3, 3, 3, 2])
    assert len(set(best_fit(sizes, 10))) == 3 and [sum(sizes[i] for i in part) for part in pack(sizes.tolist(), 10)] == [10, 10]
    assert pack([], 10) == [] and pack([10, 10], 10) == [[0], [1]]


def test_documents_stay_whole_and_odd_ones_are_packed(spark):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {i: " ".join(f"word{j}" for j in range(i % 37)) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "a b " * 3000, 1003: "<|endoftext|> x"}
    rows = [(i, x, 0, "s") for i, x in texts.items()] + [(5, texts[5], 0, "s"), (None, "no id", 0, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int, ids string")
    found = pack_whole_documents(docs, path, capacity=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
        assert zlib.crc32(np.array(row.ids, "<u4").tobytes()) == row.ids_crc32 and len(row.ids) == row.length
    for rows in sequences.values():
        rows.sort(key=lambda x: x.offset)
        assert [x.offset for x in rows] == [sum(x.length for x in rows[:i]) for i in range(len(rows))]
        assert sum(x.length for x in rows) <= 512
    assert len(pieces.pop(5)) == 2 and len(pieces.pop(None)) == 1
    for doc, rows in pieces.items():
        rows.sort(key=lambda x: x.piece)
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert [i for x in rows for i in x.ids] == ids
        assert [(x.piece, x.start) for x in rows] == [(i, 512 * i) for i in range(-(-len(ids) // 512))]
    assert pack_whole_documents(docs.limit(0), path).count() == 0
