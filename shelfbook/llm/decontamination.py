"""Find passages of test items in training documents with a BM25 index of the items.

Every passage of every document is a query against the index.  Its terms are
pairs of neighbouring words, so that common words alone bring nothing up.
Posting lists keep, for each block of items, the largest part of a score that a
term can give; only blocks whose sum of these reaches the threshold are scored.  Items
found that way must also share most of their question and their answer, word
triple by word triple, with the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.llm.shingles import fold_case, letter_runs, mix, span_hashes, text_slices

#: Share of an item's own score that a passage must reach.
SCORE = 0.5
#: Share of the word triples of question and answer that it must have.
OVERLAP = 0.6
#: Items of one index; more items are searched index by index.
INDEX_ITEMS = 2_048
BLOCK_ITEMS = 8
#: A passage is at least so many words long, and always twice as long as the longest item.
PASSAGE_WORDS = 64
K1, B = 1.2, 0.75


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Hashes of the words of each text: runs of letters and digits, without case."""
    for _, data, offsets in text_slices(texts):
        data = fold_case(data) if len(data) else data
        begins, ends = letter_runs(data, offsets, digits=True) if len(data) else (np.empty(0, np.int64),) * 2
        hashes = span_hashes(data, begins, ends) if len(begins) else np.empty(0, np.uint64)
        at = np.searchsorted(begins, offsets)
        for begin, end in zip(at[:-1], at[1:], strict=True):
            yield hashes[begin:end]


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` words; of all words if there are fewer, but not none."""
    length = min(length, max(1, len(words)))
    out = np.zeros(len(words) - length + 1 if len(words) else 0, np.uint64)
    for k in range(length):
        out = out * np.uint64(0xD1342543DE82EF95) + words[k:k + len(out)]
    return mix(out)


def _triples(words: np.ndarray) -> np.ndarray:
    return np.unique(_runs(words, 3))


class ItemIndex:
    """BM25 posting lists of test items in blocks, each score as a share of the item's own."""

    def __init__(self, ids: list[int], questions: list[str], answers: list[str]):
        asked, told = list(_words(pa.array(questions, pa.string()))), list(_words(pa.array(answers, pa.string())))
        whole = [np.concatenate(x) for x in zip(asked, told, strict=True)]
        kept = [i for i in sorted(range(len(ids)), key=lambda i: (len(whole[i]), ids[i])) if len(whole[i])]
        self.ids = np.array([ids[i] for i in kept], np.int64)
        # An answer of one or two words is looked for with the words before it.
        self.triples = [(_triples(asked[i]) if len(asked[i]) else None,
                         _triples(whole[i][-max(3, len(told[i])):]) if len(told[i]) else None) for i in kept]
        self.longest = max((len(whole[i]) for i in kept), default=0)
        terms = [_runs(whole[i], 2) for i in kept]
        size = np.array([len(x) for x in terms])
        word = np.concatenate(terms) if kept else np.empty(0, np.uint64)
        pairs, times = np.unique(np.stack([word, np.repeat(np.arange(len(kept), dtype=np.uint64), size)])
                                 if kept else np.empty((2, 0), np.uint64), axis=1, return_counts=True)
        self.words, first, found_in = np.unique(pairs[0], return_index=True, return_counts=True)
        self.item, self.first = pairs[1].astype(np.int64), np.append(first, pairs.shape[1])
        rarity = np.repeat(np.log1p((len(kept) - found_in + 0.5) / (found_in + 0.5)), found_in)
        length = K1 * (1 - B + B * size[self.item] / size.mean()) if kept else 0
        part = rarity * times * (K1 + 1) / (times + length)
        self.part = part / np.bincount(self.item, part)[self.item] if kept else part
        self.most = np.zeros((len(self.words), -(-len(kept) // BLOCK_ITEMS)), np.float32)
        np.maximum.at(self.most, (np.repeat(np.arange(len(self.words)), found_in), self.item // BLOCK_ITEMS), self.part)

    def search(self, words: np.ndarray) -> dict[int, tuple[float, float, float]]:
        """Items that passages of a text contain: their position, score, and shares of question and answer."""
        found: dict[int, tuple[float, float, float]] = {}
        if not len(self.words) or not len(words):
            return found
        length, pairs = max(PASSAGE_WORDS, 2 * self.longest), _runs(words, 2)
        at = np.minimum(np.searchsorted(self.words, pairs), len(self.words) - 1)
        place = np.flatnonzero(self.words[at] == pairs)
        half = length // 2
        # Each half of a passage has its distinct words once; a passage is two halves in a row.
        keys = np.unique(place // half * len(self.words) + at[place])
        halves, terms = keys // len(self.words), keys % len(self.words)
        if not len(keys):
            return found
        begins = np.flatnonzero(np.concatenate(([True], halves[1:] != halves[:-1])))
        bound = np.zeros((len(words) // half + 2, self.most.shape[1]), np.float32)
        bound[halves[begins]] = np.add.reduceat(self.most[terms], begins)
        bound[:-1] += bound[1:]
        for passage in np.flatnonzero((bound >= SCORE).any(1)):
            low, high = np.searchsorted(halves, (passage, passage + 2))
            own = np.unique(terms[low:high])
            n = self.first[own + 1] - self.first[own]
            postings = np.repeat(self.first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
            postings = postings[bound[passage][self.item[postings] // BLOCK_ITEMS] >= SCORE]
            score = np.bincount(self.item[postings], self.part[postings], len(self.ids))
            likely = np.flatnonzero(score >= SCORE)
            if len(likely):
                here = _triples(words[passage * half:(passage + 2) * half])
                for item in likely.tolist():
                    shares = [1.0 if x is None else float(np.isin(x, here).mean()) for x in self.triples[item]]
                    if min(shares) >= OVERLAP and score[item] > found.get(item, (0,))[0]:
                        found[item] = (float(score[item]), *shares)
        return found


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item given as one text: the answer is its last line, if it has several."""
    question, line, answer = (text or "").strip().rpartition("\n")
    return (question, answer) if line else (answer, "")


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id") -> DataFrame:
    """(id, item, score, question_overlap, answer_overlap): test items that documents contain.

    `items` has a `text`, or a `question` and an `answer`.  Items and documents
    without words are never found; repeated items are found each.  The items
    are read in parts of bounded size, each searched for in all documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    columns = [c for c in ("question", "answer") if c in items.columns] if "question" in items.columns else ["text"]
    items = items.select(F.col(item_col).cast("long").alias("item"), *columns)
    schema = f"`{id_col}` long, `{item_col}` long, score double, question_overlap double, answer_overlap double"
    parts = max(1, -(-items.count() // (INDEX_ITEMS // 2)))
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(parts)) == part).toArrow().to_pylist()
        split = [(x["question"] or "", x.get("answer") or "") if "question" in x else split_item(x["text"]) for x in rows]
        index = ItemIndex([x["item"] for x in rows], [x[0] for x in split], [x[1] for x in split])

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [(doc, int(index.ids[item]), *scores)
                       for doc, words in zip(batch.column(0).to_pylist(), _words(batch.column(1)), strict=True)
                       for item, scores in sorted(index.search(words).items())]
                if out:
                    yield pa.record_batch([pa.array(x) for x in zip(*out, strict=True)],
                                          [id_col, item_col, "score", "question_overlap", "answer_overlap"])

        one = texts.mapInArrow(search, schema)
        found = one if found is None else found.union(one)
    return found


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_leaks(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item, with all their columns."""
    leaky = find_leaks(docs, items).select(F.col("doc_id").alias("_leaky"))
    return docs.join(leaky, docs["doc_id"] == leaky["_leaky"], "left_anti")
