"""Toxicity scores by weak supervision: many simple voters, a label model, a linear classifier.

Voters look for beginnings of words: a short lexicon of insults, and patterns
found in labelled documents.  A generative label model estimates from the
votes alone how often each voter is right and discounts voters that fire
together.  A logistic regression learns its posterior labels, and that
documents labelled clean are clean, from the votes in relation to the length of
a text: one harsh word in a long text says little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfbook.llm.shingles import fold_case, letter_runs, shingle_sets, span_hashes, text_slices

#: Insults that are voters in any case.
LEXICON = ("idiot", "moron", "loser", "stupid", "worthless", "pathetic", "trash", "scum", "disgusting", "clown",
           "imbecile", "bastard", "retard", "idiota", "estúpido", "imbécil", "crétin", "connard", "arschloch", "dummkopf")
#: Lengths in bytes of the beginnings of words that patterns are made of.
PATTERN_BYTES = (4, 5, 6, 7, 8)
#: The classifier is fitted on at most so many labelled documents.
SAMPLE_ROWS = 20_000
CANDIDATES = 3_000
VOTERS = 200
#: Patterns that should fire in each labelled toxic document.
COVER = 2
#: Share of toxic ones that the labelled documents with a pattern must have.
PRECISION = 0.9
#: A vote counts in full in texts of up to so many words, and less in longer ones.
SPAN = 50


def _beginnings(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first text, words of each text, hashes of word beginnings, their text) for slices of the texts."""
    for first, data, offsets in text_slices(texts):
        if not len(data):
            continue
        data = fold_case(data)
        begins, ends = letter_runs(data, offsets)
        owner = np.searchsorted(offsets, begins, "right") - 1
        long_enough = [ends - begins >= n for n in PATTERN_BYTES]
        starts = np.concatenate([begins[x] for x in long_enough])
        stops = np.concatenate([begins[x] + n for x, n in zip(long_enough, PATTERN_BYTES, strict=True)])
        yield first, np.bincount(owner, minlength=len(offsets) - 1), span_hashes(data, starts, stops), np.concatenate([owner[x] for x in long_enough])


def _lexicon_patterns() -> np.ndarray:
    most = PATTERN_BYTES[-1]
    words = [fold_case(np.frombuffer(word.encode()[:most], np.uint8)) for word in LEXICON]
    return np.unique([span_hashes(word, np.array([0]), np.array([len(word)]))[0] for word in words])


def count_votes(texts: pa.Array, patterns: np.ndarray) -> np.ndarray:
    """How often each of the sorted patterns begins a word of each text, for every SPAN words of longer texts."""
    votes = np.zeros((len(texts), len(patterns)), np.float32)
    if len(patterns):
        for first, words, hashes, owner in _beginnings(texts):
            at = np.minimum(np.searchsorted(patterns, hashes), len(patterns) - 1)
            hit = patterns[at] == hashes
            np.add.at(votes, (owner[hit] + first, at[hit]), np.minimum(1, SPAN / words[owner[hit]]))
    return votes


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of labelled documents, one of each group of near copies."""
    some = labels.orderBy(F.xxhash64("doc"), "doc").limit(SAMPLE_ROWS)

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([x[0] if len(x) else 0 for x in shingle_sets(batch.column(0))], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(first.view(np.int64))],
                                  ["text", "toxic", "least"])

    return (docs.join(F.broadcast(some), "doc").select("text", "toxic")
            .mapInArrow(least, "text string, toxic int, least long")
            .groupBy("least", "toxic").agg(F.min("text").alias("text")).select("text", "toxic"))


def _candidates(sample: DataFrame) -> np.ndarray:
    """Patterns that labelled toxic documents have far more often than chance allows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy() == 1
            for first, words, hashes, owner in _beginnings(batch.column(0)):
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))[:len(hashes)]
                found, which = np.unique(hashes[new], return_inverse=True)
                bad = np.bincount(which, toxic[first:first + len(words)][owner[new]], len(found)).astype(np.int64)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(bad), pa.array(np.bincount(which))],
                                      ["pattern", "toxic", "n"])

    share = sample.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return np.empty(0, np.uint64)
    counted = (sample.mapInArrow(count, "pattern long, toxic long, n long").groupBy("pattern")
               .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    # With a hundred thousand patterns to choose from, fewer documents than this could all be toxic by chance.
    least = max(3, int(np.ceil(np.log(1e6) / -np.log(share))))
    best = (counted.where((F.col("toxic") >= least) & (F.col("toxic") >= PRECISION * F.col("n")))
            .orderBy(F.desc("toxic"), "pattern").limit(CANDIDATES).toArrow())
    return np.sort(best["pattern"].to_numpy().view(np.uint64))


def _choose(fired: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Greedily take the patterns that fire in most toxic documents not yet covered COVER times."""
    bad, chosen = fired[toxic == 1], []
    wanted = np.full(len(bad), COVER)
    while len(chosen) < VOTERS and len(bad):
        gain = (bad & (wanted > 0)[:, None]).sum(0)
        gain[chosen] = 0
        if not gain.size or gain.max() < 3:
            break
        chosen.append(int(gain.argmax()))
        wanted -= bad[:, chosen[-1]]
    return chosen


def label_model(fired: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of each row's label from votes alone.

    A voter that fires is right with its own accuracy, estimated by expectation
    maximisation; one that doesn't fire abstains.  Votes of voters that are
    correlated among rows with votes count less.
    """
    voted = fired.any(1)
    share = np.zeros(fired.shape[1])
    if voted.sum() > 2:
        with np.errstate(divide="ignore", invalid="ignore"):
            together = np.nan_to_num(np.corrcoef(fired[voted].T.astype(float))).reshape(fired.shape[1], -1)
        share = np.clip(together, 0, 1).sum(1) - 1
    weight, right, prior = 1 / (1 + np.maximum(share, 0)), np.full(fired.shape[1], 0.9), 0.3
    posterior = voted.astype(float)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + fired @ (weight * np.log(right / (1 - right)))
        posterior = np.where(voted, 1 / (1 + np.exp(-odds)), 0.001)
        right = np.clip((posterior @ fired + 4.5) / (fired.sum(0) + 5), 0.05, 0.999)
        prior = np.clip(posterior[voted].mean() if voted.any() else 0.3, 0.05, 0.95)
    return posterior


def _features(votes: np.ndarray) -> np.ndarray:
    return np.hstack([np.log1p(votes), np.log1p(votes.sum(1, keepdims=True)), np.ones((len(votes), 1))])


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Logistic regression on vote counts by Newton's method; targets may be probabilities."""
    x = _features(votes)
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, x.T @ (target - p) - ridge @ weights)
        weights += np.clip(step, -4, 4)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and weights, from documents (doc, text) and labels (doc, toxic) to learn from."""
    sample = _sample(docs, labels.where("toxic in (0, 1)"))
    lexicon = _lexicon_patterns()
    patterns = np.union1d(_candidates(sample), lexicon)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = count_votes(batch.column(0), patterns)
            yield pa.record_batch([batch.column(1), pa.array([np.flatnonzero(x).astype(np.int32) for x in found],
                                                             pa.list_(pa.int32())),
                                   pa.array([x[x > 0] for x in found], pa.list_(pa.float32()))], ["toxic", "at", "n"])

    rows = sample.mapInArrow(votes, "toxic int, at array<int>, n array<float>").toArrow().to_pydict()
    counts = np.zeros((len(rows["toxic"]), len(patterns)), np.float32)
    for i, (at, n) in enumerate(zip(rows["at"], rows["n"], strict=True)):
        counts[i, at] = n
    toxic, own = np.array(rows["toxic"], int), np.searchsorted(patterns, lexicon)
    # Insults that the labelled documents use as harmless words have no vote.
    fired = counts[:, own] > 0
    own = own[fired[toxic == 1].sum(0) >= PRECISION * fired.sum(0)]
    chosen = np.union1d(_choose(counts > 0, toxic), own).astype(int)
    counts = counts[:, chosen]
    if not len(counts):
        return patterns[chosen], np.append(np.full(len(chosen) + 1, 3.0), -2.0)
    # A voter that never fires in the sample is still trusted, but not in long texts: each has two more documents of its
    # own, a short toxic one and a clean one of ten times SPAN words.
    alone = np.eye(len(chosen), dtype=np.float32)
    target = np.where(toxic == 0, 0, label_model(counts > 0))
    return patterns[chosen], fit_linear(np.vstack([counts, alone, alone / 10]),
                                        np.concatenate([target, np.ones(len(alone)), np.zeros(len(alone))]))


def toxicity_score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Fit on the labelled documents that aren't held out; the score of a text column, from 0 to 1."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("doc"), F.col("toxic").cast("int")).where(~held_out("doc"))
    patterns, weights = fit_toxicity(texts, known)

    @F.arrow_udf("double")
    def score(part: pa.Array) -> pa.Array:
        total = [_features(count_votes(part.slice(at, 2000), patterns)) @ weights for at in range(0, len(part), 2000)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([*total, np.empty(0)]), -50, 50))))

    return score(F.coalesce(F.col(text_col), F.lit("")))


def held_out(id_col: str) -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, held_out, score (0 to 1) and predicted (1 from a score of 0.5).

    Labels with a remainder of 0 of crc32(id as text) by 5 are held out and
    never learned from.  Whole texts are scored by their words alone; a null
    or empty text scores as one without votes.  Without usable labels only the
    lexicon votes.  Extra columns of either table are ignored.
    """
    return docs.select(id_col, held_out(id_col).alias("held_out"),
                       toxicity_score(docs, labels, id_col, text_col).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of the whole documents table."""
    return score_toxicity(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic, with all their columns."""
    return docs.where(toxicity_score(docs, labels) < 0.5)
