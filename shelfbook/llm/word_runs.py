"""Periodic runs of words in texts: phrases that repeat three times or more without a break.

A text is read along its diagonals.  The diagonal of lag q holds the places
whose word equals the one q words before; a stretch of matches on it is a
stretch of text with period q.  Earlier occurrences of a word open diagonals,
an open one takes in matches up to the first word that differs, and if it then
has enough of them, it is a run.

Diagonals are sparse: a word counts as an earlier occurrence only together with
the words after it, 8 of them for lags below 16, else as many as the largest
power of two within the lag.  Every run has such places.  Where that context
repeats within half its own width, a shorter period rules, and no run of these
lags needs the place to be found.  So each word opens a few diagonals for each
power of two at most, even in a text that is one word over and over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.llm.shingles import mix

#: A run has so many words at least, and repeats its period so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Context of the shortest lags; 8 is right for runs of 24 words or more.
CONTEXT = 8

_STEP = np.uint64(0xD1342543DE82EF95)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _openings(words: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """(place, lag), in text order for each lag, where diagonals of lags up to `longest` may begin to match."""
    keys, recurs, width = mix(words.astype(np.uint64)), np.ones(len(words), bool), 1
    while width <= max(longest, CONTEXT):
        if width >= CONTEXT:
            places = np.flatnonzero(recurs)
            places = places[np.argsort(keys[places], kind="stable")]
            key = keys[places]
            gap = np.full(len(places), len(words))
            gap[1:][key[1:] == key[:-1]] = (places[1:] - places[:-1])[key[1:] == key[:-1]]
            shortest = width == CONTEXT
            found = []
            for back in range(1, 2 * CONTEXT if shortest else 4):
                lag = places[back:] - places[:-back]
                fits = (key[back:] == key[:-back]) & (lag < 2 * width) & (lag <= longest)
                if not shortest:
                    fits &= (lag >= width) & (gap[back:] > width // 2)
                found.append(np.stack([lag[fits], places[back:][fits]]))
            lag, place = np.concatenate(found, axis=1)
            order = np.lexsort((place, lag))
            lag, place = lag[order], place[order]
            first = np.ones(len(lag), bool)
            first[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
            yield from zip(place[first].tolist(), lag[first].tolist(), strict=True)
            again = gap < len(words)
            again[:-1] |= again[1:]
            recurs = np.zeros(len(words), bool)
            recurs[places[again]] = True
        recurs = recurs[:-width] & recurs[width:]
        places = np.flatnonzero(recurs)
        if not len(places):
            return
        wider = np.zeros(len(recurs), np.uint64)
        wider[places] = mix(keys[places] * _STEP + keys[places + width])
        keys, width = wider, 2 * width


def _matches(one: np.ndarray, two: np.ndarray) -> int:
    """How many words are equal before the first that differs."""
    at, step = 0, 64
    while at < len(one):
        differs = one[at:at + step] != two[at:at + step]
        if differs.any():
            return at + int(differs.argmax())
        at, step = at + step, 2 * step
    return len(one)


def find_runs(words: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of a word sequence, given as numbers, by start and period.

    A run is a stretch whose smallest period fits into it `times` times or more,
    with `least` words or more, that can't be extended with that period.  Values
    under 24 and 3 are refused, since the openings would miss some runs.
    """
    if least < 3 * CONTEXT or times < 3:
        raise ValueError("runs have 24 words and three periods at least")
    if len(words) < least:
        return []
    reached: dict[int, int] = {}
    runs: dict[tuple[int, int], int] = {}
    for place, lag in _openings(words, len(words) // times):
        if place < reached.get(lag, 0):
            continue  # on a diagonal that is known already
        end = place + _matches(words[place:], words[place - lag:len(words) - lag])
        begin = place - _matches(words[lag:place][::-1], words[:place - lag][::-1])
        reached[lag] = end
        start, length = begin - lag, end - begin + lag
        if length >= max(least, times * lag):
            # Multiples of the smallest period cover the same stretch.
            runs[start, length] = min(lag, runs.get((start, length), lag))
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda x: (x[0], x[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that lie in no run, or only in the first period of runs."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed): the periodic runs of each text, and the text with one period left of each.

    Words are runs of anything but ASCII white space, numbered from 0, and are
    compared as they are written.  `collapsed` has the remaining words with one
    space between them.  Null and empty texts have no runs and become empty.
    There is one row for each row of `docs`, also for repeated or null ids;
    other columns are left out.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1):
                words, numbers = (text.as_py() or b"").split(), {}
                coded = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
                runs = find_runs(coded)
                found.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
                texts.append(b" ".join(without_repeats(words, runs)))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.record_batch([batch.column(0), pa.array(found, kind), pa.array(texts, pa.binary())],
                                  ["id", "runs", "collapsed"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary"))
            .mapInArrow(collapse, f"id long, runs {RUNS}, collapsed binary")
            .select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed")))


def describe_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the one with most periods, and checksums of runs and collapsed text.

    `start`, `length`, `period` and `exponent_milli` (a thousand times the
    number of periods, rounded down) are null without a run.
    """
    most = F.expr("aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (most, run) -> "
                  "if(most is null or run.length * most.period > most.length * run.period, run, most))")
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')")
    return (collapse_runs(docs, id_col, text_col).withColumn("most", most)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
