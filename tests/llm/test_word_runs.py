"""Periodic runs of words against a plain search through all periods.  All texts are made up for the tests."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from shelfbook.llm.word_runs import collapse_runs, describe_runs, find_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 3 + 1):
        begin = period
        while begin < len(words):
            end = begin
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - begin + period >= max(24, 3 * period):
                found.setdefault((begin - period, end - begin + period), period)
            begin = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda x: (x[0], x[2]))


def nested_repeats(seed: int) -> np.ndarray:
    """Words with repeats inside repeats, cut off and disturbed at random places."""
    drawn = np.random.default_rng(seed)
    words = drawn.integers(0, drawn.integers(1, 5), drawn.integers(1, 8))
    for _ in range(drawn.integers(1, 5)):
        words = np.concatenate([np.tile(words, drawn.integers(1, 6)), drawn.integers(0, 3, drawn.integers(0, 9))])[-500:]
    return words


def test_runs_equal_those_of_all_periods():
    some = 0
    for seed in range(600):
        words = nested_repeats(seed)
        found = find_runs(words)
        assert found == plain_runs(words.tolist()), seed
        some += len(found)
    assert some > 600


def test_very_long_texts_of_few_words():
    assert find_runs(np.zeros(300_000, int)) == [(0, 300_000, 1)]
    assert find_runs(np.tile(np.arange(700), 400)[5:]) == [(0, 279_995, 700)]
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, int), least=9)


def test_documents_with_runs_and_odd_ones(spark):
    chorus = "la la  LA\tdee da " * 9
    texts = {1: f"it goes {chorus}and ends", 2: None, 3: "", 4: " \n", 5: "no " * 23, 6: "no " * 24, 7: "a b c " * 8 + "a a " * 12,
             8: " ".join(f"w{i % 5000}" for i in range(15_000)), 9: "é　x " * 12}
    rows = [(i, x, 0, "r") for i, x in texts.items()] + [(1, texts[1], 1, "r"), (None, texts[6], 0, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string")
    found = describe_runs(docs).collect()
    assert len(found) == len(rows) and describe_runs(docs.limit(0)).count() == 0
    for row in found:
        words = (texts[row.doc_id or 6] or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [x for x in words if x]
        runs = plain_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(x for i, x in enumerate(words) if i not in repeated)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        most = max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=None)
        assert (row.start, row.length, row.period) == (most or (None,) * 3)
        assert row.exponent_milli == (most and 1000 * most[1] // most[2])
    assert {r.doc_id: r.collapsed for r in collapse_runs(docs).collect()}[1] == "it goes la la LA dee da and ends"
