"""Hard negatives against a plain search of all pairs.  All vectors are made up for the tests."""

import numpy as np

from shelfbook.llm import hard_negatives
from shelfbook.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, part int, v string, anchor int"


def plain_search(rows: dict, anchors: list) -> list[tuple]:
    ids = np.array(sorted(rows))
    values = np.array([np.floor(256 * np.array(rows[i][0])) for i in ids.tolist()]).astype(np.int64)
    labels = np.array([rows[i][1] for i in ids.tolist()])
    found = []
    for anchor in anchors:
        at = ids.tolist().index(anchor)
        scores = values @ values[at]
        order = np.lexsort((ids, -scores))
        same = [i for i in order.tolist() if labels[i] == labels[at] and i != at][:5]
        for positive in same:
            top = scores[positive]
            other = [i for i in order.tolist() if labels[i] != labels[at] and 80 * top <= 100 * scores[i] <= 100 * top][:5]
            found += [(anchor, int(ids[positive]), rank, int(ids[i]), int(top), int(scores[i])) for rank, i in enumerate(other, 1)]
    return sorted(found)


def vectors(clusters: int) -> dict:
    """Vectors of different lengths around a few centres, with a common one that makes ties."""
    drawn = np.random.default_rng(clusters)
    centres = drawn.normal(size=(clusters, 12))
    made = centres[drawn.integers(0, clusters, 900)] + 0.3 * drawn.normal(size=(900, 12))
    made[200:320] = made[200]
    made[330] = 0
    made[340:350] *= 5
    return {i: (x.tolist(), int(drawn.integers(0, 4))) for i, x in enumerate(made)}


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_SEARCHES", 40)
    for clusters in (1, 30):
        rows = vectors(clusters)
        odd = [(901, None, 1), (902, [float("nan")] * 12, 1), (903, [None] * 12, 1), (904, [1.0], 1), (905, [1.0] * 12, None), (None, [1.0] * 12, 1)]
        frame = spark.createDataFrame([(i, v, label, 0, "x", 1) for i, (v, label) in rows.items()] + [(*x, 0, "x", 1) for x in odd], SCHEMA)
        found = sorted(map(tuple, mine_hard_negatives(frame, "vec_id % 10 = 0").collect()))
        assert found == plain_search(rows, list(range(0, 900, 10))) and found


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.5], 1, 0, "x", 1), (1, [1.0, 0.6], 1, 0, "x", 1), (2, [1.0, 0.5], 2, 0, "x", 1)], SCHEMA)
    one = 256 * 256 + 128 * 153
    assert list(map(tuple, mine_hard_negatives(frame, "vec_id = 0").collect())) == [(0, 1, 1, 2, one, 256 * 256 + 128 * 128)]
    assert mine_hard_negatives(frame, "vec_id = 9").count() == 0 == mine_hard_negatives(frame.limit(0), "true").count()
    assert mine_hard_negatives(frame.union(frame), "vec_id = 0").select("rank").distinct().count() == 2


def test_distant_branches_are_left_out():
    drawn = np.random.default_rng(1)
    centres = 20 * drawn.normal(size=(40, 8))
    rows = centres[drawn.integers(0, 40, 4000)] + drawn.normal(size=(4000, 8))
    root, _, leaves = hard_negatives.grow(rows)
    leaf = hard_negatives.place(root, rows)
    inner, outer = np.full(20, 1.0), np.full(20, 4.0)
    seen = hard_negatives.visit(root, leaves, rows[:20], inner, outer, 1e-6)
    away = np.sqrt(((rows[:20, None] - rows) ** 2).sum(2))
    ring = (away >= 1) & (away <= 4)
    assert seen[np.nonzero(ring)[0], leaf[np.nonzero(ring)[1]]].all() and seen.mean() < 0.3
