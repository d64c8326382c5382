"""Hard negatives for training embedding models, found with a multiway hyperplane tree.

An anchor's hard negatives are rows of other labels that score nearly as high as
one of its positives, so each search is for a window of scores.  With one more
component that gives all rows the same length, a window of inner products is a
ring of distances around the anchor.

Each inner node of the tree has a few split points; a row belongs to the branch
of the nearest one.  The node keeps, for each split point and branch, the range
of distances between them.  A branch is left out if its range for any split
point doesn't meet the ring.  The rows of the leaves that remain are scored
exactly, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfbook.llm.storage import written

#: Split points come from at most so many rows; all rows are indexed.
SAMPLE_ROWS = 10_000
#: Branches of a node, and the sampled rows from which on a node is split.
WAYS, LEAST_ROWS = 12, 128
#: Rows that are compared with searches at once, and the searches that a task holds.
PART_ROWS, BLOCK_SEARCHES = 4_096, 16_384
#: Searches that are scored against rows at once.
STEP = 256


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _level(rows: np.ndarray, square: float) -> np.ndarray:
    """Rows with one more component, so that all have the same length, the root of `square`."""
    return np.column_stack([rows, np.sqrt(np.maximum(square - (rows ** 2).sum(1), 0))])


@dataclass
class Node:
    """A split of rows by the nearest of `points`; `branches` are nodes, or numbers of leaves."""
    points: np.ndarray
    branches: list = field(default_factory=list)
    #: Distances between split point i and branch j lie between near[i, j] and far[i, j].
    near: np.ndarray | None = None
    far: np.ndarray | None = None


def grow(rows: np.ndarray, ways: int = WAYS, least: int = LEAST_ROWS) -> tuple[Node | int, list[Node], int]:
    """A tree over sampled rows: its root, its inner nodes and the number of leaves.  Split points lie far apart."""
    nodes: list[Node] = []
    leaves = 0

    def split(part: np.ndarray) -> Node | int:
        nonlocal leaves
        chosen = [0]
        gap = _distances(part, part[:1])[:, 0] if len(part) >= least else np.zeros(1)
        while len(chosen) < ways and gap.max() > 1e-3:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, _distances(part, part[chosen[-1:]])[:, 0])
        if len(chosen) == 1:
            leaves += 1
            return leaves - 1
        node = Node(part[chosen])
        nodes.append(node)
        nearest = _distances(part, node.points).argmin(1)
        node.branches = [split(part[nearest == j]) for j in range(len(chosen))]
        node.near, node.far = np.full((len(chosen),) * 2, np.inf), np.full((len(chosen),) * 2, -np.inf)
        return node

    return split(rows), nodes, leaves


def place(root: Node | int, rows: np.ndarray) -> np.ndarray:
    """The leaf of each row; widens the ranges of the nodes by the rows' distances."""
    leaf = np.zeros(len(rows), np.int32)
    todo = [(root, np.arange(len(rows)))]
    while todo:
        node, at = todo.pop()
        if isinstance(node, int):
            leaf[at] = node
        elif len(at):
            distances = _distances(rows[at], node.points)
            nearest = distances.argmin(1)
            for j, branch in enumerate(node.branches):
                own = nearest == j
                if own.any():
                    node.near[:, j] = np.minimum(node.near[:, j], distances[own].min(0))
                    node.far[:, j] = np.maximum(node.far[:, j], distances[own].max(0))
                    todo.append((branch, at[own]))
    return leaf


def visit(root: Node | int, leaves: int, points: np.ndarray, inner: np.ndarray, outer: np.ndarray, slack: float) -> np.ndarray:
    """Which leaves (columns) may hold rows whose distance from a point (rows) lies between `inner` and `outer`."""
    found = np.zeros((len(points), leaves), bool)
    todo = [(root, np.arange(len(points)))]
    while todo:
        node, at = todo.pop()
        if isinstance(node, int):
            found[at, node] = True
        elif len(at):
            away = _distances(points[at], node.points)
            least = np.maximum(away - outer[at, None], inner[at, None] - away) - slack
            most = away + outer[at, None] + slack
            meets = ((node.far >= least[:, :, None]) & (node.near <= most[:, :, None])).all(1)
            todo += [(branch, at[meets[:, j]]) for j, branch in enumerate(node.branches)]
    return found


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest finite scores of each row, ties to smaller ids."""
    least = np.partition(scores, -k, 1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    return row[np.arange(len(row)) - first < k], column[np.arange(len(row)) - first < k]


class ScoreIndex:
    """Rows (id, label, v) in the leaves of a tree, for searches by score, label and anchor."""

    def __init__(self, rows: DataFrame, width: int):
        self.width = width
        longest = rows.agg(F.max(F.expr("aggregate(v, 0D, (sum, x) -> sum + x * x)"))).first()[0]
        self.square, self.slack = longest, 1e-6 * (longest ** 0.5 + 1)
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        self.sample = (sample["id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["v"], width))
        self.root, self.nodes, self.leaves = grow(_level(self.sample[2], longest))
        root = self.root

        def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = place(root, _level(_matrix(batch.column(2), width), longest))
                yield pa.record_batch([*batch.columns, pa.array(leaf)], ["id", "label", "v", "leaf"])

        self.rows = written(rows.mapInArrow(index, "id long, label long, v array<double>, leaf int"), "leaves")
        self._measure()
        #: Rows of each leaf lie in so many parts, so a crowded leaf is no single task's work.
        sizes = np.zeros(self.leaves, np.int64)
        for leaf, count in self.rows.groupBy("leaf").count().collect():  # a row for each leaf at most
            sizes[leaf] = count
        self.first_part = (np.cumsum(sizes) - sizes) // PART_ROWS
        self.parts = np.maximum(1, -(-sizes // PART_ROWS))

    def _measure(self) -> None:
        """Set the ranges of all nodes from all rows."""
        root, nodes, square, width = self.root, self.nodes, self.square, self.width

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place(root, _level(_matrix(batch.column(0), width), square))
            if nodes:
                near, far = (np.concatenate([getattr(node, name).ravel() for node in nodes]) for name in ("near", "far"))
                yield pa.record_batch([pa.array(np.arange(len(near))), pa.array(near), pa.array(far)], ["slot", "near", "far"])

        found = self.rows.select("v").mapInArrow(ranges, "slot long, near double, far double")
        near = np.full(sum(node.near.size for node in nodes), np.inf)
        far = -near
        for slot, low, high in found.groupBy("slot").agg(F.min("near"), F.max("far")).collect():  # as many as the tree has ranges
            near[slot], far[slot] = low, high
        at = 0
        for node in nodes:
            size, shape = node.near.size, node.near.shape
            node.near, node.far = near[at:at + size].reshape(shape), far[at:at + size].reshape(shape)
            at += size

    def search(self, searches: DataFrame, searches_in_all: int, k: int, same_label: bool, least_percent: int | None = None) -> DataFrame:
        """(anchor, key, high, rank, id, score): the k highest scores of each search, ties to smaller ids.

        `searches` has (anchor, key, v, label, high).  Rows must have the same
        label as the anchor, or another one, and are never the anchor itself.
        With `least_percent`, scores lie between that share of `high` and `high`.
        """
        width, root, leaves, slack, square = self.width, self.root, self.leaves, self.slack, self.square
        sample_ids, sample_labels, sample = self.sample
        first_part, parts = self.first_part, self.parts
        blocks = -(-searches_in_all // BLOCK_SEARCHES)

        def scored(points, anchors, labels, low, high, rows, ids, row_labels) -> np.ndarray:
            scores = points @ rows.T
            fits = ((row_labels == labels[:, None]) == same_label) & (ids != anchors[:, None])
            return np.where(fits & (scores >= low[:, None]) & (scores <= high[:, None]), scores, -np.inf)

        def windows(high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if least_percent is None:
                return np.full(len(high), -np.inf), np.full(len(high), np.inf)
            return np.ceil(least_percent * high / 100), high

        def columns(table) -> tuple:
            return (_matrix(table["v"], width), table["anchor"].to_numpy(), table["label"].to_numpy(),
                    *windows(table["high"].to_numpy().astype(np.float64)))

        def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin in range(0, batch.num_rows, STEP):
                    some = pa.Table.from_batches([batch.slice(begin, STEP)])
                    points, anchors, labels, low, high = columns(some)
                    if len(sample) >= k:
                        # What the sample holds already is a bound for the k-th best of all.
                        known = np.partition(scored(points, anchors, labels, low, high, sample, sample_ids, sample_labels), -k, 1)
                        low = np.maximum(low, known[:, -k])
                    length = (points ** 2).sum(1) + square
                    outer = np.sqrt(np.maximum(length - 2 * low, 0))
                    inner = np.sqrt(np.maximum(length - 2 * high, 0))
                    seen = visit(root, leaves, np.column_stack([points, np.zeros(len(points))]), inner, outer, slack)
                    row, leaf = np.nonzero(seen & (low <= high)[:, None])
                    row, leaf, nth = (np.repeat(x, parts[leaf]) for x in (row, leaf, np.cumsum(parts[leaf]) - parts[leaf]))
                    part = first_part[leaf] + np.arange(len(row)) - nth
                    # One copy of a search for each part, with the leaves it visits there.
                    order = np.lexsort((leaf, part, row))
                    row, part, leaf = row[order], part[order], leaf[order]
                    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (part[1:] != part[:-1]))[:len(row)])
                    lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(row)).astype(np.int32)), pa.array(leaf.astype(np.int32)))
                    out = some.take(pa.array(row[new])).append_column("part", pa.array(part[new])).append_column("leaves", lists)
                    yield from out.combine_chunks().to_batches()

        asked = searches.select("anchor", "key", "v", "label", "high").mapInArrow(
            branches, "anchor long, key long, v array<double>, label long, high double, part long, leaves array<int>"
        ).withColumn("block", F.pmod(F.xxhash64("anchor", "key"), F.lit(blocks)))
        leaf_part = F.element_at(F.lit(first_part.tolist()), F.col("leaf") + 1) + F.pmod(
            F.xxhash64("id"), F.element_at(F.lit(parts.tolist()), F.col("leaf") + 1))
        held = self.rows.withColumn("part", leaf_part).withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
        names = ["anchor", "key", "high", "id", "score"]

        def rank(searches: pa.Table, rows: pa.Table) -> pa.Table:
            out = []
            if searches.num_rows and rows.num_rows:
                ids, row_labels, leaf = (rows[name].to_numpy() for name in ("id", "label", "leaf"))
                values = _matrix(rows["v"], width)
                for begin in range(0, searches.num_rows, STEP):
                    some = searches.slice(begin, STEP)
                    scores = np.full((some.num_rows, len(ids)), -np.inf)
                    points, anchors, labels, low, high = columns(some)
                    lists = some["leaves"].combine_chunks()
                    visitor, visited = lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
                    for one in np.unique(visited):
                        who, what = visitor[visited == one], np.flatnonzero(leaf == one)
                        scores[np.ix_(who, what)] = scored(points[who], anchors[who], labels[who], low[who], high[who],
                                                           values[what], ids[what], row_labels[what])
                    row, column = _best(scores, ids, k)
                    out.append(some.select(names[:3]).take(pa.array(row)).append_column("id", pa.array(ids[column]))
                               .append_column("score", pa.array(scores[row, column])))
            return pa.concat_tables(out) if out else pa.table({name: pa.array([], kind) for name, kind in zip(
                names, (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.float64()), strict=True)})

        found = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInArrow(
            rank, "anchor long, key long, high double, id long, score double")
        order = Window.partitionBy("anchor", "key").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, k: int = 5, positives: int = 5, least_percent: int = 80,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for anchors that `is_anchor` selects.

    Components are rounded down to 1/256, so scores (inner products, in units
    of 1/65536) are whole numbers and the same on every machine.  An anchor's positives are
    its highest-scoring other rows of the same label.  The negatives of a
    positive are the k highest-scoring rows of other labels with a score
    between `least_percent` of the positive's and the positive's own; there
    are none where its score is negative.  Ties go to smaller ids.

    Rows without an id, label or vector, with null or non-finite components, or
    with another number of components than most take no part.  Rows that share
    an id are never each other's positives or negatives; of anchors, the one
    with the smallest label and vector counts, of positives the best score.
    """
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = (vectors.withColumn("_anchor", F.coalesce(F.expr(is_anchor), F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.col(vector_col).cast("array<double>").alias("v"), F.col("_anchor").alias("anchor")).where(usable))
    width = rows.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = written(rows.where(F.size("v") == width[0])
                   .withColumn("v", F.transform("v", lambda x: F.floor(x * 256).cast("double"))), "vectors")
    index = ScoreIndex(rows.select("id", "label", "v"), width[0])
    anchors = written(rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "v")).alias("one"))
                      .select(F.col("id").alias("anchor"), "one.label", "one.v"), "anchors")
    count = anchors.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    found = index.search(anchors.select("*", F.col("anchor").alias("key"), F.lit(None).cast("double").alias("high")),
                         count, positives, same_label=True)
    near = written(found.groupBy("anchor", F.col("id").alias("key")).agg(F.max("score").alias("high")), "positives")
    negatives = index.search(near.where("high >= 0").join(anchors, "anchor"), positives * count, k, False, least_percent)
    return negatives.select(F.col("anchor").alias("anchor_id"), F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                            F.col("high").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
