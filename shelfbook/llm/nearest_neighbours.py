"""Nearest neighbours by inner product with an inverted multi-index.

Vectors are cut in two halves and each half is quantised by centroids of its
own, so every pair of centroids is a cell.  A query visits cells from the best
pair on, kept in a heap by the sum of its products with both centroids, until
they hold enough vectors; these are ranked by their exact products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfbook.llm.storage import written

#: The centroids are fitted on at most so many vectors; all are indexed.
SAMPLE_VECTORS = 10_000
#: Sampled vectors for each centroid at least, and the most centroids of a half.
LEAST_VECTORS, MOST_CENTROIDS = 8, 64
#: Share of all vectors that a query looks at.
VISITED = 0.55
#: Vectors that are compared with queries at once.
PART_VECTORS = 4_096


def _centroids(points: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means from distinct points, spread evenly over the sample."""
    points = np.unique(points, axis=0)
    found = points[np.linspace(0, len(points) - 1, min(n, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, found)
        count = np.bincount(nearest, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        found[count > 0] = sums[count > 0] / count[count > 0, None]
    return found


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * points @ centroids.T).argmin(1)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Cells (i, j) in descending order of first[i] + second[j], until they hold `wanted` vectors."""
    a, b = np.argsort(-first, kind="stable"), np.argsort(-second, kind="stable")
    heap, seen, found, held = [(-first[a[0]] - second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        if sizes[a[i], b[j]]:
            found.append((int(a[i]), int(b[j])))
            held += int(sizes[a[i], b[j]])
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (-first[a[x]] - second[b[y]], x, y))
    return found


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, ties to smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", visited: float = VISITED) -> DataFrame:
    """(query_id, rank, id, score): for each row that `is_query` selects its k nearest other rows found.

    Nearness is the largest inner product in double precision, ties go to the
    smaller id.  Null and zero vectors, those with null or non-finite
    components, and those whose length isn't the most common one take no part.
    `visited` is the share of all vectors that a query is compared with; 1
    makes the search exact.
    """
    usable = (F.col("v").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    valid = (vectors.withColumn("_query", F.expr(is_query))
             .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                     F.coalesce("_query", F.lit(False)).alias("query")).where(F.col("id").isNotNull() & usable))
    schema = f"query_id long, rank int, `{id_col}` long, score double"
    width = valid.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, total = width
    valid, half = valid.where(F.size("v") == width), width // 2
    sample = _matrix(valid.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("v").toArrow()["v"]
                     .combine_chunks(), width)
    n = int(np.clip(len(sample) // LEAST_VECTORS, 1, MOST_CENTROIDS))
    left, right = _centroids(sample[:, :half], n), _centroids(sample[:, half:], n)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(1), width)
            yield pa.record_batch([*batch.columns, pa.array(_nearest(points[:, :half], left).astype(np.int32)),
                                   pa.array(_nearest(points[:, half:], right).astype(np.int32))],
                                  ["id", "v", "query", "i", "j"])

    index = written(valid.mapInArrow(place, "id long, v array<double>, query boolean, i int, j int"), "vector-index")
    sizes = np.zeros((len(left), len(right)), np.int64)
    for i, j, count in index.groupBy("i", "j").count().collect():  # a row for each cell at most
        sizes[i, j] = count
    wanted = max(10 * k, int(np.ceil(visited * total)))
    parts = np.maximum(1, -(-sizes.sum(1) // PART_VECTORS))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, out = _matrix(batch.column(1), width), []
            one, two = points[:, :half] @ left.T, points[:, half:] @ right.T
            for at, query in enumerate(batch.column(0).to_pylist()):
                cells: dict[int, list[int]] = {}
                for i, j in visit_cells(one[at], two[at], sizes, wanted):
                    cells.setdefault(i, []).append(j)
                out += [(i, part, query, points[at], js) for i, js in cells.items() for part in range(parts[i])]
            if out:
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), (
                    pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int32())), strict=True)],
                    ["i", "part", "query_id", "v", "js"])

    asked = index.where("query").select("id", "v").mapInArrow(
        visits, "i int, part int, query_id long, v array<double>, js array<int>")
    in_part = F.pmod(F.xxhash64("id"), F.element_at(F.lit(parts.tolist()), F.col("i") + 1)).cast("int")
    held = index.select("i", in_part.alias("part"), "id", "v", "j")

    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and rows.num_rows:
            ids, points = rows["id"].to_numpy(), _matrix(rows["v"].combine_chunks(), width)
            cells = rows["j"].to_numpy()
            asked_for = _matrix(queries["v"].combine_chunks(), width)
            for query, point, js in zip(queries["query_id"].to_pylist(), asked_for, queries["js"].to_pylist(), strict=True):
                near = np.flatnonzero(np.isin(cells, js) & (ids != query))
                scores = (points[near] * point).sum(1)  # equal vectors get equal scores
                best = _best(scores, ids[near], k)
                found.append((query, (-scores[best]).tolist(), ids[near][best].tolist()))
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.list_(pa.float64())),
                         pa.array(columns[2], pa.list_(pa.int64()))], ["query_id", "far", "ids"])

    ranked = asked.groupBy("i", "part").cogroup(held.groupBy("i", "part")).applyInArrow(
        rank, "query_id long, far array<double>, ids array<long>")
    best = F.slice(F.array_sort(F.flatten(F.collect_list(F.arrays_zip("far", "ids")))), 1, k)
    return (ranked.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.ids").alias(id_col),
                    (-F.col("one.far")).alias("score")))


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector of the embeddings table."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id % 20 = 0")
