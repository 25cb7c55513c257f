"""Exact search for the vectors with the largest inner products.

Queries and candidates are both indexed by cover trees and searched together.
The upper part of the trees is shared: a bounded sample of the candidates, in
the order in which each next one is farthest from those before, so that any
first part of it covers the vectors at some scale.  Every vector goes to its
nearest centre, and centres with many vectors are split into blocks of bounded
size.  Each pair of a query block and a candidate block is one unit of work:
it builds the lower part of both trees and descends them in pairs, dropping a
pair of nodes when the covering radii rule out a better score than the worst
kth score of the query node.

For centres q, c with radii r, s no inner product in a pair of nodes exceeds
q.c + r|c| + s|q| + rs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import stored
from larder.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE = 512  # candidates that the upper tree is made of, at most
BLOCK = 512  # vectors in a block, about
LEAF = 32


@dataclass
class CoverTree:
    """Nodes of a cover tree over the rows of ``points``, parents before their
    children: the rows below a node are ``order[begin:end]``, all within
    ``radius`` of ``centre``."""

    points: np.ndarray
    order: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    children: list[list[int]]


def farthest_first(points: np.ndarray, n: int, within: float = 0.0) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Rows chosen one by one, each farthest from those before, until ``n`` are
    chosen or every row is within reach; each row's nearest choice, and its
    distance."""
    chosen, nearest = [0], np.zeros(len(points), int)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < n and distance.max() > within:
        chosen.append(int(distance.argmax()))
        new = np.linalg.norm(points - points[chosen[-1]], axis=1)
        closer = new < distance
        nearest[closer], distance[closer] = len(chosen) - 1, new[closer]
    return chosen, nearest, distance


def cover_tree(points: np.ndarray) -> CoverTree:
    """Build a cover tree: a node's children are centred on vectors at least
    half its radius apart that cover it; leaves hold up to ``LEAF`` vectors."""
    order, spans, children = np.arange(len(points)), [(0, len(points))], [[]]
    centre, radius = [], []
    node = 0
    while node < len(spans):
        begin, end = spans[node]
        rows = order[begin:end]
        middle = points[rows].mean(0)
        distance = np.linalg.norm(points[rows] - middle, axis=1)
        centre.append(middle)
        radius.append(distance.max() * (1 + 1e-9))
        if len(rows) > LEAF and radius[node] > 0:
            _, nearest, _ = farthest_first(points[rows], LEAF, radius[node] / 2)
            order[begin:end] = rows[np.argsort(nearest, kind="stable")]
            counts = np.bincount(nearest)
            if len(counts) > 1:
                for size in counts:
                    children[node].append(len(spans))
                    spans.append((begin, begin + int(size)))
                    children.append([])
                    begin += int(size)
        node += 1
    bounds = np.array(spans)
    return CoverTree(points, order, np.array(centre), np.array(radius), bounds[:, 0], bounds[:, 1], children)


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best candidates in a block other than itself that
    score at least its ``floor``: query ids, candidate ids and scores."""
    left, right = cover_tree(queries), cover_tree(points)
    left_norm, right_norm = np.linalg.norm(left.centre, axis=1), np.linalg.norm(right.centre, axis=1)
    worst = floor.astype(float).copy()
    best_score = np.full((len(queries), k), -np.inf)
    best_id = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(a: int, b: list[int]) -> np.ndarray:
        r, s = left.radius[a], right.radius[b]
        return right.centre[b] @ left.centre[a] + r * right_norm[b] + s * left_norm[a] + r * s

    todo = [(float(bound(0, [0])[0]), 0, 0)]
    while todo:
        most, a, b = todo.pop()
        rows = left.order[left.begin[a] : left.end[a]]
        # Rounding must not lose a candidate that ties with the kth score.
        if most + 1e-6 * abs(most) + 1e-6 < worst[rows].min():
            continue
        if right.children[b] and (right.radius[b] >= left.radius[a] or not left.children[a]):
            below = right.children[b]
            pairs = [(float(m), a, c) for m, c in zip(bound(a, below), below, strict=True)]
            todo += sorted(pairs)  # the most promising is taken next
        elif left.children[a]:
            todo += [(float(bound(c, [b])[0]), c, b) for c in left.children[a]]
        else:
            others = right.order[right.begin[b] : right.end[b]]
            scores = queries[rows] @ points[others].T
            scores[query_ids[rows][:, None] == ids[others][None, :]] = -np.inf
            score = np.hstack([best_score[rows], scores])
            which = np.hstack([best_id[rows], np.broadcast_to(ids[others], scores.shape)])
            first = np.lexsort((which, -score), axis=1)[:, :k]
            best_score[rows], best_id[rows] = np.take_along_axis(score, first, 1), np.take_along_axis(which, first, 1)
            worst[rows] = np.maximum(worst[rows], best_score[rows, -1])
    row, place = np.nonzero((best_score >= floor[:, None]) & np.isfinite(best_score))
    return query_ids[row], best_id[row, place], best_score[row, place]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=float)


def _place(sample_ids: np.ndarray, sample: np.ndarray, centres: int, k: int | None):
    """Adds each vector's nearest centre and, for queries, a first bound on the
    kth score from the sample's scores."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heart = sample[:centres]
        for batch in batches:
            if len(batch):
                points = _matrix(batch["vector"])
                far = (heart**2).sum(1) - 2 * points @ heart.T
                cell = far.argmin(1)
                away = np.linalg.norm(points - heart[cell], axis=1)
                batch = batch.assign(cell=cell.astype("int32"), away=away)
                if k is not None:
                    scores = points @ sample.T
                    scores[batch["id"].to_numpy()[:, None] == sample_ids[None, :]] = -np.inf
                    floor = np.partition(scores, -k, axis=1)[:, -k] if len(sample) >= k else np.full(len(batch), -np.inf)
                    batch = batch.assign(floor=floor)
                yield batch

    return place


def _search(k: int):
    def search(queries: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
        found = ([], [], [])
        if len(queries) and len(points):
            found = search_block(
                queries["id"].to_numpy(), _matrix(queries["vector"]), queries["floor"].to_numpy(),
                points["id"].to_numpy(), _matrix(points["vector"]), k,
            )
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), found, strict=True)))

    return search


def _cells(placed: DataFrame, *more) -> pd.DataFrame:
    """Per centre (at most ``SAMPLE``): covering radius and number of blocks."""
    parts = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")
    return placed.groupBy("cell").agg(parts, F.max("away").alias("radius"), *more).toPandas()


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with the vectors of other
    ids: ``query_id, rank, id, score`` (ties to the smaller id).

    Both tables have ``id`` (long) and ``vector`` (array of double).  Rows with
    a null id, a null or empty vector or a component that is null or not finite
    take no part; vectors meet only those of the same length.  A repeated id
    counts as one row for each different vector.  Fewer than ``k`` candidates
    give fewer rows.
    """
    whole = "id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    names = F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")
    # Of equal vectors only the k + 1 smallest ids can be among a query's best.
    copies = Window.partitionBy("vector").orderBy("id")
    points = stored(
        vectors.select(*names).where(whole).distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"),
        "search-points",
    )
    asked = stored(queries.select(*names).where(whole).distinct(), "search-queries")
    sizes = sorted(r[0] for r in points.select(F.size("vector")).distinct().collect())
    parts = [_search_size(points.where(F.size("vector") == n), asked.where(F.size("vector") == n), k) for n in sizes]
    nothing = "query_id long, id long, score double"
    found = vectors.sparkSession.createDataFrame([], nothing)
    for part in parts:
        found = found if part is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")


def _search_size(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search among vectors of one length."""
    sample = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()
    order, _, _ = farthest_first(_matrix(sample["vector"]), len(sample))
    order += sorted(set(range(len(sample))) - set(order))
    sample_ids, sample_points = sample["id"].to_numpy()[order], _matrix(sample["vector"])[order]
    centres = lambda rows: max(1, min(len(sample), rows // BLOCK))
    placed = points.mapInPandas(
        _place(sample_ids, sample_points, centres(points.count()), None), "id long, vector array<double>, cell int, away double"
    )
    asked = queries.mapInPandas(
        _place(sample_ids, sample_points, centres(queries.count()), k), "id long, vector array<double>, cell int, away double, floor double"
    )
    pairs = _promising(_cells(asked, F.min("floor").alias("floor")), _cells(placed), sample_points)
    if not len(pairs):
        return None
    # At most SAMPLE * SAMPLE pairs of centres.
    grid = lambda on: F.broadcast(
        points.sparkSession.createDataFrame(pairs, "q_cell int, q_parts int, p_cell int, p_parts int").withColumn("cell", F.col(on))
    )
    key = ["q_cell", "q_part", "p_cell", "p_part"]
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(grid("q_cell"), "cell").select(
        "q_cell", part("q_parts").alias("q_part"), "p_cell", each("p_parts").alias("p_part"), "id", "vector", "floor"
    )
    right = placed.join(grid("p_cell"), "cell").select(
        "q_cell", each("q_parts").alias("q_part"), "p_cell", part("p_parts").alias("p_part"), "id", "vector"
    )
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_search(k), "query_id long, id long, score double")


def _promising(queries: pd.DataFrame, points: pd.DataFrame, centres: np.ndarray) -> pd.DataFrame:
    """Pairs of centres whose covering radii allow a score as high as the worst
    first bound among the queries."""
    q, p = centres[queries["cell"]], centres[points["cell"]]
    r, s = queries["radius"].to_numpy()[:, None], points["radius"].to_numpy()[None, :]
    most = q @ p.T + r * np.linalg.norm(p, axis=1) + s * np.linalg.norm(q, axis=1)[:, None] + r * s
    a, b = np.nonzero(most * (1 + 1e-6 * np.sign(most)) + 1e-6 >= queries["floor"].to_numpy()[:, None])
    columns = queries["cell"].to_numpy()[a], queries["parts"].to_numpy()[a], points["cell"].to_numpy()[b], points["parts"].to_numpy()[b]
    return pd.DataFrame(dict(zip(("q_cell", "q_parts", "p_cell", "p_parts"), columns, strict=True)))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner
    product, in whole steps of 1/256 per component:
    ``query_id, rank, vec_id, score``."""
    steps = F.transform("embedding", lambda x: F.when(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * 256).cast("double")))
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = top_inner_products(vectors, vectors.where("id % 50 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


# The same search as a join of every query with every other vector.
NEAREST_EMBEDDINGS_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.v, c.v) AS BIGINT) AS score
  FROM whole q JOIN whole c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
  WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""
