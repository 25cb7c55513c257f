"""Whether a clustering is stable: how many products keep their cluster when the
run is repeated with another seed or sample.

All runs are fitted on one cached table of clean measures.  One further pass assigns
every row by every model and counts, for each pair of runs, the rows of each pair of
clusters: k x k numbers a pair of runs, whatever the number of products.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import clustering, sampling
from larder.plans.clustering import PRODUCTS, prepare_products
from larder.presets import NUTRITION
from larder.sources.tables import read_table


def most_kept(counts: Sequence[Sequence[int]]) -> int:
    """The largest sum of cells of a square table with one in each row and column:
    an optimal assignment by the Hungarian method.

    Rows join one at a time.  Each looks for the cheapest chain of exchanges that
    ends at a free column, along prices that keep every reduced cost at or above
    zero."""
    gain = np.asarray(counts, np.int64)
    size = len(gain)
    cost = gain.max(initial=0) - gain
    row_price, column_price = np.zeros(size, np.int64), np.zeros(size + 1, np.int64)
    holder = np.full(size + 1, -1)  # the row that holds each column; the last one is the newcomer's
    for newcomer in range(size):
        holder[size], column = newcomer, size
        nearest = np.full(size, np.iinfo(np.int64).max)
        came_from, reached = np.full(size, size), np.zeros(size + 1, bool)
        while holder[column] >= 0:
            reached[column], row = True, holder[column]
            slack = cost[row] - row_price[row] - column_price[:size]
            better = ~reached[:size] & (slack < nearest)
            nearest[better], came_from[better] = slack[better], column
            free = np.flatnonzero(~reached[:size])
            step_to = free[nearest[free].argmin()]
            step = nearest[step_to]
            row_price[holder[reached]] += step
            column_price[reached] -= step
            nearest[free] -= step
            column = step_to
        while column != size:
            holder[column] = holder[came_from[column]]
            column = came_from[column]
    return int(gain[holder[:size], np.arange(size)].sum())


def fit_runs(clean_rows: DataFrame, runs: Sequence, parallel_runs: int = 4) -> list[PipelineModel | None]:
    """A model for each run's ``k``, ``sample_fraction`` and ``seed``; none for a
    run with fewer training rows than clusters, or with a single cluster."""

    def fit(run) -> PipelineModel | None:
        training = sampling.sample_bernoulli(clean_rows, run.sample_fraction, run.seed)
        sampled = training is not clean_rows
        if sampled:
            training = training.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if run.k < 2 or training.count() < run.k:
                return None
            return clustering.fit_clusters(training, NUTRITION.features, run.k, run.seed)
        finally:
            if sampled:
                training.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, parallel_runs)) as pool:
        return list(pool.map(fit, runs))


STABILITY_SCHEMA = "k int, run_a string, run_b string, rows bigint, unchanged_fraction double"


def compare_runs(products: DataFrame, params: DataFrame) -> DataFrame:
    """One row per pair of runs with equal ``k``: the fraction of all clean rows
    that keep their cluster, when the two runs' clusters are paired one to one in
    the best way.  ``params`` is a small table of ``run_id, k, sample_fraction,
    seed``; runs that couldn't be fitted give NULL, as does ``k`` = 1."""
    spark, prepared = products.sparkSession, prepare_products(products)
    runs = params.select("run_id", "k", "sample_fraction", "seed").orderBy("run_id").collect()
    pairs = [(a, b) for a, b in combinations(range(len(runs)), 2) if runs[a].k == runs[b].k]
    tables = {}
    try:
        models = fit_runs(prepared.clean_rows, runs)
        fitted = [(a, b) for a, b in pairs if models[a] and models[b]]
        assigned = prepared.clean_rows
        for i in sorted({i for pair in fitted for i in pair}):
            ids = clustering.assign_clusters(models[i], assigned)
            assigned = ids.drop("raw_features", "features").withColumnRenamed("cluster_id", f"run_{i}")
        if fitted:
            both = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"run_{a}").alias("in_a"), F.col(f"run_{b}").alias("in_b")) for a, b in fitted]
            for cell in assigned.select(F.inline(F.array(*both))).groupBy("a", "b", "in_a", "in_b").count().collect():
                table = tables.setdefault((cell.a, cell.b), np.zeros((runs[cell.a].k,) * 2, np.int64))
                table[cell.in_a, cell.in_b] = cell["count"]
    finally:
        prepared.clean_rows.unpersist()
    rows = prepared.rows_after_cleaning
    kept = {pair: most_kept(table) / rows for pair, table in tables.items()}
    found = [(runs[a].k, runs[a].run_id, runs[b].run_id, rows, kept.get((a, b))) for a, b in pairs]
    return spark.createDataFrame(found, STABILITY_SCHEMA)


def cluster_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of runs in the table of run parameters, compared over all
    clean products."""
    return compare_runs(read_table(spark, tables_dir, PRODUCTS), read_table(spark, tables_dir, "run_params"))
