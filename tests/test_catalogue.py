"""Jobs over current products, on rows made up for the tests: the published
catalogue, outliers, replacements, stability of clusters and drift."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from larder.plans import stability
from larder.plans.clustering import run_clustering
from larder.presets import NUTRITION
from larder.sources.models import load_model
from larder.streaming import jobs
from larder.streaming.sinks import folder_stream, run_to_end

TEXTS = ", ".join(f"{c} string" for c in NUTRITION.columns)
EXPORT = f"code string, last_modified_t string, {TEXTS}"
UPDATES = f"update_id long, code string, arrived_at timestamp, modified_at timestamp, {TEXTS}"


def measures(seed):
    base = np.array([[90, 2, 10, 4, 5, 0], [400, 10, 70, 35, 5, 1], [340, 6, 14, 4, 55, 2]][seed % 3], float)
    return [f"{x:.2f}" for x in base + np.random.default_rng(seed).random(6)]


@pytest.fixture(scope="module")
def export(spark):
    rows = [(f"c{i:03d}", "1700000000", f"name {i}", None, *measures(i)) for i in range(60)]
    rows += [("c000", "1600000000", "older", None, *measures(0)), ("bad", "1700000000", "x", None, "n/a", *measures(1)[1:])]
    return spark.createDataFrame(rows + rows[:3], EXPORT)


def edit(i, code, day, *values, name="edited", arrived=0):
    at = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    return (i, code, dt.datetime(2025, 1, 1) + dt.timedelta(hours=arrived), at, name, None, *values)


def test_outliers_are_the_farthest_of_each_cluster(spark, export, scratch_dir):
    from larder.operators import cleaning, clustering, reports

    model = load_model(run_clustering(export, f"{scratch_dir}/run", k=3).model_path)
    rows = clustering.assign_clusters(model, cleaning.clean(export.dropDuplicates(["code"]), NUTRITION, keep=["code"]))
    found = reports.cluster_outliers(rows, clustering.centre_offsets(model), "code", NUTRITION.meta, NUTRITION.features, n=4).collect()
    centres, want = model.stages[2].clusterCenters(), {}
    for r in rows.collect():
        off = np.abs(r.features.toArray() - centres[r.cluster_id])
        want.setdefault(r.cluster_id, []).append((-np.sqrt((off**2).sum()), r.code, NUTRITION.features[int(off.argmax())]))
    for cluster, every in want.items():
        got = sorted((r.rank, r.code, r.suspect, r.distance) for r in found if r.cluster_id == cluster)
        assert [g[:3] for g in got] == [(i + 1, code, suspect) for i, (_, code, suspect) in enumerate(sorted(every)[:4])]
        assert [g[3] for g in got] == pytest.approx([-d for d, _, _ in sorted(every)[:4]], rel=1e-9)


def test_best_pairing_equals_all_permutations():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3, 5, 6):
        for top in (2, 50):
            counts = rng.integers(0, top, (size, size))
            best = max(sum(counts[i, p[i]] for i in range(size)) for p in permutations(range(size)))
            assert stability.most_kept(counts) == best


def test_runs_compared(spark, export):
    params = [("a", 3, 1.0, 1), ("b", 3, 1.0, 2), ("c", 3, 0.0, 2), ("d", 2, 1.0, 2)]
    found = stability.compare_runs(export, spark.createDataFrame(params, "run_id string, k int, sample_fraction double, seed long"))
    # 60 products, three of them twice, and an older version; run c has no rows.
    assert sorted(map(tuple, found.collect())) == [(3, "a", "b", 64, 1.0), (3, "a", "c", 64, None), (3, "b", "c", 64, None)]


def test_drift_does_not_depend_on_batches_or_restarts(spark, export, scratch_dir):
    model = run_clustering(export, f"{scratch_dir}/run", k=3).model_path
    rows = [edit(i, f"c{i}", 20 * i, *measures(i), arrived=i) for i in range(12)]
    rows += [edit(20, "c1", 5, "n/a", *measures(1)[1:]), edit(21, "c1", 400, None, *measures(1)[1:])]
    # Redelivered with other values, later and earlier than the first delivery.
    rows += [edit(1, "c1", 90, *measures(7), arrived=50), edit(3, "c3", 65, *measures(8), arrived=1)]
    schema = spark.createDataFrame([], UPDATES).schema
    results = []
    for name, batches in {"one": [rows], "many": [rows[12:], rows[6:12] + rows[:2], rows[:6]]}.items():
        landing, out = f"{scratch_dir}/{name}/landing", f"{scratch_dir}/{name}/out"
        for batch in batches:
            spark.createDataFrame(batch, UPDATES).coalesce(1).write.mode("append").parquet(landing)
            run_to_end(jobs.start_drift(folder_stream(spark, landing, schema), model, out, f"{out}-progress"))
        results.append(sorted(map(tuple, jobs.read_drift(spark, out, 2.0).collect())))
    one, many = results
    assert [r[:3] for r in one] == [r[:3] for r in many]
    assert sum(r[1] for r in one) == 14 and sum(r[2] for r in one) == 12
    assert [r[3] or 0 for r in one] == pytest.approx([r[3] or 0 for r in many], rel=1e-9)
    assert one[-1] == (dt.date(2025, 2, 1), 1, 0, None, None)
    assert all(r[4] == pytest.approx(r[3] / 2) for r in one if r[3] is not None)
