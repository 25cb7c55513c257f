"""Model stages, silhouette fixtures and the whole clustering job on planted
groups of made-up products."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from larder.operators import clustering, reports
from larder.plans.clustering import (
    TooFewRowsError,
    read_cluster_stats,
    read_run_record,
    run_clustering,
)
from larder.presets import NUTRITION
from larder.sources.models import load_model

# Five well separated groups of made-up products: base values per measure.
CENTRES = [
    (90, 2, 10, 4, 5, 0),
    (400, 10, 70, 35, 5, 0),
    (340, 6, 14, 4, 55, 0),
    (600, 50, 18, 4, 18, 0),
    (220, 14, 22, 4, 5, 12),
]


def planted_rows(n=300):
    rows = []
    for i in range(n):
        g = i % 5 if i % 7 else 0
        base = CENTRES[g]
        vals = [base[0] + i % 23, base[1] + i % 3, base[2] + i % 7, base[3] + i % 2, base[4] + i % 4, base[5] + (i % 3) * 0.1]
        mark = "," if i % 3 == 0 else "."
        text = [f"{v:.2f}".replace(".", mark) for v in vals]
        name = None if i % 53 == 0 else f"Product {i:04d}"
        brand = None if i % 11 == 0 else f"Brand{i % 4}"
        rows.append((str(i), g, name, brand, *text))
    rows.append(("bad1", -1, "x", "y", "n/a", "1", "1", "1", "1", "1"))
    rows.append(("bad2", -1, "x", "y", "1000.1", "1", "1", "1", "1", "1"))
    return rows


@pytest.fixture(scope="module")
def products(spark):
    schema = "code string, planted int, " + ", ".join(f"`{c}` string" for c in NUTRITION.columns)
    return spark.createDataFrame(planted_rows(), schema)


def test_scaler_uses_sample_deviation(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    assembled = df.select(F.array("a", "b").alias("arr")).select(clustering.as_vector("arr", "raw"))
    scaled = clustering.standardize_vectors(assembled, "raw", "z").select(clustering.as_array("z")).collect()
    assert [list(r.z) for r in scaled] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    stats = {r.feature: (r.mean, r.std) for r in clustering.scaler_stats(df, ["a", "b"]).collect()}
    assert stats == {"a": (2.0, 1.0), "b": (7.0, 0.0)}
    one = clustering.scaler_stats(df.limit(1), ["a"]).first()
    assert one.std == 0.0


def _points(spark, groups):
    rows = [(float(g), Vectors.dense(list(p))) for g, pts in enumerate(groups) for p in pts]
    return spark.createDataFrame(rows, ["g", "features"])


def test_silhouette_fixtures(spark):
    assert clustering.silhouette(_points(spark, [[[0.0], [1.0]], [[10.0], [11.0]]]), "g") == pytest.approx(0.9899502512437189, rel=1e-12)
    assert clustering.silhouette(_points(spark, [[[0.0], [1.0]], [[10.0]]]), "g") == pytest.approx(0.6592181069958848, rel=1e-12)
    assert clustering.silhouette(_points(spark, [[[1.0], [1.0]], [[1.0], [1.0]]]), "g") == 0.0
    with pytest.raises(Exception):
        clustering.silhouette(_points(spark, [[[0.0], [1.0]]]), "g")


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 0.0, 0.0, 2.0, 2.0]], "x double")
    model = clustering.fit_clusters(df, ["x"], 4, 42)
    assert clustering.cluster_count(model) == 2
    with pytest.raises(ValueError):
        clustering.fit_clusters(df, ["x"], 1, 42)


def test_ties_go_to_lower_id(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (2.0,), (2.0,)], "x double")
    vectors = df.select(F.array("x").alias("a")).select(clustering.as_vector("a"))
    model = clustering.fit_vector_clusters(vectors, 2, 1)
    assert sorted(c[0] for c in model.clusterCenters()) == [0.0, 2.0]
    mid = spark.createDataFrame([(1.0,)], "x double").select(F.array("x").alias("a")).select(clustering.as_vector("a"))
    assert model.transform(mid).first().cluster_id == 0


def test_run_recovers_planted_groups_and_writes_outputs(spark, products, scratch_dir):
    out = f"{scratch_dir}/run"
    run = run_clustering(products, out, k=5, seed=42, run_id="r1")
    assert run.record["rows_before_cleaning"] == 302
    assert run.record["rows_after_cleaning"] == 300
    assert run.record["rows_for_training"] == 300
    assert run.clusters == 5
    assert 0.5 < run.record["silhouette"] <= 1.0
    stats = read_cluster_stats(spark, out).collect()
    assert sum(r.cluster_count for r in stats) == 300
    assert [r.cluster_id for r in stats] == sorted(r.cluster_id for r in stats)
    for r in stats:
        for m in NUTRITION.measures:
            assert m.low <= r[f"avg_{m.name}"] <= m.high
    assert len(glob.glob(f"{out}/cluster_stats/part-*.csv")) == 1
    record = read_run_record(spark, out).first()
    assert record.run_id == "r1" and record.model_path == f"{out}/model"
    # every planted group maps to exactly one cluster
    model = load_model(run.model_path)
    from larder.operators.cleaning import clean
    scored = model.transform(clean(products, NUTRITION, keep=("code", "planted")))
    pairs = scored.select("planted", "cluster_id").distinct().collect()
    assert len(pairs) == 5 and len({p.planted for p in pairs}) == 5 and len({p.cluster_id for p in pairs}) == 5


def test_assignments_are_nearest_centres(spark, products, scratch_dir):
    run = run_clustering(products, f"{scratch_dir}/run", k=3, seed=7)
    model = load_model(run.model_path)
    centres = [list(c) for c in clustering.model_stages(model)[2].clusterCenters()]
    from larder.operators.cleaning import clean
    scored = model.transform(clean(products, NUTRITION)).select(clustering.as_array("features"), "cluster_id").collect()
    for r in scored:
        d = [sum((a - b) ** 2 for a, b in zip(r.features, c)) for c in centres]
        assert d[r.cluster_id] == pytest.approx(min(d), rel=1e-9, abs=1e-12)


def test_too_few_rows(products, scratch_dir):
    with pytest.raises(TooFewRowsError, match="Need at least 5 cleaned rows for KMeans, got 3."):
        run_clustering(products.limit(3), f"{scratch_dir}/run", k=5)
    assert not os.path.exists(f"{scratch_dir}/run/metrics.json")


def test_rerun_replaces_stopped_attempt(spark, products, scratch_dir):
    out = f"{scratch_dir}/run"

    class Stop(Exception):
        pass

    def stop(name, path):
        if name == "model":
            raise Stop()

    with pytest.raises(Stop):
        run_clustering(products, out, k=4, run_id="same", on_output=stop)
    assert not os.path.exists(f"{out}/metrics.json")
    run_clustering(products, out, k=4, run_id="same")
    record = read_run_record(spark, out).first()
    stats = read_cluster_stats(spark, out).collect()
    assert record.rows_for_training == sum(r.cluster_count for r in stats)
    assert sorted(os.listdir(out)) == ["cluster_stats", "metrics.json", "model"]


def test_legacy_layout(spark, products, scratch_dir):
    out = f"{scratch_dir}/legacy"
    run_clustering(products, out, legacy=True)
    assert sorted(os.listdir(out)) == ["cluster_examples", "cluster_means", "cluster_sizes", "metrics.json", "model"]
    record = read_run_record(spark, out, legacy=True).first()
    assert "run_id" not in record.asDict()
    lines = open(glob.glob(f"{out}/metrics.json/part-*")[0], encoding="utf-8").read().splitlines()
    assert "run_id" not in json.loads(lines[0])


def test_examples_order(spark):
    rows = [
        (0, "Ascend", "b", 1.0),
        (0, "ATHLÉTIC", "b", 1.0),
        (0, " lead", "b", 1.0),
        (0, None, "b", 1.0),
        (0, "Ascend", None, 1.0),
        (0, "Ascend", "a", 2.0),
        (1, "z", "b", 1.0),
    ]
    df = spark.createDataFrame(rows, "cluster_id int, product_name string, brands string, x double")
    got = [(r.cluster, r.product_name, r.brands) for r in reports.cluster_examples(df, ["product_name", "brands"], ["x"], n=5).collect()]
    assert got == [
        (0, " lead", "b"),
        (0, "ATHLÉTIC", "b"),
        (0, "Ascend", "a"),
        (0, "Ascend", "b"),
        (0, "Ascend", None),
        (1, "z", "b"),
    ]


def test_keyed_training_sample_is_repeatable(spark, products, scratch_dir):
    from larder.operators import sampling
    from larder.operators.cleaning import clean

    a = run_clustering(products, f"{scratch_dir}/a", k=3, sample_fraction=0.5, sample_key="code")
    b = run_clustering(products.repartition(7), f"{scratch_dir}/b", k=3, sample_fraction=0.5, sample_key="code")
    expected = sampling.sample_keyed(clean(products, NUTRITION, keep=("code",)), "code", 0.5, 42).count()
    assert a.record["rows_for_training"] == b.record["rows_for_training"] == expected
    assert 0 < expected < 300


def test_standardize_returns_one_row_per_input_row(spark):
    from larder.operators.clustering import standardize

    for n in (1, 3):
        rows = spark.createDataFrame([(float(i), float(i * i)) for i in range(n)], "a double, b double")
        assert standardize(rows, ["a", "b"]).count() == n


def test_second_run_replaces_a_finished_one(spark, products, scratch_dir):
    from larder.sources.reports import has_record

    out = f"{scratch_dir}/run"
    run_clustering(products, out, k=3, run_id="first")
    with pytest.raises(TooFewRowsError):
        run_clustering(products, out, k=1000, run_id="second")
    assert read_run_record(spark, out).first().run_id == "first"

    def stop(name, path):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_clustering(products, out, k=2, run_id="second", on_output=stop)
    assert not has_record(spark, f"{out}/metrics.json") and read_run_record(spark, out).isEmpty()
    run_clustering(products, out, k=2, run_id="second")
    assert [r.run_id for r in read_run_record(spark, out).collect()] == ["second"]
    assert read_cluster_stats(spark, out).count() == 2
    assert len(load_model(f"{out}/model").stages[2].clusterCenters()) == 2


def test_grid_row_with_one_cluster(spark, products, scratch_dir):
    from larder.plans.clustering import run_grid_over

    params = spark.createDataFrame([("one", 1, 1.0, 7), ("two", 2, 1.0, 7)], "run_id string, k int, sample_fraction double, seed long")
    one, two = run_grid_over(products, params, f"{scratch_dir}/grid")
    assert one == ("one", 1, 1.0, 7, 300, 300, 1, None)
    assert two[6] == 2 and two[7] is not None


def test_categories_of_clusters(spark):
    from larder.operators.reports import cluster_categories

    rows = [(0, "en:a,en:b"), (0, "en:a,,en:a"), (0, None), (1, "en:b"), (1, "")]
    found = cluster_categories(spark.createDataFrame(rows, "cluster_id int, tags string"), "tags").collect()
    assert {(r.cluster_id, r.category): (r.products, round(r.share, 9), round(r.lift, 9)) for r in found} == {
        (0, "en:a"): (2, round(2 / 3, 9), round(5 / 3, 9)),
        (0, "en:b"): (1, round(1 / 3, 9), round(5 / 6, 9)),
        (1, "en:b"): (1, 0.5, 1.25),
    }


def test_report_reads_back_as_the_examples(spark, sf001):
    from larder.plans.clustering import cluster_examples, report_csv_round_trip

    found = report_csv_round_trip(spark, sf001).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, cluster_examples(spark, sf001).collect())))


def test_saved_model_scores_rows_as_assigned_in_training(spark, sf001):
    from larder.plans.clustering import cluster_assignments, score_with_saved_model

    rows = lambda df: sorted(map(repr, map(tuple, df.collect())))
    assert rows(score_with_saved_model(spark, sf001)) == rows(cluster_assignments(spark, sf001))
