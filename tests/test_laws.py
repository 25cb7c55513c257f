"""Laws of the jobs whose exact output depends on a model fit or a random
sample, checked on the smallest test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from larder.plans import benchmarks, clustering
from larder.presets import LINEITEM, NUTRITION


def test_standardized_features_have_unit_scale(spark, sf001):
    rows = clustering.standardize(spark, sf001).select("features").collect()
    n = len(rows)
    for i in range(len(NUTRITION.features)):
        col = [r.features[i] for r in rows]
        mean = sum(col) / n
        sd = math.sqrt(sum((x - mean) ** 2 for x in col) / (n - 1))
        assert abs(mean) < 1e-9
        assert sd == pytest.approx(1.0, rel=1e-9) or sd == 0.0


def test_lineitem_benchmark_laws(spark, sf001):
    profile = benchmarks.kmeans_lineitem(spark, sf001).collect()
    items = spark.read.parquet(f"{sf001}/lineitem.parquet")
    kept = items.dropna(subset=LINEITEM.features)
    for f in LINEITEM.features:
        kept = kept.where(~F.isnan(f))
    assert sum(r.cluster_count for r in profile) == kept.count()
    bounds = kept.agg(*[F.min(f).alias(f"lo_{f}") for f in LINEITEM.features], *[F.max(f).alias(f"hi_{f}") for f in LINEITEM.features]).first()
    for r in profile:
        assert r.cluster_count > 0
        for f in LINEITEM.features:
            assert bounds[f"lo_{f}"] <= r[f"avg_{f}"] <= bounds[f"hi_{f}"]


def test_embedding_benchmark_laws(spark, sf001):
    rows = benchmarks.kmeans_embeddings(spark, sf001).collect()
    kept = benchmarks.standardize_embeddings(spark, sf001).count()
    assert 0 < len(rows) <= 10
    assert sum(r.cluster_count for r in rows) == kept
    assert len({r.silhouette for r in rows}) == 1 and -1.0 <= rows[0].silhouette <= 1.0
