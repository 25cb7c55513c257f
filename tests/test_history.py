"""Product versions and their clusters through time, against a replay of all edits, on
rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from larder.operators import cleaning, clustering
from larder.plans import history
from larder.plans.clustering import run_clustering
from larder.presets import NUTRITION
from larder.sources.models import load_model

TEXTS = ", ".join(f"{c} string" for c in NUTRITION.columns)
START = dt.datetime(2023, 1, 5)


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(6)

    def version(i):
        base = [[90, 2, 10, 4, 5, 0], [400, 10, 70, 35, 5, 1], [340, 6, 14, 4, 55, 2]][rng.integers(3)]
        measures = [f"{x + y:.2f}" for x, y in zip(base, rng.random(6))]
        return (f"name {i}", None, *(["n/a"] * 6 if rng.random() < 0.15 else measures))

    time = lambda: START + dt.timedelta(days=int(rng.integers(0, 25)) * 10)
    seconds = lambda t: str(int(t.replace(tzinfo=dt.timezone.utc).timestamp()))
    export = [(f"c{i % 25}", seconds(time()), *version(i)) for i in range(60)]
    updates = [(i, f"c{rng.integers(30)}", time(), *version(100 + i)) for i in range(120)]
    return (
        spark.createDataFrame(export + export[:9], f"code string, last_modified_t string, {TEXTS}").cache(),
        spark.createDataFrame(updates + updates[:9], f"update_id long, code string, modified_at timestamp, {TEXTS}").cache(),
    )


def test_segments_equal_the_catalogue_of_each_month(spark, tables, scratch_dir):
    export, updates = tables
    model = load_model(run_clustering(export, f"{scratch_dir}/run", k=3).model_path)
    versions = history.product_versions(export, updates).cache()
    found = {(r.month, r.cluster_id): (r.products, r.entered, r.exited) for r in history.monthly_segments(versions, model).collect()}
    before, month = {}, dt.date(2023, 1, 1)
    for _ in range(len(found) // 3):
        following = (month + dt.timedelta(days=32)).replace(day=1)
        end = dt.datetime.combine(following, dt.time()) - dt.timedelta(microseconds=1)
        rows = clustering.assign_clusters(model, cleaning.clean(history.as_of(versions, end), NUTRITION, keep=["code"]))
        now = {r.code: r.cluster_id for r in rows.select("code", "cluster_id").collect()}
        for c in range(3):
            inside, were = ({code for code, x in m.items() if x == c} for m in (now, before))
            assert found[month, c] == (len(inside), len(inside - were), len(were - inside))
        before, month = now, following
    latest = versions.agg({"valid_from": "max"}).first()[0].date()
    assert month == (latest.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
