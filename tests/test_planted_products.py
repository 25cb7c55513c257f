"""End to end on made-up products with five planted groups, derived from the
``part`` table: decimal commas in a third of the rows, NULL and repeated
names, and seven kinds of bad row.  ``planted`` is the answer key and never a
model input."""

from __future__ import annotations

import os

import pytest

from larder.operators import sampling
from larder.operators.cleaning import clean
from larder.plans.clustering import read_cluster_stats, run_clustering
from larder.presets import NUTRITION
from larder.sources.tables import read_table

PLANTED_SQL = """
WITH keyed AS (
  SELECT p_partkey AS id, p_name, p_brand, p_partkey % 97 AS fault,
         CASE WHEN p_partkey % 3 = 0 THEN ',' ELSE '.' END AS mark,
         CASE WHEN p_partkey % 10 < 4 THEN 0 WHEN p_partkey % 10 < 7 THEN 1
              ELSE p_partkey % 10 - 5 END AS planted
  FROM part
), digits AS (
  SELECT id, p_name, p_brand, fault, planted,
    CAST(CASE planted WHEN 0 THEN 90 WHEN 1 THEN 400 WHEN 2 THEN 340 WHEN 3 THEN 600 ELSE 220 END + id % 23 AS STRING) AS e,
    CAST(CASE planted WHEN 0 THEN 2 WHEN 1 THEN 10 WHEN 2 THEN 6 WHEN 3 THEN 50 ELSE 14 END + id % 3 AS STRING) AS f,
    CAST(CASE planted WHEN 0 THEN 10 WHEN 1 THEN 70 WHEN 2 THEN 14 WHEN 3 THEN 18 ELSE 22 END + id % 7 AS STRING) AS c,
    CAST(CASE planted WHEN 1 THEN 35 ELSE 4 END + id % 2 AS STRING) AS su,
    CAST(CASE planted WHEN 2 THEN 55 WHEN 3 THEN 18 ELSE 5 END + id % 4 AS STRING) AS p,
    CAST(CASE planted WHEN 4 THEN 12 ELSE 0 END AS STRING) AS sa,
    mark || CAST(id % 13 * 7 + 10 AS STRING) AS frac
  FROM keyed
)
SELECT CAST(id AS STRING) AS code, planted,
  CASE WHEN id % 53 = 0 THEN NULL ELSE p_name END AS product_name,
  CASE WHEN id % 11 = 0 THEN NULL ELSE p_brand END AS brands,
  CASE fault WHEN 1 THEN NULL WHEN 2 THEN '1000.1' ELSE e || frac END AS energy_kcal_100g,
  CASE fault WHEN 3 THEN 'n/a' ELSE f || frac END AS fat_100g,
  CASE fault WHEN 4 THEN '1,234.5' ELSE c || frac END AS carbohydrates_100g,
  CASE fault WHEN 5 THEN '-0,1' ELSE su || frac END AS sugars_100g,
  CASE fault WHEN 6 THEN 'NaN' ELSE p || frac END AS proteins_100g,
  CASE fault WHEN 7 THEN '20.1' ELSE sa || frac END AS salt_100g
FROM digits
"""

# Expected by scale: clean rows, planted group sizes, silhouette of the
# planted groups, keyed 20% sample size.
EXPECTED = {
    "sf0.001": (181, [73, 54, 18, 18, 18], 0.996445, 35),
    "sf0.01": (1853, [741, 555, 185, 186, 186], 0.996537, 346),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_planted_groups_recovered(spark, data_root, scale, scratch_dir):
    read_table(spark, os.path.join(data_root, scale), "part").createOrReplaceTempView("part")
    products = spark.sql(PLANTED_SQL)
    clean_rows, sizes, score, keyed = EXPECTED[scale]
    run = run_clustering(products, f"{scratch_dir}/run", k=5, seed=42)
    assert run.record["rows_before_cleaning"] == products.count()
    assert run.record["rows_after_cleaning"] == clean_rows
    assert sorted(r.cluster_count for r in read_cluster_stats(spark, f"{scratch_dir}/run").collect()) == sorted(sizes)
    assert run.record["silhouette"] == pytest.approx(score, abs=5e-7)
    kept = clean(products, NUTRITION, keep=("code", "planted"))
    by_group = sorted(r["count"] for r in kept.groupBy("planted").count().collect())
    assert by_group == sorted(sizes)
    assert sampling.sample_keyed(kept, "code", 0.2, 42).count() == keyed
