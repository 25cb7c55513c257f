"""Clustering benchmarks on the shared ``lineitem`` and ``embeddings`` tables,
and the embedding standardisation and silhouette they rely on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import cleaning, clustering, reports
from larder.operators.partitioning import for_iterations
from larder.presets import DEFAULT_SEED, LINEITEM
from larder.sources.tables import read_table

EMBEDDING_DIM = 64


def complete_embeddings(embeddings: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Rows whose embedding is a non-NULL array of ``dim`` non-NULL numbers."""
    return embeddings.where(
        F.col("embedding").isNotNull()
        & (F.size("embedding") == dim)
        & F.forall("embedding", lambda x: x.isNotNull())
    )


def standardized_embeddings(embeddings: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """``vec_id, label, features`` (vector): each position scaled to z-scores
    with its mean and sample deviation over the kept rows (0 when constant)."""
    kept = complete_embeddings(embeddings, dim).select(
        "vec_id", "label", clustering.as_vector("embedding", "raw_features")
    )
    return clustering.standardize_vectors(kept, "raw_features", "features").drop("raw_features")


def standardize_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised embeddings as ``array<double>``."""
    scaled = standardized_embeddings(read_table(spark, tables_dir, "embeddings"))
    return scaled.select("vec_id", "label", clustering.as_array("features"))


def silhouette_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of the given labels on the raw embeddings (squared
    Euclidean), one row."""
    emb = complete_embeddings(read_table(spark, tables_dir, "embeddings"))
    points = emb.where(F.col("label").isNotNull()).select(
        F.col("label").cast("double").alias("label"), clustering.as_vector("embedding", "features")
    )
    score = clustering.silhouette(points, "label")
    return spark.createDataFrame([(score,)], "silhouette double")


def kmeans_embeddings(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """K-means on standardised embeddings: size of each cluster and the
    assignment's silhouette on every row."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    scaled = standardized_embeddings(for_iterations(embeddings, embeddings.count(), EMBEDDING_DIM)).select("features")
    cached = scaled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = clustering.fit_vector_clusters(cached, k, seed)
        predictions = model.transform(cached)
        score = clustering.silhouette(predictions, "cluster_id") if clustering.cluster_count(model) >= 2 else None
        sizes = reports.as_table(reports.cluster_sizes(predictions, out_col="cluster_id"))
    finally:
        cached.unpersist()
    return sizes.select(
        F.col("cluster_id").cast("int"), F.col("count").alias("cluster_count"), F.lit(score).cast("double").alias("silhouette")
    )


def kmeans_lineitem(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """K-means on lineitem's four measures (standardised), profiled per
    cluster in original units."""
    features = LINEITEM.features
    lines = read_table(spark, tables_dir, "lineitem").select(*features)
    rows = for_iterations(cleaning.drop_incomplete(lines, features), lines.count())
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = clustering.fit_clusters(cached, features, k, seed)
        profile = reports.as_table(reports.cluster_profile(clustering.assign_clusters(model, cached), features))
    finally:
        cached.unpersist()
    return profile.withColumn("cluster_id", F.col("cluster_id").cast("int"))


# DuckDB statements stating what the embedding queries return.
_KEPT = (
    f"SELECT vec_id, label, embedding FROM embeddings WHERE embedding IS NOT NULL "
    f"AND len(embedding) = {EMBEDDING_DIM} AND list_count(embedding) = {EMBEDDING_DIM}"
)
_CELLS = (
    f"SELECT vec_id, label, unnest(range(1, {EMBEDDING_DIM + 1})) AS i, unnest(embedding)::DOUBLE AS x FROM ({_KEPT})"
)

STANDARDIZE_EMBEDDINGS_SQL = f"""
WITH cells AS ({_CELLS}),
s AS (SELECT i, avg(x) AS m, stddev_samp(x) AS sd, count(*) AS n FROM cells GROUP BY i),
z AS (
  SELECT vec_id, label, i,
         CASE WHEN n < 2 OR sd IS NULL OR sd = 0 THEN 0.0 ELSE (x - m) / sd END AS z
  FROM cells JOIN s USING (i)
)
SELECT vec_id, label, list(z ORDER BY i) AS features FROM z GROUP BY vec_id, label
"""

SILHOUETTE_EMBEDDINGS_SQL = f"""
WITH cells AS (SELECT vec_id AS id, label AS c, i, x FROM ({_CELLS}) WHERE label IS NOT NULL),
moments AS (SELECT c, i, count(*) AS n, avg(x) AS mu, var_pop(x) AS v FROM cells GROUP BY c, i),
dist AS (
  SELECT s.id, s.c AS own, m.c AS other, m.n, sum(pow(s.x - m.mu, 2) + m.v) AS d
  FROM cells s JOIN moments m USING (i) GROUP BY ALL
),
ab AS (
  SELECT id, max(n) FILTER (WHERE own = other) AS size,
         max(d * n / nullif(n - 1, 0)) FILTER (WHERE own = other) AS a,
         min(d) FILTER (WHERE own <> other) AS b
  FROM dist GROUP BY id
)
SELECT avg(CASE WHEN size = 1 OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette FROM ab
"""
