"""Cluster reports over scored rows.

All reports are at most k rows except ``cluster_examples`` (at most n rows per
cluster), so writing them as a single file is safe.  Sizes and means are
hash aggregates with partial aggregation; examples are a ranked window whose
``row_number <= n`` filter Spark turns into a per-cluster limit before the
shuffle, so a cluster holding most rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.clustering import squared_length


def cluster_profile(
    predictions: DataFrame,
    features: Sequence[str],
    cluster_col: str = "cluster_id",
    count_col: str = "cluster_count",
) -> DataFrame:
    """Per cluster: its rows and the mean of each unscaled feature, in
    cluster order."""
    return (
        predictions.groupBy(cluster_col)
        .agg(
            F.count(F.lit(1)).alias(count_col),
            *[F.avg(f).alias(f"avg_{f}") for f in features],
        )
        .orderBy(cluster_col)
    )


def cluster_sizes(predictions: DataFrame, cluster_col: str = "cluster_id", out_col: str = "cluster") -> DataFrame:
    """Rows per non-empty cluster, in cluster order."""
    return (
        predictions.groupBy(F.col(cluster_col).alias(out_col))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(out_col)
    )


def cluster_means(predictions: DataFrame, features: Sequence[str], cluster_col: str = "cluster_id") -> DataFrame:
    """The profile under the older names ``cluster`` and ``count``."""
    return (
        cluster_profile(predictions, features, cluster_col)
        .withColumnRenamed(cluster_col, "cluster")
        .withColumnRenamed("cluster_count", "count")
    )


def cluster_examples(
    predictions: DataFrame,
    meta: Sequence[str],
    features: Sequence[str],
    cluster_col: str = "cluster_id",
    n: int = 5,
    out_col: str = "cluster",
) -> DataFrame:
    """The first ``n`` rows of each cluster by the descriptive columns, then the
    features, all ascending in binary order with NULLs last."""
    order = [F.col(c).asc_nulls_last() for c in [*meta, *features]]
    w = Window.partitionBy(cluster_col).orderBy(*order)
    ranked = predictions.select(
        F.col(cluster_col).alias(out_col), *meta, *features, F.row_number().over(w).alias("_rank")
    )
    return ranked.where(F.col("_rank") <= n).orderBy(out_col, "_rank").drop("_rank")


def as_table(report: DataFrame) -> DataFrame:
    """A report of a few rows as a table of its own, which outlives the cached
    rows that it was computed from."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def cluster_outliers(
    assigned: DataFrame,
    offsets: Column,
    key: str,
    columns: Sequence[str],
    features: Sequence[str],
    cluster_col: str = "cluster_id",
    n: int = 20,
) -> DataFrame:
    """The ``n`` rows of each cluster that lie farthest from its centre:
    ``cluster_id, rank, <key>, <columns>, <features>, distance, suspect``.

    ``offsets`` holds, for each feature, how far the row lies from the centre;
    ``suspect`` names the feature with the largest (of equal ones, the first).
    Equal distances rank by ``key``."""
    measured = assigned.select(
        F.col(cluster_col).cast("int").alias("cluster_id"), key, *columns, *features, offsets.alias("offsets")
    )
    sizes = F.transform("offsets", F.abs)
    suspect = F.element_at(F.array(*[F.lit(f) for f in features]), F.array_position(sizes, F.array_max(sizes)).cast("int"))
    far = measured.withColumn("distance", F.sqrt(squared_length(F.col("offsets"))))
    order = Window.partitionBy("cluster_id").orderBy(F.desc("distance"), key)
    ranked = far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("cluster_id", "rank", key, *columns, *features, "distance", suspect.alias("suspect"))


def cluster_categories(assigned: DataFrame, categories: str, cluster_col: str = "cluster_id") -> DataFrame:
    """What each cluster holds, by the comma-separated ``categories`` of its
    rows: ``cluster_id, category, products, share`` of the cluster's rows, and
    ``lift``, that share divided by the category's share of all rows.  A category
    counts once per row; rows without any count in the shares."""
    named = F.filter(F.array_distinct(F.split(categories, ",")), lambda c: c != "")
    # A null category stands for the row itself.
    each = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.coalesce(named, F.array().cast("array<string>"))))
    counts = assigned.select(F.col(cluster_col).alias("cluster_id"), each.alias("category")).groupBy("cluster_id", "category").agg(
        F.count(F.lit(1)).alias("products")
    )
    # One row per cluster.
    sizes = counts.where("category IS NULL").select("cluster_id", F.col("products").alias("size"), F.sum("products").over(Window.partitionBy()).alias("all"))
    overall = F.sum("products").over(Window.partitionBy("category")) / F.col("all")
    share = F.col("products") / F.col("size")
    found = counts.where("category IS NOT NULL").join(F.broadcast(sizes), "cluster_id")
    return found.select("cluster_id", "category", "products", share.alias("share"), (share / overall).alias("lift"))
