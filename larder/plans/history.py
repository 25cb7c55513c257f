"""The product catalogue through time: every version of a product with the time it was
valid, the catalogue as of any date, and how the clusters grew."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators import cleaning, clustering
from larder.operators.snapshot import latest_per_key, newest_per_time, versions_from_snapshot, versions_from_updates
from larder.plans.clustering import PRODUCTS, run_clustering
from larder.presets import NUTRITION
from larder.sources.models import load_model
from larder.sources.tables import read_table
from larder.workspace import new_folder

COLUMNS = ["code", *NUTRITION.columns, "source", "valid_from", "valid_to"]


def product_versions(export: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per barcode and version time, with ``valid_from`` and ``valid_to``
    (NULL for the current version).

    Of versions with the same time, that counts which the product table would keep.
    Repeated rows and the order of arrival change nothing.  A barcode's versions are
    ordered in one task, after equal times are merged."""
    seconds = F.col("last_modified_t").try_cast("bigint")
    timed = export.withColumn("_version", F.struct("code", seconds.alias("seconds")))
    # The whole row breaks ties, as in the snapshot of an export.
    exported = latest_per_key(timed, "_version", [], [c for c in export.columns if c != "code"])
    exported = exported.select("_version.code", *[c for c in exported.columns if c != "_version"])
    versions = versions_from_snapshot(exported, NUTRITION.columns).unionByName(versions_from_updates(updates, NUTRITION.columns))
    following = F.lead("modified_at").over(Window.partitionBy("code").orderBy("modified_at"))
    merged = newest_per_time(versions, NUTRITION.columns)
    return merged.withColumns({"valid_from": F.col("modified_at"), "valid_to": following}).select(*COLUMNS)


def as_of(versions: DataFrame, time: datetime) -> DataFrame:
    """The catalogue as it stood at ``time``: one row per barcode known by then."""
    return versions.where((F.col("valid_from") <= F.lit(time)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(time))))


def monthly_segments(versions: DataFrame, model: PipelineModel) -> DataFrame:
    """Per month and cluster of the model: products in it at the month's end, and
    those that entered and left since the month before: ``month, cluster_id,
    products, entered, exited``, for all months from the first version to the last.

    Only moves between clusters are counted and then summed up over the months, so
    the work grows with the versions, not with months times products."""
    month = lambda c: F.floor(F.months_between(F.trunc(_utc_day(c), "month"), F.lit("1970-01-01").cast("date")) + 0.5).cast("int")
    parsed = cleaning.parse_measures(
        versions.select("code", month("valid_from").alias("month"), month("valid_to").alias("next"), "valid_from", *NUTRITION.columns),
        keep=["code", "month", "next", "valid_from"],
    )
    # The last version of a month is the one that counts at its end.
    last = parsed.where("next IS NULL OR next > month")
    usable = F.coalesce(cleaning.is_clean(NUTRITION), F.lit(False))
    # Products that fail cleaning are in no cluster; the model needs numbers for them.
    numbers = last.select("code", "month", usable.alias("usable"), *[F.when(usable, F.col(f)).otherwise(0.0).alias(f) for f in NUTRITION.features])
    placed = clustering.assign_clusters(model, numbers).select("code", "month", F.when(F.col("usable"), F.col("cluster_id")).alias("now"))
    moved = placed.withColumn("before", F.lag("now").over(Window.partitionBy("code").orderBy("month"))).where("NOT now <=> before")
    sides = F.inline(F.array(
        F.struct(F.col("now").alias("cluster_id"), F.lit(1).alias("entered"), F.lit(0).alias("exited")),
        F.struct(F.col("before").alias("cluster_id"), F.lit(0).alias("entered"), F.lit(1).alias("exited")),
    ))
    moves = moved.select("month", sides).where("cluster_id IS NOT NULL").groupBy("month", "cluster_id").agg(
        F.sum("entered").alias("entered"), F.sum("exited").alias("exited")
    )
    # From here on a few rows per month.
    span = parsed.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    centres = F.array(*[F.lit(i) for i in range(clustering.cluster_count(model))])
    grid = span.select(F.explode(F.sequence("first", "last")).alias("month")).select("month", F.explode(centres).alias("cluster_id"))
    filled = grid.join(moves, ["month", "cluster_id"], "left").fillna(0, ["entered", "exited"])
    total = F.sum(F.col("entered") - F.col("exited")).over(Window.partitionBy("cluster_id").orderBy("month"))
    return filled.select(
        F.add_months(F.lit("1970-01-01").cast("date"), F.col("month")).alias("month"), "cluster_id", total.alias("products"), "entered", "exited"
    )


def _utc_day(time: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every product, from the export and all edits."""
    return product_versions(read_table(spark, tables_dir, PRODUCTS), read_table(spark, tables_dir, "product_updates"))


def segment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the clusters of a saved model grew, month by month."""
    products, out = read_table(spark, tables_dir, PRODUCTS), new_folder(spark, "segment-history")
    model = load_model(run_clustering(products, f"{out}/run").model_path)
    product_history(spark, tables_dir).write.parquet(f"{out}/versions")
    return monthly_segments(spark.read.parquet(f"{out}/versions"), model)
