"""The product clustering job and the queries built on one clustering run.

:func:`run_clustering` is the whole job: check columns, parse and clean,
count the funnel, sample the training rows, refuse too few rows, fit the
assembler/scaler/k-means pipeline, score the silhouette, profile the
clusters, then save the model, the reports and -- last, as the completion
marker -- the run record.  Nothing is written until fitting and scoring have
finished.  Outputs replace those of an earlier run in the same folder, whether it
finished or was stopped: its record is withdrawn first, so that no record ever
stands beside another run's model, and a run that fails before it saves anything
leaves the earlier one whole.

Scale notes: the funnel is one conditional aggregate over the parsed rows;
the training rows are persisted once (the scaler pass, up to 20 k-means
iterations, the silhouette passes and the profile all reread them) and
released at the end; every report is at most k rows or n rows per cluster.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators import cleaning, clustering, reports, sampling
from larder.operators.partitioning import for_iterations
from larder.plans.products import NUTRITION_CLEAN_SQL
from larder.presets import DEFAULT_K, DEFAULT_SEED, NUTRITION, TableSpec
from larder.sources.models import load_model, save_model
from larder.sources.reports import has_record, read_record, read_report, write_record, write_report
from larder.sources.tables import read_table
from larder.workspace import new_folder

PRODUCTS = "product_export"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("created_at_utc", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("sample_fraction", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("rows_before_cleaning", T.LongType()),
        T.StructField("rows_after_cleaning", T.LongType()),
        T.StructField("rows_for_training", T.LongType()),
        T.StructField("silhouette", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)
LEGACY_RECORD_SCHEMA = T.StructType(
    [f for f in RECORD_SCHEMA.fields if f.name not in ("run_id", "created_at_utc")]
)


def profile_schema(features: Sequence[str], cluster_col: str = "cluster_id", count_col: str = "cluster_count") -> T.StructType:
    """Schema of a cluster profile report."""
    return T.StructType(
        [T.StructField(cluster_col, T.IntegerType()), T.StructField(count_col, T.LongType())]
        + [T.StructField(f"avg_{f}", T.DoubleType()) for f in features]
    )


def examples_schema(spec: TableSpec = NUTRITION) -> T.StructType:
    """Schema of the cluster examples report."""
    return T.StructType(
        [T.StructField("cluster", T.IntegerType())]
        + [T.StructField(m, T.StringType()) for m in spec.meta]
        + [T.StructField(f, T.DoubleType()) for f in spec.features]
    )


def new_run_id(now: datetime | None = None) -> str:
    """UTC start time as ``YYYYMMDDTHHMMSSZ``, a dash and 8 hex digits."""
    now = now or datetime.now(timezone.utc)
    return f"{now.strftime('%Y%m%dT%H%M%SZ')}-{uuid.uuid4().hex[:8]}"


@dataclass
class ClusteringRun:
    """Outcome of :func:`run_clustering`: where outputs went and the record."""

    output_dir: str
    model_path: str
    record: dict
    clusters: int
    outputs: dict[str, str] = field(default_factory=dict)


@dataclass
class PreparedProducts:
    """Clean rows and the cleaning funnel, shared by runs over one input."""

    clean_rows: DataFrame
    rows_before_cleaning: int
    rows_after_cleaning: int


def prepare_products(
    products: DataFrame,
    spec: TableSpec = NUTRITION,
    source: str = PRODUCTS,
    keep: Sequence[str] = (),
    with_meta: bool = False,
) -> PreparedProducts:
    """Check columns, count the input, and persist its clean rows (in
    partitions of a few MB, see ``for_iterations``) and their count.

    Only the measures are kept, plus ``keep`` columns and, with ``with_meta``,
    the descriptive columns (long free text that the fit never reads).  The
    input is scanned once for the clean rows; counting the raw rows needs no
    column values.  Call ``clean_rows.unpersist()`` when done."""
    cleaning.require_columns(products, [*keep, *spec.columns], source)
    rows_before = products.count()
    parsed = cleaning.parse_measures(products, spec, keep=keep)
    wanted = [*keep, *(spec.meta if with_meta else ()), *spec.features]
    clean_rows = for_iterations(parsed.where(cleaning.is_clean(spec)).select(*wanted), rows_before)
    clean_rows = clean_rows.persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedProducts(clean_rows, rows_before, clean_rows.count())


class TooFewRowsError(ValueError):
    """Fewer training rows than clusters requested."""

    def __init__(self, k: int, rows: int):
        super().__init__(f"Need at least {k} cleaned rows for KMeans, got {rows}.")
        self.k = k
        self.rows = rows


def min_rows_error(k: int, rows: int) -> TooFewRowsError:
    """The error raised when fewer training rows remain than clusters."""
    return TooFewRowsError(k, rows)


def run_clustering(
    products: DataFrame,
    output_dir: str,
    *,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    sample_fraction: float = 1.0,
    run_id: str | None = None,
    input_name: str = PRODUCTS,
    spec: TableSpec = NUTRITION,
    legacy: bool = False,
    on_output: Callable[[str, str], None] | None = None,
    prepared: PreparedProducts | None = None,
    sample_key: str | None = None,
    more_tables: Callable[[PipelineModel], dict[str, DataFrame]] | None = None,
) -> ClusteringRun:
    """Run the clustering job over raw ``products`` and save its outputs.

    Writes ``<output_dir>/model`` (the fitted pipeline),
    ``<output_dir>/cluster_stats`` (one CSV file), and last
    ``<output_dir>/metrics.json`` (the run record).  With ``legacy`` the
    prediction column is ``cluster`` and the reports are ``cluster_sizes``,
    ``cluster_means`` and ``cluster_examples``, and the record has no run id
    or time.  ``on_output(name, path)`` is called after each output is
    written, for progress reporting.  ``prepared`` lets several runs share
    one cleaning of the same input.  With ``sample_key`` the training rows
    are the keyed sample (a hash of seed and that column), the same under any
    partitioning; otherwise a seeded Bernoulli sample.  ``more_tables`` derives
    further tables from the fitted model; they are saved as Parquet under their
    names before the record.

    Raises ``ValueError`` on missing columns or fewer than ``k`` training rows.
    """
    started = datetime.now(timezone.utc)
    run_id = run_id or new_run_id(started)
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}.")
    if sample_fraction < 0:
        raise ValueError(f"Sample fraction must be non-negative, got {sample_fraction}.")
    owned = prepared is None
    keep = (sample_key,) if sample_key else ()
    prepared = prepared or prepare_products(products, spec, input_name, keep, with_meta=legacy)
    cluster_col = "cluster" if legacy else "cluster_id"
    features = spec.features

    if sample_key and sample_fraction < 1.0:
        training = sampling.sample_keyed(prepared.clean_rows, sample_key, sample_fraction, seed)
    else:
        training = sampling.sample_bernoulli(prepared.clean_rows, sample_fraction, seed)
    sampled = training is not prepared.clean_rows
    try:
        if sampled:
            training = training.persist(StorageLevel.MEMORY_AND_DISK)
            rows_for_training = training.count()
        else:
            rows_for_training = prepared.rows_after_cleaning
        if rows_for_training < k:
            raise min_rows_error(k, rows_for_training)
        model = clustering.fit_clusters(training, features, k, seed, cluster_col)
        predictions = clustering.assign_clusters(model, training)
        # One pass gives the profile (at most k rows); sizes and means are
        # its columns, so every report but the examples is written from it.
        profile_rows = reports.cluster_profile(predictions, features, cluster_col).collect()
        clusters = len(profile_rows)
        score = clustering.silhouette(predictions, cluster_col) if clusters >= 2 else None
        spark = predictions.sparkSession
        profile = spark.createDataFrame(profile_rows, profile_schema(features, cluster_col))

        schema, metrics_path = LEGACY_RECORD_SCHEMA if legacy else RECORD_SCHEMA, f"{output_dir}/metrics.json"
        if has_record(spark, metrics_path):
            write_record(spark.createDataFrame([], schema), metrics_path)
        model_path = f"{output_dir}/model"
        outputs = {"model": save_model(model, model_path)}
        if on_output:
            on_output("model", model_path)
        if legacy:
            report_frames = {
                "cluster_sizes": profile.select(cluster_col, F.col("cluster_count").alias("count")),
                "cluster_means": profile.withColumnRenamed("cluster_count", "count"),
                "cluster_examples": reports.cluster_examples(
                    predictions, spec.meta, features, cluster_col
                ),
            }
        else:
            report_frames = {"cluster_stats": profile}
        for name, frame in report_frames.items():
            path = f"{output_dir}/{name}"
            write_report(frame, path)
            outputs[name] = path
            if on_output:
                on_output(name, path)
        for name, frame in (more_tables(model) if more_tables else {}).items():
            path = f"{output_dir}/{name}"
            frame.write.mode("overwrite").parquet(path)
            outputs[name] = path
            if on_output:
                on_output(name, path)
    finally:
        if sampled:
            training.unpersist()
        if owned:
            prepared.clean_rows.unpersist()

    record = {
        "run_id": run_id,
        "created_at_utc": started.isoformat(),
        "input": input_name,
        "k": int(k),
        "seed": int(seed),
        "sample_fraction": float(sample_fraction),
        "features": list(features),
        "rows_before_cleaning": prepared.rows_before_cleaning,
        "rows_after_cleaning": prepared.rows_after_cleaning,
        "rows_for_training": int(rows_for_training),
        "silhouette": score,
        "model_path": model_path,
    }
    record_row = {f.name: record[f.name] for f in schema.fields}
    write_record(spark.createDataFrame([record_row], schema), metrics_path)
    outputs["metrics"] = metrics_path
    if on_output:
        on_output("metrics", metrics_path)
    return ClusteringRun(output_dir, model_path, record, clusters, outputs)


def read_run_record(spark: SparkSession, output_dir: str, legacy: bool = False) -> DataFrame:
    """The run record saved in ``<output_dir>/metrics.json``."""
    schema = LEGACY_RECORD_SCHEMA if legacy else RECORD_SCHEMA
    return read_record(spark, f"{output_dir}/metrics.json", schema)


def read_cluster_stats(spark: SparkSession, output_dir: str, spec: TableSpec = NUTRITION) -> DataFrame:
    """The saved ``cluster_stats`` report, in cluster order."""
    stats = read_report(spark, f"{output_dir}/cluster_stats", profile_schema(spec.features))
    return stats.orderBy("cluster_id")


def score_products(model: PipelineModel, clean_rows: DataFrame) -> DataFrame:
    """Assign every clean row to its nearest centre of a saved model: the
    model's own means and deviations scale the row (zero deviation gives 0)."""
    return clustering.assign_clusters(model, clean_rows)


# ---------------------------------------------------------------------------
# Queries over the product table (each takes the session and a table folder).
# ---------------------------------------------------------------------------


@dataclass
class FittedProducts:
    """A fit on the clean product rows, kept lazy for the queries that report
    on it."""

    training: DataFrame
    model: PipelineModel
    report: DataFrame | None = None

    @property
    def predictions(self) -> DataFrame:
        return clustering.assign_clusters(self.model, self.training)


def fit_products(
    spark: SparkSession,
    tables_dir: str,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    sample_fraction: float = 1.0,
    cluster_col: str = "cluster_id",
    report: Callable[[DataFrame], DataFrame] | None = None,
    keep: Sequence[str] = (),
) -> FittedProducts:
    """Fit the pipeline on the training rows of ``product_export`` without
    writing anything.  The training rows are persisted only for the fit and for
    ``report``, a small table computed from their assigned measures.  ``keep``
    names more columns of theirs to carry along."""
    products = read_table(spark, tables_dir, PRODUCTS)
    clean_rows = cleaning.clean(products, NUTRITION, keep=keep, source=PRODUCTS)
    training = for_iterations(sampling.sample_bernoulli(clean_rows, sample_fraction, seed), products.count())
    # The fit reads only the measures; the descriptive columns stay lazy.
    cached = training.select(*NUTRITION.features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        if rows < k:
            raise min_rows_error(k, rows)
        model = clustering.fit_clusters(cached, NUTRITION.features, k, seed, cluster_col)
        found = reports.as_table(report(clustering.assign_clusters(model, cached))) if report else None
    finally:
        cached.unpersist()
    return FittedProducts(training, model, found)


def _product_columns() -> list[str]:
    return NUTRITION.columns


def cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row with the id of its nearest fitted centre."""
    fitted = fit_products(spark, tables_dir)
    return fitted.predictions.select(*_product_columns(), F.col("cluster_id").cast("int"))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: size and the unscaled mean of each measure."""
    fitted = fit_products(spark, tables_dir, report=lambda rows: reports.cluster_profile(rows, NUTRITION.features))
    return fitted.report.select(
        F.col("cluster_id").cast("int"), "cluster_count", *[f"avg_{f}" for f in NUTRITION.features]
    )


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy report: training rows per cluster."""
    fitted = fit_products(spark, tables_dir, report=reports.cluster_sizes)
    return fitted.report.select(F.col("cluster").cast("int"), "count")


def cluster_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy report: the profile as ``cluster, count, avg_*``."""
    fitted = fit_products(spark, tables_dir, report=lambda rows: reports.cluster_means(rows, NUTRITION.features))
    return fitted.report.withColumn("cluster", F.col("cluster").cast("int"))


def cluster_examples(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Legacy report: the first ``n`` products of each cluster by name."""
    fitted = fit_products(spark, tables_dir)
    return reports.cluster_examples(
        fitted.predictions, NUTRITION.meta, NUTRITION.features, "cluster_id", n
    ).withColumn("cluster", F.col("cluster").cast("int"))


def cluster_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product categories each cluster holds, and which are more common
    there than among all products."""
    fitted = fit_products(spark, tables_dir, keep=["categories_tags"])
    found = reports.cluster_categories(fitted.predictions, "categories_tags")
    return found.withColumn("cluster_id", F.col("cluster_id").cast("int"))


def silhouette_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's silhouette over standardised training rows, one row."""
    score = lambda rows: spark.createDataFrame([(clustering.silhouette(rows, "cluster_id"),)], "silhouette double")
    return fit_products(spark, tables_dir, report=score).report


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean row's six measures as one array in declared order; a NULL
    measure fails the job."""
    clean_rows = cleaning.clean(read_table(spark, tables_dir, PRODUCTS), NUTRITION, source=PRODUCTS)
    checked = [
        F.when(F.col(f).isNull(), F.raise_error(F.lit(f"NULL value in feature {f}"))).otherwise(F.col(f))
        for f in NUTRITION.features
    ]
    return clean_rows.select(*NUTRITION.meta, F.array(*checked).alias("raw_features"))


def scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each measure over the training
    rows (all clean rows)."""
    clean_rows = cleaning.clean(read_table(spark, tables_dir, PRODUCTS), NUTRITION, source=PRODUCTS)
    return clustering.scaler_stats(clean_rows, NUTRITION.features)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training row's raw feature vector and its z-scores."""
    clean_rows = cleaning.clean(read_table(spark, tables_dir, PRODUCTS), NUTRITION, source=PRODUCTS)
    scaled = clustering.standardize(clean_rows, NUTRITION.features)
    return scaled.select(
        *NUTRITION.meta,
        clustering.as_array("raw_features"),
        clustering.as_array("features"),
    )


def min_rows_check(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, sample_fraction: float = 1.0, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training rows, k and whether there are enough; too few fails the job
    with the fixed message."""
    clean_rows = cleaning.clean(read_table(spark, tables_dir, PRODUCTS), NUTRITION, source=PRODUCTS)
    rows = sampling.sample_bernoulli(clean_rows, sample_fraction, seed).count()
    if rows < k:
        raise min_rows_error(k, rows)
    return spark.createDataFrame([(rows, k, rows >= k)], "rows_for_training bigint, k int, passed boolean")


def clustering_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with defaults; returns the saved ``cluster_stats``."""
    out = new_folder(spark, "clustering-run")
    run_clustering(read_table(spark, tables_dir, PRODUCTS), out)
    return read_cluster_stats(spark, out)


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with defaults; returns the saved run record."""
    out = new_folder(spark, "clustering-run")
    run_clustering(read_table(spark, tables_dir, PRODUCTS), out)
    return read_run_record(spark, out)


def legacy_cluster_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earlier job layout: sizes, means and examples reports and a record
    without run id or time; returns that record."""
    out = new_folder(spark, "legacy-run")
    run_clustering(read_table(spark, tables_dir, PRODUCTS), out, legacy=True)
    return read_run_record(spark, out, legacy=True)


class _StopRun(Exception):
    """Raised by a progress hook to stop a run midway."""


def clustering_rerun_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run stopped after saving its model, rerun with the same run id: the
    folder ends holding one complete run, whose record is returned."""
    out = new_folder(spark, "rerun")
    products = read_table(spark, tables_dir, PRODUCTS)
    run_id = new_run_id()

    def stop_after_model(name: str, path: str) -> None:
        if name == "model":
            raise _StopRun(path)

    try:
        run_clustering(products, out, run_id=run_id, on_output=stop_after_model)
    except _StopRun:
        pass
    run_clustering(products, out, run_id=run_id)
    return read_run_record(spark, out)


def clustering_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A second run, with three clusters, into the folder of a finished run of
    five: the second run's record and clusters, read back from the folder."""
    out = new_folder(spark, "rerun")
    products = read_table(spark, tables_dir, PRODUCTS)
    run_clustering(products, out, run_id="first")
    run_clustering(products, out, run_id="second", k=3)
    record = read_run_record(spark, out).select("run_id", "k", "rows_for_training")
    return F.broadcast(record).join(read_cluster_stats(spark, out).select("cluster_id", "cluster_count"))


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted model, reload it, and compare predictions and centres."""
    fitted = fit_products(spark, tables_dir)
    path = save_model(fitted.model, f"{new_folder(spark, 'model-round-trip')}/model")
    reloaded = load_model(path)
    original = clustering.model_stages(fitted.model)[2].clusterCenters()
    restored = clustering.model_stages(reloaded)[2].clusterCenters()
    same_centres = len(original) == len(restored) and all(
        (a == b).all() for a, b in zip(original, restored)
    )
    before = clustering.assign_clusters(fitted.model, fitted.training).select(
        *_product_columns(), F.col("cluster_id").alias("before")
    )
    both = clustering.assign_clusters(reloaded, before).withColumnRenamed("cluster_id", "after")
    return both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("before") != F.col("after")).alias("mismatches"),
    ).select("rows", "mismatches", F.lit(same_centres).alias("same_centres"))


def score_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job, load its saved model and score every clean row."""
    out = new_folder(spark, "clustering-run")
    products = read_table(spark, tables_dir, PRODUCTS)
    run = run_clustering(products, out)
    model = load_model(run.model_path)
    clean_rows = cleaning.clean(products, NUTRITION, source=PRODUCTS)
    return score_products(model, clean_rows).select(*_product_columns(), F.col("cluster_id").cast("int"))


def report_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cluster examples as one CSV file and read them back."""
    fitted = fit_products(spark, tables_dir)
    examples = reports.cluster_examples(
        fitted.predictions, NUTRITION.meta, NUTRITION.features, "cluster_id"
    ).withColumn("cluster", F.col("cluster").cast("int"))
    path = f"{new_folder(spark, 'report')}/cluster_examples"
    write_report(examples, path)
    return read_report(spark, path, examples_schema())


GRID_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("sample_fraction", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("rows_after_cleaning", T.LongType()),
        T.StructField("rows_for_training", T.LongType()),
        T.StructField("clusters", T.IntegerType()),
        T.StructField("silhouette", T.DoubleType()),
    ]
)


def run_grid_over(
    products: DataFrame,
    params: DataFrame,
    output_dir: str,
    input_name: str = PRODUCTS,
    parallel_runs: int = 4,
) -> list[tuple]:
    """Run the job once per ``run_id, k, sample_fraction, seed`` row of
    ``params`` (a small configuration table), each saving its model and record
    under ``<output_dir>/<run_id>``.  A row with k = 1 gives one cluster without a
    silhouette and saves nothing.

    The input is cleaned once and the clean rows are persisted for all runs.
    Runs are independent Spark jobs, submitted ``parallel_runs`` at a time so
    their small stages share the executors.
    """
    prepared = prepare_products(products, NUTRITION, input_name)

    def one(p) -> tuple:
        if p.k == 1:  # nothing to fit: all training rows are the one cluster
            rows = sampling.sample_bernoulli(prepared.clean_rows, p.sample_fraction, p.seed).count()
            return (p.run_id, p.k, p.sample_fraction, p.seed, prepared.rows_after_cleaning, rows, 1 if rows else None, None)
        try:
            run = run_clustering(
                products,
                f"{output_dir}/{p.run_id}",
                k=p.k,
                seed=p.seed,
                sample_fraction=p.sample_fraction,
                run_id=p.run_id,
                input_name=input_name,
                prepared=prepared,
            )
            training_rows, clusters, score = run.record["rows_for_training"], run.clusters, run.record["silhouette"]
        except TooFewRowsError as too_few:
            training_rows, clusters, score = too_few.rows, None, None
        return (p.run_id, p.k, p.sample_fraction, p.seed, prepared.rows_after_cleaning, training_rows, clusters, score)

    try:
        grid = params.select("run_id", "k", "sample_fraction", "seed").orderBy("run_id").collect()
        with ThreadPoolExecutor(max_workers=max(1, parallel_runs)) as pool:
            return list(pool.map(one, grid))
    finally:
        prepared.clean_rows.unpersist()


def run_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clustering run per ``run_params`` row; a table of their records."""
    out = new_folder(spark, "run-grid")
    rows = run_grid_over(read_table(spark, tables_dir, PRODUCTS), read_table(spark, tables_dir, "run_params"), out)
    return spark.createDataFrame(rows, GRID_SCHEMA)


# DuckDB statements stating what the model-independent queries return.
MIN_ROWS_CHECK_SQL = f"""
SELECT count(*)::BIGINT AS rows_for_training, {DEFAULT_K}::INTEGER AS k, count(*) >= {DEFAULT_K} AS passed
FROM ({NUTRITION_CLEAN_SQL})
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT product_name, brands, [{', '.join(NUTRITION.features)}] AS raw_features FROM ({NUTRITION_CLEAN_SQL})
"""

SCALER_STATS_SQL = f"""
SELECT feature, avg(x) AS mean,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(x) END AS std
FROM (UNPIVOT ({NUTRITION_CLEAN_SQL}) ON {', '.join(NUTRITION.features)} INTO NAME feature VALUE x)
GROUP BY feature
"""
