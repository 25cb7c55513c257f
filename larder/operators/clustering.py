"""K-means clustering with MLlib.

The model is one ``PipelineModel`` of three stages: a ``VectorAssembler``
(features in declared order, NULL is an error), a ``StandardScaler`` fitted
with centring and sample deviation (a constant feature scales to 0), and
``KMeans`` with Euclidean distance (k-means|| initialisation, 2 init steps,
at most 20 iterations, tolerance 1e-4).  MLlib fits it with tree aggregations
over the training rows and broadcasts only the k centres, so the fit scales
with the data; assignment gives ties to the lower cluster id.

The silhouette is MLlib's linear-time squared-Euclidean silhouette: it
aggregates per-cluster moments and never forms pairs of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_FEATURES = "raw_features"
FEATURES = "features"


def clustering_pipeline(
    features: Sequence[str],
    k: int,
    seed: int,
    prediction_col: str = "cluster_id",
) -> Pipeline:
    """Assembler, scaler and k-means as one unfitted pipeline."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}.")
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol=RAW_FEATURES, handleInvalid="error"),
            StandardScaler(inputCol=RAW_FEATURES, outputCol=FEATURES, withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol=FEATURES, predictionCol=prediction_col),
        ]
    )


def standardize(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the raw feature vector and its z-scores, one output row per row."""
    stages = clustering_pipeline(features, k=2, seed=0).getStages()[:2]
    return Pipeline(stages=stages).fit(rows).transform(rows)


def fit_clusters(
    training: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int,
    prediction_col: str = "cluster_id",
) -> PipelineModel:
    """Fit the pipeline on ``training``; the caller should persist it first,
    since the scaler and every k-means iteration pass over it."""
    return clustering_pipeline(features, k, seed, prediction_col).fit(training)


def fit_vector_clusters(
    vectors: DataFrame,
    k: int,
    seed: int,
    features_col: str = FEATURES,
    prediction_col: str = "cluster_id",
) -> KMeansModel:
    """K-means alone over an existing vector column."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}.")
    return KMeans(k=k, seed=seed, featuresCol=features_col, predictionCol=prediction_col).fit(
        vectors
    )


def model_stages(model: PipelineModel) -> tuple[VectorAssembler, StandardScalerModel, KMeansModel]:
    """The fitted assembler, scaler and k-means stages of a model."""
    assembler, scaler, kmeans = model.stages
    return assembler, scaler, kmeans


def assign_clusters(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``raw_features``, ``features`` and the cluster id to ``df``."""
    return model.transform(df)


def centre_offsets(
    model: PipelineModel, prediction_col: str = "cluster_id", features_col: str = FEATURES
) -> Column:
    """``array<double>``: how far each standardised feature of an assigned row
    lies from that of its centre.  The k centres are constants of the plan."""
    centres = [F.array(*[F.lit(float(x)) for x in centre]) for centre in model_stages(model)[2].clusterCenters()]
    own = F.element_at(F.array(*centres), F.col(prediction_col).cast("int") + 1)
    return F.zip_with(vector_to_array(F.col(features_col)), own, lambda x, centre: x - centre)


def squared_length(offsets: Column) -> Column:
    """Sum of the squares of an array's numbers."""
    return F.aggregate(offsets, F.lit(0.0), lambda total, x: total + x * x)


def cluster_count(model: PipelineModel | KMeansModel) -> int:
    """Number of centres the fit produced (fewer than k when there are fewer
    distinct points)."""
    km = model if isinstance(model, KMeansModel) else model_stages(model)[2]
    return len(km.clusterCenters())


def silhouette(
    predictions: DataFrame,
    prediction_col: str = "cluster_id",
    features_col: str = FEATURES,
) -> float:
    """Mean silhouette on squared Euclidean distance.

    A point's ``a`` is its mean squared distance to the other members of its
    group and ``b`` the smallest such mean to another group; it scores
    ``(b - a) / max(a, b)``, and 0 in a singleton group or when ``a == b``.
    Fewer than two groups is an error.
    """
    evaluator = ClusteringEvaluator(
        featuresCol=features_col,
        predictionCol=prediction_col,
        metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(evaluator.evaluate(predictions))


def as_vector(array_col: str, out: str = FEATURES):
    """Expression turning an ``array<float|double>`` column into an ML vector."""
    return array_to_vector(F.col(array_col).cast("array<double>")).alias(out)


def as_array(vector_col: str, out: str | None = None):
    """Expression exposing an ML vector column as ``array<double>``."""
    return vector_to_array(F.col(vector_col), "float64").alias(out or vector_col)


def scaler_stats(training: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: mean and sample standard deviation over ``training``.

    One global aggregate.  With a single row the deviation is 0, as the
    scaler treats it.
    """
    aggs = []
    for i, name in enumerate(features):
        aggs += [F.avg(name).alias(f"m{i}"), F.stddev_samp(name).alias(f"s{i}")]
    stats = training.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("feature"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col(f"s{i}")).alias("std"),
            )
            for i, name in enumerate(features)
        ]
    )
    return stats.select(F.inline(rows))


def standardize_vectors(vectors: DataFrame, input_col: str, output_col: str = FEATURES) -> DataFrame:
    """Fit a centring, sample-deviation scaler on ``input_col`` and apply it."""
    scaler = StandardScaler(inputCol=input_col, outputCol=output_col, withMean=True, withStd=True)
    return scaler.fit(vectors).transform(vectors)
