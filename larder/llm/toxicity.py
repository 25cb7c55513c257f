"""Toxicity from character n-grams.

A text is the set of its hashed n-grams.  Each n-gram's feature is scaled by
its naive Bayes log-count ratio, the log of how much more often toxic texts
hold it than others, and a logistic model is fitted on those features.  A
penalty on the absolute weights leaves a short list of n-grams, so the length
of a text doesn't blur its score.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.labelled import held_out, training_sample
from larder.llm.tables import stored
from larder.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINING_ROWS = 6000  # labelled documents that the model is fitted on, at most
ORDERS = (4, 5, 6)
BITS = 22
TOXIC_AT = 0.5
BLOCK = 1 << 20  # characters of a text hashed at a time
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint32)


@dataclass
class GramModel:
    """Hashed n-grams, their weights (log-count ratio included) and the offset."""

    grams: np.ndarray
    weights: np.ndarray
    offset: float


def gram_hashes(text: str) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of a lower-cased text, block by block."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    longest = max(ORDERS)
    for start in range(0, len(codes), BLOCK):
        block = codes[start : start + BLOCK + longest - 1]
        for n in ORDERS:
            if len(block) >= n:
                mixed = np.full(len(block) - n + 1, n, np.uint32)
                for i in range(n):
                    mixed += block[i : i + len(mixed)]
                    mixed *= FACTORS[i]
                    mixed ^= mixed >> np.uint32(15)
                yield mixed >> np.uint32(32 - BITS)


def fit_grams(
    grams: list[np.ndarray], toxic: np.ndarray, telling: np.ndarray, ratio: np.ndarray, steps: int = 400, penalty: float = 5e-4
) -> GramModel:
    """Fit to texts given as arrays of distinct hashes, all of them among the
    sorted ``telling`` ones with their log-count ratios.  Without both labels or
    such n-grams nothing can be learnt, and every text scores the share of toxic
    ones."""
    toxic = np.asarray(toxic, float)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    nothing = GramModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    if len(set(toxic)) < 2 or not len(telling):
        return nothing
    row = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    column = np.searchsorted(telling, np.concatenate(grams))
    scale, n = np.asarray(ratio, float), len(toxic)
    # The largest curvature, by power iteration, bounds the step.
    along = np.ones(len(telling))
    for _ in range(20):
        per_text = np.bincount(row, (scale * along)[column], n)
        along = scale * np.bincount(column, per_text[row], len(telling))
        length = np.linalg.norm(along)
        along /= length
    rate = 4 * n / length
    # Accelerated proximal gradient on the mean log-loss.
    weights = ahead = np.zeros(len(telling))
    offset, momentum = nothing.offset, 1.0
    for _ in range(steps):
        value = np.bincount(row, (scale * ahead)[column], n) + offset
        error = 1 / (1 + np.exp(-np.clip(value, -30, 30))) - toxic
        moved = ahead - rate * scale * np.bincount(column, error[row], len(telling)) / n
        moved = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        offset -= 4 * error.mean()
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    used = weights != 0
    return GramModel(telling[used], (weights * scale)[used], float(offset))


def toxicity_score(text: str | Column, model: GramModel) -> Column:
    """Probability that a text is toxic, from the whole text; null counts as
    empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weight = np.zeros(1 << BITS, np.float32)
        weight[model.grams] = model.weights
        for batch in batches:
            values = np.empty(len(batch))
            for i, text in enumerate(batch):
                held = [g[weight[g] != 0] for g in gram_hashes(text or "")]
                values[i] = model.offset + weight[np.unique(np.concatenate(held))].sum() if held else model.offset
            yield pd.Series(1 / (1 + np.exp(-np.clip(values, -30, 30))))

    return score(text)


def distinct_grams(text: str | Column, among: np.ndarray | None = None) -> Column:
    """A text's distinct n-gram hashes, or those ``among`` the given ones."""

    @F.pandas_udf("array<int>")
    def grams(texts: pd.Series) -> pd.Series:
        def held(text: str) -> np.ndarray:
            found = np.unique(np.concatenate([np.zeros(0, np.uint32), *gram_hashes(text)])).astype(np.int32)
            return found if among is None else found[np.isin(found, among)]

        return texts.map(held)

    return grams(text)


def telling_grams(sample: DataFrame) -> pd.DataFrame:
    """``gram, ratio``: n-grams of the labelled texts whose log-count ratio is
    over three standard errors from chance, sorted."""
    total = sample.agg(F.coalesce(F.sum("label"), F.lit(0)).alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    counts = sample.select("label", F.explode(distinct_grams("text")).alias("gram")).groupBy("gram").agg(
        (F.sum("label") + 1).alias("toxic"), (F.count(F.lit(1)) - F.sum("label") + 1).alias("other")
    )
    odds = F.log(F.col("toxic") / F.col("other")) + F.lit(float(np.log((total["n"] - total["toxic"] + 2) / (total["toxic"] + 2))))
    chance = F.sqrt(1 / F.col("toxic") + 1 / F.col("other"))
    return counts.select("gram", odds.alias("ratio")).where(F.abs(odds) > 3 * chance).toPandas().sort_values("gram")


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> GramModel:
    """Fit to a bounded sample of the labelled documents outside the held-out
    fold; equal texts count once.  N-grams are counted where the texts lie, and
    only the telling ones come together for the fit."""
    sample = stored(training_sample(docs, labels, "toxic", rows).dropDuplicates(["text"]), "toxicity-sample")
    telling = telling_grams(sample)
    grams = telling["gram"].to_numpy(np.int32)
    found = sample.select(distinct_grams("text", grams).alias("grams"), "label").toPandas()
    return fit_grams(found["grams"].tolist(), found["label"].to_numpy(), grams, telling["ratio"].to_numpy())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_AT).cast("int"))
