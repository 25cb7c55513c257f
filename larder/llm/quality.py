"""Document quality from line labels.

A linear-chain conditional random field labels every line of a document good
or bad from features of the line and its two neighbours.  The forward-backward
algorithm gives each line's probability of being bad; their average, weighted
by line length, is the document's quality.

Only documents are labelled, not lines, and the model is trained on exactly
that: a good document has no bad line, a bad one has at least one.  Both have a
closed gradient in the chain's expected features.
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
from larder.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAINING_ROWS = 4000  # labelled documents that the model is fitted on, at most
TRAINING_LINES = 256  # lines in a row that a document is trained on, at most
KEEP_AT = 0.3
N_CLASSES, N_OWN = 7, 9
CHUNK = 512  # documents whose chains are run together

# Class of each UTF-8 byte: 0 lower case and other scripts, 1 upper case,
# 2 digit, 3 white space, 4 sentence punctuation, 5 exclamation, 6 symbol.
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[:128] = 6
for _class, _characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c\n", b".,;:'\"-()", b"!?")):
    BYTE_CLASS[list(_characters)] = _class


@dataclass
class LineModel:
    """Weights for a line's features and its neighbours', the change in score
    for each pair of labels, and the map from average badness to a score."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float
    offset: float


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each non-blank line with those of its neighbours, and the
    lines' lengths in bytes.  A text without such lines gives one empty line."""
    lines = [line for line in text.split("\n") if line.strip()] or [""]
    raw = [line.encode("utf-8", "replace") for line in lines]
    size = np.array([len(r) + 1 for r in raw])
    kinds = BYTE_CLASS[np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)]
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    own = np.empty((len(lines), N_OWN))
    for c in range(1, N_CLASSES):
        own[:, c - 1] = np.add.reduceat(kinds == c, starts, dtype=np.int64) / size
    words = [line.split() for line in lines]
    own[:, 6] = [1 - len(set(w)) / len(w) if w else 0 for w in words]
    own[:, 7] = np.log(size) / 10
    own[:, 8] = 1
    around = np.zeros((len(lines) + 2, N_OWN))
    around[1:-1] = own
    return np.hstack([own, around[:-2], around[2:]]), size.astype(float)


def run_chains(scores: np.ndarray, lengths: np.ndarray, pairs: np.ndarray):
    """Forward-backward over many chains at once.

    ``scores`` holds each line's score for "bad" (against 0 for "good"), chain
    after chain; ``pairs[a, b]`` is added where label b follows a.  Returns
    each line's probability of "bad", each chain's expected number of every
    pair of labels and its log partition sum.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    step = np.exp(pairs)
    emit = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], 1)
    ahead, scale = np.empty_like(emit), np.empty(len(scores))
    for t in range(len(active)):
        at = first[: active[t]] + t
        now = emit[at] if t == 0 else (ahead[at - 1] @ step) * emit[at]
        scale[at] = now.sum(1)
        ahead[at] = now / scale[at][:, None]
    behind = np.ones_like(emit)
    joint = np.zeros((len(lengths), 2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        onward = behind[at] * emit[at] / scale[at][:, None]
        joint[: active[t]] += ahead[at - 1][:, :, None] * step * onward[:, None, :]
        behind[at - 1] = onward @ step.T
    chains = np.empty_like(joint)
    chains[order] = joint
    return (ahead * behind)[:, 1], chains, np.add.reduceat(np.log(scale), np.cumsum(lengths) - lengths)


def _badness(features: list[np.ndarray], sizes: list[np.ndarray], weights: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    lengths = np.array([len(s) for s in sizes])
    bad, _, _ = run_chains(np.vstack(features) @ weights, lengths, pairs)
    size, starts = np.concatenate(sizes), np.cumsum(lengths) - lengths
    return np.add.reduceat(bad * size, starts) / np.add.reduceat(size, starts)


def fit_lines(texts: list[str], good: np.ndarray, steps: int = 250, decay: float = 1e-3) -> LineModel:
    """Fit the chain to documents labelled good (1) or bad (0)."""
    return fit_features([line_features(text) for text in texts], good, steps, decay)


def fit_features(
    lines: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 250, decay: float = 1e-3
) -> LineModel:
    """Fit the chain to the line features of labelled documents.  Without both
    labels nothing can be learnt, and every text scores the share of good
    documents (a half without any)."""
    good = np.asarray(good, float)
    if len(set(good)) < 2:
        share = (good.sum() + 0.5) / (len(good) + 1)
        return LineModel(np.zeros(3 * N_OWN), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    features, sizes = zip(*lines, strict=True)
    x, lengths = np.vstack(features), np.array([len(s) for s in sizes])
    starts = np.cumsum(lengths) - lengths
    # Both labels weigh the same in total.
    balance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(good)
    theta = np.zeros(x.shape[1] + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, steps + 1):
        weights, pairs = theta[:-4], theta[-4:].reshape(2, 2)
        bad, joint, log_sum = run_chains(x @ weights, lengths, pairs)
        # log P(no bad line): that labelling scores pairs[0, 0] per step.
        clean = np.minimum((lengths - 1) * pairs[0, 0] - log_sum, -1e-9)
        # Weight of (expected features - features without a bad line).
        pull = balance * np.where(good == 1, -1.0, np.exp(clean) / -np.expm1(clean))
        joint[:, 0, 0] -= lengths - 1
        slope = np.concatenate([(bad * np.repeat(pull, lengths)) @ x, np.tensordot(pull, joint, 1).ravel()]) - decay * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    weights, pairs = theta[:-4], theta[-4:].reshape(2, 2)
    badness = _badness(features, sizes, weights, pairs)
    slope, offset = _logistic(badness, good)
    return LineModel(weights, pairs, slope, offset)


def _logistic(value: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a regularised logistic fit, by Newton's method."""
    x, theta = np.stack([value, np.ones_like(value)], 1), np.zeros(2)
    ridge = np.diag([1e-2, 1e-4])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        theta = theta + np.linalg.solve(hessian, x.T @ (label - p) - ridge @ theta)
    return float(theta[0]), float(theta[1])


def score_texts(texts: list[str | None], model: LineModel) -> np.ndarray:
    """Quality of each text, 0 to 1; a null text counts as empty."""
    features, sizes = zip(*(line_features(t or "") for t in texts), strict=True)
    value = model.slope * _badness(features, sizes, model.weights, model.pairs) + model.offset
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def quality_score(text: str | Column, model: LineModel) -> Column:
    """Quality of a text column's whole texts under a fitted model."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [score_texts(batch.iloc[i : i + CHUNK].tolist(), model) for i in range(0, len(batch), CHUNK)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LineModel:
    """Fit the line model to a bounded sample of the labelled documents outside
    the held-out fold.  Of a document with more than ``TRAINING_LINES`` lines, so
    many in a row are taken, from anywhere in it.  The driver gets the lines'
    features, not the texts."""

    @F.pandas_udf("features binary, sizes binary")
    def window(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            features, sizes = line_features(text or "")
            spare = max(0, len(sizes) - TRAINING_LINES)
            part = slice(start := int(sizes.sum()) % (spare + 1), start + TRAINING_LINES)
            found.append((features[part].astype(np.float64).tobytes(), sizes[part].astype(np.int64).tobytes()))
        return pd.DataFrame(found, columns=["features", "sizes"])

    sample = training_sample(docs, labels, "quality", rows).select("label", window("text").alias("w")).select("label", "w.*").collect()
    lines = [(np.frombuffer(r.features).reshape(-1, 3 * N_OWN), np.frombuffer(r.sizes, np.int64)) for r in sample]
    return fit_features(lines, np.array([r.label for r in sample]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``; empty
    and null texts are scored as one empty line."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_AT).cast("int"))
