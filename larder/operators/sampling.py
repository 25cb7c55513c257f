"""Row sampling for training sets.

``sample_bernoulli`` keeps each row independently (Spark's seeded Bernoulli
sampler; which rows it keeps depends on partitioning).  ``sample_keyed`` keeps
rows by a hash of seed and key, so the same keys are chosen under any layout
and by any engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.hashing import keyed_hash_prefix, keyed_threshold


def sample_bernoulli(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row (repeats separately) kept with probability ``fraction``.

    A fraction of 1 or more returns the input unchanged; a negative one is an
    error.
    """
    if fraction < 0:
        raise ValueError(f"Sample fraction must be non-negative, got {fraction}.")
    if fraction >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_sample_condition(key: str | Column, fraction: float, seed: int) -> Column:
    """Predicate choosing the keyed sample's rows."""
    threshold = keyed_threshold(fraction)
    if threshold is None:
        return F.lit(True)
    return keyed_hash_prefix(key, seed) < F.lit(threshold)


def sample_keyed(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key hashes below the fraction's threshold; rows sharing a key
    are kept or dropped together.  A pure filter: no shuffle."""
    return df.where(keyed_sample_condition(key, fraction, seed))
