"""Partitioning helpers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Numbers that one partition of a training table holds, as bytes: the least, and the
# most, which tables with more than SPREAD partitions approach.
TRAINING_BYTES = 2 * 1024 * 1024
MOST_TRAINING_BYTES = 64 * 1024 * 1024
SPREAD = 48


def for_iterations(df: DataFrame, rows: int, numbers: int | None = None) -> DataFrame:
    """Even out a table that iterative work (a model fit) will read many times.

    Spark reads and cleans the input with all of its splits and only then deals
    the rows, by now a few numbers each, into partitions of a few MB, larger ones for
    large tables: each pass sends a result per partition to the driver.  ``rows``
    is their count or an upper bound of it and ``numbers`` how many each holds
    (one a column, if not given), so the partitions follow from the data, not
    from the session's settings: a cached table keeps the number it was given.
    """
    size = rows * 8 * (numbers or len(df.columns))
    return df.repartition(training_partitions(size))


def training_partitions(size: int) -> int:
    """The number of partitions for a training table of ``size`` bytes."""
    return max(1, min(math.ceil(size / TRAINING_BYTES), max(SPREAD, math.ceil(size / MOST_TRAINING_BYTES))))


def computed_once(df: DataFrame, keep: Sequence[str | Column], computed: Sequence[Column]) -> DataFrame:
    """Select ``keep`` and the aliased ``computed`` columns so that later
    filters see the computed values instead of re-evaluating them.

    Spark pushes a filter below the projection that defines its columns and
    substitutes the defining expressions, so a predicate over parsed numbers
    would parse each value again for every comparison (filters get no common
    subexpression elimination).  Emitting the computed values from a
    one-element ``inline`` generator keeps such filters above it: each value
    is computed once per row.  Filters on ``keep`` columns still reach the
    scan.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))
