"""Join helpers that keep a small side's broadcast behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds for broadcasting a lookup side: rows, and bytes of its rows written
# as JSON (a close upper estimate of their in-memory size).  Lookup rows here
# are small (a file's header, a run's parameters).
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
    byte_limit: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join ``big`` with a lookup side, broadcasting it only when it is
    measured to hold at most ``row_limit`` rows and ``byte_limit`` bytes;
    otherwise a shuffle join, where adaptive execution splits skewed keys.

    The measurement reads at most ``row_limit + 1`` rows of the small side.
    """
    probe = small.limit(row_limit + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*small.columns)))), F.lit(0)).alias("bytes"),
    ).first()
    fits = probe["rows"] <= row_limit and probe["bytes"] <= byte_limit
    side = F.broadcast(small) if fits else small
    return big.join(side, on, how)
