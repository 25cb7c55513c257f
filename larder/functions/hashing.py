"""Keyed hashing for repeatable sampling.

A row is identified by ``seed:key``; the first eight lower-case hex digits of
the MD5 of that UTF-8 text are compared, as text, with the threshold
``floor(fraction * 2**32)`` written as eight lower-case hex digits.  The choice
depends only on the key, never on partitioning or row order, and any SQL engine
with ``md5`` can repeat it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash_prefix(key: Column | str, seed: int) -> Column:
    """First eight hex digits of ``md5('<seed>:' || key)``."""
    col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), col.cast("string"))
    return F.substring(F.md5(text), 1, 8)


def keyed_threshold(fraction: float) -> str | None:
    """Eight-digit hex threshold for ``fraction``; None means keep every row."""
    if fraction < 0:
        raise ValueError(f"Sample fraction must be non-negative, got {fraction}.")
    if fraction >= 1.0:
        return None
    return format(math.floor(fraction * 2**32), "08x")
