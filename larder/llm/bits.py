"""Sets of 64-bit names as bit tables of a fixed size, small enough for every worker.

A table says yes to all names that it was made of and to some others: the more names,
the more others.  So it may only be used where a wrong yes costs work, not results."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BIT_WORDS = 2**21  # 64-bit words of a table: 16 MB
U = np.uint64


def bit_table(names: DataFrame, name: str) -> np.ndarray:
    """The table of a column of names, of which the lowest three bits don't count."""
    word = F.shiftrightunsigned(name, 9).bitwiseAND(F.lit(BIT_WORDS - 1))
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({name}, 3) & 63 as int))")
    words = names.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(BIT_WORDS, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(U)


def found_in(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which names a table says yes to."""
    word = bits[(names >> U(9)) & U(len(bits) - 1)]
    return (word >> ((names >> U(3)) & U(63)) & U(1)).astype(bool)
