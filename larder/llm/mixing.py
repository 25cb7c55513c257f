"""Mixing sources to target weights.

Every document gets a hash-random key.  Within each source the keys are cut
into ranges, the ranges' token counts are summed where the rows lie, and
prefix sums over the ranges locate the one range in which the source's budget
ends; that range is cut again, and only the last, tiny range is looked at row
by row.  The documents themselves are never shuffled or sorted: a source's
result is a cut key, which every row is compared with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.tables import key_of, lookup, stored, word_count
from larder.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Budget of each source: ``source_key, source_size, target``.

    ``sizes`` has one row per source (``source, source_key, source_size``).
    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight.

    The shares rise together until a source is full, so the full ones are
    those with the smallest room per weight: one pass in that order finds them.
    """
    ranked = sizes.withColumn(
        "weight",
        F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1).cast("int"),
        ),
    ).withColumn("room", F.lit(float(most)) * F.col("source_size"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("room") / F.col("weight"), "source_key")
    ahead = filling.rowsBetween(Window.unboundedPreceding, -1)
    behind = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        ranked.withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("room").over(ahead), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(behind))
        .withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
    )
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), "source_key", "level"))).over(everything)
    return level.select(
        "source_key",
        "source_size",
        F.when(F.col("full"), F.col("room")).otherwise(shared["level"] * F.col("weight")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with ``size`` (its words),
    ``source_size``, ``target`` and ``taken`` (words the mix takes from it,
    repeats counted).

    A source whose target exceeds its size is taken whole as often as it fits;
    the rest comes from the rows with the smallest keys, and the row in which
    the budget ends gives only the words still missing, so a source's taken
    words equal its rounded target.  The key is a hash of the seed, id, source and
    text, so reruns agree.  Equal rows share a key and take equal parts (which
    may leave fewer words than there are such rows).  A null or empty text has
    size 0 and gives nothing; null is a source of its own; an empty table gives
    an empty result.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.col(source).cast("string").alias("source"),
        key_of(source).alias("source_key"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), key_of(source), F.col(text)).alias("place"),
    )
    slim = stored(keyed.select("source", "source_key", "size", "place"), "mix-keys")
    sizes = slim.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budget = source_targets(sizes, weights, share, most).withColumn("rounds", rounds.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("rounds") * F.col("source_size")).cast("long")
    )
    cuts = stored(_cut_keys(slim, stored(budget, "mix-budgets")), "mix-cuts")
    taken = (
        F.when(F.col("place") < F.col("cut"), F.col("size"))
        .when(F.col("place") == F.col("cut"), F.least("size", "last"))
        .otherwise(F.lit(0))
    )
    return lookup(keyed.drop("source"), cuts, "source_key").select(
        "row",
        "size",
        "source_size",
        "target",
        (F.col("rounds") * F.col("size") + F.coalesce(taken, F.lit(0))).cast("long").alias("taken"),
    )


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix as rows to read: each document once for every pass in which it is
    taken, with ``epoch`` (from 1) and ``words`` (how many of its words count,
    all but for the one in which a source's budget ends).  Columns of the
    documents with these names are replaced."""
    passes = F.ceil(F.col("taken") / F.col("size")).cast("int")
    repeated = mixed.where("taken > 0").select("*", F.explode(F.sequence(F.lit(1), passes)).alias("epoch"))
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    own = [f"row.`{c}`" for c in mixed.schema["row"].dataType.names if c not in ("epoch", "words")]
    return repeated.select(*own, "epoch", words.alias("words"))


def _cut_keys(slim: DataFrame, budget: DataFrame) -> DataFrame:
    """Adds to each source's budget the key ``cut`` at which ``rest`` words are
    reached, and ``last``, the words to take from each row with that key."""
    # A range holds the keys with equal high bits: 256 ranges, each cut again.
    low_bits = 56
    open_rows, found = slim.where("size > 0"), budget.select("source_key", "rest")
    found = found.where("rest > 0")
    for _ in range(3):
        ranged = open_rows.withColumn("span", F.shiftright("place", low_bits))
        sums = ranged.groupBy("source_key", "span").agg(F.sum("size").alias("words"))
        found = stored(_ending_in(sums, found, "span"), "mix-ranges")
        open_rows = (
            lookup(ranged, found.select("source_key", F.col("span").alias("end")), "source_key")
            .where(F.col("span") == F.col("end"))
            .select("source_key", "size", "place")
        )
        found = found.select("source_key", "rest")
        low_bits -= 8
    rows = open_rows.groupBy("source_key", "place").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n"))
    ends = _ending_in(rows, found, "place", "n")
    cut = ends.select("source_key", F.col("place").alias("cut"), F.floor(F.col("rest") / F.col("n")).alias("last"))
    return budget.join(cut, "source_key", "left")


def _ending_in(sums: DataFrame, rest: DataFrame, by: str, *more: str) -> DataFrame:
    """Per source, the range in which its rest of the budget ends, and what of
    the budget is left when that range begins."""
    order = Window.partitionBy("source_key").orderBy(by)
    return (
        sums.join(rest, "source_key")
        .withColumn("upto", F.sum("words").over(order))
        .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
        .select("source_key", by, *more, (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"))
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each: sources weigh 5, 2
    and 1 in turn and share one and a half times the corpus, none taken more
    than twice."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("row.doc_id", "size", "source_size", "target", "taken")
