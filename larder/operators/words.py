"""Word counting over text columns.

Tokens follow :func:`larder.functions.text.tokens`.  Counting is a hash
aggregate with map-side partial aggregation, so a word holding a third of all
tokens is combined inside each task before the shuffle.  Orderings use
Spark's binary string order, which is code-point order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import tokens
from larder.workspace import new_folder


def _text(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def frequency_order(counts: DataFrame) -> DataFrame:
    """Count descending, then word ascending: a total order."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc())


def tokenize(df: DataFrame, text: str | Column = "value") -> DataFrame:
    """One row per token occurrence: ``word``."""
    return df.select(F.explode(tokens(_text(text))).alias("word"))


def tokenize_lines(
    df: DataFrame, id_col: str = "line_id", text: str | Column = "value"
) -> DataFrame:
    """One row per token with its line id and 1-based position among the
    line's non-empty tokens.  Blank lines give no rows."""
    return df.select(
        F.col(id_col),
        F.posexplode(tokens(_text(text))).alias("pos", "word"),
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), "word")


def word_counts(df: DataFrame, text: str | Column = "value") -> DataFrame:
    """``word, count`` for every distinct token, unordered."""
    return tokenize(df, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_pairs(
    lines: DataFrame, text: str | Column = "value", least: int = 5, least_score: float = 10.83
) -> DataFrame:
    """Neighbouring words that meet more often than chance explains: ``word,
    next_word, count, score``, the log-likelihood ratio of the pair's 2 x 2 table.

    Returned are pairs with ``least`` occurrences and ``least_score`` or more; 10.83
    is passed by chance once in a thousand.  Pairs are added up in each task before
    the shuffle, and totals per word come from these sums."""
    words = lines.select(tokens(text).alias("words")).where(F.size("words") > 1)
    each = F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))
    folder = new_folder(lines.sparkSession, "word-pairs")
    words.select(F.inline(each)).toDF("word", "next_word").groupBy("word", "next_word").count().write.parquet(folder)
    pairs = lines.sparkSession.read.parquet(folder)
    total = pairs.agg(F.sum("count")).first()[0] or 0
    begins = pairs.groupBy("word").agg(F.sum("count").alias("begins"))
    ends = pairs.groupBy("next_word").agg(F.sum("count").alias("ends"))
    joined = pairs.where(F.col("count") >= least).join(begins, "word").join(ends, "next_word")
    both, begin, end, every = F.col("count"), F.col("begins"), F.col("ends"), F.lit(float(total))

    def part(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.log(count * every / (row.cast("double") * column))).otherwise(0.0)

    score = 2 * (
        part(both, begin, end)
        + part(begin - both, begin, every - end)
        + part(end - both, every - begin, end)
        + part(every - begin - end + both, every - begin, every - end)
    )
    telling = joined.where(both * every > begin.cast("double") * end).withColumn("score", score)
    return telling.where(F.col("score") >= least_score).select("word", "next_word", "count", "score")


def word_count(df: DataFrame, text: str | Column = "value") -> DataFrame:
    """The word-count job: counts in count-then-word order."""
    return frequency_order(word_counts(df, text))


def top_words(df: DataFrame, text: str | Column = "value", n: int = 20) -> DataFrame:
    """The first ``n`` rows of :func:`word_count` (sort and limit plan as one
    top-n operator)."""
    return word_count(df, text).limit(n)


def word_counts_by(df: DataFrame, group: str, text: str | Column = "value") -> DataFrame:
    """``group, word, count`` per group and distinct token in it."""
    return (
        df.select(F.col(group), F.explode(tokens(_text(text))).alias("word"))
        .groupBy(group, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words_per_group(counts_by: DataFrame, group: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words of each group with their 1-based rank.

    Filtering ``row_number`` on a literal lets Spark insert a per-group limit
    before the shuffle, so a group holding most of the data sends at most
    ``n`` rows per map task.
    """
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("word").asc())
    return (
        counts_by.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(group, F.col("rank").cast("int").alias("rank"), "word", "count")
    )


def distinctive_words(counts_by: DataFrame, group: str, n: int = 20) -> DataFrame:
    """The ``n`` words that set each group apart: ``group, rank, word, count,
    score``.  A word's count is weighted by ``ln((groups + 1) / (groups with the
    word + 1))``, so a word that every group has scores 0."""
    groups = counts_by.select(group).distinct().agg(F.count(F.lit(1))).scalar()
    held = counts_by.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    scored = counts_by.join(held, "word").withColumn("score", F.col("count") * F.log((groups + 1) / (F.col("held") + 1)))
    w = Window.partitionBy(group).orderBy(F.col("score").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "word", "count", "score")


def corpus_stats(df: DataFrame, text: str | Column = "value") -> DataFrame:
    """One row: lines, tokens, distinct words, the top word and its count.

    One scan and one shuffle: lines are counted from the exploded rows (each
    line yields exactly one row at position 0, or one NULL row when blank).
    """
    exploded = df.select(F.posexplode_outer(tokens(_text(text))).alias("pos", "word"))
    per_word = exploded.groupBy("word").agg(
        F.count("word").alias("n"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("line_starts"),
    )
    stats = per_word.agg(
        F.coalesce(F.sum("line_starts"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count("word").alias("distinct_words"),
        F.min(
            F.when(
                F.col("word").isNotNull(),
                F.struct((-F.col("n")).alias("neg_count"), F.col("word").alias("word")),
            )
        ).alias("top"),
    )
    return stats.select(
        "lines",
        "tokens",
        "distinct_words",
        F.col("top.word").alias("top_word"),
        (-F.col("top.neg_count")).cast("bigint").alias("top_count"),
    )


def approx_distinct_words(
    df: DataFrame, text: str | Column = "value", rsd: float = 0.01
) -> DataFrame:
    """One row: HyperLogLog++ estimate of the number of distinct tokens.

    ``rsd`` is the relative standard deviation: at 0.01 (2^14 registers, a
    standard error near 0.8%) a 3% error is nearly four standard errors away,
    while the per-task sketch stays small (finer sketches cost several times
    more to update and merge).  Sketches merge map-side, so only one buffer
    per task is shuffled, and neither row order nor repeats change the
    estimate.
    """
    return tokenize(df, text).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words")
    )


def frequent_words(
    df: DataFrame, text: str | Column = "value", support: float = 0.001
) -> DataFrame:
    """Approximate heavy hitters: words holding at least ``support`` of all
    tokens, with estimated counts.

    One aggregate counts the tokens and keeps a frequent-items sketch of
    ``12 / support`` words, whose estimates are off by less than a quarter of
    ``support``.  Words whose estimate reaches three quarters of it are
    reported: every word at ``support`` or above is found and none below half
    of it is.  Sketches merge map-side, one per task.
    """
    if not 0 < support < 1:
        raise ValueError(f"support must be in (0, 1), got {support}")
    top = F.expr(f"approx_top_k(word, {math.ceil(2 / support)}, {math.ceil(12 / support)})")
    found = tokenize(df, text).agg(F.count(F.lit(1)).alias("tokens"), top.alias("top"))
    return (
        found.select("tokens", F.inline("top"))
        .where(F.col("count") >= 0.75 * support * F.col("tokens"))
        .select(F.col("item").alias("word"), F.col("count").cast("bigint").alias("est_count"))
    )
