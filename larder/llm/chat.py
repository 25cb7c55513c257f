"""Training windows of chat conversations within a token budget.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each span becomes a window that repeats the system turn and, as far as the
budget allows, the last turns before it.  The loss mask covers the assistant's
texts, each in one window only: repeated turns are context, not targets.

A turn is written as ``<|start|>role<|text|>text<|end|>``.  Control strings
inside roles and texts are escaped with a backslash after ``<``, reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.tables import stored, word_count

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
TURN = r"(?s)<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>"
MARKS = 3  # tokens that the marks of a turn count for
BUDGET, HISTORY = 2048, 512


def escape(text: Column) -> Column:
    """One more backslash between each ``<`` and ``|``, so no mark remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_windows(
    turns: DataFrame, tokens: Column | None = None, budget: int = BUDGET, history: int = HISTORY
) -> DataFrame:
    """Windows of all conversations: ``conv_id, window`` (ascending, with
    gaps), ``text, loss`` (array of ``start, length`` in code points),
    ``n_turns``, ``n_repeated`` (turns repeated at the beginning) and
    ``n_tokens``.

    ``turns`` has ``conv_id, turn, role, text``; ``tokens`` counts the tokens of
    a text, by default its words.  A first turn by the system opens every
    window.  Up to ``history`` tokens of earlier turns are repeated.  Turns are
    never cut: a window exceeds the budget only if its last turn is longer than
    ``history``, or the system turn leaves no room.  Null roles and texts count
    as empty, a null turn number comes first, and turns with equal numbers are
    ordered by role and text; repeated rows are turns of their own.  Turns with
    a null ``conv_id`` form one conversation like any other.
    """
    if not 0 <= 2 * history <= budget:
        raise ValueError("history must be at most half the budget")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ahead = order.rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", (word_count("text") if tokens is None else tokens) + MARKS)
        .withColumn("place", F.row_number().over(order))
        .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
        .withColumn("fixed", F.first(F.when(F.col("system"), F.col("tokens")).otherwise(F.lit(0))).over(order))
        .withColumn("own", F.when(F.col("system"), F.lit(0)).otherwise(F.col("tokens")))
        .withColumn("before", F.coalesce(F.sum("own").over(ahead), F.lit(0)))
        .withColumn("stride", F.greatest(F.lit(budget - history) - F.col("fixed"), F.lit(max(history, 1))))
        .withColumn("window", F.floor(F.col("before") / F.col("stride")))
        .select("conv_id", "place", "role", "text", "system", "tokens", "own", "fixed", "before", "window")
    )
    counted = stored(counted, "chat-turns")
    following = Window.partitionBy("conv_id").orderBy("window")
    spans = (
        counted.groupBy("conv_id", "window")
        .agg(F.min("before").alias("begin"), F.sum("own").alias("new"), F.first("fixed").alias("fixed"))
        .withColumn("room", F.least(F.lit(history), F.lit(budget) - F.col("fixed") - F.col("new")))
        .withColumn("previous", F.lag("window").over(following))
        .where("previous IS NOT NULL")
        .select(F.col("conv_id").alias("of"), F.col("window").alias("next"), "previous", "begin", "room")
    )
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    columns = ["conv_id", "window", "place", "role", "text", "tokens", "repeated"]
    again = (
        counted.where("NOT system")
        .join(spans.where("room > 0"), same & (F.col("window") == F.col("previous")))
        .where("begin - before <= room")
        .select("conv_id", F.col("next").alias("window"), "place", "role", "text", "tokens", F.lit(True).alias("repeated"))
    )
    opening = counted.where("system").drop("window").join(spans.select("of", F.col("next").alias("window")), same)
    placed = (
        counted.withColumn("repeated", F.lit(False)).select(*columns)
        .unionByName(again)
        .unionByName(opening.withColumn("repeated", F.lit(True)).select(*columns))
    )
    head, body = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT)), escape(F.col("text"))
    within = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    written = placed.select("*", F.concat(head, body, F.lit(END)).alias("written"), F.length(head).alias("head"), F.length(body).alias("length"))
    target = (F.col("role") == "assistant") & ~F.col("repeated")
    loss = F.struct((F.coalesce(F.sum(F.length("written")).over(within), F.lit(0)) + F.col("head")).alias("start"), F.col("length").cast("long").alias("length"))
    return (
        written.select("conv_id", "window", "place", "written", "tokens", "repeated", F.when(target, loss).alias("loss"))
        .groupBy("conv_id", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "written", "loss"))).alias("parts"),
            F.count(F.lit(1)).alias("n_turns"),
            F.count_if("repeated").alias("n_repeated"),
            F.sum("tokens").alias("n_tokens"),
        )
        .select(
            "conv_id",
            "window",
            F.array_join(F.transform("parts", lambda p: p["written"]), "").alias("text"),
            F.filter(F.transform("parts", lambda p: p["loss"]), lambda x: x.isNotNull()).alias("loss"),
            "n_turns",
            "n_repeated",
            "n_tokens",
        )
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows say of each conversation, read back from their text:
    its turns and their digest (role, newline, text, newline for each), and the
    length and digest of all text under the loss masks."""
    found = F.slice(
        F.arrays_zip(
            F.regexp_extract_all("text", F.lit(TURN), F.lit(1)).alias("role"),
            F.regexp_extract_all("text", F.lit(TURN), F.lit(2)).alias("text"),
        ),
        F.col("n_repeated").cast("int") + 1,
        F.col("n_turns").cast("int"),
    )
    said = F.transform(found, lambda t: F.concat(unescape(t["role"]), F.lit("\n"), unescape(t["text"]), F.lit("\n")))
    learnt = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    parts = F.struct("window", F.array_join(said, "").alias("said"), F.array_join(learnt, "").alias("learnt"))
    whole = windows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(parts)).alias("parts"),
        F.sum(F.size(found)).cast("long").alias("n_turns"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"),
    )
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(joined("said"), 256).alias("turns_sha256"),
        F.length(joined("learnt")).cast("long").alias("loss_chars"),
        F.sha2(joined("learnt"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
