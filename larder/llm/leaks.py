"""Benchmark questions that leaked into documents, re-parameterised ones too.

Texts become templates: numbers, the units behind them and names are replaced
by typed placeholders.  Windows of template tokens are hashed and joined with
those of the benchmark.  Where windows meet, the slots are compared.  Windows
with unchanged slots always count.  Of the changed ones, those count that keep to
one reading of the question: within one occurrence each value stands for the
value that most of its slots have in the document.  A number can mean two things
and change into two numbers; a name for which no name is found in most of its
slots shows a coincidence of form, and no changed window of it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import key_of, stored
from larder.operators.joins import join_small
from larder.operators.partitioning import computed_once
from larder.sources.tables import read_table

WINDOW = 8
LEAST_SHARE = 0.3

NUMBER = r"\p{Nd}+(?:[.,:/]\p{Nd}+)*"
# Units of measure and money that follow a number.
UNITS = (
    "kg g mg lb oz km m cm mm mi ft in l ml h min s ms days? hours? minutes? seconds? weeks? months? years? "
    "miles? met(?:er|re)s? kilomet(?:er|re)s? feet inch(?:es)? grams? kilograms? lit(?:er|re)s? pounds? euros? "
    "dollars? cents? percent % \\$ €"
)
UNIT = r"(?i)(?<=\x02)\s?(" + "|".join(sorted(UNITS.split(), key=len, reverse=True)) + r")(?![\p{L}\p{N}])"
# A capitalised word inside a sentence.
NAME = r"(?<=[\p{Ll},;] )(\p{Lu}[\p{L}\p{M}]+)"
# A placeholder is its type's digit and, between two control characters, its
# value; every digit of the text is part of a placeholder by then.
# Thai to Tibetan, Burmese, Khmer, kana and Chinese characters stand without
# spaces between words: each is a token.
UNSPACED = r"\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{31F0}-\x{31FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
# Any other capitalised word, as at the beginning of a sentence: a name or not.
OPENING = rf"(?<![\p{{L}}\p{{M}}\x01])(\p{{Lu}}[\p{{L}}\p{{M}}&&[^{UNSPACED}]]+)"
# The range before the first unspaced character spares most letters the longer test.
SPACED = rf"[\p{{L}}\p{{M}}&&[\x{{0}}-\x{{DFF}}[^{UNSPACED}]]]"
TOKEN = rf"{SPACED}+|[0123]\x01[^\x02]*\x02|[\p{{L}}&&[{UNSPACED}]]\p{{M}}*"


def template_tokens(text: str, values: bool = False) -> Column:
    """Lower-case template tokens of a text; placeholders hold their values
    only on request, those of opening words always."""
    marked = F.regexp_replace(text, r"[\x01\x02]", " ")
    for digit, pattern in enumerate((NUMBER, UNIT, NAME)):
        value = "$0" if digit == 0 else "$1"
        marked = F.regexp_replace(marked, pattern, f"{digit}\x01{value if values else ''}\x02")
    marked = F.regexp_replace(marked, OPENING, "3\x01$1\x02")
    return F.regexp_extract_all(F.lower(marked), F.lit(TOKEN), F.lit(0))


def _opening(token: Column) -> Column:
    return F.startswith(token, F.lit("3"))


def _as_words(tokens: Column) -> Column:
    """The tokens with opening words as they are written."""
    return F.transform(tokens, lambda t: F.when(_opening(t), F.substring(t, F.lit(3), F.length(t) - 3)).otherwise(t))


def _as_names(tokens: Column) -> Column:
    """The tokens with opening words as placeholders of names."""
    return F.transform(tokens, lambda t: F.when(_opening(t), F.lit("2\x01\x02")).otherwise(t))


def _hashes(tokens: Column, size: int, step: int = 1) -> Column:
    """Hashes of the runs of ``size`` tokens that begin at multiples of ``step``."""
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size, F.lit(step)))
    run = lambda i: F.xxhash64(*[F.get(tokens, i + j) for j in range(size)])
    return F.coalesce(F.transform(starts, run), F.array().cast("array<bigint>"))


def _runs(texts: DataFrame, keep: list[str], sizes: list[int], every: bool) -> DataFrame:
    """``keep`` and ``run``: hashes of runs a little shorter than windows of the
    ``sizes``, with opening words as words and as names.

    Runs begin at ``every`` token or at multiples of a step.  A run is shorter than
    its window by one less than the step, so each window holds one of the latter."""
    tokens = texts.select(*keep, template_tokens("text").alias("tokens"))
    tokens = tokens.select(*keep, _as_words(F.col("tokens")).alias("words"), _as_names(F.col("tokens")).alias("names"))
    steps = [(n, max(1, (n + 1) // 3)) for n in sizes]
    runs = [_hashes(F.col(c), n - step + 1, 1 if every else step) for n, step in steps for c in ("words", "names")]
    return tokens.select(*keep, F.explode(F.concat(*runs)).alias("run"))


def _slotted(
    texts: DataFrame, keep: list[str], sizes: list[int], window: int, templates: DataFrame | None = None
) -> DataFrame:
    """One row per window of each of the ``sizes``: ``keep``, ``position``,
    ``template`` (hash of its template), ``hash``, ``slots`` and ``plain``.

    ``plain`` windows have more than ``window / 2`` words besides their
    placeholders.  Others say too little without their values, so their ``hash``
    covers those too.

    Windows with opening words come a second time with these as names, if a third
    of ``window`` is words even then.  With ``templates`` only windows of these
    come at all."""
    marked = texts.select(*keep, template_tokens("text", values=True).alias("marked"))
    readings = marked.select(*keep, F.posexplode(F.array(_as_words(F.col("marked")), F.col("marked"))).alias("named", "valued"))
    tokens = readings.withColumn(
        "tokens", _as_names(F.transform("valued", lambda t: F.when(_opening(t), t).otherwise(F.regexp_replace(t, r"\x01.*\x02", "\x01\x02"))))
    )
    windows = lambda n: F.transform(
        _hashes(F.col("tokens"), n), lambda h, i: F.struct(i.alias("position"), F.lit(n).alias("length"), h.alias("template"))
    )
    cut = tokens.select(*keep, "named", "valued", F.inline(F.concat(*[windows(n) for n in sizes]))).select(
        *keep, "named", "position", "template", F.slice("valued", F.col("position") + 1, F.col("length")).alias("own")
    )
    if templates is not None:
        cut = join_small(cut, templates, "template", "left_semi")
    value = lambda t: F.when(_opening(t), F.concat(F.lit("2"), F.substring(t, F.lit(2), F.length(t)))).otherwise(t)
    placed = F.transform(
        "own", lambda t, i: F.struct((F.col("position") + i).alias("place"), value(t).alias("value"), _opening(t).alias("opening"))
    )
    words = F.size("own") - F.size("slots")
    slots = F.filter(placed, lambda t: F.contains(t["value"], F.lit("\x01"))).alias("slots")
    return (
        computed_once(cut, [*keep, "named", "position", "template", "own"], [slots])
        .where((F.col("named") == 0) | (F.exists("slots", lambda t: t["opening"]) & (words * 3 >= window)))
        .withColumn("plain", (F.col("named") == 0) & (words * 2 > window))
        .withColumn("hash", F.when(F.col("plain") | (F.col("named") == 1), F.col("template")).otherwise(F.xxhash64("own")))
        .select(*keep, "position", "template", "hash", "slots", "plain")
    )


def _readings(pairs: Column) -> Column:
    """For each value ``a`` of the item the value ``b`` that most of its
    ``slots`` have in the document, itself if as many do, and their ``votes``."""

    def reading(a: Column) -> Column:
        own = F.transform(F.filter(pairs, lambda p: p["a"] == a), lambda p: p["b"])
        votes = F.transform(
            F.array_distinct(own), lambda b: F.struct(F.size(F.filter(own, lambda x: x == b)).alias("votes"), (a == b).alias("same"), b.alias("b"))
        )
        best = F.array_max(votes)
        return F.struct(a.alias("a"), best["b"].alias("b"), best["votes"].alias("votes"), F.size(own).alias("slots"))

    return F.transform(F.array_distinct(F.transform(pairs, lambda p: p["a"])), reading)


def _counts(window: Column, size: int) -> Column:
    """Whether a window's slots are unchanged, or at most half of a full window
    is changed and all as the occurrence's ``readings`` say."""
    unchanged = F.forall(window["pairs"], lambda p: p["a"] == p["b"])
    kept = F.forall(window["pairs"], lambda p: F.exists("readings", lambda r: (r["a"] == p["a"]) & (r["b"] == p["b"])))
    few = F.size(F.filter(window["pairs"], lambda p: p["a"] != p["b"])) * 2 <= size
    return unchanged | (F.col("sound") & few & kept)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """One row per document and benchmark item of which it holds at least
    ``least_share`` of the windows: ``doc_id, text_hash, item_id, n_windows,
    share, changed`` (whether any number, unit or name differs).

    ``share`` is that of all windows or of those that can be found with other
    values, whichever is larger.  An item under ``window`` tokens is one window:
    an item of a single word is found wherever the word stands.  Null and empty
    texts match nothing.  Rows that are equal in id and text give one row; rows
    that share an id but not the text are told apart by ``text_hash``.  Equal
    items all match.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    length = F.least(F.size(template_tokens("text")), F.lit(window))
    lengths = items.select("*", length.alias("tokens")).where("tokens > 0")
    sizes = sorted(r[0] for r in lengths.select("tokens").distinct().collect()) or [window]
    known = runs = None
    for size in sizes:
        those = lengths.where(F.col("tokens") == size)
        part, part_runs = _slotted(those, ["item_id"], [size], window), _runs(those, [], [size], every=True)
        known = part if known is None else known.unionByName(part)
        runs = part_runs if runs is None else runs.unionByName(part_runs)
    known = stored(known, "item-windows")
    texts = docs.select(F.col(doc_id).alias("doc_id"), key_of(doc_id).alias("id_key"), F.col(text).alias("text"))
    # A window can only be known if each run in it is, so a few runs of every document
    # meet those of the benchmark; windows are worked out only for documents with a hit.
    hits = join_small(_runs(texts, ["id_key"], sizes, every=False), stored(runs.distinct(), "item-runs"), "run")
    hits = stored(hits.select("id_key").distinct(), "leak-hits")
    suspects = join_small(texts, hits, "id_key").withColumn("text_hash", F.xxhash64("text"))
    templates = known.select("template").distinct()
    suspects = _slotted(suspects, ["doc_id", "text_hash"], sizes, window, templates).select(
        "doc_id", "text_hash", "hash", F.col("position").alias("at"), F.col("slots").alias("own")
    )
    # Slots are told apart by their place in the item, since windows overlap.
    pairs = F.transform(
        F.arrays_zip("slots", "own"),
        lambda p: F.struct(p["slots"]["place"].alias("place"), p["slots"]["value"].alias("a"), p["own"]["value"].alias("b"), (p["slots"]["opening"] | p["own"]["opening"]).alias("opening")),
    )
    occurrence = (
        join_small(suspects, known, "hash")
        .groupBy("doc_id", "text_hash", "item_id", (F.col("at") - F.col("position")).alias("offset"))
        .agg(F.collect_set(F.struct("position", pairs.alias("pairs"))).alias("windows"))
        .withColumn("pairs", F.array_distinct(F.flatten(F.transform("windows", lambda w: w["pairs"]))))
        .withColumn("readings", _readings(F.col("pairs")))
        .withColumn("inside", _readings(F.filter("pairs", lambda p: ~p["opening"])))
        .withColumn("sound", ~F.exists("inside", lambda r: F.startswith(r["a"], F.lit("2")) & (r["votes"] * 2 <= r["slots"])))
        .withColumn("positions", F.transform(F.filter("windows", lambda w: _counts(w, window)), lambda w: w["position"]))
        .where(F.size("positions") > 0)
    )
    total = known.groupBy("item_id").agg(
        F.count_distinct("position").alias("total"), F.collect_set(F.when(F.col("plain"), F.col("position"))).alias("plain")
    )
    occurrence = occurrence.withColumn("differences", F.size(F.filter("pairs", lambda p: p["a"] != p["b"])))
    found = occurrence.groupBy("doc_id", "text_hash", "item_id").agg(
        F.array_distinct(F.flatten(F.collect_list("positions"))).alias("held"),
        # Of the most complete occurrence.
        F.min_by("differences", F.struct(-F.size("positions"), "differences")).alias("differences"),
    )
    return (
        join_small(found, total, "item_id")
        .withColumn("n_windows", F.size("held").cast("long"))
        .withColumn("plain_share", F.try_divide(F.size(F.array_intersect("held", "plain")), F.size("plain")))
        .withColumn("share", F.greatest(F.col("n_windows") / F.col("total"), "plain_share"))
        .where(F.col("share") >= least_share)
        .select("doc_id", "text_hash", "item_id", "n_windows", "share", (F.col("differences") > 0).alias("changed"))
    )


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other
    numbers, units or names, and how much of it."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "n_windows", "share", "changed")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; options are those of
    :func:`find_leaks`."""
    leaks = find_leaks(docs, benchmark, doc_id, text, **options).select(key_of("doc_id").alias("id_key"), "text_hash").distinct()
    keyed = docs.select(F.struct("*").alias("row"), key_of(doc_id).alias("id_key"), F.xxhash64(text).alias("text_hash"))
    return join_small(keyed, stored(leaks, "leaks"), ["id_key", "text_hash"], "left_anti").select("row.*")
