"""Secrets in texts: known shapes, and strings that look random.

Known shapes (assignments to a password or token, cloud access keys, long hex
strings) are found by pattern.  Other long strings of letters and digits are
put through a battery of randomness tests against the alphabet their
characters suggest: a chi-squared test of uniform use, a runs test and a
serial-correlation test.  Random strings have p-values of any size, identifiers
and paths have small ones.

Which p-values are reported is controlled over the whole corpus, for strings of
each length class on their own, since a short string gives the tests less to find.
Half of the random strings have p-values above a half, where hardly any identifier
is.  That tells how many random strings there are, and so how many of the strings
above any lower limit are false alarms; the limit is the lowest that keeps their
share small.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import stored
from larder.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Strings worth testing: long runs of the characters that encodings use.
CODED = r"[A-Za-z0-9+/_\x01-]{20,}"
KINDS = ("assign", "access", "hex", "random")
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Encodings tried in turn: the characters of each, in the order of their values.
BASE62 = UPPER + LOWER + DIGITS
ALPHABETS = (
    DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", DIGITS + LOWER, BASE62, BASE62 + "+/", BASE62 + "-_", BASE62 + "+/-_"
)
# Letters that words use most.  Case, digits and these letters make the cells of
# the chi-squared test: single characters would be too many for a short string.
COMMON = "aeilnorst"
CELLS = (DIGITS, "".join(c for c in LOWER if c in COMMON), "".join(c for c in LOWER if c not in COMMON), UPPER, "+/-_")
SPANS = "array<struct<start:long,kind:int,end:long,value:string>>"
LEVEL = 0.05  # share of false alarms among the reported random strings, at most
LIMITS = (0.002, 0.5)  # range of the p-value above which strings are reported
STEPS = 20  # limits tried for each power of ten
FILLED = "\x01"  # stands for the characters of an assignment
BLOCK = 256  # numbers that are summed up at a time


def running_sums(numbers: Column) -> Column:
    """Sums of an array's numbers up to each of them.

    Arrays can only grow by copying, so blocks are summed up first: the time stays in
    proportion to the numbers for texts with many thousands of matches."""
    grow = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    zero = F.array(F.lit(0).cast("long"))

    def within(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: F.aggregate(F.slice(all_numbers, i, BLOCK), zero, grow))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, zero, lambda sums, block: grow(sums, F.element_at(block, -1)))
        pairs = F.arrays_zip(blocks.alias("sums"), F.slice(before, 1, F.size(blocks)).alias("before"))
        return F.flatten(F.transform(pairs, lambda p: F.transform(F.slice(p["sums"], 2, BLOCK), lambda x: x + p["before"])))

    return bound(bound(numbers, within), joined)


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, also for inner functions."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spans_of(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches as an array of ``start`` (code points),
    ``kind``, ``end`` (exclusive) and ``value``: the lengths of the matches and
    of the pieces between them give the positions."""

    def spans(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        sizes = F.zip_with(gaps, found, lambda gap, value: (F.length(gap) + F.length(value)).cast("long"))
        return F.zip_with(running_sums(sizes), found, lambda end, value: F.struct(
            (end - F.length(value)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value")
        ))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), bound(found, spans)).otherwise(F.array().cast(SPANS))


def is_assigned(match: Column) -> Column:
    """Whether an assignment's value is long enough for a secret."""
    return F.length(F.regexp_extract(match, ASSIGN, 1)) >= 6


def without_assignments(text: Column) -> Column:
    """The text with every character of an assigned secret replaced by ``FILLED``."""
    clear = F.translate(text, FILLED, " ")
    found = F.regexp_extract_all(clear, F.lit(ASSIGN), F.lit(0))
    covered = F.transform(found, lambda m: F.when(is_assigned(m), F.repeat(F.lit(FILLED), F.length(m))).otherwise(m))
    pieces = F.zip_with(F.split(clear, ASSIGN, -1), covered, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
    return F.when(clear.rlike(ASSIGN), F.array_join(pieces, "")).otherwise(clear)


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, by the logistic approximation
    1 / (1 + exp(1.5976 z + 0.07056 z^3)), which is within 0.0002."""
    bounded = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.07056 * bounded * bounded * bounded))


def structure_p_value(value: Column) -> Column:
    """P-value of the hypothesis that ``value`` is random in its encoding, the
    largest if it can be in several; null if it doesn't mix letters with digits, as ordinary words don't."""
    alphabet = F.lit(ALPHABETS[-1])
    for symbols in ALPHABETS[-2::-1]:
        alphabet = F.when(F.translate(value, symbols, "") == "", F.lit(symbols)).otherwise(alphabet)
    n, size = F.length(value).cast("double"), F.length(alphabet).cast("double")
    # Letters and digits alone can be of either encoding that begins with them.
    sizes = F.when(alphabet == BASE62, F.array(F.lit(62.0), F.lit(64.0))).otherwise(F.array(size))
    places = F.transform(F.split(value, ""), lambda c: F.position(c, alphabet).cast("double") - 1)

    def tests(x: Column) -> Column:
        v, n, size, text = x["v"], x["n"], x["size"], x["text"]
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, y: s + y)
        # Cells that the alphabet has, with the part of it that each holds.
        cells = F.filter(F.array(*[
            F.struct((F.length(alphabet) - F.length(F.translate(alphabet, c, ""))).alias("part"), (n - F.length(F.translate(text, c, ""))).alias("held"))
            for c in CELLS
        ]), lambda c: c["part"] > 0)
        free = F.size(cells) - 1
        squares = total(F.transform(cells, lambda c: F.pow(c["held"] - n * c["part"] / size, F.lit(2.0)) * size / (n * c["part"])))
        # Chi-squared, by the Wilson-Hilferty cube root.
        chi = (F.pow(squares / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v) - 1).alias("b"))
        high = lambda y: (y * 2 >= size).cast("double")
        changes = total(F.transform(pairs, lambda p: F.abs(high(p["a"]) - high(p["b"]))))
        runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (size - 1) / 2, (size * size - 1) / 12
        serial = F.abs(total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)))) / (spread * F.sqrt(n - 1))
        least = F.least(_upper_tail(chi), 2 * _upper_tail(runs), 2 * _upper_tail(serial))
        return 1 - F.pow(1 - F.least(least, F.lit(1.0)), F.lit(3.0))

    inputs = F.transform(sizes, lambda size: F.struct(places.alias("v"), n.alias("n"), size.alias("size"), value.alias("text")))
    tested = F.array_max(F.transform(inputs, tests))
    return F.when(value.rlike("[0-9]") & value.rlike("[A-Za-z]"), tested)


def length_class(length: Column) -> Column:
    """Lengths within a factor of about 1.4 share a class."""
    return F.floor(2 * F.log2(length)).cast("int")


def report_limits(candidates: DataFrame, level: float = LEVEL) -> dict[int, float]:
    """For each length class, the p-value from which its strings are reported.

    ``candidates`` has ``p`` and ``length``.  Only counts for each class and step of p
    leave the executors, never the strings."""
    low, high = (round(STEPS * math.log10(x)) for x in LIMITS)
    step = F.greatest(F.floor(STEPS * F.log10(F.greatest(F.col("p"), F.lit(1e-30)))), F.lit(low - 1)).cast("int")
    counts, limits = defaultdict(Counter), {}
    for row in candidates.groupBy(length_class(F.col("length")).alias("class"), step.alias("step")).count().collect():
        counts[row["class"]][row.step] = row["count"]
    for name, steps in counts.items():
        above = lambda limit: sum(n for s, n in steps.items() if s >= limit)
        random = above(high) / (1 - 10 ** (high / STEPS))
        # Strings beyond the expected random ones, as far as chance doesn't explain them.
        false = lambda limit: above(limit) - random * (1 - 10 ** (limit / STEPS)) - 2 * math.sqrt(above(limit))
        limits[name] = 10 ** (next(s for s in range(low, high + 1) if s == high or false(s) <= level * above(s)) / STEPS)
    return limits


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", level: float = LEVEL) -> DataFrame:
    """``doc_id`` and ``spans`` of each row: an array of ``start, kind, end,
    value`` sorted by start, then kind (an index into ``KINDS``).

    Random strings that overlap a known shape are left out, since the span is
    there already.  A null or empty text has no spans; repeated rows are all
    returned.
    """
    column = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(spans_of(column, ASSIGN, 0), lambda s: is_assigned(s["value"]))
    known = F.concat(assigned, spans_of(column, ACCESS, 1), spans_of(column, HEX, 2))
    coded = bound(without_assignments(column), lambda rest: spans_of(rest, CODED, 3))
    apart = F.filter(coded, lambda c: ~c["value"].rlike(f"{FILLED}|{ACCESS}|{HEX}"))
    tested = F.transform(
        apart, lambda c: F.struct(c.alias("span"), structure_p_value(c["value"]).alias("p"), F.length(c["value"]).alias("length"))
    )
    kept = stored(
        docs.select(F.col(doc_id), known.alias("known"), F.filter(tested, lambda c: c["p"].isNotNull()).alias("coded")), "secret-spans"
    )
    limits = report_limits(kept.select(F.explode("coded").alias("c")).select("c.p", "c.length"), level)
    reported = lambda c: c["p"] >= reduce(
        lambda rest, of: F.when(length_class(c["length"]) == of[0], F.lit(of[1])).otherwise(rest), limits.items(), F.lit(1.0)
    )
    random = F.transform(F.filter("coded", reported), lambda c: c["span"])
    return kept.select(doc_id, F.array_sort(F.concat("known", random)).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known shapes, a digest of their
    positions and the list of all spans as ``kind:start:end``."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        number(0).alias("n_assign"),
        number(1).alias("n_access"),
        number(2).alias("n_hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
