"""Set phrases of each language, mined by sampling and a negative border.

A phrase can only be frequent if the phrases within it are.  A sample of the texts
proposes phrases, at a lowered threshold.  One pass over all texts then counts these and
their negative border: every other phrase whose first and last words alone are proposed.
Frequent phrases of the border were missed by the sample; what could contain them is
counted in a further pass, until none is left.  So the result doesn't depend on the
sample, only the number of passes does.

Workers count 64-bit names of phrases and add them up before they are shuffled.  They
look proposals up in a bit table of fixed size: when it fills up, more phrases are
counted than need be, but none is lost.  A last pass spells the frequent phrases out.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.bits import U, bit_table, found_in
from larder.llm.tables import stored
from larder.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = 5  # words of a phrase, at most
SUPPORT = 100  # occurrences of a phrase, at least
SAMPLE = 0.1  # share of the texts that proposes phrases
CHUNK = 500_000  # characters that are worked on at a time
PENDING = 1_000_000  # phrases that a task adds up before it hands them on
TOP = 2000

BREAKS = ".,;:!?\n\x0b\f\r"  # end a piece of text; no phrase crosses them
KIND = np.zeros(256, np.uint8)
KIND[[ord(c) for c in " \t"]] = 1
KIND[[ord(c) for c in BREAKS]] = 2
FACTOR = U(0xD6E8FEB86659FD93)


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(32))) * FACTOR
    x = (x ^ (x >> U(29))) * FACTOR
    return x ^ (x >> U(32))


@lru_cache(None)
def language_name(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class Words:
    """The words of some texts: where they are, and the names of the phrases that
    begin with each."""

    def __init__(self, texts: list[str], langs: list[str]):
        self.langs = langs
        encoded = [text.encode("utf-8", "replace").lower() for text in texts]
        self.text = b"\n".join(encoded) + b"\n"
        data = np.frombuffer(self.text, np.uint8)
        kind = KIND[data]
        inside = kind == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0], edges]) if inside[0] else edges
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.start]
        ends = np.cumsum([len(e) + 1 for e in encoded])
        self.doc = np.searchsorted(ends, self.start, "right")
        if len(self.start):
            # A byte's place in its word; bytes behind a word count as zero.
            place = np.arange(len(data), dtype=np.int32)
            place[self.start[0] :] -= np.repeat(self.start, np.diff([*self.start, len(data)])).astype(np.int32)
            place[~inside] = 0
            powers = np.cumprod(np.full(int(place.max()) + 1, FACTOR))
            names = scrambled(np.add.reduceat((data + U(1)) * inside * powers[place], self.start))
            language = np.array([language_name(lang) for lang in langs], U)
            self.word = scrambled(names ^ language[self.doc])
        else:
            self.word = np.zeros(0, U)

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to ``WORDS`` words: the names of all phrases, in the order of their
        first words, and which of them lie within a piece.  A name's lowest three
        bits are its number of words."""
        names = self.word
        for size in range(1, WORDS + 1):
            if size > 1:
                names = scrambled(names[:-1] * FACTOR + self.word[size - 1 :]) if len(names) > 1 else names[:0]
            yield (names & ~U(7)) | U(size), self.piece[: len(names)] == self.piece[size - 1 :][: len(names)]


Chosen = Callable[[list[tuple[np.ndarray, np.ndarray]]], list[np.ndarray]]


def every_phrase(phrases: list) -> list[np.ndarray]:
    return [inside for _, inside in phrases]


def with_border(proposed: np.ndarray) -> Chosen:
    """Phrases whose first and last words alone are proposed: the proposed ones and
    their negative border."""

    def chosen(phrases: list) -> list[np.ndarray]:
        masks, known = [], None
        for names, inside in phrases:
            masks.append(inside if known is None else inside & known[: len(names)] & known[1:][: len(names)])
            known = inside & found_in(proposed, names)
        return masks

    return chosen


def around(frequent: np.ndarray, missed: np.ndarray) -> Chosen:
    """Phrases with a missed one inside, if all others of its length inside are
    frequent too."""

    def chosen(phrases: list) -> list[np.ndarray]:
        masks = [np.zeros(len(names), bool) for names, _ in phrases]
        for size, (names, inside) in enumerate(phrases[:-1]):
            new = inside & found_in(missed, names)
            if not new.any():
                continue
            known = inside & found_in(frequent, names)
            for longer in range(size + 1, len(phrases)):
                n = len(phrases[longer][0])
                new, known = new[:n] | new[1:][:n], known[:n] & known[1:][:n]
                masks[longer] |= new & known & phrases[longer][1]
        return masks

    return chosen


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[Words]:
    """Texts in portions of about ``CHUNK`` characters; longer ones are cut where a
    piece ends."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            while text:
                cut = len(text)
                if cut > CHUNK:
                    cut = max(text.rfind(c, 0, CHUNK) for c in BREAKS) + 1 or cut
                texts.append(text[:cut])
                langs.append(lang)
                text, size = text[cut:], size + cut
                if size >= CHUNK:
                    yield Words(texts, langs)
                    texts, langs, size = [], [], 0
    if texts:
        yield Words(texts, langs)


def added_up(names: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names and their total counts."""
    name, count = np.concatenate(names), np.concatenate(counts)
    order = np.argsort(name)
    name, count = name[order], count[order]
    first = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]])) if len(name) else np.zeros(0, np.int64)
    return name[first], np.add.reduceat(count, first) if len(first) else count


def count_phrases(docs: DataFrame, chosen: Chosen, support: int) -> DataFrame:
    """``phrase, n``: the names of the chosen phrases that occur ``support`` times or
    more."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, counts, pending = [], [], 0
        for words in chunks(batches):
            phrases = list(words.phrases())
            picked = np.sort(np.concatenate([n[mask] for (n, _), mask in zip(phrases, chosen(phrases))]))
            first = np.flatnonzero(np.concatenate([[True], picked[1:] != picked[:-1]])) if len(picked) else picked[:0].astype(int)
            names.append(picked[first])
            counts.append(np.diff([*first, len(picked)]) if len(first) else first)
            pending += len(first)
            if pending >= PENDING:
                name, count = added_up(names, counts)
                yield pd.DataFrame({"phrase": name.view(np.int64), "n": count})
                names, counts, pending = [], [], 0
        if names:
            name, count = added_up(names, counts)
            yield pd.DataFrame({"phrase": name.view(np.int64), "n": count})

    found = docs.mapInPandas(counted, "phrase long, n long")
    return found.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= support)


def spelled_out(docs: DataFrame, frequent: np.ndarray, support: int) -> DataFrame:
    """``lang, phrase, size, a``: frequent phrases with their occurrences, and for
    each language an empty phrase with the number of all words."""

    def spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in chunks(batches):
            rows = []
            docs, counts = np.unique(words.doc, return_counts=True)
            rows += [(words.langs[d], "", 0, int(n)) for d, n in zip(docs, counts)]
            for size, (names, inside) in enumerate(words.phrases(), 1):
                at = np.flatnonzero(inside & found_in(frequent, names))
                _, first, count = np.unique(names[at], return_index=True, return_counts=True)
                for i, n in zip(at[first].tolist(), count.tolist()):
                    parts = [words.text[words.start[j] : words.end[j]] for j in range(i, i + size)]
                    rows.append((words.langs[words.doc[i]], b" ".join(parts).decode("utf-8", "replace"), size, n))
            yield pd.DataFrame(rows, columns=["lang", "phrase", "size", "a"])

    found = docs.mapInPandas(spelled, "lang string, phrase string, size int, a long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where((F.col("size") == 0) | (F.col("a") >= support))


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, share: float = SAMPLE) -> DataFrame:
    """Every phrase of up to ``WORDS`` words that occurs ``support`` times or more in
    its language, as :func:`spelled_out` returns them."""
    expected = support * share
    lowered = max(2, math.floor(expected - 2 * math.sqrt(expected)))
    sample = stored(count_phrases(docs.sample(share, seed=12), every_phrase, lowered), "proposed-phrases")
    known = stored(count_phrases(docs, with_border(bit_table(sample, "phrase")), support), "frequent-phrases").select("phrase")
    missed = stored(known.join(sample, "phrase", "left_anti"), "missed-phrases")
    while not missed.isEmpty():
        more = count_phrases(docs, around(bit_table(known, "phrase"), bit_table(missed, "phrase")), support).select("phrase")
        missed = stored(more.join(known, "phrase", "left_anti"), "missed-phrases")
        known = known.unionByName(missed)
    return spelled_out(docs, bit_table(known, "phrase"), support)


def set_phrases(
    docs: DataFrame, lang: str = "lang", text: str = "text", support: int = SUPPORT, top: int = TOP, share: float = SAMPLE
) -> DataFrame:
    """The phrases of each language whose words stay together most: ``lang, rank,
    phrase, a, l, r, n, score``.

    A phrase of two words or more occurs ``a`` times among the language's ``n`` words.
    Cut in two, its parts occur ``l`` and ``r`` times; ``score`` is 1000 times how much
    more often they meet than by chance, at the cut where that is least.  A phrase is
    left out if a longer one occurs as often and holds it.  A-Z count as a-z,
    punctuation and line ends separate phrases.  Null and empty texts have no words, a
    null language is ``und``, repeated rows count each, other columns are ignored, and
    an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    counted = stored(frequent_phrases(texts, support, share), "phrases")
    phrases = counted.where("size > 0").withColumn("words", F.split("phrase", " "))
    longer = phrases.where("size > 1")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    # A phrase is within a longer one just as often only if it is within one that
    # has one word more.
    ends = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
    within = longer.where("size > 2").select("lang", "a", ends.alias("phrase")).distinct()
    alone = longer.join(within, ["lang", "phrase", "a"], "left_anti")
    cuts = alone.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size")).alias("right")
    )
    sizes = phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    scored = cuts.join(sizes, ["lang", "left"]).join(sizes.withColumnsRenamed({"left": "right", "l": "r"}), ["lang", "right"])
    total = counted.where("size = 0").select("lang", F.col("a").alias("n"))
    score = F.expr("(1000 * cast(a as decimal(16,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = scored.join(total, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")
    ).select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set phrases of each language of the documents."""
    return set_phrases(read_table(spark, tables_dir, "documents"))
