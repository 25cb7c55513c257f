"""Phrase mining against plain counting, on texts made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from larder.llm import phrases
from larder.llm.phrases import set_phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, a int"


def counted(rows, support, top=2000):
    """What the docstring of ``set_phrases`` says, word by word."""
    f, total = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, tuple(words[i : i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {k: a for k, a in f.items() if a >= support and len(k[1]) > 1}
    within = {
        (lang, words[i : i + n])
        for (lang, words), a in found.items()
        for n in range(2, len(words))
        for i in range(len(words) - n + 1)
        if f[lang, words[i : i + n]] <= a
    }
    languages = {}
    for (lang, words), a in found.items():
        if (lang, words) not in within:
            score, k = min((1000 * a * total[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words)))
            languages.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]]))
    return sorted(
        (lang, i, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, every in languages.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(every)[:top], 1)
    )


@pytest.fixture(scope="module")
def rows():
    rng, rows = np.random.default_rng(8), []
    for i in range(300):
        words = [f"w{x}" for x in rng.zipf(1.6, 60) % 50]
        for phrase in ("New York City Hall clock", "é à la carte", "a a a"):
            if rng.random() < 0.2:
                words.insert(rng.integers(60), phrase)
        marks = rng.choice([" ", "  ", "\t", ", ", ".\n"], len(words), p=[0.8, 0.05, 0.05, 0.05, 0.05])
        rows.append((i, "".join(w + m for w, m in zip(words, marks)), ["en", "fr", None, "und"][i % 4]))
    return rows + rows[:20] + [(900, None, "en"), (901, "", "en"), (902, " .\n", None), (903, "new york " * 3000, "fr")]


@pytest.mark.parametrize("share", [0.02, 0.5, 1.0])
def test_any_sample_gives_the_counted_phrases(spark, rows, share):
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(3)
    found = set_phrases(docs, support=12, share=share)
    assert sorted(map(tuple, found.collect())) == counted(rows, 12)


def test_first_phrases_only(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA)
    assert sorted(map(tuple, set_phrases(docs, support=12, top=3).collect())) == counted(rows, 12, 3)


def test_no_phrases(spark):
    assert set_phrases(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert set_phrases(spark.createDataFrame([(1, None, None, 1, "", 1)], SCHEMA)).isEmpty()


def test_long_texts_are_cut_between_pieces(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(phrases, "CHUNK", 40)
    text = "one two three, four five six seven. " * 5 + "x" * 100
    parts = list(phrases.chunks(iter([pd.DataFrame({"text": [text, "", "end"], "lang": "en"})])))
    assert len(parts) > 3 and sum(len(p.word) for p in parts) == 5 * 7 + 2
    assert all(p.text.split()[0] in (b"one", b"four", b"x" * 100, b"end") for p in parts)
