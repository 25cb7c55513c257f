"""Word counting: a hand-counted corpus, brute-force comparisons and laws."""

from __future__ import annotations

import random
from collections import Counter

from larder.operators import words

LINES = [
    "hello spark",
    "hello pyspark",
    "spark is fast",
    "pyspark is python api for spark",
]


def _python_tokens(text):
    if text is None:
        return []
    out = []
    for part in text.lower().replace("\x0b", " ").replace("\x0c", " ").split(" "):
        for piece in part.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" "):
            if piece:
                out.append(piece)
    return out


def test_word_count_hand_counted(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "value string")
    got = [tuple(r) for r in words.word_count(df).collect()]
    assert got == [
        ("spark", 3),
        ("hello", 2),
        ("is", 2),
        ("pyspark", 2),
        ("api", 1),
        ("fast", 1),
        ("for", 1),
        ("python", 1),
    ]
    assert [tuple(r) for r in words.top_words(df, n=3).collect()] == [("spark", 3), ("hello", 2), ("is", 2)]


def _corpus(n_lines=400, seed=7):
    rng = random.Random(seed)
    vocab = ["the"] * 30 + ["a", "b", "c", "Dé", "de", "x,", "ΟΔΟΣ"] + [f"w{i}" for i in range(200)]
    lines = []
    for i in range(n_lines):
        k = rng.randint(0, 15)
        sep = rng.choice([" ", "  ", "\t", " \n "])
        lines.append((i, f"doc{i % 3}", sep.join(rng.choice(vocab) for _ in range(k))))
    lines += [(n_lines, "doc0", ""), (n_lines + 1, "doc1", "   "), (n_lines + 2, "doc1", "the the")]
    return lines


def test_word_count_matches_brute_force(spark):
    rows = _corpus()
    df = spark.createDataFrame(rows, "line_id long, doc string, value string").repartition(5)
    expected = Counter(t for _, _, v in rows for t in _python_tokens(v))
    got = {r.word: r["count"] for r in words.word_counts(df).collect()}
    assert got == dict(expected)
    ordered = [tuple(r) for r in words.word_count(df).collect()]
    assert ordered == sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))


def test_tokenize_lines_positions(spark):
    df = spark.createDataFrame([(1, " a b  a "), (2, ""), (3, "x")], "line_id long, value string")
    got = sorted(tuple(r) for r in words.tokenize_lines(df).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (3, 1, "x")]


def test_corpus_stats(spark):
    rows = _corpus()
    df = spark.createDataFrame(rows, "line_id long, doc string, value string")
    expected = Counter(t for _, _, v in rows for t in _python_tokens(v))
    top = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    r = words.corpus_stats(df).first()
    assert (r.lines, r.tokens, r.distinct_words, r.top_word, r.top_count) == (
        len(rows),
        sum(expected.values()),
        len(expected),
        top[0],
        top[1],
    )
    blank = spark.createDataFrame([("",), ("  ",)], "value string")
    r = words.corpus_stats(blank).first()
    assert (r.lines, r.tokens, r.distinct_words, r.top_word, r.top_count) == (2, 0, 0, None, None)


def test_counts_by_doc_and_top_per_doc(spark):
    rows = _corpus()
    df = spark.createDataFrame(rows, "line_id long, doc string, value string")
    per_doc = {}
    for _, doc, v in rows:
        per_doc.setdefault(doc, Counter()).update(_python_tokens(v))
    got = {(r.doc, r.word): r["count"] for r in words.word_counts_by(df, "doc").collect()}
    assert got == {(d, w): c for d, cnt in per_doc.items() for w, c in cnt.items()}
    top = words.top_words_per_group(words.word_counts_by(df, "doc"), "doc", 5).collect()
    for doc, cnt in per_doc.items():
        want = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        mine = sorted((r["rank"], r.word, r["count"]) for r in top if r.doc == doc)
        assert mine == [(i + 1, w, c) for i, (w, c) in enumerate(want)]


def test_approx_distinct_within_three_percent(spark):
    rows = [(" ".join(f"t{(i * 7 + j) % 5000}" for j in range(10)),) for i in range(3000)]
    df = spark.createDataFrame(rows, "value string")
    exact = len({t for (v,) in rows for t in v.split()})
    est = words.approx_distinct_words(df).first().distinct_words
    assert abs(est - exact) <= 0.03 * exact
    doubled = df.unionByName(df)
    assert words.approx_distinct_words(doubled).first().distinct_words == est


def test_frequent_words_bounds(spark):
    rng = random.Random(3)
    heavy = {"the": 0.2, "and": 0.01, "of": 0.002, "edge": 0.0007}
    tokens_ = []
    for w, share in heavy.items():
        tokens_ += [w] * int(share * 100_000)
    tokens_ += [f"r{rng.randint(0, 60_000)}" for _ in range(100_000 - len(tokens_))]
    rng.shuffle(tokens_)
    rows = [(" ".join(tokens_[i : i + 50]),) for i in range(0, len(tokens_), 50)]
    df = spark.createDataFrame(rows, "value string").repartition(7)
    exact = Counter(tokens_)
    n = sum(exact.values())
    got = {r.word: r.est_count for r in words.frequent_words(df, support=0.001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0005 * n


def test_frequent_words_of_a_flat_text(spark):
    rows = [(" ".join(f"w{(i + j) % 20_000}" for j in range(50)),) for i in range(0, 100_000, 50)]
    df = spark.createDataFrame(rows, "value string")
    assert words.frequent_words(df, support=0.001).count() == 0
    plan = words.frequent_words(df)._jdf.queryExecution().executedPlan().toString()
    assert "InPandas" not in plan
