"""The token-group join against all pairs, on texts made up for the tests."""

import numpy as np
import pytest

from larder.llm import similar_sets
from larder.llm.similar_sets import similar_documents

SCHEMA = "doc_id long, text string, group string, n int, key int"


def components(rows, size, percent):
    """The smallest id that each document is linked with, from all pairs."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    first = list(range(len(rows)))

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                first[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted((d, len(sets[i]), least[root(i)]) for i, (d, _) in enumerate(rows) if d is not None)


@pytest.fixture(scope="module")
def rows():
    rng, rows = np.random.default_rng(2), []
    passage = " ".join(f"p{x}" for x in range(60))
    for family in range(25):
        base = [f"w{x}" for x in rng.integers(0, 400, rng.choice([4, 9, 12, 80, 200]))]
        for _ in range(12):
            copy = list(base)
            for place in rng.integers(0, len(base), rng.integers(0, 1 + max(1, len(base) // 25))):
                copy[place] = f"x{rng.integers(1e6)}"
            text = " ".join(copy)
            rows.append((len(rows), text + " " + passage if family % 5 == 0 else text))
    rows += rows[:40]  # repeated rows
    rows += [(500, None), (501, ""), (502, " \n"), (503, "One"), (504, "one "), (None, rows[30][1]), (505, "ab " * 100_000), (506, "ab " * 90_000)]
    return rows


@pytest.mark.parametrize("size, percent, most", [(3, 90, None), (2, 80, None), (3, 90, 1500)])
def test_components_match_all_pairs(spark, rows, monkeypatch, size, percent, most):
    if most:  # many slices of a group, compared in small portions
        monkeypatch.setattr(similar_sets, "GROUP", most)
        monkeypatch.setattr(similar_sets, "CELLS", 50)
    docs = spark.createDataFrame([(*r, "x", 3, 4) for r in rows], SCHEMA).repartition(3)
    found = similar_documents(docs, shingle=size, similarity=percent / 100)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(tuple(r) for r in found.where("doc_id IS NOT NULL").collect()) == components(rows, size, percent)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).isEmpty()
