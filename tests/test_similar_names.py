"""Names that differ by few edits, against all pairs."""

import random

from pyspark.sql import functions as F

from larder.operators.similar_names import name_links, same_names, saved


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, name, edits):
    for _ in range(edits):
        at = rng.randrange(len(name))
        name = name[:at] + rng.choice(["", "é", name[at] + "x"]) + name[at + 1 :]
    return name


def test_groups_equal_all_pairs(spark):
    rng, rows = random.Random(4), []
    for length in (5, 9, 10, 19, 20, 35, 58, 59, 60, 66, 150):
        for scope in "ab":
            base = "".join(rng.choice("abcdefgh ") for _ in range(length)).replace(" ", "z")
            for edits in (0, 0, 1, length // 10, length // 10 + 1, 2 * (length // 10)):
                rows.append((f"{rng.random():.12f}", edited(rng, base, edits), scope))
    rows += [("x1", None, "a"), ("x2", None, "a"), ("x3", "", "a"), ("x4", "alone", None), ("x5", "alone", None)]
    first = {code: code for code, name, scope in rows if name and scope}
    named = [r for r in rows if r[0] in first]
    links = [
        (a[0], b[0]) for a in named for b in named
        if a[2] == b[2] and 10 * distance(a[1], b[1]) <= max(len(a[1]), len(b[1]))
    ]
    for _ in rows:
        for a, b in links:
            first[a] = min(first[a], first[b])
    sizes = {f: list(first.values()).count(f) for f in first.values()}
    table = spark.createDataFrame(rows, "code string, name string, scope string")
    found = {r.code: (r.group_code, r.group_size) for r in same_names(table, "code", F.col("name"), F.col("scope")).collect()}
    assert found == {code: (f, sizes[f]) for code, f in first.items() if sizes[f] > 1}
    assert same_names(table.limit(0), "code", F.col("name"), F.col("scope")).count() == 0


def test_pieces_are_never_sent_whole_to_every_worker(spark):
    names = spark.createDataFrame([("1", "a", "some short name"), ("2", "a", "some short names")], "node string, scope string, name string")
    links = name_links(saved(names, "names"))
    assert {frozenset(r) for r in links.collect()} == {frozenset("12")}
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
