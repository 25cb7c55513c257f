"""Near duplicates by a chosen-path set similarity join.

A document is the set of its word shingles, and two documents are linked if
their sets' Jaccard similarity reaches a threshold.  Several independent trees
look for the links.  A tree sends each document down a path of minwise tokens:
documents with the same token at the position that their node has chosen go to
the same child, which similar sets do with a probability near their similarity.
A path takes two tokens at a time.  Nodes that are still large branch again, into
two children, so that a link at 0.8 is expected to survive in more than one, and
their members begin further trees.  Small nodes are compared exhaustively: first by
signatures, then, for what is left, by the full sets.  A large node that hardly
shrinks when it branches holds mostly similar sets: it is cut into slices that a
panel of its members connects.  Members that the panel leaves apart are then compared
with all others of their node.

Documents with equal sets are one class from the start, and groups of linked
classes are connected from confirmed links only.  A node gives no pairs but at
most one link for each of its members.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bits import bit_table, found_in
from larder.llm.tables import stored
from larder.operators.joins import join_small
from larder.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
SIMILARITY = 0.8
TREES = 14  # a link at 0.8 is missed by all of them about once in a million
POSITIONS = 64  # minwise tokens of a document
NODE = 2000  # documents in a node that is compared exhaustively, at most
TEXTS = 500  # texts or sets that a Python worker receives at a time
DEPTH = 10  # branchings before a large node is cut into slices instead

_RANDOM = np.random.default_rng(20)
FACTORS = _RANDOM.integers(1, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word: runs without ASCII white space, A-Z in lower
    case."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    inside = ~WHITE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    place[~inside] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, BASE))
    return _mixed(np.add.reduceat((data + np.uint64(1)) * inside * powers[place], starts))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of ``size`` words.  A
    shorter text is one shingle, a text without words has none."""
    words = word_hashes(text or "")
    size = min(size, len(words))
    if not size:
        return words
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = _mixed(joined * BASE + words[i : i + len(joined)])
    return np.unique(joined)


def set_key(shingles: np.ndarray) -> bytes | None:
    """A 128-bit name of a set; an empty set has none."""
    if not len(shingles):
        return None
    return np.array([_mixed(shingles).sum(), _mixed(shingles ^ BASE).sum()], np.uint64).tobytes()


def signature(shingles: np.ndarray) -> np.ndarray:
    """The set's minwise tokens, one 32-bit number for each position."""
    least = np.full(POSITIONS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * FACTORS).min(0))
    return (least >> np.uint64(32)).astype(np.uint32)


def sketch(text: str | Column, size: int) -> Column:
    """Struct of a text's set: ``key``, ``n``, ``tokens`` (the signature) and
    ``brief`` (its lowest bytes)."""

    @F.pandas_udf("key binary, n long, tokens binary, brief binary")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = shingle_set(text, size)
                tokens = signature(found)
                rows.append((set_key(found), len(found), tokens.tobytes(), tokens.astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["key", "n", "tokens", "brief"])

    return sketched(text)


def full_set(text: str | Column, size: int) -> Column:
    """Struct of a text's ``key`` and its whole ``shingles`` as 64-bit integers."""

    @F.pandas_udf("key binary, shingles binary")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, size) for text in batch]
            yield pd.DataFrame({"key": map(set_key, found), "shingles": [s.tobytes() for s in found]})

    return sets(text)


def whole_groups(batches: Iterator[pd.DataFrame], by: str) -> Iterator[pd.DataFrame]:
    """Regroup sorted rows so that no group is cut by the end of a batch."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch], ignore_index=True)
        if len(batch):
            last = int((batch[by].to_numpy() != batch[by].iloc[-1]).sum())
            rest = batch.iloc[last:]
            if last:
                yield batch.iloc[:last]
    if rest is not None:
        yield rest


def connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows is connected with."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def _alike(needed: int):
    """Within each tree node, the groups of classes whose signatures agree in at
    least ``needed`` positions with another's.  A group is named by its members,
    so the same group from several trees has one name."""

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "node"):
            node, set_id = rows["node"].to_numpy(), rows["set_id"].to_numpy()
            brief = np.frombuffer(b"".join(rows["brief"]), np.uint8).reshape(len(rows), POSITIONS)
            group, apart, at = np.arange(len(rows)), 1, np.arange(len(rows))
            while len(at := at[at + apart < len(rows)]) and len(at := at[node[at] == node[at + apart]]):
                # Rows of one group needn't be compared again.
                open_at = at[group[at] != group[at + apart]]
                same = open_at[(brief[open_at] == brief[open_at + apart]).sum(1) >= needed]
                if len(same):
                    every = np.arange(len(rows))
                    group = connected(len(rows), np.concatenate([every, same]), np.concatenate([group, same + apart]))
                apart += 1
            shared = np.bincount(group, minlength=len(rows))[group] > 1
            name = np.zeros(len(rows), np.uint64)
            np.add.at(name, group, _mixed(set_id.view(np.uint64)))
            yield pd.DataFrame({"part": name[group][shared].view(np.int64), "set_id": set_id[shared], "head": set_id[group][shared]})

    return alike


def similar_sets(sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose Jaccard similarity is at least ``similarity``."""
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # Only shingles that two sets hold can add to an intersection.
    column, row = (np.cumsum(count > 1) - 1)[column[count[column] > 1]], row[count[column] > 1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        begin, end = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[begin:end], column[begin:end] - start] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common.astype(np.int64)
    return np.nonzero(np.triu(common.astype(np.int64) * 10000 >= round(similarity * 10000) * union, 1))


def _confirm(similarity: float):
    """Links between members of a group: each with the first that it is
    connected with by pairs of similar full sets."""

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "part"):
            part = rows["part"].to_numpy()
            cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
            set_id, links = rows["set_id"].to_numpy(), []
            for begin, end in zip(cuts, cuts[1:]):
                sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].iloc[begin:end]]
                first = connected(end - begin, *similar_sets(sets, similarity))
                linked = np.flatnonzero(first != np.arange(end - begin))
                links.append(np.stack([set_id[begin + linked], set_id[begin + first[linked]]]))
            a, b = np.hstack(links)
            yield pd.DataFrame({"a": a, "b": b})

    return confirm


def compared_nodes(classes: DataFrame, trees: int, similarity: float) -> tuple[DataFrame, DataFrame | None]:
    """``node, set_id``: the members of every node that is compared exhaustively; and
    ``node, size, set_id``: those of the large nodes that were cut into slices, if any.

    ``trees`` trees begin with every set.  Sets that get into a node with more than
    ``NODE`` members also begin the remaining trees, whose roots use minwise tokens of
    their own, since each branching may part a link."""
    token = lambda at: F.substring("tokens", at * 4 + 1, 4)
    root = lambda t: F.xxhash64(F.lit(t), token(F.lit(2 * t)), token(F.lit(2 * t + 1)))
    begin = lambda numbers: F.array(*[F.struct(root(t).alias("node"), F.lit(None).cast("long").alias("parent")) for t in numbers])
    reached, compared, cut = classes.select("set_id", F.inline(begin(range(trees)))), [], []
    for depth in range(DEPTH + 1):
        sizes = reached.groupBy("node").agg(F.count(F.lit(1)).alias("size"))
        large = stored(sizes.where(F.col("size") > NODE), "large-nodes")
        none = large.isEmpty()
        small = reached if none else outside(reached, large)
        small = small.groupBy("node").agg(F.collect_list("set_id").alias("sets"))
        compared.append(small.where("size(sets) > 1").select("node", F.explode("sets").alias("set_id")))
        if none:
            break
        marked = join_small(reached, large, "node")
        # Most members of a node that hardly shrinks are alike.
        whole = F.lit(depth == DEPTH) | F.coalesce(F.col("size") > similarity * F.col("parent"), F.lit(False))
        cut.append(stored(marked.where(whole).select("node", "size", "set_id"), "cut-nodes"))
        compared.append(slices(cut[-1]))
        parted = marked.where(~whole).groupBy("set_id").agg(F.collect_list(F.struct("node", "size")).alias("nodes"))

        def child(node: Column, i: int) -> Column:
            # The node, not the set, chooses the positions.
            first, second = (F.pmod(F.xxhash64(node["node"], F.lit(2 * i + j)), F.lit(POSITIONS)).cast("int") for j in range(2))
            return F.struct(F.xxhash64(node["node"], F.lit(i), token(first), token(second)).alias("node"), node["size"].alias("parent"))

        children = F.flatten(F.transform("nodes", lambda node: F.array(child(node, 0), child(node, 1))))
        if depth == 0:
            children = F.concat(children, begin(range(trees, POSITIONS // 2)))
        reached = stored(parted.join(classes, "set_id").select("set_id", F.inline(children)), "nodes")
    return reduce(DataFrame.unionByName, compared), reduce(DataFrame.unionByName, cut) if cut else None


def outside(reached: DataFrame, large: DataFrame) -> DataFrame:
    """The rows whose ``node`` isn't one of the large ones.

    Most rows are told by a bit table of a fixed size; only those that it can't clear
    are joined, whatever the number of large nodes."""
    bits = bit_table(large, "node")

    @F.pandas_udf("boolean")
    def suspect(nodes: pd.Series) -> pd.Series:
        return pd.Series(found_in(bits, nodes.to_numpy(np.int64).view(np.uint64)))

    told = reached.select("*", suspect("node").alias("suspect"))
    unsure = join_small(told.where("suspect"), large.select("node"), "node", "left_anti")
    return told.where("NOT suspect").unionByName(unsure).drop("suspect")


def slices(nodes: DataFrame) -> DataFrame:
    """Large nodes (``node, size, set_id``) cut into slices of half of ``NODE`` members.
    As many members, chosen by hash, are in every slice of their node and connect them,
    so the rows at most double."""
    half = NODE // 2
    count = F.ceil(F.col("size") / half).cast("int")
    everywhere = F.pmod(F.xxhash64("set_id", "node"), F.col("size")) < half
    own = F.array(F.pmod(F.xxhash64("node", "set_id"), count).cast("int"))
    return nodes.select(
        "node", "set_id", F.explode(F.when(everywhere, F.sequence(F.lit(0), count - 1)).otherwise(own)).alias("slice")
    ).select(F.xxhash64("node", "slice").alias("node"), "set_id")


def left_apart(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``node, set_id``: nodes of at most about ``NODE`` members in which those of large
    nodes (``node, size, set_id``) meet that the groups (``node, first``) don't connect.

    In each large node, the members outside its largest group meet all members: a slice
    of the ones and a slice of the others at a time."""
    half = NODE // 2
    known = groups.select(F.col("node").alias("set_id"), "first")
    members = stored(nodes.join(known, "set_id", "left").select("node", "size", "set_id", F.coalesce("first", "set_id").alias("group")), "cut-groups")
    counts = members.groupBy("node", "group").agg(F.count(F.lit(1)).alias("count"))
    main = counts.groupBy("node").agg(F.max(F.struct("count", "group")).alias("main"), F.sum("count").alias("all"))
    main = main.select("node", "main.group", (F.col("all") - F.col("main.count")).alias("rest")).where("rest > 0")
    dealt = join_small(members, stored(main.withColumnRenamed("group", "main"), "main-groups"), "node")
    part = lambda seed, count: F.pmod(F.xxhash64(F.lit(seed), "node", "set_id"), count).cast("int")
    parts = lambda count: F.sequence(F.lit(0), count - 1)
    few, many = (F.ceil(F.col(c) / half).cast("int") for c in ("rest", "size"))
    pair = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    visited = F.transform(parts(few), lambda i: pair(i, part(1, many)))
    visiting = F.transform(parts(many), lambda j: pair(part(0, few), j))
    places = F.when(F.col("group") == F.col("main"), visited).otherwise(F.array_union(visited, visiting))
    return dealt.select("node", "set_id", F.inline(places)).select(F.xxhash64("node", "i", "j").alias("node"), "set_id")


def connect(links: DataFrame) -> DataFrame:
    """``node, first``: the smallest node that each node of the links ``a, b``
    is connected with.

    Links are rewired until every node hangs on its group's smallest: in turn,
    each node's larger neighbours and its smaller ones are linked with the
    smallest node in sight.  Minima are taken before the shuffle, so a group
    may hold any share of all nodes."""
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lows")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(larger.where("a <> b").distinct(), "links")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("low")), "lows")
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("low", "b")).where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("first")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("first")).distinct()
    )


def candidate_groups(parts: DataFrame) -> DataFrame:
    """``part, set_id``: groups in which all candidates meet.

    Trees find much the same groups.  Groups that share sets become one, so that
    a set is sent to one place instead of one for each tree, unless more than
    ``NODE`` sets would come together: those stay in the groups of their trees."""
    joined = stored(connect(parts.select(F.col("set_id").alias("a"), F.col("head").alias("b"))), "joined-parts")
    large = joined.groupBy("first").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > NODE)
    sized = stored(join_small(joined, stored(large, "large-groups"), "first", "left").select(F.col("node").alias("set_id"), "first", "size"), "group-sizes")
    apart = parts.join(sized.where("size IS NOT NULL").select("set_id"), "set_id").select("part", "set_id")
    return sized.where("size IS NULL").select(F.col("first").alias("part"), "set_id").unionByName(apart)


def locator(doc_id: str, text: str) -> Column:
    """``at``: a number by which a document's text is found again."""
    return F.xxhash64(doc_id, text).alias("at")


def confirmed_links(texts: DataFrame, classes: DataFrame, nodes: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """``a, b``: links that connect the similar sets of each node (``node, set_id``).  The
    sets are worked out from ``texts`` (``at, text``)."""
    needed = math.floor(POSITIONS * similarity - 4.5 * math.sqrt(POSITIONS * similarity * (1 - similarity)))
    nodes = nodes.groupBy("set_id").agg(F.collect_list("node").alias("nodes"))
    nodes = nodes.join(classes.select("set_id", "brief"), "set_id").select(F.explode("nodes").alias("node"), "set_id", "brief")
    alike = nodes.repartition("node").sortWithinPartitions("node").mapInPandas(_alike(needed), "part long, set_id long, head long")
    groups = candidate_groups(stored(alike.distinct(), "parts"))
    # Each set is worked out once, where its text lies, with the groups that it goes to.
    wanted = stored(classes.join(groups.groupBy("set_id").agg(F.collect_list("part").alias("parts")), "set_id").select("at", "parts"), "candidates")
    # Repeated rows are found by one number, so one of them is enough.
    texts = join_small(texts, wanted, "at").dropDuplicates(["at"])
    sets = texts.select("parts", full_set("text", shingle).alias("s")).select(
        F.explode("parts").alias("part"), F.xxhash64("s.key").alias("set_id"), "s.shingles"
    )
    links = sets.repartition("part").sortWithinPartitions("part", "set_id").mapInPandas(_confirm(similarity), "a long, b long")
    return stored(links, "confirmed", TEXTS)


def duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similarity: float = SIMILARITY, trees: int = TREES
) -> tuple[DataFrame, DataFrame]:
    """The documents' sketches (``id, key, n``) and the groups: for the key of
    each set that several documents share or that is linked with another,
    ``component_id`` (the group's smallest id) and ``first`` (whether the set is
    that document's)."""
    sketched = docs.select(F.col(doc_id).alias("id"), locator(doc_id, text), sketch(text, shingle).alias("s"))
    sketches = stored(sketched.select("id", "at", "s.*"), "sketches", TEXTS)
    classes = stored(
        sketches.where("key IS NOT NULL").groupBy("key").agg(
            F.min("id").alias("id"), F.min("at").alias("at"), F.count(F.lit(1)).alias("copies"), F.first("tokens").alias("tokens"), F.first("brief").alias("brief")
        ).withColumn("set_id", F.xxhash64("key")),
        "classes",
    )
    texts = docs.select(locator(doc_id, text), F.col(text).alias("text"))
    nodes, cut = compared_nodes(classes.select("set_id", "tokens"), trees, similarity)
    links = confirmed_links(texts, classes, nodes, shingle, similarity)
    if cut is not None and not cut.isEmpty():
        apart = stored(left_apart(cut, connect(links)), "left-apart")
        if not apart.isEmpty():
            links = links.unionByName(confirmed_links(texts, classes, apart, shingle, similarity))
    linked = classes.select("key", "id", "copies", F.col("set_id").alias("node")).join(connect(links), "node", "left")
    together = stored(linked.where("first IS NOT NULL OR copies > 1").select("key", "id", F.coalesce("first", "node").alias("group")), "grouped")
    heads = together.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("head"))
    groups = together.join(heads, "group").select(
        "key", F.col("head.id").alias("component_id"), (F.col("key") == F.col("head.key")).alias("first")
    )
    return sketches.select("id", "key", "n"), stored(groups, "duplicate-groups")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that the document is linked with over
    any number of links, and ``kept`` tells whether that is its own.  Null and
    empty texts and texts of white space have no shingles and no links.  Rows
    with a null id can be linked, but give no group its id; ids are integers.
    Options are those of :func:`duplicate_groups`.
    """
    sketches, groups = duplicate_groups(docs, doc_id, text, **options)
    own = F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("component_id"))
    labelled = join_small(sketches, groups, "key", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), own.alias("component_id")
    )
    return labelled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one row of each group: that with the smallest
    id.  Rows without words are all kept."""
    shingle = options.get("shingle", SHINGLE)
    _, groups = duplicate_groups(docs, doc_id, text, **options)
    keyed = docs.select(F.struct("*").alias("row"), full_key(text, shingle).alias("key"))
    marked = join_small(keyed, groups, "key", "left")
    single = marked.where("first IS NULL").select("row.*")
    heads = marked.where("first").groupBy("key").agg(F.min_by("row", F.struct(F.col(f"row.{doc_id}").isNull(), F.col(f"row.{doc_id}"))).alias("row"))
    return single.unionByName(heads.select("row.*"))


def full_key(text: str | Column, size: int) -> Column:
    """The name of a text's shingle set."""

    @F.pandas_udf("binary")
    def keys(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: set_key(shingle_set(text, size)))

    return keys(text)


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=2)
