"""Jaccard join of documents' word n-grams over a token-group matrix.

Similar documents are put into groups, and for each group the n-grams that its members
hold are stored: a matrix of n-grams and groups.  A document's overlap with a row of it
bounds its similarity with every member, so only groups with enough overlap are opened
and compared.

All sets sort their n-grams in one order, frequent ones last.  Of two sets that are
similar enough, a small leading part already has some n-grams in common, so the matrix
holds and counts leading parts only.  The join is exact: no link is missed, except for
n-grams with equal 64-bit hashes.

Documents with equal sets are one class from the start.  An opened group gives no pairs,
but links that connect what is similar.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.bits import U, bit_table, found_in
from larder.llm.near_duplicates import connect, connected, locator, set_key, shingle_set
from larder.llm.tables import stored
from larder.operators.joins import join_small
from larder.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 3
SIMILARITY = 0.9
OVERLAP = 8  # n-grams that the leading parts of similar sets have in common
GROUP = 1_000_000  # n-grams of a group's members, at most
MEMBER = 200  # n-grams that a member counts for besides its own
CELLS = 4_000_000  # n-grams or pairs that are compared at a time
# Factors of the hash functions whose least n-grams, two at a time, name groups.
HOMES = np.random.default_rng(11).integers(1, 2**63, 12, dtype=np.uint64) * U(2) + U(1)
# Which n-grams are frequent is estimated: those that a few sets of a sample share.
SAMPLE, FREQUENT = 0.05, 2


def least_size(similarity: float) -> int:
    """The size from which a set can be similar to one that isn't equal."""
    return math.ceil(round(similarity / (1 - similarity), 6))


def common_part(similarity: float) -> int:
    return min(OVERLAP, math.ceil(round(similarity * least_size(similarity), 6)))


def leading_part(shingles: np.ndarray, frequent: np.ndarray, similarity: float) -> np.ndarray:
    """The n-grams of which ``common_part`` are shared with every similar set."""
    if len(shingles) < least_size(similarity):
        return shingles[:0]
    length = len(shingles) - math.ceil(round(similarity * len(shingles), 6)) + common_part(similarity)
    late = found_in(frequent, shingles).astype(U) << U(63)
    place = (shingles * HOMES[0] >> U(1)) | late
    return shingles[np.argpartition(place, length - 1)[:length]] if length < len(shingles) else shingles


def document_sets(text: str | Column, size: int, frequent: np.ndarray, similarity: float) -> Column:
    """Struct of a text's set: ``key``, ``n``, ``lead`` (its leading part) and
    ``homes`` (pairs of minwise n-grams: similar sets share most, others none)."""

    @F.pandas_udf("key binary, n long, lead array<long>, homes array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = shingle_set(text, size)
                lead = leading_part(found, frequent, similarity)
                least = np.array([(found * h).min() for h in HOMES] if len(lead) else [], U)
                homes = least[::2] * HOMES[0] + least[1::2]
                rows.append((set_key(found), len(found), lead.view(np.int64), homes.view(np.int64)))
            yield pd.DataFrame(rows, columns=["key", "n", "lead", "homes"])

    return sets(text)


def frequent_shingles(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """A bit table of the n-grams that several texts of a sample hold."""

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingle_set(text, size).view(np.int64))

    sample = docs.sample(SAMPLE, seed=3).select(F.explode(shingles(F.col(text))).alias("shingle"))
    return bit_table(sample.groupBy("shingle").count().where(F.col("count") >= FREQUENT), "shingle")


def grouped(classes: DataFrame) -> DataFrame:
    """``set_id, group, lead``: each set in the group of the most popular of its
    homes, so that copies of one text meet in few groups.  Groups with
    more than ``GROUP`` n-grams are cut into slices."""
    homes = classes.select("set_id", "n", F.explode("homes").alias("home"))
    popular = stored(homes.groupBy("home").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1"), "popular-homes")
    best = homes.join(popular, "home").groupBy("set_id", "n").agg(F.max(F.struct("sets", "home")).getField("home").alias("home"))
    best = stored(best, "homes")
    slices = best.groupBy("home").agg(F.ceil(F.sum(F.col("n") + MEMBER) / GROUP).alias("slices"))
    cut = best.join(slices, "home").select("set_id", F.xxhash64("home", F.pmod(F.xxhash64("set_id"), "slices")).alias("group"))
    alone = F.coalesce("group", F.xxhash64(F.lit("alone"), F.col("set_id"))).alias("group")
    return classes.where(F.size("lead") > 0).join(cut, "set_id", "left").select("set_id", alone, "lead")


def open_groups(groups: DataFrame, common: int) -> DataFrame:
    """``set_id, group, visit``: the sets that each opened group compares: its members
    and visitors from other groups.

    The matrix says which groups hold an n-gram, and how many of their members.  A set
    visits the groups with ``common`` n-grams of its leading part; of two groups that
    would visit each other, one does.  Sets without any such group are left out."""
    leads = groups.select("set_id", "group", F.explode("lead").alias("shingle"))
    shared = leads.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("shingle")
    leads = stored(leads.join(shared, "shingle"), "shared-shingles")
    matrix = leads.groupBy("shingle", F.col("group").alias("open")).agg(F.count(F.lit(1)).alias("members"))
    meetings = leads.join(matrix, "shingle").where("open <> group OR members > 1")
    enough = meetings.groupBy("set_id", "group", "open").count().where(F.col("count") >= common)
    enough = stored(enough.select("set_id", "group", "open"), "open-groups")
    members = enough.select("set_id", "group").distinct().withColumn("visit", F.lit(False))
    visitors = enough.where("open > group").select("set_id", F.col("open").alias("group"), F.lit(True).alias("visit"))
    return members.unionByName(visitors)


class Group:
    """The members of an opened group, by n-gram."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], similarity: float):
        self.ids, self.sizes, self.limit = np.array(ids), np.array([len(s) for s in sets]), round(similarity * 10_000)
        shingles, member = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.member = shingles[order], member[order]
        self.head = np.arange(len(sets))  # the first member that each is connected with

    def compare(self, ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links that connect each of some sets with all members similar to it."""
        begin = np.searchsorted(self.shingles, np.concatenate(sets), "left")
        held = np.searchsorted(self.shingles, np.concatenate(sets), "right") - begin
        ends = np.cumsum([len(s) for s in sets])
        # No member shares more with a set than the whole group does.
        overlap = np.add.reduceat(held > 0, np.concatenate([[0], ends[:-1]]))
        costs, chunk, cost = np.add.reduceat(held, np.concatenate([[0], ends[:-1]])), [], 0
        for i, size in enumerate(map(len, sets)):
            if overlap[i] * 10_000 >= self.limit * size:
                chunk.append(i)
                cost += max(int(costs[i]), len(self.ids))
            if chunk and (cost >= CELLS or i == len(sets) - 1):
                yield self._linked(np.array(ids)[chunk], [slice(ends[j] - len(sets[j]), ends[j]) for j in chunk], begin, held)
                chunk, cost = [], 0

    def _linked(self, ids, parts, begin, held) -> tuple[np.ndarray, np.ndarray]:
        begin, size = np.concatenate([begin[p] for p in parts]), np.array([p.stop - p.start for p in parts])
        held, row = np.concatenate([held[p] for p in parts]), np.repeat(np.arange(len(parts)), size)
        at = np.arange(held.sum()) + np.repeat(begin - np.cumsum(held) + held, held)
        width = len(self.ids)
        common = np.bincount(np.repeat(row, held) * width + self.member[at], minlength=len(parts) * width).reshape(-1, width)
        alike = common * 10_000 >= self.limit * (size[:, None] + self.sizes - common)
        row, member = np.nonzero(alike & (ids[:, None] != self.ids))
        links = np.unique(row * width + self.head[member])
        row, head = links // width, links % width
        # What one set is similar to is connected from now on.
        first = head[np.searchsorted(row, row)]
        self.head = connected(width, np.concatenate([np.arange(width), first]), np.concatenate([self.head, head]))
        return ids[row], self.ids[head]


def _compare(similarity: float):
    """For rows sorted by group, members first: the links found in each group."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, ids, sets, group = None, [], [], None

        def opened() -> Iterator[pd.DataFrame]:
            for a, b in group.compare(ids, sets):
                yield pd.DataFrame({"a": a, "b": b})

        for batch in batches:
            groups, visits = batch["group"].to_numpy(), batch["visit"].to_numpy()
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (visits[1:] != visits[:-1])) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
                if begin == end:
                    continue
                if groups[begin] != at:
                    if group is None and len(ids) > 1:
                        group = Group(ids, sets, similarity)
                        yield from opened()
                    at, ids, sets, group = groups[begin], [], [], None
                part = batch.iloc[begin:end].drop_duplicates("set_id")
                part = part[part["set_id"] != (ids[-1] if ids else None)]
                new_ids, new_sets = part["set_id"].tolist(), [np.frombuffer(s, U) for s in part["shingles"]]
                if not visits[begin]:
                    ids, sets = ids + new_ids, sets + new_sets
                    continue
                if group is None:
                    if not ids:
                        continue
                    group = Group(ids, sets, similarity)
                    yield from opened()
                ids, sets = new_ids, new_sets
                if ids:
                    yield from opened()
        if group is None and len(ids) > 1:
            group = Group(ids, sets, similarity)
            yield from opened()

    return compare


def whole_sets(size: int):
    """Texts' sets as bytes, in place of the texts.  Of repeated rows, a task hands
    on one."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = batch[~batch["set_id"].duplicated() & ~batch["set_id"].isin(seen)]
            seen.update(rows["set_id"])
            shingles = [shingle_set(text, size).tobytes() for text in rows["text"]]
            yield pd.DataFrame({"set_id": rows["set_id"].array, "shingles": shingles, "places": rows["places"].array})

    return sets


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similarity: float = SIMILARITY
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the smallest id that
    the document is linked with over any number of links, itself included.

    Two documents are linked if their sets of ``shingle`` words' runs have a Jaccard
    similarity of at least ``similarity``, which lies below 1.  A shorter text is one
    run; null and empty texts and texts of white space have none and no links.  Rows
    with a null id can be linked, but give no group its id.  Repeated rows are
    documents of their own.  Other columns are ignored.
    """
    frequent = frequent_shingles(docs, text, shingle)
    made = docs.select(F.col(doc_id).alias("id"), locator(doc_id, text), document_sets(F.col(text), shingle, frequent, similarity).alias("s"))
    sets = stored(made.select("id", "at", "s.*"), "document-sets")
    classes = stored(
        sets.where("key IS NOT NULL").groupBy("key").agg(
            F.min("id").alias("id"), F.min("at").alias("at"), F.count(F.lit(1)).alias("copies"),
            F.first("n").alias("n"), F.first("lead").alias("lead"), F.first("homes").alias("homes"),
        ).withColumn("set_id", F.xxhash64("key")),
        "set-classes",
    )
    groups = grouped(classes.select("set_id", "n", "lead", "homes"))
    places = stored(open_groups(groups, common_part(similarity)), "comparisons")
    # A set is worked out again where its text lies, with the groups that it goes to.
    goals = places.groupBy("set_id").agg(F.collect_list(F.struct("group", "visit")).alias("places"))
    wanted = stored(classes.select("set_id", "at").join(goals, "set_id"), "compared-sets")
    texts = join_small(docs.select(locator(doc_id, text), F.col(text).alias("text")), wanted, "at")
    whole = texts.select("set_id", "text", "places").mapInPandas(
        whole_sets(shingle), "set_id long, shingles binary, places array<struct<group: long, visit: boolean>>"
    )
    dealt = whole.select("set_id", "shingles", F.inline("places")).repartition("group").sortWithinPartitions("group", "visit", "set_id")
    links = stored(dealt.mapInPandas(_compare(similarity), "a long, b long"), "similar-sets")
    together = classes.select("key", "id", "copies", F.col("set_id").alias("node")).join(connect(links), "node", "left").where(
        "first IS NOT NULL OR copies > 1"
    )
    together = stored(together.select("key", "id", F.coalesce("first", "node").alias("group")), "connected-sets")
    least = together.groupBy("group").agg(F.min("id").alias("component_id"))
    named = stored(together.join(least, "group").select("key", "component_id"), "components")
    found = join_small(sets.select("id", "key", "n"), named, "key", "left")
    return found.select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def similar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are at least 90% alike."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
