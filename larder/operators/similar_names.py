"""Rows that name the same thing with small differences in spelling.

Names are compared within a scope, such as a brand, and are alike if their edit distance
is at most a tenth of the longer one's length.  Of two such names, the shorter can be cut
into one piece more than there may be edits, and at least one piece is found unchanged in
the longer name, near the same place.  So names meet by a join on pieces, and only names
that share one are compared.  Long names would have too many pieces; they meet by minwise
runs of characters, which alike names share with near certainty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.workspace import new_folder

PART = 10  # one edit is allowed for so many characters
LONG = 60  # characters from which minwise runs are used
RUN, RUNS = 6, 24  # length and number of these runs


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _piece(name: Column, edits: Column, length: Column, i: Column, shift: Column | int) -> Column:
    """Hash of the ``i``-th of ``edits + 1`` pieces that a name of ``length`` characters
    is cut into, read from ``name`` at a shifted place."""
    start = F.floor(i * length / (edits + 1)).cast("int")
    size = F.floor((i + 1) * length / (edits + 1)).cast("int") - start
    inside = (start + shift >= 0) & (start + shift + size <= F.length(name))
    return F.when(inside, F.xxhash64(edits, length, i, F.substring(name, start + shift + 1, size)))


def own_pieces(name: Column) -> Column:
    """Pieces of a name, for each number of edits that it may be away from a longer one."""
    length = F.length(name)
    edits = F.sequence(F.greatest(F.floor(length / PART), F.lit(1)).cast("int"), F.greatest(F.floor(length / (PART - 1)), F.lit(1)).cast("int"))
    return F.flatten(F.transform(edits, lambda e: F.transform(F.sequence(F.lit(0), e), lambda i: _piece(name, e, length, i, 0))))


def met_pieces(name: Column) -> Column:
    """The pieces by which a name meets shorter ones and those of its length."""
    length, edits = F.length(name), F.floor(F.length(name) / PART).cast("int")

    def shifted(shorter: Column, i: Column) -> Column:
        # Edits before a piece move it, those behind it make up for the rest.
        more = length - shorter
        shifts = F.sequence(-F.floor((edits - more) / 2).cast("int"), F.floor((edits + more) / 2).cast("int"))
        return F.transform(shifts, lambda s: _piece(name, edits, shorter, i, s))

    each = lambda shorter: F.flatten(F.transform(F.sequence(F.lit(0), edits), lambda i: shifted(shorter, i)))
    return F.when(edits > 0, F.flatten(F.transform(F.sequence(length - edits, length), each)))


def minwise_runs(name: Column) -> Column:
    """For each of some hash functions, the least hash of the name's runs of characters."""
    runs = F.transform(F.sequence(F.lit(1), F.length(name) - RUN + 1), lambda i: F.substring(name, i, F.lit(RUN)))
    least = lambda h: F.xxhash64(h, F.array_min(F.transform(runs, lambda run: F.xxhash64(h, run))))
    return F.transform(F.sequence(F.lit(1), F.lit(RUNS)), least)


def alike(a: Column, b: Column) -> Column:
    # With a limit, the work on long names that differ stays small.
    limit = F.floor(F.greatest(F.length(a), F.length(b)) / PART).cast("int")
    return F.call_function("levenshtein", a, b, limit) >= 0


def name_links(names: DataFrame) -> DataFrame:
    """``a, b``: pairs of ``node`` whose names in one ``scope`` are alike.

    ``names`` has unique ``node`` and unique ``scope, name``."""
    length = F.length("name")
    # A name just below LONG can be like one above it, so it takes part in both ways.
    short, long = names.where((length >= PART - 1) & (length < LONG)), names.where(length >= LONG * (PART - 1) // PART)

    def pieces(rows: DataFrame, keys: Column, side: str) -> DataFrame:
        found = rows.select(F.col("node").alias(side), "scope", F.col("name").alias(f"{side}_name"), F.explode(F.array_distinct(keys)).alias("piece"))
        return found.where("piece IS NOT NULL")

    def meet(a: DataFrame, b: DataFrame) -> DataFrame:
        # Names have many pieces each, so a side is far larger than the table that its size
        # is estimated from; it must not be sent whole to every worker.
        return a.join(b.hint("merge"), ["scope", "piece"]).where("a <> b").where(alike(F.col("a_name"), F.col("b_name"))).select("a", "b")

    name = F.col("name")
    runs = pieces(long, minwise_runs(name), "a")
    near = meet(pieces(short, own_pieces(name), "a"), pieces(short, met_pieces(name), "b"))
    return near.unionByName(meet(runs, runs.withColumnsRenamed({"a": "b", "a_name": "b_name"}))).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, first``: the smallest node that each node of the links ``a, b`` is joined
    with over any number of links.

    Every node takes the smallest name among its neighbours, then the name that this one
    has taken, until nothing changes."""
    edges = saved(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "name-links")
    named = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("first")), "name-groups")
    while True:
        near = edges.join(named.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("first").alias("near"))
        least = named.join(near, "node").select("node", F.col("first").alias("before"), F.least("first", "near").alias("via"))
        further = named.select(F.col("node").alias("via"), F.col("first").alias("next"))
        now = saved(least.join(further, "via").select("node", "before", F.least("via", "next").alias("first")), "name-groups")
        named = now.select("node", "first")
        if now.where("first <> before").isEmpty():
            return named


def same_names(rows: DataFrame, key: str, name: Column, scope: Column) -> DataFrame:
    """``rows`` that share a group with others, with ``group_<key>`` (the group's
    smallest key) and ``group_size``.

    Keys are unique strings.  Equal names of a scope always share a group; null and empty
    names and scopes have none."""
    rows = saved(rows.withColumns({"_name": name, "_scope": scope}).where("_name <> '' AND _scope <> ''"), "named-rows")
    names = rows.groupBy("_scope", "_name").agg(F.min(key).alias("node"), F.count(F.lit(1)).alias("rows"))
    names = saved(names.withColumnsRenamed({"_scope": "scope", "_name": "name"}), "names")
    groups = names.join(linked_groups(name_links(names)), "node", "left").withColumn("first", F.coalesce("first", "node"))
    sizes = groups.groupBy("first").agg(F.sum("rows").alias("group_size")).where("group_size > 1")
    found = groups.join(sizes, "first").select(F.col("scope").alias("_scope"), F.col("name").alias("_name"), F.col("first").alias(f"group_{key}"), "group_size")
    return rows.join(found, ["_scope", "_name"]).drop("_scope", "_name")
