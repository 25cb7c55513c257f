"""Dropping lines that a site repeats on many of its pages.

Lines are compared trimmed, by hash.  Per site, the pages that contain a line
are divided by the site's pages; a line surely above the ratio is boilerplate: on
few pages, chance alone makes a large share, so the lower confidence bound of the
share counts, by one rule for sites of every size.  The ratio can fall with a line's length, since long lines don't recur by chance.  Pages
of a site with equal text count once, so a page stored many times doesn't make
its own lines boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import key_of, stored
from larder.operators.joins import join_small
from larder.sources.tables import read_table

RATIO = 0.05
SURE = 1.96  # standard errors between the share and its lower bound
LISTED = 1000  # boilerplate lines of a site that are looked up in one list

# Elements whose content is no text, and tags that end a line.
HIDDEN = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
BREAKS = r"(?i)</?(address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>"
# Character references, the ampersand last so that no reference is decoded twice.
REFERENCES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def html_lines(html: str) -> Column:
    """Visible text of an HTML page, one block element per line."""
    text = F.regexp_replace(F.regexp_replace(html, r"\s+", " "), HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), r"<[^>]*>", "")
    for reference, character in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit(" \n"))


def sure_share(pages: Column, total: Column) -> Column:
    """Lower confidence bound (Wilson's) of the share of a site's pages."""
    share, z2 = pages / total, SURE**2
    spread = SURE * F.sqrt(share * (1 - share) / total + z2 / (4 * total * total))
    return (share + z2 / (2 * total) - spread) / (1 + z2 / total)


def boilerplate_lines(pages: DataFrame, ratio: float, least_pages: int, halved_by: int | None, keep_first: bool) -> tuple[DataFrame, list[str]]:
    """Lists ``boilerplate`` of line hashes and ``firsts``, which names the page that
    keeps each line, if one does; and the columns that say for which
    pages each list is: all of a ``site_key``, or, if a site has many such lines,
    those with the same text (``page``) too."""
    line = lambda x: F.struct(F.xxhash64(F.trim(x)).alias("line"), F.octet_length(F.trim(x)).alias("bytes"))
    lines = F.array_distinct(F.transform(F.split("text", "\n"), line))
    # One row per distinct page with a null line stands for the page itself.
    whole = F.array(F.struct(F.lit(None).cast("long").alias("line"), F.lit(0).alias("bytes")))
    found = pages.select("site_key", "page", F.inline(F.concat(whole, F.filter(lines, lambda x: x["bytes"] > 0)))).distinct()
    counted = found.groupBy("site_key", "line").agg(F.count(F.lit(1)).alias("pages"), F.first("bytes").alias("bytes"), F.min("page").alias("first"))
    counted = stored(counted.where("pages > 1 OR line IS NULL"), "frequent-lines")
    totals = counted.where("line IS NULL").select("site_key", F.col("pages").alias("total"))
    share = F.lit(ratio) if halved_by is None else ratio * F.pow(F.lit(0.5), F.col("bytes") / halved_by)
    often = join_small(counted.where("line IS NOT NULL"), totals, "site_key").where(
        (sure_share(F.col("pages"), F.col("total")) > share) & (F.col("pages") >= least_pages)
    )
    first = F.when(F.lit(keep_first), F.xxhash64("line", "first")).alias("first")
    often = stored(often.select("site_key", "line", first), "boilerplate-lines")
    many = not often.groupBy("site_key").count().where(F.col("count") > LISTED).isEmpty()
    on = ["site_key", "page"] if many else ["site_key"]
    listed = join_small(found, often, ["site_key", "line"]) if many else often
    return stored(listed.groupBy(*on).agg(F.collect_list("line").alias("boilerplate"), F.collect_list("first").alias("firsts")), "boilerplate"), on


def drop_boilerplate(
    pages: DataFrame,
    site: str | Column = "source",
    text: str | Column = "text",
    ratio: float = RATIO,
    least_pages: int = 2,
    halved_by: int | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """Every row of ``pages`` as a struct ``row``, with ``text`` (what is left),
    ``n_lines`` and ``n_dropped``.

    Dropped are lines on surely more than ``ratio`` of their site's pages and on at
    least ``least_pages`` of them; blank lines stay.  With ``halved_by``, the ratio is
    halved for each so many bytes of the line.  With ``keep_first``, one page keeps
    each line: of the pages that hold it, always that with the smallest hash, so that
    a text of which there are many versions stays whole once.  Null is a site of its own.
    A null text stays null with no lines, an empty one stays empty, a text of
    boilerplate alone becomes empty.  Repeated rows are all returned.
    """
    column = F.col(text) if isinstance(text, str) else text
    keyed = pages.select(F.struct("*").alias("row"), key_of(site).alias("site_key"), column.alias("text"), F.xxhash64(column).alias("page"))
    dropped, on = boilerplate_lines(keyed.where("text IS NOT NULL"), ratio, least_pages, halved_by, keep_first)
    blank = F.xxhash64(F.lit(""))
    lines = F.split("text", "\n")
    kept = F.filter(
        lines,
        lambda line: (F.xxhash64(F.trim(line)) == blank)
        | ~F.array_contains("boilerplate", F.xxhash64(F.trim(line)))
        | F.array_contains("firsts", F.xxhash64(F.xxhash64(F.trim(line)), "page")),
    )
    kept = F.when(F.col("boilerplate").isNull(), lines).otherwise(kept)
    return join_small(keyed, dropped, on, "left").select(
        "row",
        F.array_join(kept, "\n").alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).alias("n_dropped"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines its host repeats:
    ``page_id, host, text, n_lines, n_dropped``."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), html_lines("html").alias("text")
    )
    cleaned = drop_boilerplate(stored(pages, "page-texts"), "host")
    return cleaned.select("row.page_id", "row.host", "text", "n_lines", "n_dropped")
