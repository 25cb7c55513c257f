"""Training corpus from raw documents, stage by stage.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns documents.  :func:`run` writes every stage's
result to the shared checkpoint folder and reads it again for the next one, so
a stage is never worked out twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.leaks import drop_leaks
from larder.llm.lines import drop_boilerplate
from larder.llm.mixing import mix_sources, mixed_rows
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.quality import KEEP_AT, quality_score, train_quality
from larder.llm.tables import stored
from larder.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, trained on the labels, finds good."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score("text", model) >= KEEP_AT)


# A source holds many sites, so a line that one of them repeats is on few of its
# documents.  Short lines recur by chance, long ones don't: the ratio is halved
# for each 8 bytes, to 50 documents in a million at 80 bytes and none at 200.
HALVED_BY = 8
# Passages that fewer documents share are left to the search for near duplicates.
LEAST_DOCUMENTS = 5


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats.  One document
    keeps each line, so no text disappears from the corpus.  Null and empty texts
    stay as they are, and repeated rows keep the same lines."""
    cleaned = drop_boilerplate(docs, least_pages=LEAST_DOCUMENTS, halved_by=HALVED_BY, keep_first=True)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of each pass over the mix, with ``epoch`` and ``words``."""
    return mixed_rows(mix_sources(docs))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
