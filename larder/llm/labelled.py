"""Training samples of labelled documents, bounded in rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept from training, to test on: one in five by a
    checksum of its id.  A null id is never held out."""
    value = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(value.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text, label`` of at most ``rows`` labelled documents outside the
    held-out fold, chosen by a hash of the id.  Rows without text or label are
    left out; a repeated label counts once."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
