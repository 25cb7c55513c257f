"""The incremental jobs: word counts, cleaning and scoring of product edits,
cleaning of landing export files, and the product table upsert.

Each job has a ``start_*`` function taking a streaming DataFrame and explicit
output and checkpoint folders, a ``read_*`` function giving the result table
as a batch DataFrame, and a ``(spark, tables_dir)`` function that runs the
job over a table as its source until everything available is processed.
Result tables are micro-batch logs (see ``larder.streaming.sinks``); the
``compact_*`` functions snapshot them between runs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.functions.numbers import parse_number
from larder.operators import cleaning
from larder.operators.clustering import centre_offsets, squared_length
from larder.operators.snapshot import (
    latest_export_rows,
    newest_versions,
    versions_from_snapshot,
    versions_from_updates,
)
from larder.operators.words import tokenize
from larder.plans.clustering import PRODUCTS, load_model, run_clustering
from larder.plans.duckdb_sql import duck_is_clean, duck_parsed_columns, duck_status
from larder.plans.exports import NUTRITION_CLEAN_FILES_SQL, clean_export_lines
from larder.plans.products import PRODUCT_LATEST_SNAPSHOT_SQL
from larder.plans.words import WORD_COUNT_SQL
from larder.presets import NUTRITION
from larder.sources.tables import read_table
from larder.streaming.sinks import (
    compact,
    read_log,
    run_to_end,
    table_stream,
    write_log_batch,
    write_snapshot,
)
from larder.workspace import new_folder


def _start(df: DataFrame, write, checkpoint: str, output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Start ``df`` with ``write`` as its micro-batch sink.

    ``available_now=True`` processes everything that has arrived and stops
    (scheduled runs); ``False`` keeps running, starting a batch as soon as
    the previous one ends and new input exists.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------------------
# Word count
# ---------------------------------------------------------------------------

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def start_word_count(lines: DataFrame, output: str, checkpoint: str, text: str = "value", available_now: bool = True) -> StreamingQuery:
    """Running word counts: the state store keeps one count per word, and each
    batch writes the words whose counts changed (update mode)."""
    counts = tokenize(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, lambda df, i: write_log_batch(df, output, i), checkpoint, "update", available_now)


def _latest_counts(rows: DataFrame) -> DataFrame:
    """Counts only grow, so a word's latest count is its largest."""
    return rows.groupBy("word").agg(F.max("count").alias("count"))


def read_word_count(spark: SparkSession, output: str) -> DataFrame:
    """Current counts of the running word count."""
    return read_log(spark, output, WORD_COUNT_SCHEMA, _latest_counts)


def compact_word_count(spark: SparkSession, output: str, checkpoint: str) -> int | None:
    """Snapshot the current counts so reads start from them."""
    return compact(spark, output, WORD_COUNT_SCHEMA, _latest_counts, checkpoint)


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``text_lines`` through the running word count; the result table."""
    out = new_folder(spark, "word-count-stream")
    run_to_end(start_word_count(table_stream(spark, tables_dir, "text_lines"), f"{out}/counts", f"{out}/checkpoint"))
    return read_word_count(spark, f"{out}/counts")


# ---------------------------------------------------------------------------
# Product edits: dedupe, clean, quarantine, score
# ---------------------------------------------------------------------------

# The payload of an edit message.  Messages sharing an update id are one edit;
# the one that arrived first counts (ties broken by the payload compared as
# text, NULL lowest), so the result does not depend on arrival batching even
# when a feed repeats an id with a different payload.
EDIT_COLUMNS = ["code", "modified_at", *NUTRITION.columns]
UPDATE_COLUMNS = ["update_id", *EDIT_COLUMNS]


def earliest_messages(updates: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per update id: its earliest-arrived message (with ``extra``
    columns carried along).

    Each batch of a stream writes its own earliest message per id, and readers
    resolve the earliest of all batches, so the stream keeps no state.  The
    minimum of a struct is aggregated partially before the shuffle.
    """
    first = F.min(F.struct("arrived_at", *EDIT_COLUMNS, *extra)).alias("first")
    return updates.groupBy("update_id").agg(first).select("update_id", "first.*")


def classify_updates(updates: DataFrame) -> DataFrame:
    """Raw edit columns plus ``bad_features`` (empty for a clean edit)."""
    keep = [c for c in updates.columns if c not in NUTRITION.features]
    return cleaning.with_parsed(updates, keep, NUTRITION).select(
        *keep, *NUTRITION.features, cleaning.bad_features(NUTRITION).alias("bad_features")
    )


def clean_rows_of(classified: DataFrame) -> DataFrame:
    """Clean edits with their six measures parsed."""
    return classified.where(F.size("bad_features") == 0).select(
        "update_id",
        "code",
        "modified_at",
        *NUTRITION.meta,
        *[parse_number(f).alias(f) for f in NUTRITION.features],
    )


def quarantine_rows_of(classified: DataFrame) -> DataFrame:
    """Failing edits with their raw measures and failed measure names."""
    return classified.where(F.size("bad_features") > 0).select(
        "update_id", "code", *NUTRITION.features, "bad_features"
    )


def _edit_fields() -> list[T.StructField]:
    return [
        T.StructField("update_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("code", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        *[T.StructField(c, T.StringType()) for c in NUTRITION.columns],
    ]


EDIT_VERSION_SCHEMA = T.StructType(
    [*_edit_fields(), T.StructField("bad_features", T.ArrayType(T.StringType()))]
)


def start_clean_updates(updates: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the earliest message of every update id and classify it; each
    batch writes the ids it touched to ``<output>/edits``.  Clean edits and
    the quarantine are read from there with :func:`read_clean_updates` and
    :func:`read_quarantine`, each edit once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_log_batch(classify_updates(earliest_messages(batch)), f"{output}/edits", batch_id)

    return _start(updates, write, checkpoint, "append", available_now)


def _first_edits(rows: DataFrame) -> DataFrame:
    return earliest_messages(rows, ("bad_features",))


def read_edits(spark: SparkSession, output: str) -> DataFrame:
    """Every edit written so far, once, as its earliest message."""
    return read_log(spark, f"{output}/edits", EDIT_VERSION_SCHEMA, _first_edits)


def compact_edits(spark: SparkSession, output: str, checkpoint: str) -> int | None:
    """Snapshot the resolved edits so reads start from them."""
    return compact(spark, f"{output}/edits", EDIT_VERSION_SCHEMA, _first_edits, checkpoint)


def read_clean_updates(spark: SparkSession, output: str) -> DataFrame:
    """Clean edits written so far, each once, measures parsed."""
    return clean_rows_of(read_edits(spark, output))


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Failing edits written so far, each once, with the failed measures."""
    return quarantine_rows_of(read_edits(spark, output))


def clean_updates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``product_updates`` through dedupe and cleaning; the clean table."""
    out = new_folder(spark, "clean-updates")
    run_to_end(start_clean_updates(table_stream(spark, tables_dir, "product_updates"), out, f"{out}/checkpoint"))
    return read_clean_updates(spark, out)


def quarantined_updates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``product_updates`` through dedupe and cleaning; the quarantine
    of failing edits, each once, with the measures that failed."""
    out = new_folder(spark, "clean-updates")
    run_to_end(start_clean_updates(table_stream(spark, tables_dir, "product_updates"), out, f"{out}/checkpoint"))
    return read_quarantine(spark, out)


def scored_edits(batch: DataFrame, model: PipelineModel, result: Column, name: str) -> DataFrame:
    """Each edit's earliest message of a batch with ``result``, an expression over
    the model's output, as ``name``; it is NULL for messages that fail cleaning."""
    features, clean = NUTRITION.features, F.size("bad_features") == 0
    classified = classify_updates(earliest_messages(batch))
    # The model reads the parsed measures under their own names; failing
    # messages get zeros there, since the assembler rejects NULL and NaN.
    numeric = classified.select(
        "update_id",
        "arrived_at",
        *[c for c in EDIT_COLUMNS if c not in features],
        *[F.col(f).alias(f"raw_{f}") for f in features],
        "bad_features",
        *[F.when(clean, parse_number(f)).otherwise(F.lit(0.0)).alias(f) for f in features],
    )
    return model.transform(numeric).select(
        "update_id",
        "arrived_at",
        *[F.col(f"raw_{c}").alias(c) if c in features else F.col(c) for c in EDIT_COLUMNS],
        F.when(clean, result).alias(name),
    )


SCORE_VERSION_SCHEMA = T.StructType([*_edit_fields(), T.StructField("cluster_id", T.IntegerType())])


def start_score_updates(
    updates: DataFrame,
    model_path: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Assign each edit's earliest message, when clean, to a cluster of the
    saved model; failing messages get no cluster.  Each batch writes the ids
    it touched to ``output``; :func:`read_scores` resolves them."""
    model = load_model(model_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = scored_edits(batch, model, F.col("cluster_id").cast("int"), "cluster_id")
        write_log_batch(scored, output, batch_id)

    return _start(updates, write, checkpoint, "append", available_now)


def _first_scores(rows: DataFrame) -> DataFrame:
    return earliest_messages(rows, ("cluster_id",))


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """``update_id, code, cluster_id`` for every clean edit scored so far."""
    first = read_log(spark, output, SCORE_VERSION_SCHEMA, _first_scores)
    return first.where(F.col("cluster_id").isNotNull()).select("update_id", "code", "cluster_id")


def score_updates_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a model on ``product_export``, then score the stream of
    clean edits with it."""
    out = new_folder(spark, "score-updates")
    run = run_clustering(read_table(spark, tables_dir, PRODUCTS), f"{out}/run")
    run_to_end(
        start_score_updates(
            table_stream(spark, tables_dir, "product_updates"),
            run.model_path,
            f"{out}/scores",
            f"{out}/checkpoint",
        )
    )
    return read_scores(spark, f"{out}/scores")


# ---------------------------------------------------------------------------
# Drift: do arriving edits still fit the saved model?
# ---------------------------------------------------------------------------

DRIFT_VERSION_SCHEMA = T.StructType([*_edit_fields(), T.StructField("sq_distance", T.DoubleType())])


def start_drift(
    updates: DataFrame, model_path: str, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Measure how far each clean edit lies from its nearest centre of the saved
    model.  Each batch writes the ids it touched, so late and redelivered messages
    correct the months they belong to when :func:`read_drift` sums them up."""
    model = load_model(model_path)
    distance = squared_length(centre_offsets(model))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_log_batch(scored_edits(batch, model, distance, "sq_distance"), output, batch_id)

    return _start(updates, write, checkpoint, "append", available_now)


def _first_distances(rows: DataFrame) -> DataFrame:
    return earliest_messages(rows, ("sq_distance",))


def read_drift(spark: SparkSession, output: str, training_mean: float | None) -> DataFrame:
    """Per UTC month in which edits were made: all edits, clean ones, their mean
    squared distance, and that mean relative to the training rows' one."""
    edits = read_log(spark, output, DRIFT_VERSION_SCHEMA, _first_distances)
    seconds = F.unix_micros("modified_at") / F.lit(1_000_000)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / F.lit(86_400)).cast("int"))
    monthly = edits.groupBy(F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.count("sq_distance").alias("clean_edits"),
        F.avg("sq_distance").alias("mean_sq_distance"),
    )
    return monthly.withColumn("drift", F.col("mean_sq_distance") / F.nullif(F.lit(training_mean).cast("double"), F.lit(0.0)))


def compact_drift(spark: SparkSession, output: str, checkpoint: str) -> int | None:
    """Snapshot the resolved edits so reads start from them."""
    return compact(spark, output, DRIFT_VERSION_SCHEMA, _first_distances, checkpoint)


def mean_sq_distance(model: PipelineModel, clean_rows: DataFrame) -> float | None:
    """Mean squared distance of rows to their nearest centre, over all rows."""
    distance = squared_length(centre_offsets(model))
    return model.transform(clean_rows.select(*NUTRITION.features)).agg(F.avg(distance)).first()[0]


def model_drift_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a model on ``product_export``, stream ``product_updates`` past
    it, and report month by month how well the edits fit."""
    out, products = new_folder(spark, "model-drift"), read_table(spark, tables_dir, PRODUCTS)
    run = run_clustering(products, f"{out}/run")
    training_mean = mean_sq_distance(load_model(run.model_path), cleaning.clean(products))
    updates = table_stream(spark, tables_dir, "product_updates")
    run_to_end(start_drift(updates, run.model_path, f"{out}/drift", f"{out}/checkpoint"))
    return read_drift(spark, f"{out}/drift", training_mean)


# ---------------------------------------------------------------------------
# Product table upsert
# ---------------------------------------------------------------------------

PAYLOAD = [*NUTRITION.columns]
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("update_id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in PAYLOAD],
        T.StructField("source", T.StringType()),
    ]
)


def write_product_base(export: DataFrame, table: str) -> None:
    """Start the product table from an export: its latest row per barcode,
    published as the snapshot that precedes every batch."""
    snapshot = latest_export_rows(export, export.columns)
    write_snapshot(versions_from_snapshot(snapshot, PAYLOAD), table, -1)


def start_product_upserts(updates: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each batch of edits into the product table by barcode: the
    batch's newest version per code is appended as that batch's partition,
    and the table's current row per code is the newest version overall."""
    versions = versions_from_updates(updates, PAYLOAD)

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_log_batch(newest_versions(batch, PAYLOAD), table, batch_id)

    return _start(versions, merge, checkpoint, "append", available_now)


def _newest(rows: DataFrame) -> DataFrame:
    return newest_versions(rows, PAYLOAD)


def read_product_table(spark: SparkSession, table: str) -> DataFrame:
    """Current product table: one row per code, newest version winning."""
    current = read_log(spark, table, VERSION_SCHEMA, _newest)
    return current.select("code", *NUTRITION.meta, *NUTRITION.features, "modified_at", "source")


def compact_product_table(spark: SparkSession, table: str, checkpoint: str) -> int | None:
    """Snapshot the current product versions so reads start from them."""
    return compact(spark, table, VERSION_SCHEMA, _newest, checkpoint)


def product_updates_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start the product table from ``product_export``, stream
    ``product_updates`` into it, and return the current table."""
    out = new_folder(spark, "product-table")
    write_product_base(read_table(spark, tables_dir, PRODUCTS), f"{out}/table")
    run_to_end(start_product_upserts(table_stream(spark, tables_dir, "product_updates"), f"{out}/table", f"{out}/checkpoint"))
    return read_product_table(spark, f"{out}/table")


# ---------------------------------------------------------------------------
# Landing export files
# ---------------------------------------------------------------------------

CLEAN_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *[T.StructField(m, T.StringType()) for m in NUTRITION.meta],
        *[T.StructField(f, T.DoubleType()) for f in NUTRITION.features],
    ]
)
FAILED_FILE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("missing", T.ArrayType(T.StringType()))]
)


def start_clean_files(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean export files as they land (each arrives whole, in one batch):
    clean records go to ``<output>/records`` and files failing the header
    check to ``<output>/failed_files``."""

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            check, clean = clean_export_lines(cached)
            write_log_batch(clean, f"{output}/records", batch_id)
            write_log_batch(check.where(~F.col("ok")).select("file_name", "missing"), f"{output}/failed_files", batch_id)
        finally:
            cached.unpersist()

    return _start(lines, clean_batch, checkpoint, "append", available_now)


def _as_written(rows: DataFrame) -> DataFrame:
    """Each file arrives once, so its rows are final as written."""
    return rows


def read_clean_files(spark: SparkSession, output: str) -> DataFrame:
    """Clean records of the export files processed so far."""
    return read_log(spark, f"{output}/records", CLEAN_FILE_SCHEMA, _as_written)


def read_failed_files(spark: SparkSession, output: str) -> DataFrame:
    """Export files that failed the header check, with missing columns."""
    return read_log(spark, f"{output}/failed_files", FAILED_FILE_SCHEMA, _as_written)


def nutrition_clean_files_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``export_lines`` through the file cleaning; the clean records."""
    out = new_folder(spark, "clean-files")
    run_to_end(start_clean_files(table_stream(spark, tables_dir, "export_lines"), out, f"{out}/checkpoint"))
    return read_clean_files(spark, out)


# DuckDB statements stating what the streams' final tables hold once all input
# has arrived (views named as the tables).  The first-arrived message of each
# update id stands for the edit; ties go to the smaller payload as text.
_DISTINCT_EDITS = f"""
SELECT update_id, code, modified_at, product_name, brands, {', '.join(NUTRITION.features)} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY update_id ORDER BY arrived_at, {', '.join(f'{c} NULLS FIRST' for c in EDIT_COLUMNS)}
  ) AS rn FROM product_updates
) WHERE rn = 1
"""

CLEAN_UPDATES_STREAM_SQL = f"""
SELECT update_id, code, modified_at, product_name, brands, {', '.join(NUTRITION.features)}
FROM (SELECT update_id, code, modified_at, product_name, brands, {duck_parsed_columns()} FROM ({_DISTINCT_EDITS}))
WHERE {duck_is_clean()}
"""

_DUCK_BAD = "list_filter([" + ", ".join(
    f"CASE WHEN {duck_status(m)} <> 'valid' THEN '{m.name}' END" for m in NUTRITION.measures
) + "], lambda x: x IS NOT NULL)"

QUARANTINED_UPDATES_STREAM_SQL = f"""
SELECT * FROM (
  SELECT update_id, code, {', '.join(NUTRITION.features)}, {_DUCK_BAD} AS bad_features FROM ({_DISTINCT_EDITS})
) WHERE len(bad_features) > 0
"""

PRODUCT_UPDATES_UPSERT_SQL = f"""
WITH snapshot AS ({PRODUCT_LATEST_SNAPSHOT_SQL}),
versions AS (
  SELECT code, to_timestamp(TRY_CAST(last_modified_t AS BIGINT)) AS modified_at, 0 AS priority,
         NULL::BIGINT AS update_id, {', '.join(PAYLOAD)}, 'export' AS source
  FROM snapshot
  UNION ALL
  SELECT code, modified_at, 1, update_id, {', '.join(PAYLOAD)}, 'update' FROM product_updates
)
SELECT code, {', '.join(PAYLOAD)}, modified_at, source FROM (
  SELECT *, row_number() OVER (
    PARTITION BY code ORDER BY modified_at DESC, priority DESC, update_id DESC NULLS LAST,
      {', '.join(f'{c} DESC NULLS LAST' for c in PAYLOAD)}
  ) AS rn FROM versions
) WHERE rn = 1
"""

WORD_COUNT_STREAM_SQL = WORD_COUNT_SQL
NUTRITION_CLEAN_FILES_STREAM_SQL = NUTRITION_CLEAN_FILES_SQL
