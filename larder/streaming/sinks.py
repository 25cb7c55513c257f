"""Idempotent micro-batch tables and streaming sources.

A stream's result table is a log: each micro-batch writes its rows to
``<table>/batches/batch_id=<n>`` (overwriting its own earlier attempt), and a
``resolve`` function turns the rows into the current table (latest version
per key, largest count per word, ...).  :func:`compact` writes the resolved
rows as a snapshot so that later reads start from it instead of from the
first batch; a snapshot becomes visible only when its row is appended to
``<table>/snapshot_index``, so an interrupted compaction leaves nothing half
visible.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table ``<tables_dir>/<name>.parquet`` (a file or a
    folder), with the table's own schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A one-character class makes the path a glob, which the file source
    # accepts for a single file as well as for a folder.
    return folder_stream(spark, path[:-1] + "[t]", schema, max_files)


def folder_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of ``table``,
    replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All batches of a micro-batch table (with their ``batch_id``); empty
    when the stream has not written a batch yet."""
    full = StructType(list(schema.fields)).add("batch_id", "long")
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], full)


def write_log_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch of a log table."""
    write_batch(df, f"{table}/batches", batch_id)


def snapshot_through(spark: SparkSession, table: str) -> int | None:
    """The last batch id covered by the newest published snapshot."""
    index = f"{table}/snapshot_index"
    try:
        row = spark.read.schema("through long").parquet(index).agg(F.max("through")).first()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return None
    return row[0]


def write_snapshot(df: DataFrame, table: str, through: int) -> None:
    """Publish ``df`` as the snapshot covering batches up to ``through``."""
    df.write.mode("overwrite").parquet(f"{table}/snapshots/through={through}")
    spark = df.sparkSession
    spark.createDataFrame([(through,)], "through long").write.mode("append").parquet(f"{table}/snapshot_index")


def log_rows(spark: SparkSession, table: str, schema: StructType, upto: int | None = None) -> DataFrame:
    """Unresolved rows of a log table: the newest snapshot and the batches
    written after it (up to ``upto`` when given)."""
    through = snapshot_through(spark, table)
    batches = read_batches(spark, f"{table}/batches", schema)
    if through is not None:
        batches = batches.where(F.col("batch_id") > through)
    if upto is not None:
        batches = batches.where(F.col("batch_id") <= upto)
    rows = batches.drop("batch_id")
    if through is None:
        return rows
    return spark.read.schema(schema).parquet(f"{table}/snapshots/through={through}").unionByName(rows)


def read_log(spark: SparkSession, table: str, schema: StructType, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current table of a log."""
    return resolve(log_rows(spark, table, schema))


def last_committed(spark: SparkSession, checkpoint: str) -> int | None:
    """The last batch that the stream with this checkpoint has committed."""
    try:
        commits = spark.read.format("binaryFile").load(f"{checkpoint}/commits").select("path")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return None
    return commits.agg(F.max(F.regexp_extract("path", r"(\d+)$", 1).try_cast("long"))).first()[0]


def compact(
    spark: SparkSession, table: str, schema: StructType, resolve: Callable[[DataFrame], DataFrame], checkpoint: str
) -> int | None:
    """Write the resolved rows of all batches that the stream has committed as a
    new snapshot and return the last batch it covers.

    A batch that a stopped stream left half written isn't covered, since the
    stream writes it again when it restarts.  Old snapshots and batches are left
    in place; later reads skip them.
    """
    current, through = snapshot_through(spark, table), last_committed(spark, checkpoint)
    if through is None or (current is not None and through <= current):
        return current
    write_snapshot(resolve(log_rows(spark, table, schema, upto=through)), table, through)
    return through


def split_batch_writer(
    outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]],
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several derived tables per batch.

    ``outputs`` maps a name to ``(table path, derive)``; each batch is
    persisted once so the derived tables share one computation.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for table, derive in outputs.values():
                write_batch(derive(cached), table, batch_id)
        finally:
            cached.unpersist()

    return write


def run_to_end(query) -> None:
    """Wait for an available-now query to finish, surfacing its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
