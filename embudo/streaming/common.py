"""Shared pieces of the streaming jobs.

Sources are folders where new Parquet files are appended (an export or a log
drop). Results are kept as *upsert logs*: each micro-batch's changed rows are
written with ``foreachBatch`` to ``<table>/batch=<id>``, overwriting that batch's
folder, so a batch replayed after a restart replaces its own output and nothing
is applied twice. Readers take, per key, the row of the highest batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from embudo.sources.tables import SCHEMAS, Source, table_path

BATCH_COLUMN = "batch"


def read_stream(spark: SparkSession, src: Source, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: a folder given in a mapping ``src``, or
    ``<name>.parquet`` in the folder ``src``, which can be one file or a folder of part files.

    A table that does not exist is an error, not an empty stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if isinstance(src, Mapping):
        return reader.parquet(src[name])
    spark.read.schema(SCHEMAS[name]).parquet(table_path(src, name))
    # A stream source must be a folder or a pattern; this one matches the table alone.
    return reader.parquet(f"{str(src).rstrip('/')}/{name}.parque[t]")


def batch_writer(path: str):
    """``foreachBatch`` function writing each batch's rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written so far (none when nothing was written)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], schema)


def with_batch(schema: T.StructType) -> T.StructType:
    """The schema of a log's rows with the batch that wrote them."""
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType, before: int | None = None) -> DataFrame:
    """Per key, the values written by the highest batch, or the highest below ``before`` (empty when nothing was written)."""
    log = read_log(spark, path, with_batch(schema))
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < before)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])
