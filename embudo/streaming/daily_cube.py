"""The dashboard's daily cube maintained as daily-count exports are appended.

Each new export file is validated row by row (a malformed count or date fails
the query, as it fails the refresh) and summed per source, channel, state and
date by a streaming aggregation; every micro-batch emits the keys whose total
changed, and the cube's upsert log keeps the latest total per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from embudo.operators.dashboard import CUBE_KEYS, daily_cube
from embudo.session import new_work_dir
from embudo.sources.daily_counts import checked
from embudo.sources.tables import Source
from embudo.streaming.common import batch_writer, read_latest, read_stream, run_until_caught_up

CUBE_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in CUBE_KEYS] + [T.StructField("cantidad", T.LongType())]
)


def start_daily_cube_stream(
    spark: SparkSession,
    src: Source,
    cube_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    counts = read_stream(spark, src, "daily_counts", max_files_per_trigger)
    writer = (
        daily_cube(checked(counts))
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(cube_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_cube(spark: SparkSession, cube_path: str) -> DataFrame:
    return read_latest(spark, cube_path, CUBE_KEYS, CUBE_SCHEMA)


def daily_cube_stream(
    spark: SparkSession,
    src: Source,
    cube_path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every export file available now and return the cube."""
    if cube_path is None or checkpoint is None:
        root = new_work_dir(spark, "daily_cube_stream")
        cube_path = cube_path or f"{root}/cube"
        checkpoint = checkpoint or f"{root}/checkpoint"
    run_until_caught_up(start_daily_cube_stream(spark, src, cube_path, checkpoint, max_files_per_trigger))
    return read_cube(spark, cube_path)
