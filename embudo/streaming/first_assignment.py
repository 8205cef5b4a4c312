"""The first-assignment mart kept current from the funnel event stream.

A streaming aggregation keeps the earliest first-assignment instant per lead in
the state store (no watermark: a late event with an earlier time still lowers the
date). Each micro-batch emits only the leads whose minimum changed; they are
appended to the mart's upsert log. The checkpoint makes a restart resume after
the last committed batch, and a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embudo.config import FIRST_ASSIGNMENT_EVENT
from embudo.operators.assignments import first_assignment_events
from embudo.session import new_work_dir
from embudo.sources.tables import Source
from embudo.streaming.common import batch_writer, read_latest, read_stream, run_until_caught_up

MART_SCHEMA = T.StructType([T.StructField("nid", T.LongType()), T.StructField("dia", T.DateType())])


def earliest_assignments(events: DataFrame, name: str = FIRST_ASSIGNMENT_EVENT) -> DataFrame:
    """Streaming (or batch) earliest first-assignment date per lead."""
    return first_assignment_events(events, name).groupBy("nid").agg(F.to_date(F.min("event_at")).alias("dia"))


def start_first_assignment_stream(
    spark: SparkSession,
    src: Source,
    mart_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream that maintains the mart at ``mart_path``; returns the query."""
    events = read_stream(spark, src, "funnel_events", max_files_per_trigger)
    writer = (
        earliest_assignments(events)
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(mart_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The current mart: one row per lead with its first-assignment date."""
    return read_latest(spark, mart_path, ["nid"], MART_SCHEMA)


def first_assignment_stream(
    spark: SparkSession,
    src: Source,
    mart_path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every event file available now and return the resulting mart.

    Reusing ``mart_path`` and ``checkpoint`` resumes a previous run; by default a
    new folder under the shared checkpoint root holds both.
    """
    if mart_path is None or checkpoint is None:
        root = new_work_dir(spark, "first_assignment_stream")
        mart_path = mart_path or f"{root}/mart"
        checkpoint = checkpoint or f"{root}/checkpoint"
    query = start_first_assignment_stream(spark, src, mart_path, checkpoint, max_files_per_trigger)
    run_until_caught_up(query)
    return read_mart(spark, mart_path)
