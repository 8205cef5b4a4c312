"""Reassignments matched to recovered leads while both arrive.

A recovery is always one of its deal's qualified instants in the window. So the stream joins
all of those instants with the reassignments of the next days; Spark drops stored rows of either
side once the watermarks rule out a match. Which instant is the recovery can still change when
late history arrives. That is kept by the recovery stream, and the result takes the pairs
of each deal's current recovery, so a correction needs no rewrite of the pairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embudo.config import OUT_OF_ZONE_STATE, QUALIFIED_STATES, REASSIGNMENT_EVENT
from embudo.functions.columns import wall_micros
from embudo.operators.history import DEAL_KEYS
from embudo.operators.recovery import in_days
from embudo.session import new_work_dir
from embudo.sources.tables import Source, scan_leads
from embudo.streaming.common import batch_writer, read_log, read_stream, run_until_caught_up
from embudo.streaming.recovery import arrived_within, history_streams, recoveries, recovery_detection_stream

# How late history rows and events may arrive and still count, and how long after a recovery a reassignment belongs to it.
HISTORY_DELAY, EVENT_DELAY, FOLLOW_UP = 30, 20, 30
PAIR_SCHEMA = T.StructType(
    [
        T.StructField("business_line", T.StringType()),
        T.StructField("deal_id", T.LongType()),
        T.StructField("nid", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("recovered_at", T.TimestampNTZType()),
        T.StructField("event_at", T.TimestampNTZType()),
    ]
)


def instant(ts: str) -> Column:
    """A wall-clock time as a timestamp, the only kind that a watermark takes; the same in every session time zone."""
    return F.timestamp_micros(wall_micros(ts))


def reassignment_pairs(history: DataFrame, events: DataFrame, leads: DataFrame, start: dt.date, end: dt.date, qualified: Sequence[int] = QUALIFIED_STATES) -> DataFrame:
    """Every qualified instant in the window with each reassignment of its lead in the days after it; both inputs are streams."""
    ids = leads.where("id_negocio is not null").select("nid", F.col("id_negocio").alias("deal_id")).distinct()
    good = history.where(arrived_within("loaded_at", "changed_at", HISTORY_DELAY)).withColumn("good_at", instant("changed_at"))
    good = good.withWatermark("good_at", f"{HISTORY_DELAY} days").where(F.col("state_id").isin(*qualified) & in_days("changed_at", start, end))
    good = good.join(ids, "deal_id").select(*DEAL_KEYS, "nid", F.col("changed_at").alias("recovered_at"), "good_at")
    moved = events.where(arrived_within("ingested_at", "event_at", EVENT_DELAY)).withColumn("moved_at", instant("event_at"))
    moved = moved.withWatermark("moved_at", f"{EVENT_DELAY} days").where(F.col("event_name") == REASSIGNMENT_EVENT)
    moved = moved.select(F.col("nid").alias("event_nid"), "event_id", "event_at", "moved_at")
    near = F.expr(f"nid = event_nid and moved_at > good_at and moved_at <= good_at + interval {FOLLOW_UP} days")
    return good.join(moved, near).select(*PAIR_SCHEMA.names)


def current_matches(spark: SparkSession, table_path: str) -> DataFrame:
    """The result as it is now: the pairs that belong to each deal's current recovery."""
    pairs = read_log(spark, f"{table_path}/pairs", PAIR_SCHEMA).distinct()
    return pairs.join(recoveries(spark, table_path), [*DEAL_KEYS, "recovered_at"]).select(*PAIR_SCHEMA.names)


def assignments_after_recovery_stream(
    spark: SparkSession,
    src: Source,
    *,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
    table_path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every history and event file available now and return the reassignments of recovered leads.

    Files are expected in the order in which their rows were loaded. Run again with the same paths, it goes on
    where it stopped.
    """
    if table_path is None or checkpoint is None:
        root = new_work_dir(spark, "assignments_after_recovery_stream")
        table_path, checkpoint = table_path or f"{root}/table", checkpoint or f"{root}/checkpoint"
    recovery_detection_stream(
        spark, src, start=start, end=end, out_of_zone=out_of_zone, qualified=qualified, table_path=table_path,
        checkpoint=f"{checkpoint}/recoveries", max_files_per_trigger=max_files_per_trigger, most_late=HISTORY_DELAY,
    )
    events = read_stream(spark, src, "funnel_events", max_files_per_trigger)
    pairs = reassignment_pairs(history_streams(spark, src, max_files_per_trigger), events, scan_leads(spark, src), start, end, qualified)
    writer = pairs.writeStream.foreachBatch(batch_writer(f"{table_path}/pairs")).option("checkpointLocation", f"{checkpoint}/pairs")
    run_until_caught_up(writer.trigger(availableNow=True).start())
    return current_matches(spark, table_path)
