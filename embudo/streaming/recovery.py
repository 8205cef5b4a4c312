"""Recovered deals detected continuously as state-history rows arrive.

Every micro-batch of both business lines is reduced with built-in expressions to the
instants that can matter: each deal's earliest out-of-zone row of the batch, and its
distinct qualified instants inside the window. They are kept in a log. The batch job's search
then runs over the log for the deals of the batch alone, and the recoveries that it creates or
moves are added to the result table. So late rows still count, none is dropped for lateness, no deal's
rows are gathered in one task, and readers only take each deal's latest recovery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embudo.config import OUT_OF_ZONE_STATE, QUALIFIED_STATES
from embudo.operators.history import DEAL_KEYS
from embudo.operators.recovery import in_days, recovered_leads
from embudo.session import new_work_dir
from embudo.sources.tables import Source
from embudo.streaming.common import BATCH_COLUMN, batch_writer, read_latest, read_log, read_stream, run_until_caught_up, with_batch

LOG_SCHEMA = T.StructType(
    [
        T.StructField("deal_id", T.LongType()),
        T.StructField("business_line", T.StringType()),
        T.StructField("state_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)


def relevant_rows(
    history: DataFrame,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
) -> DataFrame:
    """Out-of-zone rows (any time) and qualified rows in the window."""
    keep = (F.col("state_id") == out_of_zone) | (F.col("state_id").isin(*qualified) & in_days("changed_at", start, end))
    return history.where(keep).select(*LOG_SCHEMA.names)


def reduced(rows: DataFrame, out_of_zone: int = OUT_OF_ZONE_STATE) -> DataFrame:
    """One out-of-zone row per deal, the earliest, and the other rows without repeats."""
    instant = F.when(F.col("state_id") != out_of_zone, F.col("changed_at")).alias("_instant")
    return rows.groupBy(*DEAL_KEYS, "state_id", instant).agg(F.min("changed_at").alias("changed_at")).drop("_instant")


def arrived_within(arrived: str, happened: str, days: int) -> Column:
    """Whether a row arrived at most ``days`` days after what it tells."""
    return F.col(arrived) <= F.col(happened) + F.expr(f"interval {days} days")


def history_streams(spark: SparkSession, src: Source, max_files_per_trigger: int | None = None) -> DataFrame:
    """The state histories of both business lines as one stream."""
    lines = {"main": "state_history", "realty": "state_history_realty"}
    streams = [
        read_stream(spark, src, table, max_files_per_trigger).withColumn("business_line", F.lit(line))
        for line, table in lines.items()
    ]
    return streams[0].unionByName(streams[1])


RECOVERY_SCHEMA = T.StructType([*LOG_SCHEMA.fields[:2], T.StructField("recovered_at", T.TimestampNTZType())])


def recoveries(spark: SparkSession, table_path: str) -> DataFrame:
    """The result table as it is now: every recovered deal with its recovery."""
    return read_latest(spark, f"{table_path}/recoveries", DEAL_KEYS, RECOVERY_SCHEMA)


def start_recovery_stream(
    spark: SparkSession,
    src: Source,
    table_path: str,
    checkpoint: str,
    start: dt.date,
    end: dt.date,
    out_of_zone: int = OUT_OF_ZONE_STATE,
    qualified: Sequence[int] = QUALIFIED_STATES,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    most_late: int | None = None,
):
    history = history_streams(spark, src, max_files_per_trigger)
    if most_late is not None:
        history = history.where(arrived_within("loaded_at", "changed_at", most_late))
    rows = relevant_rows(history, start, end, out_of_zone, qualified)
    keep_instants, keep_recoveries = batch_writer(f"{table_path}/instants"), batch_writer(f"{table_path}/recoveries")

    def update(batch: DataFrame, batch_id: int) -> None:
        keep_instants(reduced(batch, out_of_zone), batch_id)
        spark = batch.sparkSession
        log = read_log(spark, f"{table_path}/instants", with_batch(LOG_SCHEMA))
        touched = log.where(F.col(BATCH_COLUMN) == batch_id).select(*DEAL_KEYS).distinct()
        found = recovered_leads(log.join(touched, DEAL_KEYS, "left_semi"), start, end, out_of_zone, qualified)
        # Compared with earlier batches alone, so that a batch that is run again writes the same rows.
        known = read_latest(spark, f"{table_path}/recoveries", DEAL_KEYS, RECOVERY_SCHEMA, before=batch_id)
        keep_recoveries(found.join(known, [*DEAL_KEYS, "recovered_at"], "left_anti"), batch_id)

    writer = rows.writeStream.foreachBatch(update)
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def recovery_detection_stream(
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
    most_late: int | None = None,
) -> DataFrame:
    """Process every history file available now and return the recovered deals.

    Rows that were loaded more than ``most_late`` days after the change they tell don't count; by default all do.
    """
    if table_path is None or checkpoint is None:
        root = new_work_dir(spark, "recovery_detection_stream")
        table_path = table_path or f"{root}/table"
        checkpoint = checkpoint or f"{root}/checkpoint"
    query = start_recovery_stream(
        spark, src, table_path, checkpoint, start, end, out_of_zone, qualified, max_files_per_trigger, most_late=most_late
    )
    run_until_caught_up(query)
    return recoveries(spark, table_path)
