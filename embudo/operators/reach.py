"""Distinct leads per funnel event for any period, from one small summary for each event and day.

A summary is a HyperLogLog sketch. Sketches of several days merge into the one that all their
events together would have given, so a lead seen on several days counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embudo.config import DEFAULT_CYCLES, Cycle
from embudo.functions.columns import week_start
from embudo.streaming.common import BATCH_COLUMN, batch_writer, read_latest, read_log, with_batch

# Base-2 logarithm of a sketch's slots: a standard error of 0.8 %, in 16 KB at most for each event and day.
SKETCH_BITS = 14
DAY_KEYS = ["event_name", "dia"]
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("event_name", T.StringType()), T.StructField("dia", T.DateType()), T.StructField("resumen", T.BinaryType())]
)


def day_summaries(events: DataFrame) -> DataFrame:
    """One sketch of the leads per event name and day; events without a lead are left out."""
    known = events.where("nid is not null")
    return known.groupBy("event_name", F.to_date("event_at").alias("dia")).agg(F.hll_sketch_agg("nid", SKETCH_BITS).alias("resumen"))


def add_events(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Merges new events into the summaries stored under ``path``; only the days of these events get a new one.

    Events that were added before change nothing. One writer at a time.
    """
    last = read_log(spark, path, with_batch(SUMMARY_SCHEMA)).agg(F.max(BATCH_COLUMN)).first()[0]
    fresh = day_summaries(events)
    if last is not None:
        touched = stored_summaries(spark, path).join(fresh.select(*DAY_KEYS), DAY_KEYS, "left_semi")
        fresh = fresh.unionByName(touched).groupBy(*DAY_KEYS).agg(F.hll_union_agg("resumen").alias("resumen"))
    batch_writer(path)(fresh, 0 if last is None else last + 1)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The current summary of every event and day."""
    return read_latest(spark, path, DAY_KEYS, SUMMARY_SCHEMA)


def periods_of(day: Column, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> Column:
    """The periods that hold a date, as ``(grano, inicio)``; a date outside every cycle is in none."""
    starts = {
        "dia": day,
        "semana": week_start(day),
        "mes": F.trunc(day, "month"),
        "trimestre": F.trunc(day, "quarter"),
        "ano": F.trunc(day, "year"),
        "ciclo": F.coalesce(*[F.when(day.between(F.lit(c.start), F.lit(c.end)), F.lit(c.start)) for c in cycles], F.lit(None).cast("date")),
    }
    every = F.array(*[F.struct(F.lit(name).alias("grano"), start.alias("inicio")) for name, start in starts.items()])
    return F.filter(every, lambda p: p["inicio"].isNotNull())


def period_reach(summaries: DataFrame, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> DataFrame:
    """Per event name and period, about how many distinct leads had the event, from the summaries alone."""
    rows = summaries.select("event_name", "resumen", F.explode(periods_of(F.col("dia"), cycles)).alias("p"))
    merged = rows.groupBy("event_name", "p.grano", "p.inicio").agg(F.hll_union_agg("resumen").alias("resumen"))
    return merged.select("event_name", "grano", "inicio", F.hll_sketch_estimate("resumen").alias("leads_aprox"))
