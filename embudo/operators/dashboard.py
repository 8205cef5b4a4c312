"""Dashboard series over the daily-counts export.

Only :func:`daily_cube` aggregates input-sized data (a map-side combined sum per
source, channel, state and date). Everything after it works on the cube, whose
size is bounded by channels x states x dates. The shared axes are computed once
as scalar subqueries, so zero-filling the series needs no join against a
calendar: each channel's counts become a map that is read along the axis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.config import DASHBOARD_SOURCES, QUALIFIED_LABEL
from embudo.functions.columns import dashboard_rate, refresh_stamp, series_key

CUBE_KEYS = ["fuente", "canal", "estado_especifico", "fecha_creacion"]


def daily_cube(checked_counts: DataFrame) -> DataFrame:
    """``cantidad`` summed per source, channel, state and date (exact text keys)."""
    return checked_counts.groupBy(*CUBE_KEYS).agg(F.sum("cantidad").cast("long").alias("cantidad"))


def kept(sources: Sequence[str] = DASHBOARD_SOURCES) -> Column:
    """Rows the series show: a dashboard source, and a channel starting with its name."""
    return F.col("fuente").isin(*sources) & F.col("canal").startswith(F.col("fuente"))


def date_axis_array(cube: DataFrame) -> Column:
    """Every observed date, newest first (scalar subquery)."""
    return cube.agg(F.sort_array(F.collect_set("fecha_creacion"), asc=False)).scalar()


def state_axis_array(cube: DataFrame, pin: str = QUALIFIED_LABEL) -> Column:
    """``pin`` first, even when absent, then the other observed states in code-point order."""
    others = F.sort_array(F.array_remove(F.collect_set("estado_especifico"), pin))
    return cube.agg(F.array_prepend(others, F.lit(pin))).scalar()


def date_axis(cube: DataFrame) -> DataFrame:
    """One row per observed date with its position (0 = newest)."""
    return cube.sparkSession.range(1).select(F.posexplode(date_axis_array(cube)).alias("posicion", "fecha")).select(
        F.col("posicion").cast("long"), "fecha"
    )


def state_axis(cube: DataFrame, pin: str = QUALIFIED_LABEL) -> DataFrame:
    """One row per state of the axis with its position."""
    return cube.sparkSession.range(1).select(
        F.posexplode(state_axis_array(cube, pin)).alias("posicion", "estado")
    ).select(F.col("posicion").cast("long"), "estado")


def source_list(spark, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    """The configured sources with their display order."""
    entries = F.array(*[F.struct(F.lit(i).cast("long").alias("orden"), F.lit(s).alias("fuente")) for i, s in enumerate(sources)])
    return spark.range(1).select(F.inline(entries))


def channels_by_source(cube: DataFrame, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    """Sorted kept channels per dashboard source; [] for a source without any."""
    lists = cube.where(kept(sources)).groupBy("fuente").agg(F.sort_array(F.collect_set("canal")).alias("canales"))
    base = source_list(cube.sparkSession, sources)
    out = base.join(F.broadcast(lists), "fuente", "left")
    return out.select(
        "orden", "fuente", F.coalesce(F.col("canales"), F.array().cast("array<string>")).alias("canales")
    )


def state_series(cube: DataFrame, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    """Zero-filled count series per kept channel and state, aligned to the date axis."""
    dates = date_axis_array(cube)
    states = state_axis_array(cube)
    rows = cube.where(kept(sources))
    per_state = rows.groupBy("fuente", "canal", "estado_especifico").agg(
        F.map_from_entries(F.collect_list(F.struct("fecha_creacion", "cantidad"))).alias("_by_date")
    )
    channels = rows.select("fuente", "canal").distinct()
    grid = channels.select("fuente", "canal", F.explode(states).alias("estado_especifico"))
    joined = grid.join(per_state, ["fuente", "canal", "estado_especifico"], "left").withColumn("_dates", dates)
    values = F.transform(
        F.col("_dates"), lambda d: F.coalesce(F.try_element_at(F.col("_by_date"), d), F.lit(0).cast("long"))
    )
    return joined.select(
        series_key("fuente", "canal").alias("clave"),
        "fuente",
        "canal",
        F.col("estado_especifico").alias("estado"),
        values.alias("valores"),
    )


def channel_day_totals(cube: DataFrame, sources: Sequence[str]) -> DataFrame:
    return (
        cube.where(kept(sources))
        .groupBy("fuente", "canal", "fecha_creacion")
        .agg(
            F.sum("cantidad").alias("total"),
            F.sum(F.when(F.col("estado_especifico") == QUALIFIED_LABEL, F.col("cantidad")).otherwise(0)).alias(
                "calificados"
            ),
        )
    )


def rates(total: str = "total", qualified: str = "calificados") -> list[Column]:
    """Not-qualified count, percentage (2 places) and conversion rate (4 places)."""
    return [
        (F.col(total) - F.col(qualified)).cast("long").alias("no_calificados"),
        dashboard_rate(qualified, total, 100.0, 2).alias("pct_calificados"),
        dashboard_rate(qualified, total, 1.0, 4).alias("cvr"),
    ]


def daily_conversion(cube: DataFrame, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    """Per kept channel and every date of the axis: totals, qualified and rates (zeros filled)."""
    dates = date_axis_array(cube)
    per_day = channel_day_totals(cube, sources)
    by_channel = per_day.groupBy("fuente", "canal").agg(
        F.map_from_entries(F.collect_list(F.struct("fecha_creacion", F.struct("total", "calificados")))).alias("_by_date")
    )
    grid = by_channel.select("fuente", "canal", "_by_date", F.explode(dates).alias("fecha"))
    cell = F.try_element_at(F.col("_by_date"), F.col("fecha"))
    filled = grid.select(
        "fuente",
        "canal",
        "fecha",
        F.coalesce(cell["total"], F.lit(0)).cast("long").alias("total"),
        F.coalesce(cell["calificados"], F.lit(0)).cast("long").alias("calificados"),
    )
    return filled.select(
        series_key("fuente", "canal").alias("clave"), "fuente", "canal", "fecha", "total", "calificados", *rates()
    )


def dropped_rows(checked_counts: DataFrame, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    """Source and channel pairs the series leave out, with their rows and total count."""
    motivo = F.when(~F.coalesce(F.col("fuente").isin(*sources), F.lit(False)), F.lit("fuente")).when(
        ~F.coalesce(F.col("canal").startswith(F.col("fuente")), F.lit(False)), F.lit("canal")
    )
    return (
        checked_counts.withColumn("motivo", motivo)
        .where(F.col("motivo").isNotNull())
        .groupBy("fuente", "canal", "motivo")
        .agg(F.count(F.lit(1)).alias("filas"), F.sum("cantidad").cast("long").alias("cantidad"))
    )


def refresh_summary(counts: DataFrame, refreshed_at: Column | None = None, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    """Rows read, distinct dates, configured sources and the refresh stamp."""
    return counts.agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("fecha_creacion").alias("fechas"),
    ).select(
        "filas",
        "fechas",
        F.array(*[F.lit(s) for s in sources]).alias("fuentes"),
        refresh_stamp(refreshed_at).alias("actualizado"),
    )
