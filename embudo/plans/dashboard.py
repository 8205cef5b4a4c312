"""Dashboard jobs: validate the daily-counts export, build the cube, the series,
the rates, the calendar groupings and the two JSON documents.

The refresh reads the export once, validates every row (an invalid row fails
the run before anything is published), aggregates it to the daily cube and
writes the cube to the shared checkpoint folder. Both documents are built from
that one cube and published together as one row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.config import DASHBOARD_SOURCES, DEFAULT_CYCLES, Cycle
from embudo.functions.columns import ntz, refresh_stamp
from embudo.operators import dashboard as dash
from embudo.operators import periods
from embudo.plans.report import lead_daily_counts
from embudo.session import checkpoint_root, materialize, new_work_dir
from embudo.sources import daily_counts as dc
from embudo.sources.publish import publish_snapshot, read_published
from embudo.sources.tables import Source


def _stamp(refreshed_at: dt.datetime | None) -> Column | None:
    return None if refreshed_at is None else ntz(refreshed_at)


def _counts(spark: SparkSession, src: Source, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    return dc.read_daily_counts(spark, src, path=path, fmt=fmt)


def cube_of(spark: SparkSession, src: Source, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    return dash.daily_cube(dc.checked(_counts(spark, src, path, fmt)))


def shared_cube(spark: SparkSession, src: Source, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The cube computed once for jobs that read it several times (axes, maps, labels)."""
    return materialize(cube_of(spark, src, path, fmt))


def daily_counts_typed(
    spark: SparkSession, src: Source, counts_path: str | None = None, counts_format: str = "parquet"
) -> DataFrame:
    """The export with DATE and BIGINT columns; fails on any malformed row."""
    return dc.typed(_counts(spark, src, counts_path, counts_format))


def daily_counts_rejects(spark: SparkSession, src: Source) -> DataFrame:
    """Rows that would make the refresh fail, with the rule they break."""
    return dc.problems(_counts(spark, src))


def daily_cube(spark: SparkSession, src: Source) -> DataFrame:
    return cube_of(spark, src)


def date_axis(spark: SparkSession, src: Source) -> DataFrame:
    return dash.date_axis(cube_of(spark, src))


def state_axis(spark: SparkSession, src: Source) -> DataFrame:
    return dash.state_axis(cube_of(spark, src))


def channels_by_source(spark: SparkSession, src: Source, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    return dash.channels_by_source(cube_of(spark, src), sources)


def dashboard_state_series(spark: SparkSession, src: Source, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    return dash.state_series(shared_cube(spark, src), sources)


def daily_conversion(spark: SparkSession, src: Source, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    return dash.daily_conversion(shared_cube(spark, src), sources)


def date_period_labels(spark: SparkSession, src: Source, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> DataFrame:
    return periods.date_period_labels(cube_of(spark, src), cycles)


def dashboard_period_groups(spark: SparkSession, src: Source, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> DataFrame:
    return periods.period_groups(cube_of(spark, src), cycles)


def period_conversion(
    spark: SparkSession, src: Source, sources: Sequence[str] = DASHBOARD_SOURCES, cycles: Sequence[Cycle] = DEFAULT_CYCLES
) -> DataFrame:
    return periods.period_conversion(shared_cube(spark, src), sources, cycles)


def dropped_dashboard_rows(spark: SparkSession, src: Source, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    return dash.dropped_rows(dc.checked(_counts(spark, src)), sources)


def refresh_summary(spark: SparkSession, src: Source, refreshed_at: dt.datetime | None = None) -> DataFrame:
    return dash.refresh_summary(_counts(spark, src), _stamp(refreshed_at))


# --- documents ----------------------------------------------------------------


def data_document(cube: DataFrame, refreshed_at: Column | None = None, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    """One row, ``datos``: the data document as JSON (non-ASCII text unescaped).

    The parts are rows of one stacked frame that a single aggregate puts together, so
    the series and rates never pass through the Spark driver; only the two axes do.
    """
    by_key = lambda rows, key, value: rows.agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias("m"))
    metrics = F.struct("total", "calificados", "no_calificados", "pct_calificados", "cvr").alias("metrics")
    parts = {
        "fuentes": by_key(dash.channels_by_source(cube, sources), "fuente", "canales"),
        "data": by_key(by_key(dash.state_series(cube, sources).groupBy("clave"), "estado", "valores"), "clave", "m"),
        "porcentajes": by_key(by_key(dash.daily_conversion(cube, sources).groupBy("clave"), "fecha", metrics), "clave", "m"),
    }
    stacked = None
    for name, part in parts.items():
        part = part.withColumnRenamed("m", name)
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    whole = stacked.agg(*[F.first(name, ignorenulls=True).alias(name) for name in parts])
    doc = F.struct(
        dash.date_axis_array(cube).alias("fechas"),
        *parts,
        dash.state_axis_array(cube).alias("estados_orden"),
        refresh_stamp(refreshed_at).alias("actualizado"),
    )
    return whole.select(F.to_json(doc).alias("datos"))


def groupings_document(cube: DataFrame, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> DataFrame:
    """One row, ``agrupaciones``: dates per day and per bucket of each grain, as JSON.

    Each bucket is a two-element array ``[label, [dates]]``; both elements are
    cast to ``variant`` so the mixed array serialises as such.
    """
    names = {"ciclo": "por_ciclo", "semana": "por_semana", "mes": "por_mes", "trimestre": "por_trimestre", "ano": "por_ano"}
    bucket = F.struct("orden", "etiqueta", "fechas")
    pair = lambda x: F.array(x["etiqueta"].cast("variant"), x["fechas"].cast("variant"))
    found = periods.period_groups(cube, cycles).agg(
        *[F.sort_array(F.collect_list(F.when(F.col("grano") == grain, bucket))).alias(name) for grain, name in names.items()]
    )
    fields = [F.transform(name, pair).alias(name) for name in names.values()]
    return found.select(F.to_json(F.struct(dash.date_axis_array(cube).alias("por_dia"), *fields)).alias("agrupaciones"))


def dashboard_data_document(spark: SparkSession, src: Source, refreshed_at: dt.datetime | None = None) -> DataFrame:
    return data_document(shared_cube(spark, src), _stamp(refreshed_at))


def dashboard_groupings_document(spark: SparkSession, src: Source) -> DataFrame:
    return groupings_document(shared_cube(spark, src))


def dashboard_refresh(
    spark: SparkSession,
    src: Source,
    refreshed_at: dt.datetime | None = None,
    counts_path: str | None = None,
    counts_format: str = "parquet",
    publish_to: str | None = None,
) -> DataFrame:
    """Whole refresh: read and validate the export, build both documents from one
    cube, publish them together, and return the published row.

    ``counts_path``/``counts_format`` read a CSV export instead of the table in
    ``src``. The cube is checkpointed to the shared folder, which fixes the read
    both documents use and cuts the lineage before the single-row assembly.
    """
    cube = shared_cube(spark, src, counts_path, counts_format)
    stamp = _stamp(refreshed_at)
    datos = data_document(cube, stamp)
    agrupaciones = groupings_document(cube)
    both = datos.unionByName(agrupaciones, allowMissingColumns=True)
    row = both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("datos", "agrupaciones")])
    path = publish_to or f"{checkpoint_root(spark)}/embudo/published/dashboard"
    version = publish_snapshot(row, path)
    return read_published(spark, path, version=version)


def dashboard_from_leads(
    spark: SparkSession, src: Source, refreshed_at: dt.datetime | None = None, publish_to: str | None = None
) -> DataFrame:
    """Whole route from leads to dashboard: classify every lead, export the daily counts as CSV,
    and refresh the dashboard from that export. A rerun writes a new export and publishes again."""
    export = new_work_dir(spark, "lead_daily_counts")
    lead_daily_counts(spark, src, export_to=export)
    path = publish_to or f"{checkpoint_root(spark)}/embudo/published/dashboard_from_leads"
    return dashboard_refresh(spark, src, refreshed_at, export, "csv", path)
