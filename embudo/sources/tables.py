"""Input tables with declared schemas, read by column name.

``src`` names where the tables live. It is either a folder holding one Parquet
dataset per table (``<src>/<table>.parquet``) or a mapping from table name to a
path or to a DataFrame. Columns are selected by name and cast to the declared
type; extra columns are ignored and a missing column fails at analysis time.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Source = Union[str, Mapping[str, Union[str, DataFrame]]]

_L, _S, _NTZ, _D = T.LongType(), T.StringType(), T.TimestampNTZType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    # Lead fact table: one row per lead and its current state (copies may repeat).
    "leads": _schema(
        ("nid", _L),
        ("id_negocio", _L),
        ("fecha_creacion", _NTZ),
        ("fecha_a_pricing", _NTZ),
        ("fuente", _S),
        ("area_metropolitana", _S),
        ("id_ultimo_estado", _L),
        ("estado", _S),
        ("campana_mercadeo", _S),
    ),
    # Campaign lookup: campaign name -> channel and platform.
    "campaigns": _schema(
        ("campana_mercadeo_original", _S),
        ("mkt_channel_medium", _S),
        ("mkt_platform", _S),
    ),
    # Sales records; 0..n per lead.
    "deals": _schema(("nid", _L), ("estado", _S), ("owner_id", _L)),
    # State changes of the two business lines.
    "state_history": _schema(
        ("history_id", _L), ("deal_id", _L), ("state_id", _L), ("changed_at", _NTZ), ("loaded_at", _NTZ)
    ),
    "state_history_realty": _schema(
        ("history_id", _L), ("deal_id", _L), ("state_id", _L), ("changed_at", _NTZ), ("loaded_at", _NTZ)
    ),
    # Funnel event log, in arrival order.
    "funnel_events": _schema(
        ("event_id", _L), ("nid", _L), ("event_name", _S), ("event_at", _NTZ), ("ingested_at", _NTZ)
    ),
    # First-assignment mart: at most one row per lead.
    "first_assignments": _schema(("nid", _L), ("dia", _D)),
    # Daily counts export; every column is text, as in the CSV it comes from.
    "daily_counts": _schema(
        ("fecha_creacion", _S), ("fuente", _S), ("canal", _S), ("estado_especifico", _S), ("cantidad", _S)
    ),
}


def table_path(src: Source, name: str) -> str:
    if isinstance(src, Mapping):
        value = src[name]
        if not isinstance(value, str):
            raise TypeError(f"table {name!r} is a DataFrame, not a path")
        return value
    return f"{str(src).rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, src: Source, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = SCHEMAS[name]
    if isinstance(src, Mapping) and isinstance(src.get(name), DataFrame):
        return conform(src[name], schema)
    return conform(spark.read.parquet(table_path(src, name)), schema)


def scan_leads(spark: SparkSession, src: Source) -> DataFrame:
    return read_table(spark, src, "leads")


def scan_campaigns(spark: SparkSession, src: Source) -> DataFrame:
    return read_table(spark, src, "campaigns")


def scan_deals(spark: SparkSession, src: Source) -> DataFrame:
    return read_table(spark, src, "deals")
