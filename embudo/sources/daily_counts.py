"""The daily-counts export: reading, validation and typing.

The export is text (a CSV file, or the same columns stored as strings). A row is
valid when ``fecha_creacion`` is a real calendar date written ``yyyy-MM-dd`` and
``cantidad`` is a decimal integer (optional sign, digits, surrounding
whitespace). The dashboard refuses to run on an invalid row; :func:`checked`
makes the Spark job fail on the first one it meets, so nothing downstream is
written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.sources.publish import read_csv_export
from embudo.sources.tables import SCHEMAS, Source, read_table

COLUMNS = ["fecha_creacion", "fuente", "canal", "estado_especifico", "cantidad"]

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COUNT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def read_daily_counts(spark: SparkSession, src: Source | None = None, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the export as text columns, by header name.

    ``fmt='csv'`` reads a UTF-8 CSV export at ``path`` (empty fields become '',
    doubled quotes are unescaped); otherwise the ``daily_counts`` table of ``src``.
    """
    if fmt == "csv":
        if path is None:
            raise ValueError("a CSV export needs a path")
        return read_csv_export(spark, path, COLUMNS, multiline=True)
    if path is not None:
        return read_table(spark, {"daily_counts": path}, "daily_counts")
    return read_table(spark, src, "daily_counts")


def valid_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` with four, two and two digits, and a real calendar date."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(_DATE_TEXT) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def valid_count(text: Column | str) -> Column:
    """Optional sign and decimal digits, whitespace allowed around them."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.rlike(_COUNT_TEXT), F.lit(False))


def _count_value(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "").cast("long")


def problems(counts: DataFrame) -> DataFrame:
    """Rows that break a rule, unchanged, with ``problema`` = 'fecha' or 'cantidad'."""
    problem = F.when(~valid_date("fecha_creacion"), F.lit("fecha")).when(~valid_count("cantidad"), F.lit("cantidad"))
    return counts.select(*COLUMNS, problem.alias("problema")).where(F.col("problema").isNotNull())


def checked(counts: DataFrame) -> DataFrame:
    """Text columns kept as they are, ``cantidad`` as BIGINT; the job fails on an invalid row.

    The rules are a filter, so they hold even if the result is only counted.
    """

    def refused(column: str) -> Column:
        return F.raise_error(F.concat(F.lit(f"daily counts: bad {column} "), F.coalesce(F.col(column), F.lit("NULL")))).cast("boolean")

    valid = F.when(~valid_date("fecha_creacion"), refused("fecha_creacion")).when(~valid_count("cantidad"), refused("cantidad"))
    count = F.when(valid_count("cantidad"), _count_value(F.col("cantidad")))
    return counts.where(valid.otherwise(F.lit(True))).select(*COLUMNS[:-1], count.alias("cantidad"))


def typed(counts: DataFrame) -> DataFrame:
    """The export typed: DATE and BIGINT; the job fails on an invalid row."""
    return checked(counts).withColumn("fecha_creacion", F.try_to_date("fecha_creacion", "yyyy-MM-dd"))


TEXT_SCHEMA = SCHEMAS["daily_counts"]
