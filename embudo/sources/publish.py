"""Publishing results as whole tables, and the CSV layout of the daily counts.

A published table is a folder of versions, ``<path>/version=<stamp>-<id>``. Each
publish writes a complete new version in one Spark job; the output committer only
moves files into the version folder when the job commits, and ends with a ``_SUCCESS``
marker. Readers take the newest version that has one, so a publish that stopped halfway
leaves them the previous version. A rerun writes a new version with the same content.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMN = "version"


def _new_version() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the new current version of the table at ``path``; returns the version."""
    version = _new_version()
    df.write.mode("errorifexists").format(fmt).save(f"{path.rstrip('/')}/{VERSION_COLUMN}={version}")
    return version


def published_versions(spark: SparkSession, path: str) -> list[str]:
    """The versions that were published whole, the oldest first."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{VERSION_COLUMN}=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or []
    return sorted(status.getPath().getParent().getName().partition("=")[2] for status in found)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet", version: str | None = None) -> DataFrame:
    """The newest (or the given) version of a published table."""
    if version is None:
        versions = published_versions(spark, path)
        if not versions:
            raise FileNotFoundError(f"no published version at {path}")
        version = versions[-1]
    return spark.read.format(fmt).load(f"{path.rstrip('/')}/{VERSION_COLUMN}={version}")


def write_csv_export(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header in a new folder; fails if ``path`` exists.

    Every field is quoted, so line breaks and surrounding spaces are kept. Embedded quotes
    are doubled, as common CSV readers expect."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, columns: list[str], multiline: bool = False) -> DataFrame:
    """Read a CSV export by header name, every column as text.

    Empty fields read as '' rather than NULL, and ``multiline`` accepts quoted
    line breaks (which makes each file unsplittable).
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .csv(path)
    )
    return raw.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in columns])
