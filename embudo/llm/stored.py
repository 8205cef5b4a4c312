"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from embudo.session import new_work_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Unlike a checkpoint, the table's size is then known to the planner, which broadcasts
    it in a join if it is below the session's limit and shuffles it otherwise. With
    ``free_shuffles``, Spark drops the shuffle files of the write at its end, not when the
    driver next collects its garbage.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, job)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    if free_shuffles:
        spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if free_shuffles:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
