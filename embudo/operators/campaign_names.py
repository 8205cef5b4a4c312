"""Finds the registered campaign that a misspelt or wrapped campaign name stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 3


def campaign_text(value: Column) -> Column:
    """The ``utm_campaign`` parameter of a captured URL; without one, the whole value."""
    inside = F.regexp_extract(value, "(?s)utm_campaign=([^&]*)", 1)
    return F.when(value.contains("utm_campaign="), inside).otherwise(value)


def _pieces(length: Column) -> Column:
    """``(piece, start, size)`` of a name of this length cut into one piece more than edits are allowed."""
    n = MAX_EDITS + 1
    cut = lambda i: F.floor(length * i / n).cast("int")
    return F.array(*[F.struct(F.lit(i).alias("piece"), cut(i).alias("start"), (cut(i + 1) - cut(i)).alias("size")) for i in range(n)])


def near_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``(texto, nombre, distancia)`` of distinct lower-case texts and names within three edits.

    Three edits leave one of a name's four pieces whole, moved by three characters at most.
    So texts and names meet on (length of the name, piece, its characters), and each pair
    found is measured.
    """
    filed = names.withColumn("length", F.length("nombre")).select("nombre", "length", F.inline(_pieces(F.col("length"))))
    filed = filed.select("nombre", "length", "piece", F.substring("nombre", F.col("start") + 1, F.col("size")).alias("part"))
    lengths = F.sequence(F.greatest(F.length("texto") - MAX_EDITS, F.lit(1)), F.length("texto") + MAX_EDITS)
    asked = texts.select("texto", F.explode(lengths).alias("length")).select("texto", "length", F.inline(_pieces(F.col("length"))))
    asked = asked.select("*", F.explode(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))).alias("shift")).where("start + shift >= 0")
    part = F.substring("texto", F.col("start") + F.col("shift") + 1, F.col("size")).alias("part")
    asked = asked.select("texto", "length", "piece", part).distinct()
    distance = F.levenshtein("texto", "nombre", MAX_EDITS)
    found = asked.join(filed, ["length", "piece", "part"]).select("texto", "nombre", distance.cast("long").alias("distancia"))
    return found.where("distancia >= 0").distinct()


def campaign_name_repair(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per captured name that is not registered: the registered names nearest to it, within three edits, and its leads."""
    names = campaigns.select(F.col("campana_mercadeo_original").alias("registrada")).where("registrada <> ''").distinct()
    captured = leads.where("campana_mercadeo <> ''").groupBy("campana_mercadeo").agg(F.count_distinct("nid").alias("leads"))
    unknown = captured.join(names, F.col("campana_mercadeo") == F.col("registrada"), "left_anti")
    unknown = unknown.withColumn("texto", campaign_text(F.col("campana_mercadeo"))).withColumn("_low", F.lower("texto"))
    lowered = names.withColumn("nombre", F.lower("registrada"))
    near = near_names(unknown.select(F.col("_low").alias("texto")).distinct(), lowered.select("nombre").distinct())
    spelt = near.join(lowered, "nombre").groupBy(F.col("texto").alias("_low"), "distancia").agg(F.collect_set("registrada").alias("_names"))
    best = spelt.groupBy("_low").agg(F.min(F.struct("distancia", F.array_sort("_names").alias("sugerencias"))).alias("_best"))
    none = F.expr("cast(array() as array<string>)")
    return unknown.join(best, "_low", "left").select(
        "campana_mercadeo", "texto", F.col("_best.distancia").alias("distancia"), F.coalesce("_best.sugerencias", none).alias("sugerencias"), "leads"
    )
