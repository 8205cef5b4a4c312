"""Data-quality audits behind the report's counts.

They explain why the report counts a lead several times (repeated lead rows,
campaign names registered twice, several deals) and which captured campaign
names fall back to raw channel names because they are not registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embudo.operators.joins import left_join_nullable_key


def registered_names(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(F.col("campana_mercadeo_original").alias("_name")).where(F.col("_name").isNotNull()).distinct()


def unregistered_campaigns(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Captured campaign names (not NULL, not '') that match no registered name exactly.

    ``leads`` counts distinct lead ids, so repeated lead rows count once.
    """
    captured = leads.where(F.col("campana_mercadeo").isNotNull() & (F.col("campana_mercadeo") != ""))
    names = registered_names(campaigns)
    unmatched = captured.join(names, captured["campana_mercadeo"] == names["_name"], "left_anti")
    return unmatched.groupBy("campana_mercadeo").agg(
        F.count_distinct("nid").alias("leads"),
        F.min("fecha_creacion").alias("primera"),
        F.max("fecha_creacion").alias("ultima"),
    )


def campaign_registration_conflicts(campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """Campaign names registered more than once, with their channels, platforms and
    the number of distinct leads carrying the name."""
    dup = (
        campaigns.where(F.col("campana_mercadeo_original").isNotNull())
        .groupBy("campana_mercadeo_original")
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.sort_array(F.collect_set("mkt_channel_medium")).alias("canales"),
            F.sort_array(F.collect_set("mkt_platform")).alias("plataformas"),
        )
        .where(F.col("registros") > 1)
    )
    names = dup.select(F.col("campana_mercadeo_original").alias("_name"))
    affected = (
        leads.join(names, leads["campana_mercadeo"] == names["_name"], "left_semi")
        .groupBy(F.col("campana_mercadeo").alias("_name"))
        .agg(F.count_distinct("nid").alias("_leads"))
    )
    out = dup.join(affected, dup["campana_mercadeo_original"] == affected["_name"], "left")
    return out.select(
        "campana_mercadeo_original",
        "registros",
        "canales",
        "plataformas",
        F.coalesce(F.col("_leads"), F.lit(0)).cast("long").alias("leads_afectados"),
    )


def multiplied_leads(leads: DataFrame, campaigns: DataFrame, deals: DataFrame) -> DataFrame:
    """Leads that the report's joins turn into more than one row, and the three factors behind it.

    ``leads`` are the lead rows the report keeps. filas = copias x max(campanas, 1) x max(deals, 1).
    """
    copies = leads.groupBy("nid").agg(F.count("*").alias("copias"), F.first("campana_mercadeo").alias("_cmp"))
    registrations = (
        campaigns.where(F.col("campana_mercadeo_original").isNotNull())
        .groupBy(F.col("campana_mercadeo_original").alias("_name"))
        .agg(F.count("*").alias("_regs"))
    )
    deal_counts = deals.groupBy("nid").agg(F.count("*").alias("_deals"))
    out = left_join_nullable_key(copies, registrations, "_cmp", "_name", spread_by="nid").join(deal_counts, "nid", "left")
    rows = F.col("copias") * F.coalesce("_regs", F.lit(1)) * F.coalesce("_deals", F.lit(1))
    none = F.lit(0).cast("long")
    return out.withColumn("filas", rows).where(F.col("filas") > 1).select(
        "nid", "filas", "copias", F.coalesce("_regs", none).alias("campanas"), F.coalesce("_deals", none).alias("deals")
    )


def area_label_variants(leads: DataFrame) -> DataFrame:
    """Area labels that differ from another label only in case or surrounding
    spaces (such as ' Valle Central' and 'Valle Central'), one row per raw label.

    The area sections group on the raw label, so each such label splits one area
    in two. ``clave`` is the label trimmed and lower-cased, ``leads`` the distinct
    lead ids under the raw label, ``variantes`` how many raw labels share the key
    and ``leads_clave`` the leads of the whole key (a lead id carries one area).
    The window runs over the per-label counts, a handful of rows per key.
    """
    per_label = (
        leads.where(F.col("area_metropolitana").isNotNull())
        .groupBy(F.lower(F.trim("area_metropolitana")).alias("clave"), "area_metropolitana")
        .agg(F.count_distinct("nid").alias("leads"))
    )
    key = Window.partitionBy("clave")
    return (
        per_label.withColumn("variantes", F.count(F.lit(1)).over(key))
        .withColumn("leads_clave", F.sum("leads").over(key))
        .where(F.col("variantes") > 1)
    )
