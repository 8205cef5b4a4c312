"""Scores pending leads by how likely they are to qualify, learned from leads that are decided."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.config import PENDING, QUALIFIED
from embudo.functions.columns import attribute_channel, classify_outcome
from embudo.operators.enrich import filter_sources
from embudo.operators.joins import left_join_nullable_key
from embudo.operators.recovery import distinct_leads

# What is known of a lead when it is created.
KNOWN = ["fuente", "area", "canal", "plataforma", "campana", "mes", "dia_semana", "hora"]
HASHED = 1 << 14
REGULARISATION = 0.002
# One lead in five is kept from training, to test the model on.
TEST_PART = 5


def lead_features(leads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """``(nid, conjunto, calificado)`` and the known columns, one row per lead of the report's sources."""
    # A name registered more than once stands for its first registration, so leads do not multiply.
    lookup = campaigns.where(F.col("campana_mercadeo_original").isNotNull()).groupBy(F.col("campana_mercadeo_original").alias("_name"))
    lookup = lookup.agg(F.min("mkt_channel_medium").alias("_medium"), F.min("mkt_platform").alias("_platform"))
    rows = left_join_nullable_key(distinct_leads(filter_sources(leads)), lookup, "campana_mercadeo", "_name", spread_by="nid")
    outcome = classify_outcome("id_ultimo_estado")
    part = F.when(outcome == PENDING, "pendiente").when(F.col("nid") % TEST_PART == 0, "prueba").otherwise("aprendizaje")
    text = lambda column: F.coalesce(column.cast("string"), F.lit("(none)"))
    known = {
        "fuente": F.col("fuente"),
        "area": F.col("area_metropolitana"),
        "canal": attribute_channel("fuente", "campana_mercadeo", "_medium"),
        "plataforma": F.col("_platform"),
        "campana": F.lower("campana_mercadeo"),
        "mes": F.month("fecha_creacion"),
        "dia_semana": F.weekday(F.to_date("fecha_creacion")),
        "hora": F.hour("fecha_creacion"),
    }
    label = (outcome == QUALIFIED).cast("double").alias("calificado")
    return rows.select("nid", part.alias("conjunto"), label, *[text(known[name]).alias(name) for name in KNOWN])


def pending_lead_scores(features: DataFrame) -> DataFrame:
    """``(nid, conjunto, probabilidad)`` of pending leads and of the decided ones kept for testing.

    A logistic regression over hashed categories, fitted on the executors. A value that training never
    saw adds nothing or little. If the training leads all ended alike, or there are none,
    every lead gets their smoothed share.
    """
    training, asked = features.where("conjunto = 'aprendizaje'"), features.where("conjunto <> 'aprendizaje'")
    n, good = training.agg(F.count("*"), F.coalesce(F.sum("calificado"), F.lit(0.0))).first()
    if not 0 < good < n:
        return asked.select("nid", "conjunto", F.lit((good + 1) / (n + 2)).alias("probabilidad"))
    hasher = FeatureHasher(inputCols=KNOWN, outputCol="features", numFeatures=HASHED)
    learner = LogisticRegression(labelCol="calificado", regParam=REGULARISATION, standardization=False, maxIter=60)
    model = learner.fit(hasher.transform(training))
    scored = model.transform(hasher.transform(asked))
    return scored.select("nid", "conjunto", vector_to_array("probability")[1].alias("probabilidad"))
