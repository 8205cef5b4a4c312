"""A ranking of segments by qualified rate in which small segments neither lead nor trail by luck."""

from __future__ import annotations

import math
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.config import QUALIFIED
from embudo.session import materialize

SEGMENT_KEYS = ["fuente", "mkt_channel_medium", "plataforma", "campana"]
WEAKEST, STRONGEST = 1.0, 10_000.0
# Strengths tried in one pass over the segments; each pass narrows the range around the best.
TRIED = 64


def segment_counts(classified: DataFrame) -> DataFrame:
    """Per segment, its leads and its qualified leads, each lead once."""
    good = F.when(F.col("estado_categorizado") == QUALIFIED, F.col("nid"))
    return classified.groupBy(*SEGMENT_KEYS).agg(F.count_distinct("nid").alias("creados"), F.count_distinct(good).alias("calificados"))


def log_rising(x: Column, n: Column) -> Column:
    """``ln(x (x + 1) ... (x + n - 1))`` for ``x > 0``, by Stirling's series for the logarithm of the gamma function."""

    def log_gamma(z: Column) -> Column:
        # The series is exact to double precision from 10 on, so the argument is moved up first.
        up = z + 10
        series = (up - 0.5) * F.log(up) - up + 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
        return series - F.log(reduce(mul, [z + i for i in range(10)]))

    return log_gamma(x + n) - log_gamma(x)


def log_rising_slope(x: Column, n: Column) -> Column:
    """Derivative of :func:`log_rising` by ``x``: ``1/x + 1/(x + 1) + ... + 1/(x + n - 1)``."""

    def digamma(z: Column) -> Column:
        up = z + 10
        series = F.log(up) - 1 / (2 * up) - 1 / (12 * up**2) + 1 / (120 * up**4) - 1 / (252 * up**6)
        return series - reduce(add, [1 / (z + i) for i in range(10)])

    return digamma(x + n) - digamma(x)


def prior_strength(counts: DataFrame, mean: float) -> float:
    """How many leads the common rate ``mean`` weighs in every segment: the value from 1 to 10,000 that makes the counts most likely.

    Rates are taken as drawn from a beta distribution around ``mean``, and the qualified
    leads as binomial. Segments with equal counts are grouped. The first pass tries
    ``TRIED`` strengths at once; the next ones close in on where the likelihood stops rising.
    """
    cells = materialize(counts.groupBy("creados", "calificados").agg(F.count("*").alias("segments")))
    good, bad, n = F.col("calificados"), F.col("creados") - F.col("calificados"), F.col("creados")

    def at_each(tried: list[float], value) -> list[float]:
        strength = F.element_at(F.array(*[F.lit(math.exp(t)) for t in tried]), F.col("at") + 1)
        rows = cells.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(len(tried) - 1))))
        return [r["value"] for r in rows.groupBy("at").agg(F.sum(value(strength) * F.col("segments")).alias("value")).orderBy("at").collect()]

    spread = lambda low, high: [low + (high - low) * i / (TRIED - 1) for i in range(TRIED)]
    tried = spread(math.log(WEAKEST), math.log(STRONGEST))
    likely = at_each(tried, lambda f: log_rising(f * mean, good) + log_rising(f * (1 - mean), bad) - log_rising(f, n))
    # Where the likelihood is flat, the largest strength is taken.
    best = max(i for i, value in enumerate(likely) if value >= max(likely) - 1e-12 * max(1.0, abs(max(likely))))
    low, high = tried[max(0, best - 1)], tried[min(TRIED - 1, best + 1)]
    slope = lambda f: log_rising_slope(f * mean, good) * mean + log_rising_slope(f * (1 - mean), bad) * (1 - mean) - log_rising_slope(f, n)
    while high - low > 1e-10:
        tried = spread(low, high)
        rising = [i for i, value in enumerate(at_each(tried, slope)) if value > -1e-15]
        if not rising or rising[-1] == TRIED - 1:
            return math.exp(high if rising else low)
        low, high = tried[rising[-1]], tried[rising[-1] + 1]
    return math.exp(low)


def segment_rate_ranking(counts: DataFrame) -> DataFrame:
    """Every segment with its own and its adjusted rate, and its place by the latter.

    ``counts`` comes from :func:`segment_counts`. The adjusted rate lies between the segment's own
    rate and that of all leads, and nearer to its own the more leads it has.
    """
    good, total = counts.agg(F.sum("calificados"), F.sum("creados")).first()
    mean = (good or 0) / (total or 1)
    strength = prior_strength(counts, mean) if 0 < mean < 1 else 0.0
    adjusted = 100 * (F.col("calificados") + strength * mean) / (F.col("creados") + strength) if strength else F.lit(100.0 * mean)
    rows = counts.withColumns({"tasa": F.lit(100.0) * F.col("calificados") / F.col("creados"), "tasa_ajustada": adjusted})
    # Only the distinct rates are put in order; the many small segments share a few.
    rates = rows.groupBy("tasa_ajustada").agg(F.count("*").alias("held"))
    above = F.coalesce(F.sum("held").over(Window.orderBy(F.desc("tasa_ajustada")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(rates.select("tasa_ajustada", (above + 1).cast("long").alias("puesto")), "tasa_ajustada").select(
        *SEGMENT_KEYS, "creados", "calificados", "tasa", "tasa_ajustada", "puesto"
    )
