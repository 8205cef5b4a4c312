"""Expected leads per dashboard channel, by exponential smoothing with a weekly season."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embudo.config import DASHBOARD_SOURCES
from embudo.operators.dashboard import kept

HORIZON = 14
# Weeks that are looked back on, and fortnights before the forecast on which the methods are tried.
WEEKS, TRIALS = 40, 6
RECENT_WEEKS = 8
# Part of each new week's difference that a weekday's level takes up.
SMOOTHING = (0.05, 0.1, 0.15, 0.2, 0.3)
RECENT, REPEATED = "media de ocho semanas", "semana anterior"


def channel_series(counts: DataFrame, cutoff: dt.date, sources: Sequence[str] = DASHBOARD_SOURCES) -> DataFrame:
    """``(fuente, canal, totals, started)``: each shown channel's totals of the ``7 * WEEKS`` days before ``cutoff``, the latest first.

    ``counts`` are typed daily counts. Days without rows are 0; ``started`` is how many of the days
    lie after the channel's first row."""
    rows = counts.where(kept(sources) & (F.col("fecha_creacion") < F.lit(cutoff)))
    ago = F.datediff(F.lit(cutoff - dt.timedelta(days=1)), "fecha_creacion")
    daily = rows.groupBy("fuente", "canal", ago.alias("ago")).agg(F.sum("cantidad").alias("n"))
    inside = F.when(F.col("ago") < 7 * WEEKS, F.struct("ago", F.col("n").cast("double").alias("n")))
    series = daily.groupBy("fuente", "canal").agg(F.map_from_entries(F.collect_list(inside)).alias("held"), (F.max("ago") + 1).alias("started"))
    totals = F.transform(F.sequence(F.lit(0), F.lit(7 * WEEKS - 1)), lambda i: F.coalesce(F.get(F.map_values(F.map_filter("held", lambda k, _: k == i)), F.lit(0)), F.lit(0.0)))
    return series.select("fuente", "canal", totals.alias("totals"), F.least("started", F.lit(7 * WEEKS)).alias("started"))


def expected(day: Column, skipped: int, method: str | float) -> Column:
    """The total expected ``day`` days after the end of a series whose latest ``skipped`` days are not known.

    Only totals of the same weekday count, the latest first; each week back is 7 places on. Weeks before
    the channel's first row are left out."""
    first = skipped + 6 - F.pmod(day, F.lit(7))
    weeks = F.greatest(F.ceil((F.col("started") - first) / 7), F.lit(1)).cast("int")
    of_weekday = lambda n: F.transform(F.sequence(F.lit(0), F.least(weeks, F.lit(n)) - 1), lambda w: F.get("totals", first + 7 * w))
    known = F.filter(of_weekday(WEEKS - 1), lambda x: x.isNotNull())
    mean = lambda xs: F.aggregate(xs, F.lit(0.0), lambda s, x: s + x) / F.greatest(F.size(xs), F.lit(1))
    if method == REPEATED:
        return F.coalesce(F.get("totals", first), F.lit(0.0))
    if method == RECENT:
        return mean(F.slice(known, 1, RECENT_WEEKS))
    # The level starts at the mean of all weeks and follows them from the oldest on.
    return F.aggregate(F.reverse(known), mean(known), lambda level, x: level + (x - level) * method)


def forecast_errors(series: DataFrame) -> DataFrame:
    """``(metodo, error)``: the mean squared error of each method over the fortnights before the cutoff, all channels together."""
    methods = [*SMOOTHING, RECENT, REPEATED]
    trials = series.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))))
    parts = []
    for trial in range(1, TRIALS + 1):
        skipped = HORIZON * trial
        real = F.get("totals", F.lit(skipped - 1) - F.col("day"))
        known = trials.where(F.col("started") > skipped)
        parts.append(known.select(*[((expected(F.col("day"), skipped, m) - real) ** 2).alias(str(m)) for m in methods]))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    means = rows.agg(*[F.avg(f"`{m}`").alias(str(m)) for m in methods])
    cells = F.array(*[F.struct(F.lit(str(m)).alias("metodo"), F.col(f"`{m}`").alias("error")) for m in methods])
    return means.select(F.inline(cells))


def channel_forecast(series: DataFrame, errors: dict[str, float | None], cutoff: dt.date) -> DataFrame:
    """The next 14 days of every channel, by the method with the least error so far; without any error known, by the last eight weeks."""
    tried = {m: errors.get(str(m)) for m in (RECENT, *SMOOTHING)}
    method = min((m for m in tried if tried[m] is not None), key=tried.get, default=RECENT)
    days = series.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))))
    return days.select("fuente", "canal", F.date_add(F.lit(cutoff), F.col("day")).alias("fecha"), expected(F.col("day"), 0, method).alias("pronostico"))
