"""How qualification develops: by cohort age, by time spent in each state, and between two periods."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embudo.config import QUALIFIED, QUALIFIED_STATES
from embudo.functions.columns import ntz, report_pct, wall_micros, week_start
from embudo.operators.history import DEAL_KEYS, sorting_plan, with_previous, with_state
from embudo.operators.report import SOURCE_KEYS

DAY = 86_400_000_000  # microseconds
# Stay lengths are ranked within slots of this length, so no task orders all stays of a state.
SLOT = DAY // 24


def cohort_maturity(leads: DataFrame, history: DataFrame, as_of: dt.date, qualified: Sequence[int] = QUALIFIED_STATES) -> DataFrame:
    """Per weekly cohort and age in weeks, the leads that had qualified by that age.

    A cohort shows only the ages that all its leads have reached by ``as_of``. A lead
    qualifies once, at its deal's earliest qualified row.
    """
    first = history.where(F.col("state_id").isin(*qualified)).groupBy("deal_id").agg(F.min("changed_at").alias("_at"))
    rows = leads.select("nid", "id_negocio", "fecha_creacion").dropDuplicates(["nid"])
    # Leads without a deal would share the NULL key of the join.
    dated = rows.where("id_negocio is not null").join(first, F.col("id_negocio") == F.col("deal_id"), "left")
    dated = dated.select("fecha_creacion", "_at").unionByName(
        rows.where("id_negocio is null").select("fecha_creacion", F.lit(None).cast("timestamp_ntz").alias("_at"))
    )
    weeks = F.floor((wall_micros("_at") - wall_micros("fecha_creacion")) / F.lit(7 * DAY))
    age = F.when(F.col("_at").isNotNull(), F.greatest(weeks + 1, F.lit(1))).cast("long")
    cells = dated.groupBy(week_start(F.to_date("fecha_creacion")).alias("cohorte"), age.alias("_age")).agg(F.count("*").alias("_n"))
    # One entry for each week that a lead took, so the list is as long as the history at most.
    cohorts = cells.groupBy("cohorte").agg(F.sum("_n").alias("leads"), F.collect_list(F.struct("_age", "_n")).alias("_cells"))
    oldest = F.floor(F.datediff(F.lit(as_of), "cohorte") / 7).cast("long") - 1
    aged = cohorts.where(oldest >= 1).withColumn("edad", F.explode(F.sequence(F.lit(1).cast("long"), oldest)))
    by_then = F.filter("_cells", lambda c: c["_age"] <= F.col("edad"))
    done = F.aggregate(by_then, F.lit(0).cast("long"), lambda n, c: n + c["_n"])
    return aged.select("cohorte", "edad", "leads", done.alias("calificados")).withColumn(
        "pct_calificados", report_pct("calificados", "leads")
    )


def stay_starts(history: DataFrame) -> DataFrame:
    """First row of every stay, with the state before it: a stay is a run of one deal's rows with the same state, by time and row id."""
    rows = with_state(history).select(*DEAL_KEYS, "history_id", "changed_at", "state_id")
    tasks, large = sorting_plan(rows, "deal_id")
    # Copies of a row come right after it, so none of them starts a stay.
    paired = with_previous(rows, DEAL_KEYS, ["changed_at", "history_id", "state_id"], ["state_id"], tasks=tasks, large=large)
    return paired.where(~F.col("state_id").eqNullSafe(F.col("prev_state_id")))


def state_stays(history: DataFrame, at: dt.datetime) -> DataFrame:
    """First row of every stay before ``at``."""
    return stay_starts(history.where(F.col("changed_at") < ntz(at))).drop("prev_state_id")


def stay_lengths(stays: DataFrame, at: dt.datetime) -> DataFrame:
    """``(business_line, state_id, abierta, micros)`` of every stay; a deal's last stay is open and lasts until ``at``."""
    tasks, large = sorting_plan(stays, "deal_id")
    # In reverse order, the row before a stay is the stay that follows it.
    order = [F.desc("changed_at"), F.desc("history_id"), F.desc("state_id")]
    paired = with_previous(stays, DEAL_KEYS, order, ["changed_at"], day=F.to_date("changed_at"), tasks=tasks, large=large)
    until = F.coalesce("prev_changed_at", ntz(at))
    return paired.select(
        "business_line",
        "state_id",
        F.col("prev_changed_at").isNull().alias("abierta"),
        (wall_micros(until) - wall_micros("changed_at")).alias("micros"),
    )


def state_dwell_times(lengths: DataFrame) -> DataFrame:
    """Per business line and state: closed and open stays, with exact medians and the 90th percentile in days.

    Slots of an hour show in which slot each wanted rank lies; only the distinct lengths
    of those slots are put in order.
    """
    group = ["business_line", "state_id", "abierta"]
    lengths = lengths.withColumn("_slot", F.floor(F.col("micros") / F.lit(SLOT)))
    slots = lengths.groupBy(*group, "_slot").agg(F.count("*").alias("_held"))
    whole = Window.partitionBy(*group)
    slots = slots.withColumns(
        {
            "_upto": F.sum("_held").over(whole.orderBy("_slot")),
            "_all": F.sum("_held").over(whole),
        }
    ).withColumn("_before", F.col("_upto") - F.col("_held"))
    ranks = F.expr("array((_all + 1) div 2, _all div 2 + 1, (9 * _all + 9) div 10)")
    holds_rank = F.exists(ranks, lambda r: (r > F.col("_before")) & (r <= F.col("_upto")))
    wanted = slots.where(holds_rank).drop("_held", "_upto")
    # At most three slots for each state, however many stays there are.
    inside_wanted = lengths.join(F.broadcast(wanted), [*group, "_slot"])
    values = inside_wanted.groupBy(*group, "_slot", "_all", "_before", "micros").agg(F.count("*").alias("_n"))
    inside = Window.partitionBy(*group, "_slot").orderBy("micros")
    placed = values.withColumns({"_ranks": ranks, "_end": F.col("_before") + F.sum("_n").over(inside)})
    at = lambda i: F.max(F.when((F.col("_ranks")[i] <= F.col("_end")) & (F.col("_ranks")[i] > F.col("_end") - F.col("_n")), F.col("micros")))
    found = placed.groupBy(*group).agg(F.first("_all").alias("_all"), ((at(0) + at(1)) / 2 / DAY).alias("_median"), (at(2) / DAY).alias("_p90"))
    of = lambda is_open, column: F.max(F.when(F.col("abierta") == is_open, F.col(column)))
    return found.groupBy("business_line", "state_id").agg(
        F.coalesce(of(False, "_all"), F.lit(0)).alias("cerradas"),
        F.coalesce(of(True, "_all"), F.lit(0)).alias("abiertas"),
        of(False, "_median").alias("mediana_dias"),
        of(False, "_p90").alias("p90_dias"),
        of(True, "_median").alias("mediana_abierta_dias"),
    )


def period_counts(classified: DataFrame, split: dt.date) -> DataFrame:
    """Per source and channel, all and qualified rows created before ``split`` and from it on."""
    now, good = F.col("fecha_creacion") >= F.lit(split), F.col("estado_categorizado") == QUALIFIED
    return classified.groupBy(*SOURCE_KEYS).agg(
        F.count_if(~now).alias("creados_antes"),
        F.count_if(now).alias("creados_ahora"),
        F.count_if(~now & good).alias("_good_before"),
        F.count_if(now & good).alias("_good_now"),
    )


def qualification_change_drivers(counts: DataFrame) -> DataFrame:
    """Splits the change of the overall qualified rate into each channel's own rate and its share of the rows.

    ``counts`` comes from :func:`period_counts`. The effects of all rows add up to the
    change of the overall rate; they are NULL if either period has no rows. A channel that
    is new counts as if it had had the overall rate before.
    """
    total = lambda column: counts.agg(F.sum(column)).scalar()
    before, now, good = total("creados_antes"), total("creados_ahora"), total("_good_before")
    rate = lambda part, whole: F.when(whole > 0, F.lit(100.0) * part / whole)
    rows = counts.withColumns(
        {
            "tasa_antes": rate(F.col("_good_before"), F.col("creados_antes")),
            "tasa_ahora": rate(F.col("_good_now"), F.col("creados_ahora")),
            "_overall": rate(good, before),
            "_share_before": F.when(before > 0, F.col("creados_antes") / before),
            "_share_now": F.when(now > 0, F.col("creados_ahora") / now),
        }
    )
    base = F.coalesce("tasa_antes", "_overall")
    own = F.when(F.col("creados_ahora") == 0, F.lit(0.0)).otherwise(F.col("_share_now") * (F.col("tasa_ahora") - base))
    mix = (F.col("_share_now") - F.col("_share_before")) * (base - F.col("_overall"))
    both = F.col("_share_now").isNotNull() & F.col("_share_before").isNotNull()
    return rows.select(
        *SOURCE_KEYS, "creados_antes", "creados_ahora", "tasa_antes", "tasa_ahora",
        F.when(both, own).alias("efecto_tasa"), F.when(both, mix).alias("efecto_mezcla"),
    )
