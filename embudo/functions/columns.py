"""Column expressions shared by the report, the dashboard and the diagnosis.

All of them are built from Spark's native expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from embudo.config import (
    DEFAULT_CYCLES,
    DEFAULT_TAXONOMY,
    OUTSIDE_CYCLES_LABEL,
    PENDING,
    QUALIFIED,
    REJECTED,
    SPANISH_MONTHS,
    Cycle,
    StateTaxonomy,
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(day: dt.date | dt.datetime) -> Column:
    """A wall-clock timestamp literal (``TIMESTAMP_NTZ``); a date gives its midnight."""
    if isinstance(day, dt.datetime):
        return F.lit(day.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())
    return F.lit(day).cast(T.TimestampNTZType())


def wall_micros(ts: Column | str) -> Column:
    """Microseconds of a wall-clock timestamp since 1970, whatever the session's time zone."""
    ts = _c(ts)
    seconds = F.unix_date(F.to_date(ts)) * F.lit(86_400) + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds.cast("long") * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")


# --- lead enrichment -------------------------------------------------------


def final_state(lead_state: Column | str, deal_state: Column | str) -> Column:
    """For a lead in 'Cierre', the deal's state when it has one; else the lead's state."""
    lead_state, deal_state = _c(lead_state), _c(deal_state)
    return F.when(lead_state == "Cierre", F.coalesce(deal_state, lead_state)).otherwise(lead_state)


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def attribute_channel(source: Column | str, campaign: Column | str, medium: Column | str) -> Column:
    """Marketing channel of a lead; the first rule that holds wins.

    A blank campaign (NULL or '') from Lead Forms is 'Leadform Paid'; any other
    blank campaign is '<source> Direct'; a blank registered medium falls back to
    the captured campaign name; otherwise the registered medium.
    """
    source, campaign, medium = _c(source), _c(campaign), _c(medium)
    return (
        F.when(_blank(campaign) & (source == "Lead Forms"), F.lit("Leadform Paid"))
        .when(_blank(campaign), F.concat(source, F.lit(" Direct")))
        .when(_blank(medium), campaign)
        .otherwise(medium)
    )


def default_platform(platform: Column | str) -> Column:
    """NULL platform becomes 'Sin plataforma'; an empty platform stays ''."""
    return F.coalesce(_c(platform), F.lit("Sin plataforma"))


def normalize_campaign(registered: Column | str, raw: Column | str) -> Column:
    """Registered campaign name, else the captured one, else 'Sin campaña'."""
    return F.coalesce(_c(registered), _c(raw), F.lit("Sin campaña"))


def classify_reason(state_id: Column | str, taxonomy: StateTaxonomy = DEFAULT_TAXONOMY) -> Column:
    """Rejection reason of a state id; unknown ids get 'Otro (estado_id: N)', NULL stays NULL."""
    state_id = _c(state_id)
    expr = None
    for sid, reason in taxonomy.reasons.items():
        expr = (F.when if expr is None else expr.when)(state_id == sid, F.lit(reason))
    expr = expr.when(state_id.isin(*taxonomy.qualified), F.lit(taxonomy.qualified_reason))
    expr = expr.when(state_id.isin(*taxonomy.pending), F.lit(taxonomy.pending_reason))
    other = F.concat(F.lit(taxonomy.other_prefix), state_id.cast("string"), F.lit(taxonomy.other_suffix))
    return expr.otherwise(other)


def classify_outcome(state_id: Column | str, taxonomy: StateTaxonomy = DEFAULT_TAXONOMY) -> Column:
    """'Calificado', 'Rechazado' or 'Pendiente' (also for NULL and unknown ids)."""
    state_id = _c(state_id)
    return (
        F.when(state_id.isin(*taxonomy.qualified), F.lit(QUALIFIED))
        .when(state_id.isin(*taxonomy.rejected), F.lit(REJECTED))
        .otherwise(F.lit(PENDING))
    )


# --- rounding ----------------------------------------------------------------


def report_pct(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` to 2 places, halves away from zero; NULL when ``whole`` is 0.

    Spark's ``round`` on a double rounds its shortest decimal form half up, which is
    the rule of the report's SQL.
    """
    part, whole = _c(part), _c(whole)
    return F.when(whole != 0, F.round(F.lit(100.0) * part / whole, 2))


def dashboard_rate(part: Column | str, whole: Column | str, scale: float = 1.0, digits: int = 4) -> Column:
    """``part / whole * scale`` rounded like the dashboard: exact binary value, halves to even.

    ``format_number`` rounds the exact double with HALF_EVEN, so its text read back
    as a double equals Python's ``round``. 0.0 unless ``whole > 0``.
    """
    part, whole = _c(part), _c(whole)
    value = part.cast("double") / whole.cast("double")
    if scale != 1.0:
        value = value * F.lit(float(scale))
    text = F.regexp_replace(F.format_number(value, digits), ",", "")
    return F.when(whole > 0, text.cast("double")).otherwise(F.lit(0.0))


# --- calendar labels ------------------------------------------------------------


def week_label(day: Column | str) -> Column:
    """Monday on or before the date, as dd/MM (no year)."""
    return F.date_format(F.date_sub(_c(day), F.weekday(_c(day))), "dd/MM")


def week_start(day: Column | str) -> Column:
    """Monday on or before the date."""
    return F.date_sub(_c(day), F.weekday(_c(day)))


def month_label(day: Column | str) -> Column:
    """Spanish month name and year, such as 'Mayo 2026'."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.concat(F.element_at(names, F.month(_c(day))), F.lit(" "), F.year(_c(day)).cast("string"))


def quarter_label(day: Column | str) -> Column:
    """'Q<quarter> <year>', such as 'Q2 2026'."""
    return F.format_string("Q%d %d", F.quarter(_c(day)), F.year(_c(day)))


def cycle_label(day: Column | str, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> Column:
    """Label of the first cycle whose closed interval holds the date, else 'Anterior'.

    The calendar is a short list, so the lookup is a CASE chain evaluated in place
    rather than a range join.
    """
    day = _c(day)
    expr = None
    for cycle in cycles:
        cond = day.between(F.lit(cycle.start), F.lit(cycle.end))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(cycle.label))
    if expr is None:
        return F.lit(OUTSIDE_CYCLES_LABEL)
    return expr.otherwise(F.lit(OUTSIDE_CYCLES_LABEL))


def cycle_label_or_null(day: Column | str, cycles: Sequence[Cycle] = DEFAULT_CYCLES) -> Column:
    """Like :func:`cycle_label`, but NULL outside the calendar."""
    day = _c(day)
    expr = None
    for cycle in cycles:
        cond = day.between(F.lit(cycle.start), F.lit(cycle.end))
        expr = (F.when if expr is None else expr.when)(cond, F.lit(cycle.label))
    return expr if expr is not None else F.lit(None).cast("string")


def series_key(source: Column | str, channel: Column | str) -> Column:
    """Source and channel joined by a vertical bar."""
    return F.concat(_c(source), F.lit("|"), _c(channel))


def refresh_stamp(ts: Column | str | None = None) -> Column:
    """Refresh time to the minute, 'yyyy-MM-dd HH:mm'; the current time by default."""
    ts = F.current_timestamp() if ts is None else _c(ts)
    return F.date_format(ts, "yyyy-MM-dd HH:mm")


# Accented vowels and their plain forms, for matching spelling variants of event names.
ACCENTED = "ÁÉÍÓÚáéíóú"
PLAIN = "AEIOUaeiou"


def event_name_key(name: Column | str) -> Column:
    """An event name with case, surrounding spaces and accents removed, so that
    'Primer asignación' and 'Primer asignacion ' compare equal to 'Primer asignacion'."""
    return F.lower(F.trim(F.translate(_c(name), ACCENTED, PLAIN)))
