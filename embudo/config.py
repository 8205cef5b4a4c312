"""Business configuration: state taxonomy, lead sources, cycle calendar.

Every operator takes these as arguments; the defaults below are the values the
report and the dashboard have always used.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Lead sources the anti-funnel report keeps (exact text; case and spaces matter).
REPORT_SOURCES: tuple[str, ...] = (
    "WEB",
    "Estudio Inmueble",
    "Lead Forms",
    "Broker",
    "Comercial",
    "Propiedades",
)

# Sources the dashboard shows, in display order.
DASHBOARD_SOURCES: tuple[str, ...] = ("WEB", "Lead Forms", "Estudio Inmueble")

# Label of the qualified state in the daily-counts export; it leads the state axis.
QUALIFIED_LABEL = "Calificado"

# Spanish month names, January first, used by the dashboard's month buckets.
SPANISH_MONTHS: tuple[str, ...] = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

# State ids of the recovery diagnosis: out of zone, and the two qualified states.
OUT_OF_ZONE_STATE = 3
QUALIFIED_STATES: tuple[int, ...] = (20, 63)

# Name of the first-assignment event in the funnel event log (exact text).
FIRST_ASSIGNMENT_EVENT = "Primer asignacion"

# Name of the reassignment event in the funnel event log (exact text).
REASSIGNMENT_EVENT = "Reasignacion"

# Current state names that send a lead to pricing rather than to assignment: no
# initial pricing, and no comparable properties to price against.
PRICING_STATES: tuple[str, ...] = ("Sin pricing inicial", "Sin datos para comparar")


@dataclass(frozen=True)
class StateTaxonomy:
    """Maps a lead's state id to a rejection reason and to an outcome.

    The two mappings are deliberately independent: ids 61 and 64 are rejected but
    have no named reason, and unknown ids are pending with an "Otro" reason.
    """

    # State id -> rejection reason, for the states with a named reason.
    reasons: dict[int, str] = field(
        default_factory=lambda: {
            1: "Duplicado",
            3: "Fuera de zona",
            7: "Datos incompletos",
            10: "Precio elevado",
            16: "Antigüedad propiedad",
            33: "Datos de dirección inválidos",
            38: "Inmueble no elegible",
            55: "Tipo propiedad no elegible",
            56: "Zona restringida",
        }
    )
    qualified: tuple[int, ...] = (20, 63)
    pending: tuple[int, ...] = (2, 4, 5, 6, 8, 9, 11, 12, 13, 14, 15)
    rejected: tuple[int, ...] = (1, 3, 7, 10, 16, 33, 38, 55, 56, 61, 64)
    qualified_reason: str = "Calificado"
    pending_reason: str = "Pendiente"
    # Prefix and suffix around the id for states with no named reason.
    other_prefix: str = "Otro (estado_id: "
    other_suffix: str = ")"


DEFAULT_TAXONOMY = StateTaxonomy()

# Outcome labels.
QUALIFIED = "Calificado"
REJECTED = "Rechazado"
PENDING = "Pendiente"


@dataclass(frozen=True)
class Cycle:
    number: int
    start: dt.date
    end: dt.date

    @property
    def label(self) -> str:
        return f"C{self.number} ({self.start:%m-%d} → {self.end:%m-%d})"


def weekly_cycles(first_number: int, first_start: dt.date, count: int, days: int = 7) -> tuple[Cycle, ...]:
    """Consecutive cycles of ``days`` days, numbered from ``first_number``."""
    return tuple(
        Cycle(
            first_number + i,
            first_start + dt.timedelta(days=days * i),
            first_start + dt.timedelta(days=days * i + days - 1),
        )
        for i in range(count)
    )


# The business calendar: cycles 19 to 30, Wednesday to Tuesday, 2026-05-06 to 2026-07-28.
DEFAULT_CYCLES: tuple[Cycle, ...] = weekly_cycles(19, dt.date(2026, 5, 6), 12)

# Label for dates outside every cycle, earlier or later.
OUTSIDE_CYCLES_LABEL = "Anterior"
