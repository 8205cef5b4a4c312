"""State-history operators: stacking the business lines, previous-row lookups,
transitions, and a deal's state at an instant.

One deal may hold a large share of all history rows, so nothing here sorts or
collects a whole deal in one task:

- aggregates are plain ``groupBy`` with map-side combining;
- the states at a deal's latest instant are gathered per (deal, instant), which
  spreads a big deal over many partitions, and then reduced to one row per deal;
- the previous row of a deal is found per (deal, day) with a window; only each
  day's first and last rows go through a per-deal window, so a deal contributes
  at most two rows per day there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.functions.columns import ntz

DEAL_KEYS = ["deal_id", "business_line"]
# Rows that one task sorts at a time, on average.
SORTED_ROWS = 250_000
# Groups of keys, by hash, in which rows are counted to find keys with very many of them.
KEY_GROUPS = 10_000
HISTORY_COLUMNS = ["history_id", "deal_id", "state_id", "changed_at", "loaded_at", "business_line"]


def combine_histories(frames_by_line: dict[str, DataFrame]) -> DataFrame:
    """Stack the business lines' histories with a ``business_line`` tag; nothing is
    filtered or deduplicated."""
    out = None
    for line, frame in frames_by_line.items():
        tagged = frame.withColumn("business_line", F.lit(line))
        out = tagged if out is None else out.unionByName(tagged)
    return out.select(*HISTORY_COLUMNS)


def with_state(history: DataFrame) -> DataFrame:
    """Rows with a known state."""
    return history.where(F.col("state_id").isNotNull())


def sorting_tasks(rows: DataFrame) -> int:
    """How many tasks should sort ``rows``, so that the memory of each stays the same however many there are."""
    return 1 + rows.count() // SORTED_ROWS


def key_group(key: str) -> Column:
    """The group, of ``KEY_GROUPS``, in which rows of ``key`` are counted."""
    return F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS))


def sorting_plan(rows: DataFrame, key: str, task_rows: int | None = None) -> tuple[int, Column]:
    """How many tasks should sort ``rows``, and whether a row's ``key`` has too many rows to be sorted by one task.

    Each task gets ``task_rows`` rows on average, by default ``SORTED_ROWS``. Most keys have few rows, and those need no splitting. A few small keys count as large because they share a group
    with a large one. However many rows there are, one count for each of the ``KEY_GROUPS`` groups is collected.
    """
    held = {r["key_group"]: r["count"] for r in rows.groupBy(key_group(key).alias("key_group")).count().collect()}
    total, task_rows = sum(held.values()), task_rows or SORTED_ROWS
    most = max(task_rows // 100, 2 * total // KEY_GROUPS)
    return 1 + total // task_rows, key_group(key).isin([g for g, n in held.items() if n > most])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    carry: Sequence[str],
    day: Column | str | None = None,
    tasks: int | None = None,
    large: Column | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of
    the same ``keys``, in ``order`` (which must be unique within the keys and start
    with the timestamp the ``day`` bucket is taken from).

    A window per (keys, day) gives every row but the day's first its previous row.
    Only the first and last row of each day then go through a window per ``keys``,
    where the row before a day's first row is the previous day's last one. A large
    deal thus contributes at most two rows per day to the per-deal window, and
    the two parts are stacked rather than joined.

    ``day`` may name a column that already holds the bucket, so a caller that has
    partitioned by (keys, day) keeps that partitioning. ``tasks`` sets how many tasks
    sort the rows (see :func:`sorting_tasks`); by default Spark chooses. In a descending ``order``, the previous row is the next in
    time; ``day`` must then be given.

    ``large`` tells by the keys which of them have many rows (see :func:`sorting_plan`). Only those are split by day then, and the
    rows of all others are shuffled once. A bucket column named by ``day`` must be NULL for the others.
    """
    large = F.lit(True) if large is None else large
    keys, order, carry = list(keys), list(order), list(carry)
    if isinstance(day, str):
        df = df.withColumnRenamed(day, "_day") if day != "_day" else df
    else:
        df = df.withColumn("_day", F.when(large, F.to_date(F.col(order[0])) if day is None else day))
        df = df.repartition(tasks, *keys, "_day") if tasks else df
    in_day = Window.partitionBy(*keys, "_day").orderBy(*order)
    rows = df.withColumns(
        {
            **{f"prev_{c}": F.lag(c).over(in_day) for c in carry},
            "_first": F.lag(F.lit(1)).over(in_day).isNull(),
            "_last": F.lead(F.lit(1)).over(in_day).isNull(),
        }
    )
    inner = rows.where(~(large & F.col("_first")))
    across = Window.partitionBy(*keys).orderBy(*order)
    ends = rows.where(large & (F.col("_first") | F.col("_last")))
    firsts = (
        (ends.repartition(tasks, *keys) if tasks else ends)
        .withColumns({f"prev_{c}": F.lag(c).over(across) for c in carry})
        .where(F.col("_first"))
    )
    return inner.unionByName(firsts).drop("_day", "_first", "_last")


def transition_counts(history: DataFrame) -> DataFrame:
    """Consecutive state pairs per deal (ordered by time, then row id), counted per
    business line: transitions and distinct deals."""
    rows = with_state(history).select(*DEAL_KEYS, "history_id", "changed_at", "state_id")
    # Repeated rows are exact copies. Dropping them inside the (deal, day)
    # partitioning that the previous-row window needs anyway shuffles the history
    # once instead of twice.
    tasks = sorting_tasks(rows)
    rows = rows.withColumn("_day", F.to_date("changed_at")).repartition(tasks, *DEAL_KEYS, "_day").dropDuplicates()
    paired = with_previous(rows, DEAL_KEYS, ["changed_at", "history_id"], ["state_id"], day="_day", tasks=tasks)
    pairs = paired.where(F.col("prev_state_id").isNotNull())
    return pairs.groupBy("business_line", F.col("prev_state_id").alias("desde"), F.col("state_id").alias("hacia")).agg(
        F.count(F.lit(1)).alias("transiciones"),
        F.count_distinct("deal_id").alias("deals"),
    )


def states_at_latest(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: the latest ``changed_at`` and the sorted distinct states at it."""
    keys = list(keys)
    at = with_state(history).groupBy(*keys, "changed_at").agg(F.sort_array(F.collect_set("state_id")).alias("state_ids"))
    latest = at.groupBy(*keys).agg(F.max(F.struct("changed_at", "state_ids")).alias("_last"))
    return latest.select(*keys, "_last.changed_at", "_last.state_ids")


def state_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Each deal's state at ``at``: latest change at or before it, whenever loaded."""
    return states_at_latest(history.where(F.col("changed_at") <= ntz(at)), DEAL_KEYS)


def current_state_drift(history: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads whose stored state id is NULL or not among the states at the latest
    instant of their deal's history (both lines)."""
    last = states_at_latest(history, ["deal_id"])
    distinct_leads = leads.where(F.col("id_negocio").isNotNull()).dropDuplicates(["nid"])
    joined = distinct_leads.join(last, distinct_leads["id_negocio"] == last["deal_id"], "inner")
    drift = F.col("id_ultimo_estado").isNull() | ~F.array_contains("state_ids", F.col("id_ultimo_estado"))
    return joined.where(drift).select(
        "nid",
        "id_negocio",
        "id_ultimo_estado",
        F.col("state_ids").alias("ultimos"),
        F.col("changed_at").alias("ultimo_cambio"),
    )
