"""Deals documents into shards of equal counts that keep linked documents together.

Documents with the same link value, such as a checksum of the text, are neighbours. Groups
above a quarter of a shard are placed first, the others start in random shards. In every round, groups that are spread over several shards ask to
join the shard that holds most of them, and a shard admits as many as it has room for once
its own leaving documents are gone. Rounds end when no more groups come together. The last
step evens out the counts exactly, moving documents without neighbours first, then whole groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.llm.batches import whole_rows
from embudo.llm.components import connected_components
from embudo.llm.stored import stored

# Part of a shard by which groups may overfill it until the last step moves whole groups on.
SLACK = 0.01
# Documents are linked by runs of that many words.
PASSAGE_WORDS = 8
# Passages that one task counts, if a word has six characters.
COUNTED = 500_000
# Documents that one task numbers at a time, on average.
NUMBERED = 2_000


def _fraction(*columns) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _by_shard(values: dict[int, float]) -> Column:
    """The value of the row's shard; there is one for each shard."""
    return F.element_at(F.array(*[F.lit(values[s]) for s in range(len(values))]), F.col("shard") + 1)


def _counts(rows: DataFrame, shards: int) -> dict[int, int]:
    found = dict(rows.groupBy("shard").count().collect())
    return {s: found.get(s, 0) for s in range(shards)}


def admitted_parts(room: np.ndarray, flows: np.ndarray) -> np.ndarray:
    """The largest part of the rows asking for each shard that it can admit.

    ``flows`` counts the rows that want to go from one shard (row) to another (column).
    A shard's room grows by the rows that leave it, which are those that others admit."""
    parts, asked = np.ones(len(room)), np.maximum(1, flows.sum(0))
    while True:
        fewer = np.clip((room + flows @ parts) / asked, 0, parts)
        if np.abs(parts - fewer).max() < 1e-4:
            return fewer
        parts = fewer


def propagate(linked: DataFrame, quota: list[float]) -> DataFrame:
    """Moves ``(id..., unit, shard)`` rows towards the shard that holds most of their unit.

    A unit moves as a whole, so one that is together stays so. ``quota`` is the number of
    linked rows that each shard takes; the others give way to them in the end. If more ask
    for it than fit, it admits the matching part of the units, chosen at random. Ends when a
    round brings no unit together."""
    shards, before, turn = len(quota), None, 0
    while True:
        cells = linked.groupBy("unit", "shard").agg(F.count("*").alias("n"))
        most = F.max_by("shard", F.struct("n", F.xxhash64(F.lit(turn), "unit", "shard"))).alias("target")
        wish = cells.groupBy("unit").agg(most, F.collect_list(F.struct("shard", "n")).alias("cells"))
        wish = stored(wish.where(F.size("cells") > 1), "sharding")
        split = wish.count()
        if not split or split == before:
            return linked
        flows = np.zeros((shards, shards))
        for shard, target, n in wish.select("target", F.inline("cells")).groupBy("shard", "target").agg(F.sum("n")).collect():
            flows[shard, target] = n if shard != target else 0
        held = _counts(linked, shards)
        parts = admitted_parts(np.array([quota[s] - held[s] for s in range(shards)]), flows)
        admitted = wish.withColumnRenamed("target", "shard").where(_fraction(F.lit(turn), "unit") < _by_shard(dict(enumerate(parts.tolist()))))
        moved = linked.join(admitted.select("unit", F.col("shard").alias("target")), "unit", "left")
        linked = stored(moved.withColumn("shard", F.coalesce("target", "shard")).drop("target"), "sharding")
        before, turn = split, turn + 1


def place_large(sizes: list[float], share: float, shards: int) -> tuple[list[int], list[float]]:
    """A shard for each group, the largest first, and what each shard then holds.

    A group goes to the fullest shard that has room for it, or to the emptiest if none has."""
    held, homes = [0.0] * shards, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [s for s in range(shards) if held[s] + sizes[i] <= share]
        homes[i] = max(fits, key=lambda s: held[s]) if fits else min(range(shards), key=lambda s: held[s])
        held[homes[i]] += sizes[i]
    return homes, held


def balanced_shards(docs: DataFrame, link: str, shards: int, key: str = "doc_id", near: str | None = None) -> DataFrame:
    """The rows of ``docs`` with ``shard``, from 0, and ``slot``, the row's place in its shard, from 0 without gaps.

    The counts of any two shards differ by at most one. Rows with the same ``link`` are
    neighbours; a null ``link`` has none. Only a group larger than a shard is split from the
    start, into as few parts as shards can hold; rows with the same ``near`` share a part. The rows should be narrow, as they are written and read in
    each round; join the texts afterwards. Rows with null or repeated keys are placed like
    any other, and an empty table stays empty. Input columns named ``shard`` or ``slot``, in any case, are replaced.
    """
    rows = whole_rows(docs).select("doc", *[F.col(f"doc.`{c}`").alias(name) for name, c in {"link": link, "id": key, "near": near}.items() if c])
    return _placed(rows, shards).select(*_own_columns(docs), "shard", "slot")


def _placed(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` has the columns ``doc``, ``link``, ``id`` and perhaps ``near``."""
    total = docs.count()
    share = total / shards
    groups = docs.where("link is not null").groupBy("link").agg(F.count("*").alias("linked")).where("linked > 1")
    parts = F.ceil(F.col("linked") / F.lit(max(2, total // shards)))
    groups = stored(groups.withColumn("parts", parts).withColumn("linked", F.col("linked") / F.col("parts")), "sharding")
    unit = lambda part: F.xxhash64("link", part.cast("long"))

    # At most four units for each shard are that large.
    large = groups.where(F.col("linked") > max(2.0, share / 4))
    large = large.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    large = large.select(unit(F.col("part")).alias("unit"), "linked").orderBy("linked", "unit").collect()
    homes, held = place_large([r["linked"] for r in large], share, shards)
    home = docs.sparkSession.createDataFrame([(r["unit"], s) for r, s in zip(large, homes)], "unit long, home int")

    # The others start in the room that is left.
    room = np.maximum(0, share - np.array(held))
    ends = np.cumsum(room) / max(room.sum(), 1e-9)
    at = _fraction(F.lit("start"), *docs.columns)
    start = F.least(F.lit(shards - 1), F.size(F.filter(F.array(*map(F.lit, ends.tolist())), lambda end: end <= at)))
    every = F.xxhash64(*docs.columns)
    pick = F.when(F.col("near").isNotNull(), F.xxhash64("near")).otherwise(every) if "near" in docs.columns else every
    rows = docs.join(groups, "link", "left").withColumn("unit", F.when(F.col("linked").isNotNull(), unit(F.pmod(pick, "parts"))))
    rows = rows.join(F.broadcast(home), "unit", "left").select(*docs.columns, "linked", "unit", F.coalesce("home", start).alias("shard"), F.col("home").isNotNull().alias("placed"))
    rows = stored(rows, "sharding")
    linked = propagate(rows.where("unit is not null and not placed"), (room + share * SLACK).tolist())
    return _even(rows.where("unit is null or placed").unionByName(linked), shards, total)


def _even(rows: DataFrame, shards: int, total: int) -> DataFrame:
    """Numbers the rows of each shard and moves its surplus to the shards that lack rows.

    Rows without neighbours leave first and placed units last. Rows of a unit have consecutive numbers, so that they leave together. A unit that is large
    for one task is numbered in several pieces."""
    whole = [c for c in rows.columns if c not in ("unit", "shard", "linked", "placed")]
    blocks, large = F.lit(max(1, total // shards // NUMBERED)), F.coalesce(F.col("linked") > NUMBERED, F.lit(False))
    rows = rows.withColumns({
        "tied": F.col("unit").isNotNull().cast("int") + F.col("placed").cast("int"),
        "block": F.when(large, F.col("unit")).otherwise(F.pmod(F.coalesce("unit", F.xxhash64(*whole)), blocks)),
        "piece": F.when(large, F.pmod(F.xxhash64(*whole), F.ceil(F.col("linked") / NUMBERED))).otherwise(0),
    }).drop("linked", "placed")
    part = ["shard", "tied", "block", "piece"]
    sizes = stored(rows.groupBy(*part).agg(F.count("*").alias("n")), "sharding")
    before = Window.partitionBy("shard").orderBy(*part[1:]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    inside = Window.partitionBy(*part).orderBy("unit", "id", *[c for c in whole if c != "id"])
    rows = rows.withColumn("slot", F.row_number().over(inside) - 1).join(stored(offsets, "sharding"), part)
    rows = rows.withColumn("slot", (F.col("slot") + F.col("offset")).cast("long"))

    held = {s: 0 for s in range(shards)} | dict(sizes.groupBy("shard").agg(F.sum("n")).collect())
    extra = {s: held[s] - total // shards - (s < total % shards) for s in held}
    # Surplus rows are numbered through all shards; each shard that lacks rows takes a run of these numbers.
    leaving, first, takers, taken = {}, 0, [], 0
    for s in range(shards):
        leaving[s] = first
        first += max(0, extra[s])
        if extra[s] < 0:
            takers.append((taken, s, held[s] - taken))
            taken -= extra[s]
    surplus = _by_shard({s: max(0, extra[s]) for s in held})
    if not takers:
        return rows
    number = F.col("slot") + _by_shard(leaving)
    taker = F.size(F.filter(F.array(*[F.lit(t[0]) for t in takers]), lambda begin: begin <= number))
    goes = F.col("slot") < surplus
    pick = lambda i: F.element_at(F.array(*[F.lit(t[i]) for t in takers]), taker)
    moved = {"shard": F.when(goes, pick(1)).otherwise(F.col("shard")), "slot": F.when(goes, number + pick(2)).otherwise(F.col("slot") - surplus)}
    return rows.withColumns({name: column.cast("int" if name == "shard" else "long") for name, column in moved.items()})


def passages(rows: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """``(id, passage)``: checksums of all runs of ``words`` words of the whole texts of ``(id, text)`` rows, each once a text.

    Shorter texts have none.
    """
    hashed = rows.select("id", F.expr(r"transform(split(text, '\\s+'), w -> xxhash64(w))").alias("words")).where(F.size("words") >= words)
    run = ", ".join(f"words[i + {k}]" for k in range(words))
    runs = F.expr(f"transform(sequence(0, size(words) - {words}), i -> xxhash64({run}))")
    return hashed.select("id", F.explode(F.array_distinct(runs)).alias("passage"))


def repeated_passages(rows: DataFrame) -> DataFrame:
    """The :func:`passages` that more than one row has.

    There is a passage for nearly every word, and most occur once. So they are made twice rather than written: first to
    count them, then to keep the repeated ones. They are dealt out before they are counted, as a task that reads texts
    would otherwise hold all their passages.
    """
    held = passages(rows)
    tasks = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * COUNTED)
    counts = held.select("passage").repartition(tasks, "passage").groupBy("passage").agg(F.count("*").alias("n"))
    repeated = stored(counts.where("n > 1").select("passage"), "sharding", free_shuffles=True)
    return stored(held.join(repeated, "passage", "left_semi"), "sharding", free_shuffles=True)


def common_passages(held: DataFrame, most: float) -> DataFrame:
    """``(passage, documents)``: the passages in more than ``most`` documents, which :func:`text_links` leaves unchained."""
    return held.groupBy("passage").agg(F.count("*").alias("documents")).where(F.col("documents") > most)


def text_links(held: DataFrame, most: float) -> DataFrame:
    """``(id, link, near)`` of the documents that share passages with others, from ``(id, passage)`` rows with long ids.

    Documents that share a passage have the same ``link``, and links chain; ``near`` is the rarest
    passage that a document shares. A passage in more than ``most`` documents chains nothing, as one
    shard cannot hold them all; it links the documents that share nothing else.
    """
    shared = held.groupBy("passage").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    held = stored(held.join(stored(shared, "sharding"), "passage"), "sharding")
    chained = connected_components(held.where(F.col("n") <= most).select(F.col("id").alias("u"), F.col("first").alias("v")))
    near = held.groupBy("id").agg(F.min_by("passage", F.struct("n", "passage")).alias("near"))
    found = near.join(chained.withColumnRenamed("node", "id"), "id", "left")
    return found.select("id", F.coalesce("component", "near").alias("link"), F.when(F.col("component").isNotNull(), F.col("near")).alias("near"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The documents, with their own columns, and their ``shard`` and ``slot``; those that share passages together.

    Every row stays, copies too. Input columns named ``shard`` or ``slot``, in any case, are replaced.
    """
    # Written first, so that the numbers stay the same whenever the rows are read.
    rows = stored(whole_rows(docs).withColumn("id", F.monotonically_increasing_id()), "sharding")
    links = text_links(repeated_passages(rows.select("id", "doc.text")), max(2, rows.count() // shards))
    slim = stored(rows.select("id").join(links, "id", "left"), "sharding")
    placed = stored(balanced_shards(slim, "link", shards, "id", "near").select("id", "shard", "slot"), "sharding")
    return rows.join(placed, "id").select(*_own_columns(docs), "shard", "slot")


def _own_columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
