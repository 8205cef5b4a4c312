"""Resolves "not modified" records of a web archive to the full responses they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embudo.llm.stored import stored

# Headers that describe the stored body. A "not modified" answer cannot change them.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
# One address is fetched a bounded number of times in a slot of this many seconds.
SLOT_SECONDS = 3600


def canonical_url(url: Column) -> Column:
    """The address without scheme, ``www.``, default port, fragment and a final slash, host in lower case and query in order."""
    parts = lambda group: F.regexp_extract(url, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[wW]{3}\.)?([^/?#:]*)(:[0-9]+)?([^?#]*)(?:\?([^#]*))?", group)
    port = F.when(parts(2).isin(":80", ":443"), "").otherwise(parts(2))
    query = F.array_join(F.array_sort(F.split(parts(4), "&")), "&")
    path = F.regexp_replace(parts(3), "/+$", "")
    return F.concat(F.lower(parts(1)), port, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _named(headers: Column) -> Column:
    """Header entries with names in lower case; none for null."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("name"), e["value"].alias("value")))
    return F.coalesce(entries, F.expr("cast(array() as array<struct<name: string, value: string>>)"))


def _last_of_each(entries: Column) -> Column:
    """A map of the entries; of several with one name the last counts."""
    names = F.array_distinct(F.transform(entries, lambda e: e["name"]))
    last = lambda name: F.element_at(F.filter(entries, lambda e: e["name"] == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, last))


def merged_headers(response: Column, revisit: Column) -> Column:
    """The response's headers, updated by those of the revisit that do not describe the body."""
    news = F.filter(_named(revisit), lambda e: ~e["name"].isin(*BODY_HEADERS))
    return _last_of_each(F.concat(_named(response), news))


def _validators_agree(response: Column, revisit: Column) -> Column:
    """Entity tags decide if both have one, else modification dates; without either in common nothing speaks against it."""
    of = lambda headers, name: F.try_element_at(F.filter(_named(headers), lambda e: e["name"] == name), F.lit(-1))["value"]
    tag = lambda headers: F.regexp_replace(of(headers, "etag"), "^W/", "")
    return F.coalesce(tag(response) == tag(revisit), of(response, "last-modified") == of(revisit, "last-modified"), F.lit(True))


def latest_earlier_response(records: DataFrame) -> DataFrame:
    """``(record_id, refers_to)`` of every revisit: the latest response strictly before it with its canonical URL, or null.

    An address's history is cut into time slots, so that one that is fetched very often is
    not sorted in one task. A revisit without a response earlier in its slot takes the last
    one of the slots before. Of responses at the same instant the largest id counts.
    """
    slot = F.floor(F.unix_timestamp(F.col("fetched_at").cast("timestamp")) / SLOT_SECONDS)
    events = records.select("record_id", "kind", "fetched_at", canonical_url(F.col("url")).alias("site"), slot.alias("slot"))
    events = events.where("site is not null and fetched_at is not null")
    response = F.when(F.col("kind") == "response", F.struct("fetched_at", "record_id"))
    slots = events.groupBy("site", "slot").agg(F.max(response).alias("last"))
    sooner = Window.partitionBy("site").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = stored(slots.select("site", "slot", F.max("last").over(sooner).alias("carried")).where("carried is not null"), "revisits")
    order = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    within = Window.partitionBy("site", "slot").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("own", F.max(response).over(within)).where("kind = 'revisit'")
    return found.join(carried, ["site", "slot"], "left").select("record_id", F.coalesce("own", "carried")["record_id"].alias("refers_to"))


def _one_of_each(responses: DataFrame) -> DataFrame:
    """The responses without repeated rows; only those that repeat are shuffled with their bodies."""
    repeated = stored(responses.groupBy("record_id").count().where("count > 1").select("record_id"), "revisits")
    once = responses.join(repeated, "record_id", "left_anti")
    return once.unionByName(responses.join(repeated, "record_id", "left_semi").dropDuplicates(["record_id"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit with the response it confirms, and that response's body under merged headers.

    ``records`` holds ``record_id, kind ('response' or 'revisit'), url, fetched_at, status,
    headers (a map), payload``; ids are unique apart from repeated rows, of which one
    counts. ``outcome`` is ``resolved``, ``no earlier response`` (also if the URL or time is
    null) or ``validators differ``; without a resolution ``status``, ``headers`` and
    ``payload`` are the revisit's own. ``refers_to`` names the response that was found.
    Other columns of the input are ignored.
    """
    revisits = records.where("kind = 'revisit' and record_id is not null").dropDuplicates(["record_id"])
    links = latest_earlier_response(records.where("record_id is not null")).groupBy("record_id").agg(F.max("refers_to").alias("refers_to"))
    asked = stored(revisits.select("record_id", "url", "fetched_at", "status", "headers", "payload").join(links, "record_id", "left"), "revisits")
    full = _one_of_each(records.where("kind = 'response'")).select(
        F.col("record_id").alias("refers_to"),
        F.col("status").alias("full_status"),
        F.col("headers").alias("full_headers"),
        F.col("payload").alias("full_payload"),
    )
    # Revisits without a response would share the null key of a join.
    none = asked.where("refers_to is null").withColumn("outcome", F.lit("no earlier response"))
    found = asked.where("refers_to is not null").join(full, "refers_to")
    agree = _validators_agree(F.col("full_headers"), F.col("headers"))
    columns = {"status": F.col("full_status"), "headers": merged_headers(F.col("full_headers"), F.col("headers")), "payload": F.col("full_payload")}
    found = found.withColumn("outcome", F.when(agree, "resolved").otherwise("validators differ"))
    found = found.withColumns({name: F.when(F.col("outcome") == "resolved", c).otherwise(F.col(name)) for name, c in columns.items()})
    return found.select("record_id", "url", "fetched_at", "outcome", "refers_to", "status", "headers", "payload").unionByName(
        none.select("record_id", "url", "fetched_at", "outcome", "refers_to", "status", "headers", "payload")
    )
