"""Streaming jobs fed file by file in arrival order, stopped, restarted and replayed."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
from functools import reduce

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from embudo.operators import assignments
from embudo.operators.recovery import recovered_leads
from embudo.plans import dashboard, recovery
from embudo.streaming import daily_cube as cube_stream
from embudo.streaming import first_assignment as mart_stream
from embudo.streaming import reassignments as reassignment_stream
from embudo.streaming import recovery as recovery_stream
from tests.compare import diff, rows_of_spark

WINDOW = {"start": dt.date(2026, 7, 8), "end": dt.date(2026, 7, 21)}


def split_by_arrival(source: str, target: str, name: str, order: str | None, parts: int) -> list[str]:
    """Write ``parts`` files of ``name`` into ``target`` in arrival order; returns their paths."""
    table = pq.read_table(source)
    if order:
        table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    os.makedirs(target, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target}/{name}-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def stage(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for path in paths:
        os.link(path, f"{folder}/{os.path.basename(path)}")


def forget_last_commit(checkpoint: str) -> None:
    """Make the next start replay the last micro-batch, as after a crash before its commit."""
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


def test_first_assignment_stream_restart_and_replay(spark, sf001, scratch):
    files = split_by_arrival(f"{sf001}/funnel_events.parquet", f"{scratch}/all", "funnel_events", "ingested_at", 6)
    live, mart, ck = f"{scratch}/live", f"{scratch}/mart", f"{scratch}/ck"
    src = {"funnel_events": live}
    stage(files[:2], live)
    mart_stream.first_assignment_stream(spark, src, mart_path=mart, checkpoint=ck, max_files_per_trigger=1)
    stage(files[2:], live)
    forget_last_commit(ck)
    result = mart_stream.first_assignment_stream(spark, src, mart_path=mart, checkpoint=ck, max_files_per_trigger=1)
    expected = assignments.first_assignment_mart(spark.read.parquet(f"{sf001}/funnel_events.parquet"))
    assert not diff(rows_of_spark(result), rows_of_spark(expected))


def test_recovery_stream_with_late_rows(spark, sf001, scratch):
    src, files = {}, {}
    for table in ("state_history", "state_history_realty"):
        files[table] = split_by_arrival(f"{sf001}/{table}.parquet", f"{scratch}/all/{table}", table, "loaded_at", 4)
        src[table] = f"{scratch}/live/{table}"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for table in src:
        stage(files[table][:2], src[table])
    recovery_stream.recovery_detection_stream(spark, src, table_path=out, checkpoint=ck, max_files_per_trigger=1, **WINDOW)
    for table in src:
        stage(files[table][2:], src[table])
    forget_last_commit(ck)
    result = recovery_stream.recovery_detection_stream(
        spark, src, table_path=out, checkpoint=ck, max_files_per_trigger=1, **WINDOW
    )
    expected = recovery.recovered_leads(spark, sf001, **WINDOW)
    assert not diff(rows_of_spark(result), rows_of_spark(expected))


def test_daily_cube_stream_restart_and_failure(spark, sf001, scratch):
    files = split_by_arrival(f"{sf001}/daily_counts.parquet", f"{scratch}/all", "daily_counts", None, 3)
    live, cube, ck = f"{scratch}/live", f"{scratch}/cube", f"{scratch}/ck"
    src = {"daily_counts": live}
    stage(files[:1], live)
    cube_stream.daily_cube_stream(spark, src, cube_path=cube, checkpoint=ck, max_files_per_trigger=1)
    stage(files[1:], live)
    result = cube_stream.daily_cube_stream(spark, src, cube_path=cube, checkpoint=ck, max_files_per_trigger=1)
    assert not diff(rows_of_spark(result), rows_of_spark(dashboard.daily_cube(spark, sf001)))

    # A malformed count in a new export fails the stream, as it fails the refresh.
    bad = pq.read_table(files[0]).slice(0, 1)
    bad = bad.set_column(bad.schema.get_field_index("cantidad"), "cantidad", [["5.0"]])
    pq.write_table(bad, f"{live}/daily_counts-bad.parquet")
    with pytest.raises(Exception, match="daily counts: bad cantidad"):
        cube_stream.daily_cube_stream(spark, src, cube_path=cube, checkpoint=ck)


def test_recovery_log_in_any_arrival_order(spark):
    # Made-up histories: whatever the order and the batches, the log gives each deal's
    # earliest qualified instant strictly after its earliest out-of-zone one.
    rng = random.Random(3)
    rows = [(deal, "main", rng.choice([3, 20, 63]), dt.datetime(2026, 7, 8, rng.randrange(24))) for deal in range(150) for _ in range(rng.randrange(7))]
    expected = {}
    for deal in range(150):
        zone = min((at for d, _, state, at in rows if d == deal and state == 3), default=dt.datetime.max)
        later = [at for d, _, state, at in rows if d == deal and state != 3 and at > zone]
        if later:
            expected[deal] = min(later)
    rng.shuffle(rows)
    batches = [spark.createDataFrame(rows[i::3], recovery_stream.LOG_SCHEMA) for i in range(3)]
    log = reduce(DataFrame.unionByName, [recovery_stream.reduced(b) for b in [*batches, batches[0]]])
    got = {r["deal_id"]: r["recovered_at"] for r in recovered_leads(log, **WINDOW).collect()}
    assert got == expected


@pytest.mark.parametrize("parts", [1, 4])
def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch, parts):
    for name in ("funnel_events", "state_history", "state_history_realty", "daily_counts"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
    same = [
        (mart_stream.first_assignment_stream, recovery.first_assignment_mart, {}),
        (recovery_stream.recovery_detection_stream, recovery.recovered_leads, WINDOW),
        (cube_stream.daily_cube_stream, dashboard.daily_cube, {}),
    ]
    for stream, batch, options in same:
        rows = rows_of_spark(stream(spark, scratch, **options))
        assert rows and not diff(rows, rows_of_spark(batch(spark, sf0001, **options)))


def test_stream_of_a_missing_table_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        cube_stream.daily_cube_stream(spark, scratch)


def test_reassignments_meet_recoveries_whichever_comes_first(spark, sf001, scratch):
    orders = {"state_history": "loaded_at", "state_history_realty": "loaded_at", "funnel_events": "ingested_at"}
    files = {name: split_by_arrival(f"{sf001}/{name}.parquet", f"{scratch}/all/{name}", name, order, 3) for name, order in orders.items()}
    src = {name: f"{scratch}/live/{name}" for name in files} | {"leads": f"{sf001}/leads.parquet"}
    options = {"table_path": f"{scratch}/out", "checkpoint": f"{scratch}/ck", "max_files_per_trigger": 1, **WINDOW}
    for name in files:
        stage(files[name][:2], src[name])
    reassignment_stream.assignments_after_recovery_stream(spark, src, **options)
    for name in files:
        stage(files[name][2:], src[name])
    forget_last_commit(f"{scratch}/ck/pairs")
    found = reassignment_stream.assignments_after_recovery_stream(spark, src, **options)
    events = spark.read.parquet(f"{sf001}/funnel_events.parquet").where("event_name = 'Reasignacion'").distinct()
    leads = spark.read.parquet(f"{sf001}/leads.parquet").selectExpr("nid", "id_negocio as deal_id").distinct()
    wanted = recovery.recovered_leads(spark, sf001, **WINDOW).join(leads, "deal_id").join(events, "nid")
    wanted = wanted.where("event_at > recovered_at and event_at <= recovered_at + interval 30 days")
    rows = rows_of_spark(found)
    assert rows and not diff(rows, rows_of_spark(wanted.select(found.columns)))
