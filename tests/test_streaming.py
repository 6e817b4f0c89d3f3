"""Streams over invented export files: quarantine, restart without loss or repeats, idempotent replay."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from encore.plans import stream_jobs
from encore.streaming import purchase_counts, tickets
from encore.tables import CONCERTS, SUBSCRIPTIONS, TICKETS

# Invented ticket rows: good, repeated, blank account, missing season, missing set.
TICKET_ROWS = [("A", "1", 2.0, None, "S1", "Peninsula", 1, "no"), ("A", "1", 2.0, None, "S1", "Peninsula", 1, "no"),
               ("  ", "2", 1.0, None, "S1", "Peninsula", 1, "no"), ("B", "3", 1.0, None, None, "Peninsula", 1, "no"),
               ("C", "4", 1.0, None, "S1", None, None, "yes"), ("D", "GA", 1.0, None, None, None, 2, "no")]


def write_batch(spark, rows, schema, folder, name):
    """Land one export file in the watched folder: write it aside, then move it in whole."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{os.path.basename(folder)}-{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    (part,) = glob.glob(os.path.join(staging, "part-*.parquet"))
    os.rename(part, os.path.join(folder, f"{name}.parquet"))


def test_ticket_ingest_restart_is_exactly_once(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    os.makedirs(source)
    write_batch(spark, TICKET_ROWS[:3], TICKETS, source, "part1")
    args = (spark, source, f"{out}/t", f"{out}/q", f"{out}/ck")
    tickets.start_ticket_ingest(*args, file_glob="*.parquet").awaitTermination()
    write_batch(spark, TICKET_ROWS[3:], TICKETS, source, "part2")
    tickets.start_ticket_ingest(*args, file_glob="*.parquet").awaitTermination()
    tickets.start_ticket_ingest(*args, file_glob="*.parquet").awaitTermination()
    good = tickets.read_tickets(spark, f"{out}/t")
    bad = tickets.read_quarantine(spark, f"{out}/q")
    assert good.count() + bad.count() == len(TICKET_ROWS)
    assert sorted(r.account_id for r in good.collect()) == ["A", "A"]
    reasons = sorted((r.account_id, r.reason) for r in bad.collect())
    assert reasons == [("  ", "missing account_id"), ("B", "missing season"), ("C", "missing set"),
                       ("D", "missing season")]


def test_replayed_ticket_batch_changes_nothing(spark, tmp_path):
    batch = spark.createDataFrame(TICKET_ROWS, TICKETS)
    for _ in range(2):
        tickets.write_ticket_batch(batch, 0, str(tmp_path / "t"), str(tmp_path / "q"))
    assert tickets.read_tickets(spark, str(tmp_path / "t")).count() == 2
    assert tickets.read_quarantine(spark, str(tmp_path / "q")).count() == 4


def test_ticket_batch_is_not_held_in_memory(spark, tmp_path, monkeypatch):
    batch = spark.createDataFrame(TICKET_ROWS, TICKETS)
    monkeypatch.setattr(type(batch), "persist", lambda *_: pytest.fail("the batch was held"))
    tickets.write_ticket_batch(batch, 3, str(tmp_path / "t"), str(tmp_path / "q"))
    assert tickets.read_tickets(spark, str(tmp_path / "t")).count() == 2


def test_purchase_counts_merge_and_replay(spark, tmp_path):
    concerts = spark.createDataFrame([("S1", "x", 1, "Ann Lee", "w", "Peninsula"),
                                      ("S1", "y", 1, "Bo Kim", "w", "Peninsula"),
                                      (None, "z", 2, "Cy Fox", "w", None)], CONCERTS)
    subs = [("A", "S1", "Full", 1.0, "Peninsula", None, 1.0, 1.0, "no"), ("E", None, None, None, None, None, None, None, None)]
    src_s, src_t, table = str(tmp_path / "s"), str(tmp_path / "tk"), str(tmp_path / "counts")
    os.makedirs(src_s), os.makedirs(src_t)
    write_batch(spark, subs, SUBSCRIPTIONS, src_s, "p1")
    write_batch(spark, TICKET_ROWS[:2], TICKETS, src_t, "p1")
    args = (spark, src_s, src_t, concerts, table, str(tmp_path / "ck"))
    purchase_counts.start_purchase_count_merge(*args).awaitTermination()
    write_batch(spark, TICKET_ROWS[2:], TICKETS, src_t, "p2")
    purchase_counts.start_purchase_count_merge(*args).awaitTermination()
    counts = {r.account_id: tuple(r)[1:] for r in purchase_counts.read_counts(spark, table).collect()}
    # A: 1 subscription, 2 tickets x 2 programmes; the blank account's ticket meets 2 programmes;
    # D: null season and venue meet the null programme; B and C meet none.
    assert counts == {"A": (1, 4, 5), "E": (1, 0, 1), "  ": (0, 2, 2), "D": (0, 1, 1)}
    last = purchase_counts.committed_versions(spark, table)[-1]
    events = purchase_counts.purchase_events(spark.createDataFrame([], SUBSCRIPTIONS),
                                             spark.createDataFrame(TICKET_ROWS[2:], TICKETS), concerts)
    purchase_counts.merge_batch(events, last, table)
    again = {r.account_id: tuple(r)[1:] for r in purchase_counts.read_counts(spark, table).collect()}
    assert again == counts


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    for name in ("tickets", "subscriptions", "concerts"):
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (stream_jobs.ticket_stream_ingest, stream_jobs.account_purchase_counts_merge):
        single, parts = job(spark, tables), job(spark, str(tmp_path))
        assert single.count() == parts.count() > 0
        assert single.exceptAll(parts.select(single.columns)).isEmpty()
