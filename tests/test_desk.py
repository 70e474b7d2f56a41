"""Desk jobs on made-up rows: outcomes, and the tables they write, read back."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from repsheet.operators.bookings import purge_coach_charges, purge_coach_sessions, week_of
from repsheet.plans import desk
from repsheet.sources.sinks import write_tables
from repsheet.sources.tables import tables_from_rows

AS_OF = dt.datetime(2025, 7, 15, 12)


def studio(spark):
    return tables_from_rows(spark, {
        "coaches": [dict(coach_id="c1", name="Leo Paz", email="l", phone="1", address="x", color="red"),
                    dict(coach_id="c2", name="Ema", email="e", phone="2", address="y", color="")],
        "staff": [dict(username="ana", email="a", role="CAJERO")],
        "members": [dict(member_id="m", prepaid=False, session_price=40), dict(member_id="p", prepaid=True)],
        "products": [dict(product_code="SESV", stock=5, price=30)],
        "trainings": [dict(training_id=1, coach_id="c1", member_id="m", starts_at=dt.datetime(2025, 7, 14)),
                      dict(training_id=2, coach_id="c1", member_id="m", starts_at=dt.datetime(2025, 7, 20, 23)),
                      dict(training_id=3, coach_id="c1", member_id="m", starts_at=dt.datetime(2025, 7, 21))],
        "charges": [dict(charge_id=9, member_id="m", amount=40, training_id=2)],
        "payments": [dict(payment_id=5, member_id="m", amount=1)],
    })


def test_week_purge_keeps_other_weeks(spark, scratch):
    assert week_of(AS_OF)[0] == dt.datetime(2025, 7, 14)
    write_tables(studio(spark), f"{scratch}/in")
    gone = desk.coach_purge_week(spark, f"{scratch}/in", "Leo", AS_OF, f"{scratch}/out").collect()
    assert sorted((r.kind, r.id) for r in gone) == [("charge", 9), ("training", 1), ("training", 2)]
    assert [r.training_id for r in spark.read.parquet(f"{scratch}/out/trainings").collect()] == [3]
    assert spark.read.parquet(f"{scratch}/out/charges").count() == 0


def test_purge_spreads_charges_without_session(spark):
    """Made-up charges of which nearly all bill no session."""
    t = studio(spark).with_tables(charges=tables_from_rows(spark, {"charges": [
        dict(charge_id=i, training_id=i if i < 4 else None) for i in range(800)]}).charges)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = purge_coach_sessions(t, "Leo", dt.date(2025, 7, 14), dt.date(2025, 7, 20)).tables.charges
        rows = left.select("charge_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(r.charge_id for r in rows) == [0, *range(2, 800)]
    assert max(Counter(r.task for r in rows).values()) < 400


def test_week_purge_spreads_charges_without_session(spark, scratch):
    """Made-up charges of which nearly all bill no session: they are written as several files of like size."""
    write_tables(studio(spark).with_tables(charges=tables_from_rows(spark, {"charges": [
        dict(charge_id=i, training_id=i if i < 4 else None) for i in range(800)]}).charges), f"{scratch}/in")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        desk.coach_purge_week(spark, f"{scratch}/in", "Leo", AS_OF, f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    written = spark.read.parquet(f"{scratch}/out/charges").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in written) == 798
    assert max(r["count"] for r in written) < 400


def test_purges_shuffle_no_stored_rows(spark):
    """The few removed sessions go to the stored ones and to the charges, however large Spark takes them to be."""
    t, week = studio(spark), (dt.date(2025, 7, 14), dt.date(2025, 7, 20))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        purged = purge_coach_sessions(t, "Leo", *week)
        for left in (purged.outcomes, purged.tables.trainings, purged.tables.charges, purge_coach_charges(t, "Leo", *week)[1]):
            assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_charge_purge_keeps_sessions(spark, scratch):
    write_tables(studio(spark), f"{scratch}/in")
    gone = desk.coach_charge_purge(spark, f"{scratch}/in", "Leo", dt.date(2025, 7, 1), dt.date(2025, 7, 31), f"{scratch}/out")
    assert [(r.charge_id, r.training_id, r.coach_id) for r in gone.collect()] == [(9, 2, "c1")]
    assert spark.read.parquet(f"{scratch}/out/charges").count() == 0


def test_booking_adds_sessions_and_bills(spark, scratch):
    at = dt.datetime(2025, 7, 21, 8)
    requests = spark.createDataFrame(
        [(1, 1, "c2", "m", at, False), (1, 2, "c2", "p", at, False), (1, 3, "c1", "p", at, True)],
        "batch_id long, seq long, coach_id string, member_id string, starts_at timestamp_ntz, virtual boolean")
    got = {r.seq: r.accepted for r in desk.book_sessions(studio(spark), requests, f"{scratch}/out").collect()}
    assert got == {1: True, 2: False, 3: True}
    sessions = spark.read.parquet(f"{scratch}/out/trainings_added").orderBy("training_id").collect()
    assert [(s.training_id, s.member_id) for s in sessions] == [(4, "m"), (5, "p")]
    bills = spark.read.parquet(f"{scratch}/out/charges_added").collect()
    assert [(b.charge_id, b.training_id, int(b.amount)) for b in bills] == [(10, 4, 40)]


def test_team_upsert(spark, scratch):
    t = studio(spark)
    batch = tables_from_rows(spark, {
        "coaches": [dict(coach_id="c1", name="Leo", email="L", phone="1", address="x", color=None),
                    dict(coach_id="c3", name="Ivo", email="i", phone="3", address="z", color=None)],
        "staff": [dict(username="ana", email="A", role="ADMIN"), dict(username="eva", email="", role="ADMIN")]})
    out = desk.upsert_team(t, batch.coaches, batch.staff, f"{scratch}/out").collect()
    assert {r.record_key: (r.outcome, r.missing, r.email, r.role) for r in out} == {
        "c1": ("kept", ["color"], "l", None), "c3": ("inserted", [], "i", None),
        "ana": ("updated", [], "A", "CAJERO"), "eva": ("rejected", ["email"], None, None)}
    assert {r.coach_id: r.email for r in spark.read.parquet(f"{scratch}/out/coaches").collect()} == {
        "c1": "l", "c2": "e", "c3": "i"}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/staff").collect()] == [("ana", "A", "CAJERO")]


def test_batch_deletion_compares_keys_exactly(spark, scratch):
    keys = spark.createDataFrame([("coach", "c1"), ("coach", "c1 "), ("payment", "5"), ("session", "77"), ("pack", None)],
                                 "entity string, record_key string")
    out = desk.delete_records(studio(spark), keys, f"{scratch}/out").collect()
    assert {(r.entity, r.record_key): r.removed for r in out} == {
        ("coach", "c1"): True, ("coach", "c1 "): False, ("payment", "5"): True, ("session", "77"): False}
    assert [r.coach_id for r in spark.read.parquet(f"{scratch}/out/coaches").collect()] == ["c2"]
    assert spark.read.parquet(f"{scratch}/out/trainings").count() == 3
