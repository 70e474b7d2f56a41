"""Booking admission checked against a plain sequential model of the desk's rules."""

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from repsheet.operators import bookings as ops
from repsheet.sources.tables import load_tables, tables_from_rows

MIN = dt.timedelta(minutes=1)


def sequential_admission(rows, stored):
    """rows: dicts with batch_id, seq, coach_id, member_id, starts_at, in arrival order; stored: list of sessions."""
    from collections import defaultdict

    by_pair, by_coach, by_member = defaultdict(list), defaultdict(list), defaultdict(list)

    def book(c, m, s):
        by_pair[(c, m)].append(s)
        by_coach[c].append(s)
        by_member[m].append(s)

    for b in stored:
        book(b["coach_id"], b["member_id"], b["starts_at"])
    out = {}
    for r in rows:
        c, m, s = r["coach_id"], r["member_id"], r["starts_at"]
        key = (r["batch_id"], r["seq"])
        if any(s <= x <= s + 74 * MIN for x in by_pair[(c, m)]):
            out[key] = "duplicate"
        elif any(s <= x <= s + 59 * MIN for x in by_coach[c]):
            out[key] = "coach_busy"
        elif any(s <= x <= s + 74 * MIN for x in by_member[m]):
            out[key] = "member_busy"
        else:
            out[key] = "accepted"
            book(c, m, s)
    return out


def _trainings(rows):
    return [dict(training_id=i + 1, coach_id=c, member_id=m, starts_at=s, virtual=False)
            for i, (c, m, s) in enumerate(rows)]


def test_clean_calendar_markers(spark):
    t = tables_from_rows(spark, {"calendar_rows": [
        dict(batch_id=1, seq=1, trainer_text="Leo", client_text="Ana*+++\n", starts_at="2025-03-05T10:20:30"),
        dict(batch_id=1, seq=1, trainer_text="Leo", client_text="Ana*+++\n", starts_at="2025-03-05T10:20:30"),
        dict(batch_id=1, seq=2, trainer_text="Leo", client_text=None, starts_at="Invalid Date", attended=True),
    ]})
    rows = sorted(ops.clean_calendar_rows(t.calendar_rows).collect(), key=lambda r: r.seq)
    assert len(rows) == 2
    assert (rows[0].client_name, rows[0].attended, rows[0].virtual) == ("Ana", False, True)
    assert rows[0].starts_at == dt.datetime(2025, 3, 5, 10, 20)
    assert (rows[1].client_name, rows[1].attended, rows[1].virtual, rows[1].starts_at) == (None, True, False, None)


def _calendar(spark, stored, requests):
    # made-up coaches, members and calendar rows for the test
    return tables_from_rows(spark, {
        "coaches": [dict(coach_id="c1", name="Leo Sol"), dict(coach_id="c2", name="Ema Luz")],
        "members": [dict(member_id=f"m{i}", name=f"Cliente {i}", prepaid=True) for i in range(1, 5)],
        "trainings": _trainings(stored),
        "calendar_rows": [dict(batch_id=1, seq=i + 1, trainer_text=c, client_text=m, starts_at=s)
                          for i, (c, m, s) in enumerate(requests)],
    })


def test_forward_windows_against_stored_session(spark):
    stored = [("c1", "m1", dt.datetime(2025, 3, 5, 10, 0))]
    reqs = [("Leo", "Cliente 2", "2025-03-05 09:00"), ("Leo", "Cliente 3", "2025-03-05 09:01"),
            ("Leo", "Cliente 4", "2025-03-05 10:10")]
    got = {r.seq: r.outcome for r in ops.booking_admission(_calendar(spark, stored, reqs)).collect()}
    assert got == {1: "accepted", 2: "coach_busy", 3: "accepted"}


def test_rejected_rows_block_nothing(spark):
    reqs = [("Leo", "Cliente 1", "2025-03-05 11:00"), ("Leo", "Cliente 2", "2025-03-05 10:10"),
            ("Leo", "Cliente 3", "2025-03-05 09:20")]
    got = {r.seq: r.outcome for r in ops.booking_admission(_calendar(spark, [], reqs)).collect()}
    assert got == {1: "accepted", 2: "coach_busy", 3: "accepted"}


@pytest.mark.parametrize("group_rows", [3, ops.GROUP_ROWS])
def test_groups_and_rounds_match_sequential_model(spark, group_rows):
    """Made-up requests over two busy days: chains of overlapping sessions across midnight, some that block nobody."""
    dice = random.Random(5)
    start = dt.datetime(2025, 3, 5, 12)
    rows = [dict(batch_id=dice.randrange(5), seq=i, coach_id=f"c{dice.randrange(6)}", member_id=f"m{dice.randrange(60)}",
                 starts_at=start + dice.randrange(36 * 60) * MIN, virtual=dice.choice([True, False, None])) for i in range(500)]
    rows.sort(key=lambda r: (r["batch_id"], r["seq"]))
    accepted = []
    for r in rows:
        reach = [a for a in accepted if not a["virtual"] and a["starts_at"] >= r["starts_at"]]
        if not any(a["coach_id"] == r["coach_id"] and a["starts_at"] <= r["starts_at"] + 59 * MIN
                   or a["member_id"] == r["member_id"] and a["starts_at"] <= r["starts_at"] + 74 * MIN for a in reach):
            accepted.append(r)
    df = spark.createDataFrame([tuple(r.values()) for r in rows], "batch_id long, seq long, coach_id string, member_id string, "
                               "starts_at timestamp_ntz, virtual boolean")
    in_person = ~F.coalesce(F.col("virtual"), F.lit(False))
    rules = [ops.BlockRule(("coach_id",), 59, in_person), ops.BlockRule(("member_id",), 74, in_person)]
    got = ops.admit_in_order(df, rules, group_rows=group_rows).select("batch_id", "seq").collect()
    assert sorted(map(tuple, got)) == [(r["batch_id"], r["seq"]) for r in accepted]


def test_admission_matches_sequential_model(spark, sf001):
    t = load_tables(spark, sf001)
    got = ops.booking_admission(t).toPandas()
    ok = got[got.outcome.isin(["accepted", "duplicate", "coach_busy", "member_busy"])].sort_values(["batch_id", "seq"])
    trainings = pd.read_parquet(os.path.join(sf001, "trainings.parquet"))
    stored = trainings[["coach_id", "member_id", "starts_at"]].dropna().to_dict("records")
    want = sequential_admission(ok.to_dict("records"), stored)
    have = {(r.batch_id, r.seq): r.outcome for r in ok.itertuples()}
    assert have == want


def test_names_match_by_literal_substring(spark, sf001):
    t = load_tables(spark, sf001)
    cleaned = ops.clean_calendar_rows(t.calendar_rows)
    got = ops.resolve_names(t, cleaned).toPandas()
    members = pd.read_parquet(os.path.join(sf001, "members.parquet"))
    names = [(m, n) for m, n in zip(members.member_id, members.name) if n is not None]
    sample = got.drop_duplicates("client_name").dropna(subset=["client_name"]).head(300)
    for row in sample.itertuples():
        hits = sorted(m for m, n in names if row.client_name in n)
        assert row.member_matches == len(hits)
        assert (row.member_id if hits else None) == (hits[0] if hits else None)


@pytest.mark.parametrize("credit,size,sessions,expected", [(1, 4, 5, 2), (0, 4, 1, 1), (5, 4, 3, 0), (-3, 2, 1, 1)])
def test_renewal_count_closed_form(spark, credit, size, sessions, expected):
    def simulate():
        c, n = credit, 0
        for _ in range(sessions):
            c -= 1
            if c <= 0:
                c += size
                n += 1
        return n

    got = spark.range(1).select(ops.renewal_count(F.lit(sessions), F.lit(credit), F.lit(size)).alias("r")).first().r
    assert got == expected == simulate()


def test_attendance_marks_last_covering_mark_wins(spark):
    # made-up sessions and marks: coach c1 at 10:00, member m2 at 10:30 with another coach, one far away
    t = tables_from_rows(spark, {"trainings": [
        dict(training_id=1, coach_id="c1", member_id="m1", starts_at=dt.datetime(2025, 3, 5, 10, 0)),
        dict(training_id=2, coach_id="c2", member_id="m2", starts_at=dt.datetime(2025, 3, 5, 10, 30)),
        dict(training_id=3, coach_id="c1", member_id="m3", starts_at=dt.datetime(2025, 3, 5, 13, 0)),
    ]})
    marks = spark.createDataFrame([
        (1, 1, "c1", "m9", dt.datetime(2025, 3, 5, 9, 50), True, False),
        (1, 2, "c9", "m2", dt.datetime(2025, 3, 5, 9, 30), False, True),
        (2, 1, "c1", "m2", dt.datetime(2025, 3, 5, 9, 0), True, True),
    ], "batch_id long, seq long, coach_id string, member_id string, starts_at timestamp_ntz, attended boolean, "
       "virtual boolean")
    got = {r.training_id: (r.attended, r.virtual, r.mark_batch_id, r.mark_seq)
           for r in ops.record_attendance(t, marks).collect()}
    # training 1 is covered by (1,1) and (2,1) (10:00 lies within 9:00 + 74 min); training 2 only by (1,2)
    assert got == {1: (True, True, 2, 1), 2: (False, True, 1, 2)}


def test_bills_renewals_and_notices_of_an_import(spark):
    """Made-up members: a, b and c pay per session (b at an own price, c for free), d has a plan of two sessions."""
    day = dt.datetime(2025, 7, 15, 12)
    t = tables_from_rows(spark, {
        "coaches": [dict(coach_id=f"k{i}", name=f"Coach {i}") for i in range(9)],
        "members": [dict(member_id="a", name="Ana"), dict(member_id="b", name="Bea", prepaid=False, session_price=40),
                    dict(member_id="c", name="Cid", prepaid=False, session_price=0),
                    dict(member_id="d", name="Dan", prepaid=True, email="d@x", last_notice_at=day.replace(day=14))],
        "products": [dict(product_code="SES", price=50), dict(product_code="SESV", price=30)],
        "packs": [dict(pack_code="PAQSES2", name="Two", price=90)],
        "pack_items": [dict(pack_code="PAQSES2", product_code="SES", qty=2)],
        "charges": [dict(charge_id=5, member_id="d", sold_at="2025-07-01 10:00:00", amount=90, packs=[("PAQSES2", 1)])],
        "calendar_rows": [dict(batch_id=1, seq=i, trainer_text=f"Coach {i}", client_text=text, starts_at=f"2025-07-{20 + i} 10:00")
                          for i, text in enumerate(["Ana", "Ana+++", "Bea", "Cid", "Dan", "Dan", "Dan"])]})
    result = ops.import_calendar(t, day)
    got = {r.seq: (r.outcome, r.billed_amount, r.renewal) for r in result.outcomes.collect()}
    assert got == {i: ("accepted", bill, renewal) for i, (bill, renewal) in enumerate(
        [(50, False), (30, False), (40, False), (0, False), (None, False), (None, True), (None, False)])}
    charges = {r.charge_id: (r.member_id, int(r.amount)) for r in result.charges.collect()}
    assert charges == {6: ("a", 50), 7: ("a", 30), 8: ("b", 40), 9: ("c", 0), 10: ("d", 90)}
    assert [(r.member_id, r.notice, r.last_notice_at) for r in result.notices.collect()] == [("d", True, day)]
    assert {r.member_id: r.last_notice_at for r in result.tables.members.collect()}["d"] == day


def test_booking_requests_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    t = tables_from_rows(spark, {"members": [{"member_id": "m1", "prepaid": False, "session_price": 500}]})
    schema = "batch_id long, seq long, coach_id string, member_id string, starts_at timestamp_ntz, virtual boolean"
    nine = dt.datetime(2025, 7, 1, 9)
    requests = spark.createDataFrame([(1, 1, "c1", "m1", nine, False), (1, 2, "c1", "m1", nine - 30 * MIN, False),
                                      (1, 3, "c1", "m1", nine + 90 * MIN, True)], schema).mapInArrow(counted, schema)
    result = ops.book_sessions(t, requests)
    assert {r.seq: (r.accepted, r.charge_amount) for r in result.outcomes.collect()} == {
        1: (True, 500), 2: (False, None), 3: (True, 500)}
    assert result.sessions.count() == result.charges.count() == 2
    assert read.value == 3
