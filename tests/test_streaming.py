import datetime as dt

from repsheet.operators.bookings import import_calendar
from repsheet.sources.sinks import write_tables
from repsheet.sources.tables import load_tables, tables_from_rows
from repsheet.streaming.renewals import renewal_results, start_renewals

AS_OF = dt.datetime(2025, 7, 15, 10, 30)


def test_written_tables_are_read_back_by_uri(spark, sf0001, scratch):
    t = load_tables(spark, sf0001)
    write_tables(t, f"file://{scratch}/tables", only=t.names())
    again = load_tables(spark, f"file://{scratch}/tables")
    assert again.members.count() == t.members.count()


def test_renewal_stream_sells_plans_and_sends_one_notice(spark, scratch):
    # made-up members: one runs out of credit at the first and third session, the other has no plan to renew
    t = tables_from_rows(spark, {
        "members": [dict(member_id="a", email="a@x", prepaid=True), dict(member_id="b", email="b@x", prepaid=True)],
        "packs": [dict(pack_code="P2", name="Two", price=90)],
        "charges": [dict(charge_id=7, member_id="a", amount=90)]})
    opening = spark.createDataFrame(
        [("a", 1, "P2", 2, None), ("b", 0, None, None, None)],
        "member_id string, opening_credit long, pack_code string, pack_sessions long, last_notice_at timestamp_ntz")
    for i, members in enumerate([["a", "b"], ["a"], ["a"]]):
        spark.createDataFrame([(10 * i + j, m) for j, m in enumerate(members)], "training_id long, member_id string") \
            .coalesce(1).write.parquet(f"{scratch}/source/part-{i}")
    start_renewals(t, f"{scratch}/source/*", opening, f"{scratch}/out", f"{scratch}/progress", AS_OF).awaitTermination()
    got = {r.member_id: (r.sessions, r.renewals, r.closing_credit) for r in renewal_results(spark, f"{scratch}/out").collect()}
    assert got == {"a": (3, 2, 2), "b": (1, 0, -1)}
    charges = spark.read.parquet(f"{scratch}/out/charges").orderBy("charge_id").collect()
    assert [(c.charge_id, c.member_id, int(c.amount), c.packs[0].code) for c in charges] == [
        (8, "a", 90, "P2"), (9, "a", 90, "P2")]
    assert [r.email for r in spark.read.parquet(f"{scratch}/out/outbox").collect()] == ["a@x"]
