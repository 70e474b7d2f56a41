import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from repsheet.operators import maintenance as ops
from repsheet.plans import maintenance
from repsheet.sources.tables import load_tables, tables_from_rows


def test_parse_counts_add_up(spark, sf001):
    rows = maintenance.typed_ingest(spark, sf001).collect()
    assert len(rows) == 8
    for r in rows:
        assert r.rows == r.null_rows + r.parsed_rows + r.rejected_rows


def test_typed_ingest_writes_typed_tables_and_quarantine(spark, sf0001, scratch):
    out = f"{scratch}/ingest"
    maintenance.typed_ingest(spark, sf0001, output=out)
    charges = spark.read.parquet(f"{out}/typed/charges")
    assert "sold_at_ts" in charges.columns
    assert charges.count() == load_tables(spark, sf0001).charges.count()
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.filter("reason = 'rejected'").count() > 0


def test_validate_records_treats_zero_and_empty_as_missing(spark):
    t = tables_from_rows(spark, {
        "coaches": [dict(coach_id="c1", name="Leo", email="", phone="1", address=" "),
                    dict(coach_id="c2", name="Ema", email="e", phone="2", address="x")],
        "products": [dict(product_code="P", name="Bar", description="d", stock=0, price=1, cost=None)],
    })
    got = {(r.entity, r.record_key): r.missing for r in ops.validate_records(t).collect()}
    assert got == {("coach", "c1"): ["email"], ("product", "P"): ["stock", "cost"]}


def test_member_upsert_outcomes(spark):
    t = tables_from_rows(spark, {"members": [
        dict(member_id="1", name="A", email="a", phone="1", address="x", birth_date="2000-01-01"),
        dict(member_id="2", name="B", email="b", phone="2", address="y", birth_date="2000-01-01")]})
    batch = tables_from_rows(spark, {"members": [
        dict(member_id="1", name="A2", email="a", phone="1", address="x", birth_date="2000-01-01"),
        dict(member_id="2", name="B2", email="", phone="2", address="y", birth_date="2000-01-01"),
        dict(member_id="3", name="C", email="c", phone="3", address="z", birth_date="2001-01-01"),
        dict(member_id="4", name=None, email="d", phone="4", address="w", birth_date="2001-01-01")]}).members
    outcomes, merged = ops.upsert_members(t.members, batch)
    assert {r.member_id: r.outcome for r in outcomes.collect()} == {
        "1": "updated", "2": "kept", "3": "inserted", "4": "rejected"}
    assert {r.member_id: r.name for r in merged.collect()} == {"1": "A2", "2": "B", "3": "C"}


def test_last_valid_record_of_a_key_is_stored(spark):
    # made-up batch: member 1 comes three times, the last time without a name
    t = tables_from_rows(spark, {"members": [dict(member_id="1", name="old")]})
    record = lambda name: dict(member_id="1", name=name, email="a", phone="1", address="x", birth_date="2000-01-01")
    batch = tables_from_rows(spark, {"members": [record("A"), record("B"), record(None)]}).members
    batch = batch.withColumn("seq", F.when(F.col("name") == "A", 1).when(F.col("name") == "B", 2).otherwise(3))
    outcomes, merged = ops.upsert_members(t.members, batch, "seq")
    assert sorted(r.outcome for r in outcomes.collect()) == ["kept", "replaced", "updated"]
    assert [r.name for r in merged.collect()] == ["B"]


def test_member_deletion_leaves_their_records(spark):
    t = tables_from_rows(spark, {"members": [dict(member_id="1", name="A"), dict(member_id="2", name="B")]})
    outcomes, left = ops.delete_members(t, spark.createDataFrame([("1",), ("1",), ("9",), (None,)], "member_id string"))
    assert {(r.member_id, r.removed, r.name) for r in outcomes.collect()} == {("1", True, "A"), ("9", False, None)}
    assert [r.member_id for r in left.collect()] == ["2"]


def test_product_changes_keep_one_open_version(spark):
    t = tables_from_rows(spark, {"products": [], "product_versions": []})
    changes = spark.createDataFrame(
        [("A", "Bar", "d", 10, D(5), D(2), True, None, dt.datetime(2025, 1, 1), 1),
         ("A", "Bar", "d", None, D(5), D(2), True, 5, dt.datetime(2025, 2, 1), 2),
         ("A", "Bar", "d", 15, D(6), D(2), True, None, dt.datetime(2025, 3, 1), 3)],
        "product_code string, name string, description string, stock long, price decimal(18,2), "
        "cost decimal(18,2), enabled boolean, restock long, changed_at timestamp_ntz, seq long")
    products, versions = ops.apply_product_changes(t, changes)
    v = versions.orderBy("valid_from").collect()
    assert [r.stock_in for r in v] == [10, 5, 15]
    assert sum(1 for r in v if r.valid_to is None) == 1
    assert products.first().stock == 15
    spend = versions.agg(F.sum(F.col("cost") * F.col("stock_in"))).first()[0]
    assert int(spend) == 60


def test_pack_changes_write_components_and_versions(spark):
    # made-up bundles: K is known and gets a new price, N is created and edited later
    t = tables_from_rows(spark, {"packs": [dict(pack_code="K", name="Kit", price=10)],
                                 "pack_items": [dict(pack_code="K", product_code="A", qty=1)],
                                 "pack_versions": [dict(pack_code="K", price=10, valid_from="2024/01/01 00:00:00")]})
    at = lambda month: dt.datetime(2025, month, 1)
    changes = spark.createDataFrame(
        [("K", "Kit", D(12), [("B", 9)], at(2), 1), ("N", "New", D(5), [("A", 2), ("B", 1)], at(1), 1), ("N", "Newer", D(6), None, at(3), 2)],
        "pack_code string, name string, price decimal(18,2), items array<struct<code:string,qty:long>>, changed_at timestamp_ntz, seq long")
    packs, items, versions = ops.apply_pack_changes(t, changes)
    assert {(r.pack_code, r.name, int(r.price)) for r in packs.collect()} == {("K", "Kit", 12), ("N", "Newer", 6)}
    assert {(r.pack_code, r.product_code, r.qty) for r in items.collect()} == {("K", "A", 1), ("N", "A", 2), ("N", "B", 1)}
    got = sorted((r.pack_code, int(r.price), r.valid_from[:7], (r.valid_to or "open")[:7]) for r in versions.collect())
    assert got == [("K", 10, "2024/01", "2025/02"), ("K", 12, "2025/02", "open"), ("N", 5, "2025/01", "2025/03"), ("N", 6, "2025/03", "open")]


def test_changes_without_code_date_or_name_are_set_aside(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [("A", "Bar", at), (None, "Bar", at), ("A", "Bar", None), ("B", None, at), (None, None, None), ("A", "Bar", at)]
    usable, rest = ops.split_changes(spark.createDataFrame(rows, "product_code string, name string, changed_at timestamp_ntz"), "product_code")
    assert [tuple(r) for r in usable.collect()] == [("A", "Bar", at)] * 2
    assert sorted(r.reason for r in rest.collect()) == ["no code", "no code", "no date", "no name"]


def test_payment_posting_defaults_blank_dates(spark):
    t = tables_from_rows(spark, {"payments": []})
    batch = tables_from_rows(spark, {"payments": [
        dict(payment_id=1, member_id="m", amount=10, paid_at=""),
        dict(payment_id=2, member_id="m", amount=10, paid_at=" "),
        dict(payment_id=3, member_id="m", amount=10, paid_at="2025-07-01 10:00")]}).payments
    outcomes, posted = ops.post_payments(t, batch, dt.datetime(2025, 7, 15, 12, 0, 47))
    got = {r.payment_id: (r.paid_at_text, r.defaulted) for r in outcomes.collect()}
    assert got == {1: ("2025-07-15 12:00", True), 2: (" ", False), 3: ("2025-07-01 10:00", False)}
    assert posted.count() == 3
