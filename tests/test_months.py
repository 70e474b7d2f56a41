import datetime as dt
import os

from pyspark.sql import functions as F

from repsheet.sources.months import read_by_month, write_by_month, write_changed_months

SCHEMA = "training_id long, starts_at timestamp_ntz, member_id string"


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


def test_a_run_writes_only_the_months_it_changes(spark, scratch):
    rows = [(i, dt.datetime(2025, 1 + i % 4, 10), "m") for i in range(40)] + [(90, None, "m"), (None, dt.datetime(2025, 1, 1), None)]
    first, second, third = (f"{scratch}/{n}" for n in "abc")
    starts = F.col("starts_at")
    write_by_month(spark.createDataFrame(rows, SCHEMA), starts, first)
    before = files(first)

    # one session moves from February to May, and an unknown id is asked for
    moved = (1, dt.datetime(2025, 5, 2), "m")
    gone = spark.createDataFrame([(1,), (1,), (777,), (None,)], "training_id long")
    months = write_changed_months(read_by_month(spark, [first], SCHEMA), "training_id", starts, gone, spark.createDataFrame([moved], SCHEMA), second)
    assert months == ["2025-02", "2025-05"] and files(first) == before
    assert {n for n in os.listdir(f"{second}/rows") if n.startswith("month")} == {"month=2025-02", "month=2025-05"}
    table = read_by_month(spark, [first, second], SCHEMA)
    plain = lambda df: sorted((tuple(r) for r in df.drop("month").collect()), key=str)
    want = [r for r in rows if r[0] != 1] + [moved]
    assert plain(table) == sorted(want, key=str)

    # a month that loses all its rows stays empty, though an earlier folder has some
    months = write_changed_months(table, "training_id", starts, spark.createDataFrame([(1,)], "training_id long"), table.limit(0).drop("month"), third)
    assert months == ["2025-05"]
    assert plain(read_by_month(spark, [first, second, third], SCHEMA)) == sorted([r for r in rows if r[0] != 1], key=str)


def test_a_filter_on_months_reaches_the_scan(spark, scratch):
    write_by_month(spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "m"), (2, dt.datetime(2025, 2, 1), "m")], SCHEMA), F.col("starts_at"), f"{scratch}/a")
    january = read_by_month(spark, [f"{scratch}/a"], SCHEMA).filter("month = '2025-01'")
    assert [r.training_id for r in january.collect()] == [1]
    assert len(january.inputFiles()) == 2 and "PartitionFilters: [isnotnull(month" in january._jdf.queryExecution().toString()
