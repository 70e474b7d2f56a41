"""The range look-up helpers checked against brute force on made-up rows, including frames across midnight."""

import datetime as dt
import os
import random
import time

from pyspark.sql import functions as F

from repsheet.operators.ranges import assign_ids, checkpointed, frame_aggregate


def test_frame_aggregate_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 3, 1, 22, 0)
    rows = [(i, rng.choice(["a", "b", None]), base + dt.timedelta(minutes=rng.randint(0, 240)) if i % 11 else None)
            for i in range(300)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp_ntz")
    width = 74 * 60
    ahead = frame_aggregate(df, ["k"], "ts", 0, width, {"n": F.count("*"), "first": F.min("id")})
    behind = frame_aggregate(df, ["k"], "ts", -width, 0, {"n": F.count("*")})
    got_ahead = {r.id: (r.n, r.first) for r in ahead.collect()}
    got_behind = {r.id: r.n for r in behind.collect()}
    for i, k, ts in rows:
        if k is None or ts is None:
            assert got_ahead[i] == (None, None) and got_behind[i] is None
            continue
        fwd = [j for j, k2, t2 in rows if k2 == k and t2 is not None and ts <= t2 <= ts + dt.timedelta(seconds=width)]
        back = [j for j, k2, t2 in rows if k2 == k and t2 is not None and ts - dt.timedelta(seconds=width) <= t2 <= ts]
        assert got_ahead[i] == (len(fwd), min(fwd))
        assert got_behind[i] == len(back)


def test_assign_ids_follow_order_without_gaps(spark):
    df = spark.createDataFrame([(b, s) for b in range(5) for s in range(40, 0, -1)], "batch_id long, seq long")
    rows = sorted(assign_ids(df, ["batch_id", "seq"], 100, "new_id", groups=7).collect(),
                  key=lambda r: (r.batch_id, r.seq))
    assert [r.new_id for r in rows] == list(range(101, 101 + len(rows)))


def test_assign_ids_of_many_rows_are_unique(spark):
    """Enough rows for the boundaries of the slices to be sampled."""
    df = spark.range(1_200_000, numPartitions=12).select((F.col("id") * 7919 % 1_200_007).alias("k"))
    got = assign_ids(df, ["k"], 0, "new_id").agg(F.count_distinct("new_id"), F.min("new_id"), F.max("new_id")).first()
    assert tuple(got) == (1_200_000, 1, 1_200_000)


def test_checkpoint_leaves_no_shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for folder in folders for _, _, names in os.walk(folder) for f in names if f.startswith("shuffle_")}
    before = files()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert checkpointed(counts).count() == 7
    end = time.monotonic() + 20  # they are removed in the background
    own = lambda: {f for f in files() - before if f.endswith(".data")}
    while len(own()) > 1 and time.monotonic() < end:
        time.sleep(0.2)
    assert len(own()) <= 1  # that of the count above
    assert counts.count() == 7
