"""Range look-ups on a time axis without pair joins, and deterministic id assignment.

Booking rules ask "is there a session of the same coach starting within the next 59 minutes?", attendance marks
ask "which is the last mark of this coach in the 74 minutes before this session?". A join on the key with a range
condition would pair every row with every row of its key, which explodes for a busy coach. Instead the rows are
put in one frame, partitioned by the key and a time bucket, ordered by time, and a window with a RANGE frame
evaluates the aggregate over exactly the rows in the interval. Rows near a bucket edge are copied into the
neighbouring bucket so frames that cross the edge stay exact; a copy is only ever looked at, never returned.

Buckets split a busy key into many tasks (a coach with a third of all sessions is spread over every day of the
history), and each window only streams its sorted partition, so nothing is collected per key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsheet.functions.dates import epoch_seconds

DAY_SECONDS = 86_400
# Most ids that are sent to every executor (about 60 bytes each there), so that the rows they pick needn't be shuffled.
SENT_IDS = 4_000_000


def frame_aggregate(rows: DataFrame, keys: Iterable[str], ts: str, lo_seconds: int, hi_seconds: int,
                    aggs: dict[str, Column], bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """For every row, evaluate ``aggs`` over the rows with equal ``keys`` whose ``ts`` lies in
    ``[row.ts + lo_seconds, row.ts + hi_seconds]``.

    Rows with a NULL key or time get NULL aggregates and are never seen by other rows. ``aggs`` are aggregate
    expressions (usually ``F.min(F.when(cond, value))``) over the rows of the frame. The input is scanned once:
    each row is exploded into its own bucket plus the neighbouring bucket it may be seen from.
    """
    keys = list(keys)
    if not (-bucket_seconds <= lo_seconds <= hi_seconds <= bucket_seconds):
        raise ValueError("the frame must fit in one bucket on either side")
    valid = F.col(ts).isNotNull()
    for k in keys:
        valid = valid & F.col(k).isNotNull()
    sec = epoch_seconds(ts)
    own = F.floor(sec / bucket_seconds)
    # A row at x is inside the frames of rows whose time lies in [x - hi, x - lo]; it is also placed there.
    seen_from = F.array_distinct(F.array(own, F.floor((sec - hi_seconds) / bucket_seconds),
                                         F.floor((sec - lo_seconds) / bucket_seconds)))
    placed = rows.withColumn("_ok", valid).withColumn("_sec", sec).withColumn("_own", own).withColumn(
        "_bucket", F.explode(F.when(F.col("_ok"), seen_from).otherwise(F.array(F.lit(None).cast("bigint")))))
    frame = Window.partitionBy(*keys, "_bucket").orderBy("_sec").rangeBetween(lo_seconds, hi_seconds)
    evaluated = placed.select(
        "*", *[F.when(F.col("_ok"), agg.over(frame)).alias(name) for name, agg in aggs.items()])
    original = F.col("_bucket").eqNullSafe(F.col("_own")) | ~F.col("_ok")
    return evaluated.filter(original).drop("_ok", "_sec", "_own", "_bucket")


def assign_ids(df: DataFrame, order: list[str], start: Column | int, out: str, groups: int = 64) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without moving all rows to one task.

    Rows are range-partitioned on the order key into ``groups`` ordered slices, numbered inside their slice, and
    each slice gets the count of the slices before it (a running sum over at most ``groups`` rows). Ids rise with
    the order and are the same on every rerun, unlike ``monotonically_increasing_id``.
    """
    start = F.lit(start) if isinstance(start, int) else start
    # The slices are cut at sampled boundaries, which another evaluation would draw anew: they are stored once, so that
    # sizes and row numbers speak of the same slices.
    sliced = checkpointed(df.repartitionByRange(groups, *order).withColumn("_g", F.spark_partition_id()))
    numbered = sliced.withColumn("_n", F.row_number().over(Window.partitionBy("_g").orderBy(*order)))
    sizes = numbered.groupBy("_g").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)))
    # one row per slice, at most ``groups`` rows: safe to broadcast
    offsets = F.broadcast(offsets.select("_g", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    return numbered.join(offsets, "_g").withColumn(out, (start + F.col("_offset") + F.col("_n")).cast("long")).drop(
        "_g", "_n", "_offset")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage (survives lost executors).

    The shuffle files that lead to it are removed at once: jobs of many passes would otherwise keep those of all.
    """
    from repsheet.session import ensure_checkpoint_dir, shuffle_files_removed

    ensure_checkpoint_dir(df.sparkSession)
    with shuffle_files_removed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # a plan of its own, as ``df`` may be run again


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids`` (stored rows) marked for broadcast if there are at most ``SENT_IDS``.

    Spark estimates the size of a stored selection by that of the table it comes from, and would shuffle the other side.
    """
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids
