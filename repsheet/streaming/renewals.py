"""Plan renewals as a stream with per-member state.

Sessions of prepaid members arrive in training_id order. For each member the state keeps the session credit, the
last session plan (code and size) and the day of the last renewal notice. Each session lowers the credit by one;
when it is then at or below zero one plan is sold (credit + size) and, at most once per local day, a notice is
sent. ``applyInPandasWithState`` keeps the state between micro-batches in the query's checkpoint, so a restart
continues with the same credit. The opening values come from a static table joined to the stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from repsheet.operators.bookings import last_id, renewal_charges
from repsheet.sources.tables import Tables, path_exists

STATE_SCHEMA = ("opening_credit long, credit long, sessions long, renewals long, pack_code string, "
                "pack_sessions long, notice boolean, last_notice_at timestamp_ntz")
OUTPUT_SCHEMA = ("member_id string, opening_credit long, sessions long, pack_code string, pack_sessions long, "
                 "renewals long, closing_credit long, notice boolean, last_notice_at timestamp_ntz, "
                 "sold long, notify boolean")


def renewal_step(as_of: dt.datetime):
    """The per-member state function for ``applyInPandasWithState`` at run time ``as_of``."""
    today = as_of.date()

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        events = pd.concat(list(batches)).sort_values("training_id")
        if state.exists:
            (opening, credit, sessions, renewals, pack, size, notice, last) = state.get
        else:
            first = events.iloc[0]
            opening = credit = int(first["opening_credit"])
            sessions = renewals = 0
            pack = first["pack_code"] if isinstance(first["pack_code"], str) else None
            size = None if pd.isna(first["pack_sessions"]) else int(first["pack_sessions"])
            notice = False
            last = None if pd.isna(first["last_notice_at"]) else pd.Timestamp(first["last_notice_at"]).to_pydatetime()
        earlier, noticed = renewals, notice
        for _ in range(len(events)):
            sessions += 1
            credit -= 1
            if credit <= 0 and pack is not None and size is not None and size > 0:
                credit += size
                renewals += 1
                if last is None or last.date() != today:
                    notice = True
                    last = as_of
        state.update((opening, credit, sessions, renewals, pack, size, notice, last))
        yield pd.DataFrame([{
            "member_id": key[0], "opening_credit": opening, "sessions": sessions, "pack_code": pack,
            "pack_sessions": size, "renewals": renewals, "closing_credit": credit, "notice": notice,
            "last_notice_at": last, "sold": renewals - earlier, "notify": notice and not noticed}])

    return step


def start_renewals(t: Tables, source: str, opening: DataFrame, output: str, checkpoint: str, as_of: dt.datetime,
                   available_now: bool = True) -> StreamingQuery:
    """Stream sessions (training_id, member_id files in ``source``) through the renewal state machine.

    ``opening``: member_id, opening_credit, pack_code, pack_sessions, last_notice_at (one row per member). Every
    micro-batch adds three tables below ``output``: the members' latest ``state``, one row of ``charges`` per plan sold,
    and an ``outbox`` of notices. A replayed micro-batch replaces what its first run wrote.
    """
    spark = t.spark
    sessions = spark.readStream.schema("training_id long, member_id string").option(
        "maxFilesPerTrigger", 1).parquet(source)
    enriched = sessions.join(opening, "member_id", "left").withColumn(
        "opening_credit", F.coalesce("opening_credit", F.lit(0)))
    updates = enriched.groupBy("member_id").applyInPandasWithState(
        renewal_step(as_of), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    last_charge = last_id(t.charges, "charge_id")

    def each(batch: DataFrame, epoch: int) -> None:
        def write(df: DataFrame, part: str) -> None:
            df.write.mode("overwrite").parquet(f"{output}/{part}/epoch={epoch}")

        write(batch, "state")
        state = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{output}/state/epoch={epoch}")
        sold = state.select("member_id", "pack_code", F.col("sold").alias("renewals")).join(
            t.packs.select("pack_code", F.col("price").alias("pack_price")), "pack_code")
        first = last_charge
        if path_exists(spark, f"{output}/charges"):
            written = spark.read.schema("charge_id long, epoch long").parquet(f"{output}/charges")
            first = max(first, last_id(written.filter(F.col("epoch") < epoch), "charge_id"))
        write(renewal_charges(t, sold, as_of, first), "charges")
        write(state.filter("notify").join(t.members.select("member_id", "email"), "member_id", "left").select(
            "member_id", "email", "renewals", "last_notice_at"), "outbox")

    writer = updates.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def renewal_results(spark: SparkSession, output: str) -> DataFrame:
    """The latest state row of every member seen by the stream."""
    rows = spark.read.schema(f"{OUTPUT_SCHEMA}, epoch long").parquet(f"{output}/state").drop("sold", "notify")
    latest = rows.groupBy("member_id").agg(F.max(F.struct("epoch", "sessions")).alias("_k"))
    return rows.join(latest, "member_id").filter(
        (F.col("epoch") == F.col("_k.epoch")) & (F.col("sessions") == F.col("_k.sessions"))).drop("epoch", "_k")
