"""Calendar imports, booking admission, session billing, plan renewals, attendance marks and purges.

Calendar rows arrive in order ``(batch_id, seq)`` and name coach and member in free text. A row becomes a session
unless a stored session or an earlier accepted row blocks it:

* duplicate: a session of the same coach and member starts in ``[s, s + 74 min]``;
* coach busy: a session of the same coach starts in ``[s, s + 59 min]``;
* member busy: a session of the same member starts in ``[s, s + 74 min]``.

Windows look forward only. A rejected row blocks nothing, so admission is order-dependent along two keys at once
and no single partitioning decides it. ``admit_in_order`` links rows that can block each other. Rows without links are
accepted, and each group of linked rows, usually a few hours of one coach, is settled in order by one task, many groups
in parallel. Should a group be too large for a task, it is settled in rounds: every round accepts the rows that no earlier
undecided or accepted row can block and rejects the rows an accepted row blocks.
Entries exported again (same coach, member and start) are collapsed first: only the earliest copy can be accepted.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsheet.config import DEFAULT, StudioConfig
from repsheet.functions.dates import epoch_seconds, minute_floor, parse_text_timestamp, ts_literal
from repsheet.operators.accounts import session_credit
from repsheet.operators.groups import by_group, components
from repsheet.operators.lines import pack_session_sizes
from repsheet.operators.matching import substring_matches
from repsheet.operators.ranges import assign_ids, checkpointed, frame_aggregate, sent_if_few
from repsheet.sources.schemas import LINES, MONEY, RAW_SCHEMAS
from repsheet.sources.tables import Tables

ORDER = ["batch_id", "seq"]
MIN = 60
GROUP_ROWS = 50_000  # linked requests that one task settles


def _ord() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def clean_calendar_rows(calendar_rows: DataFrame, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """One row per (batch_id, seq): client_name without newlines and markers, attended, virtual, start to the minute.

    The first ``*`` in the client text marks a missed session and the first ``+++`` a virtual one; each is removed.
    Nothing is trimmed. Replayed copies of a row (same batch_id and seq) collapse into one.
    """
    rows = calendar_rows.dropDuplicates(ORDER)
    text = F.regexp_replace("client_text", "\n", "")
    star = F.instr(text, "*") > 0
    after_star = F.when(star, F.regexp_replace(text, r"^([^*]*)\*", "$1")).otherwise(text)
    plus = F.instr(after_star, "+++") > 0
    name = F.when(plus, F.regexp_replace(after_star, r"(?s)^(.*?)\+\+\+", "$1")).otherwise(after_star)
    return rows.select(
        "batch_id", "seq", "trainer_text", name.alias("client_name"),
        minute_floor(parse_text_timestamp("starts_at", cfg.time_zone)).alias("starts_at"),
        F.when(star, F.lit(False)).otherwise(F.col("attended")).alias("attended"),
        F.coalesce(plus, F.lit(False)).alias("virtual"),
        "username",
    )


def resolve_names(t: Tables, cleaned: DataFrame) -> DataFrame:
    """Match trainer_text to coach names and client_name to member names by literal substring.

    Adds coach_id, member_id (lowest matching id), coach_matches, member_matches and outcome: 'no_coach' when no
    coach matches, else 'no_member' when no member matches, else 'ok'.
    """
    cleaned = checkpointed(cleaned)  # its texts are read three times
    coach_hits = substring_matches(
        cleaned.select(F.col("trainer_text").alias("needle")),
        t.small("coaches", t.coaches.select(F.col("coach_id").alias("id"), "name")),
    ).select(F.col("needle").alias("trainer_text"), F.col("matches").alias("coach_matches"),
             F.col("min_id").alias("coach_id"))
    member_hits = substring_matches(
        cleaned.select(F.col("client_name").alias("needle")),
        t.members.select(F.col("member_id").alias("id"), "name"),
    ).select(F.col("needle").alias("client_name"), F.col("matches").alias("member_matches"),
             F.col("min_id").alias("member_id"))
    out = cleaned.join(coach_hits, "trainer_text", "left").join(member_hits, "client_name", "left")
    cm = F.coalesce("coach_matches", F.lit(0))
    mm = F.coalesce("member_matches", F.lit(0))
    return (
        out.withColumn("coach_matches", cm.cast("long")).withColumn("member_matches", mm.cast("long"))
        .withColumn("outcome", F.when(cm == 0, "no_coach").when(mm == 0, "no_member").otherwise("ok"))
    )


def _stored_sessions(trainings: DataFrame, requests: DataFrame, minutes: int) -> DataFrame:
    """Stored sessions that can block a request: those from the first requested start to ``minutes`` after the last.

    The bounds are literals, so that the scan skips the files and row groups of other periods.
    """
    span = requests.agg(F.min("starts_at").alias("lo"), F.max("starts_at").alias("hi")).first()
    if span.lo is None:
        trainings = trainings.limit(0)
    else:
        trainings = trainings.filter(F.col("starts_at").between(
            ts_literal(span.lo), ts_literal(span.hi + dt.timedelta(minutes=minutes))))
    return trainings.select(
        F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("long").alias("seq"), "coach_id", "member_id",
        "starts_at", F.lit(True).alias("_stored"), F.coalesce("virtual", F.lit(False)).alias("_virtual_flag"),
        F.col("virtual").isNull().alias("_virtual_null"))


def stored_conflicts(t: Tables, rows: DataFrame, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """For rows (batch_id, seq, coach_id, member_id, starts_at): counts of stored sessions that block them.

    Adds stored_duplicate, stored_coach, stored_member.
    """
    probe = rows.select(*ORDER, "coach_id", "member_id", "starts_at", F.lit(False).alias("_stored"),
                        F.lit(False).alias("_virtual_flag"), F.lit(False).alias("_virtual_null"))
    both = probe.unionByName(_stored_sessions(t.trainings, rows, max(cfg.coach_busy_minutes, cfg.member_busy_minutes)))
    stored = F.col("_stored")
    both = frame_aggregate(both, ["coach_id", "member_id"], "starts_at", 0, cfg.member_busy_minutes * MIN,
                           {"stored_duplicate": F.count(F.when(stored, 1))})
    both = frame_aggregate(both, ["coach_id"], "starts_at", 0, cfg.coach_busy_minutes * MIN,
                           {"stored_coach": F.count(F.when(stored, 1))})
    both = frame_aggregate(both, ["member_id"], "starts_at", 0, cfg.member_busy_minutes * MIN,
                           {"stored_member": F.count(F.when(stored, 1))})
    return both.filter(~F.col("_stored")).select(*ORDER, "stored_duplicate", "stored_coach", "stored_member")


def _earlier(c: str) -> Column:
    """The order struct in column ``c`` comes before the current row's order."""
    return F.coalesce(F.col(c) < _ord(), F.lit(False))


def _conflict(dup: Column, coach: Column, member: Column) -> Column:
    return F.when(dup, "duplicate").when(coach, "coach_busy").when(member, "member_busy")


def booking_conflicts(t: Tables, resolved: DataFrame, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """First booking rule each resolved row breaks against stored sessions, or 'free'."""
    rows = checkpointed(resolved.filter((F.col("outcome") == "ok") & F.col("starts_at").isNotNull()))
    counts = stored_conflicts(t, rows, cfg)
    return rows.join(counts, ORDER).select(
        *ORDER, "coach_id", "member_id", "starts_at",
        F.coalesce(_conflict(F.col("stored_duplicate") > 0, F.col("stored_coach") > 0, F.col("stored_member") > 0),
                   F.lit("free")).alias("conflict"),
    )


@dataclass(frozen=True)
class BlockRule:
    """An earlier accepted row blocks a later one when ``keys`` are equal and it starts within ``minutes`` after
    the later row's start, and ``blocker`` (a condition on the earlier row, default always) holds."""

    keys: tuple[str, ...]
    minutes: int
    blocker: Column | None = None


def _admit_in_rounds(candidates: DataFrame, rules: list[BlockRule], ts: str) -> DataFrame:
    """Accepted candidates of groups of any size. The earliest undecided row is always settled, so the rounds end."""
    state = candidates.withColumn("_status", F.lit("U"))
    me = _ord()
    while True:
        blocked = F.lit(False)
        pending = F.lit(False)
        for i, rule in enumerate(rules):
            cond = rule.blocker if rule.blocker is not None else F.lit(True)
            state = frame_aggregate(state, rule.keys, ts, 0, rule.minutes * MIN, {
                f"_a{i}": F.min(F.when((F.col("_status") == "A") & cond, me)),
                f"_u{i}": F.min(F.when((F.col("_status") == "U") & cond, me)),
            })
            blocked = blocked | F.coalesce(F.col(f"_a{i}") < me, F.lit(False))
            pending = pending | F.coalesce(F.col(f"_u{i}") < me, F.lit(False))
        status = (F.when(F.col("_status") == "A", "A").when(blocked, "R").when(~pending, "A").otherwise("U"))
        drop = [c for i in range(len(rules)) for c in (f"_a{i}", f"_u{i}")]
        state = checkpointed(state.withColumn("_status", status).drop(*drop).filter(F.col("_status") != "R"))
        if state.filter(F.col("_status") == "U").limit(1).count() == 0:
            break
    return state.drop("_status")


def _admitted(rows: pd.DataFrame, minutes: list[int]) -> pd.DataFrame:
    """Settle whole groups of rows in order. ``_key0`` and ``_blocks0`` belong to the first rule, and so on."""
    rows = rows.sort_values(ORDER)
    starts = rows["_start"].tolist()
    taken: dict[tuple[int, str], list[int]] = defaultdict(list)
    keys = [rows[f"_key{i}"].tolist() for i in range(len(minutes))]
    blocks = [rows[f"_blocks{i}"].tolist() for i in range(len(minutes))]
    accepted = []
    for n, start in enumerate(starts):
        free = True
        for i, width in enumerate(minutes):
            others = taken[i, keys[i][n]]
            at = bisect_left(others, start)
            free = free and (at == len(others) or others[at] > start + width * MIN)
        if free:
            for i in range(len(minutes)):
                if blocks[i][n]:
                    insort(taken[i, keys[i][n]], start)
        accepted.append(free)
    return rows.loc[accepted, ORDER]


def admit_in_order(candidates: DataFrame, rules: list[BlockRule], ts: str = "starts_at",
                   group_rows: int = GROUP_ROWS) -> DataFrame:
    """Greedy admission in ``(batch_id, seq)`` order: a row is accepted unless an earlier accepted row blocks it.

    Returns the accepted candidates (all their columns). Groups of more than ``group_rows`` linked rows are settled in
    rounds, others by one task each.
    """
    linked = candidates.withColumn("_me", _ord())
    for i, rule in enumerate(rules):
        # a link to the earliest row in reach is enough: the rows between them are linked to it, too
        linked = frame_aggregate(linked, rule.keys, ts, -rule.minutes * MIN, 0, {f"_near{i}": F.min(F.struct(ts, "_me"))})
    linked = checkpointed(linked)
    near = F.explode(F.array(*[F.col(f"_near{i}._me") for i in range(len(rules))]))
    groups = checkpointed(components(linked.select(F.col("_me").alias("a"), near.alias("b"))))
    rows = linked.join(groups, linked["_me"] == groups["node"], "left").drop("node", *[f"_near{i}" for i in range(len(rules))])
    alone = rows.filter("component IS NULL").select(*candidates.columns)

    large = groups.groupBy("component").count().filter(F.col("count") > group_rows).select("component")
    in_groups = rows.filter("component IS NOT NULL")
    if large.head(1):
        in_rounds = _admit_in_rounds(in_groups.join(large, "component", "left_semi").select(*candidates.columns), rules, ts)
        alone = alone.unionByName(in_rounds)
        in_groups = in_groups.join(large, "component", "left_anti")
    true = F.lit(True)
    small = in_groups.select(
        "component", *ORDER, epoch_seconds(ts).cast("long").alias("_start"),
        *[F.to_json(F.struct(*rule.keys)).alias(f"_key{i}") for i, rule in enumerate(rules)],
        *[F.coalesce(true if rule.blocker is None else rule.blocker, F.lit(False)).alias(f"_blocks{i}") for i, rule in enumerate(rules)])
    minutes = [rule.minutes for rule in rules]
    settled = by_group(small, "component", lambda group: _admitted(group, minutes), "batch_id long, seq long", group_rows)
    return alone.unionByName(candidates.join(settled, ORDER, "left_semi"))


def booking_admission(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Outcome of every calendar row in arrival order: no_coach, no_member, bad_time, duplicate, coach_busy,
    member_busy or accepted, with coach_id, member_id, starts_at and the cleaned attended and virtual flags."""
    cleaned = clean_calendar_rows(t.calendar_rows, cfg)
    resolved = checkpointed(resolve_names(t, cleaned))
    ok = resolved.filter((F.col("outcome") == "ok") & F.col("starts_at").isNotNull())
    ok = checkpointed(ok.join(stored_conflicts(t, ok, cfg), ORDER))
    stored_hit = (F.col("stored_duplicate") > 0) | (F.col("stored_coach") > 0) | (F.col("stored_member") > 0)
    # earliest row of each (coach, member, start) slot; later copies can never be accepted
    slot = ["coach_id", "member_id", "starts_at"]
    leaders = ok.groupBy(*slot).agg(F.min(_ord()).alias("_first")).select(
        *slot, F.col("_first.batch_id").alias("batch_id"), F.col("_first.seq").alias("seq"))
    candidates = ok.filter(~stored_hit).join(leaders, slot + ORDER, "left_semi").select(
        *ORDER, "coach_id", "member_id", "starts_at")
    accepted = admit_in_order(candidates, [
        BlockRule(("coach_id",), cfg.coach_busy_minutes),
        BlockRule(("member_id",), cfg.member_busy_minutes),
    ]).select(*ORDER, F.lit(True).alias("_accepted"))
    labelled = ok.join(accepted, ORDER, "left").withColumn("_accepted", F.coalesce("_accepted", F.lit(False)))
    acc = F.min(F.when(F.col("_accepted"), _ord()))
    labelled = frame_aggregate(labelled, ["coach_id", "member_id"], "starts_at", 0, cfg.member_busy_minutes * MIN,
                               {"_pair": acc})
    labelled = frame_aggregate(labelled, ["coach_id"], "starts_at", 0, cfg.coach_busy_minutes * MIN, {"_coach": acc})
    labelled = frame_aggregate(labelled, ["member_id"], "starts_at", 0, cfg.member_busy_minutes * MIN,
                               {"_member": acc})
    outcome = F.when(F.col("_accepted"), "accepted").otherwise(_conflict(
        (F.col("stored_duplicate") > 0) | _earlier("_pair"),
        (F.col("stored_coach") > 0) | _earlier("_coach"),
        (F.col("stored_member") > 0) | _earlier("_member"),
    ))
    decided = labelled.select(*ORDER, outcome.alias("_decided"))
    out = resolved.join(decided, ORDER, "left").withColumn(
        "outcome",
        F.when(F.col("outcome") != "ok", F.col("outcome")).when(F.col("starts_at").isNull(), "bad_time")
        .otherwise(F.col("_decided")))
    return checkpointed(out.select(*ORDER, "coach_id", "member_id", "starts_at", "outcome", "attended", "virtual",
                                   "trainer_text", "client_name", "username"))


def session_price_lookup(t: Tables, code: str) -> Column:
    rows = t.products.filter(F.col("product_code") == code).select("price").limit(1).collect()
    return F.lit(rows[0].price).cast(MONEY) if rows else F.lit(None).cast(MONEY)


def session_billing(t: Tables, admission: DataFrame, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """One linked bill per accepted session of a postpaid member: virtual at the virtual price, else the member's
    own price (0 honoured), else the in-person list price; always one in-person session line."""
    members = t.members.select("member_id", "prepaid", "session_price")
    ses = session_price_lookup(t, cfg.session_code)
    sesv = session_price_lookup(t, cfg.virtual_session_code)
    amount = F.when(F.col("virtual"), sesv).when(F.col("session_price").isNotNull(), F.col("session_price")).otherwise(
        ses)
    return (
        admission.filter(F.col("outcome") == "accepted").join(members, "member_id")
        .filter(~F.coalesce(F.col("prepaid"), F.lit(False)))
        .select(*ORDER, "member_id", F.col("starts_at").alias("sold_at"), amount.cast(MONEY).alias("amount"),
                F.lit(cfg.session_code).alias("line_code"), F.lit(1).cast("long").alias("line_qty"))
    )


def last_session_pack(t: Tables, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Each member's latest purchase of a session plan (ties: higher charge_id, then higher pack_code), with the
    plan's current price. A max over a struct keeps it one partial aggregate, so a busy member is folded early."""
    sizes = pack_session_sizes(t, cfg)
    packs = t.small("packs", t.packs.select(F.col("pack_code").alias("code"), "price"))
    dated = t.charges.withColumn("ts", parse_text_timestamp("sold_at", cfg.time_zone)).filter(F.col("ts").isNotNull())
    lines = (
        dated.select("charge_id", "member_id", "ts", F.explode("packs").alias("line"))
        .select("charge_id", "member_id", "ts", F.col("line.code").alias("code"), F.col("line.qty").alias("qty"))
        .join(sizes, F.col("code") == sizes.pack_code, "left_semi")
        .join(packs, "code")
    )
    best = lines.groupBy("member_id").agg(F.max(F.struct("ts", "charge_id", "code", "qty", "price")).alias("b"))
    return best.select("member_id", F.col("b.charge_id").alias("charge_id"), F.col("b.ts").alias("sold_at"),
                       F.col("b.code").alias("pack_code"), F.col("b.qty").alias("line_qty"),
                       F.col("b.price").alias("price"))


def renewal_count(k: Column, b: Column, n: Column) -> Column:
    """Renewals after ``k`` sessions from credit ``b`` with plans of ``n`` sessions: each session lowers credit by
    one and, when credit is then at or below zero, one plan is sold (at most one per session)."""
    return F.least(k, F.greatest(F.lit(0), F.floor((k - b) / n) + 1))


def auto_renewals(t: Tables, imported: DataFrame, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Renewals of prepaid members' last session plan over ``imported`` sessions (member_id per session).

    ``t`` holds the tables before the import, so its session credit is the opening credit.
    """
    k = imported.groupBy("member_id").agg(F.count("*").alias("sessions"))
    credit = session_credit(t, cfg).select("member_id", F.col("credit").alias("opening_credit"))
    plan = last_session_pack(t, cfg).select("member_id", "pack_code", "price")
    sizes = pack_session_sizes(t, cfg).withColumnRenamed("sessions", "pack_sessions")
    df = (k.join(credit, "member_id", "left").join(plan, "member_id", "left").join(sizes, "pack_code", "left")
          .withColumn("opening_credit", F.coalesce("opening_credit", F.lit(0))))
    n = F.col("pack_sessions")
    renewals = F.when(F.col("pack_code").isNotNull() & (n > 0),
                      renewal_count(F.col("sessions"), F.col("opening_credit"), n)).otherwise(0)
    return df.select(
        "member_id", F.col("opening_credit").cast("long").alias("opening_credit"),
        F.col("sessions").cast("long").alias("sessions"), "pack_code", n.cast("long").alias("pack_sessions"),
        renewals.cast("long").alias("renewals"),
        (F.col("opening_credit") - F.col("sessions") + renewals * F.coalesce(n, F.lit(0))).cast("long")
        .alias("closing_credit"),
        F.col("price").alias("pack_price"),
    )


def renewal_charges(t: Tables, renewals: DataFrame, as_of: dt.datetime, first_id: Column | int,
                    username: str = "renovacion") -> DataFrame:
    """One charge per renewal: the plan at its current price, dated ``as_of``, ids after ``first_id``."""
    rows = renewals.filter(F.col("renewals") >= 1).select(
        "member_id", "pack_code", "pack_price", F.explode(F.sequence(F.lit(1), F.col("renewals"))).alias("nth"))
    numbered = assign_ids(rows, ["member_id", "nth"], first_id, "charge_id")
    return numbered.select(
        "charge_id", "member_id", F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).alias("sold_at"),
        F.col("pack_price").cast(MONEY).alias("amount"), F.lit(username).alias("username"),
        F.lit(None).cast("long").alias("training_id"), F.array().cast(LINES).alias("products"),
        F.array(F.struct(F.col("pack_code").alias("code"), F.lit(1).cast("long").alias("qty"))).cast(LINES)
        .alias("packs"),
    )


def renewal_notices(t: Tables, renewals: DataFrame, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """At most one notice per member per local day: notice when the last one was on another date (or never)."""
    today = F.lit(as_of.date().isoformat()).cast("date")
    members = t.members.select("member_id", "email", "last_notice_at")
    df = renewals.filter(F.col("renewals") >= 1).select("member_id", "renewals").join(members, "member_id", "left")
    notice = F.col("last_notice_at").isNull() | (F.to_date("last_notice_at") != today)
    return df.select("member_id", "email", F.col("renewals").cast("long").alias("renewals"),
                     notice.alias("notice"),
                     F.when(notice, ts_literal(as_of)).otherwise(F.col("last_notice_at")).alias("last_notice_at"))


def members_with_notices(t: Tables, notices: DataFrame) -> DataFrame:
    """Members with last_notice_at updated where a notice was sent."""
    sent = notices.filter("notice").select("member_id", F.col("last_notice_at").alias("_new"))
    cols = [F.coalesce("_new", F.col("last_notice_at")).alias("last_notice_at") if c == "last_notice_at" else F.col(c)
            for c in t.members.columns]
    return t.members.join(sent, "member_id", "left").select(cols)


@dataclass
class ImportResult:
    """Outcome rows plus the changed tables of an import; ``tables`` replaces the inputs that changed, and
    ``sessions`` and ``charges`` are the rows that it adds."""

    outcomes: DataFrame
    tables: Tables
    notices: DataFrame
    sessions: DataFrame | None = None
    charges: DataFrame | None = None


def last_id(table: DataFrame, column: str) -> int:
    """The highest id in use, 0 in an empty table."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).alias("m")).first().m


def new_sessions(t: Tables, admission: DataFrame) -> DataFrame:
    """Accepted rows with a ``training_id`` that follows those in use, in arrival order."""
    accepted = admission.filter(F.col("outcome") == "accepted")
    return assign_ids(accepted, ORDER, last_id(t.trainings, "training_id"), "training_id")


def bill_charges(t: Tables, sessions: DataFrame, bills: DataFrame) -> DataFrame:
    """Bills as new charges linked to their sessions, with (batch_id, seq) in front."""
    linked = bills.join(sessions.select(*ORDER, "training_id", "username"), ORDER)
    return assign_ids(linked, ORDER, last_id(t.charges, "charge_id"), "charge_id").select(
        *ORDER, "charge_id", "member_id", F.date_format("sold_at", "yyyy-MM-dd HH:mm:ss").alias("sold_at"), "amount",
        "username", "training_id",
        F.array(F.struct(F.col("line_code").alias("code"), F.col("line_qty").alias("qty"))).cast(LINES)
        .alias("products"),
        F.array().cast(LINES).alias("packs"))


def import_calendar(t: Tables, as_of: dt.datetime, cfg: StudioConfig = DEFAULT) -> ImportResult:
    """Import calendar rows as sessions: clean, match names, admit in order, bill postpaid members and renew the
    plans of prepaid members whose credit runs out. Returns outcomes and the new tables."""
    admission = booking_admission(t, cfg)
    sessions = checkpointed(new_sessions(t, admission))
    new_trainings = sessions.select(*RAW_SCHEMAS["trainings"].fieldNames())
    bills = checkpointed(bill_charges(t, sessions, session_billing(t, admission, cfg)))

    prepaid = t.members.filter(F.col("prepaid")).select("member_id")
    imported = sessions.join(prepaid, "member_id", "left_semi").select(*ORDER, "member_id")
    renewals = checkpointed(auto_renewals(t, imported, cfg))
    first_free = last_id(t.charges, "charge_id") + bills.count()
    renewal_rows = renewal_charges(t, renewals, as_of, first_free)
    notices = renewal_notices(t, renewals, as_of, cfg)

    # which imported session triggered a renewal: the j-th session of a member renews when R(j) > R(j - 1)
    j = F.row_number().over(Window.partitionBy("member_id").orderBy(*ORDER))
    flagged = imported.withColumn("j", j).join(renewals, "member_id").withColumn(
        "renewal",
        F.col("pack_code").isNotNull() & (F.col("pack_sessions") > 0)
        & (renewal_count(F.col("j"), F.col("opening_credit"), F.col("pack_sessions"))
           > renewal_count(F.col("j") - 1, F.col("opening_credit"), F.col("pack_sessions"))))
    counts = admission.agg(F.count_if(F.col("outcome") == "accepted").alias("ok"), F.count("*").alias("all")).first()
    outcomes = (
        admission.join(bills.select(*ORDER, F.col("amount").alias("billed_amount")), ORDER, "left")
        .join(flagged.select(*ORDER, "renewal"), ORDER, "left")
        .select(*ORDER, "outcome", "coach_id", "member_id", "starts_at", "billed_amount",
                F.coalesce("renewal", F.lit(False)).alias("renewal"),
                F.lit(counts.ok).cast("long").alias("success_count"),
                F.lit(counts["all"] - counts.ok).cast("long").alias("error_count"))
    )
    new_charges = bills.drop(*ORDER).unionByName(renewal_rows)
    tables = t.with_tables(
        trainings=t.trainings.unionByName(new_trainings),
        charges=t.charges.unionByName(new_charges),
        members=members_with_notices(t, notices),
    )
    return ImportResult(outcomes, tables, notices, new_trainings, new_charges)


def book_sessions(t: Tables, requests: DataFrame, cfg: StudioConfig = DEFAULT) -> ImportResult:
    """Book requests (batch_id, seq, coach_id, member_id, starts_at, virtual) in order by id.

    A request is rejected when an in-person session (virtual false or NULL) of the same coach or member, stored or
    accepted earlier, starts in ``[s, s + 74 min]``. Accepted postpaid members get a bill with no lines at their
    own price, else the virtual session price.
    """
    width = cfg.member_busy_minutes * MIN
    reqs = checkpointed(requests.dropDuplicates(ORDER))  # read several times
    probe = reqs.select(*ORDER, "coach_id", "member_id", "starts_at", F.lit(False).alias("_stored"),
                        F.lit(False).alias("_virtual_flag"), F.lit(False).alias("_virtual_null"))
    both = probe.unionByName(_stored_sessions(t.trainings, reqs, cfg.member_busy_minutes))
    in_person_stored = F.col("_stored") & (~F.col("_virtual_flag") | F.col("_virtual_null"))
    both = frame_aggregate(both, ["coach_id"], "starts_at", 0, width, {"_sc": F.count(F.when(in_person_stored, 1))})
    both = frame_aggregate(both, ["member_id"], "starts_at", 0, width, {"_sm": F.count(F.when(in_person_stored, 1))})
    free = both.filter(~F.col("_stored") & (F.col("_sc") == 0) & (F.col("_sm") == 0)).select(*ORDER)
    candidates = reqs.join(free, ORDER, "left_semi").select(*ORDER, "coach_id", "member_id", "starts_at", "virtual")
    in_person = ~F.coalesce(F.col("virtual"), F.lit(False))
    accepted = admit_in_order(candidates, [
        BlockRule(("coach_id",), cfg.member_busy_minutes, in_person),
        BlockRule(("member_id",), cfg.member_busy_minutes, in_person),
    ]).select(*ORDER, F.lit(True).alias("accepted"))
    decided = reqs.join(accepted, ORDER, "left").withColumn("accepted", F.coalesce("accepted", F.lit(False)))
    members = t.members.select("member_id", "prepaid", "session_price")
    sesv = session_price_lookup(t, cfg.virtual_session_code)
    charge_amount = F.when(F.col("accepted") & ~F.coalesce(F.col("prepaid"), F.lit(False)),
                           F.coalesce(F.col("session_price"), sesv))
    outcomes = checkpointed(decided.join(members, "member_id", "left").select(
        *ORDER, "coach_id", "member_id", "starts_at", F.coalesce("virtual", F.lit(False)).alias("virtual"),
        "accepted", charge_amount.cast(MONEY).alias("charge_amount")))
    sessions = checkpointed(new_sessions(t, outcomes.withColumn("outcome", F.when(F.col("accepted"), "accepted"))))
    billed = sessions.filter(F.col("charge_amount").isNotNull())
    bills = assign_ids(billed, ORDER, last_id(t.charges, "charge_id"), "charge_id").select(
        "charge_id", "member_id", F.date_format("starts_at", "yyyy-MM-dd HH:mm:ss").alias("sold_at"),
        F.col("charge_amount").alias("amount"), F.lit(None).cast("string").alias("username"), "training_id",
        F.array().cast(LINES).alias("products"), F.array().cast(LINES).alias("packs"))
    new_trainings = sessions.select("training_id", "coach_id", "member_id", "starts_at",
                                    F.lit(None).cast("boolean").alias("attended"), "virtual")
    tables = t.with_tables(trainings=t.trainings.unionByName(new_trainings),
                           charges=t.charges.unionByName(bills))
    return ImportResult(outcomes, tables, outcomes.limit(0), new_trainings, bills)


def record_attendance(t: Tables, marks: DataFrame, cfg: StudioConfig = DEFAULT) -> DataFrame:
    """Apply attendance marks (batch_id, seq, coach_id, member_id, starts_at, attended, virtual) to trainings.

    A mark covers a training of the same coach OR the same member starting in ``[s, s + 74 min]``; the last
    covering mark in order wins. Returns training_id, attended, virtual, mark_batch_id, mark_seq for covered
    trainings. Each key is a backward-looking window over marks and trainings, so no mark is paired with every
    session of a busy coach.
    """
    width = cfg.member_busy_minutes * MIN
    m = marks.dropDuplicates(ORDER).select(
        F.lit(None).cast("long").alias("training_id"), "coach_id", "member_id", "starts_at",
        F.struct(*ORDER, "attended", "virtual").alias("_mark"))
    s = t.trainings.select("training_id", "coach_id", "member_id", "starts_at",
                           F.lit(None).cast(m.schema["_mark"].dataType).alias("_mark"))
    both = m.unionByName(s)
    last = F.max("_mark")
    both = frame_aggregate(both, ["coach_id"], "starts_at", -width, 0, {"_by_coach": last})
    both = frame_aggregate(both, ["member_id"], "starts_at", -width, 0, {"_by_member": last})
    best = F.greatest("_by_coach", "_by_member")
    covered = both.filter(F.col("training_id").isNotNull() & best.isNotNull()).select("training_id", best.alias("b"))
    return covered.select("training_id", F.col("b.attended").alias("attended"), F.col("b.virtual").alias("virtual"),
                          F.col("b.batch_id").alias("mark_batch_id"), F.col("b.seq").alias("mark_seq"))


def trainings_with_attendance(t: Tables, marked: DataFrame) -> DataFrame:
    """Trainings with attended and virtual replaced where a mark covered them."""
    upd = marked.select("training_id", F.col("attended").alias("_a"), F.col("virtual").alias("_v"),
                        F.lit(True).alias("_hit"))
    return t.trainings.join(upd, "training_id", "left").select(
        "training_id", "coach_id", "member_id", "starts_at",
        F.when(F.col("_hit"), F.col("_a")).otherwise(F.col("attended")).alias("attended"),
        F.when(F.col("_hit"), F.col("_v")).otherwise(F.col("virtual")).alias("virtual"))


def coach_sessions(t: Tables, name_text: str, start: dt.datetime | dt.date, end: dt.datetime | dt.date) -> DataFrame:
    """Sessions (training_id, coach_id) from ``start`` to ``end``, both included, of the coach whose name contains
    ``name_text`` (lowest id if several)."""
    coach = (t.coaches.filter(F.instr(F.col("name"), F.lit(name_text)) > 0)
             .agg(F.min("coach_id").alias("coach_id")).filter(F.col("coach_id").isNotNull()))
    return (t.trainings.filter(F.col("starts_at").between(ts_literal(start), ts_literal(end)))
            .join(F.broadcast(coach), "coach_id").select("training_id", "coach_id"))


def _without_sessions(charges: DataFrame, removed: DataFrame) -> DataFrame:
    """The charges that bill none of the ``removed`` sessions.

    Most charges bill no session. They don't take part in the join, which would send them all to one task.
    """
    billing = charges.filter("training_id IS NOT NULL").join(removed.select("training_id"), "training_id", "left_anti")
    return billing.unionByName(charges.filter("training_id IS NULL"))


def purge_coach_sessions(t: Tables, name_text: str, start: dt.datetime | dt.date,
                         end: dt.datetime | dt.date) -> ImportResult:
    """Delete a coach's sessions (see ``coach_sessions``) and the charges that billed them, without restocking.

    Outcomes: kind ('training' or 'charge'), id, coach_id per removed record.
    """
    removed = sent_if_few(checkpointed(coach_sessions(t, name_text, start, end)))
    charges = t.charges.join(removed, "training_id").select("charge_id", "coach_id")
    outcomes = removed.select(F.lit("training").alias("kind"), F.col("training_id").alias("id"), "coach_id") \
        .unionByName(charges.select(F.lit("charge").alias("kind"), F.col("charge_id").alias("id"), "coach_id"))
    tables = t.with_tables(
        trainings=t.trainings.join(removed.select("training_id"), "training_id", "left_anti"),
        charges=_without_sessions(t.charges, removed),
    )
    return ImportResult(outcomes, tables, outcomes.limit(0))


def week_of(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """First and last moment of the ISO week that holds ``as_of``."""
    monday = dt.datetime.combine(as_of.date() - dt.timedelta(days=as_of.weekday()), dt.time())
    return monday, monday + dt.timedelta(days=7, microseconds=-1)


def purge_coach_charges(t: Tables, name_text: str, start: dt.datetime | dt.date,
                        end: dt.datetime | dt.date) -> tuple[DataFrame, DataFrame]:
    """Delete only the charges that billed a coach's sessions (see ``coach_sessions``); the sessions stay.

    Returns (charge_id, training_id, coach_id, amount per removed charge; the remaining charges).
    """
    sessions = sent_if_few(checkpointed(coach_sessions(t, name_text, start, end)))
    removed = sent_if_few(checkpointed(t.charges.join(sessions, "training_id").select(
        "charge_id", "training_id", "coach_id", "amount")))
    return removed, t.charges.join(removed.select("charge_id"), "charge_id", "left_anti")
