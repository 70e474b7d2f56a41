"""Resolving "not modified" captures of a web archive.

When a page hasn't changed, a crawler stores a revisit: the answer's headers and no body. Its content is that of the
latest earlier full response for the same address. That response is found by an as-of join: captures are put in order of
time for each address and day, and each revisit takes the last response before it, of its day or else of an earlier one.
An address that is captured all the time is thus spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a "not modified" answer may renew in the stored response (RFC 9110, section 15.4.5)
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
# Query parameters that name a campaign, not a page
TRACKING = r"(utm_[a-z]+|gclid|fbclid|ref)"


def canonical_url(url: Column) -> Column:
    """An address without what doesn't change the page: scheme, "www.", default port, fragment, tracking parameters,
    order of parameters, and a slash at the end."""
    plain = F.regexp_replace(F.trim(url), r"^(?i:https?)://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\d*\.|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(plain, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(rf"^{TRACKING}(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case, the first counts."""
    entries = F.map_entries(headers)
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: F.lower(e["key"]) == n)[0]["value"]))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find for each revisit the response whose content it stands for, and the headers that now hold for it.

    Validators are compared in order of strength: ETag (weak comparison), then Last-Modified, then the payload digest.
    The first that both captures have decides.

    :param captures: ``record_id``, ``url``, ``captured_at``, ``kind`` ("response" or "revisit"), ``headers`` (map) and
        ``digest``. Other columns are ignored. Of captures of one instant, that with the smaller id is earlier, and
        of those with one id a response. Captures of different pages may share an id, or have none.
    :return: one row for each revisit: ``record_id``, ``url``, ``captured_at``, ``response_id``, ``state`` and
        ``headers``, those of the response with the permitted ones renewed. ``state`` is "resolved", "no response" (none
        is earlier, or the revisit has no address or time), "changed" (a validator differs) or "unchecked" (they have
        none in common). The last three keep the revisit's own headers. Repeated rows are resolved alike.
    """
    known = captures.select("record_id", "url", "captured_at", "kind", "digest", _lowered(F.col("headers")).alias("headers"),
                            canonical_url(F.col("url")).alias("page"), F.to_date("captured_at").alias("day"))
    response = F.when(F.col("kind") == "response", F.struct(
        F.col("record_id").alias("id"), F.col("captured_at").alias("at"), F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified"), "digest"))
    timed = known.filter(F.col("page").isNotNull() & F.col("captured_at").isNotNull()).withColumn("response", response)
    # headers stay behind while captures are put in order
    slim = timed.select("record_id", "kind", "page", "day", "captured_at", "digest", "response")
    inside = Window.partitionBy("page", "day").orderBy("captured_at", "record_id", "kind", "digest").rowsBetween(Window.unboundedPreceding, -1)
    days = slim.filter("response IS NOT NULL").groupBy("page", "day").agg(
        F.max_by("response", F.struct("captured_at", "record_id", "digest")).alias("newest"), F.lit(True).alias("full"))
    asked = slim.filter("kind = 'revisit'").select("page", "day").distinct()
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.join(asked, ["page", "day"], "full").withColumn(
        "carried", F.last("newest", ignorenulls=True).over(before)).select("page", "day", "carried")
    found = slim.withColumn("latest", F.last("response", ignorenulls=True).over(inside)).filter("kind = 'revisit'").join(
        carried, ["page", "day"]).select("page", "record_id", "captured_at", F.coalesce("latest", "carried").alias("latest")).distinct()
    bare = lambda tag: F.regexp_replace(tag, r"^\s*W/", "")
    own = F.col("headers")
    revisits = known.filter("kind = 'revisit'").alias("r").join(
        found.alias("f"), (F.col("r.page") == F.col("f.page")) & (F.col("r.captured_at") == F.col("f.captured_at"))
        & F.col("r.record_id").eqNullSafe(F.col("f.record_id")), "left").select(
        "r.*", "latest")
    same = F.coalesce(bare(own["etag"]) == bare(F.col("latest.etag")), own["last-modified"] == F.col("latest.modified"),
                      F.col("digest") == F.col("latest.digest"))
    state = F.when(F.col("latest").isNull(), "no response").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    judged = revisits.withColumn("state", state).withColumn("response_id", F.col("latest.id"))
    stored = known.filter("kind = 'response'").groupBy("page", "record_id", "captured_at", "digest").agg(
        F.first("headers").alias("stored")).alias("s")
    renewed = F.map_filter("headers", lambda name, _: name.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(renewed), name)), renewed)
    same_capture = (F.col("j.page") == F.col("s.page")) & (F.col("latest.at") == F.col("s.captured_at")) & F.col(
        "latest.id").eqNullSafe(F.col("s.record_id")) & F.col("latest.digest").eqNullSafe(F.col("s.digest"))
    return judged.alias("j").join(stored, same_capture & (F.col("state") == "resolved"), "left").select(
        "j.record_id", "url", "j.captured_at", "response_id", "state", F.coalesce(merged, F.col("headers")).alias("headers"))
