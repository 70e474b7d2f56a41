import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from repsheet.llm.revisits import canonical_url, resolve_revisits

KIND = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, digest string, page int"
START = datetime(2024, 5, 1, 22)


@pytest.mark.parametrize("url,want", [
    ("HTTP://www.Example.com:80/A/b/?b=2&utm_source=x&a=1#top", "example.com/A/b?a=1&b=2"), ("https://example.com", "example.com"),
    ("example.com/?ref=q", "example.com"), ("", ""), (None, None)])
def test_canonical_url(spark, url, want):
    assert spark.createDataFrame([(url,)], "u string").select(canonical_url(F.col("u"))).first()[0] == want


def test_same_as_looking_back_one_by_one(spark):
    """Made-up captures of a few pages over several days, many at the same instant."""
    dice = random.Random(6)
    rows = [(i, dice.choice(["http://a.org/x", "https://www.a.org/x/", "http://b.org/"]), START + timedelta(hours=dice.randrange(200)),
             dice.choice(["response", "revisit", "revisit"]), {dice.choice(["ETag", "etag"]): dice.choice(['"1"', 'W/"1"', '"2"'])}, None, 0)
            for i in range(400)]
    want = {}
    for r in (r for r in rows if r[3] == "revisit"):
        page = lambda u: "b" in u
        earlier = [x for x in rows if x[3] == "response" and page(x[1]) == page(r[1]) and (x[2], x[0]) < (r[2], r[0])]
        if earlier:
            last = max(earlier, key=lambda x: (x[2], x[0]))
            same = [*last[4].values()][0][-3:] == [*r[4].values()][0][-3:]
            want[r[0]] = (last[0], "resolved" if same else "changed")
        else:
            want[r[0]] = (None, "no response")
    got = resolve_revisits(spark.createDataFrame(rows, KIND)).collect()
    assert {r.record_id: (r.response_id, r.state) for r in got} == want and len(got) == len(want)


def test_captures_that_share_an_id_or_have_none(spark):
    later = START + timedelta(days=1)
    rows = [(i, url, at, kind, {"ETag": url, "Server": url}, url, 0) for url in ("http://a.org", "http://b.org") for i in (None, 7)
            for at, kind in ((START, "response"), (later, "revisit"))]
    got = resolve_revisits(spark.createDataFrame(rows, KIND)).collect()
    assert len(got) == 4 and all(r.state == "resolved" and r.headers["server"] == r.url for r in got)


def test_headers_and_odd_rows(spark):
    later = START + timedelta(days=3)
    rows = [
        (1, "http://a.org", START, "response", {"ETag": "1", "Content-Type": "text/html", "Date": "x", "Server": "s"}, "d", 0),
        (2, "http://a.org", later, "revisit", {"etag": "1", "DATE": "y", "Server": "t"}, None, 0),
        (3, "http://a.org", later, "revisit", {"Last-Modified": "z"}, "d", 0), (4, "http://a.org", later, "revisit", {}, None, 0),
        (5, None, later, "revisit", None, None, 0), (6, "http://a.org", None, "revisit", None, "d", 0),
        (2, "http://a.org", later, "revisit", {"etag": "1", "DATE": "y", "Server": "t"}, None, 0), (7, None, None, None, None, None, None)]
    got = sorted(map(tuple, resolve_revisits(spark.createDataFrame(rows, KIND)).collect()), key=lambda r: r[0])
    assert [(r[0], r[3], r[4]) for r in got] == [(2, 1, "resolved"), (2, 1, "resolved"), (3, 1, "resolved"), (4, 1, "unchecked"),
                                                (5, None, "no response"), (6, None, "no response")]
    assert got[0][5] == {"etag": "1", "content-type": "text/html", "date": "y", "server": "s"}
    assert resolve_revisits(spark.createDataFrame([], KIND)).collect() == []
