import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from repsheet.llm.search import Queries, _search, _terms, search


def expected(docs, queries, k):
    terms = lambda text: re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())
    bags = {i: Counter(terms(t)) for i, t in docs if i is not None and t is not None}
    df = Counter(w for bag in bags.values() for w in bag)
    n, mean = len(bags), sum(sum(b.values()) for b in bags.values()) / len(bags)
    out = {}
    for q, text in queries:
        scores = []
        for i, bag in bags.items():
            own = sum(math.log1p((n - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean))
                      for w in set(terms(text or "")) if w in bag)
            if own > 0 and i != q:
                scores.append((-own, i))
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            out[q, rank] = (i, pytest.approx(-score))
    return out


@pytest.mark.parametrize("shard", [2_000, 3_000_000])
def test_same_as_scoring_all(spark, shard):
    """Made-up texts with frequent and rare words."""
    dice = random.Random(9)
    text = lambda: " ".join(f"w{int(dice.paretovariate(0.7)) % 3000}" for _ in range(dice.randrange(1, 120)))
    docs = [(i, text()) for i in range(700)] + [(800, None), (801, ""), (None, "w1 w2"), (802, "W7, é-w9 " * 3)]
    queries = [(i, t) for i, t in docs if i is not None and i % 20 == 0] + [(5000, "w9 é"), (5001, "nowhere"), (5002, "w1")]
    kind = "{} long, text string, score int"
    rows = lambda name, data: spark.createDataFrame([(*r, 0) for r in data], kind.format(name))
    got = search(rows("doc_id", docs).repartition(3), rows("query_id", queries), 5, shard).collect()
    assert {(r.query_id, r.rank): (r.doc_id, r.score) for r in got} == expected(docs, queries, 5)


@pytest.mark.parametrize("shard", [1, 3_000_000])
def test_few_repeated_and_long_documents(spark, shard):
    """Shards in which no word is frequent, rows that occur several times, and a very long text."""
    docs = [(i, f"alpha beta{i % 3} gamma{i}") for i in range(12)] + [(12, "alpha " * 5 + "word " * 300_000)]
    queries = [(2, "alpha beta2 gamma2"), (50, "alpha beta1"), (51, "gamma7 word")]
    rows = lambda name, data: spark.createDataFrame(data, f"{name} long, text string")
    found = lambda data: {(r.query_id, r.rank): r.doc_id for r in search(rows("doc_id", data), rows("query_id", queries), 4, shard).collect()}
    got = found(docs)
    assert got == {at: doc for at, (doc, _) in expected(docs, queries, 4).items()}
    assert found([d for d in docs for _ in range(3)]) == got


def test_no_rows(spark):
    docs, queries = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "query_id"))
    assert search(docs, queries).collect() == []
    assert search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), queries).collect() == []


def test_only_documents_above_the_known_scores_are_returned():
    """Of a made-up shard, only what may still be among the best leaves it."""
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(90)), "text": [f"common word{i % 30} {'x ' * i}" for i in range(90)]})
    terms = np.unique(_terms(pa.array(["common word7"]))[0])
    queries = Queries(np.array([500]), np.array([0, 2]), np.array([0, 1], np.int32), terms, np.ones(2), 40.0)
    found = lambda floor: pa.Table.from_batches(_search(iter([docs]), queries, np.array([floor]), 10, 1_000)).to_pydict()
    every = found(0.0)
    assert every["doc_id"][:2] == [7, 37]
    assert found(every["score"][1])["doc_id"] == [7, 37]
    assert found(100.0)["doc_id"] == []
