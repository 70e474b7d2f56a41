import random

import numpy as np
import pyarrow as pa

from repsheet.llm.likelihood import KNOWN, WARM, _learn, log_chances, score_documents, train, untrained
from repsheet.llm.words import Words


def test_order_of_words_is_learnt(spark):
    """Made-up sentences in which each word calls for the next; held-out ones score above the same words shuffled."""
    dice = random.Random(3)

    def sentence(n):
        own = [dice.randrange(40)]
        while len(own) < n:
            own.append((own[-1] * 3 + dice.choice([1, 2])) % 40)
        return [f"word{k}" for k in own]

    docs = spark.createDataFrame([(i, " ".join(sentence(200))) for i in range(600)], "doc_id long, text string").repartition(4)
    held = [sentence(100) for _ in range(40)]
    mixed = [dice.sample(own, len(own)) for own in held]
    rows = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(held + mixed)], "doc_id long, text string")
    got = {r.doc_id: r.per_word for r in score_documents(rows, train(docs)).collect()}
    assert sum(got[i] > got[i + 40] + 0.5 for i in range(40)) >= 39


def test_odd_rows(spark):
    rows = [(1, "a b c", 1), (2, None, 2), (None, " ", 3), (1, "a b c", 4), (3, "z " * 300_000, None)]
    got = score_documents(spark.createDataFrame(rows, "doc_id int, text string, n_words int"))
    got = {(r.doc_id, r.n_words): r.per_word for r in got.collect()}
    assert got.keys() == {(1, 3), (2, 0), (None, 0), (3, 300_000)} and got[2, 0] is None and got[1, 3] < 0
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rare_words_out_of_place_cost_likelihood(spark):
    """Made-up sentences on two subjects, each with its own rare words; swapping those between subjects is noticed."""
    dice = random.Random(5)

    def sentence(kind, swapped=False):
        rare = 1 - kind if swapped else kind
        return " ".join(f"s{kind}x{dice.randrange(5)} r{rare}x{dice.randrange(300)} s{kind}y{dice.randrange(5)}" for _ in range(30))

    docs = spark.createDataFrame([(i, sentence(i % 2)) for i in range(4000)], "doc_id long, text string").repartition(4)
    rows = [(i, sentence(i % 2)) for i in range(40)] + [(i + 40, sentence(i % 2, True)) for i in range(40)]
    got = {r.doc_id: r.per_word for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), train(docs)).collect()}
    assert all(got[i] > got[i + 40] + 0.2 for i in range(40))


def test_chances_of_all_words_sum_to_one(spark):
    """One more word after a text, tried with every word of the corpus and one that it lacks."""
    docs = spark.createDataFrame([(i, " ".join(f"w{(i * k) % 23}" for k in range(50))) for i in range(50)], "doc_id long, text string")
    model = train(docs)
    net = model.network
    places = np.append(np.arange(len(net.known)), KNOWN)
    chances = [np.exp(log_chances(net, np.array([0, 1, 2, p]), np.zeros(4, int))[-1]) for p in places]
    assert abs(sum(chances) - 1) < 1e-3 and (model.kinds, model.total) == (0, 0)


def test_first_round_hashes_only_what_it_learns_from(spark, monkeypatch):
    """Made-up text of 64,000 words."""
    text = " ".join(f"w{(i * i) % 97}" for i in range(64_000))
    net = untrained(spark.createDataFrame([(text,)], "text string")).network
    hashed, hashes = [], Words.hashes
    monkeypatch.setattr(Words, "hashes", lambda self, *codes: hashed.append(len(self.start)) or hashes(self, *codes))
    learnt = next(_learn(iter([pa.RecordBatch.from_pydict({"text": [text]})]), net, WARM))["weight"][0].as_py()
    assert 64_000 / WARM <= learnt <= sum(hashed) < 1.1 * learnt
