import random

import numpy as np

from repsheet.llm.tokens import LONG, piece_counter, token_counts


def greedy(word, pieces):
    at, n = 0, 0
    while at < len(word):
        size = max((k for k in range(1, min(40, len(word) - at) + 1) if word[at:at + k] in pieces), default=1)
        at, n = at + size, n + 1
    return n


def test_same_as_cutting_pieces():
    dice = random.Random(3)
    make = lambda n: bytes(dice.choice(b"abcd\xc3\xa9") for _ in range(n))
    pieces = {make(dice.randrange(1, 9)) for _ in range(400)}
    some = [make(dice.randrange(1, 30)) for _ in range(3000)] + [make(LONG + 50), make(LONG), make(LONG + 1)]
    ends = np.cumsum([len(x) for x in some])
    got = piece_counter(pieces).count(np.frombuffer(b"".join(some), np.uint8), ends - [len(x) for x in some], ends)
    assert got.tolist() == [greedy(x, pieces) for x in some]


def test_token_counts_of_odd_rows(spark):
    rows = [(1, "The cat\nsat", 1), (2, None, 2), (None, " \t ", 3), (2, "thecat é", 4), (4, "x" * 300_000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int")
    got = token_counts(docs, [b"the", b"cat", b"sa", b"t", "é".encode(), b"xx"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, 3, 4), (2, 0, 0), (None, 0, 0), (2, 2, 3), (4, 1, 150_000)], key=str)
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), []).collect() == []
